"""CloudWatch reports: EC2 CPU and WorkSpaces connection statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costscope.functions.time import bucket_start
from costscope.operators.metrics import select_samples
from costscope.plans.common import AS_OF, minus_days

# CloudWatch statistics period used by both reports: 14 days.
PERIOD_SECONDS = 1_209_600
HOUR_SECONDS = 3600


def aws_ids(aws_inventory: DataFrame, kind: str, region: str | None = None) -> DataFrame:
    df = aws_inventory.filter(F.col("kind") == kind)
    if region is not None:
        df = df.filter(F.col("region") == region)
    return df.select("region", "resource_id").distinct()


def cloudwatch_periods(samples: DataFrame, metric: str, start, end, period_seconds: int | None,
                       keys=("region", "resource_id")) -> DataFrame:
    """Average, Sum, Maximum, Minimum per resource and period from ``start``.

    ``period_seconds=None`` makes the whole range one period.
    """
    s = select_samples(samples, "cloudwatch", [metric], start, end,
                       columns=("resource_id", "metric", "ts", "value", "region"))
    period = bucket_start("ts", start, period_seconds) if period_seconds else \
        F.lit(start).cast("timestamp")
    return s.withColumn("period_start", period).groupBy(*keys, "period_start").agg(
        F.avg("value").alias("average"), F.sum("value").alias("sum"),
        F.max("value").alias("maximum"), F.min("value").alias("minimum"),
        F.count("value").alias("samples"))


def ec2_cpu_utilization(aws_inventory: DataFrame, samples: DataFrame, as_of=AS_OF, days: int = 14) -> DataFrame:
    """Mean and max CPUUtilization per EC2 instance and 14-day period; no samples, no row."""
    start, end = minus_days(as_of, days), minus_days(as_of, 0)
    stats = cloudwatch_periods(samples, "CPUUtilization", start, end, PERIOD_SECONDS)
    ids = aws_ids(aws_inventory, "instance")
    return stats.join(ids, ["region", "resource_id"], "left_semi").select(
        F.col("resource_id").alias("instance_id"), F.col("average").alias("cpu_avg"),
        F.col("maximum").alias("cpu_max"), "region", "period_start")


def ec2_region_summary(aws_inventory: DataFrame, samples: DataFrame, as_of=AS_OF, days: int = 14) -> DataFrame:
    """Per region: instances, those with CPU data, mean of per-instance averages and peak CPU."""
    util = ec2_cpu_utilization(aws_inventory, samples, as_of, days)
    per_inst = util.groupBy("region", F.col("instance_id").alias("resource_id")).agg(
        F.avg("cpu_avg").alias("_avg"), F.max("cpu_max").alias("_max"))
    ids = aws_ids(aws_inventory, "instance")
    j = ids.join(per_inst, ["region", "resource_id"], "left")
    return j.groupBy("region").agg(
        F.count(F.lit(1)).alias("instances"), F.count("_avg").alias("with_data"),
        F.avg("_avg").alias("mean_cpu_avg"), F.max("_max").alias("peak_cpu"))


def workspace_usage(aws_inventory: DataFrame, samples: DataFrame, as_of=AS_OF, days: int = 30,
                    region: str | None = "us-east-1", period_seconds: int | None = PERIOD_SECONDS) -> DataFrame:
    """UserConnected statistics per WorkSpace of the earliest period holding data.

    ``region=None`` covers all regions; ``period_seconds=None`` takes the
    whole look-back as one period. A sample counts only if it carries the
    workspace's region as well as its id.
    """
    start, end = minus_days(as_of, days), minus_days(as_of, 0)
    keys = ["region", "resource_id"]
    stats = cloudwatch_periods(samples, "UserConnected", start, end, period_seconds)
    first = stats.groupBy(*keys).agg(
        F.min_by(F.struct("average", "sum", "maximum", "minimum"), F.col("period_start")).alias("_s"))
    ids = aws_ids(aws_inventory, "workspace", region)
    j = ids.join(first, keys, "left")
    return j.select("region", F.col("resource_id").alias("workspace_id"),
                    F.col("_s.average").alias("average"), F.col("_s.sum").alias("sum"),
                    F.col("_s.maximum").alias("maximum"), F.col("_s.minimum").alias("minimum"))


def unused_workspaces(aws_inventory: DataFrame, samples: DataFrame, as_of=AS_OF, days: int = 30) -> DataFrame:
    """WorkSpaces with no connected user over the look-back, all regions, with their sample count."""
    start, end = minus_days(as_of, days), minus_days(as_of, 0)
    s = select_samples(samples, "cloudwatch", ["UserConnected"], start, end,
                       columns=("resource_id", "metric", "ts", "value", "region"))
    per = s.groupBy("region", "resource_id").agg(F.count("value").alias("samples"),
                                                 F.max("value").alias("_peak"))
    ids = aws_ids(aws_inventory, "workspace")
    j = ids.join(per, ["region", "resource_id"], "left")
    return j.filter(~F.coalesce(F.col("_peak") > 0, F.lit(False))).select(
        "region", F.col("resource_id").alias("workspace_id"),
        F.coalesce("samples", F.lit(0)).cast("bigint").alias("samples"))


def workspace_sessions(samples: DataFrame, gap_seconds: int = HOUR_SECONDS,
                       chunk_seconds: int = HOUR_SECONDS) -> DataFrame:
    """Sessions of continuous connection: connected samples no more than ``gap_seconds`` apart.

    Skew-safe gaps-and-islands. A workspace's connected samples are cut into
    time chunks; ordering happens only inside a chunk and over small
    per-chunk summaries, never over all samples of one workspace, so even a
    workspace holding a large share of the feed is spread over many tasks.

    1. Inside each (workspace, chunk), a sample starts a session when the
       previous sample is more than ``gap_seconds`` earlier; the first sample
       of a chunk compares with the last sample of the workspace's previous
       non-empty chunk (from the chunk summaries).
    2. Each chunk's samples fold into partial sessions (split at starts).
    3. Partial sessions are ordered per workspace and numbered by a running
       count of starts; partials without a start continue the previous one.
    """
    gap_us = gap_seconds * 1_000_000
    s = samples.filter((F.col("source") == "cloudwatch") & (F.col("metric") == "UserConnected")
                       & (F.col("value") > 0)).select("region", "resource_id", "ts").distinct() \
        .withColumn("_chunk", F.floor(F.unix_micros("ts") / F.lit(chunk_seconds * 1_000_000)))
    ws = ["region", "resource_id"]
    chunks = s.groupBy(*ws, "_chunk").agg(F.max("ts").alias("_chunk_last"))
    prev_last = chunks.withColumn(
        "_prev_last", F.lag("_chunk_last").over(Window.partitionBy(*ws).orderBy("_chunk"))).drop("_chunk_last")
    in_chunk = Window.partitionBy(*ws, "_chunk").orderBy("ts")
    # Null-safe on region: a sample without a region still has a chunk summary.
    p = prev_last.select(*[F.col(c).alias(f"_p_{c}") for c in (*ws, "_chunk")], "_prev_last")
    j = s.join(p, s["region"].eqNullSafe(p["_p_region"]) & (s["resource_id"] == p["_p_resource_id"])
               & (s["_chunk"] == p["_p__chunk"]), "inner").drop("_p_region", "_p_resource_id", "_p__chunk")
    prev = F.coalesce(F.lag("ts").over(in_chunk), F.col("_prev_last"))
    starts = F.when(prev.isNull() | ((F.unix_micros("ts") - F.unix_micros(prev)) > gap_us), F.lit(1)).otherwise(F.lit(0))
    flagged = j.withColumn("_start", starts)
    flagged = flagged.withColumn("_local", F.sum("_start").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0)))
    partials = flagged.groupBy(*ws, "_chunk", "_local").agg(
        F.min("ts").alias("_first"), F.max("ts").alias("_last"), F.count(F.lit(1)).alias("_n"),
        F.max("_start").alias("_opens"))
    # _local 0 holds the samples before the chunk's first start: they continue
    # the previous partial. Any other partial begins with a start.
    partials = partials.withColumn("_opens", F.when(F.col("_local") == 0, F.lit(0)).otherwise(F.lit(1)))
    numbered = partials.withColumn("_session", F.sum("_opens").over(
        Window.partitionBy(*ws).orderBy("_first").rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*ws, "_session").agg(
        F.min("_first").alias("session_start"), F.max("_last").alias("_end_ts"), F.sum("_n").alias("samples")) \
        .select("region", F.col("resource_id").alias("workspace_id"), "session_start",
                (F.col("_end_ts") + F.expr(f"INTERVAL {gap_seconds} SECONDS")).alias("session_end"),
                F.col("samples").cast("bigint").alias("samples"))
