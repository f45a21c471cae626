"""Aggregations over raw monitoring samples.

Samples are the large table. Every operator here filters with literal
predicates first (pushed into the Parquet scan), removes exact repeats on the
sample key (resource_id, metric, ts), and aggregates before any join with
inventory. The repeat removal shuffles on the full sample key, so a single hot
series is spread over many tasks; the per-series aggregate that follows is
partially computed in the same stage and only small partial rows cross the
second shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costscope.functions.time import bucket_start, in_range

SAMPLE_KEY = ("resource_id", "metric", "ts")
# Columns most sample aggregates read; a superset of the key.
SAMPLE_FIELDS = ("resource_id", "metric", "ts", "value", "account_id", "region")
# Agent samples are scoped by account, never by region.
AGENT_FIELDS = ("resource_id", "metric", "ts", "value", "account_id")
CPU_IDLE = "cpu-0:cpu-idle"
MEMORY_USED = "memory:memory-used"
# Nominal monitoring density: one point every 20 s is 4,320 points a day.
POINTS_PER_DAY = 4320.0


def distinct_samples(samples: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop exact repeats: rows equal on the sample key are identical copies.

    Repeats are removed with ``distinct`` over the needed columns (a superset
    of the key), which Spark runs as a hash aggregate on keys alone with
    map-side partial aggregation, rather than a sort-based first-value
    aggregate over the other columns.
    """
    cols = list(columns) if columns is not None else samples.columns
    return samples.select(*cols).distinct()


def usable(samples: DataFrame, drop_zeros: bool = False) -> DataFrame:
    """Rows with a value; ``drop_zeros`` also discards zeros, as the legacy 'trim nulls' step did."""
    cond = F.col("value").isNotNull()
    if drop_zeros:
        cond = cond & (F.col("value") != 0)
    return samples.filter(cond)


def select_samples(samples: DataFrame, source: str | None = None, metrics: Sequence[str] | None = None,
                   start=None, end=None, drop_zeros: bool = False,
                   columns: Sequence[str] = SAMPLE_FIELDS) -> DataFrame:
    """Filter by source, metric names and half-open time range, keep usable values, drop repeats."""
    df = samples
    if source is not None:
        df = df.filter(F.col("source") == source)
    if metrics is not None:
        df = df.filter(F.col("metric").isin(list(metrics)))
    if start is not None and end is not None:
        df = df.filter(in_range("ts", start, end))
    # Samples stored by resource and day lose their repeats in place if the day is among the columns.
    stored_by = [c for c in ("sample_date",) if c in df.columns and c not in columns]
    return distinct_samples(usable(df, drop_zeros), [*columns, *stored_by])


def valid_points(samples: DataFrame) -> DataFrame:
    """Per series: points with a value, non-zero points, and null points (repeats once)."""
    d = distinct_samples(samples, ["resource_id", "metric", "ts", "value"])
    return d.groupBy("resource_id", "metric").agg(
        F.count("value").alias("points"),
        F.count_if(F.col("value").isNotNull() & (F.col("value") != 0)).alias("points_nonzero"),
        F.count_if(F.col("value").isNull()).alias("null_points"),
    )


def cpu_from_idle(samples: DataFrame, start, end, drop_zeros: bool = False) -> DataFrame:
    """Busy CPU percent from the idle series: max = 100 - min idle, mean = 100 - mean idle."""
    s = select_samples(samples, "agent", [CPU_IDLE], start, end, drop_zeros, AGENT_FIELDS)
    return s.groupBy("account_id", "resource_id").agg(
        (F.lit(100.0) - F.min("value")).alias("cpu_max"),
        (F.lit(100.0) - F.avg("value")).alias("cpu_avg"),
        F.count("value").alias("points"),
    )


def memory_used_stats(samples: DataFrame, start, end, drop_zeros: bool = False) -> DataFrame:
    """Max, mean and count of used-memory bytes per (account_id, resource_id)."""
    s = select_samples(samples, "agent", [MEMORY_USED], start, end, drop_zeros, AGENT_FIELDS)
    return s.groupBy("account_id", "resource_id").agg(
        F.max("value").alias("mem_used_max"), F.avg("value").alias("mem_used_avg"),
        F.count("value").alias("mem_points"))


def agent_series_stats(samples: DataFrame, start, end, drop_zeros: bool = False) -> DataFrame:
    """CPU-idle and memory-used statistics of each agent resource, in one pass over samples."""
    s = select_samples(samples, "agent", [CPU_IDLE, MEMORY_USED], start, end, drop_zeros, AGENT_FIELDS)
    cpu = F.col("metric") == CPU_IDLE
    mem = F.col("metric") == MEMORY_USED
    v = F.col("value")
    return s.groupBy("account_id", "resource_id").agg(
        F.min(F.when(cpu, v)).alias("idle_min"),
        F.avg(F.when(cpu, v)).alias("idle_avg"),
        F.count(F.when(cpu, v)).alias("cpu_points"),
        F.max(F.when(mem, v)).alias("mem_used_max"),
        F.avg(F.when(mem, v)).alias("mem_used_avg"),
        F.count(F.when(mem, v)).alias("mem_points"),
    )


def period_statistics(samples: DataFrame, start, end, period_seconds: int,
                      keys: Sequence[str] = ("resource_id", "metric")) -> DataFrame:
    """Average, sum, max, min and count per series and period of ``start + k * period``."""
    s = select_samples(samples, start=start, end=end, columns=(*keys, "ts", "value"))
    return (s.withColumn("period_start", bucket_start("ts", start, period_seconds))
             .groupBy(*keys, "period_start")
             .agg(F.avg("value").alias("average"), F.sum("value").alias("sum"),
                  F.max("value").alias("maximum"), F.min("value").alias("minimum"),
                  F.count("value").alias("sample_count")))


def minute_rollups(samples: DataFrame, start=None, end=None, lower_ids: bool = True) -> DataFrame:
    """One-minute Average, Maximum, Minimum, Sum and count per series, as the provider rolls up.

    Rows are hash-partitioned once on (series, minute): the repeat removal on
    the raw key and the minute aggregate both run on that partitioning, so the
    raw samples cross one shuffle, spread over minutes even for a hot series.
    Minutes start at ``start`` when given (a minute-aligned window start),
    else at the UTC minute.
    """
    df = usable(samples)
    if start is not None and end is not None:
        df = df.filter(in_range("ts", start, end))
    rid = F.lower("resource_id") if lower_ids else F.col("resource_id")
    minute = bucket_start("ts", start, 60) if start is not None else F.date_trunc("minute", "ts")
    # Rows carry the hash of (series, minute) in place of a second long id, which halves what a task holds.
    df = df.select(F.xxhash64(rid, "metric", minute).alias("_slot"), "resource_id", "metric", "ts", "value")
    # A stated number of tasks is kept; Spark would otherwise join small ones by their compressed size.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dedup = df.repartition(tasks, "_slot").distinct()
    return dedup.groupBy("_slot", rid.alias("resource_id"), "metric", minute.alias("minute")).agg(
        F.avg("value").alias("average"), F.max("value").alias("maximum"),
        F.min("value").alias("minimum"), F.sum("value").alias("sum"),
        F.count("value").alias("count")).drop("_slot")


def earliest_point(samples: DataFrame) -> DataFrame:
    """Per series, the earliest timestamp with a value and that value (no repeat removal needed)."""
    has = F.col("value").isNotNull()
    t = F.when(has, F.col("ts"))
    return samples.groupBy("resource_id", "metric").agg(
        F.min(t).alias("first_ts"),
        F.min_by(F.when(has, F.col("value")), t).alias("first_value"),
    )
