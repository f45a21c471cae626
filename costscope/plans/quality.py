"""Feed quality: landing clean samples, repeat/null/late counts and inventory changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costscope.operators.daily import small_reads, spread_by_day
from costscope.operators.metrics import SAMPLE_KEY, distinct_samples

LATE_SECONDS = 3600


def seconds_between(later: str, earlier: str) -> F.Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000)


def malformed(samples: DataFrame) -> F.Column:
    """A sample row that cannot be used: blank ids, missing scope, or a non-finite value."""
    blank = lambda c: F.coalesce(F.trim(F.col(c)) == "", F.lit(True))
    v = F.col("value")
    non_finite = F.coalesce(F.isnan(v) | (v == float("inf")) | (v == float("-inf")), F.lit(False))
    return (blank("resource_id") | blank("metric")
            | ((F.col("source") == "agent") & F.col("account_id").isNull())
            | ((F.col("source") == "cloudwatch") & F.col("region").isNull())
            | non_finite)


def split_samples(samples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows without repeats plus sample_date, malformed rows)."""
    bad = malformed(samples)
    clean = spread_by_day(samples.filter(~bad)).distinct().drop("slot")
    return clean, samples.filter(bad)


def land_clean_samples(samples: DataFrame, out_path: str, quarantine_path: str) -> None:
    """Write clean samples partitioned by sample_date and malformed rows to quarantine."""
    clean, bad = split_samples(samples)
    # Clean samples already lie by date, so each task writes to few date folders and files stay few and large.
    with small_reads(samples.sparkSession):
        clean.write.mode("overwrite").partitionBy("sample_date").parquet(out_path)
    bad.write.mode("overwrite").parquet(quarantine_path)


def sample_quality_report(samples: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Per source, metric and UTC day: rows, distinct rows, repeats, nulls, late arrivals, series."""
    per_key = samples.withColumn("day", F.to_date("ts")).groupBy(
        *SAMPLE_KEY, "source", "day", "value", "received_at").agg(F.count(F.lit(1)).alias("_copies"))
    late = seconds_between("received_at", "ts") > late_seconds
    return per_key.groupBy("source", "metric", "day").agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("repeated"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count_if(late).alias("late"),
        F.count_distinct("resource_id").alias("series"))


def late_sample_audit(samples: DataFrame, allowed_lateness: int = LATE_SECONDS) -> DataFrame:
    """Samples received after their UTC hour window closed (window end + allowed lateness)."""
    d = distinct_samples(samples, ["resource_id", "metric", "ts", "received_at", "source"])
    close = F.date_trunc("hour", "ts") + F.expr(f"INTERVAL {3600 + allowed_lateness} SECONDS")
    return d.filter(F.col("received_at") > close).select(
        "resource_id", "metric", "ts", "received_at",
        F.floor(seconds_between("received_at", "ts")).cast("bigint").alias("delay_seconds"), "source")


def state_changes(df: DataFrame, kind: str, value_col: str) -> DataFrame:
    """Consecutive export versions of a resource whose ``value_col`` differs (null-safe, case-sensitive)."""
    versions = df.select("account_id", "href", "exported_at", F.col(value_col).alias("_v")).distinct()
    w = Window.partitionBy("account_id", "href").orderBy("exported_at")
    v = versions.withColumn("_prev", F.lag("_v").over(w)).withColumn("_n", F.row_number().over(w))
    return v.filter((F.col("_n") > 1) & ~F.col("_prev").eqNullSafe(F.col("_v"))).select(
        F.lit(kind).alias("resource_kind"), "account_id", "href", F.col("_prev").alias("old_value"),
        F.col("_v").alias("new_value"), F.col("exported_at").alias("changed_at"))


def inventory_state_changes(instances: DataFrame, volumes: DataFrame, snapshots: DataFrame) -> DataFrame:
    return state_changes(instances, "instance", "state") \
        .unionByName(state_changes(volumes, "volume", "status")) \
        .unionByName(state_changes(snapshots, "snapshot", "state"))
