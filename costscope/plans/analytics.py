"""Utilization analytics for rightsizing: daily usage, percentiles, anomalies, clusters, forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costscope.functions.time import ts_lit
from costscope.operators.linked import landed
from costscope.operators.metrics import AGENT_FIELDS, CPU_IDLE, select_samples
from costscope.plans.common import RANGE_END, RANGE_START


def busy_samples(samples: DataFrame, start=None, end=None) -> DataFrame:
    """Agent CPU-idle samples, repeats removed, with busy = 100 - idle."""
    s = select_samples(samples, "agent", [CPU_IDLE], start, end, columns=AGENT_FIELDS)
    return s.withColumn("busy", F.lit(100.0) - F.col("value"))


def daily_cpu_usage(samples: DataFrame) -> DataFrame:
    """Per instance and UTC day: mean and peak busy CPU percent and the point count."""
    s = select_samples(samples, "agent", [CPU_IDLE], columns=AGENT_FIELDS)
    return s.groupBy("account_id", "resource_id", F.to_date("ts").alias("day")).agg(
        (F.lit(100.0) - F.avg("value")).alias("cpu_avg"),
        (F.lit(100.0) - F.min("value")).alias("cpu_max"),
        F.count("value").alias("points"))


def approx_distinct_series(samples: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct reporting resources per source and UTC day."""
    return samples.groupBy("source", F.to_date("ts").alias("day")).agg(
        F.approx_count_distinct("resource_id", rsd).cast("double").alias("approx_resources"))


def approx_cpu_percentiles(samples: DataFrame, start=RANGE_START, end=RANGE_END,
                           accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 busy CPU per instance.

    ``percentile_approx`` keeps a bounded-size quantile summary per group and
    merges partial summaries across partitions, so even a very large series
    is summarised without gathering its rows in one place; a rank error of
    1/accuracy of the series length is guaranteed.
    """
    s = busy_samples(samples, start, end)
    return s.groupBy("account_id", "resource_id").agg(
        F.percentile_approx("busy", [0.5, 0.95, 0.99], accuracy).alias("_p"),
        F.count("busy").alias("n")).select(
        "account_id", "resource_id", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"),
        F.col("_p")[2].alias("p99"), "n")


def hourly_busy(samples: DataFrame) -> DataFrame:
    s = busy_samples(samples)
    return s.groupBy("account_id", "resource_id", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.avg("busy").alias("cpu_busy"))


def cpu_anomalies(samples: DataFrame, z_threshold: float = 3.0, min_hours: int = 24) -> DataFrame:
    """Hours whose mean busy CPU lies more than ``z_threshold`` deviations from the instance baseline.

    The baseline is computed over the instance's hourly means (one row per
    hour after aggregation), so the window below ranges over hours, not raw
    samples.
    """
    h = hourly_busy(samples)
    w = Window.partitionBy("account_id", "resource_id")
    b = h.withColumn("_mean", F.avg("cpu_busy").over(w)) \
         .withColumn("_sd", F.stddev_pop("cpu_busy").over(w)) \
         .withColumn("_hours", F.count(F.lit(1)).over(w))
    z = (F.col("cpu_busy") - F.col("_mean")) / F.col("_sd")
    return b.filter((F.col("_hours") >= min_hours) & (F.col("_sd") > 0)) \
            .withColumn("z", z).filter(F.abs(F.col("z")) > z_threshold) \
            .select("account_id", "resource_id", "hour", "cpu_busy", "z")


def usage_profile_clusters(utilization: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Group instances of similar use with Spark ML k-means: those with memory data and those without, apart.

    ``profile`` says which measures an instance was grouped by: 'cpu+memory'
    or 'cpu'. Cluster numbers count within a profile. Instances without CPU
    data are left out. Measures are standardised, so percentages that spread
    differently weigh alike.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    # Fitting passes over the measures many times, so they are computed once and landed.
    data = landed(utilization.filter(F.col("cpu_avg").isNotNull()).select(
        "account_id", "href", "cpu_avg", "cpu_max", "memory_avg"), "usage_profile_clusters")
    parts = []
    for profile, measures in (("cpu+memory", ["cpu_avg", "cpu_max", "memory_avg"]), ("cpu", ["cpu_avg", "cpu_max"])):
        rows = data.filter(F.col("memory_avg").isNull() == F.lit(profile == "cpu"))
        n = min(k, rows.select(*measures).distinct().limit(k).count())
        if n > 1:
            pipeline = Pipeline(stages=[
                VectorAssembler(inputCols=measures, outputCol="_raw"),
                StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
                KMeans(featuresCol="_features", predictionCol="cluster", k=n, seed=seed),
            ])
            rows = pipeline.fit(rows).transform(rows)
        else:
            rows = rows.withColumn("cluster", F.lit(0))
        parts.append(rows.select(*data.columns, F.lit(profile).alias("profile"), F.col("cluster").cast("int")))
    return parts[0].unionByName(parts[1])


def daily_usage(samples: DataFrame) -> DataFrame:
    """Per agent resource and day: mean busy CPU percent and mean used memory bytes."""
    from costscope.operators.metrics import MEMORY_USED
    s = select_samples(samples, "agent", [CPU_IDLE, MEMORY_USED], columns=AGENT_FIELDS)
    cpu = F.col("metric") == CPU_IDLE
    return s.groupBy("account_id", "resource_id", F.to_date("ts").alias("day")).agg(
        (F.lit(100.0) - F.avg(F.when(cpu, F.col("value")))).alias("cpu_busy"),
        F.avg(F.when(~cpu, F.col("value"))).alias("mem_used"))


def usage_forecast(samples: DataFrame, as_of=RANGE_END, horizon_days: int = 14, min_days: int = 2) -> DataFrame:
    """Linear-trend forecast of daily CPU busy percent and used memory per instance.

    Fits an ordinary least-squares line per instance over its daily means
    (``regr_slope`` / ``regr_intercept`` aggregates, so the fit is a plain
    partial aggregation). Every instance gets the same ``horizon_days`` days
    from ``as_of`` on. With fewer than ``min_days`` days of data the mean goes
    on; a series that does not exist has no forecast (null).
    """
    d = daily_usage(samples).withColumn("_x", F.datediff("day", F.lit("2000-01-01").cast("date")).cast("double"))
    fit = d.groupBy("account_id", "resource_id").agg(
        F.regr_slope("cpu_busy", "_x").alias("_cs"), F.regr_intercept("cpu_busy", "_x").alias("_ci"),
        F.regr_slope("mem_used", "_x").alias("_ms"), F.regr_intercept("mem_used", "_x").alias("_mi"),
        F.avg("cpu_busy").alias("_cm"), F.avg("mem_used").alias("_mm"),
        F.count("cpu_busy").alias("_cn"), F.count("mem_used").alias("_mn"))
    first = F.to_date(ts_lit(as_of))
    future = fit.withColumn("day", F.explode(F.sequence(first, F.date_add(first, horizon_days - 1))))
    x = F.datediff("day", F.lit("2000-01-01").cast("date")).cast("double")
    cpu = F.when(F.col("_cn") >= min_days, F.coalesce(F.col("_ci") + F.col("_cs") * x, F.col("_cm"))) \
        .otherwise(F.col("_cm"))
    mem = F.when(F.col("_mn") >= min_days, F.coalesce(F.col("_mi") + F.col("_ms") * x, F.col("_mm"))) \
        .otherwise(F.col("_mm"))
    # greatest and least pass over nulls, so they only see forecasts that exist.
    return future.select("account_id", "resource_id", "day",
                         F.when(cpu.isNotNull(), F.least(F.greatest(cpu, F.lit(0.0)), F.lit(100.0)))
                         .alias("cpu_busy_forecast"),
                         F.when(mem.isNotNull(), F.greatest(mem, F.lit(0.0))).alias("mem_used_forecast"))
