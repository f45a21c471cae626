"""Daily summaries of every series, from which any range of days is answered.

A summary holds the exact count, sum and extremes of a series' values on one
UTC day, and a sketch of their distribution. Summaries can be added up, so a
late sample changes its own day's only, and a report over a month reads thirty
rows per series in place of its samples.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costscope.operators.daily import DailyTable
from costscope.streaming.ingest import ingested_since

SCHEMA = "resource_id string, metric string, day date, points long, total double, minimum double, maximum double, " \
         "sketch binary"
#: Sketches of this size keep the rank of a percentile within 0.5 % of the values.
SKETCH_SIZE = 800
PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def summarised(samples: DataFrame) -> DataFrame:
    """One summary per series and day; repeats must be gone."""
    return samples.where(F.col("value").isNotNull()).groupBy("resource_id", "metric", F.to_date("ts").alias("day")).agg(
        F.count("*").alias("points"), F.sum("value").alias("total"), F.min("value").alias("minimum"),
        F.max("value").alias("maximum"), F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"))


def added_up(summaries: DataFrame, *keys: str) -> DataFrame:
    """Summaries that are equal in ``keys`` as one."""
    return summaries.groupBy(*keys).agg(
        F.sum("points").alias("points"), F.sum("total").alias("total"), F.min("minimum").alias("minimum"),
        F.max("maximum").alias("maximum"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))


def update(spark: SparkSession, ingested: str, path: str) -> DailyTable:
    """Add the samples ingested since the last run to the summaries of their days."""
    table = DailyTable(spark, path, SCHEMA)
    new, through = ingested_since(spark, ingested, table.through)
    if new is not None:
        table.merge(summarised(new), lambda rows: added_up(rows, "resource_id", "metric", "day"), through)
    return table


def over_ranges(table: DailyTable, ranges: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """Statistics and percentiles of each series over each half-open range of days in which it has values."""
    spark = table.spark
    days = {day for day in table.folders if any(start <= day < end for start, end in ranges)}
    wanted = spark.createDataFrame(list(ranges), "range_start date, range_end date")
    day = F.col("day")
    held = table.read(days).join(F.broadcast(wanted), (day >= F.col("range_start")) & (day < F.col("range_end")))
    return added_up(held, "resource_id", "metric", "range_start", "range_end").select(
        "resource_id", "metric", "range_start", "range_end", "points", (F.col("total") / F.col("points")).alias("average"),
        "minimum", "maximum",
        *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in PERCENTILES.items()])
