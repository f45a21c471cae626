"""Positions of rows in a sorted table, however the rows are spread over its groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costscope.operators.linked import landed

#: Spark's increasing row ids hold the partition number above this bit.
PARTITION_BIT = 33


def ranked(rows: DataFrame, group: str | None, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``place``, the position from 0 within the group (nulls first), and ``of``, the group's size.

    The table is sorted by ranges of (group, order), so a group of any size
    spreads over many tasks, and each range counts its rows. A position is the
    one within the range plus what earlier ranges hold of the group. Without a
    ``group`` all rows count as one. Rows equal in ``order`` follow each other
    in any order. Sorting reads ``rows`` twice, so they should be landed or
    cheap to compute.
    """
    # A struct is never null and equals another one that holds the same nulls, so rows without a group stay together.
    rows = rows.withColumn("_group", F.struct(F.col(group) if group else F.lit(0)))
    by = [F.col(c).asc_nulls_first() for c in ("_group", *order)]
    at = landed(rows.repartitionByRange(*by).sortWithinPartitions(*by)
                .withColumn("_at", F.monotonically_increasing_id()), "ranking")
    at = at.withColumn("_range", F.shiftright("_at", PARTITION_BIT))
    runs = at.groupBy("_group", "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy("_group")
    runs = runs.select("_group", "_range", F.sum("_n").over(whole).alias("of"),
                       (F.col("_first") + F.col("_n") - F.sum("_n").over(whole.orderBy("_range"))).alias("_start"))
    return at.join(runs, ["_group", "_range"]).withColumn("place", F.col("_at") - F.col("_start")) \
        .drop("_group", "_range", "_at", "_start")
