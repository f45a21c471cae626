"""Joins with the version of a record that was in force at a given time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(rows: DataFrame, versions: DataFrame, keys: Sequence[str], at: str, since: str) -> DataFrame:
    """``rows`` with the other columns of their latest version whose ``since`` is not after ``at``; null without one.

    Each version gets the time at which the next one takes over, so the join is
    an equality on ``keys`` with a range beside it: rows meet the versions of
    their own key only, nothing is sorted by time but the versions, and Spark
    may broadcast them. Versions of a key start at different times.
    """
    later = Window.partitionBy(*keys).orderBy(since)
    spans = versions.withColumn("_until", F.lead(since).over(later)).withColumnRenamed(since, "_since")
    r, v = rows.alias("r"), spans.alias("v")
    same = [F.col(f"r.{k}") == F.col(f"v.{k}") for k in keys]
    time = F.col(f"r.{at}")
    during = (F.col("v._since") <= time) & (F.col("v._until").isNull() | (time < F.col("v._until")))
    kept = [F.col(f"v.{c}") for c in spans.columns if c not in (*keys, "_since", "_until")]
    return r.join(v, [*same, during], "left").select("r.*", *kept)
