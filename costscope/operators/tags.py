"""Tag lists of resources, in tag position order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costscope.functions.text import quoted_list


def tag_lists(tags: DataFrame) -> DataFrame:
    """One row per tagged resource: ``tags`` ordered by pos and the rendered text.

    ``collect_set`` over (pos, name) drops exact repeated rows in the same
    aggregation that gathers the list, so the tag table is shuffled once and
    partially aggregated on the map side. A resource has a handful of tags, so
    each list is small.
    """
    grouped = (tags.groupBy("account_id", "resource_href")
                   .agg(F.array_sort(F.collect_set(F.struct("pos", "name"))).alias("_t")))
    return grouped.select(
        "account_id", "resource_href",
        F.transform("_t", lambda t: t["name"]).alias("tags"),
    ).withColumn("rendered", quoted_list("tags"))


def with_tag_text(df: DataFrame, tags: DataFrame, href_col: str = "href",
                  out: str = "tags") -> DataFrame:
    """Attach rendered tag text to rows keyed by (account_id, href); no tags renders '""'."""
    # The tags are aggregated by the join's own keys, so their lists need no further shuffle.
    lists = tag_lists(tags).select(
        "account_id", F.col("resource_href").alias("_tag_href"), F.col("tags").alias("_tag_list"))
    joined = df.join(lists, (df["account_id"] == lists["account_id"]) & (df[href_col] == lists["_tag_href"]),
                     "left").drop(lists["account_id"])
    return joined.withColumn(out, quoted_list("_tag_list")).drop("_tag_href", "_tag_list")
