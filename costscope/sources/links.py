"""Raw inventory records, whose references are lists of links, as rows with key columns.

The platform's own records name their type, placement group and parent by links
(rel, href), and themselves by the link ``self``. Relations compare ignoring
case; where one occurs twice, the first counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from costscope.sources.schemas import LINK, SCHEMAS

#: The key columns of each table and the relations that they come from.
REFERENCES = {
    "instances": {"href": "self", "instance_type_href": "instance_type"},
    "volumes": {"href": "self", "volume_type_link": "volume_type", "placement_group_href": "placement_group"},
    "snapshots": {"href": "self", "parent_volume_href": "parent_volume"},
}
#: Records of all kinds together, as far as links are concerned.
RECORD = "kind string, account_id string, cloud_href string, exported_at timestamp, links array<struct<rel: string, href: string>>"


def link(rel: str, links: str = "links") -> Column:
    """Where the first link of a relation leads, null without one."""
    return F.get(F.filter(links, lambda x: F.lower(x["rel"]) == rel), F.lit(0))["href"]


def record_schema(table: str) -> StructType:
    """The raw form of an inventory table: its columns without the keys, and the links."""
    fields = [f for f in SCHEMAS[table].fields if f.name not in REFERENCES[table]]
    return StructType([*fields, StructField("links", ArrayType(LINK))])


def read_records(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Raw records of one inventory table, landed as JSON lines."""
    return spark.read.schema(record_schema(table)).json(path)


def landed_rows(records: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(rows with the columns of the inventory table, records set aside because they do not name themselves)."""
    known = link("self").isNotNull()
    keys = REFERENCES[table]
    rows = records.where(known).select(*[link(keys[c]).alias(c) if c in keys else c for c in SCHEMAS[table].names])
    return rows, records.where(~known)


def resolved(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row with key columns per resource and export, records set aside) for records of all kinds in one table."""
    known = link("self").isNotNull()
    kind = F.col("kind")
    type_href = F.when(kind == "instance", link("instance_type")).when(kind == "volume", link("volume_type"))
    rows = records.where(known).select(
        "kind", "account_id", "cloud_href", link("self").alias("href"), "exported_at", type_href.alias("type_href"),
        link("placement_group").alias("placement_group_href"), link("parent_volume").alias("parent_volume_href"))
    return rows.dropDuplicates(["kind", "account_id", "href", "exported_at"]), records.where(~known)
