"""Current inventory version and the persistent current-state tables.

Inventory arrives as repeated full or partial exports. The current version of
a resource is its row with the greatest ``exported_at``; rows equal on the key
and ``exported_at`` are identical copies, so any one of them will do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from costscope.session import list_names

RESOURCE_KEY = ("account_id", "href")


def latest_version(df: DataFrame, keys: Sequence[str] = RESOURCE_KEY,
                   order: str = "exported_at") -> DataFrame:
    """Keep one row per key: the one with the greatest ``order`` value.

    Written as ``row_number() = 1`` so Spark plans a partial per-partition
    top-1 (WindowGroupLimit) before the shuffle on the key.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return (df.withColumn("_version_rank", F.row_number().over(w))
              .filter(F.col("_version_rank") == 1)
              .drop("_version_rank"))


def merge_latest(current: DataFrame | None, export: DataFrame,
                 keys: Sequence[str] = RESOURCE_KEY, order: str = "exported_at") -> DataFrame:
    """Upsert ``export`` into ``current``: newest version per key wins, nothing is deleted.

    The result does not depend on the order exports are merged in, and merging
    the same export twice changes nothing.
    """
    combined = export if current is None else current.unionByName(export)
    return latest_version(combined, keys, order)


def read_version(spark: SparkSession, table_path: str, schema: StructType | str) -> DataFrame | None:
    """The newest complete version of a versioned table, or None before the first."""
    done = [n for n in list_names(spark, table_path) if "_SUCCESS" in list_names(spark, f"{table_path}/{n}")]
    return spark.read.schema(schema).parquet(f"{table_path}/{max(done)}") if done else None


def write_version(df: DataFrame, table_path: str) -> DataFrame:
    """Write ``df`` as the table's next version, which readers take from the moment it is complete.

    ``df`` may read the current version. A write that stops halfway leaves the
    current version in place, and the next one gets a name of its own.
    """
    spark = df.sparkSession
    last = max((int(n.split("-")[1]) for n in list_names(spark, table_path) if n.startswith("version-")), default=0)
    path = f"{table_path}/version-{last + 1:09d}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def apply_exports(spark: SparkSession, table_path: str, exports: DataFrame,
                  keys: Sequence[str] = RESOURCE_KEY, order: str = "exported_at") -> DataFrame:
    """Merge any number of exports at once into the persistent current-state table at ``table_path``."""
    current = read_version(spark, table_path, exports.schema)
    return write_version(merge_latest(current, exports, keys, order), table_path)
