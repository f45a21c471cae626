"""Shards that each hold the same mixture of sources.

The rows of every source are shuffled by a seeded hash and numbered. Row ``r``
of a source with ``n`` rows gets the fraction ``(r + 1/2) / n``. Sorted by that
fraction, the sources interleave in proportion to their size, so any stretch of
the order holds each source's share to within one row. The order is cut into
shards whose row counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costscope.llm.ranking import ranked
from costscope.llm.tables import read
from costscope.operators.linked import landed

SHARDS = 16
SEED = 42


def interleaved(rows: DataFrame, shards: int = SHARDS, seed: int = SEED, stratum: str = "source",
                key: str = "doc_id") -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, the place there from 0 without gaps.

    Rows without a stratum form one of their own. ``key`` decides the shuffle;
    rows that share a key, or have none, are neighbours in their source's order.
    With fewer rows than shards some shards stay empty. Columns of ``rows`` that
    are called ``shard`` or ``slot`` are replaced.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    # The row travels as one column, so its names cannot clash with those used here.
    mixed = rows.select(F.struct(*kept).alias("row"), F.col(stratum).alias("stratum"), F.col(key).alias("key"),
                        F.xxhash64(F.lit(seed), F.col(key)).alias("shuffled"))
    own = ranked(mixed, "stratum", ["shuffled", "key"])
    fraction = (F.col("place") + 0.5) / F.col("of")
    order = ranked(landed(own.withColumn("fraction", fraction).drop("place", "of"), "sharding"), None,
                   ["fraction", "stratum", "shuffled", "key"])
    first = F.expr(f"(shard * of + {shards - 1}) div {shards}")
    return order.withColumn("shard", F.expr(f"place * {shards} div of")).select(
        "row.*", F.col("shard").cast("int").alias("shard"), (F.col("place") - first).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, its rows in the order of their slots over as many files as Spark needs."""
    by = ["shard", "slot"]
    sharded.repartitionByRange(*by).sortWithinPartitions(*by).write.partitionBy("shard").parquet(path)


def document_shards(spark, folder: str) -> DataFrame:
    """The shard and slot of every document, with the size and checksum of its text.

    A null text has no bytes; every document counts one more byte for its end.
    """
    text = F.coalesce("text", F.lit(""))
    documents = read(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return interleaved(landed(documents, "sharding")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")
