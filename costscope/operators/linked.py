"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costscope.session import run_folder


@contextmanager
def hubs_split(spark: SparkSession) -> Iterator[None]:
    """Let Spark split the joins of keys with very many rows, even where that costs another shuffle."""
    name = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def landed(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint root and read it back.

    This cuts lineage: a later stage, or a retry after a lost executor, reads
    the files instead of computing the rows again.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` holds one link per row in columns ``a`` and ``b`` (either
    direction, repeats and self-links allowed, links with a null end ignored).
    Returns ``node, component`` for every node except the smallest of each
    component; callers treat a missing node as its own component.

    Every pass points each node's larger neighbours, then each node's smaller
    neighbours, at the smallest node they know, so the number of passes grows
    with the logarithm of the longest path and a hub is never gathered into a
    list; Spark splits its rows over several tasks. Passes go on until nothing changes.
    """
    x, y = F.col(a), F.col(b)
    edges = landed(
        links.where(x != y).select(F.greatest(x, y).alias("u"), F.least(x, y).alias("v")).distinct(),
        "components")
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m"))
        up = (both.where(F.col("v") > F.col("u")).join(lowest, "u")
              .select(F.col("v").alias("u"), F.least("u", "m").alias("v")))
        lowest = up.groupBy("u").agg(F.min("v").alias("m"))
        down = (up.join(lowest, "u").where(F.col("v") != F.col("m"))
                .select(F.col("v").alias("u"), F.col("m").alias("v")))
        with hubs_split(links.sparkSession):
            edges = landed(down.unionByName(lowest.select("u", F.col("m").alias("v"))).distinct(), "components")
