"""Near-duplicate vectors: every pair whose cosine reaches a threshold, without listing the pairs.

Vectors are dealt to tiles, and each pair of tiles is one task's work. There,
vectors are rounded to 8-bit numbers and multiplied as matrices of whole
numbers. Each vector carries the length of its rounding error, which bounds
how far any product can be off, so pairs that cannot reach the threshold are
ruled out for certain. Only the others are computed again in double precision.

A task returns, per vector, its number of links and the smallest vector it is
connected with inside the two tiles. A group of copies therefore costs rows in
proportion to its size, not to its pairs.
"""

from __future__ import annotations

from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costscope.llm.tables import read
from costscope.operators.linked import connected_components, landed

#: Rows of a matrix block; bounds the memory of a task.
BLOCK = 1024
#: Possible pairs are computed one by one if there are fewer than one in ``DENSE``, at most ``PAIRS`` at a time.
DENSE, PAIRS = 16, 8192
#: Most bytes of vectors in a tile.
TILE_BYTES = 2 ** 27
#: Room for round-off of the single-precision scaling.
SLACK = 1e-5


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes, scale and length of the rounding error of each unit vector."""
    scale = np.abs(unit).max(axis=1, initial=0) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(unit - codes * scale[:, None], axis=1)


def linked_pairs(a: tuple, b: tuple, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``a``, rows of ``b``, and which of them reach the threshold with each other.

    ``a`` and ``b`` hold unit vectors and what ``quantise`` says of them.
    Rows without any link may be left out.
    """
    (xa, qa, sa, ea), (xb, qb, sb, eb) = a, b
    # Products of 8-bit numbers add up exactly in single precision for up to 1000 dimensions.
    kind = np.float32 if qa.shape[1] <= 1000 else np.float64
    product = qa.astype(kind) @ qb.astype(kind).T
    product *= sa[:, None].astype(kind)
    product *= sb.astype(kind)
    most = (1 + ea.max(initial=0)) * (1 + eb.max(initial=0)) - 1
    rows, cols = np.nonzero(product >= threshold - most - SLACK)
    possible = product[rows, cols] >= threshold - ((1 + ea[rows]) * (1 + eb[cols]) - 1) - SLACK
    rows, r = np.unique(rows[possible], return_inverse=True)
    cols, c = np.unique(cols[possible], return_inverse=True)
    if len(r) * DENSE >= len(rows) * len(cols):  # a group of copies: nearly all pairs of these rows are possible
        return rows, cols, xa[rows] @ xb[cols].T >= threshold
    links = np.zeros((len(rows), len(cols)), bool)
    for k in range(0, len(r), PAIRS):
        some = slice(k, k + PAIRS)
        links[r[some], c[some]] = np.einsum("ij,ij->i", xa[rows[r[some]]], xb[cols[c[some]]]) >= threshold
    return rows, cols, links


def _smallest_reachable(links: np.ndarray, rows: np.ndarray, cols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest id connected with each row and column of a matrix of links."""
    none = np.iinfo(np.int64).max
    while True:
        r = np.minimum(rows, np.where(links, cols, none).min(axis=1, initial=none))
        c = np.minimum(cols, np.where(links, r[:, None], none).min(axis=0, initial=none))
        if (r == rows).all() and (c == cols).all():
            return r, c
        rows, cols = r, c


def _links_between_tiles(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        ids = table["vec_id"].to_numpy()
        x = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        x = x.reshape(len(ids), -1)
        x /= np.abs(x).max(axis=1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        whole = (x, *quantise(x))
        tile, low = table["tile"].to_numpy(), table["low"][0].as_py()
        same = table["high"][0].as_py() == low
        left = np.flatnonzero(tile == low)
        right = left if same else np.flatnonzero(tile != low)
        out = []
        for i in range(0, len(left), BLOCK):
            for j in range(i if same else 0, len(right), BLOCK):
                a, b = left[i:i + BLOCK], right[j:j + BLOCK]
                rows, cols, links = linked_pairs([v[a] for v in whole], [v[b] for v in whole], threshold)
                a, b = a[rows], b[cols]
                itself = same and i == j
                if itself:
                    links &= a[:, None] != b
                lowest = _smallest_reachable(links, ids[a], ids[b])
                out.append((ids[a], lowest[0], links.sum(axis=1)))
                if not itself:
                    out.append((ids[b], lowest[1], links.sum(axis=0)))
        columns = [np.concatenate([o[k] for o in out] or [np.empty(0)]).astype(np.int64) for k in range(3)]
        kept = columns[2] > 0
        return pa.table({n: c[kept] for n, c in zip(("vec_id", "lowest", "links"), columns)})

    return run


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = 0.95, tile_rows: int = 2048) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every vector.

    ``n_links`` counts the other vectors with a cosine of at least
    ``threshold``; ``component_id`` is the smallest ``vec_id`` reachable over
    such links, itself included; ``kept`` marks it. Vectors that are null,
    empty or zero, or hold a null or a number that is not finite, link with
    nothing, and vectors link only with those of their own length. Rows that
    repeat a ``vec_id`` count as one vector; rows without one are left out.

    All pairs are compared, so the work grows with the square of the number of
    vectors; tiles grow with its square root up to ``TILE_BYTES``, so that what
    is sent to the tasks grows more slowly.
    """
    vectors = embeddings.select("vec_id", "embedding").where("vec_id is not null").dropDuplicates(["vec_id"])
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = landed(vectors.where(finite & F.exists("embedding", lambda v: v != 0)), "vectors")
    n, width = usable.agg(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))).first()
    rows = min(max(tile_rows, 8 * isqrt(n)), max(1, TILE_BYTES // (8 * width)))
    tiles = -(-n // rows) or 1
    own = F.pmod(F.xxhash64("vec_id"), F.lit(tiles)).cast("int")
    sent = usable.withColumn("tile", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))) \
        .select("vec_id", "embedding", "tile", F.size("embedding").alias("width"),
                F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))
    found = landed(sent.groupBy("width", "low", "high").applyInArrow(
        _links_between_tiles(threshold), "vec_id long, lowest long, links long"), "vectors")
    groups = connected_components(found, "vec_id", "lowest").withColumnRenamed("node", "vec_id")
    links = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    component = F.coalesce("component", "vec_id")
    return vectors.select("vec_id").join(links, "vec_id", "left").join(groups, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"))


def vector_groups(spark, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.95."""
    return near_duplicate_vectors(read(spark, folder, "embeddings"))
