"""A manifest of a corpus as a tree of digests, with a proof for every document.

The leaf of a document is a digest of its columns. Within each source, ordered
by id, every three consecutive nodes become one, level by level, until one is
left; the sources' last nodes, ordered by source, become the root in the same
way. Whoever knows the root can check any document with its proof: the digests
beside its path.

Nodes are stored by content: a record gives the children of a digest. The
records of up to six levels are kept together as a *bundle*, which holds up to
729 members, so a corpus of billions of documents takes four passes up and four
down, and no step sees more than one bundle. To find the proofs, each request
starts at the root and goes down by the digits of the leaf's rank, collecting
the children that it does not take. What it collects in a bundle is reversed,
so that the proof reads from the leaf upwards.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costscope.llm.ranking import ranked
from costscope.operators.linked import landed

BRANCHES = 3
#: Levels of a bundle; one with six has up to 729 members.
LEVELS = 6
#: What lies beside the path on one level: the digests before and after it, each side joined.
PROOF = "array<struct<before: string, after: string>>"
RECORDS = "array<struct<digest: string, children: array<string>>>"
DOCUMENT = ("doc_id", "source", "lang", "n_chars", "text")


def digest_of(*columns: str | Column) -> Column:
    """Digest of several values: each is ``-`` if null, else its length in bytes, a colon and the value."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values]), 256)


def node(children: Sequence[str]) -> str:
    return sha256("".join(children).encode()).hexdigest()


def records_above(members: Sequence[str], levels: int | None) -> tuple[str, dict[str, list[str]]]:
    """The top digest over ``members`` and the children of every digest above them.

    ``levels`` is the number of levels to build; None goes on until one node is left.
    """
    records: dict[str, list[str]] = {}
    level, built = list(members), 0
    while len(level) > 1 if levels is None else built < levels:
        runs = [level[i:i + BRANCHES] for i in range(0, len(level), BRANCHES)]
        level = [node(run) for run in runs]
        records.update(zip(level, runs))
        built += 1
    return level[0], records


def siblings(records: dict[str, list[str]], top: str, rank: int, levels: int) -> list[tuple[str, str]]:
    """Go down from ``top`` by the digits of ``rank``; returns what lies beside the path, lowest level first."""
    path = []
    for level in reversed(range(levels)):
        children = records[top]
        digit = rank // BRANCHES ** level % BRANCHES
        path.append(("".join(children[:digit]), "".join(children[digit + 1:])))
        top = children[digit]
    return path[::-1]


def _bundle(members: pa.Array, levels: pa.Array) -> pa.Array:
    out = []
    for digests, height in zip(members.to_pylist(), levels.to_pylist()):
        top, records = records_above(digests, height)
        out.append({"top": top, "records": [{"digest": d, "children": c} for d, c in records.items()]})
    text = pa.string()
    return pa.array(out, pa.struct([("top", text), ("records", pa.list_(pa.struct(
        [("digest", text), ("children", pa.list_(text))])))]))


def _paths(tops: pa.Array, records: pa.Array, counts: pa.Array) -> pa.Array:
    out = []
    for top, rows, n in zip(tops.to_pylist(), records.to_pylist(), counts.to_pylist()):
        known = {r["digest"]: r["children"] for r in rows}
        levels, at = 0, top
        while at in known:
            at, levels = known[at][0], levels + 1
        out.append([[{"before": b, "after": a} for b, a in siblings(known, top, rank, levels)] for rank in range(n)])
    step = pa.struct([("before", pa.string()), ("after", pa.string())])
    return pa.array(out, pa.list_(pa.list_(step)))


def bundles(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """Bundles over ``tree, place, of, digest, row``, one table per pass from the leaves up; the last has one per tree."""
    held = BRANCHES ** levels
    # A tree that fits into one bundle ends with it, however few levels it has.
    height = F.when(F.col("of") > held, levels)
    bundle = F.arrow_udf(_bundle, f"top string, records {RECORDS}")
    most = nodes.agg(F.max("of")).first()[0] or 0
    passes = []
    while True:
        grouped = nodes.groupBy("tree", F.expr(f"place div {held}").alias("place"), "of").agg(
            F.array_sort(F.collect_list(F.struct("place", "digest", "row"))).alias("members"))
        built = grouped.withColumn("bundle", bundle(F.col("members.digest"), height))
        done = landed(built.select("tree", "place", "of", "bundle.*", "members"), "manifest")
        passes.append(done)
        if most <= held:
            return passes
        most = -(-most // held)
        nodes = done.select("tree", "place", F.expr(f"(of + {held - 1}) div {held}").alias("of"),
                            F.col("top").alias("digest"), F.lit(None).cast("string").alias("row"))


def descended(passes: list[DataFrame], roots: DataFrame) -> DataFrame:
    """``tree, top, proof, row`` of every leaf; ``roots`` holds each tree's own proof as ``tree, above``."""
    paths = F.arrow_udf(_paths, f"array<{PROOF}>")
    requests = roots.select("tree", F.lit(0).cast("long").alias("place"), "above")
    for done in reversed(passes):
        found = done.join(requests, ["tree", "place"]).withColumn("paths", paths("top", "records", F.size("members")))
        each = found.select("tree", "above", F.explode(F.arrays_zip("members", "paths")).alias("m"))
        requests = each.select("tree", F.col("m.members.place").alias("place"), F.col("m.members.row").alias("row"),
                               F.concat("m.paths", "above").alias("above"))
    return requests.select("tree", F.col("above").alias("proof"), "row")


def proofs(leaves: DataFrame, digest: str = "leaf", group: str = "source", key: str = "doc_id",
           levels: int = LEVELS) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``proof``, lowest level first.

    ``leaves`` holds one row per document with its ``digest``; other columns
    come back as they are. Rows of a group are ordered by ``key``, nulls first,
    and rows that share a key by digest. Rows without a group form the first
    group. An empty table has no root and gives no rows.
    """
    row = F.struct(*[c for c in leaves.columns if c not in ("subroot", "root", "proof")])
    nodes = landed(leaves.select(F.col(group).alias("group"), F.col(key).alias("key"), F.col(digest).alias("digest"),
                                 row.alias("row")), "manifest")
    tree = F.struct("group").alias("tree")
    lower = bundles(ranked(nodes, "group", ["key", "digest"]).select(tree, "place", "of", "digest", "row"), levels)
    tops = lower[-1].select(F.col("tree.group").alias("group"), F.col("top").alias("digest"))
    upper = bundles(ranked(tops, None, ["group"]).select(
        F.struct(F.lit(0)).alias("tree"), "place", "of", "digest", F.struct("group", "digest").alias("row")), levels)
    start = upper[-1].select("tree", F.lit(None).cast(PROOF).alias("above"), F.col("top").alias("root"))
    found = descended(upper, start.withColumn("above", F.array().cast(PROOF)))
    groups = found.join(start.select("tree", "root"), "tree").select(
        F.struct(F.col("row.group").alias("group")).alias("tree"), F.col("row.digest").alias("subroot"), "root",
        F.col("proof").alias("above"))
    groups = landed(groups, "manifest")
    return descended(lower, groups).join(groups.drop("above"), "tree").select("row.*", "subroot", "root", "proof")


def folded(leaf: str | Column, proof: str | Column = "proof") -> Column:
    """The root that a leaf digest and a proof lead to."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda digest, side: F.sha2(F.concat(side["before"], digest, side["after"]), 256))
