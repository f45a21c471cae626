"""Dataset manifests against a plain tree over sorted lists."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from costscope.llm import manifest

SCHEMA = "doc_id long, source string, text string, root string"


def plain_root(level: list[str]) -> str:
    while len(level) > 1:
        level = [sha256("".join(level[i:i + 3]).encode()).hexdigest() for i in range(0, len(level), 3)]
    return level[0]


def leaves(df):
    return df.withColumn("leaf", manifest.digest_of("doc_id", "text"))


@pytest.mark.parametrize("levels", [6, 1])  # with one level per bundle, every tree takes several passes
def test_every_proof_leads_to_the_plain_root(spark, levels):
    rows = [(i, "big" if i % 3 else None, "é\n" * (i % 5), "kept") for i in range(41)]
    rows += [(100, "one", None, None), (None, "two", "x" * 100_000, None), (7, "two", "", None), (7, "two", "", None)]
    found = leaves(spark.createDataFrame(rows, SCHEMA))
    got = manifest.proofs(found.withColumn("other", manifest.digest_of("doc_id", F.lit("changed"))), levels=levels) \
        .withColumn("folded", manifest.folded("leaf")).withColumn("wrong", manifest.folded("other")).collect()
    assert len(got) == len(rows)
    by_source: dict = {}
    for r in sorted(found.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0)):
        by_source.setdefault(r.source, []).append(r.leaf)
    subroots = {s: plain_root(digests) for s, digests in by_source.items()}
    root = plain_root([subroots[s] for s in sorted(subroots, key=lambda s: (s is not None, s or ""))])
    for r in got:
        assert (r.subroot, r.root, r.folded) == (subroots[r.source], root, root)
        assert r.wrong != root


def test_values_cannot_be_mistaken_for_each_other(spark):
    rows = [("ab", "c"), ("a", "bc"), (None, "-"), ("-", None), ("", None), ("1:a", ""), ("é", "")]
    digests = spark.createDataFrame(rows, "a string, b string").select(manifest.digest_of("a", "b")).collect()
    assert len(set(digests)) == len(rows)
    assert digests[6][0] == sha256("2:é0:".encode()).hexdigest()


def test_single_leaf_and_no_leaves(spark):
    one = manifest.proofs(leaves(spark.createDataFrame([(1, "s", "t", None)], SCHEMA))).first()
    assert one.leaf == one.subroot == one.root and one.proof == []
    assert manifest.proofs(leaves(spark.createDataFrame([], SCHEMA))).count() == 0
