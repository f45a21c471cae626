"""Shards: sizes, slots and the mixture of sources in each."""

from __future__ import annotations

from collections import Counter

import pytest

from costscope.llm import sharding

SCHEMA = "doc_id long, source string, text string, place string, slot string"


@pytest.mark.parametrize("shards", [1, 4, 7])
def test_every_shard_holds_the_mixture(spark, shards):
    sources = ["hot"] * 300 + ["b"] * 61 + [None] * 40 + ["rare"]
    rows = [(i, s, "t" * (i % 3) or None, "mine", "old") for i, s in enumerate(sources)]
    got = sharding.interleaved(spark.createDataFrame(rows, SCHEMA), shards).collect()
    assert sorted((r.doc_id, r.source, r.text, r.place) for r in got) == [r[:4] for r in rows]
    sizes = Counter(r.shard for r in got)
    assert set(sizes) == set(range(shards)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(n))
    for source, n in Counter(sources).items():
        held = Counter(r.shard for r in got if r.source == source)
        assert all(abs(held[shard] - n * sizes[shard] / len(rows)) < 2 for shard in sizes), source


def test_repeated_rows_missing_ids_and_few_rows(spark):
    rows = [(1, "a", "x", None, None)] * 5 + [(None, None, "y", None, None)] * 3
    got = sharding.interleaved(spark.createDataFrame(rows, SCHEMA), 3).collect()
    assert Counter(r.text for r in got) == {"x": 5, "y": 3}
    assert sorted(Counter(r.shard for r in got).values()) == [2, 3, 3]
    assert sharding.interleaved(spark.createDataFrame(rows[:2], SCHEMA), 16).select("shard").distinct().count() == 2
    assert sharding.interleaved(spark.createDataFrame([], SCHEMA)).count() == 0


def test_the_seed_decides_the_order_and_files_keep_it(spark, tmp_path):
    rows = spark.range(200).selectExpr("id as doc_id", "'s' as source", "repeat('long ', 1000) as text")

    def places(seed):
        return {r.doc_id: (r.shard, r.slot) for r in sharding.interleaved(rows, 2, seed).collect()}

    assert places(1) == places(1) != places(2)
    sharding.write_shards(sharding.interleaved(rows, 2, 1), str(tmp_path / "out"))
    first = spark.read.parquet(str(tmp_path / "out/shard=0")).collect()
    assert {r.doc_id: (0, r.slot) for r in first} == {d: p for d, p in places(1).items() if p[0] == 0}
