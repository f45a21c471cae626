"""Benchmark items in documents: whole, reordered and changed ones are found, clean documents are not."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest

from costscope.llm import decontamination as d

RND = random.Random(8)
WORDS = [f"w{i}" for i in range(300)]
ITEM = [RND.choice(WORDS) for _ in range(60)]
OTHER = [RND.choice(WORDS) for _ in range(400)]
CHANGED = ITEM[:20] + ["changed"] + ITEM[21:40] + ["too"] + ITEM[41:]
TEXTS = {
    "whole": (OTHER[:50] + ITEM + OTHER[50:], 1.0),
    "alone": (ITEM, 1.0),
    "twice": (ITEM + ITEM, 1.0),
    "other order": (ITEM[40:] + OTHER[:30] + ITEM[:20] + OTHER[30:60] + ITEM[20:40], 1.0),
    "two words changed": (CHANGED, 58 / 60),
    "half": (OTHER + ITEM[:30], 0.5),
    "clean": (OTHER, None),
    "single words": ([w for pair in zip(ITEM, OTHER) for w in pair], None),
}


def plain_tiles(doc, item, least):
    """Greedy string tiling that tries every pair of places each time."""
    marks, out = [[False] * len(doc), [False] * len(item)], []
    while True:
        best = (0, 0, 0)
        for a in range(len(doc)):
            for b in range(len(item)):
                n = 0
                while a + n < len(doc) and b + n < len(item) and doc[a + n] == item[b + n] \
                        and not marks[0][a + n] and not marks[1][b + n]:
                    n += 1
                best = (a, b, n) if n > best[2] else best
        if best[2] < least:
            return out
        out.append(best)
        for side, at in zip(marks, best):
            side[at:at + best[2]] = [True] * best[2]


def test_tiles_equal_plain_greedy_tiling():
    for _ in range(200):
        most, least = RND.choice([1, 2, 3, 9]), RND.choice([1, 2, 5])
        doc, item = ([RND.randint(1, most) for _ in range(RND.randint(0, n))] for n in (35, 20))
        assert d.tiles(np.array(doc, np.uint64), np.array(item, np.uint64), least) == plain_tiles(doc, item, least)


def test_one_word_repeated_needs_little_memory():
    tracemalloc.start()
    assert d.tiles(np.full(20_000, 7, np.uint64), np.full(1000, 7, np.uint64)) == [(0, 0, 1000)]
    assert tracemalloc.get_traced_memory()[1] < 10_000_000
    tracemalloc.stop()


def test_share_under_tiles(spark):
    docs = spark.createDataFrame([(i, ", ".join(t).upper() + "!") for i, (t, _) in enumerate(TEXTS.values())], "doc_id long, text string")
    items = spark.createDataFrame([(5, " ".join(ITEM))], "item_id long, text string")
    got = {r.doc_id: r.coverage for r in d.contaminated(docs, items, coverage=0.1).collect()}
    assert got == {i: pytest.approx(share) for i, (_, share) in enumerate(TEXTS.values()) if share}


def test_short_items_and_scripts_without_spaces(spark):
    docs = spark.createDataFrame([(1, "So, what is LOVE? Nobody knows."), (2, "What love is, who knows."), (3, "有人问：天空为什么是蓝色的？没人知道。"),
                                  (4, "天空不是蓝色的。"), (5, "ทำไมท้องฟ้าจึงเป็นสีฟ้า")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "What is love?"), (2, "天空为什么是蓝色的"), (3, "ท้องฟ้าจึงเป็น"), (4, "?!")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in d.contaminated(docs, items).collect()) == [(1, 1), (3, 2), (5, 3)]


def test_tables_with_odd_rows(spark):
    rows = [(i, " ".join(t), "en") for i, (t, _) in enumerate(TEXTS.values())] + \
        [(50, None, None), (51, "", "en"), (None, " ".join(ITEM), "en"), (52, "w1 " * 40_000, "en"), (0, "clean", "en"), (0, "clean", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, coverage string")
    items = spark.createDataFrame([(5, " ".join(ITEM)), (6, None), (7, "too short"), (8, " ".join(ITEM)), (None, "w1 " * 1000)],
                                  "item_id long, text string")
    got = d.contaminated(docs, items).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, -1 if r.item_id is None else r.item_id) for r in got) == \
        sorted([(i, k) for i in (-1, 0, 1, 2, 3, 4) for k in (5, 8)] + [(52, -1)])
    kept = d.without_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 0, 5, 6, 7, 50, 51]
    assert d.contaminated(docs.limit(0), items).collect() == []
    assert d.contaminated(docs, items.limit(0)).collect() == []
