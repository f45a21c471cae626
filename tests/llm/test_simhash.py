"""Fingerprints against a plain reading of their definition; groups against all pairs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from costscope.llm import simhash

DOCS = "doc_id long, text string, lang string"


def plain(spark, text):
    """The fingerprint by its definition, with the hash function of Spark SQL."""
    words = [w for w in text.translate({i: " " for i in range(9, 14)}).split(" ") if w]
    words = ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in words]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    if not shingles:
        return 0
    hashes = [r.h % 2**64 for r in spark.createDataFrame([(s,) for s in shingles], "s string")
              .select(F.xxhash64("s").alias("h")).collect()]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", " \t\n", "One", "one Two", "a b c", "a b c a b c a b c", "ÄÖ x É\x0by Z q",
                                  "The quick brown fox\njumps over the lazy dog  the end " * 5])
def test_fingerprint_follows_its_definition(spark, text):
    assert simhash.fingerprint(text) == plain(spark, text)


@pytest.mark.parametrize("bits, crowded", [(2, 1), (2, 200), (0, 1), (1, 1), (3, 1), (7, 1)])
def test_links_connect_exactly_what_all_pairs_connect(spark, bits, crowded):
    rnd = random.Random(3)
    base = [rnd.getrandbits(64) for _ in range(6)]
    fps = {b for b in base} | {b ^ (1 << rnd.randrange(64)) ^ (1 << rnd.randrange(64)) ^ (1 << rnd.randrange(64))
                               for b in base for _ in range(30)} | {0, 1, 2**64 - 1, 2**63}
    signed = [f - 2**64 if f >= 2**63 else f for f in fps]
    links = simhash.close_fingerprints(spark.createDataFrame([(f,) for f in signed], "fp long"), bits, crowded).collect()
    assert all(((r.a ^ r.b) & (2**64 - 1)).bit_count() <= bits for r in links)

    def groups(pairs):
        label = {f: f for f in signed}
        for _ in signed:
            before = dict(label)
            for a, b in pairs:
                label[a] = label[b] = min(label[a], label[b])
            if label == before:
                return label
        return label

    wanted = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= bits]
    assert groups([(r.a, r.b) for r in links]) == groups(wanted)


def test_groups_of_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, text, "en"), (3, text.upper(), None), (9, text + " more", "en"), (4, None, None), (2, "  ", "en"),
            (7, "something else entirely here", "en"), (8, "x" * 200_000, "en")]
    out = {r.doc_id: r for r in simhash.near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()}
    assert len(out) == len(rows)
    assert out[5].component_id == out[3].component_id == 3
    assert out[4].component_id == out[2].component_id == 2 and out[4].fingerprint == "0" * 16
    assert out[7].component_id == 7 and out[8].component_id == 8
    again = [(5, text, "en"), (7, "something else entirely here", "en"), (None, text, "en"), (None, "no id", "en"), (None, "no id", "fr")]
    kept = simhash.one_per_group(spark.createDataFrame(rows + again, DOCS)).collect()
    assert sorted((r.doc_id or 0, (r.text or "")[:5]) for r in kept) == [
        (0, "no id"), (2, "  "), (3, "WORD0"), (7, "somet"), (8, "xxxxx"), (9, "word0")]


def test_no_documents(spark):
    assert simhash.near_duplicate_groups(spark.createDataFrame([], DOCS)).collect() == []
