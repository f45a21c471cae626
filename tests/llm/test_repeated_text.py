"""Removal of repeated passages against a direct reading of its definition."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from costscope.llm import repeated_text

SCHEMA = "doc_id long, text string, start string"


def plain(rows, length):
    """Every string looked up among all earlier ones."""
    seen, out = set(), {}
    for doc_id, text, _ in sorted(rows, key=lambda r: r[0]):
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for i in range(len(raw) - length + 1):
            if raw[i:i + length] in seen:
                gone[i:i + length] = [True] * length
            seen.add(raw[i:i + length])
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id] = (len(raw), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def corpus():
    rnd = random.Random(4)

    def text(n):
        return " ".join(rnd.choice(["alpha", "beta", "gämma", "delta", "漢字", "eps", "zeta\n"]) for _ in range(n))

    passage, long = text(40), text(500)
    rows = [(i, text(rnd.randint(0, 60)) + passage[rnd.randint(0, 30):] + text(rnd.randint(0, 60)), "x")
            for i in range(30)]
    rows += [(100 + i, long[i * 7:len(long) - i * 11], "x") for i in range(6)]
    rows += [(200, "ab" * 700, "x"), (201, "b" + "ab" * 90, "x"), (202, None, None), (203, "", "x"), (204, "short", "x"),
             (205, long, "x"), (206, long, "x"), (207, "a" * 99, "x"), (208, "a" * 100, "x"), (209, "a" * 101, "x"),
             (210, "\0" * 250, "x")]
    # Repeats with a short period, cut by other text on both sides.
    rows += [(300 + i, text(i % 7) + text(2)[:9 + i % 5] * (9 + i % 9) + text(i % 11), "x") for i in range(60)]
    rnd.shuffle(rows)
    return rows


@pytest.mark.parametrize("crowd", [0, 2000])
def test_removal_matches_the_definition(spark, crowd, monkeypatch):
    rows = corpus()
    whole = repeated_text.repeated_stretches
    monkeypatch.setattr(repeated_text, "repeated_stretches", lambda d, n: whole(d, n, crowd, 50))
    got = repeated_text.without_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == plain(rows, 100)
    assert len(got) == len(rows)
    kept = {r.doc_id: r.kept_text for r in got}
    assert kept[204] == "short" and kept[202] == "" and kept[209] == "" and kept[207] == "a" * 99


def test_backward_extension_finds_all_repeats():
    texts = [np.frombuffer(t, np.uint8) for t in (b"abracadabra", b"cadabra", b"aaaaaa", b"", b"x\x00\xffx\x00\xff")]
    joined = b"\n".join(t.tobytes() for t in texts) + b"\n"
    for length in range(1, 8):
        at, group = repeated_text.repeated_strings(texts, length)
        found = {}
        for a, g in zip(at.tolist(), group.tolist()):
            found.setdefault(g, set()).add(a)
        wanted = {}
        for i in range(len(joined) - length + 1):
            if b"\n" not in joined[i:i + length]:
                wanted.setdefault(joined[i:i + length], set()).add(i)
        assert sorted(map(sorted, found.values())) == sorted(sorted(v) for v in wanted.values() if len(v) > 1)


def test_no_documents(spark):
    assert repeated_text.without_repeats(spark.createDataFrame([], SCHEMA)).collect() == []


def test_only_stretches_that_may_repeat_are_searched():
    draw = np.random.default_rng(4)
    shared = draw.integers(0, 256, 130, np.uint8)
    texts = [np.concatenate([draw.integers(0, 256, n, np.uint8), shared[a:b], draw.integers(0, 256, 300, np.uint8)])
             for n, a, b in ((0, 0, 130), (170, 0, 130), (40, 10, 115), (200, 0, 99))]
    text, start, found = repeated_text.candidates(texts, 100, repeated_text.Digests())
    assert list(zip(text, start)) == [(0, 0), (1, 170), (2, 40)]
    assert [bytes(f) for f in found] == [bytes(shared), bytes(shared), bytes(shared[10:115])]
    alone = repeated_text.candidates(texts[2:], 100, repeated_text.Digests())
    assert [len(part) for part in alone] == [0, 0, 0]
