"""Packing: whole documents come back, sequences have no gaps, and small cases are optimal."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from costscope.llm import packing

TEXTS = ["", None, "Hello  world\n\n and 's so on. " * 40, "word", "word", "a\x1cb \x1d c", "x <|endoftext|> y",
         "tab\t\tspace   é ü 漢字 !?", " ".join(f"w{i}" for i in range(3000)), "  ends in space  ", "z" * 30_000]


def fewest(lengths, capacity):
    """The optimal number of bins, by trying all ways."""
    best = [len(lengths)]

    def place(i, bins):
        if len(bins) >= best[0]:
            return
        if i == len(lengths):
            best[0] = len(bins)
            return
        for k in range(len(bins)):
            if bins[k] + lengths[i] <= capacity:
                place(i + 1, [*bins[:k], bins[k] + lengths[i], *bins[k + 1:]])
        place(i + 1, [*bins, lengths[i]])

    place(0, [])
    return best[0]


def test_ids_are_those_of_the_tokenizer(tmp_path):
    whole = Tokenizer.from_file(packing.default_tokenizer())
    copy = tmp_path / "tokenizer.json"  # without a rank file beside it
    copy.write_bytes(open(packing.default_tokenizer(), "rb").read())
    for ids in (packing.TokenIds(packing.default_tokenizer()), packing.TokenIds(str(copy))):
        for text in TEXTS:
            assert np.frombuffer(ids.of(text or ""), "<u4").tolist() == \
                whole.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("seed", range(25))
def test_plan_is_valid_and_keeps_the_bound_of_best_fit_decreasing(seed):
    rnd = random.Random(seed)
    lengths = sorted((rnd.randint(1, 20) for _ in range(9)), reverse=True)
    rows = packing.layout(Counter(lengths), 20)
    fill = defaultdict(list)
    for w, first, last, sequence, place in rows:
        for k in range(last - first + 1):
            fill[sequence + k].append((place, w))
    for members in fill.values():
        members.sort()
        assert [p for p, _ in members] == [sum(w for _, w in members[:i]) for i in range(len(members))]
        assert sum(w for _, w in members) <= 20
    assert Counter(w for m in fill.values() for _, w in m) == Counter(lengths)
    assert 9 * len(fill) <= 11 * fewest(lengths, 20) + 6


def test_reduction_keeps_the_optimum():
    for seed in range(60):
        rnd = random.Random(seed)
        lengths = sorted((rnd.randint(1, 12) for _ in range(8)), reverse=True)
        left = Counter(lengths)
        fixed = packing.reduce_by_dominance(left, 12)
        assert sum(n for _, n in fixed) + fewest(sorted(left.elements(), reverse=True), 12) == fewest(lengths, 12)


def test_documents_come_back_whole(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, length string")
    rows = packing.packed(docs, packing.default_tokenizer()).collect()
    ids = packing.TokenIds(packing.default_tokenizer())
    for i, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        raw = ids.of(text or "") + np.array([2], "<u4").tobytes()
        assert [r.piece for r in own] == list(range(len(own)))
        assert sum(r.length for r in own) == len(raw) // 4
        assert all(r.ids_crc32 == zlib.crc32(raw[4 * r.start:4 * (r.start + r.length)]) for r in own)
        assert all(r.length == 1024 for r in own[1:])
    place = defaultdict(list)
    for r in rows:
        place[r.sequence_id].append((r.offset, r.length))
    for members in place.values():
        end = 0
        for offset, length in sorted(members):
            assert offset == end
            end += length
        assert end <= 1024


def test_no_documents(spark):
    assert packing.packed(spark.createDataFrame([], "doc_id long, text string"),
                          packing.default_tokenizer()).collect() == []
