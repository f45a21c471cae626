"""Removing long passages that the corpus already holds, exactly and to the byte.

A byte goes if it lies in a string of ``length`` bytes that also starts earlier
in the corpus. The corpus is never sorted as a whole. Every string of that
length is filed under its anchor, the ``GRAM``-byte piece with the smallest
hash, so equal strings are filed together:

1. Neighbouring strings with one anchor form a fragment. Fragments whose anchor
   occurs once in the corpus cannot repeat and go no further.
2. Of equal fragments, all but the first are repeats from end to end.
3. Different fragments with one anchor may still share strings. They are joined
   to texts of bounded size, and each text's Burrows-Wheeler transform is
   searched by backward extension: intervals of suffixes with a common prefix
   of 1, 2, 3 ... bytes, dropped once one suffix is left, up to ``length``.
   What is left then are the repeated strings.

An anchor with very many different fragments (text around a passage that half
of the documents quote) would make such a text too large. Its strings are
compared by two 64-bit hashes in a Spark aggregate instead, which spreads them
over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costscope.llm.tables import read
from costscope.operators.linked import landed

GRAM = 32
#: Longest fragment in strings; longer stretches with one anchor are split.
MOST_STRINGS = 256
_RANDOM = np.random.default_rng(0x5EED)
_BYTE_VALUES = _RANDOM.integers(0, 2**64, (3, 256), np.uint64)
_LEVELS = _RANDOM.integers(0, 2**63, 8, np.uint64) * np.uint64(2) + np.uint64(1)
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The smallest or largest of every ``width`` neighbours."""
    span, h = 1, values
    while span * 2 <= width:
        h = best(h[:-span], h[span:])
        span *= 2
    return best(h[:len(h) - (width - span)], h[width - span:])


def anchors(raw: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the anchor of each string of ``length`` bytes in ``raw``, and of each place that is one."""
    if len(raw) < length:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    h, span = _BYTE_VALUES[0][raw], 1
    for factor in _LEVELS[:GRAM.bit_length() - 1]:
        h = h[:-span] * factor + h[span:]
        span *= 2
    h ^= h >> np.uint64(29)
    h *= _LEVELS[7]
    width = length - GRAM + 1
    found = _sliding(h, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    return found, h[h == _sliding(np.concatenate([edge, found, edge]), width, np.maximum)]


class Digests:
    """64-bit hashes of any stretches of a text, from running sums of its bytes."""

    def __init__(self):
        self.powers = [np.ones(1, np.uint64)] * 4

    def _up_to(self, n: int) -> None:
        if len(self.powers[0]) <= n:
            bases = [*_BASES, *(pow(b, -1, 2**64) for b in _BASES)]
            self.powers = [np.cumprod(np.append(np.uint64(1), np.full(2 * n, b, np.uint64))) for b in bases]

    def of(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, which: int = 0) -> np.ndarray:
        self._up_to(len(raw))
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[1 + which][raw] * self.powers[which][:len(raw)], out=sums[1:])
        return (sums[ends] - sums[starts]) * self.powers[2 + which][starts]


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def fragments(documents: DataFrame, length: int) -> DataFrame:
    """``anchor, digest, doc_id, start, strings, again``: all strings of the corpus as stretches with one anchor.

    ``again`` says that the anchor lies at several places of the document, so
    that even one stretch may hold a string twice.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = Digests()
        for batch in batches:
            parts = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                raw = np.frombuffer(_bytes(text.as_py()), np.uint8)
                found, places = anchors(raw, length)
                if not len(found) or doc_id is None:
                    continue
                cuts = np.concatenate([[0], np.flatnonzero(found[1:] != found[:-1]) + 1, [len(found)]])
                if np.diff(cuts).max() > MOST_STRINGS:
                    cuts = np.concatenate([np.arange(a, b, MOST_STRINGS) for a, b in zip(cuts, cuts[1:])] + [cuts[-1:]])
                starts, ends = cuts[:-1], cuts[1:]
                values, times = np.unique(places, return_counts=True)
                again = times[np.searchsorted(values, found[starts])] > 1
                parts.append((found[starts].view(np.int64), digests.of(raw, starts, ends + length - 1).view(np.int64),
                              np.full(len(starts), doc_id), starts.astype(np.int32), (ends - starts).astype(np.int32),
                              again))
            for at in range(0, len(parts), 500):
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts[at:at + 500])],
                                                 ["anchor", "digest", "doc_id", "start", "strings", "again"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "anchor long, digest long, doc_id long, start int, strings int, again boolean")


def suffix_order(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and each suffix's place in it, by doubling; the suffixes must end up different."""
    n, bits = len(symbols), int(symbols.max() + 1).bit_length()
    key, span = symbols.astype(np.int64) + 1, 1
    while (span + 1) * bits < 63 and span < n:  # as many symbols as one number holds
        key <<= bits
        key[:n - span] |= symbols[span:] + 1
        span += 1
    while True:
        order = np.argsort(key)
        in_order = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.append(False, in_order[1:] != in_order[:-1]))
        if rank[order[-1]] == n - 1:
            return order, rank
        key = rank * (n + 1)
        key[:n - span] += rank[span:] + 1
        span *= 2


def repeated_strings(texts: list[np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (in the texts joined with one mark after each) of all strings that occur twice, and their group."""
    joined = np.concatenate([np.append(t.astype(np.int64) + len(texts), i) for i, t in enumerate(texts)])
    order, rank = suffix_order(joined)
    before = (joined[order - 1] - len(texts)).astype(np.uint8)  # the Burrows-Wheeler transform
    longer = rank[order - 1].astype(np.int32)                   # where the suffix with that byte in front stands
    # Strings grow towards the front. Those that start here have room for full length, so they never meet a mark.
    ends = np.concatenate([np.arange(len(t) + 1) >= length - 1 for t in texts])
    at = np.flatnonzero(ends[order] & (joined[order] >= len(texts))).astype(np.int32)
    group = joined[order[at]]
    for size in range(1, length + 1):
        if not len(at):
            break
        new = np.ones(len(at) + 1, bool)
        if size == 1:
            new[1:-1] = group[1:] != group[:-1]
        else:
            # Extend every string by the byte before it. Suffixes keep their order among those with the same byte.
            byte = before[at]
            by_byte = np.argsort(byte, kind="stable")
            byte, group, at = byte[by_byte], group[by_byte], longer[at[by_byte]]
            new[1:-1] = (byte[1:] != byte[:-1]) | (group[1:] != group[:-1])
        group = np.cumsum(new[:-1], dtype=np.int32)
        alone = new[:-1] & new[1:]
        if alone.any():
            at, group = at[~alone], group[~alone]
    return order[at], group


def _runs(doc_id: np.ndarray, start: np.ndarray) -> pa.Table:
    """Starts of repeated strings as stretches of neighbours."""
    order = np.lexsort((start, doc_id))
    doc_id, start = doc_id[order], start[order]
    first = np.append(np.ones(min(1, len(start)), bool), (doc_id[1:] != doc_id[:-1]) | (start[1:] > start[:-1] + 1))
    begin = np.flatnonzero(first)
    last = np.append(begin[1:], len(start)) - 1
    return pa.table({"doc_id": pa.array(doc_id[begin], pa.int64()), "start": pa.array(start[begin], pa.int32()),
                     "strings": pa.array((start[last] - start[begin] + 1) if len(begin) else [], pa.int32())})


def candidates(texts: list[np.ndarray], length: int, digests: Digests) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The stretches of ``texts`` in which a string can occur twice: index of the text, start in it, and bytes.

    Equal strings have equal digests, so none is lost. Each text has ``length`` bytes or more.
    """
    raw = np.concatenate(texts)
    ends = np.cumsum([len(t) for t in texts])
    begins = np.append(0, ends[:-1])
    inside = np.ones(len(raw) + 1, bool)
    for k in range(length - 1):  # strings that would run into the next text
        inside[ends - 1 - k] = False
    at = np.flatnonzero(inside[:-1])
    found = digests.of(raw, at, at + length)
    order = np.argsort(found)
    found = found[order]
    equal = np.flatnonzero(found[1:] == found[:-1])
    several = np.zeros(len(raw) + 1, bool)
    several[at[order[equal]]] = several[at[order[equal + 1]]] = True
    edges = np.flatnonzero(np.diff(several, prepend=False))
    first, last = edges[::2], edges[1::2]
    text = np.searchsorted(begins, first, "right") - 1
    return text, first - begins[text], [raw[a:b + length - 1] for a, b in zip(first, last)]


def _search(length: int) -> Callable[[pa.Table], pa.Table]:
    digests = Digests()

    def run(table: pa.Table) -> pa.Table:
        doc, start = table["doc_id"].to_numpy(), table["start"].to_numpy().astype(np.int64)
        text, shift, texts = candidates([np.frombuffer(b, np.uint8) for b in table["content"].to_pylist()], length, digests)
        if not texts:
            return _runs(doc[:0], start[:0])
        doc, start = doc[text], start[text] + shift
        begins = np.cumsum([0] + [len(t) + 1 for t in texts])
        at, group = repeated_strings(texts, length)
        text = np.searchsorted(begins, at, "right") - 1
        doc, start = doc[text], start[text] + at - begins[text]
        order = np.lexsort((start, doc, group))
        doc, start, group = doc[order], start[order], group[order]
        lead = np.append(np.ones(min(1, len(group)), bool), group[1:] != group[:-1])
        leader = np.flatnonzero(lead)[np.cumsum(lead) - 1] if len(group) else np.empty(0, int)
        later = (doc != doc[leader]) | (start != start[leader])
        return _runs(doc[later], start[later])

    return run


def _string_hashes(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = Digests()
        for batch in batches:
            parts = []
            for doc, start, content in zip(*(batch[c].to_pylist() for c in ("doc_id", "start", "content"))):
                raw = np.frombuffer(content, np.uint8)
                begin = np.arange(len(raw) - length + 1)
                parts.append((digests.of(raw, begin, begin + length).view(np.int64),
                              digests.of(raw, begin, begin + length, 1).view(np.int64),
                              np.full(len(begin), doc), (start + begin).astype(np.int32)))
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)],
                                                 ["h1", "h2", "doc_id", "start"])

    return run


def _with_texts(documents: DataFrame, per_document: DataFrame, how: str) -> DataFrame:
    """Join on ``doc_id`` with each text as compressed bytes in ``packed``, which halves what is shuffled."""
    @F.pandas_udf("binary")
    def pack(texts: pd.Series) -> pd.Series:
        squeeze = zstandard.ZstdCompressor(level=3).compress
        return pd.Series([squeeze(_bytes(t)) for t in texts], dtype=object)

    return documents.select("doc_id", pack("text").alias("packed")).join(per_document, "doc_id", how)


def _contents(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            rows = []
            for doc, packed, wanted in zip(*(batch[c].to_pylist() for c in ("doc_id", "packed", "wanted"))):
                raw = expand(packed)
                rows += [(w["anchor"], w["crowded"], doc, w["start"], raw[w["start"]:w["start"] + w["strings"] + length - 1])
                         for w in wanted]
            for at in range(0, len(rows), 20_000):
                columns = zip(*rows[at:at + 20_000])
                kinds = (pa.int64(), pa.bool_(), pa.int64(), pa.int32(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 ["anchor", "crowded", "doc_id", "start", "content"])

    return run


def repeated_stretches(documents: DataFrame, length: int = 100, crowd: int = 2000, task_fragments: int = 4000) -> DataFrame:
    """``doc_id, start, strings``: at each of ``strings`` places from ``start`` on, a repeated string starts.

    ``crowd`` is the number of different fragments from which an anchor's
    strings are compared by hash; ``task_fragments`` is about how many
    fragments are searched as one text. Neither changes the result.
    """
    if length <= GRAM:
        raise ValueError(f"length must be over {GRAM}")
    found = fragments(documents, length)
    twice = found.groupBy("anchor").agg(F.sum(F.when(F.col("again"), 2).otherwise(1)).alias("n")) \
        .where("n > 1").select("anchor")
    shared = landed(found.join(twice, "anchor", "left_semi"), "repeated")
    same = ["anchor", "digest", "strings"]
    firsts = landed(shared.groupBy(*same).agg(
        F.min(F.struct("doc_id", "start")).alias("first"), F.max("again").alias("again")), "repeated")
    later = shared.join(firsts, same).where(F.struct("doc_id", "start") != F.col("first")) \
        .select("doc_id", "start", "strings")

    variants = firsts.groupBy("anchor").agg(F.count("*").alias("variants"), F.max("again").alias("again")) \
        .where((F.col("variants") > 1) | F.col("again")).drop("again")
    wanted = firsts.join(variants, "anchor").select("first.doc_id", F.struct(
        "anchor", "first.start", "strings", (F.col("variants") > crowd).alias("crowded")).alias("w")) \
        .groupBy("doc_id").agg(F.collect_list("w").alias("wanted"))
    parts = landed(_with_texts(documents, wanted, "inner").mapInArrow(
        _contents(length), "anchor long, crowded boolean, doc_id long, start int, content binary"), "repeated")

    stretch = "doc_id long, start int, strings int"
    few = parts.where("not crowded")
    groups = few.count() // task_fragments + 1
    searched = few.select(F.pmod(F.xxhash64("anchor"), F.lit(groups)).alias("task"), "doc_id", "start", "content") \
        .groupBy("task").applyInArrow(_search(length), stretch)

    strings = parts.where("crowded").select("doc_id", "start", "content") \
        .mapInArrow(_string_hashes(length), "h1 long, h2 long, doc_id long, start int")
    lead = strings.groupBy("h1", "h2").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n")) \
        .where("n > 1")
    hashed = strings.join(lead, ["h1", "h2"]).where(F.struct("doc_id", "start") != F.col("first")) \
        .select("doc_id", "start", F.lit(1).alias("strings"))
    return later.unionByName(searched).unionByName(hashed)


def _cut(length: int, texts: bool) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        expand = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            rows = []
            for packed, starts, strings in zip(batch["packed"], batch["starts"], batch["strings"]):
                raw = np.frombuffer(expand(packed), np.uint8)
                gone = np.zeros(len(raw), bool)
                if starts is not None and len(starts):
                    steps = np.zeros(len(raw) + 1, np.int64)
                    np.add.at(steps, np.minimum(starts, len(raw)), 1)
                    np.add.at(steps, np.minimum(np.asarray(starts) + strings + length - 1, len(raw)), -1)
                    gone = np.cumsum(steps[:-1]) > 0
                spans = int(gone[:1].sum()) + int((gone[1:] & ~gone[:-1]).sum())
                kept = raw[~gone].tobytes()
                rows.append((len(raw), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(),
                             kept.decode("utf-8", "ignore") if texts else None))
            out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])
            if not texts:
                out = out.drop(columns="kept_text")
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    return run


def without_repeats(documents: DataFrame, length: int = 100, texts: bool = True) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` and, with ``texts``, ``kept_text`` of every document.

    A byte of the UTF-8 text is removed if a string of ``length`` bytes around
    it also starts earlier: in a document with a smaller ``doc_id``, or earlier
    in the same one. Strings are judged on the texts as given. ``n_spans``
    counts the stretches removed, ``kept_sha256`` is the digest of the bytes
    that stay, and ``kept_text`` is their text, without characters cut in half.
    Null texts are empty. ``doc_id`` is expected to be unique; rows without one
    are returned whole and are not compared.
    """
    gone = repeated_stretches(documents, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "strings")).alias("s"))
    joined = _with_texts(documents, gone, "left").select("doc_id", "packed", F.col("s.start").alias("starts"),
                                                         F.col("s.strings").alias("strings"))
    return joined.mapInPandas(_cut(length, texts), "doc_id long, n_bytes long, n_removed long, n_spans long, "
                                                   "kept_sha256 string" + ", kept_text string" * texts)


def repeated_text_removal(spark, folder: str) -> DataFrame:
    """What removing repeated strings of 100 bytes leaves of each document of the corpus."""
    return without_repeats(read(spark, folder, "documents"), texts=False)
