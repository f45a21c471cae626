"""Packing tokenised documents into training sequences of a fixed length.

Documents are cut only where they are longer than a sequence. How pieces can
share sequences depends on their lengths alone, and there are at most
``capacity`` different lengths, so the packing is worked out on the count of
pieces per length, whatever the size of the corpus:

1. Martello-Toth reduction: a small set of lengths that provably does at least
   as well as every other set with its longest member is fixed for good.
2. The rest is packed best-fit, longest first.

The plan says, for the n-th piece of each length, its sequence and place.
Spark numbers the pieces of each length and looks both up.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from math import isqrt
from struct import pack

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costscope.llm.tables import read
from costscope.operators.linked import landed

CAPACITY = 1024
END_OF_DOCUMENT = 2
CHUNK = re.compile(r"\s*\S+|\s+")
# How byte-level tokenizers of this kind split a text before they merge bytes.
TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Control characters that Python takes for white space and the tokenizer does not.
UNUSUAL = re.compile("[\x1c-\x1f]|<\\|")


class TokenIds:
    """Token ids of texts, as bytes of little-endian unsigned 32-bit numbers.

    ``path`` is the tokenizer's JSON file. The same vocabulary as ranks may lie
    beside it, in a file ending in ``.tiktoken``.

    The tokenizer never joins a character with white space that follows it, so
    a text is tokenised word by word, each with the white space before it, and
    the ids of words seen before are remembered. New words go through the rank
    file if there is one, which is several times faster than the JSON tokenizer
    and gives the same ids; texts with special tokens go whole through the latter.
    """

    MOST = 600_000

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.encode = lambda word: self.tokenizer.encode(word, add_special_tokens=False).ids
        rank_file = os.path.splitext(path)[0] + ".tiktoken"
        if os.path.exists(rank_file):
            with open(rank_file, "rb") as file:
                ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
            self.encode = tiktoken.Encoding("words", pat_str=TOKEN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.known: dict[str, bytes] = {}

    def of(self, text: str) -> bytes:
        if UNUSUAL.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        words = CHUNK.findall(text)
        new = set(words).difference(self.known)
        if new:
            if len(self.known) > self.MOST:
                self.known.clear()
                new = set(words)
            self.known.update((w, pack(f"<{len(ids)}I", *ids)) for w in new if (ids := self.encode(w)))
        return b"".join(map(self.known.__getitem__, words))


def pieces(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: each document's ids and the end mark, cut to ``capacity``.

    A null or empty text is the end mark alone. The first piece of a long
    document takes what its whole pieces leave over.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, end = TokenIds(tokenizer), np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in batches:
            rows = []
            for k, text in enumerate(batch["text"]):
                raw = ids.of(text or "") + end
                total = len(raw) // 4
                starts = [0, *range(total % capacity or capacity, total, capacity)]
                rows += [(k, p, a, b - a, zlib.crc32(raw[4 * a:4 * b]))
                         for p, (a, b) in enumerate(zip(starts, [*starts[1:], total]))]
            out = pd.DataFrame(rows, columns=["row", "piece", "start", "length", "ids_crc32"])
            out["doc_id"] = batch["doc_id"].take(out.pop("row")).array
            yield out

    return documents.select("doc_id", "text").mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def reduce_by_dominance(counts: Counter, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Fix sets of lengths that some best packing contains; takes them out of ``counts``.

    A set with length ``w`` dominates if whatever else could share a sequence
    with ``w`` fits into the room of the set's other members. That holds for
    ``w`` alone if nothing fits beside it, for ``w`` and a partner that fills
    the sequence, and for ``w`` and its longest partner if no two pieces fit
    beside ``w``.
    """
    fixed = []
    for w in sorted(counts, reverse=True):
        while counts[w] > 0:
            free = capacity - w
            others = sorted(x for x, n in counts.items() if n > (x == w) and x <= free)
            if not others:
                chosen, times = (w,), counts[w]
            else:
                partner, low = others[-1], others[0]
                second = low if counts[low] - (low == w) > 1 else min(others[1:], default=capacity)
                if partner < free and low + second <= free:
                    break
                chosen = (w, partner)
                times = counts[w] // 2 if partner == w else min(counts[w], counts[partner])
            fixed.append((chosen, times))
            for x in chosen:
                counts[x] -= times
    return fixed


def best_fit(counts: Counter, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Pack the lengths longest first, each into the fullest sequence with room for it."""
    room: dict[int, list[tuple[tuple[int, ...], int]]] = {capacity: []}
    done = []
    for w in sorted(counts, reverse=True):
        left = counts[w]
        while left:
            r = min((r for r, sets in room.items() if r >= w and sets), default=capacity)
            held, n = room[r].pop() if room[r] else ((), left)
            each = min(r // w, left)
            times = min(n, left // each)
            if times < n and held:
                room[r].append((held, n - times))
            room.setdefault(r - each * w, []).append((held + (w,) * each, times))
            left -= each * times
    for sets in room.values():
        done += sets
    return done


def layout(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """``length, first, last, sequence, place``: pieces number first to last of a length go to sequences from
    ``sequence`` on, one each, at ``place``."""
    left = Counter({w: n for w, n in counts.items() if n})
    together: Counter = Counter()
    for members, times in [*reduce_by_dominance(left, capacity), *best_fit(+left, capacity)]:
        together[members] += times
    used: Counter = Counter()
    rows, sequence = [], 0
    for members, times in together.items():
        place = 0
        for w in members:
            rows.append((w, used[w], used[w] + times - 1, sequence, place))
            used[w] += times
            place += w
        sequence += times
    return rows


def packed(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Every piece with its ``sequence_id`` and its ``offset`` there; sequences have no gaps between pieces."""
    spark = documents.sparkSession
    cut = landed(pieces(documents, tokenizer, capacity), "packing")
    counts = {r.length: r.n for r in cut.groupBy("length").agg(F.count("*").alias("n")).collect()}
    # Both the groups of a length and the rows of a group grow with the square root of the corpus.
    groups = isqrt(sum(counts.values())) + 1
    cut = cut.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    before = cut.groupBy("length", "part").agg(F.count("*").alias("n")).select(
        "length", "part", (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    numbered = cut.withColumn("n", F.row_number().over(within) - 1).join(before, ["length", "part"]) \
        .withColumn("n", F.col("n") + F.col("before"))
    plan = spark.createDataFrame(layout(counts, capacity),
                                 "length long, first long, last long, sequence long, place long")
    # The plan has a few rows per length, and there are at most `capacity` lengths.
    return numbered.join(F.broadcast(plan), "length").where(F.col("n").between(F.col("first"), F.col("last"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("sequence") + F.col("n") - F.col("first")).alias("sequence_id"), F.col("place").alias("offset"))


def packed_sequences(spark, folder: str, tokenizer: str | None = None) -> DataFrame:
    """The corpus packed into sequences of 1024 tokens; ``tokenizer`` defaults to a file in ``TOKENIZER_DIR``."""
    return packed(read(spark, folder, "documents"), tokenizer or default_tokenizer())


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
