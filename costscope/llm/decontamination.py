"""Finding benchmark items inside training documents by greedy string tiling.

Document and item are compared as words. The longest run of words that both
share is marked as a tile, again and again, so that no word is covered twice.
The share of an item's words under tiles tells whether the document holds it,
even if its sentences are in another order or some words were changed.

Which documents to compare with which items comes from a join on *seeds*, the
hashes of short runs of words. A filter of fixed size, made from all seeds of
the benchmark, lets one pass over the documents pick the stretches that can
match anything; only these travel. So the benchmark may be of any size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costscope.llm.tables import read
from costscope.operators.linked import landed

#: Scripts that put no spaces between words; each of their characters counts as one.
UNSPACED = "฀-໿က-႟ក-៿぀-ヿ㐀-䶿一-鿿豈-﫿"
ANY_UNSPACED = re.compile(f"[{UNSPACED}]")
WORD_OR_CHARACTER = re.compile(rf"[{UNSPACED}]|[^\W{UNSPACED}]+")
WORD = re.compile(r"\w+")
SEED_WORDS = 5
#: An odd factor and its inverse among 64-bit numbers.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 2 ** 64)
MOST_FILTER_BITS = 2 ** 27
BITMAP_BITS = 32768


class WordHashes(dict):
    """Hash of each word; those seen before are remembered."""

    MOST = 500_000

    def __missing__(self, word: str) -> int:
        if len(self) >= self.MOST:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word) or 1
        return value

    def of(self, text: str | None) -> np.ndarray:
        text = (text or "").lower()
        found = (WORD_OR_CHARACTER if ANY_UNSPACED.search(text) else WORD).findall(text)
        return np.fromiter(map(self.__getitem__, found), np.uint64, len(found))


class Runs:
    """Karp-Rabin hashes of all runs of words of any length, from sums over the words before each place."""

    def __init__(self, words: np.ndarray):
        powers = np.full(len(words) + 1, FACTOR, np.uint64)
        back = np.full(len(words) + 1, INVERSE, np.uint64)
        powers[0] = back[0] = 1
        self.back = np.multiply.accumulate(back)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * np.multiply.accumulate(powers)[:-1], dtype=np.uint64)])

    def of(self, length: int) -> np.ndarray:
        return (self.sums[length:] - self.sums[:len(self.sums) - length]) * self.back[:len(self.sums) - length]


def seeds(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` words; those of different lengths have nothing in common."""
    n = max(0, len(words) - length + 1)
    total = np.full(n, length, np.uint64)
    for k in range(length):
        total = total * np.uint64(FACTOR) + words[k:k + n]
    return total ^ (total >> np.uint64(31))


def tiles(doc: np.ndarray, item: np.ndarray, least: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Greedy string tiling: ``(place in doc, place in item, words)``, the longest match first.

    Ties go to the earliest place in the document, then in the item. Memory
    grows with the words of both, however often they repeat.
    """
    doc_runs, item_runs = Runs(doc), Runs(item)
    in_doc, in_item = np.zeros(len(doc) + 1, np.int64), np.zeros(len(item) + 1, np.int64)

    def free(runs: Runs, marked: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of the runs that no tile touches; ``marked`` counts the words under tiles before each place."""
        at = np.flatnonzero(marked[length:] == marked[:len(marked) - length])
        return at, runs.of(length)[at]

    def match(length: int) -> tuple[int, int, int] | None:
        at, hashes = free(doc_runs, in_doc, length)
        item_at, item_hashes = free(item_runs, in_item, length)
        for k in np.flatnonzero(np.isin(hashes, item_hashes)):
            for i in item_at[item_hashes == hashes[k]]:
                if (doc[at[k]:at[k] + length] == item[i:i + length]).all():  # else two runs with one hash
                    return int(at[k]), int(i), length
        return None

    out, longest = [], min(len(doc), len(item))
    while longest >= least:
        # A match of some length holds one of every smaller length.
        low, high, best = least, longest, None
        while low <= high:
            middle = (low + high) // 2
            found = match(middle)
            low, high, best = (middle + 1, high, found) if found else (low, middle - 1, best)
        if best is None:
            break
        out.append(best)
        d, i, longest = best
        in_doc[d + 1:] += np.minimum(np.arange(1, len(doc) - d + 1), longest)
        in_item[i + 1:] += np.minimum(np.arange(1, len(item) - i + 1), longest)
    return out


def _items(texts: pa.Array) -> pa.Array:
    hashes, out = WordHashes(), []
    for text in texts.to_pylist():
        words = hashes.of(text)
        length = min(len(words), SEED_WORDS)
        found = seeds(words, length) if length else words
        out.append({"words": words.view(np.int64), "seeds": found.view(np.int64), "length": length})
    return pa.array(out, pa.struct([("words", pa.list_(pa.int64())), ("seeds", pa.list_(pa.int64())), ("length", pa.int32())]))


def _tiled(docs: pa.Array, items: pa.Array, lengths: pa.Array) -> pa.Array:
    out = []
    for doc, item, length in zip(docs, items, lengths.to_pylist()):
        doc, item = (np.asarray(x.values.to_numpy(), np.int64) for x in (doc, item))
        cover = tiles(doc.view(np.uint64), item.view(np.uint64), length)
        out.append({"coverage": sum(t[2] for t in cover) / len(item), "tiles": len(cover),
                    "longest_tile": cover[0][2] if cover else 0})
    return pa.array(out, pa.struct([("coverage", pa.float64()), ("tiles", pa.int32()), ("longest_tile", pa.int32())]))


class SeedFilter:
    """Says which hashes may be seeds of the benchmark; a few others pass too. Its size has a fixed limit."""

    def __init__(self, found: DataFrame):
        count = found.count()
        self.bits = min(MOST_FILTER_BITS, max(BITMAP_BITS, 2 ** (1024 * count).bit_length()))
        # Each seed sets two bits, taken from its lower and its upper half.
        place = F.explode(F.array(*[F.pmod(F.shiftrightunsigned("seed", s), F.lit(self.bits)) for s in (0, 32)]))
        maps = found.select(place.alias("at")).groupBy(F.expr(f"at div {BITMAP_BITS}").alias("block")).agg(
            F.bitmap_construct_agg(F.pmod("at", F.lit(BITMAP_BITS))).alias("map"))
        self.map = np.zeros(self.bits // 8, np.uint8)
        for row in maps.collect():
            start = row.block * BITMAP_BITS // 8
            self.map[start:start + BITMAP_BITS // 8] = np.frombuffer(row.map, np.uint8)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Places of the hashes that pass."""
        at = np.arange(len(hashes))
        for shift in (0, 32):
            bit = (hashes[at] >> np.uint64(shift)) & np.uint64(self.bits - 1)
            at = at[(self.map[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1]
        return at


def contaminated(documents: DataFrame, benchmark: DataFrame, coverage: float = 0.8) -> DataFrame:
    """``doc_id, item_id, coverage, tiles, longest_tile, text_hash``: documents that hold a benchmark item.

    A document holds an item if tiles of at least five words cover at least
    ``coverage`` of the item's words. An item of fewer words must occur whole;
    null items and those without words occur nowhere. A document that holds
    several items has a row for each, and so has each of several equal rows.
    ``text_hash`` is Spark's ``xxhash64`` of the text.
    """
    spark = documents.sparkSession
    items = landed(benchmark.select("item_id", F.arrow_udf(_items, "words array<long>, seeds array<long>, length int")(
        F.coalesce("text", F.lit(""))).alias("i")).select("item_id", "i.*").where("length > 0")
        .withColumn("item", F.monotonically_increasing_id()), "decontamination")
    item_seeds = items.select("item", F.explode("seeds").alias("seed")).groupBy("seed", "item").agg(F.count("*").alias("times"))
    lengths = sorted(r.length for r in items.select("length").distinct().collect())
    chosen = spark.sparkContext.broadcast(SeedFilter(item_seeds.select("seed")))

    def stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The words of each document that may lie in a match, with a zero for what is left out between them."""
        hashes, able = WordHashes(), chosen.value
        for batch in batches:
            rows = []
            for k, text in enumerate(batch["text"]):
                words, found, held = hashes.of(text), [], None
                for length in lengths:
                    own = seeds(words, length)
                    at = able.passes(own)
                    if len(at):
                        held = np.zeros(len(words), bool) if held is None else held
                        for step in range(length):
                            held[at + step] = True
                        found.append(np.unique(own[at]))
                if found:
                    keep = held | np.concatenate([[False], held[:-1]])
                    rows.append((k, np.where(held, words, 0)[keep].view(np.int64), np.concatenate(found).view(np.int64)))
            out = pd.DataFrame(rows, columns=["row", "words", "seeds"])
            taken = out.pop("row").astype(int)
            yield out.assign(doc_id=batch["doc_id"].take(taken).array, text_hash=batch["text_hash"].take(taken).array)

    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    found = landed(texts.mapInPandas(stretches, "doc_id long, text_hash long, words array<long>, seeds array<long>")
                   .withColumn("doc", F.monotonically_increasing_id()), "decontamination")
    # A tile of n words holds n - length + 1 seeds, so this much must be shared before tiling can reach the coverage.
    pairs = found.select("doc", F.explode("seeds").alias("seed")).join(item_seeds, "seed") \
        .groupBy("doc", "item").agg(F.sum("times").alias("shared"))
    both = pairs.join(items.select("item", "item_id", "length", F.col("words").alias("item_words")), "item") \
        .where(F.col("shared") * F.col("length") >= F.size("item_words") * coverage).join(found.drop("seeds"), "doc")
    tiled = F.arrow_udf(_tiled, "coverage double, tiles int, longest_tile int")
    return both.withColumn("t", tiled("words", "item_words", "length")).where(F.col("t.coverage") >= coverage) \
        .select("doc_id", "item_id", "t.*", "text_hash")


def without_contaminated(documents: DataFrame, benchmark: DataFrame, coverage: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark item. Their texts decide, so missing and repeated ids make no difference."""
    held = contaminated(documents, benchmark, coverage).select(F.col("text_hash").alias("_contaminated_text")).distinct()
    return documents.join(held, F.xxhash64("text") == F.col("_contaminated_text"), "left_anti")


def benchmark_leaks(spark, folder: str) -> DataFrame:
    """Documents of the corpus that hold a benchmark item."""
    return contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
