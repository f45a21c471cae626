"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits. A bit is 1 if it is set in more than half of the
hashes of the document's word shingles, so texts that share most shingles get
fingerprints that differ in few bits. Any number of bits may be allowed to differ.

Pairs within ``max_bits`` are found by the pigeonhole rule: split the
fingerprint into ``max_bits + 2`` blocks, and any such pair agrees on at least
two whole blocks. Fingerprints are joined on pairs of blocks and their Hamming
distance is verified. A block pair shared by very many fingerprints (texts
built from one template) would give a number of pairs that grows with the
square of the group. For two bits its members are linked another way, also
exact: each fingerprint writes down every value one bit away from itself, and
itself, and two fingerprints are within two bits exactly if they wrote down a
common value. One aggregate on that value links them without forming pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costscope.llm.tables import read
from costscope.operators.linked import connected_components, landed

HASH_SEED = 42
BITS = 64


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The unsigned 64-bit fingerprint of a text; 0 for a null text or one without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, HASH_SEED)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[shingle_words - 1:].tolist())]
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = np.array(hashes[at:at + 65_536], "<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fp``: the fingerprint of each whole text as a signed long."""
    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return documents.select("doc_id", of_texts("text").alias("fp"))


def _bits_apart(a: str, b: str):
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def close_fingerprints(distinct: DataFrame, max_bits: int = 2, crowded: int = 200) -> DataFrame:
    """Links ``a, b`` that connect all values of ``fp`` within ``max_bits`` of each other.

    Every two such fingerprints are connected, directly or over a third one
    that is also within ``max_bits`` of both. ``crowded`` only sets from how
    many members a block is linked by shared neighbours instead of by pairs;
    that way exists for two bits alone.
    """
    if max_bits == 0:
        return distinct.select(F.col("fp").alias("a"), F.col("fp").alias("b")).limit(0)
    edges = np.linspace(0, BITS, max_bits + 3).astype(int)
    masks = [((1 << int(hi)) - 1) ^ ((1 << int(lo)) - 1) for lo, hi in zip(edges, edges[1:])]
    signed = [int(np.uint64(p | q).view(np.int64)) for p, q in combinations(masks, 2)]
    keyed = distinct.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in signed]))
                            .alias("block", "bits"))
    shared = keyed.groupBy("block", "bits").agg(F.count("*").alias("members")).where("members > 1")
    shared = landed(keyed.join(shared, ["block", "bits"]), "simhash")

    few = shared.where(F.col("members") <= crowded) if max_bits == 2 else shared
    pairs = (few.select("block", "bits", F.col("fp").alias("a"))
             .join(few.select("block", "bits", F.col("fp").alias("b")), ["block", "bits"])
             .where((F.col("a") < F.col("b")) & (_bits_apart("a", "b") <= max_bits)).select("a", "b"))
    if max_bits != 2:
        return pairs

    many = shared.where(F.col("members") > crowded).select("fp").distinct()
    flips = [int(np.uint64(1 << i).view(np.int64)) for i in range(BITS)]
    near = many.select("fp", F.explode(F.array(F.col("fp"), *[F.col("fp").bitwiseXOR(F.lit(m)) for m in flips]))
                       .alias("value"))
    lowest = near.groupBy("value").agg(F.min("fp").alias("a"), F.count("*").alias("n")).where("n > 1")
    stars = near.join(lowest, "value").where("fp != a").select("a", F.col("fp").alias("b"))
    return pairs.unionByName(stars.distinct())


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    ``component_id`` is the smallest ``doc_id`` that can be reached over
    fingerprints at most ``max_bits`` apart. Null and empty texts have
    fingerprint zero and link like any other. Rows with a null ``doc_id`` keep
    their fingerprint and the group of that fingerprint.
    """
    prints = landed(with_fingerprints(documents, shingle_words), "simhash")
    distinct = landed(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "simhash")
    groups = connected_components(close_fingerprints(distinct.select("fp"), max_bits))
    labelled = distinct.join(groups, distinct["fp"] == groups["node"], "left") \
        .select("fp", "first", F.coalesce("component", "fp").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    labelled = labelled.join(smallest, "component").select("fp", "component_id")
    return prints.join(labelled, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One document of each group, that with the smallest ``doc_id``.

    Rows that share a ``doc_id`` count as one document. Rows without one go by
    a hash of their text in its place, which comes after all ids below 2 ** 62.
    """
    by_text = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    keyed = documents.withColumn("_document_key", F.coalesce("doc_id", by_text))
    groups = near_duplicate_groups(keyed.select(F.col("_document_key").alias("doc_id"), "text"), shingle_words, max_bits)
    dropped = groups.where(F.col("doc_id") > F.col("component_id")).select(F.col("doc_id").alias("_document_key"))
    return keyed.join(dropped, "_document_key", "left_anti").dropDuplicates(["_document_key"]).select(*documents.columns)


def fingerprint_groups(spark, folder: str) -> DataFrame:
    """Near-duplicate groups of the corpus: three-word shingles, two bits."""
    return near_duplicate_groups(read(spark, folder, "documents"))
