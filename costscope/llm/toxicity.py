"""Toxicity scores: logistic regression on hashed word n-grams, fitted by FTRL-proximal.

Features of a text are its words, its words cut to their first letters (so
that inflected forms count together), word pairs, and pairs that skip one
word. Each is hashed to one of ``2 ** HASH_BITS`` places and counts once per
text. FTRL-proximal keeps a learning rate per place, and its L1 penalty leaves
all but a few thousand weights at exactly zero, so the model is small enough
to send to every task.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from math import log

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costscope.llm.sampling import held_out, labelled_sample
from costscope.llm.tables import read

HASH_BITS = 20
#: Inflected forms share their first letters. The lengths, and the settings of ``fit``, had the least log loss in
#: cross-validation among the documents that are not held out.
STEM_LETTERS = (4, 6)
#: How many false alarms a missed toxic text weighs as much as. Chosen in the same cross-validation, where it moved
#: the share found from 79 to 89 % and that of clean texts reported from 0 to 0.5 %.
MISS_WEIGHT = 5.5
WORD = re.compile(r"\w+")


class WordHashes(dict):
    """Hashes of each word and of its stems, remembered for words seen before."""

    MOST = 400_000

    def __missing__(self, word: str) -> tuple[int, int, int]:
        if len(self) >= self.MOST:
            self.clear()
        forms = [word, *(f"{n}^{word[:n]}" for n in STEM_LETTERS)]
        self[word] = value = tuple(xxhash.xxh64_intdigest(f.encode("utf-8", "replace")) >> 32 for f in forms)
        return value


def features(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Places of a text's features, repeats included; none for a text without words."""
    words = WORD.findall((text or "").lower())
    known = np.fromiter(chain.from_iterable(map(hashes.__getitem__, words)), np.uint64, 3 * len(words))
    full = known[::3]
    pair = full[:-1] * np.uint64(0x9E3779B97F4A7C15) + full[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
    skip = full[:-2] * np.uint64(0x165667B19E3779F9) + full[2:] * np.uint64(0x27D4EB2F165667C5)
    shift, low = np.uint64(64 - HASH_BITS), np.uint64((1 << HASH_BITS) - 1)
    return np.concatenate([known & low, pair >> shift, skip >> shift]).astype(np.int32)


@dataclass
class Weights:
    """The non-zero weights of a fitted model."""

    places: np.ndarray
    values: np.ndarray
    intercept: float

    def dense(self) -> np.ndarray:
        out = np.zeros(1 << HASH_BITS, np.float32)
        out[self.places] = self.values
        return out


def fit(examples: Iterable[tuple[np.ndarray, int]], epochs: int = 6, alpha: float = 1.0, beta: float = 1.0,
        l1: float = 6.0, l2: float = 0.1) -> Weights:
    """FTRL-proximal over ``(distinct places, 0 or 1)`` examples; the last place is the intercept, free of L1."""
    size = 1 << HASH_BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)
    penalty = np.full(size + 1, l1)
    penalty[size] = 0

    def weights(at):
        zs = z[at]
        shrunk = np.sign(zs) * np.maximum(np.abs(zs) - penalty[at], 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    examples = [(np.append(places, size), y) for places, y in examples]
    for epoch in range(epochs):
        for k in np.random.default_rng(epoch).permutation(len(examples)):
            at, y = examples[k]
            w = weights(at)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - y
            grown = n[at] + g * g
            z[at] += g - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    w = weights(np.arange(size + 1))
    kept = np.flatnonzero(w[:size])
    return Weights(kept.astype(np.int32), w[kept].astype(np.float32), float(w[size]))


def train(sample: DataFrame, shift: float = 0.0) -> Weights:
    """Fit on a bounded sample with columns ``text, y``; the texts become features where they lie.

    One task runs the passes, since each step builds on the last. An empty
    sample gives a model that scores every text 0.5.
    """
    @F.pandas_udf("binary")
    def places(texts: pd.Series) -> pd.Series:
        hashes = WordHashes()
        return pd.Series([np.unique(features(t, hashes)).tobytes() for t in texts])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [(np.frombuffer(p, np.int32), int(y)) for b in batches for p, y in zip(b["places"], b["y"])]
        model = fit(sorted(rows, key=lambda r: (r[1], r[0].tobytes())))
        intercept = model.intercept + (log(MISS_WEIGHT) if rows else 0)
        yield pd.DataFrame({"place": np.append(model.places, -1), "weight": np.append(model.values, intercept)})

    fitted = (sample.select(places("text").alias("places"), "y").repartition(1)
              .mapInPandas(run, "place int, weight double").toPandas())
    own = fitted["place"] >= 0
    return Weights(fitted["place"][own].to_numpy(np.int32), fitted["weight"][own].to_numpy(np.float32),
                   float(fitted["weight"][~own].sum()) - shift)


def with_scores(documents: DataFrame, model: Weights) -> DataFrame:
    """``documents`` with ``score``, from 0 to 1, higher for texts that are likelier toxic; replaces such a column."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        dense, hashes = model.dense(), WordHashes()
        for texts in batches:
            out = np.empty(len(texts))
            for i, text in enumerate(texts):
                at = features(text, hashes)
                at = np.unique(at[dense[at] != 0])
                out[i] = dense[at].sum(dtype=np.float64) + model.intercept
            yield pd.Series(1 / (1 + np.exp(-np.clip(out, -30, 30))))

    return documents.withColumn("score", score("text"))


def toxicity_scores(spark, folder: str, rows_per_class: int = 6000, threshold: float = 0.7) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document; a third of the labels is left out of fitting."""
    documents, hidden = read(spark, folder, "documents"), held_out(3, 1)
    model = train(*labelled_sample(documents, read(spark, folder, "labels"), "toxic", hidden, rows_per_class))
    return with_scores(documents.select("doc_id", "text"), model).select(
        "doc_id", hidden.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
