"""Text quality scores: a generalised additive model with pairwise interactions.

Each text is described by a few measures (shares of character kinds, repeated
words and lines, lengths). The model is a sum of lookup tables: one per
measure and one per chosen pair of measures. The tables are learnt by cyclic
boosting: shallow trees on one measure at a time, round after round, each
adding a small step. A score needs only the bins of a text's measures and one
addition per table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costscope.llm.sampling import held_out, labelled_sample
from costscope.llm.tables import read

MEASURES = ["characters", "words", "word_length", "capitals", "digits", "marks", "other_ascii", "line_breaks",
            "byte_entropy", "distinct_words", "stutter", "distinct_pairs", "repeated_lines", "top_word"]

_BYTES = np.arange(256)
_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_MARK = np.isin(_BYTES, list(b".,;:'\"-()?"))
_LETTER = _CAPITAL | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_OTHER = (_BYTES > 32) & ~(_LETTER | _DIGIT | _MARK)


def measures(text: str | None) -> list[float]:
    """The values of ``MEASURES`` for a whole text; all zero for a null or empty one."""
    if not text:
        return [0.0] * len(MEASURES)
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    counts = np.bincount(raw, minlength=256)
    share = counts[counts > 0] / len(raw)
    words, lines = text.split(), text.split("\n")
    n = max(1, len(words))
    seen: dict[str, int] = {}
    for w in words:
        seen[w] = seen.get(w, 0) + 1
    return [
        np.log1p(len(text)), np.log1p(len(words)), (len(text) - len(words)) / n,
        counts[_CAPITAL].sum() / len(raw), counts[_DIGIT].sum() / len(raw), counts[_MARK].sum() / len(raw),
        counts[_OTHER].sum() / len(raw), counts[10] / len(raw), float(-(share * np.log2(share)).sum()),
        len(seen) / n, sum(a == b for a, b in pairwise(words)) / n, len(set(pairwise(words))) / n,
        1 - len(set(lines)) / len(lines), max(seen.values(), default=0) / n,
    ]


@dataclass
class AdditiveModel:
    """Bin edges per measure, and the tables that are added up."""

    edges: list[np.ndarray]
    tables: list[np.ndarray]
    coarse: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]
    intercept: float

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.intercept)
        for f, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, x[:, f], "right")]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[np.searchsorted(self.coarse[a], x[:, a], "right"),
                           np.searchsorted(self.coarse[b], x[:, b], "right")]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _leaf(g, h):
    return g / (h + 1.0)


def _gain(g, h):
    return g * g / (h + 1.0)


def _cut(g: np.ndarray, h: np.ndarray) -> int:
    """How many bins the best split leaves on its left; 0 if no split helps."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    if not len(left_g):
        return 0
    gain = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h)
    return int(gain.argmax()) + 1 if gain.max() > _gain(g.sum(), h.sum()) + 1e-9 else 0


def _tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """Step per bin from a tree of ``depth`` splits over one measure's bins."""
    at = _cut(g, h) if depth else 0
    if not at:
        return np.full(len(g), _leaf(g.sum(), h.sum()))
    return np.concatenate([_tree(g[:at], h[:at], depth - 1), _tree(g[at:], h[at:], depth - 1)])


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """Step per cell, and gain, of the best tree with one split on each of two measures."""
    cg, ch = g.cumsum(0).cumsum(1), h.cumsum(0).cumsum(1)

    def quarters(c):
        low = c[:-1, :-1]
        right, down = c[:-1, -1:] - low, c[-1:, :-1] - low
        return low, right, down, c[-1, -1] - low - right - down

    gs, hs = quarters(cg), quarters(ch)
    if not gs[0].size:
        return np.zeros_like(g), 0.0
    gain = sum(map(_gain, gs, hs))
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    steps = [_leaf(a[i, j], b[i, j]) for a, b in zip(gs, hs)]
    out = np.empty_like(g)
    out[:i + 1, :j + 1], out[:i + 1, j + 1:], out[i + 1:, :j + 1], out[i + 1:, j + 1:] = steps
    return out, float(gain[i, j])


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 250, rate: float = 0.1, bins: int = 64, n_pairs: int = 6,
        coarse_bins: int = 8) -> AdditiveModel:
    """Learn the tables from measures ``x`` and classes ``y`` (0 or 1). Without rows, every score is 0.5."""
    width = x.shape[1]

    def quantiles(k):
        return [np.unique(np.quantile(x[:, f], np.linspace(0, 1, k + 1)[1:-1])) if len(x) else np.empty(0)
                for f in range(width)]

    edges, coarse = quantiles(bins), quantiles(coarse_bins)
    model = AdditiveModel(edges, [np.zeros(len(e) + 1) for e in edges], coarse, [], [], 0.0)
    if not len(x):
        return model
    mean = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    model.intercept = float(np.log(mean / (1 - mean)))
    at = [np.searchsorted(e, x[:, f], "right") for f, e in enumerate(edges)]
    small = [np.searchsorted(e, x[:, f], "right") for f, e in enumerate(coarse)]
    total = np.full(len(x), model.intercept)

    def slopes():
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    def cells(a, b, g):
        shape = len(coarse[a]) + 1, len(coarse[b]) + 1
        return np.bincount(small[a] * shape[1] + small[b], g, shape[0] * shape[1]).reshape(shape)

    for _ in range(rounds):
        for f in range(width):
            g, h = slopes()
            size = len(model.tables[f])
            step = rate * _tree(np.bincount(at[f], g, size), np.bincount(at[f], h, size))
            model.tables[f] += step
            total += step[at[f]]
    g, h = slopes()
    gains = {p: _pair_tree(cells(*p, g), cells(*p, h))[1] for p in combinations(range(width), 2)}
    model.pairs = sorted(gains, key=lambda p: (-gains[p], p))[:n_pairs]
    model.pair_tables = [np.zeros((len(coarse[a]) + 1, len(coarse[b]) + 1)) for a, b in model.pairs]
    for _ in range(rounds // 2):
        for (a, b), table in zip(model.pairs, model.pair_tables):
            g, h = slopes()
            step = rate * _pair_tree(cells(a, b, g), cells(a, b, h))[0]
            table += step
            total += step[small[a], small[b]]
    return model


def train(sample: DataFrame, shift: float = 0.0) -> AdditiveModel:
    """Fit on a bounded sample with columns ``text, y``; only its measures reach the driver."""
    @F.pandas_udf("array<double>")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([measures(t) for t in texts])

    rows = sample.select(of_texts("text").alias("x"), "y").toPandas()
    x = np.array(rows["x"].tolist(), float).reshape(len(rows), len(MEASURES))
    order = np.lexsort(x.T)
    model = fit(x[order], rows["y"].to_numpy(float)[order])
    model.intercept -= shift
    return model


def with_scores(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """``documents`` with ``score``, the probability from 0 to 1 that the whole text is of good quality."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(np.array([measures(t) for t in texts], float).reshape(-1, len(MEASURES))))

    return documents.withColumn("score", score("text"))


def trained_on(documents: DataFrame, labels: DataFrame, rows_per_class: int = 10_000) -> AdditiveModel:
    """A model from the labels of the documents that are not held out (a fifth is)."""
    return train(*labelled_sample(documents, labels, "quality", held_out(5, 0), rows_per_class))


def quality_scores(spark, folder: str, threshold: float = 0.3) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document."""
    documents = read(spark, folder, "documents")
    model = trained_on(documents, read(spark, folder, "labels"))
    return with_scores(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
