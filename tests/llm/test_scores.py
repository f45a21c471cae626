"""Quality and toxicity scores: held-out accuracy on texts made for the test, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from costscope.llm import quality, sampling, toxicity

ODD = [(9001, None, None), (9002, "", "x"), (9003, " \n ", "x"), (9004, "word " * 30_000, "x"), (None, "no id", "x")]
SCHEMA = "doc_id long, text string, score string"


def texts(kind, n=500):
    """Made-up texts; a quarter is shouted or repeated (bad) or holds insulting words (toxic)."""
    rnd = random.Random(kind)
    words = ["".join(rnd.choice("aeioulnrst") for _ in range(rnd.randint(2, 9))) for _ in range(400)]
    rows, labels = [], []
    for i in range(n):
        text = [rnd.choice(words) for _ in range(rnd.randint(10, 200))]
        marked = i % 4 == 0
        if marked and kind == "toxic":
            for _ in range(3):
                text.insert(rnd.randrange(len(text)), "idiot" + rnd.choice(["", "s", "ic", "ically"]))
        elif marked:
            text = [w.upper() + "!!" for w in text] if i % 8 else [w for w in text for _ in range(5)]
        rows.append((i, " ".join(text) + ".", "x"))
        labels.append((i, int(marked if kind == "toxic" else not marked), None))
    return rows, labels


@pytest.mark.parametrize("kind, module", [("quality", quality), ("toxic", toxicity)])
def test_held_out_accuracy(spark, kind, module):
    rows, labels = texts(kind)
    docs = spark.createDataFrame(rows + ODD, SCHEMA)
    table = spark.createDataFrame(labels + [(9002, None, None), (None, 1, None)], f"doc_id long, {kind} int, text string")
    hidden = sampling.held_out(3, 1)
    model = module.train(*sampling.labelled_sample(docs, table, kind, hidden, 300))
    got = module.with_scores(docs.drop("score"), model).withColumn("hidden", hidden).collect()
    assert len(got) == len(docs.collect()) and all(0 <= r.score <= 1 for r in got)
    known = {i: y for i, y, _ in labels}
    right = [(r.score >= 0.5) == known[r.doc_id] for r in got if r.hidden and r.doc_id in known]
    assert len(right) > 100 and np.mean(right) > 0.95


@pytest.mark.parametrize("kind, module", [("quality", quality), ("toxic", toxicity)])
def test_without_labels_or_documents(spark, kind, module):
    docs = spark.createDataFrame(ODD, SCHEMA)
    none = spark.createDataFrame([], f"doc_id long, {kind} int")
    model = module.train(*sampling.labelled_sample(docs, none, kind, sampling.held_out(3, 1), 10))
    assert {r.score for r in module.with_scores(docs, model).collect()} == {0.5}
    assert module.with_scores(docs.limit(0), model).collect() == []


def test_pairwise_tables_learn_what_single_measures_cannot():
    x = np.random.default_rng(0).random((3000, 3))
    y = ((x[:, 0] > 0.5) != (x[:, 1] > 0.5)).astype(float)
    model = quality.fit(x, y, rounds=60, n_pairs=1)
    assert model.pairs == [(0, 1)] and ((model.score(x) > 0.5) == y).mean() > 0.9


def test_hidden_documents_follow_the_checksum(spark):
    import zlib
    got = spark.range(200).withColumnRenamed("id", "doc_id").select("doc_id", sampling.held_out(5, 0).alias("h")).collect()
    assert all(r.h == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in got)
    assert spark.createDataFrame([(None,)], "doc_id long").select(sampling.held_out(5, 0)).first()[0] is False
