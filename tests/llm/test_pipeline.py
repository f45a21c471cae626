"""The corpus pipeline end to end on a small corpus made for the test."""

from __future__ import annotations

import random
import tempfile

import numpy as np

import corpus_pipeline
from costscope.llm import packing


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_stages_with_odd_rows(spark):
    """Null, empty and very long texts, repeated rows, missing ids, clashing columns and empty tables."""
    long = " ".join(f"word{i % 977} and{i % 89}" for i in range(40_000)) + "."
    rows = [(1, None), (2, ""), (3, " \n"), (4, long), (4, long), (None, long), (None, "token = 9f2c4b7ae1d05836bb82c1"),  # made up
            (5, "One plain sentence of a few words."), (5, "One plain sentence of a few words.")]
    folder = tempfile.mkdtemp(prefix="corpus-")
    write(spark, folder, "documents", [(i, t, "x", "s", 1) for i, t in rows],
          "doc_id long, text string, lang string, source string, n_chars long")
    write(spark, folder, "labels", [], "doc_id long, quality int, toxic int")
    write(spark, folder, "benchmark", [], "item_id long, text string")
    plain = spark.read.parquet(f"{folder}/documents.parquet")
    frame = plain.selectExpr("*", "'a' as score", "2 as _key", "3 as words", "4 as value")
    for docs in (frame, frame.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = corpus_pipeline.landed(stage(spark, docs, folder), "test")
            assert docs.columns == frame.columns
            assert {tuple(r) for r in docs.select("score", "_key", "words", "value").collect()} <= {("a", 2, 3, 4)}
        kept = sorted((r.doc_id or 0, len(r.text or "")) for r in docs.collect())
        # The texts without words are one group, and so are the long ones.
        assert kept in ([], [(0, len("token = [removed]")), (1, 0), (4, len(long)), (5, 34)])
        packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
        assert packed.select("doc_id").distinct().count() == len(kept)


def test_stages_take_effect_and_keep_clean_documents(spark):
    rnd = random.Random(2)
    words = ["".join(rnd.choice("aeioulnrst") for _ in range(rnd.randint(2, 9))) for _ in range(2000)]

    def text(n=120):
        return " ".join(rnd.choice(words) for _ in range(n)) + "."

    item = text(40)
    docs = {i: text() for i in range(200)}
    for i in range(0, 60, 3):
        docs[i] = " ".join(w.upper() + "!!" for w in docs[i].split())   # poor
    docs[301] = docs[1]                                                 # copy
    docs[302] = f"{text()} {item} {text()}"                             # holds a benchmark item
    docs[303] = f"{text()} password=9f2c4b7ae1d05836bb {text()}"        # made-up credential
    labels = [(i, int(not (i < 60 and i % 3 == 0)), 0) for i in range(200)]
    folder = tempfile.mkdtemp(prefix="corpus-")
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    write(spark, folder, "documents", [(i, t, "x", "s", len(t)) for i, t in docs.items()], columns)
    write(spark, folder, "labels", labels, "doc_id long, quality int, toxic int")
    write(spark, folder, "benchmark", [(1, item)], "item_id long, text string")

    kept, frame = [], spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        frame = corpus_pipeline.landed(stage(spark, frame, folder), "test")
        assert frame.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id: r.text for r in frame.collect()})
    clean = {i for i in range(200) if not (i < 60 and i % 3 == 0)}
    assert kept[0].keys() == clean | {301, 302, 303}
    assert kept[1].keys() == clean | {302, 303}
    assert kept[2].keys() == clean | {303}
    assert kept[3].keys() == clean | {303} and "password=[removed]" in kept[3][303]
    assert all(kept[3][i] == docs[i] for i in clean)

    ids = packing.TokenIds(packing.default_tokenizer())
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert sum(r.length for r in pieces) == sum(len(np.frombuffer(ids.of(t), "<u4")) + 1 for t in kept[3].values())
