"""From raw documents to packed training sequences, in five stages.

``STAGES`` lists ``(name, function)``. Each function takes
``(spark, docs, folder)``, where ``docs`` is what the stage before it kept and
``folder`` holds the corpus tables, and returns a DataFrame: the kept documents
with the columns they came with, or, from the last stage, the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costscope.llm import decontamination, packing, quality, secrets, simhash
from costscope.llm.tables import read
from costscope.operators.linked import landed

#: Quality score from which a document is kept.
LEAST_QUALITY = 0.3


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the quality model does not reject. It learns from the corpus and its labels."""
    model = quality.trained_on(read(spark, folder, "documents"), read(spark, folder, "labels"))
    # Scored under another name, so that a column "score" of the documents stays as it is.
    scored = quality.with_scores(docs.select(F.struct(*docs.columns).alias("doc"), "text"), model)
    return scored.where(F.col("score") >= LEAST_QUALITY).select("doc.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: three-word shingles, up to two bits apart."""
    return simhash.one_per_group(docs, shingle_words=3, max_bits=2)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    return decontamination.without_contaminated(docs, read(spark, folder, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials replaced by a mark."""
    return secrets.redacted(docs, secrets.train(spark))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in sequences of 1024."""
    return packing.packed(docs, packing.default_tokenizer())


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("secret scan", without_secrets),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``. What a stage returns is written down before the next one starts."""
    docs = read(spark, folder, "documents")
    for _, stage in STAGES:
        docs = landed(stage(spark, docs, folder), "pipeline")
    return docs
