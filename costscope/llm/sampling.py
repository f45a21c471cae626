"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(folds: int, fold: int) -> Column:
    """True for the documents whose label no model may see: CRC-32 of the id, modulo ``folds``, is ``fold``.

    False for a null id.
    """
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    return F.coalesce(remainder == fold, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, hidden: Column,
                    rows_per_class: int) -> tuple[DataFrame, float]:
    """``text, y`` of at most ``rows_per_class`` documents of each class, and the log odds that the sample adds.

    Rows are drawn by a hash of their id, so a repeated run draws the same
    ones. Labels that are null, and those of ``hidden`` documents, are not
    used. The second value is what to take off a model's intercept so that its
    probabilities fit the classes' true shares (0 if a class has no rows).
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("y")).where(~hidden & F.col("y").isin(0, 1))
    total = {r.y: r.n for r in known.groupBy("y").agg(F.count("*").alias("n")).collect()}
    drawn = [known.where(F.col("y") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class)
             for y in (0, 1)]
    # At most 2 * rows_per_class ids: a bounded table, joined without moving the texts.
    ids = F.broadcast(drawn[0].unionByName(drawn[1]).dropDuplicates(["doc_id"]))
    if len(total) < 2:
        shift = 0.0
    else:
        taken = {y: min(n, rows_per_class) for y, n in total.items()}
        shift = log(taken[1] / taken[0]) - log(total[1] / total[0])
    return documents.select("doc_id", "text").join(ids, "doc_id").select("text", "y"), shift
