"""Training rows for text classifiers: a bounded sample of the labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled documents that a classifier learns from.
TRAINING_ROWS = 12_000


def held_out() -> Column:
    """Whether a document is kept out of training, to measure on."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def training_rows(docs: DataFrame, labels: DataFrame, label: str, rows: int = TRAINING_ROWS) -> DataFrame:
    """Up to ``rows`` labelled documents outside the held-out fifth, picked by a hash of the id, with
    their label as ``y``.  A document with several labels takes the largest; null labels and ids are
    left out.  Only the picked ids are broadcast, at most ``rows`` of them."""
    picked = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("y"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.drop("y").join(F.broadcast(picked), "doc_id")
