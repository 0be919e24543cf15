"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import stored


def held_out(folds: int, fold: int, doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: its id's hash falls in ``fold`` of ``folds``."""
    crc = F.crc32(F.col(doc_id).cast("string").cast("binary"))
    return F.coalesce(crc % folds == fold, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, held: Column, rows: int) -> DataFrame:
    """Text and label of at most ``rows`` labelled documents outside the held-out fold.

    The documents are those whose ids hash lowest, so the sample is the same
    on every run. Documents without a label or text are left out; of several
    labels the highest counts. Only ids and labels, at most ``rows``, are broadcast.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held)
    chosen = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull())
    return stored(texts.join(F.broadcast(chosen), "doc_id").select("text", "label"), "training-sample")
