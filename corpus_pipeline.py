"""Prepare a corpus for training: from raw documents to token ids, stage by stage.

Each stage takes ``(spark, docs, folder)``, where ``docs`` has the columns of
``documents`` and ``folder`` holds the other tables, and works on all rows of
``docs``. The last stage adds the token ids.

Null and blank texts count as empty: the classifier judges them like any other,
and those it keeps stay to the end, without token ids. Of rows that share an id,
one stays, with the text that sorts last. More columns pass through unchanged; one
that has the name of an added column gets ``source_`` before its name.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import bpe_codec, decontamination, near_duplicates, personal_data, quality
from starmart.llm.labelled import training_sample
from starmart.session import stored
from starmart.sources.tables import read_table


def free_name(name: str, taken: list[str]) -> str:
    """``name``, with ``source_`` before it as often as it takes to differ from all of ``taken``."""
    while name.lower() in {c.lower() for c in taken}:
        name = f"source_{name}"
    return name


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the quality classifier, trained on the labels, accepts."""
    labels = read_table(spark, folder, "labels")
    model = quality.train(training_sample(docs, labels, "quality", F.lit(False), quality.SAMPLE_DOCUMENTS))
    score = free_name("quality", docs.columns)
    return quality.scored(docs, model, score).where(F.col(score) >= quality.PREDICTED_FROM).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and one row of it."""
    dropped = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id")
    repeated = stored(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    last = F.max_by(F.struct(*docs.columns), F.coalesce("text", F.lit("")))
    once = docs.join(repeated, "doc_id").groupBy("doc_id").agg(last.alias("row")).select("row.*")
    docs = docs.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that hold no passage of the benchmark."""
    found = decontamination.contaminated(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind in brackets, and count the characters again."""
    redacted = docs.withColumn("text", personal_data.redacted(personal_data.train_classifier(docs)))
    return redacted.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add ``ids``, the token ids of each text, and ``n_tokens``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for name in ("ids", "n_tokens"):
        docs = docs.withColumnRenamed(name, free_name(name, docs.columns))
    encoded = docs.withColumn("ids", bpe_codec.encode_texts(F.col("text"), path))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", redact_personal_data),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, keeping each one's result as a table."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
