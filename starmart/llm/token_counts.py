"""Count the tokens of every text without shuffling a single piece of it.

Two lookups answer almost every piece (see ``pieces``). The first is a hash
table of the token counts of frequent pieces, broadcast once; its size is
bounded by ``TABLE_PIECES``. What it misses, each worker encodes with the
tokenizer and keeps in a bounded table of its own. The frequent pieces come
from a sample of documents; the sample decides only the speed, never a count.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from starmart.llm.pieces import LONGEST_KEPT, PIECE, PieceTable, special_pattern, tokenizer
from starmart.sources.tables import read_table

SAMPLE_DOCUMENTS = 2_000
TABLE_PIECES = 65_536
TOKEN_LIMIT = 512


def frequent_pieces(docs: DataFrame, text: str = "text", size: int = TABLE_PIECES) -> list[str]:
    """The most frequent pieces of about ``SAMPLE_DOCUMENTS`` documents, at most ``size``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: Counter = Counter()
            for value in batch["text"]:
                seen.update(p for p in PIECE.findall(value or "") if len(p) <= LONGEST_KEPT)
            yield pd.DataFrame({"piece": list(seen), "n": list(seen.values())})

    share = min(1.0, SAMPLE_DOCUMENTS / max(1, docs.count()))
    counts = docs.select(F.col(text).alias("text")).sample(share, seed=1).mapInPandas(count, "piece string, n long")
    top = counts.groupBy("piece").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece").limit(size)
    return [row.piece for row in top.collect()]


def token_counts(docs: DataFrame, path: str, text: str = "text") -> Column:
    """A column with the number of tokens of ``text``; null counts as an empty text.

    ``path`` is a byte-level BPE file of the tokenizers library. No begin or
    end token is added; special strings within a text count as one token each.
    """
    spark = docs.sparkSession
    encode = tokenizer(path)
    frequent = {p: len(encode.encode(p, add_special_tokens=False)) for p in frequent_pieces(docs, text)}
    shared = spark.sparkContext.broadcast(frequent)

    @pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        special, encode = special_pattern(path), tokenizer(path)
        table = PieceTable(lambda piece: len(encode.encode(piece, add_special_tokens=False)), shared.value)

        def tokens(value: str | None) -> int:
            parts = special.split(value or "") if special else [value or ""]
            return len(parts) // 2 + sum(sum(map(table.__getitem__, PIECE.findall(p))) for p in parts[::2])

        for batch in batches:
            yield batch.map(tokens, na_action=None).astype("int64")

    return count(F.col(text))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size in bytes and tokens of every document, marking those over ``TOKEN_LIMIT`` tokens."""
    docs = read_table(spark, folder, "documents")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts(docs, path).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
