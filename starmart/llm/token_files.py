"""Token ids of a corpus as packed files in document order, written and read by Spark.

Documents are sorted by id across the files. A row of a file is a block: some
whole documents, their ids packed with Simple-8b (see ``simple8b``), and the
place where each document ends, so a reader decodes any block alone. Parquet
holds the blocks, which gives commits that survive lost executors.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starmart.llm.pieces import WORD, PieceTable, tokenizer
from starmart.llm.simple8b import pack, unpack
from starmart.session import new_work_dir
from starmart.sources.tables import read_table

BLOCK_IDS = 65_536
END_ID = 1
BLOCK = pa.schema([
    ("shard", pa.int32()), ("block", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("words", pa.binary()),
])


@lru_cache(maxsize=2)
def word_table(path: str) -> PieceTable:
    """Ids of words as little-endian 32-bit integers, kept for all tasks of a Python process.

    Where the tokenizer only lowers the case of plain letters and does not
    split them, words of such letters go straight to its merges.
    """
    encode = tokenizer(path)
    merge, lower = encode.model.tokenize, ascii_letters.lower()
    normal = encode.normalizer.normalize_str(ascii_letters) if encode.normalizer else ascii_letters
    direct = normal == lower and [p for p, _ in encode.pre_tokenizer.pre_tokenize_str(lower)] == [lower]

    def ids(word: str) -> bytes:
        if direct and word.isascii() and word.isalpha():
            return array("I", [t.id for t in merge(word.lower())]).tobytes()
        return array("I", encode.encode(word, add_special_tokens=False).ids).tobytes()

    return PieceTable(ids)


def write_token_files(docs: DataFrame, path: str, folder: str, end_id: int = END_ID) -> None:
    """Encode ``text`` of all documents and write the ids, in ``doc_id`` order, to ``folder``.

    ``path`` is a tokenizers file whose tokens never span white space. Each
    document ends with ``end_id``. A null text is empty; documents without an
    id come first; equal ids follow each other in the order of their texts.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard = tokenizer(path), TaskContext.get().partitionId()
        specials = [t.content for t in encode.get_added_tokens_decoder().values()]
        table, end = word_table(path), array("I", [end_id]).tobytes()

        def ids(text: str) -> bytes:
            if any(name in text for name in specials):
                return array("I", encode.encode(text, add_special_tokens=False).ids).tobytes()
            odd = any(c in text for c in "\x1c\x1d\x1e\x1f")
            return b"".join(map(table.__getitem__, WORD.findall(text) if odd else text.split()))

        block, first, doc_ids, texts, size = 0, 0, [], [], 0

        def row() -> pa.RecordBatch:
            ends = np.cumsum([len(t) // 4 for t in texts])
            words = pack(np.frombuffer(b"".join(texts), "<u4")).astype("<u8").tobytes()
            values = [[shard], [block], [first], [int(ends[-1])], [doc_ids], [ends.tolist()], [words]]
            return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(values, BLOCK)], schema=BLOCK)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                texts.append(ids(text or "") + end)
                doc_ids.append(doc_id)
                size += len(texts[-1]) // 4
                if size >= BLOCK_IDS:
                    yield row()
                    block, first, doc_ids, texts, size = block + 1, first + size, [], [], 0
        if texts:
            yield row()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, from_arrow_schema(BLOCK)).write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the files of ``folder``: a row per document with ``doc_id``, ``start`` and ``ids``.

    ``ids`` holds the ids as little-endian unsigned 32-bit integers. ``start``
    counts the ids of all documents before this one: those before it in its
    block, before the block in its file and in earlier files. Only the totals
    of the files, one per write task, are added up in one place and broadcast.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in batch.to_pylist():
                values = unpack(np.frombuffer(b["words"], "<u8"), b["n_ids"]).astype("<u4").tobytes()
                starts = [0, *b["ends"][:-1]]
                yield pa.RecordBatch.from_arrays([
                    pa.array(b["doc_ids"], pa.int64()),
                    pa.array([b["before"] + b["first"] + i for i in starts], pa.int64()),
                    pa.array([values[4 * i : 4 * j] for i, j in zip(starts, b["ends"])], pa.binary()),
                ], names=["doc_id", "start", "ids"])

    blocks = spark.read.schema(from_arrow_schema(BLOCK)).parquet(folder)
    totals = blocks.groupBy("shard").agg(F.sum("n_ids").alias("total"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("shard", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    return blocks.join(F.broadcast(before), "shard").mapInArrow(decode, "doc_id long, start long, ids binary")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to files, and report from those files what each holds."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = new_work_dir(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, files)
    return read_token_files(spark, files).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
