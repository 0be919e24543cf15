"""Align the tokens that two tokenizers make of the same text, and count which ids go together.

Both id lists of a text cover the same bytes. The byte offsets where tokens end
are the keys of one dictionary for each list, with the tokens' places as
values. The offsets found in both, in order, slice the lists into groups, and
within a group every token of one list is linked with every token of the other.

How many documents hold an id pair linked is counted over the whole corpus.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starmart.llm.bpe_codec import SPLIT, byte_symbols
from starmart.session import stored
from starmart.sources.tables import read_table

CHARS_AT_ONCE = 1_000_000
#: Links of a larger group are counted id by id instead of one by one.
LARGE_GROUP = 10_000
#: Pairs looked up in a broadcast table, at most; the others are joined.
FREQUENT_PAIRS = 262_144


def common_cuts(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each list end by each offset at which a token of both ends."""
    a_at, b_at = dict(zip(a_ends.tolist(), count(1))), dict(zip(b_ends.tolist(), count(1)))
    common = sorted(a_at.keys() & b_at.keys())
    return np.array([a_at[end] for end in common], np.int64), np.array([b_at[end] for end in common], np.int64)


def links_of(a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct linked id pairs of a text, the id of A above that of B in one integer, and how often each is linked."""
    a_from, b_from = np.concatenate([[0], a_cuts[:-1]]), np.concatenate([[0], b_cuts[:-1]])
    a_size, b_size = a_cuts - a_from, b_cuts - b_from
    small = a_size * b_size <= LARGE_GROUP
    size = (a_size * b_size)[small]
    within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    width = np.repeat(b_size[small], size)
    left = a[np.repeat(a_from[small], size) + within // width]
    right = b[np.repeat(b_from[small], size) + within % width]
    pairs, times = np.unique(left << 32 | right, return_counts=True)
    for i in np.flatnonzero(~small):
        (x, k), (y, n) = (np.unique(ids[start:end], return_counts=True) for ids, start, end in ((a, a_from[i], a_cuts[i]), (b, b_from[i], b_cuts[i])))
        more, at = np.unique(np.concatenate([pairs, np.add.outer(x << 32, y).ravel()]), return_inverse=True)
        total = np.zeros(len(more), np.int64)
        np.add.at(total, at, np.concatenate([times, np.multiply.outer(k, n).ravel()]))
        pairs, times = more, total
    return pairs, times


def written(ids: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The decimal ids of each group, joined by commas."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.concatenate([[0], cuts]), pa.int32()), pa.array(ids).cast(pa.string())), ",")


class Aligner:
    """Aligns texts by a byte-level BPE file of the tokenizers library (A) and a sentencepiece model (B).

    The ids of A must follow the order of its merges, as published byte-level
    vocabularies do; they then serve as merge ranks, and strings of special
    tokens are plain text.
    """

    def __init__(self, path_a: str, path_b: str):
        with open(path_a, encoding="utf-8") as file:
            model = json.load(file)["model"]
        vocabulary, to_byte = model["vocab"], byte_symbols()
        merged = [m.replace(" ", "") if isinstance(m, str) else "".join(m) for m in model["merges"]]
        ids = [vocabulary[t] for t in merged]
        if ids != sorted(ids):
            raise ValueError(f"the ids of {path_a} don't follow its merges")
        ranks = {bytes(map(to_byte.__getitem__, t)): vocabulary[t] for t in [*to_byte, *merged]}
        self.a = tiktoken.Encoding("byte-level", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_file=path_b)
        self.b_bytes = [self._piece_bytes(i) for i in range(self.b.get_piece_size())]
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_sizes[list(ranks.values())] = list(map(len, ranks))
        self.b_sizes = np.array(list(map(len, self.b_bytes)))

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def encoded(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of both tokenizers for a space and the text; none where either side doesn't spell it byte for byte."""
        if not text:
            return [], []
        a, b = self.a.encode_ordinary(" " + text), self.b.encode(text)
        spelled = self.a.decode_bytes(a) == b"".join(map(self.b_bytes.__getitem__, b)) == (" " + text).encode()
        return (a, b) if spelled else ([], [])

    def align(self, texts: list[str | None]) -> list[pa.Array]:
        """Columns ``n_a``, ``n_b``, ``n_groups``, ``groups``, ``pairs`` and ``times`` of some texts (see ``aligned_documents``)."""
        columns: list[list] = [[], [], [], [], [], []]
        for text in texts:
            a, b = (np.array(ids, np.int64) for ids in self.encoded(text))
            a_cuts, b_cuts = common_cuts(np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b]))
            groups = pc.binary_join_element_wise(written(a, a_cuts), written(b, b_cuts), "|")
            groups = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(groups)], pa.int32()), groups), ";")
            for column, value in zip(columns, (len(a), len(b), len(a_cuts), groups[0], *links_of(a, b, a_cuts, b_cuts))):
                column.append(value)
        numbers = [pa.array(c, pa.int64()) for c in columns[:3]]
        ends = pa.array(np.cumsum([0, *map(len, columns[4])]), pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.empty(0, np.int64), *c]), pa.int64())) for c in columns[4:]]
        return [*numbers, pa.array(columns[3], pa.string()), *lists]


@lru_cache(maxsize=1)
def aligner(path_a: str, path_b: str) -> Aligner:
    """The aligner of two tokenizer files, loaded once per Python process."""
    return Aligner(path_a, path_b)


def aligned_documents(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Each document's aligned tokens.

    Returns per row of ``docs``: ``doc_id``, ``n_a`` and ``n_b`` (tokens),
    ``groups`` (decimal ids as ``a1,a2|b1;a3|b2,b3``), ``n_groups``, and the
    distinct linked id pairs ``pairs`` with the times each is linked,
    ``times``. Texts that are null or empty, or that the tokens of either side
    don't spell byte for byte, have none of these. More columns are ignored.
    """
    schema = "doc_id long, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<long>"

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_a", "n_b", "n_groups", "groups", "pairs", "times"]
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
            cuts = [*np.flatnonzero(np.diff(sizes // CHARS_AT_ONCE)) + 1, len(sizes)]
            for start, end in zip([0, *cuts], cuts):
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays([part["doc_id"], *aligner(path_a, path_b).align(part["text"].to_pylist())], names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, schema)


def pair_counts(found: DataFrame) -> DataFrame:
    """In how many documents each id pair is linked, and whether that is the most of its A id.

    Each row of ``found`` (see ``aligned_documents``) is one document. Returns
    ``pair``, ``documents`` and ``best``. Only one number for each id of A,
    no more than its vocabulary has, may be broadcast.
    """
    counts = found.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
    counts = stored(counts.withColumn("a", F.shiftright("pair", 32)), "pair-counts")
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    return counts.join(F.broadcast(most), "a").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))


def frequent_from(counts: DataFrame, limit: int) -> float:
    """The lowest power of two that at most ``limit`` pairs reach in documents."""
    sizes = counts.groupBy(F.floor(F.log2("documents")).alias("power")).agg(F.count("*").alias("n")).collect()
    above, power = 0, 64
    for row in sorted(sizes, reverse=True):
        above += row.n
        if above > limit:
            break
        power = row.power
    return 2.0**power


def link_strength(found: DataFrame, row: str, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """Sums over each document's links of the corpus-wide counts of their pairs.

    ``found`` needs a unique column ``row``, ``pairs`` and ``times``. Returns
    ``row``, ``n_links``, ``n_best`` (links whose pair is the most common of its
    A id, ties included) and ``count_sum``; documents without links are absent.
    At most ``frequent_pairs`` pairs are broadcast. The others are joined; each
    is in few documents, so no key of that join is large.
    """
    counts = stored(pair_counts(found), "pairs")
    floor = F.lit(frequent_from(counts, frequent_pairs))
    frequent, rare = counts.where(F.col("documents") >= floor), counts.where(F.col("documents") < floor)
    links = found.select(row, F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    common = links.join(F.broadcast(frequent), "pair")
    others = links.join(F.broadcast(frequent.select("pair")), "pair", "left_anti").join(rare, "pair")
    best = F.when(F.col("best"), F.col("times")).otherwise(0)
    sums = [F.sum("times").alias("n_links"), F.sum(best).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum")]
    return common.unionByName(others).groupBy(row).agg(*sums)


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Aligned tokens of every document: counts, a digest of the groups, and how common its links are."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    paths = os.path.join(tokenizers, "byte_bpe_50k.json"), os.path.join(tokenizers, "piece_bpe_32k.model")
    found = aligned_documents(read_table(spark, folder, "documents"), *paths)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    found = found.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", digest, "pairs", "times")
    found = stored(found, "alignments")
    sums = found.drop("pairs", "times").join(link_strength(found, "row"), "row", "left")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_links", "n_best", "count_sum")]
    return sums.select("doc_id", "n_a", "n_b", "n_groups", *counts, "groups_sha256")
