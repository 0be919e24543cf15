"""Group near-duplicate documents with b-bit MinHash and confirmed links.

Each document's set of word shingles gives ``MINIMA`` minima. Bands of whole
minima find candidates: two documents meet if they share a band. The low bits
of all minima, packed into ``SIGNATURE`` words, estimate the similarity of
candidates by counting bits, corrected for low bits that agree by chance.
Candidates well below the wanted similarity go; the others are confirmed on
their full shingle sets, so no wrong link survives.

Equal sets are one node from the start. Within a band, nodes are first linked
to its smallest node. Only nodes that this leaves in different components are
compared with each other, in blocks, so a large group of copies costs little
more than one comparison each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.shingles import mix, shingles, word_hashes
from starmart.session import stored
from starmart.sources.tables import read_table

MINIMA = 768
LOW_BITS = 4
SIGNATURE = MINIMA * LOW_BITS // 64
BANDED = 128
BLOCK_NODES = 512
_FACTORS = np.random.default_rng(11).integers(0, 2**31, MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def band_rows(similarity: float) -> int:
    """The most minima per band that still miss fewer than one in a million links at ``similarity``."""
    return next((r for r in range(8, 1, -1) if (1 - similarity**r) ** (BANDED // r) < 1e-6), 1)


def least_estimate(similarity: float) -> float:
    """Estimates below this are four standard errors under ``similarity``."""
    chance = 2.0**-LOW_BITS
    agree = chance + (1 - chance) * similarity
    return similarity - 4 * (agree * (1 - agree) / MINIMA) ** 0.5 / (1 - chance)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct shingle hashes of a text."""
    return np.unique(shingles(word_hashes(text), size))


def minima(found: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set that is not empty."""
    short, least = (found >> np.uint64(32)).astype(np.uint32), np.full(MINIMA, 2**32 - 1, np.uint32)
    for i in range(0, len(short), 1024):
        np.minimum(least, np.multiply.outer(_FACTORS, short[i : i + 1024]).min(1), out=least)
    return least


def sketches(docs: DataFrame, size: int, similarity: float) -> DataFrame:
    """Set size, a hash of the whole set, band keys and packed low bits of every document's text."""
    rows = band_rows(similarity)
    bands = BANDED // rows
    schema = "doc_id long, n_shingles long, set_hash long, bands array<long>, low array<long>"

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = mix(np.arange(1, bands + 1, dtype=np.uint64))
        weights = mix(np.arange(100, 100 + rows, dtype=np.uint64)) | np.uint64(1)
        places = np.arange(16, dtype=np.uint64) * np.uint64(4)
        for batch in batches:
            sizes, sets, keys, low = [], [], [], []
            for text in batch["text"].to_pylist():
                found = shingle_set(text, size)
                sizes.append(len(found))
                if not len(found):
                    sets.append(None), keys.append(None), low.append(None)
                    continue
                least = minima(found).astype(np.uint64)
                sets.append((found.sum() ^ mix(found).sum()).view(np.int64))
                keys.append(mix((least[: bands * rows].reshape(bands, rows) * weights).sum(1) + salt).view(np.int64))
                bits = mix(least) & np.uint64(15)
                low.append((bits.reshape(SIGNATURE, 16) << places).sum(1).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()), pa.array(keys, pa.list_(pa.int64())), pa.array(low, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_hash", "bands", "low"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, schema)


def estimated(a: Column, b: Column) -> Column:
    """Similarity estimated from two packed signatures, corrected for chance agreement."""
    nibbles = F.lit(0x1111111111111111)

    def differing(x: Column, y: Column) -> Column:
        odd = x.bitwiseXOR(y)
        odd = odd.bitwiseOR(F.shiftrightunsigned(odd, 1))
        return F.bit_count(odd.bitwiseOR(F.shiftrightunsigned(odd, 2)).bitwiseAND(nibbles))

    other = F.aggregate(F.zip_with(a, b, differing), F.lit(0), lambda total, n: total + n)
    return 1 - other / MINIMA / (1 - 2.0**-LOW_BITS)


def compared(members: DataFrame, least: float) -> DataFrame:
    """Pairs of nodes in different components that share a band and are estimated at ``least`` or more.

    A band's nodes are dealt into blocks of about ``BLOCK_NODES``, and every
    two blocks meet in one place. A pair is given once, by its first common band.
    """
    blocks = F.ceil(F.col("n") / BLOCK_NODES).cast("int")
    mine = F.pmod(F.xxhash64("node"), blocks).cast("int")
    dealt = members.withColumn("mine", mine).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    dealt = dealt.select("band", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"), "mine", "node", "component", "bands", "low")

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            keys = list(zip(*(batch[c].to_pylist() for c in ("band", "i", "j"))))
            cuts = [k for k in range(1, len(keys)) if keys[k] != keys[k - 1]]
            if waiting and keys and tuple(waiting[-1][c][-1].as_py() for c in ("band", "i", "j")) != keys[0]:
                yield from compare(waiting)
                waiting = []
            for start, end in zip([0, *cuts], [*cuts, len(keys)]):
                if start:
                    yield from compare(waiting)
                    waiting = []
                if end > start:
                    waiting.append(batch.slice(start, end - start))
        if waiting:
            yield from compare(waiting)

    def compare(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit = pa.Table.from_batches(parts)
        node, component, mine = (unit[c].to_numpy() for c in ("node", "component", "mine"))
        if (component == component[0]).all():
            return
        low = unit["low"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(node), -1)
        bands = unit["bands"].combine_chunks().flatten().to_numpy().reshape(len(node), -1)
        band, i, j = (unit[c][0].as_py() for c in ("band", "i", "j"))
        nibbles, found = np.uint64(0x1111111111111111), []
        for k in range(len(node)):
            rest = np.flatnonzero((component != component[k]) & (node > node[k]) & ((mine != mine[k]) | (i == j)))
            odd = low[rest] ^ low[k]
            odd |= odd >> np.uint64(1)
            differing = np.bitwise_count((odd | odd >> np.uint64(2)) & nibbles).sum(1, dtype=np.int64)
            near = rest[1 - differing / MINIMA / (1 - 2.0**-LOW_BITS) >= least]
            same = bands[near] == bands[k]
            found.append((k, near[bands[k][same.argmax(1)] == band] if len(near) else near))
        a = np.concatenate([np.full(len(near), node[k]) for k, near in found])
        b = np.concatenate([node[near] for _, near in found])
        if len(a):
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return dealt.repartition("band", "i", "j").sortWithinPartitions("band", "i", "j").mapInArrow(pairs, "a long, b long")


def confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of ``pairs`` whose full shingle sets share at least ``percent`` of their union."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, right = None, None
        for batch in batches:
            keep = []
            for a, b in zip(batch["text_a"].to_pylist(), batch["text_b"].to_pylist()):
                if b != last:
                    last, right = b, shingle_set(b, size)
                left = shingle_set(a, size)
                common = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * common >= percent * (len(left) + len(right) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
    both = both.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node``, ``component``.

    Every round takes the smallest label among neighbours and then the label
    of that label, so long chains shorten fast. Labels are kept as tables.
    """
    edges = stored(links.union(links.select("b", "a")).distinct(), "edges")
    labels = stored(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m")).select("node", F.least("node", "m").alias("component")), "labels")
    while True:
        near = edges.join(labels, edges.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        nearer = labels.join(near, labels.node == near.a).select("node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("far"))
        moved = stored(nearer.join(jump, "component", "left").select("node", "old", F.least("component", "far").alias("component")), "labels")
        labels = moved.select("node", "component")
        if moved.where("component != old").isEmpty():
            return labels


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` in a hundred.

    ``docs`` needs ``doc_id`` and ``text``; more columns are ignored. Returns a
    row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    id reachable by links) and ``kept`` (whether that is its own id). Texts with
    fewer than ``size`` words are one shingle. Null and blank texts, and rows
    without an id, link with nothing and are kept.
    """
    found = stored(sketches(docs, size, percent / 100), "sketches")
    with_set = found.where("set_hash is not null and doc_id is not null")
    best = with_set.groupBy("set_hash").agg(F.min(F.struct("doc_id", "bands", "low")).alias("s"))
    nodes = stored(best.select("set_hash", F.col("s.doc_id").alias("node"), "s.bands", "s.low"), "nodes")

    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1")
    members = stored(banded.join(shared, "band"), "members")
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(members.select("node").distinct(), "node")
    texts = stored(texts.groupBy("node").agg(F.max("text").alias("text")), "texts")

    least = least_estimate(percent / 100)
    low = nodes.select("node", "low")
    stars = members.where("node != hub").select("node", "hub").distinct()
    stars = stars.join(low, "node").join(low.select(F.col("node").alias("hub"), F.col("low").alias("hub_low")), "hub")
    stars = stars.where(estimated(F.col("low"), F.col("hub_low")) >= least).select(F.col("node").alias("a"), F.col("hub").alias("b"))
    first = components(confirmed(stars, texts, size, percent))

    placed = members.join(first, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = placed.groupBy("band").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo != hi").select("band")
    open_nodes = placed.join(mixed, "band").join(nodes.select("node", "bands", "low"), "node")
    links = confirmed(compared(open_nodes, least), texts, size, percent)
    of = first.select(F.col("node").alias("a"), F.col("component").alias("ca"))
    links = links.join(of, "a", "left").join(of.toDF("b", "cb"), "b", "left")
    second = components(links.select(F.coalesce("ca", "a").alias("a"), F.coalesce("cb", "b").alias("b")).where("a != b"))

    groups = nodes.select("set_hash", "node").join(first, "node", "left").select("set_hash", F.coalesce("component", "node").alias("node"))
    groups = groups.join(second, "node", "left").select("set_hash", F.coalesce("component", "node").alias("group_id"))
    return found.join(groups, "set_hash", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("group_id", "doc_id")).alias("component_id"),
        F.coalesce(F.col("group_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at least 85 in a hundred shared."""
    return near_duplicates(read_table(spark, folder, "documents"), size=3, percent=85)
