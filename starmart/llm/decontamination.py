"""Find passages of a benchmark in documents with SimHash fingerprints of item-sized windows.

A window can only be similar to an item if it holds one of the item's rarest
runs of five words. So only texts with such a run are cut into windows, as long
as the item and placed so that a shared run lines up. Equal windows are judged once.

A 256-bit fingerprint of a window finds the items it may be similar to: it is cut
into ``BLOCKS`` blocks, and an index holds every value within ``BLOCK_RADIUS`` bits of
each item's blocks. Fingerprints that differ in up to ``RADIUS`` bits always agree
that closely in some block. The pairs found are compared by their weighted runs.

Everything runs on built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.columns import bound
from starmart.session import stored
from starmart.sources.tables import read_table

RUN = 5
SIMILARITY = 0.8
#: Allows for the rounding of summed weights.
ROUNDING = 1e-9
#: Blocks of 16 bits in a fingerprint, four for each 64-bit hash.
BLOCKS = 16
BLOCK_RADIUS = 2
RADIUS = BLOCKS * (BLOCK_RADIUS + 1) - 1
#: All ways to change a block by at most ``BLOCK_RADIUS`` bits.
CHANGES = [bits for bits in range(1 << 16) if bits.bit_count() <= BLOCK_RADIUS]
#: The lowest bit of each of a hash's four blocks.
LANES = 0x0001000100010001
#: Votes are counted in 15 bits; of a longer window, evenly spaced words vote.
MOST_VOTES = (1 << 15) - 1


def words_of(text: Column) -> Column:
    """Runs of letters and digits in lower case (null: none)."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def runs_of(words: Column, size: int = RUN) -> Column:
    """Hash of each run of ``size`` words in order; of all words where there are fewer (no words: none)."""

    def hashes(words: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(words) - size)
        runs = F.transform(places, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)]))
        short = F.when(F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<bigint>"))
        return F.when(F.size(words) >= size, runs).otherwise(short)

    return bound(words, hashes)


def simhash(words: Column) -> Column:
    """Blocks of a 256-bit fingerprint: each bit is set if more than half of the words' hashes have it.

    Four votes are counted at once, in the four blocks of a long.
    """
    right, left = (lambda value, by, name=name: F.call_function(name, value, by) for name in ("shiftrightunsigned", "shiftleft"))
    none, lanes = F.lit(0).cast("long"), F.lit(LANES)

    def majorities(hashes: Column) -> Column:
        # Lifts a count above half of the votes over the next power of two.
        lift = (F.lit(1 << 14) - 1 - F.floor(F.size(hashes) / 2)) * lanes

        def add(found: Column, bit: Column) -> Column:
            votes = F.aggregate(hashes, none, lambda total, h: total + right(h, bit).bitwiseAND(lanes))
            return found.bitwiseOR(left(right(votes + lift, F.lit(14)).bitwiseAND(lanes), bit))

        return F.aggregate(F.sequence(F.lit(0), F.lit(15)), none, add)

    def blocks(words: Column) -> Column:
        step = F.floor(F.size(words) / MOST_VOTES) + 1
        voting = F.filter(words, lambda w, i: i % step == 0)
        hashes = F.transform(F.sequence(F.lit(1), F.lit(BLOCKS // 4)), lambda seed: F.transform(voting, lambda w: F.xxhash64(w, seed)))
        cut = [F.lit(16 * k) for k in range(4)]
        return F.flatten(F.transform(F.transform(hashes, majorities), lambda h: F.transform(F.array(*cut), lambda at: right(h, at).bitwiseAND(F.lit(65535).cast("long")).cast("int"))))

    return bound(words, blocks)


def item_texts(items: DataFrame) -> DataFrame:
    """``item_id``, ``words`` and ``item``, which is the same for items of the same words; items without words are left out."""
    split = items.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    return split.withColumn("item", F.xxhash64("words"))


def indexed(items: DataFrame) -> DataFrame:
    """The words' weighted runs, fingerprint and number for each different item; one of under ``RUN`` words is one run.

    A run weighs one over the number of items that hold it, so phrases common
    to many items count little.
    """
    split = item_texts(items).groupBy("item").agg(F.first("words").alias("words"))
    split = split.withColumn("blocks", simhash(F.col("words"))).withColumn("runs", runs_of(F.col("words")))
    rows = split.select("item", F.size("words").alias("n_words"), "blocks", F.posexplode("runs").alias("place", "run"))
    holders = rows.groupBy("run").agg(F.count_distinct("item").alias("holders"))
    return stored(rows.join(holders, "run").withColumn("weight", 1 / F.col("holders")), "benchmark-runs")


def telling_runs(bench: DataFrame) -> DataFrame:
    """The rarest runs of each item, together heavier than what a similar window may lack."""
    runs = bench.select("item", "n_words", "run", "weight").distinct()
    item = Window.partitionBy("item")
    rarer = F.sum("weight").over(item.orderBy(F.desc("weight"), "run")) - F.col("weight")
    runs = runs.withColumn("rarer", rarer).withColumn("whole", F.sum("weight").over(item))
    return runs.where(F.col("rarer") <= (1 - SIMILARITY) * F.col("whole") + ROUNDING).select("run", "n_words").distinct()


def aligned_windows(texts: DataFrame, bench: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_words`` and ``words`` of every window in which a run lies where an item has it."""
    sizes = [r.n_words for r in bench.where(F.col("n_words") < RUN).select("n_words").distinct().collect()]
    split = texts.select("text_hash", words_of(F.col("text")).alias("words"))
    found = split.select("text_hash", F.posexplode(runs_of(F.col("words"))).alias("at", "run"))
    for size in sizes:
        found = found.union(split.select("text_hash", F.posexplode(runs_of(F.col("words"), size))))
    found = stored(found.join(bench.select("run"), "run", "left_semi").distinct(), "benchmark-hits")

    places = bench.select("run", "place", "n_words").distinct()
    windows = found.join(places, "run").select("text_hash", F.greatest(F.col("at") - F.col("place"), F.lit(0)).alias("start"), "n_words").distinct()
    telling = found.join(telling_runs(bench), "run").select("text_hash", "n_words").distinct()
    windows = windows.join(telling, ["text_hash", "n_words"], "left_semi").groupBy("text_hash").agg(F.collect_list(F.struct("start", "n_words")).alias("windows"))

    cut = texts.join(windows, "text_hash").select("doc_id", words_of(F.col("text")).alias("words"), "windows")
    window = F.transform("windows", lambda w: F.struct(w["start"].alias("start"), w["n_words"].alias("n_words"), F.slice("words", w["start"] + 1, w["n_words"]).alias("words")))
    return cut.select("doc_id", F.inline(window))


def near_items(windows: DataFrame, bench: DataFrame) -> DataFrame:
    """``window`` and ``item`` of every two fingerprints within ``RADIUS`` bits, and of few others; each pair once."""
    index = bench.select("item", "n_words", F.col("blocks").alias("item_blocks")).distinct()
    index = index.select("*", F.posexplode("item_blocks").alias("block", "value")).withColumn("change", F.explode(F.array(*map(F.lit, CHANGES))))
    index = index.select("item", "n_words", "item_blocks", "block", F.col("value").bitwiseXOR(F.col("change")).alias("value"))
    looked_up = windows.select("window", F.col("n_words").alias("size"), "blocks", F.posexplode("blocks").alias("at", "found"))
    close = F.zip_with("blocks", "item_blocks", lambda a, b: F.bit_count(a.bitwiseXOR(b)) <= BLOCK_RADIUS)
    first = F.array_position(close, True) == F.col("at") + 1
    same = (F.col("size") == F.col("n_words")) & (F.col("at") == F.col("block")) & (F.col("found") == F.col("value"))
    return looked_up.join(index, same & first).select("window", "item")


def passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that hold a passage similar to a benchmark item, items of the same words being one.

    Needs ``doc_id`` and ``text``, and ``item_id`` and ``text``; more columns
    are ignored. Null texts hold nothing, and rows that repeat a ``doc_id`` count as
    one document. Runs that the item lacks weigh as much as the item's do on
    average. Returns one row per document and different item with a weighted
    similarity of at least ``SIMILARITY``: ``doc_id``, ``item`` (see ``item_texts``),
    ``start`` (the first word of the best window) and ``similarity``.
    """
    bench = indexed(items)
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").where(F.col("text").isNotNull())
    cut = stored(aligned_windows(texts, bench).withColumn("window", F.xxhash64("words")), "benchmark-windows")
    # Near the end of a text a window may be shorter than the item.
    windows = cut.groupBy("window", "n_words").agg(F.first("words").alias("words"))
    windows = windows.select("window", "n_words", simhash(F.col("words")).alias("blocks"), F.array_distinct(runs_of(F.col("words"))).alias("runs"))
    windows = stored(windows, "benchmark-fingerprints")

    whole = bench.groupBy("item", "n_words").agg(F.collect_set(F.struct("run", "weight")).alias("item_runs"))
    close = near_items(windows, bench).join(whole, "item").join(windows.select("window", "n_words", "runs"), ["window", "n_words"])

    def weight(runs: Column) -> Column:
        return F.aggregate(runs, F.lit(0.0), lambda total, r: total + r["weight"])

    shared = F.filter("item_runs", lambda r: F.array_contains("runs", r["run"]))
    others = (F.size("runs") - F.size(shared)) * weight(F.col("item_runs")) / F.size("item_runs")
    close = close.select("window", "n_words", "item", weight(shared).alias("both"), weight(F.col("item_runs")).alias("whole"), others.alias("others"))
    scored = close.withColumn("similarity", F.col("both") / (F.col("whole") + F.col("others"))).where(F.col("similarity") >= SIMILARITY - ROUNDING)
    placed = cut.select("doc_id", "start", "n_words", "window").join(scored, ["window", "n_words"])
    best = placed.groupBy("doc_id", "item").agg(F.max(F.struct("similarity", -F.col("start"))).alias("best"))
    return best.select("doc_id", "item", (-F.col("best.col2")).alias("start"), "best.similarity")


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``passages`` with the ``item_id`` of every item, so that each of several equal items has its own row."""
    members = item_texts(items).select("item", "item_id").distinct()
    return passages(docs, items).join(members, "item").select("doc_id", "item_id", "start", "similarity")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the place and the first of the items that are equal to it."""
    items = read_table(spark, folder, "benchmark")
    first = item_texts(items).groupBy("item").agg(F.min("item_id").alias("item_id"))
    return passages(read_table(spark, folder, "documents"), items).join(first, "item").select("doc_id", "item_id", "start", "similarity")
