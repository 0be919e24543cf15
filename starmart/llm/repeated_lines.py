"""Quality rules for documents: measures of one text, and lines that a host repeats across texts.

Everything runs on built-in expressions. Words are runs of characters other
than ASCII white space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.columns import bound
from starmart.session import stored
from starmart.sources.tables import read_table

SPACE = r"[ \t-\r]+"
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
#: A line is boilerplate when more documents of its host than this hold it: one copy or quotation is no habit of a host.
MOST_DOCUMENTS = 2
#: A document is depleted when less than this share of its words is left without boilerplate.
LEAST_LEFT = 0.3


def words_of(text: Column) -> Column:
    """The words of a text in order (null: none)."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def repeated_words(words: Column) -> Column:
    """How many words lie in a run of three words that the text holds twice or more.

    Runs are compared by 64-bit hashes. Only a text with a repeated run sorts
    its runs, by hash and place; equal neighbours are the repeated ones.
    """

    def runs(words: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(words) - 3)
        return F.transform(places, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(sorted_runs: Column) -> Column:
            return F.filter(sorted_runs, lambda r, k: (F.get(sorted_runs, k - 1)["h"] == r["h"]) | (F.get(sorted_runs, k + 1)["h"] == r["h"]))

        def spread(places: Column) -> Column:
            ahead = F.transform(places, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(places, k + 1) - p, F.lit(3))))
            return F.aggregate(ahead, F.lit(0), lambda total, n: total + n)

        return bound(bound(placed, repeated), lambda runs: bound(F.sort_array(runs["i"]), spread))

    def counted(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered(hashes)).otherwise(0)

    return F.when(F.size(words) > 3, bound(bound(words, runs), counted)).otherwise(0).cast("long")


def measures(text: Column, words: Column) -> dict[str, Column]:
    """Counts of words, their characters, symbols, repeated lines and repeated words of a text that is not null."""
    bare, plain = text, text
    for space in " \t\n\v\f\r":
        bare = F.replace(bare, F.lit(space), F.lit(""))
    for mark in SYMBOLS:
        plain = F.replace(plain, F.lit(mark), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda l: l.rlike(r"[^ \t-\r]"))
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(bare).cast("long"),
        "n_symbols": (F.length(text) - F.length(plain)).cast("long"),
        "n_dup_lines": bound(lines, lambda l: F.size(l) - F.size(F.array_distinct(l))).cast("long"),
        "n_repeat_words": repeated_words(words),
    }


def line_hashes(lines: Column) -> Column:
    """Hash of each line in lower case with runs of white space as one space; null for a blank line."""

    def hashed(line: Column) -> Column:
        return F.when(line != "", F.xxhash64(line))

    return F.transform(lines, lambda l: bound(F.trim(F.regexp_replace(F.lower(l), SPACE, " ")), hashed))


def boilerplate_lines(docs: DataFrame, host: str = "source") -> DataFrame:
    """Boilerplate lines of each distinct text of a host, as ``line_hashes`` gives them.

    A line is boilerplate if more than ``MOST_DOCUMENTS`` documents of the host
    hold it, however many the host has. Rows of one document count once for
    each text. Returns ``host_hash``, ``text_hash``
    and the array ``boilerplate`` where there are any.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.array_distinct(F.array_compact(line_hashes(F.split(text, "\n"))))
    keys = [F.xxhash64(F.col(host)).alias("host_hash"), F.xxhash64(text).alias("text_hash")]
    rows = docs.select(*keys, F.explode(lines).alias("line"))
    rows = stored(rows.groupBy("host_hash", "text_hash", "line").agg(F.count("*").alias("documents")), "lines")
    copies = docs.select(*keys, "doc_id").groupBy("host_hash", "text_hash", "doc_id").agg(F.count("*").alias("n"))
    extra = stored(copies.where("n > 1").groupBy("host_hash", "text_hash").agg(F.sum(F.col("n") - 1).alias("extra")), "repeated-rows")
    if not extra.isEmpty():
        known = rows.join(extra, ["host_hash", "text_hash"], "left")
        rows = known.withColumn("documents", F.col("documents") - F.coalesce("extra", F.lit(0))).drop("extra")
    frequent = rows.groupBy("host_hash", "line").agg(F.sum("documents").alias("holders")).where(F.col("holders") > MOST_DOCUMENTS)
    found = rows.join(frequent.select("host_hash", "line"), ["host_hash", "line"])
    return found.groupBy("host_hash", "text_hash").agg(F.collect_list("line").alias("boilerplate"))


def without_lines(text: Column, dropped: Column) -> Column:
    """The text without the lines whose hashes are in ``dropped``; the other lines stay as they are."""

    def kept(lines: Column) -> Column:
        return bound(line_hashes(lines), lambda hashes: F.filter(lines, lambda l, i: ~F.coalesce(F.array_contains(dropped, F.get(hashes, i)), F.lit(False))))

    return F.array_join(bound(F.split(text, "\n"), kept), "\n")


def judged(docs: DataFrame, host: str = "source") -> DataFrame:
    """Measure every document, remove its host's boilerplate lines and keep those that pass the rules.

    A document fails with fewer than ``LEAST_WORDS`` words, with over half of
    its words in repeated runs, or depleted: with less than ``LEAST_LEFT`` of
    its words left without boilerplate lines. Null texts are empty and fail.
    Gives ``doc_id``, the measures of the whole text, ``cleaned`` (the text
    without boilerplate lines), ``n_removed`` (the words it lost),
    ``base_failed`` and ``kept``.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    keys = docs.select("doc_id", F.xxhash64(F.col(host)).alias("host_hash"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    found = keys.withColumn("words", words_of(F.col("text")))
    found = found.select("doc_id", "host_hash", "text_hash", "text", *[c.alias(n) for n, c in measures(F.col("text"), F.col("words")).items()])
    found = found.join(boilerplate_lines(docs, host), ["host_hash", "text_hash"], "left")
    cleaned = F.when(F.col("boilerplate").isNull(), F.col("text")).otherwise(without_lines(F.col("text"), F.col("boilerplate")))
    found = found.withColumn("cleaned", cleaned)
    n_left = F.when(F.col("boilerplate").isNull(), F.col("n_words")).otherwise(F.size(words_of(F.col("cleaned"))))
    found = found.withColumn("n_removed", F.col("n_words") - n_left).drop("host_hash", "text_hash", "text", "boilerplate")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    left = F.col("n_words") - F.col("n_removed") >= LEAST_LEFT * F.col("n_words")
    return found.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & left)


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures, cleaned text and verdict of the quality rules for every document; its source is its host."""
    return judged(read_table(spark, folder, "documents"))
