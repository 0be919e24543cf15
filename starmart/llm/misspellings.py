"""Group spelling variants: words one edit apart, each led to its most common form.

An edit spoils at most one of two disjoint chunks of a word. The shorter word
of a pair gives its chunks, the other one all grams that can meet a chunk: those
within a shift of one of the chunk's place. Half a word is shared by too many
others, so the half that may be spoiled is cut in two again by the same rule,
and what is joined is three quarters of a word. Every pair found is verified.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import stored

LEAST_LETTERS = 7
LEAST_OCCURRENCES = 2
#: A form is at least this many times as common as its variant.
FORM_FACTOR = 10
LETTERS = "A-Za-zÀ-ÿ"
COUNTED_AT_ONCE = 500_000


def lower_ascii(text: str) -> str:
    """The text with A-Z in lower case and all other letters as they are."""
    return text.encode().lower().decode()


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """How often each word of ``least_letters`` letters or more occurs in all texts: ``word``, ``n``.

    Words are unbroken runs of Latin letters with A-Z in lower case. Null texts hold none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, seen = re.compile(f"[{LETTERS}]{{{least_letters},}}"), Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch["text"].to_pylist():
                seen.update(words.findall(lower_ascii(text or "")))
                if len(seen) > COUNTED_AT_ONCE:
                    yield counted()
                    seen.clear()
        yield counted()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def quarter_cuts(length: Column) -> list[Column]:
    """Where a word of ``length`` is cut: in two halves, and each half in two."""
    half = F.floor(length / 2).cast("int")
    return [F.lit(0), F.floor(half / 2).cast("int"), half, F.floor((half + length) / 2).cast("int"), length]


def chunk_keys(word: Column, length: Column, shift: int) -> Column:
    """What is left of a word when an edit spoils one of its quarters, as an array of hashes.

    ``length`` is that of the pair's shorter word, whose cuts hold for both.
    Chunks before the edit keep their place, those after it move by ``shift``.
    """
    cuts = quarter_cuts(length)
    keys = []
    for k in range(4):
        before, after = F.substring(word, F.lit(1), cuts[k]), F.substring(word, cuts[k + 1] + 1 + shift, length)
        keys.append(F.xxhash64(F.lit(k), length, before, after))
    return F.array(*keys)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of different words that one inserted, deleted or replaced letter turns into each other.

    ``words`` has distinct, non-null ``word`` and ``n``. Returns ``a``, ``n_a``,
    ``b`` and ``n_b``, each pair once.
    """
    length = F.length("word")
    shorter = words.select(F.col("word").alias("a"), F.col("n").alias("n_a"), F.explode(chunk_keys(F.col("word"), length, 0)).alias("key"))
    grams = F.concat(chunk_keys(F.col("word"), length, 0), chunk_keys(F.col("word"), length - 1, 1))
    longer = words.select(F.col("word").alias("b"), F.col("n").alias("n_b"), F.explode(F.array_distinct(grams)).alias("key"))
    once = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    return shorter.join(longer, "key").where(once & (F.levenshtein("a", "b", 1) == 1)).drop("key").distinct()


def with_roots(forms: DataFrame) -> DataFrame:
    """Add ``root``: where following ``form`` from word to word ends (the word itself where it has none).

    ``forms`` has distinct ``word`` and a nullable ``form``. A form is
    ``FORM_FACTOR`` times as common as its variant, so chains are short; every
    round doubles the steps taken.
    """
    found = stored(forms.withColumn("root", F.coalesce("form", "word")), "roots")
    while True:
        ahead = found.where("root != word").select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(found.join(ahead, "root", "left").withColumn("root", F.coalesce("further", "root")), "roots")
        found = moved.drop("further")
        if moved.where("further is not null").isEmpty():
            return found


def spelling_groups(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_occurrences: int = LEAST_OCCURRENCES) -> DataFrame:
    """Every word of the texts with its number of near words, its form and its root.

    ``docs`` needs ``text``; more columns are ignored, and every row counts,
    repeated ones too. A word's ``form`` is its most common near word (of equally
    common ones the first in code-point order) if that is ``FORM_FACTOR`` times
    as common as the word, else null. Returns ``word``, ``form``, ``root``,
    ``n``, ``n_near`` and ``form_n``.
    """
    words = stored(word_counts(docs, least_letters).where(F.col("n") >= least_occurrences), "words")
    pairs = stored(near_words(words), "near-words")
    both = pairs.select("a", "b", "n_b").union(pairs.select("b", "a", "n_a")).toDF("word", "near", "near_n")
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    is_form = -F.col("best.rank") >= FORM_FACTOR * F.col("n")
    forms = words.join(best, "word", "left").select(
        "word",
        F.when(is_form, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.rank")).alias("form_n"),
    )
    return with_roots(forms).select("word", "form", "root", "n", "n_near", "form_n")
