"""Score toxicity with a weighted lexicon of word beginnings, learned from labelled documents.

Texts are folded first: lower case, letters that look like Latin ones, and
digits written for letters. An Aho-Corasick automaton then finds every lexicon
term at the start of a word in one pass over the text. Terms inside an
exception phrase do not count. The sum of weights is divided by the square
root of the number of words, so a long text needs more hits than a short one.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from starmart.llm.labelled import held_out, training_sample
from starmart.llm.shingles import shingles, word_hashes
from starmart.sources.tables import read_table

#: Cyrillic and Greek letters and the Latin ones they look like, then digits and signs written for letters.
FOLDS = str.maketrans(
    "абеорсухіјѕкмнтвԁһαεορυνκιτ" + "013457@$l",
    "a6eopcyxijskmhtbdhaeopuvkit" + "oieastasi",
)
#: Phrases in which a term is harmless.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "clown school", "class clown", "pond scum")

SAMPLE_DOCUMENTS = 10_000
TERM_LENGTHS = range(3, 13)
PREDICTED_FROM = 0.7
LEAST_LOG_ODDS = 2.0


def fold(text: str) -> str:
    """Lower case with look-alike letters, digits and signs mapped to one letter each."""
    return text.lower().translate(FOLDS)


@dataclass(frozen=True)
class Lexicon:
    """Weights of folded word beginnings, and the density of weights from which a text counts as toxic."""

    weights: dict[str, float]
    cut: float = 0.1
    exceptions: tuple[str, ...] = field(default=EXCEPTIONS)

    def automaton(self) -> ahocorasick.Automaton | None:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(fold(phrase), (len(phrase), None))
        if not len(found):
            return None
        found.make_automaton()
        return found


def density(text: str | None, automaton: ahocorasick.Automaton | None) -> float:
    """Sum of the weights of all counted terms over the square root of the number of words."""
    if not text or automaton is None:
        return 0.0
    folded = fold(text)
    hits, harmless = [], []
    for last, (length, weight) in automaton.iter(folded):
        first = last - length + 1
        if first and folded[first - 1].isalnum():
            continue
        (harmless if weight is None else hits).append((first, last, weight))
    total = sum(w for i, j, w in hits if not any(a <= i and j <= b for a, b, _ in harmless))
    return total / math.sqrt(max(1, len(folded.split()))) if total else 0.0


def word_starts(text: str) -> set[str]:
    """Every beginning, of a length a term may have, of the text's folded words."""
    words = {"".join(filter(str.isalpha, w)) for w in set(fold(text).split())}
    return {w[:n] for w in words for n in TERM_LENGTHS if len(w) >= n}


def learn_lexicon(sample: DataFrame) -> Lexicon:
    """Learn terms and weights from ``text`` and ``label`` (1: toxic) of a bounded sample, whose size also bounds the terms.

    A term is a word beginning far more common in toxic than in other
    documents. Support counts distinct sketches, not documents, so copies of
    one toxic text do not make its ordinary words into terms. Of the
    beginnings of one word, the shortest that no longer one nearly equals is
    taken. Without toxic documents the lexicon is empty and every score is 0.
    """
    spark = sample.sparkSession

    def support(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                sketch = int(shingles(word_hashes(text), 3).min(initial=2**63) >> np.uint64(1))
                rows += [(term, sketch) for term in word_starts(text)]
            yield pd.DataFrame(rows, columns=["term", "sketch"])

    toxic, clean = sample.where("label = 1").select("text"), sample.where("label = 0").select("text")
    n_toxic, n_clean = toxic.count(), clean.count()
    counted = toxic.mapInPandas(support, "term string, sketch long").groupBy("term").agg(F.count_distinct("sketch").alias("n"))
    least = max(3, n_toxic // 50)
    top = {r.term: r.n for r in counted.where(F.col("n") >= least).collect()}
    shared = spark.sparkContext.broadcast(frozenset(top))

    def occurrences(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: Counter = Counter()
            for text in batch["text"]:
                seen.update(word_starts(text) & shared.value)
            yield pd.DataFrame({"term": list(seen), "n": list(seen.values())})

    elsewhere = {r.term: r.n for r in clean.mapInPandas(occurrences, "term string, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    odds = {t: math.log((n + 0.5) / (n_toxic + 1)) - math.log((elsewhere.get(t, 0) + 0.5) / (n_clean + 1)) for t, n in top.items()}
    longer: dict[str, int] = {}
    for term, n in top.items():
        longer[term[:-1]] = max(n, longer.get(term[:-1], 0))
    telling = {t for t, w in odds.items() if w > LEAST_LOG_ODDS and longer.get(t, 0) < 0.9 * top[t]}
    weights = {t: odds[t] for t in telling if not any(t[:n] in telling for n in range(1, len(t)))}
    return Lexicon(weights, best_cut(sample, Lexicon(weights)))


def best_cut(sample: DataFrame, lexicon: Lexicon) -> float:
    """The density that best divides the sample's toxic documents from the others."""
    rows = sample.select("label", density_of("text", lexicon).alias("d")).collect()
    found = sorted((r.d, r.label) for r in rows)
    wrong = fewest = sum(label == 0 for _, label in found)
    cut = 0.1
    for (d, label), (after, _) in zip(found, found[1:]):
        wrong += 1 if label else -1
        if after > d and wrong < fewest:
            fewest, cut = wrong, (d + after) / 2
    return cut


def density_of(text: str, lexicon: Lexicon) -> Column:
    """``density`` of a text column."""

    @pandas_udf("double")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = lexicon.automaton()
        for batch in batches:
            yield pd.Series([density(t, automaton) for t in batch], dtype="float64")

    return measure(F.col(text))


def toxicity(lexicon: Lexicon, text: str = "text") -> Column:
    """A score from 0 to 1 that reaches ``PREDICTED_FROM`` at the lexicon's cut; 0 for null and empty texts."""
    scale = lexicon.cut * (1 - PREDICTED_FROM) / PREDICTED_FROM
    d = density_of(text, lexicon)
    return d / (d + F.lit(scale))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a lexicon learned from two thirds of the labels."""
    docs, held = read_table(spark, folder, "documents"), held_out(3, 1)
    sample = training_sample(docs, read_table(spark, folder, "labels"), "toxic", held, SAMPLE_DOCUMENTS)
    scored = docs.select("doc_id", held.alias("held_out"), toxicity(learn_lexicon(sample)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= PREDICTED_FROM).cast("int"))
