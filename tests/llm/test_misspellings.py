"""Spelling variants on words made up for the tests, against a comparison of all pairs."""

import random
from collections import Counter

from pyspark.sql import functions as F

from starmart.llm.misspellings import near_words, spelling_groups


def edits(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + c + b for a, b in cuts for c in letters}
    return found - {word}


def plain_groups(counts):
    letters = sorted(set("".join(counts)))
    rows = {}
    for word, n in counts.items():
        near = edits(word, letters) & counts.keys()
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= 10 * n else None
        rows[word] = [form, None, n, len(near), counts.get(form)]
    for word, row in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        row[1] = root
    return {w: tuple(r) for w, r in rows.items()}


def test_groups_equal_a_comparison_of_all_pairs(spark):
    source = random.Random(2)
    words = ["".join(source.choice("abé") for _ in range(source.randrange(7, 12))) for _ in range(150)]
    words += [w[:i] + c + w[i + k :] for w in words[:50] for i, c, k in [(source.randrange(len(w)), source.choice(["", "b", "ab"]), 1)]]
    text = [w for w in words for _ in range(source.choice([1, 2, 3, 30, 400]))]
    # A chain of forms over three words, and words of equal count.
    text += ["chained"] * 2 + ["chainedx"] * 20 + ["chainedxy"] * 200 + ["chainedxyz"] * 2_000 + ["hundred"] * 20 + ["hundreds"] * 200 + ["ahundred"] * 200
    source.shuffle(text)
    rows = [(i, " ".join(text[i::50]).upper().replace("É", "é"), "clashes") for i in range(50)] + [(90, None, None), (91, "", None), (92, "short 1234567 once_only", None)]
    got = spelling_groups(spark.createDataFrame(rows, "doc_id long, text string, word string")).collect()
    counts = {w: n for w, n in Counter(text).items() if n > 1 and len(w) >= 7}
    assert {r.word: tuple(r)[1:] for r in got} == plain_groups(counts)
    assert len(got) == len(counts)
    assert next(r.root for r in got if r.word == "chained") == "chainedxyz"


def test_very_long_words_and_empty_tables(spark):
    long = "ab" * 50_000
    words = spark.createDataFrame([(long, 2), (long[1:], 3), (long + "ba", 4)], "word string, n long")
    assert [(len(r.a), len(r.b)) for r in near_words(words).collect()] == [(99_999, 100_000)]
    assert spelling_groups(words.select(F.col("word").alias("text")).limit(0)).count() == 0
