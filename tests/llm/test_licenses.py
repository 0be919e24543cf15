"""License statements in sentences made up for the tests, and set phrases against a plain search."""

import random
import re

import pytest
from pyspark.sql import functions as F

from starmart.llm.licenses import LICENSES, PHRASES, Detection, detect, document_licenses, license_statements, resolved, rules, words_of

SAID = [
    ("Released under the MIT License.", {"mit"}),
    ("Licensed under CC BY-NC-SA 4.0.", {"cc-by-nc", "cc-by-nc-sa"}),
    ("Creative Commons Attribution-NonCommercial-NoDerivatives", {"cc-by-nc-nd"}),
    ("This work is licensed under the GNU General Public License, version 3.", {"gpl-3"}),
    ("Use it under GPL v2 or GPLv3", {"gpl-2", "gpl-3"}),
    ("SPDX-License-Identifier: LGPL-2.1", {"lgpl-2.1"}),
    ("the BSD licence, not the 3-clause BSD License", {"bsd", "bsd-3"}),
    ("Copyright. All rights reserved.", {"all-rights-reserved"}),
    ("Distributed under terms of its own", {"unknown"}),
    ("er kommt mit dem Zug, by 2 or 3", set()),
]


@pytest.mark.parametrize(("text", "labels"), SAID)
def test_labels_that_stand(text, labels):
    assert {d.label for d in detect(words_of(text)) if d.kept} == labels


def test_every_license_is_found_by_its_identifier():
    assert len(rules()) > 300
    for label, identifier, *_ in LICENSES:
        found = [d for d in detect(words_of(f"a SPDX-License-Identifier: {identifier}; b")) if d.kept and d.level != "phrase"]
        assert found[0].label == label and found[0].first == 1


def test_contained_places_go_unless_their_level_is_earlier():
    places = [(0, 9, 3, 0, "hint"), (2, 5, 2, 1, "inner"), (2, 7, 2, 2, "outer"), (2, 7, 2, 3, "later"), (6, 8, 2, 4, "overlaps"), (3, 3, 0, 5, "phrase"), (7, 8, 3, 6, "hint")]
    assert {(d.label, d.first, d.last) for d in resolved(places) if d.kept} == {("hint", 0, 9), ("outer", 2, 7), ("overlaps", 6, 8), ("phrase", 3, 3)}
    assert Detection("name", "inner", 2, 5, False) in resolved(places)


def test_set_phrases_equal_a_plain_search(spark, tmp_path):
    source = random.Random(4)
    parts = ["Under the MIT license", "apache license,\nversion 2", "CC", "by-nc", "cc by nc", "the", "é", "MITé", "license", "2.0", "--", " "]
    texts = [" ".join(source.choice(parts) for _ in range(source.randrange(40))) for _ in range(80)]
    texts += ["", None, " ", "cc by nc " * 40_000]
    rows = [(i, t, "clashes") for i, t in enumerate([*texts, texts[0]])]
    spark.createDataFrame(rows, "doc_id long, text string, found string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in document_licenses(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for doc_id, text, _ in rows:
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        found = []
        for phrase, label in PHRASES.items():
            wanted = phrase.split()
            found += [(i, label) for i in range(len(words)) if words[i : i + len(wanted)] == wanted]
        starts, r = [i for i, _ in found], got[doc_id]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(found), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in found}))
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(","))
        assert 0 <= r.score <= 1 and (r.score == 1) >= bool(found)


def test_an_empty_table_has_no_statements(spark):
    docs = spark.createDataFrame([], "text string")
    assert docs.select(license_statements(F.col("text"))).count() == 0
