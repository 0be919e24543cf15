"""Find license statements in texts with ordered rules.

A text is compared as its words: lower case, without punctuation. Each rule is a
regular expression over them that only runs if the text holds all words the
rule can't do without. Detections overlap: a notice holds a name, and a long name
holds a shorter one. A detection goes if it lies within another one of the same
or an earlier level, so the most telling and longest statement stands.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from starmart.sources.tables import read_table

#: Phrases whose label always stands, whatever they lie within.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Label, SPDX identifier in words, and names. Parts in braces stand for words written in several ways (see ``_PARTS``).
LICENSES = (
    ("mit", "mit", "mit {l}", "expat {l}", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit-0", "mit 0", "mit no attribution"),
    ("apache-1", "apache 1 1", "apache software {l} {v}1", "apache {l} {v}1"),
    ("apache-2", "apache 2 0", "apache (?:software )?{l} {v}2{0}", "apache 2{0} {l}", "apache2 {l}"),
    ("gpl-1", "gpl 1 0", "gpl {v}1{0}", "gnu general public {l} {v}1{0}"),
    ("gpl-2", "gpl 2 0", "gpl {v}2{0}", "gplv2", "gpl2", "gnu general public {l} {v}2{0}"),
    ("gpl-3", "gpl 3 0", "gpl {v}3{0}", "gplv3", "gpl3", "gnu general public {l} {v}3{0}"),
    ("gpl", "gpl", "gnu gpl", "gnu general public {l}"),
    ("lgpl-2", "lgpl 2 0", "lgpl {v}2{0}", "lgplv2", "gnu library general public {l}"),
    ("lgpl-2.1", "lgpl 2 1", "lgpl {v}2 1", "gnu lesser general public {l} {v}2 1"),
    ("lgpl-3", "lgpl 3 0", "lgpl {v}3{0}", "lgplv3", "gnu lesser general public {l} {v}3{0}"),
    ("lgpl", "lgpl", "gnu lgpl", "gnu lesser general public {l}"),
    ("agpl-3", "agpl 3 0", "agpl {v}3{0}", "agplv3", "gnu affero general public {l} {v}3{0}"),
    ("agpl", "agpl", "gnu agpl", "affero general public {l}"),
    ("gfdl", "gfdl 1 3", "gnu free documentation {l}", "gnu fdl"),
    ("bsd-0", "0bsd", "zero clause bsd", "bsd zero clause"),
    ("bsd-2", "bsd 2 clause", "(?:2|two) clause bsd", "bsd (?:2|two) clause", "simplified bsd {l}", "freebsd {l}"),
    ("bsd-3", "bsd 3 clause", "(?:3|three) clause bsd", "bsd (?:3|three) clause", "(?:new|revised|modified) bsd {l}"),
    ("bsd-4", "bsd 4 clause", "(?:4|four) clause bsd", "bsd (?:4|four) clause", "original bsd {l}"),
    ("bsd", "bsd", "bsd {l}", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("isc", "isc", "isc {l}"),
    ("mpl-1.1", "mpl 1 1", "mpl {v}1 1", "mozilla public {l} {v}1 1"),
    ("mpl-2", "mpl 2 0", "mpl {v}2{0}", "mozilla public {l} {v}2{0}"),
    ("mpl", "mpl", "mozilla public {l}"),
    ("epl-1", "epl 1 0", "epl {v}1{0}", "eclipse public {l} {v}1{0}"),
    ("epl-2", "epl 2 0", "epl {v}2{0}", "eclipse public {l} {v}2{0}"),
    ("epl", "epl", "eclipse public {l}"),
    ("edl", "edl 1 0", "eclipse distribution {l}"),
    ("cddl", "cddl 1 0", "common development and distribution {l}", "cddl {l}"),
    ("cpl", "cpl 1 0", "common public {l}"),
    ("cpal", "cpal 1 0", "common public attribution {l}"),
    ("eupl", "eupl 1 2", "european union public {l}", "eupl"),
    ("osl", "osl 3 0", "open software {l}"),
    ("afl", "afl 3 0", "academic free {l}"),
    ("artistic-1", "artistic 1 0", "artistic {l} {v}1{0}"),
    ("artistic-2", "artistic 2 0", "artistic {l} {v}2{0}"),
    ("artistic", "artistic", "artistic {l}"),
    ("zlib", "zlib", "zlib {l}", "zlib libpng {l}"),
    ("libpng", "libpng", "libpng {l}"),
    ("boost", "bsl 1 0", "boost software {l}"),
    ("busl", "busl 1 1", "business source {l}"),
    ("unlicense", "unlicense", "the unlicense", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "wtfpl", "wtfpl", "do what the fuck you want to public {l}"),
    ("beerware", "beerware", "beerware {l}", "beer ware {l}"),
    ("python", "python 2 0", "python software foundation {l}", "psf {l}"),
    ("postgresql", "postgresql", "postgresql {l}"),
    ("php", "php 3 01", "php {l}"),
    ("ruby", "ruby", "ruby {l}"),
    ("openssl", "openssl", "openssl {l}"),
    ("curl", "curl", "curl {l}"),
    ("unicode", "unicode 3 0", "unicode {l}"),
    ("ncsa", "ncsa", "ncsa open source {l}", "university of illinois {l}"),
    ("x11", "x11", "x11 {l}", "mit x11 {l}"),
    ("w3c", "w3c", "w3c software (?:notice and )?{l}"),
    ("upl", "upl 1 0", "universal permissive {l}"),
    ("ms-pl", "ms pl", "microsoft public {l}"),
    ("ms-rl", "ms rl", "microsoft reciprocal {l}"),
    ("cecill", "cecill 2 1", "cecill {l}", "licence cecill"),
    ("ofl", "ofl 1 1", "sil open font {l}", "open font {l}"),
    ("sspl", "sspl 1 0", "server side public {l}", "sspl"),
    ("elastic", "elastic 2 0", "elastic {l}"),
    ("odbl", "odbl 1 0", "open database {l}", "odbl"),
    ("odc-by", "odc by 1 0", "open data commons attribution {l}"),
    ("pddl", "pddl 1 0", "public domain dedication and {l}", "pddl"),
    ("ogl-uk", "ogl uk 3 0", "open government {l}"),
    ("openrail", "openrail", "openrail(?: m)?", "open rail {l}"),
    ("llama", "llama", "llama (?:2 |3 )?community {l}"),
    ("cc0", "cc0 1 0", "cc0", "cc zero", "creative commons zero"),
    ("cc-by-nc-nd", "cc by nc nd 4 0", "{c} by nc nd", "creative commons attribution {nc} {nd}"),
    ("cc-by-nc-sa", "cc by nc sa 4 0", "{c} by nc sa", "creative commons attribution {nc} {sa}"),
    ("cc-by-nc", "cc by nc 4 0", "{c} by nc", "creative commons attribution {nc}"),
    ("cc-by-nd", "cc by nd 4 0", "{c} by nd", "creative commons attribution {nd}"),
    ("cc-by-sa", "cc by sa 4 0", "{c} by sa", "creative commons attribution {sa}"),
    ("cc-by", "cc by 4 0", "{c} by", "creative commons attribution"),
    ("cc", "cc", "creative commons {l}"),
)
_PARTS = {
    "{l}": "(?:license|licence)",
    "{v}": "(?:version |v ?)?",
    "{0}": "(?: 0)?",
    "{c}": "(?:cc|creative commons)",
    "{nc}": "(?:noncommercial|non commercial)",
    "{nd}": "(?:noderivs|noderivatives|no derivs|no derivatives)",
    "{sa}": "(?:sharealike|share alike)",
}
_NOTICE = "(?:licensed|released|distributed|available|published|provided|covered|shared|redistributed) under (?:the )?(?:terms (?:and conditions )?of )?(?:the )?"

#: Statements that name no license, by label.
HINTS = (
    ("unknown", "(?:licensed|released|distributed) under"),
    ("unknown", "see the {l} file"),
    ("unknown", "{l} agreement"),
    ("public-domain", "(?:in|into|to) the public domain"),
    ("all-rights-reserved", "all rights reserved"),
    ("non-commercial", "for {nc} use only"),
)

#: How sure a detection of each level is: a set phrase, a notice or identifier, a name alone, a hint.
CONFIDENCE = {"phrase": 1.0, "notice": 1.0, "name": 0.6, "hint": 0.3}
LEVELS = tuple(CONFIDENCE)


class Rule(NamedTuple):
    """A pattern over words, its label and level, and the words it can't match without."""

    level: str
    label: str
    pattern: re.Pattern
    needs: frozenset[bytes]


class Detection(NamedTuple):
    """Where a rule matched: the numbers of its first and last word, from 0."""

    level: str
    label: str
    first: int
    last: int
    kept: bool


def rule(level: str, label: str, pattern: str) -> Rule:
    """A rule that matches ``pattern`` between spaces.

    It can't do without the words that stand outside all groups; a version may
    be joined with the number after it.
    """
    plain = pattern.replace("{v}", "#")
    for short, long in _PARTS.items():
        pattern, plain = pattern.replace(short, long), plain.replace(short, " ")
    while (without := re.sub(r"\(\?:[^()]*\)\??", " ", plain)) != plain:
        plain = without
    needs = frozenset(w.encode() for w in plain.split() if w.isalnum())
    return Rule(level, label, re.compile(f"(?<= )(?:{pattern})(?= )".encode()), needs)


@lru_cache(maxsize=1)
def rules() -> list[Rule]:
    """All rules in order: set phrases, notices and identifiers, names, hints."""
    names = [(label, name) for label, _, *found in LICENSES for name in found]
    return [
        *(rule("phrase", label, phrase) for phrase, label in PHRASES.items()),
        *(rule("notice", label, f"spdx {{l}} identifier {words}") for label, words, *_ in LICENSES),
        *(rule("notice", label, _NOTICE + name) for label, name in names),
        *(rule("name", label, name) for label, name in names),
        *(rule("hint", label, pattern) for label, pattern in HINTS),
    ]


#: Keeps digits, lower-case letters and bytes of other characters, and makes a space of everything else.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    """The words of a text: runs of letters, digits and characters beyond ASCII, with A-Z in lower case (null: none)."""
    return (text or "").encode().translate(_WORD_BYTES).split()


def detect(words: list[bytes]) -> list[Detection]:
    """Every place where a rule matches, in order of place; ``kept`` says whether it stands."""
    present = _keywords().intersection(words)
    active = [r for r in rules() if r.needs <= present] if present else []
    if not active:
        return []
    text, found = b" " + b" ".join(words) + b" ", []
    for order, r in enumerate(active):
        place, at = 0, 0
        for m in r.pattern.finditer(text):
            place, at = place + text.count(b" ", at, m.start()), m.start()
            found.append((place - 1, place - 1 + m.group().count(b" "), LEVELS.index(r.level), order, r.label))
    return sorted(resolved(found), key=lambda d: (d.first, d.last, LEVELS.index(d.level)))


def resolved(found: list[tuple[int, int, int, int, str]]) -> list[Detection]:
    """Mark which of the places (first and last word, level, rule order, label) stand.

    A place goes if another one of the same or an earlier level contains it; of
    equal places of a level the earliest rule's stands. Set phrases always stand.
    """
    out = []
    for level, name in enumerate(LEVELS):
        reach = -1
        for first, last, at, _, label in sorted((f for f in found if f[2] <= level), key=lambda f: (f[0], -f[1], f[2], f[3])):
            if at == level:
                out.append(Detection(name, label, first, last, last > reach or level == 0))
            reach = max(reach, last)
    return out


@lru_cache(maxsize=1)
def _keywords() -> frozenset[bytes]:
    return frozenset().union(*(r.needs for r in rules()))


def license_statements(text: Column) -> Column:
    """The license statements of a text: a struct of ``n_words`` and ``found``.

    ``found`` lists ``level``, ``label``, ``first`` and ``last`` (words, from 0)
    and ``kept``. Null and empty texts have no words and no statements.
    """

    @pandas_udf("struct<n_words: long, found: array<struct<level: string, label: string, first: long, last: long, kept: boolean>>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch:
                words = words_of(text)
                rows.append((len(words), [d._asdict() for d in detect(words)]))
            yield pd.DataFrame(rows, columns=["n_words", "found"])

    return scan(text)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every document, with the places of the set phrases and how sure the surest statement is."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", license_statements(F.col("text")).alias("s")).select("doc_id", "s.n_words", "s.found")
    phrases, kept = F.filter("found", lambda d: d["level"] == "phrase"), F.filter("found", lambda d: d["kept"])

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(places["label"])), ",")

    surest = F.array_max(F.transform(kept, lambda d: F.element_at(F.create_map(*[F.lit(x) for p in CONFIDENCE.items() for x in p]), d["level"])))
    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases["first"]).alias("first_word"),
        F.array_max(phrases["first"]).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(kept).alias("labels"),
        F.coalesce(surest, F.lit(0.0)).alias("score"),
    )
