"""Find personal data by fixed patterns and by labelers that vote on doubtful spans.

E-mail and IP addresses, payment cards and international phone numbers have
patterns that decide alone. National numbers, credentials, names and addresses
do not: for these, labelers look at the form of a span, at lists of known words
and beginnings, at the words before it and at how varied it is, and vote.
Expectation-maximisation starts from how far each labeler is trusted and
estimates from all votes how reliable it is, without labelled data. The
probabilities it gives train a logistic span classifier that also knows the
span's make-up and has the final say.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from starmart.sources.tables import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "number", "credential", "name", "address")

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: National phone and identity numbers: groups of digits, seven to thirteen in all.
_NUMBER = re.compile(r"(?<![\w.+-])\(?[0-9]{2,4}\)?(?:[ .-][0-9]{2,5}){1,4}(?![\w-])")
#: Keys and passwords: long unbroken runs that mix letters and digits.
_CREDENTIAL = re.compile(r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*[0-9])(?=[0-9_+/-]*[A-Za-z])[A-Za-z0-9_+/-]{16,}+(?![A-Za-z0-9_+/-])")

#: Two or three capitalised words, and a house number with up to three of them.
_NAME = re.compile(r"(?<![\w.-])(?!(?:Mr|Mrs|Ms|Dr|Dear|Name|Contact)\b)[A-Z][a-z]{1,15}(?: [A-Z]\.)?(?: [A-Z][a-z]{1,20}){1,2}(?![\w-])")
_ADDRESS = re.compile(r"(?<![\w.,/-])[0-9]{1,5}[a-z]?(?: [A-Z][a-z]{1,20}\.?){1,3}(?![\w-])")
CANDIDATES = (("number", _NUMBER), ("credential", _CREDENTIAL), ("address", _ADDRESS), ("name", _NAME))

_NUMBER_FORM = re.compile(r"[0-9]{3}-[0-9]{2}-[0-9]{4}|\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}|0[0-9]{1,4}(?:[ .-][0-9]{2,5})+")
#: A key or password mixes cases; digests, which may be either, do not.
_CREDENTIAL_FORM = re.compile(r"(?=[^a-z]*[a-z])(?=[^A-Z]*[A-Z]).+")
_DATE_FORM = re.compile(r"(?:19|20)[0-9]{2}[ .-][0-9]{1,2}(?:[ .-][0-9]{1,2})?|[0-9]{1,2}[ .-][0-9]{1,2}[ .-](?:19|20)?[0-9]{2}")
#: How keys of well-known services begin.
KEY_BEGINNINGS = ("AKIA", "ASIA", "ghp_", "gho_", "sk_live_", "sk_test_", "xoxb-", "xoxp-", "AIza", "eyJ")
FIRST_NAMES = frozenset(
    """
    Alexander Alice Andrea Andrew Anna Anne Antonio Barbara Carlos Carmen Catherine Charles Charlotte Christian Claire Daniel
    David Elena Elizabeth Emily Emma Eva Francisco Frank George Hannah Hans Helen Ingrid Isabel James Jean Jennifer Jessica
    Joan John Jorge Joseph Juan Julia Julie Karen Karl Katharina Laura Linda Lucas Luis Manuel Maria Marie Mark Martin Mary
    Matthew Michael Miguel Monika Nicolas Olivia Patricia Paul Pedro Peter Petra Philippe Pierre Rachel Richard Robert Sabine
    Sandra Sarah Sophie Stefan Stephen Susan Thomas Ursula William Wolfgang
    """.split()
)
STREETS = frozenset("Street St Road Rd Avenue Ave Lane Drive Boulevard Square Court Way Terrace Strasse Weg Platz Allee Gasse".split())
#: Capitalised words that go with each other without naming anybody.
OTHER_NAMES = frozenset("The This New North South East West United University Institute Street Road Park River Lake Mount Saint Chapter Figure".split())
PERSONAL_CUES = re.compile(
    r"(?i)\b(?:password|passwd|pwd|token|secret|key|login|tel|telephone|phone|mobile|call|fax|ssn|passport|account|id"
    r"|mr|mrs|ms|dr|dear|name|contact|patient|customer|signed|address|lives at|home|ship to|resident)\W*$"
)
OTHER_CUES = re.compile(r"(?i)\b(?:version|v|page|pages|isbn|issn|order|price|section|chapter|figure|table|no|year|commit|sha|md5|digest|checksum|build|in|the|of)\W*$")

#: How often each labeler is right, as trusted before any vote is seen, and what share of all spans that trust weighs as much as.
LABELERS = {"form": 0.7, "list": 0.95, "context": 0.95, "variety": 0.6}
TRUST = 0.5

Span = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield "email", start, found.end()
            free = found.end()
        at = text.find("@", max(free, at + 1))


_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def base_spans(text: str | None) -> list[Span]:
    """Spans the fixed patterns find, by start and then kind; code points, end exclusive.

    Each kind's matches are the leftmost that do not overlap; those that break
    the kind's rule (number range, digit count, check digit) are dropped.
    """
    if not text or not _ANCHOR.search(text):
        return []
    found = list(_emails(text)) if "@" in text else []
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m.group().split(".")):
            found.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", m.start(), m.end()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= sum(map(str.isdigit, m.group())) <= 15:
            found.append(("phone", m.start(), m.end()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


_ANCHOR = re.compile("[0-9@]")


def doubtful_spans(text: str | None, base: list[Span]) -> list[tuple[Span, tuple[int, ...]]]:
    """Spans that only votes can settle, outside the ``base`` spans, each with its votes and make-up.

    A vote is 1 for personal, -1 for not and 0 for no opinion. Spans for which no
    list or context speaks either way are left out among names and addresses.
    """
    if not text:
        return []
    taken, found = sorted((i, j) for _, i, j in base), []
    for kind, pattern in CANDIDATES if _ANCHOR.search(text) else CANDIDATES[-1:]:
        added = []
        for m in pattern.finditer(text):
            i, j = m.span()
            at = bisect_left(taken, (j,))
            digits = sum(map(str.isdigit, m.group()))
            if at and taken[at - 1][1] > i or kind == "number" and not 7 <= digits <= 13:
                continue
            cast = votes(kind, m.group(), text[max(0, i - 24) : i])
            if kind in ("name", "address") and not (cast[1] > 0 or cast[2] > 0):
                continue
            added.append((i, j))
            found.append(((kind, i, j), (*cast, *make_up(m.group()))))
        taken = sorted(taken + added)
    return found


def votes(kind: str, span: str, before: str) -> tuple[int, ...]:
    """Votes by form, by lists of known words, by the words before and by how varied the characters are."""
    words = span.replace(".", "").split()
    if kind == "number":
        by_form = -1 if _DATE_FORM.fullmatch(span) else int(bool(_NUMBER_FORM.fullmatch(span)))
        by_list = -int(span[:2] in ("19", "20"))
    elif kind == "credential":
        by_form, by_list = int(bool(_CREDENTIAL_FORM.fullmatch(span))), int(span.startswith(KEY_BEGINNINGS))
    elif kind == "name":
        by_form, by_list = int(len(words) == 2), -1 if OTHER_NAMES.intersection(words) else int(words[0] in FIRST_NAMES)
    else:
        by_form, by_list = int(len(words) > 2), 1 if words[-1] in STREETS else -1
    by_context = 1 if PERSONAL_CUES.search(before) else -1 if OTHER_CUES.search(before) else 0
    by_variety = 1 if len(set(span)) >= (9 if kind == "credential" else 5) else -1
    return by_form, by_list, by_context, by_variety


def make_up(span: str) -> tuple[int, int]:
    """What else the classifier sees of a span: its length (0 to 3) and whether it has separators."""
    return min(3, len(span) // 12), int(any(c in " .-/_" for c in span))


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Chance that each vote pattern is personal, by expectation-maximisation.

    Each labeler has its own chances of each vote for personal and for other
    spans; where it has no opinion, it says nothing either way. They start from
    the trust in ``LABELERS``, which stays in every round as made-up spans, so
    rare votes or votes that all agree don't turn a good labeler into a bad one.
    """
    trust, weight = np.array(list(LABELERS.values())), TRUST * counts.sum() + 1
    personal = weight * np.column_stack([1 - trust, trust])
    cast = patterns[:, :, None] == np.array([-1, 1])
    by_vote, share = [personal, personal[:, ::-1]], [0.5, 0.5]
    for _ in range(rounds):
        likelihood = [np.log(s) + (cast * np.log(v / v.sum(1, keepdims=True))).sum((1, 2)) for v, s in zip(by_vote, share)]
        chance = 1 / (1 + np.exp(np.clip(likelihood[1] - likelihood[0], -50, 50)))
        weights = chance * counts, (1 - chance) * counts
        by_vote = [np.tensordot(w, cast, 1) + made_up for w, made_up in zip(weights, (personal, personal[:, ::-1]))]
        share = [(w.sum() + weight) / (counts.sum() + 2 * weight) for w in weights]
    return chance


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic weights of the votes and make-up of a doubtful span, by kind; the last weight is constant."""

    weights: dict[str, tuple[float, ...]]

    def personal(self, kind: str, cast: tuple[int, ...]) -> bool:
        weights = self.weights.get(kind)
        return weights is not None and float(np.dot(weights, (*cast, 1))) > 0


def train_classifier(docs: DataFrame, text: str = "text") -> SpanClassifier:
    """Count the vote patterns of all documents and train a classifier on their estimated chances.

    There are at most 81 patterns of four votes and 8 make-ups for each kind, so what
    reaches the driver does not grow with the documents. Without doubtful spans of a
    kind, none of that kind is ever personal.
    """

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: Counter = Counter()
            for value in batch["text"]:
                seen.update((s[0], v) for s, v in doubtful_spans(value, base_spans(value)))
            yield pd.DataFrame([(k, list(v), n) for (k, v), n in seen.items()], columns=["kind", "votes", "n"])

    counted = docs.select(F.col(text).alias("text")).mapInPandas(count, "kind string, votes array<int>, n long")
    rows = counted.groupBy("kind", "votes").agg(F.sum("n").alias("n")).orderBy("kind", "votes").collect()
    weights = {}
    for kind in {r.kind for r in rows}:
        patterns = np.array([r.votes for r in rows if r.kind == kind])
        counts = np.array([r.n for r in rows if r.kind == kind], float)
        weights[kind] = fit_logistic(patterns, estimate(patterns[:, : len(LABELERS)], counts), counts)
    return SpanClassifier(weights)


def fit_logistic(votes_cast: np.ndarray, chance: np.ndarray, counts: np.ndarray) -> tuple[float, ...]:
    """Weights of a logistic regression on soft labels, by Newton's method with a small ridge."""
    x, w = np.column_stack([votes_cast, np.ones(len(votes_cast))]).astype(float), np.zeros(votes_cast.shape[1] + 1)
    share = counts / counts.sum()
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (share * (chance - p)) - 0.01 * w
        w += np.linalg.solve((x.T * (share * p * (1 - p))) @ x + 0.01 * np.eye(len(w)), slope)
    return tuple(w.tolist())


def all_spans(text: str | None, classifier: SpanClassifier) -> list[Span]:
    """Base spans and the doubtful ones found personal, by start and then kind."""
    base = base_spans(text)
    added = [s for s, v in doubtful_spans(text, base) if classifier.personal(s[0], v)]
    return sorted(base + added, key=lambda s: (s[1], KINDS.index(s[0])))


def spans_of(classifier: SpanClassifier, text: str = "text") -> Column:
    """All spans of a text column as an array of ``kind``, ``start`` and ``end`` (null text: none)."""

    @pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def find(batch: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": i, "end": j} for k, i, j in all_spans(t, classifier)] for t in batch], dtype=object)

    return find(F.col(text))


def redacted(classifier: SpanClassifier, text: str = "text") -> Column:
    """The text with each span replaced by its kind in brackets, as in ``[EMAIL]``; null stays null."""

    @pandas_udf("string")
    def redact(batch: pd.Series) -> pd.Series:
        return batch.map(lambda t: None if t is None else redact_text(t, all_spans(t, classifier)), na_action=None)

    return redact(F.col(text))


def redact_text(text: str, spans: list[Span]) -> str:
    """Replace spans by their kind; of overlapping ones the first stands and covers the others."""
    out, done = [], 0
    for kind, i, j in spans:
        if i >= done:
            out += [text[done:i], f"[{kind.upper()}]"]
        done = max(done, j)
    return "".join([*out, text[done:]])


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts per base kind, a digest of the base spans, and all spans."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", spans_of(train_classifier(docs)).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kinds(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of_kinds(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    digest = F.sha2(listed(of_kinds(*BASE_KINDS)), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, listed(F.col("found")).alias("spans"))
