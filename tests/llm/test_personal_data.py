"""Personal data in a corpus made up for the tests: none of these people, keys or numbers exist."""

import random

import pytest

from starmart.llm.personal_data import BASE_KINDS, all_spans, base_spans, train_classifier

HEX, MIXED = "0123456789abcdef", "ABCDEFGHJKLMNPQRSTabcdefghjkmnpqrst23456789"


def corpus(source):
    """Sentences as (text, personal part or None), commits and order numbers far more often than the rest."""

    def some(letters, n):
        return "".join(source.choice(letters) for _ in range(n))

    def digits(form):
        return "".join(source.choice("123456789") if c == "9" else c for c in form)

    made = [
        (200, lambda: "see commit %s for the change", lambda: some(HEX, 40), False),
        (200, lambda: "your order %s was sent today", lambda: digits("999-9999-999"), False),
        (40, lambda: "published on %s in print", lambda: digits("2019-03-19"), False),
        (20, lambda: "walk along the %s until noon", lambda: source.choice(["North River Road", "Green Park", "West Lake"]), False),
        (20, lambda: "his ssn %s is known", lambda: digits("999-99-9999"), True),
        (20, lambda: 'token = "%s" in the file', lambda: some(HEX, 40), True),
        (5, lambda: "password: %s", lambda: source.choice(["hunter2Hunter2hunter2", "correct4Horse4battery"]), True),
        (20, lambda: "login with %s", lambda: "ghp_" + some(MIXED, 36), True),
        (20, lambda: "we met Mr %s there", lambda: source.choice(["John Miller", "Peter Novak", "Paul Weber"]), True),
        (20, lambda: "she lives at %s now", lambda: digits("99 ") + source.choice(["Baker Street", "Long Mill Lane"]), True),
    ]
    return [(frame() % part, part, personal) for n, frame, value, personal in made for part in [value() for _ in range(n)]]


@pytest.fixture(scope="module")
def judged(spark):
    rows = corpus(random.Random(6))
    docs = spark.createDataFrame([(t, "clashes") for t, *_ in rows] + [(None, ""), ("", None)], "text string, spans string")
    return rows, train_classifier(docs)


def test_precision_and_recall(judged):
    rows, classifier = judged
    found = [[t[i:j] for _, i, j in all_spans(t, classifier)] for t, *_ in rows]
    right = sum(part in f for f, (_, part, personal) in zip(found, rows) if personal)
    assert right / sum(personal for *_, personal in rows) > 0.95
    assert right / sum(map(len, found)) > 0.95


def test_base_spans_stay(judged):
    _, classifier = judged
    text = "Mr John Miller, john@example.com, 10.0.0.1, +1 (415) 555-0100, 4111 1111 1111 1111, order 123-4567-891"
    assert [s for s in all_spans(text, classifier) if s[0] in BASE_KINDS] == base_spans(text)
    assert len(base_spans(text)) == 4


def test_long_texts_take_linear_time(judged):
    _, classifier = judged
    text = "call 415-555-0100 or John Smith, " * 20_000
    assert len(all_spans(text, classifier)) >= 20_000
    assert all_spans("Aa " * 100_000 + "1-" * 100_000, classifier) is not None


def test_without_documents_nothing_doubtful_is_personal(spark):
    classifier = train_classifier(spark.createDataFrame([], "text string"))
    assert all_spans("password: hunter2Hunter2hunter2 a@example.com", classifier) == [("email", 32, 45)]
