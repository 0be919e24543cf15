"""Jobs on small tables made up for the tests, against plain versions, with nulls, repeats and empty tables."""

import datetime as dt
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm.bpe_codec import decode_ids, encode_texts
from starmart.llm.decontamination import contaminated
from starmart.llm.near_duplicates import near_duplicates
from starmart.llm.pieces import tokenizer
from starmart.llm.quality import document_quality
from starmart.llm.repeated_lines import judged
from starmart.llm.token_counts import token_counts
from starmart.llm.token_files import read_token_files, write_token_files
from starmart.llm.toxicity import document_toxicity, learn_lexicon
from starmart.llm.url_lists import judged_captures
from starmart.session import new_work_dir

SCHEMA = "doc_id long, text string, source string, score string"


def words(seed, n, kinds=400):
    source = random.Random(seed)
    return [f"w{source.randrange(kinds)}" for _ in range(n)]


def documents():
    """Copies with more and more words changed, exact copies, short, blank and null texts; ``score`` clashes."""
    base, rows = words(0, 120), []
    for i in range(40):
        text = list(base)
        for k in random.Random(i).sample(range(120), i // 3):
            text[k] = f"x{i}y{k}"
        rows.append((i * 7 % 41, " ".join(text), "a", "s"))
    rows += [(50 + i, " ".join(words(5, 60)), "b", None) for i in range(4)]
    rows += [(60, "two words", None, None), (61, "Two  WORDS", "b", None), (62, "", "a", None), (63, None, None, None), (64, " \n ", "a", None)]
    return [*rows, (None, "an id is missing here", "a", None)]


def shingle_sets(rows, size):
    found = {}
    for doc_id, text, *_ in rows:
        w = (text or "").lower().split()
        found[doc_id] = {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()
    return found


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_equal_brute_force(spark, size, percent):
    rows = documents()
    sets = {i: s for i, s in shingle_sets(rows, size).items() if i is not None}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows, SCHEMA), size, percent).collect()}
    assert len(got) == len(rows) and got[None].kept
    assert {i: got[i].component_id for i in sets} == group
    assert {i: got[i].n_shingles for i in sets} == {i: len(s) for i, s in sets.items()}


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_token_jobs_equal_the_library(spark):
    rows = [*documents(), (70, "a <|endoftext|> b" + " é中" * 20_000, "a", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    folder = os.environ["TOKENIZER_DIR"]
    path = os.path.join(folder, "byte_bpe_50k.json")
    expected = {i: tokenizer(path).encode(t or "", add_special_tokens=False).ids for i, t, *_ in rows}
    counts = {r.doc_id: r.n for r in docs.select("doc_id", token_counts(docs, path).alias("n")).collect()}
    assert counts == {i: len(ids) for i, ids in expected.items()}
    coded = docs.select("doc_id", encode_texts(F.col("text"), path).alias("ids"))
    back = {r.doc_id: (r.ids, r.text) for r in coded.withColumn("text", decode_ids(F.col("ids"), path)).collect()}
    assert back == {i: (expected[i], t or "") for i, t, *_ in rows}

    path, files = os.path.join(folder, "word_bpe_49k.json"), new_work_dir(spark, "test-token-files")
    write_token_files(docs, path, files)
    got, start = {r.doc_id: r for r in read_token_files(spark, files).collect()}, 0
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*tokenizer(path).encode(text or "", add_special_tokens=False).ids, 1]
        assert got[doc_id].start == start
        assert zlib.crc32(bytes(got[doc_id].ids)) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_benchmark_passages_are_found(spark):
    items = [(i, " ".join(words(100 + i, 30 + i))) for i in range(5)] + [(9, "too short"), (10, None)]
    near = items[1][1].split()
    near[-1] = "changed"
    docs = [
        (1, " ".join([*words(7, 50), items[0][1].upper(), *words(8, 50)]), "a", None),
        (2, " ".join([*words(9, 20), *near]), "a", None),
        (3, " ".join(words(10, 300)), "a", None),
        (4, " ".join(items[2][1].split()[:12]), "a", None),
        (5, None, None, None),
    ]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in contaminated(spark.createDataFrame(docs, SCHEMA), bench).collect()}
    assert set(got) == {(1, 0), (2, 1)}
    assert got[1, 0].start == 50 and got[1, 0].similarity == 1


def test_altered_passages_of_repeated_items_are_found(spark):
    item = words(20, 59)
    altered = [*item[:30], "changed", *item[31:]]
    bench = spark.createDataFrame([(i, " ".join(item)) for i in range(10)], "item_id long, text string")
    docs = spark.createDataFrame([(1, " ".join([*words(21, 40), *altered, *words(22, 40)]), "a", None)], SCHEMA)
    got = contaminated(docs, bench).collect()
    assert {r.item_id for r in got} == set(range(10))
    assert all(r.start == 40 and r.similarity == pytest.approx(50 / 60) for r in got)


def test_short_items_with_a_long_changed_ending_are_found(spark):
    items = [[*words(300 + i, 15)[:-1], f"end{i}"] for i in range(100)]
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    docs = [(i, " ".join([*w[:-1], f"{i}" + "changed" * (1 + i % 9)]), "a", None) for i, w in enumerate(items)]
    got = contaminated(spark.createDataFrame(docs, SCHEMA), bench).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(i, i) for i in range(100)}


def test_items_of_few_words_are_found_whole(spark):
    bench = spark.createDataFrame([(1, "one two three"), (2, "机器学习是人工智能的一个分支"), (3, " ")], "item_id long, text string")
    texts = ["a b c d one, Two three e f", "one two four three", "见机器学习", "他说：机器学习是人工智能的一个分支。", "one two three", "", None]
    docs = spark.createDataFrame([(i, t, "a", None) for i, t in enumerate(texts)], SCHEMA)
    got = {(r.doc_id, r.item_id, r.start) for r in contaminated(docs, bench).collect()}
    assert got == {(0, 1, 4), (3, 2, 1), (4, 1, 0)}


def plain_measures(text):
    w = (text or "").split()
    runs = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
    covered = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if line.split()]
    return len(w), sum(map(len, w)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)


def test_quality_rules_measure_and_drop_boilerplate(spark):
    footer = " ".join(words(3, 60))
    rows = [(i, " ".join(words(200 + i, 70)) + "\n" + footer, "host", None) for i in range(30)]
    rows += [(40 + i, f"unique{i} start of text\n{footer}\n{footer}", "host", None) for i in range(3)]
    rows += [(50, "a b c a b c a b c", None, None), (51, "é*** | x\n\n y\n y", "h", None), (52, None, None, None), (53, "", "h", None)]
    got = {r.doc_id: r for r in judged(spark.createDataFrame(rows, SCHEMA)).collect()}
    for doc_id, text, *_ in rows:
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_measures(text)
    assert all(got[i].kept and got[i].cleaned == text.split("\n")[0] for i, text, *_ in rows[:30])
    assert not any(r.kept for doc_id, r in got.items() if doc_id >= 40)


def test_repeated_passages_deplete_documents_of_small_and_hot_hosts(spark):
    passage, other = " ".join(words(4, 60)), " ".join(words(6, 60))
    rows = [(i, f"first{i} line\n{passage.upper()}\n\n last  line{i}", "small", None) for i in range(3)]
    rows += [(10 + i, f"first{i} line\n{passage}", "hot", None) for i in range(3)]
    rows += [(20 + i, f"first{i} line\n{other}", "hot", None) for i in range(2)]
    rows += [(100 + i, " ".join(words(1_000 + i, 60)), "hot", None) for i in range(3_000)]
    got = {r.doc_id: r for r in judged(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {i for i, r in got.items() if not r.kept} == {0, 1, 2, 10, 11, 12}
    assert got[1].cleaned == "first1 line\n\n last  line1" and got[1].n_removed == 60
    assert got[20].cleaned == rows[6][1] and got[20].n_removed == 0


def test_repeated_rows_of_a_document_are_no_habit_of_a_host(spark):
    text = " ".join(words(11, 80))
    rows = [(1, text, "small", None)] * 3 + [(2 + i, text, "hot", None) for i in range(3)]
    assert {(r.doc_id, r.kept) for r in judged(spark.createDataFrame(rows, SCHEMA)).collect()} == {(1, True), (2, False), (3, False), (4, False)}


def test_long_unbroken_words_encode_as_in_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    source = random.Random(8)
    texts = ["".join(source.choice("etaoinshr") for _ in range(n)) for n in (2_048, 2_049, 200_000)] + ["é" * 3_000, "a" * 5_000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = {r.i: r.ids for r in docs.select("i", encode_texts(F.col("text"), path).alias("ids")).collect()}
    assert got == {i: tokenizer(path).encode(t, add_special_tokens=False).ids for i, t in enumerate(texts)}


def test_ip_addresses_have_no_parent_domains(spark):
    changes = [("l", d, dt.date(2024, 1, 1), True) for d in ("2.3.4", "bad.org", "1.2.3.9", "ends.org.")]
    urls = ["http://1.2.3.4/", "http://1.2.3.9:80/", "http://bad.org./", "http://u@[::1]:80/x", "http://www.ends.org"]
    captures = spark.createDataFrame([(i, u, dt.datetime(2024, 2, 1)) for i, u in enumerate(urls)], "page_id long, url string, fetched_at timestamp")
    changes = spark.createDataFrame(changes, "list_name string, domain string, changed_on date, added boolean")
    got = {r.page_id: (r.host, r.blocked) for r in judged_captures(captures, changes).collect()}
    assert got == {0: ("1.2.3.4", False), 1: ("1.2.3.9", True), 2: ("bad.org", True), 3: ("[::1]", False), 4: ("www.ends.org", True)}


def test_toxic_words_of_three_letters_are_learned(spark):
    rows = [(" ".join([*words(i, 30), "zot" if i % 2 else "fine"]), i % 2) for i in range(120)]
    assert "zot" in learn_lexicon(spark.createDataFrame(rows, "text string, label int")).weights


def test_captures_meet_the_lists_of_their_day(spark):
    day = dt.date
    changes = [("spam", "Bad.org", day(2024, 1, 5), True), ("spam", "bad.org", day(2024, 2, 5), False), ("ads", "x.bad.org", day(2024, 2, 1), True), ("ads", None, day(2024, 1, 1), True)]
    times = [("http://x.bad.org/a", 4), ("https://X.BAD.org:80/", 5), ("http://x.bad.org", 35), ("http://x.bad.org", 36), ("nonsense", 10), (None, 10)]
    captures = [(i, url, dt.datetime(2024, 1, 1) + dt.timedelta(days=n - 1)) for i, (url, n) in enumerate(times)]
    frames = spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"), spark.createDataFrame(changes, "list_name string, domain string, changed_on date, added boolean")
    got = {r.page_id: r.lists for r in judged_captures(*frames).collect()}
    assert got == {0: [], 1: ["spam"], 2: ["ads", "spam"], 3: ["ads"], 4: [], 5: []}


@pytest.mark.parametrize(("job", "label"), [(document_toxicity, "toxic"), (document_quality, "quality")])
def test_classifiers_hold_on_documents_they_have_not_seen(spark, data_root, job, label):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", label)
    held = job(spark, folder).join(labels, "doc_id").where("held_out")
    right, n = held.agg(F.avg((F.col("predicted") == F.col(label)).cast("int")), F.count("*")).first()
    assert n > 50 and right > 0.9
