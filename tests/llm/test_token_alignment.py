"""Token alignment on small texts made up for the tests, against a plain version with whole lists."""

import os
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starmart.llm.token_alignment import aligned_documents, link_strength, links_of

PARTS = ["a", "the", " the", " ", "  ", "\n", "\t", "é", "中", "😀", "'s", "1", "23", ",", "...", "==", "<|endoftext|>", "</s>", "<0x41>"]


def texts():
    source = random.Random(5)
    made = ["".join(source.choice(PARTS) for _ in range(source.randrange(1, 60))) for _ in range(60)]
    return [*made, made[0], "a ▁ is taken for a space", "", None, "word " * 30_000, "x" * 50_000]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_groups(paths, text):
    """Groups of ids found by comparing the spelled bytes, or none where they aren't those of the text."""
    if not text:
        return []
    a_side, b_side = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a_side.encode_special_tokens = True
    encoded = a_side.encode(" " + text, add_special_tokens=False)
    ends = [len((" " + text)[:end].encode()) for _, end in encoded.offsets]
    a, b = encoded.ids, b_side.encode(text)
    pieces = [b_side.id_to_piece(i) for i in b]
    spelled = [bytes([int(p[3:5], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
    if b"".join(spelled) != (" " + text).encode():
        return []
    # Offsets count characters, so a character cut into several tokens ends with its last one.
    a_ends = {end: i for i, end in enumerate(ends, 1)}
    b_ends = {end: i for i, end in enumerate(accumulate(map(len, spelled)), 1)}
    cuts = [(0, 0), *((a_ends[e], b_ends[e]) for e in sorted(a_ends.keys() & b_ends.keys()))]
    return [(a[i:j], b[k:n]) for (i, k), (j, n) in zip(cuts, cuts[1:])]


def test_groups_and_links_equal_a_plain_version(spark, paths):
    rows = [(i, t, "clashes") for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, groups string")
    got = {r.doc_id: r for r in aligned_documents(docs, *paths).collect()}
    assert len(got) == len(rows)
    for doc_id, text, _ in rows:
        groups, r = plain_groups(paths, text), got[doc_id]
        assert r.groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups), text
        assert (r.n_a, r.n_b, r.n_groups) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups))
        assert dict(zip(r.pairs, r.times)) == Counter(a << 32 | b for x, y in groups for a in x for b in y)


@pytest.mark.parametrize("frequent", [0, 3, 1_000])
def test_link_strength_equals_a_plain_count(spark, frequent):
    source = random.Random(1)
    held = [{source.randrange(4) << 32 | source.randrange(9): source.randrange(1, 4) for _ in range(6)} for _ in range(30)] + [{}]
    rows = [(i, list(d), list(d.values())) for i, d in enumerate(held)]
    found = spark.createDataFrame(rows, "row long, pairs array<long>, times array<long>")
    count = Counter(pair for d in held for pair in d)
    most = {a: max(n for pair, n in count.items() if pair >> 32 == a) for a in range(4)}
    expected = {
        i: (sum(d.values()), sum(k for p, k in d.items() if count[p] == most[p >> 32]), sum(k * count[p] for p, k in d.items()))
        for i, d in enumerate(held)
        if d
    }
    assert {r.row: (r.n_links, r.n_best, r.count_sum) for r in link_strength(found, "row", frequent).collect()} == expected


def test_links_of_a_large_group_are_counted_by_id():
    a, b = np.array([5] * 150 + [6, 7]), np.array([1, 2] * 75 + [3])
    pairs, times = links_of(a, b, np.array([151, 152]), np.array([150, 151]))
    expected = {5 << 32 | 1: 150 * 75, 5 << 32 | 2: 150 * 75, 6 << 32 | 1: 75, 6 << 32 | 2: 75, 7 << 32 | 3: 1}
    assert dict(zip(pairs.tolist(), times.tolist())) == expected


def test_an_empty_table_has_no_alignments(spark, paths):
    found = aligned_documents(spark.createDataFrame([], "doc_id long, text string"), *paths)
    assert found.count() == 0
    assert link_strength(found.withColumn("row", F.col("doc_id")), "row").count() == 0
