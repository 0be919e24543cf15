"""Benchmark passages against a plain search of every window, and the index of fingerprints; all words are made up."""

import random

from pyspark.sql import functions as F

from starmart.llm.decontamination import BLOCKS, RADIUS, SIMILARITY, contaminated, near_items, passages, simhash


def runs(words):
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def plain_search(docs, items):
    """Every document and item with a similar window, trying all places."""
    different = {tuple(w) for w in items.values()}
    weight = {}
    for item in different:
        for run in set(runs(item)):
            weight[run] = 1 / sum(run in runs(other) for other in different)
    found = set()
    for doc_id, words in docs.items():
        for item_id, item in items.items():
            own = set(runs(item))
            whole = sum(weight[r] for r in own)
            for start in range(len(words) - 4):
                window = set(runs(words[start : start + len(item)]))
                both = sum(weight[r] for r in own & window)
                if both / (whole + len(window - own) * whole / len(own)) >= SIMILARITY - 1e-9:
                    found.add((doc_id, item_id))
    return found


def test_passages_equal_a_search_of_all_windows(spark):
    source = random.Random(5)

    def words(n):
        return [f"w{source.randrange(500)}" for _ in range(n)]

    shared = words(12)
    items = {i: words(source.randrange(15, 60)) for i in range(25)} | {i: shared + words(20) for i in range(25, 30)}
    items[30] = items[3]
    docs = {}
    for doc_id in range(150):
        passage = list(items[source.randrange(31)])
        for _ in range(source.randrange(4)):
            # Changes near an end cost few runs, those inside up to five.
            passage[source.choice([0, 1, -1, -2, source.randrange(len(passage))])] = "changed"
        docs[doc_id] = words(source.randrange(30)) + passage[source.randrange(3) :] + words(source.randrange(30))
    want = plain_search(docs, items)
    tables = [spark.createDataFrame([(i, " ".join(w)) for i, w in rows.items()], f"{key} long, text string") for rows, key in ((docs, "doc_id"), (items, "item_id"))]
    assert {(r.doc_id, r.item_id) for r in contaminated(*tables).collect()} == want and 50 < len(want)
    assert passages(*tables).count() == len({(d, 3 if i == 30 else i) for d, i in want})


def test_every_fingerprint_within_the_radius_is_found_once(spark):
    source = random.Random(6)
    item = [source.getrandbits(16) for _ in range(BLOCKS)]
    windows = []
    for n in range(300):
        blocks = list(item)
        for bit in source.sample(range(16 * BLOCKS), RADIUS if n else 0):
            blocks[bit // 16] ^= 1 << bit % 16
        windows.append((n, 20, blocks))
    # As far apart as the guarantee allows: three bits in every block but one.
    windows.append((300, 20, [b ^ 7 for b in item[:-1]] + [item[-1] ^ 3]))
    windows += [(301, 21, item), (302, 20, [b ^ 7 for b in item])]
    bench = spark.createDataFrame([(1, 20, item, run) for run in range(3)], "item long, n_words int, blocks array<int>, run long")
    found = near_items(spark.createDataFrame(windows, "window long, n_words int, blocks array<int>"), bench)
    assert sorted(r.window for r in found.collect()) == list(range(301))


def test_fingerprint_bits_are_majorities(spark):
    texts = [["a", "b", "c"], ["a"] * 5 + ["b"] * 4, [f"w{i}" for i in range(70_000)], ["a", "b"]]
    rows = spark.createDataFrame([(t,) for t in texts], "words array<string>").coalesce(1)
    hashes = F.transform("words", lambda w: F.xxhash64(w, F.lit(1)))
    for row in rows.select("words", simhash(F.col("words")).alias("blocks"), hashes.alias("hashes")).collect():
        voting = row.hashes[:: len(row.words) // 32767 + 1]
        want = [sum((sum(h >> 16 * k + bit & 1 for h in voting) * 2 > len(voting)) << bit for bit in range(16)) for k in range(4)]
        assert row.blocks[:4] == want and len(row.blocks) == BLOCKS
