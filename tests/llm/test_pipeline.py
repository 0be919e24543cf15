"""The whole pipeline on small tables made up for the tests, with odd rows and clashing columns."""

import os
import random

from tokenizers import Tokenizer

import corpus_pipeline


def sentence(source, words, n):
    return " ".join(source.choice(words) for _ in range(n))


def tables(spark, folder):
    """Good texts are of long words and bad ones of marks; ids from 500 on are the rows that matter."""
    source = random.Random(1)
    good, bad = [f"plain{i}word" for i in range(300)], ["$$$", "click", "#1", "now!!", "free"]
    docs = [(i, sentence(source, good if i % 2 else bad, 80), "kept", 7) for i in range(200)]
    labels = [(i, i % 2, 0) for i in range(200)]
    item, text = sentence(source, good, 30), sentence(source, good, 100)
    docs += [
        (500, text, "first", 1),
        (501, text, "an exact copy", 1),
        (502, text + " changed", "a near copy", 1),
        (503, sentence(source, good, 90), "twice", 1),
        (503, "", "twice, without text", 1),
        (504, f"{sentence(source, good, 60)} {item} {sentence(source, good, 60)}", "holds a benchmark item", 1),
        (505, f"{sentence(source, good, 60)} someone@example.com {sentence(source, good, 60)}", "personal", 1),
        (506, sentence(source, bad, 80), "bad", 1),
        (507, sentence(source, good, 30_000), "very long", 1),
        (508, None, "null", 1),
        (509, " \n", "blank", 1),
    ]
    spark.createDataFrame(docs, "doc_id long, text string, ids string, _quality int").selectExpr(
        "doc_id", "text", "'en' AS lang", "'here' AS source", "length(text) AS n_chars", "ids", "_quality"
    ).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_effect(spark, tmp_path):
    tables(spark, tmp_path)
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    got = {r.doc_id: r for r in rows}
    assert len(got) == len(rows)
    assert set(got) & set(range(500, 508)) == {500, 503, 505, 507}
    assert set(got) & set(range(200)) == set(range(1, 200, 2))
    assert got[503].source_ids == "twice" and got[1]._quality == 7
    assert "[EMAIL]" in got[505].text and "example.com" not in got[505].text and got[505].n_chars == len(got[505].text)
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert all(r.ids == encode.encode(r.text or "", add_special_tokens=False).ids and r.n_tokens == len(r.ids) for r in rows)


def test_empty_tables_give_an_empty_corpus(spark, tmp_path):
    for name, schema in (
        ("documents", "doc_id long, text string, lang string, source string, n_chars long"),
        ("labels", "doc_id long, quality int, toxic int"),
        ("benchmark", "item_id long, text string"),
    ):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
