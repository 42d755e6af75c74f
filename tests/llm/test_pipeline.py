"""The corpus pipeline on small collections."""

import random

import pytest

import corpus_pipeline

WORDS = {"en": "river stone winter garden market morning bridge candle window forest letter silver",
         "de": "fluss stein winterzeit garten markt morgen brücke kerze fenster wald brief silber"}
SCHEMA = "doc_id long, text string, lang string, source string, score double, found string, id int"


def collection(spark, folder, rows):
    docs = [(i, text, lang, source, 0.5, "x", 1) for i, text, lang, source in rows]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    # made-up labels: every tenth document is toxic
    labels = [(i, 1, int(i % 10 == 0)) for i, *_ in rows if i is not None]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def text(rng, lang, toxic):
    words = [rng.choice(WORDS[lang].split()) + rng.choice(["", "s", "ly"]) for _ in range(40)]
    return " ".join(words + ["grumbolt"] * 3 * toxic)  # an insult made up for this test


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, scratch):
    rng = random.Random(0)
    rows = [(i, text(rng, lang := rng.choice(["en", "de"]), i % 10 == 0), lang, f"s{i % 3}") for i in range(1, 301)]
    rows += [(1000 + i, rows[0][1], "en", "s1") for i in range(5)] + [(2001, None, None, None), (2002, "123 !", "en", "s0"), (2003, "", "en", None)]
    collection(spark, scratch, rows)
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, scratch)
        assert after.columns == docs.columns
        after.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        kept[name] = {r["doc_id"] for r in docs.select("doc_id").collect()}
    clean = {i for i in range(1, 301) if i % 10}
    assert kept["toxicity"] == clean | {1000, 1001, 1002, 1003, 1004, 2001, 2002, 2003}
    assert kept["language"] == kept["toxicity"] - {2001, 2002, 2003}
    assert kept["near duplicates"] == clean
    assert kept["source mix"] <= clean
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, scratch)
    assert tokens.count() == docs.count() and tokens.where("size(ids) = 0").count() == 0


@pytest.mark.parametrize("rows", [[], [(1, None, None, None), (2, "", None, None)]])
def test_collections_with_nothing_in_them(spark, scratch, rows):
    collection(spark, scratch, rows)
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_unlabelled_and_evenly_mixed_texts_have_a_language(spark, scratch):
    stage = dict(corpus_pipeline.STAGES)["language"]
    schema = "doc_id long, text string, lang string"
    unlabelled = [(1, "river stone", None), (2, "漢字", None), (3, "12 !", None), (4, None, None), (5, "", None)]
    assert {r["doc_id"] for r in stage(spark, spark.createDataFrame(unlabelled, schema), scratch).collect()} == {1, 2}
    words = {**WORDS, "ru": "река камень зима сад рынок утро мост свеча окно лес письмо серебро"}
    labelled = [(i, text, lang) for i, (lang, text) in enumerate(words.items())]
    mixed = [(10, ". ".join(words.values()), None), (11, "12 !", None)]
    assert {r["doc_id"] for r in stage(spark, spark.createDataFrame(labelled + mixed, schema), scratch).collect()} == {0, 1, 2, 10}
