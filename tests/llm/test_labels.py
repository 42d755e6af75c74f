"""Language and toxicity of texts."""

import random
import time
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerscope.llm.language_id import cut_text, fit_language_model, identify, identify_long, label_words, language_of
from ledgerscope.llm.toxicity import (
    SYMBOLS,
    ToxicityModel,
    fit_toxicity_model,
    insult,
    negation,
    reported_speech,
    target,
    threat,
    toxicity_of,
)

ENGLISH = "the quick brown fox jumps over lazy dogs while seven wizards brew strong potions under bright winter stars"
GERMAN = "der schnelle braune fuchs springt über faule hunde während sieben zauberer starke tränke unter sternen brauen"
RUSSIAN = "быстрая лиса прыгает через ленивую собаку пока семь волшебников варят крепкие зелья под яркими звёздами"


def sentence(words, rng, n=12):
    return " ".join(rng.choice(words.split()) for _ in range(n))


def test_label_words_is_the_best_path():
    rng = np.random.default_rng(3)
    for penalty in (0.5, 2.0, 6.0):
        for _ in range(60):
            scores = rng.normal(scale=2.0, size=(3, 6))

            def value(path):
                return sum(scores[l, t] for t, l in enumerate(path)) - penalty * sum(a != b for a, b in zip(path, path[1:]))

            best = max(value(p) for p in product(range(3), repeat=6))
            assert abs(value(label_words(scores, penalty)) - best) < 1e-9


def test_languages_and_spans_of_mixed_texts(spark):
    rng = random.Random(0)
    rows = [(lang, sentence(words, rng)) for lang, words in (("en", ENGLISH), ("de", GERMAN), ("ru", RUSSIAN)) for _ in range(40)]
    model = fit_language_model(spark.createDataFrame(rows + [(None, "x"), ("en", None)], "lang string, text string"))
    english, german = sentence(ENGLISH, rng, 30), sentence(GERMAN, rng, 12)
    texts = [english, german, sentence(RUSSIAN, rng), f"{english}. {german}", None, "", "12 34 !?", "漢字", "a" * 300_000]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "n int, text string, found string")
    got = [r["f"] for r in df.select("n", language_of(F.col("text"), model).alias("f")).orderBy("n").collect()]
    assert [g["lang"] for g in got[:7]] == ["en", "de", "ru", "en", "und", "und", "und"]
    assert all(0 <= g["score"] <= 1 for g in got)
    assert [s["lang"] for s in got[3]["spans"]] == ["en", "de"]
    assert got[3]["spans"][1]["start"] == len(english) + 2
    assert got[7]["lang"] in ("de", "en", "ru")  # a script that no language was learned in


def test_every_one_of_many_languages_is_learned(spark):
    rng = random.Random(4)
    words = {f"l{i:03}": " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(12)) for i in range(300)}
    rows = [(lang, text) for i, (lang, text) in enumerate(words.items()) for _ in range(1 + (i < 280))]
    model = fit_language_model(spark.createDataFrame(rows, "lang string, text string"))
    df = spark.createDataFrame(list(words.items()), "lang string, text string")
    assert df.where(language_of(F.col("text"), model)["lang"] != F.col("lang")).count() == 0


def test_a_model_without_labels_finds_no_language(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    model = fit_language_model(empty)
    df = spark.createDataFrame([("hello",)], "text string")
    assert df.select(language_of(F.col("text"), model)["lang"]).first()[0] == "und"


def test_clauses_weigh_more_than_words():
    model = ToxicityModel(frozenset({"idiot"}), frozenset({"dolt"}))

    def weight(text):
        return model.level(model.matched_clauses(text))

    assert weight("You are an idiot.") > weight("What an idiot.") > weight("This is not an idiot.") > 0
    assert weight("They said idiot.") < weight("What an idiot.")
    assert weight("I will kill you.") > weight("It may kill time.") == 0
    assert weight("A doltish thing") == weight("What an IDIOT") and weight("Nothing here") == weight(None) == 0


def test_insults_are_learned_from_labels_and_found_in_held_out_texts(spark):
    # the insulting words and their labels are made up for this test
    rng = random.Random(1)
    words = ENGLISH.split()

    def text(insult):
        body = [rng.choice(words) for _ in range(30)]
        if insult:
            for _ in range(2):
                body.insert(rng.randrange(30), rng.choice(["blorft", "snarkal", "snarken", "snarkos", "snarkib"]))
        return " ".join(body)

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(800)]
    copied = [(2000 + i, "a rare wumpus " + text(False) + " blorft", 1) for i in range(1)] * 40
    train = spark.createDataFrame([r for r in rows if r[0] % 5] + copied + [(-1, None, 1), (-2, "x", None)],
                                  "doc_id int, text string, toxic int")
    model = fit_toxicity_model(train)
    assert "blorft" in model.insults and "wumpus" not in model.insults
    held_out = spark.createDataFrame([r for r in rows if not r[0] % 5] + [(-3, "you snarkuum and snarkuum", 1), (-4, None, 0), (-5, "", 0)],
                                     "doc_id int, text string, toxic int")
    got = held_out.select("toxic", toxicity_of(F.col("text"), model)["score"].alias("score")).collect()
    assert all((r["score"] >= 0.3) == bool(r["toxic"]) for r in got)


def test_the_composed_automaton_equals_its_steps_in_turn():
    rng, arcs = random.Random(2), ToxicityModel(frozenset(), frozenset()).arcs
    for _ in range(500):
        symbols = rng.choices(SYMBOLS, k=12)
        state = composed = 0
        for symbol in symbols:
            state, weight = arcs[state, symbol]
            composed += weight
        in_turn = 0
        for step in (negation, reported_speech, target, threat, insult):
            state, out = 0, []
            for symbol in symbols:
                state, symbol, weight = step(state, symbol)
                out.append(symbol)
                in_turn += weight
            symbols = out
        assert composed == in_turn


def test_very_long_texts_take_time_in_proportion():
    model = ToxicityModel(frozenset({"idiot"}), frozenset({"dolt"}))
    begin = time.process_time()
    assert len(model.matched_clauses("some words and an idiot, then more. " * 280_000)) == 280_000
    assert model.matched_clauses("dolt" + "x" * 2_000_000)
    assert time.process_time() - begin < 60


def test_threats_and_long_stems_are_learned_from_labels(spark):
    # the threats, insults and their labels are made up for this test
    rng = random.Random(3)
    rows = []
    for i in range(600):
        body = [rng.choice(ENGLISH.split()) for _ in range(20)]
        body.insert(rng.randrange(20), "frabbled you" if i % 3 == 0 else "frabbled")
        if i % 3 == 0:
            body.insert(rng.randrange(20), "donauschifffahrtsgrobian" + rng.choice(["e", "en", "s", "chen"]))
        rows.append((" ".join(["you", *body]), int(i % 3 == 0)))
    model = fit_toxicity_model(spark.createDataFrame(rows, "text string, toxic int"))
    assert any(len(stem) > 12 for stem in model.stems)
    assert "frabbled" in model.threats and "frabbled" not in model.insults
    assert model.matched_clauses("I frabbled you") and not model.matched_clauses("I frabbled a stone")


def test_callers_can_give_words_of_other_languages(spark):
    rows = spark.createDataFrame([("a b", 0)], "text string, toxic int")
    model = fit_toxicity_model(rows, class_words={"threat": "ubiję", "target": "cię"})
    assert model.matched_clauses("Ubiję cię") and not model.matched_clauses("I kill you")


def test_long_texts_are_labelled_in_pieces_as_they_would_be_whole(spark):
    samples = {"en": "the cat and the dog were walking through the garden with their friends", "ru": "кошка и собака гуляли по саду вместе с друзьями",
               "de": "die Katze und der Hund gingen mit ihren Freunden durch den Garten"}
    model = fit_language_model(spark.createDataFrame(list(samples.items()) * 3, "lang string, text string"))
    rng = random.Random(5)
    texts = [" ".join(rng.choice(samples["en"].split()) for _ in range(900)), "12 + 3; " * 500, "αβγ δεζ " * 300]
    for longest in (1, 4, 60):  # words of one language in a row
        words = []
        while len(words) < 900:
            own = samples[rng.choice(list(samples))].split()
            words += [rng.choice(own) for _ in range(rng.randint(1, longest))]
        texts.append(", ".join(words))
    for text, whole in zip(texts, identify(texts, model)):
        for size in (40, 333, 5000):
            lang, score, spans = identify_long(text, model, size)
            assert (lang, spans) == (whole[0], whole[2]) and score == pytest.approx(whole[1])
    assert len(identify(texts[-1:], model)[0][2]) > 5
    assert list(cut_text("a" * 25, 10)) == [(0, 10), (10, 20), (20, 25)]
    column = spark.createDataFrame([(1, None), (2, "the dog " * 200_000), (3, samples["ru"])], "n int, text string").coalesce(1)
    got = [r["f"] for r in column.select("n", language_of(F.col("text"), model).alias("f")).orderBy("n").collect()]
    assert [r["lang"] for r in got] == ["und", "en", "ru"] and [tuple(s) for s in got[1]["spans"]] == [(0, 1_599_999, "en")]
