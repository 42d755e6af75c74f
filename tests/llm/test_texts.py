"""Token ids, fluency scores and licences of texts."""

import math
import os
import time
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerscope.llm.bpe import Encoder, encode_documents
from ledgerscope.llm.licence_scan import LicenceFinder, licences_in
from ledgerscope.llm.licence_texts import LICENCES

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LIBRARY = Tokenizer.from_file(FILE)
LIBRARY.no_padding()
LIBRARY.no_truncation()
ENCODER = Encoder(FILE)
ODD_TEXTS = ["", " ", "it's we'll 's", "a\x1cb \x85 \xa0x", "<|endoftext|>a <|startoftext|>", "é ́ é", " a", "İSTANBUL",
             "漢字 kana カナ", "1234 5.6", "ΑΣ ΑΣ.", "!!!??? ...", "a​b", " x"]


def library_ids(text):
    return LIBRARY.encode(text, add_special_tokens=False).ids


@given(st.lists(st.text(max_size=40) | st.sampled_from(ODD_TEXTS), min_size=1, max_size=5))
@settings(max_examples=150, deadline=None)
def test_ids_and_decoded_text_are_those_of_the_library(texts):
    for text, ids in zip(texts, ENCODER.encode(texts)):
        assert ids.tolist() == library_ids(text)
        assert ENCODER.decode(ids) == LIBRARY.decode(ids.tolist(), skip_special_tokens=False)


@given(st.text("abcdehilnorstz", min_size=1, max_size=400) | st.text("aéößn", min_size=1, max_size=200)
       | st.integers(1, 300).map(lambda n: "a" * n) | st.integers(1, 60).map(lambda n: "thing" * n))
@settings(max_examples=200, deadline=None)
def test_joined_halves_are_the_encoding_of_the_whole_word(word):
    for leaf in (3, 16):
        assert ENCODER.encode_run(word, leaf=leaf) == library_ids(word)


def test_documents_long_and_short_encode_alike(spark):
    long = "the thing " * 60 + "reading" * 90 + "!? " + "x" * 333 + " <|endoftext|> end's"
    texts = [*ODD_TEXTS, long, long, None, "b" * 500]
    docs = spark.createDataFrame([(i % 17, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, ids string")
    for limit in (50, 100_000):
        got = sorted((r["id"], r["ids"]) for r in encode_documents(docs, FILE, long_text=limit).collect())
        assert got == sorted((i % 17, library_ids(t or "")) for i, t in enumerate(texts))
    assert encode_documents(docs.limit(0), FILE).count() == 0


def stupid_backoff(docs, order, factor):
    """Mean log-score of each text's words, word by word."""
    seen, texts = defaultdict(int), defaultdict(set)
    total = sum(len(words) for words in docs.values())
    for name, words in docs.items():
        for n in range(1, order + 1):
            for i in range(len(words) - n + 1):
                seen[tuple(words[i:i + n])] += 1
                texts[tuple(words[i:i + n])].add(name)

    def score(gram):
        known = len(texts[gram]) > 1
        if len(gram) == 1:
            return (seen[gram] if known else 1) / total
        return seen[gram] / seen[gram[:-1]] if known else factor * score(gram[1:])

    out = {}
    for name, words in docs.items():
        values = [math.log(score(tuple(words[max(0, i - order + 1):i + 1])) * factor ** max(0, order - 1 - i)) for i in range(len(words))]
        out[name] = sum(values) / len(values) if values else None
    return out


def test_every_licence_is_found_within_other_text():
    finder = LicenceFinder()
    for name, text in LICENCES:
        before = "Some of the words before. "
        (match,) = finder.find(before + text.upper().replace("\n", "\n\n# ") + "\n and after the end of the software")
        assert match["licence"] == name and match["dice"] == 1.0 and match["start"] == len(before)


def test_licences_changed_a_little_are_found_and_other_texts_are_not(spark):
    text = LICENCES[0][1]
    rows = [text.replace("free of charge", "without charge").replace("Software", "Program", 1), text[:len(text) // 3],
            "The permission of the author and the rights of the reader to use this software", None, "", "licence",
            "Released under the MIT License. " * 3, "word " * 100_000]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "n int, text string, licences string")
    got = [[m["licence"] for m in r["f"]] for r in df.select("n", licences_in(F.col("text")).alias("f")).orderBy("n").collect()]
    assert got == [["MIT"], [], [], [], [], [], ["MIT"] * 3, []]


@pytest.mark.parametrize("notice, name", [
    ("Creative Commons Attribution 4.0 International License", "CC-BY-4.0"),
    ("Creative Commons Attribution-NonCommercial 4.0 International License", "CC-BY-NC-4.0"),
    ("Creative Commons Attribution-ShareAlike 4.0 International License", "CC-BY-SA-4.0"),
    ("Creative Commons Attribution-NoDerivatives 4.0 International License", "CC-BY-ND-4.0"),
    ("Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License", "CC-BY-NC-SA-4.0"),
    ("Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License", "CC-BY-NC-ND-4.0"),
    ("Creative Commons Attribution-NonCommercial 3.0 Unported License", "CC-BY-NC-3.0"),
    ("GNU General Public License, version 2", "GPL-2.0"),
    ("GNU General Public License, version 3", "GPL-3.0"),
    ("GNU Lesser General Public License, version 2.1", "LGPL-2.1"),
    ("GNU Lesser General Public License, version 3", "LGPL-3.0"),
    ("GNU Affero General Public License, version 3", "AGPL-3.0"),
    ("Mozilla Public License, version 2.0", "MPL-2.0"),
])
def test_related_licences_keep_their_own_names(notice, name):
    (match,) = LicenceFinder().find(f"Our text is licensed under the {notice}. Enjoy reading it.")
    assert match["licence"] == name


@pytest.mark.parametrize("kind, version, name", [
    ("General", "2", "GPL-2.0"), ("General", "3", "GPL-3.0"), ("Lesser General", "2.1", "LGPL-2.1"),
    ("Lesser General", "3", "LGPL-3.0"), ("Affero General", "3", "AGPL-3.0")])
def test_related_notices_of_programs_keep_their_own_names(kind, version, name):
    (match,) = LicenceFinder().find(
        f"Frobnicator is free software; you can redistribute it and/or modify it under the terms of the GNU {kind} Public "
        f"License as published by the Free Software Foundation; either version {version} of the License, or any later version.")
    assert match["licence"] == name


def test_full_texts_with_changed_words_keep_their_own_names():
    finder = LicenceFinder()
    full = [(name, text.split()) for name, text in LICENCES if len(text) > 5000]
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "AGPL-3.0", "CC-BY-4.0", "CC-BY-NC-4.0", "CC-BY-ND-4.0"} <= {n for n, _ in full}
    for name, words in full:
        changed = " ".join("changed" if i % 60 == 59 else word for i, word in enumerate(words))
        longest = max(finder.find(changed), key=lambda m: m["stop"] - m["start"])
        assert longest["licence"] == name and longest["stop"] - longest["start"] > 0.9 * len(changed)
