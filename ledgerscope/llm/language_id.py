"""Language identification for texts that may mix languages.

Every word gets a score per language from its letter trigrams. The script of a
word (Latin, Cyrillic, ...) first narrows the candidates to the languages that
are written in it. A Viterbi pass with a penalty for each switch then labels the
words, which gives spans of one language each. The language with the most letters
is the text's language.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_code
from .sampling import sample_per_label

BUCKET_BITS = 17
CHUNK_CHARS = 1_000_000
UNKNOWN = "und"
UNSEEN = 1e-7  # share of a trigram that a language was never seen with
RESULT = "lang string, score double, spans array<struct<start:int,stop:int,lang:string>>"

#: First and last code point of the main letter ranges of each script.
SCRIPT_RANGES = {
    "latin": [(0x0041, 0x024F), (0x1E00, 0x1EFF)],
    "greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x0400, 0x052F)],
    "armenian": [(0x0530, 0x058F)],
    "hebrew": [(0x0590, 0x05FF)],
    "arabic": [(0x0600, 0x06FF), (0x0750, 0x077F)],
    "devanagari": [(0x0900, 0x097F)],
    "bengali": [(0x0980, 0x09FF)],
    "tamil": [(0x0B80, 0x0BFF)],
    "thai": [(0x0E00, 0x0E7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x3134F)],
}
N_SCRIPTS = len(SCRIPT_RANGES) + 2  # 0: not a letter; the last: any other script


@lru_cache(maxsize=1)
def script_table() -> np.ndarray:
    """Script number of every code point, 0 for anything that isn't a letter."""
    table = np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=np.uint8, count=0x110000)
    table *= N_SCRIPTS - 1
    for number, ranges in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in ranges:
            part = table[first:last + 1]
            part[part > 0] = number
    return table


def _lower(text: str) -> str:
    """Lower case that keeps every letter at its place."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


@dataclass
class Words:
    """The words of several texts, one after another."""

    script: np.ndarray  # per word
    start: np.ndarray  # position of its first letter within its text
    length: np.ndarray  # letters
    bounds: np.ndarray  # words of text i: bounds[i] to bounds[i + 1]
    buckets: np.ndarray  # trigram bucket of every letter
    first: np.ndarray  # per word, index of its first letter in buckets


def find_words(texts: list[str]) -> Words:
    """Split texts into runs of letters of one script, with a hashed trigram for each letter."""
    joined = "\n" + "".join(_lower(t) + "\n" for t in texts)
    code = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    script = script_table()[code]
    at = np.flatnonzero(script)
    own = script[at]
    joined_left, joined_right = script[at - 1] == own, script[at + 1] == own
    middle = code[at]
    mixed = (np.where(joined_left, code[at - 1], 0).astype(np.uint32) * np.uint32(0x9E3779B1)
             ^ middle * np.uint32(0x85EBCA77)
             ^ np.where(joined_right, code[at + 1], 0).astype(np.uint32) * np.uint32(0xC2B2AE3D))
    buckets = (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(32 - BUCKET_BITS)
    first = np.flatnonzero(~joined_left)
    text_starts = np.concatenate(([1], 1 + np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)))
    bounds = np.searchsorted(at[first], text_starts)
    start = at[first] - np.repeat(text_starts[:-1], np.diff(bounds))
    return Words(own[first], start, np.diff(np.append(first, len(at))), bounds, buckets, first)


@dataclass
class LanguageModel:
    languages: list[str]
    buckets: list[np.ndarray]  # per language, the trigram buckets it was seen with
    scores: list[np.ndarray]  # log-likelihood of each of them against a trigram never seen
    written_in: np.ndarray  # [language, script]: whether the language uses the script
    switch_penalty: float = 20.0

    def word_scores(self, words: Words) -> np.ndarray:
        """Score of every word for every language; languages of other scripts get a prohibitive one."""
        per_word = np.zeros((len(self.languages), len(words.first)), dtype=np.float32)
        row = np.zeros(1 << BUCKET_BITS, dtype=np.float32)
        for i in np.flatnonzero(self.written_in[:, np.unique(words.script)].any(axis=1)):
            row[self.buckets[i]] = self.scores[i]
            per_word[i] = np.add.reduceat(row[words.buckets], words.first)
            row[self.buckets[i]] = 0
        allowed = self.written_in[:, words.script]
        per_word[:, ~allowed.any(axis=0)] = 0  # a script that no language uses is no evidence
        per_word[~allowed & allowed.any(axis=0)] = -1e4
        return per_word

    def chunk_chars(self) -> int:
        """Characters to label at a time: fewer with many languages, as each word has a score for each."""
        return CHUNK_CHARS * 64 // max(64, len(self.languages))


def _forward(scores: np.ndarray, penalty: float, value: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Viterbi over some words after paths worth ``value``.

    Per word the best language before it and which languages are reached by a switch from that
    one; then the worth of the best path to each language.
    """
    n = scores.shape[1]
    switched = np.empty((n, len(scores)), dtype=bool)
    tops = np.empty(n, dtype=np.int64)
    for t in range(n):
        top = tops[t] = int(value.argmax())
        switched[t] = value[top] - penalty > value
        value = np.where(switched[t], value[top] - penalty, value) + scores[:, t]
    return tops, switched, value


def _trace_back(tops: np.ndarray, switched: np.ndarray, last: int) -> np.ndarray:
    """The language of each word on the path that ends in ``last``."""
    path = np.empty(len(tops), dtype=np.int64)
    path[-1] = last
    for t in range(len(tops) - 1, 0, -1):
        path[t - 1] = tops[t] if switched[t, path[t]] else path[t]
    return path


def _best_path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi over one text: the language of each word, every switch costing ``penalty``."""
    tops, switched, value = _forward(scores, penalty, np.zeros(len(scores)))
    return _trace_back(tops, switched, int(value.argmax()))


def label_words(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The best labelling of one text's words.

    One language for the whole text is the best path whenever no run of words
    gains more than one switch costs by leaving it, which holds for most texts
    and needs no word-by-word pass.
    """
    best = int(scores.sum(axis=1).argmax())
    if len(scores) == 1:
        return np.zeros(scores.shape[1], dtype=np.int64)
    gain = np.cumsum(np.delete(scores, best, axis=0).max(axis=0) - scores[best], dtype=np.float64)
    lowest = np.minimum.accumulate(np.concatenate(([0.0], gain[:-1])))
    if (gain - lowest).max() <= penalty:
        return np.full(scores.shape[1], best)
    return _best_path(scores, penalty)


def identify(texts: list[str | None], model: LanguageModel) -> list[tuple[str, float, list[dict]]]:
    """Language, share of letters in it, and the spans of each text (``und``, 0.0 and no span without letters)."""
    out = []
    words = find_words([t or "" for t in texts])
    if not len(words.first) or not model.languages:
        return [(UNKNOWN, 0.0, [])] * len(texts)
    scores = model.word_scores(words)
    for a, b in zip(words.bounds[:-1], words.bounds[1:]):
        if a == b:
            out.append((UNKNOWN, 0.0, []))
            continue
        path = label_words(scores[:, a:b], model.switch_penalty)
        letters = np.bincount(path, weights=words.length[a:b], minlength=len(model.languages))
        top = int(letters.argmax())
        cuts = np.flatnonzero(np.diff(path)) + 1
        ends = words.start[a:b] + words.length[a:b]
        spans = [{"start": int(words.start[a + i]), "stop": int(ends[j - 1]), "lang": model.languages[path[i]]}
                 for i, j in zip([0, *cuts], [*cuts, b - a])]
        out.append((model.languages[top], float(letters[top] / letters.sum()), spans))
    return out


def cut_text(text: str, size: int):
    """Start and stop of consecutive pieces of at most ``size`` characters.

    They end behind a character that is no letter, so that words stay whole; only a run of letters
    longer than half a piece is cut.
    """
    begin = 0
    while len(text) - begin > size:
        stop = begin + size
        while stop > begin + size // 2 and text[stop - 1].isalpha():
            stop -= 1
        if stop == begin + size // 2:
            stop = begin + size
        yield begin, stop
        begin = stop
    yield begin, len(text)


def _label_pieces(pieces, n_languages: int, penalty: float):
    """Viterbi over (start, length, scores) of the words of consecutive pieces.

    Gives start, length and language of words as soon as all paths agree on them. That is soon
    after any clear evidence, so few words are held at a time.
    """
    value, held = np.zeros(n_languages), None
    for start, length, scores in pieces:
        tops, switched, value = _forward(scores, penalty, value)
        new = (tops, switched, start, length)
        held = new if held is None else [np.concatenate(both) for both in zip(held, new)]
        agreed = np.flatnonzero(held[1].sum(axis=1) == n_languages - 1)
        if len(agreed) and agreed[-1] > 0:
            t = agreed[-1]
            yield held[2][:t], held[3][:t], _trace_back(held[0][:t], held[1][:t], held[0][t])
            held = [part[t:].copy() for part in held]
    yield held[2], held[3], _trace_back(held[0], held[1], int(value.argmax()))


def identify_long(text: str, model: LanguageModel, size: int) -> tuple[str, float, list[dict]]:
    """``identify`` for one text, with no more than ``size`` characters in work at a time."""

    def pieces():
        for begin, stop in cut_text(text, size):
            words = find_words([text[begin:stop]])
            if len(words.first):
                yield words.start + begin, words.length, model.word_scores(words)

    n = len(model.languages)
    sums = [scores.sum(axis=1, dtype=np.float64) for _, _, scores in pieces()] if n else []
    if not sums:
        return UNKNOWN, 0.0, []
    best, gain, lowest, most = int(np.sum(sums, axis=0).argmax()), 0.0, 0.0, 0.0
    for _, _, scores in pieces() if n > 1 else ():  # as in label_words: what leaving the best language could gain
        gains = gain + np.cumsum(np.delete(scores, best, axis=0).max(axis=0) - scores[best], dtype=np.float64)
        low = np.minimum.accumulate(np.concatenate(([min(lowest, gain)], gains[:-1])))
        gain, lowest, most = gains[-1], low[-1], max(most, (gains - low).max())
    if most <= model.switch_penalty:
        labelled = ((start, length, np.full(len(start), best)) for start, length, _ in pieces())
    else:
        labelled = _label_pieces(pieces(), n, model.switch_penalty)
    letters, spans = np.zeros(n), []
    for start, length, path in labelled:
        letters += np.bincount(path, weights=length, minlength=n)
        cuts = np.flatnonzero(np.diff(path)) + 1
        for i, j in zip([0, *cuts], [*cuts, len(path)]):
            lang, stop = model.languages[path[i]], int(start[j - 1] + length[j - 1])
            if spans and spans[-1]["lang"] == lang:
                spans[-1]["stop"] = stop
            else:
                spans.append({"start": int(start[i]), "stop": stop, "lang": lang})
    top = int(letters.argmax())
    return model.languages[top], float(letters[top] / letters.sum()), spans


def chunks(texts: list, size: int = CHUNK_CHARS):
    """Consecutive slices of a batch that hold about ``size`` characters, so working memory stays bounded."""
    begin = held = 0
    for i, text in enumerate(texts):
        held += len(text or "")
        if held >= size:
            yield texts[begin:i + 1]
            begin, held = i + 1, 0
    if begin < len(texts):
        yield texts[begin:]


def fit_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang", max_docs: int = 2000,
                       switch_penalty: float = 20.0) -> LanguageModel:
    """Learn trigram scores from about ``max_docs`` whole labelled texts per language.

    The texts are counted where they lie; the driver gets one number per language
    and trigram bucket it was seen with, and the model holds no others. Rows without text or
    language are ignored. A model without any labelled row finds no language in any text.
    """
    ship_code(labelled.sparkSession)
    n_buckets = 1 << BUCKET_BITS

    def count(batches):
        for pdf in batches:
            for name, part in pdf.groupby("label"):
                total = np.zeros(n_buckets + N_SCRIPTS, dtype=np.int64)
                for texts in chunks([t[a:b] for t in part["text"] for a, b in cut_text(t, CHUNK_CHARS)]):
                    words = find_words(texts)
                    total[:n_buckets] += np.bincount(words.buckets, minlength=n_buckets)
                    total[n_buckets:] += np.bincount(words.script, weights=words.length,
                                                     minlength=N_SCRIPTS).astype(np.int64)
                used = np.flatnonzero(total)
                yield pd.DataFrame({"label": name, "bucket": used, "n": total[used]})

    sample = sample_per_label(labelled, lang, text, max_docs).select(F.col("label").cast("string"), "text")
    counted = (sample.mapInPandas(count, "label string, bucket long, n long")
               .groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages, buckets, scores = [], [], []
    written_in = np.zeros((counted["label"].nunique(), N_SCRIPTS), dtype=bool)
    for i, (name, part) in enumerate(counted.groupby("label")):
        bucket, n = part["bucket"].to_numpy(), part["n"].to_numpy()
        trigram = bucket < n_buckets
        languages.append(name)
        buckets.append(bucket[trigram].astype(np.int32))
        scores.append(np.log1p(n[trigram] / n[trigram].sum() / UNSEEN).astype(np.float32))
        written_in[i, bucket[~trigram] - n_buckets] = n[~trigram] / n[~trigram].sum() >= 0.01
    return LanguageModel(languages, buckets, scores, written_in, switch_penalty)


def language_of(text: Column, model: LanguageModel) -> Column:
    """``struct(lang, score, spans)`` of a text column; span positions count characters of the text.

    Null, empty and letterless texts are ``und`` with score 0 and no spans. Very long texts are
    labelled in pieces, with the same result.
    """

    @F.pandas_udf(RESULT)
    def udf(column: pd.Series) -> pd.DataFrame:
        rows, size = [], model.chunk_chars()
        for part in chunks(column.tolist(), size):
            if len(part[-1] or "") > size:  # a long text ends its slice
                rows += [*identify(part[:-1], model), identify_long(part[-1], model, size)]
            else:
                rows += identify(part, model)
        return pd.DataFrame(rows, columns=["lang", "score", "spans"])

    return udf(text)
