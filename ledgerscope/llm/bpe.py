"""Byte-pair encoding and decoding of whole texts, also of very long ones.

Texts are encoded run by run, a run being what stands between white space; frequent
runs are remembered. A very long text is cut into pieces that tasks encode in parallel.
Where a word without any split point is itself too long, it is cut into halves, and
halves again, like a tree. Two encoded halves are joined by encoding a window around
the cut anew. It grows until its first and last token are those that the halves have
there. Neighbouring tokens of an encoding always encode to themselves, so the joined
tokens are exactly those of the whole word.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from tokenizers import Tokenizer
from tokenizers.models import BPE

from ..session import ship_code

LONG_TEXT = 100_000
REMEMBERED_BYTES = 50 << 20  # about what a worker spends on runs it has met
_PER_RUN = 250  # bytes of a remembered run besides its text and ids
_HELD = 1_000_000  # bytes of text encoded at a time
_BREAK = "\ue000"  # a private-use character between runs that are encoded together
_AT_ONCE = 5_000
_SPACES = re.compile("[ \t\n\r]+")
_PLAIN = -1


class Encoder:
    """A tokenizer file's encoding, the same ids as the library gives without special tokens added."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        merges = [tuple(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        self.ending = self.tokenizer.model
        self.inner = BPE(model["vocab"], merges) if self.suffix else self.ending
        size = self.tokenizer.get_vocab_size()
        self.tokens = np.array([self.tokenizer.id_to_token(i) or "" for i in range(size)], dtype=object)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(f"({'|'.join(special)})" if special else r"(?!)")
        self.gap = np.array(self._ids(_BREAK), dtype=np.int32)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.held = 0

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, runs: list[str]) -> None:
        """Remember the ids of runs, encoding many in one call with a break between them."""
        odd = [r for r in runs if _BREAK in r or len(r) > LONG_TEXT]
        for run in odd:
            self.known[run] = np.array(self.encode_run(run), dtype=np.int32).tobytes()
        plain = [r for r in runs if _BREAK not in r and len(r) <= LONG_TEXT] if odd else runs
        for begin in range(0, len(plain), _AT_ONCE):
            part = plain[begin:begin + _AT_ONCE]
            ids = np.array(self._ids(f" {_BREAK} ".join(part)), dtype=np.int32)
            is_gap = np.ones(len(ids), dtype=bool)
            for i, token in enumerate(self.gap):
                is_gap[:len(ids) - i] &= ids[i:] == token
                is_gap[len(ids) - i:] = False
            cuts = np.flatnonzero(is_gap)
            for run, a, b in zip(part, [0, *(cuts + len(self.gap))], [*cuts, len(ids)]):
                self.known[run] = ids[a:b].tobytes()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        runs = [_SPACES.split(t) if t else [] for t in texts]
        if self.held > REMEMBERED_BYTES // 2:  # runs that aren't met again before the next time are forgotten
            self.known, self.older, self.held = {}, self.known, 0
        new = set().union(*runs).difference(self.known)
        met = {r: self.older[r] for r in new if r in self.older}
        self.known |= met
        self._learn([r for r in new if r not in met])
        self.held += sum(len(r) + len(self.known[r]) + _PER_RUN for r in new)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, r)), dtype=np.int32) for r in runs]

    def decode(self, ids: np.ndarray) -> str:
        if self.tokenizer.decoder is None:
            return " ".join(self.tokens[np.asarray(ids, dtype=np.intp)].tolist())
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    def words(self, run: str) -> Iterator[str | int]:
        """The words of a run as the model reads them; special tokens as their id."""
        for i, part in enumerate(self.special.split(run)):
            if i % 2:
                yield self.tokenizer.token_to_id(part)
            elif part:
                if self.tokenizer.normalizer:
                    part = self.tokenizer.normalizer.normalize_str(part)
                yield from (w for w, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(part))

    def encode_part(self, symbols: str, ends_word: bool) -> list[int]:
        return [t.id for t in (self.ending if ends_word else self.inner).tokenize(symbols)]

    def encode_word(self, symbols: str, ends_word: bool = True, leaf: int = LONG_TEXT) -> list[int]:
        """Encode a word by halves, joined again at each cut."""
        if len(symbols) <= leaf:
            return self.encode_part(symbols, ends_word)
        half = len(symbols) // 2
        return self.join(self.encode_word(symbols[:half], False, leaf), self.encode_word(symbols[half:], ends_word, leaf),
                         ends_word)

    def encode_run(self, run: str, leaf: int = LONG_TEXT) -> list[int]:
        out: list[int] = []
        for word in self.words(run):
            out += [word] if isinstance(word, int) else self.encode_word(word, leaf=leaf)
        return out

    def _symbols(self, ids: list[int]) -> str:
        return "".join(self.tokens[np.asarray(ids, dtype=np.intp)].tolist())

    def join(self, left: list[int], right: list[int], ends_word: bool) -> list[int]:
        """The encoding of two encoded parts of one word put together."""
        width = 4
        while True:
            a, b = left[-width:], right[:width]
            at_start, at_end = len(a) == len(left), len(b) == len(right)
            symbols = self._symbols(a) + self._symbols(b)
            if at_end and ends_word and self.suffix:
                symbols = symbols.removesuffix(self.suffix)
            window = self.encode_part(symbols, at_end and ends_word)
            if (at_start or window[0] == a[0]) and (at_end or window[-1] == b[-1]):
                return left[:len(left) - len(a)] + window + right[len(b):]
            width *= 2


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per worker process, with what it remembers."""
    return Encoder(path)


def _encode_short(texts: DataFrame, tokenizer_file: str, decode: bool) -> DataFrame:
    """``id``, ``ids`` and, if asked for, ``decoded`` of texts that fit one task, a few at a time so that little is held."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer_file)
        for batch in batches:
            size = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            cuts = [0, *(np.flatnonzero(np.diff(size // _HELD)) + 1), len(size)]
            for begin, end in zip(cuts, cuts[1:]):
                part = batch.slice(begin, end - begin)
                ids = own.encode(part["text"].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array(ids, pa.list_(pa.int32())), pa.array([own.decode(x) if decode else None for x in ids], pa.string())],
                    names=["id", "ids", "decoded"])

    schema = StructType([texts.schema["id"], StructField("ids", ArrayType(IntegerType())), StructField("decoded", StringType())])
    return texts.mapInArrow(encode, schema)


def _pieces(text: str, own: Encoder, size: int) -> Iterator[tuple[int, bool, str]]:
    """Word number (``_PLAIN`` for whole runs), whether the piece ends its word, and the piece."""
    held: list[str] = []
    length = word_no = 0
    for run in _SPACES.split(text):
        if len(run) > size:
            if held:
                yield _PLAIN, True, " ".join(held)
                held, length = [], 0
            for word in own.words(run):
                word_no += 1
                if isinstance(word, int):
                    yield _PLAIN, True, own.tokens[word]
                    continue
                for begin in range(0, len(word), size):
                    yield word_no, begin + size >= len(word), word[begin:begin + size]
            continue
        held.append(run)
        length += len(run) + 1
        if length >= size:
            yield _PLAIN, True, " ".join(held)
            held, length = [], 0
    if held:
        yield _PLAIN, True, " ".join(held)


def _join_tree(parts: list[list[int]], own: Encoder, ends_word: bool = True) -> list[int]:
    if len(parts) == 1:
        return parts[0]
    half = len(parts) // 2
    return own.join(_join_tree(parts[:half], own, False), _join_tree(parts[half:], own, ends_word), ends_word)


def _encode_long(texts: DataFrame, tokenizer_file: str, size: int, decode: bool) -> DataFrame:
    """``key`` and ``found`` of each text, its pieces encoded by different tasks."""

    def cut(batches):
        for pdf in batches:
            for key, text in zip(pdf["key"], pdf["text"]):
                rows = [(key, i, *piece) for i, piece in enumerate(_pieces(text, encoder(tokenizer_file), size))]
                yield pd.DataFrame(rows, columns=["key", "place", "word", "ends_word", "piece"])

    def encode(batches):
        own = encoder(tokenizer_file)
        for pdf in batches:
            pdf["ids"] = [own.encode([piece])[0] if word == _PLAIN else own.encode_part(piece, ends)
                          for word, ends, piece in zip(pdf["word"], pdf["ends_word"], pdf["piece"])]
            yield pdf[["key", "place", "word", "ids"]]

    def join(pdf: pd.DataFrame) -> pd.DataFrame:
        own, out, open_word = encoder(tokenizer_file), [], []
        pdf = pdf.sort_values("place")
        words = pdf["word"].tolist()
        for word, after, ids in zip(words, [*words[1:], _PLAIN], pdf["ids"]):
            if word == _PLAIN:
                out.append(ids)
                continue
            open_word.append(list(ids))
            if after != word:
                out.append(_join_tree(open_word, own))
                open_word = []
        ids = np.concatenate(out).astype(np.int32)
        return pd.DataFrame({"key": pdf["key"].iloc[:1].tolist(), "ids": [ids], "decoded": [own.decode(ids) if decode else None]})

    pieces = texts.mapInPandas(cut, "key string, place int, word int, ends_word boolean, piece string")
    ids = pieces.repartition("key", "place").mapInPandas(encode, "key string, place int, word int, ids array<int>")
    return ids.groupBy("key").applyInPandas(join, "key string, ids array<int>, decoded string")


def encode_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                     long_text: int = LONG_TEXT, decode: bool = True) -> DataFrame:
    """``id``, ``ids`` and ``decoded`` of every document, one row for each row of ``docs``.

    Without ``decode``, the ids aren't turned back into text and ``decoded`` is null.
    ``tokenizer_file`` is a tokenizers JSON file that every worker can read. Texts of more
    than ``long_text`` characters are encoded in pieces, and equal ones of them once. A
    null text counts as empty. Other columns are not read.
    """
    ship_code(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    is_long = F.coalesce(F.length("text"), F.lit(0)) > long_text
    short = _encode_short(rows.where(~is_long), tokenizer_file, decode)
    long = rows.where(is_long).select("id", F.sha2("text", 256).alias("key"), "text")
    found = _encode_long(long.select("key", "text").dropDuplicates(["key"]), tokenizer_file, long_text, decode)
    return short.unionByName(
        long.select("id", "key").join(found, "key").select("id", "ids", "decoded"))
