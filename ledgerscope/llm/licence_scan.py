"""Finding licence texts and notices inside documents.

Texts are normalised to lower-case words. A passage matches a licence when the Dice
coefficient of their word pairs reaches a threshold. That bounds how long a passage can
be and how many pairs it must share, so most documents and templates drop out by counting.
"""

from __future__ import annotations

import math
import re
from bisect import bisect
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from .licence_texts import LICENCES

_WORD = re.compile(r"[^\W_]+")
_BLOCK = 10_000
RESULT = "array<struct<licence:string,dice:double,start:int,stop:int>>"


@dataclass
class Template:
    name: str
    size: int  # word pairs
    fewest: int  # pairs that a matching passage shares at least
    longest: int  # pairs that a matching passage has at most


class LicenceFinder:
    """Templates with an index of their word pairs."""

    def __init__(self, licences: Sequence[tuple[str, str]] = LICENCES, threshold: float = 0.8):
        self.threshold = threshold
        wordings = [(name, _WORD.findall(text.lower())) for name, text in licences]
        self.numbers = {w: i for i, w in enumerate(sorted({w for _, ws in wordings for w in ws}), 1)}
        coded = [Counter(self._pairs(np.array([self.numbers[w] for w in words])).tolist()) for _, words in wordings]
        self.known = np.array(sorted(set().union(*coded)), dtype=np.int64)
        self.times = np.zeros((len(coded), len(self.known)), dtype=np.uint16)  # how often each template has each pair
        self.templates = []
        for i, ((name, _), pairs) in enumerate(zip(wordings, coded)):
            n = pairs.total()
            self.templates.append(Template(name, n, math.ceil(threshold * n / (2 - threshold) - 1e-9),
                                           math.floor(n * (2 - threshold) / threshold + 1e-9)))
            self.times[i, np.searchsorted(self.known, list(pairs))] = list(pairs.values())
        self.fewest = np.array([t.fewest for t in self.templates])

    def _pairs(self, words: np.ndarray) -> np.ndarray:
        """A number for each two words in a row, 0 where one of them is in no template."""
        return np.where((words[:-1] > 0) & (words[1:] > 0), words[:-1] * (len(self.numbers) + 1) + words[1:], 0)

    def _passages(self, template: Template, at: np.ndarray, pairs: np.ndarray,
                  times: np.ndarray) -> list[tuple[float, int, int]]:
        """Dice, first and last pair of the best matching passage from each place where enough pairs lie close.

        ``at`` has the places of the template's ``pairs`` in the text, ``times`` how often the template has each.
        """
        dense = np.flatnonzero(at[template.fewest - 1:] - at[:len(at) - template.fewest + 1] < template.longest)
        if not len(dense):
            return []
        # a pair counts as shared unless the passage has it as often as the template before that place
        order = np.argsort(pairs, kind="stable")
        back = np.arange(len(at)) - times[order]
        repeated = (back >= 0) & (pairs[order[back]] == pairs[order])
        used_up = np.full(len(at), -1)
        used_up[order[repeated]] = order[back[repeated]]
        out = []
        for i, stop in zip(dense.tolist(), np.searchsorted(at, at[dense] + template.longest).tolist()):
            counts = used_up[i:stop] < i
            if np.count_nonzero(counts) < template.fewest:
                continue
            dice = 2 * np.cumsum(counts) / (at[i:stop] - at[i] + 1 + template.size)
            best = int(dice.argmax())
            if dice[best] >= self.threshold:
                out.append((float(dice[best]), int(at[i]), int(at[i + best])))
        return out

    def find(self, text: str | None) -> list[dict]:
        """Licences in a whole text, best match first where passages overlap, in order of their place."""
        low = (text or "").lower()
        number = self.numbers.get
        words = np.array([number(w, 0) for w in _WORD.findall(low)], dtype=np.int64)
        if len(words) < 2:
            return []
        codes = self._pairs(words)
        hits = np.flatnonzero(codes)
        pairs = np.searchsorted(self.known, codes[hits])
        real = self.known[np.minimum(pairs, len(self.known) - 1)] == codes[hits]
        hits, pairs = hits[real], pairs[real]
        if len(hits) < self.fewest.min():
            return []
        shared = sum(np.count_nonzero(self.times[:, pairs[i:i + _BLOCK]], axis=1) for i in range(0, len(pairs), _BLOCK))
        found = []
        for i in np.flatnonzero(shared >= self.fewest):
            times = self.times[i, pairs].astype(np.int64)
            own = np.flatnonzero(times)
            found += [(*p, self.templates[i].name) for p in self._passages(self.templates[i], hits[own], pairs[own], times[own])]
        chosen: list[tuple[int, int, float, str]] = []  # in order of their place
        for dice, first, last, name in sorted(found, key=lambda m: (-m[0], m[1] - m[2], m[1], m[3])):
            place = bisect(chosen, (first,))
            if (place == 0 or chosen[place - 1][1] < first) and (place == len(chosen) or last < chosen[place][0]):
                chosen.insert(place, (first, last, dice, name))
        if not chosen:
            return []
        spans = [m.span() for m in _WORD.finditer(low)]
        return [{"licence": name, "dice": dice, "start": spans[first][0], "stop": spans[last + 1][1]}
                for first, last, dice, name in chosen]


def licences_in(text: Column, finder: LicenceFinder | None = None) -> Column:
    """Licence, Dice coefficient and character span of every licence passage of a text (none: an empty list)."""
    finder = finder or LicenceFinder()

    @F.pandas_udf(RESULT)
    def udf(column: pd.Series) -> pd.Series:
        return pd.Series([finder.find(t) for t in column], dtype=object)

    return udf(text)
