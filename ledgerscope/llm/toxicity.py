"""Toxicity scores from a weighted finite-state grammar over clauses.

Words are first read as classes: insult, threat, target (who is spoken to),
negation, reporting verb. Five transducers rewrite the class sequence of a clause
and add weights. Composed into one automaton they score whole clauses: "you are an
idiot" weighs more than "idiot", and "he said he was no idiot" weighs less. The
words for target, negation and report come from lists that callers may replace. Insults are
learned from labelled texts, as whole words and as stems with many endings, and so are
threats: words that only speak of a toxic text shortly before someone they are made to.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cached_property

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import persist, ship_code
from .sampling import sample_per_label

#: English, German, French and Spanish words of each class but the insults; learned threats come on top.
CLASS_WORDS = {
    "threat": "kill hurt destroy smash töten umbringen vernichten tuer frapper détruire matar golpear destruir",
    "target": "you your he she him her they them du dich dir ihr euch sie tu te toi vous il elle tú ti usted ellos",
    "negation": "not no never nicht kein keine nie pas jamais aucun non nunca ningún",
    "report": "said says wrote quoted called sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
SYMBOLS = ("word", "insult", "mild insult", "aimed insult", "threat", "menace", "target", "negation", "report")
REACH = 4  # words over which a negation, a target or a threat still applies

Step = Callable[[int, str], tuple[int, str, float]]
SHORTEST_STEM = 3
LONGEST_STEM = 64  # letters; longer runs of letters are no words with endings
HEAVIEST = 16.0  # clause weights of a text count up to this sum
_WORD = re.compile(r"[^\W\d_]+")
_CLAUSE_END = re.compile(r"[.!?;\n]")


def negation(state: int, symbol: str) -> tuple[int, str, float]:
    """Soften an insult and drop a threat shortly after a negation."""
    if symbol == "negation":
        return REACH, "word", 0.0
    if state and symbol == "insult":
        return state - 1, "mild insult", 0.0
    return max(0, state - 1), "word" if state and symbol == "threat" else symbol, 0.0


def reported_speech(state: int, symbol: str) -> tuple[int, str, float]:
    """Soften every insult that follows a reporting verb in its clause."""
    if symbol == "report":
        return 1, "word", 0.0
    return state, "mild insult" if state and symbol == "insult" else symbol, 0.0


def target(state: int, symbol: str) -> tuple[int, str, float]:
    """Mark an insult shortly after someone it can be aimed at."""
    if symbol == "target":
        return REACH, symbol, 0.0
    return max(0, state - 1), "aimed insult" if state and symbol == "insult" else symbol, 0.0


def threat(state: int, symbol: str) -> tuple[int, str, float]:
    """A threat needs someone it is made to."""
    if symbol == "threat":
        return REACH, "word", 0.0
    if state and symbol == "target":
        return 0, "menace", 0.0
    return max(0, state - 1), symbol, 0.0


def insult(state: int, symbol: str) -> tuple[int, str, float]:
    """Weigh what the other transducers left."""
    return 0, "word", {"insult": 4.0, "mild insult": 2.0, "aimed insult": 5.0, "menace": 4.0}.get(symbol, 0.0)


def compose(*steps: Step) -> dict[tuple[int, str], tuple[int, float]]:
    """One automaton that feeds each transducer's output to the next and adds their weights."""
    numbers, todo, arcs = {(0,) * len(steps): 0}, [(0,) * len(steps)], {}
    while todo:
        states = todo.pop()
        for symbol in SYMBOLS:
            out, weight, after = symbol, 0.0, []
            for step, state in zip(steps, states):
                state, out, added = step(state, out)
                after.append(state)
                weight += added
            if tuple(after) not in numbers:
                numbers[tuple(after)] = len(numbers)
                todo.append(tuple(after))
            arcs[numbers[states], symbol] = (numbers[tuple(after)], weight)
    return arcs


@dataclass
class ToxicityModel:
    """Learned insults, and how often texts were toxic by the weight of their clauses."""

    insults: frozenset[str]
    stems: frozenset[str]
    harmless: frozenset[str] = frozenset()
    rates: dict[float, float] = field(default_factory=dict)
    threats: frozenset[str] = frozenset()
    class_words: Mapping[str, str] = field(default_factory=lambda: CLASS_WORDS)

    @cached_property
    def arcs(self) -> dict[tuple[int, str], tuple[int, float]]:
        return compose(negation, reported_speech, target, threat, insult)

    @cached_property
    def classes(self) -> dict[str, str]:
        known = {word: kind for kind, words in self.class_words.items() for word in words.split()}
        return (dict.fromkeys(self.harmless, "word") | dict.fromkeys(self.threats, "threat") | known
                | dict.fromkeys(self.insults, "insult"))

    @cached_property
    def finder(self) -> re.Pattern[str]:
        """Finds words that can give a clause weight; texts without any need no parsing."""
        whole = map(re.escape, sorted({*self.insults, *self.threats, *self.class_words.get("threat", "").split()}))
        starts = [re.escape(s) + r"\w+" for s in sorted(self.stems)]
        return re.compile(r"\b(?:" + "|".join([*starts, *whole] or ["(?!)"]) + r")\b")

    def __getstate__(self) -> dict:
        return {k: self.__dict__[k] for k in ("insults", "stems", "harmless", "rates", "threats", "class_words")}

    def class_of(self, word: str) -> str:
        found = self.classes.get(word)
        if found is None:
            found = "insult" if any(p in self.stems for p in _stems_of(word)) else "word"
        return found

    def clause_weight(self, clause: str) -> float:
        state = total = 0
        for word in _WORD.findall(clause):
            state, weight = self.arcs[state, self.class_of(word)]
            total += weight
        return total

    def matched_clauses(self, text: str | None) -> list[tuple[float, int, int]]:
        """Weight, start and end of every clause of a whole text that weighs anything."""
        low, found, seen = (text or "").lower(), [], 0
        for hit in self.finder.finditer(low):
            if hit.start() < seen:
                continue
            begin = max(low.rfind(end, seen, hit.start()) for end in ".!?;\n") + 1
            end = _CLAUSE_END.search(low, hit.end())
            seen = end.start() if end else len(low)
            if weight := self.clause_weight(low[begin:seen]):
                found.append((weight, begin, seen))
        return found

    def level(self, clauses: list[tuple[float, int, int]]) -> float:
        """The weight of a text: that of all its clauses, up to a ceiling."""
        return min(HEAVIEST, sum(weight for weight, _, _ in clauses))

    def probability(self, level: float) -> float:
        return self.rates.get(level, _prior(level))


def _stems_of(word: str) -> list[str]:
    return [word[:k] for k in range(SHORTEST_STEM, min(len(word), LONGEST_STEM + 1))]


def _prior(weight: float) -> float:
    """What a weight means before any labelled text is seen."""
    return 1 / (1 + math.exp(3.0 - weight)) if weight else 0.02


def learn_words(sample: DataFrame, class_words: Mapping[str, str] = CLASS_WORDS, min_evidence: float = 14.0) -> ToxicityModel:
    """Insults, insulting stems, harmless words with such a stem and threats, from ``sample_per_label`` rows.

    Evidence counts different preceding words, not occurrences, so copies of one
    text add nothing. A context that a text labelled 0 also has speaks against. A word or stem is
    telling when nine tenths of its contexts lie in texts labelled 1 and the log-likelihood gain over chance is at least
    ``min_evidence``. A stem also needs three different words, most of them from such
    texts. A threat is telling where one of the next words is a target, but not everywhere.
    The sample is bounded, and so are the lists.
    """
    texts = sample.select("label", F.split(F.lower("text"), r"[^\p{L}]+").alias("words"))
    targets = F.array(*map(F.lit, class_words.get("target", "").split() or [""]))
    pairs = F.transform(F.arrays_zip(F.col("words").alias("w"), F.concat(F.array(F.lit("")), "words").alias("p")),
                        lambda x, i: F.struct(x["w"].alias("word"), x["p"].alias("before"),
                                              F.arrays_overlap(F.slice("words", i + 2, F.lit(REACH)), targets).alias("aimed")))
    contexts = (texts.select("label", F.explode(pairs).alias("x")).select("label", "x.*").where("word != ''")
                .groupBy("word", "before")
                .agg(F.min("label").alias("label"), F.min(F.when(F.col("aimed"), F.col("label"))).alias("aimed_label")))
    toxic, aimed = F.sum(F.col("label").cast("long")), F.col("aimed_label").cast("long")
    counted = persist(contexts.groupBy("word").agg(toxic.alias("toxic"), F.count("*").alias("n"),
                                                   F.count(aimed).alias("n_aimed"), F.sum(aimed).alias("toxic_aimed")))
    chance = counted.agg(F.sum("toxic") / F.sum("n")).first()[0]
    if not chance or chance == 1:
        counted.unpersist()
        return ToxicityModel(frozenset(), frozenset(), class_words=class_words)
    clean = F.col("n") - F.col("toxic")
    gain = (F.col("toxic") * F.log(F.col("toxic") / F.col("n") / chance)
            + F.when(clean > 0, clean * F.log(clean / F.col("n") / (1 - chance))).otherwise(0.0))
    telling = (F.col("toxic") >= 0.9 * F.col("n")) & (gain >= min_evidence)
    whole = {r["word"] for r in counted.where(telling).select("word").collect()}
    threats = counted.select("word", F.col("toxic_aimed").alias("toxic"), F.col("n_aimed").alias("n")).where("n > 0").where(telling)
    lengths = F.sequence(F.lit(SHORTEST_STEM), F.least(F.lit(LONGEST_STEM), F.length("word") - 1))
    mostly_toxic = F.when(2 * F.col("toxic") > F.col("n"), 1).otherwise(0)
    stems = (counted.where(F.length("word") > SHORTEST_STEM)
             .select("toxic", "n", mostly_toxic.alias("bad"),
                     F.explode(F.transform(lengths, lambda k: F.substring("word", F.lit(1), k))).alias("stem"))
             .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"), F.count("*").alias("words"),
                                  F.sum("bad").alias("bad"))
             .where(telling & (F.col("words") >= 3) & (F.col("bad") >= 0.7 * F.col("words")))
             .select("stem", "n").collect())
    size = {r["stem"]: r["n"] for r in stems}
    # of stems that cover the same words the longest says most; of those left, the shortest covers the others
    closed = {s for s in size if not any(t[:-1] == s and size[t] == size[s] for t in size)}
    shortest = frozenset(s for s in closed if not any(p in closed for p in _stems_of(s)))
    harmless = (counted.where(2 * (F.col("toxic") + 1) < F.col("n") + 1)
                .where(F.arrays_overlap(F.transform(lengths, lambda k: F.substring("word", F.lit(1), k)),
                                        F.array(*map(F.lit, sorted(shortest)))))
                .where(F.length("word") > SHORTEST_STEM).select("word").collect()) if shortest else []
    threats = {r["word"] for r in threats.select("word").collect()} - whole
    counted.unpersist()
    insults, threats = (frozenset(w for w in found if not any(p in shortest for p in _stems_of(w))) for found in (whole, threats))
    return ToxicityModel(insults, shortest, frozenset(r["word"] for r in harmless), threats=threats, class_words=class_words)


def fit_toxicity_model(labelled: DataFrame, text: str = "text", label: str = "toxic",
                       max_docs: int = 10_000, class_words: Mapping[str, str] = CLASS_WORDS) -> ToxicityModel:
    """Learn insults, threats and rates from about ``max_docs`` whole texts per label value (0 and 1).

    ``class_words`` gives the words of other languages for target, negation, report and known threats.
    Rows with another or no label, or without text, are ignored. Without rows of
    both labels only the built-in threat words count.
    """
    ship_code(labelled.sparkSession)
    sample = persist(sample_per_label(labelled.where(F.col(label).isin(0, 1)), label, text, max_docs))
    model = learn_words(sample, class_words)

    @F.pandas_udf("double")
    def weigh(column: pd.Series) -> pd.Series:
        return column.map(lambda t: model.level(model.matched_clauses(t)))

    counted = (sample.select("label", "weight", weigh("text").alias("level")).groupBy("level", "label")
               .agg(F.sum("weight").alias("n")).collect())
    sample.unpersist()
    toxic, total = Counter(), Counter()
    for row in counted:
        total[row["level"]] += row["n"]
        toxic[row["level"]] += row["n"] * row["label"]
    model.rates = {k: (toxic[k] + 2 * _prior(k)) / (total[k] + 2) for k in total}
    return model


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """``struct(score, clauses)``: the probability that the text is toxic, and the clauses that say so.

    Null and empty texts get the score of a text without any matched clause.
    """

    @F.pandas_udf("score double, clauses array<struct<start:int,stop:int,weight:double>>")
    def udf(column: pd.Series) -> pd.DataFrame:
        found = [model.matched_clauses(t) for t in column]
        return pd.DataFrame({"score": [model.probability(model.level(x)) for x in found],
                             "clauses": [[{"start": a, "stop": b, "weight": w} for w, a, b in x] for x in found]})

    return udf(text)
