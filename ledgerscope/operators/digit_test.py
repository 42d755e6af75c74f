"""Whether digits are spread evenly: Pearson's test with p-values that also hold for a few digits."""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = 10
EXACT_UPTO = 60  # digits; beyond, the chi-square distribution is right to a few thousandths


@lru_cache(maxsize=1)
def exact_tails() -> np.ndarray:
    """For each number of digits n, the probability that the squares of their counts add up to s or more.

    Digit by digit, ``ways[n, s]`` sums 1 / (count! ...) over the counts that give n and s.
    """
    most = EXACT_UPTO
    ways = np.zeros((most + 1, most * most + 1))
    ways[0, 0] = 1.0
    for _ in range(DIGITS):
        after = np.zeros_like(ways)
        for c in range(most + 1):
            after[c:, c * c:] += ways[:most + 1 - c, :most * most + 1 - c * c] / math.factorial(c)
        ways = after
    scale = np.array([math.exp(math.lgamma(n + 1) - n * math.log(DIGITS)) for n in range(most + 1)])
    return np.cumsum((ways * scale[:, None])[:, ::-1], axis=1)[:, ::-1]


def upper_tail(x: float) -> float:
    """Probability that a chi-square value with 9 degrees of freedom is at least ``x``."""
    if x <= 0:
        return 1.0
    return math.erfc(math.sqrt(x / 2)) + math.sqrt(2 * x / math.pi) * math.exp(-x / 2) * (1 + x / 3 + x**2 / 15 + x**3 / 105)


def p_value(n: int, squares: int) -> float:
    """Probability that n even digits have counts whose squares add up to ``squares`` or more."""
    if n <= EXACT_UPTO:
        return min(1.0, float(exact_tails()[n, squares]))
    # sums of squares are 2 apart, so the step before the value is halved
    return upper_tail(DIGITS * (squares - 1) / n - n)


def even_digits_p(n: Column, squares: Column) -> Column:
    @F.pandas_udf("double")
    def udf(n: pd.Series, squares: pd.Series) -> pd.Series:
        return pd.Series([p_value(int(a), int(b)) for a, b in zip(n, squares)], dtype=float)

    return udf(n, squares)
