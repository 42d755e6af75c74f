"""SQL (DuckDB dialect) stating the expected result of some jobs, over tables named as in the folder.

Each ``<name>.sql`` file computes the result of the job of the same name; the
tests compare the job with it.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))


def load(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def all_sql() -> dict[str, str]:
    return {n: load(n) for n in names()}
