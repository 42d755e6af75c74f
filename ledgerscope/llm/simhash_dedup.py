"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

A fingerprint is cut into so few segments that, between two fingerprints that link,
one segment differs by at most one bit. Each segment is indexed once for each of its
bits, with that bit left out. Linked fingerprints then share an indexed value, an
equality join finds them, and counting the differing bits verifies them.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint, new_work_dir, ship_code
from .components import connected_components

BITS = 64
SEED = 42
CROWDED = 2048  # fingerprints that may share an indexed value before they are compared another way
_BLOCK = 50_000


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the word shingles of a whole text, as a signed 64-bit number.

    Words are separated by ASCII white space and A-Z count as a-z. A text with fewer
    words than a shingle has is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words)] if len(words) < shingle else list(
        map(b" ".join, zip(*(words[i:] for i in range(shingle)))))
    ones = np.zeros(BITS, dtype=np.int64)
    for begin in range(0, len(shingles), _BLOCK):
        digests = b"".join([xxhash.xxh64_digest(s, SEED) for s in shingles[begin:begin + _BLOCK]])
        ones += np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(shingles)).tobytes(), "big", signed=True)


def fingerprint_of(text: Column, shingle: int) -> Column:
    @F.pandas_udf("long")
    def udf(column: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in column], dtype="int64")

    return udf(text)


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _variants(max_bits: int) -> Column:
    """The indexed values of a fingerprint: its segments without one of their bits, marked with that bit's number."""
    segments = max_bits // 2 + 1
    edges = [BITS * i // segments for i in range(segments + 1)]
    out = []
    for low, high in zip(edges, edges[1:]):
        segment = F.shiftrightunsigned("fp", low).bitwiseAND(F.lit(_signed((1 << (high - low)) - 1)))
        out += [segment.bitwiseAND(F.lit(_signed(~(1 << (bit - low)) & ((1 << BITS) - 1)))).bitwiseXOR(F.lit(_signed(bit << 56)))
                for bit in range(low, high)]
    return F.explode(F.array(*out)).alias("key")


def _forest(fps: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Edges that connect those of a few fingerprints that lie within ``max_bits`` of each other."""
    edges, left = [], fps
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            node = reached.pop()
            near = np.bitwise_count(left ^ node) <= max_bits
            edges += [(node, other) for other in left[near]]
            reached += list(left[near])
            left = left[~near]
    return edges


def _link(batches: Iterator[pd.DataFrame], max_bits: int, crowded: int) -> Iterator[pd.DataFrame]:
    """Edges among rows that come sorted by ``key``; the members of crowded keys with a null other end."""
    keys, fps = np.empty(0, np.int64), np.empty(0, np.uint64)
    crowded_key = None
    for pdf in itertools.chain(batches, [None]):
        if pdf is not None:
            keys = np.concatenate((keys, pdf["key"].to_numpy()))
            fps = np.concatenate((fps, pdf["fp"].to_numpy().view(np.uint64)))
        if not len(keys):
            continue
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        last = np.append(first[1:], len(keys))
        edges, members = [], []
        kept = len(keys)
        for a, b in zip(first, last) if pdf is None else zip(first[:-1], last[:-1]):
            if keys[a] == crowded_key or b - a > crowded:
                members.append(fps[a:b])
            elif b - a > 1:
                edges += _forest(np.unique(fps[a:b]), max_bits)
        if pdf is not None:  # the last key may go on in the next batch
            kept = first[-1]
            if keys[kept] == crowded_key or len(keys) - kept > crowded:
                members.append(fps[kept:])
                crowded_key, kept = keys[kept], len(keys)
        keys, fps = keys[kept:], fps[kept:]
        found = np.array(edges, dtype=np.uint64).reshape(-1, 2).view(np.int64)
        yield pd.DataFrame({"a": found[:, 0], "b": pd.array(found[:, 1], dtype="Int64")}).drop_duplicates()
        for part in members:
            yield pd.DataFrame({"a": part.view(np.int64), "b": pd.array([None] * len(part), dtype="Int64")})


def linked_fingerprints(distinct: DataFrame, max_bits: int, crowded: int | None = None) -> DataFrame:
    """Edges ``a``, ``b`` that connect all fingerprints (column ``fp``) within ``max_bits`` of each other.

    Fingerprints that share an indexed value meet in one task, which verifies them and
    returns no more edges than connect them. Where more than ``crowded`` share one,
    comparing them would grow with the square of the group. Those fingerprints are instead
    grouped by every choice of ``max_bits`` bits left out. What such a group holds differs
    in those bits only, so it has at most ``2 ** max_bits`` members, all linked.
    """
    ship_code(distinct.sparkSession)
    limit = crowded or CROWDED
    linked = checkpoint(distinct.select("fp", _variants(max_bits)).repartition("key").sortWithinPartitions("key")
                        .mapInPandas(lambda batches: _link(batches, max_bits, limit), "a long, b long"))
    masks = [_signed(sum(1 << b for b in bits)) for bits in itertools.combinations(range(BITS), max_bits)]
    balls = (linked.where("b is null").select(F.col("a").alias("fp")).distinct()
             .select("fp", F.explode(F.lit(masks)).alias("mask"))
             .groupBy("mask", F.col("fp").bitwiseAND(F.bitwise_not("mask")).alias("rest"))
             .agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1))
    stars = balls.select(F.array_min("fps").alias("a"), F.explode("fps").alias("b")).where("a < b")
    return linked.where("b is not null").unionByName(stars).distinct()


def _first_of_groups(marked: DataFrame, order: Column, max_bits: int) -> DataFrame:
    """The smallest ``order`` (as ``first``) in the group of each fingerprint ``fp`` of ``marked``."""
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be 0, 1, 2 or 3")
    firsts = marked.groupBy("fp").agg(F.min(order).alias("first"))
    if not max_bits:
        return firsts.select("fp", F.col("fp").alias("root"), "first")
    roots = connected_components(linked_fingerprints(firsts.select("fp"), max_bits))
    firsts = firsts.join(roots, firsts["fp"] == roots["node"], "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    return firsts.select("fp", "root").join(firsts.groupBy("root").agg(F.min("first").alias("first")), "root")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                          max_bits: int = 2) -> DataFrame:
    """Fingerprint and group of every document.

    Returns ``id``, ``fp`` (signed 64-bit) and ``component``, the smallest id that is
    reachable over fingerprints at most ``max_bits`` bits apart (0 to 3). Equal texts,
    texts without words and repeated rows share a fingerprint and so a group. Null ids
    stay in the result but name no group. Other columns are not read.
    """
    ship_code(docs.sparkSession)
    marked = checkpoint(docs.select(F.col(id_col).alias("id"), fingerprint_of(F.col(text_col), shingle).alias("fp")))
    firsts = _first_of_groups(marked, F.col("id"), max_bits).select("fp", F.col("first").alias("component"))
    return marked.join(firsts, "fp").select("id", "fp", "component")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                         max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: one with the smallest id, or any if all ids are null.

    Ids may be repeated or null: every row gets a number of its own. The numbered rows are
    written to the shared folder first, as numbering them again could give other numbers.
    """
    spark = docs.sparkSession
    ship_code(spark)
    numbered = new_work_dir(spark, "near-duplicates")
    docs.select(F.struct(*docs.columns).alias("doc"), fingerprint_of(F.col(text_col), shingle).alias("fp"),
                F.monotonically_increasing_id().alias("row")).write.parquet(numbered)
    rows = spark.read.parquet(numbered)
    name = F.col("doc")[id_col]
    firsts = _first_of_groups(rows, F.struct(name.isNull(), name, "row"), max_bits)
    kept = firsts.select(F.col("first.row").alias("row")).distinct()
    return rows.join(kept, "row", "left_semi").select("doc.*")
