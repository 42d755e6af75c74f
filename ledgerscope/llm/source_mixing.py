"""Mixing document sources to target weights, by entropy balancing.

Of all ways to weigh documents so that every source gives its target number of words,
entropy balancing takes the one closest to the collection as it is. Its solution tilts
a document's rate exponentially by its size, up to a ceiling: ``min(cap, exp(tilt * size
/ mean size))``. The tilt of each source solves a convex problem, by Newton steps that
are sums over all documents. Rates are then rounded to whole copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import checkpoint, persist

WORD = r"[^\x20\x09-\x0D]+"
BROADCAST_SOURCES = 50_000  # a row of the mix has under 200 bytes, so the broadcast stays below 10 MB
_UNIT = 1024.0  # sums are whole numbers of 1/1024 words, so they don't depend on their order
_BINS = 4096
_MOVABLE = 2.0  # only documents up to so many mean sizes change their rounding: large ones would overshoot


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int], cap: int) -> DataFrame:
    """Words that each source shall give, from columns ``source`` and ``size``.

    Sources in order of their names, null last, take the weights in turn and share the
    total by them. A target stops at ``cap`` times the source's size; what is left over
    goes to the others by weight. Returns ``source``, ``source_size``, ``target``.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "weight", F.element_at(F.lit(list(weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
    most = F.col("source_size") * cap
    fills = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    rest = fills.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    # sources in the order in which they fill up: the level is what a unit of weight gets once those before are full
    level = ((F.sum("source_size").over(everything) - F.sum(most).over(everything) + F.sum(most).over(rest))
             / F.sum("weight").over(rest))
    levels = sources.withColumn("level", F.when(most / F.col("weight") >= level, level))
    return levels.withColumn("level", F.max("level").over(everything)).select(
        "source", "source_size", F.least(most, F.col("weight") * F.col("level")).cast("double").alias("target"))


def _on_source(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join on ``source``, null matching null."""
    right = right.withColumnRenamed("source", "_source")
    return left.join(right, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def _rate(cap: int) -> Column:
    return F.least(F.lit(float(cap)), F.exp(F.least(F.lit(50.0), F.col("tilt") * F.col("size") / F.col("mean_size"))))


def _whole(words: Column) -> Column:
    return F.sum(F.round(words * _UNIT).cast("long"))


def solve_tilts(sizes: DataFrame, targets: DataFrame, cap: int, max_steps: int = 40, tolerance: float = 1e-6) -> DataFrame:
    """``targets`` with the columns ``mean_size`` and ``tilt`` that make the expected words meet them.

    Every Newton step sums the words and their slope over all documents. A step that
    would leave the interval known to hold the solution halves that interval instead.
    Raises an error if a source is still more than a hundredth off after ``max_steps``.
    """
    counted = persist(sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")))
    means = counted.groupBy("source").agg((F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("mean_size"),
                                          F.min("size").alias("least_size"))
    # at the upper end even the smallest document reaches the cap
    top = F.log(F.lit(cap + 1.0)) * F.col("mean_size") / F.col("least_size")
    state = checkpoint(_on_source(targets, means).select(
        "source", "target", "mean_size", (-50.0 * F.col("mean_size") / F.col("least_size")).alias("low"), top.alias("high"),
        F.lit(0.0).alias("tilt"), F.lit(1.0).alias("off")))
    few = _few(targets)
    for _ in range(max_steps):
        words = F.col("n") * F.col("size") * _rate(cap)
        slope = F.when(_rate(cap) < cap, words * F.col("size") / F.col("mean_size")).otherwise(0.0)
        sums = (_on_source(counted, F.broadcast(state) if few else state)
                .groupBy("source").agg(_whole(words).alias("words"), _whole(slope).alias("slope")))
        error = F.col("words") / _UNIT - F.col("target")
        low = F.when(error <= 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(error > 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - error * _UNIT / F.when(F.col("slope") > 0, F.col("slope"))
        state = checkpoint(_on_source(state, sums).select(
            "source", "target", "mean_size", low.alias("low"), high.alias("high"),
            F.when(newton.between(low, high), newton).otherwise((low + high) / 2).alias("tilt"),
            (F.abs(error) / F.greatest(F.lit(1.0), F.col("target"))).alias("off")))
        off = state.agg(F.max("off")).first()[0] or 0.0
        if off <= tolerance:
            break
    counted.unpersist()
    if off > 0.01:
        raise ArithmeticError(f"a source is {off:.1%} off its target words after {max_steps} steps")
    solved = state.select("source", "mean_size", "tilt").withColumnRenamed("source", "_source")
    return targets.join(solved, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source").fillna(
        {"mean_size": 1.0, "tilt": 0.0})


def _few(sources: DataFrame) -> bool:
    return sources.count() <= BROADCAST_SOURCES


def _draw(seed: int) -> Column:
    """A number in [0, 1) that depends on the id and the seed only."""
    return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)


def _copies(cap: int, seed: int) -> tuple[Column, Column]:
    """Copies by randomised rounding, and how far a document is from having the next or the last copy less."""
    drawn = _rate(cap) + _draw(seed)
    return F.floor(drawn).cast("long"), drawn - F.floor(drawn)


def _movable() -> Column:
    return F.col("size") <= _MOVABLE * F.col("mean_size")


def fit_mix(sizes: DataFrame, weights: Sequence[int] = (5, 2, 1), cap: int = 3, seed: int = 0) -> DataFrame:
    """One row per source that says how many copies each of its documents gets.

    ``sizes`` has the columns ``id``, ``source`` and ``size``. Rounding leaves a source
    some words above or below its target. The documents closest to another rounding
    then change theirs until the rest is smaller than a few documents: ``missing`` is
    the sign of the change and ``cut`` how close to it a document must be.
    """
    mix = checkpoint(solve_tilts(sizes, checkpoint(source_targets(sizes, weights, cap)), cap))
    copies, over = _copies(cap, seed)
    rounded = _on_source(sizes.where("size > 0"), F.broadcast(mix) if _few(mix) else mix).select(
        "source", "size", "mean_size", "target", copies.alias("copies"), over.alias("over"))
    taken = rounded.groupBy("source").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("short"))
    bins = rounded.groupBy("source", F.floor(F.col("over") * _BINS).alias("bin")).agg(
        F.sum(F.when(_movable() & (F.col("copies") < cap), F.col("size")).otherwise(0)).alias("can_add"),
        F.sum(F.when(_movable() & (F.col("copies") > 0), F.col("size")).otherwise(0)).alias("can_drop"))
    up = Window.partitionBy("source").orderBy(F.desc("bin"))
    down = Window.partitionBy("source").orderBy("bin")
    # a bin takes part if the words are then closer to the target than without it
    changed = F.when(F.col("short") > 0, F.sum("can_add").over(up) - F.col("can_add") / 2).otherwise(
        F.sum("can_drop").over(down) - F.col("can_drop") / 2)
    cuts = (_on_source(bins, taken).withColumn("changed", changed).where(F.col("changed") < F.abs("short"))
            .groupBy("source").agg(F.signum(F.first("short")).cast("int").alias("missing"),
                                   F.when(F.first("short") > 0, F.min("bin")).otherwise(F.max("bin")).alias("cut"))
            .withColumnRenamed("source", "_source"))
    return checkpoint(mix.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
                      .fillna({"missing": 0, "cut": 0}))


def apply_mix(docs: DataFrame, mix: DataFrame, cap: int = 3, seed: int = 0) -> DataFrame:
    """``docs`` (with ``id``, ``source`` and ``size``) with the columns of ``mix`` and their number of ``copies``."""
    copies, over = _copies(cap, seed)
    bin_of = F.floor(over * _BINS)
    change = (F.when(~_movable(), 0).when((F.col("missing") > 0) & (bin_of >= F.col("cut")) & (copies < cap), 1)
              .when((F.col("missing") < 0) & (bin_of <= F.col("cut")) & (copies > 0), -1).otherwise(0))
    joined = _on_source(docs, F.broadcast(mix) if _few(mix) else mix)
    return joined.withColumn("copies", F.when(F.col("size") > 0, copies + change).otherwise(1))


def document_sizes(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``id``, ``source`` and ``size`` in words of each document, stored for several passes."""
    return checkpoint(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                                  word_count(F.col(text_col)).alias("size")))


def mix_documents(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                  weights: Sequence[int] = (5, 2, 1), cap: int = 3, seed: int = 0) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it: none to ``cap`` times.

    Documents without words have no size to balance and stay once. A null source is a
    source of its own. Rows with equal ids get equal treatment. Reruns give the same mix.
    """
    mix = fit_mix(document_sizes(docs, id_col, source_col, text_col), weights, cap, seed)
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                       word_count(F.col(text_col)).alias("size"))
    taken = apply_mix(rows, mix, cap, seed).where("copies > 0")
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")
