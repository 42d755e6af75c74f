"""Property checks with generated inputs: reason lists round-trip, ranks follow the sort order."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerscope.functions.reasons import CODES, split_reasons
from ledgerscope.operators.ranking import number_rows


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.sampled_from(CODES), unique=True), min_size=1, max_size=20))
def test_joined_reasons_split_back(spark, lists):
    rows = [("; ".join(codes),) for codes in lists]
    df = spark.createDataFrame(rows, "reason string")
    back = [r.l for r in df.select(split_reasons("reason").alias("l")).collect()]
    assert back == [list(c) for c in lists]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 10_000)), min_size=1, max_size=300, unique_by=lambda t: t[1]))
def test_ranks_follow_the_order(spark, pairs):
    df = spark.createDataFrame([(float(s), f"k{i:05d}") for s, i in pairs], "s double, k string").repartition(3)
    got = [(r.rank, r.k) for r in number_rows(df, [F.col("s").desc(), F.col("k").asc()]).collect()]
    expect = sorted(((float(s), f"k{i:05d}") for s, i in pairs), key=lambda t: (-t[0], t[1]))
    assert sorted(got) == [(n + 1, k) for n, (_, k) in enumerate(expect)]
