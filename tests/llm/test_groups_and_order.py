"""Near duplicates, components, shards and the source mix."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerscope.llm.components import connected_components
from ledgerscope.llm.sharding import shuffle_into_shards
from ledgerscope.llm.simhash_dedup import drop_near_duplicates, fingerprint, linked_fingerprints, near_duplicate_groups
from ledgerscope.llm.source_mixing import apply_mix, document_sizes, fit_mix, mix_documents, source_targets

DOCS = "doc_id long, text string, source string, size string, row string, slot int"


def documents(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, s, "a", "b", 7) for i, t, s in rows], DOCS)


def roots(nodes, edges):
    """Smallest node that each one reaches, by plain union-find."""
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(100, 170)] + [(0, i) for i in range(1, 40)] + [(200, 200), (40, 3), (41, 42), (42, 41)]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "x long, y long")).collect()}
    nodes = {n for a, b in edges if a != b for n in (a, b)}
    assert got == roots(nodes, [e for e in edges if e[0] != e[1]])


def test_components_without_edges(spark):
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


@pytest.mark.parametrize("max_bits,crowded", [(1, 2048), (1, 2), (2, 2048), (2, 2), (3, 2048)])
def test_links_connect_what_brute_force_connects(spark, max_bits, crowded):
    rng = random.Random(max_bits)
    prints = set()
    for _ in range(60):
        base = rng.getrandbits(64)
        prints |= {base ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for _ in range(rng.randrange(1, 8))}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits]
    table = spark.createDataFrame([(s,) for s in signed], "fp long")
    edges = [(min(r), max(r)) for r in linked_fingerprints(table, max_bits, crowded).collect()]
    assert set(edges) <= set(near)
    assert roots(signed, edges) == roots(signed, near)


def test_near_duplicate_groups_of_copies_and_odd_texts(spark):
    rng = random.Random(2)
    text = " ".join(str(rng.random()) for _ in range(400))
    rows = [(5, text, "a"), (3, text, "a"), (9, text.upper() + "\n", "b"), (7, "other words here entirely", "b"), (8, None, "c"),
            (2, "", "c"), (1, " \t\n", None), (4, "one", "a"), (6, "ONE ", "a"), (10, "x" * 200_000, "a"), (11, text + " more", "a")]
    got = {r["id"]: r["component"] for r in near_duplicate_groups(documents(spark, rows)).collect()}
    assert got[5] == got[3] == got[9] == 3 and got[7] == 7 and got[8] == got[2] == got[1] == 1
    assert got[4] == got[6] == 4 and got[10] == 10
    assert (fingerprint(text, 3) ^ fingerprint(text + " more", 3)).bit_count() > 2 or got[11] == 3
    kept = drop_near_duplicates(documents(spark, rows))
    assert kept.columns == [c.split()[0] for c in DOCS.split(", ")]
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(got.values()))


def test_one_row_of_each_group_stays_with_repeated_and_missing_ids(spark):
    rows = [(1, "delivered twice in full", "a")] * 2 + [(2, "delivered twice in full", "a"), (None, "delivered twice in full", "b")]
    rows += [(None, "a text of its own without an id", "a"), (3, "one id for two texts", "a"), (3, "quite another story altogether", "a")]
    rows += [(None, "copies that have no id", "a")] * 3
    kept = drop_near_duplicates(documents(spark, rows)).collect()
    assert Counter((r["doc_id"], r["text"]) for r in kept) == Counter({
        (1, "delivered twice in full"): 1, (None, "a text of its own without an id"): 1, (3, "one id for two texts"): 1,
        (3, "quite another story altogether"): 1, (None, "copies that have no id"): 1})


def test_shards_hold_every_row_once_in_a_repeatable_order(spark, scratch):
    rows = [(i, "same text" if i % 3 == 0 else f"text {i} " * (i % 7), f"s{i % 4}") for i in range(500)]
    rows += [(7, rows[7][1], "s3")] * 3 + [(None, None, None)] * 2
    docs = documents(spark, rows)
    got = shuffle_into_shards(docs, f"{scratch}/a", 7, seed=4, bucket_bytes=600).collect()
    assert Counter(r["document"] for r in got) == Counter(docs.collect())
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert len(slots) == 7 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = shuffle_into_shards(docs.repartition(5), f"{scratch}/b", 7, seed=4, bucket_bytes=600).collect()
    order = {(r["shard"], r["slot"]): r["document"] for r in got}
    assert order == {(r["shard"], r["slot"]): r["document"] for r in again}
    ids = [order[k]["doc_id"] or 0 for k in sorted(order)]
    assert abs(np.corrcoef(ids, range(len(ids)))[0, 1]) < 0.2


def test_an_empty_table_gives_empty_shards(spark, scratch):
    assert shuffle_into_shards(documents(spark, []), f"{scratch}/c", 3).count() == 0


def fair_targets(sizes, weights, cap):
    """Share by weight and hand on what is above a cap, until none is."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, left = {}, dict(sizes)
    while True:
        rest = sum(sizes.values()) - sum(full.values())
        share = {s: rest * weight[s] / sum(weight[t] for t in left) for s in left}
        over = [s for s in left if share[s] > cap * sizes[s]]
        if not over:
            return full | share
        for s in over:
            full[s] = cap * sizes[s]
            del left[s]


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 500, "c": 40, None: 300}, {"a": 1, "b": 1000}, {"ä": 5, "Z": 5, "a": 5}, {"a": 0, "b": 9}])
def test_targets_share_by_weight_below_the_cap(spark, sizes):
    got = source_targets(spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long"), (5, 2, 1), 3)
    want = fair_targets(sizes, (5, 2, 1), 3)
    assert {r["source"]: round(r["target"], 6) for r in got.collect()} == {s: round(t, 6) for s, t in want.items()}


def test_the_mix_comes_near_its_targets_and_reruns_agree(spark):
    rng = random.Random(3)
    rows = [(i, "w " * int(rng.paretovariate(1.2) * 20), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)]
    docs = documents(spark, rows + [(9000, None, "a"), (9001, "", "b")])
    sizes = document_sizes(docs)
    mixed = apply_mix(sizes, fit_mix(sizes)).collect()
    taken, target = Counter(), {}
    for r in mixed:
        assert 0 <= r["copies"] <= 3
        taken[r["source"]] += r["copies"] * r["size"]
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] / t - 1) < 0.01 for s, t in target.items())
    out = mix_documents(docs.repartition(3))
    assert out.columns == docs.columns
    assert Counter(r["doc_id"] for r in out.collect()) == Counter({r["id"]: r["copies"] for r in mixed if r["copies"]})


def test_an_empty_mix(spark):
    assert mix_documents(documents(spark, [])).count() == 0
    assert mix_documents(documents(spark, [(1, None, "a"), (2, " ", None)])).where(F.col("doc_id") > 0).count() == 2
