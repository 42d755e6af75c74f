"""The jobs over whole tables, recalculated in plain Python on small tables with odd rows."""

import hashlib
import json
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from tokenizers import Tokenizer

from ledgerscope.llm import jobs

from ..conftest import scale_folder

FOLDERS = ["odd", "sf0.001"]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(params=FOLDERS)
def folder(request):
    return scale_folder(request.param)


def rows_of(folder, name, *columns):
    path = os.path.join(folder, f"{name}.parquet")
    return [tuple(r.values()) for r in pq.read_table(path, columns=list(columns)).select(columns).to_pylist()]


def plain(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def usable_vectors(folder, zero_too=True):
    return [(i, v) for i, v in rows_of(folder, "embeddings", "vec_id", "embedding")
            if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and (zero_too or any(v))]


def test_best_matches_equal_a_scan_of_all_vectors(spark, folder):
    vectors = [(i, np.floor(np.array(v, dtype=float) * 256).astype(np.int64)) for i, v in usable_vectors(folder)]
    want = Counter()
    for q, a in dict(vectors).items():
        if q % 50 == 0:
            best = sorted((-int(a @ b), i) for i, b in vectors if i != q and len(a) == len(b))[:5]
            want.update((q, rank, i, -score) for rank, (score, i) in enumerate(best, 1))
    assert want
    assert plain(jobs.best_matches(spark, folder), "query_id", "rank", "vec_id", "score") == want


def test_nearest_neighbours_carry_exact_cosines_and_are_nearly_all_found(spark, folder):
    vectors = [(i, np.array(v, dtype=float)) for i, v in usable_vectors(folder, zero_too=False)]
    of = defaultdict(list)
    for i, v in vectors:
        of[i].append(v)
    found = defaultdict(list)
    for r in jobs.nearest_neighbours(spark, folder).collect():
        found[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    assert set(found) == {i for i in of if i % 50 == 0}
    hits = total = 0
    for q, got in found.items():
        got.sort()
        assert [rank for rank, _, _ in got] == list(range(1, len(got) + 1))
        assert [(-s, i) for _, i, s in got] == sorted((-s, i) for _, i, s in got)

        def cosine(v):
            return max(float(a @ v / np.linalg.norm(a) / np.linalg.norm(v)) for a in of[q] if len(a) == len(v))

        assert all(i != q and any(len(v) == len(of[q][0]) and abs(cosine(v) - s) < 1e-12 for v in of[i]) for _, i, s in got)
        best = sorted((cosine(v) for i, v in vectors if i != q and len(v) == len(of[q][0])), reverse=True)[:5]
        assert len(got) == len(best)
        hits += sum(s >= best[-1] - 1e-12 for _, _, s in got)
        total += len(best)
    assert hits >= 0.9 * total


def test_shards_hold_every_document_once_in_equal_numbers(spark, folder):
    rows = jobs.shuffled_shards(spark, folder).collect()
    want = Counter((i, len((t or "").encode()) + 8, None if t is None else zlib.crc32(t.encode()))
                   for i, t in rows_of(folder, "documents", "doc_id", "text"))
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == want
    slots = defaultdict(list)
    for r in rows:
        assert (r["law"], r["grown_shard"]) == ("rows", None)
        slots[r["shard"]].append(r["slot"])
    assert set(slots) <= set(range(24))
    counts = [len(slots[shard]) for shard in range(24)]
    assert max(counts) - min(counts) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def shares(sizes):
    """Target of each source by weights 5, 2, 1 in code point order, none above three times its size."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode("utf-32-be")))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, left, free = {}, float(sum(sizes.values())), set(order)
    while free:
        each = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * each > 3 * sizes[s]}
        if not full:
            return target | {s: weight[s] * each for s in free}
        target |= {s: 3.0 * sizes[s] for s in full}
        left -= sum(3 * sizes[s] for s in full)
        free -= full
    return target


def test_the_mix_meets_each_source_target_in_whole_copies(spark, folder):
    docs = rows_of(folder, "documents", "doc_id", "source", "text")
    size = [len(WORD.findall(t or "")) for _, _, t in docs]
    sizes, longest = defaultdict(int), defaultdict(int)
    for (_, source, _), n in zip(docs, size):
        sizes[source] += n
        longest[source] = max(longest[source], n)
    target = shares(sizes)
    result = jobs.source_mix(spark, folder)
    rows = result.collect()
    assert Counter((r["doc_id"], r["size"], r["source_size"], round(r["target"], 3)) for r in rows) == Counter(
        (i, n, sizes[s], round(target[s], 3)) for (i, s, _), n in zip(docs, size))
    assert all(0 <= r["taken"] <= 3 * r["size"] and (r["size"] == 0 or r["taken"] % r["size"] == 0) for r in rows)
    taken = defaultdict(int)
    for r in rows:
        taken[round(r["target"], 3), r["source_size"]] += r["taken"]
    for s in sizes:
        alike = [o for o in sizes if (round(target[o], 3), sizes[o]) == (round(target[s], 3), sizes[s])]
        off = abs(taken[round(target[s], 3), sizes[s]] - len(alike) * target[s])
        assert off <= len(alike) * max(0.1 * target[s], 2 * longest[s])
    assert plain(result, "doc_id", "taken") == plain(jobs.source_mix(spark, folder), "doc_id", "taken")


def test_token_checksums_equal_the_tokenizer_library(spark, folder):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER), encoding="utf-8") as file:
        tokenizer = Tokenizer.from_str(json.dumps(json.load(file) | {"truncation": None, "padding": None}))
    want = Counter()
    for i, text in rows_of(folder, "documents", "doc_id", "text"):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        want[i, len(ids), *(hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), decoded))] += 1
    assert plain(jobs.document_tokens(spark, folder), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == want


def fingerprint(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lower)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_links_between_all_pairs(spark, folder):
    docs = [(i, fingerprint(t)) for i, t in rows_of(folder, "documents", "doc_id", "text")]
    prints = sorted({f for _, f in docs})
    group = {f: f for f in prints}

    def root(f):
        while group[f] != f:
            f = group[f]
        return f

    for n, a in enumerate(prints):
        for b in prints[n + 1:]:
            if (a ^ b).bit_count() <= 2:
                group[root(b)] = root(a)
    smallest = {}
    for i, f in docs:
        if i is not None:
            smallest[root(f)] = min(i, smallest.get(root(f), i))
    want = Counter((i, f"{f:016x}", smallest.get(root(f))) for i, f in docs)
    assert plain(jobs.near_duplicates(spark, folder), "doc_id", "fingerprint", "component_id") == want


@pytest.mark.parametrize("job, divisor, held, label", [(jobs.document_languages, 3, 1, "lang_pred"),
                                                       (jobs.document_toxicity, 4, 2, "predicted")])
def test_every_document_is_labelled_and_folds_follow_the_id(spark, folder, job, divisor, held, label):
    docs = rows_of(folder, "documents", "doc_id", "text", "lang")
    rows = job(spark, folder).collect()
    want = Counter((i, None if i is None else zlib.crc32(str(i).encode()) % divisor == held) for i, _, _ in docs)
    assert Counter((r["doc_id"], r["held_out"]) for r in rows) == want
    assert all(0 <= r["score"] <= 1 for r in rows)
    if label == "predicted":
        assert all(r["predicted"] == (r["score"] >= 0.3) for r in rows)
    else:
        learned = {lang for i, t, lang in docs if i is not None and t is not None and zlib.crc32(str(i).encode()) % 3 != 1}
        letters = {i: any(c.isalpha() for c in t or "") for i, t, _ in docs}
        assert all(r["lang_pred"] in learned | {"und"} for r in rows)
        once = Counter(i for i, _, _ in docs)
        assert all((r["lang_pred"] != "und") == letters[r["doc_id"]] for r in rows if once[r["doc_id"]] == 1)
