"""Exact copies, clusters of vectors and conversation prefixes against brute force.  All rows are made up for the tests."""

import hashlib
import math
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from draftlens.llm import conversation_trie as ct
from draftlens.llm import exact_copies as ec
from draftlens.llm import joins
from draftlens.llm.centroids import cluster_vectors, integer_vectors, lower_bounds, pivot_distances, pivot_pairs

TURNS = "conv_id long, turn long, role string, text string, node int, depth int"


def _trie(rows, more=()):
    """All nodes of the prefix trie, one dictionary entry per sequence of turns."""
    turns = defaultdict(list, {c: [] for c in more})
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: [t[2:] for t in sorted(v)] for c, v in turns.items()}
    members, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for conv in sorted(said):
        for depth in range(len(said[conv]) + 1):
            members[tuple(said[conv][:depth])].append(conv)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        if node:
            saved[node] += (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1]))
            above = node[:-1]
            children[above] += 1
            leaves[above] += leaves[node]
            saved[above] += saved[node]
    ends = {n: ",".join(str(c) for c in m if len(said[c]) == len(n)) for n, m in members.items()}
    return {(m[0], len(n)): (members[n[:-1]][0] if n else None, len(m), children[n], leaves[n], saved[n], hashlib.sha256(ends[n].encode()).hexdigest())
            for n, m in members.items()}


def _found(trie):
    rows = trie.collect()
    found = {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("piece, large", [(4096, 10_000), (3, 5)])
def test_trie_matches_brute_force(spark, monkeypatch, piece, large):
    monkeypatch.setattr(ct, "PIECE", piece)
    monkeypatch.setattr(ct, "IDS", piece)
    monkeypatch.setattr(joins, "LARGE_SHARE", large)
    rnd = random.Random(1)
    rows = [(c, t, rnd.choice("ua"), rnd.choice(["hi", "hi there\tyou", "", "no"]), 0, 0) for c in range(40) for t in range(rnd.randrange(6))]
    rows += [(100, t, "u", f"turn {t % 7}", 0, 0) for t in range(60)] + [(101, t, "u", f"turn {t % 7}", 0, 0) for t in range(45)]  # two long ones
    rows += [(c, 0, "u", "same", 0, 0) for c in range(200, 230)]
    rows += [(300, None, None, None, 0, 0), (300, 1, "a", "x", 0, 0), (300, 1, "a", "x", 0, 0), (301, 1, "b", "y", 0, 0), (301, 1, "a", "z", 0, 0), (None, 1, "a", "x", 0, 0)]
    more = [7, 500, 501]
    turns = spark.createDataFrame(rows, TURNS)
    assert _found(ct.prefix_trie(turns, spark.createDataFrame([(c,) for c in more] * 2, "conv_id long"))) == _trie(rows, more)


def test_trie_of_odd_tables(spark):
    turns = spark.createDataFrame([(1, 0, "u", "a b", 0, 0)], TURNS)
    assert ct.prefix_trie(turns.limit(0)).count() == 0
    assert _found(ct.prefix_trie(turns)) == _trie([(1, 0, "u", "a b")])
    assert _found(ct.prefix_trie(turns.limit(0), turns.select("conv_id"))) == _trie([], [1])


def test_exact_copies_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ec, "QUOTIENT_SIZE", 10)
    monkeypatch.setattr(ec, "FILTER_SIZE", 20)
    rnd = random.Random(2)
    texts = [rnd.choice(["a b", "a  b", "ab ", "\ta\x0bb\n", "a b", "é x", "éx", "", " ", "longer text", "x" * 300_000]) for _ in range(200)]
    rows = [(k * 3, t, k % 2, "old") for k, t in enumerate(texts + [None] + [f"text {k}" for k in range(100)])]
    groups = defaultdict(list)
    for doc, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc))
    want = {}
    for text, members in groups.items():
        keep = min(members)[1]
        want |= {doc: (keep, len(members), doc == keep, hashlib.sha256(text.encode()).hexdigest()) for _, doc in members}
    docs = spark.createDataFrame(rows, "doc_id long, text string, chars int, body string")
    found = ec.exact_copies(docs).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == want and len(found) == len(rows)
    assert ec.exact_copies(docs.limit(0)).count() == 0


def test_equal_fingerprints_of_different_texts_do_no_harm(spark, monkeypatch):
    monkeypatch.setattr(ec.F, "xxhash64", lambda column: ec.F.length(column).cast("long") % 2)
    docs = spark.createDataFrame([(1, "aa"), (2, "bb"), (3, "a a"), (4, "c")], "doc_id long, text string")
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"]) for r in ec.exact_copies(docs).collect()) == [(1, 3, 2), (2, 2, 1), (3, 3, 2), (4, 4, 1)]


def test_copies_without_or_with_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "long  text"), (2, "long text"), (None, "x"), (None, "x"), (5, "y"), (5, "y")], "doc_id long, text string")
    found = sorted((r["doc_id"] or 0, r["keep_id"] or 0, r["group_size"], r["kept"]) for r in ec.exact_copies(docs).collect())
    assert found == [(0, 0, 2, True)] * 2 + [(0, 2, 2, False), (2, 2, 2, True)] + [(5, 5, 2, True)] * 2


def _clusters(rows, k, rounds):
    """vec_id -> (cluster, squared distance) by comparing everything."""
    rows = [(i, [math.floor(256 * float(np.float32(v))) for v in x]) for i, x, _ in rows
            if x is not None and len(x) == 8 and all(v is not None and math.isfinite(v) for v in x)]
    x = np.array([v for _, v in rows])
    first = sorted(range(len(rows)), key=lambda n: (hashlib.sha256(f"s{rows[n][0]}".encode()).hexdigest(), rows[n][1]))[:k]
    centres = x[first]
    for step in range(rounds + 1):
        distance = ((x[:, None] - centres) ** 2).sum(axis=2)
        near = distance.argmin(axis=1)
        if step < rounds:
            centres = np.array([x[near == c].sum(axis=0) // (near == c).sum() if (near == c).any() else old for c, old in enumerate(centres)])
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    best = distance.min(axis=1)
    return {rows[n][0]: (int(near[n]), int(best[n]), int(best[near == near[n]].sum()), int(best.sum()), digest[near[n]]) for n in range(len(rows))}


def test_clusters_match_brute_force(spark):
    draw = np.random.default_rng(3)
    x = (draw.normal(size=(12, 8))[draw.integers(0, 12, 300)] + draw.normal(size=(300, 8)) * 0.2).astype(np.float32)
    x[:40] = x[0]  # many copies, so centroids tie and some stay empty
    rows = [(k, v.tolist(), 0) for k, v in enumerate(x)]
    rows += [(900 + k, v, 0) for k, v in enumerate([None, [], [1.0] * 7, [None] + [1.0] * 7, [float("nan")] * 8, [float("-inf")] * 8, [0.0] * 8])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster int")
    found = cluster_vectors(integer_vectors(vectors, 8, 256), 15, 4, "s").collect()
    assert {r["vec_id"]: tuple(r)[1:] for r in found} == _clusters(rows, 15, 4)
    few = cluster_vectors(integer_vectors(vectors.where("vec_id in (50, 51)"), 8, 256), 15, 4, "s").collect()
    assert {r["distance"] for r in few} == {0} and len(few) == 2
    assert cluster_vectors(integer_vectors(vectors.limit(0), 8, 256), 15, 4, "s").count() == 0
    huge = spark.createDataFrame([(1, [3e38] * 8), (2, [-3e38] * 8), (None, [0.0] * 8)], "vec_id long, embedding array<float>")
    assert cluster_vectors(integer_vectors(huge, 8, 256), 1, 2, "s").count() == 3


def test_bounds_never_exceed_distances():
    draw = np.random.default_rng(4)
    x, c = draw.integers(-300, 300, (200, 6)), draw.integers(-300, 300, (20, 6))
    pivots = c[pivot_pairs(c).ravel()]
    apart = np.sqrt(((pivots[::2] - pivots[1::2]) ** 2).sum(axis=1))
    bound = lower_bounds(pivot_distances(x, pivots), pivot_distances(c, pivots), apart)
    exact = ((x[:, None] - c) ** 2).sum(axis=2)
    assert (bound <= exact).all() and (bound > exact / 2).any()
