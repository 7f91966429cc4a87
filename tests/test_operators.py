"""Distributed operators checked against straightforward Python versions."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from meterflow.operators.graph import pagerank
from meterflow.operators.ranking import top_n_per_group
from meterflow.operators.sequences import chunked_lag, chunked_lead, chunked_row_number


def test_top_n_per_group_with_a_hot_group_and_repeats(spark):
    rnd = random.Random(3)
    rows = [("hot", rnd.randint(0, 50)) for _ in range(3000)] + [("cold", rnd.randint(0, 50)) for _ in range(40)]
    rows += [("hot", 50)] * 5
    df = spark.createDataFrame(rows, "g string, v int")
    got = top_n_per_group(df, ["g"], [F.col("v").desc()], 20, salt_buckets=16).collect()
    check_top(rows, got)
    import meterflow.operators.ranking as ranking

    old = ranking.MAP_SIDE_LIMIT
    ranking.MAP_SIDE_LIMIT = 5
    try:
        check_top(rows, top_n_per_group(df, ["g"], [F.col("v").desc()], 20, salt_buckets=16).collect())
    finally:
        ranking.MAP_SIDE_LIMIT = old


def check_top(rows, got):
    for g in ["hot", "cold"]:
        want = sorted((v for k, v in rows if k == g), reverse=True)[:20]
        mine = [r.v for r in sorted((r for r in got if r.g == g), key=lambda r: r.position)]
        assert mine == want
        assert [r.position for r in got if r.g == g] and sorted(r.position for r in got if r.g == g) == list(range(1, 21))


def test_chunked_scans_match_a_global_window(spark):
    rnd = random.Random(9)
    rows = [("k" if i % 3 else "j", i, i // 7, rnd.randint(0, 3)) for i in range(300)]
    df = spark.createDataFrame(rows, "key string, ord long, chunk long, v long")
    out = chunked_lead(chunked_lag(df, "key", "ord", "chunk", "v", "prev"), "key", "ord", "chunk", "v", "next")
    out = chunked_row_number(out, "key", "ord", "chunk", "pos")
    got = {(r.key, r.ord): (r.prev, r.next, r.pos) for r in out.collect()}
    for key in ["k", "j"]:
        seq = [r for r in rows if r[0] == key]
        for i, r in enumerate(seq):
            prev = seq[i - 1][3] if i > 0 else None
            nxt = seq[i + 1][3] if i + 1 < len(seq) else None
            assert got[(key, r[1])] == (prev, nxt, i + 1)


def test_pagerank_matches_power_iteration(spark):
    edges = [(1, 2, 3), (2, 1, 1), (2, 3, 1), (3, 3, 2), (4, 1, 1), (1, 5, 1)]
    df = spark.createDataFrame(edges, "src long, dst long, weight long")
    got = {r.node: r.rank for r in pagerank(df, tolerance=1e-12).collect()}
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for u, v, w in edges:
        m[idx[u], idx[v]] += w
    out = m.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        dangling = r[out == 0].sum()
        contrib = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                contrib += r[i] * m[i] / out[i]
        r = 0.15 / n + 0.85 * contrib + 0.85 * dangling / n
    for node in nodes:
        assert abs(got[node] - r[idx[node]]) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9
