"""Periodic runs of words against a search over all starts and periods."""

from __future__ import annotations

import random

import numpy as np

from meterflow.llm.periodic_runs import periodic_runs, strongest


def searched(words: list[str]) -> list[tuple[int, int, int]]:
    """All runs by comparing words at every lag; one that a smaller period explains is left out."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(6, 4 * period):
                part = words[start : start + length]
                if not any(part[q:] == part[:-q] for q in range(1, period)):
                    found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up(rng: random.Random) -> str:
    """Words with repeated pieces of many lengths, some inside each other."""
    words: list[str] = []
    while len(words) < rng.choice([5, 40, 300]):
        piece = [rng.choice("abcdefgh") for _ in range(rng.choice([1, 1, 2, 3, 4, 7, 15, 40]))]
        if rng.random() < 0.3:
            piece = piece * rng.randrange(2, 4) + [rng.choice("abc")]
        words += piece * rng.choice([1, 1, 2, 4, 5, 9])
        if rng.random() < 0.4:
            words = words[: -rng.randrange(1, 4)]
    return rng.choice([" ", "\n", " \t "]).join(words)


def test_runs_equal_a_search_over_all_periods(spark):
    rng = random.Random(11)
    texts = [made_up(rng) for _ in range(400)]
    rows = periodic_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert len(rows) == len(texts)
    some = 0
    for r in rows:
        words = texts[r.doc_id].split()
        runs = searched(words)
        assert [tuple(x) for x in r.runs] == runs, texts[r.doc_id]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert (r.strongest is None) == (not runs)
        some += len(runs) > 1
    assert some > 50


def test_strongest_run_by_exact_exponent():
    assert strongest([(5, 8, 2), (3, 12, 3), (9, 13, 3)]) == (9, 13, 3)
    assert strongest([(5, 8, 2), (3, 12, 3), (3, 16, 4)]) == (3, 12, 3)


def test_odd_texts(spark):
    long = "a b " * 200_000
    texts = [None, "", " \n ", "x", "a a a a a", "a a a a a a", "ä ä ä ä ä ä", long, "a a a a a a"]
    rows = spark.createDataFrame([(i, t, "r") for i, t in enumerate(texts)], "doc_id int, text string, runs string")
    got = {r.doc_id: r for r in periodic_runs(rows).collect()}
    assert [len(got[i].runs) for i in range(9)] == [0, 0, 0, 0, 0, 1, 1, 1, 1]
    assert [got[i].collapsed for i in range(9)] == ["", "", "", "x", "a a a a a", "a", "ä", "a b", "a"]
    assert tuple(got[7].strongest) == (0, 400_000, 2)
    assert periodic_runs(spark.createDataFrame([], "doc_id int, text string")).count() == 0
