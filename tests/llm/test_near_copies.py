"""Near copies against direct comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np

from meterflow.llm import near_copies
from meterflow.llm.links import connected_components


def shingles(text: str) -> Counter:
    words = text.split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def similarity(a: Counter, b: Counter) -> float:
    return (a & b).total() / max(1, (a | b).total())


def edited(r: random.Random, text: str, edits: int) -> str:
    words = text.split()
    for _ in range(edits):
        words[r.randrange(len(words))] = f"new{r.randrange(10**6)}"
    return " ".join(words)


def test_classes_match_all_pairs(spark):
    r = random.Random(5)
    say = lambda n: " ".join(f"w{r.randrange(3000)}" for _ in range(n))
    texts: list[str | None] = [None, None, "", " \n", "one two", "one two", "one two three"]
    for _ in range(25):
        base = say(r.randint(20, 400))
        texts += [base, base, *(edited(r, base, r.randint(0, 12)) for _ in range(r.randint(0, 5)))]
    hub = say(300)
    texts += [edited(r, hub, 4) for _ in range(30)] + [hub] + [edited(r, hub, 4) for _ in range(30)] + ["same line again and again\n" * 200] * 2
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, root string")
    got = {x.doc_id: x.class_id for x in near_copies.near_copy_classes(docs).collect()}
    bags = [shingles(t or "") for t in texts]
    expected = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        same = texts[i] == texts[j] or (bags[i] and bags[j] and similarity(bags[i], bags[j]) >= 0.8)
        if same and expected[i] != expected[j]:
            a, b = sorted((expected[i], expected[j]))
            expected = [a if e == b else e for e in expected]
    assert got == dict(enumerate(expected))

    again = docs.union(docs.limit(0)).union(docs.where("doc_id in (0, 7)"))
    kept = near_copies.without_near_copies(again)
    assert kept.columns == docs.columns
    assert sorted(x.doc_id for x in kept.collect()) == sorted(set(expected))


def test_pairs_inside_a_large_family_are_found(spark):
    r = random.Random(9)
    say = lambda n: " ".join(f"w{r.randrange(10**9)}" for _ in range(n))
    form, texts = say(304), []
    for _ in range(300):
        shared = say(8)
        texts += [f"{form} {shared} {say(34)}" for _ in range(2)]
    bags = [shingles(t) for t in texts[:3]]
    assert similarity(bags[0], bags[1]) > 0.8 > similarity(bags[0], bags[2]) > 0.78
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {x.doc_id: x.class_id for x in near_copies.near_copy_classes(docs).collect()}
    assert got == {i: i - i % 2 for i in range(600)}


def test_agreement_estimates_weighted_similarity():
    r = np.random.default_rng(3)
    common = r.integers(0, 2**63, 300, dtype=np.uint64)
    a = np.r_[np.repeat(common, 3), r.integers(0, 2**63, 100, dtype=np.uint64)]
    b = np.r_[np.repeat(common, 2), r.integers(0, 2**63, 100, dtype=np.uint64)]
    rows = np.r_[np.zeros(len(a), int), np.ones(len(b), int)]
    s = near_copies.dart_signatures(np.r_[a, b], rows, 2, 4000)
    assert abs((s[0] == s[1]).mean() - 600 / (900 + 200)) < 0.03


def test_empty_table_and_long_chain(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_copies.near_copy_classes(docs).collect() == []
    edges = spark.createDataFrame([(i + 1, i) for i in range(100, 140)] + [(7, 7), (1, 2), (2, 1)], "a long, b long")
    roots = {x.node: x.root for x in connected_components(edges).collect()}
    assert roots == {**{i: 100 for i in range(100, 141)}, 1: 1, 2: 1}
