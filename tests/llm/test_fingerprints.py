"""Consistent weighted sampling against the similarity it estimates."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from meterflow.llm.fingerprints import SAMPLES, fingerprints, likeness


def similarity(a: str, b: str) -> float:
    """Sum of the smaller word counts over the sum of the larger ones."""
    a, b = Counter(a.split()), Counter(b.split())
    return (a & b).total() / max(1, (a | b).total())


def test_agreement_estimates_generalised_jaccard_similarity(spark):
    rng = random.Random(3)
    pairs = []
    for n in range(400):
        common = [f"w{rng.randrange(40)}" for _ in range(rng.randrange(5, 60))]
        own = [f"u{rng.randrange(30)}" for _ in range(rng.randrange(40))]
        # the same words with other weights count too
        pairs.append((n, " ".join(common), " ".join(common[: rng.randrange(len(common)) + 1] * rng.randrange(1, 4) + own)))
    rows = spark.createDataFrame(pairs, "n int, a string, b string").select("n", F.inline(F.array(
        F.struct(F.lit("a").alias("side"), F.col("a").alias("text")), F.struct(F.lit("b").alias("side"), F.col("b").alias("text"))
    )))
    found = fingerprints(rows, ["n", "side"]).groupBy("n").pivot("side", ["a", "b"]).agg(F.first("fingerprint"))
    got = {r.n: r.near for r in found.select("n", likeness(F.col("a"), F.col("b")).alias("near")).collect()}
    errors = [got[n] - similarity(a, b) for n, a, b in pairs]
    assert abs(sum(errors) / len(errors)) < 0.015
    assert (sum(e * e for e in errors) / len(errors)) ** 0.5 < 0.55 / SAMPLES**0.5


def test_odd_texts(spark):
    texts = [None, "", " \n\t", "one", " one\n", "one one", "Ünïcode 漢字", "x " * 50_000, "a b", "a b", None, "one"]
    rows = spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], "doc_id int, text string, words string")
    got = {r.doc_id: r.fingerprint for r in fingerprints(rows, ["doc_id"]).collect()}
    assert len(got) == len(texts)
    assert got[0] == got[1] == got[2] == got[10] and got[3] == got[4] == got[11]
    assert len(set(got.values())) == 7  # "one one" differs from "one", and only ASCII white space parts words
    empty = spark.createDataFrame([], "doc_id int, text string")
    assert fingerprints(empty, ["doc_id"]).count() == 0
