"""Repeated passages against a direct search over all windows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from meterflow.llm import repeats


def covered(texts: list[bytes], length: int) -> list[set[int]]:
    seen = Counter(t[p : p + length] for t in texts for p in range(len(t) - length + 1))
    return [
        {p + k for p in range(len(t) - length + 1) if seen[t[p : p + length]] > 1 for k in range(length)} for t in texts
    ]


def corpus(seed: int) -> list[str | None]:
    """Random words with shared passages, edited copies and periodic text, made up for the test."""
    r = random.Random(seed)
    words = ["".join(r.choice("abcdeéß") for _ in range(r.randint(1, 7))) for _ in range(400)]
    say = lambda n: " ".join(r.choice(words) for _ in range(n))
    shared = [say(25) for _ in range(3)]
    texts: list[str | None] = [None, "", "a", "x" * 150, "ab" * 300, say(1)]
    for _ in range(25):
        texts.append(say(r.randint(0, 60)) + r.choice(shared)[r.randint(0, 60) :] + say(r.randint(0, 60)))
    base = say(120)
    texts += [base, base, base[:300] + "!" + base[301:], base[:200] + base[350:], base * 2]
    return texts


@pytest.mark.parametrize("length,q,slab", [(100, 32, 1 << 16), (60, 20, 500), (200, 64, 1000)])
def test_cuts_exactly_the_repeated_bytes(spark, monkeypatch, length, q, slab):
    monkeypatch.setattr(repeats, "SLAB", slab)
    texts = corpus(slab)
    rows = [(i if i % 7 else None, t, "extra") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[8:9], "doc_id long, text string, bucket string")
    texts = [t or "" for t in texts] + [texts[8]]
    raw = [t.encode() for t in texts]
    got = repeats.cut_repeats(docs, length, q).collect()
    expected = []
    for t, gone in zip(raw, covered(raw, length), strict=True):
        expected.append((t, bytes(b for i, b in enumerate(t) if i not in gone), sum(i - 1 not in gone for i in gone)))
    found = [((r.doc.text or "").encode(), bytes(r.kept), len(r.spans)) for r in got]
    assert sorted(found) == sorted(expected)
    whole = repeats.cut_repeats(docs, length, q, whole_characters=True).collect()
    assert all(bytes(r.kept).decode() is not None for r in whole)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.cut_repeats(docs).collect() == []
