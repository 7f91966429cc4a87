"""Leak search against a plain edit-distance table over every place."""

from __future__ import annotations

import random

from meterflow.llm.leaks import LeakFinder, find_leaks, occurrence_distance, plain


def plain_distance(item: str, text: str) -> int:
    row = list(range(len(item) + 1))
    best = row[-1]
    for c in text:
        new = [0]
        for i, d in enumerate(item):
            new.append(min(row[i] + (c != d), row[i + 1] + 1, new[i] + 1))
        row = new
        best = min(best, row[-1])
    return best


def edit(r: random.Random, text: str, n: int) -> str:
    for _ in range(n):
        i = r.randrange(len(text))
        text = text[:i] + r.choice(["", "q", text[i] + "z"]) + text[i + 1 :]
    return text


def test_distance_is_exact():
    r = random.Random(1)
    for _ in range(300):
        item = "".join(r.choice("abc") for _ in range(r.randint(1, 90)))
        text = "".join(r.choice("abc") for _ in range(r.randint(0, 120)))
        assert occurrence_distance(item, text) == plain_distance(item, text)


def test_every_item_within_budget_is_found(spark):
    r = random.Random(2)
    say = lambda n: " ".join("".join(r.choice("abcdefé") for _ in range(r.randint(1, 8))) for _ in range(n))
    items = [say(r.randint(10, 50)) for _ in range(12)]
    texts: list[str | None] = [None, "", "a", say(300)]
    for item in items * 3:
        texts.append(say(r.randint(0, 30)) + "\n" + edit(r, item, r.randint(0, 12)).replace(" ", "  ").upper() + say(20))
    benchmark = spark.createDataFrame(list(enumerate(items)) + [(50, None), (51, ""), (52, items[0])], "item_id long, text string")
    docs = spark.createDataFrame([(i, t, "m") for i, t in enumerate(texts)], "doc_id long, text string, matches string")
    got = {
        (row.doc.doc_id, m.item_id): m.distance for row in find_leaks(docs, benchmark).collect() for m in row.matches
    }
    expected = {}
    for i, text in enumerate(texts):
        for k, item in [*enumerate(items), (52, items[0])]:
            distance = plain_distance(plain(item), plain(text))
            if distance <= int(len(plain(item)) * 0.05):
                expected[i, k] = distance
    assert got == expected and len(expected) > 10


def test_no_items_and_no_documents(spark):
    assert LeakFinder([], 0.05).find("text") == {}
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert [r.matches for r in find_leaks(docs, benchmark).collect()] == [[]]
    assert find_leaks(docs.limit(0), benchmark).collect() == []
