"""The filter audit against running every order of filters one after the other."""

from __future__ import annotations

import random
from itertools import permutations
from math import factorial

from meterflow.llm.filter_audit import COUNTS, audit_filters, document_failures, path_counts

DOCS = "doc_id long, text string, lang string, source string, good int"
LABELS = "doc_id long, quality int, toxic int"


def failed(docs) -> dict[int, set[str]]:
    """The filters that each document fails, straight from their definitions; by place in ``docs``."""
    out = {}
    for i, (doc_id, text, *_) in enumerate(docs):
        text = text or ""
        words = text.split()
        out[i] = {name for name, fails in {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": any((o[1] or "") == text and o[0] < doc_id for o in docs),
        }.items() if fails}
    return out


def run_all_orders(docs, labels) -> dict[tuple, tuple]:
    fails, marks = failed(docs), {d: (q, t) for d, q, t in labels}
    out = {}
    for part in {d[2] or "" for d in docs}:
        members = [i for i, d in enumerate(docs) if (d[2] or "") == part]
        removals = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            alive = set(members)
            for step, f in enumerate(order, 1):
                gone = {i for i in alive if f in fails[i]}
                earlier = sum(f in fails[i] for i in members) - len(gone)
                alive -= gone
                labelled = [marks.get(docs[i][0], (0, 0)) for i in gone]
                out[part, "".join(order), step] = (
                    len(alive), len(gone), earlier, sum(fails[i] == {f} for i in members),
                    sum(q == 1 for q, _ in labelled), sum(t == 1 for _, t in labelled),
                )
                removals[f] += len(gone)
        for (p, order, step), counts in out.items():
            if p == part:
                out[p, order, step] = (*counts[:6], removals[order[step - 1]])
    return out


def test_audit_equals_running_every_order(spark):
    rng = random.Random(2)
    texts = [None, "", "Short TEXT", "one two three"]
    for _ in range(40):
        words = [f"w{rng.randrange(rng.choice([60, 2000]))}" for _ in range(rng.choice([20, 99, 100, 150]))]
        if rng.random() < 0.3:
            words = [w.upper() * 2 for w in words]
        texts.append(rng.choice([" ", "\n"]).join(words) + rng.choice(["", "", " 5%", " |"]))
    docs = [(i, rng.choice(texts), rng.choice(["en", "en", "de", None]), "web", 7) for i in range(200)]
    labels = [(i, rng.choice([0, 1, None]), rng.randrange(2)) for i in range(0, 220, 2)]
    found = audit_filters(document_failures(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS)), "ABCDE")
    got = {(r.part, r.filter_order, r.step): (*[r[c] for c in COUNTS], r.shapley) for r in found.collect()}
    assert len(got) == 3 * 600
    assert got == run_all_orders(docs, labels)


def test_odd_tables(spark):
    labels = spark.createDataFrame([(None, 1, 1), (1, 1, 0), (1, 0, 0)], LABELS)
    nothing = audit_filters(document_failures(spark.createDataFrame([], DOCS), labels), "ABCDE")
    assert nothing.count() == 0
    # a null id comes first among equal texts; rows that repeat an id don't precede each other
    docs = [(None, "x y", "en", None, None), (1, "x y", "en", None, None), (1, "z", "en", None, None), (1, "z", "en", None, None)]
    rows = document_failures(spark.createDataFrame(docs, DOCS), labels).where("n > 0").collect()
    counts: dict[int, int] = {}
    for r in rows:
        counts[r.fails] = counts.get(r.fails, 0) + r.n
    assert counts == {1: 3, 17: 1} and sum(r.good for r in rows) == 3


def test_paths_through_the_lattice_cover_all_orders():
    forward, backward = path_counts(5)
    assert forward[31] == backward[0] == factorial(5)
    assert all(f * b == factorial(bin(s).count("1")) * factorial(5 - bin(s).count("1")) for s, (f, b) in enumerate(zip(forward, backward)))
