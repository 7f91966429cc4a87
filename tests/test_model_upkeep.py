"""Feature selection and model promotion on made-up trips."""

from __future__ import annotations

import os
import random

from meterflow.plans.feature_selection import select_features


def test_selection_prefers_what_others_do_not_tell(spark):
    r = random.Random(1)
    rows = []
    for _ in range(4000):
        a, b = r.random(), r.random()
        rows.append((a, a * 2 + 1, b, r.random(), 5.0, None, r.choice("xyz"), 3 * a + b))
    names = ["a", "copy_of_a", "b", "noise", "fixed", "empty", "text", "y"]
    train = spark.createDataFrame(rows, "a double, copy_of_a double, b double, noise double, fixed double, empty double, text string, y double")
    found = select_features(train, names[:-1], "y")
    chosen = {c for c, (_, selected) in found.items() if selected}
    assert chosen in ({"a", "b"}, {"copy_of_a", "b"})
    assert min(found[c][0] for c in chosen) >= max(s for c, (s, _) in found.items() if c not in chosen)


def test_selection_of_a_label_without_variety(spark):
    found = select_features(spark.createDataFrame([(1, 1, 0.0), (2, 1, 0.0), (3, 1, 0.0), (4, 1, 0.0)], "a int, b int, y double"), ["a", "b"], "y")
    assert found["a"][1] and not found["b"][1]
