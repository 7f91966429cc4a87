"""How filters act together: what each removes in every order they can run in.

A document is described by the set of filters it fails. What has happened to a
collection depends only on the set of filters applied so far, not on their
order, so all orders are paths through the lattice of filter sets. An edge adds
one filter to a set and has one removal count. Counting the paths that reach
the start of an edge (forward) and those that leave its end (backward) tells in
how many orders the edge lies; removals weighted by that are the filter's
Shapley value. The report of each single order reads the same edges.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.storage import documents, stored
from meterflow.llm.words import word_list
from meterflow.session import read_table

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def path_counts(n: int) -> tuple[list[int], list[int]]:
    """For every set of ``n`` filters, as bits, the orders that reach it from none and that leave it to all."""
    sets = range(1 << n)
    forward, backward = [1] + [0] * (len(sets) - 1), [0] * (len(sets) - 1) + [1]
    for state in sets[1:]:
        forward[state] = sum(forward[state ^ (1 << f)] for f in range(n) if state >> f & 1)
    for state in reversed(sets[:-1]):
        backward[state] = sum(backward[state | (1 << f)] for f in range(n) if not state >> f & 1)
    return forward, backward


def audit_filters(failures: DataFrame, filters: Sequence[str]) -> DataFrame:
    """What every filter does at every step of every order, per part.

    ``failures`` has part, fails (the failed filters, as bits in the order of
    ``filters``), n, good and toxic: documents counted by what they fail, and
    how many of them are labelled so. Rows may repeat. Returns for each part,
    filter_order (the names of ``filters`` joined) and step (from 1): filter,
    the counts after or at this step, and shapley, the filter's removals summed
    over all orders. A part without a row in ``failures`` has none here.
    """
    n = len(filters)
    forward, backward = path_counts(n)
    edges = [(s, f, forward[s] * backward[s | 1 << f]) for s in range(1 << n) for f in range(n) if not s >> f & 1]
    steps = [
        ("".join(filters[f] for f in order), k + 1, sum(1 << f for f in order[:k]), f, filters[f])
        for order in permutations(range(n))
        for k, f in enumerate(order)
    ]
    spark = failures.sparkSession
    # both tables are fixed by the number of filters
    edges = F.broadcast(spark.createDataFrame(edges, "applied int, f int, orders long"))
    steps = F.broadcast(spark.createDataFrame(steps, "filter_order string, step int, applied int, f int, filter string"))

    patterns = failures.groupBy("part", "fails").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")])
    own, before = F.expr("shiftleft(1, f)"), F.col("fails").bitwiseAND(F.col("applied"))
    fails_own = F.col("fails").bitwiseAND(own) != 0
    removed = fails_own & (before == 0)
    total = {
        "kept": (~fails_own & (before == 0), "n"), "removed": (removed, "n"), "redundant": (fails_own & (before != 0), "n"),
        "unique_fails": (F.col("fails") == own, "n"), "good_lost": (removed, "good"), "toxic_lost": (removed, "toxic"),
    }
    # every pattern meets every edge: a fixed number of rows per part, whatever the size of the collection
    used = patterns.select("*", F.explode(F.sequence(F.lit(0), F.lit((1 << n) - 1))).alias("applied")).join(edges, "applied")
    counted = used.groupBy("part", "applied", "f", "orders").agg(
        *[F.sum(F.when(where, F.col(c)).otherwise(0)).alias(name) for name, (where, c) in total.items()]
    )
    counted = stored(counted, "filter-edges")
    shapley = counted.groupBy("part", "f").agg(F.sum(F.col("removed") * F.col("orders")).alias("shapley"))
    return (
        counted.drop("orders").join(steps, ["applied", "f"]).join(shapley, ["part", "f"])
        .select("part", "filter_order", "step", "filter", *COUNTS, "shapley")
    )


def text_failures(text: Column) -> dict[str, Column]:
    """Whether a text fails each filter on its own words and characters; null counts as empty.

    A: fewer than 100 words. B: fewer than 80 % of the words are different. C:
    more than 10 % of the characters are capitals A to Z. D: one of ``#$%&*|``.
    """
    text = F.coalesce(text, F.lit(""))
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))

    def by_words(words: Column) -> Column:
        few_different = 100 * F.size(F.array_distinct(words)) < 80 * F.size(words)
        return F.struct((F.size(words) < 100).alias("A"), few_different.alias("B"))

    words = F.transform(F.array(word_list(text)), by_words)[0]
    return {"A": words["A"], "B": words["B"], "C": 100 * capitals > 10 * F.length(text), "D": text.rlike(r"[#$%&*|]")}


def document_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by the filters A to E that they fail, as ``audit_filters`` takes them.

    E: a document with a smaller doc_id has the same text, whatever became of
    it; a null id is smaller than any other, and rows with equal ids don't
    precede each other. The part is lang, an empty string for null. ``labels``
    has doc_id, quality and toxic; of rows that repeat a doc_id one 1 is enough.
    """
    own = text_failures(F.col("text"))
    bits = sum((F.when(own[name], 1 << k).otherwise(0) for k, name in enumerate("ABCD")), F.lit(0))
    marks = labels.groupBy("doc_id").agg(
        *[F.max((F.col(c) == 1).cast("int")).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))]
    )
    rows = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), bits.alias("fails"),
        F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("content"),
    ).join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    # copies are counted together first, so a text that many documents share is a few rows from here on
    kind = ["content", "part", "fails", "good", "toxic"]
    copies = rows.groupBy(*kind, "doc_id").agg(F.count("*").alias("n")).groupBy(*kind)
    copies = copies.agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("first"))
    copies = stored(copies, "equal-texts")
    heads = copies.groupBy("content").agg(F.min(F.struct("first.doc_id")).alias("head"))
    leading = F.when(F.col("first.doc_id").eqNullSafe(F.col("head.doc_id")), F.col("first.n")).otherwise(0)
    counted = F.inline(F.array(
        F.struct("part", "fails", leading.alias("n"), "good", "toxic"),
        F.struct("part", (F.col("fails") + 16).alias("fails"), (F.col("n") - leading).alias("n"), "good", "toxic"),
    ))
    found = copies.join(heads, "content").select(counted)
    return found.select("part", "fails", "n", *[(F.col(c) * F.col("n")).alias(c) for c in ("good", "toxic")])


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The five document filters in all 120 orders, per language."""
    return audit_filters(document_failures(documents(spark, root), read_table(spark, root, "labels")), "ABCDE")
