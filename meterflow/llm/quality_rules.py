"""Text quality from rules that vote, with accuracies learned without labels.

Each rule looks at a few figures of a text and votes clean or junk, or
abstains. No rule decides alone: expectation-maximisation estimates from the
votes of all documents how often each rule is right, and turns the votes of a
document into a probability of being clean. Kinds of junk hardly overlap, so
agreement between rules says little about a rule that works alone; the accuracy
that a rule is written for is therefore a prior as strong as its votes.

All figures come from SQL functions on the whole text. Votes are counted by
pattern, and accuracies are learned from at most 3 ** rules counts.
"""

from __future__ import annotations

from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.storage import documents, stored

SYMBOLS = "#*$%&|<>"
WINDOW = 5
# When a rule votes junk and when it votes clean, by the figures of text_figures.
RULES = {
    "symbols": ("10 * n_symbols > n_words", "false"),
    "shouting": ("10 * n_marks > n_words", "false"),
    "repeated_words": ("8 * n_repeat_words > n_words", "false"),
    "repeated_lines": ("3 * n_dup_lines > n_lines", "false"),
    "word_length": ("word_chars > 12 * n_words OR word_chars < 2 * n_words", "false"),
    "prose": ("n_words < 10", "n_words >= 50 AND n_words >= 5 * n_lines AND n_dup_lines = 0"),
}
DESIGN_ACCURACY = 0.9
# The chance of a text to be clean before any rule has voted.
PRIOR = 0.9
PRECISION = 1e-9
_SPACE = r" \t\n\x0B\f\r"


def _let(value: Column, use) -> Column:
    """Evaluate ``value`` once and use the result in several places."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside windows of ``WINDOW`` words that occur twice or more in the text.

    Equal windows become neighbours when sorted by fingerprint; the places of
    those with an equal neighbour, in order, then give the words they cover.
    """
    n = F.size(words) - (WINDOW - 1)
    windows = F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))

    def places(sorted_windows: Column) -> Column:
        def same(k: Column, w: Column) -> Column:
            other = F.get(sorted_windows, k)["window"]
            return F.coalesce(other == w["window"], F.lit(False))

        marked = F.transform(sorted_windows, lambda w, k: F.when(same(k - 1, w) | same(k + 1, w), w["place"]))
        return F.sort_array(F.filter(marked, lambda p: p.isNotNull()))

    def covered(found: Column) -> Column:
        spans = F.transform(found, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(found, k + 1) - p, F.lit(WINDOW))))
        return F.aggregate(spans, F.lit(0), lambda a, b: a + b)

    def count(ids: Column) -> Column:
        pairs = F.transform(ids, lambda w, i: F.struct(w.alias("window"), i.alias("place")))
        repeated = _let(_let(F.sort_array(pairs), places), covered)
        return F.when(F.size(F.array_distinct(ids)) == F.size(ids), 0).otherwise(repeated)

    return F.when(n < 2, 0).otherwise(_let(windows, count))


def text_figures(docs: DataFrame) -> DataFrame:
    """Counts that describe every whole text; a null text is an empty one.

    Returns doc_id, n_words (runs without ASCII white space), word_chars (their
    characters), n_symbols, n_marks (exclamation marks), n_lines (lines with a
    word), n_dup_lines (those equal to an earlier one) and n_repeat_words.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.trim(text, F.lit(" \t\n\x0b\f\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{_SPACE}]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(" \t\x0b\f\r")) != "")

    def occurrences(characters: str) -> Column:
        rest = text
        for c in characters:
            rest = F.replace(rest, F.lit(c), F.lit(""))
        return F.octet_length(text) - F.octet_length(rest)

    by_word = _let(
        words,
        lambda w: F.struct(
            F.size(w).alias("n_words"),
            F.length(F.array_join(w, "")).alias("word_chars"),
            _repeated_words(w).alias("n_repeat_words"),
        ),
    )
    by_line = _let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup")))
    figures = docs.select(
        "doc_id", by_word.alias("w"), by_line.alias("l"), occurrences(SYMBOLS).alias("s"), occurrences("!").alias("m")
    )
    return figures.select(
        "doc_id",
        *[F.col(c).cast("long").alias(n) for c, n in (
            ("w.n_words", "n_words"), ("w.word_chars", "word_chars"), ("s", "n_symbols"), ("m", "n_marks"),
            ("l.n", "n_lines"), ("l.dup", "n_dup_lines"), ("w.n_repeat_words", "n_repeat_words"),
        )],
    )


def votes(rules: dict[str, tuple[str, str]]) -> list[Column]:
    """One column per rule: -1, 1 or 0."""
    return [F.when(F.expr(junk), -1).when(F.expr(clean), 1).otherwise(0).alias(name) for name, (junk, clean) in rules.items()]


def _odds(chance: float) -> float:
    return log(chance / (1 - chance))


def learn_votes(patterns: list[tuple[tuple[int, ...], int]]) -> tuple[float, list[dict[int, float]]]:
    """The log-odds of clean before any vote, and what each rule's votes add.

    ``patterns`` holds the votes of all rules (-1, 0 or 1) and how many
    documents vote so. A vote adds the odds that it is right, beyond those of
    its class; abstaining adds nothing, so texts without a vote keep the odds
    that hold before any vote. These are fixed: votes say nothing about texts
    that get none.

    Expectation-maximisation alternates between the chance of every pattern to
    be clean and the accuracy of every vote. The design accuracy counts as much
    as a rule's own votes do, and no vote speaks against its own verdict. Each step raises the likelihood of the votes times
    that prior; it ends when a step adds next to nothing to it. Only texts with
    a vote take part, so neither the result nor the number of steps depends on
    how many there are.
    """
    voting = [(votes, n) for votes, n in patterns if any(votes)]
    rules = range(len(patterns[0][0]) if patterns else 0)
    odds = _odds(PRIOR)
    accuracy = [{-1: DESIGN_ACCURACY, 1: DESIGN_ACCURACY} for _ in rules]
    voted = [{v: sum(n for votes, n in voting if votes[k] == v) for v in (-1, 1)} for k in rules]
    total, before = sum(n for _, n in voting), None
    while True:
        chance, fit = [], 0.0
        for votes, n in voting:
            clean, junk = log(PRIOR), log(1 - PRIOR)
            for k in rules:
                if votes[k]:
                    right = accuracy[k][votes[k]]
                    up, down = (right, 1 - right) if votes[k] > 0 else (1 - right, right)
                    clean, junk = clean + log(up / PRIOR), junk + log(down / (1 - PRIOR))
            top = max(clean, junk)
            both = top + log(exp(clean - top) + exp(junk - top))
            chance.append(exp(clean - both))
            fit += n * both
        for k in rules:
            for v, n in voted[k].items():
                fit += n * (DESIGN_ACCURACY * log(accuracy[k][v]) + (1 - DESIGN_ACCURACY) * log(1 - accuracy[k][v]))
        if before is None or fit - before > PRECISION * total:
            before = fit
        else:
            break
        for k in rules:
            for v, n in voted[k].items():
                right = sum(m * (c if v > 0 else 1 - c) for c, (votes, m) in zip(chance, voting, strict=True) if votes[k] == v)
                learned = (right + n * DESIGN_ACCURACY) / (2 * n) if n else DESIGN_ACCURACY
                accuracy[k][v] = max(learned, PRIOR if v > 0 else 1 - PRIOR)
    return odds, [{v: v * (_odds(a) - _odds(PRIOR if v > 0 else 1 - PRIOR)) for v, a in of.items()} for of in accuracy]


def judge_texts(docs: DataFrame, rules: dict[str, tuple[str, str]] = RULES) -> DataFrame:
    """Figures, votes and the probability of being clean for every document.

    ``docs`` has doc_id and text. Returns the columns of ``text_figures``, one
    per rule, and clean.
    """
    names = list(rules)
    figures = stored(text_figures(docs), "text-figures")
    judged = figures.select("*", *votes(rules))
    patterns = judged.groupBy(*names).count().collect()
    odds, weights = learn_votes([(tuple(p)[:-1], p["count"]) for p in sorted(patterns)])
    total = F.lit(odds)
    for name, weight in zip(names, weights, strict=False):
        total = total + F.when(F.col(name) == -1, weight[-1]).when(F.col(name) == 1, weight[1]).otherwise(0.0)
    return judged.withColumn("clean", 1 / (1 + F.exp(-total)))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Base checks on every document, and the vote of the rules on those that pass."""
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judge_texts(documents(spark, root)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.col("clean") >= 0.5)).alias("kept"),
        "clean",
    )
