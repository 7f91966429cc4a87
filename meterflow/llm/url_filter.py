"""Accepting or rejecting URLs by host and path rules, and by their characters.

Rules decide the URLs they fit. These URLs also train two character models,
one of accepted and one of rejected URLs: Markov models of up to ``ORDER``
characters of context, where each length of context is smoothed by the next
shorter one. URLs without a rule go by the difference of the two average
log-likelihoods per character, against a threshold calibrated on ruled URLs
that the models didn't count.

Counts cover all ruled URLs. They are kept by hashed n-gram, so the models
have a fixed size however many URLs there are.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.buffers import BYTE_IDS, mix, row_slabs, text_buffer
from meterflow.llm.site_text import url_host
from meterflow.session import read_table

# Verdict, host and path. A rule fits its host and all subdomains of it.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
ORDER = 5
BINS = 1 << 16
STRENGTH = 2.0
SLAB = 1 << 16
# Width of a step of the calibrated threshold, in nats per character.
STEP = 0.01


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: (len(r[1]) + len(r[2]), len(r[1]))):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        rule = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, rule).otherwise(found)
    return found


def _grams(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per slab of rows: its extent, the row of each character, and n-gram bins.

    Bins have one line per length of context; an URL starts after ``ORDER``
    marks and ends with one, so that beginnings and ends count too.
    """
    data, offsets = text_buffer(column)
    for low, high in row_slabs(offsets, SLAB):
        size = np.diff(offsets[low : high + 1])
        out = np.zeros(int(size.sum()) + (ORDER + 1) * len(size), np.uint8)
        begin = np.cumsum(size + ORDER + 1) - size - 1
        text = data[offsets[low] : offsets[high]]
        out[np.arange(len(text)) + np.repeat(begin - (np.cumsum(size) - size), size)] = text
        ids = BYTE_IDS[out]
        at = np.arange(int(size.sum()) + len(size)) + np.repeat(begin - (np.cumsum(size + 1) - size - 1), size + 1)
        gram = ids[at]
        bins = [gram]
        for k in range(1, ORDER + 1):
            gram = mix(gram, ids[at - k])
            bins.append(gram)
        yield low, high, np.repeat(np.arange(high - low), size + 1), np.array(bins) % np.uint64(BINS)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map labelled URLs to counts of n-gram bins per label."""
    for batch in batches:
        accepted = batch.column("accepted").to_numpy(zero_copy_only=False).astype(np.int64)
        for low, _, rows, bins in _grams(batch.column("url")):
            line = np.arange(ORDER + 1)[:, None] + (ORDER + 1) * accepted[low:][rows]
            cell, n = np.unique(line * BINS + bins.astype(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(n.astype(np.int64))], ["cell", "n"])


class CharacterModels:
    """Smoothed models of rejected (0) and accepted (1) URLs."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts.reshape(2, ORDER + 1, BINS)
        self.totals = self.counts[:, 0].sum(1)
        # as many URLs begin as end: what the first characters have as context
        self.urls = self.counts[:, 0, int(BYTE_IDS[0] % np.uint64(BINS))]

    def difference(self, column: pa.Array) -> np.ndarray:
        """Accepted minus rejected log-likelihood per character of each URL."""
        out = np.zeros(len(column))
        for low, high, rows, bins in _grams(column):
            likelihood = []
            first = np.r_[True, rows[1:] != rows[:-1]]
            for counts, total, urls in zip(self.counts, self.totals, self.urls, strict=True):
                chance = (counts[0][bins[0]] + 1 / 256) / (total + 1)
                for k in range(1, ORDER + 1):
                    # the context of a character is the n-gram before it, of start marks for the first
                    context = np.where(first, urls, np.r_[0, counts[k - 1][bins[k - 1]][:-1]])
                    seen = np.minimum(counts[k][bins[k]], context)
                    chance = (seen + STRENGTH * chance) / (context + STRENGTH)
                likelihood.append(np.log(chance))
            sums = np.bincount(rows, likelihood[1] - likelihood[0], high - low)
            out[low:high] = sums / np.bincount(rows, minlength=high - low)
        return out


def _scores(models):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = CharacterModels(models.value)
        for batch in batches:
            difference = pa.array(own.difference(batch.column("url")))
            yield pa.RecordBatch.from_arrays([*batch.columns, difference], [*batch.schema.names, "difference"])

    return run


def _threshold(rows: list) -> float:
    """The threshold with the lowest mean error over both labels.

    It lies midway between the scores it parts; on ties the one nearest to 0.
    """
    total = {a: sum(r["count"] for r in rows if r.accepted == a) for a in (False, True)}
    if not all(total.values()):
        return 0.0
    below = {False: 0, True: 0}
    before, best = None, []
    for step in sorted({r.step for r in rows}):
        error = below[True] / total[True] + 1 - below[False] / total[False]
        middle = step if before is None else (before + step) / 2
        best.append((round(error, 9), abs(middle), middle))
        for r in rows:
            if r.step == step:
                below[r.accepted] += r["count"]
        before = step
    return min(best)[2] * STEP


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Allow or block every URL.

    ``pages`` has page_id and url. Returns page_id, host, path, rule (null if
    none fits), verdict and score (log-likelihood difference per character
    above the threshold). Null and broken URLs have an empty host and path and
    are scored as the text they are, null as an empty one. Without ruled URLs
    of both kinds all scores are 0 and URLs without a rule are allowed.
    """
    spark = pages.sparkSession
    judged = pages.select(
        "page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")
    ).withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    ruled = judged.where("found IS NOT NULL").select("url", (F.col("found.verdict") == "allow").alias("accepted"))
    held_out = F.pmod(F.xxhash64("url"), F.lit(4)) == 0
    counts = ruled.where(~held_out).mapInArrow(_count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n"))
    table = np.zeros(2 * (ORDER + 1) * BINS)
    found = counts.toArrow()
    table[found["cell"].to_numpy()] = found["n"].to_numpy()
    known = all(table.reshape(2, -1).any(1))
    models = spark.sparkContext.broadcast(table if known else np.zeros_like(table))
    steps = (
        ruled.where(held_out)
        .mapInArrow(_scores(models), "url string, accepted boolean, difference double")
        .groupBy("accepted", F.round(F.col("difference") / STEP).cast("int").alias("step"))
        .count()
    )
    threshold = _threshold(steps.collect()) if known else 0.0
    kind = pages.schema["page_id"].dataType.simpleString()
    scored = judged.mapInArrow(
        _scores(models),
        f"page_id {kind}, url string, host string, path string, found struct<rule:string,verdict:string>, difference double",
    )
    score = F.col("difference") - threshold
    return scored.select(
        "page_id",
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(score >= 0, "allow").otherwise("block")).alias("verdict"),
        score.alias("score"),
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(read_table(spark, root, "pages"))
