"""Choosing the trip columns that are worth keeping for predicting the tip rate.

Columns are judged by mutual information: how much knowing a column's value
tells about the tip rate. A column that only repeats what a chosen one already
tells is worth little, so each choice is followed by asking every other column
how much it adds to the chosen ones, one at a time; the least answer counts.
All counts come from one aggregation per choice over binned values.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from meterflow.operators.transforms import GOLD_BI_SCHEMA
from meterflow.plans.models import split_months
from meterflow.plans.pipeline import TripPipeline
from meterflow.session import materialize

# Columns that hold the answer or name the batch.
NOT_CANDIDATES = ["tip_amount", "total_amount", "tip_rate", "batch_month"]
BINS = 10
# A further column must tell this part of what there is to know about the label.
LEAST_GAIN = 0.01


def _as_number(df: DataFrame, name: str) -> Column:
    """A column as a double: times in seconds, text by a hash; null stays null."""
    kind = df.schema[name].dataType
    if isinstance(kind, NumericType):
        return F.col(name).cast("double")
    if isinstance(kind, StringType):
        return F.crc32(F.col(name).cast("binary")).cast("double")
    return F.unix_timestamp(name).cast("double")


def binned(df: DataFrame, names: Sequence[str], bins: int = BINS) -> DataFrame:
    """Each named column as the number of its bin, from equally filled ones; null is bin -1."""
    numbers = df.select(*[_as_number(df, c).alias(c) for c in names])
    edges = numbers.approxQuantile(list(names), [k / bins for k in range(bins)], 0.001)
    out = []
    for name, values in zip(names, edges, strict=True):
        above = [F.when(F.col(name) >= edge, 1).otherwise(0) for edge in sorted(set(values))]
        out.append(F.when(F.col(name).isNull(), -1).otherwise(sum(above, F.lit(0))).alias(name))
    return numbers.select(*out)


def information(counts: dict[tuple, int]) -> float:
    """Mutual information in nats of the first two keys, given the third, corrected for chance."""
    sums: list[dict[tuple, int]] = [defaultdict(int) for _ in range(3)]
    for (x, y, z), n in counts.items():
        sums[0][x, z] += n
        sums[1][y, z] += n
        sums[2][z,] += n
    total = sum(counts.values())
    told = sum(n * log(n * sums[2][z,] / (sums[0][x, z] * sums[1][y, z])) for (x, y, z), n in counts.items()) / total
    # unrelated columns seem to tell about this much on a table of finite size
    chance = (len(counts) - len(sums[0]) - len(sums[1]) + len(sums[2])) / (2 * total)
    return told - chance


def _gains(rows: DataFrame, features: list[str], label: str, known: str | None) -> dict[str, float]:
    """What each feature tells about the label beyond the ``known`` one."""
    given = F.col(known) if known else F.lit(0)
    cells = F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("x")) for f in features]))
    counts = rows.select(cells, F.col(label).alias("y"), given.alias("z")).groupBy("feature", "x", "y", "z").count()
    found: dict[str, dict[tuple, int]] = defaultdict(dict)
    for r in counts.collect():  # one row per combination of bins
        found[r.feature][r.x, r.y, r.z] = r["count"]
    return {f: information(found[f]) for f in features}


def select_features(train: DataFrame, candidates: list[str], label: str) -> dict[str, tuple[float, bool]]:
    """Score of every candidate and whether it is selected: half of them at most.

    A selected column's score is what it added when it was chosen, another's
    what it would add last. Columns with a single value (null counts as one)
    are never selected. ``train`` must have rows.
    """
    rows = materialize(binned(train, [*candidates, label]), "binned")
    # a null has a hash too; two hashes that differ need no table of all values
    differ = train.agg(*[(F.min(F.hash(c)) != F.max(F.hash(c))).alias(c) for c in candidates]).first()
    varied = [c for c in candidates if differ[c]]
    scores = _gains(rows, candidates, label, None)
    everything = _gains(rows.withColumn("_same", F.col(label)), ["_same"], label, None)["_same"]
    chosen: list[str] = []
    while len(chosen) < len(candidates) // 2:
        left = [c for c in varied if c not in chosen]
        best = max(left, key=lambda c: (scores[c], c), default=None)
        if best is None or chosen and scores[best] < LEAST_GAIN * everything:
            break
        chosen.append(best)
        others = [c for c in candidates if c not in chosen]
        added = _gains(rows, others, label, best)
        scores |= {c: min(scores[c], added[c]) for c in others}
    least = min((scores[c] for c in chosen), default=0.0)
    return {c: (scores[c] if c in chosen else min(scores[c], least), c in chosen) for c in candidates}


def tip_feature_selection(spark: SparkSession, root: str) -> DataFrame:
    """Score and choice of every gold column for predicting the tip rate, from the training months."""
    gold = TripPipeline.read(spark, root).stored().gold_bi()
    months, _ = split_months(gold)
    result = "feature string, score double, selected boolean"
    if not months:
        return spark.createDataFrame([], result)
    candidates = [c for c in GOLD_BI_SCHEMA.fieldNames() if c not in NOT_CANDIDATES]
    found = select_features(gold.where(F.col("batch_month").isin(months)), candidates, "tip_rate")
    return spark.createDataFrame([(c, float(score), chosen) for c, (score, chosen) in found.items()], result)
