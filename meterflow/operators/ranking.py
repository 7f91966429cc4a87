"""Ranking and top-N operators that stay distributed under skew.

A plain ``row_number() OVER (PARTITION BY g ORDER BY ...)`` over raw rows
would sort every row of a group in one task, so a group holding a third of
the data would become one giant task. ``top_n_per_group`` keeps the shuffle
bounded by N rows per group per map task (map-side group limits, or salted
sub-groups for large N).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Largest n for which Spark plans a partial, map-side group limit
# (spark.sql.optimizer.windowGroupLimitThreshold, 1000 by default).
MAP_SIDE_LIMIT = 1000


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    n: int,
    position: str = "position",
    salt_buckets: int = 64,
) -> DataFrame:
    """The first ``n`` rows of each group under ``order``, numbered 1..n.

    For n up to ``MAP_SIDE_LIMIT`` a single ``row_number() <= n`` is enough:
    Catalyst inserts a partial WindowGroupLimit before the exchange, so every
    map task ships at most n rows per group and the final sort per group sees
    at most n rows per map task, however large the group. For larger n the
    rows are first ranked inside salted sub-groups (a hash of all columns, so
    equal rows land together) and only the survivors are ranked per group.
    Repeated rows take separate positions.
    """
    group = list(group)
    final = Window.partitionBy(*group).orderBy(*order)
    if n > MAP_SIDE_LIMIT:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets))
        local = Window.partitionBy(*group, "_salt").orderBy(*order)
        df = (
            df.withColumn("_salt", salt)
            .withColumn("_local", F.row_number().over(local))
            .where(F.col("_local") <= n)
            .drop("_local", "_salt")
        )
    return df.withColumn(position, F.row_number().over(final)).where(F.col(position) <= n)


def rank_within(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], name: str, kind: str = "dense"
) -> DataFrame:
    """Rank rows of an already aggregated frame within each group.

    Use on frames whose groups are bounded (for example one row per zone per
    month); for raw rows use ``top_n_per_group``.
    """
    fn = {"dense": F.dense_rank, "rank": F.rank, "row": F.row_number}[kind]
    return df.withColumn(name, fn().over(Window.partitionBy(*group).orderBy(*order)))
