"""Stored column profiles: merged quantiles against a full sort, and no second read of a file."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from builder import landed_file, trip, write_root
from oracle import duckdb_rows

from meterflow import contract as C
from meterflow.plans.profiles import QUANTILES, column_profile_range, profile_new_files, profile_range
from meterflow.sources.lake import Lake
from meterflow.sources.landing import Landing


def current_values(root: str, column: str) -> list:
    """All values of a column in the latest-landed file of each month."""
    sql = f"""SELECT {column} FROM trip_records WHERE file_id IN (
        SELECT arg_max(file_id, (landed_at, file_id)) FROM landing_files GROUP BY file_month)"""
    return [None if r[0] is None or math.isnan(r[0]) else float(r[0]) for r in duckdb_rows(root, sql)[1]]


def test_merged_quantiles_stay_within_one_percent_of_rank(spark, mid_root):
    profiles = {r.column_name: r for r in column_profile_range(spark, mid_root).collect()}
    assert set(profiles) == set(C.NUMERIC_COLUMNS)
    for column, p in profiles.items():
        rows = current_values(mid_root, column)
        values = [v for v in rows if v is not None]
        assert (p.row_count, p.missing_count) == (len(rows), len(rows) - len(values))
        if not values:
            assert (p.min_value, p.max_value, *[p[q] for q in QUANTILES]) == (None,) * 6
            continue
        assert (p.min_value, p.max_value) == (min(values), max(values))
        for name, share in QUANTILES.items():
            assert p[name] in values
            assert sum(v <= p[name] for v in values) >= (share - 0.01) * len(values)
            assert sum(v < p[name] for v in values) <= (share + 0.01) * len(values)


@pytest.fixture()
def two_months(scratch):
    """A month with a re-issue, and a month whose file has no rows."""
    landed = dt.datetime(2023, 3, 2)
    files = [
        landed_file(1, "2023-02", landed),
        landed_file(2, "2023-02", landed + dt.timedelta(days=1)),
        landed_file(3, "2023-03", landed),
    ]
    rows = [(1, trip(tip_amount=50.0)), (2, trip(tip_amount=1.0)), (2, trip(tip_amount=float("nan"))), (2, trip(tip_amount=None))]
    return write_root(scratch + "/landed", files, rows)


def test_ranges_are_answered_without_the_trips(spark, scratch, two_months):
    lake = Lake(spark, scratch + "/lake")
    landing = Landing.read(spark, two_months)
    assert sorted(profile_new_files(lake, landing)) == [1, 2, 3]
    landing.trips = None  # neither a second call nor a range may touch them
    assert profile_new_files(lake, landing) == []
    tips = {r.column_name: tuple(r)[1:] for r in profile_range(lake, "2023-01", "2023-12").collect()}["tip_amount"]
    assert tips == (3, 2, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)
    for months in (("2023-03", "2023-03"), ("2020-01", "2020-12")):
        empty = profile_range(lake, *months).collect()
        assert len(empty) == len(C.NUMERIC_COLUMNS)
        assert all(tuple(r)[1:] == (0, 0) + (None,) * 6 for r in empty)
