"""Contract, rules and the all-or-nothing gate."""

from __future__ import annotations

import datetime as dt

import pytest
from builder import TYPES, landed_file, trip, write_root

from meterflow import contract as C
from meterflow.operators import quality as Q
from meterflow.plans.pipeline import TripPipeline
from meterflow.sources.suites import load_suite, save_suite

LANDED = dt.datetime(2023, 3, 2, 7, 0)


def verdict(spark, folder, trips, names=None, types=None):
    root = write_root(folder, [landed_file(1, "2023-02", LANDED, names, types)], [(1, t) for t in trips])
    (row,) = TripPipeline.read(spark, root).verdicts().collect()
    return row.status, row.failed


def test_non_negative_mostly_threshold(spark):
    df = spark.createDataFrame([(v,) for v in [-3, 1, -20, 0, 40]], "balance bigint")
    ok = Q.evaluate_expectations(df, [Q.Expectation("non_negative", "balance", 0.6)]).first()
    strict = Q.evaluate_expectations(df, [Q.Expectation("non_negative", "balance", 0.61)]).first()
    assert ok.success and not strict.success
    assert (ok.unexpected_count, ok.unexpected_percent) == (2, 40.0)
    fine = spark.createDataFrame([(v,) for v in [0, 7, 12]], "mileage bigint")
    assert Q.evaluate_expectations(fine, [Q.Expectation("non_negative", "mileage")]).first().success


def test_custom_rule_is_called_by_name(spark):
    Q.register_expectation("below_hundred", lambda c: c >= 100)
    df = spark.createDataFrame([(1.0,), (150.0,), (None,), (float("nan"),)], "x double")
    (row,) = Q.evaluate_expectations(df, [Q.Expectation("below_hundred", "x", 0.5)]).collect()
    assert (row.element_count, row.missing_count, row.unexpected_count, row.success) == (4, 2, 1, True)


def test_valid_batch_is_accepted(spark, scratch):
    assert verdict(spark, scratch, [trip()]) == ("accepted", [])


@pytest.mark.parametrize(
    "change,failed",
    [
        ({"lpep_pickup_datetime": dt.datetime(2023, 2, 1, 8, 0, 0, 500000)}, ["datetime_format_pickup"]),
        ({"VendorID": None}, ["not_null"]),
        ({"fare_amount": float("nan")}, ["not_null"]),
        ({"trip_distance": -1.0}, ["non_negative_trip_distance"]),
        ({"passenger_count": -1.0}, ["non_negative_passenger_count"]),
    ],
)
def test_rejections(spark, scratch, change, failed):
    assert verdict(spark, scratch, [trip(), trip(**change)]) == ("rejected", failed)


def test_nullable_passengers_pass_the_gate(spark, scratch):
    assert verdict(spark, scratch, [trip(passenger_count=None), trip(passenger_count=float("nan"))])[0] == "accepted"


def test_contract_failures_skip_the_suite(spark, scratch):
    names = [c if c != "VendorID" else "vendorid" for c in C.TRIP_COLUMNS]
    bad_trip = trip(trip_distance=-1.0)
    assert verdict(spark, scratch + "/a", [bad_trip], names=names) == ("rejected", ["columns"])
    extra = C.TRIP_COLUMNS + ["cbd_fee"]
    assert verdict(spark, scratch + "/b", [trip()], names=extra, types=[TYPES.get(n, "double") for n in extra]) == (
        "rejected",
        ["columns"],
    )


def test_physical_types(spark, scratch):
    as_text = [("string" if c == "fare_amount" else TYPES[c]) for c in C.TRIP_COLUMNS]
    assert verdict(spark, scratch + "/a", [trip()], types=as_text)[0] == "accepted"
    vendor_null = [("null" if c == "VendorID" else TYPES[c]) for c in C.TRIP_COLUMNS]
    assert verdict(spark, scratch + "/b", [trip()], types=vendor_null) == ("rejected", ["types"])
    ehail_null = [("null" if c == "ehail_fee" else TYPES[c]) for c in C.TRIP_COLUMNS]
    assert verdict(spark, scratch + "/c", [trip()], types=ehail_null)[0] == "accepted"


def test_saved_suite_is_loaded_by_name(spark, scratch):
    first = [Q.Expectation("non_negative", "fare_amount", 0.9)]
    second = [Q.Expectation("datetime_format", "lpep_pickup_datetime"), Q.Expectation("non_negative", "extra", 0.5)]
    save_suite(spark, scratch + "/suites", "fares", first)
    save_suite(spark, scratch + "/suites", "other", second)
    assert load_suite(spark, scratch + "/suites", "fares") == first
    save_suite(spark, scratch + "/suites", "fares", second)
    assert load_suite(spark, scratch + "/suites", "fares") == second
    with pytest.raises(KeyError):
        load_suite(spark, scratch + "/suites", "never saved")
    with pytest.raises(KeyError):
        save_suite(spark, scratch + "/suites", "fares", [Q.Expectation("no_such_rule", "extra")])


def test_strict_types_report_places_without_a_type(spark):
    manifest = spark.createDataFrame(
        [(1, ["extra", "VendorID", "cbd_fee", "store_and_fwd_flag", "mta_tax"], ["double", "int64", "int64", "null"])],
        "file_id bigint, column_names array<string>, column_types array<string>",
    )
    rows = [tuple(r) for r in Q.strict_type_deviations(manifest).orderBy("position").collect()]
    assert rows == [(1, 2, "VendorID", "double", "int64", True), (1, 5, "mta_tax", "double", None, False)]


def test_schema_contract_lists(spark, scratch):
    names = [c for c in C.TRIP_COLUMNS if c != "extra"] + ["cbd_fee"]
    types = [("timestamp[ns]" if n == "lpep_pickup_datetime" else TYPES.get(n, "double")) for n in names]
    root = write_root(scratch, [landed_file(1, "2023-02", LANDED, names, types)], [(1, trip())])
    manifest = TripPipeline.read(spark, root).landing.manifest
    (row,) = Q.schema_contract(manifest).collect()
    assert (row.missing_columns, row.extra_columns, row.bad_type_columns, row.passed) == (
        ["extra"],
        ["cbd_fee"],
        ["lpep_pickup_datetime"],
        False,
    )
