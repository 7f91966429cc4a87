"""Keyed item documents: flatten, keyed load and version history.

The documents are made up for the tests; one is deliberately truncated.
"""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from meterflow.operators import items as I
from meterflow.plans.items import ITEM_QUARANTINE, QUARANTINE_SCHEMA, load_items, load_items_daily
from meterflow.sources.item_table import ItemTable
from meterflow.sources.lake import Lake


def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, loaded_at timestamp_ntz, source string, doc string")


def item(**attrs):
    return {k: {"S": v} for k, v in attrs.items()}


T0 = dt.datetime(2023, 1, 1, 8, 0)


def sample(spark):
    d1 = json.dumps({"Item1": item(ID="1", Name="Noor", Age="41"), "Item2": item(ID="2", Name="Tomas", Age="36")})
    d2 = json.dumps({"Item10": item(ID="1", Name="Noor"), "Item2": {"ID": {"N": "3"}, "Name": {"S": " Émile "}}})
    d3 = json.dumps({"Item1": item(Name="no id")}, indent=2)
    d4 = '{"Item1": {"ID": {"S": "9"}'
    d5 = json.dumps({"Item1": item(ID="1", Name="Noor")})
    return docs(
        spark,
        [
            (1, T0, "initial-load", d1),
            (2, T0 + dt.timedelta(days=1), "bulk-sync", d2),
            (3, T0 + dt.timedelta(days=2), "bulk-sync", d3),
            (4, T0 + dt.timedelta(days=3), "bulk-sync", d4),
            (5, T0 + dt.timedelta(days=4), "bulk-sync", None),
            (6, T0 + dt.timedelta(days=5), "bulk-sync", d5),
        ],
    )


def test_flatten_unwraps_tags_and_skips_bad_documents(spark):
    flat = {(r.doc_id, r.label): r for r in I.flatten_items(sample(spark)).collect()}
    assert set(flat) == {(1, "Item1"), (1, "Item2"), (2, "Item10"), (2, "Item2"), (3, "Item1"), (6, "Item1")}
    assert flat[(2, "Item2")].attributes == {"ID": "3", "Name": " Émile "}
    assert flat[(3, "Item1")].item_id is None
    assert flat[(1, "Item1")].attribute_count == 3


def test_load_replaces_whole_items_in_write_order(spark, scratch):
    lake = Lake(spark, scratch)
    out = {r.item_id: r for r in load_items(lake, sample(spark)).collect()}
    assert set(out) == {"1", "2", "3"}
    assert out["1"].attributes == {"ID": "1", "Name": "Noor"} and out["1"].doc_id == 6
    assert out["2"].attributes == {"ID": "2", "Name": "Tomas", "Age": "36"}
    bad = {(r.doc_id, r.reason) for r in lake.spark.read.parquet(lake.path(("items", "quarantine"))).collect()}
    assert bad == {(3, "missing_id"), (4, "unparsable_document"), (5, "null_document")}


def test_history_matches_a_sequential_replay(spark):
    flat = I.flatten_items(sample(spark))
    history = sorted((r.item_id, r.version, r.doc_id, r.valid_to, r.is_current) for r in I.item_history(flat).collect())
    writes = sorted(
        ((r.loaded_at, r.doc_id, r.label_no), r.item_id, r.attributes, r.doc_id)
        for r in flat.where("item_id IS NOT NULL").collect()
    )
    expected, last = [], {}
    for (loaded_at, _, _), item_id, attrs, doc_id in writes:
        if item_id in last and last[item_id][0] == attrs:
            continue
        versions = [e for e in expected if e[0] == item_id]
        if versions:
            prev = versions[-1]
            expected[expected.index(prev)] = (prev[0], prev[1], prev[2], loaded_at, False)
        expected.append((item_id, len(versions) + 1, doc_id, None, True))
        last[item_id] = (attrs,)
    assert history == sorted(expected)
    current = {(r.item_id, tuple(sorted(r.attributes.items()))) for r in I.item_history(flat).where("is_current").collect()}
    loaded = {(r.item_id, tuple(sorted(r.attributes.items()))) for r in I.latest_items(flat).collect()}
    assert current == loaded


def written_files(root):
    return {str(p): p.stat().st_mtime_ns for p in Path(root).rglob("*.parquet")}


def test_a_load_of_one_item_rewrites_only_its_bucket(spark, scratch):
    lake = Lake(spark, scratch)
    many = {f"Item{i}": item(ID=str(i), Name="a") for i in range(200)}
    load_items(lake, docs(spark, [(1, T0, "initial-load", json.dumps(many))]), "first")
    before = written_files(scratch + "/items/current")
    one = docs(spark, [(2, T0, "bulk-sync", json.dumps({"Item1": item(ID="7", City="b")}))])
    out = {r.item_id: r.attributes for r in load_items(lake, one, "second").collect()}
    assert len(out) == 200 and out["7"] == {"ID": "7", "City": "b"} and out["8"] == {"ID": "8", "Name": "a"}
    after = written_files(scratch + "/items/current")
    assert before.items() <= after.items()
    assert len({Path(p).parent for p in after.keys() - before.keys()}) == 1


def test_many_small_loads_write_little_and_keep_the_newest_items(spark, scratch):
    lake = Lake(spark, scratch)
    many = {f"Item{i}": item(ID=str(i), Name="a") for i in range(200)}
    load_items(lake, docs(spark, [(0, T0, "initial-load", json.dumps(many))]), "0")
    for n in range(1, 5):
        one = {"Item1": item(ID="7", Name=str(n // 2)), "Item2": item(ID=f"new-{n}")}
        load_items(lake, docs(spark, [(n, T0, "bulk-sync", json.dumps(one))]), str(n))
    table = ItemTable(lake)
    held = {r.item_id: r.attributes for r in table.read().collect()}
    assert len(held) == 204 and held["7"] == {"ID": "7", "Name": "2"} and held["8"] == {"ID": "8", "Name": "a"}
    changes = {r.load: (r.inserted, r.replaced, r.unchanged) for r in table.changes(table.loads).collect()}
    assert changes == {"0": (200, 0, 0)} | {str(n): (1, 1 - n % 2, n % 2) if n > 1 else (1, 1, 0) for n in range(1, 5)}
    # 208 items were written; loads that rewrite whole buckets would store many more rows
    assert spark.read.option("recursiveFileLookup", "true").parquet(table.path).count() < 260


def test_a_load_that_fails_leaves_the_table_and_can_be_repeated(spark, scratch):
    lake = Lake(spark, scratch)
    load_items(lake, sample(spark), "first")
    held = sorted(r.item_id for r in ItemTable(lake).read().collect())
    writes = ItemTable(lake).read().withColumn("item_id", F.concat("item_id", F.lit("-new")))
    stop = F.when(F.col("item_id") == "3-new", F.raise_error(F.lit("stop"))).otherwise(F.col("doc_id"))
    with pytest.raises(Exception, match="stop"):
        ItemTable(lake).apply(writes.withColumn("doc_id", stop.cast("long")), "second", list(range(16)))
    assert ItemTable(lake).loads == ["first"]
    assert sorted(r.item_id for r in ItemTable(lake).read().collect()) == held
    for _ in range(2):  # repeated, and repeated again after it completed
        ItemTable(lake).apply(writes, "second")
    assert ItemTable(lake).loads == ["first", "second"] and ItemTable(lake).read().count() == 2 * len(held)


def test_daily_loads_report_changes_and_end_at_the_full_load(spark, scratch):
    lake = Lake(spark, scratch + "/daily")
    undated = (7, None, "bulk-sync", json.dumps({"Item1": {"ID": {"N": "2"}, "Age": {"S": "36"}, "Name": {"S": "Tomas"}}}))
    all_docs = sample(spark).unionByName(docs(spark, [undated]))
    report = {r.load_date and r.load_date.day: tuple(r)[1:] for r in load_items_daily(lake, all_docs).collect()}
    # documents, inserted, replaced, unchanged, items_after
    assert report == {
        None: (1, 1, 0, 0, 1),
        1: (1, 1, 0, 1, 2),
        2: (1, 1, 1, 0, 3),
        3: (1, 0, 0, 0, 3),
        4: (1, 0, 0, 0, 3),
        5: (1, 0, 0, 0, 3),
        6: (1, 0, 0, 1, 3),
    }
    whole = load_items(Lake(spark, scratch + "/whole"), all_docs)
    assert sorted(map(str, ItemTable(lake).read().collect())) == sorted(map(str, whole.collect()))
    assert load_items_daily(lake, all_docs).count() == 0
    assert lake.read(ITEM_QUARANTINE, QUARANTINE_SCHEMA).count() == 3


def test_waiting_days_are_compared_without_reading_the_table_for_each(spark, scratch, monkeypatch):
    read = []
    stored = ItemTable._stored
    monkeypatch.setattr(ItemTable, "_stored", lambda table, parts: read.append(parts) or stored(table, parts))

    def day(n, **items):
        return (n, T0 + dt.timedelta(days=n), "bulk-sync", json.dumps({k: item(ID=k, Name=v) for k, v in items.items()}))

    def loaded(*days):
        return {r.load_date.day: tuple(r)[2:] for r in load_items_daily(lake, docs(spark, days)).collect()}

    lake = Lake(spark, scratch)
    # inserted, replaced, unchanged, items_after
    assert loaded(day(0, a="1", b="1"), day(1, a="1", b="2"), day(2, a="2", c="1")) == {1: (2, 0, 0, 2), 2: (0, 1, 1, 2), 3: (1, 1, 0, 3)}
    assert not read
    # days that come later start from the stored table
    assert loaded(day(3, a="2", b="1", d="1"), day(4, a="1", b="1", c="1")) == {4: (1, 1, 1, 4), 5: (0, 1, 2, 4)}
    assert {r.item_id: r.attributes["Name"] for r in ItemTable(lake).read().collect()} == {"a": "1", "b": "1", "c": "1", "d": "1"}


def test_no_documents_give_an_empty_table(spark, scratch):
    lake = Lake(spark, scratch)
    assert load_items_daily(lake, docs(spark, [])).count() == 0
    assert load_items(lake, docs(spark, [])).count() == 0
