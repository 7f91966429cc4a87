"""Quarantine queries checked against a plain Python reading of the inputs."""

from __future__ import annotations

import datetime as dt
import json

import duckdb

from meterflow.plans import items, stream_jobs


def _rows(root, table):
    return duckdb.sql(f"SELECT * FROM read_parquet('{root}/{table}.parquet')").fetchall()


def _time_ok(text) -> bool:
    if not isinstance(text, str):
        return False
    t = text.strip().rstrip("Z").replace("T", " ")
    for fmt in ("%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d %H:%M:%S"):
        try:
            dt.datetime.strptime(t, fmt)
            return True
        except ValueError:
            pass
    return False


def test_trip_message_quarantine_matches_python_decoding(spark, mid_root):
    expected = {}
    for topic, part, offset, broker, key, value in _rows(mid_root, "trip_messages"):
        if value is None:
            expected[(part, offset)] = "tombstone"
            continue
        try:
            body = json.loads(value)
        except ValueError:
            body = None
        if not isinstance(body, dict):
            expected[(part, offset)] = "invalid_json"
        elif body.get("trip_key") is None:
            expected[(part, offset)] = "missing_key"
        elif not (_time_ok(body.get("pickup_datetime")) and _time_ok(body.get("dropoff_datetime"))):
            expected[(part, offset)] = "bad_time"
    got = {(r.kafka_partition, r.msg_offset): r.reason for r in stream_jobs.trip_message_quarantine(spark, mid_root).collect()}
    assert got == expected
    groups = {}
    for (part, offset), reason in expected.items():
        groups.setdefault((part, reason), []).append(offset)
    summary = {tuple(r) for r in stream_jobs.stream_quarantine_summary(spark, mid_root).collect()}
    assert summary == {(*key, len(at), min(at), max(at)) for key, at in groups.items()}


def test_item_rejections_match_python_parsing(spark, mid_root):
    expected = set()
    for doc_id, loaded_at, source, doc in _rows(mid_root, "item_documents"):
        if doc is None:
            expected.add((doc_id, None, "null_document"))
            continue
        try:
            parsed = json.loads(doc)
        except ValueError:
            expected.add((doc_id, None, "unparsable_document"))
            continue
        for label, attrs in parsed.items():
            if "ID" not in attrs:
                expected.add((doc_id, label, "missing_id"))
    got = {(r.doc_id, r.label, r.reason) for r in items.keyed_item_rejections(spark, mid_root).collect()}
    assert got == expected


def test_item_flatten_matches_python_parsing(spark, mid_root):
    expected = set()
    for doc_id, loaded_at, source, doc in _rows(mid_root, "item_documents"):
        if doc is None:
            continue
        try:
            parsed = json.loads(doc)
        except ValueError:
            continue
        for label, attrs in parsed.items():
            values = {k: next(iter(v.values()), None) for k, v in attrs.items()}
            expected.add((doc_id, label, values.get("ID"), tuple(sorted(values.items())), len(values)))
    got = {
        (r.doc_id, r.label, r.item_id, tuple(sorted(r.attributes.items())), r.attribute_count)
        for r in items.keyed_item_flatten(spark, mid_root).collect()
    }
    assert got == expected


def _writes(root):
    out = []
    for doc_id, loaded_at, source, doc in _rows(root, "item_documents"):
        if doc is None:
            continue
        try:
            parsed = json.loads(doc)
        except ValueError:
            continue
        for label, attrs in parsed.items():
            values = {k: next(iter(v.values()), None) for k, v in attrs.items()}
            if values.get("ID") is None:
                continue
            number = int(label[len(label.rstrip("0123456789")):]) if label[-1:].isdigit() else -1
            out.append(((loaded_at, doc_id, number, label), values["ID"], values, doc_id, loaded_at))
    return sorted(out, key=lambda w: w[0])


def test_item_load_and_history_match_a_sequential_replay(spark, mid_root):
    last, versions = {}, {}
    for _, item_id, values, doc_id, loaded_at in _writes(mid_root):
        last[item_id] = (tuple(sorted(values.items())), doc_id, loaded_at)
        seq = versions.setdefault(item_id, [])
        if not seq or seq[-1][0] != tuple(sorted(values.items())):
            seq.append((tuple(sorted(values.items())), loaded_at, doc_id))
    loaded = {
        r.item_id: (tuple(sorted(r.attributes.items())), r.doc_id, r.loaded_at)
        for r in items.keyed_item_load(spark, mid_root).collect()
    }
    assert loaded == last
    expected = set()
    for item_id, seq in versions.items():
        for i, (attrs, start, doc_id) in enumerate(seq):
            end = seq[i + 1][1] if i + 1 < len(seq) else None
            expected.add((item_id, i + 1, attrs, start, end, i + 1 == len(seq), doc_id))
    got = {
        (r.item_id, r.version, tuple(sorted(r.attributes.items())), r.valid_from, r.valid_to, r.is_current, r.doc_id)
        for r in items.keyed_item_history(spark, mid_root).collect()
    }
    assert got == expected
