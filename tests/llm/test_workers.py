"""Memory of Python workers: large batches of texts and models of ended steps."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from meterflow.llm import repeats, workers


def test_cutting_a_large_batch_holds_few_texts_at_once():
    """Texts and passages are made up for the test."""
    texts = [f"{i:06d}" * 400 for i in range(8000)]
    found = pa.array([[{"start": 0, "count": 1}]] * len(texts), pa.list_(pa.struct([("start", pa.int64()), ("count", pa.int32())])))
    docs = pa.StructArray.from_arrays([pa.array(texts)], ["text"])
    batch = pa.RecordBatch.from_arrays([docs, found], ["doc", "found"])
    seen = 0
    tracemalloc.start()
    for part in repeats._cut(200, False)(iter([batch])):
        kept = part.column("kept")
        assert kept[0].as_py() == texts[seen][200:].encode()
        seen += len(kept)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert seen == len(texts)
    assert peak < sum(map(len, texts)) / 3


def test_models_of_ended_steps_go(monkeypatch):
    now = [1000.0]
    monkeypatch.setattr(workers, "_models", {})
    monkeypatch.setattr(workers.time, "monotonic", lambda: now[0])
    first = workers.kept_model("words", 1, lambda: ["one"])
    other = workers.kept_model("languages", 1, lambda: ["two"])
    assert workers.kept_model("words", 1, lambda: ["new"]) is first
    assert workers.kept_model("words", 2, lambda: ["changed"]) == ["changed"]
    now[0] += workers.IDLE_SECONDS + 1
    assert workers.kept_model("languages", 1, lambda: ["new"]) is other
    assert list(workers._models) == ["languages"]
