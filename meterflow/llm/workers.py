"""What a Python worker holds in memory.

Spark uses its Python workers again for later steps, so what one step leaves
behind adds to what the next one needs.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Hashable, Iterator
from typing import TypeVar

import pyarrow as pa

Model = TypeVar("Model")

# Rows of a batch that are worked on at once.
PART_ROWS = 500
# Seconds after its last use until a model goes.
IDLE_SECONDS = 20

# By kind: the model's key, the model, and when it was last asked for.
_models: dict[str, tuple[Hashable, object, float]] = {}


def drop_idle_models() -> None:
    """Forget the models of steps that have ended."""
    since = time.monotonic() - IDLE_SECONDS
    for kind in [k for k, (_, _, used) in _models.items() if used < since]:
        del _models[kind]


def kept_model(kind: str, key: Hashable, make: Callable[[], Model]) -> Model:
    """The model under ``key``, built once per Python worker; one of each kind is kept."""
    own = _models.pop(kind, None)
    drop_idle_models()
    model = own[1] if own and own[0] == key else None
    del own
    if model is None:
        model = make()
    _models[kind] = (key, model, time.monotonic())
    return model


def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, for steps that make several copies of their texts.

    Memory that Arrow holds but no longer uses is given back at the end.
    """
    drop_idle_models()
    for batch in batches:
        for low in range(0, len(batch), PART_ROWS):
            yield batch.slice(low, PART_ROWS)
    pa.default_memory_pool().release_unused()
