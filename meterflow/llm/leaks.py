"""Finding benchmark items that leaked into a corpus, edits included.

An item of n characters may differ in k = n * error_rate edits. Cut into
k + 1 pieces, at least one piece must occur unchanged, so an exact search for
all pieces at once finds every candidate place. Myers' bit-parallel distance
then settles whether the item occurs there within its error budget.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.storage import documents
from meterflow.llm.workers import in_parts, kept_model
from meterflow.session import read_table

ERROR_RATE = 0.05
# Characters of benchmark text searched for in one pass over the corpus.
PASS_CHARS = 8_000_000

MATCH = "struct<item_id:{0},distance:int>"


def plain(text: str | None) -> str:
    """Lower case, with one space for each run of white space."""
    return " ".join(text.lower().split()) if text else ""


def pieces(text: str, errors: int) -> list[tuple[int, str]]:
    """``errors + 1`` consecutive pieces of nearly equal size and where they start."""
    cuts = [len(text) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, text[a:b]) for a, b in zip(cuts, cuts[1:])]


def occurrence_distance(item: str, text: str) -> int:
    """The fewest edits that turn ``item`` into some part of ``text``.

    One step per character of the text updates all rows of the edit matrix,
    held as bits of vertical differences.
    """
    bits: dict[str, int] = {}
    for i, c in enumerate(item):
        bits[c] = bits.get(c, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << len(item) - 1
    plus, minus, score = full, 0, len(item)
    best = score
    for c in text:
        equal = bits.get(c, 0)
        vertical = equal | minus
        horizontal = (((equal & plus) + plus) ^ plus) | equal
        up = minus | ~(horizontal | plus) & full
        down = plus & horizontal
        if up & last:
            score += 1
        elif down & last:
            score -= 1
            best = min(best, score)
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | ~(vertical | up) & full, up & vertical
    return best


class LeakFinder:
    """Searches texts for a list of items, each within its error budget."""

    def __init__(self, items: list[str], error_rate: float):
        self.items = [plain(t) for t in items]
        self.budgets = [int(len(t) * error_rate) for t in self.items]
        places: dict[str, list[tuple[int, int]]] = {}
        for k, (item, budget) in enumerate(zip(self.items, self.budgets, strict=True)):
            for start, piece in pieces(item, budget) if item else []:
                places.setdefault(piece, []).append((k, start))
        self.pieces = ahocorasick.Automaton()
        for piece, where in places.items():
            self.pieces.add_word(piece, (len(piece), where))
        if places:
            self.pieces.make_automaton()

    def find(self, text: str | None) -> dict[int, int]:
        """Items that occur in the text, with their smallest distance."""
        text = plain(text)
        found: dict[int, int] = {}
        seen: set[tuple[int, int]] = set()
        for end, (size, where) in self.pieces.iter(text) if len(self.pieces) else ():
            for k, start in where:
                begin, item, budget = end + 1 - size - start, self.items[k], self.budgets[k]
                if found.get(k, budget + 1) == 0 or (k, begin) in seen:
                    continue
                seen.add((k, begin))
                if text.startswith(item, max(begin, 0)):
                    found[k] = 0
                    continue
                distance = occurrence_distance(item, text[max(0, begin - budget) : begin + len(item) + budget])
                if distance <= budget:
                    found[k] = min(distance, found.get(k, distance))
        return found


def _passes(benchmark: DataFrame) -> Iterator[list]:
    """The benchmark's items in blocks of a bounded number of characters."""
    block, chars = [], 0
    for row in benchmark.select("item_id", "text").where("text IS NOT NULL").toLocalIterator():
        block.append((row.item_id, row.text))
        chars += len(row.text)
        if chars >= PASS_CHARS:
            yield block
            block, chars = [], 0
    yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """Add to every document the benchmark items found in its whole text.

    ``docs`` has text, ``benchmark`` has item_id and text. Returns doc (the row
    as it was) and matches, an array of item_id and distance in edits. Case and
    white space don't count. Null or empty texts and items match nothing. A
    benchmark too large for one pass is searched in several.
    """
    kind = MATCH.format(benchmark.schema["item_id"].dataType.simpleString())
    out = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), F.array().cast(f"array<{kind}>").alias("matches"))
    doc = docs.schema.simpleString()
    for block in _passes(benchmark):
        out = out.mapInArrow(_search(docs.sparkSession, block, error_rate), f"doc {doc}, matches array<{kind}>")
    return out


def _search(spark: SparkSession, block: list, error_rate: float):
    items, key = spark.sparkContext.broadcast(block), uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = kept_model("leaks", key, lambda: LeakFinder([t for _, t in items.value], error_rate))
        for batch in in_parts(batches):
            matches = batch.column("matches").to_pylist()
            for i, text in enumerate(batch.column("doc").field("text")):
                found = finder.find(text.as_py())
                matches[i] += [{"item_id": items.value[k][0], "distance": d} for k, d in sorted(found.items())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(matches, batch.schema.field("matches").type)], ["doc", "matches"]
            )

    return run


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document: doc_id, item_id and distance."""
    found = find_leaks(documents(spark, root), read_table(spark, root, "benchmark"))
    return found.select("doc.doc_id", F.explode("matches").alias("match")).select("doc_id", "match.*")
