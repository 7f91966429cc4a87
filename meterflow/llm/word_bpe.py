"""Encoding and decoding text with a word-level byte-pair vocabulary.

A word is split by guessing first: the longest vocabulary entry at each place.
A split is what the merge rules give exactly when every two neighbours, merged
on their own, stay as they are. So all adjacent pairs of a batch are looked up
at once, pairs not seen before are settled by merging just those two entries,
and only words with a failing pair go through the merge rules as a whole.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.storage import documents
from meterflow.llm.workers import kept_model

TOKENIZER_FILE = "word_bpe_49k.json"
# Chunks of text remembered per Python worker in each of two generations.
REMEMBERED = 300_000
SHORT_WORD = 40
NO_MERGE = 1 << 40
END = "</w>"
# str.split also cuts at four control characters that aren't white space here.
ODD_SPACES = regex.compile("[\x1c-\x1f]")
SPACES = regex.compile(r"\s+")


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary.

    Printable bytes stand for themselves, the others follow from U+0100 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class WordCodec:
    """Splits text into vocabulary ids as a tokenizer file describes it."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        self.ids: dict[str, int] = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.entries = {i: t for t, i in (self.ids | self.special).items()}
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        width = len(self.entries)
        codes = np.array([self.ids[a] * width + self.ids[b] for a, b in merges], np.int64)
        order = np.argsort(codes)
        self.merge_codes, self.merge_ranks = np.r_[codes[order], -1], np.r_[order, NO_MERGE]
        self.merge_results = np.array([self.ids[a + b] for a, b in merges])
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        specials = sorted(self.special, key=len, reverse=True)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, specials)) + ")")
        self.letters = _byte_letters()
        self.inner = np.array([self.ids[c] for c in self.letters])
        self.final = np.array([self.ids[c + END] for c in self.letters])
        self.reach: dict[str, int] = {}
        for entry in self.ids:
            n = len(entry.removesuffix(END)) or len(entry)
            self.reach[entry[:3]] = max(n, self.reach.get(entry[:3], 0))
        self.pairs: dict[int, bool] = {}
        # ids packed into bytes, which take half the memory of tuples
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        codes = left * len(self.entries) + right
        at = np.searchsorted(self.merge_codes[:-1], codes)
        return np.where(self.merge_codes[at] == codes, self.merge_ranks[at], NO_MERGE)

    def _merge_short(self, flat: np.ndarray, sizes: np.ndarray) -> list[list[int]]:
        """Apply the merge rules to many short symbol rows, one merge each per step."""
        width = int(sizes.max()) + 1
        cells = np.full((len(sizes), width + 1), -1)
        cells[np.arange(width + 1) < sizes[:, None]] = flat
        ranks = np.full(cells.shape, NO_MERGE)
        inner = np.arange(width + 1) < sizes[:, None] - 1
        ranks[inner] = self._rank(cells[inner], cells[:, 1:][inner[:, :-1]])
        done: list = [None] * len(sizes)
        own = np.arange(len(sizes))
        columns = np.arange(width)
        while len(own):
            at = ranks.argmin(1)
            each = np.arange(len(own))
            best = ranks[each, at]
            if (ended := best == NO_MERGE).any():
                for i, row, n in zip(own[ended].tolist(), cells[ended].tolist(), (cells[ended] >= 0).sum(1).tolist()):
                    done[i] = row[:n]
                stay = ~ended
                own, cells, ranks, at, best = own[stay], cells[stay], ranks[stay], at[stay], best[stay]
                each = np.arange(len(own))
                if not len(own):
                    break
            after = columns > at[:, None]
            cells[:, :-1] = np.where(after, cells[:, 1:], cells[:, :-1])
            ranks[:, :-1] = np.where(after, ranks[:, 1:], ranks[:, :-1])
            cells[each, at] = self.merge_results[best]
            right = cells[each, at + 1]
            ranks[each, at] = np.where(right >= 0, self._rank(cells[each, at], right), NO_MERGE)
            some = at > 0
            ranks[each[some], at[some] - 1] = self._rank(cells[each[some], at[some] - 1], cells[each[some], at[some]])
        return done

    def _merge_long(self, row: np.ndarray) -> list[int]:
        """Apply the merge rules to one long symbol row with a queue of merges."""
        symbols = row.tolist()
        after = [*range(1, len(symbols)), -1]
        before = list(range(-1, len(symbols) - 1))
        ranks = self._rank(row[:-1], row[1:]).tolist()
        queue = [(r, i, symbols[i], symbols[i + 1]) for i, r in enumerate(ranks) if r != NO_MERGE]
        heapq.heapify(queue)
        while queue:
            rank, i, left, right = heapq.heappop(queue)
            j = after[i]
            if j < 0 or symbols[i] != left or symbols[j] != right:
                continue
            symbols[i], symbols[j] = int(self.merge_results[rank]), -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0:
                    r = int(self._rank(np.array([symbols[a]]), np.array([symbols[b]]))[0])
                    if r != NO_MERGE:
                        heapq.heappush(queue, (r, a, symbols[a], symbols[b]))
        return [s for s in symbols if s >= 0]

    def merged(self, flat: np.ndarray, sizes: np.ndarray) -> list[list[int]]:
        """Merge rows of single-letter symbols exactly: lowest rank first, leftmost on ties.

        ``flat`` holds the symbols of all rows, ``sizes`` how many each has.
        """
        out: list = [None] * len(sizes)
        ends = np.cumsum(sizes)
        order = np.argsort(sizes, kind="stable")
        n_short = int((sizes <= SHORT_WORD).sum())
        for low in range(0, n_short, 2048):
            part = order[low : min(low + 2048, n_short)]
            own = sizes[part]
            at = np.arange(own.sum()) + np.repeat(ends[part] - np.cumsum(own), own)
            for i, ids in zip(part.tolist(), self._merge_short(flat[at], own), strict=True):
                out[i] = ids
        for i in order[n_short:].tolist():
            out[i] = self._merge_long(flat[ends[i] - sizes[i] : ends[i]])
        return out

    def _symbols(self, entry: str) -> list[int]:
        if entry.endswith(END) and entry != END:
            return [*(self.ids[c] for c in entry[: -len(END) - 1]), self.ids[entry[-len(END) - 1 :]]]
        return [self.ids[c] for c in entry]

    def _guess(self, word: str) -> list[int]:
        """The longest entry at each place; the last one carries the word's end."""
        ids, reach, out, at, n = self.ids, self.reach.get, [], 0, len(word)
        while at < n:
            far = at + reach(word[at : at + 3], 2)
            if far >= n:
                if (i := ids.get(word[at:] + END)) is not None:
                    out.append(i)
                    break
                far = n - 1
            for to in range(far, at, -1):
                if (i := ids.get(word[at:to])) is not None:
                    break
            out.append(i)
            at = to
        return out

    def _settle(self, codes: list[int]) -> None:
        """Learn which neighbouring entries stay apart when merged on their own.

        A code holds the left entry plus one, or nothing for a word of one entry.
        """
        both = [[i for i in (c // len(self.entries) - 1, c % len(self.entries)) if i >= 0] for c in codes]
        rows = [[s for i in ids for s in self._symbols(self.entries[i])] for ids in both]
        flat = np.fromiter((s for row in rows for s in row), np.int64)
        results = self.merged(flat, np.fromiter(map(len, rows), np.int64))
        for code, ids, result in zip(codes, both, results, strict=True):
            self.pairs[code] = ids == result

    def split_words(self, words: list[str]) -> list[list[int]]:
        """Split words into entries, all at once."""
        raw = [w.encode() for w in words]
        splits = [self._guess("".join(map(self.letters.__getitem__, b))) for b in raw]
        flat = np.fromiter((i for g in splits for i in g), np.int64)
        sizes = np.fromiter(map(len, splits), np.int64)
        first = np.cumsum(sizes) - sizes
        left = np.r_[0, flat[:-1] + 1]
        left[first] = 0
        codes = left * len(self.entries) + flat
        # the first entry of a longer word is tested with its neighbour
        codes[first[sizes > 1]] = codes[first[sizes > 1] + 1]
        codes, where = np.unique(codes, return_inverse=True)
        codes = codes.tolist()
        if new := [c for c in codes if c not in self.pairs]:
            self._settle(new)
        fits = np.fromiter(map(self.pairs.__getitem__, codes), bool)[where]
        if failed := np.flatnonzero(~np.logical_and.reduceat(fits, first)).tolist():
            letters = np.frombuffer(b"".join([raw[i] for i in failed]), np.uint8)
            sizes = np.fromiter((len(raw[i]) for i in failed), np.int64)
            symbols = self.inner[letters]
            last = np.cumsum(sizes) - 1
            symbols[last] = self.final[letters[last]]
            for i, ids in zip(failed, self.merged(symbols, sizes), strict=True):
                splits[i] = ids
        return splits

    def _chunks(self, text: str) -> list[str]:
        """Cut a text at white space after normalising it.

        Special entries are found before that and get a leading space, so that
        they differ from the same letters made by normalising.
        """
        out = []
        for k, part in enumerate(self.specials.split(text) if "<|" in text else [text]):
            if k % 2:
                out.append(" " + part)
                continue
            if not part.isascii():
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            part = part.lower()
            out += SPACES.split(part) if ODD_SPACES.search(part) else part.split()
        return out

    def _learn(self, chunks: set[str]) -> None:
        for special in [c for c in chunks if c.startswith(" ")]:
            self.recent[special] = array("i", [self.special[special[1:]]]).tobytes()
            chunks.remove(special)
        words = [self.words.findall(c) for c in chunks]
        if distinct := list({w for ws in words for w in ws}):
            ids = dict(zip(distinct, self.split_words(distinct), strict=True))
        for chunk, ws in zip(chunks, words, strict=True):
            self.recent[chunk] = array("i", [i for w in ws for i in ids[w]]).tobytes()

    def encode(self, texts: list[str | None]) -> list[list[int]]:
        """Token ids of whole texts; a null text has none."""
        if len(self.recent) > REMEMBERED:
            self.older, self.recent = self.recent, {}
        if len(self.pairs) > 4 * REMEMBERED:
            self.pairs = {}
        split = [self._chunks(t or "") for t in texts]
        new = set().union(*split).difference(self.recent)
        for chunk in new & self.older.keys():
            self.recent[chunk] = self.older[chunk]
        if new := new - self.older.keys():
            self._learn(new)
        known = self.recent
        return [array("i", b"".join(map(known.__getitem__, chunks))).tolist() for chunks in split]

    def decode(self, ids: Iterable[int]) -> str:
        """The entries of the ids with a space between; special ones included."""
        return " ".join([self.entries[i] for i in ids])


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids and decoded text of every whole text.

    ``docs`` has text and any other columns; ``tokenizer`` is the path of a
    tokenizer file that the session's own process can read (its definition is
    broadcast). Returns doc (the row as it was), ids and decoded. Null and
    empty texts have no ids and decode to an empty text.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = kept_model("words", hash(definition.value), lambda: WordCodec(definition.value))
        for batch in batches:
            for low in range(0, len(batch), 200):
                part = batch.slice(low, 200)
                ids = codec.encode(part.column("doc").field("text").to_pylist())
                texts = [codec.decode(i) for i in ids]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), pa.array(ids, pa.list_(pa.int32())), pa.array(texts, pa.string())],
                    ["doc", "ids", "decoded"],
                )

    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    return rows.mapInArrow(run, f"doc {docs.schema.simpleString()}, ids array<int>, decoded string")


def token_round_trip(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts and digests of the ids and decoded text of every document."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return encode_documents(documents(spark, root), tokenizer).select(
        "doc.doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
