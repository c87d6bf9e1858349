"""Benchmark passages inside documents, found with an FM-index over each shard of documents."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.storing import stored
from adpulse.llm.workers import ready_workers

WINDOW_WORDS = 10
SHARD_WORDS = 1 << 20  # documents are indexed together until they have this many words
SAMPLE_EVERY = 8
BLOCK_BYTES = 16 << 20  # benchmark text searched in one pass over the documents
LOCATED = 1 << 21  # occurrences located at once
END, OTHER = 0, 1  # symbols for the end of a document and for words no benchmark item has

# Letters in lower case, digits and all bytes of other characters; the rest parts words.
FOLDED = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text, ASCII letters in lower case."""
    return text.translate(FOLDED).split() if text else []


@dataclass
class Phrases:
    """Distinct windows of benchmark items, as symbols aligned to the right."""

    symbols: dict[bytes, int]
    windows: np.ndarray
    lengths: np.ndarray
    owners: list[np.ndarray]  # the items of each window, as positions in ``items``
    items: list[str]


def phrases(items: Sequence[tuple[str | None, bytes | None]], width: int = WINDOW_WORDS) -> Phrases:
    """Every window of ``width`` words of the items; an item with fewer words is one window."""
    symbols: dict[bytes, int] = {}
    names = sorted({name for name, _ in items if name is not None})
    numbers = {name: i for i, name in enumerate(names)}
    owners: dict[tuple[int, ...], set[int]] = {}
    for name, text in items:
        coded = [symbols.setdefault(w, len(symbols) + OTHER + 1) for w in words_of(text)]
        for start in range(max(len(coded) - width, 0) + 1 if coded else 0):
            found = owners.setdefault(tuple(coded[start:start + width]), set())
            if name is not None:
                found.add(numbers[name])
    windows = np.zeros((len(owners), width), dtype=np.int64)
    for row, window in zip(windows, owners):
        row[width - len(window):] = window
    return Phrases(symbols, windows, np.array([len(w) for w in owners], dtype=np.int64),
                   [np.array(sorted(o), dtype=np.int64) for o in owners.values()], names)


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order; the end of each document counts as a symbol
    of its own, lower than all words.  Only suffixes still alike are sorted again."""
    count = len(symbols)
    ends = symbols == END
    distinct = np.where(ends, np.cumsum(ends) - 1, symbols + int(ends.sum()))
    bits = int(distinct.max()).bit_length() or 1
    depth = min(62 // bits, count)
    key = np.zeros(count, dtype=np.int64)
    for ahead in range(depth):
        key <<= bits
        key[:count - ahead] += distinct[ahead:]
    order = np.argsort(key)
    key = key[order]
    first = np.concatenate([[True], key[1:] != key[:-1]])
    rank = np.empty(count, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(count), 0))
    while True:
        slots = np.flatnonzero(~first | np.concatenate([~first[1:], [False]]))
        if not len(slots):
            return order
        at = order[slots]
        key = rank[at] * count + rank[at + depth]
        by = np.argsort(key)
        at, key = at[by], key[by]
        fresh = np.concatenate([[True], key[1:] != key[:-1]])
        order[slots], first[slots] = at, fresh
        rank[at] = np.maximum.accumulate(np.where(fresh, slots, 0))
        depth *= 2


class FMIndex:
    """Counts and locates phrases in a sequence of symbols in which ``END`` ends each document.

    The symbols before each suffix, in suffix order, are kept as a wavelet matrix: one bit
    vector per bit of a symbol, where ranks are looked up.  Text positions are sampled at each
    document's start and every ``SAMPLE_EVERY`` symbols; others are reached by stepping back.
    """

    def __init__(self, symbols: np.ndarray, kinds: int):
        order = suffix_order(symbols)
        before = symbols[order - 1]  # the first suffix is preceded by the last END
        self.levels = []  # ones up to each place, and the number of zeros
        for bit in range(max(kinds - 1, 1).bit_length() - 1, -1, -1):
            ones = (before >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]).astype(np.int32), len(ones) - int(ones.sum())))
            before = np.concatenate([before[~ones], before[ones]])
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=kinds))])
        self.shift = self.starts[:-1] - self.reach(np.arange(kinds), np.zeros(kinds, dtype=np.int64))
        opening = np.concatenate([[True], symbols[:-1] == END])
        sampled = (opening | (np.arange(len(symbols)) % SAMPLE_EVERY == 0))[order]
        self.sampled, self.positions = sampled, order[sampled]
        self.sample = np.cumsum(sampled) - 1

    def reach(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Where the wavelet matrix sorts a ``symbol`` standing at ``row``."""
        for bit, ones, zeros in self.levels:
            row = np.where(symbol >> bit & 1, zeros + ones[row], row - ones[row])
        return row

    def step_back(self, row: np.ndarray) -> np.ndarray:
        """The suffixes that begin one symbol earlier."""
        symbol = np.zeros(len(row), dtype=np.int64)
        for _, ones, zeros in self.levels:
            one = ones[row + 1] - ones[row]
            symbol = symbol << 1 | one
            row = np.where(one, zeros + ones[row], row - ones[row])
        return row + self.shift[symbol]

    def search(self, windows: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last-but-one suffix that begin with each window (right-aligned rows)."""
        symbol = windows[:, -1]
        low, high = self.starts[symbol].copy(), self.starts[symbol + 1].copy()
        for step in range(2, windows.shape[1] + 1):
            on = np.flatnonzero((low < high) & (lengths >= step))
            symbol = windows[on, -step]
            low[on], high[on] = (self.reach(symbol, end[on]) + self.shift[symbol] for end in (low, high))
        return low, high

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Text positions of suffixes."""
        row, steps = row.copy(), np.zeros(len(row), dtype=np.int64)
        while len(on := np.flatnonzero(~self.sampled[row])):
            row[on] = self.step_back(row[on])
            steps[on] += 1
        return self.positions[self.sample[row]] + steps


def occurrences(index: FMIndex, sought: Phrases) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows and the positions where they occur, in portions of bounded size."""
    low, high = index.search(sought.windows, sought.lengths)
    window = np.flatnonzero(high > low)
    until = np.cumsum(high[window] - low[window])
    for start in range(0, int(until[-1]) if len(until) else 0, LOCATED):
        at = np.arange(start, min(start + LOCATED, int(until[-1])))
        which = np.searchsorted(until, at, side="right")
        yield window[which], index.locate(high[window[which]] - (until[which] - at))


def coded(text: bytes | None, symbols: dict[bytes, int]) -> np.ndarray:
    """The words of a text as symbols, and its end."""
    words = words_of(text)
    out = np.full(len(words) + 1, END, dtype=np.int32)
    out[:-1] = np.fromiter(map(symbols.get, words, repeat(OTHER)), dtype=np.int32, count=len(words))
    return out


def _list(ends: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), values)


def search_shard(texts: list[np.ndarray], earlier: tuple[np.ndarray, np.ndarray, np.ndarray], sought: Phrases) -> tuple[pa.Array, pa.Array]:
    """Merged spans of benchmark passages in each document (symbols of its words, ``END`` last), with those
    known ``earlier`` (document, start and end of each), and the items found."""
    begins = np.cumsum([0, *map(len, texts)])
    symbols = np.concatenate(texts)
    index = FMIndex(symbols, len(sought.symbols) + OTHER + 1)
    change = np.zeros(len(symbols) + 1, dtype=np.int64)
    np.add.at(change, begins[earlier[0]] + earlier[1], 1)
    np.add.at(change, begins[earlier[0]] + earlier[2], -1)
    pairs = [np.zeros(0, dtype=np.int64)]
    for window, at in occurrences(index, sought):
        np.add.at(change, at, 1)
        np.add.at(change, at + sought.lengths[window], -1)
        pairs.append(np.unique((np.searchsorted(begins, at, side="right") - 1) * len(sought.windows) + window))
    hit = np.concatenate([[False], np.cumsum(change) > 0])
    starts, stops = np.flatnonzero(hit[1:] & ~hit[:-1]), np.flatnonzero(hit[:-1] & ~hit[1:])
    doc = np.searchsorted(begins, starts, side="right") - 1
    spans = pa.StructArray.from_arrays([pa.array((x - begins[doc]).astype(np.int32)) for x in (starts, stops)], names=["start", "end"])
    doc_window = np.unique(np.concatenate(pairs))
    owners = [sought.owners[w] for w in doc_window % max(len(sought.windows), 1)]
    width = max(len(sought.items), 1)
    found = np.unique(np.concatenate([np.zeros(0, dtype=np.int64), *[d * width + o for d, o in zip(doc_window // max(len(sought.windows), 1), owners)]]))
    docs = np.arange(len(texts) + 1)
    items = pa.array(sought.items, pa.string()).take(pa.array(found % width))
    return _list(np.searchsorted(doc, docs), spans), _list(np.searchsorted(found // width, docs), items)


SPANS = "array<struct<start: int, end: int>>"


def _pass(docs: DataFrame, sought: Phrases) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ``spans``, ``items``) with ``n_words`` and what ``sought`` adds."""
    def shard(batches: list[pa.RecordBatch], texts: list[np.ndarray]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches).combine_chunks()
        known = table["spans"].combine_chunks()
        flat = known.flatten()
        doc = np.repeat(np.arange(len(known)), np.diff(known.offsets.to_numpy()))
        spans, items = search_shard(texts, (doc, *(flat.field(i).to_numpy() for i in range(2))), sought)
        if len(table["items"].combine_chunks().flatten()):
            items = pa.array([sorted({*a, *b}) for a, b in zip(table["items"].to_pylist(), items.to_pylist())], pa.list_(pa.string()))
        counts = pa.array([len(t) - 1 for t in texts], pa.int64())
        return pa.RecordBatch.from_arrays([table["doc_id"].combine_chunks(), table["text"].combine_chunks(), spans, items, counts],
                                          names=["doc_id", "text", "spans", "items", "n_words"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, texts, words = [], [], 0
        for batch in batches:
            held.append(batch)
            for text in batch.column("text").cast(pa.binary()):
                texts.append(coded(text.as_py(), sought.symbols))
                words += len(texts[-1])
            if words >= SHARD_WORDS:
                yield shard(held, texts)
                held, texts, words = [], [], 0
        if texts:
            yield shard(held, texts)

    return docs.select("doc_id", "text", "spans", "items").mapInArrow(
        run, f"doc_id long, text string, spans {SPANS}, items array<string>, n_words long")


def find_passages(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """``(doc_id, n_words, spans, items)`` for every row of ``docs`` (``doc_id``, ``text``): the spans
    of words to remove because ``benchmark`` (``item_id``, ``text``) has them, and whose they are.

    A span covers every occurrence of ``width`` successive words of an item, or of all words of
    a shorter item; overlapping and touching spans are merged, and ``end`` is exclusive.
    Words are runs of letters, digits and non-ASCII characters, in any case of A to Z.

    Each task builds an FM-index over its documents, about ``SHARD_WORDS`` words at a time,
    and looks up every distinct window in it, so nothing is shuffled and the time per
    document does not depend on how many share a passage.  Windows reach the tasks in
    blocks of ``BLOCK_BYTES`` of benchmark text; a larger benchmark takes several passes.

    Null and empty texts have no words and no spans.  Rows that repeat a ``doc_id`` are
    searched each on its own.  Items without a word are never found; items that share an
    ``item_id`` are one, and those without an id give spans but are not listed.  An empty
    benchmark finds nothing.  Other columns are ignored.
    """
    ready_workers(docs.sparkSession)
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = docs.select("doc_id", "text", F.array().cast(SPANS).alias("spans"), F.array().cast("array<string>").alias("items"))
    for number in range(blocks):
        items = benchmark.where(block == number).select(F.col("item_id").cast("string"), F.col("text").cast("binary")).collect()
        found = _pass(stored(found) if number else found, phrases([tuple(r) for r in items], width))
    return found.select("doc_id", "n_words", "spans", "items")
