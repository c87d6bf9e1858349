"""Runs of words that repeat with a period, found through a grammar that compresses each text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adpulse.llm.workers import ready_workers

MIN_WORDS = 24
MIN_REPEATS = 3
BATCH_WORDS = 1 << 19  # texts are compressed together until they have this many words
CANDIDATES = 1 << 20  # candidate periods compared at once
SCRAMBLE = 0x9E3779B1  # odd, so that it numbers pairs anew without a clash


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of these sizes: the group of each member and its number in the group."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(counts) - counts, counts)


def compress(symbols: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Re-Pair: derivation nodes as rows of nonterminal, start, middle and end.

    ``symbols`` of different documents (``doc``, ascending) differ.  Pairs of neighbours that recur
    are replaced by new nonterminals, more frequent ones first; in each round every pair is
    replaced that outranks those it overlaps.  A pair that does not recur never will, so
    later rounds only look at the rest.  What remains of a document is then joined two by two
    up to one root.
    """
    starts, ends = np.arange(len(symbols)), np.arange(1, len(symbols) + 1)
    recurs = np.ones(max(len(symbols) - 1, 0), dtype=bool)  # between a symbol and the next one
    fresh = int(symbols.max(initial=0)) + 1
    nodes = [np.zeros((4, 0), dtype=np.int64)]

    def join(at: np.ndarray, names: np.ndarray) -> None:
        nonlocal symbols, starts, ends, recurs, doc
        nodes.append(np.stack([names, starts[at], starts[at + 1], ends[at + 1]]))
        symbols[at], ends[at] = names, ends[at + 1]
        stay = np.ones(len(symbols), dtype=bool)
        stay[at + 1] = False
        recurs = np.delete(recurs, at)
        symbols, starts, ends, doc = symbols[stay], starts[stay], ends[stay], doc[stay]

    symbols = symbols.copy()
    while len(at := np.flatnonzero(recurs)):
        _, pair, count = np.unique(symbols[at] * fresh + symbols[at + 1], return_inverse=True, return_counts=True)
        again = count[pair] > 1
        recurs[at[~again]] = False
        at, pair = at[again], pair[again]
        if not len(at):
            break
        rank = count[pair] << 32 | pair * SCRAMBLE & 0xFFFFFFFF
        next_to = np.diff(at) == 1
        left, right = np.zeros_like(rank), np.zeros_like(rank)
        left[1:], right[:-1] = rank[:-1] * next_to, rank[1:] * next_to
        # Of equal neighbours (a word said again and again) every other pair is taken.
        first = np.maximum.accumulate(np.where(left != rank, np.arange(len(at)), 0))
        chosen = (left <= rank) & (right <= rank) & ((np.arange(len(at)) - first) % 2 == 0)
        join(at[chosen], fresh + pair[chosen])
        fresh += len(count)
    while len(symbols) > 1:
        place = np.arange(len(doc)) - np.searchsorted(doc, doc)
        at = np.flatnonzero((place[:-1] % 2 == 0) & (doc[1:] == doc[:-1]))
        if not len(at):
            break
        join(at, fresh + np.arange(len(at)))
        fresh += len(at)
    return np.concatenate(nodes, axis=1)


class Matches:
    """How far the symbols at two places agree, forwards and backwards.

    ``levels[k]`` numbers the stretches of ``2 ** k`` symbols that occur more than once (-1: only
    once), so equal stretches have equal numbers.
    """

    def __init__(self, symbols: np.ndarray):
        self.count = len(symbols)
        self.levels: list[np.ndarray] = []
        names = symbols
        while True:
            at = np.flatnonzero(names >= 0)
            _, name, count = np.unique(names[at], return_inverse=True, return_counts=True)
            level = np.full(self.count, -1, dtype=np.int64)
            level[at] = np.where(count[name] > 1, name, -1)
            if not (level >= 0).any():
                return
            self.levels.append(level.astype(np.int32))
            ahead = np.full(self.count, -1, dtype=np.int64)
            width = 1 << len(self.levels) - 1
            ahead[:self.count - width] = level[width:]
            names = np.where((level >= 0) & (ahead >= 0), level * self.count + ahead, -1)

    def forwards(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal symbols from ``a`` and ``b`` on, for places ``a`` < ``b``."""
        found = np.zeros(len(a), dtype=np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            level, last = self.levels[k], self.count - 1
            one = level[np.minimum(a + found, last)]
            found += (((b + found <= last) & (one >= 0) & (one == level[np.minimum(b + found, last)])).astype(np.int64) << k)
        return found

    def backwards(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal symbols before ``a`` and ``b``, for places ``a`` < ``b``."""
        found = np.zeros(len(a), dtype=np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            level, back = self.levels[k], found + (1 << k)
            one = level[np.maximum(a - back, 0)]
            found += (((a >= back) & (one >= 0) & (one == level[np.maximum(b - back, 0)])).astype(np.int64) << k)
        return found


def crossing(nodes: np.ndarray, matches: Matches, least: int, repeats: int) -> np.ndarray:
    """Runs across the middle of each node, cut at its ends: rows of node, start, end, period.

    One of the two copies that a run's period compares begins at the middle, and they agree for
    ``least * (repeats - 1) / repeats`` words or more.  So they share a stretch of half that
    length on one side of the middle, and its other occurrences give the periods to try.
    """
    shared = -(-least * (repeats - 1) // repeats)
    level = (-(-shared // 2)).bit_length() - 1
    found = [np.zeros((4, 0), dtype=np.int64)]
    if level >= len(matches.levels):
        return found[0]
    names, width = matches.levels[level], 1 << level
    at = np.flatnonzero(names >= 0)
    keys = names[at].astype(np.int64) * matches.count + at
    keys.sort()
    _, start, middle, end = nodes
    reach = (end - start) // repeats
    queries = []  # node, first and last-but-one occurrence, and how far the middle is behind one
    for back in (0, width):
        seen = np.flatnonzero((middle - back >= start) & (middle - back + width <= end))
        place = middle[seen] - back
        seen, place = seen[names[place] >= 0], place[names[place] >= 0]
        base = names[place].astype(np.int64) * matches.count
        low = np.searchsorted(keys, base + np.maximum(place - reach[seen], start[seen]))
        high = np.searchsorted(keys, base + np.minimum(place + reach[seen], end[seen] - width), side="right")
        queries.append(np.stack([seen, low, high, np.full(len(seen), back)]))
    node, low, high, back = np.concatenate(queries, axis=1)
    until = np.cumsum(high - low)
    for portion in range(0, int(until[-1]) if len(until) else 0, CANDIDATES):
        number = np.arange(portion, min(portion + CANDIDATES, int(until[-1])))
        query = np.searchsorted(until, number, side="right")
        other = keys[high[query] - (until[query] - number)] % matches.count + back[query]
        here = node[query]
        period = np.abs(other - middle[here])
        here, other, period = here[period > 0], other[period > 0], period[period > 0]
        a, b = np.minimum(other, middle[here]), np.maximum(other, middle[here])
        stop = np.minimum(b + matches.forwards(a, b), end[here])
        begin = np.maximum(a - matches.backwards(a, b), start[here])
        long = stop - begin >= np.maximum(least, repeats * period)
        found.append(np.stack([here, begin, stop, period])[:, long])
    rows = np.concatenate(found, axis=1)
    rows = rows[:, np.lexsort(rows[::-1])]
    # Multiples of the smallest period give the same run.
    return rows[:, np.concatenate([[True], (rows[:3, 1:] != rows[:3, :-1]).any(axis=0)])[:rows.shape[1]]]


def find_runs(symbols: np.ndarray, doc: np.ndarray, least: int = MIN_WORDS, repeats: int = MIN_REPEATS) -> np.ndarray:
    """All runs in the documents, as rows of start, end and period, by start and period."""
    nodes = compress(symbols, doc)
    nodes = nodes[:, nodes[3] - nodes[1] >= least]
    _, first, kind = np.unique(nodes[0], return_index=True, return_inverse=True)
    once = nodes[:, first]
    node, begin, stop, period = crossing(once, Matches(symbols), least, repeats)
    # Every place where a nonterminal is derived has the runs found in it once.
    begins = np.searchsorted(node, np.arange(len(first) + 1))
    which, number = _spread(np.diff(begins)[kind])
    run = begins[kind[which]] + number
    moved = nodes[1][which] - once[1][kind[which]]
    start, end, period = begin[run] + moved, stop[run] + moved, period[run]
    # The node that holds a run whole gives its full length; pieces from lower nodes lie inside.
    by = np.lexsort((-end, start, period))
    start, end, period = start[by], end[by], period[by]
    reach = np.maximum.accumulate(end + period * (len(symbols) + 1))
    whole = np.concatenate([[True], end[1:] + period[1:] * (len(symbols) + 1) > reach[:-1]])[:len(end)]
    runs = np.stack([start, end, period])[:, whole]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _collapsed(texts: list[list[bytes]], offsets: np.ndarray, runs: np.ndarray) -> list[bytes]:
    """Texts without the words that come in a run after its first period."""
    change = np.zeros(int(offsets[-1]) + 1, dtype=np.int64)
    np.add.at(change, runs[0] + runs[2], 1)
    np.add.at(change, runs[1], -1)
    gone = np.cumsum(change) > 0
    touched = set((np.searchsorted(offsets, runs[0], side="right") - 1).tolist())
    return [b" ".join(w for w, g in zip(words, gone[offsets[i]:].tolist()) if not g) if i in touched else b" ".join(words)
            for i, words in enumerate(texts)]


def collapse_runs(docs: DataFrame, least: int = MIN_WORDS, repeats: int = MIN_REPEATS) -> DataFrame:
    """``(doc_id, runs, collapsed)`` for every row of ``docs`` (``doc_id``, ``text``).

    A run is a stretch of successive words in which each word equals the one ``period`` words
    before it, with ``period`` the smallest such number, ``length`` at least ``least`` and at least
    ``repeats`` periods, and no neighbouring word that goes on with it.  ``runs`` lists them by
    ``start`` (a word's number from 0) and period.  ``collapsed`` is the text with one space between
    words and only the first period of each run; a word goes if any run drops it.

    Words are parted by ASCII white space and compared exactly.  Null, empty and blank texts
    have no runs and collapse to an empty text.  Rows that repeat a ``doc_id`` are treated each
    on its own; other columns are ignored.
    """
    def batch_of(ids: list[pa.Array], texts: list[list[bytes]]) -> pa.RecordBatch:
        offsets = np.cumsum([0, *map(len, texts)])
        symbols, known = [np.zeros(0, dtype=np.int64)], 0
        for words in texts:
            numbers = dict.fromkeys(words)
            numbers = dict(zip(numbers, range(known, known + len(numbers))))
            symbols.append(np.fromiter(map(numbers.__getitem__, words), dtype=np.int64, count=len(words)))
            known += len(numbers)
        doc = np.repeat(np.arange(len(texts)), np.diff(offsets))
        runs = find_runs(np.concatenate(symbols), doc, least, repeats)
        owner = np.searchsorted(offsets, runs[0], side="right") - 1
        fields = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (runs[0] - offsets[owner], runs[1] - runs[0], runs[2])],
                                            names=["start", "length", "period"])
        lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)), fields)
        return pa.RecordBatch.from_arrays([pa.concat_arrays(ids), lists, pa.array(_collapsed(texts, offsets, runs), pa.binary()).cast(pa.string())],
                                          names=["doc_id", "runs", "collapsed"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, count = [], [], 0
        for batch in batches:
            start = 0
            for end, text in enumerate(batch.column(1).cast(pa.binary()), 1):
                texts.append((text.as_py() or b"").split())
                count += len(texts[-1])
                if count >= BATCH_WORDS or end == batch.num_rows:
                    ids.append(batch.column(0).slice(start, end - start))
                    start = end
                if count >= BATCH_WORDS:
                    yield batch_of(ids, texts)
                    ids, texts, count = [], [], 0
        if texts:
            yield batch_of(ids, texts)

    ready_workers(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, runs array<struct<start: int, length: int, period: int>>, collapsed string")
