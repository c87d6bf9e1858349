"""Near-duplicate texts by SimHash fingerprints, compared through a pivot distance table."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.components import connected_components, in_blocks, local_roots, whole_blocks
from adpulse.llm.workers import ready_workers
from adpulse.session import materialize

SEED = 42
# Reference fingerprints of the distance table: hashes of the numbers 0 to 31.
PIVOTS = np.array([xxhash.xxh64_intdigest(str(i), SEED) for i in range(32)], dtype=np.uint64)


def fingerprint(text: str | None, words: int = 3) -> int:
    """The 64-bit fingerprint of a text: each bit is set if more than half of the hashes of
    its word shingles have it.  A to Z are lower-cased, words are split at ASCII white
    space, and a text with fewer words than a shingle is one shingle.  Without words: 0.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = list(accumulate((len(t) + 1 for t in tokens), initial=0))
    counts = np.zeros(64, dtype=np.int64)
    total = max(1, len(tokens) - words + 1)
    stops = ends[words:] if len(tokens) > words else ends[-1:]
    for first in range(0, total, 65536):
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[i:j - 1], SEED)
                              for i, j in zip(ends[first:min(first + 65536, total)], stops[first:])), dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row of ``docs``; the fingerprint is a signed long."""
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(values.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    ready_workers(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(prints, "doc_id long, fingerprint long")


def _block_keys(distance: int) -> list:
    """Join keys such that two fingerprints within ``distance`` bits share at least one.

    The 64 bits are cut into ``distance + 2`` runs.  At most ``distance`` runs can hold a
    differing bit, so two runs are equal; there is a key for every pair of runs.
    """
    runs = distance + 2
    cuts = [64 * i // runs for i in range(runs + 1)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(cuts, cuts[1:])]
    keys = []
    for i in range(runs):
        for j in range(i + 1, runs):
            mask = masks[i] | masks[j]
            signed = mask - (1 << 64) if mask >> 63 else mask
            keys.append(F.struct(F.lit(len(keys)).alias("table"),
                                 F.col("fingerprint").bitwiseAND(F.lit(signed)).alias("bits")))
    return keys


def close_pairs(values: np.ndarray, block: np.ndarray, distance: int, pivots: np.ndarray = PIVOTS) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the fingerprints of one block that differ in at most ``distance`` bits.

    Distances to all ``pivots`` are computed once.  By the triangle inequality, two
    fingerprints are further apart than ``distance`` if their distances to any pivot
    differ by more, so only pairs that pass for every pivot are compared bit by bit.
    Rows of a block stand together; the n-th step compares each row with the n-th after it.
    """
    table = np.bitwise_count(values[:, None] ^ pivots[None, :]).astype(np.int8)
    found_a, found_b = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    left = np.arange(len(values))
    step = 0
    while True:
        step += 1
        left = left[left + step < len(values)]
        left = left[block[left] == block[left + step]]
        if not len(left):
            return np.concatenate(found_a), np.concatenate(found_b)
        near = left
        for column in range(0, len(pivots), 4):  # a few pivots drop nearly all pairs
            gap = np.abs(table[near, column:column + 4] - table[near + step, column:column + 4]).max(axis=1)
            near = near[gap <= distance]
        near = near[np.bitwise_count(values[near] ^ values[near + step]) <= distance]
        found_a.append(near)
        found_b.append(near + step)


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3, block_rows: int = 2048) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs`` (``doc_id``, ``text``).

    Texts are linked when their fingerprints differ in at most ``distance`` bits, and
    ``component_id`` is the smallest ``doc_id`` reachable by links.  Equal fingerprints
    are one entry of the comparison however many texts have them.  Entries meet through
    keys that any two close fingerprints share, in blocks of at most twice
    ``block_rows``; a block hands on one link per entry, never its pairs.

    A null or empty text, or one of white space, has fingerprint zero and is linked like
    any other.  Rows that repeat a ``doc_id`` are kept.  Other columns are ignored.
    """
    prints = materialize(fingerprints(docs, words))
    entries = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where(F.col("node").isNotNull())
    keyed = (entries.withColumn("key", F.explode(F.array(*_block_keys(distance))))
             .select("node", "fingerprint", "key.table", "key.bits"))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, block in whole_blocks(batches, ["table", "bits", "block"]):
            node = table["node"].to_numpy()
            a, b = close_pairs(table["fingerprint"].to_numpy().view(np.uint64), block, distance)
            root = local_roots(len(node), a, b)
            linked = np.flatnonzero(root != np.arange(len(node)))
            yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[root[linked]])], names=["a", "b"])

    found = in_blocks(keyed, ["table", "bits"], "node", block_rows).mapInArrow(links, "a long, b long")
    groups = connected_components(found)
    labelled = entries.join(groups, entries["node"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", entries["node"]).alias("component_id"))
    return prints.join(labelled, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
