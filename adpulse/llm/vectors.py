"""Near-duplicate embeddings by a forest of random projection trees."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from math import ceil, log2, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.components import connected_components, in_blocks, local_roots, whole_blocks
from adpulse.llm.workers import ready_workers
from adpulse.session import materialize

SAMPLE_ROWS = 20_000  # rows the trees' thresholds are fitted on, at most about this many
LEAF_ROWS = 500
BLOCK_ROWS = 1024
MIN_SAMPLE_LEAF = 20
SPILL = 0.5


@dataclass
class Tree:
    """Recursive splits at the median of a random projection.

    Rows within ``margin`` of a threshold go to both sides, so close vectors seldom part.
    Node n has the children ``left[n]`` and ``left[n] + 1``; ``left`` is 0 for a leaf.
    """

    margin: float
    directions: list[np.ndarray] = field(default_factory=lambda: [np.zeros(0)])
    thresholds: list[float] = field(default_factory=lambda: [0.0])
    left: list[int] = field(default_factory=lambda: [0])

    def grow(self, node: int, rows: np.ndarray, depth: int, random: np.random.Generator) -> None:
        if not depth or len(rows) < 2 * MIN_SAMPLE_LEAF:
            return
        direction = random.standard_normal(rows.shape[1])
        direction /= np.linalg.norm(direction)
        along = rows @ direction
        first = len(self.left)
        self.directions[node], self.thresholds[node], self.left[node] = direction, float(np.median(along)), first
        self.directions += [np.zeros(0)] * 2
        self.thresholds += [0.0] * 2
        self.left += [0] * 2
        self.grow(first, rows[along <= self.thresholds[node]], depth - 1, random)
        self.grow(first + 1, rows[along > self.thresholds[node]], depth - 1, random)

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and the leaves they reach; a row may reach several."""
        done_rows, done_leaves = [], []
        todo = [(0, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            if not self.left[node]:
                done_rows.append(rows)
                done_leaves.append(np.full(len(rows), node))
            elif len(rows):
                off = vectors[rows] @ self.directions[node] - self.thresholds[node]
                todo += [(self.left[node], rows[off <= self.margin]), (self.left[node] + 1, rows[off > -self.margin])]
        return np.concatenate(done_rows), np.concatenate(done_leaves)


def fit_forest(sample: np.ndarray, rows: int, similarity: float, trees: int, seed: int = 0) -> list[list[Tree]]:
    """``trees`` trees for ``rows`` unit vectors, fitted on a ``sample`` of them.

    A tree must halve the rows until leaves hold about ``LEAF_ROWS``.  Where that is deeper
    than the sample can tell medians for, each leaf goes on with the splits of a further
    tree, so a tree is a list of such storeys.
    """
    random = np.random.default_rng(seed)
    # Vectors at the limit are this far apart along a random direction, on average.
    margin = SPILL * sqrt(max(2 - 2 * similarity, 0.0) / max(sample.shape[1], 1))
    depth = max(0, ceil(log2(max(rows, 1) / LEAF_ROWS)))
    storey = max(1, int(log2(max(len(sample), 1) / MIN_SAMPLE_LEAF)) if len(sample) > MIN_SAMPLE_LEAF else 1)
    forest = []
    for _ in range(trees):
        storeys = []
        for start in range(0, depth, storey):
            tree = Tree(margin)
            tree.grow(0, sample, min(storey, depth - start), random)
            storeys.append(tree)
        forest.append(storeys)
    return forest


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    """Rows of a list column as doubles, shorter ones filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), dims))
    out[np.arange(dims)[None, :] < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: no nulls or non-finite values, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _linked(vectors: np.ndarray, part: np.ndarray, mixed: bool, similarity: float) -> np.ndarray:
    """Which rows of a block have a cosine of at least ``similarity``, as a square of booleans.
    In a block of two parts only rows of different parts are compared."""
    norms = np.linalg.norm(vectors, axis=1)
    close = (vectors @ vectors.T) / (norms[:, None] * norms[None, :]) >= similarity
    np.fill_diagonal(close, False)
    return close & (part[:, None] != part[None, :]) if mixed else close


def near_duplicates(vectors: DataFrame, similarity: float = 0.98, trees: int = 6) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors`` (``vec_id``,
    ``embedding``, ``label``).

    Vectors of one label are linked if their cosine, in double precision, is at least
    ``similarity``.  ``component_id`` is the smallest ``vec_id`` reachable by links, ``n_links`` the
    number of vectors linked directly, and ``kept`` marks one vector of each component.

    Random projection trees with overlapping halves bring close vectors into common leaves;
    every link is verified there, and the links of all trees are united.  Links are
    then counted within the components, in blocks, so pairs are never listed.  Every
    vector is indexed; only the trees' thresholds come from a sample (``SAMPLE_ROWS``).

    Null vectors or labels, zero vectors and vectors with null or non-finite components are
    linked with nothing, as are vectors of different lengths.  Rows that repeat a ``vec_id``, or have
    none, are vectors of their own.  Other columns are ignored.
    """
    ready_workers(vectors.sparkSession)
    numbered = materialize(vectors.select("vec_id", "label", "embedding", F.monotonically_increasing_id().alias("row")))
    usable = (numbered.where(F.col("label").isNotNull() & _usable(F.col("embedding")))
              .select("row", "label", F.size("embedding").alias("dims"), "embedding"))
    rows, dims = usable.agg(F.count("*"), F.coalesce(F.max("dims"), F.lit(1))).first()
    share = min(1.0, SAMPLE_ROWS / max(rows, 1))
    sample = usable.where(F.pmod(F.xxhash64("row"), F.lit(1 << 30)) < share * (1 << 30)).limit(2 * SAMPLE_ROWS)
    known = np.array([np.pad(np.asarray(r[0], dtype=np.float64), (0, dims - len(r[0]))) for r in
                      sorted(sample.select("embedding").collect())]).reshape(-1, dims)
    forest = fit_forest(known / np.maximum(np.linalg.norm(known, axis=1, keepdims=True), 1e-300), rows, similarity, trees)

    def planted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = _matrix(batch.column(3), dims)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            for number, storeys in enumerate(forest):
                at, leaf = np.arange(len(unit)), np.full(len(unit), number, dtype=np.int64)
                for tree in storeys:
                    reached, node = tree.leaves(unit[at])
                    at, leaf = at[reached], leaf[reached] * 1_000_003 + node + 1
                taken = batch.take(pa.array(at))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(leaf)], names=[*batch.schema.names, "leaf"])

    kind = dict(usable.dtypes)
    base = f"row long, label {kind['label']}, dims int, embedding {kind['embedding']}"
    leaves = usable.mapInArrow(planted, f"{base}, leaf long")

    def blocks(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for table, block in whole_blocks(batches, [*keys, "block"], BLOCK_ROWS):
            ids, part, mixed = (table[c].to_numpy() for c in ("row", "part", "mixed"))
            data = _matrix(table["embedding"].combine_chunks(), dims)
            starts = np.flatnonzero(np.diff(block, prepend=-1))
            for a, b in zip(starts, [*starts[1:], len(ids)]):
                yield ids[a:b], _linked(data[a:b], part[a:b], bool(mixed[a]), similarity)

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, close in blocks(batches, ["label", "dims", "leaf"]):
            root = local_roots(len(ids), *np.nonzero(np.triu(close)))
            linked = np.flatnonzero(root != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], names=["a", "b"])

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, close in blocks(batches, ["component"]):
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(close.sum(axis=1))], names=["row", "n"])

    groups = materialize(connected_components(
        in_blocks(leaves, ["label", "dims", "leaf"], "row", BLOCK_ROWS).mapInArrow(links, "a long, b long")))
    members = usable.join(groups, usable["row"] == groups["node"]).select("row", "component", "embedding")
    counted = (in_blocks(members, ["component"], "row", BLOCK_ROWS).mapInArrow(counts, "row long, n long")
               .groupBy("row").agg(F.sum("n").alias("n_links")))
    ids = numbered.select("row", "vec_id")
    named = (groups.join(ids, groups["node"] == ids["row"]).groupBy("component").agg(F.min("vec_id").alias("component_id")))
    found = groups.join(named, "component").select(F.col("node").alias("row"), "component_id").join(counted, "row", "left")
    return (ids.join(found, "row", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
