"""Groups of linked rows: connected components of a link table, and the bookkeeping that
lets tasks compare the rows of a bucket in bounded blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (columns ``a`` and ``b``, long).

    The component is the smallest node that can be reached.  Links are rewritten in
    rounds: each node hands its larger neighbours to its smallest one, then its smaller
    neighbours, until every node hangs directly under its component.  The rounds grow
    with the logarithm of the longest chain; every round is checkpointed, so a lost
    executor never replays earlier ones.  Links from a node to itself and repeated links
    change nothing, and an empty link table gives no rows.
    """
    edges = materialize(links.where(F.col("a") != F.col("b"))
                        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        larger = (both.join(lowest, "a").where((F.col("b") > F.col("a")) & (F.col("b") != F.col("low")))
                  .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where(F.col("b") != F.col("low")).select(F.col("b").alias("a"), "low")
        edges = materialize(smaller.unionByName(lowest).select("a", F.col("low").alias("b")).distinct())
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state


def in_blocks(df: DataFrame, keys: list[str], order_by: str, limit: int) -> DataFrame:
    """The rows that share ``keys`` with another row, dealt into blocks of bounded size.

    A group of up to ``limit`` rows is one block.  A larger one is cut into parts (by a
    hash of ``order_by``), and each pair of parts is a block, so every two rows of the
    group meet in a block while no task has to hold the group.  Adds ``block``, the row's
    ``part`` and whether the block is ``mixed`` (of two parts); rows are clustered by keys and
    block and sorted within the partition.
    """
    sizes = (df.groupBy(*keys).agg(F.count("*").alias("rows")).where(F.col("rows") > 1)
             .select(*keys, F.ceil(F.col("rows") / F.lit(limit)).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64(order_by), F.col("parts")).cast("int")
    dealt = (df.join(sizes, keys).withColumn("part", part)
             .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
             .withColumn("block", F.least("part", "other") * F.col("parts") + F.greatest("part", "other"))
             .withColumn("mixed", F.col("part") != F.col("other")).drop("parts", "other"))
    return dealt.repartition(*keys, "block").sortWithinPartitions(*keys, "block")


def whole_blocks(batches: Iterator[pa.RecordBatch], keys: list[str], least: int = 20_000) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of about ``least`` rows that never end inside a block, with each row's block
    number, from batches sorted by ``keys`` (which are never null)."""
    held: list[pa.Table] = []
    rows = 0

    def numbered(table: pa.Table) -> np.ndarray:
        changed = np.zeros(max(table.num_rows - 1, 0), dtype=bool)
        for key in keys:
            column = table[key].to_numpy()
            changed |= column[1:] != column[:-1]
        return np.concatenate([[0], np.cumsum(changed)]) if table.num_rows else np.zeros(0, dtype=np.int64)

    for batch in batches:
        held.append(pa.Table.from_batches([batch]))
        rows += batch.num_rows
        if rows < least:
            continue
        table = pa.concat_tables(held)
        number = numbered(table)
        last = int(np.searchsorted(number, number[-1]))
        if last:
            yield table.slice(0, last), number[:last]
        held = [table.slice(last)]
        rows = held[0].num_rows
    if held:
        table = pa.concat_tables(held)
        if table.num_rows:
            yield table, numbered(table)


def local_roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For rows 0 to ``count`` - 1 linked by the pairs ``a``, ``b``: the smallest row of each
    row's group."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[a], root[b])
        after = root.copy()
        np.minimum.at(after, root[a], low)
        np.minimum.at(after, root[b], low)
        np.minimum.at(after, a, low)
        np.minimum.at(after, b, low)
        after = after[after]
        if np.array_equal(after, root):
            return root
        root = after
