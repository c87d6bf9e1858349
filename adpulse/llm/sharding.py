"""Shards along a Hilbert curve through the documents' metadata, for file pruning."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.storing import stored
from adpulse.llm.workers import ready_workers
from adpulse.session import materialize

CELL_BITS = 5


@lru_cache
def curve_steps(dims: int) -> tuple[np.ndarray, np.ndarray]:
    """How the curve runs through a cube's corners: for each orientation (entry corner and
    axis) and corner, the corner's place on the curve and the orientation inside it."""
    corners = 1 << dims
    mask = corners - 1
    turn = lambda x, by: ((x << by % dims) | (x >> (dims - by % dims))) & mask
    place = np.zeros((corners * dims, corners), dtype=np.int64)
    inside = np.zeros_like(place)
    for entry in range(corners):
        for axis in range(dims):
            for at in range(corners):
                corner = turn(at ^ (at >> 1), axis + 1) ^ entry  # the at-th corner in Gray order
                even = max(at - 1, 0) & ~1
                start = entry ^ turn(even ^ (even >> 1), axis + 1)
                odd = at if at & 1 else at - 1
                ones = 0 if at == 0 else ((odd ^ (odd + 1)) >> 1).bit_length()  # trailing ones
                state = entry * dims + axis
                place[state, corner] = at
                inside[state, corner] = start * dims + (axis + ones + 1) % dims
    return place, inside


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``cells`` (one column per dimension,
    values below ``2 ** bits``).  Neighbours on the curve are neighbours in space."""
    dims = cells.shape[1]
    place, inside = curve_steps(dims)
    index = np.zeros(len(cells), dtype=np.int64)
    state = np.zeros(len(cells), dtype=np.int64)
    for bit in range(bits - 1, -1, -1):
        corner = (((cells >> bit) & 1) << np.arange(dims)).sum(axis=1)
        index = (index << dims) | place[state, corner]
        state = inside[state, corner]
    return index


def _text_cell(rows: DataFrame, column: str) -> Column:
    """The cell of a text among cells that hold about equally many rows.

    The distinct texts are sorted whole and their row counts summed up; the texts at which
    the sum passes a cell's share are the cuts.  Only these reach the driver.
    """
    counts = (rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"))
              .agg(F.count("*").alias("rows")).orderBy("value"))
    ordered = materialize(counts).withColumn("part", F.spark_partition_id())
    total, starts = 0, []
    for part, n in ordered.groupBy("part").agg(F.sum("rows")).orderBy("part").collect():  # one row per partition
        starts.append((part, total))
        total += n
    until = F.col("start") + F.sum("rows").over(Window.partitionBy("part").orderBy("value"))
    share = lambda at: F.expr(f"({at}) * {2 ** CELL_BITS} div {max(total, 1)}")
    cuts = (ordered.join(rows.sparkSession.createDataFrame(starts, "part int, start long"), "part").withColumn("until", until)
            .select("value", (share("until") - share("until - rows")).alias("passed")).where("passed > 0").collect())
    return sum((F.when(F.col(column) > F.lit(value), passed).otherwise(0) for value, passed in cuts),
               F.when(F.col(column).isNotNull(), 0))


def hilbert_order(rows: DataFrame, dims: list[str]) -> DataFrame:
    """``rows`` with ``curve``, their position on a Hilbert curve through ``dims``.

    Each dimension (number or text) is cut into 32 cells at its quantiles over all
    rows, so that cells hold about equally many rows; nulls are in the lowest cell.
    """
    kinds = dict(rows.dtypes)
    values = [_text_cell(rows, d) if kinds[d] == "string" else F.col(d).cast("double") for d in dims]
    cuts = [i / 2 ** CELL_BITS for i in range(1, 2 ** CELL_BITS)]
    bounds = rows.agg(*[F.percentile_approx(v, cuts, 10_000) for v in values]).first()
    bounds = [np.asarray(b if b is not None else [], dtype=np.float64) for b in bounds]

    @F.pandas_udf("long")
    def curve(*columns: pd.Series) -> pd.Series:
        cells = np.zeros((len(columns[0]), len(columns)), dtype=np.int64)
        for i, column in enumerate(columns):
            numbers = column.astype("float64").fillna(-np.inf).to_numpy()
            cells[:, i] = np.searchsorted(bounds[i], numbers, side="left")
        return pd.Series(hilbert_index(cells, CELL_BITS))

    ready_workers(rows.sparkSession)
    return rows.withColumn("curve", curve(*values))


def shard_layout(docs: DataFrame, shards: int, dims: tuple[str, ...] = ("source", "lang", "size"),
                 passed_on: tuple[str, ...] = ()) -> DataFrame:
    """Shard and slot of every document, along a Hilbert curve through ``dims``:
    ``(doc_id, size, text_crc32, shard, slot)``, then the columns of ``docs`` named in ``passed_on``.

    The curve is cut into ``shards`` runs whose row counts differ by at most one; slots
    number a shard's rows from 0 in curve order.  Rows alike in all dimensions are close
    on the curve, so each shard covers a narrow range of every dimension and a filter on
    any of them skips most files.  ``size`` is the text's UTF-8 bytes plus 8 (a null text
    has none); ``dims`` may name it or columns of ``docs``.

    Only metadata is sorted, never texts, and rows are numbered from the row counts of the
    sorted partitions.  Ties are ordered by ``doc_id``, so that layouts repeat; rows
    that repeat a ``doc_id`` each get a slot.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    size = (F.octet_length(text) + 8).cast("long").alias("size")
    crc = F.crc32(text.cast("binary")).alias("text_crc32")
    meta = materialize(docs.select("doc_id", size, crc, *[d for d in dims if d != "size"],
                                   *[F.col(c).alias(f"passed_{c}") for c in passed_on]))
    ordered = materialize(hilbert_order(meta, list(dims)).drop(*[d for d in dims if d != "size"])
                          .orderBy("curve", "doc_id", "text_crc32"))
    numbered = ordered.withColumn("part", F.spark_partition_id()).withColumn(
        "at", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
    counts = numbered.groupBy("part").agg(F.count("*").alias("rows")).orderBy("part").collect()
    total, starts = 0, []
    for part, rows in counts:  # one row per partition
        starts.append((part, total))
        total += rows
    starts = docs.sparkSession.createDataFrame(starts, "part int, start long")
    place = numbered.join(starts, "part").withColumn("at", F.col("at") + F.col("start"))
    shard = F.expr(f"at * {shards} div {max(total, 1)}")
    return (place.withColumn("shard", shard.cast("int"))
            .select("doc_id", "size", "text_crc32", "shard",
                    F.expr(f"at - (shard * {total}L + {shards - 1}) div {shards}").alias("slot"),
                    *[F.col(f"passed_{c}").alias(c) for c in passed_on]))


def write_shards(docs: DataFrame, path: str, shards: int, dims: tuple[str, ...] = ("source", "lang", "size")) -> None:
    """Write whole documents as one folder per shard of ``shard_layout``; each file holds a run of
    the shard's slots.

    Every row is written once, also if its ``doc_id`` is null or repeated: rows are numbered in a
    stored copy, so that layout and documents meet by number.  A column named ``shard`` is
    replaced.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("doc")))
    facts = [F.col("doc")[c].alias(c) for c in dict.fromkeys(["doc_id", "text", *dims]) if c != "size"]
    layout = shard_layout(rows.select(*facts, F.col("number").alias("stored_row")), shards, dims, passed_on=("stored_row",))
    columns = [F.col("doc")[c].alias(c) for c in docs.columns if c != "shard"]
    (rows.join(layout.select(F.col("stored_row").alias("number"), "shard", "slot"), "number")
     .repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").select(*columns, "shard")
     .write.partitionBy("shard").parquet(path))
