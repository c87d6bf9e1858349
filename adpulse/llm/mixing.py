"""Mixing sources to target weights with hash thresholds."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
HASH_BITS = 60
BROADCAST_SOURCES = 1_000_000  # tables with a row for each of more sources are joined as the planner sees fit


def word_count(text: Column) -> Column:
    """Words (runs without ASCII white space) of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycling_weights(sources: Sequence[str | None], weights: Sequence[float] = (1, 2, 3)) -> dict[str | None, float]:
    """Weights dealt to the sources in order, starting again after the last weight."""
    return {s: weights[i % len(weights)] for i, s in enumerate(sources)}


def shares(sizes: Mapping[str | None, int], weights: Mapping[str | None, float], most: float) -> dict[str | None, float]:
    """Target size of each source: the total of all sizes shared out by weight, where no
    source gets more than ``most`` times its own size and what it cannot take is shared
    among the others by weight, until none is above."""
    capped: dict[str | None, float] = {}
    while True:
        open_sources = [s for s in sizes if s not in capped]
        rest = sum(sizes.values()) - sum(capped.values())
        weight = sum(weights[s] for s in open_sources)
        targets = {s: rest * weights[s] / weight if weight else 0.0 for s in open_sources}
        above = {s: float(most * sizes[s]) for s in open_sources if targets[s] > most * sizes[s]}
        if not above:
            return capped | targets
        capped |= above


def _of_sources(rows: DataFrame, facts: list[tuple], columns: str) -> DataFrame:
    """``rows`` whose source is in ``facts`` (``name`` and further ``columns`` of each source)."""
    table = rows.sparkSession.createDataFrame(facts, f"name string, {columns}")
    if len(facts) <= BROADCAST_SOURCES:
        table = F.broadcast(table)
    return rows.join(table, F.col("source").eqNullSafe(F.col("name")))


def mix(docs: DataFrame, weigh: Callable[[Sequence[str | None]], Mapping[str | None, float]] = cycling_weights,
        most: int = 3, digit_bits: int = 10) -> DataFrame:
    """How often a mixture takes each document: ``(doc_id, source, size, source_size, target,
    times, taken)``.

    ``weigh`` gives each source's weight, from the source names in order (null last).
    The mixture is as large as all documents together; ``shares`` sets each source's
    target.  A source whose target is above its size is taken whole as often as it fits,
    and the rest of the target is met by the documents whose hash lies below the source's
    threshold: sizes are summed by source and hash range, the range in which the running
    sum passes the budget is refined until it holds one document, and everything else is
    decided by its range.  Nothing is sorted, and a smaller budget always takes a subset
    of what a larger one takes.  The one document at the threshold is taken if that comes
    nearer to the target.

    Results are the same on every run.  Null texts have size 0, a null source is a source
    of its own, rows that repeat a ``doc_id`` are taken alike, and other columns are
    ignored.  Only one row for each source (the mixture's own setting) reaches the driver.
    """
    sized = materialize(docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"),
        F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - HASH_BITS).alias("hash")))
    sizes = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size"))
             .orderBy(F.col("source").asc_nulls_last()).collect()}
    targets = shares(sizes, weigh(list(sizes)), most)
    # Whole passes over each source, and the budget left for a partial one.
    passes = {s: min(most, int(targets[s] // sizes[s])) if sizes[s] else 0 for s in sizes}
    budget = {s: targets[s] - passes[s] * sizes[s] for s in sizes}
    below = dict.fromkeys(sizes, 0)  # hashes under this are taken in the partial pass
    unsettled = {s for s in sizes if budget[s] > 0}
    shift = HASH_BITS
    while unsettled and shift > 0:
        width, shift = shift, shift - digit_bits
        left = [(s, below[s] >> width, float(budget[s])) for s in unsettled]
        ranges = (_of_sources(sized, left, "open long, budget double").where(F.shiftright("hash", width) == F.col("open"))
                  .groupBy("source", "budget", F.shiftright("hash", shift).alias("range"))
                  .agg(F.sum("size").alias("size"), F.count("*").alias("rows")))
        running = F.sum("size").over(Window.partitionBy("source").orderBy("range"))
        crossed = (ranges.withColumn("until", running).where(F.col("until") > F.col("budget"))
                   .groupBy("source").agg(F.min(F.struct("range", "until", "size", "rows")).alias("at")))
        for source, at in crossed.collect():
            budget[source] -= at["until"] - at["size"]
            below[source] = at["range"] << shift
            if at["rows"] == 1 or shift <= 0:
                below[source] += (1 << shift) if budget[source] * 2 > at["size"] else 0
                unsettled.discard(source)
    plan = [(s, sizes[s], float(targets[s]), passes[s], below[s]) for s in sizes]
    times = F.col("passes") + (F.col("hash") < F.col("below")).cast("int")
    return (_of_sources(sized, plan, "source_size long, target double, passes int, below long")
            .select("doc_id", "source", "size", "source_size", "target", times.alias("times"),
                    (F.col("size") * times).alias("taken")))

