"""Bounded samples of labelled rows, for fitting classifiers on the driver."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, label: str, key: str, per_label: int, columns: list[str]) -> list:
    """About ``per_label`` rows of each label (never more than twice as many for all labels
    together), chosen by a hash of ``key``, so that the same rows come back every time."""
    counts = {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    if not counts:
        return []
    share = F.pmod(F.xxhash64(key), F.lit(1 << 30)) / float(1 << 30)
    chosen = reduce(Column.__or__, ((F.col(label) == F.lit(v)) & (share < per_label / n) for v, n in counts.items()))
    picked = rows.where(chosen).select(*columns).limit(2 * per_label * len(counts)).collect()
    return sorted(picked, key=lambda r: str(tuple(r)))
