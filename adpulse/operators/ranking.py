"""Ranking helpers: rank rows within groups, and exact top-k per group that stays
parallel when one group holds very many rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ranked(df: DataFrame, partition: list[str], order: list, top: int) -> DataFrame:
    """Rows ranked 1..``top`` (``rank``) within each ``partition`` group in ``order``."""
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)


def top_k(df: DataFrame, partition: list[str], order: list, top: int, salt_by: list[str],
          salts: int = 64) -> DataFrame:
    """The first ``top`` rows of each partition group in a total ``order``, with ``rank``.

    A group can hold very many rows (one market with most of the accounts), so ranking
    it in one window would put them all in one task.  Rows are first ranked within
    ``salts`` sub-groups (by a hash of ``salt_by``); only each sub-group's top rows go on
    to the final ranking, which then sees at most ``top * salts`` rows per group.  The
    result is exact: every row of the final top is within the top of its sub-group.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_by), F.lit(salts)))
    local = ranked(salted, [*partition, "_salt"], order, top).drop("rank", "_salt")
    return ranked(local, partition, order, top)
