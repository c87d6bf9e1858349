"""Every version of each airing across nightly reloads of the ad feed.

What is stored is a log of changes, one partition a night: the versions that the night's
snapshot is the first to hold, and those it no longer holds.  A load compares the snapshot with
the log and writes its own night alone, so earlier nights are never rewritten, and a load
that was cut off is put right by running it again.
"""

from __future__ import annotations

import re
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, DateType, StructField, StructType

from adpulse.schemas import AIRING_FEED, FEED_COLUMNS

# ``change``: 1 for a version that begins on ``day``, -1 for one that was last held on ``day``.
CHANGES = StructType([*AIRING_FEED, StructField("change", ByteType()), StructField("day", DateType())])


def _log(spark: SparkSession, path: str) -> DataFrame:
    """All changes, each with the ``night`` whose load found it."""
    return spark.read.schema(StructType([*CHANGES, StructField("night", DateType())])).parquet(path)


def loaded_nights(spark: SparkSession, path: str) -> list[date]:
    """The nights that the log at ``path`` holds, in order, from a file listing (no Spark job)."""
    try:
        files = _log(spark, path).inputFiles()
    except AnalysisException:
        return []
    return sorted({date.fromisoformat(m.group(1)) for f in files if (m := re.search(r"/night=([\d-]+)/", f))})


def load_snapshot(feed: DataFrame, night: date, path: str) -> None:
    """Add the feed as delivered on ``night`` to the log at ``path``.

    Nights are loaded in order.  The latest one can be loaded again: equal rows change
    nothing, and corrected rows take the place of the earlier ones.  Equal rows of a snapshot
    count once; null and empty text differ.  Versions are compared in one aggregation, in
    which repeated rows are merged before the shuffle.
    """
    spark = feed.sparkSession
    nights = loaded_nights(spark, path)
    if nights and night < nights[-1]:
        raise ValueError(f"{night} is older than the latest loaded night, {nights[-1]}")
    earlier = [n for n in nights if n < night]
    rows = feed.select(*FEED_COLUMNS, F.lit(0).alias("held"), F.lit(1).alias("delivered"))
    if earlier:
        known = _log(spark, path).where(F.col("night") < F.lit(night))
        rows = rows.unionByName(known.select(*FEED_COLUMNS, F.col("change").cast("int").alias("held"), F.lit(0).alias("delivered")))
    compared = rows.groupBy(*FEED_COLUMNS).agg(F.sum("held").alias("held"), F.max("delivered").alias("delivered"))
    begins = F.col("delivered") == 1
    last_held = F.lit(earlier[-1] if earlier else None).cast("date")
    changes = compared.where(F.col("held") != F.col("delivered")).select(
        *FEED_COLUMNS, F.when(begins, 1).otherwise(-1).cast("byte").alias("change"),
        F.when(begins, F.lit(night)).otherwise(last_held).alias("day"))
    changes.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{path}/night={night}")


def feed_history(spark: SparkSession, path: str) -> DataFrame:
    """One row for each version and unbroken run of nights: ``valid_from`` its first night and
    ``valid_to`` its last, null while the latest snapshot holds it.

    A version has at most two changes a night, so the lists built here stay short.
    """
    def days(change: int):
        return F.sort_array(F.collect_list(F.when(F.col("change") == change, F.col("day"))))

    return (_log(spark, path).groupBy(*FEED_COLUMNS).agg(days(1).alias("valid_from"), days(-1).alias("valid_to"))
            .select(*FEED_COLUMNS, F.inline(F.arrays_zip("valid_from", "valid_to"))))


def feed_on(spark: SparkSession, path: str, night: date) -> DataFrame:
    """The distinct feed rows as they stood on ``night``: those of the latest snapshot up to then."""
    return (_log(spark, path).where(F.col("night") <= F.lit(night)).groupBy(*FEED_COLUMNS)
            .agg(F.sum("change").alias("held")).where(F.col("held") == 1).select(*FEED_COLUMNS))
