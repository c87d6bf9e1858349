"""Input tables: the raw archive, the ad feed and the dimension tables, stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Session setting: number of tasks that work on a scanned archive (unset: one for each split).
SCAN_PARTITIONS_CONF = "adpulse.scan.partitions"

INPUT_TABLES = (
    "message_lines",
    "ad_airings",
    "bot_scores",
    "gazetteer",
    "market_master",
    "market_crosswalk",
    "sentiment_lexicon",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table; Parquet keeps column pruning and filter pushdown at the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of a scan to as many tasks as the session asks for, if it does.

    A small file with one row group is read by one task, and the per-line work on the
    archive (JSON parsing, regular expressions, tokenising) then runs serially.  Sessions
    over such files can set ``adpulse.scan.partitions``.  Rows are dealt by a hash of their
    position in the scan, which spreads even many identical lines evenly and is the same on
    a retry.  Large inputs arrive in many splits and need no setting.
    """
    tasks = df.sparkSession.conf.get(SCAN_PARTITIONS_CONF, None)
    if not tasks:
        return df
    return df.repartition(int(tasks), F.monotonically_increasing_id()).select(*df.columns)


class Inputs:
    """The input tables of one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir.rstrip("/")

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_TABLES:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return table_path(self.tables_dir, name)
