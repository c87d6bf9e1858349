"""Writing result tables and reading them back.

Tables are Parquet folders.  A rebuild replaces a table whole; loads append.  Reading the written table back gives callers a short lineage and the stored
result rather than a recomputation.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


# Tables without partitions of their own lie in one partition of this column.
WHOLE = "whole_table"


def _files(spark: SparkSession, path: str, schema: StructType) -> set[str]:
    """The data files at ``path``, from a listing alone; none if there is no table."""
    try:
        return set(spark.read.schema(schema).parquet(path).inputFiles())
    except AnalysisException:
        return set()


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Put ``df`` in the place of the table at ``path``; returns the stored rows.

    New files are written aside and only take the place of the old ones when all are
    complete, so a write that fails leaves the old table as it was.  Afterwards, partitions
    that the new rows do not have are emptied.  Nothing else of the old table remains, and
    ``path`` stays the same, so views over it stay right.  A table has one writer at a time.

    Rows are first rebalanced on the partition columns, so each task writes few partitions
    (few, larger files) while adaptive execution still splits a partition that holds many rows.
    """
    spark, schema = df.sparkSession, df.schema
    before = _files(spark, path, schema)
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    else:
        df, partition_by = df.withColumn(WHOLE, F.lit(1)), [WHOLE]
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)
    rest = [f for f in schema if f.name not in partition_by]
    after = _files(spark, path, schema)
    left = {unquote(file.rsplit("/", 1)[0]) for file in before & after}
    if not after:  # no rows, so no partition was written
        left = {"/".join([path, *(f"{c}=1" if c == WHOLE else f"{c}=__HIVE_DEFAULT_PARTITION__" for c in partition_by)])}
    for folder in left:
        spark.createDataFrame([], StructType(rest)).write.mode("overwrite").parquet(folder)
    return read_back(spark, path, schema)


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append ``df`` to the table at ``path``."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def read_back(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a written table with its schema, restoring the column order and the types of
    partition columns (which are stored in folder names and come last on disk)."""
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def publish(spark: SparkSession, name: str, path: str, schema: StructType) -> None:
    """Let the table stored at ``path`` be opened as ``name``.

    The name is a view in the session's catalog, so it moves to another folder in one step
    and no file is touched.  A table that already has this name is left alone and raises an error.
    """
    columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM parquet.`{path}`")
