"""Streaming sources of archive lines: text archives as files arrive, or line tables
stored as Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.schemas import MESSAGE_LINE

# A backlog is worked off in batches of this many files (of up to 10,000 lines each).
FILES_PER_BATCH = 1000


def file_glob(path: str) -> str:
    """A pattern matching exactly one file path (file streams read folders or patterns)."""
    head, name = os.path.split(path.rstrip("/"))
    return f"{head}/{name[:-1]}[{name[-1]}]" if name else path


def line_table_stream(spark: SparkSession, path: str, max_files_per_trigger: int = FILES_PER_BATCH,
                      single_file: bool = False) -> DataFrame:
    """A stream of ``(file_name, value)`` rows from Parquet line tables under ``path``.

    Each new Parquet file under the folder is picked up once.  ``single_file`` streams
    one stored table file.
    """
    reader = spark.readStream.schema(MESSAGE_LINE).option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(file_glob(path) if single_file else path)


def archive_text_stream(spark: SparkSession, path: str, glob: str = "*.tweets*",
                        max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """A stream of ``(file_name, value)`` lines of archive files arriving under ``path``.

    ``file_name`` is the file's path relative to ``path`` (collector folder and name).
    Files are taken in the order they arrive; each is read once.
    """
    root = path.rstrip("/")
    reader = (spark.readStream.format("text").option("pathGlobFilter", glob)
              .option("recursiveFileLookup", "true").option("lineSep", "\n")
              .option("maxFilesPerTrigger", max_files_per_trigger))
    lines = reader.load(root)
    last = root.rsplit("/", 1)[-1]
    name = F.regexp_extract(F.col("_metadata.file_path"), r".*/\Q" + last + r"\E/(.*)$", 1)
    return lines.select(name.alias("file_name"), "value")
