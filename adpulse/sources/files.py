"""Readers and writers for the delimited-text and line-archive formats the jobs exchange.

The archive, the ad feed, the gazetteer, the score files and the post exports are text
files.  Every reader takes an explicit schema; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Names of stream archive files contain this marker; console logs beside them do not.
ARCHIVE_MARKER = ".tweets"


def read_archive_lines(spark: SparkSession, path: str, glob: str = "*.tweets*") -> DataFrame:
    """Every line of the archive files under ``path`` whose name matches ``glob``.

    Returns ``(file_name, value)``, ``file_name`` being the file's path relative to
    ``path`` (such as ``c03/20161108003510.tweets``).
    """
    root = path.rstrip("/")
    lines = (spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", "true").option("lineSep", "\n")
             .text(root))
    return lines.select(_relative_name(F.col("_metadata.file_path"), root).alias("file_name"), "value")


def _relative_name(file_path, root: str):
    # Strip everything up to and including the root folder name; the remainder is the
    # collector folder and file name.
    last = root.rsplit("/", 1)[-1]
    return F.regexp_extract(file_path, r".*/\Q" + last + r"\E/(.*)$", 1)


def first_archive_file(lines: DataFrame, marker: str = ARCHIVE_MARKER) -> DataFrame:
    """Lines of the first archive file in code-point order of its name (bootstrap mode).

    The smallest name is found with one aggregate and the lines are kept with a
    broadcast semi join, so no file list passes through the driver.
    """
    archive = lines.where(F.col("file_name").contains(marker))
    first = archive.agg(F.min("file_name").alias("file_name"))
    return archive.join(F.broadcast(first), "file_name", "left_semi")


def read_headerless_csv(spark: SparkSession, path: str, schema: StructType, sep: str = ",",
                        encoding: str = "UTF-8", multiline: bool = False, escape: str = '"') -> DataFrame:
    """Headerless delimited text with double-quote quoting.

    Quotes inside fields are doubled, or follow ``escape`` where that is a backslash (which
    then also escapes itself).  Empty unquoted fields read as null.  ``multiline`` lets quoted
    fields hold line breaks, and then reads each file in one task.
    """
    return (spark.read.schema(schema)
            .option("header", "false").option("sep", sep).option("encoding", encoding)
            .option("quote", '"').option("escape", escape).option("charToEscapeQuoteEscaping", "\\" if escape == "\\" else "\0")
            .option("multiLine", str(multiline).lower())
            .option("mode", "PERMISSIVE")
            .csv(path))


def read_header_csv(spark: SparkSession, path: str, schema: StructType, sep: str = ",",
                    multiline: bool = False) -> DataFrame:
    """Delimited text whose first line names the columns; the header line is not a row.

    ``multiline`` lets quoted fields hold line breaks, and then reads each file in one task.
    """
    return (spark.read.schema(schema)
            .option("header", "true").option("sep", sep)
            .option("quote", '"').option("escape", '"').option("multiLine", str(multiline).lower())
            .option("mode", "PERMISSIVE")
            .csv(path))


def write_headerless_csv(df: DataFrame, path: str, sep: str = ",", encoding: str = "UTF-8",
                         mode: str = "errorifexists") -> None:
    """Headerless delimited text that reads back without splitting rows.

    Fields holding the separator, a quote, CR or LF are quoted, inner quotes doubled;
    surrounding white space is written as it is.  An existing folder at ``path`` is only
    replaced when ``mode="overwrite"`` is asked for.
    """
    (df.write.mode(mode)
     .option("header", "false").option("sep", sep).option("encoding", encoding)
     .option("quote", '"').option("escape", '"').option("quoteAll", "false")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("timestampFormat", "yyyy-MM-dd HH:mm:ss").option("dateFormat", "yyyy-MM-dd")
     .csv(path))


def write_text_list(df: DataFrame, column: str, path: str, mode: str = "errorifexists") -> None:
    """A one-column list, one value per line."""
    df.select(F.col(column).cast("string")).write.mode(mode).text(path)
