"""Headerless CSV in which every field is quoted and a backslash escapes quotes and backslashes.

Line breaks stand inside fields as they are, so where a record ends depends on all quotes
before it.  Files are still read in parallel: the quotes of each split are counted first,
which tells the splits that begin inside a field.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.session import share_package

ESCAPED_PAIR = r"(?s)\\."
FIELD = re.compile(r'"((?:[^"\\]|\\.)*)"', re.DOTALL)
ESCAPE = re.compile(r"\\(.)", re.DOTALL)
RECORDS = "file string, split long, part int, closes boolean, record string"


def record_fields(record: str) -> list[str]:
    """The fields of a record: a backslash goes, and the character after it stays as it is."""
    return [ESCAPE.sub(r"\1", field) if "\\" in field else field for field in FIELD.findall(record)]


def write_escaped_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the text columns of ``df``; a null is written like an empty text."""
    fields = [F.concat(F.lit('"'), F.regexp_replace(F.coalesce(F.col(c), F.lit("")), r'(["\\])', r"\\$1"), F.lit('"')) for c in df.columns]
    df.select(F.concat_ws(",", *fields).alias("value")).write.mode(mode).text(path)


def _open_quotes(line: str) -> int:
    return ESCAPE.sub("", line).count('"') & 1 if '"' in line else 0


def _records(lines: DataFrame, inside: set[tuple[str, int]]) -> DataFrame:
    """Whole records, and numbered parts of those that a split's border cuts.

    ``inside`` names the splits that begin inside a field.  Lines of a split come in order.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        here, held, cut, quoted = None, [], False, False
        for frame in frames:
            out = []
            for file, split, line in zip(frame["file"], frame["split"], frame["value"]):
                if (file, split) != here:
                    if held:
                        out.append((*here, 0 if cut else 1, False, "\n".join(held)))
                    here, held, cut = (file, split), [], (file, split) in inside
                    quoted = cut
                held.append(line)
                quoted ^= bool(_open_quotes(line))
                if not quoted:
                    out.append((file, split, 0 if cut else None, True, "\n".join(held)))
                    held, cut = [], False
            yield pd.DataFrame(out, columns=["file", "split", "part", "closes", "record"]).astype({"part": "Int32"})
        if held:
            yield pd.DataFrame([(*here, 0 if cut else 1, False, "\n".join(held))], columns=["file", "split", "part", "closes", "record"])

    return lines.mapInPandas(run, RECORDS)


def read_escaped_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """The records of the files at ``path`` as text ``columns``.

    Missing fields at a record's end are null and surplus ones are dropped; a blank line outside
    quotes is no record.
    """
    share_package(spark)
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), "value")
    quotes = F.regexp_count(F.regexp_replace("value", ESCAPED_PAIR, ""), F.lit('"'))
    counts = lines.groupBy("file", "split").agg(F.sum(quotes).alias("quotes"))
    earlier = F.sum("quotes").over(Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1))
    # Of the few facts of each split, only the borders that cut a field reach the driver.
    inside = {(r["file"], r["split"]) for r in counts.withColumn("earlier", earlier).where("earlier % 2 = 1").collect()}
    found = _records(lines, inside)
    whole = found.where(F.col("part").isNull()).select("record")
    if inside:
        parts = found.where(F.col("part").isNotNull())
        in_file = Window.partitionBy("file").orderBy("split", "part")
        number = F.coalesce(F.sum(F.col("closes").cast("int")).over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        joined = (parts.withColumn("number", number).groupBy("file", "number")
                  .agg(F.array_sort(F.collect_list(F.struct("split", "part", "record"))).alias("parts")))
        whole = whole.unionByName(joined.select(F.array_join("parts.record", "\n").alias("record")))

    @F.pandas_udf("array<string>")
    def fields(records: pd.Series) -> pd.Series:
        return records.map(record_fields)

    return (whole.where(F.col("record") != "").select(fields("record").alias("fields"))
            .select(*[F.get("fields", F.lit(i)).alias(c) for i, c in enumerate(columns)]))
