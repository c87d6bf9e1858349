"""Shared building blocks of the jobs: the staged archive, the enriched post table and
the airing snapshot, computed from the input folder.

Parsing the archive and enriching posts are the costly steps, and most jobs read their
results.  Both are kept as stored tables, versioned by a signature of the input files
they are built from (paths, sizes and modification times, listed with the
``binaryFile`` source and folded on the executors) and a version number of their content.
A job reads the newest complete build of the current version and builds one when there is
none, because an input or the code has changed.  Each build has a folder of its own, so a
rebuild takes no file from jobs that still read the one before.
"""

from __future__ import annotations

import hashlib
import re
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adpulse.operators.airings import snapshot
from adpulse.operators.messages import STAGED_COLUMNS, archive_lines, stage_messages
from adpulse.operators.posts import enrich_posts, enrich_staged
from adpulse.schemas import POSTS, STAGED_MESSAGES
from adpulse.session import ensure_utc, output_dir
from adpulse.sources.sinks import read_back, replace_table
from adpulse.sources.files import ARCHIVE_MARKER
from adpulse.sources.tables import Inputs, spread, table_path

# The inputs each stored dataset is built from.
STAGED_INPUTS = ("message_lines",)
POST_INPUTS = ("message_lines", "gazetteer", "sentiment_lexicon")


def inputs(spark: SparkSession, tables_dir: str) -> Inputs:
    """The input tables of ``tables_dir``, with the session set to UTC."""
    ensure_utc(spark)
    return Inputs(spark, tables_dir)


# Raised whenever a change of the code changes what the stored tables hold.
TABLE_VERSION = 3


def archive(spark: SparkSession, tables_dir: str, marker: str = ARCHIVE_MARKER) -> DataFrame:
    """Lines of the message archive files, spread over the cores for the per-line work.

    The file-name filter is applied first, so it still reaches the Parquet scan.
    """
    return spread(archive_lines(inputs(spark, tables_dir).message_lines, marker))


def input_signature(spark: SparkSession, tables_dir: str, names: Sequence[str]) -> str:
    """A signature of the files behind the named input tables (their number and a
    combined hash of each file's path, size and modification time) and the table version."""
    paths = [table_path(tables_dir, n) for n in names]
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
               .select("path", "length", "modificationTime"))
    row = listing.agg(F.count("*").alias("n"),
                      F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("h")).first()
    return f"{TABLE_VERSION}:{row['n']}:{row['h']}"


def _newest_build(spark: SparkSession, version_dir: str) -> str | None:
    """Folder of the newest complete build of a version, from a file listing (no Spark job)."""
    try:
        files = spark.read.text(f"{version_dir}/ready_*").inputFiles()
    except AnalysisException:
        return None
    builds = [m.group(1) for f in files if (m := re.search(r"/ready_(\w+)/", f))]
    return f"{version_dir}/build_{max(builds)}" if builds else None


def _stored_path(spark: SparkSession, tables_dir: str, name: str, names: Sequence[str],
                 build: Callable[[], DataFrame], partition_by: Sequence[str] = (), force: bool = False) -> str:
    """Folder of the stored dataset ``name`` for the current inputs and code, built first when
    there is none (or when ``force``).

    A build is marked ready once it is complete.  Earlier builds stay as they are for jobs
    that read them; they can be deleted once none does.
    """
    ensure_utc(spark)
    version = hashlib.sha1(input_signature(spark, tables_dir, names).encode("utf-8")).hexdigest()[:16]
    version_dir = output_dir(spark, tables_dir, f"{name}/v_{version}")
    path = None if force else _newest_build(spark, version_dir)
    if path is None:
        made = f"{time.time_ns():020d}_{uuid.uuid4().hex[:8]}"
        path = f"{version_dir}/build_{made}"
        replace_table(build(), path, partition_by)
        spark.range(1).select(F.lit(made)).write.text(f"{version_dir}/ready_{made}")
    return path


def _stored(spark: SparkSession, tables_dir: str, name: str, names: Sequence[str], schema: StructType,
            build: Callable[[], DataFrame], partition_by: Sequence[str] = (), force: bool = False) -> DataFrame:
    """The rows of ``_stored_path``."""
    return read_back(spark, _stored_path(spark, tables_dir, name, names, build, partition_by, force), schema)


def staged_messages(spark: SparkSession, tables_dir: str, force: bool = False) -> DataFrame:
    """The staged archive (every message object flattened, labelled and timed), stored
    and built again only when the archive or the code changed (or when ``force``)."""
    return _stored(spark, tables_dir, "staged_messages", STAGED_INPUTS, STAGED_MESSAGES,
                   lambda: stage_messages(archive(spark, tables_dir)), force=force).select(*STAGED_COLUMNS)


def build_post_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the post table anew from the inputs, partitioned by day; it becomes the
    table the reports read."""
    return _post_table(spark, tables_dir, force=True)


def _post_table(spark: SparkSession, tables_dir: str, force: bool = False) -> DataFrame:
    return read_back(spark, post_table_path(spark, tables_dir, force), POSTS)


def post_table_path(spark: SparkSession, tables_dir: str, force: bool = False) -> str:
    """Folder of the current post table, which is built first when there is none (or when ``force``)."""
    t = inputs(spark, tables_dir)
    return _stored_path(spark, tables_dir, "posts", POST_INPUTS,
                        lambda: enrich_staged(staged_messages(spark, tables_dir), t.gazetteer, t.sentiment_lexicon),
                        ["date"], force=force)


def posts(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """The 20-column enriched post table of the archive in ``tables_dir``.

    With no options this is the stored post table, rebuilt first when its inputs have
    changed.  Options (``prefer``, ``fan_out``, ``sentinels``) select legacy variants,
    which are computed directly.
    """
    if options:
        t = inputs(spark, tables_dir)
        return enrich_posts(archive(spark, tables_dir), t.gazetteer, t.sentiment_lexicon, **options)
    return _post_table(spark, tables_dir)


def airings(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """The typed airing snapshot built from the feed and the crosswalk."""
    t = inputs(spark, tables_dir)
    return snapshot(t.ad_airings, t.market_crosswalk, **options)
