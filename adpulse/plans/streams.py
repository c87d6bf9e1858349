"""Streaming jobs run over the stored archive table: each reads the line table as a file
stream, processes everything available (``availableNow``), and returns the stored result.

Each output and its stream checkpoint (the progress record) live side by side under
the warehouse, keyed by the input folder, so running a job again resumes from its
checkpoint and adds nothing for files already processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.plans.common import inputs
from adpulse.session import output_dir
from adpulse.sources.tables import table_path
from adpulse.streaming import jobs
from adpulse.streaming.sources import line_table_stream


def _target(spark: SparkSession, tables_dir: str, name: str) -> str:
    """The stream's output folder, which stays the same when the code changes."""
    return output_dir(spark, tables_dir, name)


def _checkpoint(spark: SparkSession, tables_dir: str, name: str) -> str:
    """The stream's progress record, kept beside its output so the two move together."""
    return f"{_target(spark, tables_dir, name)}_progress"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_table_stream(spark, table_path(tables_dir, "message_lines"), single_file=True)


def post_enrich_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich archive files as they arrive, each once, and return the post table."""
    t = inputs(spark, tables_dir)
    target = _target(spark, tables_dir, "posts_by_batch")
    jobs.enrich_incrementally(_lines(spark, tables_dir), t.gazetteer, t.sentiment_lexicon, target,
                              _checkpoint(spark, tables_dir, "posts_by_batch"))
    return jobs.read_incremental_posts(spark, target)


def stream_track_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep English messages mentioning a tracked term, from the line stream."""
    inputs(spark, tables_dir)
    target = _target(spark, tables_dir, "tracked_messages")
    jobs.filter_tracked(_lines(spark, tables_dir), target, _checkpoint(spark, tables_dir, "tracked_messages"))
    return spark.read.parquet(target).select("file_name", "value")


def stream_track_archive(spark: SparkSession, tables_dir: str, max_records: int = 10_000) -> DataFrame:
    """Archive control notices and tracked messages in files of at most ``max_records`` lines."""
    inputs(spark, tables_dir)
    target = _target(spark, tables_dir, "capture_archive")
    jobs.archive_tracked(_lines(spark, tables_dir), target, _checkpoint(spark, tables_dir, "capture_archive"),
                         max_records)
    return spark.read.option("lineSep", "\n").text(target).select("value")


def stream_mention_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running posts and mean polarity per contender and five-minute window."""
    t = inputs(spark, tables_dir)
    target = _target(spark, tables_dir, "mentions_by_batch")
    jobs.merge_mention_counts(_lines(spark, tables_dir), t.gazetteer, t.sentiment_lexicon, target,
                              _checkpoint(spark, tables_dir, "mentions_by_batch"))
    return jobs.read_mention_counts(spark, target)


def post_rollup_incremental_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the post rollup current by merging each batch's groups into the stored table."""
    t = inputs(spark, tables_dir)
    target = _target(spark, tables_dir, "post_rollup_by_batch")
    jobs.merge_post_rollup(_lines(spark, tables_dir), t.gazetteer, t.sentiment_lexicon, t.bot_scores, target,
                           _checkpoint(spark, tables_dir, "post_rollup_by_batch"))
    return jobs.read_merged_rollup(spark, target)
