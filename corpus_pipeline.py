"""From raw documents to tokens: quality, repeated lines, near-duplicates, mixture, encoding.

``STAGES`` lists the stages in order.  Each takes the documents that the one before kept and
returns the documents it keeps, with the same columns; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import bpe, lines, mixing, quality, simhash
from adpulse.llm.jobs import vocabulary
from adpulse.llm.storing import stored_for_now
from adpulse.session import ScratchFolder


def _row_key() -> Column:
    """Tells rows apart that share a ``doc_id`` or have none."""
    return F.xxhash64("doc_id", "text").alias("row_key")


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    judged = quality.judge(docs.select("doc_id", "text", _row_key()), labels, passed_on=["row_key"])
    kept = judged.where("kept").select("row_key").distinct()
    rows = docs.select(F.struct("*").alias("doc"), _row_key())
    return rows.join(kept, "row_key", "left_semi").select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that earlier ones have.

    A document that loses lines goes altogether if it is left with fewer words than the quality
    rules ask for, so a near copy leaves no fragment.  ``n_chars`` follows the shorter text.
    """
    cleaned = lines.dedup_lines(docs)
    shorter = F.col("removed_lines") > 0
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn("n_chars", F.when(shorter, length).otherwise(F.col("n_chars")))
    return cleaned.where(~shorter | (mixing.word_count(F.col("text")) >= quality.MIN_WORDS)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row (the smallest ``doc_id``, null last) of each group of near-duplicates."""
    groups = (simhash.near_duplicates(docs.select(_row_key().alias("doc_id"), "text"), words=3, distance=3)
              .select(F.col("doc_id").alias("row_key"), "component_id").distinct())
    ids = docs.select("doc_id", _row_key()).distinct()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))
    kept = groups.join(ids, "row_key").groupBy("component_id").agg(first.alias("first")).select("first.row_key")
    # Rows that repeat both id and text have one key, and one of them stays.
    rows = docs.select(F.struct("*").alias("doc"), _row_key()).groupBy("row_key").agg(F.min("doc").alias("doc"))
    return rows.join(kept, "row_key", "left_semi").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mixture: each document as often as its source's target takes it."""
    copies = (mixing.mix(docs).where("times > 0").select("doc_id", "source", "times").distinct()
              .select("doc_id", "source", F.explode(F.expr("sequence(1, times)"))))
    same = docs["doc_id"].eqNullSafe(copies["doc_id"]) & docs["source"].eqNullSafe(copies["source"])
    return docs.join(copies, same).select(*[docs[c] for c in docs.columns])


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode(docs, vocabulary()).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality rules", keep_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mixture", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder.

    Each stage's result is written to a new folder in the shared checkpoint folder and read
    back by the next; then the folder before it and all tables that the stage stored are removed.
    """
    docs, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for _, stage in STAGES:
        folder = ScratchFolder(spark, "corpus")
        with stored_for_now():
            stage(spark, docs, sf_dir).write.parquet(folder.path)
        if before:
            before.remove()
        docs, before = spark.read.parquet(folder.path), folder
    return docs
