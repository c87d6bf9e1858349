"""Tables that micro-batches add to: posts with their sentiment, and merged sums.

Every batch writes only folders of its own (``batch_id=N``) and builds on those of earlier
batches.  A batch that is retried replaces its own folders, and a crash leaves all that was
stored before as it was.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.operators.posts import enrich_staged
from adpulse.operators.sentiment import post_scores
from adpulse.schemas import POSTS
from adpulse.session import materialize

TEXTS = T.StructType().add("id", "long").add("text", "string").add("replaces", "boolean")
SCORES = T.StructType().add("id", "long").add("polarity", "double").add("subjectivity", "double")


def _batches(spark: SparkSession, path: str, schema: T.StructType, last: int | None = None) -> DataFrame:
    """Rows of all batches at ``path`` (up to batch ``last``) with their ``batch_id``."""
    schema = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    try:
        rows = spark.read.schema(schema).option("basePath", path).parquet(path)
    except AnalysisException:  # nothing stored yet
        rows = spark.createDataFrame([], schema)
    return rows if last is None else rows.where(F.col("batch_id") <= last)


# ---------------------------------------------------------------- posts

def _earlier_texts(staged: DataFrame, target: str, batch_id: int) -> DataFrame:
    """``(id, text)``: the smallest text that earlier batches had for posts of this one.

    Copies of a post arrive close together and ids grow with time, so the range of the
    batch's ids lets the scan skip most of what is stored.
    """
    low, high = staged.agg(F.min("id"), F.max("id")).first()
    stored = _batches(staged.sparkSession, f"{target}_texts", TEXTS, batch_id - 1)
    return (stored.where(F.col("id").between(F.lit(low), F.lit(high)))
            .join(staged.select("id").distinct(), "id", "left_semi")
            .groupBy("id").agg(F.min("text").alias("text")))


def add_posts(staged: DataFrame, gazetteer: DataFrame, lexicon: DataFrame, target: str, batch_id: int) -> None:
    """Enrich a batch's staged messages and add them to the post table at ``target``.

    A post's sentiment comes from the smallest text among all its copies.  Texts of earlier
    batches therefore count here too, and where this batch brings a smaller one, the new
    scores are stored for the copies that are already in the table.
    """
    spark = staged.sparkSession
    earlier = materialize(_earlier_texts(staged, target, batch_id))
    smaller = F.col("text").isNotNull() & (F.col("known").isNull() | (F.col("text") < F.col("known")))
    texts = (staged.where(F.col("id").isNotNull()).groupBy("id").agg(F.min("text").alias("text"))
             .join(earlier.select("id", F.col("text").alias("known"), F.lit(True).alias("replaces")), "id", "left")
             .where(F.col("replaces").isNull() | smaller)
             .select("id", "text", F.coalesce("replaces", F.lit(False)).alias("replaces")))
    texts.write.mode("overwrite").parquet(f"{target}_texts/batch_id={batch_id}")

    replaced = spark.read.schema(TEXTS).parquet(f"{target}_texts/batch_id={batch_id}").where("replaces")
    post_scores(replaced, lexicon).write.mode("overwrite").parquet(f"{target}_scores/batch_id={batch_id}")

    # Rows without a label only lend their text to the choice.
    lent = earlier.withColumn("candidate", F.lit("none"))
    posts = enrich_staged(staged.unionByName(lent, allowMissingColumns=True), gazetteer, lexicon)
    (posts.hint("rebalance", "date").write.mode("overwrite").partitionBy("date")
     .parquet(f"{target}/batch_id={batch_id}"))


def stored_posts(spark: SparkSession, target: str, last: int | None = None) -> DataFrame:
    """The post table as it stands (or stood after batch ``last``), with ``batch_id``."""
    latest = (_batches(spark, f"{target}_scores", SCORES, last).groupBy("id")
              .agg(F.max("batch_id").alias("scored_in"),
                   F.max_by(F.struct("polarity", "subjectivity"), "batch_id").alias("latest")))
    outdated = F.col("scored_in") > F.col("batch_id")
    scores = {c: F.when(outdated, F.col("latest")[c]).otherwise(F.col(c)) for c in ("polarity", "subjectivity")}
    return (_batches(spark, target, POSTS, last).join(latest, "id", "left").withColumns(scores)
            .select(*POSTS.fieldNames(), "batch_id"))


def post_changes(spark: SparkSession, target: str, batch_id: int) -> DataFrame:
    """What a batch changed in the post table: rows with ``weight`` 1 came, with -1 went.

    A post that got new scores goes with the old ones and comes with the new ones.
    """
    rescored = _batches(spark, f"{target}_scores", SCORES, batch_id).where(F.col("batch_id") == batch_id).select("id")
    now, before = stored_posts(spark, target, batch_id), stored_posts(spark, target, batch_id - 1)
    came = (now.where(F.col("batch_id") == batch_id)
            .unionByName(now.where(F.col("batch_id") < batch_id).join(rescored, "id", "left_semi")))
    went = before.join(rescored, "id", "left_semi")
    return came.withColumn("weight", F.lit(1)).unionByName(went.withColumn("weight", F.lit(-1)))


# ---------------------------------------------------------------- merged sums

def merged_sums(spark: SparkSession, target: str, schema: T.StructType, partition: str,
                last: int | None = None, only: Sequence | None = None) -> DataFrame:
    """The current groups at ``target``: those that the last batch of each partition wrote.

    ``only`` names the partitions to read.
    """
    rows = _batches(spark, target, schema, last)
    if only is not None:
        wanted = F.col(partition).isin([v for v in only if v is not None])
        rows = rows.where(wanted | F.col(partition).isNull() if None in only else wanted)
    newest = rows.groupBy(F.col(partition).alias("_part")).agg(F.max("batch_id").alias("_newest"))
    current = F.col(partition).eqNullSafe(F.col("_part")) & (F.col("batch_id") == F.col("_newest"))
    return rows.join(newest, current, "left_semi").select(*schema.fieldNames())


def merge_partials(delta: DataFrame, target: str, keys: Sequence[str], sums: Sequence[str],
                   partition: str, batch_id: int) -> None:
    """Add a batch's partial sums to the stored groups of the table at ``target``.

    ``keys`` include ``partition``, a calendar day.  Only the days that the batch touches are
    read, and written anew; the others stay as stored.
    """
    delta = materialize(delta)
    days = [row[0] for row in delta.select(partition).distinct().collect()]
    old = merged_sums(delta.sparkSession, target, delta.schema, partition, batch_id - 1, days)
    merged = old.unionByName(delta).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])
    (merged.hint("rebalance", partition).write.mode("overwrite").partitionBy(partition)
     .parquet(f"{target}/batch_id={batch_id}"))
