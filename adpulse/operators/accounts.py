"""Accounts: heavy posters, bot scores, per-market scores, behaviour features, a learnt
score, coordinated groups and the external scorer hook.

Account activity is heavily skewed (one account can write a large share of all
posts), so every per-account measure is an aggregation with a partial, map-side step;
no job gathers one account's rows in a single task or window.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.functions.text import normalise_text
from adpulse.schemas import SCORE_CATEGORIES, SCORER_RESPONSE
from adpulse.session import ensure_checkpoint_dir, materialize, ship_with_tasks

SCORE_COLUMNS = ("screen_name", "score", *SCORE_CATEGORIES)


def heavy_accounts(posts: DataFrame, threshold: int = 500) -> DataFrame:
    """``(user_screen_name, post_count)`` for accounts with more than ``threshold`` posts."""
    return (posts.where(F.col("user_screen_name").isNotNull())
            .groupBy("user_screen_name").agg(F.count("*").alias("post_count"))
            .where(F.col("post_count") > threshold))


def best_scores(scores: DataFrame) -> DataFrame:
    """``(screen_name, score_rows, max_score)``: per exact screen name, its score rows and
    largest non-null score."""
    return scores.groupBy("screen_name").agg(F.count("*").alias("score_rows"),
                                             F.max("score").alias("max_score"))


def heavy_coverage(heavy: DataFrame, scores: DataFrame) -> DataFrame:
    """Which heavy accounts already have a bot score (names compared exactly)."""
    best = best_scores(scores).withColumnRenamed("screen_name", "user_screen_name")
    return (heavy.join(best, "user_screen_name", "left")
            .select("user_screen_name", "post_count",
                    F.col("score_rows").isNotNull().alias("scored"),
                    F.coalesce("score_rows", F.lit(0)).cast("long").alias("score_rows"),
                    "max_score"))


def account_markets(posts: DataFrame) -> DataFrame:
    """Distinct ``(user_screen_name, dma_name)`` pairs, null markets included."""
    return posts.select("user_screen_name", "dma_name").distinct()


def market_scores(scores: DataFrame, posts: DataFrame) -> DataFrame:
    """Each score row beside every market its account posted from (null when none).

    All nine columns are kept, each category in its own column.
    """
    pairs = account_markets(posts).where(F.col("user_screen_name").isNotNull())
    joined = scores.join(pairs, scores["screen_name"] == pairs["user_screen_name"], "left")
    return joined.select("screen_name", "dma_name", "score", *SCORE_CATEGORIES)


def activity_features(flat_timed: DataFrame) -> DataFrame:
    """Per-account posting behaviour over the whole archive.

    ``flat_timed`` holds flattened posts with their label, time and the text as
    delivered (``raw_text``).

    ``posts``, ``relevant_posts``, ``active_days``, ``active_hours``, ``first_post``,
    ``last_post``, ``distinct_texts`` and ``mean_retweets`` per exact screen name.
    """
    return (flat_timed.where(F.col("user_screen_name").isNotNull()).groupBy("user_screen_name").agg(
        F.count("*").alias("posts"),
        F.count_if(F.col("candidate") != "none").alias("relevant_posts"),
        F.countDistinct("date").alias("active_days"),
        F.countDistinct(F.hour("date_time")).alias("active_hours"),
        F.min("date_time").alias("first_post"),
        F.max("date_time").alias("last_post"),
        F.countDistinct(F.md5("raw_text")).alias("distinct_texts"),
        F.avg("retweet_count").alias("mean_retweets"),
    ))


FEATURE_COLUMNS = ("posts", "relevant_posts", "active_days", "active_hours", "distinct_texts",
                   "mean_retweets", "span_days", "texts_per_post", "relevant_share")


def model_features(features: DataFrame) -> DataFrame:
    """Numeric behaviour features, with ratios that do not grow with the archive."""
    span = (F.col("last_post").cast("long") - F.col("first_post").cast("long")) / 86400.0
    return features.select(
        "user_screen_name",
        *[F.col(c).cast("double").alias(c) for c in FEATURE_COLUMNS[:5]],
        F.coalesce(F.col("mean_retweets"), F.lit(0.0)).alias("mean_retweets"),
        F.coalesce(span, F.lit(0.0)).alias("span_days"),
        (F.col("distinct_texts") / F.col("posts")).alias("texts_per_post"),
        (F.col("relevant_posts") / F.col("posts")).alias("relevant_share"),
    )


def learn_bot_scores(features: DataFrame, scores: DataFrame, min_posts: int = 20,
                     ridge: float = 1.0) -> DataFrame:
    """Fit a ridge regression of bot score on behaviour features and predict a score for
    every account with at least ``min_posts`` posts.

    Labels are each account's largest non-null score.  Features are standardised over
    the labelled accounts; the normal equations are summed on the executors in one
    aggregation (a fixed number of sums, however many accounts) and the small
    (features + 1)-square system is solved on the driver.  Predictions are clipped to
    [0, 1].  Of the fit, the (approximate) median label and the mean label, the one
    with the smallest absolute error over the labelled accounts is used, so the result
    never does worse than predicting the mean label for everyone.
    """

    active = model_features(features.where(F.col("posts") >= min_posts))
    labels = (scores.where(F.col("score").isNotNull()).groupBy("screen_name")
              .agg(F.max("score").alias("label"))
              .withColumnRenamed("screen_name", "user_screen_name"))
    data = materialize(active.join(labels, "user_screen_name", "left"))
    cols = list(FEATURE_COLUMNS)
    labelled = data.where(F.col("label").isNotNull())
    moments = labelled.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                       *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    z = [((F.col(c) - F.lit(moments[f"m_{c}"] or 0.0)) / F.lit(moments[f"s_{c}"] or 1.0)) if moments[f"s_{c}"]
         else F.lit(0.0) for c in cols]
    terms = [F.lit(1.0)] + z
    k = len(terms)
    sums = labelled.agg(
        F.count("*").alias("n"),
        *[F.sum(terms[i] * terms[j]).alias(f"xx_{i}_{j}") for i in range(k) for j in range(i, k)],
        *[F.sum(terms[i] * F.col("label")).alias(f"xy_{i}") for i in range(k)],
    ).first()
    if not sums["n"]:
        return data.select("user_screen_name", F.lit(False).alias("labelled"),
                           F.lit(None).cast("double").alias("label"), F.lit(0.5).alias("predicted_score"))
    xtx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = sums[f"xx_{i}_{j}"]
    xty = np.array([sums[f"xy_{i}"] for i in range(k)])
    penalty = np.eye(k) * ridge
    penalty[0, 0] = 0.0
    weights = np.linalg.lstsq(xtx + penalty, xty, rcond=None)[0]
    fitted = sum((F.lit(float(w)) * t for w, t in zip(weights, terms)), F.lit(0.0))
    prediction = F.least(F.greatest(fitted, F.lit(0.0)), F.lit(1.0))
    centre = labelled.agg(F.avg("label").alias("mean"),
                          F.percentile_approx("label", 0.5, 10_000).alias("median")).first()
    mean, median = float(centre["mean"]), float(centre["median"])
    errors = labelled.agg(
        F.avg(F.abs(prediction - F.col("label"))).alias("model"),
        F.avg(F.abs(F.lit(mean) - F.col("label"))).alias("mean"),
        F.avg(F.abs(F.lit(median) - F.col("label"))).alias("median"),
    ).first()
    choices = [(errors["model"], 0, prediction), (errors["median"], 1, F.lit(median)), (errors["mean"], 2, F.lit(mean))]
    final = min(choices, key=lambda c: (c[0], c[1]))[2]
    return data.select("user_screen_name", F.col("label").isNotNull().alias("labelled"),
                       "label", final.cast("double").alias("predicted_score"))


def coordinated_groups(flat: DataFrame, min_length: int = 30) -> DataFrame:
    """Accounts linked by posting identical normalised texts, grouped into connected components.

    The account-text graph is bipartite; no account pairs are ever built, so a text
    shared by very many accounts costs one row per account.  Components are found by
    min-label propagation: each text takes the smallest label of its accounts, each
    account the smallest label of its texts, and then the label of its label (pointer
    jumping, which shortens long chains so the rounds grow with the logarithm of the
    longest path).  Rounds continue until no label changes; every label is an account
    of the same component and labels only decrease, so this always ends with each
    component labelled by its smallest account.  Lineage is cut each round with a
    reliable checkpoint.
    """
    edges = (flat.where(F.col("user_screen_name").isNotNull())
             .select("user_screen_name", normalise_text(F.col("text")).alias("t"))
             .where(F.length("t") >= min_length)
             .select("user_screen_name", F.md5("t").alias("t")).distinct())  # hashes travel, not texts
    shared = (edges.groupBy("t").agg(F.count("*").alias("n_accounts")).where(F.col("n_accounts") > 1)
              .select("t"))
    ensure_checkpoint_dir(flat.sparkSession)
    links = edges.join(shared, "t").select("user_screen_name", "t").checkpoint(eager=True)
    labels = links.select("user_screen_name").distinct().withColumn("label", F.col("user_screen_name"))
    while True:
        text_label = (links.join(labels, "user_screen_name").groupBy("t")
                      .agg(F.min("label").alias("tl")))
        propagated = (links.join(text_label, "t").groupBy("user_screen_name")
                      .agg(F.min("tl").alias("label")))
        of_label = propagated.select(F.col("user_screen_name").alias("label"), F.col("label").alias("jump"))
        new_labels = (propagated.join(of_label, "label", "left")
                      .select("user_screen_name", F.least("label", F.coalesce("jump", "label")).alias("label"))
                      .checkpoint(eager=True))
        changed = (new_labels.join(labels.withColumnRenamed("label", "old"), "user_screen_name")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = new_labels
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count("*").alias("group_size"))
    shared_texts = links.groupBy("user_screen_name").agg(F.countDistinct("t").alias("shared_texts"))
    return (labels.join(sizes, "label").where(F.col("group_size") >= 2)
            .join(shared_texts, "user_screen_name")
            .select("user_screen_name", F.col("label").alias("group_id"), "group_size", "shared_texts"))


SCORER_OUTPUT = T.StructType([
    T.StructField("account", T.StringType()),
    T.StructField("response", T.StringType()),
    T.StructField("error", T.StringType()),
])


def score_accounts(accounts: DataFrame, scorer: Callable[[str], dict], partitions: int | None = None,
                   column: str = "user_screen_name") -> DataFrame:
    """Send each distinct account, prefixed with ``@``, to ``scorer``; keep its JSON
    response, or the error text when the call fails.

    Calls run in parallel tasks (``partitions`` of them), one account at a time per
    task.  Because a retried task repeats its calls, write the result out once
    before reusing it.
    """
    ship_with_tasks(__name__, getattr(scorer, "__module__", None))
    names = accounts.select(F.concat(F.lit("@"), F.col(column)).alias("account")).distinct()
    if partitions:
        names = names.repartition(partitions)

    def call(batches):
        for batch in batches:
            responses, errors = [], []
            for account in batch["account"]:
                try:
                    responses.append(json.dumps(scorer(account)))
                    errors.append(None)
                except Exception as exc:  # the scorer is external: report, skip, go on
                    responses.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"account": batch["account"], "response": responses, "error": errors})

    return names.mapInPandas(call, SCORER_OUTPUT)


def flatten_responses(responses: DataFrame, column: str = "response") -> DataFrame:
    """Scorer responses as the eight score columns; incomplete responses are dropped."""
    parsed = responses.select(F.from_json(F.col(column), SCORER_RESPONSE).alias("r"))
    flat = parsed.select(
        F.col("r.meta.screen_name").alias("screen_name"),
        F.col("r.score").alias("score"),
        *[F.col(f"r.categories.{c}").alias(c) for c in SCORE_CATEGORIES],
    )
    return flat.dropna(how="any")


def bot_share(posts: DataFrame, scores: DataFrame, threshold: float = 0.4) -> DataFrame:
    """Per market and contender: posts, posts by likely bots (score above ``threshold``),
    by likely humans (below), by unscored accounts, and the bot share.

    Posts are first counted per (market, contender, account), so the join with the
    account scores sees one row per account and group instead of one per post.
    """
    per_account = (posts.groupBy("dma_name", "candidate", "user_screen_name")
                   .agg(F.count("*").alias("n")))
    best = (scores.where(F.col("score").isNotNull()).groupBy("screen_name")
            .agg(F.max("score").alias("score")).withColumnRenamed("screen_name", "user_screen_name"))
    joined = per_account.join(best, "user_screen_name", "left")
    s = F.col("score")
    out = joined.groupBy("dma_name", "candidate").agg(
        F.sum("n").alias("posts"),
        F.sum(F.when(s > threshold, F.col("n")).otherwise(0)).alias("bot_posts"),
        F.sum(F.when(s < threshold, F.col("n")).otherwise(0)).alias("non_bot_posts"),
        F.sum(F.when(s.isNull(), F.col("n")).otherwise(0)).alias("unscored_posts"),
    )
    return out.withColumn("bot_share", F.col("bot_posts") / F.col("posts"))
