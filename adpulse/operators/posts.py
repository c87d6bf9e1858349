"""The enriched post table: typed, labelled, sentiment-scored, located and time-bucketed posts.

``enrich_staged`` turns staged messages (flattened, labelled, timed) into the
20-column post table; ``enrich_posts`` is the whole chain from archive lines.  Only
relevant posts (label not ``none``) are scored and located.  Sentiment is computed once
per post id and location once per distinct ``(place, user_location)``; both are joined
back, and the planner broadcasts those results when they are small and shuffle-joins
them otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.text import strip_newlines
from adpulse.operators.geo import market_table, resolve_locations
from adpulse.operators.messages import stage_messages
from adpulse.operators.sentiment import score_units
from adpulse.schemas import POST_COLUMNS
from adpulse.session import materialize

RELEVANT_LABELS = ("calloway", "trumbull", "both")


def _scores_by_id(with_id: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Sentiment of each post id that has at least one relevant row.

    The scored text is the id's smallest non-null raw text (all its rows count), with
    line breaks replaced by spaces.  The aggregation by id is the only shuffle: the
    sentence explosion and both scoring aggregations reuse its partitioning.
    """
    per_id = (with_id.groupBy("id").agg(
        F.min("raw_text").alias("text"),
        F.max(F.col("candidate").isin(*RELEVANT_LABELS).cast("int")).alias("relevant"),
    ).where(F.col("relevant") == 1).select("id", strip_newlines(F.col("text")).alias("text")))
    return score_units(per_id, lexicon, ["id"])


def _scores_by_text(rows: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Sentiment of the distinct texts of rows without an id (scored from their own text)."""
    texts = rows.select("text").where(F.col("text").isNotNull()).distinct()
    return score_units(texts, lexicon, ["text"])


def attach_sentiment(flat: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The relevant rows of labelled ``flat`` posts with ``polarity`` and ``subjectivity``.

    Scores are computed once per id (a partial, map-side ``min`` picks the text, so a
    post delivered very many times costs one row per task before the shuffle) and then
    joined back to the rows; the planner broadcasts the scores when they are small and
    otherwise shuffle-joins them, where adaptive execution splits an id with very many
    copies.  Rows without an id are scored from their own text (not grouped under a
    null key, which would put them all in one task).
    """
    with_id = flat.where(F.col("id").isNotNull())
    no_id = flat.where(F.col("id").isNull() & F.col("candidate").isin(*RELEVANT_LABELS))
    scored_id = (with_id.where(F.col("candidate").isin(*RELEVANT_LABELS))
                 .join(_scores_by_id(with_id, lexicon), "id", "left"))
    scored_text = no_id.join(_scores_by_text(no_id, lexicon), "text", "left")
    both = scored_id.unionByName(scored_text)
    return (both.withColumn("polarity", F.coalesce("polarity", F.lit(0.0)))
            .withColumn("subjectivity", F.coalesce("subjectivity", F.lit(0.0))))


def attach_location(posts: DataFrame, gazetteer: DataFrame, prefer: str = "place",
                    fan_out: bool = False, longest: bool = False) -> DataFrame:
    """Adds ``city``, ``state`` and ``dma_name``, resolving each distinct location pair once.

    ``fan_out`` joins every gazetteer row of the place (one post row each), as old
    outputs did; by default the lowest-keyed row decides the market.  ``longest``
    prefers the longest place name at the leftmost position.
    """
    # Posts without a location have none to look up, and are spread by their id.
    given = (F.coalesce("place", F.lit("")) != "") | (F.coalesce("user_location", F.lit("")) != "")
    pairs = posts.where(given).select("place", "user_location").distinct()
    resolved = resolve_locations(pairs, gazetteer, prefer, longest).select(
        F.xxhash64("place", "user_location").alias("_r_key"),
        F.col("place").alias("_r_place"), F.col("user_location").alias("_r_location"), "city", "state")
    keyed = posts.withColumn("_key", F.when(given, F.xxhash64("place", "user_location")).otherwise(F.xxhash64("id")))
    located = keyed.join(
        resolved,
        (keyed["_key"] == resolved["_r_key"]) & keyed["place"].eqNullSafe(resolved["_r_place"])
        & keyed["user_location"].eqNullSafe(resolved["_r_location"]),
        "left",
    ).drop("_key", "_r_key", "_r_place", "_r_location")
    if fan_out:
        markets = gazetteer.select(F.col("name").alias("city"), F.col("state_abbrev").alias("state"), "dma_name")
    else:
        markets = market_table(gazetteer).select("city", "state", "dma_name")
    return located.join(markets, ["city", "state"], "left")


def enrich_staged(staged: DataFrame, gazetteer: DataFrame, lexicon: DataFrame, prefer: str = "place",
                  fan_out: bool = False, longest: bool = False) -> DataFrame:
    """Staged messages (see ``messages.stage_messages``) to the 20-column post table.

    Keeps the relevant posts (label not ``none``); repeated lines and ids stay repeated.
    """
    flat = staged.withColumnRenamed("text", "raw_text").withColumnRenamed("clean_text", "text")
    scored = attach_sentiment(flat, lexicon)
    located = attach_location(scored, gazetteer, prefer, fan_out, longest)
    return located.select(*POST_COLUMNS)


def enrich_posts(lines: DataFrame, gazetteer: DataFrame, lexicon: DataFrame, prefer: str = "place",
                 fan_out: bool = False, sentinels: bool = False, longest: bool = False) -> DataFrame:
    """Archive lines to the 20-column post table.

    Keeps lines of ``.tweets`` files that are JSON objects with more than two top-level
    keys and whose label is not ``none``; repeated lines and ids stay repeated.
    ``prefer``, ``fan_out`` and ``sentinels`` select the legacy location choice, market
    fan-out and placeholder values (``'NA'``, ``''``, ``'0'``) of old outputs;
    ``longest`` prefers the longest place name at one position.  The
    staged messages are materialised once, since sentiment, the rows and the location
    pairs all read them.
    """
    staged = stage_messages(lines, keep=("value",) if sentinels else ())
    if sentinels:
        staged = _absent_as_blank(staged)
    posts = enrich_staged(materialize(staged), gazetteer, lexicon, prefer, fan_out, longest)
    if sentinels:
        posts = (posts.withColumn("city", F.coalesce("city", F.lit("0")))
                 .withColumn("state", F.coalesce("state", F.lit("0"))))
    return posts


def _absent_as_blank(rows: DataFrame) -> DataFrame:
    """Legacy placeholders: ``'NA'`` for no place, ``''`` for an absent string key.

    The delivered ``text``, from which posts are scored, stays as it is.
    """
    top = F.json_object_keys("value")
    user_keys = F.json_object_keys(F.get_json_object("value", "$.user"))
    place_obj = F.get_json_object("value", "$.place")

    def blank_if_absent(c: str, keys, key: str):
        return F.when(~F.coalesce(F.array_contains(keys, key), F.lit(False)), F.lit("")).otherwise(F.col(c))

    return (rows
            .withColumn("place", F.when(place_obj.isNull(), F.lit("NA")).otherwise(F.col("place")))
            .withColumn("clean_text", blank_if_absent("clean_text", top, "text"))
            .withColumn("user_location", blank_if_absent("user_location", user_keys, "location"))
            .withColumn("user_name", blank_if_absent("user_name", user_keys, "name"))
            .withColumn("user_screen_name", blank_if_absent("user_screen_name", user_keys, "screen_name"))
            .drop("value"))
