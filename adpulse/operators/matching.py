"""Fuzzy matching of feed market spellings to the master market list.

Metrics:

* Ratcliff/Obershelp (``gestalt``): find the longest common block of the two names
  (ties: earliest in the feed name, then earliest in the master name), recurse on the
  pieces left and right of it, and let ``M`` be all matched characters; the ratio is
  ``2M / (len(feed) + len(master))`` (0 when both are empty).  The feed name comes
  first; the measure is not symmetric.  No case folding or trimming.
* Levenshtein edit distance, native in Spark.

The exact best match compares each distinct feed spelling with every master name, spread
over all tasks; the pairs are scored by an Arrow-batched pandas UDF.  For large name lists
``best_match_blocked`` only compares names that share a lower-cased character trigram,
an equi-join that scales with the data but may miss the true best match.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.session import ship_with_tasks


def gestalt_ratios(feed: Iterable[str | None], master: Iterable[str | None]) -> Iterator[float | None]:
    """Similarity of each feed name to the master name beside it (null if either is null).

    A matcher indexes the master name, so one is kept for each master name of the batch.
    """
    matchers: dict[str, SequenceMatcher] = {}
    for a, b in zip(feed, master):
        if a is None or b is None:
            yield None
        elif not a and not b:
            yield 0.0
        else:
            if b not in matchers:
                matchers[b] = SequenceMatcher(None, "", b, autojunk=False)
            matchers[b].set_seq1(a)
            yield matchers[b].ratio()


@F.pandas_udf(T.DoubleType())
def gestalt_udf(feed: pd.Series, master: pd.Series) -> pd.Series:
    """Arrow-batched Ratcliff/Obershelp ratio of two string columns (null in, null out)."""
    return pd.Series(list(gestalt_ratios(feed, master)), dtype="float64")


ship_with_tasks(__name__)


def feed_names(feed: DataFrame) -> DataFrame:
    """``(addata_dma)``: the distinct non-null feed spellings."""
    return feed.select(F.col("location").alias("addata_dma")).where(F.col("addata_dma").isNotNull()).distinct()


def _with_masters(names: DataFrame, master: DataFrame) -> DataFrame:
    """Every spelling beside every master name.

    The distinct spellings are few bytes but much work, so they are dealt to all tasks
    before they are paired.
    """
    tasks = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return names.repartition(tasks, "addata_dma").crossJoin(master.select(F.col("name").alias("master_name"), "code"))


def similarity_pairs(names: DataFrame, master: DataFrame) -> DataFrame:
    """``(addata_dma, master_name, code, ratio)`` for every feed spelling and master row."""
    pairs = _with_masters(names, master)
    return pairs.select("addata_dma", "master_name", "code",
                        gestalt_udf(F.col("addata_dma"), F.col("master_name")).alias("ratio"))


def _best(scored: DataFrame, score: str, descending: bool = True) -> DataFrame:
    """Per feed spelling, the row with the best ``score``; ties to the lowest code."""
    order = F.struct((-F.col(score)) if descending else F.col(score), F.col("code"))
    return (scored.groupBy("addata_dma")
            .agg(F.min_by(F.struct("master_name", "code", score), order).alias("best"))
            .select("addata_dma", "best.*"))


def best_match(names: DataFrame, master: DataFrame, min_ratio: float = 0.0) -> DataFrame:
    """``(addata_dma, masterdata_dma, ratio)``: the most similar master name per spelling.

    The match is null when the best ratio is not above ``min_ratio``; ``ratio`` is then
    still the best ratio.
    """
    best = _best(similarity_pairs(names, master), "ratio")
    return best.select("addata_dma",
                       F.when(F.col("ratio") > min_ratio, F.col("master_name")).alias("masterdata_dma"),
                       "ratio")


def best_match_levenshtein(names: DataFrame, master: DataFrame) -> DataFrame:
    """``(addata_dma, masterdata_dma, code, distance, similarity)`` at the smallest edit distance."""
    pairs = _with_masters(names, master).withColumn(
        "distance", F.levenshtein(F.col("addata_dma"), F.col("master_name")))
    return _levenshtein_output(_best(pairs, "distance", descending=False))


def _levenshtein_output(best: DataFrame) -> DataFrame:
    longest = F.greatest(F.length("addata_dma"), F.length("master_name"))
    return best.select(
        "addata_dma", F.col("master_name").alias("masterdata_dma"), "code",
        F.col("distance").cast("int").alias("distance"),
        F.when(longest == 0, F.lit(1.0)).otherwise(1.0 - F.col("distance") / longest).alias("similarity"),
    )


def trigrams(lowered):
    """The distinct 3-character substrings of an (already lower-cased) name column."""
    n = F.length(lowered)
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(n - 2, F.lit(1))),
                                        lambda i: F.substring(lowered, i, 3)))


def best_match_blocked(names: DataFrame, master: DataFrame) -> DataFrame:
    """Best Ratcliff/Obershelp match among master names sharing a trigram with the spelling.

    Candidate pairs come from an equi-join on trigrams, so the work grows with the
    number of shared trigrams rather than with all pairs.  Spellings without any shared
    trigram get a null match.
    """
    def grams(df: DataFrame, col: str) -> DataFrame:
        lowered = df.select("*", F.lower(F.col(col)).alias("_lower"))
        return (lowered.select("*", F.explode(trigrams(F.col("_lower"))).alias("gram"))
                .where(F.length("gram") == 3).drop("_lower"))

    feed_grams = grams(names, "addata_dma").select("addata_dma", "gram")
    master_grams = grams(master.select(F.col("name").alias("master_name"), "code"), "master_name")
    candidates = feed_grams.join(master_grams, "gram").select("addata_dma", "master_name", "code").distinct()
    scored = candidates.withColumn("ratio", gestalt_udf(F.col("addata_dma"), F.col("master_name")))
    best = _best(scored, "ratio")
    matched = names.join(best, "addata_dma", "left")
    return matched.select("addata_dma", F.col("master_name").alias("masterdata_dma"),
                          F.when(F.col("master_name").isNotNull(), F.col("ratio")).alias("ratio"))

