"""Jobs matching feed market spellings to the master market list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators import matching as mt
from adpulse.plans.common import inputs
from adpulse.session import output_dir
from adpulse.schemas import MARKET_CROSSWALK
from adpulse.sources.files import read_headerless_csv, write_headerless_csv
from adpulse.sources.sinks import replace_table


def market_name_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Similarity of every feed spelling to every master market name."""
    t = inputs(spark, tables_dir)
    return mt.similarity_pairs(mt.feed_names(t.ad_airings), t.market_master)


def market_crosswalk_build(spark: SparkSession, tables_dir: str, min_ratio: float = 0.0) -> DataFrame:
    """Match every feed spelling to its most similar master name and store the crosswalk
    (as a table, replacing the old one, and as headerless CSV)."""
    t = inputs(spark, tables_dir)
    crosswalk = mt.best_match(mt.feed_names(t.ad_airings), t.market_master, min_ratio)
    stored = replace_table(crosswalk, output_dir(spark, tables_dir, "market_crosswalk"))
    write_headerless_csv(stored.select("addata_dma", "masterdata_dma"),
                         output_dir(spark, tables_dir, "market_crosswalk_csv"), mode="overwrite")
    return stored


def load_crosswalk_file(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Load a headerless, quoted crosswalk CSV (feed spelling, master name) into the
    crosswalk table at ``target``, replacing what was there; returns the stored rows."""
    return replace_table(read_headerless_csv(spark, path, MARKET_CROSSWALK, multiline=True), target)


def market_match_levenshtein(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alternative crosswalk by the smallest edit distance."""
    t = inputs(spark, tables_dir)
    return mt.best_match_levenshtein(mt.feed_names(t.ad_airings), t.market_master)


def market_match_blocked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scalable crosswalk: best match among master names sharing a character trigram."""
    t = inputs(spark, tables_dir)
    return mt.best_match_blocked(mt.feed_names(t.ad_airings), t.market_master)


# Reference SQL (DuckDB, input tables registered as views under their names).

MARKET_MATCH_LEVENSHTEIN_SQL = """
WITH f AS (SELECT DISTINCT location AS addata_dma FROM ad_airings WHERE location IS NOT NULL),
p AS (SELECT f.addata_dma, m.name, m.code, levenshtein(f.addata_dma, m.name) AS distance
      FROM f CROSS JOIN market_master m)
SELECT addata_dma, arg_min(name, (distance, code)) AS masterdata_dma, arg_min(code, (distance, code)) AS code,
  CAST(min(distance) AS INTEGER) AS distance,
  CASE WHEN greatest(length(addata_dma), length(arg_min(name, (distance, code)))) = 0 THEN 1.0
       ELSE 1.0 - min(distance) / greatest(length(addata_dma), length(arg_min(name, (distance, code)))) END
    AS similarity
FROM p GROUP BY addata_dma
"""
