"""Jobs over the TV ad feed: parsing, labels, crosswalk upkeep, the airing snapshot and
airing reports."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import airings as air
from adpulse.operators import reports
from adpulse.operators.feedhistory import feed_history, load_snapshot
from adpulse.plans.common import airings, inputs
from adpulse.schemas import AIRING_FEED
from adpulse.session import ensure_utc, output_dir
from adpulse.sources.files import read_header_csv
from adpulse.sources.sinks import replace_table


def airing_time_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed times as timestamps with the day, hour and minute of the start."""
    return air.time_parts(inputs(spark, tables_dir).ad_airings)


def airing_window_filter(spark: SparkSession, tables_dir: str, start: str = air.CAMPAIGN_START,
                         end: str = air.CAMPAIGN_END) -> DataFrame:
    """Feed rows that started inside the campaign window."""
    return air.within_window(inputs(spark, tables_dir).ad_airings, start, end)


def airing_candidate_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each airing's contender label from its candidates text."""
    return air.label_candidates(inputs(spark, tables_dir).ad_airings)


def crosswalk_annotate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each airing's feed spelling beside the master name the crosswalk gives it."""
    t = inputs(spark, tables_dir)
    return air.annotate(t.ad_airings, t.market_crosswalk)


def crosswalk_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The market renames the crosswalk would make, per airing."""
    t = inputs(spark, tables_dir)
    return air.renames(t.ad_airings, t.market_crosswalk)


def crosswalk_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the feed with mapped spellings replaced by master names as a new snapshot."""
    t = inputs(spark, tables_dir)
    updated = air.apply_crosswalk(t.ad_airings, t.market_crosswalk, keep_unmatched=True)
    return replace_table(updated, output_dir(spark, tables_dir, "feed_snapshot"))


def unmatched_feed_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed spellings the crosswalk does not cover, with volume and time range."""
    t = inputs(spark, tables_dir)
    return air.unmatched_markets(t.ad_airings, t.market_crosswalk)


def airing_snapshot_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the typed airing table from the whole feed snapshot, partitioned by day.

    The previous table is replaced whole, so airings gone from the feed disappear.
    """
    return replace_table(airings(spark, tables_dir), output_dir(spark, tables_dir, "airings"), ["ad_date"])


def airing_feed_history(spark: SparkSession, snapshots: Mapping[date, DataFrame], log: str, target: str) -> DataFrame:
    """Load nightly feed snapshots, oldest first, onto the change log at ``log`` and write the
    history of all airing versions to the table at ``target``."""
    ensure_utc(spark)
    for night in sorted(snapshots):
        load_snapshot(snapshots[night], night, log)
    return replace_table(feed_history(spark, log), target)


def airing_feed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine feed rows with unreadable times, missing or unmapped markets, or no label."""
    t = inputs(spark, tables_dir)
    return replace_table(air.rejects(t.ad_airings, t.market_crosswalk),
                         output_dir(spark, tables_dir, "airing_feed_rejects"))


def ad_volume_by_network_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Presidential airings per market, station, contender and day."""
    return reports.network_day_volume(airings(spark, tables_dir))


def sponsor_tone_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Presidential airings per sponsor list and contender, by tone."""
    return reports.sponsor_tones(airings(spark, tables_dir))


def ad_creative_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reach of each ad creative."""
    return reports.creative_reach(airings(spark, tables_dir))


def market_point_lookup(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """The crosswalk entries for one feed spelling, or the whole crosswalk."""
    cw = inputs(spark, tables_dir).market_crosswalk
    return cw if name is None else cw.where(cw["addata_dma"] == name)


def snapshot_refresh(spark: SparkSession, feed_path: str, crosswalk: DataFrame, target: str,
                     race: str = "PRES") -> DataFrame:
    """Replace the airing table at ``target`` with the snapshot built from the feed CSV at
    ``feed_path`` (a full reload: airings gone from the feed disappear).

    The feed is read with its header line, typed and labelled in one pass with a
    broadcast crosswalk join, and written partitioned by ``ad_date`` with a static
    overwrite of the whole table.
    """
    ensure_utc(spark)
    feed = read_feed_csv(spark, feed_path)
    return replace_table(air.snapshot(feed, crosswalk, race=race), target, ["ad_date"])


def read_feed_csv(spark: SparkSession, path: str) -> DataFrame:
    """The ad feed from CSV with a header line, as 19 text columns.

    An empty field means a missing value in the feed, whether quoted or not, so both
    read as null.
    """
    feed = read_header_csv(spark, path, AIRING_FEED)
    return feed.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in feed.columns])


# Reference SQL (DuckDB, input tables registered as views under their names), used to
# test the jobs above.

AIRING_TIME_PARSE_SQL = r"""
WITH t AS (
  SELECT id,
    CASE WHEN regexp_matches(start_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(substr(start_time, 1, 19), '%Y-%m-%d %H:%M:%S') END AS start_time,
    CASE WHEN regexp_matches(end_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(substr(end_time, 1, 19), '%Y-%m-%d %H:%M:%S') END AS end_time,
    CASE WHEN regexp_matches(date_created, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(substr(date_created, 1, 19), '%Y-%m-%d %H:%M:%S') END AS date_created
  FROM ad_airings)
SELECT id, start_time, end_time, date_created, CAST(start_time AS DATE) AS ad_date,
       CAST(hour(start_time) AS INTEGER) AS hours, CAST(minute(start_time) AS INTEGER) AS minutes
FROM t
"""

AIRING_CANDIDATE_LABEL_SQL = """
SELECT id, candidates,
  CASE WHEN contains(candidates, 'Trumbull') AND contains(candidates, 'Calloway') THEN 'both'
       WHEN contains(candidates, 'Trumbull') THEN 'trumbull'
       WHEN contains(candidates, 'Calloway') THEN 'calloway' END AS candidate
FROM ad_airings
"""

AIRING_SNAPSHOT_SQL = r"""
WITH cw AS (SELECT DISTINCT addata_dma, masterdata_dma FROM market_crosswalk),
p AS (
  SELECT a.*, cw.masterdata_dma,
    CASE WHEN regexp_matches(a.start_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(substr(a.start_time, 1, 19), '%Y-%m-%d %H:%M:%S') END AS st,
    CASE WHEN regexp_matches(a.end_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(substr(a.end_time, 1, 19), '%Y-%m-%d %H:%M:%S') END AS et,
    CASE WHEN regexp_matches(a.date_created, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(substr(a.date_created, 1, 19), '%Y-%m-%d %H:%M:%S') END AS dc
  FROM ad_airings a LEFT JOIN cw ON a.location = cw.addata_dma
  WHERE a.race = 'PRES')
SELECT id, wp_identifier, network, masterdata_dma AS location, program, program_type, st AS start_time,
  CAST((hour(st) * 60 + minute(st) + 2) // 5 AS INTEGER) AS five_minute_interval,
  CAST((hour(st) * 60 + minute(st) + 5) // 10 AS INTEGER) AS ten_minute_interval,
  CAST((hour(st) * 60 + minute(st) + 7) // 15 AS INTEGER) AS fifteen_minute_interval,
  et AS end_time, archive_id, embed_url, sponsors, sponsor_types, race,
  TRY_CAST(trim(cycle) AS INTEGER) AS cycle, subjects,
  CASE WHEN contains(candidates, 'Trumbull') AND contains(candidates, 'Calloway') THEN 'both'
       WHEN contains(candidates, 'Trumbull') THEN 'trumbull'
       WHEN contains(candidates, 'Calloway') THEN 'calloway' END AS candidates,
  type, message, dc AS date_created, CAST(st AS DATE) AS ad_date
FROM p
"""

CROSSWALK_ANNOTATE_SQL = """
SELECT a.id, a.location, cw.masterdata_dma
FROM ad_airings a
LEFT JOIN (SELECT DISTINCT addata_dma, masterdata_dma FROM market_crosswalk) cw ON a.location = cw.addata_dma
"""

CROSSWALK_AUDIT_SQL = """
SELECT a.location AS old_location, cw.masterdata_dma AS new_location
FROM ad_airings a
JOIN (SELECT DISTINCT addata_dma, masterdata_dma FROM market_crosswalk) cw
  ON a.location = cw.addata_dma AND cw.masterdata_dma <> a.location
"""

UNMATCHED_FEED_MARKETS_SQL = r"""
SELECT location, count(*) AS airings,
  min(CASE WHEN regexp_matches(start_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
           THEN try_strptime(substr(start_time, 1, 19), '%Y-%m-%d %H:%M:%S') END) AS first_start,
  max(CASE WHEN regexp_matches(start_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
           THEN try_strptime(substr(start_time, 1, 19), '%Y-%m-%d %H:%M:%S') END) AS last_start
FROM ad_airings
WHERE location IS NOT NULL AND location NOT IN (SELECT addata_dma FROM market_crosswalk)
GROUP BY location
"""

SPONSOR_TONE_COUNTS_SQL = f"""
SELECT sponsors, candidates AS candidate, count(*) AS airings,
  CAST(count(*) FILTER (WHERE message = 'pro') AS BIGINT) AS pro_airings,
  CAST(count(*) FILTER (WHERE message = 'con') AS BIGINT) AS con_airings,
  count(DISTINCT location) AS markets
FROM ({AIRING_SNAPSHOT_SQL}) s
GROUP BY sponsors, candidates
"""

AD_VOLUME_BY_NETWORK_DAY_SQL = f"""
SELECT location AS dma_name, network, candidates AS candidate, ad_date, count(*) AS airings,
  count(DISTINCT wp_identifier) AS creatives,
  CAST(coalesce(sum(epoch(end_time) - epoch(start_time)), 0) AS BIGINT) AS seconds
FROM ({AIRING_SNAPSHOT_SQL}) s
GROUP BY location, network, candidates, ad_date
"""

AIRING_WINDOW_FILTER_SQL = r"""
SELECT * FROM ad_airings
WHERE regexp_matches(start_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
  AND try_strptime(substr(start_time, 1, 19), '%Y-%m-%d %H:%M:%S')
      BETWEEN TIMESTAMP '2016-10-01 00:00:00' AND TIMESTAMP '2016-12-31 23:59:59'
"""

CROSSWALK_UPDATE_SQL = """
SELECT a.id, a.wp_identifier, a.network, coalesce(cw.masterdata_dma, a.location) AS location, a.program,
  a.program_type, a.start_time, a.end_time, a.archive_id, a.embed_url, a.sponsors, a.sponsor_types, a.race,
  a.cycle, a.subjects, a.candidates, a.type, a.message, a.date_created
FROM ad_airings a
LEFT JOIN (SELECT DISTINCT addata_dma, masterdata_dma FROM market_crosswalk) cw ON a.location = cw.addata_dma
"""

AIRING_FEED_REJECTS_SQL = r"""
WITH f AS (
  SELECT a.id, a.location, a.race,
    CASE WHEN regexp_matches(a.start_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(substr(a.start_time, 1, 19), '%Y-%m-%d %H:%M:%S') END AS st,
    CASE WHEN regexp_matches(a.end_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(substr(a.end_time, 1, 19), '%Y-%m-%d %H:%M:%S') END AS et,
    a.location IS NULL OR trim(a.location) = '' AS missing,
    a.location IN (SELECT addata_dma FROM market_crosswalk) AS known,
    contains(a.candidates, 'Trumbull') OR contains(a.candidates, 'Calloway') AS labelled
  FROM ad_airings a),
p AS (
  SELECT id, location, race, list_filter([
    CASE WHEN st IS NULL THEN 'start_time_unparsed' END,
    CASE WHEN et IS NULL THEN 'end_time_unparsed' END,
    CASE WHEN missing THEN 'location_missing' END,
    CASE WHEN NOT missing AND NOT coalesce(known, false) THEN 'location_unmapped' END,
    CASE WHEN NOT coalesce(labelled, false) THEN 'candidate_unlabelled' END], lambda x: x IS NOT NULL) AS problems
  FROM f)
SELECT * FROM p WHERE len(problems) > 0
"""

AD_CREATIVE_REACH_SQL = f"""
SELECT wp_identifier, count(*) AS airings, count(DISTINCT location) AS markets, count(DISTINCT network) AS networks,
  min(start_time) AS first_air, max(start_time) AS last_air,
  CASE WHEN count(DISTINCT candidates) = 1 AND count(candidates) = count(*) THEN min(candidates) END AS candidate
FROM ({AIRING_SNAPSHOT_SQL}) s
WHERE wp_identifier IS NOT NULL
GROUP BY wp_identifier
"""

MARKET_POINT_LOOKUP_SQL = "SELECT addata_dma, masterdata_dma FROM market_crosswalk"
