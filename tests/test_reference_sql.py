"""Jobs with a plain-SQL statement of their result, compared with DuckDB on the same tables."""

from __future__ import annotations

import duckdb
import pytest

from adpulse.plans import accounts, airings, dashboard, geo, matching
from adpulse.plans import posts as post_jobs
from adpulse.sources.tables import INPUT_TABLES
from tests.helpers import assert_same_rows

CASES = {
    "airing_time_parse": (airings.airing_time_parse, airings.AIRING_TIME_PARSE_SQL),
    "airing_candidate_label": (airings.airing_candidate_label, airings.AIRING_CANDIDATE_LABEL_SQL),
    "airing_snapshot_refresh": (airings.airing_snapshot_refresh, airings.AIRING_SNAPSHOT_SQL),
    "crosswalk_annotate": (airings.crosswalk_annotate, airings.CROSSWALK_ANNOTATE_SQL),
    "crosswalk_audit": (airings.crosswalk_audit, airings.CROSSWALK_AUDIT_SQL),
    "unmatched_feed_markets": (airings.unmatched_feed_markets, airings.UNMATCHED_FEED_MARKETS_SQL),
    "sponsor_tone_counts": (airings.sponsor_tone_counts, airings.SPONSOR_TONE_COUNTS_SQL),
    "ad_volume_by_network_day": (airings.ad_volume_by_network_day, airings.AD_VOLUME_BY_NETWORK_DAY_SQL),
    "airing_rollup": (dashboard.airing_rollup, dashboard.AIRING_ROLLUP_SQL),
    "airing_rollup_floor": (dashboard.airing_rollup_floor, dashboard.AIRING_ROLLUP_FLOOR_SQL),
    "airing_rollup_as_written": (dashboard.airing_rollup_as_written, dashboard.AIRING_ROLLUP_AS_WRITTEN_SQL),
    "state_alias_table": (geo.state_alias_table, geo.STATE_ALIAS_TABLE_SQL),
    "state_city_lists": (geo.state_city_lists, geo.STATE_CITY_LISTS_SQL),
    "gazetteer_duplicate_places": (geo.gazetteer_duplicate_places, geo.GAZETTEER_DUPLICATE_PLACES_SQL),
    "table_row_counts": (accounts.table_row_counts, accounts.TABLE_ROW_COUNTS_SQL),
    "bot_score_preview": (accounts.bot_score_preview, accounts.BOT_SCORE_PREVIEW_SQL),
    "market_match_levenshtein": (matching.market_match_levenshtein, matching.MARKET_MATCH_LEVENSHTEIN_SQL),
    "airing_window_filter": (airings.airing_window_filter, airings.AIRING_WINDOW_FILTER_SQL),
    "crosswalk_update": (airings.crosswalk_update, airings.CROSSWALK_UPDATE_SQL),
    "airing_feed_rejects": (airings.airing_feed_rejects, airings.AIRING_FEED_REJECTS_SQL),
    "ad_creative_reach": (airings.ad_creative_reach, airings.AD_CREATIVE_REACH_SQL),
    "market_point_lookup": (airings.market_point_lookup, airings.MARKET_POINT_LOOKUP_SQL),
    "account_point_lookup": (accounts.account_point_lookup, accounts.ACCOUNT_POINT_LOOKUP_SQL),
    "raw_message_scan": (post_jobs.raw_message_scan, post_jobs.RAW_MESSAGE_SCAN_SQL),
    "message_parse_tolerant": (post_jobs.message_parse_tolerant, post_jobs.MESSAGE_PARSE_TOLERANT_SQL),
    "control_message_filter": (post_jobs.control_message_filter, post_jobs.CONTROL_MESSAGE_FILTER_SQL),
}


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.execute(sql)
    columns = [d[0] for d in rel.description]
    return columns, rel.fetchall()


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    tables = str(data_root / folder)
    actual = job(spark, tables)
    columns, rows = duckdb_rows(tables, sql)
    assert actual.columns == columns
    expected = [dict(zip(columns, [list(v) if isinstance(v, list) else v for v in r])) for r in rows]
    got = [{k: (list(v) if isinstance(v, list) else v) for k, v in r.asDict().items()} for r in actual.collect()]
    assert_same_rows(got, expected, columns)
