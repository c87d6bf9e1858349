"""Jobs resolving locations with the gazetteer, and location-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import geo
from adpulse.operators import reports
from adpulse.plans.common import inputs, posts, staged_messages
from adpulse.schemas import GAZETTEER
from adpulse.sources.files import read_headerless_csv, write_headerless_csv


def state_alias_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state name and state code, each mapped to its code."""
    return geo.state_aliases(inputs(spark, tables_dir).gazetteer)


def state_city_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each state's distinct place names in code-point order."""
    return geo.state_city_lists(inputs(spark, tables_dir).gazetteer)


def location_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(city, state) and the text it came from, per distinct (place, profile location)."""
    t = inputs(spark, tables_dir)
    pairs = staged_messages(spark, tables_dir).select("place", "user_location").distinct()
    return geo.resolve_locations(pairs, t.gazetteer).select("place", "user_location", "city", "state", "source")


def market_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The TV market of each resolved (city, state), one row per place however often listed."""
    t = inputs(spark, tables_dir)
    resolved = location_resolve(spark, tables_dir)
    cities = resolved.where(F.col("city").isNotNull() & F.col("state").isNotNull()).select("city", "state").distinct()
    return cities.join(geo.market_table(t.gazetteer), ["city", "state"], "left").select(
        "city", "state", "dma_key", "dma_name")


def gazetteer_duplicate_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places listed more than once in a state."""
    return geo.duplicate_places(inputs(spark, tables_dir).gazetteer)


def location_coverage_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily share of relevant posts with a place, a state and a market."""
    return reports.location_coverage(posts(spark, tables_dir))


def unresolved_location_top(spark: SparkSession, tables_dir: str, top: int = 100) -> DataFrame:
    """The most frequent profile locations of relevant posts that found no market."""
    return reports.unresolved_locations(posts(spark, tables_dir), top)


def gazetteer_latin1_read(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless Latin-1 gazetteer file with the gazetteer schema."""
    return read_headerless_csv(spark, path, GAZETTEER, encoding="ISO-8859-1", multiline=True)


def write_gazetteer_latin1(df: DataFrame, path: str) -> None:
    """Write a gazetteer as headerless Latin-1 comma-separated text."""
    write_headerless_csv(df, path, encoding="ISO-8859-1")


# Reference SQL (DuckDB, input tables registered as views under their names).

STATE_ALIAS_TABLE_SQL = """
SELECT DISTINCT state_name AS alias, state_abbrev AS state, 'name' AS kind FROM gazetteer
WHERE state_name IS NOT NULL AND state_abbrev IS NOT NULL
UNION
SELECT DISTINCT state_abbrev, state_abbrev, 'code' FROM gazetteer
WHERE state_name IS NOT NULL AND state_abbrev IS NOT NULL
"""

STATE_CITY_LISTS_SQL = """
SELECT state_abbrev AS state, list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)) AS names,
  CAST(count(DISTINCT name) AS INTEGER) AS n_names
FROM gazetteer WHERE state_abbrev IS NOT NULL GROUP BY state_abbrev
"""

GAZETTEER_DUPLICATE_PLACES_SQL = """
SELECT name, state_abbrev, count(*) AS listings, count(DISTINCT dma_key) AS markets, min(key) AS lowest_key,
  arg_min([dma_name], key)[1] AS chosen_market
FROM gazetteer GROUP BY name, state_abbrev HAVING count(*) > 1
"""
