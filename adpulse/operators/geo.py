"""Resolving free-text locations to a (city, state) pair and a TV market with the gazetteer.

Matching is case-sensitive with no word boundaries:

* state: the state alias (name or two-letter code) occurring leftmost in the text; at
  one position names beat codes, then the smaller alias in code-point order wins;
* city: among the resolved state's place names, the one occurring leftmost in the text;
  at one position the smaller name in code-point order wins (so ``York`` beats
  ``York Haven``);
* a tagged place ``City, State`` is searched part by part (state in the second
  comma-separated part, city in the first); it is preferred when its city resolves,
  else the profile location is used.

Scale: the work runs once per distinct location text, not per post.  The state search
is one regular expression built from the alias table, which is bounded by the number of
states; the city search runs over one state's name list, attached by a join on the
state code with the (bounded) per-state lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def state_aliases(gazetteer: DataFrame) -> DataFrame:
    """``(alias, state, kind)``: every state name and every state code, each mapped to its code."""
    states = gazetteer.where(F.col("state_name").isNotNull() & F.col("state_abbrev").isNotNull())
    names = states.select(F.col("state_name").alias("alias"), F.col("state_abbrev").alias("state"),
                          F.lit("name").alias("kind"))
    codes = states.select(F.col("state_abbrev").alias("alias"), F.col("state_abbrev").alias("state"),
                          F.lit("code").alias("kind"))
    return names.unionByName(codes).distinct()


def state_city_lists(gazetteer: DataFrame) -> DataFrame:
    """``(state, names, n_names)``: each state's distinct place names in code-point order."""
    return (gazetteer.where(F.col("state_abbrev").isNotNull())
            .groupBy(F.col("state_abbrev").alias("state"))
            .agg(F.array_sort(F.collect_set("name")).alias("names"))
            .withColumn("n_names", F.size("names").cast("int")))


def _java_literal(text: str) -> str:
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"


def state_pattern(aliases: DataFrame) -> tuple[str, dict[str, str]]:
    """A regular expression whose leftmost match is the winning alias, and the alias map.

    Alternatives are ordered names first, then codes, each in code-point order, so at
    one position the regex engine picks the same alias the resolution rule does.  The
    alias table has a name and a code for each state, collected once to build the pattern.
    """
    rows = aliases.collect()
    order = {"name": 0, "code": 1}
    ranked = sorted(((order[r["kind"]], r["alias"], r["state"]) for r in rows if r["alias"]))
    mapping: dict[str, str] = {}
    alternatives: list[str] = []
    for _, alias, state in ranked:
        if alias not in mapping:
            mapping[alias] = state
            alternatives.append(_java_literal(alias))
    pattern = "|".join(alternatives) if alternatives else r"(?!x)x"
    return pattern, mapping


def find_state(text, pattern: str, mapping: dict[str, str]):
    """State code of the leftmost alias in ``text``; null when none occurs."""
    found = F.regexp_extract(F.coalesce(text, F.lit("")), f"({pattern})", 1)
    lookup = F.create_map(*[x for kv in mapping.items() for x in (F.lit(kv[0]), F.lit(kv[1]))]) \
        if mapping else F.create_map().cast("map<string,string>")
    return F.when(found != "", F.element_at(lookup, found))


def find_city(text, names, longest: bool = False):
    """The name in ``names`` occurring leftmost in ``text``.

    At one position the smaller name in code-point order wins (``York`` before
    ``York Haven``); ``longest`` prefers the longest name there instead.
    """
    hits = F.filter(names, lambda n: F.instr(text, n) > 0)

    def rank(n):
        length = -F.length(n) if longest else F.lit(0)
        return F.struct(F.instr(text, n).alias("at"), length.alias("len"), n.alias("name"))

    return F.array_min(F.transform(hits, rank))["name"]


def resolve_locations(pairs: DataFrame, gazetteer: DataFrame, prefer: str = "place",
                      longest: bool = False) -> DataFrame:
    """Adds ``city``, ``state`` and ``source`` to distinct ``(place, user_location)`` rows.

    ``prefer="place"`` uses the tagged place when its city resolves, else the profile;
    ``prefer="profile"`` ignores the tagged place.  ``longest`` prefers the longest
    place name among those starting at the leftmost position.
    """
    pattern, mapping = state_pattern(state_aliases(gazetteer))
    lists = state_city_lists(gazetteer).select("state", "names")

    has_comma = F.col("place").contains(",")
    located = pairs.select(
        "*",
        F.when(has_comma, F.split_part(F.col("place"), F.lit(","), F.lit(1))).alias("_place_city_text"),
        F.when(has_comma, find_state(F.split_part(F.col("place"), F.lit(","), F.lit(2)), pattern, mapping))
        .alias("_place_state"),
        find_state(F.col("user_location"), pattern, mapping).alias("_profile_state"),
    )
    place_lists = lists.select(F.col("state").alias("_place_state"), F.col("names").alias("_place_names"))
    profile_lists = lists.select(F.col("state").alias("_profile_state"), F.col("names").alias("_profile_names"))
    joined = (located.join(place_lists, "_place_state", "left")
              .join(profile_lists, "_profile_state", "left"))
    place_city = find_city(F.col("_place_city_text"), F.col("_place_names"), longest)
    profile_city = find_city(F.col("user_location"), F.col("_profile_names"), longest)
    with_cities = joined.withColumn("_place_city", place_city).withColumn("_profile_city", profile_city)

    use_place = F.col("_place_city").isNotNull() if prefer == "place" else F.lit(False)
    out = with_cities.select(
        *pairs.columns,
        F.when(use_place, F.col("_place_city")).otherwise(F.col("_profile_city")).alias("city"),
        F.when(use_place, F.col("_place_state")).otherwise(F.col("_profile_state")).alias("state"),
        F.when(use_place, F.lit("place"))
        .when(F.col("_profile_state").isNotNull(), F.lit("profile")).alias("source"),
    )
    return out


def market_table(gazetteer: DataFrame) -> DataFrame:
    """``(city, state, dma_key, dma_name)``: for each place name and state, the market of
    its lowest-keyed gazetteer row (a place listed twice must not multiply posts)."""
    return (gazetteer.groupBy(F.col("name").alias("city"), F.col("state_abbrev").alias("state"))
            .agg(F.min_by(F.struct("dma_key", "dma_name"), F.col("key")).alias("m"))
            .select("city", "state", F.col("m.dma_key").alias("dma_key"), F.col("m.dma_name").alias("dma_name")))


def duplicate_places(gazetteer: DataFrame) -> DataFrame:
    """Places listed more than once in a state, with the market the lowest key picks."""
    return (gazetteer.groupBy("name", "state_abbrev").agg(
        F.count("*").alias("listings"),
        F.countDistinct("dma_key").alias("markets"),
        F.min("key").alias("lowest_key"),
        F.min_by("dma_name", "key").alias("chosen_market"),
    ).where(F.col("listings") > 1))
