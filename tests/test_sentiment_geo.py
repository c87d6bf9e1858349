"""Sentiment rules and location resolution on small tables built here."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adpulse.operators import geo, sentiment
from adpulse.operators.posts import attach_location
from adpulse.schemas import GAZETTEER
from tests import bruteforce

# A small lexicon, texts and gazetteer made up for the test.
LEXICON = [
    ("good", "word", 0.5, 0.5, None), ("great", "word", 0.75, 0.75, None), ("bad", "word", -0.5, 0.75, None),
    ("awful", "word", -1.0, 1.0, None), ("very", "intensifier", None, None, 1.5),
    ("not", "negator", None, None, -0.5),
]
LEXICON_SCHEMA = "token string, kind string, polarity double, subjectivity double, factor double"

TEXT_CASES = [
    ("Trumbull was great", 0.75, 0.75),
    ("HARRIET is very good!", 0.75, 0.75),
    ("Calloway and Trumbull were bad", -0.5, 0.75),
    ("Dexter was awful. Harriet was good.", 0.5, 1.0),
    ("Calloway is not good", -0.25, 0.5),
    ("Trumbull was awful. See you Monday.", 0.0, 1.0),
    ("#CallowayTrumbull", 0.0, 0.0),
    ("Harriet is very great", 1.0, 1.0),
    ("Trumbull is not very good", -0.375, 0.75),
    ("good weather, bad traffic", 0.0, 0.625),
    ("", 0.0, 0.0),
    ("...", 0.0, 0.0),
]


@pytest.fixture()
def lexicon(spark):
    return spark.createDataFrame(LEXICON, LEXICON_SCHEMA)


def test_text_cases(spark, lexicon):
    units = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(TEXT_CASES)], "id long, text string")
    scores = {r["id"]: (r["polarity"], r["subjectivity"])
              for r in sentiment.score_units(units, lexicon, ["id"]).collect()}
    for i, (text, p, s) in enumerate(TEXT_CASES):
        assert scores[i] == pytest.approx((p, s)), text


def test_modifiers_without_a_factor_change_nothing(spark):
    lexicon = spark.createDataFrame([*LEXICON[:4], ("very", "intensifier", None, None, None), ("not", "negator", None, None, None)], LEXICON_SCHEMA)
    texts = ["very good", "not good", "not very good"]
    units = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    assert {tuple(r) for r in sentiment.score_units(units, lexicon, ["id"]).collect()} == {(i, 0.5, 0.5) for i in range(3)}


def test_sentence_split_and_scores_match_plain_python(spark, lexicon):
    # Made-up texts with odd spacing and punctuation.
    texts = ["  Hi!  Not very bad... ok?  ", "no end", "a.b.c", "  lead. trail  ", "!!!", "very very good."]
    units = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    rows = sentiment.split_sentences(units, ["id"]).collect()
    got = {}
    for r in rows:
        got.setdefault(r["id"], []).append((r["pos"], r["sentence"]))
    for i, t in enumerate(texts):
        assert [s for _, s in sorted(got.get(i, []))] == bruteforce.sentences(t)
    lex = {r[0]: dict(zip(["token", "kind", "polarity", "subjectivity", "factor"], r)) for r in LEXICON}
    scored = sentiment.score_sentences(sentiment.split_sentences(units, ["id"]), lexicon, ["id"]).collect()
    for r in scored:
        sentence = dict(got[r["id"]])[r["pos"]]
        p, s, hits = bruteforce.sentence_score(sentence, lex)
        assert (r["polarity"], r["subjectivity"], r["hits"]) == pytest.approx((p, s, hits))


GAZ_ROWS = [
    ("Denver", 1, 1, "Denver CO", "Colorado", "CO"),
    ("Aurora", 2, 1, "Denver CO", "Colorado", "CO"),
    ("Cleveland", 3, 2, "Cleveland OH", "Ohio", "OH"),
    ("Reno", 4, 3, "Reno NV", "Nevada", "NV"),
    ("Erie", 5, 4, "Erie PA", "Pennsylvania", "PA"),
    ("York", 6, 5, "Harrisburg PA", "Pennsylvania", "PA"),
    ("York Haven", 7, 5, "Harrisburg PA", "Pennsylvania", "PA"),
    ("Seattle", 8, 6, "Seattle WA", "Washington", "WA"),
    ("Washington", 9, 7, "Washington DC", "District of Columbia", "DC"),
    ("Cañon City", 10, 8, "Pueblo CO", "Colorado", "CO"),
    ("Aurora", 11, 8, "Pueblo CO", "Colorado", "CO"),
]

LOCATION_CASES = [
    ("Denver, CO", "CO", "Denver"),
    ("Cleveland, Ohio", "OH", "Cleveland"),
    ("Nevada, near Reno", "NV", "Reno"),
    ("Erie PA", "PA", "Erie"),
    ("York Haven, PA", "PA", "York"),
    ("Aurora, CO", "CO", "Aurora"),
    ("Washington, DC", "WA", None),
    ("denver, co", None, None),
    ("Philly burbs", None, None),
    (None, None, None),
    ("Cañon City, CO", "CO", "Cañon City"),
]


@pytest.fixture()
def gazetteer(spark):
    return spark.createDataFrame(GAZ_ROWS, GAZETTEER)


def test_location_cases(spark, gazetteer):
    pairs = spark.createDataFrame([(None, loc) for loc, _, _ in LOCATION_CASES], "place string, user_location string")
    got = {r["user_location"]: (r["state"], r["city"]) for r in geo.resolve_locations(pairs, gazetteer).collect()}
    for loc, state, city in LOCATION_CASES:
        assert got[loc] == (state, city), loc


def test_longest_city_option(spark, gazetteer):
    pairs = spark.createDataFrame([(None, "York Haven, PA"), (None, "Erie and York, PA")],
                                  "place string, user_location string")
    got = {r["user_location"]: r["city"] for r in geo.resolve_locations(pairs, gazetteer, longest=True).collect()}
    assert got == {"York Haven, PA": "York Haven", "Erie and York, PA": "Erie"}


def test_place_preferred_and_profile_as_written(spark, gazetteer):
    pairs = spark.createDataFrame([("Reno, NV", "Denver, CO"), ("Reno", "Denver, CO"), ("Nowhere, XX", "Erie PA")],
                                  "place string, user_location string")
    default = {(r["place"]): (r["city"], r["source"]) for r in geo.resolve_locations(pairs, gazetteer).collect()}
    assert default == {"Reno, NV": ("Reno", "place"), "Reno": ("Denver", "profile"), "Nowhere, XX": ("Erie", "profile")}
    legacy = {r["place"]: r["city"] for r in geo.resolve_locations(pairs, gazetteer, prefer="profile").collect()}
    assert legacy["Reno, NV"] == "Denver"


def test_market_lookup_does_not_multiply_rows(spark, gazetteer):
    posts = spark.createDataFrame([(1, None, "Aurora, CO"), (2, None, "Aurora, CO"), (3, None, "Philly")],
                                  "id long, place string, user_location string")
    kept = attach_location(posts, gazetteer).collect()
    assert len(kept) == 3
    assert {r["id"]: r["dma_name"] for r in kept} == {1: "Denver CO", 2: "Denver CO", 3: None}
    fanned = attach_location(posts, gazetteer, fan_out=True).collect()
    assert sorted(r["dma_name"] or "" for r in fanned) == ["", "Denver CO", "Denver CO", "Pueblo CO", "Pueblo CO"]


def test_alias_table_and_city_lists(spark, gazetteer):
    aliases = {(r["alias"], r["state"], r["kind"]) for r in geo.state_aliases(gazetteer).collect()}
    assert ("Colorado", "CO", "name") in aliases and ("CO", "CO", "code") in aliases
    assert len(aliases) == 2 * 6
    lists = {r["state"]: (list(r["names"]), r["n_names"]) for r in geo.state_city_lists(gazetteer).collect()}
    assert lists["CO"] == (["Aurora", "Cañon City", "Denver"], 3)
    assert lists["PA"][0] == ["Erie", "York", "York Haven"]


def test_duplicate_places(spark, gazetteer):
    rows = geo.duplicate_places(gazetteer).collect()
    assert [(r["name"], r["listings"], r["markets"], r["lowest_key"], r["chosen_market"]) for r in rows] == [
        ("Aurora", 2, 2, 2, "Denver CO")]


def test_resolution_does_not_depend_on_partitioning(spark, gazetteer):
    pairs = spark.createDataFrame([(None, loc) for loc, _, _ in LOCATION_CASES] * 3, "place string, user_location string")
    one = sorted(map(tuple, geo.resolve_locations(pairs.coalesce(1), gazetteer).collect()), key=str)
    many = sorted(map(tuple, geo.resolve_locations(pairs.repartition(7), gazetteer).collect()), key=str)
    assert one == many


WORDS = ["good", "great", "bad", "awful", "very", "not", "VERY", "Not", "the", "don't", " ", " ", ". ", "! ", "?",
         "...", " ", "x1"]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.sampled_from(WORDS), max_size=12).map(" ".join), min_size=20, max_size=40))
def test_scores_of_random_texts_match_plain_python(spark, texts):
    """Texts pieced together at random from lexicon words, modifiers and punctuation
    (made up for the test) score as the plain rules say."""
    units = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    lexicon = spark.createDataFrame(LEXICON, LEXICON_SCHEMA)
    lex = {r[0]: dict(zip(["token", "kind", "polarity", "subjectivity", "factor"], r)) for r in LEXICON}
    got = {r["id"]: (r["polarity"], r["subjectivity"]) for r in sentiment.score_units(units, lexicon, ["id"]).collect()}
    for i, t in enumerate(texts):
        assert got[i] == pytest.approx(bruteforce.text_score(t, lex)), t


PLACE_PIECES = ["Denver", "Aurora", "York", "York Haven", "Erie", "Washington", "Colorado", "CO", "PA", "DC", "WA",
                "Pennsylvania", "District of Columbia", "Ohio", "Cleveland", ", ", " ", "near ", "co"]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.lists(st.sampled_from(PLACE_PIECES), max_size=4).map("".join)),
                          st.one_of(st.none(), st.lists(st.sampled_from(PLACE_PIECES), max_size=5).map("".join))),
                min_size=20, max_size=50, unique=True))
def test_resolution_of_random_locations_matches_plain_python(spark, pairs):
    """Place and profile texts pieced together at random (made up for the test) resolve as
    the plain rules say."""
    gazetteer = spark.createDataFrame(GAZ_ROWS, GAZETTEER)
    rows = [dict(zip(GAZETTEER.fieldNames(), r)) for r in GAZ_ROWS]
    aliases, cities, _ = bruteforce.gazetteer_index(rows)
    df = spark.createDataFrame(pairs, "place string, user_location string")
    got = {(r["place"], r["user_location"]): (r["city"], r["state"], r["source"])
           for r in geo.resolve_locations(df, gazetteer).collect()}
    for place, loc in pairs:
        assert got[(place, loc)] == bruteforce.resolve(place, loc, aliases, cities), (place, loc)
