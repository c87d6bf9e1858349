"""Home markets of accounts against a plain count over the archive."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from adpulse.operators.homes import home_markets, with_home_markets
from adpulse.plans import posts as post_jobs
from tests import bruteforce
from tests.helpers import assert_same_rows

COLUMNS = ["id", "user_id", "date", "dma_name", "market_source"]


def _rows(spark, folder, name):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]


def named(market):
    return market is not None and market.strip(" ") != ""


def expected_rows(lines, gazetteer, lexicon):
    aliases, cities, markets = bruteforce.gazetteer_index(gazetteer)
    located = defaultdict(set)
    for file, value in lines:
        keys = bruteforce.object_keys(value) if ".tweets" in file else None
        if keys is None or len(keys) <= 2:
            continue
        post = bruteforce.flatten(bruteforce.parse(value))
        city, state, _ = bruteforce.resolve(post["place"], post["user_location"], aliases, cities)
        market = markets.get((city, state)) if city is not None else None
        if post["user_id"] is not None and post["id"] is not None and named(market):
            located[post["user_id"]].add((post["id"], market))
    homes = {}
    for user, pairs in located.items():
        market, n = Counter(m for _, m in pairs).most_common(1)[0]
        if 2 * n > len(pairs):
            homes[user] = market
    out = []
    for post in bruteforce.enrich(lines, gazetteer, lexicon):
        own = named(post["dma_name"])
        market = post["dma_name"] if own else homes.get(post["user_id"])
        source = "post" if own else "account" if market else None
        out.append({**post, "dma_name": market, "market_source": source})
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_given_archives(spark, data_root, folder):
    tables = str(data_root / folder)
    lines = [(r["file_name"], r["value"]) for r in _rows(spark, tables, "message_lines")]
    expected = expected_rows(lines, _rows(spark, tables, "gazetteer"), _rows(spark, tables, "sentiment_lexicon"))
    actual = post_jobs.post_home_market(spark, tables).collect()
    assert_same_rows(actual, expected, COLUMNS)
    if folder == "sf0.01":
        assert {r["market_source"] for r in actual} == {"post", "account", None}


def test_majorities_and_repeats(spark):
    located = spark.createDataFrame(
        [(1, 10, "X"), (1, 11, "X"), (1, 12, "Y"), (1, 13, None), (1, 14, " "), (1, 15, ""),  # X has two of three
         (2, 20, "X"), (2, 21, "Y"), (2, 21, "Y"), (2, 21, "Y"),  # a repeated delivery makes no majority
         (3, 30, "X"), (3, None, "Y"), (3, None, "Y"), (None, 40, "X")], "user_id long, id long, dma_name string")
    homes = home_markets(located)
    assert {tuple(r) for r in homes.collect()} == {(1, "X"), (3, "X")}
    assert home_markets(located.limit(0)).count() == 0
    posts = spark.createDataFrame([(1, 1, "Y"), (2, 1, None), (3, 1, " "), (4, 2, None), (5, None, ""), (6, None, "Z"), (2, 1, None)],
                                  "id long, user_id long, dma_name string")
    assert sorted((r["id"], r["dma_name"], r["market_source"]) for r in with_home_markets(posts, homes).collect()) == [
        (1, "Y", "post"), (2, "X", "account"), (2, "X", "account"), (3, "X", "account"), (4, None, None), (5, None, None), (6, "Z", "post")]
