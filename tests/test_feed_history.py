"""Nightly feed loads against runs of nights found one version at a time."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest

from adpulse.operators import feedhistory
from adpulse.plans.airings import airing_feed_history
from adpulse.schemas import AIRING_FEED, FEED_COLUMNS

FIRST = date(2016, 12, 1)


def version(i, message):
    """A made-up airing."""
    return tuple({"id": str(i), "message": message}.get(c) for c in FEED_COLUMNS)


def feed(spark, rows):
    return spark.createDataFrame(rows, AIRING_FEED)


def runs(nights):
    """``(version, first night, last night or None)`` for snapshots given by night."""
    days, out = sorted(nights), set()
    for v in {v for rows in nights.values() for v in rows}:
        start = None
        for i, day in enumerate(days):
            if v in nights[day]:
                start = start or day
            elif start:
                out.add((v, start, days[i - 1]))
                start = None
        if start:
            out.add((v, start, None))
    return out


def history(spark, log):
    return [(tuple(r)[:-2], r["valid_from"], r["valid_to"]) for r in feedhistory.feed_history(spark, log).collect()]


def test_random_nights(spark, scratch_dir):
    rng = random.Random(5)
    pool = [version(i, m) for i in range(6) for m in ("pro", "", None)]
    nights = {FIRST + timedelta(days=d): rng.choices(pool, k=rng.randint(5, 14)) for d in (0, 1, 2, 5, 6)}
    nights[FIRST + timedelta(days=7)] = []  # a night without any airing
    nights[FIRST + timedelta(days=8)] = nights[FIRST][:4]
    log = f"{scratch_dir}/log"
    table = airing_feed_history(spark, {n: feed(spark, rows) for n, rows in nights.items()}, log, f"{scratch_dir}/history")
    expected = runs(nights)
    found = history(spark, log)
    assert len(found) == len(set(found)) and set(found) == expected
    assert table.columns == [*FEED_COLUMNS, "valid_from", "valid_to"] and table.count() == len(expected)
    for night, rows in nights.items():
        stood = [tuple(r) for r in feedhistory.feed_on(spark, log, night).collect()]
        assert len(stood) == len(set(stood)) and set(stood) == set(rows)
    assert feedhistory.feed_on(spark, log, FIRST - timedelta(days=1)).count() == 0


def test_loading_again(spark, scratch_dir):
    log = f"{scratch_dir}/log"
    a, b, c = version(1, "pro"), version(2, "con"), version(3, None)
    second = FIRST + timedelta(days=1)
    feedhistory.load_snapshot(feed(spark, [a, b]), FIRST, log)
    feedhistory.load_snapshot(feed(spark, [a]), second, log)
    expected = {(a, FIRST, None), (b, FIRST, FIRST)}
    assert set(history(spark, log)) == expected
    feedhistory.load_snapshot(feed(spark, [a, a]), second, log)
    assert set(history(spark, log)) == expected
    feedhistory.load_snapshot(feed(spark, [b, c]), second, log)  # the night's feed, corrected
    assert set(history(spark, log)) == {(a, FIRST, FIRST), (b, FIRST, None), (c, second, None)}
    with pytest.raises(ValueError):
        feedhistory.load_snapshot(feed(spark, [a]), FIRST, log)
    assert feedhistory.loaded_nights(spark, log) == [FIRST, second]
