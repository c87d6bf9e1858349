"""Surges, tone margin and airing effects against plain Python."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from adpulse.operators import trends
from adpulse.plans import airings as airing_jobs
from adpulse.plans import dashboard
from adpulse.plans import posts as post_jobs
from tests.helpers import assert_same_rows

START = datetime(2016, 10, 1)


def test_surges_of_made_up_hours(spark):
    counts = {("calloway", 0): 12, ("calloway", 5): 40, ("calloway", 170): 10, ("calloway", 171): 30,
              ("calloway", 172): 30, ("calloway", 180): 9, ("calloway", 400): 15, ("none", 200): 50}
    rows = [(label, START + timedelta(hours=hour, minutes=i), ["b", "a"] if i % 2 else ["b"] if hour == 171 else ["a"])
            for (label, hour), n in counts.items() for i in range(n)] + [("both", None, ["x"])]
    staged = spark.createDataFrame(rows, "candidate string, date_time timestamp, hashtags array<string>")
    at = lambda hour: START + timedelta(hours=hour)
    found = sorted(tuple(r) for r in trends.mention_surges(staged).collect())
    assert found == [("calloway", at(170), at(173), 70, at(171), 30, "a"), ("calloway", at(400), at(401), 15, at(400), 15, "a")]


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_tone_margin(spark, data_root, name):
    folder = str(data_root / name)
    score = {(r["id"], r["pos"]): r["polarity"] for r in post_jobs.sentence_sentiment(spark, folder).collect()}
    about = defaultdict(list)
    for r in post_jobs.sentence_split(spark, folder).collect():
        text = r["sentence"].lower()
        first, second = ("harriet" in text or "calloway" in text), ("dexter" in text or "trumbull" in text)
        if first != second:
            about[r["id"]].append((first, score[r["id"], r["pos"]]))
    markets = defaultdict(list)
    for post, market in {(r["id"], r["dma_name"]) for r in post_jobs.post_enrich_batch(spark, folder).collect()}:
        if post is not None and market and market.strip(" "):
            markets[market] += about[post]
    expected = []
    for market, found in markets.items():
        sides = [[p for first, p in found if first == side] for side in (True, False)]
        means = [sum(s) / len(s) if s else None for s in sides]
        if found:
            expected.append({"dma_name": market, "calloway_sentences": len(sides[0]), "trumbull_sentences": len(sides[1]),
                             "calloway_polarity": means[0], "trumbull_polarity": means[1],
                             "tone_margin": None if None in means else means[0] - means[1]})
    assert expected
    assert_same_rows(dashboard.market_tone_margin(spark, folder).collect(), expected, list(expected[0]))


def test_ad_effects_match_a_fit_with_all_constants(spark, data_root):
    folder = str(data_root / "sf0.01")
    ads = {(r["dma_name"], r["candidate"], r["ad_date"], r["five_minute_interval"]): (r["pro_ads_count"], r["con_ads_count"])
           for r in dashboard.airing_rollup_floor(spark, folder).collect()}
    seen = defaultdict(list)
    for r in post_jobs.post_enrich_batch(spark, folder).where("date_time IS NOT NULL AND trim(dma_name) != ''").collect():
        pro, con = ads.get((r["dma_name"], r["candidate"], r["date"], r["five_minute_interval"]), (0, 0))
        seen[r["candidate"]].append(((r["dma_name"], r["date"]), pro, con, r["polarity"]))
    found = {r["candidate"]: r for r in dashboard.ad_effect_estimate(spark, folder).collect()}
    assert set(found) == set(seen)
    fitted = 0
    for label, rows in seen.items():
        days = sorted({d for d, *_ in rows})
        column = {d: i for i, d in enumerate(days)}
        x = np.zeros((len(rows), 2 + len(days)))
        for i, (day, pro, con, _) in enumerate(rows):
            x[i, 0], x[i, 1], x[i, 2 + column[day]] = pro, con, 1
        y = np.array([r[3] for r in rows])
        own = found[label]
        assert (own["posts"], own["market_days"]) == (len(rows), len(days))
        assert own["exposed_posts"] == sum(pro + con > 0 for _, pro, con, _ in rows)
        if np.linalg.matrix_rank(x) < x.shape[1]:
            assert own["pro_effect"] is None and own["con_error"] is None
            continue
        fitted += 1
        effects, *_ = np.linalg.lstsq(x, y, rcond=None)
        noise = ((y - x @ effects) ** 2).sum() / (len(rows) - len(days) - 2)
        errors = np.sqrt(noise * np.diag(np.linalg.inv(x.T @ x))[:2])
        assert np.allclose([own["pro_effect"], own["con_effect"]], effects[:2], atol=1e-9)
        assert np.allclose([own["pro_error"], own["con_error"]], errors, atol=1e-9)
    assert fitted


def test_effects_without_airings_are_null(spark, data_root):
    folder = str(data_root / "odd")
    posts = post_jobs.post_enrich_batch(spark, folder)
    none = airing_jobs.airing_snapshot_refresh(spark, folder).where("false")
    for r in trends.ad_effects(posts, none).collect():
        assert r["exposed_posts"] == 0 and r["pro_effect"] is None and r["pro_error"] is None
