"""Ads on screen, peaks of ads, audiences, rhythms and word pairs against plain-Python versions."""

from __future__ import annotations

import cmath
import math
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from adpulse.operators.audiences import account_summaries, audience_overlap, posting_rhythm
from adpulse.operators.exposure import on_screen
from adpulse.plans import accounts, dashboard
from adpulse.plans import airings as airing_jobs
from adpulse.plans import posts as post_jobs
from adpulse.plans.common import staged_messages
from tests import bruteforce
from tests.helpers import assert_same_rows

SIDES = ("calloway", "trumbull")


@pytest.fixture(scope="module")
def odd(spark, data_root):
    folder = str(data_root / "odd")
    posts = [r.asDict() for r in post_jobs.post_enrich_batch(spark, folder).collect() if (r["dma_name"] or "").strip(" ") and r["date"]]
    return folder, posts, [r.asDict() for r in airing_jobs.airing_snapshot_refresh(spark, folder).collect()]


def seconds_on_screen(airings):
    """Counts every second of every day on its own."""
    spots = {(a["id"], a["location"]): a for a in airings if a["location"] and a["start_time"] and a["end_time"] and a["start_time"] < a["end_time"]}
    running, ids = defaultdict(lambda: [0, 0, 0]), defaultdict(set)
    for (i, market), a in spots.items():
        at = a["start_time"]
        while at < a["end_time"]:
            tally = running[market, at]
            tally[0] += 1
            if a["candidates"] in SIDES:
                tally[1 + SIDES.index(a["candidates"])] += 1
            ids[market, at.date()].add(i)
            at += timedelta(seconds=1)
    days = defaultdict(list)
    for (market, at), tally in running.items():
        days[market, at.date()].append((at, tally))
    out = []
    for (market, day), own in days.items():
        most = max(t[0] for _, t in own)
        out.append({"dma_name": market, "date": day, "airings": len(ids[market, day]), "ad_seconds": len(own),
                    "contest_seconds": sum(t[1] > 0 and t[2] > 0 for _, t in own), "peak_airings": most,
                    "peak_start": min(at for at, t in own if t[0] == most)})
    return out


def test_ads_on_screen(spark, odd):
    expected = seconds_on_screen(odd[2])
    assert sum(r["contest_seconds"] for r in expected) > 0
    assert_same_rows(dashboard.airings_on_screen(spark, odd[0]).collect(), expected, list(expected[0]))


def test_ads_that_touch_and_cross_midnight(spark):
    rows = [("1", "M", "calloway", "2016-10-01 20:00:00", "2016-10-01 20:00:30"), ("2", "M", "both", "2016-10-01 20:00:30", "2016-10-01 20:01:00"),
            ("3", "N", "calloway", "2016-10-01 23:59:50", "2016-10-02 00:00:20"), ("4", "N", "trumbull", "2016-10-02 00:00:10", "2016-10-02 00:00:40"),
            ("4", "N", "trumbull", "2016-10-02 00:00:10", "2016-10-02 00:00:40"), ("5", "M", None, "2016-10-01 20:00:00", "2016-10-01 20:00:00")]
    airings = spark.createDataFrame(rows, "id string, location string, candidates string, s string, e string").select(
        "id", "location", "candidates", F.to_timestamp("s").alias("start_time"), F.to_timestamp("e").alias("end_time"))
    expected = seconds_on_screen([r.asDict() for r in airings.collect()])
    assert_same_rows(on_screen(airings).collect(), expected, list(expected[0]))
    assert {(r["dma_name"], r["ad_seconds"], r["peak_airings"]) for r in expected} == {("M", 60, 1), ("N", 10, 1), ("N", 40, 2)}


def plain_peak_effect(posts, airings, span=14, most=5):
    out = []
    markets = {p["dma_name"] for p in posts} | {a["location"] for a in airings if a["location"]}
    for side in SIDES:
        ads = Counter((a["location"], a["ad_date"]) for a in airings if a["location"] and a["ad_date"] and a["candidates"] == side)
        own = defaultdict(lambda: defaultdict(list))
        for p in posts:
            if p["candidate"] == side:
                own[p["dma_name"]][p["date"]].append(p["polarity"])
        mean = lambda values: sum(values) / len(values)
        for market in {m for m, _ in ads}:
            peak = min((-n, day) for (m, day), n in ads.items() if m == market)[1]
            before, after = ([peak + timedelta(days=i) for i in period] for period in (range(-span, 0), range(span)))
            gather = lambda m, days: [p for day in days for p in own[m][day]] if m in own else []
            balance = lambda m, day: sum((p > 1e-6) - (p < -1e-6) for p in own[m].get(day, []))
            if not gather(market, before) or not gather(market, after):
                continue
            peers = sorted((sum((balance(market, day) - balance(m, day)) ** 2 for day in before), m) for m in markets
                           if m != market and gather(m, before) and gather(m, after) and not any((m, day) in ads for day in before + after))[:most]
            if peers:
                change = lambda m: mean(gather(m, after)) - mean(gather(m, before))
                own_change, peer_change = change(market), mean([change(m) for _, m in peers])
                out.append({"dma_name": market, "candidate": side, "peak_date": peak, "posts_before": len(gather(market, before)),
                            "posts_after": len(gather(market, after)), "polarity_change": own_change, "peers": len(peers),
                            "peer_change": peer_change, "effect": own_change - peer_change})
    return out


def test_effect_of_the_heaviest_day(spark, odd):
    expected = plain_peak_effect(odd[1], odd[2])
    assert len(expected) > 10
    assert_same_rows(dashboard.ad_peak_effect(spark, odd[0]).collect(), expected, list(expected[0]))


def test_audiences_of_any_span(spark, odd):
    _, posts, _ = odd
    posted = [p for p in posts if p["user_id"] is not None]
    last = max(p["date"] for p in posted)
    for days in (7, 30):
        users = defaultdict(lambda: (set(), set()))
        for p in posted:
            for later in range(days):
                if (day := p["date"] + timedelta(days=later)) <= last:
                    for side, own in zip(SIDES, users[p["dma_name"], day]):
                        if p["candidate"] in (side, "both"):
                            own.add(p["user_id"])
        # So few accounts are counted exactly.
        expected = [{"dma_name": m, "last_day": day, "calloway_accounts": len(a), "trumbull_accounts": len(b), "shared_accounts": len(a & b)}
                    for (m, day), (a, b) in users.items()]
        assert_same_rows(dashboard.contender_audience_overlap(spark, odd[0], days).collect(), expected, list(expected[0]))


def test_error_of_large_audiences(spark):
    posts = spark.range(300_000).select(
        F.lit("M").alias("dma_name"), F.date_add(F.lit(date(2016, 10, 1)), (F.col("id") % 5).cast("int")).alias("date"),
        (F.col("id") % 100_000).alias("user_id"), F.when(F.col("id") % 100_000 < 60_000, "calloway").when(F.col("id") % 2 == 0, "both").otherwise("trumbull").alias("candidate"))
    row = [r for r in audience_overlap(account_summaries(posts)).collect() if r["last_day"] == date(2016, 10, 5)][0]
    for name, exact in (("calloway_accounts", 80_000), ("trumbull_accounts", 40_000), ("shared_accounts", 20_000)):
        assert abs(row[name] - exact) <= 0.05 * 100_000


def plain_rhythm(staged, min_times=20, min_days=10):
    times = defaultdict(set)
    for r in staged:
        if r["user_screen_name"] is not None and r["date_time"] is not None:
            times[r["user_screen_name"]].add(int(r["date_time"].replace(tzinfo=timezone.utc).timestamp()))
    out = []
    for name, own in times.items():
        if len(own) >= min_times and len({t // 86_400 for t in own}) >= min_days:
            strengths = {p: abs(sum(cmath.exp(2j * math.pi * (t % (60 * p)) / (60 * p)) for t in own)) / len(own) for p in range(1, 121)}
            best = max(strengths.values())
            out.append({"user_screen_name": name, "times": len(own), "period_minutes": max(p for p, s in strengths.items() if s >= best - 1e-6), "strength": best})
    return out


def test_posting_rhythm(spark, odd):
    rows = [r.asDict() for r in staged_messages(spark, odd[0]).collect()]
    expected = plain_rhythm(rows)
    assert len(expected) >= 1
    assert_same_rows(accounts.account_posting_rhythm(spark, odd[0]).collect(), expected, list(expected[0]), tol=1e-7)


def test_timers_are_found(spark):
    start = datetime(2016, 10, 1)
    timer = [("timer", start + timedelta(minutes=7 + 30 * i)) for i in range(0, 700, 3)]  # made-up account on a timer
    person = [("person", start + timedelta(seconds=(7919 * i * i) % 2_000_000)) for i in range(300)]
    found = {r["user_screen_name"]: r for r in posting_rhythm(spark.createDataFrame(timer + person, "user_screen_name string, date_time timestamp")).collect()}
    assert found["timer"]["period_minutes"] == 90 and found["timer"]["strength"] == pytest.approx(1)
    assert found["person"]["strength"] < 0.4


def test_telling_word_pairs(spark, odd):
    texts = {}
    for r in staged_messages(spark, odd[0]).select("id", "text").collect():
        if r["id"] is not None and r["text"] is not None:
            texts[r["id"]] = min(texts.get(r["id"], r["text"]), r["text"])
    counts, totals = defaultdict(Counter), Counter()
    for text in map(bruteforce.clean, texts.values()):
        side = bruteforce.label(text)
        if side in SIDES:
            totals[side] += 1
            pairs = set()
            for sentence in bruteforce.sentences(text):
                words = re.findall(r"[a-z']+", sentence.lower())
                pairs |= {" ".join(p) for p in zip(words, words[1:]) if not re.search("harriet|calloway|dexter|trumbull", " ".join(p))}
            for pair in pairs:
                counts[pair][side] += 1
    expected = []
    for pair, own in counts.items():
        odds, spread = [], 0
        for side in SIDES:
            x, rest = own[side] + 0.5, totals[side] - own[side] + 0.5
            odds.append(math.log(x / rest))
            spread += 1 / x + 1 / rest
        expected.append({"pair": pair, "calloway_posts": own["calloway"], "trumbull_posts": own["trumbull"], "contrast": (odds[0] - odds[1]) / math.sqrt(spread)})
    assert_same_rows(dashboard.contender_word_pairs(spark, odd[0]).collect(), expected, list(expected[0]))
