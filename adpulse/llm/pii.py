"""Personal data by weak supervision: patterns, gazetteers and context vote on spans, their
reliabilities are estimated without labels, and a classifier decides about the doubtful ones."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.session import materialize

# Patterns of the kinds of personal data, in the order in which spans are listed.  Possessive
# quantifiers keep the work and the stack small on very long runs; a match can only start
# where its run starts or the match before it ended.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Forms that only count if the votes say so.
SPELT_EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?[\[(]at[\])] ?[A-Za-z0-9-]{1,63}+(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]{1,63}+){1,8}+"
LOCAL_PHONE = r"(?<![0-9+().-])(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9])"
KINDS = ["email", "ip", "card", "phone"]
# First digits of payment cards by issuer.
ISSUERS = r"^(4|5[1-5]|2[2-7]|3[47]|3[068]|6)"
# Endings of common mail domains.
DOMAINS = r"(?i)(?:\.|[\[(]dot[\])]) ?(com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$"
# Words before a span that speak for or against personal data, perhaps with a short word between.
SPEAKS_FOR = r"(?i)\b(mail|contact|write|reach|call|phone|tel|mobile|fax|card|visa|pay|host|server|from|by|client)\W*(?:(?:to|me|us|at|on|is)\W+)?$"
SPEAKS_AGAINST = r"(?i)\b(version|v|isbn|issn|order|no|nr|serial|item|section|figure|table|license|licence)\W*$"
CONTEXT_CHARS = 24
VOTERS = ["pattern", "gazetteer", "context", "shape"]
# How often each labeler is taken to be right before its votes are compared with the others'.
TRUST = [0.95, 0.7, 0.95, 0.7]
ACCEPTED = 0.9


SPAN = "struct<start:int,kind:int,stop:int,certain:boolean,votes:array<int>,digits:int>"


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a right check digit."""
    def value(digit: Column, place: Column) -> Column:
        number = digit.cast("int")
        doubled = number * 2 - F.when(number > 4, 9).otherwise(0)
        return F.when(place % 2 == 0, number).otherwise(doubled)

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), value), F.lit(0), lambda total, d: total + d) % 10 == 0


def matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern, as an array of ``(start, stop, value, before)`` in code points.

    Positions come from the lengths of the text between matches; ``before`` is the end of
    that text.
    """
    found = F.filter(F.zip_with(
        F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value"),
                                    F.right(gap, F.lit(CONTEXT_CHARS)).alias("before"))), lambda m: m["value"].isNotNull())
    none = F.array().cast("array<struct<start:int,stop:int,value:string,before:string>>")

    def add(done: Column, m: Column) -> Column:
        start = done["end"] + m["gap"]
        stop = start + F.length(m["value"])
        span = F.struct(start.alias("start"), stop.alias("stop"), m["value"].alias("value"), m["before"].alias("before"))
        return F.struct(stop.alias("end"), F.concat(done["spans"], F.array(span)).alias("spans"))

    return F.aggregate(found, F.struct(F.lit(0).alias("end"), none.alias("spans")), add, lambda done: done["spans"])


def _candidates(text: Column, pattern: str, kind: str, guard: Column, certain: bool = True) -> Column:
    """Spans of a pattern with the votes of all labelers (1: personal data, -1: not, 0: none)."""
    def sign(condition: Column) -> Column:
        return F.when(condition, 1).otherwise(-1)

    def span(m: Column) -> Column:
        value = m["value"]
        digits = F.regexp_replace(value, "[^0-9]", "")
        count = F.length(digits)
        valid, known, shape = {
            "email": (F.lit(True), value.rlike(DOMAINS), F.length(value) <= 80),
            "ip": (value.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])(\.|$)){4}$"),
                   ~value.rlike(r"^(0|22[4-9]|2[3-5][0-9])\."), count >= 6),
            "card": (count.between(14, 19) & passes_luhn(digits), digits.rlike(ISSUERS), count.isin(15, 16)),
            "phone": (count.between(10, 15), ~digits.rlike("^0"), count.between(10, 13)),
        }[kind]
        context = F.when(m["before"].rlike(SPEAKS_AGAINST), -1).when(m["before"].rlike(SPEAKS_FOR), 1).otherwise(0)
        return F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["stop"].alias("stop"),
                        (valid if certain else F.lit(False)).alias("certain"),
                        F.array(sign(valid) if certain else F.lit(0), sign(known), context, sign(shape)).alias("votes"),
                        F.least(count, F.lit(20)).alias("digits"))

    return F.when(guard, F.transform(matches(text, pattern), span)).otherwise(F.array().cast(f"array<{SPAN}>"))


Pattern = tuple[int, tuple[int, ...], int, int]  # kind, votes, digits, number of spans


def estimate(patterns: Sequence[Pattern], rounds: int = 50) -> list[float]:
    """The chance that spans with each pattern of votes are personal data.

    Expectation-maximisation over labelers that err independently: chances weigh each
    labeler's record among true and false spans of a kind, and the records give new
    chances.  A labeler that does not vote (0) says nothing either way.  ``TRUST`` weighs as
    much as all spans of a kind, so it decides where votes alone cannot tell true from false.
    Spans that pass their pattern's checks are true throughout.
    """
    start = [sum(vote * log(trust / (1 - trust)) for vote, trust in zip(votes, TRUST)) for _, votes, _, _ in patterns]
    chance = [1.0 if votes[0] > 0 else 1 / (1 + exp(-odds)) for (_, votes, _, _), odds in zip(patterns, start)]
    spans: dict[int, int] = defaultdict(int)
    for kind, _, _, n in patterns:
        spans[kind] += n
    for _ in range(rounds):
        record: dict[tuple, float] = {}
        for kind, n in spans.items():
            for voter, trust in enumerate(TRUST):
                for truth, right in ((1, 1), (0, -1)):
                    record[kind, truth, voter, right] = n * trust
                    record[kind, truth, voter, -right] = n * (1 - trust)
        for (kind, votes, _, n), p in zip(patterns, chance):
            for truth, weight in ((1, p * n), (0, (1 - p) * n)):
                for voter, vote in enumerate(votes):
                    if vote:
                        record[kind, truth, voter, vote] += weight
        for i, (kind, votes, _, _) in enumerate(patterns):
            if votes[0] > 0:
                continue
            odds = 0.0  # true and false are equally likely before the votes
            for voter, vote in enumerate(votes):
                if vote:
                    odds += log(record[kind, 1, voter, vote] / (record[kind, 1, voter, 1] + record[kind, 1, voter, -1]))
                    odds -= log(record[kind, 0, voter, vote] / (record[kind, 0, voter, 1] + record[kind, 0, voter, -1]))
            chance[i] = 1 / (1 + exp(-max(-30.0, min(30.0, odds))))
    return chance


def fit_classifier(patterns: Sequence[Pattern], chance: Sequence[float], rounds: int = 300) -> dict[tuple, float]:
    """Logistic weights of a span's features (kind, each vote, number of digits), fitted to
    the estimated chances."""
    weights: dict[tuple, float] = defaultdict(float)
    past: dict[tuple, float] = defaultdict(lambda: 1e-8)
    total = sum(n for *_, n in patterns)
    for _ in range(rounds):
        slope: dict[tuple, float] = defaultdict(float)
        for (kind, votes, digits, n), wanted in zip(patterns, chance):
            features = [("kind", kind), ("digits", kind, digits), *[(name, v) for name, v in zip(VOTERS, votes) if v]]
            guess = 1 / (1 + exp(-max(-30.0, min(30.0, sum(weights[f] for f in features)))))
            for f in features:
                slope[f] += (wanted - guess) * n / total
        for f, s in slope.items():
            past[f] += s * s
            weights[f] += 0.3 * s / past[f] ** 0.5
    return weights


def _probability(span: Column, weights: dict[tuple, float]) -> Column:
    """The classifier's probability for a span, as an expression."""
    kinds, counts = range(len(KINDS)), range(21)
    look_up = lambda values, at: F.get(F.array(*[F.lit(float(v)) for v in values]), at)
    score = look_up([weights.get(("kind", k), 0.0) for k in kinds], span["kind"])
    score += look_up([weights.get(("digits", k, d), 0.0) for k in kinds for d in counts], span["kind"] * len(counts) + span["digits"])
    for i, name in enumerate(VOTERS):
        score += look_up([weights.get((name, v), 0.0) for v in (-1, 0, 1)], span["votes"][i] + 1)
    return 1 / (1 + F.exp(-score))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every row of ``docs`` (``doc_id``, ``text``): ``(doc_id, certain, spans)``.

    Both are arrays of ``(start, kind, stop)`` in code points, ordered by start and kind;
    ``kind`` is a position in ``KINDS``.  ``certain`` are the matches of the strict patterns that pass
    their checks: addresses with parts up to 255, card numbers with a right check digit,
    phone numbers of 10 to 15 digits.  ``spans`` adds looser matches (numbers that fail a
    check, phone numbers without a country code, spelt-out mail addresses) where a
    classifier is sure.  It learns without labels: pattern, gazetteer, context and shape
    labelers vote on every span, expectation-maximisation over the counts of vote patterns
    estimates how far each can be trusted, and the classifier is fitted to the outcome.
    Only those counts reach the driver; their number does not depend on the data's size.

    Null texts are empty.  Rows that repeat a ``doc_id`` each give a row; other columns are
    ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    numbers = text.rlike("[0-9]{3}|[0-9][.]")
    found = materialize(docs.select("doc_id", F.concat(
        _candidates(text, EMAIL, "email", F.contains(text, F.lit("@"))),
        _candidates(text, IP, "ip", numbers),
        _candidates(text, CARD, "card", text.rlike("[0-9][ -]?[0-9]")),
        _candidates(text, PHONE, "phone", F.contains(text, F.lit("+"))),
        _candidates(text, SPELT_EMAIL, "email", text.rlike(r"at[\])]"), certain=False),
        _candidates(text, LOCAL_PHONE, "phone", numbers, certain=False)).alias("found")))
    patterns = [(r["kind"], tuple(r["votes"]), r["digits"], r["n"]) for r in sorted(
        found.select(F.explode("found").alias("s")).groupBy("s.kind", "s.votes", "s.digits")
        .agg(F.count("*").alias("n")).collect())]
    weights = fit_classifier(patterns, estimate(patterns))
    certain = F.filter("found", lambda s: s["certain"])
    short = lambda spans: F.sort_array(F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["stop"])))
    clear = lambda s: ~F.exists("certain", lambda c: (c["start"] < s["stop"]) & (s["start"] < c["stop"]))
    return (found.withColumn("certain", short(certain))
            .withColumn("added", short(F.filter("found", lambda s: ~s["certain"] & (_probability(s, weights) >= ACCEPTED) & clear(s))))
            .select("doc_id", "certain", F.sort_array(F.concat("certain", "added")).alias("spans")))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")
