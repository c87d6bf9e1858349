"""Precision and recall of the spans that weak supervision adds to the strict patterns.

All names, addresses and numbers are made up for the test.
"""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from adpulse.llm import pii

NAMES = ["mira.holt", "tobin", "anka_r", "j.velden", "suri99"]
HOSTS = ["example", "mailhaus", "north-post"]
ENDINGS = ["com", "org", "de", "net"]
FILLER = ["The meeting was moved to the larger room.", "Nobody had counted the chairs before.", "It rained until the evening."]


def spelt_address(rng):
    return f"{rng.choice(NAMES)} [at] {rng.choice(HOSTS)} [dot] {rng.choice(ENDINGS)}"


def dotted_address(rng):
    return f"{rng.choice(NAMES)}(at){rng.choice(HOSTS)}.{rng.choice(ENDINGS)}"


def local_phone(rng):
    return f"({rng.randint(201, 989)}) {rng.randint(200, 999)}-{rng.randint(1000, 9999)}"


def numbered(rng):
    return f"{rng.randint(201, 989)}-{rng.randint(200, 999)}-{rng.randint(1000, 9999)}"


def international(rng):
    return f"+{rng.randint(1, 9)} {rng.randint(201, 989)} {rng.randint(200, 999)} {rng.randint(1000, 9999)}"


def plain_address(rng):
    return f"{rng.choice(NAMES)}@{rng.choice(HOSTS)}.{rng.choice(ENDINGS)}"


def long_number(rng):
    return str(rng.randint(10**17, 10**18 - 1))


# Sentence, the maker of its value, the value's kind, and whether it is personal data.
SENTENCES = [
    ("Please write to {}.", spelt_address, "email", True),
    ("My mail: {}", dotted_address, "email", True),
    ("Call {} after six.", local_phone, "phone", True),
    ("Phone {} for a table.", numbered, "phone", True),
    ("See order no. {} for the parts.", numbered, "phone", False),
    ("It has the serial {} on its back.", long_number, "card", False),
    ("The office is at {}.", international, "phone", True),
    ("Contact {} today.", plain_address, "email", True),
]


def labelled(rows=1200, seed=3):
    """``(doc_id, text)`` and the true spans of each document."""
    rng, texts, truth = random.Random(seed), [], {}
    for i in range(rows):
        sentence, make, kind, personal = SENTENCES[i % len(SENTENCES)]
        lead, value = rng.choice(FILLER) + " " + sentence.split("{}")[0], make(rng)
        texts.append((i, lead + value + sentence.split("{}")[1] + " " + rng.choice(FILLER)))
        truth[i] = {f"{kind}:{len(lead)}:{len(lead) + len(value)}"} if personal else set()
    return texts, truth


def test_added_spans_are_right_and_most_are_found(spark):
    texts, truth = labelled()
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = pii.find_personal_data(docs).select("doc_id", pii.listed(F.col("certain")).alias("certain"), pii.listed(F.col("spans")).alias("spans"))
    right = added = wanted = 0
    by_sentence: dict[str, list[int]] = {}
    for doc, certain, spans in found.collect():
        base = set(filter(None, certain.split(",")))
        new, missing = set(filter(None, spans.split(","))) - base, truth[doc] - base
        right, added, wanted = right + len(new & missing), added + len(new), wanted + len(missing)
        counts = by_sentence.setdefault(SENTENCES[doc % len(SENTENCES)][0], [0, 0, 0])
        for at, n in enumerate((len(new & missing), len(new), len(missing))):
            counts[at] += n
    assert wanted == 600
    assert right >= 0.9 * added, by_sentence
    assert right >= 0.9 * wanted, by_sentence
