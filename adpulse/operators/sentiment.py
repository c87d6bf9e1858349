"""Lexicon sentiment: sentences, tokens, per-sentence scores and per-post maxima.

Rules:

1. Sentences are the successive matches of ``[^.!?]+[.!?]*`` with surrounding white
   space removed; blank ones are dropped.  ``pos`` numbers the kept ones from 0.
2. Tokens are the matches of ``[a-z']+`` in the lower-cased sentence.  A token whose
   lexicon kind is ``word`` is a hit with its polarity ``p`` and subjectivity ``s``.
   An intensifier (factor ``f``) just before the hit multiplies ``p`` and ``s`` by ``f``.
   A negator (factor ``g``) just before the hit, or just before its intensifier,
   multiplies ``p`` by ``g``.  ``p`` is clamped to [-1, 1] and ``s`` to [0, 1].
3. A sentence scores the mean of its hits (0 and 0 without hits); a post scores the
   maximum polarity and, independently, the maximum subjectivity over its sentences
   (0 and 0 without sentences).  A lexicon word without a polarity (or subjectivity)
   value still counts as a hit but adds nothing to that mean; a modifier without a
   factor leaves its hit as it is.

Plan shape: the caller groups posts by their key once (one shuffle).  Sentences and
tokens are exploded inside those partitions, the lexicon (a small dimension, broadcast
by the planner's size check) is joined by hash joins, and both aggregations (per
sentence, then per post) reuse the key's hash partitioning, so scoring adds no further
shuffle.  Each token is paired with its two predecessors inside the token array before
the explosion, so no window sort is needed and rows stay small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.text import strip_newlines, strip_white_space

SENTENCE_PATTERN = r"[^.!?]+[.!?]*"
TOKEN_PATTERN = r"[a-z']+"


def split_sentences(units: DataFrame, keys: Sequence[str], text: str = "text", outer: bool = False) -> DataFrame:
    """One row ``(keys..., pos, sentence)`` per non-blank sentence of each unit's text.

    With ``outer`` a unit without sentences keeps one row with null ``pos`` and ``sentence``.
    """
    matches = F.regexp_extract_all(F.col(text), F.lit(SENTENCE_PATTERN), 0)
    kept = F.filter(F.transform(matches, strip_white_space), lambda s: s != "")
    explode = F.posexplode_outer if outer else F.posexplode
    return units.select(*keys, explode(kept).alias("pos", "sentence"))


def sentence_tokens(sentences: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(keys..., pos, tpos, token, prev1, prev2)``: every token of every sentence with
    the one or two tokens before it, and a single row with a null token for a sentence
    without tokens.

    The sentence is tokenised once; the neighbours are then paired with each token
    inside that array before the explosion, so an exploded row carries three tokens,
    not the whole sentence.
    """
    tokens = F.col("tokens")
    triples = F.transform(tokens, lambda t, i: F.struct(t.alias("token"), F.get(tokens, i - 1).alias("prev1"),
                                                        F.get(tokens, i - 2).alias("prev2")))
    extracted = F.regexp_extract_all(F.lower(F.col("sentence")), F.lit(TOKEN_PATTERN), 0)
    return (sentences.select(*keys, "pos", extracted.alias("tokens"))
            .select(*keys, "pos", F.posexplode_outer(triples).alias("tpos", "t"))
            .select(*keys, "pos", "tpos", "t.token", "t.prev1", "t.prev2"))


def score_sentences(sentences: DataFrame, lexicon: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(keys..., pos, polarity, subjectivity, hits)`` for every sentence row."""
    words = (lexicon.where(F.col("kind") == "word")
             .select("token", F.lit(True).alias("is_hit"),
                     F.col("polarity").alias("w_p"), F.col("subjectivity").alias("w_s")))
    modifiers = (lexicon.where(F.col("kind").isin("intensifier", "negator"))
                 .select(F.col("token").alias("prev1"), F.col("kind").alias("prev1_kind"),
                         F.coalesce("factor", F.lit(1.0)).alias("prev1_factor")))
    negators = (lexicon.where(F.col("kind") == "negator")
                .select(F.col("token").alias("prev2"), F.coalesce("factor", F.lit(1.0)).alias("prev2_factor")))

    exploded = sentence_tokens(sentences, keys).select(*keys, "pos", "token", "prev1", "prev2")
    joined = (exploded.join(words, "token", "left")
              .join(modifiers, "prev1", "left")
              .join(negators, "prev2", "left"))

    intensified = F.col("prev1_kind") == "intensifier"
    f = F.when(intensified, F.col("prev1_factor")).otherwise(F.lit(1.0))
    g = (F.when(F.col("prev1_kind") == "negator", F.col("prev1_factor"))
         .when(intensified & F.col("prev2_factor").isNotNull(), F.col("prev2_factor"))
         .otherwise(F.lit(1.0)))
    p = F.col("w_p") * f * g
    s = F.col("w_s") * f
    clamped_p = F.when(p.isNotNull(), F.least(F.greatest(p, F.lit(-1.0)), F.lit(1.0)))
    clamped_s = F.when(s.isNotNull(), F.least(F.greatest(s, F.lit(0.0)), F.lit(1.0)))

    return (joined.select(*keys, "pos", F.coalesce("is_hit", F.lit(False)).alias("is_hit"),
                          clamped_p.alias("p"), clamped_s.alias("s"))
            .groupBy(*keys, "pos").agg(
                F.coalesce(F.avg("p"), F.lit(0.0)).alias("polarity"),
                F.coalesce(F.avg("s"), F.lit(0.0)).alias("subjectivity"),
                F.count_if("is_hit").cast("int").alias("hits"),
            ))


def score_units(units: DataFrame, lexicon: DataFrame, keys: Sequence[str], text: str = "text") -> DataFrame:
    """``(keys..., polarity, subjectivity)``: maximum sentence scores of each unit.

    A unit without sentences scores 0 and 0.
    """
    sentences = split_sentences(units, keys, text, outer=True)
    return (score_sentences(sentences, lexicon, keys)
            .groupBy(*keys).agg(F.max("polarity").alias("polarity"),
                                F.max("subjectivity").alias("subjectivity")))


def post_texts(flat: DataFrame) -> DataFrame:
    """``(id, text)``: one text per distinct non-null post id, the smallest non-null one
    in code-point order, line breaks replaced by spaces.

    Aggregated with a partial (map-side) ``min``, so a much-redelivered id does not
    gather its rows in one task.
    """
    return (flat.where(F.col("id").isNotNull()).groupBy("id")
            .agg(F.min("text").alias("text"))
            .withColumn("text", strip_newlines(F.col("text"))))


def post_scores(flat: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``(id, polarity, subjectivity)`` for every distinct non-null id; 0 and 0 without sentences."""
    return score_units(post_texts(flat), lexicon, ["id"])


def lexicon_misses(sentences: DataFrame, lexicon: DataFrame, keys: Sequence[str], top: int = 200) -> DataFrame:
    """The ``top`` most frequent tokens the lexicon does not know, ranked by occurrences
    descending then token ascending."""
    known = lexicon.select("token")
    tokens = sentence_tokens(sentences, keys).where(F.col("token").isNotNull())
    counts = (tokens.join(known, "token", "left_anti")
              .groupBy("token").agg(F.count("*").alias("occurrences")))
    w = Window.orderBy(F.col("occurrences").desc(), F.col("token").asc())
    return (counts.orderBy(F.col("occurrences").desc(), F.col("token").asc()).limit(top)
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .select("rank", "token", "occurrences"))
