"""Jobs over the tables of a folder: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import (alignment, bpe, chat, decontamination, language, lines, mixing, periodicity, pii, quality, sharding,
                         simhash, vectors)

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
ALIGNED_VOCABULARIES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
SHARDS = 24


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary(folder: str | None = None, name: str = VOCABULARY) -> bytes:
    """A vocabulary file of a tokenizer folder (default: the one TOKENIZER_DIR names)."""
    return bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def formatted_chats(turns: DataFrame) -> DataFrame:
    """Conversations formatted for training, with digests of what reads back from them."""
    formatted = chat.format_conversations(chat.turns_as_replies(turns))
    turn_texts = F.transform(chat.read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = F.array_join(chat.trained_texts(F.col("formatted"), F.col("loss_spans")), "")
    return (formatted.withColumn("trained", trained)
            .select("conv_id", F.size(chat.read_turns(F.col("formatted"))).cast("long").alias("n_turns"),
                    F.sha2(F.array_join(turn_texts, ""), 256).alias("turns_sha256"),
                    F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))


def near_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it is in."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"), words=3, distance=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones; the rest
    is held out, to measure accuracy."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = language.identify(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the certain spans, and all spans."""
    found = pii.find_personal_data(_table(spark, tables_dir, "documents"))
    kinds = F.transform("certain", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}")
              for k, name in enumerate(pii.KINDS)]
    return found.select("doc_id", *counts, F.sha2(pii.listed(F.col("certain")), 256).alias("base_sha256"),
                        pii.listed(F.col("spans")).alias("spans"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of every document and whether to keep it."""
    return quality.judge(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mixture with weights 1, 2, 3 in turn takes."""
    return mixing.mix(_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    ranks = vocabulary()
    decoded = bpe.decode(bpe.encode(_table(spark, tables_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document or line already has."""
    return lines.dedup_lines(_table(spark, tables_dir, "documents")).select("doc_id", "text", "removed_lines")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A layout of all documents in shards of equal row counts along a Hilbert curve."""
    layout = sharding.shard_layout(_table(spark, tables_dir, "documents"), SHARDS)
    return layout.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings among those with the same label."""
    return vectors.near_duplicates(_table(spark, tables_dir, "embeddings"), similarity=0.98)


def collapsed_texts(docs: DataFrame) -> DataFrame:
    """Periodic runs of every text: their number, the most repetitive one, and digests of all runs
    and of the text without the repeats."""
    found = periodicity.collapse_runs(docs)
    # Most repeats first (compared exactly, as fractions), then the smallest start and period.
    more = (lambda a, b: a["length"].cast("long") * b["period"] - b["length"].cast("long") * a["period"])
    first = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, r: F.when(more(r, best) > 0, r).otherwise(best))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("most", first)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"),
                    *[F.col("most")[c].cast("long").alias(c) for c in ("start", "length", "period")],
                    F.expr("most.length * 1000L div most.period").alias("exponent_milli"),
                    F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document are benchmark passages, and of which items."""
    found = decontamination.find_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers cut every document: groups of tokens that end together, and links
    between tokens that overlap, weighed by how many documents have the same link."""
    byte_level, pieces = (vocabulary(name=name) for name in ALIGNED_VOCABULARIES)
    aligned = alignment.align_tokens(_table(spark, tables_dir, "documents"), byte_level, pieces)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return alignment.score_links(aligned.withColumn("groups_sha256", digest).drop("groups"), pieces).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
