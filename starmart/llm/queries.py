"""The corpus operators applied to whole tables, one function of (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (decontaminate, language_model, mixing, neighbours, quality, secrets, simhash,
                          substring_dedup, suffix_dedup, token_counts)
from starmart.sources.tables import read_table

# Documents scoring less are judged bad.
MIN_QUALITY = 0.3
SIMHASH_SHINGLE, SIMHASH_RADIUS = 4, 4
SOURCE_WEIGHTS, MIX_SHARE = (3, 1, 2), 1.5
TOKENIZER = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096


def fold(id_col: str, folds: int) -> Column:
    """A fixed fold of each row, from 0, by the checksum of its id's text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out."""
    docs = read_table(spark, folder, "documents")
    held_out = fold("doc_id", 5) == 0
    model = quality.fit_quality(docs, read_table(spark, folder, "labels").where(~held_out))
    return quality.score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"))


def score_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under an n-gram model of six sevenths of them."""
    held_out = fold("doc_id", 7) == 2
    return language_model.score_texts(read_table(spark, folder, "documents"), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by kind, and where all of them are."""
    found = secrets.find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind_order"] < len(secrets.BASE_RULES))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *(count(rule.kind) for rule in secrets.BASE_RULES), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words left in every document once passages of 50 words held by earlier documents are cut."""
    return substring_dedup.remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document by SimHash."""
    return simhash.near_duplicate_groups(read_table(spark, folder, "documents"), shingle=SIMHASH_SHINGLE,
                                         radius=SIMHASH_RADIUS).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Copies of every document for a mix with weighted sources."""
    return mixing.mix_sources(read_table(spark, folder, "documents"), SOURCE_WEIGHTS, MIX_SHARE).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies")


def remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes left in every document once all strings of 200 bytes that repeat anywhere are cut."""
    return suffix_dedup.remove_repeated_strings(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def count_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document; ``tokenizer_dir`` defaults to the environment's TOKENIZER_DIR."""
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return token_counts.count_tokens(read_table(spark, folder, "documents"), model_file).withColumn(
        "over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def search_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def find_test_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold most of a benchmark item, with the item and the share held."""
    return decontaminate.find_test_passages(read_table(spark, folder, "documents"),
                                            read_table(spark, folder, "benchmark"))
