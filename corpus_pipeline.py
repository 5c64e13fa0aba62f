"""From raw documents to a training mix: filter, deduplicate, decontaminate, redact, mix.

Each stage takes the documents its predecessor kept. ``run`` writes every stage's
result as Parquet in the session's shared folder before the next one reads it, so
a lost executor never changes a decision already taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import decontaminate, mixing, quality, secrets, simhash
from starmart.llm.queries import MIN_QUALITY, MIX_SHARE, SIMHASH_RADIUS, SIMHASH_SHINGLE, SOURCE_WEIGHTS
from starmart.session import scratch_path
from starmart.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return quality.score_quality(docs, model, score_col="quality_score").where(
        F.col("quality_score") >= MIN_QUALITY).select(*COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Documents without an id are told apart by their text and come after the others.
    Rows that share both id and text count as one document.
    """
    key = F.struct(F.col("doc_id").isNull().alias("last"), F.coalesce(
        "doc_id", F.xxhash64("text")).alias("number"), F.xxhash64("text").alias("content"))
    named = docs.withColumn("key", key)
    groups = simhash.near_duplicate_groups(named, "key", "text", SIMHASH_SHINGLE, SIMHASH_RADIUS)
    kept = groups.where(F.col("key") == F.col("component_id")).select("key").distinct()
    return named.join(kept, "key", "left_semi").dropDuplicates(["key"]).select(*COLUMNS)


def drop_test_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold most of a benchmark item."""
    named = docs.withColumn("key", F.xxhash64("doc_id", "text"))
    leaks = decontaminate.find_test_passages(named, read_table(spark, sf_dir, "benchmark"), "key")
    return named.join(leaks.select("key").distinct(), "key", "left_anti").select(*COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a marker; every document stays."""
    found = secrets.find_secrets(docs, spans_col="secret_spans")
    clean = found.withColumn("text", secrets.redacted(F.col("text"), F.col("secret_spans")))
    return clean.withColumn("n_chars", F.when(F.size("secret_spans") > 0, F.length("text").cast("long"))
                            .otherwise(F.col("n_chars"))).select(*COLUMNS)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: each document as often as its source's target asks for, numbered by ``copy``."""
    named = docs.withColumn("key", F.xxhash64("doc_id", "text"))
    copies = mixing.mix_sources(named, SOURCE_WEIGHTS, MIX_SHARE, id_col="key").where("copies > 0").groupBy("key").agg(
        F.max("copies").alias("copies"))
    return named.join(copies, "key").select(*COLUMNS, F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_test_passages),
    ("secret scans", redact_secrets),
    ("mixing sources to target weights", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the training mix."""
    docs = read_table(spark, sf_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
