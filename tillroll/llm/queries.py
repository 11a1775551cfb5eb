"""Queries that run each corpus operator with its production settings, as functions of ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``benchmark`` and ``pages``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontamination import find_contamination
from tillroll.llm.frames import text_bytes
from tillroll.llm.licenses import scan_licenses
from tillroll.llm.mixing import plan_mix, round_robin_weights
from tillroll.llm.near_duplicates import group_near_duplicates
from tillroll.llm.quality import score_quality, train_quality_model
from tillroll.llm.repeats import remove_repeats
from tillroll.llm.sharding import balance_shards
from tillroll.llm.superminhash import SimilarityConfig
from tillroll.llm.token_counts import length_histogram
from tillroll.llm.toxicity import score_toxicity, train_toxicity_model
from tillroll.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rule_table
from tillroll.settings import SettingError

SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2
SHARD_COUNT = 8
VOCABULARY = "byte_bpe_50k.tiktoken"

URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix 1.5 times the corpus size, capped at two epochs."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(docs, round_robin_weights(SOURCE_WEIGHTS), MIX_VOLUME, MAX_EPOCHS)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def token_length_histogram(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build a histogram of document token lengths, with quantiles and retention at each length as a context limit.

    The vocabulary is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    vocab_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not vocab_dir:
        raise SettingError(f"Set TOKENIZER_DIR to the folder that holds {VOCABULARY}")
    return length_histogram(
        read_table(spark, data_dir, "documents"), os.path.join(vocab_dir, VOCABULARY)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. A quarter of the labels are ``held_out`` from training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        "predicted",
        "n_clauses",
        "worst_clause",
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, and add a checksum of each text.

    Changing the shard count requires a full repack with no stability guarantee, so ``grown_shard`` is null.
    """
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_crc32", F.crc32(text_bytes())
    )
    return balance_shards(docs, SHARD_COUNT).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licences, their most restrictive terms and the matching sentences."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id",
        F.array_join("licenses", ", ").alias("licenses"),
        "terms",
        F.array_join("license_sentences", ", ").alias("license_sentences"),
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return per-document removal counts and a digest of the remainder."""
    return remove_repeats(
        read_table(spark, data_dir, "documents"), min_length=200
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked and report the matching rule. Unmatched pages are allowed."""
    classified = classify_urls(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing a benchmark item, verbatim or with changed values, and report the best-covered item."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "contaminated",
        "n_items",
        "item_id",
        "matched_tokens",
        "reparameterised",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the rules and trained model."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(
        docs, train_quality_model(docs, read_table(spark, data_dir, "labels"))
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "quality_score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.85 over three-word shingles."""
    grouped = group_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(3, 0.85)
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2
