"""Queries taking ``(spark, data_dir)`` that run each corpus operator on a full table with production settings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changemill.llm.compression_classifier import train_classifier
from changemill.llm.decontamination import flag_contamination
from changemill.llm.line_templates import drop_boilerplate_lines
from changemill.llm.mixing import MixConfig, plan_mix
from changemill.llm.quality_rules import classify_documents
from changemill.llm.sharding import assign_shards, stored_size
from changemill.llm.simhash import find_near_duplicate_groups
from changemill.llm.substrings import remove_duplicate_substrings
from changemill.llm.text import encode_utf8
from changemill.llm.warc import page_id_of, read_warc, write_warc
from changemill.sources.scratch import new_scratch_path

SHARDS = 16


def rotating_weights(sources: Sequence[str | None]) -> list[int]:
    """Return one weight per source, cycling through 1, 2, 3."""
    return [index % 3 + 1 for index in range(len(sources))]


MIX_CONFIG = MixConfig(rotating_weights, volume=1.0, max_epochs=3, shards=SHARDS)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full table from ``data_dir``: documents, labels, benchmark, pages or conversations."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout split, whose labels are reserved for testing."""
    return F.crc32(encode_utf8(F.col("doc_id").cast("string"))) % 4 == 2


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality labels of the training split."""
    return (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~is_held_out())
        .selectExpr("doc_id", "quality AS label")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "component_size"
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents."""
    cleaned_df = drop_boilerplate_lines(read_corpus_table(spark, data_dir, "documents"))
    return cleaned_df.select("doc_id", "n_lines", "n_dropped", "text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, whether it passes the base and learned rules, and any rejection reason."""
    _, classified_df = classify_documents(
        read_corpus_table(spark, data_dir, "documents"),
        read_training_labels(spark, data_dir),
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return classified_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "reason"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark).select(
        "doc_id", "contaminated", "item_ids", "containment"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text checksum and its position in one of 16 shards of roughly equal byte size."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sized_df = docs.withColumns(
        {"size": stored_size("text"), "text_crc32": F.crc32(encode_utf8("text"))}
    )
    # Bin packing depends on all rows, so unlike hashing it cannot predict a row's shard after a shard is added.
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assign_shards(sized_df, SHARDS).select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, and their shards, for a corpus-sized mix."""
    plan_df = plan_mix(read_corpus_table(spark, data_dir, "documents"), MIX_CONFIG)
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "pieces"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier documents, and a digest of the remaining content."""
    return remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the held-out labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    classified_df = train_classifier(
        docs, read_training_labels(spark, data_dir)
    ).classify(docs)
    return classified_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC and read back each page's record."""
    warc_dir = new_scratch_path(spark, "warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), warc_dir)
    page_id = page_id_of("record_id").alias("page_id")
    refers_to = page_id_of("refers_to").alias("refers_to")
    return read_warc(spark, warc_dir).select(
        page_id, "payload_bytes", "payload_digest", "record_type", refers_to
    )
