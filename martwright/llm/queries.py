"""Corpus processing jobs. Each takes a Spark session and a directory of input tables stored as ``<table>.parquet``."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.chat import build_chat_examples
from martwright.llm.decontamination import contamination_report
from martwright.llm.embeddings import cluster_by_cosine
from martwright.llm.lines import dedupe_lines
from martwright.llm.mixing import plan_mix
from martwright.llm.near_duplicates import cluster_by_jaccard
from martwright.llm.passages import dedupe_passages
from martwright.llm.quality import score_quality
from martwright.llm.tables import is_held_out, read_table, read_training_labels
from martwright.llm.toxicity import fit_toxicity, score_toxicity
from martwright.llm.warc import capture_key, read_captures, write_archive
from martwright.session import new_work_path


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a training mix the same size as the corpus, rebalancing its sources with temperature sampling."""
    return plan_mix(read_table(spark, data_dir, "documents"))


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near-duplicate lines removed, and the number of lines removed."""
    deduped = dedupe_lines(read_table(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id", "text", F.size("removed_lines").alias("n_removed_lines")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it passes the quantile cutoff."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"),
        read_training_labels(spark, data_dir, "quality"),
    )
    return scored.select(*_prediction(0.3), "strength", "kept")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate count and cluster, at a word 5-gram Jaccard threshold of 0.8."""
    return cluster_by_jaccard(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, either verbatim or with different values."""
    return contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, read each one back through the index and return its record metadata."""
    pages = read_table(spark, data_dir, "pages")
    archive_dir = output_dir or new_work_path(spark, "archive")
    write_archive(pages, archive_dir, datetime.now(timezone.utc))
    records = read_captures(
        pages.select(capture_key(F.col("url"), F.col("page_id")).alias("prefix")),
        archive_dir,
    )
    size = F.length("payload").cast("long").alias("payload_bytes")
    digest = F.sha1("payload").alias("payload_digest")
    return records.select("page_id", size, digest, "record_type", "refers_to")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label near-duplicate count and cluster, at a cosine similarity threshold of 0.93."""
    return cluster_by_cosine(read_table(spark, data_dir, "embeddings"))


def texts_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long passages that appear in an earlier document, returning each text and its removed spans."""
    return dedupe_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per participant, with the spans on which the training loss is computed."""
    return build_chat_examples(read_table(spark, data_dir, "conversations"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, read_training_labels(spark, data_dir, "toxic"))
    return score_toxicity(docs, model).select(*_prediction(0.5)).hint("rebalance")


def _prediction(threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
