"""Queries that run each operator on a full table with production settings, given a session and an input folder.

The folder contains ``documents.parquet``, ``pages.parquet``, ``benchmark.parquet`` and ``labels.parquet``. Where the
results can be expressed in SQL, ``sql`` holds DuckDB reference queries, which are not designed to scale.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.frames import scratch_path
from tillhouse.llm.archive import read_archive, write_archive
from tillhouse.llm.chat import expand_conversations, parse_turns, trainable_text
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.html_extraction import extract_main_text
from tillhouse.llm.jaccard_join import find_similarity_groups
from tillhouse.llm.language_model import SubwordModel, score_documents
from tillhouse.llm.line_cleaning import clean_lines, text_statistics
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.substring_dedup import remove_repeated_spans
from tillhouse.llm.toxicity import DEFAULT_THRESHOLD, fit_toxicity, score_toxicity
from tillhouse.llm.warc import capture_pages, index_pages
from tillhouse.llm.words import split_words

SQL_FOLDER = Path(__file__).parent / "sql"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def chat_example_digests(turns: DataFrame) -> DataFrame:
    """Return counts and hashes of each conversation's turns and trainable text, parsed from its formatted examples."""
    parsed_turns = F.when(F.col("is_whole"), parse_turns(F.col("text")))
    examples = expand_conversations(turns, keep_unanswered=True).select(
        "conv_id",
        "n_turns",
        F.length("text").alias("chars"),
        trainable_text().alias("trained"),
        parsed_turns.alias("turns"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    loss_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("n_turns", "trained")))["trained"], ""
    )
    return examples.groupBy("conv_id").agg(
        F.max(F.array_size("turns")).cast("long").alias("n_turns"),
        F.max(F.sha2(F.array_join(lines, ""), 256)).alias("turns_sha256"),
        F.sum(F.length("trained")).alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page as a WARC record to a content-addressed archive, then read back and index the records."""
    archive_path = scratch_path(spark, "archive")
    write_archive(capture_pages(read_table(spark, folder, "pages")), archive_path)
    return index_pages(read_archive(spark, archive_path))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, count the words covered by a benchmark 10-gram and summarise the matching items."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicates, linking documents whose 4-word shingles have a Jaccard similarity of at least 0.85."""
    return find_similarity_groups(
        read_table(spark, folder, "documents"), shingle_words=4, threshold=0.85
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's placement in training sequences of 512 to 8,192 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document after removing passages of 50 or more words that appear in an earlier document."""
    deduplicated = remove_repeated_spans(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return deduplicated.withColumn("kept", split_words(F.col("text"))).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.concat_ws(" ", "kept"), 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of every page as plain text."""
    return extract_main_text(read_table(spark, folder, "pages"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's likelihood under a subword model adapted on six of seven folds of the corpus."""
    documents = read_table(spark, folder, "documents")
    return score_documents(
        documents, SubwordModel.from_sentencepiece(), held_out=_in_fold(2, of=7)
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the length, repetition and line filters."""
    cleaned = clean_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    stats = cleaned.select(
        "kept", "doc_id", F.inline(F.array(text_statistics(F.col("text"))))
    )
    base_failed = (F.col("n_words") < 50) | (
        2 * F.col("n_repeat_words") > F.col("n_words")
    )
    passes_filters = F.col("kept") & ~base_failed
    return stats.select(
        *stats.columns[1:],
        base_failed.alias("base_failed"),
        passes_filters.alias("kept"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out one third of the labels from training."""
    documents = read_table(spark, folder, "documents")
    held_out = _in_fold(1, of=3)
    model = fit_toxicity(
        documents, read_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``of``, equals ``fold``. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
