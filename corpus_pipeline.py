"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

    python corpus_pipeline.py FOLDER OUTPUT

FOLDER contains ``documents.parquet``, ``labels.parquet`` and ``benchmark.parquet``. Each stage reads the full output
of the previous stage, and its result is written as a Parquet table before the next one starts. All stages except
the last preserve their input columns. Null and empty texts pass through every filter, the second stage deduplicates
identical rows unless they contain no words, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.frames import scratch_path
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.jaccard_join import drop_near_duplicates
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.queries import read_table
from tillhouse.llm.scratch import write_table
from tillhouse.llm.substring_dedup import remove_repeated_spans
from tillhouse.llm.toxicity import drop_toxic, fit_toxicity
from tillhouse.session import build_session


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the labelled documents and drop the documents it flags."""
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def filter_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (5-word shingles, Jaccard similarity >= 0.8)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50 or more words that occur in an earlier document, and drop documents this leaves empty."""
    nested_df = docs.select("doc_id", "text", F.struct("*").alias("row"))
    deduped_df = remove_repeated_spans(nested_df, min_words=50)
    is_modified = F.col("n_removed") > 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(is_modified, n_chars).otherwise(F.col("row.n_chars"))
        )
    return (
        deduped_df.filter(~is_modified | (F.col("text") != ""))
        .select(row.alias("row"))
        .select("row.*")
    )


def filter_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", filter_toxicity),
    ("ngram_jaccard_join", filter_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", filter_benchmark_text),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all ``STAGES`` on the documents in ``sf_dir``, writing each result under ``output`` or shared scratch."""
    output = output or scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "folder",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="a new folder, which gets one Parquet table per stage"
    )
    args = parser.parse_args()
    run(build_session("corpus"), args.folder, args.output)


if __name__ == "__main__":
    main()
