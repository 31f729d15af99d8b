"""End-to-end and per-stage tests for the corpus pipeline."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import INSULTS
from tillhouse.llm.queries import read_table


def test_each_stage_processes_previous_stage_output(spark, odd_folder, tmp_path):
    placements = corpus_pipeline.run(spark, str(odd_folder), str(tmp_path)).collect()
    documents = read_table(spark, str(odd_folder), "documents")
    tables = [
        spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(table.dtypes == documents.dtypes for table in tables)
    non_toxic, deduplicated, trimmed, clean = (table.collect() for table in tables)

    def get_dropped_ids(before, after):
        return Counter(row.doc_id for row in before) - Counter(
            row.doc_id for row in after
        )

    without_insults = [
        row
        for row in documents.collect()
        if not any(word in (row.text or "") for word in INSULTS)
    ]
    assert Counter(non_toxic) == Counter(without_insults)
    assert get_dropped_ids(non_toxic, deduplicated) == Counter(
        [4, 11, 13, 14, 15, 16, 20, None, 13]
    )
    assert not get_dropped_ids(deduplicated, trimmed)
    assert {row.doc_id for row in set(trimmed) - set(deduplicated)} == {
        17,
        19,
        20,
        21,
        22,
        23,
        24,
    }
    assert all(row.n_chars == len(row.text) for row in set(trimmed) - set(deduplicated))
    assert get_dropped_ids(trimmed, clean) == Counter([5, 8, 18, None])
    assert Counter(row.doc_id for row in placements if row.token_start == 0) == Counter(
        row.doc_id for row in clean
    )


def test_drops_document_emptied_by_passage_deduplication(spark):
    passage = " ".join(map(str, range(60)))
    documents = spark.createDataFrame(
        [(1, f"{passage} more"), (2, passage), (3, "")], "doc_id long, text string"
    )
    assert sorted(
        row.doc_id
        for row in corpus_pipeline.cut_repeated_passages(spark, documents, "").collect()
    ) == [1, 3]


def test_removes_shared_periodic_text_with_bounded_intermediate_rows(
    spark, stored_rows
):
    texts = [
        "tick tock " * 25,
        "tock tick " * 25,
        *(f"own{n} " + "tick tock " * 400 for n in range(20)),
    ]
    documents = spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    )
    deduplicated = (
        corpus_pipeline.cut_repeated_passages(spark, documents, "")
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in deduplicated] == [
        *texts[:2],
        *(f"own{n}" for n in range(20)),
    ]
    assert max(stored_rows) <= 5 * len(texts)


def test_empty_input_produces_no_sequences(spark, empty_folder):
    assert corpus_pipeline.run(spark, str(empty_folder)).isEmpty()
