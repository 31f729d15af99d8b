"""Tests for line-cleaning rules and text statistics, using synthetic or deliberately corrupted texts."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.corpus import create_df, with_conflicting_columns
from tillhouse.llm.line_cleaning import LineRules, clean_lines, text_statistics
from tillhouse.llm.queries import quality_verdicts, read_table

SENTENCE = "The bridge will be repaired in the spring."


def test_rules_flag_matching_lines_and_accept_prose(spark):
    cases = [
        (SENTENCE, None),
        ('He said, "It costs $5 & more!"', None),
        ("A sentence ends here. Call 555 0100", None),
        ("これは文です。", None),
        (" \t", None),
        (SENTENCE * 6 + " Our privacy policy says so.", None),
        ("Home | News | Contact.", "navigation"),
        ("Shop > Shoes > Boots", "navigation"),
        ("« Read more...", "navigation"),
        ("This site USES COOKIES.", "boilerplate"),
        ("Tous droits réservés.", "boilerplate"),
        ("version 2.0 of example.com", "punctuation"),
        ("BUY!! NOW!! CHEAP!!", "punctuation"),
        ("win$$$ big### today.", "punctuation"),
    ]
    lines = create_df(spark, cases, "line string")
    assert_same_rows(lines.select("line", LineRules().failure(F.col("line"))), cases)


def test_removes_failing_lines_and_rejects_documents_over_removal_threshold(spark):
    cases = [
        ("A line.\n\nAds", "A line.\n", "punctuation", 0.3, True),
        ("A line.\nMenu", "A line.", "navigation", 4 / 11, False),
        (f"{SENTENCE}\n" * 5000, f"{SENTENCE}\n" * 5000, "", 0.0, True),
        (" \n", " \n", "", 0.0, False),
        (None, "", "", 0.0, False),
    ]
    documents = with_conflicting_columns(
        create_df(spark, cases, "text string")
    ).withColumn("kept", F.lit("replaced"))
    cleaned_df = clean_lines(documents)
    assert cleaned_df.columns == [
        *documents.columns,
        "clean_text",
        "failed_rules",
        "lost_share",
    ]
    failed_rules = F.array_join("failed_rules", ",")
    assert_same_rows(
        cleaned_df.select("text", "clean_text", failed_rules, "lost_share", "kept"),
        cases,
    )


def test_text_statistics_match_manual_counts(spark):
    cases = [
        (None, 0, 0, 0, 0, 0),
        ("a a a", 3, 3, 0, 0, 0),
        ("a a a a", 4, 4, 0, 0, 4),
        ("a b c x a b\nc A b c", 10, 10, 0, 0, 6),
        ("ab c d a bc d", 6, 8, 0, 0, 0),
        ("😀#\n \n \n😀#\n😀# ", 3, 6, 3, 1, 0),
    ]
    stats_df = create_df(spark, cases, "text string").withColumn(
        "counts", text_statistics(F.col("text"))
    )
    assert_same_rows(stats_df.select("text", "counts.*"), cases)


def test_verdicts_agree_with_quality_labels(spark, sample_folder):
    verdicts = quality_verdicts(spark, str(sample_folder)).filter(~F.col("base_failed"))
    labelled_df = verdicts.join(
        read_table(spark, str(sample_folder), "labels"), "doc_id"
    )
    pass_rate_by_label = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rate_by_label[1] > 0.97 and pass_rate_by_label[0] < 0.2
