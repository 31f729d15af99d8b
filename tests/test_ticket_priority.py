"""Test the ticket priority model. The ticket text in this module is synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

from tests.comparing import assert_same_rows
from tests.made_up import at, append_to_bronze, create_df
from tillhouse.entities import CUSTOMERS, SUPPORT_TICKETS
from tillhouse.jobs.ticket_priority import (
    TRAIN_BEFORE,
    load_model,
    score,
    suggest_priorities,
    train_model,
)
from tillhouse.queries.support import ticket_priority_model

EARLY = datetime(2024, 1, 1)


def get_suggestions(warehouse, tickets, load=1):
    """Ingest (subject, body, priority, created_at) tuples and return each ticket's split, prediction and confidence."""
    records = [
        dict(zip(["subject", "body", "priority", "created_at"], ticket))
        for ticket in tickets
    ]
    common_fields = {"customer_id": 1, "ingested_at": at(load)}
    append_to_bronze(warehouse, CUSTOMERS, [common_fields])
    append_to_bronze(
        warehouse,
        SUPPORT_TICKETS,
        [
            {**common_fields, **record, "ticket_id": n}
            for n, record in enumerate(records)
        ],
    )
    return (
        suggest_priorities(warehouse)
        .orderBy("ticket_id")
        .drop("ticket_id", "priority")
        .collect()
    )


def test_model_outperforms_majority_class_baseline_on_test_split(spark, sample_data):
    rows = ticket_priority_model(spark, str(sample_data / "sf0.1")).collect()
    ((majority_class, _),) = Counter(
        row.priority for row in rows if row.data_split == "train"
    ).most_common(1)
    test_rows = [row for row in rows if row.data_split == "test"]
    gain = sum(
        (row.predicted_priority == row.priority) - (majority_class == row.priority)
        for row in test_rows
    )
    assert gain / len(test_rows) >= 0.2
    assert all(0 <= row.confidence <= 1 for row in rows)


def test_model_uses_full_text_ignores_test_labels_and_is_persisted(spark, warehouse):
    training_tickets = [
        ("fire", None, "high", EARLY),
        (None, "just a question", "low", EARLY),
        ("question", "", "low", EARLY),
    ]
    long_body = "filler " * 5000 + "FIRE fire"
    non_training_tickets = [
        ("a question", None, "unheard of", EARLY),
        (None, None, "low", None),
    ]
    initial_suggestions = get_suggestions(
        warehouse,
        [
            *training_tickets,
            (None, long_body, "low", TRAIN_BEFORE),
            *non_training_tickets,
        ],
    )
    assert [row[:2] for row in initial_suggestions[3:]] == [
        ("test", "High"),
        ("unlabelled", "Low"),
        ("test", "Low"),
    ]
    assert (
        get_suggestions(
            warehouse,
            [
                *training_tickets,
                (None, long_body, "medium", TRAIN_BEFORE),
                *non_training_tickets,
            ],
            load=2,
        )
        == initial_suggestions
    )

    new_tickets = create_df(spark, "subject string, body string", [("Fire!", "fire")])
    assert_same_rows(
        score(load_model(warehouse), new_tickets).select("predicted_priority"),
        [("High",)],
    )


def test_suggestions_require_training_data_and_one_blank_ticket_suffices(warehouse):
    assert get_suggestions(warehouse, [("fire", None, "high", None)]) == [
        ("test", None, None)
    ]
    assert load_model(warehouse) is None
    assert get_suggestions(warehouse, [(None, None, "low", EARLY)], load=2) == [
        ("train", "Low", 1.0)
    ]


def test_model_learns_from_rare_tokens(spark):
    priority_expr = (
        "element_at(array('Low', 'Medium', 'High'), int(id % 3) + 1) AS priority"
    )
    tickets = spark.range(6000).selectExpr(
        "'it failed' AS subject", "concat('error E', id % 300) AS body", priority_expr
    )
    misclassified_codes = (
        score(train_model(tickets), tickets)
        .filter("predicted_priority != priority")
        .select("body")
        .distinct()
    )
    assert (
        misclassified_codes.count() <= 2
    ), "only codes that share a hash slot may be confused"
