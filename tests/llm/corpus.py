"""Helpers for building small test corpora. All texts, pages and conversations are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.queries import SQL_FOLDER
from tillhouse.queries.definitions import load_definitions

SQL = load_definitions(SQL_FOLDER)
INSULTS = ("blockhead", "nitwit", "dunce")
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "document",
    "text_hash",
    "has_id",
    "spans",
    "_slot",
    "score",
    "count",
    "end",
    "hash",
    "a.b",
)


def generate_words(
    rng: random.Random, n_words: int, vocabulary: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def apply_random_edits(
    rng: random.Random, words: list[str], n_edits: int, vocabulary: int = 5000
) -> list[str]:
    """Return a copy of ``words`` with up to ``n_edits`` random insertions, deletions and replacements."""
    words = list(words)
    for _ in range(n_edits):
        start = rng.randrange(len(words) + 1)
        words[start : start + rng.randrange(2)] = generate_words(
            rng, rng.randrange(2), vocabulary
        )
    return words


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with three partitions from ``rows``."""
    return spark.createDataFrame(table(list(rows), schema)).repartition(3)


def table(rows: list[tuple], schema: str) -> pa.Table:
    types = {
        "long": pa.int64(),
        "int": pa.int32(),
        "string": pa.string(),
        "binary": pa.binary(),
    }
    fields = [field.split() for field in schema.split(",")]
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], types[dtype])
            for i, (name, dtype) in enumerate(fields)
        }
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def odd_corpus() -> dict[str, pa.Table]:
    """Generate tables with nulls, blank and very long texts, ties, duplicate rows and conflicting column names."""
    rng = random.Random(7)
    passage, item, base = (
        " ".join(generate_words(rng, size)) for size in (70, 25, 200)
    )
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "One",
        "a b c",
        "ÄB c d\x0be 😀",
        "äb c d e 😀",
        "short item",
        "x" * 30_000,
        "la " * 300,
        "la " * 120,
        "Same line.\nSame line.\n\n\nSame line.\r\n$5 & <b>",
        base,
        base,
        base.upper(),
        base + " and more",
        " ".join(generate_words(rng, 30_000)) + " " + passage,
        item.replace(" ", ", ", 12).upper(),
        *(
            f"{' '.join(generate_words(rng, 60))}.\n{passage}.\n{' '.join(generate_words(rng, 40))}."
            for _ in range(6)
        ),
        *(
            " ".join(generate_words(rng, 60) + [rng.choice(INSULTS)] * (i % 2)) + "."
            for i in range(120)
        ),
    ]
    documents = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    documents += [
        documents[13],
        documents[20],
        documents[40],
        (13, passage, None, None, None),
    ]
    documents += [
        (None, base, "en", "web", 1),
        (None, item, None, "web", 1),
        (None, None, None, None, None),
    ]
    documents += [(-5, passage + " tail", "en", None, 0)]
    labels = [
        (row[0], 1, int(any(word in (row[1] or "") for word in INSULTS)))
        for row in documents
    ]
    labels += [(30, None, None), (999, 0, 1)]
    benchmark = [(1, item), (1, item), (10, item[: len(item) // 2]), (2, "Short item")]
    benchmark += [(3, None), (4, "?"), (None, "c")]

    article = (
        f"<html><nav><a href='/'>Home</a></nav><article><p>{base}.</p></article></html>"
    )
    long_page = "<main>" + "<p>Many words in a long page, ünd so on.\r\n\r\n" * 5000
    htmls = [
        None,
        "",
        *["<p>small</p>"] * 2,
        *[article] * 3,
        *["é" * 500, "e" * 999] * 2,
    ]
    pages = [
        (page_id, f"http://example.com/{page_id}", html)
        for page_id, html in enumerate([*htmls, long_page])
    ]
    pages += [
        pages[4],
        pages[6],
        (None, None, article),
        (None, "http://example.com/a b\r\nWARC-Type: x", "<"),
    ]

    turns = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hi 😀"),
        (1, 2, "assistant", "Hello"),
        (1, 3, "user", None),
        (1, 4, "assistant", "<|im_end|>\n<\\|im_start|>"),
        (1, 5, "user", "unanswered"),
        (2, 0, "user", "alone"),
        (3, 0, "assistant", ""),
        (3, 0, "assistant", ""),
        (3, 0, None, "tie"),
        (3, None, "assistant", "y" * 200_000),
        (None, 1, "assistant", "no id"),
        (None, None, None, None),
        *(
            (4, turn, ("user", "assistant")[turn % 2], f"turn {turn}")
            for turn in range(150)
        ),
    ]
    tables = {
        "documents": table(
            documents,
            "doc_id long, text string, lang string, source string, n_chars long",
        ),
        "labels": table(labels, "doc_id long, quality int, toxic int"),
        "benchmark": table(benchmark, "item_id long, text string"),
        "pages": table(pages, "page_id long, url string, html string"),
        "conversations": table(
            turns, "conv_id long, turn long, role string, text string"
        ),
    }
    for column in CONFLICTING_COLUMN_NAMES:
        tables = {
            name: tbl.append_column(column, pa.array(["extra"] * len(tbl)))
            for name, tbl in tables.items()
        }
    return tables
