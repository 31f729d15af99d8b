"""Input/output tests for the column functions. All names, addresses, numbers and malformed strings are synthetic."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.comparing import create_stress_session
from tests.made_up import create_df
from tillhouse.entities import DATE, BOOLEAN, ID, INT, PRICE, TIMESTAMP
from tillhouse.functions import dates, money, vocabularies
from tillhouse.functions.parsing import parse_json_object, parse_as, parse_utc_instant
from tillhouse.functions.text import clean_email, clean_phone, title_case

SPELLINGS = {
    "COUNTRY": {
        "PE": "Peru",
        "Mexico ": "Mexico",
        "co": "Colombia",
        "CL": "Chile",
        "ar": "Argentina",
        "perú": "Perú",
    },
    "SEGMENT": {
        "regular": "Regular",
        "Vip": "VIP",
        "premium ": "Premium",
        "vip\t": None,
        "_vip": None,
    },
    "CATEGORY": {
        "ELECTRONICA": "Electrónica",
        "Deporte": "Deportes",
        "juguete": "Juguetes",
        " a B": "A B",
        "": "",
    },
    "PRODUCT_STATUS": {
        "ACTIVE": "Active",
        "DISC": "Discontinued",
        "discontinued": "Discontinued",
        "dis": None,
    },
    "CHANNEL": {
        "_web_": "Web",
        "APP": "App",
        "tienda_fisica": "Tienda",
        "tienda física": None,
        "web ": None,
    },
    "ORDER_STATUS": {
        "PENDING": "Pending",
        "completed": "Completed",
        "cancelled ": "Cancelled",
        "shipped": "Shipped",
    },
    "PAYMENT_METHOD": {
        "credit_card": "Credit Card",
        "debit card": "Debit Card",
        "PAYPAL": "PayPal",
        "efectivo": "Cash",
    },
    "PAYMENT_STATUS": {
        "APPROVED": "Approved",
        "pending ": "Pending",
        "failed": "Failed",
        "refunded": "Refunded",
    },
    "TICKET_STATUS": {
        "OPEN": "Open",
        "in_progress": "In Progress",
        "closed": "Closed",
        "resolved": None,
    },
    "TICKET_PRIORITY": {
        "low": "Low",
        "MEDIUM": "Medium",
        "URGENTE": "High",
        "Alta": "High",
        "baja": None,
    },
    "EVENT_TYPE": {
        "Product View": "product_view",
        "ADD_TO_CART": "add_to_cart",
        " purchase": "purchase",
        "view": None,
    },
}


def assert_maps_values(spark, function, expected, input_type="string"):
    df = create_df(spark, f"value {input_type}", [(value,) for value in expected])
    assert dict(df.select("value", function(F.col("value"))).collect()) == expected


def test_title_case_splits_words_on_ascii_spaces_only(spark):
    expected = {
        " ANA  MARÍA ": "Ana  María",
        "o'hara de-la": "O'hara De-la",
        "\tana": "\tana",
        "émile": "Émile",
    }
    assert_maps_values(
        spark, title_case, {**expected, "ana paz": "Ana paz", "": "", None: None}
    )


def test_clean_email_normalises_without_validating(spark):
    assert_maps_values(
        spark,
        clean_email,
        {" A@X.Example ": "a@x.example", "no at": "no at", "  ": None, None: None},
    )


def test_clean_phone_keeps_digits_and_international_prefix(spark):
    expected = {
        "  +99 555-010 0 ": "+995550100",
        " 0099 5550100": "+995550100",
        "0012345": "+12345",
        "+0012345": "+0012345",
        "(00) 555-0100": "005550100",
        "\t+5550100": "5550100",
        "ext 555+0100": "5550100",
    }
    assert_maps_values(
        spark,
        clean_phone,
        {**expected, **dict.fromkeys(["123456", "+", "00123", "٥٥٥٠١٠٠", "", None])},
    )


@pytest.mark.parametrize("name", SPELLINGS)
def test_vocabulary_maps_variants_and_preserves_canonical_terms(spark, name):
    vocabulary = getattr(vocabularies, name)
    assert_maps_values(
        spark,
        vocabulary,
        {**SPELLINGS[name], **{term: term for term in vocabulary.terms}, None: None},
    )


def test_vocabulary_can_ignore_composed_and_decomposed_accents(spark):
    accent_insensitive = replace(vocabularies.COUNTRY, ignore_accents=True)
    assert_maps_values(
        spark,
        accent_insensitive,
        {"PERÚ": "Peru", "Perú": "Peru", "méxico": "Mexico", "panamá": "Panama"},
    )


@pytest.mark.parametrize(
    ("data_type", "fitting", "misfits"),
    [
        (
            INT,
            {"+7": 7, "-007": -7, "2147483647": 2**31 - 1},
            ["2147483648", "7.0", " 7", "7\n", "1e3", "-"],
        ),
        (ID, {"-9223372036854775808": -(2**63)}, ["9223372036854775808"]),
        (
            PRICE,
            {"12.5": Decimal("12.50"), "-3": Decimal(-3)},
            ["12,50", "$40.00", "1.005", "100000000", ".5"],
        ),
        (
            DATE,
            {"2024-02-29": date(2024, 2, 29)},
            ["2026-02-30", "2026-2-3", "2026", "2026-02-03 00:00:00"],
        ),
        (
            TIMESTAMP,
            {"2026-07-04 18:32:36.25": datetime(2026, 7, 4, 18, 32, 36, 250000)},
            [
                "2026-07-04",
                "2026-07-04T18:32:36",
                "2026-07-04 24:00:00",
                "2026-07-04 18:32:60",
            ],
        ),
    ],
    ids=["int", "bigint", "decimal", "date", "timestamp"],
)
def test_parse_as_requires_exact_format(spark, data_type, fitting, misfits):
    assert_maps_values(
        spark,
        lambda text: parse_as(text, data_type),
        {**fitting, **dict.fromkeys(misfits)},
    )


def test_parse_as_rejects_unsupported_type(spark):
    with pytest.raises(TypeError, match="boolean"):
        parse_as(F.lit("true"), BOOLEAN)


def test_parse_utc_instant_requires_utc_suffix(spark):
    invalid = dict.fromkeys(
        ["2026-07-04T18:32:36", "2026-07-04T18:32:36+02:00", "1783189956"]
    )
    assert_maps_values(
        spark,
        parse_utc_instant,
        {"2026-07-04T18:32:36Z": datetime(2026, 7, 4, 18, 32, 36), **invalid},
    )


def member_texts(text):
    return F.transform_values(parse_json_object(text), lambda _, value: value["text"])


def test_parse_json_object_requires_exactly_one_object(spark):
    valid = {
        ' {"a": "\\u00f1", "b": [1], "c": null} ': {"a": "ñ", "b": "[1]", "c": None},
        "{}": {},
    }
    malformed = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1},{"b": 2}',
        '{"a": 1}]',
        "[{}]",
        "{'a': 1}",
        "null",
        "7",
        "",
        None,
    ]
    malformed += ['{"a": 01}', '{"a": 1.}', "{1: 2}", '{"a": -}']
    assert_maps_values(spark, member_texts, {**valid, **dict.fromkeys(malformed)})


def test_parse_json_object_preserves_numeric_literals_at_any_depth(spark):
    raw_json = r'{"a": 1.50, "b": "x\" 2, <#", "c": [1e3, {"d": -0.0}], "e": 12345678901234567890.123 }'
    expected = {
        "a": "1.50",
        "b": 'x" 2, <#',
        "c": '[1e3,{"d":-0.0}]',
        "e": "12345678901234567890.123",
    }
    assert_maps_values(spark, member_texts, {raw_json: expected})


def test_date_key_falls_back_to_unknown_member(spark):
    assert_maps_values(
        spark,
        dates.date_key,
        {datetime(2026, 8, 20, 23, 59): 20260820, None: -1},
        "timestamp_ntz",
    )


def test_elapsed_days_truncates_to_seconds_and_rounds_half_away_from_zero(spark):
    start = datetime(2026, 1, 1, 0, 0, 0, 900000)
    seconds_to_days = {30 * 3600: 1.25, 432: 0.01, 431.1: 0.01, 431: 0.0, -432: -0.01}
    expected = {
        start + timedelta(seconds=seconds): days
        for seconds, days in seconds_to_days.items()
    }
    assert_maps_values(
        spark,
        lambda end: dates.elapsed_days(dates.timestamp_literal(start), end),
        expected,
        "timestamp_ntz",
    )


def test_timestamps_in_session_dst_gap_are_not_shifted(spark):
    gap_timestamp = datetime(2025, 9, 7, 0, 30, 0, 1)
    session = create_stress_session(spark)
    assert_maps_values(
        session,
        lambda time: dates.from_instant(dates.to_instant(time)),
        {gap_timestamp: gap_timestamp},
        "timestamp_ntz",
    )
    assert_maps_values(
        session,
        dates.hour_start,
        {gap_timestamp: datetime(2025, 9, 7)},
        "timestamp_ntz",
    )


def test_one_cent_is_within_tolerance(spark):
    expected = {
        Decimal("0.01"): False,
        Decimal("-0.01"): False,
        Decimal("-0.02"): True,
        None: False,
    }
    assert_maps_values(spark, money.beyond_tolerance, expected, "decimal(12,2)")
