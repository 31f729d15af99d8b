"""Small synthetic test datasets. All names, addresses, numbers and malformed messages are fictitious."""

from __future__ import annotations

import csv
import io
import json
import os
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.entities import (
    ALL_ENTITIES,
    APP_EVENTS,
    BUSINESS_ENTITIES,
    TEXT,
    TIMESTAMP,
    Entity,
    extend_schema,
)
from tillhouse.sources.csv_records import LINE_SCHEMA
from tillhouse.sources.topic import MESSAGE_SCHEMA
from tillhouse.warehouse import Warehouse

Record = dict[str, Any]

SCHEMAS = {
    **{
        entity.bronze_table: extend_schema(
            entity.schema, rescued_data=TEXT, ingested_at=TIMESTAMP
        )
        for entity in BUSINESS_ENTITIES
    },
    APP_EVENTS.bronze_table: APP_EVENTS.delivered_schema,
    "landing_lines": LINE_SCHEMA,
    "app_topic": MESSAGE_SCHEMA,
}

# Keep cardinality low so that ties are common. Many of the values are boundary cases.
LOAD_TIMES = [
    datetime(2025, 11, 30, 3),
    datetime(2025, 12, 31, 23, 59, 59, 999999),
    datetime(2026, 1, 1),
    datetime(2026, 4, 2),
]
NOON = datetime(2025, 3, 10, 12)
TIMESTAMPS = [
    *(NOON + timedelta(minutes=minutes) for minutes in (-10, -5, 0, 5, 10, 11, 60)),
    NOON + timedelta(seconds=432),
    NOON + timedelta(minutes=10, microseconds=1),
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(2020, 1, 1),
    datetime(2024, 2, 29, 23, 59, 59, 999999),
    datetime(2024, 3, 1),
    datetime(2025, 9, 7, 0, 30),
    datetime(2026, 1, 1),
    datetime(2030, 12, 31, 23),
    datetime(2031, 1, 1),
]
AMOUNTS = [
    Decimal(text)
    for text in ("10.00", "10.01", "10.02", "20.00", "0.00", "-5.50", "99999999.99")
]
NAMES = [
    "ana maría",
    " ANA MARÍA  ",
    "o'hara de-la  paz",
    "\tana",
    "ana paz",
    "émile",
    "～",
    "😀",
    "",
]
FREE_TEXT_VALUES = [
    "urgent, help!",
    'it says "no"',
    "back\\slash\\",
    " padded ",
    "#1",
    "",
]
VALUES_BY_COLUMN = {
    "full_name": NAMES,
    "product_name": NAMES,
    "email": [
        "a@x.example",
        " A@X.EXAMPLE ",
        "no.at",
        "dot.before@at",
        "  ",
        *(f"{n}@y.example" for n in range(12)),
    ],
    "phone": [
        "+99 555-0100",
        "0099 5550100",
        " 0012345",
        "(00) 555 0101",
        "123456",
        *(f"555020{n}" for n in range(9)),
    ],
    "city": ["Lima", "lima ", ""],
    "country": ["PE", " peru", "PERÚ", "méxico", "cl", "costa RICA", ""],
    "segment": ["regular", " VIP ", "vip", "Premium", "vip\t", "gold"],
    "signup_date": [date(2020, 2, 29), date(2024, 1, 1)],
    "sku": ["A-1", "a-1", "A-1 ", ""],
    "category": [
        "deporte",
        "JUGUETES ",
        "electronica",
        "ELECTRÓNICA",
        "hogar",
        "otra cosa",
        "",
    ],
    "description": FREE_TEXT_VALUES,
    "subject": FREE_TEXT_VALUES,
    "body": FREE_TEXT_VALUES,
    "channel": [
        "web",
        "_WEB_",
        " App",
        "tienda_fisica",
        "tienda física",
        "tienda  fisica",
    ],
    "payment_method": ["credit_card", "Debit Card", "PAYPAL", "efectivo ", "cheque"],
    "priority": ["low", "MEDIUM", "urgente", "Alta ", "_high"],
    "event_type": [
        "product_view",
        "Product View",
        "ADD_TO_CART",
        "add to cart ",
        "purchase",
        "_purchase",
        "click",
    ],
    "quantity": [1, 1, 2, 3, 0, -1, 2**31 - 1],
    "unit_price": AMOUNTS,
    "total_amount": AMOUNTS,
    "amount": AMOUNTS,
    **dict.fromkeys(
        ["created_at", "updated_at", "order_date", "payment_date", "event_time"],
        TIMESTAMPS,
    ),
}
STATUSES = {
    "products": ["active", "DISC", "discontinued ", "paused"],
    "orders": ["pending", "COMPLETED", " cancelled", "Shipped", "_pending"],
    "payments": [
        "approved",
        "APPROVED",
        "failed",
        "Failed ",
        "pending",
        "refunded",
        "chargeback",
    ],
    "support_tickets": ["open", "in_progress", "CLOSED", "closed ", "resolved"],
}
ID_COUNTS = {"customer_id": 25, "product_id": 12, "order_id": 90, "session_id": 30}
MALFORMED_VALUES = [
    "n/d",
    "12,50",
    "$40.00",
    "1.234",
    " 7",
    "1e3",
    "99999999999999999999",
    "2026-02-30",
    "2026-01-01 24:00:00",
]


def at(day: int, hour: int = 0) -> datetime:
    """Return the timestamp for a day and hour, where day 1 is 2026-03-01."""
    return datetime(2026, 3, 1) + timedelta(days=day - 1, hours=hour)


def create_df(
    spark: SparkSession,
    columns: str | StructType,
    rows: Iterable[Sequence[Any] | Record],
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(columns) if isinstance(columns, str) else columns
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def append_to_bronze(
    warehouse: Warehouse, entity: Entity, records: Iterable[Record]
) -> None:
    """Append one batch of records to the entity's Bronze table."""
    warehouse.bronze(entity).append(
        create_df(warehouse.spark, SCHEMAS[entity.bronze_table], records).coalesce(1)
    )


def write_landing_file(
    warehouse: Warehouse,
    name: str,
    *lines: str,
    landed_at: datetime = NOON,
    line_end: str = "\n",
) -> None:
    """Write a file to the landing folder with ``landed_at`` as its modification time."""
    path = Path(warehouse.landing.path, name)
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(line_end.join(lines).encode())
    os.utime(path, (landed_at.replace(tzinfo=timezone.utc).timestamp(),) * 2)


def write_parquet(path: Path, schema: StructType, records: Iterable[Record]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(records), to_arrow_schema(schema)), path)


def write_tables(folder: Path, tables: Mapping[str, Iterable[Record]]) -> Path:
    """Write every input table to ``folder``. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", schema, tables.get(name, []))
    return folder


def split_randomly(
    records: Sequence[Record], num_batches: int, seed: int = 0
) -> list[list[Record]]:
    """Shuffle the records and split them round-robin into ``num_batches`` lists."""
    shuffled = random.Random(seed).sample(records, len(records))
    return [shuffled[i::num_batches] for i in range(num_batches)]


def generate_edge_case_tables(seed: int) -> dict[str, list[Record]]:
    """Generate all input tables with skewed keys: one value per key column covers about a third of the rows."""
    rng = random.Random(seed)
    row_counts = {
        "customers": 110,
        "products": 30,
        "orders": 220,
        "support_tickets": 120,
    }
    tables = {
        entity.bronze_table: generate_edge_case_records(
            entity, row_counts.get(entity.name, 400), rng
        )
        for entity in ALL_ENTITIES
    }
    return {
        **tables,
        "landing_lines": _generate_edge_case_lines(rng),
        "app_topic": _generate_edge_case_messages(rng),
    }


def generate_edge_case_records(
    entity: Entity, count: int, rng: random.Random
) -> list[Record]:
    """Generate ``count`` random Bronze records, plus duplicates of 10% of them."""

    def generate_value(column: str) -> Any:
        if rng.random() < 0.06:
            return None
        if column.endswith("_id"):
            key = (
                1
                if rng.random() < 1 / 3
                else rng.randint(2, ID_COUNTS.get(column, max(count // 2, 2)))
            )
            return (
                f"{column[0]}{key}" if entity.schema[column].dataType == TEXT else key
            )
        return rng.choice(
            STATUSES[entity.name] if column == "status" else VALUES_BY_COLUMN[column]
        )

    records = [
        {
            **{name: generate_value(name) for name in entity.columns},
            "ingested_at": rng.choice(LOAD_TIMES),
        }
        for _ in range(count)
    ]
    return records + rng.sample(records, count // 10)


def csv_line(fields: Iterable[Any]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


def _generate_edge_case_lines(rng: random.Random) -> list[Record]:
    files = {
        "stores_1.csv": ["store_id", "1"],
        "orders_9.csv.tmp": ["order_id", "1"],
        "Orders_9.csv": ["order_id", "1"],
    }
    for entity in BUSINESS_ENTITIES:
        drifted_header = rng.sample(
            [*entity.columns[:-1], "Added.Column"], len(entity.columns)
        )
        for file_index, header in enumerate([entity.columns, drifted_header]):
            lines = [csv_line(header), "", " "]
            for record in generate_edge_case_records(entity, 20, rng):
                fields = [
                    (
                        rng.choice(MALFORMED_VALUES)
                        if rng.random() < 0.03
                        else record.get(name, 7)
                    )
                    for name in header
                ]
                lines.append(
                    csv_line(
                        [*fields, "surplus"][
                            : rng.choice([2, *[len(header)] * 8, None])
                        ]
                    )
                )
            files[f"{entity.name} {file_index}+%.csv"] = lines
    files["orders_resent.csv"] = files["orders 0+%.csv"]
    files["products.csv"] = ["product_id,never_filled"]
    return [
        {
            "file_name": name,
            "line_no": 5 + 2 * position,
            "landed_at": at(40 + arrival_index),
            "line_text": text,
        }
        for arrival_index, (name, lines) in enumerate(files.items())
        for position, text in reversed(list(enumerate(lines)))
    ]


def _generate_edge_case_messages(rng: random.Random) -> list[Record]:
    payloads = [None, "", " ", "null", "7", "[{}]", '{"event_id": "e', "{}"]
    payloads += ['{"event_id": "e2"} tail', "{'event_id': 1}"]
    overrides = [
        {"customer_id": "7"},
        {"product_id": 2.5},
        {"customer_id": 2**63},
        {"event_id": 12},
        {"channel": True},
        {"timestamp": "2026-02-30T00:00:00Z"},
        {"timestamp": "2026-07-04 18:32:36"},
        {"Channel": "app", "coupon": None},
        {"coupon": "ÑANDÚ", "device": {"os": "x"}},
    ]
    for record in generate_edge_case_records(APP_EVENTS, 150, rng):
        event = {
            name: record[name] for name in APP_EVENTS.columns if name != "event_time"
        }
        event["timestamp"] = (
            record["event_time"] and f"{record['event_time'].isoformat()}Z"
        )
        payloads.append(
            json.dumps(
                {**event, **(rng.choice(overrides) if rng.random() < 0.3 else {})}
            )
        )
    return [
        {
            "topic_partition": offset % 3,
            "topic_offset": 100 + offset,
            "received_at": at(40, offset),
            "payload": payload,
        }
        for offset, payload in enumerate(payloads)
    ]
