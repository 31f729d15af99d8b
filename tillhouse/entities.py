"""Source entity definitions: schemas, foreign key relationships and deduplication order."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
COUNT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
PRICE = DecimalType(10, 2)
AMOUNT = DecimalType(12, 2)
LINE_AMOUNT = DecimalType(22, 2)
TOTAL = DecimalType(38, 2)

INGESTED_AT = "ingested_at"
PROCESSED_AT = "processed_at"
RESCUED_DATA = "rescued_data"
SOURCE_FILE = "_source_file"


def schema_of(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def extend_schema(schema: StructType, **types: DataType) -> StructType:
    """Return ``schema`` with the given columns appended."""
    return StructType([*schema, *schema_of(**types)])


@dataclass(frozen=True, eq=False)
class Entity:
    """A source record type. The first column is the primary key; foreign keys are named after the parent's key."""

    name: str
    schema: StructType
    parents: tuple[Entity, ...] = ()

    @property
    def id(self) -> str:
        return self.columns[0]

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def delivered_schema(self) -> StructType:
        """The source schema plus the ingestion timestamp."""
        return extend_schema(self.schema, **{INGESTED_AT: TIMESTAMP})

    @property
    def parent_ids(self) -> list[str]:
        return [parent.id for parent in self.parents]

    @property
    def bronze_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def silver_table(self) -> str:
        return f"silver_{self.name}"

    @property
    def audit_column(self) -> str:
        """The timestamp column that the source advances whenever it writes a record."""
        return "updated_at" if "updated_at" in self.columns else "created_at"

    @property
    def precedence(self) -> list[str]:
        """The sort columns used to deduplicate a record's ingested versions, most significant first.

        Versions are ranked by latest ingestion time, then by latest source update. The remaining columns
        break ties, so the result is deterministic regardless of read order.
        """
        recency_columns = [
            INGESTED_AT,
            *(name for name in self.columns if name == "updated_at"),
        ]
        return recency_columns + [
            name for name in self.columns[1:] if name not in recency_columns
        ]

    def precedence_for(self, required_columns: Iterable[str]) -> list[str]:
        """Return the shortest prefix of ``precedence`` that determines ``required_columns`` of the latest version.

        Later columns only break ties between versions that already match on these, so they needn't be read or shuffled.
        """
        indices = [
            self.precedence.index(name) for name in required_columns if name != self.id
        ]
        return self.precedence[: max(indices, default=0) + 1]


CUSTOMERS = Entity(
    "customers",
    schema_of(
        customer_id=ID,
        full_name=TEXT,
        email=TEXT,
        phone=TEXT,
        city=TEXT,
        country=TEXT,
        segment=TEXT,
        signup_date=DATE,
        created_at=TIMESTAMP,
        updated_at=TIMESTAMP,
    ),
)

PRODUCTS = Entity(
    "products",
    schema_of(
        product_id=ID,
        sku=TEXT,
        product_name=TEXT,
        category=TEXT,
        description=TEXT,
        unit_price=PRICE,
        status=TEXT,
        created_at=TIMESTAMP,
        updated_at=TIMESTAMP,
    ),
)

ORDERS = Entity(
    "orders",
    schema_of(
        order_id=ID,
        customer_id=ID,
        order_date=TIMESTAMP,
        channel=TEXT,
        status=TEXT,
        total_amount=AMOUNT,
        created_at=TIMESTAMP,
        updated_at=TIMESTAMP,
    ),
    parents=(CUSTOMERS,),
)

ORDER_ITEMS = Entity(
    "order_items",
    schema_of(
        order_item_id=ID,
        order_id=ID,
        product_id=ID,
        quantity=INT,
        unit_price=PRICE,
        created_at=TIMESTAMP,
    ),
    parents=(ORDERS, PRODUCTS),
)

PAYMENTS = Entity(
    "payments",
    schema_of(
        payment_id=ID,
        order_id=ID,
        payment_method=TEXT,
        amount=AMOUNT,
        status=TEXT,
        payment_date=TIMESTAMP,
        created_at=TIMESTAMP,
        updated_at=TIMESTAMP,
    ),
    parents=(ORDERS,),
)

SUPPORT_TICKETS = Entity(
    "support_tickets",
    schema_of(
        ticket_id=ID,
        customer_id=ID,
        subject=TEXT,
        body=TEXT,
        status=TEXT,
        priority=TEXT,
        created_at=TIMESTAMP,
        updated_at=TIMESTAMP,
    ),
    parents=(CUSTOMERS,),
)

APP_EVENTS = Entity(
    "app_events",
    schema_of(
        event_id=TEXT,
        event_type=TEXT,
        customer_id=ID,
        product_id=ID,
        session_id=TEXT,
        event_time=TIMESTAMP,
        channel=TEXT,
    ),
)

# Order system tables in dependency order (parents first). App events come from a Kafka topic instead.
BUSINESS_ENTITIES = (
    CUSTOMERS,
    PRODUCTS,
    ORDERS,
    ORDER_ITEMS,
    PAYMENTS,
    SUPPORT_TICKETS,
)
CHILD_ENTITIES = tuple(entity for entity in BUSINESS_ENTITIES if entity.parents)
ALL_ENTITIES = (*BUSINESS_ENTITIES, APP_EVENTS)
