"""Tables that hold the current state of each record and are kept up to date by upserts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.entities import (
    APP_EVENTS,
    INGESTED_AT,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    TIMESTAMP,
    Entity,
    extend_schema,
    schema_of,
)
from tillhouse.operators.latest import get_latest_rows
from tillhouse.plans.silver import CLEANERS, clean


@dataclass(frozen=True, eq=False)
class CurrentState:
    """A table holding the latest version of each record of an ``entity``, cleaned.

    Versions are ranked by their raw values. A stored row must remain comparable with versions that
    arrive later, so each cleaned column ``x`` is stored alongside its raw value, ``raw_x``.
    """

    table: str
    entity: Entity
    decided_first_by: Sequence[str] = ()
    renamed: Mapping[str, str] = field(default_factory=dict)

    @property
    def public_columns(self) -> list[str]:
        return [
            self.renamed.get(name, name) for name in (*self.entity.columns, INGESTED_AT)
        ]

    @property
    def schema(self) -> StructType:
        types = [column.dataType for column in self.entity.schema] + [TIMESTAMP]
        raw_types = {
            f"raw_{name}": self.entity.schema[name].dataType
            for name in CLEANERS[self.entity]
        }
        return extend_schema(
            schema_of(**dict(zip(self.public_columns, types))), **raw_types
        )

    @property
    def stored_precedence(self) -> list[str]:
        """The columns of the stored table used to rank versions."""
        cleaners = CLEANERS[self.entity]
        return [
            f"raw_{name}" if name in cleaners else self.renamed.get(name, name)
            for name in self._precedence
        ]

    def winners(self, bronze: DataFrame) -> DataFrame:
        """Deduplicate and clean some or all of the Bronze table. Rows with a null id are dropped."""
        return self.as_stored(self.records(bronze))

    def records(self, bronze: DataFrame) -> DataFrame:
        """Return the latest raw record for each id, including null, with the id's row count in ``deliveries``."""
        return get_latest_rows(
            bronze, [self.entity.id], self._precedence, deliveries=F.count("*")
        )

    def as_stored(self, records: DataFrame) -> DataFrame:
        """Drop ``records`` with a null id, then clean the rest and conform them to the table schema."""
        valid_records = records.filter(F.col(self.entity.id).isNotNull())
        with_raw_cols = valid_records.withColumns(
            {f"raw_{name}": F.col(name) for name in CLEANERS[self.entity]}
        )
        return (
            clean(with_raw_cols, self.entity)
            .withColumnsRenamed(dict(self.renamed))
            .to(self.schema)
        )

    @property
    def _precedence(self) -> list[str]:
        return list(dict.fromkeys([*self.decided_first_by, *self.entity.precedence]))


EVENT_STATE = CurrentState("silver_app_events", APP_EVENTS)
ORDER_STATE = CurrentState("orders_current", ORDERS)
PRODUCT_STATE = CurrentState(
    "dim_product_live",
    PRODUCTS,
    renamed={"unit_price": "current_unit_price", INGESTED_AT: "last_ingested_at"},
)
# Rank by the source's update timestamp first, so a redelivered stale version can't overwrite a refund.
PAYMENT_STATE = CurrentState(
    "payments_current", PAYMENTS, decided_first_by=["updated_at"]
)
