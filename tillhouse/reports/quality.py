"""Data quality reports: source profiling, referential integrity and Bronze-to-Silver reconciliation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import CUSTOMERS, ID, INGESTED_AT, TEXT, TOTAL, Entity
from tillhouse.frames import union_all
from tillhouse.functions.dates import UNKNOWN_KEY
from tillhouse.functions.money import beyond_tolerance, sum_amount
from tillhouse.functions.sketches import distinct_sketch
from tillhouse.functions.vocabularies import Vocabulary
from tillhouse.operators.integrity import with_orphan_reason
from tillhouse.operators.latest import get_latest_rows
from tillhouse.operators.rules import get_drop_rule_columns, passes_drop_rules
from tillhouse.operators.skew import lookup_join
from tillhouse.plans.catalog import STAR_SCHEMA, TABLES
from tillhouse.plans.silver import CLEANERS, RULES, distinct_ids, latest_records

# Reads a table by name, e.g. a warehouse's ``SnapshotReader``.
ReadTable = Callable[[str], DataFrame]


def with_missing_parents(
    records: DataFrame, entity: Entity, read_table: ReadTable
) -> DataFrame:
    """Add ``has_parents`` and ``missing_parents`` (entity, id and reason for each parent excluded from Silver).

    Like the records, parents are evaluated against current Bronze data, regardless of when Silver was last refreshed.
    """
    checked_df = records
    has_parents = F.lit(True)
    violations = []
    for parent in entity.parents:
        reason_column = f"why_no_{parent.name}"
        checked_df = with_orphan_reason(
            checked_df, _delivered_ids(parent, read_table), parent.id, reason_column
        )
        violation = F.struct(
            F.lit(parent.name).alias("parent_entity"),
            F.col(parent.id).alias("parent_id"),
            F.col(reason_column).alias("reason"),
        )
        violations.append(F.when(F.col(reason_column).isNotNull(), violation))
        has_parents &= F.col(reason_column).isNull()
    missing = F.array_compact(F.array(*violations))
    return checked_df.select(
        *records.columns,
        has_parents.alias("has_parents"),
        missing.alias("missing_parents"),
    )


def row_accounting(entity: Entity, read_table: ReadTable) -> DataFrame:
    """Return a one-row breakdown of the entity's Bronze rows by the first reason they are excluded from Silver."""
    bronze = read_table(entity.bronze_table)
    if entity is CUSTOMERS:
        # Silver keeps every customer version, so each row counts as a separate record.
        records = bronze.withColumn("deliveries", F.lit(1))
    else:
        filter_columns = [
            *entity.parent_ids,
            *get_drop_rule_columns(RULES[entity], entity.columns),
        ]
        records = get_latest_rows(
            bronze,
            [entity.id],
            entity.precedence_for(filter_columns),
            deliveries=F.count("*"),
        )
    has_id = F.col(entity.id).isNotNull()
    deliveries = F.col("deliveries")
    has_parents = F.col("has_parents")
    is_valid = passes_drop_rules(RULES[entity])
    counts = with_missing_parents(records, entity, read_table).agg(
        F.lit(entity.name).alias("entity"),
        F.sum(deliveries).alias("bronze_rows"),
        F.sum(F.when(~has_id, deliveries)).alias("null_id_rows"),
        F.sum(F.when(has_id, deliveries - 1)).alias("superseded_rows"),
        F.count_if(has_id & ~has_parents).alias("orphan_rows"),
        F.count_if(has_id & has_parents & ~is_valid).alias("invalid_rows"),
        F.count_if(has_id & has_parents & is_valid).alias("silver_rows"),
    )
    return counts.fillna(0)


def parent_arrivals(entity: Entity, read_table: ReadTable) -> DataFrame:
    """Count records with on-time, late-arriving and missing parents, per parent entity."""
    first_arrival = F.min(INGESTED_AT)
    records = latest_records(
        read_table(entity.bronze_table),
        entity,
        entity.parent_ids,
        arrived_at=first_arrival,
    )
    child_ts = F.col("arrived_at")
    parent_ts = F.col("parent_arrived_at")

    def summarize_arrivals(parent: Entity) -> DataFrame:
        arrivals = (
            read_table(parent.bronze_table)
            .groupBy(parent.id)
            .agg(first_arrival.alias("parent_arrived_at"))
        )
        return lookup_join(records, arrivals, parent.id, "left").agg(
            F.lit(entity.name).alias("entity"),
            F.lit(parent.name).alias("parent_entity"),
            F.count("*").alias("record_count"),
            F.count_if(parent_ts <= child_ts).alias("parent_on_time"),
            F.count_if(parent_ts > child_ts).alias("parent_late"),
            F.count_if(parent_ts.isNull()).alias("parent_missing"),
            F.max(
                F.when(
                    parent_ts > child_ts,
                    F.datediff(parent_ts.cast("date"), child_ts.cast("date")),
                )
            ).alias("max_wait_days"),
        )

    return union_all(map(summarize_arrivals, entity.parents))


def order_total_reconciliation(
    silver_orders: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Compare each order's stored total with the sum of its valid lines. Differences are reported, not corrected."""
    line_totals = order_lines.groupBy("order_id").agg(
        F.count("*").alias("line_count"),
        F.count("unit_price").alias("priced_lines"),
        sum_amount(F.col("quantity") * F.col("unit_price")).alias("lines_amount"),
    )
    difference = (F.col("total_amount") - F.col("lines_amount")).cast(TOTAL)
    outcome = (
        F.when(F.col("line_count").isNull(), "no_lines")
        .when(
            F.col("total_amount").isNull()
            | (F.col("priced_lines") < F.col("line_count")),
            "unknown",
        )
        .when(beyond_tolerance(difference), "mismatch")
        .otherwise("match")
    )
    return silver_orders.join(line_totals, "order_id", "left").select(
        "order_id",
        "total_amount",
        F.coalesce("line_count", F.lit(0)).alias("line_count"),
        "lines_amount",
        difference.alias("difference"),
        outcome.alias("outcome"),
    )


def key_coverage(read_table: ReadTable) -> DataFrame:
    """Count fact rows with no matching dimension row, for each relationship in the star schema.

    These rows disappear from a dashboard when it is filtered by that dimension. ``unknown_rows`` had no key in
    the source. ``unmatched_rows`` have a foreign key with no match, and ``unmatched_keys`` is its distinct count.
    """
    relationship_columns = ["fact_table", "dimension_table"]

    def get_foreign_keys(fact: str) -> DataFrame:
        keys = read_table(fact).select(
            *(
                F.col(column).cast(ID).alias(name)
                for name, column in STAR_SCHEMA[fact].items()
            )
        )
        return keys.unpivot([], keys.columns, "dimension_table", "key").withColumn(
            "fact_table", F.lit(fact)
        )

    def get_dimension_keys(dimension: str) -> DataFrame:
        key = F.col(TABLES[dimension].key[0]).cast(ID)
        return read_table(dimension).select(
            F.lit(dimension).alias("dimension_table"), key.alias("key")
        )

    key_counts = (
        union_all(map(get_foreign_keys, STAR_SCHEMA))
        .groupBy(*relationship_columns, "key")
        .agg(F.count("*").alias("rows"))
    )
    dimensions = dict.fromkeys(name for keys in STAR_SCHEMA.values() for name in keys)
    dimension_keys = union_all(map(get_dimension_keys, dimensions)).withColumn(
        "is_member", F.lit(True)
    )
    is_missing = F.col("is_member").isNull()
    is_unknown = F.col("key") == UNKNOWN_KEY
    return (
        key_counts.join(dimension_keys, ["dimension_table", "key"], "left")
        .groupBy(*relationship_columns)
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(F.when(is_missing & is_unknown, F.col("rows")).otherwise(0)).alias(
                "unknown_rows"
            ),
            F.sum(F.when(is_missing & ~is_unknown, F.col("rows")).otherwise(0)).alias(
                "unmatched_rows"
            ),
            F.count_if(is_missing & ~is_unknown).alias("unmatched_keys"),
        )
    )


def vocabularies_of(entity: Entity) -> dict[str, Vocabulary]:
    """Return the vocabularies used to clean the entity's columns, keyed by column name."""
    return {
        name: cleaner
        for name, cleaner in CLEANERS[entity].items()
        if isinstance(cleaner, Vocabulary)
    }


def unmapped_values(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Return raw values that the entity's vocabularies don't recognise, along with their cleaned values.

    Values are aggregated first, so each distinct value is cleaned only once.
    """
    vocabularies = vocabularies_of(entity)
    raw = F.col("raw_value")
    counts = (
        bronze.unpivot([], list(vocabularies), "column_name", "raw_value")
        .filter(raw.isNotNull())
        .groupBy("column_name", "raw_value")
        .agg(F.count("*").alias("row_count"))
    )
    outcome = F.coalesce(
        *(
            F.when(
                F.col("column_name") == name,
                F.struct(
                    vocabulary(raw).alias("cleaned_value"),
                    vocabulary.recognises(raw).alias("is_mapped"),
                ),
            )
            for name, vocabulary in vocabularies.items()
        )
    )
    return (
        counts.withColumn("outcome", outcome)
        .filter(~F.col("outcome.is_mapped"))
        .select(
            F.lit(entity.name).alias("entity"),
            "column_name",
            "raw_value",
            "outcome.cleaned_value",
            "row_count",
        )
    )


def column_profile(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Profile all source columns in one pass: exact null and blank counts, and an approximate distinct count."""
    profiles = []
    for field in entity.schema:
        value = F.col(field.name)
        is_blank = F.trim(value) == "" if field.dataType == TEXT else F.lit(False)
        profiles.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.count("*").alias("row_count"),
                F.count_if(value.isNull()).alias("null_count"),
                F.count_if(is_blank).alias("blank_count"),
                F.hll_sketch_estimate(distinct_sketch(value)).alias("approx_distinct"),
            )
        )
    profile_df = bronze.agg(F.array(*profiles).alias("columns"))
    return profile_df.select(F.lit(entity.name).alias("entity"), F.inline("columns"))


def _delivered_ids(entity: Entity, read_table: ReadTable) -> DataFrame:
    """Return the entity's distinct Bronze ids, with ``is_kept`` true if none of the record's parents is missing."""
    bronze = read_table(entity.bronze_table)
    if not entity.parents:
        return distinct_ids(bronze, entity).withColumn("is_kept", F.lit(True))
    records = with_missing_parents(
        latest_records(bronze, entity, entity.parent_ids), entity, read_table
    )
    return records.select(entity.id, F.col("has_parents").alias("is_kept"))
