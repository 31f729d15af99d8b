"""Customer streaming jobs: Bronze to Silver, and Silver to the SCD Type 2 history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import (
    COUNT,
    CUSTOMERS,
    INGESTED_AT,
    PROCESSED_AT,
    TEXT,
    TIMESTAMP,
    extend_schema,
    schema_of,
)
from tillhouse.frames import cached, create_empty_df, materialize, union_all
from tillhouse.functions.dates import utc_now
from tillhouse.operators.changes import diff_snapshots
from tillhouse.operators.history import (
    END_AT,
    START_AT,
    with_end_times,
    current_versions,
)
from tillhouse.operators.latest import get_latest_rows, get_latest_for_keys
from tillhouse.operators.rules import CheckedRows, apply_drop_rules
from tillhouse.operators.running import max_before, with_running_aggregates
from tillhouse.operators.skew import HeavyKeys, lookup_join
from tillhouse.plans import dimensions, silver
from tillhouse.plans.catalog import TABLES
from tillhouse.storage.tables import FIRST_VERSION, AppendTable, KeyedTable, Table
from tillhouse.streaming.feeds import AVAILABLE_NOW, MicroBatch, Pace, run_stream
from tillhouse.warehouse import Warehouse

SILVER = TABLES["silver_customers"]
HISTORY = TABLES["dim_customer"]
LOAD_METRICS_SCHEMA = schema_of(
    ingested_at=TIMESTAMP,
    rows_read=COUNT,
    kept_rows=COUNT,
    dropped_rows=COUNT,
    bad_email_rows=COUNT,
)


def update_silver_customers(
    warehouse: Warehouse, trigger: Pace = AVAILABLE_NOW
) -> None:
    """Clean new Bronze customer rows, append them to Silver and record data quality rule counts."""
    table = warehouse.table(SILVER.name)

    def append_batch(batch: MicroBatch) -> None:
        checked = CheckedRows(batch.rows, SILVER.rules)
        previous_counts = None if batch.is_first else table.properties()["rule_counts"]
        write = table.replace if batch.is_first else table.append
        write(
            checked.kept.withColumn(PROCESSED_AT, utc_now()).sortWithinPartitions(
                CUSTOMERS.id
            ),
            lambda: {
                **batch.progress,
                "description": SILVER.description,
                "rule_counts": checked.counts(previous_counts),
            },
        )

    cleaned = silver.customers(
        warehouse.bronze(CUSTOMERS).stream(trigger.files_per_batch)
    )
    run_stream(cleaned, table, "bronze", append_batch, trigger)


def append_customer_changes(warehouse: Warehouse, changes: DataFrame) -> None:
    """Append already cleaned customer versions directly to Silver, e.g. for a manual correction.

    The next history run picks them up. They bypass Bronze, so they are lost on a full rebuild.
    """
    valid_changes = apply_drop_rules(changes.to(SILVER.schema), SILVER.rules)
    warehouse.table(SILVER.name).append(
        valid_changes.withColumn(PROCESSED_AT, utc_now())
    )


def get_unsequenced_changes_table(warehouse: Warehouse) -> AppendTable:
    """Return the quarantine table for customer rows that can't be sequenced because ``updated_at`` is null."""
    return AppendTable(
        warehouse.root / "quarantine" / "unsequenced_customers", SILVER.schema
    )


def update_customer_history(
    warehouse: Warehouse, trigger: Pace = AVAILABLE_NOW
) -> None:
    """Merge new Silver customer rows into ``dim_customer``, including out-of-order changes.

    A rebuilt Silver table is treated as a new source, so the history and its quarantine table are rebuilt too.
    """
    change_log = warehouse.table(SILVER.name)
    history = warehouse.table(HISTORY.name)

    def merge_batch(batch: MicroBatch) -> None:
        batch.set_aside(
            batch.rows.filter(F.col("updated_at").isNull()),
            get_unsequenced_changes_table(warehouse),
        )
        skewed_keys = warehouse.heavy_keys("customer_id", CUSTOMERS)
        if batch.is_first:
            properties = {**batch.progress, "description": HISTORY.description}
            history.replace(
                dimensions.customer_history(batch.rows, skewed_keys), properties
            )
        else:
            _merge_changes(batch, change_log.read(), history, skewed_keys)

    run_stream(
        change_log.stream(trigger.files_per_batch).drop(PROCESSED_AT),
        history,
        f"silver-{_get_base_version(change_log)}",
        merge_batch,
        trigger,
    )


def _get_base_version(table: AppendTable) -> int:
    """Return the table's base version number, which changes when the table is rebuilt."""
    version = table.version()
    return version.base if version else FIRST_VERSION


def _merge_changes(
    batch: MicroBatch,
    change_log: DataFrame,
    history: KeyedTable,
    skewed_keys: HeavyKeys,
) -> None:
    """Recompute each affected customer's history from their earliest change in the batch onward.

    An in-order change affects only the open version. A redelivered version is deduplicated against all
    its copies in ``change_log``, because the history doesn't store ingestion times.
    """
    with cached(
        batch.rows.select("customer_id", "updated_at").dropna().distinct()
    ) as changed_keys:
        incoming = get_latest_for_keys(
            changed_keys, change_log, dimensions.customer_versions
        )
        earliest_changes = changed_keys.groupBy("customer_id").agg(
            F.min("updated_at").alias("changed_from")
        )
        ends_after_change = F.col(END_AT).isNull() | (
            F.col(END_AT) > F.col("changed_from")
        )
        existing = history.rows_with(earliest_changes.select("customer_id"))
        overlapping = (
            lookup_join(existing, earliest_changes, "customer_id")
            .filter(ends_after_change)
            .drop("changed_from")
        )
        with cached(overlapping) as affected:
            candidates = affected.withColumn("is_new", F.lit(False)).drop(END_AT)
            candidates = candidates.unionByName(
                incoming.withColumn("is_new", F.lit(True))
            )
            versions = get_latest_rows(
                candidates, history.key, ["is_new", *CUSTOMERS.columns[1:]]
            )
            recomputed = with_end_times(versions, "customer_id", skewed_keys)
            history.patch(
                diff_snapshots(affected, recomputed, history.key), batch.progress
            )


def get_immutable_history_table(warehouse: Warehouse) -> KeyedTable:
    """Return the customer history table maintained by ``update_immutable_history``."""
    return KeyedTable(
        warehouse.root / "gold" / "dim_customer_as_reported",
        HISTORY.schema,
        HISTORY.key,
    )


def get_rejected_changes_table(warehouse: Warehouse) -> AppendTable:
    """Return the table of rows rejected by ``update_immutable_history``, with a ``reason``: stale or unsequenced.

    Identical rows within a run are stored once, with their count in ``copies``.
    """
    schema = extend_schema(SILVER.schema, copies=COUNT, reason=TEXT)
    return AppendTable(warehouse.root / "quarantine" / "rejected_customers", schema)


def update_immutable_history(warehouse: Warehouse) -> DataFrame:
    """Maintain a customer history whose closed versions never change, so that past reports stay reproducible.

    Each change that is newer than all previous ones atomically closes the open version and inserts the next.
    Changes are applied in arrival order, so a run processes all pending loads in one batch and never splits a load.
    A rebuilt Silver table replays all loads; those up to and including the last processed load are skipped.
    """
    change_log = warehouse.table(SILVER.name)
    history = get_immutable_history_table(warehouse)
    base_version = _get_base_version(change_log)

    def process_batch(batch: MicroBatch) -> None:
        properties = {} if batch.is_first else history.properties()
        changes = batch.rows
        last_processed_load = F.lit(properties.get("last_load")).cast(TIMESTAMP)
        if properties.get("source_base", base_version) != base_version:
            changes = changes.filter(
                last_processed_load.isNull()
                | (F.col(INGESTED_AT) > last_processed_load)
            )
        latest_load = changes.select(
            F.greatest(F.max(INGESTED_AT), last_processed_load).cast(TEXT)
        ).first()[0]
        progress = {
            **batch.progress,
            "source_base": base_version,
            "last_load": latest_load,
        }

        skewed_keys = warehouse.heavy_keys("customer_id", CUSTOMERS)
        if batch.is_first:
            open_versions = create_empty_df(warehouse.spark, HISTORY.schema)
        else:
            open_versions = current_versions(
                history.rows_with(
                    materialize(silver.distinct_ids(changes, CUSTOMERS), "ids")
                )
            )
        with cached(
            _filter_in_order_changes(changes, open_versions, skewed_keys)
        ) as applied:
            batch.set_aside(
                _get_unapplied_changes(changes, applied),
                get_rejected_changes_table(warehouse),
            )
            to_close = open_versions.join(
                applied.select("customer_id").distinct(), "customer_id", "left_semi"
            )
            to_insert = applied.withColumn(START_AT, F.col("updated_at")).drop(
                INGESTED_AT
            )
            recomputed = with_end_times(
                to_close.drop(END_AT).unionByName(to_insert), "customer_id", skewed_keys
            )
            if batch.is_first:
                history.replace(recomputed, progress)
            else:
                history.patch(
                    diff_snapshots(to_close, recomputed, history.key), progress
                )

    run_stream(change_log.stream().drop(PROCESSED_AT), history, "silver", process_batch)
    return history.read()


def _filter_in_order_changes(
    changes: DataFrame, open_versions: DataFrame, skewed_keys: HeavyKeys
) -> DataFrame:
    """Return changes that are newer than both the customer's open version and their previously ingested changes."""
    order_cols = [INGESTED_AT, "updated_at"]
    tiebreakers = [name for name in CUSTOMERS.precedence if name not in order_cols]
    deduplicated = get_latest_rows(
        changes.filter(F.col("updated_at").isNotNull()),
        ["customer_id", *order_cols],
        tiebreakers,
    )
    with_previous_max = with_running_aggregates(
        deduplicated,
        ["customer_id"],
        order_cols,
        {"seen": max_before("updated_at")},
        skewed_keys,
    )
    joined = lookup_join(
        with_previous_max,
        open_versions.select("customer_id", START_AT),
        "customer_id",
        "left",
    )
    high_watermark = F.greatest("seen", START_AT)
    return joined.filter(
        high_watermark.isNull() | (F.col("updated_at") > high_watermark)
    ).select(changes.columns)


def _get_unapplied_changes(changes: DataFrame, applied: DataFrame) -> DataFrame:
    """Return the multiset difference of ``changes`` and ``applied``, with a copy count and rejection reason."""
    signed_rows = union_all(
        [
            changes.withColumn("copies", F.lit(1)),
            applied.withColumn("copies", F.lit(-1)),
        ]
    )
    rejected = (
        signed_rows.groupBy(changes.columns)
        .agg(F.sum("copies").alias("copies"))
        .filter(F.col("copies") > 0)
    )
    return rejected.withColumn(
        "reason", F.when(F.col("updated_at").isNull(), "unsequenced").otherwise("stale")
    )


def update_customer_load_metrics(
    warehouse: Warehouse, trigger: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Update the per-load counts of customer rows kept, dropped and flagged by the data quality rules."""
    metrics = Table(warehouse.root / "metrics" / "customer_loads", LOAD_METRICS_SCHEMA)
    rules_by_name = {rule.name: rule for rule in SILVER.rules}

    def accumulate_counts(batch: MicroBatch) -> None:
        counts = (
            batch.rows if batch.is_first else batch.rows.unionByName(metrics.read())
        )
        sum_exprs = [
            F.sum(name).alias(name) for name in counts.columns if name != INGESTED_AT
        ]
        metrics.replace(counts.groupBy(INGESTED_AT).agg(*sum_exprs), batch.progress)

    rule_results = silver.customers(
        warehouse.bronze(CUSTOMERS).stream(trigger.files_per_batch)
    ).select(
        INGESTED_AT,
        F.lit(1).alias("rows_read"),
        rules_by_name["valid_customer_id"].is_met().cast("int").alias("kept_rows"),
        (~rules_by_name["valid_customer_id"].is_met())
        .cast("int")
        .alias("dropped_rows"),
        (~rules_by_name["valid_email_format"].is_met())
        .cast("int")
        .alias("bad_email_rows"),
    )
    run_stream(rule_results, metrics, "bronze", accumulate_counts, trigger)
    return metrics.read()
