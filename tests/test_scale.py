"""Test work distribution and pruning, which results on small datasets alone cannot verify."""

from __future__ import annotations

import random
import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, get_physical_plan, create_stress_session
from tests.made_up import create_df
from tillhouse.entities import ID, INT, ORDERS, TEXT, schema_of
from tillhouse.frames import materialize, ensure_min_partitions, scratch_path
from tillhouse.operators.integrity import drop_orphans
from tillhouse.operators.latest import (
    get_latest_rows,
    get_latest_for_keys,
    get_latest_without_column,
)
from tillhouse.operators.pruning import build_pushdown_filter
from tillhouse.operators.running import count_before, with_running_aggregates
from tillhouse.operators.skew import (
    HEAVY_KEY_ROWS_SETTING,
    find_heavy_keys,
    forget_partitioning,
)
from tillhouse.operators.temporal_joins import as_of_join
from tillhouse.plans.silver import latest_records
from tillhouse.queries import customers, dashboard, quality, sales
from tillhouse.storage.location import Location
from tillhouse.storage.tables import ROWS_PER_PAGE, KeyedTable, Table
from tillhouse.streaming.feeds import run_stream
from tillhouse.warehouse import SnapshotReader, Warehouse

ROWS = 90_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with key 0 in a third of its rows, in a session with size thresholds scaled down to match."""
    session = create_stress_session(spark)
    settings = {
        HEAVY_KEY_ROWS_SETTING: "5000",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    return session.range(ROWS, numPartitions=16).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 3000) AS key"
    )


def largest_task_share(df):
    # Reference every column so the optimizer cannot prune the step whose distribution is being measured.
    partition_stats = df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("size"), F.max(F.hash(*df.columns))
    )
    sizes = [partition.size for partition in partition_stats.collect()]
    assert sum(sizes) == ROWS
    return max(sizes) / ROWS


def test_finds_heavy_keys_including_null(skewed):
    assert find_heavy_keys(skewed, "key") == {0}
    assert find_heavy_keys(skewed.selectExpr("nullif(key, 0) AS key"), "key") == {None}
    assert find_heavy_keys(skewed, "id") == set()


def test_key_within_average_partition_size_is_not_heavy(skewed):
    skewed.sparkSession.conf.set("spark.sql.shuffle.partitions", "2")
    assert find_heavy_keys(skewed, "key") == set()


def test_running_aggregates_distribute_heavy_key_across_tasks(skewed):
    def add_row_numbers(heavy_keys):
        return with_running_aggregates(
            skewed, ["key"], ["id"], {"number": count_before()}, heavy_keys
        )

    assert largest_task_share(add_row_numbers(heavy_keys=())) > 1 / 3
    assert largest_task_share(add_row_numbers(heavy_keys=None)) < 0.1


def test_drop_orphans_distributes_heavy_key_across_tasks(skewed):
    parents = skewed.sparkSession.range(6000).selectExpr("id % 3000 AS key").distinct()
    assert largest_task_share(skewed.join(parents, "key", "left_semi")) > 1 / 3
    assert largest_task_share(drop_orphans(skewed, parents, "key")) < 0.1


def test_skewed_join_is_split_without_force_setting_when_aggregating_on_join_key(
    skewed,
):
    def uses_skew_join(transform):
        totals = (
            transform(drop_orphans(skewed, parents, "key"))
            .groupBy("key")
            .agg(F.sum("id"))
        )
        totals.collect()
        return "skew=true" in get_physical_plan(totals)

    skewed.sparkSession.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    parents = skewed.sparkSession.range(3000).toDF("key")
    assert uses_skew_join(forget_partitioning) and not uses_skew_join(lambda df: df)


def test_as_of_join_distributes_null_keys_across_tasks(skewed):
    facts = skewed.selectExpr("id", "nullif(key, 0) AS key", "id AS time")
    versions = skewed.sparkSession.range(3000).selectExpr("id AS key", "0L AS start_at")
    joined = as_of_join(
        facts,
        versions,
        key="key",
        fact_time="time",
        fact_id="id",
        attributes=[],
        heavy=(),
    )
    assert largest_task_share(joined) < 0.1


def test_small_lookup_filters_patched_table_before_shuffle(spark, folder):
    table = KeyedTable(folder, schema_of(id=ID, value=ID), ["id"])
    table.replace(spark.range(1000).selectExpr("id", "id AS value"))
    table.patch(
        spark.range(10).selectExpr("id", "-id AS value", "'update' AS change_type")
    )
    plan = get_physical_plan(table.rows_with(spark.range(5, 600)))
    assert re.search(
        r"LeftAnti.*\n.*BroadcastHashJoin .*LeftSemi.*\n.*Filter.*\n.*FileScan", plan
    )
    assert "GreaterThanOrEqual(id,5), LessThanOrEqual(id,599)" in plan


def test_sparse_key_lookup_prunes_parquet_pages(spark, folder):
    table = KeyedTable(folder, schema_of(id=TEXT), ["id"])
    ids = spark.range(200_000, numPartitions=2).selectExpr(
        "id AS number", "md5(string(id)) AS id"
    )
    table.replace(ids)
    matched_df = table.read().filter(
        build_pushdown_filter(ids.filter("number < 12").select("id"))
    )
    assert len(matched_df.collect()) == 12
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 2 * 12 * ROWS_PER_PAGE


def test_small_key_set_is_broadcast_before_deduplication_and_large_set_is_joined_after(
    spark, odd_data
):
    def get_latest_orders(session):
        raw_orders = Warehouse.open(session, str(odd_data)).read("raw_orders")
        return get_latest_for_keys(
            session.range(20).toDF("order_id"),
            raw_orders,
            lambda df: latest_records(df, ORDERS),
        )

    broadcast_df = get_latest_orders(spark)
    sort_merge_df = get_latest_orders(create_stress_session(spark))
    assert re.search(
        "partial_max.*BroadcastHashJoin", get_physical_plan(broadcast_df), re.DOTALL
    )
    assert re.search(
        "SortMergeJoin.*partial_max", get_physical_plan(sort_merge_df), re.DOTALL
    )
    assert "Broadcast" not in get_physical_plan(sort_merge_df)
    assert_same_rows(broadcast_df, sort_merge_df)
    assert not broadcast_df.isEmpty()


def test_micro_batches_use_adaptive_query_execution(spark, odd_data, folder):
    plans = []
    orders = Warehouse.open(spark, str(odd_data)).bronze(ORDERS).stream()
    run_stream(
        orders,
        Table(folder),
        "orders",
        lambda batch: plans.append(get_physical_plan(batch.rows.distinct())),
    )
    assert [plan.split()[0] for plan in plans] == ["AdaptiveSparkPlan"]


def test_source_is_repartitioned_only_when_it_has_too_few_partitions(spark):
    def is_shuffled(num_partitions):
        return "Exchange" in get_physical_plan(
            ensure_min_partitions(spark.range(1000, numPartitions=num_partitions))
        )

    cores = spark.sparkContext.defaultParallelism
    assert not is_shuffled(cores)
    assert is_shuffled(1) == (cores > 1)


def test_reports_prune_unneeded_long_text_columns(spark, odd_data):
    assert "description#" not in get_physical_plan(
        dashboard.orders_by_category(spark, str(odd_data))
    )
    assert "body#" not in get_physical_plan(
        quality.late_parent_report(spark, str(odd_data))
    )


def test_long_column_is_read_only_when_needed_as_tiebreaker(spark):
    no_tie = [(1, 1, "z", "open", None), (1, 2, "a", "closed", None)]
    tie_with_same_output = [(2, 1, "a", "open", None), (2, 1, "z", "open", None)]
    tie_broken_by_body = [(3, 1, "z", None, "low"), (3, 1, "a", "low", None)]
    schema = "id long, load int, body string, status string, priority string"
    versions_df = materialize(
        create_df(spark, schema, no_tie + tie_with_same_output + tie_broken_by_body),
        "log",
    )
    latest_df = get_latest_without_column(
        versions_df, "id", versions_df.columns[1:], "body"
    )
    assert_same_rows(
        latest_df, [(1, 2, "closed", None), (2, 1, "open", None), (3, 1, None, "low")]
    )
    assert re.search(
        r"body#.*PushedFilters: \[[^]]*EqualTo\(id,3\)]", get_physical_plan(latest_df)
    )
    assert "body#" not in get_physical_plan(
        get_latest_without_column(
            versions_df.filter("id < 3"), "id", versions_df.columns[1:], "body"
        )
    )


@pytest.mark.parametrize("long_column", ["a", "b", "d"])
def test_excluding_long_column_selects_same_latest_rows(spark, long_column):
    rng = random.Random(1)
    versions = [
        (rng.randrange(150), *rng.choices([None, "", "x"], k=4)) for _ in range(600)
    ]
    for session in (spark, create_stress_session(spark)):
        versions_df = create_df(
            session, "id long, a string, b string, c string, d string", versions
        )
        latest_df = get_latest_rows(versions_df, ["id"], versions_df.columns[1:])
        assert_same_rows(
            get_latest_without_column(
                versions_df, "id", versions_df.columns[1:], long_column
            ),
            latest_df.drop(long_column),
        )


def test_shared_upstream_tables_are_not_recomputed(spark, odd_data):
    default_reader = SnapshotReader.open(spark, str(odd_data))
    shared_reader = SnapshotReader.open(spark, str(odd_data))
    shared_reader.share("silver_orders", "dim_customer")
    for name in (
        "fact_orders",
        "fact_payments",
        "dim_customer_current",
        "customer_segment_changes",
    ):
        assert not any(
            re.search("raw_orders|raw_customers", path)
            for path in shared_reader(name).inputFiles()
        )
        assert_same_rows(shared_reader(name), default_reader(name))


def test_month_read_prunes_partitions_and_handles_rows_changing_month(spark, folder):
    def update_day(row_id, day):
        table.patch(
            create_df(
                spark, "id long, day int, change_type string", [(row_id, day, "update")]
            )
        )

    table = KeyedTable(
        folder, schema_of(id=ID, day=INT), ["id"], max_patches=1, dated_by="day"
    )
    table.replace(
        create_df(
            spark,
            table.schema,
            [(1, 20240131), (2, 20240201), (3, 20240229), (4, 20240301), (5, None)],
        )
    )
    february = table.rows_in_months(202402, 202402)
    assert sorted(row.id for row in february.collect()) == [2, 3]
    assert (
        february._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numFiles")
        .value()
        == 1
    )
    update_day(1, 20240202)
    assert_same_rows(table.rows_in_months(202401, 202401), [])
    update_day(3, 20240302)
    assert table.version().is_folded
    assert_same_rows(
        table.rows_in_months(202402, 202402), [(1, 20240202), (2, 20240201)]
    )
    assert_same_rows(
        table.read(),
        [(1, 20240202), (2, 20240201), (3, 20240302), (4, 20240301), (5, None)],
    )


def test_skewed_month_partition_is_written_by_multiple_tasks(skewed, tmp_path):
    table = KeyedTable(
        Location(skewed.sparkSession, str(tmp_path)),
        schema_of(id=ID, day=INT),
        ["id"],
        dated_by="day",
    )
    table.replace(
        skewed.selectExpr(
            "id", "int(20240101 + if(key = 0, 0, 1 + key % 11) * 100) AS day"
        )
    )
    assert table.rows_in_months(202401, 202401).count() == ROWS / 3
    assert len(list(tmp_path.glob("*/year_month=202401/*.parquet"))) >= 8


@pytest.mark.parametrize("fact", ["fact_orders", "fact_order_milestones"])
def test_read_months_matches_for_stored_and_derived_facts(
    spark, odd_data, tmp_path, fact
):
    warehouse = Warehouse.create(spark, str(tmp_path), adopt=str(odd_data))
    derived = warehouse.read_months(fact, 202402, 202503)
    expected = warehouse.refresh(fact).filter(
        "date(order_date) BETWEEN '2024-02-01' AND '2025-03-31'"
    )
    assert_same_rows(derived, expected)
    assert_same_rows(warehouse.read_months(fact, 202402, 202503), expected)
    assert not expected.isEmpty()


def test_heavy_key_detection_runs_only_on_large_bronze_tables(spark, odd_data):
    def find_heavy_customers(session):
        return Warehouse.open(session, str(odd_data)).heavy_keys("customer_id", ORDERS)

    assert find_heavy_customers(spark) == set()
    assert 1 in find_heavy_customers(create_stress_session(spark))


def test_silver_plan_uses_partial_aggregation_and_reads_only_parent_ids(
    spark, odd_data
):
    plan = get_physical_plan(Warehouse.open(spark, str(odd_data)).read("silver_orders"))
    assert "partial_max" in plan
    assert (
        "from_json" not in plan and "JsonToStructs" not in plan
    ), "vocabularies must be folded to constants"
    assert "ReadSchema: struct<customer_id:bigint>" in plan


def test_broadcast_joins_are_not_forced(spark, odd_data):
    assert "Broadcast" not in get_physical_plan(
        sales.category_monthly_revenue(create_stress_session(spark), str(odd_data))
    )


def test_lookup_pushes_down_filter_with_or_without_stored_history(
    spark, odd_data, tmp_path
):
    def get_pushed_filters():
        plan = get_physical_plan(
            customers.customer_history_lookup(spark, str(tmp_path), customer_id=7)
        )
        return re.search(r"PushedFilters: \[.*?]", plan).group()

    warehouse = Warehouse.create(spark, str(tmp_path), adopt=str(odd_data))
    assert "EqualTo(customer_id,7)" in get_pushed_filters()
    warehouse.refresh("dim_customer")
    assert "EqualTo(customer_id,7)" in get_pushed_filters()


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert {
        path.startswith(checkpoint_uri)
        for path in materialize(spark.range(3), "numbers").inputFiles()
    } == {True}


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}), "numbers")
