"""Command-line interface: run ``python -m tillhouse <command>``, or pass the same arguments to spark-submit."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import APP_EVENTS, BUSINESS_ENTITIES
from tillhouse.jobs.app_funnel import update_funnel
from tillhouse.jobs.export import get_current_snapshot
from tillhouse.jobs.refresh import run_daily_refresh
from tillhouse.jobs.source_exports import SOURCE_NAMES
from tillhouse.jobs.sql_access import create_session_views, publish_in_catalog
from tillhouse.plans.catalog import TABLES
from tillhouse.queries.registry import entry_points
from tillhouse.session import build_session
from tillhouse.sources.database import DatabaseTable, extract_table
from tillhouse.sources.deltas import ingest_deltas
from tillhouse.sources.snapshots import list_changes
from tillhouse.sources.topic import archive_topic, ingest_topic, kafka_messages
from tillhouse.storage.location import Location
from tillhouse.streaming.deduplication import deduplicate_events
from tillhouse.streaming.feeds import Pace
from tillhouse.warehouse import BRONZE_TABLES, Warehouse

ENTITIES = {entity.name: entity for entity in BUSINESS_ENTITIES}

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Write its result, if any, to ``--output`` when given; otherwise print it."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in entry_points().items():
            print(f"{name:32} {_get_doc_summary(query)}")
        return
    result = args.run(build_session(f"tillhouse {args.command}", dict(args.conf)), args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


def _init(spark: SparkSession, args: argparse.Namespace) -> None:
    """Set up the landing folder and the three layers."""
    Warehouse.create(spark, args.location, args.adopt)


def _daily(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest new landing files, refresh Silver and Gold, and export Gold."""
    aliases = {
        name: (SOURCE_NAMES[name] if args.source_names else {}) | dict(args.alias)
        for name in ENTITIES
    }
    table_sizes = run_daily_refresh(spark, args.location, args.files_per_batch, aliases)
    if args.publish:
        publish_in_catalog(
            get_current_snapshot(Warehouse.open(spark, args.location)), args.publish
        )
    return table_sizes


def _deltas(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest incremental CSV and Parquet files from an enterprise system's drop folder."""
    entity = ENTITIES[args.entity]
    trigger = Pace(args.files_per_batch, args.every)
    ingest_deltas(
        Location(spark, args.folder),
        entity,
        Warehouse.create(spark, args.location).bronze(entity),
        trigger,
    )


def _capture(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Diff a full export against the previous snapshot and append new and changed records to Bronze."""
    entity = ENTITIES[args.entity]
    warehouse = Warehouse.create(spark, args.location)
    change_capture = warehouse.change_capture(entity)
    bronze = warehouse.bronze(entity)
    # Ingest any delta left by a failed run as a separate load, so the newer delta takes precedence.
    ingest_deltas(change_capture.deltas, entity, bronze, feed="captures")
    delta = change_capture.capture(spark.read.parquet(args.export))
    ingest_deltas(change_capture.deltas, entity, bronze, feed="captures")
    return list_changes(delta, entity)


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the rows of a database table that changed since the last extract."""
    entity = ENTITIES[args.entity]
    source = DatabaseTable(
        args.url,
        args.table,
        entity.audit_column,
        args.connections,
        options=dict(args.option),
        aliases=dict(args.alias),
    )
    print(
        extract_table(
            source, entity, Warehouse.create(spark, args.location).bronze(entity)
        )
    )


def _consume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append messages from the app's Kafka topic to Bronze."""
    messages = kafka_messages(spark, args.servers, args.topic, dict(args.option))
    ingest_topic(
        messages,
        Warehouse.create(spark, args.location).bronze(APP_EVENTS),
        Pace(interval=args.every),
    )


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append raw messages from the app's Kafka topic to the permanent archive."""
    messages = kafka_messages(spark, args.servers, args.topic, dict(args.option))
    archive_topic(
        messages,
        Warehouse.create(spark, args.location).topic_archive,
        Pace(interval=args.every),
    )


def _dedup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Deduplicate new Bronze events into silver/first_app_events, keeping the first occurrence."""
    warehouse = Warehouse.open(spark, args.location)
    trigger = Pace(args.files_per_batch, args.every)
    deduplicate_events(warehouse, timedelta(hours=args.delay_hours), trigger)


def _funnel(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Update Silver, the sessions and the daily funnel from new Bronze events."""
    return update_funnel(Warehouse.open(spark, args.location), args.files_per_batch)


def _obsolete(spark: SparkSession, args: argparse.Namespace) -> None:
    """List folders no longer referenced by any table, export or model. Nothing is deleted."""
    for path in Warehouse.open(spark, args.location).obsolete_folders():
        print(path)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one of the named queries and jobs."""
    query = entry_points()[args.name]
    return query(
        spark, args.location, **_parse_parameters(query, dict(args.parameters))
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a SQL statement against tables in any layer."""
    referenced_tables = [
        name for name in (*BRONZE_TABLES, *TABLES) if name in args.statement.lower()
    ]
    create_session_views(Warehouse.open(spark, args.location), referenced_tables)
    return spark.sql(args.statement)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A layered retail warehouse on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries and jobs.")
    key_value_opts = {
        "type": _assignment,
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
    }
    batch_size_opts = {
        "type": int,
        "metavar": "N",
        "help": "split a backlog into smaller batches",
    }
    alias_opts = {
        **key_value_opts,
        "metavar": "SOURCE=DECLARED",
        "help": "a column that the source names differently",
    }
    interval_opts = {
        "metavar": "INTERVAL",
        "help": "keep running, with a batch every '10 seconds' for example",
    }

    def add_command(name: str, handler: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(handler), description=_get_doc_summary(handler)
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("location", help="the root of the warehouse")
        subparser.add_argument("--conf", help="a Spark setting", **key_value_opts)
        subparser.add_argument(
            "--output",
            metavar="FOLDER",
            help="write the whole result as Parquet to this new folder",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="ROWS",
            help="how many rows to show otherwise",
        )
        return subparser

    add_command("init", _init).add_argument(
        "--adopt", metavar="FOLDER", help="existing Bronze tables to start from"
    )

    daily = add_command("daily", _daily)
    daily.add_argument("--files-per-batch", **batch_size_opts)
    daily.add_argument("--alias", **alias_opts)
    daily.add_argument(
        "--source-names",
        action="store_true",
        help="accept headers such as OrderID and FullName",
    )
    daily.add_argument(
        "--publish",
        metavar="SCHEMA",
        help="point this catalog schema at the new export",
    )

    deltas = add_command("deltas", _deltas)
    deltas.add_argument("entity", choices=ENTITIES)
    deltas.add_argument(
        "folder", help="where the deltas arrive; not the warehouse's own landing folder"
    )
    deltas.add_argument("--files-per-batch", **batch_size_opts)
    deltas.add_argument("--every", **interval_opts)

    capture = add_command("capture", _capture)
    capture.add_argument("entity", choices=ENTITIES)
    capture.add_argument(
        "export", help="a Parquet table with one row for each record of the source"
    )

    extract = add_command("extract", _extract)
    extract.add_argument("entity", choices=ENTITIES)
    extract.add_argument("url", help="the JDBC URL")
    extract.add_argument("table")
    extract.add_argument(
        "--connections", type=int, default=DatabaseTable.connections, metavar="N"
    )
    extract.add_argument("--alias", **alias_opts)
    extract.add_argument(
        "--option", help="an option of the JDBC reader", **key_value_opts
    )

    for name, handler in (("consume", _consume), ("archive", _archive)):
        consumer = add_command(name, handler)
        consumer.add_argument("servers", help="the bootstrap servers")
        consumer.add_argument("topic")
        consumer.add_argument(
            "--option", help="an option of the Kafka reader", **key_value_opts
        )
        consumer.add_argument("--every", **interval_opts)

    dedup = add_command("dedup", _dedup)
    dedup.add_argument(
        "--delay-hours",
        type=float,
        default=24,
        metavar="H",
        help="how long to remember an event",
    )
    dedup.add_argument("--files-per-batch", **batch_size_opts)
    dedup.add_argument("--every", **interval_opts)

    add_command("funnel", _funnel).add_argument("--files-per-batch", **batch_size_opts)

    run = add_command("run", _run)
    run.add_argument(
        "name", choices=entry_points(), metavar="name", help="see the list command"
    )
    run.add_argument(
        "parameters", nargs="*", type=_assignment, metavar="PARAMETER=VALUE"
    )

    add_command("sql", _sql).add_argument("statement")
    add_command("obsolete", _obsolete)
    return parser


def _assignment(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text} is not of the form key=value")
    return key, value


def _parse_parameters(
    query: Callable[..., DataFrame], raw_values: Mapping[str, str]
) -> dict[str, Any]:
    """Convert each string argument to the type of its parameter's default value."""
    parameters = inspect.signature(query).parameters.items()
    defaults = {
        name: parameter.default
        for name, parameter in parameters
        if parameter.default is not parameter.empty
    }
    if unknown := ", ".join(sorted(raw_values.keys() - defaults.keys())):
        raise SystemExit(
            f"{query.__name__} doesn't take {unknown}; it takes {', '.join(defaults) or 'none'}."
        )
    return {
        name: _parse_like(defaults[name], text) for name, text in raw_values.items()
    }


def _parse_like(default: Any, text: str) -> Any:
    if isinstance(default, datetime):
        return datetime.fromisoformat(text)
    if isinstance(default, tuple):
        return tuple(_parse_like(default[0], part) for part in text.split(","))
    return type(default)(text)


def _get_doc_summary(function: Callable[..., Any]) -> str:
    return inspect.getdoc(function).splitlines()[0]
