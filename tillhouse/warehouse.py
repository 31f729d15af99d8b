"""The warehouse: a landing folder and the Bronze, Silver and Gold tables under one root."""

from __future__ import annotations

import time
from collections.abc import Hashable, Iterable, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import (
    ALL_ENTITIES,
    APP_EVENTS,
    PROCESSED_AT,
    SOURCE_FILE,
    TEXT,
    TIMESTAMP,
    Entity,
    extend_schema,
)
from tillhouse.frames import materialize, scratch_path
from tillhouse.functions.dates import utc_now
from tillhouse.operators.rules import CheckedRows, apply_drop_rules
from tillhouse.operators.skew import find_heavy_keys, may_contain_heavy_keys
from tillhouse.plans.catalog import TABLES
from tillhouse.session import map_concurrently
from tillhouse.sources.snapshots import ChangeCapture
from tillhouse.sources.topic import BRONZE_EVENT_SCHEMA
from tillhouse.storage.location import Location
from tillhouse.storage.tables import AppendTable, KeyedTable, Table, TableVersion

SETTINGS_FILE = "_warehouse.json"
REFRESH_PREFIX = "refresh-"
SKEWED_KEYS_TTL_SECONDS = 600
FOLDERS = ("landing", "bronze", "silver", "gold")
TABLE_AREAS = ("bronze", "silver", "gold", "quarantine", "metrics", "reports")
BRONZE_TABLES = {entity.bronze_table: entity for entity in ALL_ENTITIES}


class Warehouse:
    """Provides access to tables by name.

    A Silver or Gold table that isn't materialized can still be read: it acts as a view, computed
    from its upstream tables on demand.
    """

    def __init__(self, root: Location, adopted: Mapping[str, str] | None = None):
        self.spark = root.spark
        self.root = root
        self._adopted = dict(adopted or {})
        self._heavy_keys: dict[tuple[str, str], frozenset[Hashable]] = {}
        self._heavy_keys_since = time.monotonic()
        self._refreshes = root / "refreshes"

    @classmethod
    def create(
        cls, spark: SparkSession, root: str, adopt: str | None = None
    ) -> Warehouse:
        """Create a warehouse under ``root``, or open the existing one.

        ``adopt`` is a folder of external Bronze tables named ``raw_<entity>.parquet``. A new warehouse
        registers them and reads them in place as its oldest rows.
        """
        location = Location(spark, root)
        external_paths = {
            name: path
            for name, path in _bronze_paths(adopt).items()
            if Location(spark, path).exists()
        }
        if adopt and not external_paths:
            raise FileNotFoundError(f"There are no Bronze tables in {adopt}.")
        if not (location / SETTINGS_FILE).exists():
            for folder in FOLDERS:
                (location / folder).make_folder()
            (location / SETTINGS_FILE).write_json({"adopted": external_paths})
        warehouse = cls.open(spark, root)
        if adopt and warehouse._adopted != external_paths:
            raise ValueError(
                f"The warehouse at {root} was set up with other Bronze tables than those in {adopt}."
            )
        return warehouse

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Warehouse:
        """Open the warehouse at ``path``.

        A plain folder of Bronze tables is also accepted. It is treated as read-only: writes go to a
        new warehouse in the session's shared scratch folder.
        """
        folder = Location(spark, path)
        if (folder / SETTINGS_FILE).exists():
            return cls(folder, (folder / SETTINGS_FILE).read_json()["adopted"])
        if not folder.exists():
            raise FileNotFoundError(
                f"There is no warehouse or folder of Bronze tables at {path}."
            )
        return cls(
            Location(spark, scratch_path(spark, "warehouse")), _bronze_paths(path)
        )

    @property
    def landing(self) -> Location:
        return self.root / "landing"

    @property
    def exports(self) -> Location:
        return self.root / "exports"

    @property
    def models(self) -> Location:
        return self.root / "models"

    @property
    def topic_archive(self) -> Location:
        return self.root / "archive" / "app_topic"

    def bronze(self, entity: Entity) -> AppendTable:
        """Return the append-only Bronze table of all rows ingested for ``entity``."""
        location = self.root / "bronze" / entity.bronze_table
        external_path = self._adopted.get(entity.bronze_table)
        if entity is APP_EVENTS:
            return AppendTable(location, BRONZE_EVENT_SCHEMA, external_path)
        schema = extend_schema(
            entity.schema,
            rescued_data=TEXT,
            ingested_at=TIMESTAMP,
            **{SOURCE_FILE: TEXT},
        )
        return AppendTable(location, schema, external_path, sorted_by=entity.id)

    def change_capture(self, entity: Entity) -> ChangeCapture:
        """Return the change data capture store for ``entity``: the snapshots compared so far and their deltas."""
        return ChangeCapture(self.root / "captures", entity)

    def table(self, name: str) -> KeyedTable | AppendTable:
        """Return the storage handle for a Silver or Gold table."""
        spec = TABLES[name]
        location = self.root / spec.layer / name
        if spec.key:
            return KeyedTable(
                location, spec.stored_schema, spec.key, dated_by=spec.dated_by
            )
        return AppendTable(location, spec.stored_schema)

    def is_stored(self, name: str) -> bool:
        return self.table(name).exists()

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table. Silver and Gold tables expose only their declared columns."""
        return SnapshotReader(self)(name)

    def read_months(self, name: str, start_month: int, end_month: int) -> DataFrame:
        """Read a fact table for an inclusive month range, e.g. 202401 to 202403, pruning other months' files."""
        spec, table = TABLES[name], self.table(name)
        if spec.dated_by is None:
            raise ValueError(f"The table {name} isn't kept by month.")
        if table.exists():
            return table.rows_in_months(start_month, end_month).to(spec.schema)
        return self.read(name).filter(table.month().between(start_month, end_month))

    def refresh(self, name: str) -> DataFrame:
        """Rebuild a Silver or Gold table from its current upstream tables, write it and return it.

        Its description and data quality rule counts are stored with the new version.
        """
        spec = TABLES[name]
        checked = CheckedRows(spec.build(SnapshotReader(self)), spec.rules)
        valid_rows = (
            checked.kept.withColumn(PROCESSED_AT, utc_now())
            if spec.stamped
            else checked.kept
        )
        self.table(name).replace(
            (
                valid_rows
                if spec.key
                else valid_rows.sortWithinPartitions(spec.schema.names[0])
            ),
            lambda: {"description": spec.description, "rule_counts": checked.counts()},
        )
        return self.read(name)

    def record_refresh(self, names: Iterable[str]) -> None:
        """Write a manifest that records the current versions of these tables as one completed refresh."""
        with self._refreshes.publishing(
            self._refreshes.next_name(REFRESH_PREFIX)
        ) as staging:
            (staging / "versions.json").write_json(
                {name: self.table(name).version().name for name in names}
            )

    def last_refresh(self) -> dict[str, TableVersion]:
        """Return the table versions of the last completed refresh, or an empty dict if there is none."""
        refresh_name = self._refreshes.last_name(f"{REFRESH_PREFIX}*")
        versions = (
            (self._refreshes / refresh_name / "versions.json").read_json()
            if refresh_name
            else {}
        )
        return {
            name: self.table(name).version(version)
            for name, version in versions.items()
        }

    def consistent_reader(self) -> SnapshotReader:
        """Return a reader over a consistent snapshot, unaffected by later single-table writes or failed runs.

        It is pinned to the last completed refresh. Without one, all tables are derived from one Bronze snapshot.
        """
        return SnapshotReader(self, self.last_refresh())

    def obsolete_folders(self) -> list[str]:
        """List superseded versions, old exports and models, and failed writes for a retention job to expire.

        This method deletes nothing. A running job may still read or write these folders, so expire only
        those that have been listed for longer than the maximum job duration.
        """
        area_dirs = [self.root / name for name in TABLE_AREAS]
        tables = [
            Table(area_dir / name)
            for area_dir in area_dirs
            for name in area_dir.names()
        ]
        versioned_dirs = [
            self.exports,
            self._refreshes,
            *(self.models / name for name in self.models.names()),
        ]
        superseded = [
            (folder / name).path
            for folder in versioned_dirs
            for name in folder.superseded_names()
        ]
        superseded += [
            path
            for entity in ALL_ENTITIES
            for path in self.change_capture(entity).obsolete_folders()
        ]
        pinned = {
            self.table(name).location: version
            for name, version in self.last_refresh().items()
        }
        return [
            path
            for table in tables
            for path in table.obsolete_folders(pinned.get(table.location))
        ] + superseded

    def heavy_keys(self, column: str, *entities: Entity) -> frozenset[Hashable]:
        """Return the values of ``column`` that are skewed in the Bronze table of any of ``entities``.

        No downstream layer has more rows per key than Bronze, and Bronze is the cheapest to sample.
        Null is excluded because every plan drops or salts rows with a null key. Cached results expire
        after ``SKEWED_KEYS_TTL_SECONDS``, so a long-running stream detects keys that become skewed later.
        """
        if time.monotonic() - self._heavy_keys_since > SKEWED_KEYS_TTL_SECONDS:
            self._heavy_keys, self._heavy_keys_since = {}, time.monotonic()
        cached_keys = self._heavy_keys
        for entity in entities:
            if (entity.name, column) not in cached_keys:
                cached_keys[entity.name, column] = _find_skewed_keys(
                    self.bronze(entity), column
                )
        return frozenset().union(
            *(cached_keys[entity.name, column] for entity in entities)
        )


class SnapshotReader:
    """Reads warehouse tables by name, resolving each once so that all parts of a query see the same version.

    If ``versions`` is given, only those versions are treated as materialized and all other tables are derived.
    """

    def __init__(
        self, warehouse: Warehouse, versions: Mapping[str, TableVersion] | None = None
    ):
        self.spark = warehouse.spark
        self._is_published = (
            cache(warehouse.is_stored) if versions is None else versions.__contains__
        )
        self._versions = versions or {}
        self.heavy_keys = warehouse.heavy_keys
        self._warehouse = warehouse
        self._resolved: dict[str, DataFrame] = {}
        self._shared: set[str] = set()

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> SnapshotReader:
        """Open a reader for the warehouse, or plain folder of Bronze tables, at ``path``."""
        return cls(Warehouse.open(spark, path))

    def __call__(self, name: str) -> DataFrame:
        if name not in self._resolved:
            self._resolved[name] = self._resolve(name)
        return self._resolved[name]

    def is_stored(self, name: str) -> bool:
        """Return whether a Silver or Gold table is materialized rather than derived on read."""
        return name in self._shared or self._is_published(name)

    def share(self, *names: str) -> None:
        """Materialize any views among these tables to scratch storage once, so downstream queries can reuse them."""
        views = {name: self(name) for name in names if not self.is_stored(name)}
        self._resolved |= zip(
            views,
            map_concurrently(
                self.spark, lambda name: materialize(views[name], name), views
            ),
        )
        self._shared.update(views)

    def _resolve(self, name: str) -> DataFrame:
        if name in BRONZE_TABLES:
            return self._warehouse.bronze(BRONZE_TABLES[name]).read()
        spec = TABLES[name]
        if self.is_stored(name):
            return (
                self._warehouse.table(name)
                .read(self._versions.get(name))
                .to(spec.schema)
            )
        return apply_drop_rules(spec.build(self), spec.rules).to(spec.schema)


def _find_skewed_keys(table: AppendTable, column: str) -> frozenset[Hashable]:
    if may_contain_heavy_keys(table.spark, table.size_in_bytes()):
        return find_heavy_keys(table.read().filter(F.col(column).isNotNull()), column)
    return frozenset()


def _bronze_paths(folder: str | None) -> dict[str, str]:
    return (
        {name: f"{folder.rstrip('/')}/{name}.parquet" for name in BRONZE_TABLES}
        if folder
        else {}
    )
