"""Versioned tables stored as numbered Parquet directories.

Each write goes to a new directory, committed with the table's schema and properties in one atomic rename.
Data and metadata (stream progress, extraction watermarks, rule counts) therefore become visible together,
a failed write leaves the table unchanged, and readers get snapshot isolation. Each table supports only
one writer at a time.

Directories are named ``<base>-<number>``. A table consists of the directories from its last full write
(the base) through the highest version number.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.entities import COUNT, INT, TEXT, extend_schema
from tillhouse.frames import create_empty_df, union_all
from tillhouse.functions.dates import date_key, date_key_to_month
from tillhouse.operators.changes import CHANGE_TYPE, DELETE, SUPERSEDED
from tillhouse.operators.integrity import drop_orphans
from tillhouse.operators.latest import get_latest_rows
from tillhouse.operators.pruning import build_pushdown_filter
from tillhouse.storage.file_streams import file_stream, parquet_table_stream
from tillhouse.storage.location import STAGING_PREFIX, Location

# Table properties to commit with a write. A callable is evaluated after the data has been written.
Properties = Mapping[str, Any] | Callable[[], Mapping[str, Any]] | None

VERSION_FILE = "_version.json"
VERSION_FOLDERS = "[0-9]*-[0-9]*"
FIRST_VERSION = 1
YEAR_MONTH = "year_month"

# Parquet skips data at page granularity, so small pages reduce read amplification for lookups in sorted files.
ROWS_PER_PAGE = 1024
# Tiered compaction: every MERGED_LOADS small appends are copied into one file, and those copies are compacted likewise.
MERGED_LOADS = 10
MERGED_PREFIX = "merged-"
LARGEST_MERGE_BYTES = 256 << 20


@dataclasses.dataclass(frozen=True)
class TableVersion:
    """A committed table version. If ``is_folded``, its base is a compaction with the same rows as the prior version."""

    base: int
    number: int
    schema: StructType
    properties: Mapping[str, Any]
    is_folded: bool = False

    @property
    def name(self) -> str:
        return _version_folder_name(self.base, self.number)


class Table:
    """A table that is fully overwritten on each write. With a declared ``schema``, it reads as empty until written."""

    def __init__(self, location: Location, schema: StructType | None = None):
        self.spark = location.spark
        self.location = location
        self.schema = schema

    def version(self, name: str | None = None) -> TableVersion | None:
        """Return the named version, defaulting to the current one, or None if nothing has been committed."""
        dir_name = name or self.location.last_name(VERSION_FOLDERS)
        if dir_name is None:
            return None
        metadata = (self.location / dir_name / VERSION_FILE).read_json()
        base, number = map(int, dir_name.split("-"))
        schema = StructType.fromJson(metadata["schema"])
        return TableVersion(
            base,
            number,
            schema,
            metadata["properties"],
            metadata.get("is_folded", False),
        )

    def exists(self) -> bool:
        return self.location.last_name(VERSION_FOLDERS) is not None

    def properties(self) -> Mapping[str, Any]:
        version = self.version()
        return version.properties if version else {}

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read the table at ``version``, defaulting to the current one. Later writes do not affect the result."""
        version = version or self.version()
        return self._read_version(version) if version else self._read_unwritten()

    def replace(self, rows: DataFrame, properties: Properties = None) -> None:
        """Overwrite the table's data and properties with ``rows`` and ``properties``."""
        current = self.version()
        next_number = current.number + 1 if current else FIRST_VERSION
        rows = rows.to(self.schema) if self.schema else rows
        self._publish_base(
            rows,
            TableVersion(next_number, next_number, self.schema or rows.schema, {}),
            properties,
        )

    def obsolete_folders(self, pinned_version: TableVersion | None = None) -> list[str]:
        """List directories of failed writes and superseded, unpinned versions, for a retention job to delete."""
        active_versions = [
            version for version in (self.version(), pinned_version) if version
        ]
        active_paths = {
            path
            for version in active_versions
            for path in self._folders(version, version.base)
        }
        names = self.location.names(VERSION_FOLDERS) + self.location.names(
            f"{STAGING_PREFIX}*"
        )
        return [
            path
            for path in ((self.location / name).path for name in names)
            if path not in active_paths
        ]

    def _publish_base(
        self, rows: DataFrame, version: TableVersion, properties: Properties
    ) -> None:
        self._publish(rows, version, properties)

    def _publish(
        self,
        rows: DataFrame,
        version: TableVersion,
        properties: Properties,
        partition_by: str | None = None,
    ) -> None:
        with self.location.publishing(version.name) as staging:
            _write_parquet(rows, staging, partition_by)
            new_properties = properties() if callable(properties) else properties or {}
            metadata = {
                "schema": version.schema.jsonValue(),
                "properties": {**version.properties, **new_properties},
            }
            (staging / VERSION_FILE).write_json(
                {**metadata, "is_folded": version.is_folded}
            )

    def _folders(self, version: TableVersion, start: int) -> list[str]:
        version_numbers = range(start, version.number + 1)
        return [
            (self.location / _version_folder_name(version.base, number)).path
            for number in version_numbers
        ]

    def _read_version(self, version: TableVersion) -> DataFrame:
        return self.spark.read.schema(version.schema).parquet(
            *self._folders(version, version.base)
        )

    def _read_unwritten(self) -> DataFrame:
        if self.schema is None:
            raise FileNotFoundError(
                f"No table has been written at {self.location.path}."
            )
        return create_empty_df(self.spark, self.schema)


class AppendTable(Table):
    """An append-only table whose schema evolves when a batch adds new columns.

    ``adopted`` is the path of an existing Parquet table that supplies the initial rows. It is read in place
    and never copied or modified. If ``sorted_by`` is set, each appended file is sorted by that column so that
    point lookups read only a few pages.

    Streaming readers use the original batch directories. Batch readers use compacted copies of small batches
    instead, so the number of directories they open grows logarithmically with the number of batches.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType,
        adopted: str | None = None,
        sorted_by: str | None = None,
    ):
        super().__init__(location, schema)
        self._sorted_by = sorted_by
        self._adopted = [adopted] if adopted else []

    def append(self, rows: DataFrame, properties: Properties = None) -> None:
        """Append ``rows``. Existing rows are not rewritten and read as null in any new columns."""
        current = self.version() or TableVersion(
            FIRST_VERSION, FIRST_VERSION - 1, self.schema, {}
        )
        schema = _merge_schemas(current.schema, rows.schema)
        version = TableVersion(
            current.base, current.number + 1, schema, current.properties
        )
        self._publish(
            rows.sortWithinPartitions(self._sorted_by) if self._sorted_by else rows,
            version,
            properties,
        )
        self._merge_small_loads(version)

    def split_at(
        self, split_number: int | None, version: TableVersion | None
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``version`` into the rows present at version ``split_number`` and the rows appended since.

        For either argument, None means the table's state before its first append.
        """
        existing_df = (
            self.read(dataclasses.replace(version, number=split_number))
            if split_number
            else self._read_unwritten()
        )
        if version is None or version.number == split_number:
            return existing_df, create_empty_df(self.spark, self.schema)
        paths = self._covering(
            version, split_number + 1 if split_number else version.base
        )
        return existing_df, self.spark.read.schema(version.schema).parquet(*paths)

    def current_schema(self) -> StructType:
        """Return the declared schema, followed by any columns added through schema evolution."""
        version = self.version()
        return version.schema if version else self.schema

    def size_in_bytes(self) -> int:
        return sum(
            Location(self.spark, path).size_in_bytes()
            for path in (*self._adopted, self.location.path)
        )

    def without_adopted(self) -> AppendTable:
        """Return a view of this table with only the appended rows, excluding the ``adopted`` table."""
        return AppendTable(self.location, self.schema)

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the declared columns of all existing and future rows."""
        version = self.version()
        batch_glob = (
            self.location / f"{version.base if version else FIRST_VERSION:09d}-*"
        )
        appended_stream = (
            file_stream(self.spark, files_per_batch)
            .schema(self.schema)
            .parquet(batch_glob.path)
        )
        adopted_streams = [
            parquet_table_stream(
                Location(self.spark, path), self.schema, files_per_batch
            )
            for path in self._adopted
        ]
        return union_all([*adopted_streams, appended_stream])

    def _read_version(self, version: TableVersion) -> DataFrame:
        return self.spark.read.schema(version.schema).parquet(
            *self._adopted, *self._covering(version, version.base)
        )

    def _covering(self, version: TableVersion, start: int) -> list[str]:
        """Return the fewest directories that cover the batches from ``start`` through ``version``."""
        names = []
        while start <= version.number:
            end = self._merged_until(version, start)
            is_compacted = end > start
            names.append(
                MERGED_PREFIX + _version_folder_name(start, end)
                if is_compacted
                else _version_folder_name(version.base, start)
            )
            start = end + 1
        return [(self.location / name).path for name in names]

    def _merged_until(self, version: TableVersion, start: int) -> int:
        """Return the end of the largest compacted range from ``start`` within ``version``, or ``start`` if none."""
        candidate_ends, batch_count = [], MERGED_LOADS
        while (
            start - version.base
        ) % batch_count == 0 and start + batch_count - 1 <= version.number:
            candidate_ends.insert(0, start + batch_count - 1)
            batch_count *= MERGED_LOADS
        compacted_ends = (
            end
            for end in candidate_ends
            if (
                self.location / (MERGED_PREFIX + _version_folder_name(start, end))
            ).exists()
        )
        return next(compacted_ends, start)

    def _merge_small_loads(self, version: TableVersion) -> None:
        batch_count = MERGED_LOADS
        while (version.number - version.base + 1) % batch_count == 0:
            start = version.number - batch_count + 1
            paths = self._covering(version, start)
            if (
                sum(Location(self.spark, path).size_in_bytes() for path in paths)
                > LARGEST_MERGE_BYTES
            ):
                return
            with self.location.publishing(
                MERGED_PREFIX + _version_folder_name(start, version.number)
            ) as staging:
                _write_parquet(
                    self.spark.read.schema(version.schema).parquet(*paths).coalesce(1),
                    staging,
                )
            batch_count *= MERGED_LOADS

    def _read_unwritten(self) -> DataFrame:
        if not self._adopted:
            return super()._read_unwritten()
        return self.spark.read.schema(self.schema).parquet(*self._adopted)


class KeyedTable(Table):
    """A merge-on-read table with one row per non-null ``key``, supporting upserts and deletes without a rewrite.

    Each patch stores only its change set and is merged with the base at read time. After ``max_patches`` patches,
    they are compacted into a new base. Base files are sorted by key so that point lookups read only a few pages
    per file. If ``dated_by`` names a date key or timestamp column, the base is partitioned by month.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType,
        key: Sequence[str],
        max_patches: int = 32,
        dated_by: str | None = None,
    ):
        super().__init__(location, schema)
        self.key = list(key)
        self.max_patches = max_patches
        self.dated_by = dated_by

    def patch(self, changes_df: DataFrame, properties: Properties = None) -> None:
        """Apply a change set (see ``operators.changes``) atomically."""
        current = self.version()
        if current is None:
            self.replace(self.read())
            current = self.version()
        elif current.number - current.base >= self.max_patches:
            rows = self.read(current)
            current = dataclasses.replace(
                current,
                base=current.number + 1,
                number=current.number + 1,
                is_folded=True,
            )
            self._publish_base(rows, current, None)
        next_number = current.number + 1
        rows = changes_df.withColumn("_patch", F.lit(next_number)).to(
            _patch_schema(current)
        )
        self._publish(
            rows, dataclasses.replace(current, number=next_number), properties
        )

    def changes_after(
        self, since_number: int, version: TableVersion
    ) -> DataFrame | None:
        """Return the change sets after version ``since_number`` through ``version``, or None if unavailable."""
        if version.is_folded and since_number == version.base - 1:
            since_number = version.base
        if not version.base <= since_number < version.number:
            return None
        return self.spark.read.schema(_patch_schema(version)).parquet(
            *self._folders(version, since_number + 1)
        )

    def rows_with(
        self, lookup_df: DataFrame, version: TableVersion | None = None
    ) -> DataFrame:
        """Return rows matching ``lookup_df``, a single column of distinct values named after a table column.

        Rows are filtered before the base and patches are merged, so non-matching rows are not shuffled as long
        as the lookup is small enough to broadcast. The filter is also pushed down to the scan for page skipping.
        """
        (join_key,) = lookup_df.columns
        pushdown_filter = build_pushdown_filter(lookup_df)

        def filter_by_lookup(rows: DataFrame) -> DataFrame:
            return drop_orphans(rows.filter(pushdown_filter), lookup_df, join_key)

        version = version or self.version()
        return (
            self._read_version(version, filter_by_lookup)
            if version
            else self._read_unwritten()
        )

    def month(self) -> Column:
        """Return the month of the ``dated_by`` column as yyyyMM, or 0 for rows with no date."""
        date_col = F.col(self.dated_by)
        return date_key_to_month(
            date_col
            if self.schema[self.dated_by].dataType == INT
            else date_key(date_col)
        )

    def rows_in_months(self, start_month: int, end_month: int) -> DataFrame:
        """Return rows from ``start_month`` through ``end_month`` (yyyyMM), pruning all other partitions."""

        def filter_by_month(rows: DataFrame) -> DataFrame:
            month = F.col(YEAR_MONTH) if YEAR_MONTH in rows.columns else self.month()
            return rows.filter(month.between(start_month, end_month))

        version = self.version()
        return (
            self._read_version(version, filter_by_month)
            if version
            else self._read_unwritten()
        )

    def _publish_base(
        self, rows: DataFrame, version: TableVersion, properties: Properties
    ) -> None:
        if self.dated_by is None:
            self._publish(rows.sortWithinPartitions(self.key), version, properties)
            return
        # Rebalance so that small partitions produce one file and large ones are split across tasks.
        rebalanced_df = rows.withColumn(YEAR_MONTH, self.month()).hint(
            "rebalance", YEAR_MONTH
        )
        self._publish(
            rebalanced_df.sortWithinPartitions(YEAR_MONTH, *self.key),
            version,
            properties,
            YEAR_MONTH,
        )

    def _read_version(
        self,
        version: TableVersion,
        filter_rows: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        scan_df = self.spark.read.schema(version.schema).parquet(
            self._folders(version, version.base)[0]
        )
        base_df = filter_rows(scan_df).select(version.schema.names)
        changes_df = self.changes_after(version.base, version)
        if changes_df is None:
            return base_df
        effective_changes_df = changes_df.filter(F.col(CHANGE_TYPE) != SUPERSEDED)
        value_columns = [name for name in base_df.columns if name not in self.key]
        upserts_df = get_latest_rows(
            effective_changes_df, self.key, ["_patch", CHANGE_TYPE, *value_columns]
        ).filter(F.col(CHANGE_TYPE) != DELETE)
        unchanged_df = base_df.join(
            effective_changes_df.select(self.key), self.key, "left_anti"
        )
        return unchanged_df.to(version.schema).union(
            filter_rows(upserts_df).to(version.schema)
        )


def _version_folder_name(base: int, number: int) -> str:
    return f"{base:09d}-{number:09d}"


def _write_parquet(
    rows: DataFrame, target: Location, partition_by: str | None = None
) -> None:
    rows.write.option("parquet.page.row.count.limit", ROWS_PER_PAGE).parquet(
        target.path, partitionBy=partition_by
    )


def _patch_schema(version: TableVersion) -> StructType:
    return extend_schema(version.schema, **{CHANGE_TYPE: TEXT, "_patch": COUNT})


def _merge_schemas(table_schema: StructType, incoming_schema: StructType) -> StructType:
    existing_types = {
        field.name: field.dataType.simpleString() for field in table_schema
    }
    for field in incoming_schema:
        if (
            field.name in existing_types
            and existing_types[field.name] != field.dataType.simpleString()
        ):
            raise TypeError(
                f"Column {field.name} is {existing_types[field.name]}, not {field.dataType.simpleString()}."
            )
    return StructType(
        [
            *table_schema,
            *(field for field in incoming_schema if field.name not in existing_types),
        ]
    )
