"""Path utilities for any file system supported by Spark."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

STAGING_PREFIX = "staging-"


def escape_glob(text: str) -> str:
    """Escape glob metacharacters so that ``text`` matches literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", text)


@dataclass(frozen=True)
class Location:
    """A file or directory accessed via Hadoop FileSystem with the application's configuration and credentials."""

    spark: SparkSession
    path: str
    parent: Location | None = field(default=None, compare=False, repr=False)

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}", self)

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def size_in_bytes(self) -> int:
        """Return the file size or recursive directory size, or 0 if the path does not exist."""
        return (
            self._file_system.getContentSummary(self._hadoop_path).getLength()
            if self.exists()
            else 0
        )

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def names(self, pattern: str = "*") -> list[str]:
        """List the names in this directory that match a glob ``pattern``, in sorted order."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name in this directory matching a glob ``pattern``, or None."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def next_name(self, prefix: str) -> str:
        """Return the next name in this directory's ``<prefix><number>`` sequence."""
        latest_name = self.last_name(f"{prefix}*")
        return f"{prefix}{int(latest_name.removeprefix(prefix)) + 1 if latest_name else 1:09d}"

    def superseded_names(self) -> list[str]:
        """List all but the latest name in this directory's sequence, plus any uncommitted staging entries."""
        staging_names = self.names(f"{STAGING_PREFIX}*")
        return [name for name in self.names() if name not in staging_names][
            :-1
        ] + staging_names

    def read_json(self) -> Any:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, document: Any) -> None:
        """Write ``document`` to a new JSON file, failing if the file already exists."""
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(json.dumps(document, indent=1).encode())
        finally:
            stream.close()

    def rename_to(self, target: Location) -> None:
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(
                f"Could not publish {target.path}; is another job writing there?"
            )

    @contextmanager
    def publishing(self, name: str) -> Iterator[Location]:
        """Yield a staging path in this directory, and rename it to ``name`` if the ``with`` block succeeds.

        The commit is atomic on any file system that supports atomic renames.
        """
        staging = self / f"{STAGING_PREFIX}{uuid.uuid4().hex}"
        yield staging
        staging.rename_to(self / name)

    def _matches(self, pattern: str) -> Any:
        return self._file_system.globStatus((self / pattern)._hadoop_path) or []

    @cached_property
    def _hadoop_path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> Any:
        if self.parent:
            return self.parent._file_system
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
