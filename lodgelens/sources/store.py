"""Versioned result tables with atomic overwrites and appends."""

import math
import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lodgelens.workspace import resolve_hadoop_path, path_exists

COMPACT_AFTER = 16

_COMMIT_NAME_PATTERN = re.compile(r"(\d+)-(full|change|since(\d+))(?:-([\w.-]+))?")


class _Commit(NamedTuple):
    """A single write (part) that covers revisions `since` through `number`, inclusive."""

    number: int
    since: int
    label: str | None
    path: str

    @property
    def tier(self) -> int:
        return int(math.log(self.number - self.since + 1, COMPACT_AFTER))


class StoredTable:
    """A table stored as numbered Parquet parts: a full snapshot followed by deltas.

    A part is committed once Spark writes its `_SUCCESS` marker, so interrupted writes are never
    visible. Parts are never overwritten or deleted, which keeps concurrent readers safe; superseded
    parts can be cleaned up later. Only one writer at a time is supported, so a writer lists the
    folder once and then tracks its own commits in memory.

    `merge` reduces the rows of multiple parts to the current table state and must preserve the
    schema. Without it, deltas are treated as appends.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self._merge = merge
        self._schema: StructType | None = None
        self._written: list[_Commit] | None = None
        self._last_number = 0

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.revision() > 0

    def revision(self) -> int:
        """Return the latest committed revision number, or 0 if there is none."""
        return next(
            (part.number for part in self._parts() if self._is_finished(part)), 0
        )

    def holds(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return any(
            part.label == label and self._is_finished(part) for part in self._parts()
        )

    def last_label(self) -> str | None:
        """Return the label of the latest commit."""
        return next(
            (part.label for part in self._written or self._current_parts()), None
        )

    def read(self, label: str | None = None) -> DataFrame:
        """Read the current table, or the table as of the latest commit with the given `label`."""
        parts = self._current_parts(label)
        if not parts:
            raise FileNotFoundError(f"No finished table at {self.path}")
        return self._read(parts)

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Replace the table contents with `df` and return the rows read back from storage."""
        self._written = None
        return self._read(self._write(df, "full", label))

    def add(self, df: DataFrame, label: str | None = None) -> None:
        """Write `df` as a delta, at a cost proportional to its size. It must already be merged.

        To keep reads cheap, tables with `merge` are compacted into a new snapshot after
        `COMPACT_AFTER` deltas. Append-only tables use size-tiered compaction, which combines
        `COMPACT_AFTER` parts of similar size and rewrites each row only O(log n) times.
        """
        parts = self._write(df, "change", label)
        if self._merge:
            if len(parts) > COMPACT_AFTER:
                self._write(self._read(parts), "full", label)
            return
        while (
            len(parts) >= COMPACT_AFTER
            and parts[COMPACT_AFTER - 1].tier <= parts[0].tier
        ):
            to_compact = parts[:COMPACT_AFTER]
            parts = self._write(
                self._read(to_compact), f"since{to_compact[-1].since}", label
            )

    def _read(self, parts: list[_Commit]) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        df = reader.parquet(*(part.path for part in parts))
        self._schema = df.schema
        return self._merge(df) if self._merge and len(parts) > 1 else df

    def _write(self, df: DataFrame, kind: str, label: str | None) -> list[_Commit]:
        """Commit a new part and return the table's active parts, newest first."""
        if self._written is None:
            self._last_number = max((part.number for part in self._parts()), default=0)
            self._written = self._current_parts()
        self._last_number += 1
        part = self._part(
            f"{self._last_number:06d}-{kind}" + (f"-{label}" if label else "")
        )
        if not part:
            raise ValueError(
                f"A label may hold only letters, digits and . _ -, not {label!r}"
            )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(part.path)
        self._schema = df.schema
        self._written = [
            part,
            *(older for older in self._written if older.number < part.since),
        ]
        return self._written

    def _part(self, name: str) -> _Commit | None:
        if not (match := _COMMIT_NAME_PATTERN.fullmatch(name)):
            return None
        number, kind, since, label = match.groups()
        since = 0 if kind == "full" else int(since or number)
        return _Commit(int(number), since, label, f"{self.path}/{name}")

    def _parts(self) -> list[_Commit]:
        """List all parts, including uncommitted ones, newest first."""
        file_system, hadoop_path = resolve_hadoop_path(self.spark, self.path)
        if not file_system.exists(hadoop_path):
            return []
        names = (
            entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
        )
        return sorted(
            filter(None, map(self._part, names)), key=lambda part: -part.number
        )

    def _current_parts(self, label: str | None = None) -> list[_Commit]:
        active_parts = []
        for part in self._parts():
            is_candidate = (
                part.number < active_parts[-1].since
                if active_parts
                else label in (None, part.label)
            )
            if is_candidate and self._is_finished(part):
                active_parts.append(part)
        return active_parts

    def _is_finished(self, part: _Commit) -> bool:
        return path_exists(self.spark, f"{part.path}/_SUCCESS")
