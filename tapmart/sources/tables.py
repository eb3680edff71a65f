"""Versioned tables with atomic commits.

Spark's ``overwrite`` deletes a table before it writes the new one, so a failed job leaves nothing to read.
Here each write goes to its own directory, and a small commit file, written last, lists the directories that
make up the new table version::

    mart/table_version=v1-5f0c/trip_date=2023-04-01/part-....parquet
    mart/_commits/0000000001.json

Nothing is deleted. :meth:`Table.superseded_folders` lists the directories a retention job may remove.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections import Counter
from collections.abc import Collection, Iterable
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import DateType, StructType

from tapmart.functions.expressions import Names, as_names, quoted
from tapmart.runtime import scratch_folder
from tapmart.sources.inputs import publish_view
from tapmart.sources.locations import Location

_log = logging.getLogger(__name__)

_VERSION = "table_version"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MAX_FOLDERS_PER_PARTITION = 16

# Values of the last partition column as strings, usually ISO dates. None denotes the null partition.
Dates = Collection[str | None]


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    schema: dict = field(default_factory=dict)
    partition_by: list[str] = field(default_factory=list)
    folders: list[str] = field(default_factory=list)
    # Committed batch IDs as inclusive [first, last] ranges, so a long-running stream needs only one pair.
    batches: list[list[int]] = field(default_factory=list)
    notes: dict = field(default_factory=dict)

    def holds(self, batch: int | None) -> bool:
        return batch is not None and any(
            first <= batch <= last for first, last in self.batches
        )

    def batches_with(self, batch: int | None) -> list[list[int]]:
        if batch is None:
            return self.batches
        adjacent = [
            id_range
            for id_range in self.batches
            if id_range[0] - 1 <= batch <= id_range[1] + 1
        ]
        bounds = [batch, *(bound for id_range in adjacent for bound in id_range)]
        return [
            *(id_range for id_range in self.batches if id_range not in adjacent),
            [min(bounds), max(bounds)],
        ]

    def accepts(self, schema: StructType, partition_by: list[str]) -> bool:
        schema_matches = (
            StructType.fromJson(self.schema).simpleString() == schema.simpleString()
        )
        return schema_matches and partition_by == self.partition_by


class Table:
    """A Parquet table that supports a single writer and concurrent readers."""

    file_format = "parquet"

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Names = ()
    ) -> None:
        self.spark = spark
        self.partition_by = as_names(partition_by)
        self._location = Location(spark, path)
        self._last_seen = _Commit()

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._latest().number > 0

    def version(self) -> int:
        """Return the latest commit number, which increases with every write."""
        return self._latest().number

    def is_partitioned(self) -> bool:
        """Return whether the stored data is partitioned, regardless of this instance's ``partition_by``."""
        return bool(self._latest().partition_by)

    def holds_batch(self, batch: int) -> bool:
        """Return whether a write with this batch ID has been committed."""
        return self._latest().holds(batch)

    def notes(self) -> dict:
        """Return the partition metadata recorded by writers, used to prune partitions without reading them."""
        return self._latest().notes

    def folders(self) -> list[str]:
        """Return the data directories of the current version."""
        return self._absolute(self._latest().folders)

    def superseded_folders(self) -> list[str]:
        """Return the directories of superseded or uncommitted writes, including any write in progress."""
        commit = self._latest()
        active_versions = {folder.partition("/")[0] for folder in commit.folders}
        all_folders = {
            folder
            for version in self._location.matches(f"{_VERSION}=*")
            for folder in self._leaf_folders(
                version, commit.partition_by if version in active_versions else []
            )
        }
        return self._absolute(sorted(all_folders.difference(commit.folders)))

    def read(self, dates: Dates | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to ``dates``. Later writes do not affect the result."""
        commit = self._latest()
        if not commit.number:
            raise FileNotFoundError(f"No table at {self._location.path}")
        return self._read(
            commit,
            [
                folder
                for folder in commit.folders
                if dates is None or _parse_partition_date(folder) in dates
            ],
        )

    def _read(self, commit: _Commit, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        if not folders:
            return self.spark.range(0).select(
                *(lit(None).cast(f.dataType).alias(f.name) for f in schema)
            )
        reader = self.spark.read.options(
            basePath=self._location.path, **self._read_options()
        )
        df = reader.load(self._absolute(folders), self.file_format, schema)
        return df.selectExpr(*map(quoted, schema.names))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        self._commit(rows, self._latest(), kept=[], batch=None)

    def append(self, rows: DataFrame, batch: int | None = None) -> None:
        """Append rows. An already committed ``batch`` is skipped, which makes retries idempotent.

        Partitions that reach the directory limit are compacted in the same write to bound the directory list.
        """
        latest = self._latest()
        counts = Counter(
            folder.partition("/")[2] for folder in latest.folders if self.partition_by
        )
        to_compact = {
            folder
            for folder in latest.folders
            if counts[folder.partition("/")[2]] >= _MAX_FOLDERS_PER_PARTITION
        }
        if to_compact:
            rows = rows.unionByName(self._read(latest, sorted(to_compact)))
        self._commit(
            rows,
            latest,
            [folder for folder in latest.folders if folder not in to_compact],
            batch,
        )

    def replace_dates(
        self,
        rows: DataFrame,
        dates: Dates,
        batch: int | None = None,
        notes: dict | None = None,
    ) -> None:
        """Overwrite only the given date partitions with ``rows`` and replace their metadata with ``notes``."""
        latest = self._latest()
        notes = {
            date: metadata
            for date, metadata in latest.notes.items()
            if date not in dates
        } | (notes or {})
        retained_folders = [
            folder
            for folder in latest.folders
            if _parse_partition_date(folder) not in dates
        ]
        self._commit(rows, replace(latest, notes=notes), retained_folders, batch)

    def replace_partition(self, rows: DataFrame, value: str) -> None:
        """Overwrite only the partition where the first partition column equals ``value``."""
        column = self.partition_by[0]
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", value):
            raise ValueError(
                f"A {column} is named by letters, digits, '_', '.' and '-', not {value!r}."
            )
        latest = self._latest()
        retained_folders = [
            folder
            for folder in latest.folders
            if f"{column}={value}" not in folder.split("/")
        ]
        self._commit(
            rows.withColumn(column, lit(value)), latest, retained_folders, batch=None
        )

    def _read_options(self) -> dict[str, object]:
        return {}

    def _write_options(self) -> dict[str, object]:
        return {}

    def _commit(
        self, rows: DataFrame, latest: _Commit, kept: list[str], batch: int | None
    ) -> None:
        if latest.holds(batch):
            _log.info("Batch %s is already in %s", batch, self._location.path)
            return
        if kept and not latest.accepts(rows.schema, self.partition_by):
            raise ValueError(
                f"The table at {self._location.path} has other columns or partitions."
            )
        number = latest.number + 1
        version = f"{_VERSION}=v{number}-{uuid.uuid4().hex[:12]}"
        new_folders = self._write(rows, version)
        batches = latest.batches_with(batch)
        commit = _Commit(
            number,
            rows.schema.jsonValue(),
            self.partition_by,
            kept + new_folders,
            batches,
            latest.notes,
        )
        self._location.create_text(_commit_file(number), json.dumps(asdict(commit)))
        _log.info("Committed version %d of %s", number, self._location.path)

    def _write(self, rows: DataFrame, version: str) -> list[str]:
        if any(
            isinstance(rows.schema[column].dataType, DateType)
            for column in self.partition_by
        ):
            # Rebalance so that every task does not write a file for every date; AQE splits large partitions.
            rows = rows.hint("rebalance", *self.partition_by)
        writer = rows.write.partitionBy(*self.partition_by).options(
            **self._write_options()
        )
        writer.save(f"{self._location.path}/{version}", self.file_format)
        return self._leaf_folders(version, self.partition_by)

    def _leaf_folders(self, version: str, partition_by: list[str]) -> list[str]:
        if not partition_by:
            return [version]
        return self._location.matches(
            "/".join([version, *(f"{column}=*" for column in partition_by)])
        )

    def _latest(self) -> _Commit:
        """Find the latest commit by exponential search. Commit numbers are contiguous, so no listing is needed."""
        number, step = self._last_seen.number, 1
        while self._location.exists(_commit_file(number + step)):
            number, step = number + step, 2 * step
        while step := step // 2:
            number += step * self._location.exists(_commit_file(number + step))
        if number > self._last_seen.number:
            self._last_seen = _Commit(
                **json.loads(self._location.read_text(_commit_file(number)))
            )
        return self._last_seen

    def _absolute(self, folders: Iterable[str]) -> list[str]:
        return [f"{self._location.path}/{folder}" for folder in folders]


def _commit_file(number: int) -> str:
    return f"_commits/{number:010d}.json"


def _parse_partition_date(folder: str) -> str | None:
    value = folder.rpartition("=")[2]
    return None if value == _NULL_PARTITION else value


def distinct_dates(rows: DataFrame, *columns: str) -> set[str | None]:
    """Collect the distinct dates in the given date or timestamp columns. The driver gets one string per day."""
    date_casts = ", ".join(f"CAST({quoted(column)} AS DATE)" for column in columns)
    dates_df = rows.selectExpr(f"explode(array({date_casts})) AS day").distinct()
    return {row[0] for row in dates_df.selectExpr("CAST(day AS STRING)").collect()}


class Warehouse:
    """A directory of versioned tables."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch directory."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    def table(self, name: str, partition_by: Names = ()) -> Table:
        """Return a handle to the named table. ``partition_by`` only affects writes."""
        return Table(self.spark, f"{self.path}/{name}", partition_by)

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table."""
        return self.table(name).read()

    def store(self, name: str, rows: DataFrame, partition_by: Names = ()) -> DataFrame:
        """Overwrite a table, register it as a temporary view of the same name, and return its stored rows."""
        table = self.table(name, partition_by)
        table.replace(rows)
        return publish_view(table.read(), name)

    def table_names(self) -> list[str]:
        """Return the names of tables with at least one commit."""
        first_commits = Location(self.spark, self.path).matches(f"*/{_commit_file(1)}")
        return [commit_path.partition("/")[0] for commit_path in first_commits]
