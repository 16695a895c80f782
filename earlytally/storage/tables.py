"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes before it writes, and cannot replace a table that the job is
still reading. Instead, each write goes to a new version directory and becomes visible only once
its commit marker exists::

    <table>/000001-full/            full snapshot; supersedes all earlier versions
    <table>/000002-delta-batch7/    rows inserted or updated by micro-batch 7 of a stream

The batch ID in the name makes replays idempotent. Nothing is renamed or deleted, so this also
works on object stores; `superseded` lists the directories that a retention policy may remove.
Each table supports only one writer at a time.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from earlytally.functions.text import safe_folder_name, resolve_folder_name
from earlytally.operators.joins import filter_by_keys
from earlytally.operators.ranking import first_per_key
from earlytally.operators.small import literal_frame
from earlytally.schemas import LONG, extend, schema_of
from earlytally.storage.files import HadoopFileSystem
from earlytally.storage.public import require_private

_COMMIT_MARKER = "_COMMITTED"
# Parquet can only skip whole pages, so small pages keep key lookups cheap.
_LOOKUP_PAGE_ROWS = 500
_VERSION_PATTERN = re.compile(r"(\d+)-(full|delta)(?:-batch(\d+))?")


class _Version(NamedTuple):
    number: int
    is_full: bool
    batch: int | None
    path: str


class Table:
    """A table that supports atomic overwrites and appends.

    Most tables contain voter PII, so paths inside a public directory are rejected.

    `stored_by` partitions the table by a string column. The column is also kept in the data files,
    because directory names cannot distinguish empty strings from null and are case-insensitive on
    some file systems. `sorted_by` range-partitions and sorts the data, so each partition's files
    hold consecutive ranges and a large partition is written by multiple tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        *,
        stored_by: str | None = None,
        sorted_by: Sequence[str] = (),
    ):
        require_private(spark, path)
        self.spark = spark
        self.path = path
        self.schema = schema
        self.stored_by = stored_by
        self.sorted_by = sorted_by
        self._files = HadoopFileSystem(spark)
        self._stored_schema = schema

    def exists(self) -> bool:
        """Return True if the table has at least one committed version."""
        return any(self._finished())

    def has_batch(self, batch: int | None) -> bool:
        """Return True if this batch or a later one is committed. Batch IDs must increase."""
        last_batch = None if batch is None else self._last_batch()
        return last_batch is not None and batch <= last_batch

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._scan([version.path for version in self._current()])

    def read_part(self, value: str | None) -> DataFrame:
        """Read the partition where `stored_by` is `value`, without listing or scanning others."""
        return self._scan(
            self._folders(f"folder={resolve_folder_name(self.spark, value)}")
        )

    def replace(self, df: DataFrame, batch: int | None = None) -> None:
        """Overwrite the table with `df`."""
        if not self._is_replay(batch):
            self._commit(df, self._next_version(is_full=True, batch=batch))

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append `df` to the table."""
        if not self._is_replay(batch):
            self._commit(df, self._next_version(is_full=False, batch=batch))

    def superseded(self) -> list[str]:
        """List the directories that no new reader needs: replaced versions and aborted writes."""
        current = self._current()
        latest_number = current[-1].number if current else 0
        return [
            v.path
            for v in self._versions()
            if v.number < latest_number and v not in current
        ]

    def _versions(self) -> list[_Version]:
        matches = filter(
            None, map(_VERSION_PATTERN.fullmatch, self._files.names(self.path))
        )
        versions = [
            _Version(
                int(m[1]),
                m[2] == "full",
                int(m[3]) if m[3] else None,
                f"{self.path}/{m[0]}",
            )
            for m in matches
        ]
        return sorted(versions, key=lambda version: version.number)

    def _finished(self) -> Iterator[_Version]:
        """Iterate over the committed versions, newest first."""
        return (
            v
            for v in reversed(self._versions())
            if self._files.exists(f"{v.path}/{_COMMIT_MARKER}")
        )

    def _current(self) -> list[_Version]:
        """Return the committed versions from the latest full snapshot onward, oldest first."""
        current = []
        for version in self._finished():
            current.insert(0, version)
            if version.is_full:
                break
        return current

    def _last_batch(self) -> int | None:
        return next((v.batch for v in self._finished() if v.batch is not None), None)

    def _is_replay(self, batch: int | None) -> bool:
        """Return True if `batch` is a replay of the last committed batch.

        Only the last batch can be replayed. An older ID raises, as skipping it would lose data.
        """
        if not self.has_batch(batch):
            return False
        if batch != self._last_batch():
            raise RuntimeError(
                f"{self.path} is past batch {batch}; was its checkpoint lost?"
            )
        return True

    def _next_version(self, *, is_full: bool, batch: int | None = None) -> _Version:
        number = max((version.number for version in self._versions()), default=0) + 1
        name = f"{number:06d}-{'full' if is_full else 'delta'}"
        suffix = "" if batch is None else f"-batch{batch}"
        return _Version(number, is_full, batch, f"{self.path}/{name}{suffix}")

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return literal_frame(self.spark, self._stored_schema)
        reader = self.spark.read.schema(self._stored_schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*paths)

    def _folders(self, partition_dir: str) -> list[str]:
        """Return one partition's paths across the current versions, oldest first."""
        paths = (f"{version.path}/{partition_dir}" for version in self._current())
        return list(filter(self._files.exists, paths))

    def _commit(self, df: DataFrame, version: _Version) -> None:
        self._write(df.select(*self.schema.names), version)
        self._files.write_text(f"{version.path}/{_COMMIT_MARKER}", "")

    def _write(self, df: DataFrame, version: _Version) -> None:
        partition_cols = (
            {}
            if self.stored_by is None
            else {"folder": safe_folder_name(self.stored_by)}
        )
        df = df.withColumns(partition_cols)
        if self.sorted_by:
            sort_cols = [*partition_cols, *self.sorted_by]
            # Without an explicit count, Spark would write all of a small table's partition
            # directories from a single task.
            num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            df = df.repartitionByRange(num_partitions, *sort_cols).sortWithinPartitions(
                *sort_cols
            )
        df.write.partitionBy(*partition_cols).parquet(version.path)


class PartitionedTable(Table):
    """A table partitioned by one column, where only each partition's latest version is read.

    `append` therefore atomically overwrites every partition present in the new data.
    """

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        latest_paths = {
            partition_dir: f"{version.path}/{partition_dir}"
            for version in self._current()
            for partition_dir in self._files.names(version.path)
        }
        return self._scan(list(latest_paths.values()))

    def _folders(self, partition_dir: str) -> list[str]:
        return super()._folders(partition_dir)[-1:]


class KeyedTable(Table):
    """A merge-on-read Parquet table sorted by key, where reads return the latest row per key.

    Each append must contain at most one row per key. The table is compacted after `max_appends`
    appends to limit the number of files that a lookup opens. Files in a full version hold disjoint
    key ranges, so a lookup reads one page of that version per key, regardless of the file count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        max_appends: int = 64,
    ):
        super().__init__(spark, path, schema)
        self.keys = keys
        self.max_appends = max_appends
        self._stored_schema = extend(schema, schema_of(_version=LONG))

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._newest(super().read())

    def rows_for(
        self,
        batch: DataFrame,
        keys: Sequence[str] | None = None,
        among: Column | None = None,
    ) -> DataFrame:
        """Look up the latest rows whose key, or key prefix `keys`, appears in a staged batch.

        `among` is a scan predicate and may reference the `_version` that wrote a row. If it
        matches a row, it must also match all later rows for that key.
        """
        if not self.exists():
            return self.read()
        df = super().read() if among is None else super().read().filter(among)
        return self._newest(filter_by_keys(df, batch, keys or self.keys))

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Upsert `df`, which must contain at most one row per key."""
        super().append(df, batch)
        if len(self._current()) > self.max_appends:
            self._commit(
                self.read(), self._next_version(is_full=True, batch=self._last_batch())
            )

    def _newest(self, df: DataFrame) -> DataFrame:
        if len(self._current()) > 1:
            df = first_per_key(df, self.keys, [desc("_version")])
        return df.drop("_version")

    def _write(self, df: DataFrame, version: _Version) -> None:
        df = df.withColumn("_version", lit(version.number).cast(LONG))
        if version.is_full:
            df = df.repartitionByRange(*self.keys)
        writer = df.sortWithinPartitions(*self.keys).write
        writer.option("parquet.page.row.count.limit", _LOOKUP_PAGE_ROWS).parquet(
            version.path
        )
