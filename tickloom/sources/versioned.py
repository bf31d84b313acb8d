"""Idempotent appends, upserts and overwrites on plain Parquet, which has no native ``MERGE``.

Spark writes each change to a new folder, then a small manifest lists the folders that make up that version. As a
result, readers never see a partial write, repeating a write under the same version (a replayed micro-batch) is a no-op,
and the cost of an upsert scales with the change rather than the table. Reads return the latest row per key.

Files are never modified or deleted; ``superseded`` lists the folders that are no longer read. A table supports only one
writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.functions.time import utc_date
from tickloom.operators.joins import join_null_safe
from tickloom.operators.tasks import repartition_by_row_count
from tickloom.sources import files, pruning
from tickloom.sources.workspace import cached

# Compact every this many versions, in tiers, so that a long-running stream keeps a small number of active folders.
MERGE_EVERY = 16

_COMMIT = "commit"
_REMOVED = "_removed"

ScanFilter = Callable[[DataFrame], DataFrame]


class _Manifest(NamedTuple):
    """Metadata for one version: its file schema, the folder it wrote, and all folders in its snapshot.

    ``row_counts`` maps each snapshot folder to its row count, where one was recorded.
    """

    schema: dict
    written: str
    folders: list[str]
    row_counts: Mapping[str, int] = {}


@dataclass(frozen=True)
class VersionedTable:
    """A versioned Parquet table at ``path``, with one row per ``key`` if a key is given.

    If ``time`` names a column, files are partitioned by its UTC date, stored as ``date_column``. In a keyed table the
    time column must be part of the key, or at least never change for a given key.

    A ``counted`` table records row counts on write and uses them to size the tasks of a full read. ``in_key_order``
    sorts files by key, which makes downstream shuffles smaller and sorts cheaper.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    time: str | None = None
    date_column: str = "day"
    version: int | None = None
    counted: bool = False
    in_key_order: bool = False

    def at(self, version: int) -> VersionedTable:
        """Return a view that reads the snapshot before ``version`` and commits writes as ``version``."""
        return replace(self, version=version)

    def after(self, version: int) -> VersionedTable:
        """Return the table as of ``version``. Unlike resolving the latest version, this needs no manifest listing."""
        return self.at(version + 1)

    def next_version(self) -> int:
        """Return the version number of the next write. Versions start at 0."""
        if self.version is not None:
            return self.version
        latest = files.list_names(self.spark, f"{self.path}/_versions/*.json", last=1)
        return int(latest[0].removesuffix(".json")) + 1 if latest else 0

    def exists(self) -> bool:
        """Return whether there is a version to read."""
        return self.next_version() > 0

    def is_committed(self, version: int) -> bool:
        """Return whether ``version`` has been committed."""
        return files.exists(self.spark, self._manifest_path(version))

    def row_count(self) -> int:
        """Return the recorded row count of the current folders, including superseded rows, without a scan."""
        return sum(self._manifest(self.next_version() - 1).row_counts.values())

    def read(self, scan_filter: ScanFilter | None = None) -> DataFrame:
        """Read the current snapshot. ``scan_filter`` may filter on key or date columns before deduplication."""
        manifest = self._manifest(self.next_version() - 1)
        row_count = 0 if scan_filter else sum(manifest.row_counts.values())
        return _drop_tombstones(
            self._newest_rows(manifest.schema, manifest.folders, scan_filter, row_count)
        )

    def first_schema(self) -> StructType:
        """Return the schema declared by the first write."""
        return StructType(
            [
                field
                for field in StructType.fromJson(self._manifest(0).schema)
                if field.name != _REMOVED
            ]
        )

    def written_by(self, version: int) -> DataFrame:
        """Return the rows written by ``version``."""
        manifest = self._manifest(version)
        return _drop_tombstones(self._newest_rows(manifest.schema, [manifest.written]))

    def lookup(
        self, lookup_df: DataFrame, on: Sequence[str] | None = None
    ) -> DataFrame:
        """Return rows matching ``lookup_df`` on the key or its subset ``on``, pruning by time if it is a join key."""
        on = list(on or self.key)
        time_filter = (
            self.touched_by(lookup_df, self.time) if self.time in on else F.lit(True)
        )
        keys = lookup_df.select(*on).distinct()
        return self.read(
            lambda rows: join_null_safe(rows.where(time_filter), keys, on, "left_semi")
        )

    def touched_by(
        self, batch: DataFrame, time: str, duration: timedelta = timedelta(0)
    ) -> Column:
        """Build a pruning predicate for a scan filter, covering ``duration`` from each ``time`` in ``batch``."""
        return pruning.touched_by(batch, time, self.time, self.date_column, duration)

    def write(self, rows: DataFrame, removed: DataFrame | None = None) -> None:
        """Upsert ``rows`` (append if there is no key) and delete the keys in ``removed`` that are not in ``rows``."""
        changes = rows.withColumn(_REMOVED, F.lit(False))
        if removed is not None:
            deletes = join_null_safe(
                removed, rows.select(*self.key), self.key, "left_anti"
            )
            changes = changes.unionByName(
                deletes.withColumn(_REMOVED, F.lit(True)), allowMissingColumns=True
            )
        self._commit(changes, keep_older=True)

    def insert_new(self, rows: DataFrame) -> None:
        """Insert rows whose key is not in the table. ``rows`` must be distinct. Without a key, match on all columns."""
        if not self.exists():
            self.write(rows)
            return
        join_keys = list(self.key or rows.columns)
        with cached(rows):
            self.write(
                join_null_safe(
                    rows,
                    self.lookup(rows, join_keys).select(*join_keys),
                    join_keys,
                    "left_anti",
                )
            )

    def accumulate(self, rows: DataFrame, *aggregates: Column) -> None:
        """Merge ``rows`` into the stored aggregates by key. Each aggregate must accept its own output as input."""

        def aggregate_by_key(df: DataFrame) -> DataFrame:
            return df.groupBy(*self.key).agg(*aggregates)

        if self.exists():
            with cached(aggregate_by_key(rows)) as incoming:
                self.write(
                    aggregate_by_key(incoming.unionByName(self.lookup(incoming)))
                )
        else:
            self.write(aggregate_by_key(rows))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._commit(rows.withColumn(_REMOVED, F.lit(False)), keep_older=False)

    def superseded(self) -> list[str]:
        """List folders unused by the latest version. They are safe to delete while no job reads or writes the table."""
        latest = self._manifest(self.next_version() - 1)
        unused = set(files.list_names(self.spark, f"{self.path}/{_COMMIT}=*")) - {
            latest.written,
            *latest.folders,
        }
        return [f"{self.path}/{folder}" for folder in sorted(unused)]

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_versions/{version:012d}.json"

    def _manifest(self, version: int) -> _Manifest:
        if not self.is_committed(version):
            raise FileNotFoundError(f"{self.path} has no version {max(version, 0)}")
        return _Manifest(
            **json.loads(files.read_text(self.spark, self._manifest_path(version)))
        )

    def _newest_rows(
        self,
        schema: dict,
        folders: Sequence[str],
        scan_filter: ScanFilter | None = None,
        row_count: int = 0,
    ) -> DataFrame:
        """Return the latest row per key across ``folders``, including tombstones."""
        reader = self.spark.read.schema(
            StructType.fromJson(schema).add(_COMMIT, "string")
        )
        rows = reader.option("basePath", self.path).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )
        rows = scan_filter(rows) if scan_filter else rows
        if self.key and len(folders) > 1:
            # Reduce the folder name to its version number to shuffle and sort less data.
            rows = rows.withColumn(
                _COMMIT, F.substring_index(_COMMIT, "-", 1).cast("long")
            )
            skip_dedup = (
                self._on_unshared_date(folders)
                if self.time and not scan_filter
                else F.lit(False)
            )
            row_number = F.row_number().over(
                Window.partitionBy(*self.key).orderBy(F.desc(_COMMIT))
            )
            candidates = repartition_by_row_count(
                rows.where(~skip_dedup), self.key, row_count
            )
            latest = (
                candidates.withColumn("_age", row_number)
                .where(F.col("_age") == 1)
                .drop("_age")
            )
            rows = latest.unionByName(rows.where(skip_dedup))
        return rows.drop(_COMMIT, self.date_column)

    def _on_unshared_date(self, folders: Sequence[str]) -> Column:
        """Match rows whose date is in only one of ``folders``. They cannot be superseded, so they skip the shuffle."""
        names = files.list_names(
            self.spark, f"{self.path}/{{{','.join(folders)}}}/{self.date_column}=*"
        )
        dates = [
            name.partition("=")[2]
            for name, count in Counter(names).items()
            if count == 1
        ]
        return F.col(self.date_column).cast("string").isin(dates).eqNullSafe(True)

    def _commit(self, changes: DataFrame, *, keep_older: bool) -> None:
        """Commit the next version unless it already exists. The manifest is written last and makes it visible."""
        version = self.next_version()
        if self.is_committed(version + 1):
            raise ValueError(
                f"{self.path} is past version {version}; was the checkpoint of its stream lost?"
            )
        if self.is_committed(version):
            return
        previous = self._manifest(version - 1) if keep_older and version else None
        existing, counts = (
            (previous.folders, dict(previous.row_counts)) if previous else ([], {})
        )
        written, schema, row_count = self._save(changes, version, compact=False)

        to_compact = [
            folder
            for folder in existing
            if folder >= _format_version_prefix(_get_compaction_start_version(version))
        ]
        latest = written
        if to_compact:
            latest, _, row_count = self._save(
                self._newest_rows(schema, [*to_compact, written]), version, compact=True
            )
        counts[latest] = row_count
        folders = [*(folder for folder in existing if folder not in to_compact), latest]
        manifest = _Manifest(
            schema,
            written,
            folders,
            {name: counts[name] for name in folders if counts.get(name)},
        )
        files.write_text(
            self.spark, self._manifest_path(version), json.dumps(manifest._asdict())
        )

    def _save(
        self, rows: DataFrame, version: int, *, compact: bool
    ) -> tuple[str, dict, int]:
        """Write a new, uncommitted folder. Return its name, schema and row count (0 unless ``counted``)."""
        folder = _format_version_prefix(version) + uuid.uuid4().hex
        observation = Observation()
        if self.counted:
            rows = rows.observe(observation, F.count("*").alias("rows"))
        partition_columns = [self.date_column] if self.time else []
        if self.time:
            rows = rows.withColumn(self.date_column, utc_date(self.time))
        if compact:
            rows = rows.hint("rebalance", *partition_columns)
            rows = (
                rows.sortWithinPartitions(*partition_columns, self.time)
                if self.time
                else rows
            )
        elif self.in_key_order:
            rows = rows.sortWithinPartitions(*partition_columns, *self.key)
        rows.write.partitionBy(*partition_columns).parquet(f"{self.path}/{folder}")
        return (
            folder,
            rows.schema.jsonValue(),
            observation.get["rows"] if self.counted else 0,
        )


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.where(~F.col(_REMOVED)).drop(_REMOVED)


def _format_version_prefix(version: int) -> str:
    """Return a folder name prefix that sorts by version and that Spark parses as a partition column value."""
    return f"{_COMMIT}={version:012d}-"


def _get_compaction_start_version(version: int) -> int:
    """Return the first version to compact with ``version``, or ``version`` itself if no compaction is due.

    Every 16th version compacts the last 16, every 256th the last 256, and so on.
    """
    span = 1
    while (version + 1) % (span * MERGE_EVERY) == 0:
        span *= MERGE_EVERY
    return version + 1 - span
