"""Named, versioned Parquet tables with atomic commits.

Overwriting a Parquet directory in place loses the table if the write fails. Instead, every write
goes to a new directory, and a small version file lists the directories that make up the table::

    <store>/tables/<name>/data/<write>/stored_day=2025-03-01/part-*.parquet
    <store>/tables/<name>/versions/0000000007.json

Rows are partitioned by UTC day and sorted by time, so a merge reads and rewrites only the affected
partitions, and a time range scan skips the rest. Files are immutable and deleted only by
`StoredTable.free_own_folders`, so readers see a consistent snapshot. A table supports only one
writer at a time.
"""

import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import batched, chain, count
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skysieve.functions.times import SECONDS_PER_HOUR, period_index, utc_day
from skysieve.sources.folders import Folder
from skysieve.sources.parquet import write_files

# Partition value for rows without a timestamp.
UNDATED = "undated"

_DAY_COLUMN = "stored_day"

# Number of directories at the same compaction level that triggers compaction within a partition.
_PILE = 8

# Maximum number of time range predicates pushed down into one scan.
_TIME_RANGES = 16


class NotLoadedError(LookupError):
    """Nothing has been written to the table yet."""


class EmptyLoadError(ValueError):
    """A load would have overwritten the table with an empty dataset."""


@dataclass(frozen=True)
class Snapshot:
    """An immutable set of a table's data directories, keyed by ISO date.

    ``notes`` holds metadata that jobs need after a restart, such as the last committed batch ID.
    It is committed atomically with the data and carried over to later versions.
    """

    schema: StructType = field(default_factory=StructType)
    folders: Mapping[str, list[str]] = field(default_factory=dict)
    notes: Mapping[str, object] = field(default_factory=dict)
    version: int = 0


class StoredTable:
    """A table in a `Store`, partitioned by the day of ``time_column`` if one is set."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        time_column: str | None,
        own_folders: set[str],
    ) -> None:
        self.spark = spark
        self.path = path
        self.time_column = time_column
        self._own_folders = own_folders
        self._versions = Folder(spark, f"{path}/versions")

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot (version 0 before any commit) without listing all versions."""
        low, high = 0, 1
        while self._versions.has(_version_file(high)):
            low, high = high, 2 * high
        while (mid := (low + high) // 2) > low:
            version_exists = self._versions.has(_version_file(mid))
            low, high = (mid, high) if version_exists else (low, mid)
        if not low:
            return Snapshot()
        manifest = json.loads(self._versions.read_text(_version_file(low)))
        return Snapshot(
            **manifest | {"schema": StructType.fromJson(manifest["schema"])}
        )

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._versions.has(_version_file(1))

    def days(self, start_day: str = "") -> list[str]:
        """Return the sorted day partitions from ``start_day`` onward. `UNDATED` sorts last."""
        return sorted(day for day in self.snapshot().folders if day >= start_day)

    def days_of(self, df: DataFrame) -> list[str]:
        """Return the day partitions that ``df`` maps to. Collects only one row per day."""
        return sorted(day for (day,) in df.select(self._day(df)).distinct().collect())

    def read(
        self, days: Collection[str] | None = None, snapshot: Snapshot | None = None
    ) -> DataFrame:
        """Read the current version or the given snapshot, optionally limited to ``days``."""
        snapshot = snapshot or self.snapshot()
        if not snapshot.schema.fields:
            raise NotLoadedError(f"nothing has been loaded into {self.path}")
        selected_days = (
            snapshot.folders.keys()
            if days is None
            else snapshot.folders.keys() & set(days)
        )
        paths = [
            f"{self.path}/{name}"
            for day in sorted(selected_days)
            for name in snapshot.folders[day]
        ]
        return self.spark.read.schema(snapshot.schema).parquet(*paths)

    def read_like(
        self, df: DataFrame, days: Collection[str] | None = None
    ) -> DataFrame:
        """Read the same columns as ``df``, treating a table that does not exist yet as empty."""
        return self.read(days).select(*df.columns) if self.exists() else df.limit(0)

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read time ranges covering all timestamps in ``df``. The result may include extra rows."""
        time = F.col(self.time_column)
        by_hour = df.filter(time.isNotNull()).groupBy(
            self._day(df), period_index(time, SECONDS_PER_HOUR)
        )
        hourly_ranges = by_hour.agg(
            F.unix_micros(F.min(time)), F.unix_micros(F.max(time))
        ).collect()
        endpoints = sorted(endpoint for row in hourly_ranges for endpoint in row[2:])
        gaps = sorted(
            zip(endpoints[1::2], endpoints[2::2]), key=lambda gap: gap[0] - gap[1]
        )
        bounds = sorted(chain(endpoints[:1], *gaps[: _TIME_RANGES - 1], endpoints[-1:]))
        timestamps = (F.timestamp_micros(F.lit(bound)) for bound in bounds)
        in_range = reduce(
            or_, (time.between(*pair) for pair in batched(timestamps, 2)), F.lit(False)
        )
        return self.read({row[0] for row in hourly_ranges}).filter(in_range)

    def stage(
        self,
        df: DataFrame,
        rebalance: bool = True,
        merges: int = 0,
        then_by: Sequence[str] = (),
        file_rows: int | None = None,
    ) -> Snapshot:
        """Write staged data files, which are readable but not part of the table until `commit`.

        Rebalancing coalesces small partitions into few files and splits large ones across tasks.
        Without it there is no shuffle, and each task writes a file for each day in its input.
        ``then_by`` breaks ties on the time column, and ``file_rows`` caps the rows per file.
        """
        write_dir = f"data/{'merged-' * merges}{uuid.uuid4().hex}"
        output_df = df.withColumn(_DAY_COLUMN, self._day(df))
        if rebalance:
            output_df = output_df.hint("rebalance", _DAY_COLUMN)
        if self.time_column:
            output_df = output_df.sortWithinPartitions(
                _DAY_COLUMN, self.time_column, *then_by
            )
        write_files(
            output_df,
            f"{self.path}/{write_dir}",
            partition_by=[_DAY_COLUMN],
            file_rows=file_rows,
        )
        partition_dirs = Folder(self.spark, f"{self.path}/{write_dir}").names(
            f"{_DAY_COLUMN}=*"
        )
        self._own_folders.update(f"{write_dir}/{name}" for name in partition_dirs)
        return Snapshot(
            df.schema,
            {
                name.partition("=")[2]: [f"{write_dir}/{name}"]
                for name in partition_dirs
            },
        )

    def commit(
        self,
        staged: Snapshot | None = None,
        drop_days: Collection[str] = (),
        notes: Mapping[str, object] | None = None,
    ) -> None:
        """Atomically drop ``drop_days`` and add staged rows. New columns are null in older rows."""
        current, staged = self.snapshot(), staged or Snapshot()
        folders = {
            day: current.folders[day] for day in current.folders.keys() - set(drop_days)
        }
        for day, added in staged.folders.items():
            folders[day] = folders.get(day, []) + added
        new_fields = [
            column
            for column in staged.schema
            if column.name not in current.schema.names
        ]
        self._publish(
            current, StructType(current.schema.fields + new_fields), folders, notes
        )

    def append(self, df: DataFrame, notes: Mapping[str, object] | None = None) -> None:
        """Append rows to the table."""
        self.commit(self.stage(df), notes=notes)

    def replace_days(
        self,
        days: Collection[str],
        df: DataFrame,
        notes: Mapping[str, object] | None = None,
    ) -> None:
        """Overwrite the partitions in ``days`` with ``df``, which may be derived from them."""
        self.commit(self.stage(df), drop_days=days, notes=notes)

    def replace(
        self,
        df: DataFrame,
        notes: Mapping[str, object] | None = None,
        allow_empty: bool = False,
        rebalance: bool = True,
    ) -> int:
        """Overwrite the whole table and return its new row count.

        If the write fails or is rejected as empty, the existing data is preserved.
        """
        staged = self.stage(df, rebalance)
        if not staged.folders and not allow_empty:
            raise EmptyLoadError(f"refusing to replace {self.path} by an empty load")
        self._publish(self.snapshot(), staged.schema, staged.folders, notes)
        return self.read(snapshot=staged).count()

    def compact(self) -> None:
        """Rewrite the day partitions that appends have fragmented across multiple directories."""
        fragmented_days = [
            day for day, names in self.snapshot().folders.items() if len(names) > 1
        ]
        if fragmented_days:
            self.replace_days(fragmented_days, self.read(fragmented_days))

    def merge_piles(self) -> None:
        """Run tiered compaction on small appends, merging only directories at the same level.

        A partition's directory count and write amplification grow logarithmically with its appends.
        """
        for level in count():
            current = self.snapshot()
            level_folders = {
                day: [name for name in names if name.count("merged-") == level]
                for day, names in current.folders.items()
            }
            to_compact = {
                day: names
                for day, names in level_folders.items()
                if len(names) >= _PILE
            }
            if not to_compact:
                return
            df = self.read(snapshot=Snapshot(current.schema, to_compact))
            compacted, folders = self.stage(df, merges=level + 1).folders, dict(
                current.folders
            )
            for day, names in to_compact.items():
                folders[day] = [
                    name for name in folders[day] if name not in names
                ] + compacted[day]
            self._publish(current, current.schema, folders, None)

    def free_own_folders(self, superseded: Collection[str]) -> int:
        """Delete superseded directories written by this `Store` instance and return their count.

        Directories in the current version and those written by other runs are retained.
        """
        in_use = chain.from_iterable(self.snapshot().folders.values())
        to_delete = self._own_folders.intersection(superseded).difference(in_use)
        for name in to_delete:
            folder = Folder(self.spark, f"{self.path}/{name}")
            folder.file_system.delete(folder.path, True)
            self._own_folders.remove(name)
        return len(to_delete)

    def unused_folders(self) -> list[str]:
        """List data directories not in the current version. Expire them only while no job runs."""
        in_use = {name for names in self.snapshot().folders.values() for name in names}
        all_folders = (
            f"data/{write_dir}/{partition_dir}"
            for write_dir in Folder(self.spark, f"{self.path}/data").names()
            for partition_dir in Folder(
                self.spark, f"{self.path}/data/{write_dir}"
            ).names(f"{_DAY_COLUMN}=*")
        )
        return [f"{self.path}/{name}" for name in all_folders if name not in in_use]

    def _day(self, df: DataFrame) -> Column:
        if self.time_column is None:
            return F.lit(UNDATED)
        time = F.col(self.time_column)
        is_date = dict(df.dtypes)[self.time_column] == "date"
        return F.coalesce(
            (time if is_date else utc_day(time)).cast("string"), F.lit(UNDATED)
        )

    def _publish(
        self,
        current: Snapshot,
        schema: StructType,
        folders: Mapping[str, list[str]],
        notes: Mapping[str, object] | None,
    ) -> None:
        version = current.version + 1
        manifest = {
            "version": version,
            "schema": schema.jsonValue(),
            "folders": folders,
            "notes": {**current.notes, **(notes or {})},
        }
        self._versions.create_text(
            _version_file(version), json.dumps(manifest, sort_keys=True)
        )


def _version_file(version: int) -> str:
    return f"{version:010d}.json"


class Store:
    """A data directory containing tables, the published dataset and streaming checkpoints."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder)
        self._own_folders: dict[str, set[str]] = {}

    def table(self, name: str, time_column: str | None = None) -> StoredTable:
        """Return a table by name. ``time_column`` is only required for writers."""
        own_folders = self._own_folders.setdefault(name, set())
        return StoredTable(
            self.spark, f"{self.folder}/tables/{name}", time_column, own_folders
        )

    @property
    def telemetry(self) -> StoredTable:
        """The trusted records with their health labels."""
        return self.table("telemetry", "timestamp")

    @property
    def quarantine(self) -> StoredTable:
        """The rejected lines with their source location and rejection reason."""
        return self.table("quarantine")

    @property
    def dataset_path(self) -> str:
        """The path of the plain Parquet copy of the last full load, for use by other tools."""
        return f"{self.folder}/dataset/telemetry.parquet"

    def progress_path(self, job_name: str) -> str:
        """Return the checkpoint location of a streaming job."""
        return f"{self.folder}/progress/{job_name}"

    def register_views(self) -> list[str]:
        """Register the current version of each table as a temp view and return the view names."""
        table_dirs = Folder(self.spark, f"{self.folder}/tables").names()
        names = [name for name in table_dirs if self.table(name).exists()]
        for name in names:
            self.table(name).read().createOrReplaceTempView(name)
        return names
