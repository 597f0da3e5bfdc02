"""A versioned, date-partitioned Parquet table with atomic commits.

Spark's partition overwrite deletes and renames one folder at a time, so a concurrent read or a crash can expose
a partial write. Here each write goes to a new folder, and a small manifest then lists the folders that make up
the table::

    <table>/data/commit=<id>/by_date=2025-03-31/part-*.parquet
    <table>/versions/0000000007/manifest.json

A write that fails before its manifest is published has no effect. Untouched partitions keep their files, and
no file is ever deleted, so readers of an earlier version can always finish.

A small change to a large partition is written as a merge-on-read patch: an additional folder containing the new
rows and delete markers with the locations of the rows they replace. Readers filter out the deleted rows.
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worthline.operators.relational import union_all
from worthline.sources.files import Folder
from worthline.sources.schemas import Schema, to_ddl

log = logging.getLogger(__name__)

_MANIFEST = "manifest.json"
_UNPARTITIONED = "all"
_PLAIN, _PATCH = "commit=c", "commit=p"

# The physical location of a stored row: its file and row index.
ROW_LOCATION_SCHEMA = {"_file": "string", "_row": "bigint"}

# Once a date partition has this many folders, the next append or patch compacts the newer, smaller ones.
MAX_FOLDERS_PER_DATE = 16

# Dates have low cardinality, so using few shuffle partitions would cause skew. Adaptive execution coalesces and
# splits these into evenly sized tasks. Up to this partition count, Spark streams a task's shuffle output to disk;
# above it, Spark buffers all rows in memory or spills them.
_DATE_PARTITIONS = 200

# Maps each ISO date string to the folders holding its rows, relative to the table's data folder.
Folders = Mapping[str, Sequence[str]]

# Job progress metadata, committed atomically with the rows it describes.
Progress = Mapping[str, int | str]


class ConcurrentWriteError(RuntimeError):
    """A concurrent writer changed the same partitions. Nothing was published, so the job can be rerun."""


def redone_on_conflict(
    change: Callable[..., None], attempts: int = 10
) -> Callable[..., None]:
    """Decorate a read-modify-write function to retry it on `ConcurrentWriteError`."""

    @wraps(change)
    def wrapper(*args, **kwargs) -> None:
        for _ in range(attempts - 1):
            try:
                return change(*args, **kwargs)
            except ConcurrentWriteError as conflict:
                log.warning("%s; starting over", conflict)
        return change(*args, **kwargs)

    return wrapper


@dataclass(frozen=True)
class Version:
    """A table version, as recorded in its manifest."""

    number: int = 0
    folders: Folders = field(default_factory=dict)
    progress: Progress = field(default_factory=dict)
    schema: Schema = field(default_factory=dict)
    date_column: str | None = None

    def changed_since(self, previous: "Version") -> list[str]:
        """Return the dates whose files differ between the two versions."""
        dates = {*self.folders, *previous.folders}
        return sorted(
            date
            for date in dates
            if self.folders.get(date) != previous.folders.get(date)
        )

    def of(self, dates: Collection[str] | None) -> Folders:
        """Return the folders for the given dates, or for all dates if `dates` is None."""
        return (
            self.folders
            if dates is None
            else {date: self.folders[date] for date in dates if date in self.folders}
        )


class Table:
    """A versioned table stored in a folder. It reads as empty until its first version is published."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        date_column: str | None = "date",
        sort_by: Sequence[str] = (),
        on_publish: Callable[["Table"], None] | None = None,
        compression: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.date_column = date_column
        self.data_path = f"{path}/data"
        self._sort_by = sort_by
        self._on_publish = on_publish
        self._write_options = {"compression": compression} if compression else {}
        self._versions = Folder(spark, f"{path}/versions")

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Table":
        """Open an existing table using the schema of its latest version."""
        version = cls(spark, path, {}).current()
        if version.number == 0:
            raise FileNotFoundError(f"No table has been published at {path}")
        return cls(spark, path, version.schema, version.date_column)

    def current(self) -> Version:
        """Return the latest published version, or version 0 if the table does not exist yet.

        Version numbers are contiguous, so an exponential search avoids listing the many versions a streaming job
        creates. Falls back to a listing if the oldest version has been removed.
        """
        if not self._is_published(1):
            return self.version(max(map(int, self._versions.names()), default=0))
        upper = 2
        while self._is_published(upper):
            upper *= 2
        next_number = bisect_left(
            range(upper),
            True,
            lo=upper // 2 + 1,
            key=lambda n: not self._is_published(n),
        )
        return self.version(next_number - 1)

    def version(self, number: int) -> Version:
        """Load a version by number."""
        if number == 0:
            return Version()
        return Version(
            **json.loads(self._versions.read_text(f"{number:010d}/{_MANIFEST}"))
        )

    def read(
        self, dates: Collection[str] | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read the given date partitions at `version`. Defaults to all dates and the current version."""
        return self.read_folders((version or self.current()).of(dates))

    def read_folders(self, folders: Folders, extra: Schema | None = None) -> DataFrame:
        """Read the given folders, published or not, and apply their delete markers.

        `extra` adds the `ROW_LOCATION_SCHEMA` columns or any extra columns written with the rows.
        """
        columns = {**self.schema, **(extra or {})}
        if not (patches := _get_patch_folders(folders)):
            return self._scan(folders, columns)
        rows = self._scan(folders, {**columns, **ROW_LOCATION_SCHEMA}).join(
            self._marks(patches), list(ROW_LOCATION_SCHEMA), "left_anti"
        )
        return rows.selectExpr(*[f"`{name}`" for name in columns])

    def paths(self, folders: Folders) -> list[str]:
        """Return the full paths of the given folders."""
        return [
            f"{self.data_path}/{folder}"
            for date_folders in folders.values()
            for folder in date_folders
        ]

    def conform(self, rows: DataFrame, extra: Schema | None = None) -> DataFrame:
        """Select, order and cast columns to match the table schema plus `extra`. Missing columns become null."""
        source_columns = {name: f"`{name}`" for name in rows.columns}
        columns = {**self.schema, **(extra or {})}
        return rows.selectExpr(
            *[
                f"CAST({source_columns.get(name, 'NULL')} AS {dtype}) AS `{name}`"
                for name, dtype in columns.items()
            ]
        )

    def create(self, initial_rows: DataFrame | None = None) -> "Table":
        """Create the table if it does not exist. `initial_rows` are part of that commit, so they load only once."""
        base = self.current()
        if base.number == 0:
            # If two jobs initialize a warehouse concurrently, the slower one uses the existing table.
            with suppress(ConcurrentWriteError):
                self.publish(
                    base, {} if initial_rows is None else self.write(initial_rows)
                )
        return self

    def append(self, rows: DataFrame, progress: Progress | None = None) -> Version:
        """Append rows to the table."""
        return self.patch(self.current(), rows, None, progress)

    def patch(
        self,
        base: Version,
        inserts: DataFrame,
        deletes: DataFrame | None,
        progress: Progress | None = None,
    ) -> Version:
        """Insert and delete rows without rewriting the rest, except to compact partitions at the folder limit.

        `deletes` must have been read from `base` with the `ROW_LOCATION_SCHEMA` columns.
        """
        fragmented = {
            date: paths
            for date, paths in base.folders.items()
            if len(paths) >= MAX_FOLDERS_PER_DATE
        }
        to_compact = {
            date: self._smaller_folders(paths) for date, paths in fragmented.items()
        }
        to_rewrite = self._scan(to_compact, {**self.schema, **ROW_LOCATION_SCHEMA})
        if deletes is None and not _get_patch_folders(to_compact):
            written = self.write(union_all([self.conform(inserts), to_rewrite]))
        else:
            markers = self._marks(_get_patch_folders(to_compact))
            markers = (
                markers
                if deletes is None
                else markers.union(deletes.select(*markers.columns))
            )
            live_rows = self.conform(
                to_rewrite.join(markers, list(ROW_LOCATION_SCHEMA), "left_anti")
            )
            rows = union_all(
                [
                    self.conform(inserts),
                    live_rows,
                    markers.join(to_rewrite, list(ROW_LOCATION_SCHEMA), "left_anti"),
                ]
            )
            written = self.write(rows, extra=ROW_LOCATION_SCHEMA)
        retained = {
            **base.folders,
            **{
                date: fragmented[date][: -len(paths)]
                for date, paths in to_compact.items()
            },
        }
        changes = {
            date: [*retained.get(date, []), *written.get(date, [])]
            for date in {*to_compact, *written}
        }
        return self.publish(base, changes, progress)

    @redone_on_conflict
    def fold_patches(self) -> None:
        """Compact the partitions that have patches so they can be read as plain Parquet."""
        base = self.current()
        if dates := list(_get_patch_folders(base.folders)):
            self.replace(self.read(dates, base), dates, base)

    def replace(
        self,
        rows: DataFrame,
        dates: Collection[str] | None = None,
        base: Version | None = None,
        progress: Progress | None = None,
    ) -> Version:
        """Overwrite the given date partitions with `rows`. Overwrites the whole table by default.

        If the rows were derived from the table itself, `base` is the version they were read from.
        """
        base = base or self.current()
        written = self.write(rows, rebalance=self.date_column is not None)
        if dates is not None and (
            unexpected_dates := sorted(set(written) - set(dates))
        ):
            raise ValueError(
                f"Rows for {unexpected_dates} lie outside the dates being replaced in {self.path}"
            )
        cleared_partitions = {
            date: [] for date in (base.folders if dates is None else dates)
        }
        return self.publish(base, {**cleared_partitions, **written}, progress)

    def rebalanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows into similarly sized shuffle partitions, each containing few dates."""
        hint_args = [_DATE_PARTITIONS, self.date_column] if self.date_column else []
        return rows.hint("rebalance", *hint_args)

    def write(
        self, rows: DataFrame, rebalance: bool = True, extra: Schema | None = None
    ) -> Folders:
        """Write rows to a new commit folder, which is invisible to readers until published.

        Rebalancing coalesces a small date partition into one file and splits a large one across tasks. Disable it
        if the rows already have the desired partitioning. Readers omit `extra` columns by default.
        """
        commit = (_PATCH if extra is ROW_LOCATION_SCHEMA else _PLAIN) + uuid.uuid4().hex
        rows = self.conform(rows, extra)
        partition_by = [f"by_{self.date_column}"] if self.date_column else []
        if rebalance:
            rows = self.rebalanced(rows)
        if partition_by:
            # Partition by a copy of the date column so the original keeps its position in the data files.
            rows = rows.withColumn(*partition_by, rows[self.date_column])
        if self._sort_by:
            rows = rows.sortWithinPartitions(*partition_by, *self._sort_by)
        rows.write.options(**self._write_options).partitionBy(*partition_by).parquet(
            f"{self.data_path}/{commit}"
        )
        if not partition_by:
            return {_UNPARTITIONED: [commit]}
        folder_names = Folder(self.spark, self.data_path).names(commit)
        return {name.partition("=")[2]: [f"{commit}/{name}"] for name in folder_names}

    def publish(
        self, base: Version, changes: Folders, progress: Progress | None = None
    ) -> Version:
        """Commit new folders for the changed dates, failing if another writer changed those dates since `base`."""
        latest = self.current()
        while True:
            if conflicting_dates := sorted(
                set(changes) & set(latest.changed_since(base))
            ):
                raise ConcurrentWriteError(
                    f"Another writer changed {conflicting_dates} in {self.path}"
                )
            folders = {
                date: paths
                for date, paths in sorted({**latest.folders, **changes}.items())
                if paths
            }
            merged_progress = {**latest.progress, **(progress or {})}
            version = Version(
                latest.number + 1,
                folders,
                merged_progress,
                self.schema,
                self.date_column,
            )
            if self._versions.claim(
                f"{version.number:010d}", _MANIFEST, json.dumps(asdict(version))
            ):
                break
            latest = self.version(version.number)
        if self._on_publish:
            self._on_publish(self)
        return version

    def retired_folders(self, retained_versions: int = 1) -> list[str]:
        """List folders referenced only before the last `retained_versions` versions, for a retention job to delete."""
        latest_number = self.current().number
        oldest_retained = max(latest_number - max(retained_versions, 1) + 1, 0)

        def get_folders(number: int) -> set[str]:
            return {
                folder
                for date_folders in self.version(number).folders.values()
                for folder in date_folders
            }

        expired = set().union(*map(get_folders, range(oldest_retained))) - get_folders(
            oldest_retained
        )
        return sorted(f"{self.data_path}/{folder}" for folder in expired)

    def _is_published(self, number: int) -> bool:
        return self._versions.has(f"{number:010d}")

    def _files(self, folders: Folders, columns: Schema) -> DataFrame:
        """Read `columns` from the folders' files, taking the date from the folder name to enable partition pruning."""
        stored_names = {
            name: f"by_{name}" if name == self.date_column else name for name in columns
        }
        reader = self.spark.read.schema(
            to_ddl(dict(zip(stored_names.values(), columns.values(), strict=True)))
        )
        df = reader.option("basePath", self.data_path).parquet(*self.paths(folders))
        return df.selectExpr(
            *[
                f"`{stored_name}` AS `{name}`"
                for name, stored_name in stored_names.items()
            ]
        )

    def _scan(self, folders: Folders, columns: Schema) -> DataFrame:
        """Scan the folders, including deleted rows. On disk, only delete markers have non-null location columns."""
        if not self.paths(folders):
            return empty_frame(self.spark, columns)
        df = self._files(folders, columns)
        if not ROW_LOCATION_SCHEMA.keys() <= columns.keys():
            return df
        location_sql = {
            "_file": "substring_index(_metadata.file_path, '/commit=', -1)",
            "_row": "_metadata.row_index",
        }
        return df.filter("_row IS NULL").withColumns(
            {name: F.expr(sql) for name, sql in location_sql.items()}
        )

    def _marks(self, patches: Folders) -> DataFrame:
        columns = {
            name: dtype
            for name, dtype in self.schema.items()
            if name == self.date_column
        } | ROW_LOCATION_SCHEMA
        return (
            self._files(patches, columns).filter("_row IS NOT NULL")
            if patches
            else empty_frame(self.spark, columns)
        )

    def _smaller_folders(self, date_folders: Sequence[str]) -> Sequence[str]:
        """Select folders to compact, starting at the first that is no larger than all later ones combined.

        This limits write amplification, as each row is rarely rewritten.
        """
        sizes = [
            Folder(self.spark, self.data_path).size(folder) for folder in date_folders
        ]
        return date_folders[
            next(
                (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])), -2
            ) :
        ]


def _get_patch_folders(folders: Folders) -> Folders:
    patches = {
        date: [path for path in paths if path.startswith(_PATCH)]
        for date, paths in folders.items()
    }
    return {date: paths for date, paths in patches.items() if paths}


def empty_frame(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the given schema, in a form the optimizer recognizes as empty."""
    columns = ", ".join(
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items()
    )
    return spark.sql(f"SELECT {columns} WHERE false")


def collect_distinct_dates(rows: DataFrame, column: str = "date") -> list[str]:
    """Collect a column's distinct dates as sorted ISO strings. Raises on nulls, as every row needs a partition."""
    dates = [row[0] for row in rows.select(column).distinct().collect()]
    if None in dates:
        raise ValueError(f"Every row needs a {column}")
    return sorted(map(str, dates))
