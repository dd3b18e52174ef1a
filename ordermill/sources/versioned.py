"""Atomic writes to file-based tables.

Spark's overwrite mode deletes the old files before the new ones exist, so a failed job loses the
table and no job can overwrite a table it is reading. Here Spark always writes to a new directory,
and the write is committed by creating a small version file that references that directory::

    <table>/data/<random>/part=2024-06-01/*.parquet
    <table>/versions/0000000007.json

Data files are immutable and are deleted only by a ``RetentionPolicy``, so a reader keeps a
consistent snapshot of the version it opened. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.session import shuffle_partitions
from ordermill.sources.files import Location, ScratchFolder
from ordermill.sources.retention import RetentionPolicy

VersionMetadata = Mapping[str, Any]

# The partition name Spark uses for null partition values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_PARTITION_COLUMN = "part"
_RESERVED_FOLDERS = {"data", "versions", "companions"}

# Enough shuffle partitions that large table partitions rarely collide. Spark coalesces small ones.
_MIN_REBALANCE_SLOTS = 128


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimiser can prune from any join or union."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(1).select(*null_columns).where(F.lit(False))


class StaleVersionError(RuntimeError):
    """Another writer committed to the table after this one opened it."""


@dataclass(frozen=True)
class Version:
    """A snapshot of a table.

    ``folders`` maps each data directory to its partition value, or to None if it is unpartitioned.
    ``notes`` holds job metadata, such as progress markers, committed atomically with the data.
    """

    number: int
    schema: dict[str, Any] | None
    folders: dict[str, str | None]
    notes: dict[str, Any]


class VersionedTable:
    """A table snapshot taken when opened, plus any commits made through this instance.

    If given, ``schema`` is enforced and a missing table reads as empty; otherwise the schema comes
    from the data. ``partition`` is an expression that yields a date, number or simple string.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partition: Column | None = None,
        retention: RetentionPolicy | None = None,
        file_format: str = "parquet",
        options: Mapping[str, Any] | None = None,
    ):
        self.spark = spark
        self._root = Location(spark, path)
        self._schema = schema
        self._partition = partition
        self._retention = retention
        self._format = file_format
        self._options = dict(options or {})
        self.version = self._newest_version()

    @property
    def exists(self) -> bool:
        return self.version.number > 0

    @property
    def is_laid_out(self) -> bool:
        """Whether the table is non-empty and all of its data is in partition directories."""
        return bool(self.version.folders) and None not in self.version.folders.values()

    @property
    def notes(self) -> VersionMetadata:
        return self.version.notes

    @property
    def schema(self) -> StructType:
        if self._schema is None and not self.exists:
            raise FileNotFoundError(f"there is no table at {self._root}")
        return self._schema or StructType.fromJson(self.version.schema)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table or the given partitions, using partition pruning where possible."""
        folders = self.version.folders
        if partitions is None:
            return self._scan(list(folders))
        if None in folders.values():
            return self.read().where(self._partition_name().isin(list(partitions)))
        return self._scan(
            [folder for folder, part in folders.items() if part in partitions]
        )

    def files(self) -> list[Location]:
        """List the table's data files. Not supported for data registered with ``adopt``."""
        folders = (Location(self.spark, folder) for folder in self.version.folders)
        return [file for folder in folders for file in folder.children()]

    def companion(self, name: str) -> str:
        """Return the path of a derived table stored under this table's root."""
        self.require_own_folder()
        return f"{self._root}/companions/{name}"

    def new_folder(self) -> ScratchFolder:
        """Allocate a new data directory. Recording its path in ``notes`` protects it from cleanup."""
        self.require_own_folder()
        folder = ScratchFolder(self.spark, f"{self._root}/data", prefix="")
        if self._retention:
            self._retention.track(folder)
        return folder

    def holds_other_data(self) -> bool:
        """Return whether the path has unversioned files that creating a table there would hide."""
        return not self.exists and not _RESERVED_FOLDERS.issuperset(self._root.names())

    def require_own_folder(self) -> None:
        if self.holds_other_data():
            raise ValueError(
                f"{self._root} holds data that a new table there would hide; "
                "adopt it first (adopt-orders), or choose another folder"
            )

    def adopt(self, path: str) -> VersionedTable:
        """Create the table, if it doesn't exist, by registering existing files in place.

        The files must match the declared schema, and may be in the table's root directory.
        """
        if self.exists:
            return self
        source = Location(self.spark, path)
        if not source.exists():
            raise FileNotFoundError(f"there is nothing to adopt at {source}")
        if str(source) == str(self._root) and not source.is_file():
            paths = [
                f"{source}/{name}"
                for name in source.names()
                if name not in _RESERVED_FOLDERS
            ]
        else:
            self.require_own_folder()
            paths = [str(source)]
        return self.commit(self._successor(self._schema, dict.fromkeys(paths), {}))

    def replace(
        self,
        df: DataFrame,
        notes: VersionMetadata | None = None,
        rebalance: bool = True,
    ) -> VersionedTable:
        """Overwrite the table with ``df``, discarding the previous version's ``notes``.

        ``rebalance`` shuffles by partition first, splitting large partitions and coalescing small
        ones. Without it, each task writes a file to every partition it has rows for.
        """
        return self.commit(self._stage(df, {}, notes or {}, rebalance))

    def append(
        self, df: DataFrame, notes: VersionMetadata | None = None
    ) -> VersionedTable:
        """Append ``df`` without rewriting existing files."""
        self._require_all_columns()
        return self.commit(
            self._stage(df, self.version.folders, {**self.notes, **(notes or {})})
        )

    def rewrite(
        self,
        affected_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        notes: VersionMetadata | None = None,
    ) -> VersionedTable:
        """Rewrite the affected partitions with ``stage_rewrite`` and commit the result."""
        return self.commit(self.stage_rewrite(affected_df, transform, notes))

    def stage_rewrite(
        self,
        affected_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        notes: VersionMetadata | None = None,
    ) -> Version:
        """Apply ``transform`` to the partitions that ``affected_df`` touches and stage the result.

        ``affected_df`` must cover every row that is inserted, updated or deleted. Other partitions
        keep their files, but data registered with ``adopt`` is fully rewritten the first time.
        Changes are not visible to readers until the returned version is committed.
        """
        self._require_all_columns()
        folders = self.version.folders
        notes = {**self.notes, **(notes or {})}
        if not self.is_laid_out:
            return self._stage(transform(self.read()), {}, notes)
        # Collects only one row per partition, regardless of how many rows are affected.
        partitions = {
            part
            for (part,) in affected_df.select(self._partition_name())
            .distinct()
            .collect()
        }
        retained_folders = {
            folder: part for folder, part in folders.items() if part not in partitions
        }
        return self._stage(transform(self.read(partitions)), retained_folders, notes)

    def stage_layout(
        self,
        source_df: DataFrame,
        is_deferred: Column,
        transform: Callable[[DataFrame], DataFrame],
        notes: VersionMetadata | None = None,
    ) -> Version:
        """Partition adopted data in one pass, then transform the deferred rows and stage the result.

        ``source_df`` must contain all of the table's rows, plus any columns ``is_deferred`` needs.
        Deferred rows are staged in the null partition, so ``transform`` also receives rows with a
        null partition value. It can read its input repeatedly without rescanning the source files.
        """
        if self._partition is None or not self.version.folders:
            return self.stage_rewrite(source_df, transform, notes)
        self._require_all_columns()
        partition = F.when(is_deferred, None).otherwise(self._partition)
        df = source_df.select(*self.schema.names, partition.alias(_PARTITION_COLUMN))
        target = self.new_folder()
        num_partitions = max(shuffle_partitions(self.spark), _MIN_REBALANCE_SLOTS)
        writer = df.hint(
            "rebalance", num_partitions, _PARTITION_COLUMN
        ).write.partitionBy(_PARTITION_COLUMN)
        writer.options(**self._options).save(str(target), self._format)
        new_folders = self._folders_in(target)
        retained_folders = {
            folder: part
            for folder, part in new_folders.items()
            if part != NULL_PARTITION
        }
        deferred_df = self._scan(
            [folder for folder in new_folders if folder not in retained_folders]
        )
        version = self._stage(
            transform(deferred_df), retained_folders, {**self.notes, **(notes or {})}
        )
        target.remove(
            f"{_PARTITION_COLUMN}={NULL_PARTITION}" if retained_folders else ""
        )
        return version

    def commit(self, version: Version) -> VersionedTable:
        """Commit a staged version, making it visible to new readers."""
        try:
            self._version_file(version.number).create_text(
                json.dumps(asdict(version), indent=1)
            )
        except FileExistsError as error:
            raise StaleVersionError(
                f"{self._root} changed since it was opened"
            ) from error
        self.version = version
        if self._retention:
            self._retention.after_commit(self._used_folders())
        return self

    def unused_folders(self) -> list[str]:
        """List the data directories this version doesn't reference, for retention cleanup."""
        used_folders = self._used_folders()
        candidates = (
            folder
            for folder in (self._root / "data").children()
            if str(folder) not in used_folders
        )
        partition_paths = (
            path for folder in candidates for path in self._folders_in(folder)
        )
        return [path for path in partition_paths if path not in used_folders]

    def _used_folders(self) -> set[str]:
        return {*self.version.folders, *map(str, self.notes.values())}

    def _require_all_columns(self) -> None:
        if self._schema is None or not self.exists:
            return
        if missing_columns := set(StructType.fromJson(self.version.schema).names) - set(
            self._schema.names
        ):
            raise ValueError(
                f"this write would drop {', '.join(sorted(missing_columns))} from {self._root}"
            )

    def _version_file(self, number: int) -> Location:
        return self._root / f"versions/{number:010d}.json"

    def _newest_version(self) -> Version:
        """Load the latest version. Numbers are contiguous, so binary search avoids a file listing."""

        def is_missing(number: int) -> bool:
            return not self._version_file(number).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest_number = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        if latest_number == 0:
            return Version(0, None, {}, {})
        return Version(**json.loads(self._version_file(latest_number).read_text()))

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.load(folders, self._format, self.schema, **self._options)

    def _stage(
        self,
        df: DataFrame,
        retained_folders: Mapping[str, str | None],
        notes: VersionMetadata,
        rebalance: bool = True,
    ) -> Version:
        if self._schema is not None:
            df = df.select(
                *(F.col(field.name).cast(field.dataType) for field in self._schema)
            )
        target = self.new_folder()
        self._writer(df, rebalance).options(**self._options).save(
            str(target), self._format
        )
        return self._successor(
            df.schema, {**retained_folders, **self._folders_in(target)}, notes
        )

    def _writer(self, df: DataFrame, rebalance: bool) -> DataFrameWriter:
        if self._partition is None:
            return df.write
        df = df.withColumn(_PARTITION_COLUMN, self._partition)
        if rebalance:
            num_partitions = max(shuffle_partitions(self.spark), _MIN_REBALANCE_SLOTS)
            df = df.hint("rebalance", num_partitions, _PARTITION_COLUMN)
        return df.write.partitionBy(_PARTITION_COLUMN)

    def _partition_name(self) -> Column:
        return F.coalesce(self._partition.cast("string"), F.lit(NULL_PARTITION))

    def _folders_in(self, target: Location) -> dict[str, str | None]:
        names = target.names()
        if self._partition is None or not all(
            name.startswith(f"{_PARTITION_COLUMN}=") for name in names
        ):
            return {str(target): None}
        return {
            f"{target}/{name}": name.removeprefix(f"{_PARTITION_COLUMN}=")
            for name in names
        }

    def _successor(
        self, schema: StructType, folders: dict[str, str | None], notes: VersionMetadata
    ) -> Version:
        return Version(
            self.version.number + 1, schema.jsonValue(), folders, dict(notes)
        )


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the latest version of the table at ``path``, falling back to plain Parquet files."""
    table = VersionedTable(spark, path, schema)
    return (
        table.read() if table.exists else spark.read.schema(schema).parquet(str(path))
    )
