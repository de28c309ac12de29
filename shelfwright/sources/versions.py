"""Versioned tables in which each write adds a folder and nothing is deleted or overwritten."""

import re
from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwright.sources import folders

# UTF-8 is the default. Setting it explicitly would make Spark reformat numbers read as strings.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "mode": "FAILFAST",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]",
}

_VERSION_KEY = "table_version"
_FULL, _ADDED, _PATCH = "full", "added", "patch"
# Groups: version folder, table folder, version kind, and first path segment inside the version.
_VERSION_FILE_RE = re.compile(rf"(?s)((.*/|){_VERSION_KEY}=[0-9]+-(\w+)/)([^/]*)")


def find_stale_files(paths: Collection[str]) -> set[str]:
    """Return the files in a folder listing that belong to uncommitted or superseded versions."""
    uncommitted = set()
    committed = []
    replaced_by = {}
    for match in filter(None, map(_VERSION_FILE_RE.match, sorted(paths))):
        version, table, kind, partition = match.groups()
        if f"{version}_SUCCESS" not in paths:
            uncommitted.add(match.string)
            continue
        committed.append((match.string, version, [(table, None), (table, partition)]))
        if kind != _ADDED:
            replaced_by[table, partition if kind == _PATCH else None] = version
    return uncommitted | {
        path
        for path, version, scopes in committed
        if any(replaced_by.get(scope, "") > version for scope in scopes)
    }


def is_uncommitted(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is at or under a version folder with no ``_SUCCESS`` marker."""
    match = _VERSION_FILE_RE.match(f"{path}/")
    return bool(match) and not folders.exists(spark, f"{match[1]}_SUCCESS")


@dataclass(frozen=True, eq=False)
class Partitioning:
    """A Hive-style ``<name>=<value>`` partition spec, where ``value`` is computed from each row.

    With ``gather``, rows are rebalanced so a small partition gets one file and a large one is
    split across tasks. A table with only a few large partitions can disable it to avoid a shuffle.
    """

    name: str
    value: Column
    gather: bool = True


@dataclass(frozen=True, eq=False)
class VersionedTable:
    """A table that stores each write in a new ``table_version=<number>-<kind>`` folder.

    A version is committed once Spark writes its ``_SUCCESS`` marker, so a partial write has no
    effect and a job can safely replace the table it is reading. Assumes a single writer at a time.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partitioning: Partitioning | None = None
    file_format: str = "parquet"

    def __post_init__(self) -> None:
        for name in (_VERSION_KEY, self.partitioning and self.partitioning.name):
            if name in self.schema.names:
                raise ValueError(
                    f"the column {name} would be hidden by the folders of that name"
                )

    def replace(self, rows: DataFrame) -> str:
        """Replace the table's contents with ``rows`` and return the new version."""
        return self._write(rows, _FULL)

    def append(self, rows: DataFrame) -> str:
        """Append ``rows`` to the table and return the new version."""
        return self._write(rows, _ADDED)

    def replace_partitions(self, rows: DataFrame) -> str:
        """Replace only the partitions present in ``rows``, like a dynamic partition overwrite."""
        if self.partitioning is None:
            raise ValueError(f"the table at {self.path} has no partitions")
        # Validate the layout: listing raises if the existing data is partitioned differently.
        self.partitions()
        return self._write(rows, _PATCH)

    def read(self, partitions: Iterable[Column | str] | None = None) -> DataFrame:
        """Read the table or only the given partitions. Returns no rows before the first write."""
        df = self.read_with_folders()
        if partitions is not None:
            df = df.filter(F.col(self.partitioning.name).isin(list(partitions)))
        return df.select(*self.schema.names)

    def read_with_folders(self) -> DataFrame:
        """Read the table including its partition column, so joins can prune partitions."""
        versions = self.versions()
        if any(version.endswith(_PATCH) for version in versions):
            return self._load(
                [path for paths in self.partitions(versions).values() for path in paths]
            )
        return self._load([f"{self.path}/{version}" for version in versions])

    def read_version(self, version: str) -> DataFrame:
        """Read only the rows written in ``version``."""
        return self._load([f"{self.path}/{version}"]).select(*self.schema.names)

    def versions(self) -> list[str]:
        """Return the committed versions that make up the current snapshot, oldest first."""
        active_versions = []
        for version in reversed(self._all_versions()):
            if folders.exists(self.spark, f"{self.path}/{version}/_SUCCESS"):
                active_versions.insert(0, version)
                if version.endswith(_FULL):
                    break
        return active_versions

    def has_increments(self) -> bool:
        """Return whether any incremental writes were committed since the last full replace."""
        return any(not version.endswith(_FULL) for version in self.versions())

    def partitions(self, versions: list[str] | None = None) -> dict[str, list[str]]:
        """Map each partition value to its folders in the current snapshot or the given versions."""
        paths_by_partition = {}
        for version in self.versions() if versions is None else versions:
            for child in self._subfolders(
                f"{self.path}/{version}", self.partitioning.name
            ):
                value = child.partition("=")[2]
                retained_paths = (
                    paths_by_partition.get(value, [])
                    if version.endswith(_ADDED)
                    else []
                )
                paths_by_partition[value] = [
                    *retained_paths,
                    f"{self.path}/{version}/{child}",
                ]
        return paths_by_partition

    def unused_paths(self) -> list[str]:
        """Return superseded and uncommitted version paths, which can be deleted between writes."""
        active_versions = set(self.versions())
        return [
            f"{self.path}/{name}"
            for name in self._all_versions()
            if name not in active_versions
        ]

    def _all_versions(self) -> list[str]:
        return self._subfolders(self.path, _VERSION_KEY)

    def _subfolders(self, path: str, key: str) -> list[str]:
        """List the ``<key>=...`` subfolders. Raise on other data, which would never be read."""
        names = folders.children(self.spark, path)
        for name in names:
            if not name.startswith((f"{key}=", "_", ".")):
                raise ValueError(
                    f"{path} should hold only folders {key}=..., but has {name}"
                )
        return [name for name in names if name.startswith(f"{key}=")]

    def _write(self, rows: DataFrame, kind: str) -> str:
        version_numbers = [
            int(re.search("[0-9]+", name)[0]) for name in self._all_versions()
        ]
        version = f"{_VERSION_KEY}={max(version_numbers, default=0) + 1:09d}-{kind}"
        partition_columns = [self.partitioning.name] if self.partitioning else []
        partition_exprs = (
            self.partitioning.value.alias(name) for name in partition_columns
        )
        rows = rows.select(*self.schema.names, *partition_exprs)
        if self.partitioning and self.partitioning.gather:
            rows = rows.hint("rebalance", self.partitioning.name)
        (
            rows.write.options(**self._options())
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .save(
                f"{self.path}/{version}",
                self.file_format,
                partitionBy=partition_columns,
            )
        )
        return version

    def _load(self, paths: list[str]) -> DataFrame:
        read_schema = StructType(list(self.schema))
        if self.partitioning:
            read_schema.add(self.partitioning.name, "string")
        if not paths:
            null_columns = (
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in read_schema
            )
            return self.spark.range(0).select(*null_columns).limit(0)
        df = self.spark.read.load(
            paths, self.file_format, read_schema, basePath=self.path, **self._options()
        )
        return df.select(*read_schema.names)

    def _options(self) -> dict[str, str]:
        return JSON_OPTIONS if self.file_format == "json" else {}
