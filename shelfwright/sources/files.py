"""Read and write staged files, whose names derive from slugs and may start with ``_`` or ``.``."""

import copy
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from posixpath import dirname

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from shelfwright.session import scratch_path
from shelfwright.sources import folders, versions

# Paths that Spark's file sources silently skip.
_HIDDEN_PATH_RE = re.compile(r"(^|/)(\.|_[^/=]*(/|\Z))")
# Spark and Hadoop metadata paths, and files that are still being written.
_METADATA_PATH_RE = re.compile(
    r"(^|/)(_temporary/|_spark_metadata/|(_SUCCESS|(_common)?_metadata|\.[^/]*\.crc)\Z)"
    r"|\.(_COPYING_|tmp)\Z"
)
# Paths inside a table version, whose files are visible before the version is committed.
_VERSIONED_PATH_RE = re.compile("(^|/)table_version=")
# Path segments that cannot be mistaken for a parent folder, metadata or a compressed file.
_SAFE_SEGMENT_RE = re.compile(r"[^._][^.]*|.*\.json")


class StagedFiles:
    """A single file or a recursive folder listing, with file ``sizes``. The path must exist.

    Excludes metadata, ``.tmp`` files, and uncommitted or superseded files of versioned tables.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = folders.require_path(spark, path)
        if versions.is_uncommitted(spark, self._path):
            raise FileNotFoundError(f"{path} belongs to a write that never finished")
        filesystem, location = _resolve_filesystem(self._path)
        root_info = filesystem.get_file_info(location)
        self.is_single = root_info.is_file
        if root_info.is_file:
            self._folder = self._path.rpartition("/")[0]
            self.sizes = {root_info.base_name: root_info.size}
            self._is_all = True
            return
        file_infos = filesystem.get_file_info(fs.FileSelector(location, recursive=True))
        sizes = {
            info.path[len(location) + 1 :]: info.size
            for info in file_infos
            if info.is_file
        }
        ignored = versions.find_stale_files(sizes).union(
            filter(_METADATA_PATH_RE.search, sizes)
        )
        self._folder = self._path
        self._is_all = all(map(_HIDDEN_PATH_RE.search, ignored))
        self.sizes = {name: size for name, size in sizes.items() if name not in ignored}

    def only(self, names: Iterable[str]) -> "StagedFiles":
        """Return a copy restricted to the given file names."""
        subset = copy.copy(self)
        subset.sizes = {name: self.sizes[name] for name in names}
        subset._is_all = self._is_all and len(subset.sizes) == len(self.sizes)
        return subset

    def paths(self) -> DataFrame:
        """Return the folder-relative ``file_path`` of every file, including empty files."""
        return self._as_frame(list(self.sizes))

    def load(self, reader: DataFrameReader) -> DataFrame:
        """Load the files with ``reader`` and add a ``file_path`` column.

        Spark cannot read hidden files, so executors first copy them to non-hidden names.
        """
        reader = reader.option("recursiveFileLookup", "true")
        visible_paths = (
            f"{self._folder}/{name}"
            for name in self.sizes
            if not _HIDDEN_PATH_RE.search(name)
        )
        input_paths = [self._path] if self._is_all else visible_paths
        visible_df = _with_file_path(
            reader.load([_escape_glob(path) for path in input_paths]), self._folder
        )
        hidden_names = [
            name
            for name, size in self.sizes.items()
            if size and _HIDDEN_PATH_RE.search(name)
        ]
        if not hidden_names:
            return visible_df
        scratch_folder = scratch_path(self._spark, "hidden-files")
        self._copy(hidden_names, scratch_folder)
        hidden_df = _with_file_path(reader.load(scratch_folder), scratch_folder)
        original_path = F.regexp_replace("file_path", "(^|/)-", "$1")
        return visible_df.unionByName(hidden_df.withColumn("file_path", original_path))

    def copy_unstreamable(self, folder: str) -> None:
        """Copy hidden and versioned files, which streaming skips, into ``folder`` once each."""
        copied_files = StagedFiles(self._spark, folder)
        pending_names = [
            name
            for name, size in self.sizes.items()
            if size
            and (_HIDDEN_PATH_RE.search(name) or _VERSIONED_PATH_RE.search(name))
            if _visible_name(name) not in copied_files.sizes
        ]
        if pending_names:
            self._copy(pending_names, copied_files._path)

    def _copy(self, names: list[str], target_folder: str) -> None:
        """Copy files to non-hidden names on the executors. Each copy appears atomically."""
        folder = self._folder

        def copy_file(name: str) -> None:
            source_filesystem, source = _resolve_filesystem(f"{folder}/{name}")
            target = f"{target_folder}/{_visible_name(name)}"
            temp_path = f"{dirname(target)}/.{uuid.uuid4().hex}.tmp"
            with source_filesystem.open_input_stream(
                source, compression=None
            ) as input_stream:
                with _open_output_stream(temp_path) as output_stream:
                    while chunk := input_stream.read(1 << 23):
                        output_stream.write(chunk)
            filesystem, location = _resolve_filesystem(target)
            filesystem.move(_resolve_filesystem(temp_path)[1], location)

        _for_each_row(self._as_frame(names), copy_file)

    def _as_frame(self, names: list[str]) -> DataFrame:
        return self._spark.createDataFrame(
            pa.table({"file_path": pa.array(names, pa.string())})
        )


def filter_streamable_files(df: DataFrame, folder: str) -> DataFrame:
    """Drop rows from metadata, in-progress or versioned files in the fully qualified ``folder``."""
    exclude_pattern = f"{_METADATA_PATH_RE.pattern}|{_VERSIONED_PATH_RE.pattern}"
    return df.filter(~_relative_path(folder).rlike(exclude_pattern))


def unpack_files(archive_df: DataFrame, folder: str) -> None:
    """Write each row's ``file_text`` to its ``file_path`` under ``folder``, which must not exist.

    Paths that would be misread or resolve outside the folder are escaped. Use ``unescape_path``
    to restore them.
    """
    spark = archive_df.sparkSession
    if folders.exists(spark, folder):
        raise FileExistsError(f"{folder} already exists")
    root = folders.create_folder(spark, folder)

    def write_file(path: str, text: str) -> None:
        escaped = "/".join(map(_escape_segment, path.split("/")))
        with _open_output_stream(f"{root}/{escaped}") as output_stream:
            output_stream.write(text.encode())

    _for_each_row(archive_df.select("file_path", "file_text"), write_file)


def unescape_path(path: Column | str) -> Column:
    """Decode a percent-encoded path, dropping the trailing ``%`` marker from any segment."""
    escaped = F.replace(
        F.regexp_replace(path, "%(?![^/])", ""), F.lit("+"), F.lit("%2B")
    )
    return F.coalesce(F.when(F.contains(path, F.lit("%")), F.url_decode(escaped)), path)


def _escape_segment(segment: str) -> str:
    escaped = re.sub(r"[%:\x00]", lambda match: f"%{ord(match[0]):02X}", segment)
    return escaped if _SAFE_SEGMENT_RE.fullmatch(segment) else f"{escaped}%"


def _visible_name(name: str) -> str:
    return f"-{name.replace('/', '/-')}"


def _escape_glob(path: str) -> str:
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def _relative_path(folder: str) -> Column:
    depth = len(re.findall("[^/]+", folder))
    return F.regexp_replace("_metadata.file_path", f"^(?:[^/]++/++){{{depth}}}", "")


def _with_file_path(df: DataFrame, folder: str) -> DataFrame:
    return df.select(unescape_path(_relative_path(folder)).alias("file_path"), "*")


def _for_each_row(df: DataFrame, func: Callable[..., None]) -> None:
    """Call ``func`` with each row's values on the executors. Task retries repeat the calls."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                func(*row.values())
        yield from ()

    df.mapInArrow(process_batches, "done boolean").write.format("noop").mode(
        "append"
    ).save()


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow filesystem and path, for use off the JVM."""
    scheme, authority, location = re.fullmatch(
        r"(?s)([^:]+):(//[^/]*)?(.*)", path
    ).groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), location
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{authority}/"
    )
    return filesystem, root.rstrip("/") + location


def _open_output_stream(path: str) -> pa.NativeFile:
    filesystem, location = _resolve_filesystem(path)
    filesystem.create_dir(dirname(location))
    return filesystem.open_output_stream(location, compression=None)
