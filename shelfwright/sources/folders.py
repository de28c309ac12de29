"""Folder operations that use the Hadoop FileSystem API, so they work wherever Spark can write."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_temp_folders: set[str] = set()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, or raise ``FileNotFoundError`` if it is missing."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        raise FileNotFoundError(f"no file or folder at {path}")
    return filesystem.makeQualified(hadoop_path).toString()


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return []
    # Fetch all names at once: a JVM round trip per entry would dominate runtime for large folders.
    statuses = filesystem.listStatus(hadoop_path)
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return sorted(
        child.rpartition("/")[2] for child in joined_paths.split("\0") if child
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    filesystem, destination = _resolve_hadoop_path(spark, target)
    filesystem.mkdirs(destination.getParent())
    if filesystem.exists(destination) or not filesystem.rename(
        _resolve_hadoop_path(spark, source)[1], destination
    ):
        raise OSError(f"could not move {source} to {target}")


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and return its fully qualified path."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    return filesystem.makeQualified(hadoop_path).toString()


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder in ``parent`` that is deleted when the application exits."""
    path = create_folder(spark, f"{parent}/shelfwright-{uuid.uuid4().hex}")
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.deleteOnExit(hadoop_path)
    _temp_folders.add(path)
    return path


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a direct subfolder of a folder created by ``create_temp_folder`` in this run."""
    if path.rpartition("/")[0] not in _temp_folders:
        raise ValueError(f"{path} is not scratch space of this run")
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.delete(hadoop_path, True)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
