"""Spark session configuration and scratch storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from shelfwright.sources import folders

DEFAULTS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Pages and listings compress about 10x, so even a few megabytes on disk need several tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.files.openCostInBytes": "512k",
    # Tag sets are small, so a task can hold many more of them than the default of 128.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "65536",
    # A Python worker holds several representations of each text batch in memory at once.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
# On a single machine, partition discovery gains nothing from running one task per folder.
LOCAL_DEFAULTS = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "8"}

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_roots: dict[tuple[str, str | None], str] = {}
_scratch_tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = (
        SparkSession.builder.appName("shelfwright")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=settings or {})
    )
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply any ``DEFAULTS`` that are not already set. They affect performance, not results."""
    for key, value in (
        DEFAULTS | LOCAL_DEFAULTS if is_local(spark) else DEFAULTS
    ).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def scratch_path(spark: SparkSession, name: str) -> str:
    """Name an unused path in the shared folder ``spark.checkpoint.dir``.

    Whatever is written there lasts until the application ends. Only a local session may leave the
    setting out; it then gets a temporary folder.
    """
    shared = _shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared)
    if cache_key not in _scratch_roots:
        _scratch_roots[cache_key] = _make_scratch_root(spark, shared)
    return f"{_scratch_roots[cache_key]}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(
    frame: DataFrame,
    name: str,
    options: Mapping[str, str] | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Write ``frame`` to a scratch table with the given Parquet ``options`` and read it back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size
    statistics. Upstream shuffle files are no longer needed and are cleaned up immediately.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, name)
    writer = frame.write.options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(partition_by)
    with _enable_if_unset(spark, _SHUFFLE_CLEANUP):
        writer.parquet(path)
    table = spark.read.schema(frame.schema).parquet(path)
    _scratch_tables[table] = path
    return table


def materialize_measured(
    frame: DataFrame, name: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``frame`` and compute the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    observed_df = frame.observe(
        observation, *(metric.alias(key) for key, metric in metrics.items())
    )
    return materialize(observed_df, name), observation.get


def read_scratch_tables(tables: Sequence[DataFrame]) -> DataFrame:
    """Read scratch tables that share a schema in one scan, since a union would grow the plan."""
    reader = tables[0].sparkSession.read.schema(tables[0].schema)
    return reader.parquet(*(_scratch_tables[table] for table in tables))


def drop_scratch_tables(*tables: DataFrame) -> None:
    """Delete scratch tables as returned by ``materialize``. They must not be read afterwards."""
    for table in tables:
        folders.remove_scratch(table.sparkSession, _scratch_tables.pop(table))


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def _enable_if_unset(spark: SparkSession, setting: str) -> Iterator[None]:
    """Temporarily enable a setting, unless the session already sets it explicitly."""
    if spark.conf.get(setting, None) is not None:
        yield
        return
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.unset(setting)


def _shared_folder(spark: SparkSession) -> str | None:
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def _make_scratch_root(spark: SparkSession, shared: str | None) -> str:
    if shared is None:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared = f"file:{tempfile.gettempdir()}"
    return folders.create_temp_folder(spark, shared)
