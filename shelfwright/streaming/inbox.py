"""Read a landing folder as a stream of micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwright.operators.shapes import unnest
from shelfwright.session import scratch_path
from shelfwright.sources import folders
from shelfwright.sources.files import StagedFiles, filter_streamable_files
from shelfwright.sources.records import parse_lines
from shelfwright.sources.versions import JSON_OPTIONS


@dataclass(frozen=True)
class Inbox:
    """A landing folder and its ingestion settings.

    Without a trigger ``interval``, a job processes the available files and returns. With one, such
    as ``"1 minute"``, it keeps running. ``max_bytes`` splits a backlog into micro-batches of about
    that size. Writers must use the ``.tmp`` suffix until a file is complete.

    Spark ignores names that start with ``_`` or ``.``, and cannot tell whether a table version is
    committed. The job therefore copies such files to ``<output>/adopted`` once they are complete
    and committed, and streams them from there.
    """

    spark: SparkSession
    path: str
    file_format: str = "json"
    interval: str | None = None
    max_bytes: int | None = None

    def consume(
        self,
        schema: StructType,
        output: str,
        process_batch: Callable[[DataFrame], None],
    ) -> None:
        """Call ``process_batch`` on each pending micro-batch of the job writing to ``output``.

        The checkpoint is stored in ``<output>/progress``. An interrupted micro-batch is
        reprocessed on restart, so ``process_batch`` must be idempotent.
        """
        copies_folder = folders.create_folder(self.spark, f"{output}/adopted")
        StagedFiles(self.spark, self.path).copy_unstreamable(copies_folder)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            self._stream(schema, copies_folder)
            .writeStream.foreachBatch(lambda batch_df, _: process_batch(batch_df))
            .option("checkpointLocation", f"{output}/progress")
            .trigger(**trigger)
            .start()
        )
        try:
            while self.interval and not query.awaitTermination(
                self._interval_seconds()
            ):
                StagedFiles(self.spark, self.path).copy_unstreamable(copies_folder)
            query.awaitTermination()
        finally:
            query.stop()

    def _interval_seconds(self) -> int:
        epoch_plus_interval = F.timestamp_seconds(F.lit(0)) + F.lit(self.interval).cast(
            "interval"
        )
        return max(
            1,
            self.spark.range(1).select(F.unix_seconds(epoch_plus_interval)).first()[0],
        )

    def _stream(self, schema: StructType, copies_folder: str) -> DataFrame:
        is_json = self.file_format == "json"
        reader = (
            self.spark.readStream.format("text" if is_json else self.file_format)
            .schema("value string" if is_json else schema)
            .option("recursiveFileLookup", True)
            # By default Spark ignores a file that is a week older than the newest one it has seen.
            .option("maxFileAge", "36500d")
        )
        if self.max_bytes:
            reader = reader.option("maxBytesPerTrigger", self.max_bytes)
        folder = folders.require_path(self.spark, self.path)
        stream_df = filter_streamable_files(reader.load(folder), folder).union(
            reader.load(copies_folder)
        )
        if not is_json:
            return stream_df
        # As in batch reads, skip bracket-only lines and truncated records without failing the job.
        records_df = unnest(
            parse_lines(stream_df, schema.names).select("records"), "records"
        )
        return records_df.select(
            *(F.col(field.name).try_cast(field.dataType) for field in schema)
        )


def replay(
    job: Callable[[Inbox, str], DataFrame],
    df: DataFrame,
    batch_key: str,
    file_format: str,
    num_batches: int = 3,
) -> DataFrame:
    """Replay stored rows through a streaming job in scratch space and return its final table.

    Rows are hash-partitioned on ``batch_key``, so they arrive out of order and rows with the same
    key share a batch. The job is stopped and restarted before the last batch.
    """
    spark = df.sparkSession
    staging_folder = scratch_path(spark, "deliveries")
    output = scratch_path(spark, "replayed")
    inbox = Inbox(
        spark, folders.create_folder(spark, scratch_path(spark, "inbox")), file_format
    )
    batched_df = df.withColumn(
        "delivery", F.pmod(F.xxhash64(batch_key), F.lit(num_batches))
    )
    batched_df.write.options(**JSON_OPTIONS).save(
        staging_folder, file_format, partitionBy="delivery"
    )
    batch_names = [
        name
        for name in folders.children(spark, staging_folder)
        if name.startswith("delivery=")
    ]

    def ingest_batches(names: list[str]) -> DataFrame:
        for name in names:
            folders.move(
                spark,
                f"{staging_folder}/{name}",
                f"{inbox.path}/{name.replace('=', '-')}",
            )
        return job(inbox, output)

    ingest_batches(batch_names[:-1])
    return ingest_batches(batch_names[-1:])
