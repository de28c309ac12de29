"""Shared helpers for normalizing document rows and processing their texts in Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwright.operators.skew import broadcast_if_small

CHUNK_BYTES = 4 << 20

Columns = Sequence[np.ndarray | pa.Array | Sequence]


def documents(rows: DataFrame) -> DataFrame:
    """Deduplicate rows by ``doc_id``, preserving all columns.

    Rows with a null id are dropped. For duplicate ids, the row whose text sorts last is kept.
    Texts are shuffled only if there are duplicate ids.
    """
    rows = rows.where(F.col("doc_id").isNotNull())
    if (
        rows.groupBy("doc_id")
        .agg(F.count("*").alias("rows"))
        .where("rows > 1")
        .isEmpty()
    ):
        return rows
    structs = rows.select(F.struct("*").alias("row"))
    window = Window.partitionBy("row.doc_id").orderBy(
        F.desc("row.text"), F.to_json("row")
    )
    return (
        structs.withColumn("rank", F.row_number().over(window))
        .where("rank = 1")
        .select("row.*")
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text``, replacing null texts with empty strings."""
    return docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )


def annotate(docs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left join ``annotations`` to the documents on ``doc_id``.

    Input columns pass through unless an annotation column of the same name replaces them.
    """
    annotation_cols = [name for name in annotations.columns if name != "doc_id"]
    return docs.drop(*annotation_cols).join(annotations, "doc_id", "left")


def join_side(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Estimate a materialized table's size and broadcast it if small, to avoid shuffling texts."""
    return broadcast_if_small(df, df.agg(F.sum(F.lit(row_bytes))).first()[0] or 0)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def map_chunks(
    rows: DataFrame,
    work: Callable[..., Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
    sized_by: str = "text",
) -> DataFrame:
    """Apply ``work`` to Arrow columns in chunks of about ``chunk_bytes`` of ``sized_by`` data."""
    build_batch = _make_batch_builder(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            ends = np.cumsum(pc.binary_length(batch[sized_by]).to_numpy())
            splits = np.linspace(
                0, ends[-1], max(1, round(ends[-1] / chunk_bytes)), endpoint=False
            )
            for start, stop in pairwise(
                [*np.unique(np.searchsorted(ends, splits)), len(batch)]
            ):
                yield build_batch(work(*batch[start:stop].columns))

    return rows.mapInArrow(process_batches, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each group's Arrow batches through ``work``, which yields the output columns."""
    build_batch = _make_batch_builder(schema)

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(build_batch, work(batches))

    return rows.groupBy(*keys).applyInArrow(process_group, schema)


def _make_batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_batch(columns: Columns) -> pa.RecordBatch:
        columns = columns or [[]] * len(arrow_schema)
        arrays = [
            pa.array(column, field.type) for column, field in zip(columns, arrow_schema)
        ]
        return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return build_batch
