"""Builders for small test DataFrames. All data is synthetic."""

from collections.abc import Callable, Iterable
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwright.schemas import FETCH_LOG, RAW_LISTINGS

NOON = datetime(2025, 6, 2, 12, tzinfo=UTC)


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from the given rows, using Arrow to avoid Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Iterable,
    data_type: str = "string",
) -> list:
    """Apply a column function to the values and return the results in input order."""
    input_df = create_df(spark, enumerate(values), f"position int, value {data_type}")
    results = input_df.select("position", function(F.col("value"))).collect()
    return [result for _, result in sorted(results, key=lambda row: row.position)]


def make_listing_row(
    product="Hammer", price="100", url="/h", week=0, batch_id=1, **lineage
) -> tuple:
    """Build a row matching the ``RAW_LISTINGS`` schema."""
    timestamp = NOON + timedelta(weeks=week)
    levels = {"category": "Tools", "sub_category": "Hand", "leaf": "claw"} | lineage
    return batch_id, timestamp.date(), timestamp, *levels.values(), product, price, url


def raw_listings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, rows, RAW_LISTINGS)


def fetch_log(
    spark: SparkSession, responses: Iterable[tuple], first_id: int = 1
) -> DataFrame:
    """Create a fetch log from (URL, seconds after noon, status, body) tuples."""
    rows = [
        (fetch_id, url, NOON + timedelta(seconds=seconds), status, html)
        for fetch_id, (url, seconds, status, html) in enumerate(responses, first_id)
    ]
    return create_df(spark, rows, FETCH_LOG)


def make_listing_page(*cards: tuple[str, str, str]) -> str:
    """Build listing page HTML with one card per (name, price text, URL) tuple."""
    items = "".join(
        f'<li class="mListPrc"><a href="{url}"><h3>{name}</h3></a>'
        f'<span class="prc cp tcur">{price}</span></li>'
        for name, price, url in cards
    )
    return f'<h1>Leaf</h1><div class="absltdiv bgw"><ul>{items}</ul></div>'
