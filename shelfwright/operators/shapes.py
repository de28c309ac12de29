"""Helpers to add and explode costly columns without the optimizer recomputing them in filters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_no_pushdown(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but stop predicate pushdown from duplicating ``expr``."""
    return df.withColumn(col_name, F.explode(F.array(expr)))


def unnest(df: DataFrame, array_col: str) -> DataFrame:
    """Explode an array of structs into one row per element and one column per field.

    Equivalent to ``inline``, but avoids the array size filter that the optimizer infers for it.
    """
    other_cols = [name for name in df.columns if name != array_col]
    exploded = df.withColumn(array_col, F.explode_outer(array_col))
    return exploded.filter(F.col(array_col).isNotNull()).select(
        *other_cols, f"{array_col}.*"
    )
