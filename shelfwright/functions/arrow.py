"""Runs a small per-text helper over a column in Arrow batches."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def map_texts(
    texts: Column | str, helper: Callable[[str | None], object], result: DataType | str
) -> Column:
    """Apply ``helper`` to every text of a column. ``result`` is the type of what it returns."""
    result_type = DataType.fromDDL(result) if isinstance(result, str) else result
    arrow_type = to_arrow_type(result_type)

    def on_batch(batch: pa.Array) -> pa.Array:
        return pa.array(list(map(helper, batch.to_pylist())), arrow_type)

    on_batch.__name__ = helper.__name__
    # The helpers are pure. The mark keeps the optimizer from copying the call into filters, which
    # would parse every text twice.
    return F.arrow_udf(on_batch, result_type).asNondeterministic()(texts)
