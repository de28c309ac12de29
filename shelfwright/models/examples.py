"""Split listings into training and inference sets for the models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.text import null_if_empty
from shelfwright.operators.skew import join_lookup
from shelfwright.session import materialize_measured


def offer_descriptions(listings: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct trimmed values of ``columns`` for each URL, priced or not.

    Empty strings become null. ``is_new`` marks URLs seen only in the latest run, which must be
    excluded from training.
    """
    trimmed_columns = [
        null_if_empty(F.trim(name)).alias(name) for name in ("url", *columns)
    ]
    day = F.unix_date("run_date")
    date_ranges = listings.groupBy(*trimmed_columns).agg(
        F.min(day).alias("first"), F.max(day).alias("last")
    )
    descriptions, metrics = materialize_measured(
        date_ranges, "descriptions", latest=F.max("last")
    )
    descriptions = descriptions.filter(F.col("url").isNotNull())
    is_new = F.min("first") == metrics["latest"]
    new_url_flags = descriptions.groupBy("url").agg(is_new.alias("is_new"))
    return join_lookup(descriptions.select("url", *columns), new_url_flags, ["url"])
