"""Expressions over a product's set of tags, such as its leaf categories or brands."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sort_tags(tags: Column | str) -> Column:
    """Sort tags in code point order, so ``Z`` comes before ``a``."""
    return F.sort_array(tags)


def join_tags(tags: Column | str) -> Column:
    """Join the sorted tags into a comma-separated string. Commas inside a tag are not escaped."""
    return F.array_join(sort_tags(tags), ", ")


def count_tags(tags: Column | str) -> Column:
    """Count the tags in the array. The joined string is ambiguous when a tag contains a comma."""
    return F.array_size(tags)
