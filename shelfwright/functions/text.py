"""String expressions for stripping, slugifying, tokenizing and joining text fragments."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, including no-break spaces and the separators U+001C to U+001F.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: Column | str) -> Column:
    """Remove Unicode whitespace from both ends. ``F.trim`` removes plain spaces only."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def remove_suffix(text: Column, suffix: str) -> Column:
    """Remove ``suffix`` from the end of a string, if present."""
    return F.when(
        text.endswith(suffix), F.left(text, F.length(text) - len(suffix))
    ).otherwise(text)


def all_non_empty(*texts: Column | str) -> Column:
    """Check that no value is null or empty. Never returns null; whitespace counts as non-empty."""
    condition = F.lit(True)
    for text in texts:
        column = F.col(text) if isinstance(text, str) else text
        condition &= column.isNotNull() & (column != "")
    return condition


def null_if_empty(text: Column | str) -> Column:
    """Replace ``''`` with null so that aggregates like ``count`` and ``collect_set`` ignore it."""
    return F.nullif(text, F.lit(""))


def slugify(text: Column | str) -> Column:
    """Convert text to a filename-safe slug: ``'Pipes (PVC)'`` becomes ``'pipes_pvc_'``."""
    return F.regexp_replace(F.lower(strip(text)), "[^a-z0-9]+", "_")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column | str) -> Column:
    """Return the distinct lowercase tokens (letters, marks and digits) in order of appearance."""
    tokens = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{Nd}]+"), 0)
    return F.array_distinct(F.transform(tokens, F.lower))


def tight_text(fragments: Column | str) -> Column:
    """Strip each fragment and join without a separator. Used for category names."""
    return F.array_join(F.transform(fragments, strip), "")


def spaced_text(fragments: Column | str) -> Column:
    """Strip each fragment and join the non-empty ones with a single space. Used for prices."""
    return F.array_join(F.array_remove(F.transform(fragments, strip), ""), " ")


def outer_text(fragments: Column | str) -> Column:
    """Concatenate the fragments unchanged, then strip the result. Used for product names."""
    return strip(F.array_join(fragments, ""))
