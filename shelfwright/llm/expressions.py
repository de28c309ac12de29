"""Small native building blocks for work inside one row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}".encode("utf-32-be")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once for ``body``, whose lambdas would compute it for every element."""
    return F.transform(F.array(value), body)[0]


def extract_substrings(text: Column, starts: Column, ends: Column) -> Column:
    """The parts of a text between pairs of code point offsets; empty where a pair is reversed.

    A substring of UTF-8 scans the text from its start. With fixed-width characters, all parts
    together take linear time.
    """

    def cut_all(wide: Column) -> Column:
        def cut(start: Column, end: Column) -> Column:
            part = F.substring(
                wide, 4 * start + 1, 4 * F.greatest(end - start, F.lit(0))
            )
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), part), "UTF-32")

        return F.zip_with(starts, ends, cut)

    return bind(F.encode(text, "UTF-32"), cut_all)
