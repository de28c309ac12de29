"""Column expressions that parse price text into amounts, selling units and data quality flags."""

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel for digits with no decimal value. Cleaning retains it, so the number fails to parse.
_NON_DECIMAL = "²"
# From this magnitude up, adjacent doubles are more than a cent apart, so rounding is a no-op.
_CENT_PRECISION_LIMIT = float(2**46)
_QUANTITY = r"^[0-9]+(?:\.[0-9]+)?"
# Scale words used in prices, mapped to their multipliers.
_SCALE_WORDS = {"lakh": 100_000, "crore": 10_000_000}
_SCALE_WORD = f"(?i:{'|'.join(_SCALE_WORDS)})"
_SCALED_NUMBER = rf"([0-9]++(?:\.[0-9]++)?|(?<![A-Za-z])\.[0-9]++) *+({_SCALE_WORD})?"
_RANGE = rf"{_SCALED_NUMBER}(?:s? *+(?:-|–|to)[^0-9]*+{_SCALED_NUMBER})?"


def parse_price(text: Column | str) -> Column:
    """Parse a price and round it to cents; return null if the text contains no price.

    Rounding repeats the amount expression many times, so ``cleaning.parse_prices``, which projects
    the amount into its own column first, produces a smaller query plan.
    """
    return round_price(price_amount(text))


def price_amount(text: Column | str) -> Column:
    """Parse the digits and dots before the first ``/`` as an unrounded number.

    Digits from any script are accepted. All other characters are dropped rather than interpreted,
    so ``'Rs. 500'`` parses as 0.5; ``price_finding`` flags such values.
    """
    normalized = F.translate(_amount_part(text), *_build_digit_translation())
    cleaned = F.regexp_replace(normalized, f"[^0-9.{_NON_DECIMAL}]+", "")
    return F.regexp_substr(cleaned, F.lit(r"^(?:[0-9]++\.?[0-9]*+|\.[0-9]++)$")).cast(
        "double"
    )


def round_price(amount: Column) -> Column:
    """Round a double's exact binary value to two decimals, ties to even.

    ``F.round`` and ``F.bround`` use the shortest decimal representation instead, so they treat
    2.675, stored as 2.67499..., as a tie. Here apparent ties are broken by the floating-point error
    of multiplying by 100. Since 100 = 64 + 32 + 4, each step that recovers this error is exact.
    """
    cents = amount * 100
    error = amount * 64 - cents + amount * 32 + amount * 4
    correction = F.when(
        F.abs(cents - F.rint(cents)) == 0.5, F.signum(error) / 2
    ).otherwise(0.0)
    rounded = F.rint(cents + correction) / 100
    return F.when(F.abs(amount) < _CENT_PRECISION_LIMIT, rounded).otherwise(amount)


def log_price(price: Column | str) -> Column:
    """Return the natural log of a price, clamped to stay finite if the price overflows a double."""
    price = F.col(price) if isinstance(price, str) else price
    return F.when(price > 0, F.log(F.least(price, F.lit(sys.float_info.max))))


def price_quantity(text: Column | str) -> Column:
    """Extract the quantity a price covers: 10 for ``'₹ 99.50/ 10 Kg'``, or 1 if unspecified."""
    quantity = F.regexp_substr(_unit_part(text), F.lit(_QUANTITY))
    return F.coalesce(quantity.cast("double"), F.lit(1.0))


def price_unit(text: Column | str) -> Column:
    """Extract the lowercase selling unit: ``'kg'`` for ``'₹ 99.50/ 10 Kg'``, null for ``'500/-'``."""
    unit = F.lower(F.trim(F.regexp_replace(_unit_part(text), _QUANTITY, "")))
    return F.when(unit.rlike(r"\p{L}"), unit)


def price_finding(text: Column | str) -> Column:
    """Return a reason code if ``parse_price`` is likely to misparse the text, otherwise null."""
    amount_text = _amount_part(text)
    return (
        F.when(amount_text.rlike(_SCALE_WORD), "scale_word")
        .when(amount_text.rlike(r"[A-Za-z]\."), "stray_dot")
        .when(amount_text.rlike(r"\p{Nd}[,.]*+\P{Nd}++\p{Nd}"), "several_numbers")
        .when(amount_text.rlike(r"^\P{Nd}*-"), "negative")
    )


def price_range(text: Column | str) -> tuple[Column, Column]:
    """Parse the unrounded lower and upper bounds of a price range.

    Both are the first number before the ``/``, unless a dash or ``to`` introduces a second one. A
    scale word applies to its own number; if the first number has none, it inherits the second's.
    """
    amount_text = F.replace(
        F.translate(_amount_part(text), *_build_digit_translation()), F.lit(",")
    )
    low, low_scale, high, high_scale = (
        F.nullif(F.regexp_extract(amount_text, _RANGE, group), F.lit(""))
        for group in (1, 2, 3, 4)
    )

    def apply_scale(number: Column, scale_word: Column) -> Column:
        factor = F.lit(1)
        for name, value in _SCALE_WORDS.items():
            factor = F.when(scale_word.rlike(f"(?i){name}"), value).otherwise(factor)
        return number.cast("double") * factor

    lower_bound = apply_scale(low, F.coalesce(low_scale, high_scale))
    return lower_bound, F.coalesce(apply_scale(high, high_scale), lower_bound)


def _amount_part(text: Column | str) -> Column:
    return F.substring_index(text, "/", 1)


def _unit_part(text: Column | str) -> Column:
    return F.trim(F.regexp_extract(text, "(?s)/(.*)", 1))


@cache
def _build_digit_translation() -> tuple[str, str]:
    digits = "".join(filter(str.isdigit, map(chr, range(0x80, sys.maxunicode + 1))))
    return digits, "".join(
        str(unicodedata.decimal(digit, _NON_DECIMAL)) for digit in digits
    )
