"""Strict typing of raw quote text.

Spark's casts are laxer than the quality rules: ``try_cast`` reads ``12.5d`` and ``0x1p3`` as
numbers and accepts ``NaN``. Each parser therefore first matches the whole text against a pattern,
then casts only what matched. Everything stays a JVM expression, so it runs inside codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_INFINITY = r"[+-]?(?i:infinity|inf)"

# A decimal or exponent number, or infinity, with optional surrounding white space.
NUMBER_PATTERN = rf"\A\s*({_DECIMAL}|{_INFINITY})\s*\z"

# A whole number with optional sign and surrounding white space.
WHOLE_NUMBER_PATTERN = r"\A\s*([+-]?[0-9]+)\s*\z"

# A calendar day written exactly as YYYY-MM-DD.
DAY_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_price(c) -> Column:
    """Text to DOUBLE. Exponents and infinity pass; NaN, commas, suffixes and blanks give NULL."""
    # A non-matching text extracts as "", which try_cast turns into NULL.
    return F.regexp_extract(_col(c), NUMBER_PATTERN, 1).try_cast("double")


def parse_whole_number(c) -> Column:
    """Text to BIGINT. Fractions, exponents and values outside 64 bits give NULL."""
    return F.regexp_extract(_col(c), WHOLE_NUMBER_PATTERN, 1).try_cast("bigint")


def parse_day(c, on_error: str = "null") -> Column:
    """Text to DATE when it is exactly YYYY-MM-DD naming a real day.

    ``on_error="raise"`` makes any non-null text that is not such a day fail the query.
    """
    c = _col(c)
    # The pattern fixes the layout; the cast (a fast hand-written parser) rejects impossible days.
    parsed = F.when(c.rlike(DAY_PATTERN), c.try_cast("date"))
    if on_error == "raise":
        return F.when(c.isNotNull() & parsed.isNull(), F.raise_error(F.concat(F.lit("Bad date: "), c))).otherwise(
            parsed
        )
    if on_error != "null":
        raise ValueError("on_error must be 'null' or 'raise'")
    return parsed


def is_malformed_day(c) -> Column:
    """Whether a text is neither null nor empty, yet not a day as :func:`parse_day` reads it."""
    c = _col(c)
    return F.coalesce((c != "") & parse_day(c).isNull(), F.lit(False))


def is_valid_quote(symbol="symbol", date="date", price="price", volume="volume") -> Column:
    """The quality rule: a symbol (empty allowed), a date, price > 0 and volume >= 0. Never NULL."""
    rule = _col(symbol).isNotNull() & _col(date).isNotNull() & (_col(price) > 0) & (_col(volume) >= 0)
    return F.coalesce(rule, F.lit(False))
