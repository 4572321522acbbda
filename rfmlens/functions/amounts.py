"""Money parsing: amounts arrive as text with two decimal places."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rfmlens.functions.text import strip_unicode

AMOUNT_TYPE = "decimal(28,2)"
# A plain decimal number: optional minus sign, digits, optionally a dot and digits.
_PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"


def parse_amount(col: Column | str) -> Column:
    """Text to ``decimal(28,2)``, rounded half up; null when the text is not a plain number."""
    text = strip_unicode(col)
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast(AMOUNT_TYPE))


def amount_or_zero(col: Column | str) -> Column:
    """As :func:`parse_amount`, with null and invalid amounts counting as 0.00.

    A plain number that is too large for the type is an error, never 0.
    """
    text = strip_unicode(col)
    return F.when(text.rlike(_PLAIN_DECIMAL), text.cast(AMOUNT_TYPE)).otherwise(F.lit(0).cast(AMOUNT_TYPE))


def to_cents(col: Column | str) -> Column:
    """A two-place decimal amount as whole cents, in a type that holds any amount."""
    c = F.col(col) if isinstance(col, str) else col
    return (c * 100).cast("decimal(28,0)")
