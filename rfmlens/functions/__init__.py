"""Column expressions shared by the operators; all run inside Spark's generated code."""

from rfmlens.functions.amounts import amount_or_zero, parse_amount, to_cents
from rfmlens.functions.text import UNICODE_WHITESPACE, blank_to_null, strip_unicode
from rfmlens.functions.timestamps import parse_wallclock, seconds_between, whole_days_between

__all__ = [
    "UNICODE_WHITESPACE",
    "amount_or_zero",
    "blank_to_null",
    "parse_amount",
    "parse_wallclock",
    "seconds_between",
    "strip_unicode",
    "to_cents",
    "whole_days_between",
]
