"""Strict parsers for numbers and dates landed as text.

``try_cast`` alone is too lenient (it accepts ``inf``, ``NaN`` and ``12d``), so every parser checks
the shape of the text with a regular expression first. Each parser has a SQL-text form (one
expression per column) and a ``Column`` form that takes a column name or a ``Column``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundscope.functions.text import quote_name, strip_ws_sql

# Optional sign, digits with an optional fraction (or a fraction alone), optional exponent.
NUMBER_PATTERN = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"

# Four-digit year, one- or two-digit month and day, separated by hyphens.
YMD_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
# The same with two-digit month and day only.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _sql(c: Column | str) -> str:
    if isinstance(c, str):
        return quote_name(c)
    raise TypeError("pass a column name")


def parse_number_sql(expr: str, test: str = "abs({v}) < double('Infinity')") -> str:
    """SQL text: decimal-number text as a double that passes ``test`` (default: finite), else NULL
    (surrounding white space ignored)."""
    t = strip_ws_sql(f"CAST({expr} AS STRING)")
    v = f"try_cast({t} AS DOUBLE)"
    return f"(CASE WHEN {t} RLIKE r'{NUMBER_PATTERN}' AND {test.format(v=v)} THEN {v} END)"


def parse_amount_sql(expr: str) -> str:
    """SQL text: a finite, non-negative money amount; zero stays, anything else is NULL."""
    return parse_number_sql(expr, "{v} >= 0 AND {v} < double('Infinity')")


def parse_investor_count_sql(expr: str) -> str:
    """SQL text: the number truncated toward zero as INT; NULL, bad or out-of-range text gives 0."""
    return f"coalesce(try_cast({parse_number_sql(expr)} AS INT), 0)"


def parse_ymd_date_sql(expr: str, pattern: str = YMD_PATTERN, fmt: str = "yyyy-M-d") -> str:
    """SQL text: a real calendar date written year-month-day, else NULL (``2024-02-30`` is NULL)."""
    t = f"CAST({expr} AS STRING)"
    return f"(CASE WHEN {t} RLIKE r'{pattern}' THEN try_to_date({t}, '{fmt}') END)"


def parse_number(text: str) -> Column:
    return F.expr(parse_number_sql(_sql(text)))


def parse_amount(text: str) -> Column:
    return F.expr(parse_amount_sql(_sql(text)))


def parse_investor_count(text: str) -> Column:
    return F.expr(parse_investor_count_sql(_sql(text)))


def parse_ymd_date(text: str, pattern: str = YMD_PATTERN, fmt: str = "yyyy-M-d") -> Column:
    return F.expr(parse_ymd_date_sql(_sql(text), pattern, fmt))
