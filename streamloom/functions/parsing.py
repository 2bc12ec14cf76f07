"""Text-to-type parsers with NULL (never an error) for text that does not fit.

All parsers use the ``try_`` forms so a dirty value cannot fail a batch under
ANSI mode. Timestamps without a zone are returned as ``timestamp_ntz``; the
session time zone is pinned to UTC, so the parse and the cast agree exactly.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, with an optional exponent.
DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
# 12-hour clock text: one- or two-digit hour, minutes, AM/PM in any case.
CLOCK_12H = r"^\s*(0?[1-9]|1[0-2]):[0-5]\d\s+[AaPp][Mm]\s*$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_date(col: Column | str) -> Column:
    """Text to date by cast rules: ``2023-1-5`` and a trailing time are accepted;
    ``01/05/2023`` and impossible dates such as ``2023-02-30`` give NULL."""
    return _c(col).try_cast("date")


def parse_local_timestamp(col: Column | str, fmt: str = "yyyy-MM-dd H:mm") -> Column:
    """Local wall-clock text (default ``yyyy-MM-dd H:mm``, one- or two-digit hour)
    to ``timestamp_ntz``; no zone is applied."""
    return F.try_to_timestamp(_c(col), F.lit(fmt)).cast("timestamp_ntz")


def parse_clock_timestamp(col: Column | str) -> Column:
    """12-hour ``h:mm AM`` text to a ``timestamp_ntz`` on 1970-01-01 (seconds 0).

    ``12:14 AM`` is 00:14 and ``12:14 PM`` is 12:14; ``13:05 PM`` and
    ``No moonrise`` give NULL.
    """
    c = _c(col)
    text = F.upper(F.regexp_replace(F.trim(c), r"\s+", " "))
    parsed = F.try_to_timestamp(text, F.lit("h:mm a")).cast("timestamp_ntz")
    return F.when(c.rlike(CLOCK_12H), parsed)


def parse_clock_text(col: Column | str) -> Column:
    """12-hour ``h:mm AM`` text to 24-hour ``HH:mm:ss`` text, NULL if unparseable."""
    return F.date_format(parse_clock_timestamp(col), "HH:mm:ss")


def parse_decimal_text(col: Column | str) -> Column:
    """Text holding a decimal number (``'12.950'``, ``'0'``) to double; other text NULL."""
    c = _c(col)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def parse_measures(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Replace each named text column by its decimal-number reading as double."""
    return df.withColumns({c: parse_decimal_text(c) for c in cols})
