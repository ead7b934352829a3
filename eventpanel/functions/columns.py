"""Scalar column functions: parsing, recoding and key building."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quote and index feeds write days as day.month.year, padded ("04.01.2010")
# or not ("4.1.2010"); single-letter fields accept both.
DAY_MONTH_YEAR = "d.M.yyyy"

# A plain decimal number, optionally signed, with optional surrounding spaces.
_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"
_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_month_year(c: Column | str) -> Column:
    """Day.month.year text to a date; null for null, sentinel or malformed text."""
    return F.try_to_date(_col(c), DAY_MONTH_YEAR)


def nan_to_null(c: Column | str) -> Column:
    """Turn a floating NaN into SQL null, so comparisons and averages skip it."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def parse_decimal_text(c: Column | str) -> Column:
    """Read text such as ``"57"`` or ``"49.9"`` as a double; anything else is null.

    Spark's own cast would also accept ``"NaN"`` and ``"Infinity"``, which are
    not shares, so the text is matched against a plain decimal first.
    """
    c = _col(c)
    return F.when(c.rlike(_DECIMAL_TEXT), F.trim(c).cast("double"))


def parse_integer_text(c: Column | str) -> Column:
    """Read plain integer text as an int; ranks such as ``"S"`` give null."""
    c = _col(c)
    return F.when(c.rlike(_INTEGER_TEXT), F.trim(c).try_cast("int"))


def international_flag(type_of_conflict: Column | str) -> Column:
    """Conflict type 1, 2 or 4 gives 1 (international), 3 gives 0, others null."""
    t = _col(type_of_conflict)
    return F.when(t.isin(1, 2, 4), F.lit(1)).when(t == 3, F.lit(0)).cast("int")


def high_intensity_flag(intensity_level: Column | str) -> Column:
    """Intensity 2 gives 1, intensity 1 gives 0, other codes null."""
    i = _col(intensity_level)
    return F.when(i == 2, F.lit(1)).when(i == 1, F.lit(0)).cast("int")


def compact_date(c: Column | str) -> Column:
    """A date as ``yyyyMMdd`` text."""
    return F.date_format(_col(c), "yyyyMMdd")


def episode_key(conflict_id: Column | str, onset: Column | str) -> Column:
    """``<conflict_id>_<yyyymmdd>``; null when either part is null.

    ``concat`` (not ``concat_ws``) so that a missing date never yields a
    partial key.
    """
    return F.concat(_col(conflict_id).cast("string"), F.lit("_"), compact_date(onset))


def split_parts(c: Column | str, separator: str = ",") -> Column:
    """Split a list-valued text on ``separator``; parts trimmed, empty parts dropped."""
    parts = F.transform(F.split(_col(c), separator), lambda p: F.trim(p))
    return F.filter(parts, lambda p: p != F.lit(""))
