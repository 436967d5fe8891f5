"""Column expressions shared by the warehouse model and its reports.

Every function here returns a ``Column`` built from Spark's own SQL
functions, so the expressions stay inside whole-stage code generation and
are pushed through Catalyst like any other projection. All of them map a
NULL input to NULL, and none of them raises on malformed input: raw arrival
files are dirty, and a bad value must become NULL rather than fail a job
that reads millions of rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day numbers in the arrival files count days since this date (SAS dates).
SAS_EPOCH = _dt.date(1960, 1, 1)

# Leading and trailing white space, tabs included (``trim`` only strips spaces).
_EDGE_SPACE = r"^\s+|\s+$"
# A whole number: optional sign, then digits only.
_WHOLE_NUMBER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col_of(c: str | Column) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def to_int(c: str | Column) -> Column:
    """Number to int, truncating toward zero; NaN or out of int range gives NULL."""
    return col_of(c).try_cast("int")


def strip_space(c: str | Column) -> Column:
    """Remove white space (spaces, tabs, line breaks) at both ends of a text."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def whole_number_text_to_int(c: str | Column) -> Column:
    """Text holding a whole number (padding allowed) to int; anything else NULL."""
    s = strip_space(c)
    return F.when(s.rlike(_WHOLE_NUMBER), s.try_cast("int"))


def whole_number_text_to_long(c: str | Column) -> Column:
    """Text holding an optional sign and digits to bigint; anything else NULL."""
    s = strip_space(c)
    return F.when(s.rlike(_WHOLE_NUMBER), s.try_cast("bigint"))


def decimal_text_to_double(c: str | Column) -> Column:
    """Numeric text (padding allowed) to double; empty or unreadable text NULL.

    Thousands separators make a value unreadable on purpose: ``12,345`` is
    ambiguous across locales, so it is reported rather than guessed. Neither
    are number suffixes (``12D``), hexadecimal forms, ``NaN`` or ``Infinity``.
    """
    s = strip_space(c)
    return F.when(s.rlike(_DECIMAL), s.try_cast("double"))


def sas_days_to_date(c: str | Column) -> Column:
    """SAS day number (days since 1960-01-01, possibly fractional) to a date."""
    return F.date_add(F.lit(SAS_EPOCH), to_int(c))


def yyyymmdd_to_date(c: str | Column) -> Column:
    """``yyyyMMdd`` text to a date; NULL when it is not a valid calendar date."""
    s = col_of(c)
    return F.when(s.rlike(r"^[0-9]{8}$"), F.try_to_date(s, "yyyyMMdd"))


def mmddyyyy_to_date(c: str | Column) -> Column:
    """``MMddyyyy`` text to a date; NULL for ``D/S`` and other non-dates."""
    s = col_of(c)
    return F.when(s.rlike(r"^[0-9]{8}$"), F.try_to_date(s, "MMddyyyy"))


def calendar_columns(date_col: str | Column) -> dict[str, Column]:
    """Calendar attributes of a date, in dimension column order.

    ``week_of_year`` is the ISO 8601 week, paired with the calendar (not the
    ISO week-based) year, so 2016-01-03 is year 2016, week 53.
    ``day_of_week`` runs from Sunday=1 to Saturday=7.
    """
    d = col_of(date_col)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "week_of_year": F.weekofyear(d),
        "day_of_year": F.dayofyear(d),
        "day_of_month": F.dayofmonth(d),
        "day_of_week": F.dayofweek(d),
        "quarter": F.quarter(d),
    }


def code_as_text(c: str | Column) -> Column:
    """A code as text: integers in plain decimal digits, strings unchanged."""
    return col_of(c).cast("string")


def label_status(label: str | Column, rules: list[tuple[str, str]], default: str = "valid") -> Column:
    """Classify a label by its prefix after leading spaces and tabs.

    ``rules`` is an ordered list of ``(prefix, status)``; the first matching
    prefix wins, case-sensitively. A NULL label, or one matching no prefix,
    gets ``default``.
    """
    stripped = F.regexp_replace(col_of(label), r"^[ \t]+", "")
    expr = None
    for prefix, status in rules:
        cond = stripped.startswith(prefix)
        expr = F.when(cond, status) if expr is None else expr.when(cond, status)
    return F.coalesce(expr, F.lit(default)) if expr is not None else F.lit(default)
