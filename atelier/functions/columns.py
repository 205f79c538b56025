"""Built-in column expressions; all stay inside whole-stage codegen."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_bucket(c: str | Column) -> Column:
    """First day of the month of a date (a date, not a timestamp)."""
    return F.trunc(_col(c), "month")


def format_period(c: str | Column) -> Column:
    """Month label ``yyyy-MM`` of a date; null stays null."""
    return F.date_format(_col(c), "yyyy-MM")


def report_period(c: str | Column = "order_created_date") -> Column:
    """Report period of an order line: ``yyyy-MM`` of its creation date."""
    return format_period(c)


def days_between(end: str | Column, start: str | Column) -> Column:
    """Signed whole days from ``start`` to ``end``."""
    return F.datediff(_col(end), _col(start))


def age_days(born: str | Column, as_of: str | dt.date | Column | None = None) -> Column:
    """Whole days lived on ``as_of`` (today when omitted); divide by 365.25 for years."""
    if as_of is None:
        ref = F.current_date()
    elif isinstance(as_of, Column):
        ref = as_of
    else:
        ref = F.lit(str(as_of)).cast("date")
    return F.datediff(ref, _col(born))


def age_years(born: str | Column, as_of: str | dt.date | Column | None = None, days_per_year: float = 365.25) -> Column:
    """Fractional age in years on ``as_of``: whole days lived divided by ``days_per_year``."""
    return age_days(born, as_of) / F.lit(days_per_year)


def scale_amount(amount: str | Column, rate: str | Decimal) -> Column:
    """Money times an exact decimal rate, kept in decimal arithmetic."""
    return _col(amount) * F.lit(Decimal(str(rate)))


def case_when_status(status: str, value: str | Column, status_col: str = "order_status") -> Column:
    """``value`` when the status equals ``status`` exactly, otherwise null."""
    return F.when(F.col(status_col) == F.lit(status), _col(value))


def empty_to_null(c: str | Column) -> Column:
    """Turn the empty string into null; blanks are kept."""
    return F.nullif(_col(c), F.lit(""))


def next_load_id(id_col: str = "id") -> Column:
    """Aggregate: the next run id, one more than the highest, starting at 1."""
    return F.coalesce(F.max(id_col), F.lit(0).cast("bigint")) + F.lit(1)


def normalize_name(c: str | Column) -> Column:
    """Trim, collapse inner blanks and lower-case text, for matching names and emails."""
    return F.lower(F.trim(F.regexp_replace(_col(c), r"\s+", " ")))


def timestamp_literal(ts: str | dt.datetime) -> Column:
    """A run timestamp as a literal, read as wall-clock time in the session zone."""
    text = ts.isoformat(sep=" ") if isinstance(ts, dt.datetime) else str(ts)
    return F.lit(text).cast("timestamp")


def nulls_last_key(columns: list[str], prefix: str = "") -> list[Column]:
    """Struct fields that order rows by ``columns`` ascending with nulls last.

    Each column contributes (is-null flag, value); ``false`` sorts before
    ``true``, so a struct built from these fields orders like
    ``ORDER BY c1 ASC NULLS LAST, c2 ASC NULLS LAST, ...``.  Strings compare
    by UTF-8 bytes, which is code point order.
    """
    out: list[Column] = []
    for i, c in enumerate(columns):
        out.append(F.col(c).isNull().alias(f"{prefix}n{i}"))
        out.append(F.col(c).alias(c))
    return out
