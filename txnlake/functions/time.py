"""Time parsing and calendar expressions.

Parsing is strict and never raises: text must have exactly the stated form,
and impossible dates or hours (``2023-02-30``, hour 25) give NULL even when
the session runs with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"
_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_time(text) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a timestamp; anything else is NULL.

    The session time zone must be UTC (``txnlake.session.prepare_session``).
    """
    s = _col(text)
    return F.when(s.rlike(_TIME_SHAPE), F.try_to_timestamp(s, F.lit(TIME_FORMAT)))


def parse_iso_date(text) -> Column:
    """``yyyy-MM-dd`` text as a date; junk such as ``0000-00-00`` is NULL."""
    s = _col(text)
    return F.when(s.rlike(_DATE_SHAPE),
                  F.try_to_timestamp(s, F.lit(DATE_FORMAT)).cast("date"))


def transaction_hour(ts) -> Column:
    """Hour of day, 0-23."""
    return F.hour(_col(ts))


def transaction_date(ts) -> Column:
    return F.to_date(_col(ts))


def customer_age(trans_date, dob) -> Column:
    """Age at the transaction as whole 365.25-day years, rounded down.

    This is not calendar age, and a birth date after the transaction gives a
    negative age. NULL when either side is NULL.
    """
    return F.floor(F.datediff(_col(trans_date), _col(dob)) / F.lit(365.25)).cast("bigint")


def date_key(d) -> Column:
    """The date written ``yyyyMMdd`` read as an integer; NULL for NULL."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def weekday_name(d) -> Column:
    """Full English weekday name, such as ``Monday``."""
    return F.date_format(_col(d), "EEEE")


def calendar_parts(d) -> dict[str, Column]:
    d = _col(d)
    return {"year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d)}
