"""Date arithmetic and parsing of hand-typed dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _as_date(value: Column | str | dt.date | None) -> Column:
    if value is None:
        return F.current_date()
    if isinstance(value, (dt.date, dt.datetime)):
        return F.lit(value.isoformat()[:10]).cast("date")
    if isinstance(value, str):
        return F.lit(value).cast("date")
    return value


def _date_number(d: Column) -> Column:
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def age_years(birth: Column | str, as_of: Column | str | dt.date | None = None) -> Column:
    """Completed years from ``birth`` to ``as_of`` (today when omitted).

    The year difference, less one when ``as_of`` falls before the birthday
    in its year (compared by month and day), truncated toward zero when the
    birth date is later than ``as_of``. So 2000-02-29 to 2001-02-28 is 0 and
    2027-06-01 to 2026-01-01 is -1. Null in, null out. The arithmetic on
    ``yyyymmdd`` numbers gives exactly that and stays in generated code.
    """
    b = _col(birth)
    a = _as_date(as_of)
    return _trunc_div(_date_number(a) - _date_number(b), 10000)


def _trunc_div(num: Column, den: int) -> Column:
    q = F.floor(F.abs(num) / F.lit(den))
    return F.when(num.isNull(), F.lit(None).cast("int")).otherwise(
        (F.signum(num) * q).cast("int")
    )


# Readings of hand-typed dates, in order of preference. Day-first comes before
# month-first because it is the majority form in the uploaded files.
DMY_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
ISO_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"


def _checked_date(year: Column, month: Column, day: Column) -> Column:
    """A date from text parts, or null when the parts name no calendar day."""
    text = F.concat_ws(
        "-", F.lpad(year, 4, "0"), F.lpad(month, 2, "0"), F.lpad(day, 2, "0")
    )
    return F.try_to_date(text, "yyyy-MM-dd")


def date_readings(text: Column | str) -> Column:
    """Struct of the day-first, month-first and ISO readings of ``text``.

    Each reading is null when the text does not have that shape or names an
    impossible day.
    """
    t = _col(text)
    dmy_ok = t.rlike(DMY_PATTERN)
    iso_ok = t.rlike(ISO_PATTERN)
    first = F.regexp_extract(t, DMY_PATTERN, 1)
    second = F.regexp_extract(t, DMY_PATTERN, 2)
    year = F.regexp_extract(t, DMY_PATTERN, 3)
    dmy = F.when(dmy_ok, _checked_date(year, second, first))
    mdy = F.when(dmy_ok, _checked_date(year, first, second))
    iso = F.when(
        iso_ok,
        _checked_date(
            F.regexp_extract(t, ISO_PATTERN, 1),
            F.regexp_extract(t, ISO_PATTERN, 2),
            F.regexp_extract(t, ISO_PATTERN, 3),
        ),
    )
    return F.struct(dmy.alias("dmy"), mdy.alias("mdy"), iso.alias("iso"))


def parse_mixed_date(text: Column | str) -> Column:
    """Struct ``(fecha, forma, ambigua)`` for date text of mixed forms.

    ``fecha`` is the day-first reading if valid, else month-first, else ISO,
    else null; ``forma`` names the reading used ('dmy', 'mdy', 'iso' or
    'invalid'); ``ambigua`` is true only when the day-first and month-first
    readings are both valid and differ.
    """
    r = date_readings(text)
    dmy, mdy, iso = r["dmy"], r["mdy"], r["iso"]
    fecha = F.coalesce(dmy, mdy, iso)
    forma = (
        F.when(dmy.isNotNull(), F.lit("dmy"))
        .when(mdy.isNotNull(), F.lit("mdy"))
        .when(iso.isNotNull(), F.lit("iso"))
        .otherwise(F.lit("invalid"))
    )
    ambigua = F.coalesce(dmy.isNotNull() & mdy.isNotNull() & (dmy != mdy), F.lit(False))
    return F.struct(fecha.alias("fecha"), forma.alias("forma"), ambigua.alias("ambigua"))
