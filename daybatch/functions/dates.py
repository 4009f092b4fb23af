"""Date and time column functions for batch dates.

Batch dates are ``yyyyMMdd`` strings on a calendar that is UTC shifted by a
fixed offset (8 hours by default): the business day turns at 16:00 UTC.  The
offset is fixed on purpose; named zones carry daylight-saving history that the
batch calendar does not follow.

All functions here are built from Spark SQL expressions, so they stay inside
whole-stage code generation, and none depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
DEFAULT_OFFSET_HOURS = 8
# Days since 1970-01-01 of 0001-01-01 and 9999-12-31, the range a yyyyMMdd key can show.
FIRST_DAY = -719162
LAST_DAY = 2932896
# Largest magnitude of epoch seconds that fits a microsecond timestamp.
MAX_EPOCH_SECONDS = 9223372036854


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(seconds) -> Column:
    """Whole seconds since 1970-01-01 UTC as a timestamp; NULL when out of range."""
    s = _col(seconds)
    return F.when(s.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS), s.cast("timestamp"))


def business_day_number(seconds, offset_hours: int = DEFAULT_OFFSET_HOURS) -> Column:
    """Days since 1970-01-01 of the business date of an epoch-seconds value.

    Overflowing values give NULL rather than an error.
    """
    shifted = F.try_add(_col(seconds), F.lit(offset_hours * 3600))
    return F.floor(shifted / F.lit(SECONDS_PER_DAY))


def day_to_key(day) -> Column:
    """Format a day number as ``yyyyMMdd``; NULL outside years 1 to 9999."""
    d = _col(day)
    return F.when(
        d.between(FIRST_DAY, LAST_DAY),
        F.date_format(F.date_from_unix_date(d.cast("int")), "yyyyMMdd"),
    )


def business_date(seconds, offset_hours: int = DEFAULT_OFFSET_HOURS) -> Column:
    """Business date ``yyyyMMdd`` of epoch seconds: UTC date of ``seconds + offset``."""
    return day_to_key(business_day_number(seconds, offset_hours))


def business_date_of_timestamp(ts, offset_hours: int = DEFAULT_OFFSET_HOURS) -> Column:
    """Business date ``yyyyMMdd`` of a timestamp, independent of the session zone."""
    return business_date(F.unix_seconds(_col(ts)), offset_hours)


def beyond_calendar(seconds, offset_hours: int = DEFAULT_OFFSET_HOURS) -> Column:
    """True when the business date of a non-NULL value lies past 9999-12-31."""
    s = _col(seconds)
    day = business_day_number(s, offset_hours)
    return s.isNotNull() & (day.isNull() | (day > LAST_DAY))


def key_to_date(key) -> Column:
    """Parse a ``yyyyMMdd`` key into a date; NULL when it is not a real date."""
    k = _col(key)
    return F.when(k.rlike(r"^[0-9]{8}$"), F.call_function("try_to_date", k, F.lit("yyyyMMdd")))


def partition_key(text) -> Column:
    """Turn date text into the eight-digit key ``yyyyMMdd``.

    Accepts eight digits forming a real date, or ISO ``yyyy-MM-dd`` forming a
    real date.  Anything else, including other separators, surrounding spaces
    and impossible dates, gives NULL.  Never raises.
    """
    t = _col(text)
    compact = F.call_function("try_to_date", t, F.lit("yyyyMMdd"))
    iso = F.call_function("try_to_date", t, F.lit("yyyy-MM-dd"))
    return (
        F.when(t.rlike(r"^[0-9]{8}$") & compact.isNotNull(), t)
        .when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & iso.isNotNull(), F.date_format(iso, "yyyyMMdd"))
    )


def iso_date(text) -> Column:
    """Parse ``yyyy-MM-dd`` text into a date; any other text or NULL gives NULL."""
    t = _col(text)
    return F.when(
        t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.call_function("try_to_date", t, F.lit("yyyy-MM-dd"))
    )


def day_start_epoch(batch_date: str, offset_hours: int = DEFAULT_OFFSET_HOURS) -> int:
    """Epoch seconds at which business date ``batch_date`` (``yyyyMMdd``) begins."""
    import datetime as _dt

    d = _dt.datetime.strptime(validate_batch_date(batch_date), "%Y%m%d").date()
    days = (d - _dt.date(1970, 1, 1)).days
    return days * SECONDS_PER_DAY - offset_hours * 3600


def business_day_range(seconds, first: str, last: str, offset_hours: int = DEFAULT_OFFSET_HOURS) -> Column:
    """Predicate: business date of ``seconds`` lies in ``first..last`` inclusive.

    Written as a plain range on the raw column, so file formats and databases
    can evaluate it at the source (predicate pushdown) instead of after a scan.
    """
    lo = day_start_epoch(first, offset_hours)
    hi = day_start_epoch(last, offset_hours) + SECONDS_PER_DAY
    s = _col(seconds)
    return (s >= F.lit(lo)) & (s < F.lit(hi))


def validate_batch_date(value: str) -> str:
    """Return ``value`` if it is a real ``yyyyMMdd`` date, else raise ValueError."""
    import datetime as _dt

    if not isinstance(value, str) or len(value) != 8 or not value.isdigit():
        raise ValueError(f"batch date must be yyyyMMdd, got {value!r}")
    _dt.datetime.strptime(value, "%Y%m%d")
    return value


def batch_dates(first: str, last: str) -> list[str]:
    """All ``yyyyMMdd`` dates from ``first`` to ``last`` inclusive."""
    import datetime as _dt

    a = _dt.datetime.strptime(validate_batch_date(first), "%Y%m%d").date()
    b = _dt.datetime.strptime(validate_batch_date(last), "%Y%m%d").date()
    out = []
    while a <= b:
        out.append(a.strftime("%Y%m%d"))
        a += _dt.timedelta(days=1)
    return out


def shift_key(batch_date: str, days: int) -> str:
    """The ``yyyyMMdd`` date ``days`` after ``batch_date`` (negative for before)."""
    import datetime as _dt

    d = _dt.datetime.strptime(validate_batch_date(batch_date), "%Y%m%d").date()
    return (d + _dt.timedelta(days=days)).strftime("%Y%m%d")
