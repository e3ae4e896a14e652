"""Calendar and time-grid expressions.

All timestamps are ``TIMESTAMP_NTZ`` holding UTC wall-clock time.  The
expressions below never go through the session time zone: grid arithmetic
uses whole seconds since 1970-01-01 computed with ``timestamp_diff`` and
``timestamp_add``, which are exact for ``TIMESTAMP_NTZ``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter weekday names, Monday first.
WEEKDAY_NAMES = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]

QUARTER_HOUR_SECONDS = 900


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def epoch_seconds(ts) -> Column:
    """Whole seconds since 1970-01-01 00:00 of a ``TIMESTAMP_NTZ``."""
    return F.timestamp_diff("SECOND", _epoch(), _col(ts))


def from_epoch_seconds(seconds) -> Column:
    """``TIMESTAMP_NTZ`` at ``seconds`` after 1970-01-01 00:00."""
    return F.timestamp_add("SECOND", _col(seconds), _epoch())


def slot_of(ts, step_seconds: int = QUARTER_HOUR_SECONDS) -> Column:
    """Grid slot: whole steps since the epoch (floor)."""
    return F.floor(epoch_seconds(ts) / F.lit(step_seconds)).cast("long")


def time_of_slot(slot, step_seconds: int = QUARTER_HOUR_SECONDS) -> Column:
    """Start time of a grid slot."""
    return from_epoch_seconds(_col(slot) * F.lit(step_seconds))


def floor_time(ts, step_seconds: int) -> Column:
    """Start of the ``step_seconds`` bucket holding ``ts``."""
    return time_of_slot(slot_of(ts, step_seconds), step_seconds)


def parse_utc_text(text) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS`` text with a ``Z`` or ``+HHMM`` suffix to UTC.

    The clock part is read as wall-clock time and the offset, when present,
    is subtracted, so ``2019-01-01T01:00:00+0100`` and ``2019-01-01T00:00:00Z``
    give the same UTC timestamp.
    """
    t = F.trim(_col(text))
    base = F.to_timestamp_ntz(F.substring(t, 1, 19), F.lit("yyyy-MM-dd'T'HH:mm:ss"))
    tail = F.substring(t, 20, 10)
    digits = F.regexp_replace(tail, "[^0-9]", "")
    sign = F.when(tail.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    offset_min = F.when(
        F.length(digits) >= 4,
        sign * (F.substring(digits, 1, 2).cast("int") * 60 + F.substring(digits, 3, 2).cast("int")),
    ).otherwise(F.lit(0))
    return F.timestamp_add("MINUTE", -offset_min, base)


def day_of(ts) -> Column:
    """UTC calendar date."""
    return F.to_date(_col(ts))


def day_ordinal(ts) -> Column:
    """Day number with 0001-01-01 as day 1 (proleptic Gregorian)."""
    return (F.unix_date(day_of(ts)) + F.lit(719163)).cast("int")


def hour_minute(ts) -> Column:
    """Hour plus 0.25, 0.5 or 0.75 at minutes 15, 30 and 45; other minutes give the hour."""
    m = F.minute(_col(ts))
    return (F.hour(_col(ts)) + F.when(m.isin(15, 30, 45), m / F.lit(60.0)).otherwise(F.lit(0.0))).cast("double")


def weekday_no(ts) -> Column:
    """1 = Monday to 7 = Sunday."""
    return (F.weekday(day_of(ts)) + 1).cast("int")


def weekday_name(ts) -> Column:
    """``Mon`` to ``Sun``."""
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), weekday_no(ts))


def is_weekend(ts) -> Column:
    """1 on Saturday and Sunday, else 0."""
    return (F.weekday(day_of(ts)) >= 5).cast("tinyint")


def week_start(ts) -> Column:
    """Monday of the ISO week holding ``ts``."""
    d = day_of(ts)
    return F.date_sub(d, F.weekday(d))


def day_or_night(hour_col) -> Column:
    """1 for hours 7 to 19 inclusive, else 0."""
    return _col(hour_col).between(7, 19).cast("int")


def degree_flags(temp, base: float = 15.5) -> tuple[Column, Column]:
    """(hdd, cdd): 1 below / above ``base``; both 0 at the base or when missing."""
    t = _col(temp)
    hdd = F.when(t < F.lit(base), 1).otherwise(0).cast("int")
    cdd = F.when(t > F.lit(base), 1).otherwise(0).cast("int")
    return hdd, cdd


def add_calendar(df, ts: str = "utc_timestamp", ordinal: bool = True):
    """Add day, day_ordinal, hour, hour_minute, week_of_year, month, year, is_weekend."""
    cols = {"day": day_of(ts)}
    if ordinal:
        cols["day_ordinal"] = day_ordinal(ts)
    cols.update(
        {
            "hour": F.hour(F.col(ts)).cast("int"),
            "hour_minute": hour_minute(ts),
            "week_of_year": F.weekofyear(F.col(ts)).cast("int"),
            "month": F.month(F.col(ts)).cast("int"),
            "year": F.year(F.col(ts)).cast("int"),
            "is_weekend": is_weekend(ts),
        }
    )
    return df.withColumns(cols)
