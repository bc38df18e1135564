"""Calendar helpers: local days, day bounds in epoch seconds, forecast date labels.

All of them are Column expressions that hold for any session time zone: they count from
the instant's epoch seconds and never pass through session wall time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value: dt.date | str) -> dt.date:
    """A ``datetime.date`` from a date or ISO text."""
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def local_date(ts: Column | str, tz: Column | str) -> Column:
    """Calendar date of an instant in an IANA time zone given per row."""
    local_seconds = F.unix_seconds(F.from_utc_timestamp(_col(ts).cast("timestamp"), _col(tz)))
    return F.date_from_unix_date(F.floor(local_seconds / 86_400).cast("int"))


def local_midnight(day: Column | str, tz: Column | str) -> Column:
    """The instant at which a local calendar day starts in the zone."""
    d = _col(day)
    zero = F.lit(0)
    return F.make_timestamp(F.year(d), F.month(d), F.dayofmonth(d), zero, zero, zero, _col(tz))


def day_start_epoch(day: Column | str, tz: Column | str) -> Column:
    """Epoch seconds of local midnight starting ``day``."""
    return F.unix_seconds(local_midnight(day, tz))


def day_end_epoch(day: Column | str, tz: Column | str) -> Column:
    """Epoch seconds of local midnight ending ``day`` (23, 24 or 25 hours later)."""
    return F.unix_seconds(local_midnight(F.date_add(_col(day), 1), tz))


def day_end(day: Column | str, tz: Column | str) -> Column:
    """The instant at which a local calendar day ends."""
    return local_midnight(F.date_add(_col(day), 1), tz)


def previous_day(as_of: Column | str) -> Column:
    """The collection date of a run: the day before the run date."""
    return F.date_sub(F.to_date(_col(as_of)), 1)


def date_span(start: dt.date | str, end: dt.date | str) -> Column:
    """Array of every date from ``start`` to ``end`` inclusive."""
    return F.sequence(F.lit(as_date(start)), F.lit(as_date(end)))


def weekday_name(day: Column | str) -> Column:
    """English full weekday name ('Friday')."""
    return F.date_format(_col(day), "EEEE")


def short_day_label(day: Column | str) -> Column:
    """Short month and day ('Jul 04')."""
    return F.date_format(_col(day), "MMM dd")


def iso_date_text(day: Column | str) -> Column:
    """ISO date text ('2025-07-04')."""
    return F.date_format(_col(day), "yyyy-MM-dd")


def forecast_dates(as_of: Column | str, h: Column | str) -> tuple[Column, Column]:
    """(target_date, display_date) of forecast step ``h`` for a run on ``as_of``.

    The seed window ends the day before ``as_of``, so step 1 predicts ``as_of``
    itself (target_date); dashboards label it one day later (display_date).
    """
    a, step = _col(as_of), _col(h)
    return F.date_add(a, step - 1), F.date_add(a, step)


def timestamp_text(ts: Column | str) -> Column:
    """Timestamp text as shown for a model's training time ('2025-07-04 06:30:00')."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss")
