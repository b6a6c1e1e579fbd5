"""Time and calendar expressions.

Epochs are rendered as local wall-clock text in a fixed business zone
(GMT+8 by default).  The session zone must be UTC (see
:func:`storefront.session.tune`) so that ``from_utc_timestamp`` is the only
shift applied.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "GMT+8"
OPEN_END = "9999-12-31"


# First and last second of the years 1 to 9999.
EPOCH_SECONDS = (-62135596800, 253402300799)


def _instant(epoch: Column, unit: str) -> Column:
    """The instant of an epoch; NULL outside the years 1 to 9999."""
    first, last = EPOCH_SECONDS
    if unit == "ms":
        return F.when(epoch.between(first * 1000, last * 1000), F.timestamp_millis(epoch))
    if unit == "s":
        return F.when(epoch.between(first, last), F.timestamp_seconds(epoch))
    raise ValueError(f"unit must be 'ms' or 's', not {unit!r}")


def local_time_of_epoch(epoch: Column, unit: str = "ms", zone: str = DEFAULT_ZONE) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` local time of an epoch in ``unit`` ('ms' or 's')."""
    return F.date_format(F.from_utc_timestamp(_instant(epoch, unit), zone), "yyyy-MM-dd HH:mm:ss")


def day_of_epoch(epoch: Column, unit: str = "ms", zone: str = DEFAULT_ZONE) -> Column:
    """``yyyy-MM-dd`` local calendar day of an epoch."""
    return F.date_format(F.from_utc_timestamp(_instant(epoch, unit), zone), "yyyy-MM-dd")


def date_of(text: Column) -> Column:
    """Day key of a ``yyyy-MM-dd[ HH:mm:ss]`` text; unparsable text gives NULL."""
    return text.try_cast("date").cast("string")


def shift_day(day: str, days: int) -> str:
    """A ``yyyy-MM-dd`` day moved by ``days`` (negative moves back)."""
    return (_dt.date.fromisoformat(day) + _dt.timedelta(days=days)).isoformat()


def days_between(first: str, last: str) -> int:
    return (_dt.date.fromisoformat(last) - _dt.date.fromisoformat(first)).days


def day_range(first: str, last: str) -> list[str]:
    """Inclusive list of days from ``first`` to ``last``."""
    return [shift_day(first, i) for i in range(days_between(first, last) + 1)]


def epoch_day_start(day: str, zone_hours: int = 8) -> int:
    """Epoch seconds of local midnight starting ``day`` in a fixed-offset zone."""
    start = _dt.datetime.combine(_dt.date.fromisoformat(day), _dt.time())
    return int((start - _dt.timedelta(hours=zone_hours)).replace(tzinfo=_dt.timezone.utc).timestamp())
