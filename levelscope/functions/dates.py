"""Processing-date resolution.

The date is resolved once per run on the driver and then enters every plan as
a literal, so a run that crosses midnight cannot mix two dates and the date
filter prunes partitions of date-partitioned inputs.
"""

from __future__ import annotations

import datetime as dt

from levelscope.config import yesterday


def process_date(value: object = None, today: dt.date | None = None) -> dt.date:
    """Returns the processing date for ``value``.

    ``None``, ``''`` or the text ``'null'`` (any case) mean yesterday relative
    to ``today`` (default: the local clock). A ``date`` passes through, and
    text must be ISO ``yyyy-MM-dd``; anything else raises ``ValueError``.
    """
    if value is None:
        return yesterday(today)
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if isinstance(value, str):
        text = value.strip()
        if text == "" or text.lower() == "null":
            return yesterday(today)
        try:
            return dt.date.fromisoformat(text)
        except ValueError as err:
            raise ValueError(f"not a processing date: {value!r}") from err
    raise ValueError(f"not a processing date: {value!r}")


def date_range(start: dt.date, end: dt.date) -> list[dt.date]:
    """All dates from ``start`` to ``end`` inclusive."""
    if end < start:
        raise ValueError(f"empty date range {start} .. {end}")
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
