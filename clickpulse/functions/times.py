"""Event-time parsing and ISO 8601 window-bound text.

All expressions here assume the plan is built in a UTC session
(see ``clickpulse.session.utc``); the zone is then fixed in the plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wire format of KPI window bounds, always UTC.
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"

# Text that names a calendar date first. Spark also accepts a bare time of day,
# which it places on the current date; such text is treated as junk so that a
# result never depends on the day a job runs.
_DATE_FIRST = r"^\s*[+-]?\d{4}"


def parse_event_time(text: Column | str) -> Column:
    """SQL text-to-timestamp: a zone suffix or offset is honoured, no zone is UTC,
    a bare date is midnight, and junk, epoch digits or impossible dates give null."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(_DATE_FIRST), c.try_cast("timestamp"))


def format_iso(ts: Column | str) -> Column:
    """An instant as ``yyyy-MM-ddTHH:mm:ssZ`` in UTC."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, ISO_FORMAT)


def parse_iso(text: Column | str) -> Column:
    """ISO 8601 bound text back to an instant; unparsable text gives null."""
    c = F.col(text) if isinstance(text, str) else text
    return c.try_cast("timestamp")
