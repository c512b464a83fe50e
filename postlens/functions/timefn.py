"""Timestamp parsing for the ``created_at`` values carried by posts and messages.

Three spellings are accepted, all read in UTC:

* the feed's own format, ``Tue Oct 13 01:02:03 +0000 2026``;
* ISO-8601 with a zone, ``2026-10-13T01:02:03Z``, ``...+00:00`` or
  ``...+0000``, with or without seconds and fractions of them (microseconds are
  kept);
* epoch milliseconds written as digits, up to the end of the year 9999.

Anything else (junk, a date without a time, an impossible date) gives NULL and
never fails the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed format without its leading weekday: the weekday pattern 'EEE' is not
# accepted by the parser, and the weekday adds nothing to the instant.
FEED_TIME_FORMAT = "MMM dd HH:mm:ss Z yyyy"

_FEED_SHAPE = r"^[A-Za-z]{3} [A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$"
_ISO_SHAPE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})$"
_MILLIS_SHAPE = r"^\d{1,18}$"
_LAST_MILLIS = 253402300799999


def parse_feed_time(s: Column) -> Column:
    """Timestamp of a value in the feed format only, else NULL."""
    return F.when(
        s.rlike(_FEED_SHAPE),
        F.try_to_timestamp(F.substr(s, F.lit(5)), F.lit(FEED_TIME_FORMAT)),
    )


def _full_iso(s: Column) -> Column:
    """An ISO-8601 time with seconds, at most six digits after them, and a colon in the zone."""
    s = F.regexp_replace(s, r"^(.{13}:\d{2})(Z|[+-])", "$1:00$2")
    s = F.regexp_replace(s, r"(\.\d{6})\d+", "$1")
    return F.regexp_replace(s, r"([+-]\d{2})(\d{2})$", "$1:$2")


def parse_event_time(s: Column) -> Column:
    """Timestamp of a value in any accepted spelling, else NULL."""
    millis = s.try_cast("bigint")
    return (
        F.when(s.rlike(_FEED_SHAPE), F.try_to_timestamp(F.substr(s, F.lit(5)), F.lit(FEED_TIME_FORMAT)))
        .when(s.rlike(_ISO_SHAPE), F.try_to_timestamp(_full_iso(s)))
        .when(s.rlike(_MILLIS_SHAPE), F.timestamp_millis(F.when(millis <= _LAST_MILLIS, millis)))
    )
