"""Event-time parsing and UTC calendar helpers.

All results are independent of ``spark.sql.session.timeZone``: text is parsed
with an explicit ``+0000`` offset and calendar units are derived from epoch
seconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spellings of an action time, each read as UTC.
ISO_SPACE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"  # 2026-01-31 23:59:59
ISO_ZULU = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"  # 2026-01-31T23:59:59Z
DAY_FIRST = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}\z"  # 31/01/2026 23:59
EPOCH_SECONDS = r"\A[0-9]{9,10}\z"  # 1769903999
# Daily action files are named actions-YYYY-MM-DD.log.
DAILY_ACTION_FILE = r"\Aactions-([0-9]{4}-[0-9]{2}-[0-9]{2})\.log\z"


def _utc(text: Column, pattern: str) -> Column:
    return F.try_to_timestamp(F.concat(text, F.lit("+0000")), F.lit(pattern + "Z"))


def parse_event_time(raw: Column | str) -> Column:
    """Reads an action time as a UTC timestamp; unrecognised text gives NULL."""
    r = F.col(raw) if isinstance(raw, str) else raw
    return (
        F.when(r.rlike(ISO_SPACE), _utc(r, "yyyy-MM-dd HH:mm:ss"))
        .when(r.rlike(ISO_ZULU), _utc(F.substring(r, 1, 19), "yyyy-MM-dd'T'HH:mm:ss"))
        .when(r.rlike(DAY_FIRST), _utc(r, "dd/MM/yyyy HH:mm"))
        .when(r.rlike(EPOCH_SECONDS), F.timestamp_seconds(r.cast("long")))
    )


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(t) / 86400).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """The timestamp truncated to the start of its UTC hour."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(t) / 3600) * 3600)


def file_day_midnight_seconds(name: Column | str) -> Column:
    """Epoch seconds of 00:00 UTC of the date in an ``actions-YYYY-MM-DD.log`` name."""
    n = F.col(name) if isinstance(name, str) else name
    day = F.try_to_date(F.regexp_extract(n, DAILY_ACTION_FILE, 1), "yyyy-MM-dd")
    return F.when(n.rlike(DAILY_ACTION_FILE), F.unix_date(day).cast("long") * 86400)
