"""Helpers for run and load timestamps, which are always UTC."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN_TS_FORMAT = "yyyyMMddHHmmss"

_RUN_TS_PATTERN = r"^(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})([01][0-9]|2[0-3])([0-5][0-9])([0-5][0-9])\z"


def as_utc(timestamp: datetime) -> datetime:
    """Convert ``timestamp`` to UTC. Naive datetimes are assumed to be UTC already."""
    return (
        timestamp.astimezone(timezone.utc)
        if timestamp.tzinfo
        else timestamp.replace(tzinfo=timezone.utc)
    )


def timestamp(timestamp: datetime) -> Column:
    """Return a timestamp literal that doesn't depend on the system time zone."""
    return F.lit(as_utc(timestamp))


def format_run_ts(run_time: datetime) -> str:
    """Format a run time for use in the lake's object keys."""
    return as_utc(run_time).strftime("%Y%m%d%H%M%S")


def parse_run_ts(run_ts: Column) -> Column:
    """Parse a ``yyyyMMddHHmmss`` string, returning null if it is malformed or not a valid timestamp."""
    iso_timestamp = F.regexp_replace(run_ts, _RUN_TS_PATTERN, "$1-$2-$3T$4:$5:$6Z")
    return F.when(run_ts.rlike(_RUN_TS_PATTERN), iso_timestamp.try_cast("timestamp"))
