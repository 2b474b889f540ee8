"""Zoneless timestamps as numbers, the same in every session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def micros_of_day(t: Column) -> Column:
    """Microseconds since midnight on the clock that the timestamp shows."""
    seconds = F.date_part(F.lit("SECOND"), t)
    return (F.hour(t) * 3600 + F.minute(t) * 60).cast("bigint") * 1_000_000 + (seconds * 1_000_000).cast("bigint")


def clock_micros(t: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to the shown date and time, every day having 24 hours."""
    return F.unix_date(F.to_date(t)).cast("bigint") * 86_400_000_000 + micros_of_day(t)
