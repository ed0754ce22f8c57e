"""Date and time expressions that give the same answer in any session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def utc_date(c: Column, spark: SparkSession) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    return F.to_date(F.to_utc_timestamp(c, tz))


def utc_ts(value: dt.datetime | dt.date | str) -> Column:
    """A timestamp literal meant as UTC wall time."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def as_date(value: dt.date | dt.datetime | str) -> dt.date:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value[:10])
    if isinstance(value, dt.datetime):
        return value.date()
    return value


def date_lit(value: dt.date | dt.datetime | str) -> Column:
    return F.lit(as_date(value))
