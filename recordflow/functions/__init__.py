"""Column expressions shared by the operators: text, JSON and byte codecs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts) / 86400).cast("int"))


def utc_hour(ts) -> Column:
    """The start of the UTC hour of a timestamp, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(col) / 3600) * 3600)
