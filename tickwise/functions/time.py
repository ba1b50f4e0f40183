"""Time helpers: epoch milliseconds and ISO-8601 stamps to UTC timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch milliseconds of 0001-01-01 and 9999-12-31 23:59:59.999, the timestamp range.
_MIN_MS = -62135596800000
_MAX_MS = 253402300799999


def millis_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to a UTC timestamp; null when absent or out of range."""
    return F.when(ms.between(_MIN_MS, _MAX_MS), F.timestamp_millis(ms))


def iso_to_timestamp(text: Column) -> Column:
    """An ISO-8601 date and time (with or without offset) to a timestamp; null when unparsable."""
    return F.when(F.regexp_like(text, F.lit(r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}")), text.try_cast("timestamp"))
