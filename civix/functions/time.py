"""Wall-clock timestamp literals.

The tables hold timestamps without a time zone. A Python ``datetime`` passed to
``F.lit`` becomes a zoned timestamp, and casting it back goes through the session
time zone, so literals are built from text, which carries no zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal with exactly the given wall-clock value."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
