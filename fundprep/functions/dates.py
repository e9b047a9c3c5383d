"""Date and time text parsing that never raises and never depends on the
session time zone."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from fundprep.functions.numbers import ColumnOrStr, _col, _lit

ISO_DATE_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def iso_date(col: ColumnOrStr) -> Column:
    """A valid calendar date written exactly ``yyyy-MM-dd``, else NULL."""
    c = _col(col)
    return F.when(c.rlike(ISO_DATE_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))


def _session_is_utc() -> bool:
    spark = SparkSession.getActiveSession()
    if spark is None:
        return False
    tz = spark.conf.get("spark.sql.session.timeZone")
    return tz in {"UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00", "Universal"}


def parse_local_timestamp(col: ColumnOrStr, pattern: ColumnOrStr) -> Column:
    """Text to a timestamp without time zone using a date-time pattern.

    Invalid text gives NULL. In a UTC session the tolerant parse is cast
    directly (one parse); elsewhere the tolerant parse only guards an exact
    wall-clock parse, so daylight-saving gaps cannot shift the result.
    """
    c, p = _col(col), _lit(pattern)
    tolerant = F.try_to_timestamp(c, p)
    if _session_is_utc():
        return tolerant.cast("timestamp_ntz")
    return F.when(tolerant.isNotNull(), F.to_timestamp_ntz(c, p))
