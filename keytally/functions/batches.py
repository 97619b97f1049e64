"""Column expressions that cut time into fixed batches and stamp them.

Batches are tumbling intervals aligned to the UTC epoch, start included and end excluded.
All arithmetic is on epoch microseconds with ``pmod``, so records before 1970 fall into the
batch of their own timestamp. Stamps are the text of a ``TIMESTAMP_NTZ`` holding the UTC wall
clock; turning one into a string involves no time zone, so the text is UTC whatever the
session zone is, even for wall-clock times that a daylight-saving change skips there.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keytally.defaults import DEFAULT_INTERVAL
from keytally.functions.columns import as_column

_UNIT_MICROS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}


def interval_micros(interval: str | int | _dt.timedelta) -> int:
    """Length of a batch interval in microseconds.

    Accepts a ``timedelta``, a whole number of seconds, or text such as ``"30 seconds"``,
    ``"1 hour"`` or ``"1 day"``. The interval must be above zero.
    """
    if isinstance(interval, _dt.timedelta):
        micros = (interval.days * 86_400 + interval.seconds) * 1_000_000 + interval.microseconds
    elif isinstance(interval, int):
        micros = interval * 1_000_000
    else:
        match = re.fullmatch(r"\s*(\d+)\s*([a-zA-Z]+?)s?\s*", interval)
        if not match or match.group(2).lower() not in _UNIT_MICROS:
            raise ValueError(f"cannot read interval {interval!r}")
        micros = int(match.group(1)) * _UNIT_MICROS[match.group(2).lower()]
    if micros <= 0:
        raise ValueError("the batch interval must be above zero")
    return micros


def epoch_micros(ts: str | Column, data_type: T.DataType | None = None) -> Column:
    """Epoch microseconds of a timestamp column.

    A ``TIMESTAMP_NTZ`` column (``data_type``) holds a wall clock with no zone; it is read as
    UTC. Its day, hour, minute and second are taken apart without any zone, because Spark's
    timestamp difference would pass through the session zone and move wall-clock times that
    a daylight-saving change skips there. A ``TIMESTAMP`` is an instant and needs no zone.
    """
    col = as_column(ts)
    if isinstance(data_type, T.TimestampNTZType):
        days = F.unix_date(col.cast("date")).cast("long")
        seconds = F.date_part(F.lit("SECOND"), col)
        return (
            days * F.lit(86_400_000_000)
            + F.hour(col).cast("long") * F.lit(3_600_000_000)
            + F.minute(col).cast("long") * F.lit(60_000_000)
            + (seconds * F.lit(1_000_000)).cast("long")
        )
    return F.unix_micros(col)


def batch_end_micros(
    ts: str | Column,
    interval: str | int | _dt.timedelta = DEFAULT_INTERVAL,
    data_type: T.DataType | None = None,
) -> Column:
    """Epoch microseconds of the end of the batch holding timestamp ``ts``."""
    size = interval_micros(interval)
    micros = epoch_micros(ts, data_type)
    return micros - F.pmod(micros, F.lit(size)) + F.lit(size)


def micros_to_utc_ntz(micros: str | Column) -> Column:
    """Epoch microseconds as a ``TIMESTAMP_NTZ`` holding the UTC wall clock."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", as_column(micros), epoch)


def stamp_text(micros: str | Column) -> Column:
    """Epoch microseconds as ``yyyy-MM-dd HH:mm:ss`` text in UTC, fractions of a second cut."""
    return F.substring(micros_to_utc_ntz(micros).cast("string"), 1, len("yyyy-mm-dd hh:mm:ss"))


def timestamp_stamp_text(ts: str | Column) -> Column:
    """A ``TIMESTAMP`` as ``yyyy-MM-dd HH:mm:ss`` text in UTC."""
    return stamp_text(F.unix_micros(as_column(ts)))


def epoch_millis_text(micros: str | Column) -> Column:
    """Epoch microseconds as epoch milliseconds in decimal text, the message key format."""
    return F.floor(as_column(micros) / F.lit(1000)).cast("long").cast("string")
