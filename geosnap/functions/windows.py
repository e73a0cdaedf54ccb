"""Fixed time windows as plain column arithmetic.

A window of length ``L`` (and offset ``O``) starts at the largest ``O + k*L``
(``k`` an integer, counted from 1970-01-01 UTC) that is not after the time.
The start is included and the end excluded. The arithmetic is done on epoch
microseconds, so it does not depend on the session time zone, stays inside
whole-stage code generation, and agrees with ``F.window`` for offset 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from geosnap.functions.common import col_of

TYPED_WINDOW_MS = 500  # length of the typed profile's event-time windows
LENIENT_BUFFER_MS = 300  # length of the lenient profile's arrival buffers
HEARTBEAT_PERIOD_MS = 50  # a phone sends its state every 50 ms


def window_start_micros(ts: Column | str, length_ms: int, offset_ms: int = 0) -> Column:
    """Start of the window holding ``ts``, in epoch microseconds."""
    if length_ms <= 0:
        raise ValueError("window length must be positive")
    micros = F.unix_micros(col_of(ts))
    length = F.lit(length_ms * 1000)
    return micros - F.pmod(micros - F.lit(offset_ms * 1000), length)


def window_start(ts: Column | str, length_ms: int, offset_ms: int = 0) -> Column:
    """Start of the window holding ``ts`` as a timestamp."""
    return F.timestamp_micros(window_start_micros(ts, length_ms, offset_ms))


def window_end(start: Column | str, length_ms: int) -> Column:
    """End (excluded) of the window starting at ``start``."""
    return F.timestamp_micros(F.unix_micros(col_of(start)) + F.lit(length_ms * 1000))


def utc_day(ts: Column | str) -> Column:
    """The UTC day of ``ts`` as a date, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(86_400_000_000)).cast("int"))
