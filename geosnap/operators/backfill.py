"""Backfilling a range of snapshot windows into an existing snapshots table."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosnap.functions.windows import utc_day

_EPOCH = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)


def as_utc(t) -> _dt.datetime:
    """A time given as text or datetime, in UTC; one without a zone is taken as UTC."""
    if isinstance(t, str):
        t = _dt.datetime.fromisoformat(t)
    if t.tzinfo is None:
        t = t.replace(tzinfo=_dt.timezone.utc)
    return t.astimezone(_dt.timezone.utc)


def align_up(t, length_ms: int) -> _dt.datetime:
    """The smallest window boundary (multiple of ``length_ms`` since the epoch) not before ``t``."""
    micros = (as_utc(t) - _EPOCH) // _dt.timedelta(microseconds=1)
    step = length_ms * 1000
    aligned = -(-micros // step) * step
    return _EPOCH + _dt.timedelta(microseconds=aligned)


def backfill_window_range(messages: DataFrame, cutoff=None, start=None, end=None):
    """Fill in missing backfill bounds from the log itself.

    The cutoff defaults to the middle of the arrival span and the range to the
    middle half of the publish span. One small aggregate (four values) is
    brought to the driver.
    """
    bounds = messages.agg(
        F.unix_micros(F.min("arrival_ts")).alias("a0"),
        F.unix_micros(F.max("arrival_ts")).alias("a1"),
        F.unix_micros(F.min("publish_ts")).alias("p0"),
        F.unix_micros(F.max("publish_ts")).alias("p1"),
    ).first()
    if bounds is None or bounds["a0"] is None:
        now = _dt.datetime.now(_dt.timezone.utc)
        return cutoff or now, start or now, end or now
    a0, a1, p0, p1 = (_EPOCH + _dt.timedelta(microseconds=bounds[k]) for k in ("a0", "a1", "p0", "p1"))
    cutoff = as_utc(cutoff) if cutoff is not None else a0 + (a1 - a0) / 2
    start = as_utc(start) if start is not None else p0 + (p1 - p0) / 4
    end = as_utc(end) if end is not None else p0 + 3 * (p1 - p0) / 4
    return cutoff, start, end


def window_in_range(window_start_col: str, start, end) -> F.Column:
    """True for windows whose start lies in ``[start, end)``."""
    c = F.col(window_start_col)
    return (c >= F.lit(as_utc(start)).cast("timestamp")) & (c < F.lit(as_utc(end)).cast("timestamp"))


def publish_range_filter(start, end, length_ms: int, ts: str = "publish_ts") -> F.Column:
    """Rows whose window starts in ``[start, end)``, as a filter Parquet can push down.

    A window start is a multiple of the length, so it lies in the range exactly
    when the row's time lies in ``[align_up(start), align_up(end))``.
    """
    lo, hi = align_up(start, length_ms), align_up(end, length_ms)
    return (F.col(ts) >= F.lit(lo).cast("timestamp")) & (F.col(ts) < F.lit(hi).cast("timestamp"))


SNAPSHOTS_SCHEMA = "window_start timestamp, window_end timestamp, geojson string"


def with_day(snapshots: DataFrame) -> DataFrame:
    """Add ``day``, the UTC day of the window, by which a snapshots table is partitioned."""
    return snapshots.withColumn("day", utc_day("window_start"))


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """The windows of a snapshots table; those deleted by a merge are kept in it without text and left out here."""
    return _stored(spark, path).where(F.col("geojson").isNotNull()).drop("day")


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{SNAPSHOTS_SCHEMA}, day date").parquet(path)


def merge_by_window(spark: SparkSession, path: str, fresh: DataFrame, start, end) -> None:
    """Replace the windows of ``[start, end)`` in the snapshots table at ``path`` by those of ``fresh``.

    A range window absent from ``fresh`` is deleted, one only in ``fresh`` is
    inserted. Only the days that the range touches are read and written again.
    """
    days = F.col("day").between(as_utc(start).date(), as_utc(end).date())
    stored = _stored(spark, path).where(days)
    inside = window_in_range("window_start", start, end)
    fresh = with_day(fresh.where(inside))
    # A deleted window leaves a row without text, so that a day that loses all its windows is written again too.
    deleted = stored.where(inside).join(fresh.select("window_start"), "window_start", "left_anti").withColumn(
        "geojson", F.lit(None).cast("string")
    )
    merged = stored.where(~inside).unionByName(fresh).unionByName(deleted)
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
