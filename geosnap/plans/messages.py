"""Jobs over the heartbeat message log (``device_messages``).

The two snapshot jobs are the heart of the system:

* ``snapshots_typed``: 500 ms windows of the broker publish time; per window
  and name the message with the smallest ``(publish_ts, message_id)``;
  unknown numbers written as 0.0; nameless messages rejected.
* ``snapshots_lenient``: 300 ms buffers of the arrival time; per buffer and
  name (a missing name is a name of its own) the first arrival; no defaults.

Both parse the log once and write the parsed rows as a table partitioned by
``status``: accepted readings feed the snapshots, rejected messages keep
their text and reason as the quarantine. The written table cuts the lineage,
so a lost executor never forces the raw log to be parsed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosnap.functions.parsing import LENIENT, TYPED
from geosnap.functions.windows import LENIENT_BUFFER_MS, TYPED_WINDOW_MS, window_end, window_start
from geosnap.functions.markers import marker_columns
from geosnap.operators import dedup, lateness, readings, snapshots
from geosnap.operators.backfill import (
    as_utc,
    backfill_window_range,
    merge_by_window,
    publish_range_filter,
    read_snapshots,
    with_day,
)
from geosnap.session import run_dir, shared_dir
from geosnap.sources import sinks, tables

# Reference SQL (DuckDB, tables registered as views by name).

ARRIVAL_BUFFERS_SQL = """
SELECT message_id, arrival_ts,
       to_timestamp(0) + to_microseconds(epoch_us(arrival_ts) - ((epoch_us(arrival_ts) % 300000) + 300000) % 300000)
           AS buffer_start,
       to_timestamp(0) + to_microseconds(epoch_us(arrival_ts)
           - ((epoch_us(arrival_ts) % 300000) + 300000) % 300000 + 300000) AS buffer_end
FROM device_messages
"""

MESSAGE_COPIES_SQL = """
SELECT message_id,
       arg_min(publish_ts, arrival_ts) AS publish_ts,
       min(arrival_ts) AS first_arrival_ts,
       arg_min(value, arrival_ts) AS value,
       count(*) AS copies
FROM device_messages
GROUP BY message_id
"""

ACCEPTED = "accepted"
REJECTED = "rejected"

# Per profile: the clock, the tie-break, the window length and whether defaults apply.
PROFILE_CLOCKS = {
    TYPED: ("publish_ts", "message_id", TYPED_WINDOW_MS, True),
    LENIENT: ("arrival_ts", "message_id", LENIENT_BUFFER_MS, False),
}


def stage_parsed(messages: DataFrame, profile: str, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse the log once into a table partitioned by status; return (accepted, rejected).

    Accepted rows keep the parsed fields (their text is dropped); rejected
    rows keep their text and reject reason.
    """
    parsed = readings.parse_messages(messages, profile)
    status = F.when(F.col("reject_reason").isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED))
    staged = parsed.withColumn("status", status).withColumn(
        "value", F.when(F.col("status") == REJECTED, F.col("value"))
    )
    sinks.write_table(staged, path, partition_by=["status"])
    back = messages.sparkSession.read.schema(staged.schema).parquet(path)
    accepted = back.where(F.col("status") == ACCEPTED).drop("status", "value", "reject_reason")
    rejected = back.where(F.col("status") == REJECTED).select(
        F.lit(profile).alias("profile"), *messages.columns, "reject_reason"
    )
    return accepted, rejected


def _snapshot_job(spark: SparkSession, tables_dir: str, profile: str, out_dir: str | None,
                  log: bool, published: str | None = None) -> DataFrame:
    out = out_dir or run_dir(spark, f"snapshots_{profile}")
    ts, tiebreak, length, typed = PROFILE_CLOCKS[profile]
    accepted, _ = stage_parsed(_log(spark, tables_dir), profile, f"{out}/parsed")
    snaps = snapshots.snapshots(accepted, ts, tiebreak, length, typed=typed)
    sinks.write_table(snaps, f"{out}/snapshots")
    written = spark.read.schema(snaps.schema).parquet(f"{out}/snapshots")
    if log:
        sinks.write_table(written.withColumn("emitted_at", F.current_timestamp()), f"{out}/snapshot_log",
                          mode="append")
    sinks.publish(written.select("window_start", F.col("geojson").alias("value")), published or f"{out}/published")
    return written


def snapshots_typed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay the log into one typed GeoJSON snapshot per 500 ms publish-time window.

    Writes ``parsed`` (readings plus quarantine), ``snapshots`` and
    ``published`` (one message per snapshot) under ``out_dir``; returns the
    snapshots table: window_start, window_end, geojson.
    """
    return _snapshot_job(spark, tables_dir, TYPED, out_dir, log=False)


def snapshots_lenient(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay the log into one lenient snapshot per 300 ms arrival buffer, logging each.

    As :func:`snapshots_typed`, plus ``snapshot_log``: every snapshot with the
    time it was emitted.
    """
    return _snapshot_job(spark, tables_dir, LENIENT, out_dir, log=True)


def publish_snapshots(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Publish each typed snapshot as one message to ``folder`` and read the folder back.

    A rerun adds only the snapshots of windows that the folder does not hold yet,
    and reads only the days it has snapshots of.
    """
    out = run_dir(spark, "publish_snapshots")
    target = folder or f"{out}/published"
    _snapshot_job(spark, tables_dir, TYPED, out, log=False, published=target)
    return sinks.read_published(spark, target)


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log replayed as a batch with its fixed schema; every stored row, unparsed."""
    return tables.device_messages(spark, tables_dir)


def dedupe_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per message_id: first arrival, its publish_ts and value, and the copy count."""
    return dedup.dedupe_messages(tables.device_messages(spark, tables_dir))


def _parse_job(spark: SparkSession, tables_dir: str, profile: str, out_dir: str | None) -> DataFrame:
    out = out_dir or run_dir(spark, f"parse_readings_{profile}")
    accepted, _ = stage_parsed(_log(spark, tables_dir), profile, f"{out}/parsed")
    return accepted.select("message_id", "publish_ts", "arrival_ts", *readings.READING_COLUMNS)


def parse_readings_typed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed readings of the log; rejected rows go to the quarantine with their text."""
    return _parse_job(spark, tables_dir, TYPED, out_dir)


def parse_readings_lenient(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lenient readings of the log (no defaults); rejected rows are quarantined."""
    return _parse_job(spark, tables_dir, LENIENT, out_dir)


def reject_messages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every stored row each profile rejects, written to a rejects table and returned."""
    out = out_dir or run_dir(spark, "reject_messages")
    rejects = readings.rejects_both_profiles(_log(spark, tables_dir)).select(
        "profile", "message_id", "arrival_ts", "value", "reject_reason"
    )
    sinks.write_table(rejects, f"{out}/rejects", partition_by=["profile"])
    return spark.read.schema(rejects.schema).parquet(f"{out}/rejects").select(
        "profile", "message_id", "arrival_ts", "value", "reject_reason"
    )


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message log, spread over all cores for parsing."""
    return tables.spread(tables.device_messages(spark, tables_dir))


def _accepted(spark: SparkSession, tables_dir: str, profile: str) -> DataFrame:
    """Accepted readings of the profile with only the clock it windows by (less to shuffle)."""
    ts, tiebreak, _, _ = PROFILE_CLOCKS[profile]
    acc = readings.accepted_readings(_log(spark, tables_dir), profile)
    return acc.select(tiebreak, ts, *readings.READING_COLUMNS)


def window_device_features(spark: SparkSession, tables_dir: str, profile: str) -> DataFrame:
    """Flat snapshots: one row per window and name with its kept reading and ``pos``."""
    ts, tiebreak, length, _ = PROFILE_CLOCKS[profile]
    rows = snapshots.window_device_rows(_accepted(spark, tables_dir, profile), ts, tiebreak, length)
    return rows.select("window_start", "pos", "nombre", "message_id", "longitud", "latitud", "aceleracion")


def window_device_features_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per 500 ms publish window and device: first reading and its snapshot position."""
    return window_device_features(spark, tables_dir, TYPED)


def window_device_features_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per 300 ms arrival buffer and name: first arrival and its snapshot position."""
    return window_device_features(spark, tables_dir, LENIENT)


def distinct_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Any one whole typed reading per 500 ms publish window and name."""
    kept = snapshots.any_per_window(_accepted(spark, tables_dir, TYPED), "publish_ts", TYPED_WINDOW_MS)
    return kept.select("window_start", "nombre", "message_id", "latitud", "longitud", "aceleracion")


def snapshots_typed_any(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed snapshots where any one reading per window and name survives, order open."""
    kept = snapshots.any_per_window(_accepted(spark, tables_dir, TYPED), "publish_ts", TYPED_WINDOW_MS)
    collected = snapshots.collect_features(kept, snapshots.reading_feature(True), None)
    return snapshots.snapshot_rows(collected, TYPED_WINDOW_MS)


def sharded_snapshots(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """Typed snapshots split into ``shards`` collections per window by device name.

    Columns: window_start, shard, geojson.
    """
    return snapshots.sharded_snapshots(
        _accepted(spark, tables_dir, TYPED), "publish_ts", "message_id", TYPED_WINDOW_MS, shards
    ).select("window_start", "shard", "geojson")


def snapshot_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the map lost a device: runs of 500 ms windows without it between two with it.

    From the typed snapshots (accepted messages, publish-time windows): per
    device name, each gap's first missing window, the window where the device
    reappears, and the number of windows it was missing. Names compare exactly.
    """
    acc = _accepted(spark, tables_dir, TYPED)
    present = acc.select(window_start("publish_ts", TYPED_WINDOW_MS).alias("window_start"), "nombre").distinct()
    shared_dir(spark)
    # The scan reads the windows several times: parse the log once.
    return snapshots.presence_gaps(present.checkpoint(), "nombre", TYPED_WINDOW_MS)


def arrival_buffers(spark: SparkSession, tables_dir: str, length_ms: int = LENIENT_BUFFER_MS,
                    offset_ms: int = 0) -> DataFrame:
    """Every stored message with the arrival buffer it falls in."""
    msgs = tables.device_messages(spark, tables_dir)
    return msgs.select(
        "message_id",
        "arrival_ts",
        window_start("arrival_ts", length_ms, offset_ms).alias("buffer_start"),
    ).withColumn("buffer_end", window_end("buffer_start", length_ms))


def non_empty_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 300 ms arrival buffers holding at least one accepted lenient reading, with counts."""
    acc = _accepted(spark, tables_dir, LENIENT)
    counts = acc.groupBy(window_start("arrival_ts", LENIENT_BUFFER_MS).alias("window_start")).agg(
        F.count(F.lit(1)).alias("readings")
    )
    return counts.select(
        "window_start", window_end("window_start", LENIENT_BUFFER_MS).alias("window_end"), "readings"
    )


def arrival_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each arrival buffer's names ranked by the arrival of their first reading."""
    rows = window_device_features(spark, tables_dir, LENIENT)
    return rows.select("window_start", "pos", "nombre", "message_id")


def late_messages(spark: SparkSession, tables_dir: str, allowed_lateness_ms: int = 0) -> DataFrame:
    """Typed messages that reach the stream after their 500 ms window closed.

    The accepted keys are checkpointed (in the shared checkpoint folder) so the
    log is parsed once, although the scan reads them three times.
    """
    shared_dir(spark)
    acc = readings.accepted_readings(_log(spark, tables_dir), TYPED).select("message_id", "publish_ts", "arrival_ts")
    return lateness.late_rows(acc.checkpoint(eager=True), allowed_lateness_ms, TYPED_WINDOW_MS)


def messages_to_markers(spark: SparkSession, tables_dir: str, profile: str = TYPED) -> DataFrame:
    """Flat snapshots of the log styled as map markers, without publishing in between."""
    rows = window_device_features(spark, tables_dir, profile)
    return rows.select(
        "window_start", "pos", "nombre", "longitud", "latitud", "aceleracion"
    ).withColumns(marker_columns("nombre", "aceleracion"))


def messages_to_markers_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lenient system end to end: 300 ms buffer snapshots styled as markers."""
    return messages_to_markers(spark, tables_dir, LENIENT)


def backfill_snapshots(
    spark: SparkSession,
    tables_dir: str,
    cutoff=None,
    start=None,
    end=None,
    out_dir: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Rebuild typed snapshots for publish windows starting in ``[start, end)`` and merge them into a table.

    ``table`` is the folder of an existing snapshots table, partitioned by day.
    Without it, one is first made of the rows that arrived before ``cutoff``. The
    range is computed from the full log and merged by ``window_start``: range
    windows are replaced, inserted or (when they no longer hold an accepted row)
    deleted; other windows keep their old rows, and days outside the range
    their files. The cutoff is the middle of the arrival span by default, and
    the range the middle half of the log. Returns the merged table.
    """
    msgs = tables.device_messages(spark, tables_dir)
    if start is None or end is None or (cutoff is None and table is None):
        cutoff, start, end = backfill_window_range(msgs, cutoff, start, end)
    ts, tiebreak, length, typed = PROFILE_CLOCKS[TYPED]

    def rebuilt(rows: DataFrame) -> DataFrame:
        return snapshots.snapshots(readings.accepted_readings(tables.spread(rows), TYPED), ts, tiebreak, length, typed)

    if table is None:
        table = f"{out_dir or run_dir(spark, 'backfill_snapshots')}/snapshots"
        old = rebuilt(msgs.where(F.col("arrival_ts") < F.lit(as_utc(cutoff)).cast("timestamp")))
        sinks.write_table(with_day(old), table, partition_by=["day"])
    merge_by_window(spark, table, rebuilt(msgs.where(publish_range_filter(start, end, length))), start, end)
    return read_snapshots(spark, table)
