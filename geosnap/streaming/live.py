"""The whole system as running queries: phone sensor events in, published snapshots and map markers out.

Two queries read the events and can be stopped and resumed at any time:

1. every batch updates the current state of its phone sessions;
2. every batch gives the heartbeats that can no longer change. They are
   appended to a readings table, and the windows that no session can add to
   any more are closed: each is published as one snapshot message and as
   styled markers.

A phone may fall silent and later show that it was there all the time. Its
session therefore tells the earliest reading it can still send, and a window
closes only when all sessions have passed it.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Mapping

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geosnap.functions.markers import marker_columns
from geosnap.functions.sensors import END
from geosnap.functions.windows import HEARTBEAT_PERIOD_MS, TYPED_WINDOW_MS, window_end
from geosnap.operators.sensors import expand_ticks
from geosnap.operators.snapshots import first_per_window, rank_in_window
from geosnap.session import run_dir
from geosnap.sources import sinks, tables
from geosnap.streaming.common import FLUSH_NAME, FLUSH_TIME, ensure_folder, start_query
from geosnap.streaming.sensors import heartbeat_spans, state_writer
from geosnap.streaming.snapshots import closed_window_snapshots

MARKERS_SCHEMA = (
    "window_start timestamp, pos bigint, nombre string, longitud double, latitud double, aceleracion double, "
    "label string, radius double, color string, opacity double"
)


OPEN_SCHEMA = "session_id string, next_us bigint"
#: Everything before ``closed_us`` is published; the readings so far lie between the other two.
CLOSED_SCHEMA = "closed_us bigint, oldest_us bigint, newest_us bigint"
READINGS_SCHEMA = "session_id string, ts timestamp, nombre string, latitud double, longitud double, aceleracion double"
#: Readings are stored by hour, so closing a window opens the files of its hour only.
HOUR_US = 3_600_000_000
#: A watermark beyond this comes from the last row of a finished input: nothing can follow.
INPUT_OVER_US = int((FLUSH_TIME - _dt.timedelta(days=2)).timestamp()) * 1_000_000


def _closer(out: str, longest_silence_ms: int | None, publish: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Store each batch's readings, find how far every session has come, and publish the windows before that."""

    def previous(spark: SparkSession, name: str, schema: str, batch_id: int) -> DataFrame:
        # Two folders take turns, so a repeated batch finds what the one before it left.
        if batch_id == 0:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{out}/{name}/{(batch_id - 1) % 2}")

    def close(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            ticks = expand_ticks(batch.where("_k_lo IS NOT NULL"), HEARTBEAT_PERIOD_MS)
            closed, oldest, newest = previous(spark, "closed", CLOSED_SCHEMA, batch_id).first() or (0, INPUT_OVER_US, 0)
            hour = F.floor(F.unix_micros("ts") / HOUR_US).alias("hour")
            named = ticks.where("nombre IS NOT NULL").select("*", hour, F.lit(batch_id).cast("bigint").alias(sinks.BATCH_ID))
            (named.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("hour", sinks.BATCH_ID).parquet(f"{out}/readings"))

            came = batch.where("watermark_us IS NOT NULL").select("session_id", "next_us")
            still = previous(spark, "open", OPEN_SCHEMA, batch_id).join(came, "session_id", "left_anti")
            sinks.write_table(still.unionByName(came.where("next_us IS NOT NULL")), f"{out}/open/{batch_id % 2}")

            first, last = (F.col("_c") + F.col(k) * HEARTBEAT_PERIOD_MS * 1000 for k in ("_k_lo", "_k_hi"))
            watermark, first, last = batch.agg(F.max("watermark_us"), F.min(first), F.max(last)).first()
            limit = max(closed, watermark or 0)
            if first is not None:
                oldest, newest = min(oldest, first), max(newest, last)
            if limit >= INPUT_OVER_US:
                limit = newest + TYPED_WINDOW_MS * 1000
            else:
                waiting = spark.read.schema(OPEN_SCHEMA).parquet(f"{out}/open/{batch_id % 2}")
                if longest_silence_ms is not None:
                    waiting = waiting.where(F.col("next_us") >= limit - longest_silence_ms * 1000)
                limit = min(limit, waiting.agg(F.min("next_us")).first()[0] or limit)
            limit = max(closed, limit - limit % (TYPED_WINDOW_MS * 1000))
            if longest_silence_ms is not None:
                sinks.write_batch(ticks.where(F.unix_micros("ts") < closed), batch_id, f"{out}/late_readings")
            hours = ",".join(map(str, range(max(closed, oldest) // HOUR_US, min(limit, newest) // HOUR_US + 1)))
            if limit > closed and hours:
                try:
                    stored = spark.read.schema(READINGS_SCHEMA).option("basePath", f"{out}/readings").parquet(
                        f"{out}/readings/hour={{{hours}}}")
                except AnalysisException:  # no reading in these hours
                    stored = spark.createDataFrame([], READINGS_SCHEMA)
                ready = stored.where((F.col("ts") >= F.timestamp_micros(F.lit(closed))) & (F.col("ts") < F.timestamp_micros(F.lit(limit))))
                publish(first_per_window(ready, "ts", "session_id", TYPED_WINDOW_MS), batch_id)
            sinks.write_table(spark.createDataFrame([(limit, oldest, newest)], CLOSED_SCHEMA), f"{out}/closed/{batch_id % 2}")
        finally:
            batch.unpersist()

    return close


def _publisher(out: str, sink_format: str | None, sink_options: Mapping[str, str]) -> Callable[[DataFrame, int], None]:
    """Write closed windows' markers, and their snapshots to the caller's sink or ``<out>/published``."""

    send = sinks.message_sink(sink_format, sink_options) if sink_format else None

    def publish(kept: DataFrame, batch_id: int) -> None:
        kept = kept.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            ranked = rank_in_window(kept, ["ts", "session_id"]).select(
                "window_start", "pos", "nombre",
                *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("longitud", "latitud", "aceleracion")],
            )
            sinks.write_batch(ranked.withColumns(marker_columns("nombre", "aceleracion")), batch_id, f"{out}/markers")
            whole = kept.withColumn("window_end", window_end("window_start", TYPED_WINDOW_MS))
            messages = closed_window_snapshots(whole, "ts", "session_id", typed=True).select(
                "window_start", F.col("geojson").alias("value")
            )
            if send is None:
                sinks.write_batch(messages, batch_id, f"{out}/published")
            else:
                send(messages)
        finally:
            kept.unpersist()

    return publish


def start_live_system(
    spark: SparkSession,
    events: DataFrame,
    out: str,
    allowed_lateness_ms: int = 600_000,
    longest_silence_ms: int | None = None,
    every_ms: int = TYPED_WINDOW_MS,
    sink_format: str | None = None,
    sink_options: Mapping[str, str] | None = None,
) -> list[StreamingQuery]:
    """Start the system over a stream of sensor events and leave it running; return its queries in order.

    ``events`` comes from a source of the caller's choice, whose options bound
    each batch. ``allowed_lateness_ms`` covers how late events are stored. A
    phone is on the map until its last event, which is known only when the next
    one comes or its page closes. By default a window waits for every phone,
    however long it is silent, so no reading is lost. Where phones vanish
    without a word, set ``longest_silence_ms``: after that the map goes on
    without them, and what they still send is kept in ``<out>/late_readings``.

    Snapshots go to the sink named by format and options, or to
    ``<out>/published``, once each; a sink that cannot be read may see a batch
    again after a failure.

    ``geosnap.streaming.sensors.current_states(spark, f"{out}/states")`` reads
    every session's current state. Stop the queries to end the job; the same
    ``out`` resumes it.
    """
    every = {"processingTime": f"{int(every_ms)} milliseconds"}
    ensure_folder(spark, f"{out}/control", "sensor_events")
    states = start_query(spark, state_writer(events, f"{out}/states"), f"{out}/checkpoints/states", **every)
    control = tables.stream_table(spark, "", "sensor_events", path=f"{out}/control")
    spans = heartbeat_spans(events.unionByName(control), HEARTBEAT_PERIOD_MS, allowed_lateness_ms)
    close = _closer(out, longest_silence_ms, _publisher(out, sink_format, sink_options or {}))
    return [states, start_query(spark, spans.writeStream.foreachBatch(close), f"{out}/checkpoints/snapshots", **every)]


def live_system(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                max_files_per_trigger: int | None = None, **settings) -> DataFrame:
    """Replay a table of sensor events through the running system until all windows are closed; return the markers.

    ``settings`` are those of :func:`start_live_system`. The job is finished
    afterwards: its last windows are closed as if time had moved on.
    """
    out = out_dir or run_dir(spark, "live_system")
    events = tables.stream_table(spark, tables_dir, "sensor_events", max_files_per_trigger)
    queries = start_live_system(spark, events, out, **settings)
    try:
        for query in queries:
            query.processAllAvailable()
        # The first of these events becomes final when the second has moved the watermark, and tells that the input is over.
        times = [FLUSH_TIME - _dt.timedelta(days=1), FLUSH_TIME]
        last = [(FLUSH_NAME, 2**62 + i, ts, END, *[None] * 6) for i, ts in enumerate(times)]
        spark.createDataFrame(last, tables.schema_of("sensor_events")).coalesce(1).write.mode("append").parquet(f"{out}/control")
        queries[1].processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    return spark.read.schema(f"{MARKERS_SCHEMA}, {sinks.BATCH_ID} bigint").parquet(f"{out}/markers").drop(sinks.BATCH_ID)
