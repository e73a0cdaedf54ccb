"""The snapshot jobs as streaming queries over the message log and the readings table.

Windows close on Spark's event-time watermark: the largest event time read in
earlier micro-batches minus the allowed lateness. A window is emitted once,
in append mode, when the watermark passes its end; rows that arrive for a
closed window are dropped and counted by Spark (``numRowsDroppedByWatermark``).

The snapshot plan has one stateful aggregation: the first reading per window
and name (``min`` over a struct, combined per partition). A window's keys
all close in the same micro-batch, so ``foreachBatch`` collects each closed
window into its FeatureCollection and writes the snapshots table, the
published messages and the log, keyed by batch id: a replayed batch replaces
its own output instead of duplicating it. With one stateful operator per
query, late rows are judged against everything read in earlier batches
(``STRICT_LATENESS``).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from geosnap.functions import geojson
from geosnap.functions.parsing import LENIENT, TYPED
from geosnap.functions.windows import LENIENT_BUFFER_MS, TYPED_WINDOW_MS
from geosnap.operators import readings
from geosnap.operators.dedup import keep_first
from geosnap.operators.snapshots import reading_feature, shard_of
from geosnap.session import run_dir
from geosnap.sources import sinks, tables
from geosnap.streaming.common import (
    FLUSH_NAME,
    FLUSH_TIME,
    STRICT_LATENESS,
    dropped_by_watermark,
    ensure_folder,
    run_available_now,
    late_rows,
    run_flushed,
    source_with_control,
    start_query,
)

# Per profile: event-time column, tie-break, window length, typed form.
STREAM_CLOCKS = {
    TYPED: ("publish_ts", "message_id", TYPED_WINDOW_MS, True),
    LENIENT: ("arrival_ts", "message_id", LENIENT_BUFFER_MS, False),
}


def _interval(ms: int) -> str:
    return f"{int(ms)} milliseconds"


def windowed_first(stream: DataFrame, ts: str, tiebreak: str, length_ms: int, lateness_ms: int,
                   payload: list[str]) -> DataFrame:
    """Per event-time window and name, the whole row with the smallest (ts, tiebreak); rows are counted on both sides."""
    marked = stream.observe("read", F.count(F.lit(1)).alias("rows")).withWatermark(ts, _interval(lateness_ms))
    first = marked.groupBy(F.window(ts, _interval(length_ms)).alias("window"), "nombre").agg(
        F.min(F.struct(ts, tiebreak, *payload)).alias("_first"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return first.select(
        "window", "nombre", *[F.col(f"_first.{c}").alias(c) for c in (ts, tiebreak, *payload)], "_rows"
    ).observe("emitted", F.sum("_rows").alias("rows"))


def plain_windows(batch: DataFrame) -> DataFrame:
    """The rows of :func:`windowed_first` with the window's start and end as plain columns."""
    return batch.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *[c for c in batch.columns if c != "window"],
    )


def closed_window_snapshots(kept: DataFrame, ts: str, tiebreak: str, typed: bool) -> DataFrame:
    """Snapshots of the windows closed in one micro-batch (a batch DataFrame).

    The streaming operator emits every (window, name) key of a window in the
    batch in which the watermark passes the window's end, so each batch holds
    whole windows: collecting them here needs no second stateful operator.
    """
    item = F.struct(ts, tiebreak, reading_feature(typed).alias("feature"))
    collected = kept.groupBy("window_start", "window_end").agg(F.sort_array(F.collect_list(item)).alias("_items"))
    return collected.select(
        "window_start",
        "window_end",
        geojson.to_geojson(geojson.feature_collection(F.col("_items.feature"))).alias("geojson"),
    )


SNAPSHOTS_SCHEMA = "window_start timestamp, window_end timestamp, geojson string, batch_id bigint"


#: A message sink of the caller's choice: a Spark format and its options.
Sink = tuple[str, Mapping[str, str]]


def _snapshot_sink(out: str, profile: str, sink: Sink | None) -> Callable[[DataFrame, int], None]:
    send = sinks.message_sink(*sink) if sink else None
    log = profile == LENIENT
    ts, tiebreak, _, typed = STREAM_CLOCKS[profile]

    def write(batch: DataFrame, batch_id: int) -> None:
        # Several outputs come from one micro-batch: compute it once (as plain columns).
        kept = plain_windows(batch)
        kept.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            sinks.write_batch(closed_window_snapshots(kept, ts, tiebreak, typed), batch_id, f"{out}/snapshots")
        finally:
            kept.unpersist()
        written = (
            batch.sparkSession.read.schema(SNAPSHOTS_SCHEMA).parquet(f"{out}/snapshots")
            .where(F.col(sinks.BATCH_ID) == batch_id)
        )
        published = written.select("window_start", F.col("geojson").alias("value"))
        if send is None:
            sinks.write_batch(published, batch_id, f"{out}/published")
        else:
            send(published)
        if log:
            sinks.write_batch(written.drop(sinks.BATCH_ID).withColumn("emitted_at", F.current_timestamp()),
                              batch_id, f"{out}/snapshot_log")

    return write


def _record(spark: SparkSession, out: str, name: str, progress: list[dict], late: int | None = None) -> None:
    """Append the run's batch count and late-row counts to a small metrics table.

    ``late_rows_total`` is exact and counts the job's whole life so far (see
    :func:`geosnap.streaming.common.late_rows`).
    ``dropped_by_spark`` is Spark's own operator counter for this run, which
    counts combined groups rather than input rows.
    """
    row = [(name, len(progress), late, dropped_by_watermark(progress))]
    schema = "job string, batches bigint, late_rows_total bigint, dropped_by_spark bigint"
    spark.createDataFrame(row, schema).write.mode("append").parquet(f"{out}/metrics")


ACCEPTED_COLUMNS = ["message_id", "publish_ts", "arrival_ts", "nombre", "latitud", "longitud", "aceleracion"]
ACCEPTED_SCHEMA = (
    "message_id bigint, publish_ts timestamp, arrival_ts timestamp, nombre string, latitud double, "
    "longitud double, aceleracion double"
)
PARSED_SCHEMA = (
    "message_id bigint, publish_ts timestamp, arrival_ts timestamp, value string, reject_reason string, "
    "nombre string, latitud double, longitud double, aceleracion double, status string"
)


def _parse_writer(log: DataFrame, out: str, profile: str) -> DataStreamWriter:
    """Parse the log stream once into ``<out>/parsed``, partitioned by ``status``.

    A stateless query with an exactly-once file sink: ``status=accepted``
    holds the readings (text dropped), ``status=rejected`` is the quarantine
    (text and reason kept).
    """
    parsed = readings.parse_messages(log, profile)
    status = F.when(F.col("reject_reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    staged = parsed.withColumn("status", status).withColumn(
        "value", F.when(F.col("status") == "rejected", F.col("value"))
    )
    return staged.writeStream.format("parquet").partitionBy("status").option("path", f"{out}/parsed")


def _snapshot_writer(spark: SparkSession, out: str, profile: str, lateness_ms: int, sink: Sink | None) -> DataStreamWriter:
    """Close windows over the accepted readings of ``<out>/parsed`` and those of ``<out>/control``."""
    parsed = spark.readStream.schema(PARSED_SCHEMA).parquet(f"{out}/parsed")
    accepted = parsed.where(F.col("status") == "accepted").select(*ACCEPTED_COLUMNS)
    control_rows = spark.readStream.schema(ACCEPTED_SCHEMA).parquet(f"{out}/control")
    ts, tiebreak, length, _ = STREAM_CLOCKS[profile]
    kept = windowed_first(accepted.unionByName(control_rows), ts, tiebreak, length, lateness_ms,
                          ["latitud", "longitud", "aceleracion"])
    return kept.writeStream.outputMode("append").foreachBatch(_snapshot_sink(out, profile, sink))


def start_snapshots(spark: SparkSession, log: DataFrame, out: str, profile: str = TYPED, lateness_ms: int = 0,
                    every_ms: int = TYPED_WINDOW_MS, sink: Sink | None = None) -> list[StreamingQuery]:
    """Start the snapshot job over any stream of messages and leave it running; return its two queries.

    ``log`` is a streaming frame (message_id, publish_ts, arrival_ts, value)
    from a source of the caller's choice, whose options bound each batch. The
    windowing query takes up each parsed batch as it is committed. Every closed
    window is published as one message (window_start, value) to ``sink``, a
    format with its options, or to ``<out>/published``. Stop both queries to end
    the job; the same ``out`` resumes it.
    """
    spark.createDataFrame([], ACCEPTED_SCHEMA).write.mode("append").parquet(f"{out}/control")
    every = {"processingTime": _interval(every_ms)}
    parse = start_query(spark, _parse_writer(log, out, profile), f"{out}/checkpoints/parse", **every)
    windows = _snapshot_writer(spark, out, profile, lateness_ms, sink)
    return [parse, start_query(spark, windows, f"{out}/checkpoints/snapshots", STRICT_LATENESS, **every)]


def run_snapshot_stream(
    spark: SparkSession,
    log_path: str,
    out: str,
    profile: str,
    lateness_ms: int = 0,
    max_files_per_trigger: int | None = None,
    flush: bool = True,
) -> DataFrame:
    """Run the snapshot job of ``profile`` over the log at ``log_path``; return the snapshots table."""
    log = tables.stream_table(spark, "", "device_messages", max_files_per_trigger, path=log_path)
    return run_snapshots(spark, log, out, profile, lateness_ms, flush)


def run_snapshots(spark: SparkSession, log: DataFrame, out: str, profile: str = TYPED, lateness_ms: int = 0,
                  flush: bool = True, sink: Sink | None = None) -> DataFrame:
    """Run the snapshot job over everything a stream of messages has now; return the snapshots table.

    Two chained queries, each restartable from its own checkpoint: the first
    parses every message once into the status-partitioned ``parsed`` table
    (its rejected part is the quarantine); the second streams the accepted
    readings from that table's commit log, closes windows on the watermark
    and writes the snapshots, the published messages and, for the lenient
    profile, the snapshot log. With ``flush`` (a finite replay) a far-future
    reading is put in the control folder first: it is read in the same
    micro-batch as the data, so it makes no real row late, and the no-data
    batch Spark runs after it closes every real window. ``sink`` is as in
    :func:`start_snapshots`.
    """
    control = f"{out}/control"
    spark.createDataFrame([], ACCEPTED_SCHEMA).write.mode("append").parquet(control)
    run_available_now(_parse_writer(log, out, profile), f"{out}/checkpoints/parse")
    if flush:
        flush_row = [(2**62, FLUSH_TIME, FLUSH_TIME, FLUSH_NAME, None, None, None)]
        spark.createDataFrame(flush_row, ACCEPTED_SCHEMA).write.mode("append").parquet(control)

    writer = _snapshot_writer(spark, out, profile, lateness_ms, sink)
    progress = run_available_now(writer, f"{out}/checkpoints/snapshots", conf=STRICT_LATENESS, spark=spark)
    late = late_rows(spark, f"{out}/row_counts", progress, f"{out}/checkpoints/snapshots")
    _record(spark, out, "snapshots_metrics", progress, late)
    return spark.read.schema(SNAPSHOTS_SCHEMA).parquet(f"{out}/snapshots").drop(sinks.BATCH_ID)


def snapshots_typed_stream(spark: SparkSession, tables_dir: str, allowed_lateness_ms: int = 0,
                           out_dir: str | None = None, flush: bool | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """The typed snapshot job run continuously over the log, each 500 ms window closed once.

    ``flush`` closes the last windows of a finite replay, after which the job is
    finished. By default that happens only without ``out_dir``, where no later
    run can follow. ``max_files_per_trigger`` bounds the batches that parse the log.
    """
    out = out_dir or run_dir(spark, "snapshots_typed_stream")
    return run_snapshot_stream(spark, tables.table_path(tables_dir, "device_messages"), out, TYPED,
                               allowed_lateness_ms, max_files_per_trigger, out_dir is None if flush is None else flush)


def snapshots_lenient_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             flush: bool | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """The lenient snapshot job run continuously over the log, with a snapshot log.

    Buffers come from the stored arrival time, which is also the read order,
    so no row is late and the result does not depend on batch timing.
    """
    out = out_dir or run_dir(spark, "snapshots_lenient_stream")
    return run_snapshot_stream(spark, tables.table_path(tables_dir, "device_messages"), out, LENIENT, 0,
                               max_files_per_trigger, out_dir is None if flush is None else flush)


def snapshots_to_sinks(spark: SparkSession, tables_dir: str, formats: Sequence[str] = ("parquet", "json"),
                       out_dir: str | None = None) -> DataFrame:
    """Publish the typed snapshots to one folder of each format, and read every message back as its features.

    The job is the same for any sink; only the format and its options differ.
    The allowed lateness covers the log's largest delay, so no reading is late.
    Returns sink, window_start, pos (0-based, within the snapshot), nombre,
    longitud, latitud and aceleracion.
    """
    out = out_dir or run_dir(spark, "snapshots_to_sinks")
    delay = F.unix_millis("arrival_ts") - F.unix_millis("publish_ts")
    longest = tables.device_messages(spark, tables_dir).agg(F.max(delay)).first()[0] or 0
    found = []
    for fmt in formats:
        log = tables.stream_table(spark, tables_dir, "device_messages")
        path = f"{out}/{fmt}-messages"
        run_snapshots(spark, log, f"{out}/{fmt}-job", TYPED, max(0, longest) + 1, sink=(fmt, {"path": path}))
        try:
            messages = spark.read.schema("window_start timestamp, value string").format(fmt).load(path)
        except AnalysisException:  # no window, no message
            messages = spark.createDataFrame([], "window_start timestamp, value string")
        features = messages.select("window_start", F.posexplode(geojson.snapshot_features("value")).alias("pos", "feature"))
        found.append(features.select(
            F.lit(fmt).alias("sink"), "window_start", F.col("pos").cast("bigint").alias("pos"),
            *[F.col(f"feature.{c}").alias(c) for c in ("nombre", "longitud", "latitud", "aceleracion")],
        ))
    return reduce(DataFrame.unionByName, found)


def finalize_windows(spark: SparkSession, tables_dir: str, allowed_lateness_ms: int = 0,
                     out_dir: str | None = None, log_path: str | None = None,
                     max_files_per_trigger: int | None = None, flush: bool | None = None) -> DataFrame:
    """Each 500 ms publish window emitted once when the watermark passes it, with its row count.

    Late rows are dropped; their number is appended to the run's ``metrics`` table.
    """
    out = out_dir or run_dir(spark, "finalize_windows")
    log_path = log_path or tables.table_path(tables_dir, "device_messages")
    control = f"{out}/control"
    ensure_folder(spark, control, "device_messages")

    def run() -> list[dict]:
        source = source_with_control(spark, log_path, "device_messages", control, max_files_per_trigger)
        accepted = readings.accepted_readings(source, TYPED).observe("read", F.count(F.lit(1)).alias("rows"))
        accepted = accepted.withWatermark("publish_ts", _interval(allowed_lateness_ms))
        counts = accepted.groupBy(F.window("publish_ts", _interval(TYPED_WINDOW_MS)).alias("window")).agg(
            F.count(F.lit(1)).alias("_rows")
        ).withColumnRenamed("_rows", "readings")
        rows = counts.select(F.col("window.start").alias("window_start"), "readings")
        rows = rows.observe("emitted", F.sum("readings").alias("rows"))
        writer = rows.writeStream.outputMode("append").format("parquet").option("path", f"{out}/windows")
        return run_available_now(writer, f"{out}/checkpoints/windows", conf=STRICT_LATENESS, spark=spark)

    progress = run_flushed(spark, run, control, "device_messages", max_files_per_trigger is not None,
                           out_dir is None if flush is None else flush)
    late = late_rows(spark, f"{out}/row_counts", progress, f"{out}/checkpoints/windows")
    _record(spark, out, "windows_metrics", progress, late)
    return spark.read.schema("window_start timestamp, readings bigint").parquet(f"{out}/windows")


def first_per_device_stream(spark: SparkSession, tables_dir: str, allowed_lateness_ms: int = 0,
                            out_dir: str | None = None, readings_path: str | None = None,
                            max_files_per_trigger: int | None = None, flush: bool | None = None) -> DataFrame:
    """First reading per 500 ms window and name over the readings read as a stream."""
    out = out_dir or run_dir(spark, "first_per_device_stream")
    path = readings_path or tables.table_path(tables_dir, "device_readings")
    control = f"{out}/control"
    ensure_folder(spark, control, "device_readings")

    def run() -> list[dict]:
        source = source_with_control(spark, path, "device_readings", control, max_files_per_trigger)
        kept = windowed_first(source, "ts", "seq", TYPED_WINDOW_MS, allowed_lateness_ms,
                              ["latitud", "longitud", "aceleracion"])
        rows = kept.select(
            F.col("window.start").alias("window_start"), "seq", "ts", "nombre", "latitud", "longitud",
            "aceleracion", "_rows",
        )
        writer = rows.writeStream.outputMode("append").format("parquet").option("path", f"{out}/first")
        return run_available_now(writer, f"{out}/checkpoints/first", conf=STRICT_LATENESS, spark=spark)

    progress = run_flushed(spark, run, control, "device_readings", max_files_per_trigger is not None,
                           out_dir is None if flush is None else flush)
    late = late_rows(spark, f"{out}/row_counts", progress, f"{out}/checkpoints/first")
    _record(spark, out, "first_metrics", progress, late)
    schema = ("window_start timestamp, seq bigint, ts timestamp, nombre string, latitud double, "
              "longitud double, aceleracion double")
    return spark.read.schema(schema).parquet(f"{out}/first")


def distinct_by_device_stream(spark: SparkSession, tables_dir: str, allowed_lateness_ms: int = 0,
                              out_dir: str | None = None, log_path: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Any one reading per 500 ms publish window and name, deduplicated on the stream.

    Streaming ``dropDuplicates`` on (window, name) emits the first row it
    meets at once and remembers the key until the watermark passes the
    window, so no flush is needed and a name appears once per window even
    when its rows span batches. Rows behind the watermark are dropped.
    """
    out = out_dir or run_dir(spark, "distinct_by_device_stream")
    log_path = log_path or tables.table_path(tables_dir, "device_messages")
    source = tables.stream_table(spark, "", "device_messages", max_files_per_trigger, path=log_path)
    accepted = readings.accepted_readings(source, TYPED).withWatermark("publish_ts", _interval(allowed_lateness_ms))
    windowed = accepted.withColumn("window", F.window("publish_ts", _interval(TYPED_WINDOW_MS)))
    kept = windowed.dropDuplicates(["window", "nombre"])
    rows = kept.select(
        F.col("window.start").alias("window_start"), "nombre", "message_id", "latitud", "longitud", "aceleracion"
    )
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", f"{out}/distinct")
    progress = run_available_now(writer, f"{out}/checkpoints/distinct", conf=STRICT_LATENESS, spark=spark)
    _record(spark, out, "distinct_metrics", progress)
    schema = ("window_start timestamp, nombre string, message_id bigint, latitud double, longitud double, "
              "aceleracion double")
    return spark.read.schema(schema).parquet(f"{out}/distinct")


def read_messages_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None, log_path: str | None = None) -> DataFrame:
    """Replay the log as a stream with its fixed schema into an exactly-once file sink.

    The file sink commits each batch in its metadata log and the source saves
    its read position in the checkpoint, so a restart neither loses nor
    repeats rows. Returns the sink read back: every stored row once.
    """
    out = out_dir or run_dir(spark, "read_messages")
    raw = tables.stream_table(spark, tables_dir, "device_messages", max_files_per_trigger, path=log_path)
    run_available_now(raw.writeStream.format("parquet").option("path", f"{out}/messages"),
                      f"{out}/checkpoints/messages")
    return spark.read.schema(tables.schema_of("device_messages")).parquet(f"{out}/messages")


def arrival_buffers_live(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         buffer_ms: int = LENIENT_BUFFER_MS, max_files_per_trigger: int | None = None,
                         largest: int = 10_000) -> DataFrame:
    """Lenient snapshots cut by processing time: one snapshot per non-empty micro-batch.

    This is the live form of the arrival buffers: the trigger fires every
    ``buffer_ms`` and each micro-batch is one buffer. Its content depends on
    batch timing; for repeatable buffers use the stored arrival time
    (``snapshots_lenient``). A buffer of more than ``largest`` devices, such as a
    backlog read at the start, is dealt by name into shards of about that size,
    each a snapshot of its own. Returns: batch_id, shard, emitted_at, geojson.
    """
    out = out_dir or run_dir(spark, "arrival_buffers_live")
    raw = tables.stream_table(spark, tables_dir, "device_messages", max_files_per_trigger)
    accepted = readings.accepted_readings(raw, LENIENT)

    def snapshot_batch(batch: DataFrame, batch_id: int) -> None:
        kept = keep_first(batch, ["nombre"], ["arrival_ts", "message_id"]).persist(StorageLevel.MEMORY_AND_DISK)
        shard = shard_of("nombre", max(1, -(-kept.count() // largest))).alias("shard")
        item = F.struct("arrival_ts", "message_id", reading_feature(False).alias("feature"))
        # An empty buffer has no shard and publishes nothing.
        items = kept.groupBy(shard).agg(F.sort_array(F.collect_list(item)).alias("_items"))
        snap = items.select(
            "shard",
            F.current_timestamp().alias("emitted_at"),
            geojson.to_geojson(geojson.feature_collection(F.col("_items.feature"))).alias("geojson"),
        )
        sinks.write_batch(snap, batch_id, f"{out}/buffers")
        kept.unpersist()

    writer = (
        accepted.writeStream.foreachBatch(snapshot_batch)
        .option("checkpointLocation", f"{out}/checkpoints/buffers")
        .trigger(processingTime=_interval(buffer_ms))
    )
    query = writer.start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    schema = "shard int, emitted_at timestamp, geojson string, batch_id bigint"
    return spark.read.schema(schema).parquet(f"{out}/buffers").select("batch_id", "shard", "emitted_at", "geojson")
