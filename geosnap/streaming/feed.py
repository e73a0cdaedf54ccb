"""Streaming jobs on the map side: the audit log, fan-out and the live current view."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosnap.functions.parsing import strict_json
from geosnap.operators import feed as feed_ops
from geosnap.session import configure, run_dir
from geosnap.sources import sinks, tables
from geosnap.streaming.common import run_available_now

MARKERS_SCHEMA = (
    "message_id bigint, pos bigint, nombre string, longitud double, latitud double, aceleracion double, "
    "label string, radius double, color string, opacity double"
)
POINTER_SCHEMA = "publish_us bigint, message_id bigint"


def run_snapshot_log(spark: SparkSession, feed_path: str, out: str, max_files_per_trigger: int | None = None
                     ) -> DataFrame:
    """Append every received feed row, unchanged, to the audit table with its log time.

    ``emitted_at`` is the wall clock of the micro-batch that logged the row.
    Batches are written idempotently by id, so a restart adds no copies.
    """
    feed = tables.stream_table(spark, "", "map_feed", max_files_per_trigger, path=feed_path)

    def log_batch(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch.withColumn("emitted_at", F.current_timestamp()), batch_id, f"{out}/audit")

    run_available_now(feed.writeStream.foreachBatch(log_batch), f"{out}/checkpoints/audit")
    schema = ("message_id bigint, publish_ts timestamp, arrival_ts timestamp, value string, "
              "emitted_at timestamp, batch_id bigint")
    return spark.read.schema(schema).parquet(f"{out}/audit").drop(sinks.BATCH_ID)


def fan_out_stream(spark: SparkSession, tables_dir: str, sink_names: Sequence[str] = ("map", "viewer"),
                   out_dir: str | None = None) -> DataFrame:
    """Relay every parseable feed row, unchanged, to every named sink, exactly once across restarts.

    Rows that are not exactly one strict JSON value go to a rejects table.
    Returns the sinks read back: sink, message_id, arrival_ts, value.
    """
    out = out_dir or run_dir(spark, "fan_out_stream")
    configure(spark)
    feed = tables.stream_table(spark, tables_dir, "map_feed")
    paths = {name: f"{out}/sinks/{name}" for name in sink_names}

    def relay(batch: DataFrame, batch_id: int) -> None:
        checked = batch.withColumn("_ok", strict_json(F.col("value"))).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            sinks.write_batch(checked.where(~F.col("_ok")).drop("_ok"), batch_id, f"{out}/rejects")
            sinks.fan_out(checked.where("_ok").select("message_id", "arrival_ts", "value"), paths, batch_id)
        finally:
            checked.unpersist()

    run_available_now(feed.writeStream.foreachBatch(relay), f"{out}/checkpoints/relay")
    schema = "sink string, message_id bigint, arrival_ts timestamp, value string, batch_id bigint"
    parts = [spark.read.schema(schema).parquet(p).drop(sinks.BATCH_ID) for p in paths.values()]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def current_markers_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           feed_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the current markers table up to date while the feed streams in.

    Each batch finds its newest valid snapshot; only when it is newer, by
    ``(publish_ts, message_id)``, than the one behind the current view are the
    markers and the pointer to it overwritten. Older snapshots arriving late
    never replace a newer view, and a replayed batch rewrites the same result.
    """
    out = out_dir or run_dir(spark, "current_markers_stream")
    configure(spark)
    path = feed_path or tables.table_path(tables_dir, "map_feed")
    feed = tables.stream_table(spark, "", "map_feed", max_files_per_trigger, path=path)
    pointer_path = f"{out}/pointer"
    markers_path = f"{out}/current_markers"

    def update(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # Only the key of the batch's newest valid snapshot reaches the driver.
            newest = feed_ops.latest_snapshot(batch).select(F.unix_micros("publish_ts"), "message_id").first()
            if newest is None:
                return
            current = _read_optional(spark, pointer_path, POINTER_SCHEMA)
            current = current.first() if current is not None else None
            if current is not None and tuple(current) >= tuple(newest):
                return
            markers = feed_ops.current_markers(batch)
            sinks.write_table(markers, markers_path, mode="overwrite")
            pointer = spark.createDataFrame([tuple(newest)], POINTER_SCHEMA)
            sinks.write_table(pointer, pointer_path, mode="overwrite")
        finally:
            batch.unpersist()

    run_available_now(feed.writeStream.foreachBatch(update), f"{out}/checkpoints/markers")
    markers = _read_optional(spark, markers_path, MARKERS_SCHEMA)
    return markers if markers is not None else spark.createDataFrame([], MARKERS_SCHEMA)


def _read_optional(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The table at ``path``, or None when nothing has been written there yet."""
    try:
        df = spark.read.schema(schema).parquet(path)
        df.schema  # resolves the path
        return df
    except AnalysisException:
        return None
