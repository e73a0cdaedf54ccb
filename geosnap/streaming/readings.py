"""Streaming ingest: typed readings encoded as heartbeat messages, appended to the log."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from geosnap.functions import geojson
from geosnap.plans.readings import NUMBERS, heartbeat_value
from geosnap.session import run_dir
from geosnap.sources import sinks, tables
from geosnap.streaming.common import run_available_now


def ingest_readings_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           readings_path: str | None = None, max_files_per_trigger: int | None = None
                           ) -> DataFrame:
    """Encode readings as JSON heartbeats continuously and append them to the message log.

    Rows holding NaN or an infinite number go to the rejects. Both outputs are
    written per batch id, so a batch replayed after a restart overwrites its
    own earlier attempt and the log never gets a second copy.
    Returns the appended log: seq, ts, value.
    """
    out = out_dir or run_dir(spark, "ingest_readings_stream")
    path = readings_path or tables.table_path(tables_dir, "device_readings")
    stream = tables.stream_table(spark, "", "device_readings", max_files_per_trigger, path=path)
    ok = geojson.encodable(*NUMBERS)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            sinks.write_batch(batch.where(~ok), batch_id, f"{out}/rejects")
            sinks.write_batch(batch.where(ok).select("seq", "ts", heartbeat_value().alias("value")), batch_id,
                              f"{out}/message_log")
        finally:
            batch.unpersist()

    run_available_now(stream.writeStream.foreachBatch(ingest), f"{out}/checkpoints/ingest")
    schema = "seq bigint, ts timestamp, value string, batch_id bigint"
    return spark.read.schema(schema).parquet(f"{out}/message_log").drop(sinks.BATCH_ID)
