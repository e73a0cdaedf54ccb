"""Running streaming jobs to completion, restartably, and flushing their last windows.

A job here is a Structured Streaming query with a checkpoint under its run
folder. It is run with ``trigger(availableNow=True)``: it reads everything
the source holds now, in bounded micro-batches, then stops. Running it again
from the same checkpoint continues exactly where it stopped, which is also
how a job survives a restart.

Spark's watermark moves only with data, so the newest windows of a finite
replay stay open. :func:`write_flush_row` appends one far-future row to a
control folder that the job reads alongside its input (:func:`run_flushed`
decides when): the watermark then passes every real window, and the no-data
batch Spark runs next emits them. The row itself is never emitted, because
its own window stays open.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from geosnap.sources import tables

# Event time of flush rows: far beyond any real data, yet inside the range of
# every engine the rows may pass through (pandas nanosecond timestamps end in 2262).
FLUSH_TIME = _dt.datetime(2200, 1, 1, tzinfo=_dt.timezone.utc)
FLUSH_NAME = "__flush__"


# Late rows are judged against the watermark of the current micro-batch, that is
# against everything read in earlier batches. Spark does this when a query has a
# single stateful operator and multiple operators are not allowed; with several
# operators it judges against the previous batch's watermark instead.
STRICT_LATENESS = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}


def start_query(spark: SparkSession, writer: DataStreamWriter, checkpoint: str, conf: dict[str, str] | None = None,
                **trigger) -> StreamingQuery:
    """Start a query from ``checkpoint``. ``trigger`` is as in Spark, e.g. ``processingTime="500 milliseconds"``.

    ``conf`` holds settings for this query only: they are applied while it
    starts (a query keeps the settings it started with) and then restored.
    """
    saved = {key: spark.conf.get(key, None) for key in conf or {}}
    for key, value in (conf or {}).items():
        spark.conf.set(key, value)
    try:
        return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_available_now(writer: DataStreamWriter, checkpoint: str, conf: dict[str, str] | None = None,
                      spark: SparkSession | None = None) -> list[dict]:
    """Run a query over everything available now, from ``checkpoint``; return its progress."""
    # Keep the progress of every batch of the run, not only of the last hundred.
    conf = {"spark.sql.streaming.numRecentProgressUpdates": "1000000"} | (conf or {})
    query = start_query(spark or SparkSession.active(), writer, checkpoint, conf, availableNow=True)
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")
    return [p for p in query.recentProgress]


def dropped_by_watermark(progress: Iterable[dict]) -> int:
    """Rows the stateful operators dropped as late, summed over the given progress."""
    total = 0
    for p in progress:
        for op in p.get("stateOperators", []) or []:
            total += int(op.get("numRowsDroppedByWatermark", 0) or 0)
    return total


def source_with_control(
    spark: SparkSession, table_path: str, table: str, control_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The table as a stream, unioned with a control folder for flush rows."""
    data = tables.stream_table(spark, "", table, max_files_per_trigger, path=table_path)
    control = tables.stream_table(spark, "", table, path=control_dir)
    return data.unionByName(control)


def write_flush_row(spark: SparkSession, control_dir: str, table: str) -> None:
    """Append one far-future row of ``table``'s schema to the control folder."""
    schema = tables.schema_of(table)
    if table in ("device_messages", "map_feed"):
        row = (2**62, FLUSH_TIME, FLUSH_TIME, f'{{"nombre":"{FLUSH_NAME}"}}')
    elif table == "device_readings":
        row = (2**62, FLUSH_TIME, FLUSH_NAME, None, None, None)
    elif table == "sensor_events":
        row = (FLUSH_NAME, 2**62, FLUSH_TIME, "end", None, None, None, None, None, None)
    else:
        raise ValueError(f"no flush row for {table!r}")
    spark.createDataFrame([row], schema).write.mode("append").parquet(control_dir)


def ensure_folder(spark: SparkSession, path: str, table: str) -> None:
    """Create an empty table folder so a stream can watch it before any file arrives."""
    spark.createDataFrame([], tables.schema_of(table)).write.mode("append").parquet(path)


def run_flushed(spark: SparkSession, run, control_dir: str, table: str, rate_limited: bool,
                flush: bool = True) -> list[dict]:
    """Run a windowed job over a finite input so that every real window closes.

    With ``flush`` False the job just runs (a scheduled incremental run: the
    newest windows stay open until later data moves the watermark).

    Without a rate limit the whole input is one micro-batch, so the flush row
    is written first and read with the data (one run). With a rate limit the
    input spans several batches; the flush row must not arrive before them,
    so the job runs, the row is written, and the job resumes from its
    checkpoint.
    """
    if not flush:
        return run()
    if not rate_limited:
        write_flush_row(spark, control_dir, table)
        return run()
    progress = run()
    write_flush_row(spark, control_dir, table)
    return progress + run()


def open_state_rows(spark: SparkSession, checkpoint: str, count_field: str = "count") -> int:
    """Input rows held in the open (not yet emitted) groups of a query's aggregation state.

    Reads the state with Spark's state data source. The aggregation must carry
    one ``count`` aggregate; its buffer appears in the state as ``count_field``.
    """
    try:
        state = spark.read.format("statestore").load(checkpoint)
        fields = state.schema["value"].dataType.names
    except AnalysisException:
        return 0
    if count_field not in fields:
        return 0
    total = state.agg(F.sum(F.col("value").getField(count_field))).first()[0]
    return int(total or 0)


def observed_rows(progress: Iterable[dict], name: str) -> dict[int, int]:
    """Rows counted per batch by an observation ``name`` with one value, from the progress of a run."""
    found: dict[int, int] = {}
    for p in progress:
        values = (p.get("observedMetrics") or {}).get(name)
        if values is not None:
            found[p["batchId"]] = max(found.get(p["batchId"], 0), int(next(iter(values.asDict().values())) or 0))
    return found


def late_rows(spark: SparkSession, counts_path: str, progress: Iterable[dict], checkpoint: str,
              count_field: str = "count") -> int | None:
    """Rows that a windowed query has dropped as late since it was first started.

    Every row read is in an emitted window, in an open one, or dropped. The rows
    read and emitted are observed batch by batch (``read`` and ``emitted``) and
    saved under the batch's id; no input or output is read again. None when a
    run was cut off before the counts of its batches were saved.
    """
    read, emitted = (observed_rows(progress, name) for name in ("read", "emitted"))
    rows = [(batch, n, emitted.get(batch, 0)) for batch, n in read.items()]
    schema = "batch bigint, read bigint, emitted bigint"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(counts_path)
    saved = spark.read.schema(schema).parquet(counts_path).groupBy("batch").agg(F.max("read").alias("read"), F.max("emitted").alias("emitted"))
    batches, last, n_read, n_emitted = saved.agg(F.count("*"), F.max("batch"), F.sum("read"), F.sum("emitted")).first()
    if batches != (-1 if last is None else last) + 1:
        return None
    return (n_read or 0) - (n_emitted or 0) - open_state_rows(spark, checkpoint, count_field)
