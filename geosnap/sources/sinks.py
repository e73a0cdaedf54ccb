"""Where jobs write: tables, the published message folder, logs and fan-out sinks.

Every write goes to a folder the caller names (normally under the shared
folder of :func:`geosnap.session.run_dir`). Batch writes use Spark's job
commit; a rerun with ``overwrite`` replaces the folder, and published messages are only ever added. Streaming writes go
through ``foreachBatch`` keyed by the batch id, which makes a replayed batch
overwrite its own earlier attempt instead of adding a copy.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException, IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosnap.functions.windows import utc_day

BATCH_ID = "batch_id"


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
) -> str:
    """Write ``df`` as a table folder and return the path."""
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def publish(messages: DataFrame, folder: str, key: str = "window_start", value: str = "value") -> str:
    """Publish one message per row (``key``, a time, and ``value``, a text) to ``folder``, by UTC day.

    Messages whose key the folder already holds are not written again, so after
    a rerun, or a restart of a stopped run, a consumer that follows the folder
    has seen each message once. Only days that ``messages`` touches are read.
    """
    messages = messages.select(key, value, utc_day(key).alias("day"))
    try:
        published = messages.sparkSession.read.schema(messages.schema).parquet(folder)
    except AnalysisException:  # nothing published yet
        return write_table(messages, folder, mode="append", partition_by=["day"])
    days = [r.day for r in messages.select("day").distinct().collect()]
    published = published.where(F.col("day").isin(days)).select(key)
    return write_table(messages.join(published, key, "left_anti"), folder, mode="append", partition_by=["day"])


def read_published(spark: SparkSession, folder: str, key: str = "window_start", value: str = "value") -> DataFrame:
    """The messages of a folder written by :func:`publish`."""
    return spark.read.schema(f"{key} timestamp, {value} string, day date").parquet(folder).select(key, value)


def message_sink(fmt: str, options: Mapping[str, str], key: str = "window_start") -> Callable[[DataFrame], None]:
    """A function that appends messages to the sink a caller names, each message once.

    A micro-batch can only be repeated when its query starts again, so the first
    batch is compared with what the sink holds already. A sink that can only be
    written may then get that batch's messages twice.
    """
    started = []

    def write(messages: DataFrame) -> None:
        if not started:
            started.append(True)
            try:
                stored = messages.sparkSession.read.schema(messages.schema).format(fmt).options(**options).load()
                messages = messages.join(stored.select(key), key, "left_anti").select(messages.columns)
            except (AnalysisException, IllegalArgumentException):  # nothing published yet, or nothing to be read there
                pass
        messages.write.format(fmt).options(**options).mode("append").save()

    return write


def write_batch(batch: DataFrame, batch_id: int, path: str, fmt: str = "parquet") -> None:
    """Idempotent write of one micro-batch: replaces the batch's own partition only."""
    (
        batch.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_ID)
        .format(fmt)
        .save(path)
    )


def fan_out(batch: DataFrame, sinks: Mapping[str, str], batch_id: int, label: str = "sink") -> None:
    """Write the same rows of a micro-batch to every named sink, each row with its sink's name in ``label``."""
    for name, path in sinks.items():
        write_batch(batch.select(F.lit(name).alias(label), *batch.columns), batch_id, path)


def batch_writer(path: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes each batch idempotently to ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, path, fmt)

    return write
