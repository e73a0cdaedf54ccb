"""Fixed-schema readers for the tables geosnap works on.

A folder holds one Parquet table per name (``<folder>/<name>.parquet``). Every
reader passes the schema explicitly, so nothing is inferred and only the
columns a plan uses are read (Parquet column pruning and filter pushdown).

The same tables can be read as streams: the file source replays files in
order and saves its position in the query's checkpoint, which replaces the
broker's acknowledgements.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from geosnap import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def schema_of(name: str) -> StructType:
    try:
        return schemas.TABLES[name]
    except KeyError as exc:
        raise ValueError(f"unknown table {name!r}; expected one of {sorted(schemas.TABLES)}") from exc


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one table with its fixed schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(folder, name))


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
    path: str | None = None,
) -> DataFrame:
    """Streaming read of one table (or of ``path``) with its fixed schema.

    ``max_files_per_trigger`` bounds each micro-batch, which keeps state and
    batch sizes steady when a large backlog is replayed.
    """
    reader = spark.readStream.schema(schema_of(name)).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(stream_path(path or table_path(folder, name)))


def stream_path(path: str) -> str:
    """A path the file stream source can watch.

    The source watches a folder or a glob. A table stored as one file is
    watched through a glob that matches exactly that file.
    """
    if os.path.isfile(path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it has fewer partitions than the cluster.

    Parsing JSON costs far more CPU per row than reading it. A table stored as
    a few large unsplittable files would otherwise be parsed by a few tasks;
    a round-robin repartition lets every core share the parse. A large table
    already has more splits than cores and is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def device_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The raw heartbeat log: message_id, publish_ts, arrival_ts, value."""
    return read_table(spark, folder, "device_messages")


def device_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed heartbeats as phones produce them: seq, ts, nombre, position, score."""
    return read_table(spark, folder, "device_readings")


def sensor_events(spark: SparkSession, folder: str) -> DataFrame:
    """Raw phone sensor callbacks, one row per event."""
    return read_table(spark, folder, "sensor_events")


def map_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Published GeoJSON snapshots as the map side receives them."""
    return read_table(spark, folder, "map_feed")
