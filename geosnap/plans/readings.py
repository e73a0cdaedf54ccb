"""Jobs over the typed readings table (``device_readings``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosnap.functions import geojson
from geosnap.functions.markers import OPACITY, marker_color, marker_columns, marker_label, marker_radius
from geosnap.functions.windows import TYPED_WINDOW_MS, window_end, window_start
from geosnap.operators import snapshots
from geosnap.session import run_dir
from geosnap.sources import sinks, tables

NUMBERS = ["latitud", "longitud", "aceleracion"]

# Reference SQL (DuckDB, tables registered as views by name) for the queries
# below whose result plain SQL states exactly. Window starts are computed on
# epoch microseconds, as the Spark plans do.

READING_WINDOWS_SQL = """
SELECT seq, ts,
       to_timestamp(0) + to_microseconds(epoch_us(ts) - ((epoch_us(ts) % 500000) + 500000) % 500000)
           AS window_start,
       to_timestamp(0) + to_microseconds(epoch_us(ts) - ((epoch_us(ts) % 500000) + 500000) % 500000 + 500000)
           AS window_end
FROM device_readings
"""

FIRST_READING_PER_WINDOW_SQL = """
WITH w AS (
  SELECT *, epoch_us(ts) - ((epoch_us(ts) % 500000) + 500000) % 500000 AS w_us FROM device_readings
)
SELECT to_timestamp(0) + to_microseconds(w_us) AS window_start, seq, ts, nombre, latitud, longitud, aceleracion
FROM w
QUALIFY row_number() OVER (PARTITION BY w_us, nombre ORDER BY ts, seq) = 1
"""

MARKER_RADIUS_SQL = """
SELECT seq, aceleracion,
       CASE WHEN aceleracion IS NULL OR isnan(aceleracion) THEN NULL
            ELSE 10.0 + least(greatest(aceleracion / 10.0, 0.0), 80.0) END AS radius
FROM device_readings
"""

MARKER_COLOR_SQL = """
WITH v AS (
  SELECT seq, aceleracion, least(greatest(aceleracion, 0.0), 900.0) AS v
  FROM device_readings
), seg AS (
  SELECT *, least(floor(v / 100), 8)::INTEGER AS i FROM v
), stops AS (
  SELECT *, v - 100 * i AS t,
         [115, 129, 144, 160, 177, 188, 205, 218, 228, 255] AS r,
         [252, 227, 199, 171, 141, 121, 90, 68, 50, 0] AS g
  FROM seg
)
SELECT seq, aceleracion,
       CASE WHEN aceleracion IS NULL OR isnan(aceleracion) THEN NULL
            ELSE printf('#%02x%02x%02x',
                        floor((r[i + 1] * 100 + (r[i + 2] - r[i + 1]) * t + 50) / 100)::INTEGER,
                        floor((g[i + 1] * 100 + (g[i + 2] - g[i + 1]) * t + 50) / 100)::INTEGER,
                        0) END AS color,
       0.8::DOUBLE AS opacity
FROM stops
"""


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.device_readings(spark, tables_dir)


def heartbeat_value() -> F.Column:
    """The JSON heartbeat a phone sends for a reading; null fields are left out."""
    return geojson.to_geojson(F.struct("nombre", *NUMBERS))


def encode_heartbeats(df: DataFrame, keys: list[str], path: str) -> DataFrame:
    """Append each row as a heartbeat message to the log table at ``path`` and return the log.

    Rows with NaN or an infinite number cannot be written as JSON. They go,
    unchanged, to the table's partition ``status=rejected``; both parts come from
    one pass over the rows.
    """
    ok = geojson.encodable(*NUMBERS)
    fields = [F.when(~F.col("_ok"), F.col(c)).alias(c) for c in ("nombre", *NUMBERS)]
    staged = df.withColumn("_ok", ok).select(
        *keys, F.when(F.col("_ok"), heartbeat_value()).alias("value"), *fields,
        F.when(F.col("_ok"), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
    )
    sinks.write_table(staged, path, mode="append", partition_by=["status"])
    log = df.sparkSession.read.schema(staged.schema).parquet(path)
    return log.where(F.col("status") == "accepted").select(*keys, "value")


def ingest_readings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Encode every stored reading as a JSON heartbeat and append it to the message log.

    Returns the appended log (seq, ts, value), read back from its folder.
    """
    out = out_dir or run_dir(spark, "ingest_readings")
    return encode_heartbeats(_readings(spark, tables_dir), ["seq", "ts"], f"{out}/message_log")


def point_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading as a GeoJSON Point feature struct; nulls stay null."""
    r = _readings(spark, tables_dir)
    return r.select("seq", geojson.point_feature("longitud", "latitud", "nombre", "aceleracion").alias("feature"))


def _encode(spark: SparkSession, tables_dir: str, typed: bool) -> DataFrame:
    r = _readings(spark, tables_dir).where(geojson.encodable(*NUMBERS))
    feature = snapshots.reading_feature(typed)
    return r.select("seq", geojson.to_geojson(feature).alias("geojson"))


def encode_geojson_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading as compact typed GeoJSON Feature text (unknowns as 0.0)."""
    return _encode(spark, tables_dir, typed=True)


def encode_geojson_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading as compact lenient GeoJSON Feature text (unknowns left out)."""
    return _encode(spark, tables_dir, typed=False)


def marker_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct device name with its map label."""
    names = _readings(spark, tables_dir).select("nombre").distinct()
    return names.select("nombre", marker_label("nombre").alias("label"))


def marker_radius_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marker radius of every stored reading."""
    r = _readings(spark, tables_dir)
    return r.select("seq", "aceleracion", marker_radius("aceleracion").alias("radius"))


def marker_color_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marker colour and opacity of every stored reading."""
    r = _readings(spark, tables_dir)
    return r.select("seq", "aceleracion", marker_color("aceleracion").alias("color"),
                    F.lit(OPACITY).alias("opacity"))


def tumbling_windows(spark: SparkSession, tables_dir: str, length_ms: int = TYPED_WINDOW_MS) -> DataFrame:
    """Every stored reading with its epoch-aligned event-time window."""
    r = _readings(spark, tables_dir)
    return r.select("seq", "ts", window_start("ts", length_ms).alias("window_start")).withColumn(
        "window_end", window_end("window_start", length_ms)
    )


def first_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first whole reading per 500 ms window and name, by (ts, seq)."""
    kept = snapshots.first_per_window(_readings(spark, tables_dir), "ts", "seq", TYPED_WINDOW_MS)
    return kept.select("window_start", "seq", "ts", "nombre", "latitud", "longitud", "aceleracion")


def collect_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each 500 ms window's first-per-device features in one array (order open)."""
    kept = snapshots.first_per_window(_readings(spark, tables_dir), "ts", "seq", TYPED_WINDOW_MS)
    return snapshots.collect_features(kept, snapshots.reading_feature(False), None)


def feature_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each 500 ms window's first-per-device features as a FeatureCollection struct."""
    kept = snapshots.first_per_window(_readings(spark, tables_dir), "ts", "seq", TYPED_WINDOW_MS)
    collected = snapshots.collect_features(kept, snapshots.reading_feature(False), ["ts", "seq"])
    return collected.select("window_start", geojson.feature_collection("features").alias("collection"))


def readings_snapshots(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed GeoJSON snapshots straight from the readings table, written as a table."""
    out = out_dir or run_dir(spark, "readings_snapshots")
    snaps = snapshots.snapshots(_readings(spark, tables_dir), "ts", "seq", TYPED_WINDOW_MS, typed=True)
    sinks.write_table(snaps, f"{out}/snapshots")
    return spark.read.schema(snaps.schema).parquet(f"{out}/snapshots")


def readings_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Styled markers for every 500 ms window straight from the readings (nulls kept)."""
    rows = snapshots.window_device_rows(_readings(spark, tables_dir), "ts", "seq", TYPED_WINDOW_MS)
    return rows.select("window_start", "pos", "nombre", "longitud", "latitud", "aceleracion").withColumns(
        marker_columns("nombre", "aceleracion")
    )
