"""Jobs over raw phone sensor events (``sensor_events``): the phone page as a Spark job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosnap.functions.sensors import MOTION, shake_intensity
from geosnap.functions.windows import HEARTBEAT_PERIOD_MS, TYPED_WINDOW_MS
from geosnap.operators import sensors, snapshots
from geosnap.plans.readings import encode_heartbeats
from geosnap.session import run_dir
from geosnap.sources import sinks, tables


# Reference SQL (DuckDB, tables registered as views by name).

SHAKE_INTENSITY_SQL = """
SELECT session_id, seq, ts,
       (coalesce(x, 0.0) * coalesce(x, 0.0) + coalesce(y, 0.0) * coalesce(y, 0.0)
        + coalesce(z, 0.0) * coalesce(z, 0.0)) / 3.0 AS aceleracion
FROM sensor_events
WHERE kind = 'motion'
"""

RUNNING_DEVICE_STATE_SQL = """
WITH e AS (SELECT DISTINCT * FROM sensor_events)
SELECT session_id, seq, ts,
       last_value(CASE WHEN kind = 'connect' THEN nombre END IGNORE NULLS) OVER w AS nombre,
       last_value(CASE WHEN kind = 'gps' THEN latitud END IGNORE NULLS) OVER w AS latitud,
       last_value(CASE WHEN kind = 'gps' THEN longitud END IGNORE NULLS) OVER w AS longitud,
       last_value(CASE WHEN kind = 'motion' THEN (coalesce(x, 0.0) * coalesce(x, 0.0)
                  + coalesce(y, 0.0) * coalesce(y, 0.0) + coalesce(z, 0.0) * coalesce(z, 0.0)) / 3.0 END
                  IGNORE NULLS) OVER w AS aceleracion
FROM e
WINDOW w AS (PARTITION BY session_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

HEARTBEAT_TICKS_SQL = """
WITH e AS (SELECT DISTINCT * FROM sensor_events WHERE kind IN ('motion', 'gps', 'connect', 'end')),
s AS (
  SELECT session_id, epoch_us(ts) AS lo,
         epoch_us(lead(ts) OVER (PARTITION BY session_id ORDER BY ts, seq)) AS hi,
         min(CASE WHEN kind = 'connect' THEN epoch_us(ts) END) OVER (PARTITION BY session_id) AS c,
         last_value(CASE WHEN kind = 'connect' THEN nombre END IGNORE NULLS) OVER w AS nombre,
         last_value(CASE WHEN kind = 'gps' THEN latitud END IGNORE NULLS) OVER w AS latitud,
         last_value(CASE WHEN kind = 'gps' THEN longitud END IGNORE NULLS) OVER w AS longitud,
         last_value(CASE WHEN kind = 'motion' THEN (coalesce(x, 0.0) * coalesce(x, 0.0)
                    + coalesce(y, 0.0) * coalesce(y, 0.0) + coalesce(z, 0.0) * coalesce(z, 0.0)) / 3.0 END
                    IGNORE NULLS) OVER w AS aceleracion
  FROM e
  WINDOW w AS (PARTITION BY session_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
k AS (
  SELECT *, greatest(1, ceil((lo - c) / 50000.0))::BIGINT AS k_lo,
         (ceil((hi - c) / 50000.0) - 1)::BIGINT AS k_hi
  FROM s WHERE c IS NOT NULL AND hi IS NOT NULL
)
SELECT session_id, to_timestamp(0) + to_microseconds(c + kk * 50000) AS ts,
       nombre, latitud, longitud, aceleracion
FROM k, unnest(range(k_lo, k_hi + 1)) AS r(kk)
WHERE k_lo <= k_hi
"""


SESSION_SUMMARY_SQL = """
WITH e AS (SELECT * FROM sensor_events WHERE kind IN ('motion', 'gps', 'connect', 'end')),
s AS (
  SELECT session_id, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT seq) AS events,
         arg_min(ts, (ts, seq)) FILTER (WHERE kind = 'connect') AS connect_ts,
         arg_min(nombre, (ts, seq)) FILTER (WHERE kind = 'connect') AS nombre,
         coalesce(bool_or(kind = 'gps' AND latitud IS NOT NULL), false) AS has_position,
         bool_or(kind = 'motion') AS has_motion,
         bool_or(kind = 'end') AS ended
  FROM e GROUP BY session_id
)
SELECT session_id, nombre, first_ts, connect_ts, last_ts, events,
       coalesce(greatest(ceil((epoch_us(last_ts) - epoch_us(connect_ts)) / 50000.0) - 1, 0), 0)::BIGINT
           AS heartbeats,
       has_position, has_motion, ended
FROM s
"""


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.sensor_events(spark, tables_dir)


def shake_intensity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shake intensity of every motion event: mean of squared axes, no square root."""
    ev = _events(spark, tables_dir).where(F.col("kind") == MOTION)
    return ev.select("session_id", "seq", "ts", shake_intensity("x", "y", "z").alias("aceleracion"))


def hold_last_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct event with its session's running device state after it."""
    states = sensors.hold_last_values(_events(spark, tables_dir))
    return states.select("session_id", "seq", "ts", *sensors.STATE_COLUMNS)


def resample_heartbeat(spark: SparkSession, tables_dir: str, period_ms: int = HEARTBEAT_PERIOD_MS) -> DataFrame:
    """Each connected session's state at every ``period_ms`` tick after its first connect."""
    return sensors.resample_heartbeat(_events(spark, tables_dir), period_ms)


def heartbeat_readings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 50 ms heartbeat readings every page sends, written as the readings table."""
    out = out_dir or run_dir(spark, "heartbeat_readings")
    beats = sensors.resample_heartbeat(_events(spark, tables_dir), HEARTBEAT_PERIOD_MS)
    sinks.write_table(beats, f"{out}/readings")
    return spark.read.schema(beats.schema).parquet(f"{out}/readings")


def heartbeat_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor events all the way to typed snapshots: heartbeats, 500 ms windows, first per name.

    Sessions sharing a name collapse: per window and name the heartbeat with
    the smallest ``(ts, session_id)`` is kept.
    """
    beats = sensors.resample_heartbeat(_events(spark, tables_dir), HEARTBEAT_PERIOD_MS)
    named = beats.where(F.col("nombre").isNotNull())
    return snapshots.snapshots(named, "ts", "session_id", TYPED_WINDOW_MS, typed=True)


def heartbeat_messages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The JSON heartbeat messages the phones would have sent, appended to the message log."""
    out = out_dir or run_dir(spark, "heartbeat_messages")
    beats = sensors.resample_heartbeat(_events(spark, tables_dir), HEARTBEAT_PERIOD_MS)
    return encode_heartbeats(beats, ["session_id", "ts"], f"{out}/message_log")


def session_summary(spark: SparkSession, tables_dir: str, period_ms: int = HEARTBEAT_PERIOD_MS) -> DataFrame:
    """One health row per phone session (page load).

    Columns: session_id, nombre (of the first connect), first_ts, connect_ts,
    last_ts, events (distinct events), heartbeats (ticks the page sent:
    first connect + k * period, k >= 1, strictly before the last event),
    has_position, has_motion, ended. A single aggregate, combined map-side,
    so a long session costs one partial row per task.
    """
    ev = _events(spark, tables_dir).where(F.col("kind").isin("motion", "gps", "connect", "end"))
    kind = F.col("kind")
    agg = ev.groupBy("session_id").agg(
        F.min("ts").alias("first_ts"),
        F.min(F.when(kind == "connect", F.struct("ts", "seq", "nombre"))).alias("_connect"),
        F.max("ts").alias("last_ts"),
        F.count_distinct("seq").alias("events"),
        F.max((kind == "gps") & F.col("latitud").isNotNull()).alias("has_position"),
        F.max(kind == "motion").alias("has_motion"),
        F.max(kind == "end").alias("ended"),
    )
    span = F.unix_micros("last_ts") - F.unix_micros("_connect.ts")
    ticks = F.greatest(F.ceil(span / F.lit(period_ms * 1000)) - F.lit(1), F.lit(0))
    return agg.select(
        "session_id",
        F.col("_connect.nombre").alias("nombre"),
        "first_ts",
        F.col("_connect.ts").alias("connect_ts"),
        "last_ts",
        "events",
        F.coalesce(ticks, F.lit(0)).cast("bigint").alias("heartbeats"),
        "has_position",
        "has_motion",
        "ended",
    )
