"""From raw phone sensor events to device states and heartbeat readings.

The phone page keeps one mutable state per page load (session): the typed
name after the user presses send (``connect``), the position from the one GPS
fix (``gps``) and the shake score of the latest motion callback (``motion``).
Every 50 ms after sending starts, it emits that state, changed or not.

Here that becomes a scan over the event table ordered by ``(ts, seq)`` within
each session, in two levels so that no session, however long or busy, has to
fit one task:

1. events are cut into (session, time chunk) groups; an aggregate gives each
   chunk's last non-null value per field, its first event and its connects
   (combined map-side, so a hot session costs one row per chunk and task);
2. a window over that small chunk table carries the state into each chunk
   (the last non-null value of earlier chunks) and finds where the next chunk
   starts;
3. a window inside each chunk finishes the running state and the span of
   each event (up to the next event).

``resample_heartbeat`` then lists the ticks ``connect + k * P`` inside each
event's span with ``sequence`` and explodes them, so the work is
proportional to the output. Stored copies of an event (same ``seq``) are
collapsed first with a map-side-combined ``dropDuplicates``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geosnap.functions.sensors import CONNECT, GPS, KINDS, MOTION, shake_intensity

STATE_COLUMNS = ["nombre", "latitud", "longitud", "aceleracion"]
DEFAULT_CHUNK_MS = 60_000
TICKS_PER_PIECE = 4096


def _updates(events: DataFrame, chunk_ms: int) -> DataFrame:
    """Per event: the value it sets for each state field (null if none) and its chunk."""
    kind = F.col("kind")
    return events.select(
        "session_id",
        "seq",
        "ts",
        "kind",
        F.when(kind == CONNECT, F.col("nombre")).alias("_u_nombre"),
        F.when(kind == GPS, F.col("latitud")).alias("_u_latitud"),
        F.when(kind == GPS, F.col("longitud")).alias("_u_longitud"),
        F.when(kind == MOTION, shake_intensity("x", "y", "z")).alias("_u_aceleracion"),
        F.floor(F.unix_micros("ts") / F.lit(chunk_ms * 1000)).cast("bigint").alias("_chunk"),
    )


def _chunk_table(updates: DataFrame) -> DataFrame:
    """One row per (session, chunk): state carried in, next chunk's first time, first connect."""
    order = F.struct("ts", "seq")
    per_chunk = updates.groupBy("session_id", "_chunk").agg(
        *[F.max_by(F.col(f"_u_{f}"), F.when(F.col(f"_u_{f}").isNotNull(), order)).alias(f"_last_{f}")
          for f in STATE_COLUMNS],
        F.min("ts").alias("_first_ts"),
        F.min(F.when(F.col("kind") == CONNECT, F.col("ts"))).alias("_connect_ts"),
    )
    by_session = Window.partitionBy("session_id").orderBy("_chunk")
    before = by_session.rowsBetween(Window.unboundedPreceding, -1)
    return per_chunk.select(
        "session_id",
        "_chunk",
        *[F.last(f"_last_{f}", ignorenulls=True).over(before).alias(f"_in_{f}") for f in STATE_COLUMNS],
        F.lead("_first_ts").over(by_session).alias("_next_chunk_ts"),
        F.min("_connect_ts").over(Window.partitionBy("session_id")).alias("_connect_ts"),
    )


def session_states(events: DataFrame, chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """Each distinct event with the state after it, its span end and its session's first connect.

    Columns: session_id, seq, ts, kind, nombre, latitud, longitud, aceleracion,
    next_ts (the next event's time, null for the last), connect_ts.
    """
    if chunk_ms <= 0:
        raise ValueError("chunk length must be positive")
    # Stored copies (equal seq) collapse map-side first, so a heavily repeated event
    # never fills one partition of the scan.
    updates = _updates(events.dropDuplicates(["session_id", "seq"]), chunk_ms)
    distinct = updates.join(_chunk_table(updates), ["session_id", "_chunk"])
    in_chunk = Window.partitionBy("session_id", "_chunk").orderBy("ts", "seq")
    running = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return distinct.select(
        "session_id",
        "seq",
        "ts",
        "kind",
        *[F.coalesce(F.last(f"_u_{f}", ignorenulls=True).over(running), F.col(f"_in_{f}")).alias(f)
          for f in STATE_COLUMNS],
        F.coalesce(F.lead("ts").over(in_chunk), F.col("_next_chunk_ts")).alias("next_ts"),
        F.col("_connect_ts").alias("connect_ts"),
    )


def hold_last_values(events: DataFrame, chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """One row per distinct event with the device state after it.

    Columns: session_id, seq, ts, kind, nombre, latitud, longitud, aceleracion.
    """
    return session_states(events, chunk_ms).select("session_id", "seq", "ts", "kind", *STATE_COLUMNS)


def expand_ticks(spans: DataFrame, period_ms: int) -> DataFrame:
    """One row per tick of spans (session_id, state fields, ``_c``, ``_k_lo``, ``_k_hi``): ticks _k_lo to _k_hi after connect time _c.

    A long idle span is first cut into pieces of at most ``TICKS_PER_PIECE``
    ticks, so no single array grows with the length of a gap. Works on streams.
    """
    piece = F.lit(TICKS_PER_PIECE)
    n_pieces = F.floor((F.col("_k_hi") - F.col("_k_lo")) / piece).cast("bigint")
    pieces = spans.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), n_pieces)).alias("_p"))
    lo = F.col("_k_lo") + F.col("_p") * piece
    hi = F.least(F.col("_k_hi"), lo + piece - F.lit(1))
    exploded = pieces.select("*", F.explode(F.sequence(lo, hi)).alias("_k"))
    return exploded.select(
        "session_id",
        F.timestamp_micros(F.col("_c") + F.col("_k") * F.lit(period_ms * 1000)).alias("ts"),
        *STATE_COLUMNS,
    )


def resample_heartbeat(events: DataFrame, period_ms: int = 50, known_kinds_only: bool = True,
                       chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """The state of every connected session at each tick ``first connect + k * period``.

    Ticks run from the first connect plus one period and stay strictly before
    the session's last event; a tick sees every event with ``ts`` at or before
    it. With ``known_kinds_only`` events of unknown kinds are ignored entirely.
    Columns: session_id, ts (the tick), nombre, latitud, longitud, aceleracion.
    """
    if period_ms <= 0:
        raise ValueError("period must be positive")
    if known_kinds_only:
        events = events.where(F.col("kind").isin(*KINDS))
    states = session_states(events, chunk_ms)
    period = F.lit(period_ms * 1000)
    spans = states.select(
        "session_id",
        F.unix_micros("ts").alias("_lo"),
        F.unix_micros("next_ts").alias("_hi"),
        F.unix_micros("connect_ts").alias("_c"),
        *STATE_COLUMNS,
    ).where(F.col("_c").isNotNull() & F.col("_hi").isNotNull())
    # Ticks c + k*P with lo <= c + k*P < hi and k >= 1.
    k_lo = F.greatest(F.lit(1), F.ceil((F.col("_lo") - F.col("_c")) / period).cast("bigint"))
    k_hi = (F.ceil((F.col("_hi") - F.col("_c")) / period) - F.lit(1)).cast("bigint")
    ticks = spans.withColumn("_k_lo", k_lo).withColumn("_k_hi", k_hi).where(F.col("_k_lo") <= F.col("_k_hi"))
    return expand_ticks(ticks.drop("_lo", "_hi"), period_ms)
