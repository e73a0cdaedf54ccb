"""Streaming device state and heartbeats from phone sensor events.

``device_state_stream`` keeps, per session, the last non-null value of each
field by ``(ts, seq)``. "Last by an order" is an ordinary aggregate (``max``
over a (ts, seq, value) struct), so every batch is reduced on its own and
events stored out of order need no special handling.

``heartbeat_readings_stream`` must emit a tick only when no event at or
before it can still arrive, i.e. once the watermark (largest event time
minus the allowed lateness) has passed it. That needs per-session buffering
of not-yet-final events, so it is a custom stateful operator
(``applyInPandasWithState``) with an event-time timeout: events are applied
in ``(ts, seq)`` order when the watermark passes them. It returns one row per
applied event, the span of ticks that have its state, and Spark expands the
spans into heartbeats. Python therefore handles events, never ticks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from geosnap.functions.sensors import CONNECT, END, GPS, KINDS, MOTION, shake_intensity
from geosnap.functions.windows import HEARTBEAT_PERIOD_MS
from geosnap.operators.sensors import expand_ticks
from geosnap.session import run_dir, ship_package
from geosnap.sources import sinks, tables
from geosnap.streaming.common import (
    ensure_folder,
    run_available_now,
    run_flushed,
    source_with_control,
)

STATE_FIELDS = ["nombre", "latitud", "longitud", "aceleracion"]


def _updates(events: DataFrame) -> DataFrame:
    """Per event, the value it sets for each state field (null when it sets nothing)."""
    kind = F.col("kind")
    return events.select(
        "session_id",
        "seq",
        "ts",
        "kind",
        F.when(kind == CONNECT, F.col("nombre")).alias("u_nombre"),
        F.when(kind == GPS, F.col("latitud")).alias("u_latitud"),
        F.when(kind == GPS, F.col("longitud")).alias("u_longitud"),
        F.when(kind == MOTION, shake_intensity("x", "y", "z")).alias("u_aceleracion"),
    )


def _latest(value: F.Column) -> F.Column:
    """The latest non-null value with its order: max over (ts, seq, value) of rows that set it."""
    return F.max(F.when(value.isNotNull(), F.struct("ts", "seq", value.alias("value"))))


def device_state(events: DataFrame) -> DataFrame:
    """Per session: its (ts, seq)-largest event and each field's last non-null value."""
    u = _updates(events)
    aggs = [F.max(F.struct("ts", "seq")).alias("_last")]
    aggs += [_latest(F.col(f"u_{f}")).alias(f"_f_{f}") for f in STATE_FIELDS]
    return _final_states(u.groupBy("session_id").agg(*aggs))


def _final_states(parts: DataFrame) -> DataFrame:
    return parts.select(
        "session_id",
        F.col("_last.seq").alias("last_seq"),
        F.col("_last.ts").alias("last_ts"),
        *[F.col(f"_f_{f}.value").alias(f) for f in STATE_FIELDS],
    )


#: Batches whose partial states are kept apart before they are merged.
STATE_SLOTS = 16


def _merged(parts: DataFrame) -> DataFrame:
    columns = ["_last", *[f"_f_{f}" for f in STATE_FIELDS]]
    return parts.groupBy("session_id").agg(*[F.max(c).alias(c) for c in columns])


def state_writer(events: DataFrame, path: str, slots: int = STATE_SLOTS) -> DataStreamWriter:
    """Reduce each batch of events to one partial state per session, written under ``path``.

    Batches take turns in ``slots`` folders. Before the first folder is used
    again, all of them are merged with the earlier merged states, into one of
    two folders that also take turns. So a reader opens the same few folders
    after any number of batches. Merging takes the latest value of each field,
    so a batch that is repeated, or read twice, changes nothing.
    """

    def reduce_batch(batch: DataFrame, batch_id: int) -> None:
        latest = [_latest(F.col(f"u_{f}")).alias(f"_f_{f}") for f in STATE_FIELDS]
        parts = _updates(batch).groupBy("session_id").agg(F.max(F.struct("ts", "seq")).alias("_last"), *latest)
        turn, slot = divmod(batch_id, slots)
        if turn and not slot:
            earlier = ",".join([f"merged{(turn - 1) % 2}", *map(str, range(slots))])
            stored = batch.sparkSession.read.schema(parts.schema).option("basePath", path).parquet(f"{path}/slot={{{earlier}}}")
            sinks.write_table(_merged(stored), f"{path}/slot=merged{turn % 2}")
        sinks.write_table(parts, f"{path}/slot={slot}")

    return events.writeStream.foreachBatch(reduce_batch)


def current_states(spark: SparkSession, path: str) -> DataFrame:
    """The state of every session over all batches written to ``path`` so far."""
    return _final_states(_merged(spark.read.parquet(path)))


def device_state_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        events_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain each session's device state from the event stream; return the current states.

    Each batch is reduced to one partial state per session: every field's latest
    non-null value with its (ts, seq). Partial states are merged now and then,
    and when read: per field, the value of the largest (ts, seq). So the table
    is current after every batch, an event counts however late it comes, and
    the query itself holds no state.
    """
    out = out_dir or run_dir(spark, "device_state_stream")
    path = events_path or tables.table_path(tables_dir, "sensor_events")
    source = tables.stream_table(spark, "", "sensor_events", max_files_per_trigger, path=path)
    run_available_now(state_writer(source, f"{out}/states"), f"{out}/checkpoints/state")
    return current_states(spark, f"{out}/states")


# ---------------------------------------------------------------------------
# Heartbeats as a stateful stream

OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("nombre", T.StringType()),
        T.StructField("latitud", T.DoubleType()),
        T.StructField("longitud", T.DoubleType()),
        T.StructField("aceleracion", T.DoubleType()),
    ]
)

#: Spans of ticks with one state, and per session and batch one row with ``watermark_us`` that tells how far it has
#: come: no later reading of the session can be before ``next_us`` (null: it has no more to send).
SPAN_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        *[f for f in OUTPUT_SCHEMA.fields if f.name in STATE_FIELDS],
        T.StructField("_c", T.LongType()),
        T.StructField("_k_lo", T.LongType()),
        T.StructField("_k_hi", T.LongType()),
        T.StructField("next_us", T.LongType()),
        T.StructField("watermark_us", T.LongType()),
    ]
)

#: A closed page may still report for a moment, so a session counts as over only this long after its ``end`` event.
AFTER_END_US = 60_000_000

STATE_SCHEMA = T.StructType(
    [
        T.StructField("connect_us", T.LongType()),
        T.StructField("end_us", T.LongType()),
        T.StructField("nombre", T.StringType()),
        T.StructField("latitud", T.DoubleType()),
        T.StructField("longitud", T.DoubleType()),
        T.StructField("aceleracion", T.DoubleType()),
        T.StructField("applied_us", T.LongType()),
        T.StructField("max_us", T.LongType()),
        T.StructField("next_k", T.LongType()),
        T.StructField("p_ts", T.ArrayType(T.LongType())),
        T.StructField("p_seq", T.ArrayType(T.LongType())),
        T.StructField("p_kind", T.ArrayType(T.StringType())),
        T.StructField("p_nombre", T.ArrayType(T.StringType())),
        T.StructField("p_latitud", T.ArrayType(T.DoubleType())),
        T.StructField("p_longitud", T.ArrayType(T.DoubleType())),
        T.StructField("p_aceleracion", T.ArrayType(T.DoubleType())),
    ]
)

_PENDING = ["ts_us", "seq", "kind", "u_nombre", "u_latitud", "u_longitud", "u_aceleracion"]
_PENDING_STATE = ["p_ts", "p_seq", "p_kind", "p_nombre", "p_latitud", "p_longitud", "p_aceleracion"]
_MIN_US = -(2**62)


_PENDING_DTYPES = {
    "ts_us": "int64",
    "seq": "int64",
    "kind": "object",
    "u_nombre": "object",
    "u_latitud": "float64",
    "u_longitud": "float64",
    "u_aceleracion": "float64",
}


def _not_applied(s: dict, pdfs: Iterator[pd.DataFrame]) -> dict[str, np.ndarray]:
    """The buffered and new events of a session that are not applied yet, each once, by ``(ts, seq)``: an array per column."""
    frames = [p for p in pdfs if len(p)]
    events = {}
    for c, n in zip(_PENDING, _PENDING_STATE):
        dtype = _PENDING_DTYPES[c]
        events[c] = np.concatenate([np.array(s[n] or [], dtype), *[p[c].astype(dtype).to_numpy() for p in frames]])
    open_rows = np.flatnonzero(events["ts_us"] > s["applied_us"])
    _, first = np.unique(events["seq"][open_rows], return_index=True)
    by_seq = open_rows[first]
    order = by_seq[np.argsort(events["ts_us"][by_seq], kind="stable")]
    return {c: values[order] for c, values in events.items()}


def _held(values: np.ndarray, start) -> np.ndarray:
    """The last non-null value before the first and after each of ``values``, starting from ``start``."""
    seeded = np.concatenate([np.array([start], values.dtype), values])
    return seeded[np.maximum.accumulate(np.where(pd.isna(seeded), 0, np.arange(len(seeded))))]


def _with_none(values: np.ndarray) -> list:
    """The values as plain Python objects, null as None."""
    return np.where(pd.isna(values), None, values).tolist()


def heartbeat_step(period_ms: int):
    """The per-session state function for ``applyInPandasWithState``.

    A session's state is small once its events are applied (connect time, last
    values, next tick) and is kept, so a session may fall silent for any time.
    Most sessions have few events in a batch, so the function works on arrays:
    a data frame operation costs more than the work on so few rows.
    """
    period = period_ms * 1000

    def step(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (session_id,) = key
        if state.exists:
            s = dict(zip(STATE_SCHEMA.names, state.get))
        else:
            s = {n: None for n in STATE_SCHEMA.names}
            s.update(applied_us=_MIN_US, max_us=_MIN_US, next_k=1)
        events = _not_applied(s, pdfs)
        if len(events["ts_us"]):
            s["max_us"] = max(s["max_us"], int(events["ts_us"][-1]))

        horizon = state.getCurrentWatermarkMs() * 1000
        n_ready = np.searchsorted(events["ts_us"], horizon, side="right")
        ready = {c: values[:n_ready] for c, values in events.items()}
        rest = {c: values[n_ready:] for c, values in events.items()}

        # Field values before the first and after each ready event, continuing the saved state.
        held = {f: _held(ready[f"u_{f}"], s[f]) for f in STATE_FIELDS}
        for f in STATE_FIELDS:
            (s[f],) = _with_none(held[f][-1:])
        connects = ready["ts_us"][ready["kind"] == CONNECT]
        if s["connect_us"] is None and len(connects):
            s["connect_us"] = int(connects[0])
        ends = ready["ts_us"][ready["kind"] == END]
        if len(ends):
            s["end_us"] = int(ends[-1])

        lows = highs = np.array([], np.int64)
        if s["connect_us"] is not None:
            c = s["connect_us"]
            # Ticks c + k*P that are final (<= horizon) and before the latest event seen.
            limit = min(horizon, s["max_us"] - 1)
            first_tick, last_tick = int(s["next_k"]), (limit - c) // period if limit >= c + period else 0
            s["next_k"] = max(first_tick, last_tick + 1)
            # The saved state holds up to the first applied event, and each event's state up to the next one.
            edges = np.clip(-((c - ready["ts_us"]) // period), first_tick, last_tick + 1)
            lows, highs = np.append(first_tick, edges), np.append(edges, last_tick + 1) - 1
        s["applied_us"] = max(s["applied_us"], horizon)
        s.update({n: _with_none(rest[c]) for c, n in zip(_PENDING, _PENDING_STATE)})

        # Wake up when the next tick or event becomes final, or the session is over; else only new events matter.
        wake = [int(rest["ts_us"][0])] if len(rest["ts_us"]) else []
        next_us = None
        if s["connect_us"] is not None:
            next_us = s["connect_us"] + period * s["next_k"]
            if next_us < s["max_us"]:
                wake.append(next_us)
            elif s["end_us"] is not None and not len(rest["ts_us"]):
                if horizon >= s["end_us"] + AFTER_END_US:
                    next_us = None
                else:
                    wake.append(s["end_us"] + AFTER_END_US)
        state.update(tuple(s[n] for n in STATE_SCHEMA.names))
        if wake:
            state.setTimeoutTimestamp(max(min(wake) // 1000, state.getCurrentWatermarkMs() + 1))

        some = np.flatnonzero(lows <= highs)
        nothing = [None] * len(some)
        cols = {
            "session_id": session_id,
            **{f: [*_with_none(held[f][some]), None] for f in STATE_FIELDS},
            "_c": s["connect_us"],
            "_k_lo": [*lows[some].tolist(), None],
            "_k_hi": [*highs[some].tolist(), None],
            "next_us": [*nothing, next_us],
            "watermark_us": [*nothing, horizon],
        }
        # Plain objects keep whole numbers exact next to nulls.
        yield pd.DataFrame(cols, dtype=object)

    return step


def heartbeat_spans(events: DataFrame, period_ms: int = HEARTBEAT_PERIOD_MS, allowed_lateness_ms: int = 600_000) -> DataFrame:
    """Spans of final heartbeats from a sensor event stream, and each session's progress (``SPAN_SCHEMA``)."""
    ship_package(events.sparkSession)
    u = _updates(events.where(F.col("kind").isin(*KINDS))).withColumn("ts_us", F.unix_micros("ts"))
    marked = u.withWatermark("ts", f"{int(allowed_lateness_ms)} milliseconds")
    return marked.groupBy("session_id").applyInPandasWithState(
        heartbeat_step(period_ms), SPAN_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )


def heartbeat_stream(events: DataFrame, period_ms: int = HEARTBEAT_PERIOD_MS, allowed_lateness_ms: int = 600_000) -> DataFrame:
    """Heartbeat readings from a sensor event stream, each tick emitted once when final."""
    spans = heartbeat_spans(events, period_ms, allowed_lateness_ms).where("_k_lo IS NOT NULL")
    return expand_ticks(spans, period_ms)


def heartbeat_readings_stream(spark: SparkSession, tables_dir: str, allowed_lateness_ms: int = 600_000,
                              out_dir: str | None = None, events_path: str | None = None,
                              max_files_per_trigger: int | None = None, flush: bool | None = None) -> DataFrame:
    """The 50 ms heartbeat readings produced continuously from the event stream.

    With ``flush`` (by default only where no ``out_dir`` is given, so no later
    run can follow), a far-future event in a control folder moves the watermark past every
    real tick once the input is read, so each is emitted; returns the
    appended readings table.
    """
    out = out_dir or run_dir(spark, "heartbeat_readings_stream")
    path = events_path or tables.table_path(tables_dir, "sensor_events")
    control = f"{out}/control"
    ensure_folder(spark, control, "sensor_events")

    def run() -> list[dict]:
        source = source_with_control(spark, path, "sensor_events", control, max_files_per_trigger)
        beats = heartbeat_stream(source, HEARTBEAT_PERIOD_MS, allowed_lateness_ms)
        writer = beats.writeStream.outputMode("append").foreachBatch(sinks.batch_writer(f"{out}/readings"))
        return run_available_now(writer, f"{out}/checkpoints/readings")

    run_flushed(spark, run, control, "sensor_events", max_files_per_trigger is not None,
                out_dir is None if flush is None else flush)
    schema = ("session_id string, ts timestamp, nombre string, latitud double, longitud double, "
              "aceleracion double, batch_id bigint")
    return spark.read.schema(schema).parquet(f"{out}/readings").drop(sinks.BATCH_ID)
