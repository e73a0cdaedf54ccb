"""Phone sensor events: shake score, running state and 50 ms heartbeats."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import brute
from geosnap.operators import sensors
from geosnap.plans import sensors as sensor_jobs

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = ("session_id string, seq bigint, ts timestamp, kind string, nombre string, latitud double, "
          "longitud double, x double, y double, z double")


def at(ms):
    return T0 + dt.timedelta(milliseconds=ms)


# Invented sensor events of two page loads.
TWO_PAGE_LOADS = [
    ("s1", 1, at(0), "motion", None, None, None, 1.0, 2.0, 2.0),
    ("s1", 2, at(20), "connect", "ana", None, None, None, None, None),
    ("s1", 3, at(90), "gps", None, 4.5, -74.0, None, None, None),
    ("s1", 4, at(100), "motion", None, None, None, 30.0, 0.0, 0.0),
    ("s1", 5, at(120), "motion", None, None, None, 3.0, 3.0, 3.0),
    ("s1", 6, at(160), "motion", None, None, None, None, None, None),
    ("s1", 7, at(200), "end", None, None, None, None, None, None),
    ("s2", 8, at(10), "gps", None, 4.75, -74.25, None, None, None),
]


def test_heartbeat_fixture(spark):
    events = spark.createDataFrame(TWO_PAGE_LOADS + [TWO_PAGE_LOADS[3]], SCHEMA)  # one stored copy of an event
    got = sensors.resample_heartbeat(events, 50).orderBy("ts").collect()
    assert [(r.ts.replace(tzinfo=dt.timezone.utc), r.nombre, r.latitud, r.longitud, r.aceleracion) for r in got] == [
        (at(70), "ana", None, None, 3.0),
        (at(120), "ana", 4.5, -74.0, 9.0),
        (at(170), "ana", 4.5, -74.0, 0.0),
    ]


def test_hold_last_values_one_row_per_event(spark):
    events = spark.createDataFrame(TWO_PAGE_LOADS + [TWO_PAGE_LOADS[0]], SCHEMA)
    states = sensors.hold_last_values(events).where(F.col("session_id") == "s1").orderBy("ts", "seq").collect()
    assert [r.seq for r in states] == [1, 2, 3, 4, 5, 6, 7]
    assert states[0].aceleracion == 3.0 and states[0].nombre is None
    assert states[-1].nombre == "ana" and states[-1].aceleracion == 0.0 and states[-1].latitud == 4.5


def _events(folder):
    return pq.read_table(os.path.join(folder, "sensor_events.parquet")).to_pylist()


def test_heartbeats_match_brute_force(spark, odd, scratch):
    expected = sorted(brute.heartbeats(_events(odd)), key=lambda t: (t[0], t[1]))
    got = sensor_jobs.heartbeat_readings(spark, odd, out_dir=scratch).select(
        "session_id", F.unix_micros("ts").alias("t"), "nombre", "latitud", "longitud", "aceleracion"
    )
    rows = sorted((tuple(r) for r in got.collect()), key=lambda t: (t[0], t[1]))
    assert rows == expected


def test_shake_intensity_all_motion_rows(spark, odd):
    motion = [e for e in _events(odd) if e["kind"] == "motion"]
    got = sensor_jobs.shake_intensity_job(spark, odd).collect()
    assert sorted((r.seq, r.aceleracion) for r in got) == sorted((e["seq"], brute.shake(e["x"], e["y"], e["z"]))
                                                                 for e in motion)


def test_heartbeat_messages_round_trip(spark, odd, scratch):
    msgs = sensor_jobs.heartbeat_messages(spark, odd, out_dir=scratch)
    beats = sensor_jobs.heartbeat_readings(spark, odd, out_dir=scratch + "/beats")
    by_key = {(r.session_id, r.ts): r for r in beats.collect()}
    rows = msgs.collect()
    assert len(rows) == len(by_key)
    for m in rows:
        b = by_key[(m.session_id, m.ts)]
        decoded = json.loads(m.value)
        assert "null" not in m.value.replace('"null"', "")
        assert brute.parse_heartbeat(m.value, "lenient") == (b.nombre, b.latitud, b.longitud, b.aceleracion)
        assert set(decoded) == {k for k in ("nombre", "latitud", "longitud", "aceleracion") if b[k] is not None}


def test_heartbeat_snapshots_collapse_shared_names(spark, odd):
    beats = [t for t in brute.heartbeats(_events(odd)) if t[2] is not None]
    rows = [{"ts": brute.from_micros(t), "session_id": s, "nombre": n, "latitud": la, "longitud": lo,
             "aceleracion": a} for s, t, n, la, lo, a in beats]
    expected = brute.snapshots(rows, "ts", "session_id", 500, typed=True)
    got = {
        r.us: json.loads(r.geojson)["features"]
        for r in sensor_jobs.heartbeat_snapshots(spark, odd)
        .select(F.unix_micros("window_start").alias("us"), "geojson")
        .collect()
    }
    assert got == expected


def test_session_summary_counts_match_heartbeats(spark, odd, scratch):
    summary = {r.session_id: r for r in sensor_jobs.session_summary(spark, odd).collect()}
    beats = {}
    for s, *_ in brute.heartbeats(_events(odd)):
        beats[s] = beats.get(s, 0) + 1
    events = {}
    for e in _events(odd):
        if e["kind"] in {"motion", "gps", "connect", "end"}:
            events.setdefault(e["session_id"], set()).add(e["seq"])
    assert set(summary) == set(events)
    for sid, r in summary.items():
        assert r.heartbeats == beats.get(sid, 0), sid
        assert r.events == len(events[sid])
        kinds = {e["kind"] for e in _events(odd) if e["session_id"] == sid}
        assert r.ended == ("end" in kinds) and r.has_motion == ("motion" in kinds)


def test_long_idle_span_gives_every_tick(spark):
    # Made-up session: connect, one motion event, then ten minutes of silence before the end.
    rows = [
        ("s9", 1, at(0), "connect", "idle", None, None, None, None, None),
        ("s9", 2, at(10), "motion", None, None, None, 3.0, 3.0, 3.0),
        ("s9", 3, at(600_000), "end", None, None, None, None, None, None),
    ]
    got = sensors.resample_heartbeat(spark.createDataFrame(rows, SCHEMA), 50)
    expected = brute.heartbeats([dict(zip(["session_id", "seq", "ts", "kind", "nombre", "latitud", "longitud",
                                           "x", "y", "z"], r)) for r in rows])
    ticks = sorted(r.t for r in got.select(F.unix_micros("ts").alias("t")).collect())
    assert ticks == sorted(t for _, t, *_ in expected)
    assert len(ticks) == 600_000 // 50 - 1


def test_heavily_repeated_event_changes_nothing(spark):
    # Made-up storage retries: one motion event stored 5000 times.
    events = spark.createDataFrame(TWO_PAGE_LOADS + [TWO_PAGE_LOADS[4]] * 5000, SCHEMA).repartition(8)
    got = sensors.resample_heartbeat(events, 50).orderBy("ts").collect()
    assert [(r.ts.replace(tzinfo=dt.timezone.utc), r.aceleracion) for r in got] == [
        (at(70), 3.0), (at(120), 9.0), (at(170), 0.0)
    ]
    plan = sensors.hold_last_values(events)._jdf.queryExecution().executedPlan().toString()
    assert "partial_first" in plan or "PartialMerge" in plan or "partial" in plan
