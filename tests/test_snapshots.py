"""Windowed snapshots from messages and readings, against brute force and fixed cases."""

from __future__ import annotations

import glob
import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from geosnap.operators import snapshots as snap_ops
from geosnap.plans import messages, readings
from geosnap.sources import sinks

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(ms: int) -> dt.datetime:
    return T0 + dt.timedelta(milliseconds=ms)


# Invented readings covering window edges, first-wins, case and empty names.
EDGE_READINGS = [
    (1, 0, "ana", 4.5, -74.0, 0.0),
    (2, 50, "ana", 4.5, -74.0, 300.0),
    (3, 100, "luis", 4.75, -74.25, 50.0),
    (4, 300, "ana", 4.5, -74.0, 900.0),
    (5, 499, "Ana", 4.25, -74.5, 100.0),
    (6, 500, "luis", 4.75, -74.25, 250.0),
    (7, 550, "eva", None, None, None),
    (8, 1600, "", 4.0, -74.0, 850.0),
]


def _edge_readings(spark):
    rows = [(s, at(ms), n, la, lo, a) for s, ms, n, la, lo, a in EDGE_READINGS]
    return spark.createDataFrame(rows, "seq bigint, ts timestamp, nombre string, latitud double, longitud double, "
                                       "aceleracion double")


def _window_seqs(df, length_ms, offset_ms=0):
    rows = snap_ops.window_device_rows(df, "ts", "seq", length_ms, offset_ms).collect()
    out = {}
    for r in sorted(rows, key=lambda r: (r.window_start, r.pos)):
        ms = int((r.window_start.replace(tzinfo=dt.timezone.utc) - T0).total_seconds() * 1000)
        out.setdefault(ms, []).append(r.seq)
    return out


def test_typed_windows_fixed(spark):
    assert _window_seqs(_edge_readings(spark), 500) == {0: [1, 3, 5], 500: [6, 7], 1500: [8]}


def test_lenient_buffers_fixed(spark):
    assert _window_seqs(_edge_readings(spark), 300) == {0: [1, 3], 300: [4, 5, 6, 7], 1500: [8]}


def test_typed_snapshot_wire_form(spark):
    snaps = snap_ops.snapshots(_edge_readings(spark), "ts", "seq", 500, typed=True)
    got = {r.window_start.replace(tzinfo=dt.timezone.utc): json.loads(r.geojson) for r in snaps.collect()}
    assert got[at(500)] == {
        "type": "FeatureCollection",
        "features": [
            {"type": "Feature", "geometry": {"coordinates": [-74.25, 4.75], "type": "Point"},
             "properties": {"nombre": "luis", "aceleracion": 250.0}},
            {"type": "Feature", "geometry": {"coordinates": [0.0, 0.0], "type": "Point"},
             "properties": {"nombre": "eva", "aceleracion": 0.0}},
        ],
    }


def test_lenient_feature_leaves_nulls_out(spark):
    snaps = snap_ops.snapshots(_edge_readings(spark), "ts", "seq", 300, typed=False)
    got = {r.window_start.replace(tzinfo=dt.timezone.utc): json.loads(r.geojson) for r in snaps.collect()}
    eva = got[at(300)]["features"][-1]
    assert eva == {"type": "Feature", "geometry": {"coordinates": [None, None], "type": "Point"},
                   "properties": {"nombre": "eva"}}


def _messages_rows(folder):
    return pq.read_table(os.path.join(folder, "device_messages.parquet")).to_pylist()


def _brute_message_snapshots(folder, profile):
    ts, length = ("publish_ts", 500) if profile == "typed" else ("arrival_ts", 300)
    rows = []
    for m in _messages_rows(folder):
        parsed = brute.parse_heartbeat(m["value"], profile)
        if parsed is not None:
            n, la, lo, a = parsed
            rows.append({ts: m[ts], "message_id": m["message_id"], "nombre": n, "latitud": la, "longitud": lo,
                         "aceleracion": a})
    return brute.snapshots(rows, ts, "message_id", length, profile == "typed")


def _spark_snapshots(df):
    return {
        r.us: json.loads(r.geojson)["features"]
        for r in df.select(F.unix_micros("window_start").alias("us"), "geojson").collect()
    }


@pytest.mark.parametrize("profile", ["typed", "lenient"])
def test_message_snapshots_match_brute_force(spark, odd, scratch, profile):
    job = messages.snapshots_typed if profile == "typed" else messages.snapshots_lenient
    got = _spark_snapshots(job(spark, odd, out_dir=scratch))
    expected = _brute_message_snapshots(odd, profile)
    assert got.keys() == expected.keys()
    assert got == expected


def test_snapshot_job_writes_its_outputs(spark, odd, scratch):
    snaps = messages.snapshots_lenient(spark, odd, out_dir=scratch)
    n = snaps.count()
    assert spark.read.parquet(f"{scratch}/published").count() == n
    assert spark.read.parquet(f"{scratch}/snapshot_log").where(F.col("emitted_at").isNotNull()).count() == n
    rejects = spark.read.parquet(f"{scratch}/parsed").where(F.col("status") == "rejected")
    assert rejects.where(F.col("value").isNull()).count() == 0
    assert rejects.count() > 0


def test_flat_rows_regroup_to_snapshots(spark, odd, scratch):
    flat = messages.window_device_features_typed(spark, odd)
    snaps = _spark_snapshots(messages.snapshots_typed(spark, odd, out_dir=scratch))
    grouped = {}
    for r in flat.select(F.unix_micros("window_start").alias("us"), "*").orderBy("us", "pos").collect():
        grouped.setdefault(r.us, []).append(r)
    assert grouped.keys() == snaps.keys()
    for us, rows in grouped.items():
        assert [r.pos for r in rows] == list(range(len(rows)))
        assert [f["properties"]["nombre"] for f in snaps[us]] == [r.nombre for r in rows]


def test_any_reading_is_a_real_row(spark, odd):
    kept = messages.distinct_by_device(spark, odd).collect()
    accepted = {}
    for m in _messages_rows(odd):
        p = brute.parse_heartbeat(m["value"], "typed")
        if p is not None:
            accepted.setdefault(m["message_id"], set()).add(p)
    keys = set()
    for r in kept:
        assert (r.nombre, r.latitud, r.longitud, r.aceleracion) in accepted[r.message_id]
        keys.add((r.window_start, r.nombre))
    assert len(keys) == len(kept)
    flat = messages.window_device_features_typed(spark, odd).select("window_start", "nombre").collect()
    assert keys == {(r.window_start, r.nombre) for r in flat}


def test_sharded_snapshots_hold_each_feature_once(spark, odd, scratch):
    whole = _spark_snapshots(messages.snapshots_typed(spark, odd, out_dir=scratch))
    shards = messages.sharded_snapshots(spark, odd, shards=4)
    parts, shard_of = {}, {}
    for r in shards.select(F.unix_micros("window_start").alias("us"), "shard", "geojson").collect():
        assert 0 <= r.shard < 4
        feats = json.loads(r.geojson)["features"]
        for f in feats:
            name = f["properties"]["nombre"]
            assert shard_of.setdefault(name, r.shard) == r.shard
        order = [whole[r.us].index(f) for f in feats]
        assert order == sorted(order)
        parts.setdefault(r.us, []).extend(feats)
    assert {k: sorted(map(json.dumps, v)) for k, v in parts.items()} == {
        k: sorted(map(json.dumps, v)) for k, v in whole.items()
    }


def test_readings_snapshots_match_brute_force(spark, odd, scratch):
    rows = pq.read_table(os.path.join(odd, "device_readings.parquet")).to_pylist()
    expected = brute.snapshots(rows, "ts", "seq", 500, typed=True)
    got = _spark_snapshots(readings.readings_snapshots(spark, odd, out_dir=scratch))
    assert got == expected


def test_first_per_device_keeps_nulls_and_whole_rows(spark, odd):
    rows = pq.read_table(os.path.join(odd, "device_readings.parquet")).to_pylist()
    first = {}
    for r in rows:
        key = (brute.floor_window(r["ts"], 500), r["nombre"])
        if key not in first or (brute.micros(r["ts"]), r["seq"]) < (brute.micros(first[key]["ts"]), first[key]["seq"]):
            first[key] = r
    got = readings.first_per_device(spark, odd).select(
        F.unix_micros("window_start").alias("w"), "seq", "nombre", "latitud", "longitud", "aceleracion"
    ).collect()
    assert {(r.w, r.nombre): (r.seq, r.latitud, r.longitud, r.aceleracion) for r in got} == {
        k: (v["seq"], v["latitud"], v["longitud"], v["aceleracion"]) for k, v in first.items()
    }
    assert len(got) == len(first)


def _brute_late(folder, lateness_ms=0):
    rows = []
    for m in _messages_rows(folder):
        if brute.parse_heartbeat(m["value"], "typed") is not None:
            rows.append(m)
    rows.sort(key=lambda m: (brute.micros(m["arrival_ts"]), m["message_id"]))
    out, best, i = [], None, 0
    while i < len(rows):
        j = i
        key = (brute.micros(rows[i]["arrival_ts"]), rows[i]["message_id"])
        while j < len(rows) and (brute.micros(rows[j]["arrival_ts"]), rows[j]["message_id"]) == key:
            j += 1
        for m in rows[i:j]:
            end = brute.floor_window(m["publish_ts"], 500) + 500_000
            if best is not None and best >= end + lateness_ms * 1000:
                out.append((m["message_id"], brute.micros(m["arrival_ts"]), end, (best - end) / 1000.0))
        for m in rows[i:j]:
            p = brute.micros(m["publish_ts"])
            best = p if best is None else max(best, p)
        i = j
    return sorted(out)


@pytest.mark.parametrize("lateness_ms", [0, 2000])
def test_late_messages_match_brute_force(spark, odd, lateness_ms):
    got = messages.late_messages(spark, odd, allowed_lateness_ms=lateness_ms).select(
        "message_id", F.unix_micros("arrival_ts"), F.unix_micros("window_end"), "lag"
    )
    expected = _brute_late(odd, lateness_ms)
    assert sorted(tuple(r) for r in got.collect()) == expected
    assert len(expected) > 0


def test_non_empty_windows_count_accepted_rows(spark, odd):
    counts = {}
    for m in _messages_rows(odd):
        if brute.parse_heartbeat(m["value"], "lenient") is not None:
            w = brute.floor_window(m["arrival_ts"], 300)
            counts[w] = counts.get(w, 0) + 1
    got = messages.non_empty_windows(spark, odd).select(
        F.unix_micros("window_start").alias("w"), F.unix_micros("window_end").alias("e"), "readings"
    ).collect()
    assert {r.w: r.readings for r in got} == counts
    assert all(r.e - r.w == 300_000 and r.readings > 0 for r in got)


def test_backfill_merges_only_the_range(spark, odd, scratch):
    rows = _messages_rows(odd)
    arrivals = sorted(m["arrival_ts"] for m in rows)
    publishes = sorted(m["publish_ts"] for m in rows)
    cutoff = arrivals[len(arrivals) // 3]
    start = publishes[len(publishes) // 4] + dt.timedelta(microseconds=123)
    end = publishes[3 * len(publishes) // 4]

    def typed_rows(keep):
        out = []
        for m in rows:
            p = brute.parse_heartbeat(m["value"], "typed")
            if p is not None and keep(m):
                out.append({"publish_ts": m["publish_ts"], "message_id": m["message_id"], "nombre": p[0],
                            "latitud": p[1], "longitud": p[2], "aceleracion": p[3]})
        return out

    old = brute.snapshots(typed_rows(lambda m: m["arrival_ts"] < cutoff), "publish_ts", "message_id", 500, True)
    new = brute.snapshots(typed_rows(lambda m: True), "publish_ts", "message_id", 500, True)
    lo, hi = brute.micros(start), brute.micros(end)
    expected = {w: f for w, f in old.items() if not lo <= w < hi}
    expected.update({w: f for w, f in new.items() if lo <= w < hi})
    got = _spark_snapshots(messages.backfill_snapshots(spark, odd, cutoff, start, end, out_dir=scratch))
    assert got == expected


def test_any_snapshot_names_match_the_window_names(spark, odd):
    names = {}
    for r in messages.distinct_by_device(spark, odd).select(F.unix_micros("window_start").alias("w"),
                                                            "nombre").collect():
        names.setdefault(r.w, []).append(r.nombre)
    got = {w: sorted(f["properties"]["nombre"] for f in feats)
           for w, feats in _spark_snapshots(messages.snapshots_typed_any(spark, odd)).items()}
    assert got == {w: sorted(v) for w, v in names.items()}


def test_snapshot_gaps_match_brute_force(spark, odd):
    present = {}
    for m in _messages_rows(odd):
        p = brute.parse_heartbeat(m["value"], "typed")
        if p is not None:
            present.setdefault(p[0], set()).add(brute.floor_window(m["publish_ts"], 500))
    expected = []
    for name, windows in present.items():
        ordered = sorted(windows)
        for a, b in zip(ordered, ordered[1:]):
            if b - a > 500_000:
                expected.append((name, a + 500_000, b, (b - a) // 500_000 - 1))
    got = messages.snapshot_gaps(spark, odd).select(
        "nombre", F.unix_micros("gap_start"), F.unix_micros("gap_end"), "missing_windows"
    )
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)
    assert expected


def test_gaps_across_many_chunk_boundaries(spark, odd):
    pairs = messages.window_device_features_typed(spark, odd).select("window_start", "nombre")
    coarse = snap_ops.presence_gaps(pairs, "nombre", 500)
    fine = snap_ops.presence_gaps(pairs, "nombre", 500, chunk_ms=5_000)
    assert coarse.exceptAll(fine).count() == 0 and fine.exceptAll(coarse).count() == 0
    assert fine.count() > 0


@pytest.mark.parametrize("length_ms,offset_ms", [(300, 120), (1000, 0), (7, 3)])
def test_buffers_with_any_length_and_offset(spark, odd, length_ms, offset_ms):
    got = messages.arrival_buffers(spark, odd, length_ms=length_ms, offset_ms=offset_ms).select(
        "message_id", F.unix_micros("arrival_ts"), F.unix_micros("buffer_start"), F.unix_micros("buffer_end")
    )
    expected = []
    for m in _messages_rows(odd):
        start = brute.floor_window(m["arrival_ts"], length_ms, offset_ms)
        expected.append((m["message_id"], brute.micros(m["arrival_ts"]), start, start + length_ms * 1000))
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)
    assert all(s <= a < e for _, a, s, e in expected)


def test_backfill_rewrites_only_the_days_of_its_range(spark, scratch):
    """Made-up messages on three days; the second day's only message is out of reach in the new log."""
    def log(name, rows):
        schema = "message_id bigint, publish_ts timestamp, arrival_ts timestamp, value string"
        at = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)
        data = [(i, at + dt.timedelta(days=day), at, value) for i, (day, value) in enumerate(rows)]
        spark.createDataFrame(data, schema).write.parquet(f"{scratch}/{name}/device_messages.parquet")
        return f"{scratch}/{name}"

    old = log("old", [(0, '{"nombre":"a"}'), (1, '{"nombre":"a"}'), (2, '{"nombre":"a"}')])
    messages.backfill_snapshots(spark, old, "2025-01-01", "2024-01-01", "2024-01-04", out_dir=scratch)
    files = lambda: {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{scratch}/snapshots/day=*/*.parquet")}
    before = files()
    new = log("new", [(0, '{"nombre":"b"}'), (1, "{"), (2, '{"nombre":"b"}')])
    merged = messages.backfill_snapshots(spark, new, start="2024-01-02", end="2024-01-02T23:00:00", table=f"{scratch}/snapshots")
    assert sorted((r.window_start.day, '"a"' in r.geojson) for r in merged.collect()) == [(1, True), (3, True)]
    assert {f for f, t in before.items() if files().get(f) != t} == {f for f in before if "day=2024-01-02" in f}


def test_publishing_again_adds_nothing(spark, odd, scratch):
    first = messages.publish_snapshots(spark, odd, f"{scratch}/feed")
    files = set(first.inputFiles())
    rows = first.count()
    again = messages.publish_snapshots(spark, odd, f"{scratch}/feed")
    assert again.count() == rows == again.select("window_start").distinct().count()
    assert files <= set(again.inputFiles())


def test_publishing_reads_only_the_days_it_touches(spark, scratch):
    def publish(*hours):
        rows = [(brute.from_micros(h * 3_600_000_000), str(h)) for h in hours]
        sinks.publish(spark.createDataFrame(rows, "window_start timestamp, value string"), f"{scratch}/feed")

    publish(1, 23, 25)
    # A file deliberately broken for this test: reading the first day would now fail.
    with open(f"{scratch}/feed/day=1970-01-01/broken.parquet", "w") as broken:
        broken.write("not a table")
    publish(25, 26, 49)
    later = spark.read.schema("value string, day date").parquet(f"{scratch}/feed").where("day > '1970-01-01'")
    assert sorted(r.value for r in later.collect()) == ["25", "26", "49"]
    publish()
