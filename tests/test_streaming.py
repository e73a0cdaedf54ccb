"""Streaming jobs: late data, restarts from a checkpoint, and stream equals batch."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from geosnap import streaming
from geosnap.plans import messages, readings, sensors
from geosnap.streaming.snapshots import run_snapshot_stream

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
MSG_SCHEMA = "message_id bigint, publish_ts timestamp, arrival_ts timestamp, value string"


def at(ms):
    return T0 + dt.timedelta(milliseconds=ms)


def _messages(rows):
    """(seq, ms, nombre) -> message rows; publish and arrival time are equal."""
    return [(s, at(ms), at(ms), json.dumps({"nombre": n, "latitud": 1.0, "longitud": 2.0, "aceleracion": 3.0}))
            for s, ms, n in rows]


def _append(spark, folder, rows):
    spark.createDataFrame(_messages(rows), MSG_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _window_names(df):
    out = {}
    for r in df.select(F.unix_micros("window_start").alias("us"), "geojson").collect():
        ms = (r.us - (T0 - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)) // 1000
        out[ms] = [f["properties"]["nombre"] for f in json.loads(r.geojson)["features"]]
    return out


def test_late_rows_and_restart(spark, scratch):
    inbox, out = f"{scratch}/inbox", f"{scratch}/out"
    # Step 1: invented readings; the window at 1500 stays open (watermark 1600).
    _append(spark, inbox, [(1, 0, "ana"), (2, 50, "ana"), (3, 100, "luis"), (4, 300, "ana"), (5, 499, "Ana"),
                           (6, 500, "luis"), (7, 550, "eva"), (8, 1600, "")])
    first = _window_names(run_snapshot_stream(spark, inbox, out, "typed", 0, flush=False))
    assert first == {0: ["ana", "luis", "Ana"], 500: ["luis", "eva"]}
    # Step 2: row 9 is behind a closed window and is dropped; row 10 joins the open window.
    _append(spark, inbox, [(9, 200, "tarde"), (10, 1550, "")])
    second = _window_names(run_snapshot_stream(spark, inbox, out, "typed", 0, flush=False))
    assert second == first
    metrics = spark.read.parquet(f"{out}/metrics").agg(F.max("late_rows_total")).first()[0]
    assert metrics == 1
    # Step 3: a far-future row closes the window at 1500; its own window stays open.
    _append(spark, inbox, [(11, 10000, "__flush__")])
    third = _window_names(run_snapshot_stream(spark, inbox, out, "typed", 0, flush=False))
    assert third == {0: ["ana", "luis", "Ana"], 500: ["luis", "eva"], 1500: [""]}
    published = spark.read.parquet(f"{out}/published").count()
    assert published == 3


def _snap_map(df):
    return {r.us: json.loads(r.geojson) for r in df.select(F.unix_micros("window_start").alias("us"),
                                                          "geojson").collect()}


def test_snapshot_streams_equal_batch(spark, odd, scratch):
    assert _snap_map(streaming.snapshots_typed_stream(spark, odd, out_dir=f"{scratch}/ts", flush=True)) == _snap_map(
        messages.snapshots_typed(spark, odd, out_dir=f"{scratch}/tb"))
    assert _snap_map(streaming.snapshots_lenient_stream(spark, odd, out_dir=f"{scratch}/ls", flush=True)) == _snap_map(
        messages.snapshots_lenient(spark, odd, out_dir=f"{scratch}/lb"))


def test_read_messages_resumes_without_loss_or_repeats(spark, odd, scratch):
    from geosnap.sources import tables

    whole = tables.device_messages(spark, odd)
    inbox = f"{scratch}/inbox"
    parts = whole.randomSplit([1.0, 1.0, 1.0], seed=7)
    for part in parts[:2]:
        part.write.mode("append").parquet(inbox)
    out = f"{scratch}/out"
    streaming.read_messages_stream(spark, odd, out_dir=out, max_files_per_trigger=1, log_path=inbox)
    parts[2].write.mode("append").parquet(inbox)
    # A restart from the same checkpoint picks up only the new file.
    got = streaming.read_messages_stream(spark, odd, out_dir=out, max_files_per_trigger=1, log_path=inbox)
    assert got.exceptAll(whole).count() == 0 and whole.exceptAll(got).count() == 0


def test_stateful_streams_equal_batch(spark, odd, scratch):
    beats_s = streaming.heartbeat_readings_stream(spark, odd, out_dir=f"{scratch}/hs", flush=True)
    beats_b = sensors.heartbeat_readings(spark, odd, out_dir=f"{scratch}/hb")
    assert beats_s.exceptAll(beats_b).count() == 0 and beats_b.exceptAll(beats_s).count() == 0

    state = streaming.device_state_stream(spark, odd, out_dir=f"{scratch}/ds")
    last = (
        sensors.hold_last_values(spark, odd)
        .groupBy("session_id")
        .agg(F.max(F.struct("ts", "seq", "nombre", "latitud", "longitud", "aceleracion")).alias("l"))
        .select("session_id", F.col("l.seq").alias("last_seq"), F.col("l.ts").alias("last_ts"),
                "l.nombre", "l.latitud", "l.longitud", "l.aceleracion")
    )
    assert state.exceptAll(last).count() == 0 and last.exceptAll(state).count() == 0

    first_s = streaming.first_per_device_stream(spark, odd, allowed_lateness_ms=3_600_000, out_dir=f"{scratch}/fs", flush=True)
    first_b = readings.first_per_device(spark, odd)
    assert first_s.exceptAll(first_b).count() == 0 and first_b.exceptAll(first_s).count() == 0


def test_window_streams_equal_batch(spark, odd, scratch):
    pairs_s = streaming.distinct_by_device_stream(spark, odd, out_dir=f"{scratch}/d").select("window_start", "nombre")
    pairs_b = messages.distinct_by_device(spark, odd).select("window_start", "nombre")
    assert pairs_s.exceptAll(pairs_b).count() == 0 and pairs_b.exceptAll(pairs_s).count() == 0

    counts = streaming.finalize_windows(spark, odd, out_dir=f"{scratch}/f", flush=True)
    flat = messages.window_device_features_typed(spark, odd).select("window_start").distinct()
    assert counts.select("window_start").exceptAll(flat).count() == 0 and flat.exceptAll(
        counts.select("window_start")).count() == 0


def test_current_markers_ignore_older_late_snapshots(spark, odd, scratch):
    from geosnap.sources import tables

    whole = tables.map_feed(spark, odd)
    inbox, out = f"{scratch}/inbox", f"{scratch}/out"
    newest_first = whole.orderBy(F.desc("publish_ts"))
    top = newest_first.limit(50)
    top.write.mode("append").parquet(inbox)
    before = streaming.current_markers_stream(spark, odd, out_dir=out, feed_path=inbox).collect()
    whole.exceptAll(top).write.mode("append").parquet(inbox)
    after = streaming.current_markers_stream(spark, odd, out_dir=out, feed_path=inbox).collect()
    assert sorted(map(tuple, before)) == sorted(map(tuple, after))


def _arrival_batches(spark, folder, inbox, parts):
    """Write the log as ``parts`` files in arrival order; return the rows of each file."""
    import os

    import pyarrow.parquet as pq

    rows = sorted(pq.read_table(os.path.join(folder, "device_messages.parquet")).to_pylist(),
                  key=lambda m: (m["arrival_ts"], m["message_id"]))
    size = -(-len(rows) // parts)
    batches = [rows[i:i + size] for i in range(0, len(rows), size)]
    for i, chunk in enumerate(batches):
        data = [(m["message_id"], m["publish_ts"], m["arrival_ts"], m["value"]) for m in chunk]
        spark.createDataFrame(data, MSG_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)
    return batches


def test_windows_close_once_across_batches(spark, odd, scratch):
    import brute

    inbox = f"{scratch}/inbox"
    batches = _arrival_batches(spark, odd, inbox, 5)
    counts, watermark = {}, None
    for chunk in batches:
        accepted = [m for m in chunk if brute.parse_heartbeat(m["value"], "typed") is not None]
        for m in accepted:
            w = brute.floor_window(m["publish_ts"], 500)
            if watermark is not None and w + 500_000 <= watermark:
                continue  # behind the watermark of earlier batches: dropped
            counts[w] = counts.get(w, 0) + 1
        if accepted:
            top = max(brute.micros(m["publish_ts"]) for m in accepted)
            watermark = top if watermark is None else max(watermark, top)
    got = streaming.finalize_windows(spark, odd, out_dir=f"{scratch}/out", log_path=inbox, max_files_per_trigger=1, flush=True)
    assert {r.us: r.readings for r in got.select(F.unix_micros("window_start").alias("us"), "readings").collect()} \
        == counts
    dropped = spark.read.parquet(f"{scratch}/out/metrics").agg(F.max("late_rows_total")).first()[0]
    kept = sum(counts.values())
    total = sum(1 for chunk in batches for m in chunk if brute.parse_heartbeat(m["value"], "typed") is not None)
    assert dropped == total - kept > 0


def test_scheduled_runs_resume_then_flush(spark, odd, scratch):
    inbox, out = f"{scratch}/inbox", f"{scratch}/out"
    batches = _arrival_batches(spark, odd, f"{scratch}/all", 2)
    first = [(m["message_id"], m["publish_ts"], m["arrival_ts"], m["value"]) for m in batches[0]]
    spark.createDataFrame(first, MSG_SCHEMA).write.mode("append").parquet(inbox)
    run_snapshot_stream(spark, inbox, out, "typed", 3_600_000, flush=False)
    second = [(m["message_id"], m["publish_ts"], m["arrival_ts"], m["value"]) for m in batches[1]]
    spark.createDataFrame(second, MSG_SCHEMA).write.mode("append").parquet(inbox)
    run_snapshot_stream(spark, inbox, out, "typed", 3_600_000, flush=False)
    final = run_snapshot_stream(spark, inbox, out, "typed", 3_600_000, flush=True)
    assert _snap_map(final) == _snap_map(messages.snapshots_typed(spark, odd, out_dir=f"{scratch}/batch"))


def test_heartbeats_across_batches_equal_batch(spark, odd, scratch):
    import os

    import pyarrow.parquet as pq

    events = pq.read_table(os.path.join(odd, "sensor_events.parquet")).to_pylist()
    schema = ("session_id string, seq bigint, ts timestamp, kind string, nombre string, latitud double, "
              "longitud double, x double, y double, z double")
    cols = ["session_id", "seq", "ts", "kind", "nombre", "latitud", "longitud", "x", "y", "z"]
    inbox = f"{scratch}/events"
    size = -(-len(events) // 4)
    for i in range(0, len(events), size):  # stored order, late-stored rows included
        chunk = [tuple(e[c] for c in cols) for e in events[i:i + size]]
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("append").parquet(inbox)
    streamed = streaming.heartbeat_readings_stream(spark, odd, allowed_lateness_ms=3_600_000,
                                                   out_dir=f"{scratch}/out", events_path=inbox,
                                                   max_files_per_trigger=1, flush=True)
    batch = sensors.heartbeat_readings(spark, odd, out_dir=f"{scratch}/batch")
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0

    states = streaming.device_state_stream(spark, odd, out_dir=f"{scratch}/state", events_path=inbox,
                                           max_files_per_trigger=1)
    last = (
        sensors.hold_last_values(spark, odd)
        .groupBy("session_id")
        .agg(F.max(F.struct("ts", "seq", "nombre", "latitud", "longitud", "aceleracion")).alias("l"))
        .select("session_id", F.col("l.seq").alias("last_seq"), F.col("l.ts").alias("last_ts"),
                "l.nombre", "l.latitud", "l.longitud", "l.aceleracion")
    )
    assert states.exceptAll(last).count() == 0 and last.exceptAll(states).count() == 0


def test_sessions_survive_a_long_silence(spark, scratch):
    # Made-up events: session a is silent for 80 minutes while b goes on; a's last event comes two hours late.
    import datetime as dt

    from geosnap.operators import sensors as sensor_ops

    schema = ("session_id string, seq bigint, ts timestamp, kind string, nombre string, latitud double, "
              "longitud double, x double, y double, z double")
    start = dt.datetime(2026, 5, 4, 18, tzinfo=dt.timezone.utc)

    def event(session, seq, minute, kind, nombre=None, x=None):
        return (session, seq, start + dt.timedelta(minutes=minute), kind, nombre, None, None, x, x, x)

    files = [
        [event("a", 1, 0, "connect", "ana"), event("a", 2, 0.5, "motion", x=1.0), event("b", 3, 0, "connect", "bo")],
        [event("b", 4, 40, "motion", x=2.0)],
        [event("b", 5, 79, "motion", x=3.0)],
        [event("a", 6, 81, "end"), event("b", 7, 200, "end")],
        [event("a", 8, 80, "motion", x=5.0)],
    ]
    inbox = f"{scratch}/events"
    for rows in files:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(inbox)
    everything = spark.read.schema(schema).parquet(inbox)
    beats = streaming.heartbeat_readings_stream(spark, "", allowed_lateness_ms=8_000_000, out_dir=f"{scratch}/beats",
                                                events_path=inbox, max_files_per_trigger=1, flush=True)
    expected = sensor_ops.resample_heartbeat(everything)
    assert beats.where("session_id = 'a'").count() == 81 * 60 * 20 - 1
    assert beats.exceptAll(expected).count() == 0 and expected.exceptAll(beats).count() == 0

    states = streaming.device_state_stream(spark, "", out_dir=f"{scratch}/state", events_path=inbox, max_files_per_trigger=1)
    found = {r.session_id: (r.last_seq, r.nombre, r.aceleracion) for r in states.collect()}
    assert found == {"a": (6, "ana", 25.0), "b": (7, "bo", 9.0)}


def test_heartbeats_of_sparse_and_repeated_events(spark, scratch):
    # Made-up events: values that are missing, rows stored twice, equal times, and sessions that never connect or say no more.
    import datetime as dt

    from geosnap.operators import sensors as sensor_ops

    schema = ("session_id string, seq bigint, ts timestamp, kind string, nombre string, latitud double, "
              "longitud double, x double, y double, z double")
    start = dt.datetime(2026, 5, 4, 18, tzinfo=dt.timezone.utc)

    def event(session, seq, second, kind, nombre=None, latitud=None, longitud=None, x=None):
        return (session, seq, start + dt.timedelta(seconds=second), kind, nombre, latitud, longitud, x, x, None)

    twice = event("a", 3, 0.2, "gps", latitud=4.5)
    files = [
        [event("a", 1, 0, "connect"), event("a", 2, 0.1, "motion"), twice, event("b", 4, 0, "motion", x=1.0)],
        [twice, event("a", 6, 0.4, "connect", "ana"), event("a", 5, 0.4, "motion", x=3.0), event("c", 7, 0.4, "connect", "")],
        [event("a", 8, 0.3, "gps", longitud=-74.0), event("b", 9, 2, "end"), event("a", 10, 1, "end"), event("a", 11, 1.5, "other")],
    ]
    inbox = f"{scratch}/events"
    for rows in files:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(inbox)
    expected = sensor_ops.resample_heartbeat(spark.read.schema(schema).parquet(inbox))
    for limit in (1, None):
        beats = streaming.heartbeat_readings_stream(spark, "", out_dir=f"{scratch}/beats-{limit}", events_path=inbox,
                                                    max_files_per_trigger=limit, flush=True)
        assert beats.count() == 19
        assert beats.exceptAll(expected).count() == 0 and expected.exceptAll(beats).count() == 0


def test_device_states_stay_in_few_folders(spark, odd, scratch):
    from geosnap.sources import tables
    from geosnap.streaming.common import run_available_now
    from geosnap.streaming.sensors import current_states, device_state, state_writer

    _split_events(spark, odd, f"{scratch}/events", 11)
    source = tables.stream_table(spark, "", "sensor_events", 1, path=f"{scratch}/events")
    run_available_now(state_writer(source, f"{scratch}/states", slots=3), f"{scratch}/checkpoint")
    assert sorted(os.listdir(f"{scratch}/states")) == ["slot=0", "slot=1", "slot=2", "slot=merged0", "slot=merged1"]
    states, whole = current_states(spark, f"{scratch}/states"), device_state(tables.sensor_events(spark, odd))
    assert states.exceptAll(whole).count() == 0 and whole.exceptAll(states).count() == 0


def _split_events(spark, odd, folder, parts):
    """The odd sensor events as several files of one table folder, in time order but for some stored five minutes late."""
    import numpy as np
    import pyarrow.parquet as pq

    table = pq.read_table(f"{odd}/sensor_events.parquet")
    stored = table["ts"].to_numpy() + np.where(np.arange(table.num_rows) % 50 == 0, np.timedelta64(5, "m"), np.timedelta64(0, "m"))
    table = table.take(np.argsort(stored, kind="stable"))
    os.makedirs(folder)
    size = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), f"{folder}/part-{i}.parquet")


def test_live_system_waits_for_silent_phones(spark, scratch):
    """Made-up events: phone a says nothing for 150 minutes while phone b goes on, and then turns out to have been there."""
    start = dt.datetime(2026, 5, 4, 18, tzinfo=dt.timezone.utc)
    schema = ("session_id string, seq bigint, ts timestamp, kind string, nombre string, latitud double, "
              "longitud double, x double, y double, z double")

    def event(session, seq, minute, kind, nombre=None):
        return (session, seq, start + dt.timedelta(minutes=minute), kind, nombre, *[None] * 5)

    files = [[event("a", 1, 0, "connect", "ana"), event("b", 2, 0, "connect", "bo")]]
    files += [[event("b", 3 + i, 40 * (i + 1), "motion")] for i in range(3)]
    files += [[event("a", 7, 150, "end"), event("b", 8, 151, "end")], [event("c", 9, 200, "connect", "cy")]]
    for rows in files:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in/sensor_events.parquet")
    for silence, ana in ((None, 18_000), (3_600_000, 0)):
        out = f"{scratch}/live-{silence}"
        markers = streaming.live_system(spark, f"{scratch}/in", out, max_files_per_trigger=1, every_ms=50, longest_silence_ms=silence)
        found = {r.nombre: r["count"] for r in markers.groupBy("nombre").count().collect()}
        assert found["bo"] == 151 * 120
        if silence is None:
            assert found["ana"] == ana
        else:  # what the map went on without is kept apart, not lost
            late = spark.read.parquet(f"{out}/late_readings").where("nombre = 'ana'")
            windows = late.select(F.window("ts", "500 milliseconds")).distinct().count()
            assert found.get("ana", 0) < 18_000 <= found.get("ana", 0) + windows


def test_snapshots_run_until_stopped(spark, scratch):
    """Made-up messages from a source that the caller chose: windows come out while the job runs, and after a restart."""
    schema = "message_id bigint, publish_ts timestamp, arrival_ts timestamp, value string"
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

    def add(first, last):
        rows = [(i, at + dt.timedelta(seconds=i), at, '{"nombre":"a"}') for i in range(first, last)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").json(f"{scratch}/log")

    def run():
        log = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).json(f"{scratch}/log")
        queries = streaming.start_snapshots(spark, log, f"{scratch}/out", every_ms=50)
        for query in queries:
            query.processAllAvailable()
        for query in queries:
            query.stop()
        return sorted(r.window_start for r in spark.read.parquet(f"{scratch}/out/published").collect())

    add(0, 3)
    assert len(run()) == 2
    add(3, 5)
    assert len(run()) == len(set(run())) == 4


def test_snapshots_reach_any_sink_once(spark, odd, scratch):
    from geosnap.functions import geojson
    from geosnap.sources import sinks

    got = streaming.snapshots_to_sinks(spark, odd, out_dir=scratch)
    whole = messages.snapshots_typed(spark, odd, out_dir=f"{scratch}/batch")
    features = whole.select("window_start", F.posexplode(geojson.snapshot_features("geojson")).alias("pos", "f"))
    expected = features.select("window_start", F.col("pos").cast("bigint"), "f.nombre", "f.longitud", "f.latitud", "f.aceleracion")
    for sink in ("parquet", "json"):
        found = got.where(F.col("sink") == sink).drop("sink")
        assert found.count() == expected.count() > 0 and found.exceptAll(expected).count() == 0

    # A restarted query may repeat its last batch; the sink still holds each message once.
    stored = spark.read.schema("window_start timestamp, value string").json(f"{scratch}/json-messages")
    repeated = spark.createDataFrame(stored.limit(3).collect(), stored.schema)
    before = stored.count()
    sinks.message_sink("json", {"path": f"{scratch}/json-messages"})(repeated)
    assert spark.read.schema(stored.schema).json(f"{scratch}/json-messages").count() == before
