"""Laws that hold for any input: layout independence, hot keys, and exact round trips."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute
from geosnap.operators import snapshots as snap_ops
from geosnap.operators.readings import accepted_readings
from geosnap.plans import readings

T0 = dt.datetime(2026, 5, 4, 18, 0, tzinfo=dt.timezone.utc)
SCHEMA = "seq bigint, ts timestamp, nombre string, latitud double, longitud double, aceleracion double"

# Invented names: case variants, spaces, an empty name and non-ASCII text.
NAMES = st.sampled_from(["ana", "Ana", "ana ", "", "demo", "Ω-7", "straße"])
ROWS = st.lists(
    st.tuples(
        st.integers(0, 3000),
        NAMES,
        st.one_of(st.none(), st.floats(-90, 90, allow_nan=False)),
        st.one_of(st.none(), st.floats(0, 5000, allow_nan=False)),
    ),
    min_size=1,
    max_size=60,
)


def _frame(spark, rows):
    data = [(i, T0 + dt.timedelta(milliseconds=ms), n, lat, None if lat is None else -lat, a)
            for i, (ms, n, lat, a) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA), data


def _flat(df):
    out = snap_ops.window_device_rows(df, "ts", "seq", 500)
    return sorted(tuple(r) for r in out.select("window_start", "pos", "nombre", "seq").collect())


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, parts=st.integers(1, 7))
def test_layout_does_not_change_results(spark, rows, parts):
    df, data = _frame(spark, rows)
    base = _flat(df)
    assert _flat(df.repartition(parts)) == base
    assert _flat(df.orderBy(F.rand(seed=parts))) == base
    dicts = [dict(zip(["seq", "ts", "nombre", "latitud", "longitud", "aceleracion"], r)) for r in data]
    expected = brute.snapshots(dicts, "ts", "seq", 500, typed=True)
    got = {
        r.us: json.loads(r.geojson)["features"]
        for r in snap_ops.snapshots(df.repartition(parts), "ts", "seq", 500, typed=True)
        .select(F.unix_micros("window_start").alias("us"), "geojson").collect()
    }
    assert got == expected


def test_hot_name_holding_most_rows(spark):
    # Made-up load: one name sends 70% of all rows, spread over every partition.
    rows = []
    for i in range(6000):
        name = "demo" if i % 10 < 7 else f"dev{i % 37}"
        rows.append((i, T0 + dt.timedelta(milliseconds=(i * 7) % 20000), name, float(i % 90), float(-i % 90),
                     float(i % 1000)))
    df = spark.createDataFrame(rows, SCHEMA).repartition(16)
    dicts = [dict(zip(["seq", "ts", "nombre", "latitud", "longitud", "aceleracion"], r)) for r in rows]
    expected = brute.snapshots(dicts, "ts", "seq", 500, typed=True)
    got = {
        r.us: json.loads(r.geojson)["features"]
        for r in snap_ops.snapshots(df, "ts", "seq", 500, typed=True)
        .select(F.unix_micros("window_start").alias("us"), "geojson").collect()
    }
    assert got == expected
    plan = snap_ops.first_per_window(df, "ts", "seq", 500)._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan  # combined before the shuffle


def test_ingest_then_parse_round_trip(spark, odd, scratch):
    logged = readings.ingest_readings(spark, odd, out_dir=scratch)
    msgs = logged.select(
        F.col("seq").alias("message_id"), F.col("ts").alias("publish_ts"), F.col("ts").alias("arrival_ts"), "value"
    )
    back = accepted_readings(msgs, "lenient").select(
        F.col("message_id").alias("seq"), "nombre", "latitud", "longitud", "aceleracion"
    )
    stored = readings._readings(spark, odd).where(
        F.coalesce(~F.isnan("aceleracion"), F.lit(True))
    ).select("seq", "nombre", "latitud", "longitud", "aceleracion")
    assert back.count() == logged.count()
    assert back.exceptAll(stored).count() == 0 and stored.exceptAll(back).count() == 0


def test_rank_in_a_crowded_window_is_global(spark):
    # Made-up burst: 5000 devices report within one 500 ms window, many sharing a time.
    rows = [(i, T0 + dt.timedelta(microseconds=(i * 7919) % 500_000 // 3 * 3), f"dev{i}", None, None, None)
            for i in range(5000)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(8)
    got = snap_ops.window_device_rows(df, "ts", "seq", 500).select("seq", "pos").collect()
    expected = {seq: pos for pos, (seq, *_rest) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert {r.seq: r.pos for r in got} == expected
