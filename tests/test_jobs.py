"""Jobs over whole tables compared with plain-Python versions, odd rows included."""

from __future__ import annotations

import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from geosnap import streaming
from geosnap.plans import messages, readings

FIELDS = ("nombre", "latitud", "longitud", "aceleracion")


def _rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _accepted(folder, profile):
    """The message log as readings of a profile."""
    found = []
    for m in _rows(folder, "device_messages"):
        parsed = brute.parse_heartbeat(m["value"], profile)
        if parsed is not None:
            found.append(m | dict(zip(FIELDS, parsed)))
    return found


def _first(rows, ts, tiebreak, length_ms):
    """(window start, position) -> the kept reading of each name, in order."""
    kept = {}
    for r in rows:
        key, order = (brute.floor_window(r[ts], length_ms), r["nombre"]), (brute.micros(r[ts]), r[tiebreak])
        if key not in kept or order < kept[key][0]:
            kept[key] = (order, r)
    windows = {}
    for (start, _), item in kept.items():
        windows.setdefault(start, []).append(item)
    return {(w, i): r for w, items in windows.items() for i, (_, r) in enumerate(sorted(items, key=lambda x: x[0]))}


def _plain(value):
    return value.asDict(recursive=True) if hasattr(value, "asDict") else value


def _by_window(df, *columns):
    found = df.select(F.unix_micros("window_start").alias("us"), *columns).collect()
    assert len(found) > 50
    return found


def test_point_features_put_longitude_first(spark, odd):
    found = Counter(json.dumps([r.seq, _plain(r.feature)], sort_keys=True) for r in readings.point_features(spark, odd).collect())
    expected = Counter()
    for r in _rows(odd, "device_readings"):
        point = {"type": "Point", "coordinates": [r["longitud"], r["latitud"]]}
        properties = {"nombre": r["nombre"], "aceleracion": r["aceleracion"]}
        expected[json.dumps([r["seq"], {"type": "Feature", "geometry": point, "properties": properties}], sort_keys=True)] += 1
    assert found == expected


def test_tumbling_windows_hold_every_reading(spark, odd):
    found = readings.tumbling_windows(spark, odd).select("seq", *[F.unix_micros(c).alias(c) for c in ("window_start", "window_end")])
    starts = [(r["seq"], brute.floor_window(r["ts"], 500)) for r in _rows(odd, "device_readings")]
    assert Counter(map(tuple, found.collect())) == Counter((seq, w, w + 500_000) for seq, w in starts)


def test_features_of_each_window(spark, odd):
    """The array's order is open; the collection follows the readings' order."""
    kept = _first(_rows(odd, "device_readings"), "ts", "seq", 500)
    expected = {}
    for (start, _), r in sorted(kept.items()):
        expected.setdefault(start, []).append((r["nombre"], r["longitud"], r["latitud"], r["aceleracion"]))

    def flat(features):
        return [(f.properties.nombre, *f.geometry.coordinates, f.properties.aceleracion) for f in features]

    collections = _by_window(readings.feature_collection(spark, odd), "collection")
    assert {r.us: flat(r.collection.features) for r in collections} == expected
    assert {r.collection.type for r in collections} == {"FeatureCollection"}
    arrays = _by_window(readings.collect_features_job(spark, odd), "features")
    assert {r.us: Counter(flat(r.features)) for r in arrays} == {w: Counter(f) for w, f in expected.items()}


def test_arrival_order_ranks_first_arrivals(spark, odd):
    kept = _first(_accepted(odd, "lenient"), "arrival_ts", "message_id", 300)
    found = _by_window(messages.arrival_order(spark, odd), "pos", "nombre", "message_id")
    assert {(r.us, r.pos): (r.nombre, r.message_id) for r in found} == {k: (r["nombre"], r["message_id"]) for k, r in kept.items()}


@pytest.mark.parametrize("job", ["typed", "lenient", "readings"])
def test_markers_of_every_window(spark, odd, job):
    if job == "readings":
        df, kept = readings.readings_markers(spark, odd), _first(_rows(odd, "device_readings"), "ts", "seq", 500)
    elif job == "typed":
        df, kept = messages.messages_to_markers(spark, odd), _first(_accepted(odd, job), "publish_ts", "message_id", 500)
    else:
        df, kept = messages.messages_to_markers_lenient(spark, odd), _first(_accepted(odd, job), "arrival_ts", "message_id", 300)
    found = _by_window(df, "pos", "nombre", "longitud", "latitud", "aceleracion", "radius", "color", "opacity")
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == {
        k: (r["nombre"], r["longitud"], r["latitud"], r["aceleracion"], brute.radius(r["aceleracion"]), brute.color(r["aceleracion"]), 0.8)
        for k, r in kept.items()
    }


def test_live_buffers_hold_each_name_once(spark, odd, scratch):
    """All messages arrive at once here, so there is one buffer, with each name's first arrival."""
    (buffer,) = streaming.arrival_buffers_live(spark, odd, out_dir=scratch).collect()
    first = {}
    for r in _accepted(odd, "lenient"):
        order = (brute.micros(r["arrival_ts"]), r["message_id"])
        if r["nombre"] not in first or order < first[r["nombre"]][0]:
            first[r["nombre"]] = (order, r)
    expected = [brute.feature(r["longitud"], r["latitud"], r["nombre"], r["aceleracion"], False)
                for _, r in sorted(first.values(), key=lambda x: x[0])]
    assert json.loads(buffer.geojson)["features"] == expected


def test_a_large_live_buffer_is_dealt_into_shards(spark, odd, scratch):
    shards = streaming.arrival_buffers_live(spark, odd, out_dir=scratch, largest=20).collect()
    names = [[f["properties"].get("nombre") for f in json.loads(r.geojson)["features"]] for r in shards]
    everyone = {r["nombre"] for r in _accepted(odd, "lenient")}
    assert len(shards) > 1 and max(map(len, names)) < len(everyone) / 2
    assert sorted(sum(names, []), key=repr) == sorted(everyone, key=repr)
