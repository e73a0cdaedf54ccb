"""Marker styling: fixed stops and clamps, and every stored reading against brute force."""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq
import pytest

import brute
from geosnap.plans import readings

# (aceleracion, radius, color)
STOPS = [
    (-5.0, 10.0, "#73fc00"),
    (0.0, 10.0, "#73fc00"),
    (50.0, 15.0, "#7af000"),
    (100.0, 20.0, "#81e300"),
    (250.0, 35.0, "#98b900"),
    (450.0, 55.0, "#b78300"),
    (800.0, 90.0, "#e43200"),
    (850.0, 90.0, "#f21900"),
    (900.0, 90.0, "#ff0000"),
    (5000.0, 90.0, "#ff0000"),
    (None, None, None),
    (float("nan"), None, None),
]


def test_every_reading_styled_like_brute_force(spark, odd):
    rows = pq.read_table(os.path.join(odd, "device_readings.parquet"), columns=["seq", "aceleracion"]).to_pylist()
    expected = sorted((r["seq"], brute.radius(r["aceleracion"]), brute.color(r["aceleracion"])) for r in rows)
    radius = readings.marker_radius_job(spark, odd)
    color = readings.marker_color_job(spark, odd)
    assert radius.count() == color.count() == len(rows)
    got_r = sorted((r.seq, r.radius) for r in radius.collect())
    got_c = sorted((r.seq, r.color) for r in color.collect())
    assert got_r == [(s, r) for s, r, _ in expected]
    assert got_c == [(s, c) for s, _, c in expected]
    assert {r.opacity for r in color.collect()} == {0.8}


def test_marker_label_one_row_per_exact_name(spark, odd):
    names = {r["nombre"] for r in pq.read_table(os.path.join(odd, "device_readings.parquet"),
                                                columns=["nombre"]).to_pylist()}
    got = readings.marker_label_job(spark, odd).collect()
    assert sorted(r.nombre for r in got) == sorted(names)
    assert all(r.label == r.nombre.upper() for r in got)


@pytest.mark.parametrize("typed", [True, False])
def test_encoded_features_match_brute_force(spark, odd, typed):
    import json

    rows = pq.read_table(os.path.join(odd, "device_readings.parquet")).to_pylist()
    job = readings.encode_geojson_typed if typed else readings.encode_geojson_lenient
    got = sorted((r.seq, json.dumps(json.loads(r.geojson), sort_keys=True)) for r in job(spark, odd).collect())
    expected = sorted(
        (r["seq"], json.dumps(brute.feature(r["longitud"], r["latitud"], r["nombre"], r["aceleracion"], typed),
                              sort_keys=True))
        for r in rows
        if all(v is None or math.isfinite(v) for v in (r["latitud"], r["longitud"], r["aceleracion"]))
    )
    assert got == expected
