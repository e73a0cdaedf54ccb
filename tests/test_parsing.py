"""Heartbeat parsing: the fixed cases of both profiles, and every row of the odd table."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from geosnap.operators.readings import accepted_readings, parse_messages, rejected_messages, rejects_both_profiles

# (value, typed result, lenient result); None means rejected. Made-up payloads.
CASES = [
    ('{"nombre":"a","latitud":1,"longitud":2,"aceleracion":3,"x":1}', ("a", 1.0, 2.0, 3.0), ("a", 1.0, 2.0, 3.0)),
    ('{"nombre":"a"}', ("a", 0.0, 0.0, 0.0), ("a", None, None, None)),
    ('{"nombre":"a","aceleracion":null}', ("a", 0.0, 0.0, 0.0), ("a", None, None, None)),
    ('{"nombre":"a","latitud":"4.5","longitud":2}', ("a", 4.5, 2.0, 0.0), ("a", 4.5, 2.0, None)),
    ('{"nombre":"a","latitud":999}', ("a", 999.0, 0.0, 0.0), ("a", 999.0, None, None)),
    ('{"nombre":7}', ("7", 0.0, 0.0, 0.0), ("7", None, None, None)),
    ('{"nombre":"a","nombre":"b"}', ("b", 0.0, 0.0, 0.0), ("b", None, None, None)),
    ('{"nombre":"a","latitud":1,"latitud":"n/a"}', None, None),
    ('{"Nombre":"a"}', None, (None, None, None, None)),
    ("{}", None, (None, None, None, None)),
    ('{"nombre":"a","latitud":"abc"}', None, None),
    ('{"nombre":"a","latitud":true}', None, None),
    ('{"nombre":"a","aceleracion":NaN}', None, None),
    ('{"nombre":"a","aceleracion":Infinity}', None, None),
    ('{"nombre":"a","aceleracion":1e400}', None, None),
    ("{'nombre':'a'}", None, None),
    ('[{"nombre":"a"}]', None, None),
    ("null", None, None),
    ("{bad", None, None),
    ('{"nombre":"a"} trailing', None, None),
    ("", None, None),
    ('  {"nombre":" a\\t"}  ', (" a\t", 0.0, 0.0, 0.0), (" a\t", None, None, None)),
    ('{"nombre":{"v":"x"}}', None, None),
    ('{"nombre":7.5}', None, None),
    ('{"nombre":"ß","latitud":-0.5}', ("ß", -0.5, 0.0, 0.0), ("ß", -0.5, None, None)),
]


@pytest.fixture(scope="module")
def cases(spark):
    rows = [(i, None, None, v) for i, (v, _, _) in enumerate(CASES)]
    schema = "message_id bigint, publish_ts timestamp, arrival_ts timestamp, value string"
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("profile,col", [("typed", 1), ("lenient", 2)])
def test_fixed_cases(cases, profile, col):
    got = {r.message_id: r for r in accepted_readings(cases, profile).collect()}
    for i, case in enumerate(CASES):
        expected = case[col]
        if expected is None:
            assert i not in got, (profile, case[0])
        else:
            r = got[i]
            assert (r.nombre, r.latitud, r.longitud, r.aceleracion) == expected, (profile, case[0])
        assert brute.parse_heartbeat(case[0], profile) == expected, case[0]


def test_rejects_carry_text_and_reason(cases):
    rejected = rejected_messages(cases, "typed").collect()
    assert all(r.reject_reason for r in rejected)
    texts = {r.value for r in rejected}
    assert "{bad" in texts and "" in texts


@pytest.mark.parametrize("profile", ["typed", "lenient"])
def test_every_odd_row_matches_brute_force(spark, odd, profile):
    from geosnap.sources import tables

    msgs = tables.device_messages(spark, odd)
    parsed = parse_messages(msgs, profile).select("value", "reject_reason", "nombre", "latitud", "longitud",
                                                  "aceleracion")
    mismatches = 0
    for r in parsed.collect():
        expected = brute.parse_heartbeat(r.value, profile)
        got = None if r.reject_reason else (r.nombre, r.latitud, r.longitud, r.aceleracion)
        mismatches += expected != got
    assert mismatches == 0


def test_reject_laws(spark, odd):
    from geosnap.sources import tables

    msgs = tables.device_messages(spark, odd)
    total = msgs.count()
    rejects = rejects_both_profiles(msgs)
    per_profile = {r.profile: r["count"] for r in rejects.groupBy("profile").count().collect()}
    for profile in ("typed", "lenient"):
        assert accepted_readings(msgs, profile).count() + per_profile.get(profile, 0) == total
    lenient_ids = rejects.where(F.col("profile") == "lenient").select("message_id", "arrival_ts")
    typed_ids = rejects.where(F.col("profile") == "typed").select("message_id", "arrival_ts")
    assert lenient_ids.subtract(typed_ids).count() == 0
    expected = sum(
        brute.parse_heartbeat(r["value"], "typed") is None
        for r in pq.read_table(os.path.join(odd, "device_messages.parquet"), columns=["value"]).to_pylist()
    )
    assert per_profile["typed"] == expected


def test_strict_json_rejects_trailing_text(spark):
    from geosnap.functions.parsing import strict_json

    # Made-up texts: valid values, and values followed by extra text.
    cases = {'{"a":1}': True, ' [1,2] ': True, '"x"': True, "12.5": True, "null": True, "true": True,
             '{"a":1} x': False, "[1] 2": False, '"x" y': False, "1 2": False,
             "": False, "{bad": False, "NaN": False, "'a'": False}
    df = spark.createDataFrame([(k,) for k in cases], "value string")
    got = {r.value: r.ok for r in df.select("value", strict_json(F.col("value")).alias("ok")).collect()}
    for text, ok in cases.items():
        assert got[text] == ok, text
