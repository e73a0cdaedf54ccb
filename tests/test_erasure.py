"""Erasing people: every table compared with plain loops over its rows."""

from __future__ import annotations

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

import brute
from sample_tables import data_dir
from geosnap.operators.erasure import erased_snapshots
from geosnap.plans.erasure import ERASERS, erase_devices


def _quotes(text, names):
    return any(f"{q}{n}{q}" in text or text.endswith(f"{q}{n}") for q in "\"'" for n in names)


def _expected(table, rows, names):
    """(rows that stay, the removed count, the changed count, the features taken out)."""
    kept, changed, features = [], 0, 0
    sessions = {r["session_id"] for r in rows if r["nombre"] in names} if table == "sensor_events" else ()
    for r in rows:
        if table == "device_readings":
            gone = r["nombre"] in names
        elif table == "sensor_events":
            gone = r["session_id"] in sessions
        elif table == "device_messages":
            parsed = brute.parse_heartbeat(r["value"], "typed")
            gone = (parsed is not None and parsed[0] in names) or _quotes(r["value"], names)
        else:
            decoded = brute.decode_snapshot(r["value"])
            gone = decoded is None and _quotes(r["value"], names)
            lost = sum(f[0] in names for f in decoded or ())
            if lost:
                collection = json.loads(r["value"])
                collection["features"] = [f for f in collection["features"] if f["properties"].get("nombre") not in names]
                r = {**r, "value": json.dumps(collection)}
            changed, features = changed + (lost > 0), features + lost
        if not gone:
            kept.append(r)
    return kept, len(rows) - len(kept), changed, features


def _comparable(rows):
    def plain(column, value):
        if column.endswith("ts"):
            return int(brute.micros(value))
        try:
            return json.dumps(json.loads(value)) if column == "value" else value
        except ValueError:
            return value

    return Counter(repr([(k, plain(k, r[k])) for k in sorted(r)]) for r in rows)


@pytest.mark.parametrize("folder_name, names", [
    ("odd", ["demo"]), ("sf0.01", ["demo"]), ("odd", ["demo", "a.c", "7", "", "o'neil\\E"]), ("odd", []),
])
def test_erased_tables(spark, scratch, folder_name, names):
    folder = data_dir(folder_name)
    report = {r.table_name: tuple(r)[1:] for r in erase_devices(spark, folder, names, scratch).collect()}
    for table in ERASERS:
        rows = pq.read_table(f"{folder}/{table}.parquet").to_pylist()
        kept, *counts = _expected(table, rows, names)
        assert report[table] == (len(rows), *counts), table
        assert _comparable(pq.read_table(f"{scratch}/{table}.parquet").to_pylist()) == _comparable(kept), table
    again = erase_devices(spark, scratch, names, f"{scratch}/again").collect()
    assert all(tuple(r)[2:] == (0, 0, 0) for r in again)


def test_snapshots_keep_all_else_they_hold(spark):
    # Made-up snapshots: an escaped name, foreign letters, a repeated feature list, members beside it.
    def one(name, number="1.5"):
        return f'{{"type":"Feature","geometry":{{"coordinates":[{number},null]}},"properties":{{"nombre":"{name}"}}}}'

    texts = [f'{{"ñ":{{"a":"é}}"}}, "features" : [{one("año", "-74.07209218")}, {one("demo")} ,{one("b", "2")}], "last":[1]}}',
             f'{{"features":[{one("demo")}],"features":[{one(chr(92) + "u0064emo")}]}}', f'{{ "features":[{one("Demo", "1.50")}]}}']
    feed = spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "n int, value string")
    got = [(r.value, r.lost, r.erased) for r in erased_snapshots(feed, ["demo"]).orderBy("n").collect()]
    assert got == [
        (f'{{"last":[1],"ñ":{{"a":"é}}"}},"features":[{one("año", "-74.07209218")},{one("b", "2")}]}}', 1, False),
        ('{"features":[]}', 1, False),
        (texts[2], 0, False),
    ]
