"""Plain-Python versions of the jobs, written directly from their rules.

They run on small lists of dicts (no Spark) and serve as the expected results
the Spark plans are compared against.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from fractions import Fraction

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
DECIMAL = re.compile(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\Z")
OBJECT_SHAPE = re.compile(r"^[ \t\n\r]*\{[\s\S]*\}[ \t\n\r]*$")


def micros(t: dt.datetime) -> int:
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return (t - EPOCH) // dt.timedelta(microseconds=1)


def from_micros(us: int) -> dt.datetime:
    return EPOCH + dt.timedelta(microseconds=us)


def floor_window(t: dt.datetime, length_ms: int, offset_ms: int = 0) -> int:
    us, step, off = micros(t), length_ms * 1000, offset_ms * 1000
    return us - ((us - off) % step)


class _NonFinite(Exception):
    pass


def _strict_loads(text: str):
    def refuse(_):
        raise _NonFinite()

    return json.loads(text, parse_constant=refuse)


def parse_heartbeat(text: str | None, profile: str):
    """(nombre, latitud, longitud, aceleracion) or None when the profile rejects the text."""
    if text is None or not OBJECT_SHAPE.match(text):
        return None
    try:
        obj = _strict_loads(text)
    except Exception:
        return None
    if not isinstance(obj, dict):
        return None
    name = obj.get("nombre")
    if name is None:
        if profile == "typed":
            return None
    elif isinstance(name, bool):
        return None
    elif isinstance(name, int):
        name = str(name)
    elif not isinstance(name, str):
        return None
    out = [name]
    for key in ("latitud", "longitud", "aceleracion"):
        v = obj.get(key)
        if v is None:
            out.append(0.0 if profile == "typed" else None)
            continue
        if isinstance(v, bool):
            return None
        if isinstance(v, (int, float)):
            v = float(v)
        elif isinstance(v, str) and DECIMAL.match(v):
            v = float(v)
        else:
            return None
        if not math.isfinite(v):
            return None
        out.append(v)
    return tuple(out)


def feature(lon, lat, name, acc, typed: bool) -> dict:
    if typed:
        lon, lat, acc = (0.0 if v is None else v for v in (lon, lat, acc))
    props = {"nombre": name, "aceleracion": acc}
    if not typed:
        props = {k: v for k, v in props.items() if v is not None}
    return {"type": "Feature", "geometry": {"coordinates": [lon, lat], "type": "Point"}, "properties": props}


def snapshots(rows: list[dict], ts: str, tiebreak: str, length_ms: int, typed: bool) -> dict[int, list[dict]]:
    """window start (micros) -> ordered features; rows hold ts, tiebreak and reading fields."""
    first: dict[tuple, dict] = {}
    for r in rows:
        key = (floor_window(r[ts], length_ms), r["nombre"])
        order = (micros(r[ts]), r[tiebreak])
        if key not in first or order < first[key]["_order"]:
            first[key] = dict(r, _order=order)
    windows: dict[int, list] = {}
    for (w, _), r in first.items():
        windows.setdefault(w, []).append(r)
    return {
        w: [
            feature(r["longitud"], r["latitud"], r["nombre"], r["aceleracion"], typed)
            for r in sorted(rs, key=lambda x: x["_order"])
        ]
        for w, rs in windows.items()
    }


def shake(x, y, z) -> float:
    x, y, z = (0.0 if v is None else v for v in (x, y, z))
    return (x * x + y * y + z * z) / 3.0


def heartbeats(events: list[dict], period_ms: int = 50) -> list[tuple]:
    """(session_id, tick micros, nombre, latitud, longitud, aceleracion) for every tick."""
    kinds = {"motion", "gps", "connect", "end"}
    by_session: dict[str, dict[int, dict]] = {}
    for e in events:
        if e["kind"] in kinds:
            by_session.setdefault(e["session_id"], {})[e["seq"]] = e
    out = []
    p = period_ms * 1000
    for sid, evs in by_session.items():
        ordered = sorted(evs.values(), key=lambda e: (micros(e["ts"]), e["seq"]))
        connects = [micros(e["ts"]) for e in ordered if e["kind"] == "connect"]
        if not connects:
            continue
        c = connects[0]
        last = micros(ordered[-1]["ts"])
        state = {"nombre": None, "latitud": None, "longitud": None, "aceleracion": None}
        i, k = 0, 1
        while c + k * p < last:
            t = c + k * p
            while i < len(ordered) and micros(ordered[i]["ts"]) <= t:
                e = ordered[i]
                if e["kind"] == "connect" and e["nombre"] is not None:
                    state["nombre"] = e["nombre"]
                elif e["kind"] == "gps":
                    if e["latitud"] is not None:
                        state["latitud"] = e["latitud"]
                    if e["longitud"] is not None:
                        state["longitud"] = e["longitud"]
                elif e["kind"] == "motion":
                    state["aceleracion"] = shake(e["x"], e["y"], e["z"])
                i += 1
            out.append((sid, t, state["nombre"], state["latitud"], state["longitud"], state["aceleracion"]))
            k += 1
    return out


def decode_snapshot(text: str | None):
    """List of (nombre, longitud, latitud, aceleracion) or None when not accepted."""
    if text is None or not OBJECT_SHAPE.match(text):
        return None
    try:
        obj = _strict_loads(text)
    except Exception:
        return None
    if not isinstance(obj, dict) or not isinstance(obj.get("features"), list):
        return None

    def number_or_null(v):
        return v is None or (isinstance(v, (int, float)) and not isinstance(v, bool))

    out = []
    for f in obj["features"]:
        if not isinstance(f, dict):
            return None
        geom = f.get("geometry")
        coords = geom.get("coordinates") if isinstance(geom, dict) else None
        if not isinstance(coords, list) or len(coords) != 2 or not all(number_or_null(v) for v in coords):
            return None
        props = f.get("properties")
        if not isinstance(props, dict):
            return None
        name = props.get("nombre")
        if name is not None and not isinstance(name, str):
            return None
        acc = props.get("aceleracion")
        if isinstance(acc, str) and DECIMAL.match(acc) and math.isfinite(float(acc)):
            acc = float(acc)
        elif not number_or_null(acc):
            return None
        out.append(
            (
                name,
                None if coords[0] is None else float(coords[0]),
                None if coords[1] is None else float(coords[1]),
                None if acc is None else float(acc),
            )
        )
    return out


def radius(acc):
    if acc is None or (isinstance(acc, float) and math.isnan(acc)):
        return None
    return 10.0 + min(max(acc / 10.0, 0.0), 80.0)


COLOR_STOPS = ["#73fc00", "#81e300", "#90c700", "#a0ab00", "#b18d00", "#bc7900", "#cd5a00", "#da4400",
               "#e43200", "#ff0000"]


def color(acc):
    if acc is None or (isinstance(acc, float) and math.isnan(acc)):
        return None
    v = min(max(Fraction(acc), Fraction(0)), Fraction(900)) / 10
    i = min(int(v // 10), 8)
    t = (v - 10 * i) / 10
    lo, hi = COLOR_STOPS[i], COLOR_STOPS[i + 1]
    ch = []
    for j in range(3):
        a, b = int(lo[1 + 2 * j: 3 + 2 * j], 16), int(hi[1 + 2 * j: 3 + 2 * j], 16)
        ch.append(math.floor(a + (b - a) * t + Fraction(1, 2)))
    return "#%02x%02x%02x" % tuple(ch)
