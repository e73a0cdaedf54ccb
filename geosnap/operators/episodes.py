"""Finding rows that are linked in space and time, and the groups that the links form.

Two points are linked if they are at most a distance and a time gap apart.
A crowd that shakes together would give a link for every two of its readings.
So points are first put into cells, cubes in space and slots in time, so small
that all points of a cell are linked. Only neighbouring cells have to be
compared, and one link between two cells is enough. Two cells are compared by
one point each; where that does not settle it, by ever smaller parts.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geosnap.operators.components import connected_components

EARTH_RADIUS_M = 6_371_008.8
CELL = ["slot", "cx", "cy", "cz"]
SPOT = ["x", "y", "z"]
BOX = ["bx", "by", "bz"]


def on_sphere(latitud: str, longitud: str) -> list[F.Column]:
    """A position as ``x``, ``y`` and ``z`` in metres from the centre of the earth."""
    phi, theta = F.radians(latitud), F.radians(longitud)
    r = F.lit(EARTH_RADIUS_M)
    return [(r * F.cos(phi) * F.cos(theta)).alias("x"), (r * F.cos(phi) * F.sin(theta)).alias("y"), (r * F.sin(phi)).alias("z")]


def straight_line(distance_m: float) -> float:
    """The length of the straight line between two points that are ``distance_m`` apart on the sphere."""
    return 2 * EARTH_RADIUS_M * math.sin(min(distance_m / (2 * EARTH_RADIUS_M), math.pi / 2))


def _summary() -> list[F.Column]:
    """What stands for a cell or a part of one: its last and first point in time, and its number of places."""
    return [F.max(F.struct("hi", *SPOT)).alias("late"), F.min(F.struct("lo", *SPOT)).alias("early"), F.count(F.lit(1)).alias("spots")]


def _side(side: float, level: int) -> list[F.Column]:
    return [F.floor(F.col(c) / F.lit(side / 4**level)).alias(b) for c, b in zip(SPOT, BOX)]


def _neighbours(cells: DataFrame, side: float) -> DataFrame:
    """Every two neighbouring cells once, as ``a`` and ``b``; ``b`` is of the same slot (``together``) or the next."""
    steps = F.sequence(F.lit(-2), F.lit(2))
    offsets = F.flatten(F.flatten(F.transform(steps, lambda x: F.transform(steps, lambda y: F.transform(
        steps, lambda z: F.struct(x.alias("x"), y.alias("y"), z.alias("z")))))))
    here = F.struct(F.lit(0), F.lit(0), F.lit(0))
    near = F.concat(
        F.transform(F.filter(offsets, lambda o: o > here), lambda o: F.struct(F.lit(0).alias("slot"), o.alias("o"))),
        F.transform(offsets, lambda o: F.struct(F.lit(1).alias("slot"), o.alias("o"))),
    )
    item = F.struct("id", F.col("cx").alias("bx"), F.col("cy").alias("by"), F.col("cz").alias("bz"), "late", "early", "spots")
    asked = cells.select(item.alias("a"), "slot", F.explode(near).alias("_n")).select(
        "a", (F.col("slot") + F.col("_n.slot")).alias("slot"), (F.col("_n.slot") == 0).alias("together"),
        *[(F.col(f"a.b{c}") + F.col(f"_n.o.{c}")).alias(f"c{c}") for c in "xyz"],
    )
    # Only cubes that the surface of the earth passes through can hold points.
    centre = F.sqrt(sum(F.pow((F.col(c) + 0.5) * side, F.lit(2)) for c in CELL[1:]))
    asked = asked.where(F.abs(centre - EARTH_RADIUS_M) <= side)
    return asked.join(cells.select(*CELL, item.alias("b")), CELL).select("a", "b", "together")


def cell_links(cells: DataFrame, spots: DataFrame, side: float, reach: float, gap_us: int) -> DataFrame:
    """(a, b): ids of the cells of which some two points are linked.

    ``cells`` and ``spots`` (the distinct places of each cell) are read more than once.
    """
    pairs, links, level = _neighbours(cells, side), None, 0
    while True:
        apart = sum(F.pow(F.col(f"a.late.{c}") - F.col(f"b.early.{c}"), F.lit(2)) for c in SPOT)
        in_time = F.col("together") | (F.col("b.early.lo") - F.col("a.late.hi") <= gap_us)
        between = sum(F.pow(F.greatest(F.abs(F.col(f"a.{c}") - F.col(f"b.{c}")) - 1, F.lit(0)) * (side / 4**level), F.lit(2)) for c in BOX)
        linked = apart <= reach**2
        # Parts with one place each are settled; others only if even their nearest corners are out of reach.
        unsettled = ((F.col("a.spots") > 1) | (F.col("b.spots") > 1)) & (between <= reach**2 * (1 + 1e-9))
        judged = pairs.where(in_time & (linked | unsettled)).select(
            F.col("a.id").alias("a"), F.col("b.id").alias("b"), "together", linked.alias("linked"),
            *[F.col(f"{end}.{c}").alias(f"{end}_{c}") for end in "ab" for c in BOX],
        ).checkpoint()
        found = judged.where("linked").select("a", "b").distinct()
        links = found if links is None else links.union(found)
        left = judged.where("NOT linked").drop("linked").join(found, ["a", "b"], "left_anti").checkpoint()
        if left.isEmpty():
            return links
        level += 1
        ids = left.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        parts = spots.join(ids, "id", "left_semi").groupBy("id", *_side(side, level)).agg(*_summary()).checkpoint()
        for end in "ab":
            finer = parts.select(
                F.col("id").alias(end), *[F.floor(F.col(c) / 4).alias(f"{end}_{c}") for c in BOX],
                F.struct(*parts.columns).alias(f"{end}_part"),
            )
            left = left.join(finer, [end, *[f"{end}_{c}" for c in BOX]])
        pairs = left.select(F.col("a_part").alias("a"), F.col("b_part").alias("b"), "together")


def shake_episodes(shakes: DataFrame, distance_m: float, gap_ms: int) -> DataFrame:
    """One row per group of shakes that links join, directly or through others.

    ``shakes`` holds distinct readings with a position. Columns: first_seq,
    start_ts, end_ts, readings, devices, peak, and the peak's latitud and longitud.
    """
    if distance_m <= 0 or gap_ms < 0:
        raise ValueError("the distance must be positive and the gap not negative")
    gap_us, reach = gap_ms * 1000, straight_line(distance_m)
    side = reach / math.sqrt(3) * (1 - 1e-9)  # the diagonal of a cube stays within reach
    placed = shakes.select("*", F.unix_micros("ts").alias("us"), *on_sphere("latitud", "longitud"))
    cube = [F.floor(F.col(c) / F.lit(side)).alias(f"c{c}") for c in SPOT]
    placed = placed.select("*", F.floor(F.col("us") / F.lit(max(gap_us, 1))).alias("slot"), *cube).checkpoint()

    spots = placed.groupBy(*CELL, *SPOT).agg(F.min("us").alias("lo"), F.max("us").alias("hi"), F.min("seq").alias("seq")).checkpoint()
    cells = spots.groupBy(*CELL).agg(F.min("seq").alias("id"), *_summary()).checkpoint()
    spots = spots.join(cells.select(*CELL, "id"), CELL).select("id", *SPOT, "lo", "hi")
    episode = connected_components(cell_links(cells, spots, side, reach, gap_us))

    totals = [F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.sum("readings").alias("readings"), F.max("peak").alias("peak")]
    peak = F.struct("aceleracion", (-F.col("seq")).alias("before"), "latitud", "longitud")
    named = placed.groupBy(*CELL, "nombre").agg(
        F.min("us").alias("lo"), F.max("us").alias("hi"), F.count(F.lit(1)).alias("readings"), F.max(peak).alias("peak")
    )
    named = named.join(cells.select(*CELL, "id"), CELL).join(episode, "id", "left")
    named = named.groupBy(F.coalesce("component", "id").alias("first_seq"), "nombre").agg(*totals)
    return named.groupBy("first_seq").agg(*totals, F.count(F.lit(1)).alias("devices")).select(
        "first_seq",
        F.timestamp_micros("lo").alias("start_ts"),
        F.timestamp_micros("hi").alias("end_ts"),
        "readings",
        "devices",
        F.col("peak.aceleracion").alias("peak"),
        "peak.latitud",
        "peak.longitud",
    )
