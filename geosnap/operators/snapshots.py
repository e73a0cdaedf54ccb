"""From readings to per-window snapshots.

The shape of every snapshot job is the same:

1. assign each reading a fixed window (:mod:`geosnap.functions.windows`);
2. keep one reading per window and device name (first by an order, or any);
3. either rank the kept readings inside their window (the flat, scalable
   form: one row per window and device), or collect them into one
   ``FeatureCollection`` per window, ordered by that rank.

Step 2 aggregates map-side, so a hot name costs one row per partition on the
wire. Step 3 shuffles only the kept readings, one per window and device.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geosnap.functions import geojson
from geosnap.functions.windows import window_end, window_start
from geosnap.operators.dedup import keep_any, keep_first

WINDOW_START = "window_start"
WINDOW_END = "window_end"



def first_per_window(
    df: DataFrame, ts: str, tiebreak: str, length_ms: int, key: str = "nombre", offset_ms: int = 0
) -> DataFrame:
    """Per window and ``key``, the whole row with the smallest ``(ts, tiebreak)``."""
    windowed = df.withColumn(WINDOW_START, window_start(ts, length_ms, offset_ms))
    return keep_first(windowed, [WINDOW_START, key], [ts, tiebreak])


def any_per_window(df: DataFrame, ts: str, length_ms: int, key: str = "nombre", offset_ms: int = 0) -> DataFrame:
    """Per window and ``key``, any one whole row (the cheapest deduplication; which row survives is open)."""
    windowed = df.withColumn(WINDOW_START, window_start(ts, length_ms, offset_ms))
    return keep_any(windowed, [WINDOW_START, key])


DEFAULT_SUB_BUCKET_MS = 10


def rank_in_window(kept: DataFrame, order: Sequence[str], pos: str = "pos",
                   sub_bucket_ms: int = DEFAULT_SUB_BUCKET_MS) -> DataFrame:
    """Add the 0-based rank of each kept row inside its window, by ``order``.

    ``order[0]`` must be the time the windows are cut from. The rank is built
    in two levels, so a window with very many devices is never ranked by one
    task: rows are cut into time sub-buckets inside their window, the rows of
    each sub-bucket are counted (combined map-side), a prefix sum over the
    small table of counts gives each sub-bucket's offset, and ``row_number``
    runs per (window, sub-bucket). Rows of an earlier sub-bucket have an
    earlier time, so offset plus local rank is the exact rank.
    """
    if sub_bucket_ms <= 0:
        raise ValueError("sub-bucket length must be positive")
    ts = order[0]
    sub = F.floor(
        (F.unix_micros(ts) - F.unix_micros(WINDOW_START)) / F.lit(sub_bucket_ms * 1000)
    ).cast("bigint")
    bucketed = kept.withColumn("_sub", sub)
    counts = bucketed.groupBy(WINDOW_START, "_sub").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(WINDOW_START).orderBy("_sub").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(WINDOW_START, "_sub", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy(WINDOW_START, "_sub").orderBy(*order)
    ranked = bucketed.join(offsets, [WINDOW_START, "_sub"]).withColumn(
        pos, (F.col("_offset") + F.row_number().over(local) - F.lit(1)).cast("bigint")
    )
    return ranked.drop("_sub", "_offset")


def collect_features(
    kept: DataFrame, feature: Column, order: Sequence[str] | None, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """One row per window (and ``extra_keys``) holding the array of its features.

    With ``order`` the array is sorted by it; without, its order is open.
    ``collect_list`` combines map-side, so only partial arrays are shuffled.
    """
    keys = [WINDOW_START, *extra_keys]
    if order:
        # sort_array compares the structs by their leading order fields in generated
        # code; extracting a field of an array of structs needs no lambda either.
        item = F.struct(*[F.col(c) for c in order], feature.alias("feature"))
        agg = F.sort_array(F.collect_list(item)).alias("_items")
        grouped = kept.groupBy(*keys).agg(agg)
        return grouped.select(*keys, F.col("_items.feature").alias("features"))
    return kept.groupBy(*keys).agg(F.collect_list(feature).alias("features"))


def snapshot_rows(collected: DataFrame, length_ms: int, extra_keys: Sequence[str] = ()) -> DataFrame:
    """window_start, window_end, geojson text of each collected window."""
    return collected.select(
        WINDOW_START,
        window_end(WINDOW_START, length_ms).alias(WINDOW_END),
        *extra_keys,
        geojson.to_geojson(geojson.feature_collection("features")).alias("geojson"),
    )


def reading_feature(typed: bool) -> Column:
    """The Point feature of a reading row, in the typed or lenient form."""
    build = geojson.typed_point_feature if typed else geojson.point_feature
    return build("longitud", "latitud", "nombre", "aceleracion")


def snapshots(
    readings: DataFrame,
    ts: str,
    tiebreak: str,
    length_ms: int,
    typed: bool,
    offset_ms: int = 0,
) -> DataFrame:
    """GeoJSON snapshots: one row per window holding a reading.

    Per window and name the reading with the smallest ``(ts, tiebreak)`` is
    kept; features are ordered by that same pair.
    """
    kept = first_per_window(readings, ts, tiebreak, length_ms, offset_ms=offset_ms)
    collected = collect_features(kept, reading_feature(typed), [ts, tiebreak])
    return snapshot_rows(collected, length_ms)


def window_device_rows(
    readings: DataFrame, ts: str, tiebreak: str, length_ms: int, offset_ms: int = 0
) -> DataFrame:
    """Flat snapshots: one row per window and name with its kept reading and ``pos``."""
    kept = first_per_window(readings, ts, tiebreak, length_ms, offset_ms=offset_ms)
    return rank_in_window(kept, [ts, tiebreak])


def shard_of(name: Column | str, shards: int) -> Column:
    """Shard of a device name in ``0..shards-1``: a fixed hash of the name alone."""
    if shards <= 0:
        raise ValueError("shards must be positive")
    c = F.col(name) if isinstance(name, str) else name
    return F.pmod(F.xxhash64(c), F.lit(shards)).cast("int")


def sharded_snapshots(
    readings: DataFrame, ts: str, tiebreak: str, length_ms: int, shards: int, typed: bool = True
) -> DataFrame:
    """Snapshots split into ``shards`` FeatureCollections per window by device name.

    No array then has to hold a whole window, so a window with very many
    devices is spread over up to ``shards`` tasks.
    """
    kept = first_per_window(readings, ts, tiebreak, length_ms).withColumn("shard", shard_of("nombre", shards))
    collected = collect_features(kept, reading_feature(typed), [ts, tiebreak], extra_keys=["shard"])
    return snapshot_rows(collected, length_ms, extra_keys=["shard"])


def presence_gaps(present: DataFrame, key: str, length_ms: int, chunk_ms: int = 3_600_000) -> DataFrame:
    """Runs of windows in which a key was absent between two windows where it was present.

    ``present`` holds one row per (``window_start``, key). Returns key,
    gap_start (the first missing window), gap_end (the window where the key
    reappears) and missing_windows. The scan along each key's windows runs in
    two levels, by (key, time chunk): a window over the small chunk table
    gives each chunk the key's last window before it, and ``lag`` inside each
    chunk finishes the scan, so a key present in every window never fills one
    task.
    """
    step = length_ms * 1000
    chunked = present.select(
        key, WINDOW_START, F.floor(F.unix_micros(WINDOW_START) / F.lit(chunk_ms * 1000)).cast("bigint").alias("_chunk")
    )
    per_chunk = chunked.groupBy(key, "_chunk").agg(F.max(WINDOW_START).alias("_last"))
    carried = per_chunk.select(
        key, "_chunk", F.lag("_last").over(Window.partitionBy(key).orderBy("_chunk")).alias("_before_chunk")
    )
    in_chunk = Window.partitionBy(key, "_chunk").orderBy(WINDOW_START)
    scanned = chunked.join(carried, [key, "_chunk"]).withColumn(
        "_prev", F.coalesce(F.lag(WINDOW_START).over(in_chunk), F.col("_before_chunk"))
    )
    distance = F.unix_micros(WINDOW_START) - F.unix_micros("_prev")
    gaps = scanned.where(distance > F.lit(step))
    return gaps.select(
        key,
        F.timestamp_micros(F.unix_micros("_prev") + F.lit(step)).alias("gap_start"),
        F.col(WINDOW_START).alias("gap_end"),
        (distance / F.lit(step) - F.lit(1)).cast("bigint").alias("missing_windows"),
    )
