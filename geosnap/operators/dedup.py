"""Keeping one row per key.

All of these aggregate map-side before the shuffle, so a hot key (one device
name holding a large share of all rows) sends at most one row per key and
input partition across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One whole row per ``keys``: the row with the smallest ``order`` tuple.

    The row is picked as one struct (``min`` over a struct whose leading
    fields are ``order``), so fields of different rows never mix. Null keys
    form one group of their own, as in any ``groupBy``.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    packed = list(order) + [c for c in others if c not in order]
    first = df.groupBy(*keys).agg(F.min(F.struct(*packed)).alias("_first"))
    return first.select(*[F.col(c) if c in keys else F.col(f"_first.{c}").alias(c) for c in df.columns])


def keep_any(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One whole row per ``keys``, whichever Spark meets first (cheapest dedup)."""
    return df.dropDuplicates(list(keys))


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """Collapse broker redeliveries and storage retries of the message log.

    One row per ``message_id``: ``publish_ts`` and ``value`` of its earliest
    arrival, ``first_arrival_ts`` and ``copies``, the number of stored rows.
    """
    grouped = messages.groupBy("message_id").agg(
        F.min(F.struct("arrival_ts", "publish_ts", "value")).alias("_first"),
        F.count(F.lit(1)).alias("copies"),
    )
    return grouped.select(
        "message_id",
        F.col("_first.publish_ts").alias("publish_ts"),
        F.col("_first.arrival_ts").alias("first_arrival_ts"),
        F.col("_first.value").alias("value"),
        "copies",
    )
