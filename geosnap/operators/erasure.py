"""Finding what the stored tables hold about given people, who are known by the names they typed.

Each function adds ``erased`` (the row must go) to the rows of one table and
keeps all rows. Names are compared exactly. The list of names comes with a
request and is small; it becomes part of the plan.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geosnap.functions.parsing import TYPED
from geosnap.operators import feed as feed_ops
from geosnap.operators.readings import parse_messages

#: Up to this many sessions to erase are sent to every task; more are joined by a shuffle.
BROADCAST_SESSIONS = 500_000


def _listed(column: F.Column, names: Sequence[str]) -> F.Column:
    return F.coalesce(column.isin(list(names)), F.lit(False))


def quotes_name(text: F.Column, names: Sequence[str]) -> F.Column:
    """True when the text holds a name between two equal quote marks, or after one at its very end (a cut text)."""
    either = "|".join(re.sub(r"([^\w\s])", r"\\\1", name, flags=re.ASCII) for name in names)
    return F.coalesce(text.rlike(f"([\"'])(?:{either})(?:\\1|\\z)"), F.lit(False)) if names else F.lit(False)


def erased_readings(readings: DataFrame, names: Sequence[str]) -> DataFrame:
    """Readings sent under a listed name."""
    return readings.withColumn("erased", _listed(F.col("nombre"), names))


def erased_messages(messages: DataFrame, names: Sequence[str]) -> DataFrame:
    """Messages that parse to a listed name, and those no parser accepts but that quote one."""
    parsed = parse_messages(messages, TYPED)
    named = F.col("reject_reason").isNull() & _listed(F.col("nombre"), names)
    return parsed.select(*messages.columns, (named | quotes_name(F.col("value"), names)).alias("erased"))


def erased_events(events: DataFrame, names: Sequence[str]) -> DataFrame:
    """All events of a phone session that gave a listed name at any time."""
    sessions = events.where(_listed(F.col("nombre"), names)).select("session_id").distinct().checkpoint()
    marked = sessions.withColumn("erased", F.lit(True))
    if sessions.count() <= BROADCAST_SESSIONS:
        marked = F.broadcast(marked)
    return events.join(marked, "session_id", "left").select(
        *events.columns, F.coalesce("erased", F.lit(False)).alias("erased")
    )


def erased_snapshots(feed: DataFrame, names: Sequence[str]) -> DataFrame:
    """Snapshots without the features of listed names; ``lost`` counts the features taken out.

    A snapshot that loses features is written anew with all else it holds; only
    spaces, escapes and the form of numbers may differ. Every other text stays
    as it is. A snapshot that cannot be decoded is erased if it quotes a name.
    """
    decoded = feed_ops.with_features(feed)
    gone = F.filter("_features", lambda f: _listed(f["nombre"], names))
    counted = decoded.withColumn("lost", F.coalesce(F.size(gone), F.lit(0)))
    value = F.col("value")
    texts = F.from_json(value, "features array<string>")["features"]
    kept = F.filter(texts, lambda text, at: ~_listed(F.col("_features")[at]["nombre"], names))
    members = F.try_variant_get(F.try_parse_json(value), "$", "map<string,variant>")
    others = F.to_json(F.map_filter(members, lambda key, _: key != "features"))
    opened = F.when(others == "{}", "{").otherwise(F.concat(F.substring(others, F.lit(1), F.length(others) - 1), F.lit(",")))
    edited = F.concat(opened, F.lit('"features":['), F.array_join(kept, ","), F.lit("]}"))
    return counted.select(
        *[F.when(F.col("lost") > 0, edited).otherwise(value).alias(c) if c == "value" else c for c in feed.columns],
        "lost",
        (F.col("_features").isNull() & quotes_name(value, names)).alias("erased"),
    )
