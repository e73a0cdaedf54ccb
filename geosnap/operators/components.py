"""Joining links between rows into connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geosnap.session import run_dir

#: Rounds that follow the order of the ids. Two settle every star; later ones follow a new random order each.
ORDERED_ROUNDS = 2


def _stored(rows: DataFrame, path: str) -> DataFrame:
    """``rows``, written once and read back.

    A checkpoint keeps the size estimate of the plan behind it, and a join's
    estimate is the product of its sides. Over many rounds that number alone
    would fill the memory. A table is as large as its files, which are written
    plainly so that a small file is a small table in memory, too.
    """
    rows.write.option("compression", "none").option("parquet.enable.dictionary", "false").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component): the smallest id that each id of ``edges`` (a, b) can reach.

    Each round points every id at the first neighbour of its first neighbour
    and contracts the links accordingly, until none is left between different
    ids. A random order of the ids shortens chains of any length by a constant
    factor each round, where their own order could take two ids off an end.
    Links stay in tables; each round's are written.
    """
    folder = run_dir(edges.sparkSession, "connected_components")
    edges = _stored(edges.select(F.col("a").cast("long"), F.col("b").cast("long")), f"{folder}/links")
    rounds = []
    while True:
        turn = len(rounds)

        def place(c: str) -> F.Column:
            return F.col(c) if turn < ORDERED_ROUNDS else F.xxhash64(c, F.lit(turn))

        both = edges.union(edges.select("b", "a")).withColumnRenamed("a", "id")
        first = both.groupBy("id").agg(F.min_by("b", place("b")).alias("b"))
        parent = first.select("id", F.when(place("b") < place("id"), F.col("b")).otherwise(F.col("id")).alias("up"))
        above = parent.select(F.col("id").alias("up"), F.col("up").alias("component"))
        pointers = _stored(parent.join(above, "up").select("id", "component"), f"{folder}/pointers-{turn}")
        rounds.append(pointers)
        for end in ("a", "b"):
            edges = edges.join(pointers.withColumnRenamed("id", end), end).drop(end).withColumnRenamed("component", end)
        edges = edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        edges = _stored(edges, f"{folder}/links-{turn}")
        if edges.isEmpty():
            break
    # From the last round, which has the fewest ids, back to the first.
    labels = rounds.pop()
    for pointers in reversed(rounds):
        later = labels.select(F.col("id").alias("component"), F.col("component").alias("next"))
        labels = pointers.join(later, "component", "left").select("id", F.coalesce("next", "component").alias("component"))
    if turn < ORDERED_ROUNDS:
        return labels
    labels = _stored(labels, f"{folder}/labels")
    smallest = labels.groupBy("component").agg(F.min("id").alias("smallest"))
    return labels.join(smallest, "component").select("id", F.col("smallest").alias("component"))
