"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated at random (three rounds of sign flips and a fast Hadamard
transform) and hashed to the nearest vertex of the cross-polytope: the axis of
its largest coordinate, with its sign. Two such rotations make a bucket key,
and several keys make tables. Each vector also probes the buckets of its second
nearest vertices. Vectors that share a bucket are verified by their exact
cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosnap.llm.common import table
from geosnap.llm.graph import cells, first_of_component, in_blocks
from geosnap.llm.hashing import U64, mix
from geosnap.operators.components import connected_components

#: Least cosine of two linked vectors.
THRESHOLD = 0.98
#: Tables, and rotations that make the key of one.
TABLES, ROTATIONS = 10, 2


def rotated(vectors: np.ndarray, seed: int) -> np.ndarray:
    """The vectors (rows, padded to a power of two) under one pseudo-random rotation, up to a common factor."""
    n, width = vectors.shape
    size = 1 << max(0, (width - 1)).bit_length()
    out = np.zeros((n, size))
    out[:, :width] = vectors
    signs = np.random.default_rng([seed, size]).choice([-1.0, 1.0], (3, size))
    for flip in signs:
        out *= flip
        half = 1
        while half < size:
            pairs = out.reshape(n, -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(n, size)
            half *= 2
    return out


def bucket_keys(vectors: np.ndarray) -> np.ndarray:
    """Bucket keys of each vector: for every table its own bucket, then one probe for each rotation."""
    keys = []
    for t in range(TABLES):
        best, second = [], []
        for r in range(ROTATIONS):
            turned = rotated(vectors, t * ROTATIONS + r)
            size = turned.shape[1]
            rows = np.arange(len(turned))
            for found in (best, second):
                axis = np.abs(turned).argmax(1)
                found.append((axis + size * (turned[rows, axis] < 0)).astype(U64))
                turned[rows, axis] = 0
        for swapped in range(-1, ROTATIONS):
            key = np.full(len(vectors), t, U64)
            for r in range(ROTATIONS):
                key = mix(key * U64(1 << 20) + (second if r == swapped else best)[r])
            keys.append(key)
    return np.stack(keys, 1)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, bucket) for each bucket that a vector stands in or probes; only vectors of one label and width share any."""
    for batch in batches:
        widths = pc.list_value_length(batch["vector"]).to_numpy(zero_copy_only=False)
        for width in np.unique(widths):
            part = batch.filter(pa.array(widths == width))
            keys = bucket_keys(_matrix(part["vector"]))
            kind = mix(part["label"].to_numpy().astype(U64) * U64(1 << 16) + U64(width))
            keys = mix(keys ^ kind[:, None])
            ids = np.repeat(part["id"].to_numpy(), keys.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(keys.reshape(-1).view(np.int64))], ["id", "bucket"])


def _units(part: pa.Table) -> np.ndarray:
    vectors = _matrix(part["vector"])
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)  # keeps squares in range
    return vectors / np.sqrt((vectors**2).sum(1, keepdims=True))


def _verified(threshold: float) -> Callable[[pa.Table], pa.Table]:
    """Link the vectors of each bucket whose cosine reaches the threshold."""

    def verified(rows: pa.Table) -> pa.Table:
        links = [np.zeros((2, 0), np.int64)]
        for ids, part in cells(rows):
            unit = _units(part)
            first = first_of_component(len(ids), lambda i, others: unit[others] @ unit[i] >= threshold)
            member = np.flatnonzero(first != np.arange(len(ids)))
            links.append(np.stack([ids[first[member]], ids[member]]))
        a, b = np.concatenate(links, axis=1)
        return pa.table({"a": a, "b": b})

    return verified


def _counted(threshold: float) -> Callable[[pa.Table], pa.Table]:
    """Count each vector's links within a component, every pair of vectors in one cell only."""

    def counted(rows: pa.Table) -> pa.Table:
        out_ids, out_links = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for ids, part in cells(rows):
            unit, copies = _units(part), part["copies"].to_numpy()
            block, blocks = part["block"].to_numpy(), part["blocks"][0].as_py()
            low, high = part["pair"][0].as_py().values()
            # Pairs inside a block count where the block meets its successor (the last: its predecessor).
            inside = {low: blocks == 1 or high == low + 1, high: blocks == 1 or (high == blocks - 1 and low == high - 1)}
            links = np.zeros(len(ids), np.int64)
            for start in range(0, len(ids), 512):
                some = slice(start, start + 512)
                near = unit[some] @ unit.T >= threshold
                near &= (block[some, None] != block) | np.array([inside[b] for b in block])
                near[np.arange(len(near)), np.arange(start, start + len(near))] = False
                links[some] = near @ copies
            out_ids.append(ids)
            out_links.append(links)
        return pa.table({"id": np.concatenate(out_ids), "links": np.concatenate(out_links)})

    return counted


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, label).

    Two vectors are linked when their labels are equal and their cosine reaches
    ``threshold``. ``n_links`` counts the other vectors that a vector is linked
    to, ``component_id`` is the smallest vec_id reachable over links, and
    ``kept`` marks that vector. Vectors that are null, empty or zero, or hold
    a null or non-finite component, and vectors without a label have no links.
    Other columns are ignored.

    Equal vectors of a label are one class, compared once.
    """
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>").alias("vector")
    )
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda v: v != 0)
    same = ["label", "vector"]
    classes = rows.where(usable).groupBy(*same).agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).checkpoint()
    own = classes.select("id", "vector", "copies").withColumn("one", F.lit(1))

    buckets = classes.select("id", *same).mapInArrow(_hashed, "id long, bucket long").distinct()
    dealt = in_blocks(buckets.withColumn("one", F.lit(1)), "bucket", "one", 2048, 32768).select("bin", "cell", "id")
    links = dealt.join(own, "id").groupBy("bin").applyInArrow(_verified(threshold), "a long, b long")
    components = connected_components(links)

    dealt = in_blocks(components.join(own, "id"), "component", "one", 4096, 32768)
    dealt = dealt.select("bin", "cell", "id", "vector", "copies", "block", "pair", "blocks")
    counts = dealt.groupBy("bin").applyInArrow(_counted(threshold), "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))
    found = classes.join(components, "id", "left").join(counts, "id", "left")
    found = found.select(
        *same,
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    result = rows.join(found, same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components and link counts of all embeddings, within their labels."""
    return near_duplicate_vectors(table(spark, tables_dir, "embeddings"))
