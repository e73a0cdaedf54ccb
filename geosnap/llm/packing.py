"""Packing of documents into training sequences by conflict-constrained best fit.

A sequence (bin) holds at most ``capacity`` words. No two documents of one
duplicate cluster may share a bin, so a model never sees a text beside its
copy, and each source is spread over the bins: none holds more documents of a
source than an even spread needs, which is one for all but very large sources.
Open bins are ordered by
what room they have left. Each bin carries a bitmap of the sources and one of
the duplicate clusters it holds. A document takes the tightest bin that fits;
if the bitmaps conflict, the search goes on to that bin's successor, until the
tightest compatible bin is found or a new bin is opened.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosnap.llm.common import slices, table
from geosnap.llm.hashing import rolling, words
from geosnap.llm.minhash import near_duplicates

#: Words of a training sequence.
CAPACITY = 4096
#: Documents packed together by one task.
SHARD_ROWS = 4096
_PLACED = "doc_id long, piece int, bin_id string, position int, n_words int"


def _measure(batches):
    """Word count and a fingerprint of the word sequence of each text."""
    for batch in slices(batches, 1):
        found = words(batch.column(1), lower=True)
        fingerprint = rolling(found.codes, found.first[:-1], found.first[1:]).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array(found.counts, pa.int64()), pa.array(fingerprint)],
            ["doc_id", "source", "n_words", "fingerprint"],
        )


def best_fit(sizes: np.ndarray, sources: np.ndarray, clusters: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every item, largest items first; sources and clusters are small integers, -1 for none."""
    room: list[tuple[int, int]] = []  # (room left, bin), ordered
    source_maps: list[int] = []
    cluster_maps: list[int] = []
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for i in np.argsort(-sizes, kind="stable"):
        size = int(sizes[i])
        source = 1 << int(sources[i]) if sources[i] >= 0 else 0
        cluster = 1 << int(clusters[i]) if clusters[i] >= 0 else 0
        at = bisect_left(room, (size, -1))
        while at < len(room) and (source_maps[room[at][1]] & source or cluster_maps[room[at][1]] & cluster):
            at += 1
        if at < len(room):
            left, chosen = room.pop(at)
        else:
            left, chosen = capacity, len(source_maps)
            source_maps.append(0)
            cluster_maps.append(0)
        source_maps[chosen] |= source
        cluster_maps[chosen] |= cluster
        bins[i], offsets[i] = chosen, capacity - left
        if left > size:
            insort(room, (left - size, chosen))
    return bins, offsets


def _source_slots(source: np.ndarray, least_bins: int) -> np.ndarray:
    """Number the documents' places among the sources: one bit per source, more for one with over ``least_bins`` rows."""
    order = np.argsort(source, kind="stable")
    _, first, counts = np.unique(source[order], return_index=True, return_counts=True)
    slots = -(-counts // least_bins)
    turn = np.arange(len(source)) - np.repeat(first, counts)
    out = np.empty(len(source), np.int64)
    out[order] = np.repeat(np.cumsum(slots) - slots, counts) + turn % np.repeat(slots, counts)
    return np.where(source < 0, -1, out)


def _clusters(known: pa.ChunkedArray, fingerprint: np.ndarray) -> np.ndarray:
    """Number the duplicate clusters; a row without a known one joins that of a row with equal words, if any."""
    given = known.is_valid().to_numpy()
    ids, own = np.unique(known.fill_null(0).to_numpy(), return_inverse=True)
    _, same = np.unique(fingerprint, return_inverse=True)
    of_words = len(ids) + np.arange(len(same))
    of_words[same[given]] = own[given]
    return np.where(given, own, of_words[same])


def _pack(capacity: int) -> Callable[[pa.Table], pa.Table]:
    def pack(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        size = shard["n_words"].to_numpy()
        source = shard["source"].combine_chunks().dictionary_encode()
        source = source.indices.fill_null(-1).to_numpy(zero_copy_only=False)
        _, cluster, copies = np.unique(_clusters(shard["cluster"], shard["fingerprint"].to_numpy()), return_inverse=True, return_counts=True)
        repeated = np.flatnonzero(copies > 1)  # a cluster of one document conflicts with nothing
        numbers = np.full(len(copies), -1)
        numbers[repeated] = np.arange(len(repeated))
        # Texts longer than a sequence fill whole sequences of their own; their last piece is packed like a text.
        full = np.maximum(size - 1, 0) // capacity
        rest = size - full * capacity
        slots = _source_slots(source, max(1, -(-int(rest.sum()) // capacity)))
        bins, offsets = best_fit(rest, slots, numbers[cluster], capacity)
        rows = np.repeat(np.arange(len(size)), full + 1)
        piece = np.arange(len(rows)) - np.repeat(np.cumsum(full + 1) - full - 1, full + 1)
        last = piece == full[rows]
        number = shard["shard"][0].as_py()
        names = [f"{number}-{bins[r]}" if end else f"{number}-{r}.{p}" for r, p, end in zip(rows, piece, last)]
        return pa.table(
            {
                "doc_id": shard["doc_id"].take(pa.array(rows)),
                "piece": piece.astype(np.int32),
                "bin_id": names,
                "position": np.where(last, offsets[rows], 0).astype(np.int32),
                "n_words": np.where(last, rest[rows], capacity).astype(np.int32),
            }
        )

    return pack


def pack_documents(
    docs: DataFrame, capacity: int = CAPACITY, shard_rows: int = SHARD_ROWS, clusters: DataFrame | None = None
) -> DataFrame:
    """Place every document in training sequences of ``capacity`` words.

    ``docs`` has (doc_id, text, source); other columns are ignored. Returns one
    row per piece of a document: doc_id, piece (from 0), bin_id, position (its
    first word's place in the bin) and n_words. A text longer than a sequence is
    cut into full sequences and a rest. ``clusters`` (doc_id, cluster; one row
    per id) names the duplicate clusters. Documents that it does not list are in
    one cluster with those of equal words (ignoring case). A null source conflicts with nothing; a
    text without words takes no room but still gets a bin.

    Documents are dealt by a hash of their id into shards of about
    ``shard_rows`` rows, each packed on its own; only the last bins of a shard
    stay partly empty.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.col("source").cast("string"))
    sized = rows.mapInArrow(_measure, "doc_id long, source string, n_words long, fingerprint long")
    if clusters is None:
        sized = sized.withColumn("cluster", F.lit(None).cast("long"))
    else:
        sized = sized.join(clusters.select("doc_id", F.col("cluster").cast("long")), "doc_id", "left")
    shards = max(1, round(docs.count() / shard_rows))
    dealt = sized.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards)))
    return dealt.groupBy("shard").applyInArrow(_pack(capacity), _PLACED)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences, near-duplicates apart."""
    docs = table(spark, tables_dir, "documents")
    clusters = near_duplicates(docs).groupBy("doc_id").agg(F.min("component_id").alias("cluster"))
    return pack_documents(docs, clusters=clusters)
