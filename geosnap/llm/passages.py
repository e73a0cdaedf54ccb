"""Removal of repeated passages of words, found by fixed-block anchors.

A window of 20 words is removed where its words also start earlier in the
corpus. Any such window holds, in each of its occurrences, one whole block of
the 10-word blocks that a text is cut into. So:

1. the blocks of all texts, at fixed places and without overlap, are the
   index; every 10-word window of every text is a probe. A probe hits when the
   index holds its words at another place;
2. hits are extended to whole 20-word windows, and these are compared by their
   full hashes to find which one starts first. Runs of windows that start
   elsewhere before are the maximal repeats that go.

Texts are dealt into chunks of a few megabytes. Per chunk, each distinct probe
or window is sent once to the task that owns its hash, packed with the others
bound for that task, however often it occurs. So a passage found in a third of
all texts makes no task larger than the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from geosnap.llm.common import table
from geosnap.llm.hashing import U64, Words, text_bytes, words

WINDOW = 20
#: Bytes of text in a chunk, and in the texts whose probes one task compares.
CHUNK_BYTES = 2 << 20
_PARCEL = "owner long, chunk long, entries binary"
_REPLY = "chunk long, owner long, kind int, entries binary"


def _texts(chunk: pa.Table) -> tuple[pa.Table, Words]:
    chunk = chunk.sort_by("doc_id").combine_chunks()
    return chunk, words(chunk["text"])


def _probes(found: Words, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes of all ``block``-word windows, how many of each are index blocks (2: more), and each window's place and kind."""
    hashes, start = found.windows(block)
    text = np.searchsorted(found.first, start, side="right") - 1
    fixed = (start - found.first[text]) % block == 0
    distinct, place = np.unique(hashes, return_inverse=True)
    return distinct, np.minimum(np.bincount(place, fixed, len(distinct)), 2).astype(np.uint32), place, fixed


def _parcels(owner: np.ndarray, entries: np.ndarray, chunk: int) -> pa.Table:
    """One row for each owner, with the entries bound for it in their order."""
    order = np.argsort(owner, kind="stable")
    owner, entries = owner[order], entries[order]
    first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])) if len(owner) else np.zeros(0, int)
    size = entries.dtype.itemsize
    raw = entries.tobytes()
    packed = [raw[s * size : e * size] for s, e in zip(first, np.append(first[1:], len(owner)))]
    return pa.table(
        {
            "owner": owner[first].astype(np.int64),
            "chunk": np.full(len(first), chunk, np.int64),
            "entries": pa.array(packed, pa.binary()),
        }
    )


def _unpacked(parcels: pa.Table, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """All entries of some parcels, and the parcel that each came in."""
    packed = parcels["entries"].to_pylist()
    sizes = [len(p) // np.dtype(kind).itemsize for p in packed]
    return np.frombuffer(b"".join(packed), kind), np.repeat(np.arange(len(packed)), sizes)


def _send_probes(block: int, owners: int) -> Callable[[pa.Table], pa.Table]:
    def send(chunk: pa.Table) -> pa.Table:
        number = chunk["chunk"][0].as_py()
        distinct, blocks, _, _ = _probes(_texts(chunk)[1], block)
        # 30 bits of the hash beyond the owner's share, and the block count: a rare false hit costs one comparison.
        entries = (distinct >> U64(34)).astype(np.uint32) << np.uint32(2) | blocks
        return _parcels(distinct % U64(owners), entries, number)

    return send


def _look_up(parcels: pa.Table) -> pa.Table:
    """Tell every probe how many index blocks hold its words: none, one or more."""
    entries, parcel = _unpacked(parcels, np.uint32)
    key = entries >> np.uint32(2)
    order = np.argsort(key, kind="stable")
    first = np.flatnonzero(np.append(True, np.diff(key[order]) != 0)) if len(key) else np.zeros(0, int)
    totals = np.add.reduceat((entries & np.uint32(3))[order], first) if len(key) else np.zeros(0)
    answers = np.empty(len(key), np.uint8)
    answers[order] = np.repeat(np.minimum(totals, 2), np.diff(np.append(first, len(key))))
    bounds = np.searchsorted(parcel, np.arange(parcels.num_rows + 1))
    raw = answers.tobytes()
    return _reply(parcels, 0, [raw[s:e] for s, e in zip(bounds, bounds[1:])])


def _reply(parcels: pa.Table, kind: int, entries: list[bytes]) -> pa.Table:
    kinds = np.full(parcels.num_rows, kind, np.int32)
    return pa.table(
        {"chunk": parcels["chunk"], "owner": parcels["owner"], "kind": kinds, "entries": pa.array(entries, pa.binary())}
    )


_FIRST = np.dtype([("hash", "<u8"), ("doc_id", "<i8")])


def _send_windows(window: int, owners: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Send each distinct window that holds a hit, with the first document of the chunk that has it."""

    def send(chunk: pa.Table, replies: pa.Table) -> pa.Table:
        if not chunk.num_rows:
            return _parcels(np.zeros(0, U64), np.zeros(0, _FIRST), 0)
        number = chunk["chunk"][0].as_py()
        chunk, found = _texts(chunk)
        block = window // 2
        distinct, _, place, fixed = _probes(found, block)
        answers = np.empty(len(distinct), np.uint8)
        answers[np.argsort(distinct % U64(owners), kind="stable")] = _unpacked(replies.sort_by("owner"), np.uint8)[0]
        hit = np.zeros(len(found.codes) + 1, np.int64)
        hit[found.windows(block)[1]] = answers[place] > fixed  # a block is not its own repeat
        hits = np.append(0, np.cumsum(hit))
        hashes, start = found.windows(window)
        some = hits[start + window - block + 1] > hits[start]
        hashes, first = np.unique(hashes[some], return_index=True)
        entries = np.empty(len(hashes), _FIRST)
        entries["hash"] = hashes
        text = np.searchsorted(found.first, start[some][first], side="right") - 1
        entries["doc_id"] = chunk["doc_id"].fill_null(2**63 - 1).to_numpy()[text]
        return _parcels(hashes % U64(owners), entries, number)

    return send


def _find_first(parcels: pa.Table) -> pa.Table:
    """Return to each chunk the windows that start in an earlier document elsewhere."""
    entries, parcel = _unpacked(parcels, _FIRST)
    order = np.lexsort((entries["doc_id"], entries["hash"]))
    later = np.zeros(len(order), bool)
    later[order[1:]] = entries["hash"][order[1:]] == entries["hash"][order[:-1]]
    bounds = np.searchsorted(parcel[later], np.arange(parcels.num_rows + 1))
    raw = entries["hash"][later].tobytes()
    return _reply(parcels, 1, [raw[8 * s : 8 * e] for s, e in zip(bounds, bounds[1:])])


def _cut_out(window: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Remove the words of all windows that start earlier, in the chunk or elsewhere."""

    def cut(chunk: pa.Table, replies: pa.Table) -> pa.Table:
        chunk, found = _texts(chunk)
        hashes, start = found.windows(window)
        distinct, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        repeated = np.isin(distinct, _unpacked(replies, np.uint64)[0])[place] | (first[place] != np.arange(len(hashes)))
        n = len(found.codes)
        depth = np.bincount(start[repeated], minlength=n + 1) - np.bincount(start[repeated] + window, minlength=n + 1)
        removed = np.cumsum(depth)[:n] > 0
        # A removed word takes the white space behind it along, up to the next word of its text.
        follow = np.append(found.starts[1:], len(found.raw))[:n]
        ends = text_bytes(chunk["text"])[1]
        follow = np.minimum(follow, ends[np.searchsorted(found.first, np.arange(n), side="right")])
        gone = np.zeros(len(found.raw) + 1, np.int8)
        np.add.at(gone, found.starts[removed], 1)
        np.add.at(gone, follow[removed], -1)
        keep = np.cumsum(gone, dtype=np.int8)[:-1] == 0
        bounds = np.append(0, np.cumsum(keep))[ends]
        raw = found.raw[keep].tobytes()
        return pa.table(
            {
                "doc_id": chunk["doc_id"],
                **({"carried": chunk["carried"]} if "carried" in chunk.column_names else {}),
                "n_words": found.counts,
                "n_removed": np.diff(np.append(0, np.cumsum(removed))[found.first]),
                "kept": [raw[s:e].decode() for s, e in zip(bounds, bounds[1:])],
            }
        )

    return cut


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, carry: Sequence[str] = ()) -> DataFrame:
    """Remove every word covered by a ``window``-word sequence that also starts earlier in the corpus.

    Earlier means in a document of smaller doc_id (null: the largest), or
    before in the same one; of rows with equal ids and texts, one counts as
    earlier. Windows lie within one text, may overlap, and are judged on the
    texts as given. ``docs`` has (doc_id, text). Returns doc_id, n_words,
    n_removed and kept: the text without these words and the white space behind
    them. Null texts count as empty. The columns named in ``carry`` are returned
    unchanged as the fields of ``carried``; others are ignored.
    """
    carried = [F.struct(*carry).alias("carried")] if carry else []
    docs = docs.select(F.col("doc_id").cast("long"), "text", *carried)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = int(size // CHUNK_BYTES) + 1
    chunked = docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)))
    texts = chunked.groupBy("chunk")
    probes = texts.applyInArrow(_send_probes(window // 2, chunks), _PARCEL)
    hits = probes.groupBy("owner").applyInArrow(_look_up, _REPLY)
    windows = texts.cogroup(hits.groupBy("chunk")).applyInArrow(_send_windows(window, chunks), _PARCEL)
    earlier = windows.groupBy("owner").applyInArrow(_find_first, _REPLY)
    result = StructType([f for f in docs.schema if f.name != "text"])
    result = result.add("n_words", "long").add("n_removed", "long").add("kept", "string")
    return texts.cogroup(earlier.groupBy("chunk")).applyInArrow(_cut_out(window), result)


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 20 words seen before, as counts and a digest."""
    cut = remove_repeated_passages(table(spark, tables_dir, "documents"))
    joined = F.trim(F.regexp_replace("kept", "[ \\t-\\r]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(joined.cast("binary"), 256).alias("kept_sha256"))
