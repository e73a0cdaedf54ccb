"""Removal of repeated byte strings, by common prefixes of suffixes from a Burrows-Wheeler transform.

A byte is removed when a string of at least 400 bytes that covers it also
starts somewhere else in the corpus. To compare only what can match, every
400-byte window is represented by one 160-byte string inside it, the one of
smallest hash. Windows in a row with the same representative form a segment.
Equal windows have equal representatives, so:

* a segment that occurs twice as a whole is repeated in all its windows;
* segments that share a representative but are not equal are compared in a
  suffix array: starting from the boundaries between suffixes with no common
  byte, intervals are extended backward over the transform, breadth first. That
  finds the boundaries of common prefix 0, 1, 2 and so on, and stops at the
  minimum length. The boundaries never reached lie between suffixes that share
  that many bytes;
* all other windows are unique.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosnap.llm.common import slices, table
from geosnap.llm.graph import in_blocks
from geosnap.llm.hashing import BYTE_CODES, U64, rolling, text_bytes

MINIMUM = 400
REPRESENTATIVE = 160
#: Bytes of segments that one suffix array covers.
ARRAY_BYTES = 1 << 19
#: A longer text is cut into segments piece by piece, which bounds the hashing arrays.
PIECE_BYTES = 4 << 20


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every ``size`` values in a row."""
    out, width = values, 1
    while 2 * width <= size:
        out = np.minimum(out[:-width], out[width:])
        width *= 2
    return np.minimum(out[: len(values) - size + 1], out[size - width :]) if len(values) >= size else values[:0]


def segments(raw: np.ndarray, at: np.ndarray, minimum: int = MINIMUM) -> dict[str, np.ndarray]:
    """Segments of the texts that begin at ``at``: text number, first byte in the text, length, representative, hash."""
    width = min(REPRESENTATIVE, minimum)
    starts = np.arange(max(0, len(raw) - width + 1))
    codes = BYTE_CODES[raw]
    grams = rolling(codes, starts, starts + width)
    # The high half of a hash orders the strings, the position settles ties to the left.
    first = sliding_minimum(grams & U64(0xFFFFFFFF00000000) | starts.astype(U64), minimum - width + 1)
    chosen = (first & U64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(at) - 1), np.maximum(np.diff(at) - minimum + 1, 0))
    window = np.arange(len(text)) - np.searchsorted(text, text) + at[text]
    chosen = chosen[window]
    new = np.ones(len(window), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1])
    begin = window[new]
    end = np.append(window[np.flatnonzero(new)[1:] - 1], window[-1:]) + minimum
    text = text[new]
    return {
        "text": text,
        "start": begin - at[text],
        "length": end - begin,
        "representative": grams[chosen[new]],
        "hash": rolling(codes, begin, end),
    }


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Order of all suffixes of ``symbols`` (uint8), where every 0 is an end mark that differs from, and precedes, all later ones."""
    n = len(symbols)
    ends = np.flatnonzero(symbols == 0)
    left = ends[np.searchsorted(ends, np.arange(n))] - np.arange(n)  # bytes before the end mark
    padded = np.concatenate([symbols, np.zeros(8, np.uint8)]).astype(U64)
    key = np.zeros(n, U64)
    for i in range(8):
        key = key << U64(8) | np.where(left >= i, padded[i : i + n], U64(0))
    order = np.argsort(key, kind="stable")
    new = np.ones(n, bool)
    new[1:] = (key[order][1:] != key[order][:-1]) | (left[order][1:] < 8) | (left[order][:-1] < 8)
    length = 8
    while True:
        group = np.flatnonzero(new)[np.cumsum(new) - 1]  # the first place of each place's group
        rank = np.empty(n, np.int64)
        rank[order] = group
        tied = ~new
        tied[:-1] |= ~new[1:]
        tied = np.flatnonzero(tied)
        if not len(tied):
            return order
        some = order[tied]
        pair = group[tied] * n + rank[some + length]
        resorted = np.argsort(pair, kind="stable")
        order[tied] = some[resorted]
        pair = pair[resorted]
        differs = np.append(True, pair[1:] != pair[:-1])
        done = left[order[tied]] < 2 * length
        differs |= done
        differs[1:] |= done[:-1]
        new[tied] |= differs
        length *= 2


def repeated_starts(symbols: np.ndarray, minimum: int) -> np.ndarray:
    """Positions whose next ``minimum`` symbols also start at another position; 0 is an end mark as in ``suffix_array``."""
    order = suffix_array(symbols)
    n = len(symbols)
    transform = symbols[order - 1]
    places = np.argsort(transform, kind="stable")  # places[r]: where the rest of suffix r stands
    extended = np.empty(n, np.int64)  # the inverse: backward extension of each suffix by its preceding byte
    extended[places] = np.arange(n)
    earlier = np.full(n, -1)  # the previous place with the same preceding byte
    same = transform[places[1:]] == transform[places[:-1]]
    earlier[places[1:][same]] = places[:-1][same]
    counts = np.bincount(symbols, minlength=256)
    reached = np.zeros(n + 1, bool)
    reached[: counts[0]] = True  # end marks have no common prefix
    reached[np.cumsum(counts)] = True  # nor have suffixes of different first bytes
    frontier = np.flatnonzero(reached[:n])
    for _ in range(1, minimum):  # boundaries of common prefix 0 lead to those of 1, and so on
        bounds = np.flatnonzero(reached)
        size = bounds[np.searchsorted(bounds, frontier, side="right")] - frontier
        start = np.repeat(frontier, size)
        place = np.arange(len(start)) - np.repeat(np.cumsum(size) - size, size) + start
        # Extending by a byte on both sides of the boundary separates its last suffix before from its first behind.
        crosses = (earlier[place] < start) & (earlier[place] >= 0) & (transform[place] != 0)
        after = extended[place[crosses]]
        frontier = np.unique(after[~reached[after]])
        if not len(frontier):
            break
        reached[frontier] = True
    alike = np.flatnonzero(~reached[:n])
    return np.union1d(order[alike], order[alike - 1])


def _segments(minimum: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            raw, at = text_bytes(batch.column(1))
            # Every window starts in one piece; a piece also has the bytes that its last windows reach into.
            alone = len(at) == 2
            for offset in range(0, max(1, len(raw)), PIECE_BYTES if alone else len(raw) or 1):
                piece = raw[offset : offset + PIECE_BYTES + minimum - 1] if alone else raw
                found = segments(piece, np.array([0, len(piece)]) if alone else at, minimum)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(found["text"])),
                        pa.array((found["start"] + offset).astype(np.int32)),
                        pa.array(found["length"].astype(np.int32)),
                        pa.array(found["representative"].view(np.int64)),
                        pa.array(found["hash"].view(np.int64)),
                    ],
                    ["doc_id", "start", "length", "representative", "hash"],
                )

    return cut


def _segment_bytes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the listed segments of each text."""
    for batch in slices(batches, 1):
        raw, at = text_bytes(batch.column(1))
        wanted = batch.column(2)
        text = np.repeat(np.arange(len(wanted)), wanted.value_lengths().to_numpy(zero_copy_only=False))
        found = wanted.flatten()
        start, length = (found.field(name).to_numpy().astype(np.int64) for name in ("start", "length"))
        begin = at[text] + start
        end = np.minimum(begin + length, at[text + 1])
        limit = np.cumsum(length) // ARRAY_BYTES  # a text's segments may overlap, and be more than the text
        cuts = [0, *(np.flatnonzero(np.diff(limit)) + 1), len(begin)]
        for low, high in zip(cuts, cuts[1:]):
            part = slice(low, high)
            data = [raw[s:e].tobytes() for s, e in zip(begin[part], end[part])]
            yield pa.RecordBatch.from_arrays(
                [found.field("bin")[part], batch.column(0).take(pa.array(text[part])), pa.array(start[part]), pa.array(data, pa.binary())],
                ["bin", "doc_id", "start", "bytes"],
            )


def _compared(minimum: int) -> Callable[[pa.Table], pa.Table]:
    """Runs of bytes of each segment that are covered by a string shared with another segment."""

    def compared(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc_id", "ascending"), ("start", "ascending")]).combine_chunks()
        doc, start = rows["doc_id"].to_numpy(), rows["start"].to_numpy().astype(np.int64)
        once = np.ones(len(doc), bool)  # a segment compared with several blocks may come twice
        once[1:] = (doc[1:] != doc[:-1]) | (start[1:] != start[:-1])
        raw, at = text_bytes(rows["bytes"].filter(pa.array(once)))
        doc, start = doc[once], start[once]
        symbols = np.insert(np.where(raw == 0, np.uint8(255), raw), at[1:], np.uint8(0))  # UTF-8 has no byte 255
        hits = repeated_starts(symbols, minimum)
        owner = np.searchsorted(at[1:] + np.arange(len(doc)), hits)
        first = np.ones(len(hits), bool)
        first[1:] = (np.diff(hits) > minimum) | (np.diff(owner) > 0)
        last = np.append(first[1:], True)[: len(hits)]
        begin = start - at[:-1] - np.arange(len(doc))
        return pa.table(
            {
                "doc_id": doc[owner[first]],
                "begin": hits[first] + begin[owner[first]],
                "end": hits[last] + begin[owner[last]] + minimum,
            }
        )

    return compared


def _cut_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's runs and remove them."""
    for batch in slices(batches, 1):
        raw, at = text_bytes(batch.column(1))
        runs = batch.column(2)
        text = np.repeat(np.arange(len(runs)), runs.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        begin, end = (np.minimum(runs.flatten().field(name).to_numpy() + at[text], at[text + 1]) for name in ("begin", "end"))
        order = np.lexsort((begin, text))
        text, begin, end = text[order], begin[order], np.maximum.accumulate(end[order])
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (begin[1:] > end[:-1])
        text, begin, end = text[new], begin[new], end[np.append(np.flatnonzero(new)[1:] - 1, len(new) - 1)] if len(new) else end
        first = np.searchsorted(text, np.arange(len(runs) + 1))
        kept = []
        for i in range(len(runs)):
            spans = slice(first[i], first[i + 1])
            gaps = zip([at[i], *end[spans]], [*begin[spans], at[i + 1]])
            kept.append(b"".join(raw[s:e].tobytes() for s, e in gaps))
        removed = np.append(0, np.cumsum(end - begin))
        pairs = [pa.array(x - at[text]) for x in (begin, end)]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(np.diff(at)),
                pa.array(np.diff(removed[first])),
                pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.StructArray.from_arrays(pairs, ["begin", "end"])),
                pa.array(kept, pa.binary()),
            ],
            ["doc_id", "n_bytes", "n_removed", "removed", "kept"],
        )


def remove_repeated_bytes(docs: DataFrame, minimum: int = MINIMUM) -> DataFrame:
    """Remove every byte covered by a ``minimum``-byte string that also starts elsewhere in the corpus.

    ``docs`` has (doc_id, text); other columns are ignored. Texts are taken as
    UTF-8 (null: empty), strings lie within one text, may overlap, and are
    judged on the texts as given. Returns for every row doc_id, n_bytes,
    n_removed, removed (the maximal removed runs, as begin and end) and kept
    (the bytes that are left, which may cut a character). Ids should be unique:
    equal rows count as copies of each other, and different texts that share an
    id lose the same runs, as far as they reach. A row without an id loses
    nothing, and nothing is removed on its account.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    kind = "doc_id long, start int, length int, representative long, hash long"
    found = docs.where("doc_id IS NOT NULL").mapInArrow(_segments(minimum), kind)
    # Written first, so that the join's only inputs are shuffled tables and a very common representative can be split.
    shared = found.groupBy("representative").agg(F.count("*").alias("n")).where("n > 1").select("representative").checkpoint()
    found = found.join(shared, "representative").checkpoint()

    same = ["representative", "hash"]
    distinct = found.groupBy(*same).agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start", "length")).alias("at"))
    distinct = distinct.select(*same, "n", "at.*", F.xxhash64("at").alias("id")).checkpoint()
    whole = found.join(distinct.where("n > 1").select(*same), same)
    whole = whole.select("doc_id", F.col("start").cast("long").alias("begin"), (F.col("start") + F.col("length")).cast("long").alias("end"))

    dealt = in_blocks(distinct.drop("hash", "n"), "representative", "length", 4 * ARRAY_BYTES, ARRAY_BYTES)
    wanted = dealt.groupBy("doc_id").agg(F.collect_list(F.struct("bin", "start", "length")).alias("wanted"))
    texts = docs.join(wanted, "doc_id").select("doc_id", "text", "wanted")
    cut = texts.mapInArrow(_segment_bytes, "bin long, doc_id long, start long, bytes binary")
    partly = cut.groupBy("bin").applyInArrow(_compared(minimum), "doc_id long, begin long, end long")

    runs = whole.union(partly).groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("runs"))
    return docs.join(runs, "doc_id", "left").select("doc_id", "text", "runs").mapInArrow(
        _cut_out, "doc_id long, n_bytes long, n_removed long, removed array<struct<begin:long,end:long>>, kept binary"
    )


def documents_without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without its repeated 400-byte strings, as counts and a digest."""
    cut = remove_repeated_bytes(table(spark, tables_dir, "documents"))
    return cut.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
