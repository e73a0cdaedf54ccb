"""Document fingerprints from prefix polynomial hashes, and how alike two of them are.

A text's characters are the coefficients of a polynomial. With the polynomial's
value after every prefix, modulo a prime, any two spans are compared in
constant time: the difference of two prefix values is the span's own value.

A fingerprint keeps these values at up to 32 evenly spaced places, counted
from the start of the text and again from its end, with its length and the
value of the whole text under two primes. The spacing is a power of two, so the
places of a longer text are among those of a shorter one. Two fingerprints are
compared by their longest common extensions: from a place where they may
agree, binary search over the prefix values finds how far they do, then
the comparison goes on behind the difference. Text that stands at the same
distance from either end counts as common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosnap.llm.common import SLICE_BYTES, table

#: Two primes below 2**31, so that products of two remainders fit 64 bits, and a base for each.
PRIMES = (2147483647, 2147483629)
BASES = (1145141919, 1926081713)
CELLS = 32
#: Characters whose values are in memory at once.
PIECE = 1 << 18
#: Texts of about this many bytes share a task where documents are put in order.
RANGE_BYTES = 64 << 20
_RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def powers(base: int, prime: int, n: int) -> np.ndarray:
    """The first n powers of the base."""
    found = np.ones(1, np.uint64)
    while len(found) < n:
        found = np.concatenate([found, found * np.uint64(pow(base, len(found), prime)) % np.uint64(prime)])
    return found[:n]


class PrefixHashes:
    """Values of all prefixes of a text modulo one prime, read at chosen places.

    A prefix's value is the sum of its code points (plus one), each times the base to
    the power of its place.
    """

    def __init__(self, base: int, prime: int) -> None:
        self.prime = np.uint64(prime)
        self.base = base
        self.low = powers(base, prime, PIECE)
        self.low_inverse = powers(pow(base, -1, prime), prime, PIECE)

    def at(self, points: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Values before each of the ascending ``places``; memory stays at one piece."""
        values = np.zeros(len(places), np.uint64)
        cuts = np.searchsorted(places, np.arange(0, len(points) + PIECE, PIECE), "right")
        total = np.uint64(0)
        for number, start in enumerate(range(0, len(points), PIECE)):
            piece = points[start : start + PIECE]
            sums = np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * self.low[: len(piece)] % self.prime)
            shift = np.uint64(pow(self.base, start, int(self.prime)))
            inside = slice(cuts[number], cuts[number + 1])
            values[inside] = (total + sums[places[inside] - start - 1] % self.prime * shift) % self.prime
            total = (total + sums[-1] % self.prime * shift) % self.prime
        return values

    def moved(self, values: np.ndarray, back: np.ndarray) -> np.ndarray:
        """Values as if their characters stood ``back`` places earlier."""
        high = powers(pow(self.base, -PIECE, int(self.prime)), int(self.prime), int(back.max(initial=0)) // PIECE + 1)
        return values * self.low_inverse[back % PIECE] % self.prime * high[back // PIECE] % self.prime


@cache
def prefix_hashes() -> list[PrefixHashes]:
    """The hashes under both primes, made once per process."""
    return [PrefixHashes(base, prime) for base, prime in zip(BASES, PRIMES)]


class Fingerprints:
    """The fingerprints of a batch of texts.

    ``forward[i, k]`` is the value of text i's first k cells and ``backward[i, k]``
    that of its last k, for its ``cells[i]`` whole cells of ``spacing[i]`` characters.
    """

    def __init__(self, texts: list[str]) -> None:
        hashes = prefix_hashes()
        self.length = np.array([len(text) for text in texts], np.int64)
        at = np.append(0, np.cumsum(self.length))
        points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        needed = np.maximum(1, -(-self.length // CELLS))
        self.spacing = 1 << np.ceil(np.log2(needed)).astype(np.int64)
        self.cells = self.length // self.spacing
        step = np.minimum(np.arange(CELLS + 1), self.cells[:, None]) * self.spacing[:, None]
        first, last = at[:-1, None], at[1:, None]
        places = np.concatenate([first + step, last - step], 1)
        order, where = np.unique(places, return_inverse=True)
        values = [h.at(points, order) for h in hashes]
        self.whole = np.column_stack(
            [h.moved((v[np.searchsorted(order, at[1:])] + h.prime - v[np.searchsorted(order, at[:-1])]) % h.prime, at[:-1])
             for h, v in zip(hashes, values)]
        )
        main, value = hashes[0], values[0][where.reshape(places.shape)]
        from_start = (value[:, : CELLS + 1] + main.prime - value[:, :1]) % main.prime
        from_end = (value[:, CELLS + 1 : CELLS + 2] + main.prime - value[:, CELLS + 1 :]) % main.prime
        self.forward = main.moved(from_start, np.broadcast_to(first, from_start.shape))
        self.backward = main.moved(from_end, np.broadcast_to(last, from_end.shape))

    def take(self, rows: np.ndarray) -> Fingerprints:
        """The fingerprints of some rows."""
        taken = object.__new__(Fingerprints)
        for name, values in vars(self).items():
            setattr(taken, name, values[rows])
        return taken

    def text(self) -> list[str]:
        """Length, whole value, and the places' values, as one hexadecimal text each."""
        return [
            f"{n:x}-{a:08x}{b:08x}-{f[1 : k + 1].astype('>u4').tobytes().hex()}-{e[1 : k + 1].astype('>u4').tobytes().hex()}"
            for n, (a, b), k, f, e in zip(self.length.tolist(), self.whole.tolist(), self.cells.tolist(), self.forward, self.backward)
        ]


def common_extension(a: np.ndarray, b: np.ndarray, start: np.ndarray, end: np.ndarray, prime: int) -> np.ndarray:
    """Per row, the last place up to ``end`` so that the spans from ``start`` to it are equal in both rows of prefix values."""
    row = np.arange(len(a))
    low, high = start.copy(), end.copy()
    offset = (a[row, start] + np.uint64(prime) - b[row, start]) % np.uint64(prime)
    while (low < high).any():
        middle = (low + high + 1) // 2
        equal = (b[row, middle] + offset) % np.uint64(prime) == a[row, middle]
        low, high = np.where(equal, middle, low), np.where(equal, high, np.maximum(middle - 1, low))
    return low


def _common_cells(a: np.ndarray, b: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """How many of each row's first k cells are alike, for every k."""
    alike = np.zeros((len(a), CELLS + 2), np.int64)
    at = np.zeros(len(a), np.int64)
    rows = np.flatnonzero(at < cells)
    while len(rows):
        reached = common_extension(a[rows], b[rows], at[rows], cells[rows], PRIMES[0])
        np.add.at(alike, (rows, at[rows] + 1), 1)
        np.add.at(alike, (rows, reached + 1), -1)
        at[rows] = reached + 1
        rows = rows[at[rows] < cells[rows]]
    return np.cumsum(np.cumsum(alike, 1), 1)[:, : CELLS + 1]


def likeness(a: Fingerprints, b: Fingerprints) -> np.ndarray:
    """The share of the longer text that the other has too, from 0 to 1, for each pair of fingerprints.

    Equal texts, empty ones included, have 1. Texts of up to 32 characters are
    compared one by one, longer ones to a precision of about a thirtieth.
    """
    spacing = np.maximum(a.spacing, b.spacing)
    cells = np.minimum(a.length, b.length) // spacing
    place = np.minimum(np.arange(CELLS + 1), cells[:, None])

    def shared(name: str) -> np.ndarray:
        sides = [np.take_along_axis(getattr(x, name), place * (spacing // x.spacing)[:, None], 1) for x in (a, b)]
        return _common_cells(*sides, cells)

    # Cells count from the start up to some place, and from the end behind it.
    from_end = np.take_along_axis(shared("backward"), np.maximum(cells[:, None] - np.arange(CELLS + 1), 0), 1)
    found = shared("forward") + from_end
    best = np.where(np.arange(CELLS + 1) <= cells[:, None], found, 0).max(1)
    share = best * spacing / np.maximum(1, np.maximum(a.length, b.length))
    return np.where((a.length == b.length) & (a.whole == b.whole).all(1), 1.0, np.minimum(share, 1.0))


def with_edits(text: str, following: str) -> str:
    """The text with its last quarter replaced by as many characters from the start of the following one (or all it has)."""
    edited = len(text) // 4
    return text[: len(text) - edited] + following[:edited]


def _dealt(firsts: list[int]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Give each document the number of its id range; the first of a range is also sent to the end of the range before."""
    bounds = np.array(firsts, np.int64)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            own = np.searchsorted(bounds, ids, "right") - 1
            leads = np.flatnonzero(bounds[own] == ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array(own), pa.array(np.zeros(len(ids), bool)), *batch.columns], ["range", "leads", *batch.schema.names]
            )
            if len(leads):
                before = (own[leads] - 1) % len(bounds)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(before), pa.array(np.ones(len(leads), bool)), *batch.take(pa.array(leads)).columns],
                    ["range", "leads", *batch.schema.names],
                )

    return deal


def _pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list[tuple[int, str]], str]]:
    """Runs of documents of about ``SLICE_BYTES``, each with the text that follows its last one."""
    run: list[tuple[int, str]] = []
    size, place, ended = 0, None, False
    for batch in batches:
        for number, leads, doc, text in zip(*(batch.column(name).to_pylist() for name in ("range", "leads", "doc_id", "text"))):
            if number != place:
                place, ended = number, False
            elif ended:  # further rows with the id that starts the next range
                continue
            elif run and (leads or size > SLICE_BYTES):
                yield run, text
                run, size = [], 0
            ended = leads
            if not leads:
                run.append((doc, text))
                size += len(text) + 64


def _fingerprinted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for run, following in _pairs(batches):
        texts = [text for _, text in run] + [following]
        edited = [with_edits(*pair) for pair in zip(texts, texts[1:])]
        prints = Fingerprints(texts)
        own, after = prints.take(np.arange(len(run))), prints.take(np.arange(1, len(texts)))
        changed = Fingerprints(edited)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([doc for doc, _ in run], pa.int64()),
                pa.array([len(text) for text in texts[:-1]], pa.int64()),
                pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited]),
                pa.array(own.text()),
                pa.array(changed.text()),
                pa.array(likeness(own, changed)),
                pa.array(likeness(own, after)),
            ],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
        )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """The fingerprint of every text and of an edited copy, and how alike it is to that copy and to the next document.

    The edited copy has its last quarter replaced from the next document's
    start (:func:`with_edits`). Documents follow each other by id; the first
    follows the last. A null text is empty. Rows with equal ids follow each
    other by their text; rows without an id come first. No documents give no rows.

    Only ids are sorted as a whole. They are cut into ranges, the driver keeps
    each range's first id, and texts are shuffled once, by range.
    """
    least = -(2**63)
    read = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(least)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = read.agg(F.sum(F.octet_length("text") + 64)).first()[0]
    if size is None:
        return read.sparkSession.createDataFrame([], _RESULT)
    cores = read.sparkSession.sparkContext.defaultParallelism
    ranges = read.select("doc_id").repartitionByRange(max(4 * cores, size // RANGE_BYTES + 1), "doc_id")
    firsts = ranges.groupBy(F.spark_partition_id().alias("range")).agg(F.min("doc_id").alias("first")).select("first").collect()
    dealt = read.mapInArrow(_dealt(sorted(row.first for row in firsts)), "range long, leads boolean, doc_id long, text string")
    # By range and not by hash, which would put several ranges in one task and leave others idle.
    ordered = dealt.repartitionByRange(len(firsts), "range").sortWithinPartitions("range", "leads", "doc_id", "text")
    return ordered.mapInArrow(_fingerprinted, _RESULT).withColumn("doc_id", F.expr(f"nullif(doc_id, {least + 1} - 1)"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents."""
    return fingerprint_documents(table(spark, tables_dir, "documents"))
