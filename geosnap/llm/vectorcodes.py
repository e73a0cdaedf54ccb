"""Short codes for vectors, by product quantization with exact nearest entries.

A vector is cut into equal parts, and each part is replaced by the number of
the nearest entry in its part's codebook. The codebooks are learned from the
whole table: parts are assigned to entries, and each entry moves to the mean
of its parts.

The nearest entry is found by slicing. For every dimension the codebook's
coordinates are sorted, and each place of that order keeps a bitmask of all
entries before it. The entries within a radius of a coordinate are then the
difference of two masks, and the entries within the radius in every dimension
are the AND of these differences. When the best of them is no farther than
the radius, no other entry can be nearer. Otherwise its distance is the
radius of a second and last look.

All arithmetic is in whole numbers, so any partitioning gives the same codes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosnap.llm.common import table

SCALE = 1024
PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Scaled components beyond this count as this, so that no distance overflows.
LARGEST = 1 << 26
#: Coordinates of row and entry pairs that are compared at once, which bounds a worker's memory.
PAIR_VALUES = 1 << 20


class SlicedCodebook:
    """The nearest of up to a few hundred entries, by sorted coordinates with bitmasks (see the module's text)."""

    def __init__(self, entries: np.ndarray) -> None:
        n, width = entries.shape
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.coordinates = np.ascontiguousarray(np.take_along_axis(entries, order, 0).T)
        bits = np.zeros((n, -(-n // 64)), np.uint64)
        bits[np.arange(n), np.arange(n) // 64] = np.uint64(1) << (np.arange(n) % 64).astype(np.uint64)
        self.before = np.zeros((width, n + 1, bits.shape[1]), np.uint64)
        for d in range(width):
            np.bitwise_or.accumulate(bits[order[:, d]], out=self.before[d, 1:])
        # About one entry in a hundred lies within this radius of another in every dimension.
        reach = np.abs(entries[: min(n, 64), None] - entries[None]).max(2) if width else np.zeros((1, 1), np.int64)
        self.radius = int(np.quantile(reach, 0.02)) + 1

    def _within(self, rows: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, entry) of every entry within each row's radius in all dimensions."""
        masks = np.repeat(self.before[:1, -1], len(rows), 0) if len(self.before) else np.ones((len(rows), 1), np.uint64)
        for d, values in enumerate(self.coordinates):
            low = np.searchsorted(values, rows[:, d] - radius, "left")
            high = np.searchsorted(values, rows[:, d] + radius, "right")
            masks &= self.before[d][high] ^ self.before[d][low]
        return np.nonzero(np.unpackbits(masks.astype("<u8").view(np.uint8), axis=1, bitorder="little"))

    def _best(self, rows: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry (ties to the lower number) and squared distance within each row's radius; -1 where it is empty."""
        row, entry = self._within(rows, radius)
        gap = rows[row] - self.entries[entry]
        distance = np.einsum("ij,ij->i", gap, gap, dtype=np.int64)
        best, least = np.full(len(rows), -1), np.zeros(len(rows), np.int64)
        if len(row):
            first = np.flatnonzero(np.diff(row, prepend=-1))
            some = row[first]
            least[some] = np.minimum.reduceat(distance, first)
            hits = np.flatnonzero(distance == least[row])[::-1]
            best[row[hits]] = entry[hits]
        return best, least

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest entry of each row."""
        best, least = np.full(len(rows), -1), np.zeros(len(rows), np.int64)
        radius = np.full(len(rows), self.radius)
        todo = np.arange(len(rows))
        while len(todo):
            best[todo], least[todo] = self._best(rows[todo], radius[todo])
            todo = todo[(best[todo] < 0) | (least[todo] > radius[todo] ** 2)]
            bound = np.ceil(np.sqrt(least[todo].astype(float))).astype(np.int64) + 1
            radius[todo] = np.where(best[todo] < 0, 2 * radius[todo], bound)
        return best, least


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """(vec_id, label, x): components as floor(1024 * x); rows with a null or non-finite component, or no vector, are left out."""
    v = F.col(vector_col)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    whole = F.transform(v, lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * SCALE))).cast("int"))
    return vectors.where(v.isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"), whole.alias("x")
    )


def _blocks(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches with their vectors as (row, part, component); shorter vectors end in zeros."""
    rows = max(1, PAIR_VALUES // (ENTRIES * width or 1))
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            piece = batch.slice(start, rows)
            lists = piece.column("x")
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
            x = np.zeros((len(lists), PARTS * width), np.int64)
            x[np.arange(PARTS * width) < sizes[:, None]] = lists.flatten().to_numpy()
            yield piece, x.reshape(len(lists), PARTS, width)


def _sums(codebooks: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per part and entry, the number of parts assigned to it and the sum of each component, over a task's rows."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, entries, width = codebooks.shape
        books = [SlicedCodebook(book) for book in codebooks]
        sums = np.zeros((PARTS, entries, width + 1), np.int64)
        for _, x in _blocks(batches, width):
            for part, book in enumerate(books):
                code, _ = book.nearest(x[:, part])
                np.add.at(sums[part], code, np.column_stack([np.ones(len(code), np.int64), x[:, part]]))
        used = np.flatnonzero(np.repeat(sums[:, :, 0] > 0, width + 1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums.reshape(-1)[used])], ["place", "total"])

    return add


def _encode(codebooks: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [SlicedCodebook(book) for book in codebooks]
        for piece, x in _blocks(batches, codebooks.shape[2]):
            found = [book.nearest(x[:, part]) for part, book in enumerate(books)]
            codes = np.column_stack([code for code, _ in found]).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("vec_id"),
                    piece.column("label"),
                    pa.array([row.tobytes().hex() for row in codes], pa.string()),
                    pa.array(sum(distance for _, distance in found)),
                ],
                ["vec_id", "label", "code", "error"],
            )

    return encode


def learn_codebooks(vectors: DataFrame) -> np.ndarray:
    """Codebooks (part, entry, component) of the rows of :func:`integer_vectors`.

    They start as the parts of the first vectors by id and move for ``ROUNDS``
    rounds to the floor of their parts' mean. The driver holds the codebooks
    and one row of sums for each of their components, whatever the table's size.
    """
    width = -(-(vectors.agg(F.max(F.size("x"))).first()[0] or 0) // PARTS)
    first = vectors.orderBy("vec_id", "x").limit(ENTRIES).select("vec_id", "x").collect()
    books = np.zeros((len(first), PARTS * width), np.int64)
    for i, row in enumerate(sorted(first)):
        books[i, : len(row.x)] = row.x
    books = np.ascontiguousarray(books.reshape(len(first), PARTS, width).transpose(1, 0, 2))
    for _ in range(ROUNDS if len(first) else 0):
        sums = vectors.mapInArrow(_sums(books), "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
        totals = np.zeros(PARTS * len(first) * (width + 1), np.int64)
        found = sums.toArrow()
        totals[found["place"].to_numpy()] = found["total"].to_numpy()
        totals = totals.reshape(PARTS, len(first), width + 1)
        used = totals[:, :, 0] > 0
        books[used] = totals[used][:, 1:] // totals[used][:, :1]
    return books


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """(vec_id, label, code, error): two hex digits a part, and the squared distance to the vector that the code stands for."""
    label = dict(vectors.dtypes)["label"]
    return vectors.mapInArrow(_encode(codebooks), f"vec_id long, label {label}, code string, error long")


def compressed_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code and error of every embedding, with its label's total error and a digest of the codebooks.

    Embeddings that are null or hold a null or non-finite component are left
    out. Shorter ones count as ending in zeros. Of equal ids the smaller vector
    comes first. An empty table gives no rows.
    """
    vectors = integer_vectors(table(spark, tables_dir, "embeddings"), "vec_id", "embedding", "label")
    books = learn_codebooks(vectors)
    codes = encode_vectors(vectors, books).checkpoint()
    labels = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    return codes.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
