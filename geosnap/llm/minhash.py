"""Near-duplicate documents by b-bit MinHash.

Each text becomes the set of its five-word shingles. Of 128 hash functions, the
smallest value over the set is kept; groups of four minima are band keys, and
texts that agree in a band are candidates. Of every minimum only the lowest
four bits are retained, packed into 64 bytes: the share of equal 4-bit fields,
counted by bit operations and corrected for chance collisions, estimates the
similarity of two candidates. Texts that may reach the threshold are gathered
and compared on their full shingle sets, so links are exact.

A pair at the threshold shares no band with a probability of 5 in a million,
and its estimate falls below the margin with less.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosnap.llm.common import slices, table
from geosnap.llm.graph import cells, first_of_component, in_blocks
from geosnap.llm.hashing import U64, Words, mix, rolling, words
from geosnap.operators.components import connected_components

SHINGLE_WORDS = 5
#: Least similarity of two linked documents, in hundredths.
THRESHOLD = 75
HASHES, BAND, BITS = 128, 4, 4
#: How far an estimate may fall below the threshold: over five standard errors.
MARGIN = 0.22

_random = np.random.default_rng(128)
_FACTORS = _random.integers(0, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, HASHES, dtype=np.uint32)
_FIELD_ENDS = U64(0x1111111111111111)
_SIGNED = "doc_id long, n_shingles long, set_a long, set_b long, signature binary, bands array<long>"


def shingle_sets(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, and where each text's begin.

    A text with fewer words than a shingle has its whole sequence as one; one
    without words has none.
    """
    hashes, start = found.windows(SHINGLE_WORDS)
    text = np.searchsorted(found.first, start, side="right") - 1
    short = np.flatnonzero((found.counts > 0) & (found.counts < SHINGLE_WORDS))
    if len(short):
        whole = rolling(found.codes, found.first[short], found.first[short + 1])
        hashes, text = np.concatenate([hashes, whole]), np.concatenate([text, short])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(found.first)))


def _sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, set fingerprint, packed signature and band keys of each text."""
    for batch in slices(batches, 1):
        sets, first = shingle_sets(words(batch.column(1), lower=True))
        sizes = np.diff(first)
        some = np.flatnonzero(sizes)
        minima = np.zeros((batch.num_rows, HASHES), np.uint32)
        prints = np.zeros((2, batch.num_rows), U64)
        if len(some):
            values = (sets >> U64(32)).astype(np.uint32)
            for i in range(HASHES):
                minima[some, i] = np.minimum.reduceat(values * _FACTORS[i] + _SHIFTS[i], first[some])
            for i in range(2):
                prints[i, some] = np.add.reduceat(mix(sets, i + 1), first[some])
        fields = (minima & np.uint32(2**BITS - 1)).astype(np.uint8)
        packed = fields[:, 0::2] << 4 | fields[:, 1::2]
        keys = np.zeros((batch.num_rows, HASHES // BAND), U64)
        for i in range(BAND):
            keys = mix(keys + minima[:, i::BAND])
        keys = mix(keys ^ np.arange(HASHES // BAND, dtype=U64))
        offsets = np.arange(batch.num_rows + 1) * (HASHES // BAND)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(sizes),
                *(pa.array(p.view(np.int64)) for p in prints),
                pa.array([row.tobytes() for row in packed], pa.binary()),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys.reshape(-1).view(np.int64))),
            ],
            ["doc_id", "n_shingles", "set_a", "set_b", "signature", "bands"],
        )


def estimated_similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of one packed signature (uint64 fields) to others, corrected for chance agreement."""
    differing = one ^ others
    differing = (differing | differing >> U64(1) | differing >> U64(2) | differing >> U64(3)) & _FIELD_ENDS
    agreeing = 1 - np.bitwise_count(differing).sum(-1) / HASHES
    chance = 2.0**-BITS
    return (agreeing - chance) / (1 - chance)


def _stars(ids: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Links (a, b) from the first row of each component to its other rows."""
    member = np.flatnonzero(first != np.arange(len(ids)))
    return np.stack([ids[first[member]], ids[member]])


def _edges(found: list[np.ndarray]) -> pa.Table:
    a, b = np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1)
    return pa.table({"a": a, "b": b})


def _likely(threshold: int) -> Callable[[pa.Table], pa.Table]:
    """Link the rows of each band bucket whose signatures may reach the threshold."""

    def likely(rows: pa.Table) -> pa.Table:
        found = []
        for ids, part in cells(rows):
            signatures = np.frombuffer(b"".join(part["signature"].to_pylist()), U64).reshape(len(ids), -1)
            near = lambda i, others: estimated_similarity(signatures[i], signatures[others]) >= threshold / 100 - MARGIN
            found.append(_stars(ids, first_of_component(len(ids), near)))
        return _edges(found)

    return likely


def _confirmed(threshold: int) -> Callable[[pa.Table], pa.Table]:
    """Link the texts of each candidate group whose full shingle sets reach the threshold."""

    def confirmed(rows: pa.Table) -> pa.Table:
        found = []
        for ids, part in cells(rows):
            sets, first = shingle_sets(words(part["text"], lower=True))
            sizes = np.diff(first)
            _, column, counts = np.unique(sets, return_inverse=True, return_counts=True)
            shared = counts[column] > 1
            place = (np.cumsum(counts > 1) - 1)[column]
            width = -(-int((counts > 1).sum()) // 64) * 64
            bits = np.empty((len(ids), width // 64), U64)
            for i in range(len(ids)):
                row = np.zeros(width, bool)
                own = slice(first[i], first[i + 1])
                row[place[own][shared[own]]] = True
                bits[i] = np.packbits(row).view(U64)

            def near(i: int, others: np.ndarray) -> np.ndarray:
                both = np.bitwise_count(bits[i] & bits[others]).sum(1, dtype=np.int64)
                return 100 * both >= threshold * (sizes[i] + sizes[others] - both)

            found.append(_stars(ids, first_of_component(len(ids), near)))
        return _edges(found)

    return confirmed


def near_duplicates(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    Documents are linked when 100 x common shingles >= threshold x all shingles
    of the two. ``component_id`` is the smallest doc_id reachable over links,
    ``kept`` marks the document that stands for its component. Null and empty
    texts are linked with nothing, and so are documents without an id, which are
    kept unless a document with an id has the same shingles. Other columns are
    ignored.

    Documents with equal sets are one class, compared once. Groups of
    near-copies of any size are cut into blocks that tasks compare in pairs.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signed = docs.mapInArrow(_sign, _SIGNED).checkpoint()
    same = ["set_a", "set_b", "n_shingles"]
    classes = signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same).agg(F.min("doc_id").alias("id")).checkpoint()
    own = signed.join(classes.select("id"), F.col("doc_id") == F.col("id"))

    keys = own.select("id", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    bucketed = keys.join(shared, "band").join(own.select("id", "signature"), "id").withColumn("one", F.lit(1))
    dealt = in_blocks(bucketed.checkpoint(), "band", "one", 2048, 32768)
    likely = dealt.select("bin", "cell", "id", "signature").groupBy("bin").applyInArrow(_likely(threshold), "a long, b long")

    groups = connected_components(likely)
    members = groups.join(own.select("id", "n_shingles"), "id").checkpoint()
    dealt = in_blocks(members, "component", "n_shingles", 1 << 20, 1 << 20).select("bin", "cell", "id")
    texts = dealt.join(docs.withColumnRenamed("doc_id", "id"), "id")
    links = texts.groupBy("bin").applyInArrow(_confirmed(threshold), "a long, b long")

    joined = classes.join(connected_components(links), "id", "left")
    component = joined.select(*same, F.coalesce("component", "id").alias("component_id"))
    result = signed.select("doc_id", *same).join(component, same, "left")
    result = result.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return result.select("doc_id", "n_shingles", "component_id", kept)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(table(spark, tables_dir, "documents"))
