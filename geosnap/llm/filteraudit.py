"""How text filters interact: what each removes, alone and after the others, in every order.

Documents are counted once, by part and by the set of filters they fail (32
cells for five filters). The counts alone tell what any order of the filters
does. For each part, a walk in Gray code order visits all 32 sets of active
filters and turns one filter on or off at a time. Each cell keeps the number
of active filters that it fails; it leaves the running survivors when that
number becomes one, and joins them again when it falls to none. A step of an
order is then the difference between two of the 32 stored states.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosnap.llm.common import table

#: The filters, in the order of their bits: few words, repeated words, capitals, odd signs, copies.
FILTERS = "ABCDE"
MEASURES = ["n", "good", "toxic"]
SHORT_WORDS = 200
_SPACES = " \t\n\v\f\r"
_RESULT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def failed_filters(docs: DataFrame) -> DataFrame:
    """(doc_id, part, text_hash, mask): the filters A to D that each text fails, as bits 0 to 3. A null text is empty.

    A: under 200 words. B: fewer than half of the words are distinct. C: more
    than 2% of the characters are in A-Z. D: it holds one of ``#$%&*|``.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(F.translate(text, _SPACES, " " * len(_SPACES)), " "), lambda word: word != "")
    read = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        F.sha2(text, 256).alias("text_hash"),
        F.char_length(text).alias("_length"),
        F.char_length(F.regexp_replace(text, "[^A-Z]+", "")).alias("_capitals"),
        text.rlike("[#$%&*|]").alias("_signs"),
        words.alias("_words"),
    )
    fails = [
        F.size("_words") < SHORT_WORDS,
        F.size(F.array_distinct("_words")) * 100 < F.size("_words") * 50,
        F.col("_capitals") * 100 > F.col("_length") * 2,
        F.col("_signs"),
    ]
    mask = sum((F.when(fail, 1 << bit).otherwise(0) for bit, fail in enumerate(fails)), F.lit(0))
    return read.select("doc_id", "part", "text_hash", mask.cast("int").alias("mask"))


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, n, good, toxic): documents by the filters they fail, with E as bit 4.

    E fails where a smaller doc_id has the same text. All rows are counted as
    copies first, and the first row of each text is then moved over. That
    takes one row per distinct text, combined before the shuffle, so a text
    with any number of copies costs no more than another.
    """
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
        F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"),
    )
    marked = failed_filters(docs).join(marks, "doc_id", "left").select(
        "doc_id", "text_hash", "part", "mask", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic")]
    ).checkpoint()
    copy = 1 << FILTERS.index("E")
    first = marked.groupBy("text_hash").agg(F.min(F.struct("doc_id", "part", "mask", "good", "toxic")).alias("first")).select("first.*")

    counts = [F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")]
    every, firsts = (rows.groupBy("part", "mask").agg(*counts) for rows in (marked, first))
    as_copy = (F.col("mask") + copy).alias("mask")
    cells = every.select("part", as_copy, *MEASURES).union(firsts.select("part", "mask", *MEASURES)).union(
        firsts.select("part", as_copy, *[(-F.col(c)).alias(c) for c in MEASURES])
    )
    return cells.groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in MEASURES])


def subset_states(cells: np.ndarray) -> np.ndarray:
    """Survivors of every set of filters, from counts (..., mask, measure), in the same shape with the set in place of the mask."""
    masks = np.arange(cells.shape[-2])
    failures = np.zeros(len(masks), int)
    survivors = cells.sum(-2)
    states = np.empty_like(cells)
    states[..., 0, :] = survivors
    active = 0
    for step in range(1, len(masks)):
        toggled = step & -step  # the one bit in which two Gray codes in a row differ
        active ^= toggled
        hit = (masks & toggled) > 0
        if active & toggled:
            survivors = survivors - cells[..., hit & (failures == 0), :].sum(-2)
            failures[hit] += 1
        else:
            failures[hit] -= 1
            survivors = survivors + cells[..., hit & (failures == 0), :].sum(-2)
        states[..., active, :] = survivors
    return states


def _audit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every order and step for each part; a part's cells come as parallel lists."""
    orders = [[FILTERS.index(name) for name in order] for order in permutations(FILTERS)]
    names = ["".join(FILTERS[f] for f in order) for order in orders]
    full = len(FILTERS)
    before = np.array([[sum(1 << f for f in order[:k]) for k in range(full)] for order in orders]).reshape(-1)
    letter = np.array(orders).reshape(-1)
    masks = np.arange(1 << full)
    size = np.array([bin(m).count("1") for m in masks])
    # In how many orders exactly the filters of a set stand before a given other one.
    ways = np.array([factorial(k) * factorial(full - 1 - k) if k < full else 0 for k in size])
    for batch in batches:
        for part, cells in zip(batch.column("part").to_pylist(), batch.column("cells").to_pylist()):
            counts = np.zeros((len(masks), len(MEASURES)), np.int64)
            for cell in cells:
                counts[cell["mask"]] = [cell[name] for name in MEASURES]
            states = subset_states(counts)
            lost = states[before] - states[before | 1 << letter]
            fails = np.array([counts[(masks >> f & 1) == 1, 0].sum() for f in range(full)])
            alone = counts[1 << np.arange(full), 0]
            without = [masks[(masks >> f & 1) == 0] for f in range(full)]
            shapley = np.array([(ways[m] * (states[m, 0] - states[m | 1 << f, 0])).sum() for f, m in enumerate(without)])
            columns = {
                "part": pa.array([part] * len(letter)),
                "filter_order": pa.array(np.repeat(names, full)),
                "step": pa.array(np.tile(np.arange(1, full + 1, dtype=np.int32), len(orders))),
                "kept": states[before | 1 << letter, 0],
                "removed": lost[:, 0],
                "redundant": fails[letter] - lost[:, 0],
                "unique_fails": alone[letter],
                "good_lost": lost[:, 1],
                "toxic_lost": lost[:, 2],
                "shapley": shapley[letter],
            }
            yield pa.RecordBatch.from_pydict(columns)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part (the source; null: empty), order of the five filters and step of that order.

    ``kept`` documents are left after the step and ``removed`` go in it;
    ``redundant`` ones fail its filter but went earlier, and ``unique_fails``
    fail no other. ``good_lost`` and ``toxic_lost`` are the removed documents
    that the labels mark. ``shapley`` is what its filter removes, summed over
    all orders. Of repeated rows with one id and text, one counts as the
    first. Labels without a document count nowhere. No documents give no rows.
    """
    cells = failure_cells(docs, labels).groupBy("part").agg(F.collect_list(F.struct("mask", *MEASURES)).alias("cells"))
    return cells.mapInArrow(_audit, _RESULT)


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of the five filters over all documents, by source."""
    return audit_filters(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
