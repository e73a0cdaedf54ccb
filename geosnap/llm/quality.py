"""Text quality by compression: is a document shorter under a dictionary of good text or of bad text?

Two zstandard dictionaries are built from labelled good and bad documents. A
document is compressed block by block under each; the difference of the two
sizes, taken relative to the document's length and to its compressed size,
says which kind of text it resembles. A logistic regression on labelled
documents that were not used for the dictionaries turns it into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geosnap.llm.common import fit_logistic, labelled_sample, logistic, table

BLOCK_BYTES = 1024
DICTIONARY_BYTES = 112 << 10
LEVEL = 3
#: Labelled documents of each class used to fit: half for the dictionaries, half for the calibration.
ROWS_PER_CLASS = 3000
#: Blocks of one document that may enter a dictionary, taken evenly over its whole length.
BLOCKS_PER_TEXT = 4


def _blocks(text: bytes) -> list[bytes]:
    return [text[i : i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)]


@dataclass
class QualityModel:
    """Dictionaries of good and bad text, and the weights that turn sizes into a probability.

    Without labelled text of both kinds there are no dictionaries, and every
    document scores ``prior``.
    """

    good: bytes = b""
    bad: bytes = b""
    weights: np.ndarray | None = None
    prior: float = 0.5
    _compressors: list = field(default_factory=list, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_compressors": []}

    def features(self, texts: list[bytes]) -> np.ndarray:
        """Size differences and ratios of each whole text under the two dictionaries."""
        if not self._compressors:
            for raw in (self.good, self.bad):
                dictionary = zstandard.ZstdCompressionDict(raw)
                dictionary.precompute_compress(LEVEL)
                self._compressors.append(
                    zstandard.ZstdCompressor(
                        level=LEVEL, dict_data=dictionary, write_content_size=False, write_dict_id=False
                    )
                )
        sizes = np.array(
            [[sum(len(c.compress(b)) - 6 for b in _blocks(t)) for c in self._compressors] for t in texts], float
        ).reshape(-1, 2)
        good, bad = sizes.T
        length = np.array([len(t) for t in texts], float)
        ratio = np.log((good + bad + 32) / (2 * length + 64))
        difference = (bad - good) / (good + bad + 64)
        return np.column_stack([difference, (bad - good) / (length + 64), ratio, ratio**2, difference * ratio])

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability that each text is of good quality."""
        if self.weights is None or not texts:
            return np.full(len(texts), self.prior)
        return logistic(self.features(texts), self.weights)


def fit_quality(sample: DataFrame) -> QualityModel:
    """Fit on a bounded frame (doc_id, text, label); label 1 is good text."""
    half = F.pmod(F.xxhash64(F.lit("dictionary"), "doc_id"), F.lit(2)) == 0
    step = F.greatest(F.lit(1), F.ceil(F.octet_length("text") / (BLOCK_BYTES * BLOCKS_PER_TEXT))).cast("int")
    raw = F.encode("text", "utf-8")
    block = F.transform(
        F.sequence(F.lit(0), F.lit(BLOCKS_PER_TEXT - 1)), lambda i: F.substring(raw, i * step * BLOCK_BYTES + 1, F.lit(BLOCK_BYTES))
    )
    rows = sample.where(half & (F.octet_length("text") > 0)).select("doc_id", "label", block.alias("blocks")).collect()
    rows.sort(key=lambda r: r.doc_id)
    blocks = {value: [bytes(b) for r in rows if r.label == value for b in r.blocks if len(b) > 8] for value in (0, 1)}
    counts = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    model = QualityModel(prior=(counts.get(1, 0) + 1) / (sum(counts.values()) + 2))
    if not all(blocks.values()):
        return model
    try:
        model.bad, model.good = (
            zstandard.train_dictionary(DICTIONARY_BYTES, blocks[value]).as_bytes() for value in (0, 1)
        )
    except zstandard.ZstdError:  # too little text to find repeated parts in: use the text itself
        model.bad, model.good = (b"".join(blocks[value])[-DICTIONARY_BYTES:] for value in (0, 1))

    @F.udf("array<double>", useArrow=False)
    def measured(text: str | None) -> list[float]:
        return model.features([(text or "").encode()])[0].tolist()

    sized = sample.select("doc_id", "label", half.alias("seen"), measured("text").alias("x")).collect()
    sized.sort(key=lambda r: r.doc_id)
    held = [r for r in sized if not r.seen]
    if len({r.label for r in held}) < 2:  # a handful of labels: calibrate on all of them
        held = sized
    model.weights = fit_logistic(np.array([r.x for r in held]), np.array([r.label for r in held], float))
    return model


def quality_score(model: QualityModel, text: Column | str) -> Column:
    """Score of a text column, 0 to 1; null and empty texts are scored as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score([(t or "").encode() for t in texts.to_pylist()]))

    return score(text)


def with_quality(docs: DataFrame, labels: DataFrame, train: str, rows_per_class: int = ROWS_PER_CLASS) -> DataFrame:
    """Add ``score`` (probability of good text) to every document.

    ``labels`` has (doc_id, quality); only rows that the SQL condition
    ``train`` admits are learned from, at most ``rows_per_class`` of each kind.
    All columns of ``docs`` stay; a column named ``score`` is replaced. Other
    columns than the text never enter the score.
    """
    model = fit_quality(labelled_sample(docs, labels, "quality", rows_per_class, train))
    return docs.withColumn("score", quality_score(model, F.col("text")))


TRAINING_ROWS = "pmod(crc32(cast(doc_id as string)), 5) != 0"


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for quality; a fifth of the labels is held out for evaluation."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = with_quality(docs, table(spark, tables_dir, "labels"), TRAINING_ROWS)
    return scored.select(
        "doc_id",
        (~F.expr(TRAINING_ROWS)).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )
