"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept. All but the last
return documents with the same columns; the last returns their places in
training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosnap.llm import minhash, packing, passages, quality, toxicity
from geosnap.llm.common import labelled_sample, table
from geosnap.session import run_dir

#: Documents at or above this toxicity, or below this quality, are rejected.
TOXIC_FROM, GOOD_FROM = 0.3, 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that the clause grammar scores as toxic."""
    labels = table(spark, sf_dir, "labels")
    sample = labelled_sample(docs, labels, "toxic", toxicity.ROWS_PER_CLASS, toxicity.TRAINING_ROWS)
    return docs.where(toxicity.toxicity_score(toxicity.fit_toxicity(sample), F.col("text")) < TOXIC_FROM)


def drop_bad_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that compress like bad text."""
    labels = table(spark, sf_dir, "labels")
    sample = labelled_sample(docs, labels, "quality", quality.ROWS_PER_CLASS, quality.TRAINING_ROWS)
    return docs.where(quality.quality_score(quality.fit_quality(sample), F.col("text")) >= GOOD_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    dropped = minhash.near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 20 words or more that an earlier document has; ``n_chars`` follows the text."""
    cut = passages.remove_repeated_passages(docs, carry=[c for c in docs.columns if c != "text"])
    changed = {"text": F.col("kept"), "n_chars": F.length("kept")}
    kinds = dict(docs.dtypes)
    return cut.select(*((changed[c].cast(kinds[c]) if c in changed else F.col(f"carried.`{c}`")).alias(c) for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_bad_text),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; every stage's result is a table in the shared folder."""
    docs = table(spark, sf_dir, "documents")
    folder = run_dir(spark, "corpus_pipeline")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
