"""Steps shared by the corpus operators: tables, bounded labelled samples, calibration."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosnap.session import shared_dir, ship_package

#: Texts are handled in slices of about this many bytes, which bounds the hashing arrays of a Python worker.
SLICE_BYTES = 2 << 20


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables; makes this package importable on executors."""
    shared_dir(spark)
    ship_package(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def slices(batches: Iterable[pa.RecordBatch], column: int = 0) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the texts of a slice stay near ``SLICE_BYTES`` (one longer text is a slice of its own)."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes.astype(np.int64)) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows] if batch.num_rows else []
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows_per_class: int, train: str) -> DataFrame:
    """Up to ``rows_per_class`` whole documents of each label, as (doc_id, text, label), cut from lineage.

    The rows are those with the smallest hash of their id among the labels that
    the SQL condition ``train`` admits, so any partitioning gives the same sample.
    Only their ids are broadcast.
    """
    known = labels.where(train).select("doc_id", F.col(label).cast("int").alias("label"))
    picks = [
        known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class)
        for value in (0, 1)
    ]
    chosen = F.broadcast(picks[0].unionByName(picks[1]))
    return docs.select("doc_id", "text").join(chosen, "doc_id").checkpoint()


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3, steps: int = 60) -> np.ndarray:
    """Weights (intercept last, in units of x) of a logistic regression, by damped Newton steps."""
    mean, scale = x.mean(0), x.std(0) + 1e-9
    z = np.column_stack([(x - mean) / scale, np.ones(len(x))])
    w = np.zeros(z.shape[1])
    penalty = np.full(len(w), ridge * len(x))
    penalty[-1] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        gradient = z.T @ (p - y) + penalty * w
        hessian = (z * (p * (1 - p) + 1e-6)[:, None]).T @ z + np.diag(penalty)
        step = np.linalg.solve(hessian, gradient)
        w -= step * min(1.0, 4.0 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return np.append(w[:-1] / scale, w[-1] - (w[:-1] * mean / scale).sum())


def logistic(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each row of features."""
    return 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))
