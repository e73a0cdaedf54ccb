"""Exact top-k search by inner product, term at a time.

Every vector is a sparse row of (dimension, integer weight) terms. The searched
rows of a block are turned into postings: for each dimension, the rows that
hold it and their weights. A query then walks its own terms and scatters
``query weight x posting weight`` into a dense array with one score per
searched row; a partition selection keeps the k best of the block. The blocks'
best lists are merged by a ranked window.

Queries and searched rows are both dealt out in blocks, so a task holds one
block of either, whatever the size of the table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geosnap.llm.common import table

#: Rows of a block of queries and of a block of searched vectors.
QUERY_BLOCK = 1024
SEARCH_BLOCK = 16384
_RESULT = "query_id long, vec_id long, score long"


def integer_terms(vectors: DataFrame, id_col: str, vector_col: str, scale: int = 1024) -> DataFrame:
    """(vec_id, terms): each component x as floor(scale * x), in double precision.

    Rows without an id, and rows whose vector is null, or holds a null, non-finite or (scaled) over
    2**53 large component, are left out: they have no exact integer form.
    """
    x = F.transform(F.col(vector_col), lambda v: F.floor(v.cast("double") * scale).cast("long"))
    exact = F.forall(
        F.col(vector_col), lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double") * scale) < float(2**53))
    )
    return vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & exact).select(F.col(id_col).alias("vec_id"), x.alias("terms"))


def _rows(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, dimension and weight of every non-zero term of a list column."""
    lists = column.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    weights = lists.flatten().to_numpy()
    rows = np.repeat(np.arange(len(lists)), sizes)
    dimensions = np.arange(len(weights)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    kept = weights != 0
    return rows[kept], dimensions[kept], weights[kept]


def _search(k: int):
    def search(queries: pa.Table, block: pa.Table) -> pa.Table:
        ids = block["vec_id"].to_numpy()
        rows, dimensions, weights = _rows(block["terms"])
        order = np.argsort(dimensions, kind="stable")
        rows, weights = rows[order], weights[order]
        first = np.searchsorted(dimensions[order], np.arange((dimensions.max() if len(dimensions) else 0) + 2))
        query_ids = queries["vec_id"].to_numpy()
        query_rows, query_dimensions, query_weights = _rows(queries["terms"])
        bounds = np.searchsorted(query_rows, np.arange(len(query_ids) + 1))
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for i, query in enumerate(query_ids):
            scores = np.zeros(len(ids), np.int64)
            for at in range(bounds[i], bounds[i + 1]):
                d = query_dimensions[at]
                if d + 1 < len(first):
                    postings = slice(first[d], first[d + 1])
                    scores[rows[postings]] += query_weights[at] * weights[postings]
            others = np.flatnonzero(ids != query)
            if len(others) > k:  # everything that reaches the k-th best score; ties are settled by id
                cut = np.partition(scores[others], len(others) - k)[len(others) - k]
                others = others[scores[others] >= cut]
            best = others[np.lexsort((ids[others], -scores[others]))[:k]]
            found.append((np.full(len(best), query), ids[best], scores[best]))
        columns = [np.concatenate([np.zeros(0, np.int64), *parts]) for parts in zip(*found)] or [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return search


def top_k(terms: DataFrame, is_query: str, k: int = 10) -> DataFrame:
    """The ``k`` other rows of highest integer inner product for each query row.

    ``terms`` is (vec_id, terms); the SQL condition ``is_query`` picks the
    queries, and every row is searched. Ties go to the smaller vec_id; ranks
    start at 1. A table with fewer than k other rows returns them all.
    """
    terms = terms.select("vec_id", "terms")
    queries = terms.where(is_query)
    sizes = terms.agg(F.count("*"), F.count_if(F.expr(is_query))).first()
    search_blocks, query_blocks = -(-sizes[0] // SEARCH_BLOCK) or 1, -(-sizes[1] // QUERY_BLOCK) or 1

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Put each row into one block of its own kind and beside every block of the other kind."""
        block = F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).alias(own)
        return rows.select("*", block, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other))

    keys = ["query_block", "search_block"]
    left = dealt(queries, "query_block", query_blocks, "search_block", search_blocks)
    right = dealt(terms, "search_block", search_blocks, "query_block", query_blocks)
    found = (
        left.withColumns({key: F.col(key).cast("long") for key in keys})
        .groupBy(*keys)
        .cogroup(right.withColumns({key: F.col(key).cast("long") for key in keys}).groupBy(*keys))
        .applyInArrow(_search(k), _RESULT)
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth embedding, by exact integer inner product."""
    terms = integer_terms(table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    return top_k(terms, "vec_id % 100 = 0").select("query_id", "rank", "vec_id", "score")
