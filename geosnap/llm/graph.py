"""Links between similar rows: comparing groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_blocks(rows: DataFrame, group: str, weight: str, most: int, bin_weight: int) -> DataFrame:
    """Deal the rows of each ``group`` out so that every two of a group meet in some task of bounded size.

    A group whose ``weight`` adds up to ``most`` or less is one block.
    A larger one is cut by a hash of ``id`` into n blocks, and each row goes
    beside every other block: the tasks see the blocks in pairs. Returns the
    rows with ``cell`` (a group, or two blocks of one; rows are only to be
    compared within a cell), ``block``, ``pair`` (the two blocks' numbers) and
    ``blocks`` (n), and ``bin``: which cells share a task. The bins are as many
    as the weight of all copies needs at ``bin_weight`` each.
    """
    sizes = rows.groupBy(group).agg(F.sum(weight).alias("_weight"), F.count("*").alias("_rows")).where("_rows > 1")
    blocks = F.when(F.col("_weight") <= most, 1).otherwise(F.ceil(2 * F.col("_weight") / most)).cast("int")
    sizes = sizes.select(group, "_weight", blocks.alias("blocks")).checkpoint()
    total = sizes.agg(F.sum(F.col("_weight") * F.greatest(F.lit(1), F.col("blocks") - 1))).first()[0] or 0
    sizes = sizes.drop("_weight")
    dealt = rows.join(sizes, group).withColumn("block", F.pmod(F.xxhash64(F.lit("block"), "id"), "blocks").cast("int"))
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("block"))
    )
    dealt = dealt.withColumn("_other", F.explode(others))
    pair = F.struct(F.least("block", "_other").alias("low"), F.greatest("block", "_other").alias("high"))
    dealt = dealt.withColumn("pair", pair).withColumn("cell", F.xxhash64(group, "pair"))
    return dealt.withColumn("bin", F.pmod("cell", F.lit(int(total // bin_weight) + 1))).drop("_other")


def cells(bin_rows: pa.Table) -> Iterator[tuple[np.ndarray, pa.Table]]:
    """The ids and rows of each cell of a bin that has two rows or more, ordered by id."""
    bin_rows = bin_rows.sort_by([("cell", "ascending"), ("id", "ascending")]).combine_chunks()
    key = bin_rows["cell"].to_numpy()
    cuts = [0, *(np.flatnonzero(np.diff(key)) + 1), len(key)]
    for start, end in zip(cuts, cuts[1:]):
        if end - start > 1:
            part = bin_rows.slice(start, end - start)
            yield part["id"].to_numpy(), part


def first_of_component(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of n rows the first row it can reach, where ``linked(i, others)`` marks the others that row i links to."""
    first = np.arange(n)
    rest = np.arange(n)
    while len(rest):
        seed, rest = rest[0], rest[1:]
        queue = [seed]
        while queue and len(rest):
            hit = linked(queue.pop(), rest)
            first[rest[hit]] = seed
            queue += rest[hit].tolist()
            rest = rest[~hit]
    return first
