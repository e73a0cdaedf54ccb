"""Connected components of links of known shapes."""

from __future__ import annotations

from pyspark.sql import functions as F

from geosnap.operators.components import connected_components


def test_a_long_chain_is_one_component(spark):
    """A chain along the ids, one against them, a star around its largest id, and a link of an id with itself."""
    chain = spark.range(3000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    against = spark.range(5000, 5300).select((F.col("id") + 1).alias("a"), F.col("id").alias("b"))
    star = spark.range(7000, 7100).select(F.col("id").alias("a"), F.lit(7100).alias("b"))
    alone = spark.range(9000, 9001).select(F.col("id").alias("a"), F.col("id").alias("b"))
    found = connected_components(chain.union(against).union(star).union(alone)).collect()
    expected = {i: start for start, end in [(0, 3000), (5000, 5300), (7000, 7100), (9000, 9000)] for i in range(start, end + 1)}
    assert len(found) == len(expected) and dict(map(tuple, found)) == expected


def test_no_links_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
