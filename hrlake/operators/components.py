"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrlake.operators.joins import by_shuffle


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) except the roots; a root is its component's smallest node.

    Alternates two steps until nothing changes: each node links its larger neighbours to its smallest one, then its
    smaller neighbours. Links never multiply, and each round is written to the checkpoint folder.
    """
    links = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node != root").distinct().checkpoint()
    mark = F.struct(F.count("*"), F.bit_xor(F.xxhash64("node", "root")))
    before, now = None, links.agg(mark).first()[0]
    while before != now:
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        larger = both.where("root > node").join(by_shuffle(least), "node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(by_shuffle(least), "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        links = smaller.unionByName(least.withColumnRenamed("least", "root")).distinct().checkpoint()
        before, now = now, links.agg(mark).first()[0]
    return links
