"""Connected components of a graph that Spark holds as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.storage import discard, written


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: columns ``node``, ``root``.

    ``links`` has two columns of whole numbers.  Every round links the
    neighbours of each node to the smallest of them (first the larger ones, then
    the smaller ones), until every component is a star around its smallest
    node.  Links to itself and repeated links do no harm; without links the
    result is empty.
    """
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("root")
    )
    edges = written(edges.distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        larger = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        larger = larger.where("node != root").distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        joined = larger.join(least, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        last, edges = edges, written(joined.unionByName(least.withColumnRenamed("least", "root")).distinct(), "links")
        discard(last)
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == before:
            return edges
        before = now


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the components of linked items ``a[i]``, ``b[i]``.

    ``labels`` holds the smallest item of each item's component and is changed in place.
    """
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]
