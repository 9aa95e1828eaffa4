"""Connected groups of linked rows, within one task and across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvforge.llm.common import stored


def join_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the groups that links join. ``labels[i]`` is the smallest place in the group of place i."""
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(labels, higher := labels[labels]):
            labels = higher


def _fingerprint(links: DataFrame) -> tuple[int, int]:
    row = links.agg(F.count(F.lit(1)), F.coalesce(F.bit_xor(F.xxhash64("a", "b")), F.lit(0))).first()
    return row[0], row[1]


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: node, component.

    ``links`` has two columns of integer ids. In every round each id hands its
    larger neighbours to its smallest one and then its smaller neighbours too,
    so all of a group soon hang on its smallest id. Neighbours are never
    gathered in one place, only their minimum is. Each round is stored, so a
    lost executor costs no more than the round at hand. Ids without links are
    not in the result.
    """
    first, second = links.columns
    links = links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
    links = stored(links.filter("a > b").distinct(), "links")
    seen = _fingerprint(links)
    while seen[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.filter("a > b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        links = stored(smaller.filter("a > b").distinct(), "links")
        now = _fingerprint(links)
        if now == seen:
            break
        seen = now
    return links.select(F.explode(F.array("a", "b")).alias("node"), F.col("b").alias("component")).distinct()
