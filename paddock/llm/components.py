"""Connected components of a link table, without collecting it anywhere.

Alternates the large-star and small-star steps: each node's larger (then
smaller) neighbours are re-linked to its least neighbour, until every
component is one star around its least node.  Each step is an aggregation
with map-side minima and a join, so a node of very high degree is split like
any other skewed key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.storage import store


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    return (both.join(least, "a").filter("b > a")
            .select(F.col("b").alias("a"), F.least("m", "a").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """``links`` point from the larger node ``a`` to the smaller ``b``."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node but the least of each component.

    ``links`` has two columns of one orderable type; nulls and self-links are
    ignored.  ``component`` is the least node reachable.
    """
    a, b = (F.col(name) for name in links.columns)
    links = links.filter(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    links = store(links.distinct(), "links")
    before = None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")),
                        F.bit_xor(F.xxhash64("b", "a"))).first()
        if now == before or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
        links = store(_small_star(_large_star(links)), "links")
