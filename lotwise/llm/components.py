"""Connected components of a link table, by alternating star contractions.

Each round hangs every node on the smallest neighbour it knows, first for
larger and then for smaller neighbours, until only stars are left.  Both steps
are a combined minimum per node and an equi-join, so a node with very many
links is pre-aggregated before the shuffle and its join partition can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.scratch import Scratch


def _star(links: DataFrame) -> DataFrame:
    """One round over links (hi, lo) with hi > lo."""
    both = links.union(links.select("lo", "hi")).toDF("u", "v")
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    large = (both.where("v > u").join(least, "u")
             .select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct())
    lowest = large.groupBy("hi").agg(F.min("lo").alias("m"))
    small = large.join(lowest, "hi").where("lo > m").select(F.col("lo").alias("hi"),
                                                            F.col("m").alias("lo"))
    return small.union(lowest).distinct()


def connected_components(edges: DataFrame, scratch: Scratch, name: str = "components") -> DataFrame:
    """(node, component) for every node of ``edges``, whose first two columns are its ends.

    The component is the smallest node reachable.  Self-links and nulls add nothing;
    an empty table gives an empty result.
    """
    a, b = (F.col(f"`{c}`").cast("long") for c in edges.columns[:2])
    links = edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"),
                         (a != b).alias("apart")).where("apart").drop("apart").distinct()
    seen, turn = None, 0
    links = scratch.write(links, f"{name}-0")
    while True:
        turn += 1
        links = scratch.write(_star(links), f"{name}-{turn}")
        scratch.drop(f"{name}-{turn - 1}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == seen or not now[0]:
            break
        seen = now
    roots = links.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return links.toDF("node", "component").union(roots)
