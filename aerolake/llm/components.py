"""Connected components of a distributed set of links.

Large-star and small-star steps alternate (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014). Each replaces links by links to
smaller ids until every id links to the smallest id of its component. The
minimum over a node's links is a combined aggregate, so a node with very many
links never has to be gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.plans.materialize import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` of every id that the links ``(a, b)`` touch.

    ``component`` is the smallest id that can be reached, itself included.
    Links to itself and links with a null end say nothing and are ignored.
    """
    ends = F.struct(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
    links = materialize(links.where("a != b").select(ends.alias("e")).select("e.*").distinct())
    state = _fingerprint(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        smallest = both.groupBy("hi").agg(F.min("lo").alias("m")).select("hi", F.least("hi", "m").alias("m"))
        large = (both.where("lo > hi").join(smallest, "hi")
                 .select(F.col("lo").alias("hi"), F.col("m").alias("lo")).distinct())
        smallest = large.groupBy("hi").agg(F.min("lo").alias("m"))
        links = materialize(
            large.join(smallest, "hi").where("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
            .unionByName(smallest.select("hi", F.col("m").alias("lo"))).distinct())
        before, state = state, _fingerprint(links)
        if state == before:
            break
    return links.select(F.col("hi").alias("id"), F.col("lo").alias("component")).unionByName(
        links.select(F.col("lo").alias("id"), F.col("lo").alias("component")).distinct())


def _fingerprint(links: DataFrame) -> tuple[int, int | None]:
    """Number of links and an order-free checksum, to see whether a step changed any."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first())
