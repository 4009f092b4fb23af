"""Connected components in few rounds, also on long chains.

Two steps alternate.  In the large-star step every node hands its larger
neighbours over to the least node it knows; in the small-star step it does so
with the smaller ones.  Both keep the components and shorten paths, so the
number of rounds grows with the logarithm of a chain's length.  Rounds go on
until no edge changes: then every node hangs directly on the least of its
component.

The least neighbour is an aggregation that combines map-side, so a node with a
huge number of neighbours never gathers them in one task, and no pairs of nodes
are formed.  Each round ends in a reliable checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybatch.session import reliable_checkpoint


def _towards_least(edges: DataFrame) -> DataFrame:
    """Both directions of every edge with the least node around its first end."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    return both.join(least, "u")


def component_edges(edges: DataFrame) -> DataFrame:
    """Stars ``(u, v)``: each node ``u`` of the undirected graph and the least node ``v`` of its component.

    ``edges`` has columns ``u`` and ``v`` of one type without NULLs.  The least
    node of a component has no row of its own.
    """
    stars = reliable_checkpoint(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    while True:
        large = _towards_least(stars).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        down = large.groupBy("u").agg(F.min("v").alias("least"))
        lower = large.join(down, "u")
        small = lower.select(F.col("v").alias("u"), F.col("least").alias("v")).unionByName(
            down.select("u", F.col("least").alias("v"))
        )
        after = reliable_checkpoint(small.where("u <> v").distinct())
        same = after.count() == stars.count() and after.join(stars, ["u", "v"], "left_anti").limit(1).count() == 0
        stars = after
        if same:
            return stars


def connected_components(entities: DataFrame, links: DataFrame, entity: str, value: str) -> DataFrame:
    """Component of every entity: ``(entity, component)`` where ``component`` is
    the least entity id linked to it directly or through others.

    ``entities`` holds one row per entity id in column ``entity``; ``links``
    holds ``(entity, value)`` pairs, NULL values already removed.  Entities that
    share a value hang on the least of them, so a value makes no pairs.
    """
    pairs = links.select(F.col(entity).alias("u"), F.col(value).alias("shared"))
    least = pairs.groupBy("shared").agg(F.min("u").alias("v"))
    stars = component_edges(pairs.join(least, "shared").select("u", "v"))
    known = stars.select(F.col("u").alias(entity), F.col("v").alias("component"))
    return entities.select(entity).distinct().join(known, entity, "left").select(
        entity, F.coalesce("component", entity).alias("component")
    )
