"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import stored


def connected_components(links: DataFrame, job: str, named: bool = True) -> DataFrame:
    """(id, component): each linked node with the smallest node it can reach.

    ``links`` has the columns a and b, in any direction and any number. Each round maps
    every node to the node with the smallest hash among itself and its neighbours, and
    keeps the links between what they map to. Hashes are seeded anew each round, so about
    half of the nodes of any chain go in a round, whatever the order of its identifiers:
    rounds grow with the logarithm of the longest chain. Then the maps are followed back
    and every component gets its smallest node; unless ``named``, it keeps the node that
    the maps end in, which saves a pass. A hub's links are reduced within tasks
    before they move, and each round is written to the shared folder.
    """
    rounds: list[DataFrame] = []
    links = links.select("a", "b").where("a != b")
    while True:
        def ranked(node: str, seed: int = len(rounds)) -> Column:
            return F.struct(F.xxhash64(F.lit(seed), node).alias("hash"), F.col(node).alias("id"))

        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min(ranked("b")).alias("b"))
        step = stored(nearest.select(F.col("a").alias("id"), F.least(ranked("a"), "b")["id"].alias("component")), job)
        if step.isEmpty():
            break
        rounds.append(step)
        a, b = (step.select(F.col("id").alias(x), F.col("component").alias(f"{x}2")) for x in "ab")
        links = links.join(a, "a").join(b, "b").where("a2 != b2").select(F.col("a2").alias("a"), F.col("b2").alias("b"))
        links = stored(links.distinct(), job)
    if not rounds:
        return step
    found = rounds.pop()
    while rounds:
        last = found.select(F.col("id").alias("component"), F.col("component").alias("__last"))
        found = rounds.pop().join(last, "component", "left").select("id", F.coalesce("__last", "component").alias("component"))
    if not named:
        return found
    found = stored(found, job)
    smallest = found.groupBy("component").agg(F.min("id").alias("__smallest"))
    return found.join(smallest, "component").select("id", F.col("__smallest").alias("component"))
