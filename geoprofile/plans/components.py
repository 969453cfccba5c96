"""Connected groups of a graph whose links shrink from round to round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoprofile.sources.storage import stored


def linked_groups(links: DataFrame) -> DataFrame:
    """The smallest id that links reach, for every id in links(src, dst): (id, component_id).

    In each round every node joins its first neighbour in a random order, and
    links inside a joined node disappear. Families with a common neighbour
    collapse at once, and chains lose a constant share of their nodes, so the
    number of rounds grows with the logarithm of the longest chain.
    """
    edges = links.select(F.xxhash64("src").alias("a"), F.xxhash64("dst").alias("b")).where("a != b")
    edges = stored(edges, "linked_groups")
    ids = links.select(F.col("src").alias("id")).union(links.select("dst")).distinct()
    members = stored(ids.select("id", F.xxhash64("id").alias("node")), "linked_groups")
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        joined = stored(both.groupBy("a").agg(F.min("b").alias("b"))
                        .select(F.col("a").alias("node"), F.least("a", "b").alias("joined")), "linked_groups")
        of = lambda end: joined.select(F.col("node").alias(end), F.col("joined").alias(f"new_{end}"))
        edges = stored(edges.join(of("a"), "a").join(of("b"), "b").where("new_a != new_b")
                       .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
                       .distinct(), "linked_groups")
        members = stored(members.join(joined, "node", "left")
                         .select("id", F.coalesce("joined", "node").alias("node")), "linked_groups")
    smallest = members.groupBy("node").agg(F.min("id").alias("component_id"))
    return members.join(smallest, "node").select("id", "component_id")
