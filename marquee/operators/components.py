"""Connected components of an id - key graph, by contraction.

Two ids are linked when they share a key. Every key first links its ids to the
smallest of them, which leaves ids that share no key out of all further work.
Then each id is replaced by the first, in the order of a hash, of itself and the ids it is
linked to. That keeps linked ids linked and merges a constant share of
them, so the links shrink from round to round until none is left, and all rounds together
move about as much as the first. Going back over the rounds gives every id the
one its component ended in. The steps are hash aggregations combined
map-side, so an id or key with very many links costs one partial row per
task. Each round's results are saved to keep the plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.tables import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id of ``edges`` (id, key); the component is
    the smallest id reachable through shared keys. Rows with a null id or key
    link nothing and are left out."""
    edges = saved(edges.select("id", "key").dropna(), "component-edges")
    shared = edges.groupBy("key").agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b < last")
    links = saved(edges.join(shared, "key").where("id <> b").select(F.col("id").alias("a"), "b").distinct(), "links")
    rounds = []
    while not links.isEmpty():
        either = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = F.least(F.min(F.struct(F.xxhash64("b"), F.col("b").alias("id"))),
                        F.struct(F.xxhash64("a"), F.col("a").alias("id")))
        rounds.append(saved(either.groupBy("a").agg(first.alias("first")).select(F.col("a").alias("id"), "first.id")
                            .toDF("id", "root"), "roots"))
        a, b = rounds[-1].toDF("a", "root_a"), rounds[-1].toDF("b", "root_b")
        links = saved(links.join(a, "a").join(b, "b").where("root_a <> root_b")
                      .select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b"))
                      .distinct(), "links")
    ids = edges.select("id").distinct()
    if not rounds:
        return ids.withColumn("component", F.col("id"))
    ends = rounds.pop()
    while rounds:
        ends = saved(rounds.pop().join(ends.toDF("root", "end"), "root", "left")
                     .select("id", F.coalesce("end", "root").alias("root")), "roots")
    smallest = ends.groupBy("root").agg(F.min("id").alias("component"))
    return (ids.join(ends.join(smallest, "root").select("id", "component"), "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))
