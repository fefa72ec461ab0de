"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxrecon.llm.frames import stored


def _hook(edges: DataFrame) -> DataFrame:
    """Tie each node's neighbours to the smallest of them: first the larger ones, then the smaller."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    up = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    least = up.groupBy("a").agg(F.min("b").alias("m"))
    down = up.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return down.unionByName(least.withColumnRenamed("m", "b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(id, component) of every node of ``edges`` (columns a and b), named after its smallest node.

    Alternates two steps that pull nodes towards the smallest neighbour until nothing changes,
    which takes few rounds even for long chains. No node's neighbours are gathered in one place,
    each round is written to shared storage, and the driver sees one checksum a round. Edges with
    a null end and from a node to itself are ignored.
    """
    now = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen = None
    while True:
        now = stored(now, "components")
        mark = now.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == seen or not mark[0]:
            break
        seen = mark
        now = _hook(now)
    members = now.select(F.col("a").alias("id"), F.col("b").alias("component"))
    roots = now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return members.unionByName(roots)


def tops(parents: DataFrame) -> DataFrame:
    """(id, component) of every node with a parent, named after the top of its tree.

    ``parents`` holds each node (b) once, with a smaller parent (a). Every round joins a node to the
    parent of its parent, so the way to the top halves each time.
    """
    now = stored(parents.select(F.col("b").alias("id"), F.col("a").alias("component")), "tops")
    while True:
        above = now.select(F.col("id").alias("component"), F.col("component").alias("above"))
        now = stored(
            now.join(above, "component", "left").select(
                "id", F.coalesce("above", "component").alias("component"), F.col("above").isNotNull().alias("moved")
            ), "tops",
        )
        if now.where("moved").isEmpty():
            return now.drop("moved")
        now = now.drop("moved")
