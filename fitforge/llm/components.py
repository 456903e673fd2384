"""Connected components of a link table, with every step a Spark join or aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# So many rows of a link table are one task's work.
ROWS_A_TASK = 100_000


def packed(rows: DataFrame, count: int) -> DataFrame:
    """``rows``, about ``count`` of them, in no more partitions than they need.

    Every task of a shuffle writes files, however few rows it has. Over many joins of small tables
    those files and tasks would cost more than the rows.
    """
    return rows.coalesce(1 + count // ROWS_A_TASK)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Alternates two steps until nothing changes: every node points its larger neighbours at its
    smallest neighbour, then its smaller ones. The links turn into stars around the smallest node
    in a number of rounds that grows with the logarithm of the longest chain. A node's smallest
    neighbour is found by an aggregation that Spark combines in each task, so a node with very many
    links needs no special treatment. Each round is checkpointed, which also cuts the lineage, and has
    tasks in proportion to the links.

    Links with a null end or between a node and itself are ignored; repeated links count once. An
    empty table gives an empty result.
    """
    edges = _undirected(links.select(F.col("a").alias("u"), F.col("b").alias("v"))).checkpoint()
    before = _fingerprint(edges)
    while before[0]:
        nearer = packed(_large_star(packed(edges, before[0])), before[0])
        edges = packed(_undirected(_small_star(nearer)), before[0]).checkpoint()
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    members = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return packed(members.unionByName(roots), before[0])


def _undirected(edges: DataFrame) -> DataFrame:
    """Each link once, with u the larger node."""
    return (
        edges.where("u <> v")
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
    )


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.select(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    smallest = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(smallest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(smallest.select("u", F.col("m").alias("v")))
