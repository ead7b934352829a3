"""Connected components of an undirected graph given as an edge DataFrame.

Two steps alternate until the edges stop changing: every vertex links its
larger neighbours, then its smaller ones, to the least vertex it knows.
Paths shorten quickly, so even a long chain needs few rounds, and in the end
each vertex is linked to the least vertex of its component alone.  Each
round is a grouped ``min``, which combines before the shuffle, and a join;
``checkpoint()`` cuts the lineage, so a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _state(links: DataFrame) -> tuple:
    """A fingerprint of a set of edges, which tells whether a round has changed it."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(
    vertices: DataFrame,
    edges: DataFrame,
    vertex: str = "id",
    src: str = "src",
    dst: str = "dst",
) -> DataFrame:
    """``(vertex, component)``: component is the least vertex id of its component.

    Vertices are compared in the column type's own order (binary order for
    strings).  ``edges`` may hold both or one direction of each link; null
    ends and links to itself say nothing.
    """
    a, b = F.col(src), F.col(dst)
    # Each edge leads from its greater vertex to its lesser one.
    links = edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint()
    before = None
    while (state := _state(links)) != before:
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        links = larger.checkpoint()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        smaller = links.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = smaller.unionByName(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
    known = vertices.select(F.col(vertex).alias("v")).where("v is not null").distinct()
    found = known.join(links, known["v"] == links["a"], "left")
    return found.select(F.col("v").alias(vertex), F.coalesce("b", "v").alias("component"))
