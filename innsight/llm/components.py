"""Connected components of a graph of links, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.session import run_folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new table in the shared folder and read back: computed once, and
    still there when an executor is lost."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def connected_components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (a, b: whole numbers) one member of its component, the same for all: (node, root).

    In each round every node joins the neighbour, or itself, that comes first in an order
    drawn anew from hashes, and links are redrawn between the nodes that were joined. This
    removes a share of the nodes of every component whatever its shape, so rounds grow with
    the logarithm of its size. Links of a node to itself and repeated ones do no harm.
    """
    edges = saved(links.select("a", "b"), "links")
    both = edges.select("a").union(edges.select("b"))
    roots = both.distinct().select(F.col("a").alias("node"), F.col("a").alias("root"))
    turn = 0
    while not edges.isEmpty():
        first = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("order"), F.col(c).alias("node"))
        ways = edges.union(edges.select("b", "a"))
        joined = ways.groupBy("a").agg(F.min(first("b")).alias("near")).select(
            F.col("a").alias("old"), F.least("near", first("a"))["node"].alias("new"))
        joined = saved(joined, "joined")
        for end in ("a", "b"):
            edges = edges.join(joined, edges[end] == joined.old).drop(end, "old").withColumnRenamed("new", end)
        edges = saved(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                      .distinct(), "links")
        roots = saved(roots.join(joined, roots.root == joined.old, "left")
                      .select("node", F.coalesce("new", "root").alias("root")), "roots")
        turn += 1
    return roots
