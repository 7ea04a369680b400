"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.llm.scratch import Scratch


def _follow(nodes: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """Replace ``column`` by its parent where it has one."""
    step = parent.select(F.col("node").alias("_node"), F.col("parent").alias("_parent"))
    joined = nodes.join(step, F.col(column) == F.col("_node"), "left")
    return joined.withColumn(column, F.coalesce("_parent", column)).drop("_node", "_parent")


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` has two id columns ``a`` and ``b``. Returns (node, component) for every id that
    occurs, where component is the smallest id reachable. Self-links and repeated links do no
    harm; no links give an empty result.

    Each round hooks every node to its smallest neighbour, shortens the chains this makes until
    each node points at the end of its chain, and goes on with the links between those ends.
    Links shrink from round to round, so the work is close to that of the first one.
    """
    store = Scratch(links)
    edges = store.save(links.where("a <> b").select("a", "b").distinct(), "links")
    labels = None
    while labels is None or not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        parent = store.save(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select("node", F.least("node", "low").alias("parent")), "parents")
        while True:
            before = parent.select("node", "parent", F.col("parent").alias("before"))
            shorter = store.save(_follow(before, parent, "parent"), "parents")
            store.drop(parent)
            parent = shorter
            if parent.where("before <> parent").isEmpty():
                break
        after = _follow(_follow(edges, parent, "a"), parent, "b").where("a <> b").distinct()
        following = store.save(after, "links")
        found = parent.select("node", F.col("parent").alias("component")) if labels is None else _follow(labels, parent, "component")
        renewed = store.save(found, "components")
        store.drop(edges, parent, *([labels] if labels is not None else []))
        edges, labels = following, renewed
    store.drop(edges)
    return labels
