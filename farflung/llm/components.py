"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    posexplode,
    when,
)

from farflung.llm.joins import join_summary
from farflung.sources.sinks import write_table
from farflung.workspace import materialize, scratch_folder


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each id in an edge list (``id``, ``parent``) to the smallest id in its component.

    Edges are undirected and may be duplicated. The smallest id of a component has no output row.
    The iteration count is logarithmic in the longest path, and no step collects adjacency lists.
    """
    edges = raw_edges.filter(col("id") != col("parent")).select(
        greatest("id", "parent").alias("id"), least("id", "parent").alias("parent")
    )
    # Unlike checkpointing, writing a table also resets size estimates, which each join multiplies.
    with scratch_folder(raw_edges.sparkSession, "components") as scratch_dir:
        for iteration in count():
            edges = write_table(edges, f"{scratch_dir}/{iteration}")
            if _is_star_forest(edges):
                return materialize(edges)
            edges = _small_star(materialize(_large_star(edges)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one parent and no children."""
    endpoints = edges.select(
        posexplode(array("parent", "id")).alias("is_child", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return nodes.filter("is_child = 1 AND n > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    as_parent = edges.select("parent", col("parent").alias("lowest"))
    as_child = edges.select(col("id").alias("parent"), col("parent").alias("lowest"))
    nodes = as_parent.unionByName(as_child).groupBy("parent")
    min_parents = nodes.agg(
        F.min("lowest").alias("lowest"), F.count("*").alias("n_rows")
    )
    joined = join_summary(
        edges, min_parents, "parent", "lowest < parent AND n_rows > 1", "left"
    )
    return joined.select("id", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its smallest parent."""
    min_parents = edges.groupBy("id").agg(
        F.min("parent").alias("lowest"), F.count("*").alias("n_rows")
    )
    joined = join_summary(edges, min_parents, "id", "n_rows > 1", "left")
    child = when(col("parent") > col("lowest"), col("parent")).otherwise(col("id"))
    return (
        joined.select(child, coalesce("lowest", "parent"))
        .toDF("id", "parent")
        .distinct()
    )
