"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Every edge points from a node to a smaller one. Both steps only redirect edges, so the edge count
never grows, and a chain of n nodes takes about log n iterations. Each node's minimum neighbour is
computed with partial aggregation and joined back, so a high-degree node's edges never have to be
collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.frames import aggregate_for_join
from tickloom.storage import TemporaryFolder, SharedPath, write_and_read


def connected_components(input_edges_df: DataFrame, scratch: SharedPath) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest reachable node. These root nodes are omitted.

    ``input_edges_df`` has two columns of the same sortable type. Self-loops, duplicate edges and edges with
    a null endpoint are ignored. Each iteration is materialized under ``scratch``, which must outlive the result.
    """
    src, dst = F.col("one"), F.col("other")
    edges_df = (
        input_edges_df.toDF("one", "other")
        .filter(src != dst)
        .select(F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent"))
    )
    folder = TemporaryFolder(scratch, "links")
    edges_df = write_and_read(edges_df.distinct(), str(folder))
    while not _is_star_forest(edges_df):
        previous_folder = folder
        folder = TemporaryFolder(scratch, "links")
        edges_df = write_and_read(
            _small_star(_large_star(edges_df)).distinct(), str(folder)
        )
        previous_folder.remove()
    return edges_df.withColumnRenamed("parent", "component")


def _find_min_parents(edges_df: DataFrame) -> DataFrame:
    return aggregate_for_join(edges_df, "node", F.min("parent").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    grandparents_df = _find_min_parents(edges_df).withColumnRenamed("node", "parent")
    return edges_df.join(grandparents_df, "parent", "left").select(
        "node", F.coalesce("least", "parent").alias("parent")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum parent, and connect its other parents to that minimum."""
    node = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return edges_df.join(_find_min_parents(edges_df), "node").select(
        node.alias("node"), F.col("least").alias("parent")
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check for convergence: every node that has a parent appears in exactly one edge."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("links")
    )
    return (
        degrees_df.filter((F.col("is_child") == 1) & (F.col("links") > 1)).count() == 0
    )
