"""Compute connected components without collecting the graph to the driver."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    isnotnull,
)

from colsieve.operators.skew import with_group_totals


def connected_components(
    edges_df: DataFrame, stage: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Reduce `(node, root)` edges with `root < node` to one such row per non-root node.

    In the result, `root` is the smallest node in the component. Each iteration redirects edges to
    their root's smallest root (pointer jumping) and merges the roots of each node, which halves
    long chains. Node ids should be hashes: random ordering keeps any one node from accumulating
    many roots. `stage` writes each iteration's edges to shared storage to truncate the lineage.
    """
    while not _has_converged(edges_df):
        children_df = edges_df.select(col("root").alias("via"), "node")
        parents_df = edges_df.select(
            col("node").alias("via"), col("root").alias("onward")
        )
        combined_df = children_df.unionByName(parents_df, allowMissingColumns=True)
        ancestors_df = with_group_totals(
            combined_df, ["via"], {"far": F.min("onward")}, col("node")
        )
        roots = ancestors_df.filter(isnotnull("node")).groupBy("node")
        roots = roots.agg(collect_set(coalesce("far", "via")).alias("roots"))
        merged_df = roots.select(
            explode(array_append("roots", col("node"))).alias("node"),
            array_min("roots").alias("root"),
        )
        edges_df = stage(merged_df.filter(col("node") != col("root")))
    return edges_df.distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root points to another node."""
    nodes_df = edges_df.unionByName(edges_df.select(col("root").alias("node"), "root"))
    status_df = nodes_df.groupBy("node").agg(
        (F.min("root") != F.max("root")).alias("undecided")
    )
    return status_df.filter("undecided").count() == 0
