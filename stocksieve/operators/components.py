"""Connected components of an edge table."""

from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocksieve.functions.measures import explode_records
from stocksieve.operators.joins import join_skewed_lookup
from stocksieve.operators.kernels import local_roots
from stocksieve.session import materialize


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge of a two-column table in both directions, as (node, neighbour)."""
    src, dst = map(F.col, edges.columns)
    return edges.select(
        explode_records(
            [{"node": src, "neighbour": dst}, {"node": dst, "neighbour": src}]
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node in the two-column ``edges`` table.

    Each component is labelled with one of its node ids. In each iteration, every partition
    contracts its local edges. When a node gets different roots in different partitions, those
    roots are connected in the next, smaller graph. Roots are chosen in a new random order each
    iteration, so even a long chain converges in a logarithmic number of iterations. Any
    partitioning of the edges is valid, so Spark can split the edges of a high-degree node.
    """
    parent_mappings = []
    for seed in count():
        # Sort so that a task retried after an executor loss produces the same roots.
        partitioned_edges = symmetrize_edges(edges).hint("rebalance", "node")
        partitioned_edges = partitioned_edges.sortWithinPartitions("node", "neighbour")
        partition_roots = partitioned_edges.mapInArrow(
            partial(local_roots, seed=seed), "node bigint, root bigint"
        )
        # A node has at most one root per partition.
        roots = materialize(
            partition_roots.groupBy("node").agg(F.collect_set("root").alias("roots"))
        )
        parent = F.array_min("roots").alias("component")
        parent_mappings.append(roots.select("node", parent))
        multi_root_nodes = roots.filter(F.size("roots") > 1)
        if multi_root_nodes.isEmpty():
            break
        edges = multi_root_nodes.select(parent, F.explode("roots").alias("root"))
        edges = edges.filter(F.col("component") != F.col("root")).distinct()

    components = parent_mappings.pop()
    for parent_mapping in reversed(parent_mappings):
        merged = join_skewed_lookup(
            parent_mapping, components.toDF("component", "merged"), "component"
        )
        components = merged.select(
            "node", F.coalesce("merged", "component").alias("component")
        )
    return components
