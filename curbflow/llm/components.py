"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is a min
aggregation and a join, so no task has to collect a node's adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.operators.lineage import Checkpoint, checkpoint
from curbflow.operators.skew import join_lookup


def _with_min_neighbour(edges: DataFrame, join_key: str, byte_count: int) -> DataFrame:
    """Add ``least``: the minimum neighbour of the ``join_key`` node, or null if none is smaller."""
    min_neighbours = edges.groupBy(F.col("id").alias(join_key)).agg(
        F.min("component").alias("least")
    )
    return join_lookup(
        edges, min_neighbours, [join_key], ["id", "component"], "left", byte_count
    )


def _large_star(edges: DataFrame, byte_count: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_min_neighbour(edges, "component", byte_count).select(
        "id",
        F.coalesce("least", "component").alias("component"),
        F.col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame, byte_count: int) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    is_rewired = F.col("component") != F.col("least")
    return _with_min_neighbour(edges, "id", byte_count).select(
        F.when(is_rewired, F.col("component")).otherwise(F.col("id")).alias("id"),
        F.col("least").alias("component"),
        (F.col("moved") | is_rewired).alias("moved"),
    )


def connected_components(links: DataFrame) -> Checkpoint:
    """Given ``(id, other)`` links, map each ``id`` to its ``component``, the minimum reachable id.

    The minimum id itself has no output row. Ids may be of any orderable type. Self-loops, duplicate
    links and links with a null endpoint are ignored. Iterates until no edge changes.
    """
    edges = checkpoint(
        links.filter(F.col("id") != F.col("other")).select(
            F.greatest("id", "other").alias("id"),
            F.least("id", "other").alias("component"),
        )
    )
    changed_count = edges.row_count
    while changed_count:
        star_edges = _small_star(
            _large_star(edges.rows, edges.byte_count), edges.byte_count
        )
        updated = checkpoint(
            star_edges.groupBy("id", "component").agg(F.max("moved").alias("moved")),
            moved=F.count_if("moved"),
        )
        changed_count = updated.metrics["moved"]
        edges = Checkpoint(
            updated.rows.drop("moved"), updated.row_count, updated.byte_count, {}
        )
    return edges
