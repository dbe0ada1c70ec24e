"""Shortest paths for the zone-to-zone travel time matrix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.graph.zone_graph import VertexNumbers, ZoneGraph
from curbflow.operators.conform import with_typed
from curbflow.operators.lineage import checkpoint

# The relative tolerance ignores floating-point differences caused by summation order.
_COST_IMPROVED_SQL = "min(known) IS NULL OR min(cost) < min(known) * (1 - 1e-12)"


def all_pairs_shortest_paths(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """Return the minimum ``cost`` for each reachable pair, and the ``direct`` cost if linked.

    ``links`` has one row per pair, with ``src``, ``dst`` and a positive ``cost``. Each iteration
    extends the newly improved paths with every known path. This doubles the number of hops covered,
    so the iteration count is logarithmic in the length of the longest path.
    """
    vertex_index = VertexNumbers.of(vertices)
    direct_paths = links.filter("src != dst").selectExpr(
        "src", "dst", "cost", "cost AS direct", "true AS improved"
    )
    improved_count = F.count_if("improved")
    paths = checkpoint(
        vertex_index.encode(direct_paths, "src", "dst"), improvements=improved_count
    )
    num_partitions = vertices.sparkSession.sparkContext.defaultParallelism
    while paths.metrics["improvements"]:
        extended_paths = (
            paths.rows.filter("improved")
            .selectExpr("src", "dst AS via", "cost AS first_cost")
            .repartition(num_partitions, "src")
            .join(paths.sized().selectExpr("src AS via", "dst", "cost"), "via")
            .filter("src != dst")
            .groupBy("src", "dst")
            .agg(F.expr("min(first_cost + cost) AS cost"))
        )
        known_paths = paths.rows.selectExpr(
            "src", "dst", "cost", "direct", "cost AS known"
        )
        paths = checkpoint(
            known_paths.unionByName(extended_paths, allowMissingColumns=True)
            .groupBy("src", "dst")
            .agg(
                F.expr("min(cost) AS cost"),
                F.expr("min(direct) AS direct"),
                F.expr(f"{_COST_IMPROVED_SQL} AS improved"),
            ),
            improvements=improved_count,
        )
    return vertex_index.decode(paths.rows.drop("improved"), "src", "dst")


def fastest_paths(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the fastest travel time between zones over observed links, and the direct time.

    A link's cost is the mean of its trips' positive ride times. Unreachable pairs are omitted.
    """
    valid_trips = with_typed(trips, "total_ride_time").filter("total_ride_time > 0")
    graph = ZoneGraph.of(valid_trips, zones, "total_ride_time")
    paths = all_pairs_shortest_paths(
        graph.vertices, graph.links(cost=F.avg("total_ride_time"))
    )
    return paths.toDF("src_id", "dst_id", "fastest_seconds", "direct_seconds")
