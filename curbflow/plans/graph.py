"""Queries on the zone graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.graph import communities, components, paths, patterns, ranks, zone_graph
from curbflow.graph.zone_graph import ZoneGraph
from curbflow.operators.conform import with_typed
from curbflow.plans.sql_parts import with_trip_ctes
from curbflow.sources.tables import read_trips, read_zones


def _load_vertices_and_links(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    graph = ZoneGraph.of(read_trips(spark, data_dir), read_zones(spark, data_dir))
    return graph.vertices, graph.links()


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vertex table, with one row per zone."""
    return zone_graph.build_vertices(read_zones(spark, data_dir))


GRAPH_VERTICES_SQL = "SELECT LocationID AS id, Borough, Zone, service_zone FROM zones"


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the edge table, with one directed edge per trip."""
    return zone_graph.build_edges(read_trips(spark, data_dir))


GRAPH_EDGES_SQL = "SELECT pickup_location AS src, dropoff_location AS dst FROM trips"


def graph_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all edges between known zones, with their source and destination attributes."""
    return ZoneGraph.of(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    ).flat_triplets()


GRAPH_TRIPLETS_SQL = """
    SELECT s.LocationID AS src_id, s.Borough AS src_Borough, s.Zone AS src_Zone,
        s.service_zone AS src_service_zone,
        pickup_location AS edge_src, dropoff_location AS edge_dst,
        d.LocationID AS dst_id, d.Borough AS dst_Borough, d.Zone AS dst_Zone,
        d.service_zone AS dst_service_zone
    FROM trips
    JOIN zones s ON s.LocationID = pickup_location
    JOIN zones d ON d.LocationID = dropoff_location"""


def graph_same_area_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips between zones that share both borough and service zone, busiest first."""
    return patterns.same_area_links(*_load_vertices_and_links(spark, data_dir))


_SAME_AREA_LINKS = """
    SELECT src AS src_id, dst AS dst_id, s.Borough, s.service_zone, n AS count
    FROM links JOIN zones s ON s.LocationID = src JOIN zones d ON d.LocationID = dst
    WHERE s.Borough = d.Borough AND s.service_zone = d.service_zone"""
GRAPH_SAME_AREA_LINKS_SQL = with_trip_ctes(_SAME_AREA_LINKS)


def graph_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's in-degree and out-degree in trips, and its neighbor counts."""
    return patterns.degrees(*_load_vertices_and_links(spark, data_dir))


GRAPH_DEGREES_SQL = with_trip_ctes(
    """
    SELECT id, coalesce(sum(n) FILTER (src = id), 0)::BIGINT AS out_degree,
        coalesce(sum(n) FILTER (dst = id), 0)::BIGINT AS in_degree,
        coalesce(sum(n) FILTER (src = dst), 0)::BIGINT AS self_loops,
        count(*) FILTER (dst != id) AS out_neighbors, count(*) FILTER (src != id) AS in_neighbors
    FROM (SELECT LocationID AS id FROM zones) LEFT JOIN links ON id IN (src, dst) GROUP BY id"""
)


def graph_two_hop_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find two-hop zone pairs with no direct trip, and the best intermediate zone for each."""
    return patterns.two_hop_routes(*_load_vertices_and_links(spark, data_dir))


GRAPH_TWO_HOP_ROUTES_SQL = with_trip_ctes("""
    SELECT a.src AS src_id, b.dst AS dst_id, count(*) AS via_count,
        first(a.dst ORDER BY least(a.n, b.n) DESC, a.dst) AS best_via,
        max(least(a.n, b.n)) AS strength
    FROM links a JOIN links b ON b.src = a.dst
    WHERE a.src != b.dst AND NOT EXISTS (FROM links d WHERE d.src = a.src AND d.dst = b.dst)
    GROUP BY 1, 2""")


def graph_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's triangle count and local clustering coefficient."""
    return patterns.count_triangles(*_load_vertices_and_links(spark, data_dir))


GRAPH_TRIANGLES_SQL = with_trip_ctes("""
    WITH near AS (
        SELECT src, dst FROM links WHERE src != dst
        UNION SELECT dst, src FROM links WHERE src != dst)
    SELECT *, if(neighbor_count < 2, 0, 2 * triangle_count / neighbor_count / (neighbor_count - 1))
        AS clustering
    FROM (
        SELECT LocationID AS id,
            (SELECT count(*) FROM near WHERE src = LocationID) AS neighbor_count,
            (SELECT count(*) FROM near a JOIN near b ON a.src = b.src AND a.dst < b.dst
                JOIN near c ON c.src = a.dst AND c.dst = b.dst
                WHERE a.src = LocationID) AS triangle_count
        FROM zones)""")


def graph_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's PageRank, with reset probability 0.17 and tolerance 0.01."""
    return ranks.pagerank(*_load_vertices_and_links(spark, data_dir))


GRAPH_PAGERANK_SQL = with_trip_ctes("""
    WITH RECURSIVE deltas AS (
        SELECT LocationID AS id, 0.17::DOUBLE AS delta FROM zones
        UNION ALL
        SELECT dst, 0.83 * sum(delta * share) FROM deltas JOIN links ON src = id
        WHERE delta > 0.01 GROUP BY dst)
    SELECT id, Borough, Zone, service_zone, sum(delta) / avg(sum(delta)) OVER () AS pagerank
    FROM deltas JOIN zones ON LocationID = id GROUP BY 1, 2, 3, 4""")


def pagerank_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's monthly PageRank to track its importance over time."""
    trips = with_typed(read_trips(spark, data_dir), "date")
    graph = ZoneGraph.of(
        trips, read_zones(spark, data_dir), F.month("date").alias("month")
    )
    return ranks.pagerank_by(graph.vertices, graph.links("month"), "month")


PAGERANK_BY_MONTH_SQL = with_trip_ctes("""
    WITH RECURSIVE monthly AS (
        SELECT month(date) AS month, src, dst,
            count(*) / sum(count(*)) OVER (PARTITION BY month, src) AS share
        FROM enriched WHERE date IS NOT NULL AND src IS NOT NULL AND dst IS NOT NULL
        GROUP BY 1, 2, 3),
    deltas AS (
        SELECT DISTINCT month, LocationID AS id, 0.17::DOUBLE AS delta FROM monthly, zones
        UNION ALL
        SELECT d.month, dst, 0.83 * sum(delta * share)
        FROM deltas d JOIN monthly m ON m.month = d.month AND src = id
        WHERE delta > 0.01 GROUP BY 1, 2)
    SELECT month, id, sum(delta) / avg(sum(delta)) OVER (PARTITION BY month) AS pagerank
    FROM deltas GROUP BY 1, 2""")


def personalized_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute personalized PageRank per borough, using its zones as the source vertices."""
    return ranks.personalized_pagerank(*_load_vertices_and_links(spark, data_dir))


PERSONALIZED_PAGERANK_SQL = with_trip_ctes("""
    WITH RECURSIVE starts AS (
        SELECT Borough AS home, LocationID AS id, 1 / count(*) OVER (PARTITION BY Borough) AS p
        FROM zones WHERE Borough IS NOT NULL),
    homes AS (SELECT DISTINCT home FROM starts),
    moves AS MATERIALIZED (
        SELECT home, src AS id, dst, 0.83 * share AS chance FROM homes, links
        UNION ALL
        SELECT home, LocationID, id, p * if(LocationID IN (SELECT src FROM links), 0.17, 1)
        FROM zones, starts),
    walk AS (
        SELECT 0 AS step, home, id, p FROM starts
        UNION ALL
        SELECT step + 1, home, dst, sum(p * chance) FROM walk JOIN moves USING (home, id)
        WHERE step < 20 GROUP BY 1, 2, 3)
    SELECT home AS home_borough, id, coalesce(p, 0) AS score
    FROM (SELECT home, LocationID AS id FROM homes, zones)
    LEFT JOIN (FROM walk WHERE step = 20) USING (home, id)""")


def same_area_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components formed by trips within the same borough and service zone."""
    return components.same_area_components(*_load_vertices_and_links(spark, data_dir))


_MUTUAL_REACH = """
    WITH RECURSIVE steps(a, b) AS MATERIALIZED ({}),
    reach AS (
        SELECT LocationID AS id, LocationID AS other FROM zones
        UNION SELECT id, b FROM reach JOIN steps ON a = other)
    SELECT id, min(other) AS component, count(*) AS component_size
    FROM (FROM reach INTERSECT SELECT other, id FROM reach) GROUP BY id"""
SAME_AREA_COMPONENTS_SQL = with_trip_ctes(
    _MUTUAL_REACH.format(
        f"SELECT unnest([src_id, dst_id]), unnest([dst_id, src_id]) FROM ({_SAME_AREA_LINKS})"
    )
)


def graph_strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components formed by the main trip flows."""
    return components.main_flow_components(*_load_vertices_and_links(spark, data_dir))


GRAPH_STRONG_COMPONENTS_SQL = with_trip_ctes(
    _MUTUAL_REACH.format(
        "SELECT src, dst FROM links QUALIFY 20 * n >= sum(n) OVER (PARTITION BY src)"
    )
)


def graph_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel times between zones, including pairs with no direct trip."""
    return paths.fastest_paths(read_trips(spark, data_dir), read_zones(spark, data_dir))


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect zone communities using only trip flows."""
    return communities.zone_communities(*_load_vertices_and_links(spark, data_dir))
