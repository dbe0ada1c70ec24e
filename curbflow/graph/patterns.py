"""Local structure of the zone graph: degrees and motifs of one, two and three links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.graph.zone_graph import VertexNumbers, symmetrise_links
from curbflow.operators.lineage import broadcast_if_small, checkpoint


def degrees(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """Count each zone's outgoing, incoming and self-loop trips, and its in- and out-neighbours."""
    counts = (
        links.selectExpr(
            "stack(2, src, true, dst, false) AS (id, leaves)",
            "trips",
            "src = dst AS is_loop",
        )
        .groupBy("id")
        .agg(
            F.expr("sum(trips) FILTER (WHERE leaves) AS out_degree"),
            F.expr("sum(trips) FILTER (WHERE NOT leaves) AS in_degree"),
            F.expr("sum(trips) FILTER (WHERE leaves AND is_loop) AS self_loops"),
            F.expr("count_if(leaves AND NOT is_loop) AS out_neighbors"),
            F.expr("count_if(NOT leaves AND NOT is_loop) AS in_neighbors"),
        )
    )
    return vertices.select("id").join(counts, "id", "left").fillna(0)


def links_within_areas(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """Keep links whose endpoints share a non-null borough and service zone, adding both columns."""
    area_cols = ["Borough", "service_zone"]
    area_lookup = broadcast_if_small(vertices.select("id", *area_cols))
    links_with_area = links.join(area_lookup.toDF("src", *area_cols), "src")
    return links_with_area.join(
        area_lookup.toDF("dst", *area_cols), ["dst", *area_cols]
    )


def same_area_links(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """Return trip counts per directed link within one borough and service zone, highest first."""
    return (
        links_within_areas(vertices, links)
        .selectExpr(
            "src AS src_id",
            "dst AS dst_id",
            "Borough",
            "service_zone",
            "trips AS count",
        )
        .orderBy(F.desc("count"), "src_id", "dst_id")
    )


def two_hop_routes(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """For zone pairs with no direct trip, count the intermediate zones and select the best one.

    A route's strength is the lower trip count of its two hops; ties go to the smaller id.
    Partitioning by source spreads paths through a hub across all tasks and lets them be aggregated
    without another shuffle.
    """
    vertex_index = VertexNumbers.of(vertices)
    encoded_links = checkpoint(
        vertex_index.encode(
            links.filter("src != dst").select("src", "dst", "trips"), "src", "dst"
        )
    )
    num_partitions = vertices.sparkSession.sparkContext.defaultParallelism
    routes = (
        encoded_links.rows.toDF("src", "via", "first_trips")
        .repartition(num_partitions, "src")
        .join(encoded_links.sized().toDF("via", "dst", "second_trips"), "via")
        .filter("src != dst")
        .join(encoded_links.sized(), ["src", "dst"], "left_anti")
        .groupBy("src", "dst", F.least("first_trips", "second_trips").alias("strength"))
        .agg(F.count("*").alias("vias"), F.min("via").alias("via"))
        .groupBy("src", "dst")
        .agg(
            F.sum("vias").alias("via_count"),
            F.max_by("via", "strength").alias("best_via"),
            F.max("strength").alias("strength"),
        )
    )
    decoded_routes = vertex_index.decode(routes, "src", "dst", "best_via")
    return decoded_routes.withColumnsRenamed({"src": "src_id", "dst": "dst_id"})


def count_triangles(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """Compute each zone's undirected neighbour count, triangle count and clustering coefficient.

    To avoid enumerating neighbour pairs, each neighbourhood is a bitmap with one 64-bit word per
    row. A link's triangle count is the number of bits set in both endpoints' bitmaps.
    """
    vertex_index = VertexNumbers.of(vertices)
    neighbours = checkpoint(
        symmetrise_links(vertex_index.encode(links, "src", "dst")).distinct()
    )
    bitmaps = neighbours.sized(
        neighbours.rows.groupBy("src", F.expr("dst DIV 64")).agg(
            F.expr("bit_or(shiftleft(1L, int(dst % 64)))")
        )
    )
    counts = (
        neighbours.rows.join(bitmaps.toDF("src", "word", "own"), "src")
        .join(bitmaps.toDF("dst", "word", "theirs"), ["dst", "word"], "left")
        .groupBy(F.col("src").alias("id"))
        .agg(
            F.expr("count_if(word = dst DIV 64) AS neighbor_count"),
            F.expr("sum(bit_count(own & theirs)) DIV 2 AS triangle_count"),
        )
    )
    clustering = F.expr(
        "try_divide(2 * triangle_count, neighbor_count * (neighbor_count - 1))"
    )
    return (
        vertices.select("id")
        .join(vertex_index.decode(counts, "id"), "id", "left")
        .withColumn("clustering", clustering)
        .fillna(0)
    )
