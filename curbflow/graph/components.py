"""Connected and strongly connected components, with state size linear in the number of links."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbflow.graph.patterns import links_within_areas
from curbflow.graph.zone_graph import (
    symmetrise_links,
    assign_group_ids,
    with_outgoing_trips,
)
from curbflow.operators.lineage import Checkpoint, checkpoint

_STEPS_PER_CHECKPOINT = 3


def _with_min_neighbour(links: DataFrame) -> DataFrame:
    """Add ``least``, the minimum id among each source vertex and its neighbours."""
    return links.withColumn(
        "least", F.least("src", F.min("dst").over(Window.partitionBy("src")))
    )


def connected_components(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """Compute each vertex's ``component`` and ``component_size``, ignoring link direction.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so even long chains converge in a few iterations.
    """
    non_star_link_count = F.expr("count_if(least NOT IN (src, dst))")
    while True:
        neighbours = symmetrise_links(links).repartition("src").distinct()
        state = checkpoint(_with_min_neighbour(neighbours), loose=non_star_link_count)
        if not state.metrics["loose"]:
            labels = state.rows.filter("least < src").selectExpr(
                "src AS id", "least AS label"
            )
            return assign_group_ids(vertices, state.sized(labels), "component")
        large_stars = (
            state.rows.filter("dst > src").select("dst", "least").toDF("src", "dst")
        )
        small_stars = _with_min_neighbour(large_stars).selectExpr(
            "if(dst = least, src, dst)", "least"
        )
        links = small_stars.toDF("src", "dst")


def same_area_components(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """Compute connected components using only trips within the same borough and service zone."""
    return connected_components(vertices, links_within_areas(vertices, links))


def _find_min_reachable_ids(links: Checkpoint) -> Checkpoint:
    """Find each linked vertex's minimum ancestor and descendant ids, including its own id."""
    adjacency = links.sized(
        links.rows.selectExpr(
            "stack(4, src, dst, 1, dst, src, -1, src, src, 0, dst, dst, 0) AS (id, next, direction)"
        )
    )
    ancestor_sql = "min(ancestor) FILTER (WHERE direction >= 0)"
    descendant_sql = "min(descendant) FILTER (WHERE direction <= 0)"
    agg_exprs = (
        F.expr(f"{ancestor_sql} AS ancestor"),
        F.expr(f"{descendant_sql} AS descendant"),
        F.expr(
            f"""{ancestor_sql} < min(ancestor) FILTER (WHERE direction = 0)
            OR {descendant_sql} < min(descendant) FILTER (WHERE direction = 0) AS changed"""
        ),
    )
    dst_id = F.col("next").alias("id")
    labels = links.rows.selectExpr("explode(array(src, dst)) AS id").distinct()
    labels = labels.selectExpr("id", "id AS ancestor", "id AS descendant")
    while True:
        for _ in range(_STEPS_PER_CHECKPOINT):
            labels = labels.join(adjacency, "id").groupBy(dst_id).agg(*agg_exprs)
        state = checkpoint(labels, changes=F.count_if("changed"))
        if not state.metrics["changes"]:
            return state
        labels = state.rows


def strongly_connected_components(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """Compute each vertex's strongly connected ``component`` and its ``component_size``.

    A vertex whose minimum ancestor and descendant match belongs to that ancestor's component.
    Links whose endpoints differ on either id cannot be on a cycle, so each pass also prunes them.
    """
    remaining = checkpoint(links.filter("src != dst").select("src", "dst"))
    label_dfs = [vertices.selectExpr("id", "id AS label").limit(0)]
    while remaining.row_count:
        min_ids = _find_min_reachable_ids(remaining)
        label_dfs.append(
            min_ids.rows.filter("ancestor = descendant").select("id", "ancestor")
        )
        label_cols = ["ancestor", "descendant"]
        unassigned = (
            min_ids.sized().filter("ancestor != descendant").select("id", *label_cols)
        )
        remaining = checkpoint(
            remaining.rows.join(unassigned.toDF("src", *label_cols), "src")
            .join(unassigned.toDF("dst", *label_cols), ["dst", *label_cols])
            .select("src", "dst")
        )
    return assign_group_ids(vertices, reduce(DataFrame.union, label_dfs), "component")


def main_flow_components(
    vertices: DataFrame, links: DataFrame, min_percent: float = 5
) -> DataFrame:
    """Compute strong components over links with at least ``min_percent`` of their source's trips."""
    is_main = F.col("trips") * 100 >= F.col("outgoing") * min_percent
    main_links = checkpoint(
        with_outgoing_trips(links).filter(is_main).select("src", "dst")
    )
    # Two-hop shortcuts halve the iterations without changing the components. A zone has at most
    # 100 / min_percent main links, which bounds the number of shortcuts per link.
    shortcuts = main_links.rows.toDF("src", "via").join(
        main_links.sized().toDF("via", "dst"), "via"
    )
    return strongly_connected_components(
        vertices, main_links.rows.union(shortcuts.select("src", "dst")).distinct()
    )
