"""Community detection: find groups of zones whose trips mostly stay within the group.

This is a parallel variant of the Louvain method (Blondel et al., "Fast unfolding of communities in
large networks", 2008). Each sweep moves many units at once, each to the neighbouring community with
the highest modularity gain. Units alternate between whole communities, which merges them, and
single zones, which corrects misassignments from earlier merges.

Only non-conflicting moves are applied together, so every sweep increases modularity and the
algorithm terminates. Gains are exact integers and ties are broken by id hashes, so the result does
not depend on partitioning.
"""

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbflow.graph.zone_graph import symmetrise_links, assign_group_ids
from curbflow.operators.lineage import Checkpoint, checkpoint

# SQL expressions for the unit being moved and its weight.
_WHOLE_COMMUNITIES = ("label AS unit", "volume AS weight")
_SINGLE_ZONES = ("id AS unit", "strength AS weight")


def _cast_decimal_sql(expr: str) -> str:
    return f"CAST({expr} AS DECIMAL(18, 0))"


def _propose_moves(ties: Checkpoint, assignments: DataFrame) -> DataFrame:
    """Return the best ``target`` and ``gain`` for each unit whose move alone increases modularity.

    A community's score for a unit is the link weight between them minus the expected weight
    under the null model.
    """

    def score_sql(link_weight: str, volume: str) -> str:
        return f"{_cast_decimal_sql(link_weight)} * {ties.metrics['total']} - {_cast_decimal_sql('weight')} * {_cast_decimal_sql(volume)}"

    candidate = f"struct({score_sql('pull', 'target_volume')} AS worth, xxhash64(target), target)"
    sources = assignments.selectExpr("id AS src", "unit", "weight", "label", "volume")
    targets = sources.toDF(
        "dst", "target_unit", "target_weight", "target", "target_volume"
    )
    return (
        ties.rows.join(sources, "src")
        .join(targets, "dst")
        .filter("unit != target_unit")
        .groupBy("unit", "weight", "label", "volume", "target", "target_volume")
        .agg(F.sum("trips").alias("pull"))
        .groupBy("unit", "weight", "label", "volume")
        .agg(
            F.expr(f"max({candidate}) FILTER (WHERE target != label) AS best"),
            F.expr(
                f"{score_sql('sum(if(target = label, pull, 0))', 'volume - weight')} AS worth"
            ),
        )
        .selectExpr(
            "unit", "weight", "label", "best.target", "best.worth - worth AS gain"
        )
        .filter("gain > 0")
    )


def _select_compatible_moves(proposals: DataFrame, turn: int) -> DataFrame:
    """Select moves that still increase modularity together; at least one if any is proposed.

    Moves are ordered by hash within both their source and target communities. A community's first
    move determines whether it loses or receives units in this sweep, so no unit joins a community
    that is itself moving. A move's gain must also stay positive if all preceding moves are applied.
    """
    endpoints = proposals.selectExpr(
        "*", "stack(2, label, true, target, false) AS (community, gives)"
    )
    window = Window.partitionBy("community").orderBy(
        F.xxhash64("unit", F.lit(turn)), "unit"
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        endpoints.withColumn(
            "admitted", F.col("gives") == F.first("gives").over(window)
        )
        .filter("admitted")
        .withColumn("crowd", F.zeroifnull(F.sum("weight").over(preceding_window)))
        .groupBy("unit", "target", "weight", "gain")
        .agg(F.count("*").alias("ends"), F.sum("crowd").alias("crowd"))
        .filter(
            f"ends = 2 AND gain > {_cast_decimal_sql('weight')} * {_cast_decimal_sql('crowd')}"
        )
        .select("unit", "target")
    )


def _sweep(
    ties: Checkpoint, zones: DataFrame, units: tuple[str, str], turn: int
) -> Checkpoint:
    """Apply one round of moves and checkpoint the zones with a ``moved`` count metric."""
    assignments = zones.selectExpr("id", "strength", "label", "volume", *units)
    moves = _select_compatible_moves(
        _propose_moves(ties, ties.sized(assignments)), turn
    )
    relabelled = assignments.join(ties.sized(moves), "unit", "left").selectExpr(
        "id",
        "strength",
        "coalesce(target, label) AS label",
        "target IS NOT NULL AS moved",
    )
    volume = F.sum("strength").over(Window.partitionBy("label"))
    return checkpoint(
        relabelled.withColumn("volume", volume), moved=F.count_if("moved")
    )


def zone_communities(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """Compute each zone's ``community`` and ``community_size`` using only undirected trip counts.

    The result is a local optimum: no community merge or single-zone move increases modularity.
    """
    undirected = (
        symmetrise_links(links, "trips")
        .groupBy("src", "dst")
        .agg(F.sum("trips").alias("trips"))
    )
    adjacency = checkpoint(undirected, total=F.sum("trips"))
    zones = (
        adjacency.rows.groupBy(F.col("src").alias("id"))
        .agg(F.sum("trips").alias("strength"))
        .selectExpr("*", "id AS label", "strength AS volume")
    )
    units = _WHOLE_COMMUNITIES
    next_units = _SINGLE_ZONES
    unchanged_sweeps = 0
    iterations = itertools.count()
    while adjacency.row_count and unchanged_sweeps < 2:
        state = _sweep(adjacency, zones, units, next(iterations))
        if state.metrics["moved"]:
            zones, unchanged_sweeps = state.rows, 0
        else:
            units, next_units, unchanged_sweeps = (
                next_units,
                units,
                unchanged_sweeps + 1,
            )
    return assign_group_ids(
        vertices, adjacency.sized(zones.select("id", "label")), "community"
    )
