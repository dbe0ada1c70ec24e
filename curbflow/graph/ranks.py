"""PageRank over zones, weighted by trip count.

Each iteration is one join and one aggregation, and references the previous result only once, so
several iterations fit in one query plan between checkpoints.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbflow.graph.zone_graph import with_outgoing_trips
from curbflow.operators.grids import cross_join_axis
from curbflow.operators.lineage import checkpoint
from curbflow.operators.ranking import top_k

RESET_PROBABILITY = 0.17
TOLERANCE = 0.01
_STEPS_PER_CHECKPOINT = 5


def _rank_graphs(
    vertices: DataFrame, links: DataFrame, reset_prob: float, tolerance: float
) -> DataFrame:
    """Run PageRank on several graphs at once, keyed by the ``graph`` column of both inputs."""
    if not 0 < reset_prob <= 1 or tolerance <= 0:
        raise ValueError("reset must lie in (0, 1] and tolerance must be positive")
    # A zero-weight self-loop carries each vertex's rank, but not its delta, to the next iteration.
    transitions = checkpoint(
        with_outgoing_trips(links, "graph")
        .selectExpr(
            "graph", "src AS id", "dst", "trips / outgoing AS share", "false AS stays"
        )
        .union(vertices.selectExpr("graph", "id", "id", "0D", "true"))
    )
    contributions = F.sum(
        F.when(F.col("delta") > tolerance, F.expr("delta * share")).otherwise(0.0)
    )
    delta = contributions * (1 - reset_prob)
    agg_exprs = (
        delta.alias("delta"),
        (F.expr("sum(if(stays, rank, 0))") + delta).alias("rank"),
    )
    dst_id = F.col("dst").alias("id")
    transitions_df = transitions.sized()
    ranks = transitions.rows.filter("stays").select(
        "graph",
        "id",
        F.lit(float(reset_prob)).alias("delta"),
        F.lit(float(reset_prob)).alias("rank"),
    )
    # The total delta decays by reset_prob per iteration; iterations after convergence are no-ops.
    while True:
        for _ in range(_STEPS_PER_CHECKPOINT):
            ranks = (
                ranks.join(transitions_df, ["graph", "id"])
                .groupBy("graph", dst_id)
                .agg(*agg_exprs)
            )
        state = checkpoint(ranks, senders=F.count_if(F.col("delta") > tolerance))
        ranks = state.rows
        if not state.metrics["senders"]:
            break
    mean_ranks = state.sized(
        ranks.groupBy("graph").agg(F.avg("rank").alias("mean_rank"))
    )
    return ranks.join(mean_ranks, "graph").selectExpr(
        "graph", "id", "rank / mean_rank AS pagerank"
    )


def pagerank(
    vertices: DataFrame,
    links: DataFrame,
    reset_prob: float = RESET_PROBABILITY,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Add a ``pagerank`` column to the vertices, normalised to sum to the vertex count.

    Each vertex starts with a rank of ``reset_prob`` and propagates a delta only if it exceeds
    ``tolerance``. This convergence criterion is part of the definition, so values differ slightly
    from the exact fixed point and approach it as the tolerance decreases.
    """
    graph_col = {"graph": F.lit(0)}
    ranks = _rank_graphs(
        vertices.withColumns(graph_col),
        links.withColumns(graph_col),
        reset_prob,
        tolerance,
    )
    return vertices.join(ranks.drop("graph"), "id")


def pagerank_by(
    vertices: DataFrame,
    links: DataFrame,
    period_col: str,
    reset_prob: float = RESET_PROBABILITY,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compute ``pagerank`` for all vertices per non-null value of the links' ``period_col``."""
    period_links = checkpoint(
        links.withColumnRenamed(period_col, "graph").dropna(subset="graph")
    ).rows
    period_vertices = cross_join_axis(
        vertices.select("id"), period_links.select("graph")
    )
    return _rank_graphs(
        period_vertices, period_links, reset_prob, tolerance
    ).withColumnRenamed("graph", period_col)


def top_ranked(ranks: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` ranks, ignoring floating-point noise and breaking ties by smaller id."""
    return top_k(ranks.select("id", "pagerank"), F.round("pagerank", 11), "id", k)


def _build_transitions(
    vertices: DataFrame, links: DataFrame, start_probs: DataFrame, reset_prob: float
) -> DataFrame:
    """Build transition probabilities from ``place`` to ``dst``, where a null ``dst`` is a restart.

    A ``place`` is either a zone or a borough's restart state, whose transitions are the mean of its
    zones' transitions. Restarts therefore need one row per zone instead of one per zone pair.
    """
    links = checkpoint(with_outgoing_trips(links)).rows
    link_probs = links.select(
        "src", "dst", (F.expr("trips / outgoing") * (1 - reset_prob)).alias("chance")
    )
    restart_probs = (
        vertices.selectExpr("id AS src", "1D AS chance")
        .union(links.select("src", F.lit(float(reset_prob))))
        .groupBy("src")
        .agg(F.min("chance").alias("chance"))
    )
    zone_transitions = link_probs.unionByName(restart_probs, allowMissingColumns=True)
    borough_transitions = (
        zone_transitions.join(start_probs.withColumnRenamed("id", "src"), "src")
        .groupBy("home", "dst")
        .agg(F.expr("sum(start_share * chance) AS chance"))
    )
    return zone_transitions.selectExpr(
        "'zone ' || src AS place", "dst", "chance"
    ).union(borough_transitions.selectExpr("'home ' || home", "dst", "chance"))


def personalized_pagerank(
    vertices: DataFrame,
    links: DataFrame,
    num_steps: int = 20,
    reset_prob: float = RESET_PROBABILITY,
) -> DataFrame:
    """Compute the exact probability that a random walk from each borough ends at each zone.

    The walk starts at a uniformly chosen zone of the borough and follows ``num_steps`` random
    trips. It restarts with probability ``reset_prob``, and always at a zone with no outgoing trips.
    """
    start_probs = vertices.dropna(subset="Borough").select(
        F.col("Borough").alias("home"),
        "id",
        (1 / F.count("*").over(Window.partitionBy("Borough"))).alias("start_share"),
    )
    transitions = checkpoint(
        _build_transitions(vertices, links, start_probs, reset_prob)
    ).sized()
    join_condition = F.expr("place = coalesce('zone ' || id, 'home ' || home)")
    dst_id = F.col("dst").alias("id")
    mass = F.expr("sum(mass * chance) AS mass")
    state_probs = start_probs.selectExpr(
        "home", "string(NULL) AS id", "1D AS mass"
    ).distinct()
    for step in range(1, num_steps + 1):
        state_probs = (
            state_probs.join(transitions, join_condition)
            .groupBy("home", dst_id)
            .agg(mass)
        )
        if step % _STEPS_PER_CHECKPOINT == 0 or step == num_steps:
            state_probs = checkpoint(state_probs).rows
    restart_mass = state_probs.filter("id IS NULL").drop("id").join(start_probs, "home")
    zero_scores = cross_join_axis(vertices.select("id"), start_probs.select("home"))
    return (
        state_probs.filter("id IS NOT NULL")
        .union(restart_mass.selectExpr("home", "id", "mass * start_share"))
        .union(zero_scores.selectExpr("home", "id", "0D"))
        .groupBy(F.col("home").alias("home_borough"), "id")
        .agg(F.sum("mass").alias("score"))
    )
