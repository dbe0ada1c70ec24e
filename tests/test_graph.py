import random
from collections import Counter
from unittest import mock

import numpy as np
import pytest

from curbflow.graph import communities, components, paths, patterns, ranks
from curbflow.graph.zone_graph import ZoneGraph
from curbflow.plans import graph as queries
from curbflow.plans.sql_parts import with_trip_ctes
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    make_df,
    make_trip,
    collect_tuples,
    make_zone_rows,
)

MANY_PARTITIONS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_graph(spark, ids, edges):
    trips = make_df(spark, "trips", [make_trip(*edge) for edge in edges])
    graph = ZoneGraph.of(trips, make_df(spark, "zones", make_zone_rows(ids)))
    return graph.vertices, graph.links()


def collect_validated_groups(rows):
    """Return groups as sets of IDs, asserting each has the right size and its minimum ID as label."""
    rows = collect_tuples(rows)
    members = {
        label: {id_ for id_, group, _ in rows if group == label} for _, label, _ in rows
    }
    assert all(
        (label, size) == (min(members[label]), len(members[label]))
        for _, label, size in rows
    )
    return {frozenset(map(int, group)) for group in members.values()}


def test_pagerank_matches_graphx(spark):
    edges = [
        (1, 2),
        (1, 2),
        (1, 3),
        (2, 1),
        (2, 2),
        (3, 1),
        (3, 4),
        (5, 1),
        (1, "unknown"),
    ]
    ranked = ranks.pagerank(*make_graph(spark, range(1, 6), edges)).orderBy("id")
    expected = [
        1.564851894507,
        1.917123532974,
        0.698643675857,
        0.547531720051,
        0.271849176610,
    ]
    assert [row.pagerank for row in ranked.collect()] == pytest.approx(
        expected, abs=1e-9
    )


def test_top_ranked_breaks_ties_by_lexicographic_id(spark):
    ranked = ranks.pagerank(*make_graph(spark, [9, 10, 2], [(9, 2)]))
    assert [row.id for row in ranks.top_ranked(ranked).collect()] == ["2", "10", "9"]


def test_triplets_have_three_structs_per_edge_between_known_zones(spark):
    trips = make_df(spark, "trips", [make_trip(1, 2), make_trip(1, 2), make_trip(1, 3)])
    triplets = ZoneGraph.of(
        trips, make_df(spark, "zones", make_zone_rows([1, 2]))
    ).triplets()
    fields = triplets.select("src.Zone", "edge.src", "edge.dst", "dst.Zone")
    assert collect_tuples(fields) == [("Zone 1", "1", "2", "Zone 2")] * 2


def test_best_two_hop_route_is_chosen_by_strength_then_lexicographic_id(spark):
    edges = [(1, 9), (9, 2), (1, 10), (10, 2)] * 2 + [(1, 0)] * 5 + [(0, 2)]
    routes = patterns.two_hop_routes(*make_graph(spark, [0, 1, 2, 9, 10], edges))
    assert collect_tuples(routes) == [("1", "2", 3, "10", 2)]


@pytest.mark.parametrize("name", ["graph_triangles", "graph_two_hop_routes"])
def test_handles_vertex_index_gaps_between_partitions(
    spark, settings, sample_dir, name
):
    with settings(MANY_PARTITIONS):
        result = getattr(queries, name)(spark, sample_dir)
        assert_matches_sql(result, getattr(queries, f"{name.upper()}_SQL"), sample_dir)


def test_long_shuffled_chains_are_single_components(spark):
    ids = random.Random(1).sample(range(400), 400)
    chains = [ids[:300], ids[300:399], ids[399:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    result = components.connected_components(*make_graph(spark, ids, edges))
    assert collect_validated_groups(result) == set(map(frozenset, chains))


def test_cycles_linked_one_way_are_separate_strongly_connected_components(spark):
    ids = random.Random(2).sample(range(100), 36)
    cycles = [ids[:24], ids[24:25], ids[25:27], ids[27:35], ids[35:]]
    edges = [edge for cycle in cycles for edge in zip(cycle, cycle[1:] + cycle[:1])]
    edges += [
        (src_cycle[0], dst_cycle[-1])
        for src_cycle, dst_cycle in zip(cycles, cycles[1:])
    ]
    result = components.strongly_connected_components(*make_graph(spark, ids, edges))
    assert collect_validated_groups(result) == set(map(frozenset, cycles))


def test_main_flow_link_requires_five_percent_of_outgoing_trips(spark):
    edges = [(1, 1)] * 19 + [(1, 2), (2, 1)] + [(3, 3)] * 20 + [(3, 4), (4, 3)]
    result = components.main_flow_components(*make_graph(spark, [1, 2, 3, 4], edges))
    assert collect_validated_groups(result) == {
        frozenset({1, 2}),
        frozenset({3}),
        frozenset({4}),
    }


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_fastest_paths_match_floyd_warshall(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = """SELECT src, dst, avg(total_ride_time) FROM enriched
        WHERE src != dst AND total_ride_time > 0 GROUP BY 1, 2"""
    weights = {
        (a, b): time
        for a, b, time in connect_duckdb(data_dir).sql(with_trip_ctes(sql)).fetchall()
    }
    ids = sorted({vertex for edge in weights for vertex in edge})
    dist = np.array([[weights.get((a, b), np.inf) for b in ids] for a in ids])
    for via in range(len(ids)):
        dist = np.minimum(dist, dist[:, [via]] + dist[[via], :])
    expected = {
        (ids[a], ids[b]): dist[a, b]
        for a, b in np.argwhere(np.isfinite(dist))
        if a != b
    }

    rows = collect_tuples(queries.graph_fastest_paths(spark, data_dir))
    assert len(rows) == len(expected)
    assert {(a, b): fastest for a, b, fastest, _ in rows} == pytest.approx(
        expected, rel=1e-10
    )
    assert {(a, b): direct for a, b, _, direct in rows if direct} == pytest.approx(
        weights, rel=1e-10
    )


def test_multi_hop_path_can_be_faster_than_direct_edge(spark):
    chain_trips = [make_trip(n, n + 1, total_ride_time="1") for n in range(70)]
    trips = make_df(
        spark, "trips", [*chain_trips, make_trip(0, 70, total_ride_time="71")]
    )
    rows = paths.fastest_paths(
        trips, make_df(spark, "zones", make_zone_rows(range(71)))
    ).collect()
    assert len(rows) == 71 * 70 // 2
    assert all(row.fastest_seconds == int(row.dst_id) - int(row.src_id) for row in rows)


def test_detects_one_community_per_clique_in_ring_of_cliques(spark):
    cliques = [range(start, start + 5) for start in range(0, 30, 5)]
    edges = [(a, b) for clique in cliques for a in clique for b in clique]
    edges += [(clique[0], (clique[-1] + 2) % 30) for clique in cliques] + [(30, 30)]
    result = communities.zone_communities(*make_graph(spark, range(32), edges))
    assert collect_validated_groups(result) == set(
        map(frozenset, [*cliques, [30], [31]])
    )


def modularity(links, labels):
    total_weight = sum(n for *_, n in links)
    volumes = Counter()
    for a, b, n in links:
        volumes[labels[a]] += n
        volumes[labels[b]] += n
    internal_weight = sum(n for a, b, n in links if labels[a] == labels[b])
    return internal_weight / total_weight - sum(
        (volume / 2 / total_weight) ** 2 for volume in volumes.values()
    )


GRAPH_TOPOLOGIES = {
    "rising chain": [(n, n + 1, 10 + n) for n in range(279)],
    "ring": [(n, (n + 1) % 120, 1) for n in range(120)],
    "grid": [(n, n + 8, 1) for n in range(112)]
    + [(n - 1, n, 1) for n in range(120) if n % 8],
    "hubs": [
        *((n - n % 40, n, 3) for n in range(120) if n % 40),
        *((0, n, 1) for n in range(40, 120)),
    ],
}


@pytest.mark.parametrize("shape", GRAPH_TOPOLOGIES)
def test_sparse_graph_communities_are_locally_optimal(spark, shape):
    links = [(str(a), str(b), trips) for a, b, trips in GRAPH_TOPOLOGIES[shape]]
    baseline_labels = {
        vertex: int(vertex) // 40 for link in links for vertex in link[:2]
    }
    vertices = spark.createDataFrame([(id_,) for id_ in baseline_labels], ["id"])
    with mock.patch.object(
        communities, "_sweep", wraps=communities._sweep
    ) as sweep_spy:
        result = communities.zone_communities(
            vertices, spark.createDataFrame(links, ["src", "dst", "trips"])
        )
    labels = dict(collect_tuples(result.select("id", "community")))
    score = modularity(links, labels)
    assert (
        score >= 0.9 * modularity(links, baseline_labels) and sweep_spy.call_count <= 50
    )
    for a, b in [edge for src, dst, _ in links for edge in [(src, dst), (dst, src)]]:
        merged = {
            id_: labels[b] if label == labels[a] else label
            for id_, label in labels.items()
        }
        for candidate in (merged, {**labels, a: labels[b]}):
            assert modularity(links, candidate) <= score + 1e-12


def test_communities_reach_borough_modularity_regardless_of_partitioning(
    spark, settings, sample_dir
):
    conn = connect_duckdb(sample_dir)
    links = conn.sql(
        with_trip_ctes("SELECT src, dst, n FROM links WHERE src != dst")
    ).fetchall()
    result = queries.zone_communities(spark, sample_dir)
    community_labels = dict(collect_tuples(result.select("id", "community")))
    borough_labels = dict(conn.sql("SELECT LocationID, Borough FROM zones").fetchall())
    assert modularity(links, community_labels) >= modularity(links, borough_labels)
    with settings(MANY_PARTITIONS):
        assert collect_validated_groups(
            queries.zone_communities(spark, sample_dir)
        ) == collect_validated_groups(result)
