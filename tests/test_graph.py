"""Test graph and similarity operators against brute-force Python implementations."""

import random
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from millrace.operators import graph, similarity
from millrace.scratch import save
from tests.support import (
    SMALL_GROUP_SPLIT_CONF,
    assert_rows_equal,
    frame,
    settings,
    collect_tuples,
    watched,
)


def make_edges_df(spark, edges):
    return frame(spark, "source string, target string", edges)


def compute_shortest_distances(edges, start):
    """Return the length of the shortest path of at least one edge from `start` to each reachable node."""
    distances, frontier, depth = {}, {start}, 0
    while frontier:
        depth += 1
        frontier = {
            target for source, target in edges if source in frontier
        } - distances.keys()
        distances.update(dict.fromkeys(frontier, depth))
    return distances


def find_connected_components(edges):
    undirected = [*edges, *((target, source) for source, target in edges)]
    return [
        (node, min(compute_shortest_distances(undirected, node)))
        for node in {source for source, _ in undirected}
    ]


# Two cycles connected by a path whose interior nodes are on neither, plus a nested cycle and a self-loop.
CYCLIC_EDGES = [
    *pairwise("tmnom"),
    *pairwise("oabx"),
    *pairwise("xyzwx"),
    ("z", "y"),
    ("w", "s"),
    ("s", "s"),
    ("s", "e"),
]


def test_cycle_detection_excludes_nodes_between_cycles(spark):
    assert_rows_equal(
        graph.nodes_on_cycles(make_edges_df(spark, CYCLIC_EDGES)), zip("mnoxyzws")
    )


def test_cycle_detection_matches_brute_force_on_random_graph(spark):
    rng = random.Random(3)
    edges = [(f"n{rng.randrange(40)}", f"n{rng.randrange(40)}") for _ in range(62)]
    expected = {
        (node,) for node, _ in edges if node in compute_shortest_distances(edges, node)
    }
    assert expected
    assert_rows_equal(graph.nodes_on_cycles(make_edges_df(spark, edges)), expected)


def test_topological_level_is_longest_path_and_null_downstream_of_cycle(spark):
    levels_df, remaining_edges_df = graph.topological_levels(
        make_edges_df(spark, [*pairwise("abcd"), ("a", "d"), *pairwise("dxyxz")])
    )
    assert_rows_equal(
        levels_df,
        [("a", 0), ("b", 1), ("c", 2), ("d", 3), ("x", None), ("y", None), ("z", None)],
    )
    assert_rows_equal(remaining_edges_df, pairwise("xyxz"))


def test_shortest_distances_handles_cycles(spark):
    distances_df = graph.shortest_distances(
        make_edges_df(spark, CYCLIC_EDGES),
        frame(spark, "start string", [("t",), ("b",)]),
    )
    expected = [
        (start, *entry)
        for start in "tb"
        for entry in {
            **compute_shortest_distances(CYCLIC_EDGES, start),
            start: 0,
        }.items()
    ]
    assert_rows_equal(distances_df, expected)


def test_path_totals_aggregates_without_enumerating_paths(spark):
    edges = [
        (f"{level}{a}", f"{level + 1}{b}", 1.0)
        for level in range(45)
        for a, b in product("lr", repeat=2)
    ]
    totals_df = graph.path_totals(
        frame(spark, "source string, target string, weight double", edges)
    )
    assert_rows_equal(
        totals_df.filter("source = '0l' AND target = '45r'"),
        [("0l", "45r", 45, 2.0**44)],
    )


def test_long_path_with_random_node_ids_is_one_component(spark):
    nodes = [f"{number:03d}" for number in random.Random(1).sample(range(300), 300)]
    edges = [*pairwise(nodes[:290]), *pairwise(nodes[290:])]
    expected = [
        (node, min(component))
        for component in (nodes[:290], nodes[290:])
        for node in component
    ]
    assert_rows_equal(graph.connected_components(make_edges_df(spark, edges)), expected)


def test_aggregate_bottom_up_skips_cycles_and_their_ancestors(spark):
    edges_df = make_edges_df(
        spark, [*pairwise("abcd"), ("a", "d"), *pairwise("txyx"), ("y", "c")]
    )
    nodes_df = frame(spark, "node string, own bigint", [("d", 1), ("b", 10)])
    child_aggs = {"below": F.sum("value")}
    parent_value = col("below") + coalesce("own", lit(0))
    assert_rows_equal(
        graph.aggregate_bottom_up(
            edges_df, nodes_df, col("own"), child_aggs, parent_value
        ),
        [("a", 12), ("b", 11), ("c", 1)],
    )


def test_high_degree_node_does_not_cause_task_skew(spark, tmp_path):
    node_id = col("id")
    edges_df = spark.range(6000).select(
        node_id.alias("source"), when(node_id % 3 == 0, -1).otherwise(-2 - node_id)
    )
    edges_df, nodes_df = save(edges_df.toDF("source", "target")), frame(
        spark, "node bigint, own bigint", [(-1, 5)]
    )
    no_broadcast_conf = {
        **SMALL_GROUP_SPLIT_CONF,
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, no_broadcast_conf), watched(
        spark, tmp_path / "log"
    ) as metrics:
        aggregated_df = graph.aggregate_bottom_up(
            edges_df,
            nodes_df,
            coalesce("own", lit(0)),
            {"below": F.sum("value")},
            col("below"),
        )
        assert sum(value for _, value in collect_tuples(aggregated_df)) == 10_000
        assert (
            sum(
                label == -1
                for _, label in collect_tuples(graph.connected_components(edges_df))
            )
            == 2001
        )
    assert metrics.largest_share(least_rows=1000) < 1 / 5


def is_within_one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    shorter, longer = sorted((a, b), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_one_edit_edges_yield_same_components_as_all_pairs(spark):
    rng = random.Random(5)
    texts = sorted(
        {"", *("".join(rng.choices("a1:é🔧", k=rng.randint(1, 5))) for _ in range(110))}
    )
    edges = collect_tuples(
        similarity.one_edit_edges(frame(spark, "text string", zip(texts)))
    )
    assert all(is_within_one_edit(*edge) for edge in edges)
    all_pairs = [
        (a, b)
        for a, b in product(texts, repeat=2)
        if a < b and is_within_one_edit(a, b)
    ]
    assert sorted(find_connected_components(edges)) == sorted(
        find_connected_components(all_pairs)
    )


@pytest.mark.parametrize(
    "vocabulary, candidates", [(14, 900), (60, 40)], ids=["crowded", "sparse"]
)
def test_most_similar_sets_approximates_best_jaccard_match(
    spark, vocabulary, candidates
):
    rng = random.Random(8)

    def make_random_sets(count):
        return {
            frozenset(
                f"k{item}" for item in rng.sample(range(vocabulary), rng.randint(1, 9))
            )
            for _ in range(count)
        }

    query_sets = make_random_sets(120)
    candidate_sets = make_random_sets(candidates)
    input_dfs = (
        frame(spark, "items array<string>", [(sorted(items),) for items in sets])
        for sets in (query_sets, candidate_sets)
    )
    matches = collect_tuples(similarity.most_similar_sets(*input_dfs, threshold=0.3))
    best_scores = {
        query: max(
            len(query & candidate) / len(query | candidate)
            for candidate in candidate_sets
        )
        for query in query_sets
    }
    scores = {frozenset(items): score for items, _, score in matches}
    within_tolerance = [
        scores.get(query, 0) >= score - 0.1
        for query, score in best_scores.items()
        if score >= 0.4
    ]
    assert (
        sum(within_tolerance) >= int(0.95 * len(within_tolerance))
        and min(scores.values()) >= 0.3
    )
    assert all(
        frozenset(match) in candidate_sets
        and score == len({*items} & {*match}) / len({*items, *match})
        for items, match, score in matches
    )
