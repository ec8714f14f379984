"""Tests for the generic operators against brute-force reference results."""

import math
import random

import numpy as np
import pytest

from flagfall.operators import graphs, joins
from flagfall.operators.dedup import SurvivorshipRule, keep_best
from flagfall.operators.ranks import exact_percentiles
from flagfall.operators.shapes import conform_to_schema, empty_frame
from tests.support import multiset, make_df, values


def test_keep_best_sorts_nulls_last_and_groups_null_keys(spark):
    df = make_df(
        spark,
        "k int, a int, b int",
        (1, None, 9),
        (1, 5, 1),
        (1, 5, 2),
        (1, 5, None),
        *[(None, 3, 3)] * 2
    )
    rule = SurvivorshipRule(["k"], order=["a", "b"], greatest=["b"])
    assert values(keep_best(df.repartition(3), rule)) == multiset(
        (1, 5, 2), (None, 3, 3)
    )


def test_pruned_rule_matches_full_rule_on_selected_columns(spark):
    rng = random.Random(0)
    rows = [
        [rng.randrange(20), *(rng.choice([None, 1, 2]) for _ in "abc")]
        for _ in range(200)
    ]
    df = make_df(spark, "k int, a int, b int, c int", *rows)
    rule = SurvivorshipRule(["k"], ["a", "b", "c"], ["b"])
    pruned_rule = rule.deciding(["k", "b"])
    assert pruned_rule.order == ["a", "b"]
    assert values(keep_best(df, pruned_rule), "k", "b") == values(
        keep_best(df, rule), "k", "b"
    )


def test_null_safe_join_is_opt_in(spark):
    left_df = make_df(spark, "k int", (1,), (1,), (2,), (None,))
    right_df = make_df(spark, "k int", (1,), (1,), (None,))
    assert values(joins.with_keys(left_df, right_df, ["k"])) == multiset(1, 1)
    assert values(joins.without_keys(left_df, right_df, ["k"])) == multiset(2, None)
    assert values(
        joins.without_keys(left_df, right_df, ["k"], nulls_match=True)
    ) == multiset(2)


def test_conform_to_schema_is_case_insensitive(spark, settings):
    settings({"spark.sql.caseSensitive": "true"})
    schema = {"count": "double", "fee": "double", "absent": "string"}
    conformed_df = conform_to_schema(
        make_df(spark, "Fee double, spare string, COUNT bigint", (1.5, "x", 2)), schema
    )
    assert (
        conformed_df.dtypes == empty_frame(spark, schema).dtypes == list(schema.items())
    )
    assert values(conformed_df) == multiset((2.0, 1.5, None))


def test_percentiles_use_nearest_rank(spark):
    rng = random.Random(0)
    groups = {
        size: sorted(rng.randrange(-3, 9) for _ in range(size))
        for size in (1, 2, 3, 10, 11, 40)
    }
    rows = [(key, value) for key, group in groups.items() for value in (*group, None)]
    result_df = exact_percentiles(
        make_df(spark, "k int, v int", *rows), ["k"], "v", median=50, high=90
    )
    expected = [
        (n, n, group[math.ceil(n / 2) - 1], group[math.ceil(9 * n / 10) - 1])
        for n, group in groups.items()
    ]
    assert values(result_df) == multiset(*expected)


def test_connected_components_resolves_long_chain_and_isolates_graphs(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        ("long", max(pair), min(pair)) for pair in zip(chain, chain[1:], strict=False)
    ]
    edges += [("short", 9, 7), ("short", 9, 7), ("short", 9, 8), ("short", 5, 4)]
    components_df = graphs.connected_components(
        make_df(spark, "graph string, node bigint, root bigint", *edges), ["graph"]
    )
    expected_short = [("short", 9, 7), ("short", 8, 7), ("short", 5, 4)]
    assert values(components_df) == multiset(
        *(("long", node, 0) for node in range(1, 60)), *expected_short
    )


def test_page_rank_matches_exact_solution(spark):
    """Node 3 is a dangling node, node 4 is isolated, and node 0 has a self-loop."""
    edges = [(0, 0, 2), (0, 1, 5), (1, 2, 1), (2, 0, 3), (2, 3, 1)]
    weights = np.zeros((5, 5))
    for source, target, weight in edges:
        weights[source, target] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(5) - 0.85 * transition_matrix.T, np.full(5, 0.15 / 5)
    )
    ranks_df = graphs.page_rank(
        make_df(spark, "node bigint", *zip(range(5))),
        make_df(spark, "source bigint, target bigint, weight bigint", *edges),
    )
    assert dict(ranks_df.collect()) == pytest.approx(
        dict(enumerate(expected)), rel=1e-8
    )


def test_shortest_paths_prefer_fewer_edges_at_equal_length(spark):
    edges = [(node, node + 1, 1) for node in range(6)] + [(0, 2, 2), (3, 6, 50)]
    paths_df = graphs.shortest_paths(
        make_df(spark, "source bigint, target bigint, length bigint", *edges)
    )
    pairs = [(source, target) for source in range(7) for target in range(source + 1, 7)]
    assert values(paths_df) == multiset(
        *((a, b, b - a, b - a - (a == 0 and b >= 2)) for a, b in pairs)
    )
