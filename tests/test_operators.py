"""Compare each operator with a brute-force reference implementation on multi-partition input."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, combinations, pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from haulscope.functions.chance import ticket
from haulscope.operators import sampling
from haulscope.operators.components import connected_components
from haulscope.operators.expand import RANGE_CHUNK_SIZE, expand_range
from haulscope.operators.latest import first_per_key, last_per_key
from haulscope.operators.ordering import add_row_numbers, rank_in_group, running_total
from haulscope.operators.pairs import TILE_ITEMS, find_frequent_pairs
from haulscope.operators.paths import find_earliest_arrivals, find_shortest_routes
from haulscope.operators.percentiles import describe
from haulscope.operators.skew import find_hot_keys
from tests.support import to_multiset, make_df, to_tuples

pytestmark = pytest.mark.usefixtures("cluster_like")


@pytest.fixture
def draw():
    return random.Random(5)


def test_first_and_last_per_key_sort_nulls_first(spark):
    df = make_df(
        spark, "k int, t int, n int", [(1, None, 9), (1, 5, 1), (1, 5, 2), (2, None, 3)]
    )
    assert sorted(to_tuples(last_per_key(df, ["k"], ["t", "n"]))) == [
        (1, 5, 2),
        (2, None, 3),
    ]
    assert sorted(to_tuples(first_per_key(df, ["k"], ["t", "n"]))) == [
        (1, None, 9),
        (2, None, 3),
    ]


def test_row_numbers_and_running_totals_span_partitions(spark, draw):
    keys = draw.sample(range(999), 500)
    rows = [(key, draw.choice([0, 0, draw.randint(-50, 50)])) for key in keys]
    expected = sorted(rows, key=lambda row: (-row[1], row[0]))
    totals = list(accumulate(amount for _, amount in expected))
    df = make_df(spark, "id long, amount long", rows)
    order_by = [desc("amount"), "id"]

    numbered = add_row_numbers(df, order_by)
    assert numbered.count == 500
    assert to_multiset(numbered.rows) == Counter(
        (*row, n) for n, row in enumerate(expected, start=1)
    )
    with_totals = running_total(df, order_by, "amount")
    assert with_totals.total == totals[-1]
    assert to_tuples(with_totals.rows.orderBy("position"), "running_total") == [
        (t,) for t in totals
    ]


def test_ranks_are_correct_for_hot_and_regular_keys(spark, draw):
    rows = [(draw.choice([-1, 7, draw.randrange(10, 200)]), i) for i in range(600)]
    df = make_df(spark, "g long, n long", rows)
    hot_keys = find_hot_keys(df, "g")
    assert sorted(hot_keys) == [-1, 7]
    group_sizes = Counter(group for group, _ in rows)
    expected = [
        (g, n, sum(h == g and m >= n for h, m in rows), group_sizes[g]) for g, n in rows
    ]
    assert to_multiset(rank_in_group(df, "g", [desc("n")], hot_keys)) == Counter(
        expected
    )


@pytest.mark.parametrize("band_width", [None, 1, 16])
def test_percentile_interpolation_matches_numpy(spark, draw, band_width):
    rows = [("one", 5, 1), ("two", -17, 1), ("two", 900, 1), (None, 3, 4)]
    rows += [
        (draw.choice("ab"), draw.randint(-99, 99), draw.randint(1, 3))
        for _ in range(200)
    ]
    quantiles = {"p0": 0.0, "p50": 0.5, "p95": 0.95, "p100": 1.0}
    df = make_df(spark, "k string, v long, w long", rows)
    stats_df = describe(df, ["k"], "v", quantiles, "w", band_width)
    stats_by_key = {row[0]: row[1:] for row in to_tuples(stats_df)}

    assert set(stats_by_key) == {key for key, _, _ in rows}
    for key, stats in stats_by_key.items():
        values = [value for k, value, weight in rows if k == key for _ in range(weight)]
        assert stats[:4] == (len(values), sum(values), min(values), max(values))
        expected = np.quantile(values, list(quantiles.values()))
        assert list(map(float, stats[4:])) == pytest.approx(expected)


def test_long_ranges_are_expanded_across_partitions(spark):
    ranges = [
        (1, 0),
        (4, 4),
        (-2, 3),
        (1, RANGE_CHUNK_SIZE),
        (0, RANGE_CHUNK_SIZE),
        (5, 12 * RANGE_CHUNK_SIZE),
    ]
    expanded_df = expand_range(
        make_df(spark, "a int, b int", ranges), col("a"), col("b"), "n"
    )
    assert to_multiset(expanded_df) == Counter(
        (a, b, n) for a, b in ranges for n in range(a, b + 1)
    )
    assert (
        expanded_df.filter("a = 5").select(spark_partition_id()).distinct().count() > 3
    )


@pytest.mark.parametrize("tickets_to_sort", [0, sampling.TICKETS_TO_SORT])
@pytest.mark.parametrize(
    ("size", "share"), [(19, "0.05"), (20, "0.05"), (60_001, "0.09"), (50, "1")]
)
def test_samples_exact_fraction_of_rows(
    spark, monkeypatch, size, share, tickets_to_sort
):
    monkeypatch.setattr(sampling, "TICKETS_TO_SORT", tickets_to_sort)
    df = spark.range(size)
    is_sampled = sampling.exact_sample_condition(
        df, ticket("id", 1, "test"), Fraction(share)
    )
    assert df.filter(is_sampled).count() == int(size * Fraction(share))


def test_weighted_sample_is_proportional_and_independent_of_row_order(spark):
    df = make_df(spark, "id long, w long", [(1, 1), (2, 30), (3, 9)])
    sampled_rows = to_tuples(
        sampling.weighted_sample_with_replacement(df, "id", "w", Fraction(4000), seed=1)
    )
    assert sorted(draw_number for draw_number, _, _ in sampled_rows) == list(
        range(1, 12_001)
    )
    for weight, count in Counter(weight for _, _, weight in sampled_rows).items():
        assert count == pytest.approx(300 * weight, abs=5 * (300 * weight) ** 0.5)
    resampled_df = sampling.weighted_sample_with_replacement(
        df.orderBy(desc("id")), "id", "w", Fraction(4000), seed=1
    )
    assert to_multiset(resampled_df) == Counter(sampled_rows)


def test_connected_components_of_chain_star_and_random_graphs(spark, draw):
    edges = [
        *pairwise(range(1500)),
        *((-1, leaf) for leaf in range(2000, 2700)),
        (9000, 9000),
    ]
    edges += [
        (draw.randrange(3000, 3400), draw.randrange(3000, 3400)) for _ in range(200)
    ] * 2
    expected_by_node = {}
    for a, b in edges:
        if a != b:
            merged = expected_by_node.get(a, frozenset({a})) | expected_by_node.get(
                b, {b}
            )
            expected_by_node |= dict.fromkeys(merged, merged)

    nodes_by_component = defaultdict(list)
    for node, component in to_tuples(
        connected_components(make_df(spark, "a long, b long", edges))
    ):
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, set(expected_by_node.values()))
    )


def test_shortest_routes_break_ties_by_fewest_hops(spark, draw):
    edge_costs = {(a, b): draw.choice([0.0, 0.5, 1.0]) for a, b in pairwise(range(20))}
    edge_costs |= {
        tuple(draw.sample(range(20), 2)): draw.randrange(3, 12) / 2 for _ in range(12)
    }
    shortest = {pair: (cost, 1) for pair, cost in edge_costs.items()}
    for via, a, b in product(range(20), repeat=3):
        if a != b and (a, via) in shortest and (via, b) in shortest:
            route = tuple(map(sum, zip(shortest[a, via], shortest[via, b])))
            shortest[a, b] = min(route, shortest.get((a, b), route))

    edges_df = make_df(
        spark,
        "start long, `end` long, cost double",
        [(*p, c) for p, c in edge_costs.items()],
    )
    assert sorted(to_tuples(find_shortest_routes(edges_df))) == sorted(
        (*p, *r) for p, r in shortest.items()
    )


def test_earliest_arrivals_ignore_trips_departing_before_arrival(spark):
    trips = [
        (1, 10, 4, 11, 6),
        (1, 10, 5, 12, 30),
        (1, 10, 5, 13, 5),
        (1, 13, 5, 14, 7),
        (1, 14, 7, 12, 8),
        (1, 12, 9, 15, 9),
        (1, 15, 9, 10, 12),
        (2, 10, 9, 16, 9),
    ]
    arrivals_df = find_earliest_arrivals(
        make_df(spark, "subject int, place int, since int", [(1, 10, 5), (3, 10, 0)]),
        make_df(
            spark,
            "subject int, place int, leaves int, next_place int, arrives int",
            trips,
        ),
    )
    expected = [(1, 10, 5), (1, 12, 8), (1, 13, 5), (1, 14, 7), (1, 15, 9), (3, 10, 0)]
    assert sorted(to_tuples(arrivals_df)) == expected


@pytest.mark.parametrize("min_baskets", [1, 3, 5])
def test_pair_counts_are_exact_for_all_basket_sizes(spark, draw, min_baskets):
    baskets = [draw.sample(range(25), draw.randint(1, 6)) for _ in range(120)]
    large_sizes = (TILE_ITEMS, 65, 65, 90, 129, 129, 150, 200, 220)
    baskets += [draw.sample(range(220), size) for size in large_sizes]
    rows = [
        (basket_id, item)
        for basket_id, items in enumerate(baskets)
        for item in items + items[:2]
    ]
    item_counts = Counter(item for items in baskets for item in items)
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )

    pairs_df, basket_count = find_frequent_pairs(
        make_df(spark, "basket long, item long", rows), min_baskets
    )
    assert basket_count == len(baskets)
    assert to_multiset(
        pairs_df, "item_a", "item_b", "pair_count", "count_a", "count_b"
    ) == Counter(
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    )


def test_large_basket_is_counted_without_enumerating_all_pairs(spark):
    large_basket_df = spark.range(300_000).selectExpr("0L AS basket", "id AS item")
    small_baskets_df = make_df(
        spark, "basket long, item long", list(product(range(1, 5), [7, 8]))
    )
    pairs_df, _ = find_frequent_pairs(large_basket_df.union(small_baskets_df), 5)
    assert to_tuples(pairs_df, "item_a", "item_b", "pair_count") == [(7, 8, 5)]
