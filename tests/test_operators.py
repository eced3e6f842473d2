"""Compare the distributed operators with brute-force results on data with nulls, ties and key skew."""

import statistics
from collections import Counter
from datetime import date, timedelta
from itertools import combinations
from random import Random

import pytest

from supplylake.frames import create_local_dataframe
from supplylake.functions.columns import aliased_exprs
from supplylake.operators.components import find_connected_components
from supplylake.operators.joins import join_as_of, lookup, salted_join
from supplylake.operators.pairs import find_frequent_pairs
from supplylake.operators.running import (
    compute_distribution,
    median_expr,
    quantile_expr,
    add_running_aggregates,
)
from supplylake.operators.series import forward_fill
from tests.compare import assert_rows_equal

pytestmark = pytest.mark.usefixtures("uncoalesced")

SKEWED_GROUPS = ["hot"] * 7 + ["a", "b", None]


def day(offset: int) -> date:
    return date(2025, 1, 1) + timedelta(days=offset)


def largest_partition_share(df) -> float:
    sizes = [
        size
        for _, size in df.groupBy(*aliased_exprs(task="spark_partition_id()"))
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_running_aggregates_span_partitions(spark):
    rng = Random(1)
    rows = [
        (
            rng.choice(SKEWED_GROUPS),
            position,
            rng.randint(-5, 9),
            rng.choice([None, position]),
        )
        for position in range(400)
    ]
    expected = []
    for group, position, *_ in rows:
        group_rows = [row for row in rows if row[0] == group]
        window_rows = [row for row in group_rows if row[1] <= position]
        marks = [row[3] for row in window_rows if row[3] is not None]
        expected.append(
            (
                position,
                sum(row[2] for row in window_rows),
                sum(row[2] for row in group_rows),
                max(marks, default=None),
            )
        )
    df = create_local_dataframe(
        spark, rows, "team STRING, place INT, amount INT, mark INT"
    )
    totals_df = add_running_aggregates(
        df, ["team"], ["place"], sums=["amount"], maxima=["mark"]
    )
    assert_rows_equal(
        totals_df.select("place", "running_amount", "total_amount", "running_mark"),
        expected,
    )
    assert largest_partition_share(totals_df) < 0.6


def test_running_aggregates_spread_large_group_evenly_across_partitions(spark):
    numbers_df = spark.range(8000).selectExpr("'hot' AS team", "id")
    totals_df = add_running_aggregates(
        numbers_df, ["team"], ["id"], sums=["id"]
    ).filter("running_id = id * (id + 1) / 2")
    assert totals_df.count() == 8000
    assert largest_partition_share(totals_df) < 0.2


def test_quantiles_are_exact(spark):
    rng = Random(2)
    rows = [
        (rng.choice(SKEWED_GROUPS), rng.choice([None, *range(60)])) for _ in range(300)
    ] + [("one", 4)]
    expected = []
    for group in {group for group, _ in rows}:
        values = sorted(
            value for name, value in rows if name == group and value is not None
        )
        expected.append(
            (group, statistics.median(values), values[-(-len(values) * 9 // 10) - 1])
        )
    distribution_df = compute_distribution(
        create_local_dataframe(spark, rows, "team STRING, amount INT"),
        ["team"],
        "amount",
    )
    assert_rows_equal(
        distribution_df.groupBy("team").agg(
            *aliased_exprs(
                middle=median_expr("amount"), p90=quantile_expr("amount", 9, 10)
            )
        ),
        expected,
    )


@pytest.mark.parametrize("join", [lookup, salted_join])
@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_hot_key_join_preserves_all_rows_without_partition_skew(spark, join, hot_key):
    fact_df = spark.range(90_000).selectExpr(
        "id", f"if(id % 3 = 0, {hot_key}, id % 500) AS code"
    )
    dimension_df = spark.range(400).selectExpr("id AS code", "id * 2 AS doubled")
    joined_df = join(fact_df, dimension_df, ["code"], spread_by="id")
    summary_exprs = aliased_exprs(
        facts="count(DISTINCT id)",
        rows="count(*)",
        wrong="count_if(NOT doubled <=> expected)",
    )
    comparison_df = joined_df.selectExpr(
        "*", "if(code < 400, code * 2, NULL) AS expected"
    )
    assert_rows_equal(comparison_df.agg(*summary_exprs), [(90_000, 90_000, 0)])
    assert largest_partition_share(joined_df) < 0.25


def test_as_of_join_matches_latest_change_on_or_before_event_date(spark):
    rng = Random(3)
    price_changes = {
        (rng.choice(SKEWED_GROUPS), day(rng.randint(5, 60))): price
        for price in range(25)
    }
    events = [
        (rng.choice([*SKEWED_GROUPS, "unpriced"]), day(event_id % 61), event_id)
        for event_id in range(300)
    ]

    def get_price_as_of(code, event_date):
        prior_changes = [
            change
            for change in price_changes
            if code is not None and change[0] == code and change[1] <= event_date
        ]
        return price_changes[max(prior_changes)] if prior_changes else None

    joined_df = join_as_of(
        create_local_dataframe(spark, events, "code STRING, dated DATE, event INT"),
        create_local_dataframe(
            spark,
            [(*key, price) for key, price in price_changes.items()],
            "code STRING, dated DATE, price INT",
        ),
        ["code"],
        "dated",
        through=day(60),
    )
    assert_rows_equal(
        joined_df, [(*event, get_price_as_of(*event[:2])) for event in events]
    )


def test_forward_fill_repeats_each_row_until_next_observation(spark):
    rows = [("a", day(1), 5), ("a", day(3), None), ("b", day(4), 7)]
    filled_df = forward_fill(
        create_local_dataframe(spark, rows, "code STRING, dated DATE, level INT"),
        ["code"],
        "dated",
        day(4),
    )
    assert_rows_equal(
        filled_df,
        [
            ("a", day(1), 5, 0),
            ("a", day(2), 5, 1),
            ("a", day(3), None, 0),
            ("a", day(4), None, 1),
            ("b", day(4), 7, 0),
        ],
    )


def test_connected_components_handle_long_chains(spark):
    rng = Random(4)
    chain = rng.sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((rng.randint(50, 99), rng.randint(50, 99)) for _ in range(25)),
    ]
    edges += [(7, 7), (200, 200), (None, 3), *edges[:5]]
    root_by_node = {node: node for node in range(100)}
    for _ in root_by_node:
        for edge in edges:
            if set(edge) <= root_by_node.keys():
                root_by_node.update(
                    dict.fromkeys(edge, min(map(root_by_node.get, edge)))
                )
    components_df = find_connected_components(
        create_local_dataframe(spark, edges, "one INT, other INT"), "one", "other"
    )
    assert_rows_equal(
        components_df,
        [(node, root) for node, root in root_by_node.items() if node != root],
    )


@pytest.mark.parametrize("min_together", [1, 3])
def test_frequent_pair_counts_are_exact_for_any_basket_size(spark, min_together):
    rng = Random(5)
    baskets = [
        sorted(rng.sample(range(30), size))
        for size in (30, 25, 25, 18, 9, 9, *[3] * 40, 1)
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pairs_df = find_frequent_pairs(
        create_local_dataframe(spark, basket_items, "basket INT, item INT"),
        min_together,
        wide=4,
    )
    assert_rows_equal(
        pairs_df,
        [
            (*pair, count)
            for pair, count in pair_counts.items()
            if count >= min_together
        ],
    )
