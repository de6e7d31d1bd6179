"""Test the general-purpose operators against brute-force reference implementations."""

import itertools
import random
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators.graphs import (
    bipartite_communities,
    connected_components,
    page_rank,
)
from tallyhouse.operators.ids import assign_ids, get_next_free_id
from tallyhouse.operators.itemsets import frequent_itemsets
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import (
    Span,
    build_ordered_groups,
    last_of,
    max_of,
    min_of,
    sum_of,
)
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.operators.rows import (
    DuplicateKeyError,
    get_latest_records,
    require_unique,
)
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    create_df,
    collect_sorted_rows,
    settings,
)

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "12",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return skewed data with a null key and a hot key that has half the rows and nulls spanning several partitions."""
    return spark.range(1_200).selectExpr(
        "if(id % 2 = 0, 0, nullif(id % 41, 40)) AS owner",
        "id AS turn",
        "if(id % 5 = 0 OR id BETWEEN 300 AND 800, NULL, pmod(hash(id), 200) - 100) AS value",
    )


def test_running_aggregates_match_window_functions(spark, lopsided):
    spark_equivalents = {
        sum_of: F.sum,
        min_of: F.min,
        max_of: F.max,
        last_of: lambda column: F.last(column, ignorenulls=True),
    }
    window = Window.partitionBy("owner").orderBy("turn")
    aggregates, window_columns = {}, {}
    for (running_agg, spark_agg), frame in itertools.product(
        spark_equivalents.items(), Span
    ):
        name = f"{running_agg.__name__}_{frame.name}"
        aggregates[name] = running_agg("value", frame)
        window_columns[name] = spark_agg("value").over(
            window.rowsBetween(Window.unboundedPreceding, frame.value)
        )
    with settings(spark, MANY_PARTITIONS_CONF):
        actual_df = (
            build_ordered_groups(lopsided, ["owner"], ["turn"])
            .fold(**aggregates)
            .fold(low=min_of("sum_of_SO_FAR"))
            .rows
        )
        assert_same_rows(
            actual_df,
            lopsided.withColumns(window_columns).withColumn(
                "low", F.min("sum_of_SO_FAR").over(window)
            ),
        )


def test_skewed_group_is_split_across_partitions(spark, lopsided):
    with settings(spark, MANY_PARTITIONS_CONF):
        counts_df = (
            build_ordered_groups(lopsided, ["owner"], ["turn"])
            .sliced.groupBy("owner", "_slice")
            .count()
        )
    assert counts_df.agg(F.max("count")).first()[0] < 200


def test_exact_quantiles_match_spark_percentile(spark, lopsided):
    values_df = lopsided.withColumn("value", F.col("value") / 7)
    quantiles = dict(lowest=0, median=0.5, tail=0.9, highest=1)
    expected_df = values_df.groupBy("owner").agg(
        F.count("value").alias("value_count"),
        *(F.percentile("value", q).alias(name) for name, q in quantiles.items()),
    )
    with settings(spark, MANY_PARTITIONS_CONF):
        assert_same_rows(
            exact_quantiles(values_df, ["owner"], "value", **quantiles), expected_df
        )


def test_decimal_median_is_exact(spark):
    values_df = create_df(
        spark,
        "owner int, value decimal(10,2)",
        [(1, Decimal("0.01")), (1, Decimal("0.02"))],
    )
    assert collect_sorted_rows(
        exact_quantiles(values_df, ["owner"], "value", median=0.5)
    ) == [(1, 2, Decimal("0.015"))]


def test_lookup_enables_aqe_skew_join_against_aggregate(spark):
    ids_df = spark.range(0, 60_000, numPartitions=6)
    skewed_df = ids_df.selectExpr(
        "if(id % 2 = 0, 0, id) AS owner", "md5(string(id)) AS load"
    )
    counts_df = skewed_df.groupBy("owner").count()
    low_skew_threshold_conf = {
        **MANY_PARTITIONS_CONF,
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, low_skew_threshold_conf):
        assert "skew=true" in get_executed_plan(
            lookup(skewed_df, counts_df, "owner").agg(F.max("load"), F.max("count"))
        )
        assert "skew=true" not in get_executed_plan(
            skewed_df.join(counts_df, "owner").agg(F.max("load"), F.max("count"))
        )


def test_get_latest_records_takes_all_values_from_same_row(spark):
    df = create_df(
        spark,
        "key string, turn int, value string",
        [("a", 1, "x"), ("a", 2, None), ("b", None, "y")],
    )
    assert collect_sorted_rows(get_latest_records(df, ["key"], ["turn"])) == [
        ("a", 2, None),
        ("b", None, "y"),
    ]
    with pytest.raises(DuplicateKeyError, match="'key': 'a'"):
        require_unique(df, ["key"])


@pytest.mark.parametrize("stored", [[], [5, -3], [1, 2**63 - 1]])
def test_assigned_ids_are_unique_and_independent_of_partitioning(spark, stored):
    existing_df = create_df(
        spark,
        "key string, id bigint",
        [(f"old{n}", value) for n, value in enumerate(stored)],
    )
    keys_df = existing_df.union(spark.range(40_000).selectExpr("string(id)", "NULL"))
    first_id = get_next_free_id(existing_df, "id")
    rows_with_ids = collect_sorted_rows(assign_ids(keys_df, "id", ["key"], first_id))
    assert len({value for _, value in rows_with_ids} - {None}) == 40_000 + len(stored)
    assert set(rows_with_ids).issuperset(collect_sorted_rows(existing_df))
    assert (
        collect_sorted_rows(assign_ids(keys_df.repartition(7), "id", ["key"], first_id))
        == rows_with_ids
    )


def test_connected_components_of_long_chain_star_and_isolated_pairs(spark):
    expected_components = [
        set(range(300)),
        set(range(1_000, 1_200)),
        {-1, -2},
        {-3, -4},
    ]
    edges = [(n, n + 1) for n in range(299)] + [
        (1_000, n) for n in expected_components[1]
    ]
    edges += [(-1, -2), (-2, -1), (-3, -4), (-9, -9)]
    actual_components = defaultdict(set)
    for vertex, component in collect_sorted_rows(
        connected_components(create_df(spark, "a bigint, b bigint", edges))
    ):
        actual_components[component].add(vertex)
    assert sorted(actual_components.values(), key=min) == sorted(
        expected_components, key=min
    )


def test_page_rank_matches_power_iteration(spark):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 5), (2, 0, 1), (2, 3, 1), (4, 3, 2)]
    adjacency = np.zeros((5, 5))
    for source, target, weight in edges:
        adjacency[source, target] = weight
    adjacency[3] = 1
    expected_scores = np.full(5, 1 / 5)
    for _ in range(4):
        expected_scores = 0.2 / 5 + 0.8 * expected_scores @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )
    scores_df = page_rank(
        create_df(spark, "source bigint, target bigint, weight int", edges),
        iterations=4,
        damping=0.8,
    )
    assert [score for _, score in collect_sorted_rows(scores_df)] == pytest.approx(
        expected_scores
    )


def test_hub_vertex_does_not_merge_communities(spark):
    community_edges = [
        (buyer, 10 * (buyer // 5) + provider, 3)
        for buyer in range(10)
        for provider in (1, 2)
    ]
    edges_df = create_df(
        spark,
        "buyer bigint, provider bigint, weight bigint",
        community_edges + [(buyer, 99, 2) for buyer in range(10)],
    )
    actual = collect_sorted_rows(
        bipartite_communities(edges_df, "buyer", "provider", iterations=2)
    )
    assert actual == [(buyer, 1 if buyer < 5 else 11, 3) for buyer in range(10)]


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = random.Random(1)
    baskets = [
        (rng.choices("abcdefghijklm", k=rng.randrange(6)), 1 + n % 3, n)
        for n in range(60)
    ]
    baskets += [
        (list("abcdefghijkl"), 5, 0),
        (list("bcdefghijklm"), 4, 7),
        (None, 9, 1),
    ]
    weights, costs = Counter(), Counter()
    for items, weight, cost in baskets:
        for size in range(1, 14):
            for itemset in itertools.combinations(sorted(set(items or [])), size):
                weights[itemset] += weight
                costs[itemset] += cost
    expected = sorted(
        (list(itemset), weight, costs[itemset])
        for itemset, weight in weights.items()
        if weight >= 9
    )
    itemsets_df = frequent_itemsets(
        create_df(spark, "items array<string>, n bigint, cost bigint", baskets),
        "n",
        9,
        ["cost"],
    )
    assert collect_sorted_rows(itemsets_df) == expected
