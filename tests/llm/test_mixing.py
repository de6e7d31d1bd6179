"""Tests that source targets match iterative budget redistribution and row counts match the sampling rates."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.columns import word_count
from tallyhouse.llm.mixing import mix_sources, compute_sampling_rates
from tests.llm.support import documents, table, add_conflicting_columns
from tests.support import get_executed_plan, collect_sorted_rows


def create_doc_sizes_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), source=pa.string(), size=pa.int64())


def compute_expected_allocation(sizes, budget, max_rate):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = budget * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: max_rate * sizes[source]
            for source in uncapped_weights
            if shares[source] > max_rate * sizes[source]
        }
        if not newly_capped:
            return {**capped, **shares}
        capped.update(newly_capped)


@pytest.mark.parametrize("budget", [0.2, 1.5, 3])
def test_targets_match_iterative_redistribution(spark, budget):
    rng = random.Random(0)
    names = [None, "", "B", "a", "é", "￿", "😀", *(f"s{n}" for n in range(25))]
    sizes = {name: rng.choice([0, 40, 40, rng.randrange(5000)]) for name in names}
    docs_df = create_doc_sizes_df(
        spark, [(n, name, size or None) for n, (name, size) in enumerate(sizes.items())]
    )
    targets = dict(
        compute_sampling_rates(docs_df, F.col("size"), (5, 2, 1), budget, 2)
        .select("source", "target")
        .collect()
    )
    assert targets == pytest.approx(compute_expected_allocation(sizes, budget, 2))


def test_sampling_matches_rates_and_is_deterministic(spark):
    docs_df = add_conflicting_columns(
        create_doc_sizes_df(
            spark, [(n, ("a", None, "unnamed")[n % 3], 10) for n in range(9000)]
        ),
        "key rate copies document",
    )
    options = {
        "size": F.col("size"),
        "weights": {"a": 9, None: 1},
        "budget": 1,
        "max_rate": 4,
    }
    mixed_df = mix_sources(docs_df, **options)
    assert mixed_df.columns == docs_df.columns and not re.search(
        "Python|Arrow|Pandas", get_executed_plan(mixed_df)
    )
    copies = Counter(row[:2] for row in collect_sorted_rows(mixed_df))
    assert {(source, count) for (_, source), count in copies.items()} == {
        ("a", 2),
        ("a", 3),
        (None, 1),
    }
    assert Counter(source for _, source in copies.elements()) == pytest.approx(
        {"a": 8100, None: 900}, abs=100
    )
    assert (
        collect_sorted_rows(mix_sources(docs_df.repartition(5), **options))
        == collect_sorted_rows(mixed_df)
        != collect_sorted_rows(mix_sources(docs_df, **options, seed=1))
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    options = {"size": F.col("size"), "weights": [1], "budget": 2, "max_rate": 2}
    assert (
        mix_sources(
            create_doc_sizes_df(
                spark, [(1, "a", 5), (1, "a", 5), (None, "a", 5), (2, "void", 0)]
            ),
            **options,
        ).count()
        == 6
    )
    assert mix_sources(create_doc_sizes_df(spark, []), **options).count() == 0


def test_word_count_splits_on_ascii_whitespace(spark):
    docs_df = documents(spark, enumerate([None, "", " a b\x0bc\r\n", "w " * 500_000]))
    assert collect_sorted_rows(docs_df.select("doc_id", word_count("text"))) == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 500_000),
    ]


def test_query_matches_targets_within_tolerance(spark, large_dir):
    mixed_df = queries.source_mix(spark, large_dir)
    assert mixed_df.where("taken NOT IN (0, size, 2 * size)").count() == 0
    sources = (
        mixed_df.groupBy("source", "source_size", "target")
        .agg(F.sum("taken").alias("taken"))
        .collect()
    )
    targets = {row.source: row.target for row in sources}
    assert targets == pytest.approx(
        compute_expected_allocation(
            {row.source: row.source_size for row in sources}, 1.5, 2
        )
    )
    assert {row.source: row.taken for row in sources} == pytest.approx(
        targets, rel=0.15
    )
