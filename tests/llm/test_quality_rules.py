"""Tests for text metrics against a pure Python reference, and for host filtering with known failure rates."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from tallyhouse.llm.quality_rules import (
    TEXT_METRIC_COLUMNS,
    fit_beta_prior,
    evaluate_quality_by_host,
    url_host,
)
from tests.llm.support import generate_text, table, add_conflicting_columns
from tests.support import get_executed_plan, collect_sorted_rows


def create_docs_with_source_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), source=pa.string(), text=pa.string())


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        pos + offset
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_python_reference(spark):
    rng = random.Random(0)
    parts = [
        "a",
        "b",
        "ab",
        "😀",
        "#",
        "<|>",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        " ",
        "\x1c",
    ]
    texts = [
        None,
        "",
        " ",
        "a",
        "a a",
        "a a a",
        "a a a a",
        "x y z " * 30_000,
        generate_text(0, 60_000),
    ]
    texts += ["".join(rng.choices(parts, k=rng.randrange(80))) for _ in range(300)]
    docs_df = add_conflicting_columns(
        create_docs_with_source_df(
            spark, [(n, "host", text) for n, text in enumerate(texts)]
        ),
        "words site kept n_words",
    )
    result_df = evaluate_quality_by_host(docs_df)
    assert collect_sorted_rows(result_df.select("doc_id", *TEXT_METRIC_COLUMNS)) == [
        (n, *measures(text)) for n, text in enumerate(texts)
    ]
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))


def test_values_at_thresholds_pass(spark):
    distinct_words = [f"w{n}" for n in range(50)]
    word_lists = [
        distinct_words,
        distinct_words[:49],
        distinct_words[:25] + ["x"] * 25,
        distinct_words[:24] + ["x"] * 26,
    ]
    result_df = evaluate_quality_by_host(
        create_docs_with_source_df(
            spark, [(n, None, " ".join(words)) for n, words in enumerate(word_lists)]
        )
    )
    assert collect_sorted_rows(result_df.select("doc_id", "base_failed", "kept")) == [
        (n, n % 2 == 1, n % 2 == 0) for n in range(4)
    ]


def test_drops_high_failure_rate_host_only_with_enough_samples(spark):
    host_stats = {
        "spam": (80, 100),
        "unlucky": (2, 3),
        None: (1, 20),
        **{f"fine{n}": (n % 3, 20) for n in range(30)},
    }
    rows = [
        (host, n < failures)
        for host, (failures, size) in host_stats.items()
        for n in range(size)
    ]
    result_df = evaluate_quality_by_host(
        create_docs_with_source_df(
            spark,
            [
                (n, host, "short" if should_fail else generate_text(n, 60))
                for n, (host, should_fail) in enumerate(rows)
            ],
        )
    )
    assert {
        row.host for row in result_df.collect() if not row.kept and not row.base_failed
    } == {"spam"}


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = random.Random(1)
    sizes = [rng.randint(5, 200) for _ in range(4000)]
    hosts_df = table(
        spark,
        [(n, rng.binomialvariate(n, rng.betavariate(2, 8))) for n in sizes],
        n=pa.int64(),
        failures=pa.int64(),
    )
    assert fit_beta_prior(hosts_df) == (
        4000,
        pytest.approx(0.2, abs=0.01),
        pytest.approx(10, rel=0.15),
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    assert (
        evaluate_quality_by_host(
            create_docs_with_source_df(
                spark,
                [(1, "a", generate_text(1, 60))] * 2
                + [(None, "b", generate_text(2, 60))],
            )
        )
        .where("kept")
        .count()
        == 3
    )
    assert evaluate_quality_by_host(create_docs_with_source_df(spark, [])).count() == 0


def test_url_host_extracts_normalized_host(spark):
    urls_df = table(
        spark,
        [("https://WWW.Example.org:8080/a?b",), ("not a url",), (None,)],
        url=pa.string(),
    )
    assert collect_sorted_rows(urls_df.select(url_host("url"))) == [
        (None,),
        (None,),
        ("example.org",),
    ]
