"""Tests for the compression-based quality classifier on held-out labels and degenerate training sets."""

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.quality_classifier import fit_classifier
from tallyhouse.llm.tables import read_table
from tests.llm.support import documents, generate_text, table, add_conflicting_columns


def create_labels_df(spark, rows):
    return table(spark, list(rows), doc_id=pa.int64(), quality=pa.int32())


def generate_low_quality_text(seed, num_words):
    # Synthetic text, deliberately corrupted for the test.
    return generate_text(seed, num_words).upper().replace(" ", "!!! ")


def scores(spark, classifier, texts):
    scored_df = documents(spark, enumerate(texts)).select(
        "doc_id", classifier.score("text")
    )
    return [score for _, score in sorted(scored_df.collect())]


def test_predicts_held_out_labels_with_calibrated_scores(spark, large_dir):
    scored_df = (
        queries.quality_scores(spark, large_dir)
        .filter("held_out")
        .join(read_table(spark, large_dir, "labels"), "doc_id")
    )
    score, predicted, label = np.array(
        scored_df.select("score", "predicted", "quality").collect()
    ).T
    assert (predicted == label).mean() > 0.98
    assert predicted[label == 1].mean() > 0.99 and predicted[label == 0].mean() < 0.1
    assert ((score - label) ** 2).mean() < 0.02 and score.mean() == pytest.approx(
        label.mean(), abs=0.02
    )


def test_scores_full_text_and_ignores_duplicate_or_invalid_training_rows(spark):
    rows = [
        (n, generate_text(n, 150) if n % 2 else generate_low_quality_text(n, 150))
        for n in range(120)
    ]
    labels = [(n, n % 2) for n in range(120)]
    classifier = fit_classifier(documents(spark, rows), create_labels_df(spark, labels))
    dirty_df = add_conflicting_columns(
        documents(spark, [*rows, *rows[:9], (None, "no id"), (200, None)]),
        "quality draw size",
    )
    assert (
        fit_classifier(
            dirty_df,
            create_labels_df(
                spark, [*labels, *labels[:9], (None, 1), (200, None), (300, 0)]
            ),
        )
        == classifier
    )

    text_with_bad_suffix = generate_text(500, 1000) + generate_low_quality_text(
        501, 100_000
    )
    good, bad, long, empty, null = scores(
        spark,
        classifier,
        [
            generate_text(502, 150),
            generate_low_quality_text(503, 150),
            text_with_bad_suffix,
            "",
            None,
        ],
    )
    assert good > 0.9 and bad < 0.1 and long < 0.1 and 0 <= empty == null <= 1


@pytest.mark.parametrize(
    "labels, expected", [([], 0.5), ([(0, 1), (1, 1)], 0.75), ([(0, 0), (2, 1)], 0.5)]
)
def test_falls_back_to_class_prior_when_a_class_has_no_text(spark, labels, expected):
    classifier = fit_classifier(
        documents(spark, enumerate(["one", "two", None])),
        create_labels_df(spark, labels),
    )
    assert scores(spark, classifier, [generate_text(0, 50), None]) == pytest.approx(
        [expected] * 2
    )


def test_handles_minimal_training_set_and_empty_input(spark):
    labels_df = create_labels_df(spark, [(0, 1), (1, 0)])
    classifier = fit_classifier(
        documents(spark, enumerate(["plain words", "!!!"])), labels_df
    )
    assert all(
        0 < score < 1 for score in scores(spark, classifier, ["plain words", ""])
    )
    assert scores(spark, fit_classifier(documents(spark, []), labels_df), []) == []
