"""Report evaluation metrics for a model and its baseline."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from tallyhouse.sources.layer import save_table

_log = logging.getLogger(__name__)


def report_quality(metric: str, scores: DataFrame, output_dir: str | None) -> None:
    """Save the single row of ``scores`` (``model``, ``baseline``, ``held_out_rows``) as ``quality`` and log it."""
    quality_df = scores.selectExpr(
        f"'{metric}' AS metric",
        "double(model) AS model",
        "double(baseline) AS baseline",
        "held_out_rows",
    )
    saved_df = save_table("quality", quality_df, output_dir)
    if _log.isEnabledFor(logging.INFO):
        _log.info("held-out quality: %s", saved_df.first().asDict())
