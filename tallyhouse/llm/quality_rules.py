"""Quality rules for single documents, and verdicts on the hosts that they come from. Built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import WORD_PATTERN, null_to_empty, words
from tallyhouse.llm.tables import write_staging_table
from tallyhouse.operators.joins import broadcast_by_row_count, lookup
from tallyhouse.session import materialize

TEXT_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# The prior counts as at least and at most this many documents.
_PRIOR_STRENGTH_RANGE = (1.0, 1e6)


def url_host(url: Column | str) -> Column:
    """The lower-case host of a URL without a leading ``www.``, or null if it has none."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def compute_text_metrics(rows: DataFrame, *carried: str) -> DataFrame:
    """The ``carried`` columns and the ``MEASURES`` of each row's ``text``; all are 0 for a null or empty one.

    ``n_dup_lines`` counts lines with a word that equal an earlier line. ``n_repeat_words`` counts the words
    within three-word windows that the text holds twice or more. Sorting a text's windows makes equal ones
    neighbours, so the cost is n log n in its length and nothing is shuffled.
    """

    def same_window(offset: str) -> str:
        return " AND ".join(
            f"window.`{word}` = get(windows, i {offset}).`{word}`" for word in "210"
        )

    split = rows.select(
        F.struct(*carried).alias("carried"),
        words("text").alias("words"),
        F.filter(
            F.split(null_to_empty("text"), "\n"), lambda line: line.rlike(WORD_PATTERN)
        ).alias("lines"),
        F.regexp_count(null_to_empty("text"), F.lit("[#*$%&|<>]")).alias("n_symbols"),
    )
    # The two last windows are padded with nulls and so equal no other.
    windows = split.selectExpr(
        "*",
        """sort_array(arrays_zip(
            slice(words, 1, size(words)), slice(words, 2, size(words)), slice(words, 3, size(words)),
            sequence(0, size(words))
        )) AS windows""",
    )
    repeated = f"filter(windows, (window, i) -> ({same_window('- 1')}) OR ({same_window('+ 1')})).`3`"
    return windows.selectExpr(
        "carried.*",
        "bigint(size(words)) AS n_words",
        "bigint(length(array_join(words, ''))) AS word_chars",
        "bigint(n_symbols) AS n_symbols",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
        f"bigint(size(array_distinct(flatten(transform({repeated}, at -> sequence(at, at + 2)))))) AS n_repeat_words",
    )


def evaluate_quality_by_host(
    documents: DataFrame,
    host: Column | str = "source",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_host_rate: float = 0.5,
) -> DataFrame:
    """Judge each document by its own text and by how often the documents of its ``host`` fail.

    A document has ``base_failed`` if it is shorter than ``min_words`` or more than ``max_repeat_percent``
    of its words repeat. ``host_rate`` is its host's share of such failures, shrunk towards a beta prior
    that is fitted to all hosts, so that a few failures do not condemn a small host. A document is ``kept``
    unless it failed or that rate is above ``max_host_rate``.

    Returns one row per input row with ``doc_id``, the ``MEASURES``, ``base_failed``, ``kept``, ``host`` and
    ``host_rate``. Null and empty texts fail, documents without a host form one host, repeated rows each
    count, a value exactly at a limit passes, and other columns are ignored. No rows give no rows.
    """
    # Wrapped in an array, a null host is a key like any other.
    measured = compute_text_metrics(
        documents.select("doc_id", F.array(host).alias("site"), "text"),
        "doc_id",
        "site",
    )
    failed = F.expr(
        f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    )
    judged = write_staging_table(measured, "measures").withColumn("base_failed", failed)

    hosts = materialize(
        judged.groupBy("site").agg(
            F.count("*").alias("n"), F.count_if("base_failed").alias("failures")
        )
    )
    host_count, mean, strength = fit_beta_prior(hosts)
    rates = hosts.select(
        "site",
        ((F.col("failures") + mean * strength) / (F.col("n") + strength)).alias(
            "host_rate"
        ),
    )
    return lookup(judged, broadcast_by_row_count(rates, host_count), "site").select(
        "doc_id",
        *TEXT_METRIC_COLUMNS,
        "base_failed",
        (~F.col("base_failed") & (F.col("host_rate") <= max_host_rate)).alias("kept"),
        F.col("site")[0].alias("host"),
        "host_rate",
    )


def fit_beta_prior(hosts: DataFrame) -> tuple[int, float, float]:
    """The number of hosts (``n``, ``failures``), and the mean and strength of a beta prior of their rates.

    By the method of moments: what sampling alone does not explain of the spread between the hosts' rates
    is the spread of the prior. Hosts that differ only by chance get the strongest prior.
    """
    count, mean, variance, by_chance = hosts.selectExpr(
        "count(*)", "avg(failures / n)", "var_pop(failures / n)", "avg(1 / n)"
    ).first()
    weakest, strongest = _PRIOR_STRENGTH_RANGE
    if not count or not variance or by_chance == 1:
        return count, mean or 0.0, strongest
    correlation = (variance / (mean * (1 - mean)) - by_chance) / (1 - by_chance)
    return count, mean, max(weakest, 1 / max(correlation, 1 / (strongest + 1)) - 1)
