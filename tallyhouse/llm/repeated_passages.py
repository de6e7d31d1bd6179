"""Suffix-array deduplication: remove every byte covered by a long substring that is repeated in the corpus.

Only ties in the suffix array matter, so suffixes are sorted per bucket and only on their first ``length``
bytes, called a window. A run is a range of consecutive windows.

1. Assign every window to an initial q-gram bucket. Positions are shuffled without their text, and windows
   in single-occurrence buckets, which make up most of a corpus, are pruned.
2. Extract the bytes of the remaining candidate runs, then count and deduplicate identical runs.
3. Split buckets that are still too large for a task by longer q-grams, up to the whole window.
4. Sort whole buckets by bucket-pointer refinement to find the candidate windows that are actually unique.

Hashes only determine which windows are compared. Equality is always checked on the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import flatten_bytes, slice_batches, find_true_runs
from tallyhouse.llm.columns import ROW_KEY, null_to_empty, row_key
from tallyhouse.llm.suffix_buckets import (
    WORD_BYTES,
    bucket_window_runs,
    flag_unique_windows,
)
from tallyhouse.llm.tables import get_shuffle_partitions, write_staging_table
from tallyhouse.operators.joins import broadcast_by_row_count
from tallyhouse.session import materialize

_LOCATION_SCHEMA = "id_key long, text_key long, start long, windows long"
_SORT_BATCH_BYTES = 512 << 10
_SHARDS_PER_PARTITION = 4
# Each rebucketing of a skewed bucket reduces a window's candidate anchors by this factor.
_NARROWING = 12


def find_repeated_passages(
    documents: DataFrame, length: int = 200, bucket_bytes: int = 256 << 10
) -> DataFrame:
    """Return each input row as the struct ``document``, with ``n_bytes``, ``n_removed``, ``spans`` and ``kept``.

    A byte of the UTF-8 ``text`` is removed if it is covered by a substring of ``length`` bytes that also occurs
    elsewhere, in the same document or another. All occurrences are removed, including overlapping ones.
    ``spans`` holds the maximal removed ranges as (``start``, exclusive ``end``) and ``kept`` the bytes around
    them. ``bucket_bytes`` bounds the work per task and never changes the result.

    Nothing is removed from null or short texts. Every row is a separate document, even with a null or duplicate
    id, so duplicate rows count as repeats. Other columns are passed through. Empty input produces empty output.
    """
    if length < WORD_BYTES:
        raise ValueError(f"a repeat must be at least {WORD_BYTES} bytes long")
    text_bytes = null_to_empty("text").cast("binary").alias("bytes")
    texts = documents.select(*row_key(), text_bytes)
    initial_qgram_length, *longer_qgram_lengths = _get_qgram_lengths(length)

    candidate_runs = write_staging_table(
        _extract_run_bytes(
            texts, _find_candidate_runs(texts, length, initial_qgram_length), length
        ),
        "suspects",
    )
    deduplicated_runs = _deduplicate_runs(candidate_runs.withColumn("copies", F.lit(1)))
    unique_runs = _find_unique_runs(
        _split_skewed_buckets(
            deduplicated_runs, length, longer_qgram_lengths, bucket_bytes
        ),
        length,
    )

    keyed_docs = documents.select(*row_key(), F.struct("*").alias("document"))
    docs_with_spans = keyed_docs.join(
        _compute_duplicate_spans(candidate_runs, unique_runs, length), ROW_KEY, "left"
    ).select(
        "document",
        null_to_empty("document.text").cast("binary").alias("bytes"),
        F.expr("coalesce(spans, array()) AS spans"),
    )
    return docs_with_spans.selectExpr(
        "document",
        "bigint(length(bytes)) AS n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "spans",
        """zip_with(array_prepend(spans.end, 0L), array_append(spans.start, bigint(length(bytes))),
                    (start, end) -> substring(bytes, int(start + 1), int(end - start))) AS kept""",
    )


def concat_retained_bytes(retained_parts: Column | str) -> Column:
    """Concatenate the retained parts. A removed span may split a character, so the result may be invalid UTF-8."""
    return F.array_join(
        F.transform(retained_parts, lambda part: part.cast("string")), ""
    ).cast("binary")


def remove_repeated_passages(
    documents: DataFrame, length: int = 200, keep_empty: bool = True
) -> DataFrame:
    """Remove the spans found by ``find_repeated_passages`` from ``text``, along with any characters they split.

    If ``keep_empty`` is false, drop documents with no bytes left, including those that were already empty.
    """
    passages = find_repeated_passages(documents, length)
    if not keep_empty:
        passages = passages.filter("n_removed < n_bytes")
    parts = F.transform("kept", _decode_complete_characters)
    text = F.when(F.size("spans") == 0, F.col("document.text")).otherwise(
        F.array_join(parts, "")
    )
    updated_document = F.col("document").withField("text", text).alias("document")
    return passages.select(updated_document).select("document.*")


def _decode_complete_characters(part: Column) -> Column:
    """Decode UTF-8 bytes, dropping any partial character at either end."""

    def count_partial_bytes(edge_bytes: Column, hex_pattern: str) -> Column:
        return F.shiftright(
            F.length(F.regexp_extract(F.hex(edge_bytes), hex_pattern, 0)), 1
        )

    num_leading = count_partial_bytes(F.substring(part, 1, 3), "^([89AB].)*")
    num_trailing = count_partial_bytes(
        F.substring(part, -3, 3), "([C-F].|[EF].[89AB].|F.[89AB].[89AB].)$"
    )
    return F.make_valid_utf8(
        F.substring(
            part, num_leading + 1, F.length(part) - num_leading - num_trailing
        ).cast("string")
    )


def _get_qgram_lengths(length: int) -> list[int]:
    """Return increasing q-gram lengths, from about a third of a window up to its full length."""
    qgram_lengths = [max(WORD_BYTES, 1 << (length // 3).bit_length() - 1)]
    while qgram_lengths[-1] < length:
        qgram_lengths.append(length - (length - qgram_lengths[-1]) // _NARROWING)
    return qgram_lengths


def _find_candidate_runs(texts: DataFrame, length: int, qgram_length: int) -> DataFrame:
    """Return the location and ``bucket`` of every run whose bucket also occurs elsewhere.

    A task that sees a bucket more than once already knows it is shared. It leaves one run unsalted
    (``lane`` 0) so that runs from other tasks still find a match, and salts the rest so that a frequent
    passage does not cause partition skew.
    """

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared_buckets = np.empty(0, np.int64)
        for batch in slice_batches(batches, "bytes"):
            for runs in bucket_window_runs(
                *flatten_bytes(batch["bytes"]), length, qgram_length
            ):
                is_known_shared = np.isin(runs.bucket, shared_buckets)
                is_first_in_bucket = np.zeros_like(is_known_shared)
                is_first_in_bucket[np.unique(runs.bucket, return_index=True)[1]] = True
                shared_buckets = np.union1d(shared_buckets, runs.bucket[runs.recurs])
                columns = [
                    runs.start,
                    runs.windows,
                    runs.bucket,
                    runs.recurs | is_known_shared,
                    is_first_in_bucket & ~is_known_shared,
                ]
                yield pa.record_batch(
                    [*batch.select(ROW_KEY).take(runs.text).columns, *columns],
                    [*ROW_KEY, "start", "windows", "bucket", "shared", "home"],
                )

    return (
        # Sort so that salting is deterministic across task retries.
        texts.sortWithinPartitions(ROW_KEY)
        .mapInArrow(
            assign_buckets,
            f"{_LOCATION_SCHEMA}, bucket long, shared boolean, home boolean",
        )
        .withColumn("lane", F.expr("if(home, 0, hash(id_key, start))"))
        .withColumn("met", F.expr("count(*) OVER (PARTITION BY bucket, lane)"))
        .filter("shared OR met > 1")
    )


def _extract_run_bytes(texts: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """Join the runs to their texts and extract the ``bytes`` each run covers."""
    runs_by_doc = runs.groupBy(ROW_KEY).agg(
        F.expr("collect_set(struct(start, windows, bucket)) AS stretches")
    )
    substring_sql = (
        f"substring(bytes, int(s.start + 1), int(s.windows + {length - 1})) AS bytes"
    )
    return texts.join(runs_by_doc, ROW_KEY).selectExpr(
        *ROW_KEY,
        f"inline(transform(stretches, s -> struct(s.start, s.windows, s.bucket, {substring_sql})))",
    )


def _deduplicate_runs(runs: DataFrame) -> DataFrame:
    """Return one row per distinct run. Its location is only meaningful when ``copies`` is 1."""
    location_aggs = (
        F.min(column).alias(column) for column in (*ROW_KEY, "start", "windows")
    )
    return write_staging_table(
        runs.groupBy("bucket", "bytes").agg(
            F.sum("copies").alias("copies"), *location_aggs
        ),
        "stretches",
    )


def _split_skewed_buckets(
    runs: DataFrame, length: int, qgram_lengths: list[int], bucket_bytes: int
) -> DataFrame:
    """Split buckets larger than ``bucket_bytes`` using each of ``qgram_lengths`` in turn, preserving all windows."""
    unskewed_dfs = []
    for qgram_length in qgram_lengths:
        bucket_sizes = runs.groupBy("bucket").agg(
            F.sum(F.col("windows") + length).alias("size")
        )
        skewed_buckets = materialize(
            bucket_sizes.filter(F.col("size") > bucket_bytes).select("bucket")
        )
        num_skewed = skewed_buckets.count()
        if not num_skewed:
            break
        skewed_buckets = broadcast_by_row_count(skewed_buckets, num_skewed)
        unskewed_dfs.append(runs.join(skewed_buckets, "bucket", "left_anti"))
        runs = _deduplicate_runs(
            _rebucket_runs(
                runs.join(skewed_buckets, "bucket", "left_semi"), length, qgram_length
            )
        )
    return reduce(DataFrame.unionByName, unskewed_dfs, runs)


def _rebucket_runs(runs: DataFrame, length: int, qgram_length: int) -> DataFrame:
    def split_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "bytes"):
            data, offsets = flatten_bytes(batch["bytes"])
            for subruns in bucket_window_runs(data, offsets, length, qgram_length):
                parents = batch.drop_columns("bytes").take(subruns.text)
                starts = offsets[subruns.text] + subruns.start
                parts = [
                    data[start:end].tobytes()
                    for start, end in zip(starts, starts + subruns.windows + length - 1)
                ]
                columns = [
                    parents["start"].to_numpy() + subruns.start,
                    subruns.windows,
                    subruns.bucket,
                    parts,
                ]
                yield pa.record_batch(
                    [*parents.select(ROW_KEY).columns, *columns, parents["copies"]],
                    [*ROW_KEY, "start", "windows", "bucket", "bytes", "copies"],
                )

    return runs.mapInArrow(
        split_runs, f"{_LOCATION_SCHEMA}, bucket long, bytes binary, copies long"
    )


def _find_unique_runs(runs: DataFrame, length: int) -> DataFrame:
    """Locate the runs of windows that occur exactly once. Buckets are sorted in evenly sized shards."""

    def sort_shard(shard: pa.Table) -> pa.Table:
        buckets = shard["bucket"].to_numpy()
        shard = shard.filter(np.isin(buckets, buckets[shard["copies"].to_numpy() == 1]))
        if not shard.num_rows:
            return shard.select([*ROW_KEY, "start", "windows"])
        data, offsets = flatten_bytes(shard["bytes"].combine_chunks())
        run_starts, run_ends = find_true_runs(
            flag_unique_windows(data, offsets, shard["copies"].to_numpy(), length)
        )
        row_indices = np.searchsorted(offsets, run_starts, "right") - 1
        starts_in_doc = (
            shard["start"].to_numpy()[row_indices] + run_starts - offsets[row_indices]
        )
        keys = shard.select(ROW_KEY).take(row_indices)
        return pa.table(
            [*keys.columns, starts_in_doc, run_ends - run_starts],
            [*ROW_KEY, "start", "windows"],
        )

    total_bytes = runs.agg(F.sum(F.col("windows") + length)).first()[0] or 0
    num_shards = max(
        total_bytes // _SORT_BATCH_BYTES,
        _SHARDS_PER_PARTITION * get_shuffle_partitions(runs),
    )
    sharded = runs.withColumn("shard", F.pmod(F.xxhash64("bucket"), F.lit(num_shards)))
    return sharded.groupBy("shard").applyInArrow(sort_shard, _LOCATION_SCHEMA)


def _compute_duplicate_spans(
    candidate_runs: DataFrame, unique_runs: DataFrame, length: int
) -> DataFrame:
    """Return each document's maximal byte ranges covered by candidate windows that are not unique.

    A duplicate run starts where a candidate run starts or a unique run ends, and ends where a candidate run
    ends or a unique run starts. After sorting, the n-th start pairs with the n-th end.
    """
    boundaries = candidate_runs.selectExpr(
        *ROW_KEY, "start AS opens", "start + windows AS closes"
    ).union(unique_runs.selectExpr(*ROW_KEY, "start + windows", "start"))
    runs_sql = "arrays_zip(sort_array(marks.opens), sort_array(marks.closes))"
    return (
        boundaries.groupBy(ROW_KEY)
        .agg(F.expr("collect_set(struct(opens, closes)) AS marks"))
        .selectExpr(*ROW_KEY, f"filter({runs_sql}, run -> run.`0` < run.`1`) AS runs")
        .selectExpr(
            *ROW_KEY,
            "runs.`0` AS starts",
            f"transform(runs.`1`, close -> close + {length - 1}) AS ends",
        )
        .selectExpr(
            *ROW_KEY,
            "filter(starts, (start, i) -> i = 0 OR start > get(ends, i - 1)) AS start",
            "filter(ends, (end, i) -> coalesce(end < get(starts, i + 1), true)) AS end",
        )
        .selectExpr(*ROW_KEY, "arrays_zip(start, end) AS spans")
    )
