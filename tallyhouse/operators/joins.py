"""Skew-tolerant joins, with broadcast and Bloom filter helpers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import materialize

BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 64 << 20
SIEVE_WORDS = 500_000
BLOOM_FILTER_MIN_BYTES = 1 << 20

_VARIABLE_LENGTH_TYPES = ("string", "binary", "array", "map", "struct")


def lookup(
    rows: DataFrame, table: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per key, allowing Spark to split skewed keys.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from a
    shuffle. A side just aggregated or joined on the same key would skip its shuffle, leaving the hot key
    in one task. Prepending a hash to the join key forces a shuffle on both sides, and the hash sorts
    faster than strings with a common prefix. A ``table`` that turns out small is broadcast as usual.
    """
    key = [key] if isinstance(key, str) else list(key)
    key_hash = f"hash({', '.join(key)}) AS _spread"
    return (
        rows.selectExpr("*", key_hash)
        .join(table.selectExpr("*", key_hash), ["_spread", *key], how)
        .drop("_spread")
    )


def lookup_by_derived_key(
    rows: DataFrame, table: DataFrame, key: Mapping[str, str], how: str = "inner"
) -> DataFrame:
    """Like ``lookup``, but ``key`` maps each key column of ``table`` (dropped from the result) to SQL over ``rows``.

    The join key is computed both before and after the shuffle to avoid shuffling a second copy of it.
    """
    join_exprs = {f"hash({', '.join(key)})": f"hash({', '.join(key.values())})", **key}
    return rows.join(
        table,
        F.expr(" AND ".join(f"{col} = ({sql})" for col, sql in join_exprs.items())),
        how,
    ).drop(*key)


def broadcast_by_row_count(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a materialized ``df`` of ``row_count`` rows if it is small; otherwise return it as is."""
    if row_count > BROADCAST_ROWS:
        return df
    return (
        _broadcast_by_measured_size(df)
        if row_count and _variable_length_columns(df)
        else F.broadcast(df)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize and measure a ``df`` whose size Spark cannot estimate; broadcast it if small to avoid a shuffle."""
    return _broadcast_by_measured_size(materialize(df))


def _broadcast_by_measured_size(df: DataFrame) -> DataFrame:
    lengths = (
        f"zeroifnull(octet_length(string(`{name}`)))"
        for name in _variable_length_columns(df)
    )
    row_count, size_bytes = df.selectExpr(
        "count(*)", f"zeroifnull(sum({' + '.join(['0L', *lengths])}))"
    ).first()
    return (
        F.broadcast(df)
        if row_count <= BROADCAST_ROWS and size_bytes <= BROADCAST_BYTES
        else df
    )


def _variable_length_columns(df: DataFrame) -> list[str]:
    return [
        name for name, dtype in df.dtypes if dtype.startswith(_VARIABLE_LENGTH_TYPES)
    ]


def apply_bloom_filter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``rows`` with a Bloom filter built from ``keys``, keeping every match without shuffling ``rows``.

    Each key sets three bits in one of ``SIEVE_WORDS`` words, so the broadcast size is bounded for any number of
    keys. The false positive rate grows with the number of keys, so an exact join must follow.
    """
    dtypes = dict(rows.dtypes)
    key_hash = f"xxhash64({', '.join(f'CAST(`{name}` AS {dtypes[name]})' for name in keys.columns)})"
    word_idx = f"pmod({key_hash}, {SIEVE_WORDS})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    bloom_filter = keys.groupBy(F.expr(f"{word_idx} AS _word")).agg(
        F.expr(f"bit_or({mask}) AS _bits")
    )
    return rows.join(
        F.broadcast(bloom_filter),
        F.expr(f"_word = {word_idx} AND (_bits | {mask}) = _bits"),
        "left_semi",
    )


def apply_bloom_filter_if_large(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Like ``apply_bloom_filter``, but skip filtering when shuffling ``df`` is cheaper than building the filter."""
    return (
        apply_bloom_filter(df, keys)
        if _estimate_input_bytes(df) >= BLOOM_FILTER_MIN_BYTES
        else df
    )


def prefilter_by_keys(
    df: DataFrame, keys: DataFrame, sources: Sequence[DataFrame]
) -> DataFrame:
    """Return a superset of the rows in ``df`` that match ``keys``, which are derived from ``sources``.

    An outer join from a few rows to a large table shuffles that table. If the sources are much smaller,
    their keys are applied as a Bloom filter to the scan of ``df``, so only likely matches reach the join.
    """
    if 4 * sum(map(_estimate_input_bytes, sources)) > _estimate_input_bytes(df):
        return df
    return apply_bloom_filter(df, keys)


def _estimate_input_bytes(rows: DataFrame) -> int:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
