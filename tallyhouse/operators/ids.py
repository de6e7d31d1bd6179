"""Generate collision-free 64-bit ids for new keys without a global sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUM_BUCKETS = 16_384
_MAX_ID = 2**63 - 1
_HEADROOM = 2**42


def next_free_id_expr(id_col: str) -> Column:
    """Return an aggregate expression for the start of a large range of ids unused in ``id_col``.

    This is the maximum id plus one, unless that leaves too little headroom below the 64-bit limit.
    """
    limit = _MAX_ID - _HEADROOM
    return F.expr(f"""CASE WHEN max({id_col}) IS NULL THEN 1
                 WHEN max({id_col}) < {limit} THEN max({id_col}) + 1
                 WHEN min({id_col}) > -{limit} THEN min({id_col}) - {_HEADROOM}
                 ELSE raise_error('no run of unused ids is left in {id_col}') END""")


def get_next_free_id(df: DataFrame, id_col: str) -> int:
    """Return the start of a large range of ids unused in ``id_col``."""
    return df.agg(next_free_id_expr(id_col)).first()[0]


def assign_ids(
    df: DataFrame, id_col: str, key_cols: Sequence[str], first_id: int
) -> DataFrame:
    """Fill nulls in ``id_col`` with unique ids from ``first_id`` upwards. Each new key must appear at most once.

    Keys are hashed into ``n`` buckets that number their rows independently, and bucket ``b`` uses the
    offsets ``b``, ``b + n``, ``b + 2 * n`` and so on. Ids therefore have gaps, and they depend only on the
    set of new keys, so task retries and reruns produce the same ids.
    """
    key_sql = ", ".join(key_cols)
    bucket = f"pmod(xxhash64({key_sql}), {_NUM_BUCKETS})"
    row_index = f"row_number() OVER (PARTITION BY {bucket} ORDER BY {id_col} NULLS FIRST, {key_sql}) - 1L"
    return df.withColumn(
        id_col,
        F.expr(
            f"coalesce({id_col}, {first_id}L + ({row_index}) * {_NUM_BUCKETS} + {bucket})"
        ),
    )
