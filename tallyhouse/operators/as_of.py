"""Point-in-time (as-of) joins between events and the versions valid at the event time.

Implemented as an equi-join on key and period, with the validity interval as a range condition. Each key's
periods span a few dozen of its versions on average, so most keys have only one. An event is compared only with
the versions that overlap its period, and exploding versions by period at most triples a key's row count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import MAX_TIMESTAMP, timestamp_literal
from tallyhouse.operators.joins import broadcast_if_small

_VERSIONS_PER_PERIOD = 32


@dataclass(frozen=True)
class VersionedRows:
    """Versioned ``rows``, each valid for its ``key`` over the interval [``effective_from``, ``effective_to``).

    ``grids`` defines the periods for keys that have more than one, and is None if there are no such keys.
    """

    rows: DataFrame
    key: str
    grids: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, key: str) -> VersionedRows:
        """Prepare ``df`` for repeated joins. Empty or reversed intervals match no events and are dropped."""
        df = df.filter("effective_from < effective_to")
        long_histories = (
            df.groupBy(key).count().filter(f"count > {_VERSIONS_PER_PERIOD}")
        )
        return cls(
            df,
            key,
            (
                None
                if long_histories.isEmpty()
                else broadcast_if_small(_build_period_grids(df, key))
            ),
        )

    def known_as(self, key_mapping: DataFrame, new_key: str) -> VersionedRows:
        """Re-key the versions by ``new_key``. ``key_mapping`` maps each new key to one existing key."""

        def rekey(df: DataFrame) -> DataFrame:
            return df.join(key_mapping.select(self.key, new_key), self.key).drop(
                self.key
            )

        return VersionedRows(
            rekey(self.rows),
            new_key,
            None if self.grids is None else broadcast_if_small(rekey(self.grids)),
        )

    def join(self, events: DataFrame, ts_col: str, how: str = "inner") -> DataFrame:
        """Join each event to the attributes of every version of its key that is valid at ``ts_col``."""
        versions, join_keys = self.rows, [self.key]
        if self.grids is not None:
            periods_sql = f"explode(sequence({_period('effective_from')}, {_period('effective_to')}))"
            events = self._with_period(events, _period(ts_col))
            versions = self._with_period(versions, periods_sql)
            join_keys.append("_period")
        aliases = {
            name: f"_version_{name}"
            for name in (*join_keys, "effective_from", "effective_to")
        }
        same_key = " AND ".join(f"{name} = {aliases[name]}" for name in join_keys)
        cond = F.expr(
            f"{same_key} AND {aliases['effective_from']} <= {ts_col} AND {ts_col} < {aliases['effective_to']}"
        )
        return events.join(versions.withColumnsRenamed(aliases), cond, how).drop(
            "_period", *aliases.values()
        )

    def join_through(
        self,
        events: DataFrame,
        owners: DataFrame,
        on: str,
        ts_col: str,
        how: str = "inner",
        few_owners: bool = False,
    ) -> DataFrame:
        """Like ``join``, but look up each event's key by joining to ``owners`` using the column ``on``.

        If all histories are short, they are attached to ``owners`` as arrays to avoid shuffling the events by key.
        With ``few_owners``, that result is measured and broadcast if it is small enough.
        """
        if self.grids is not None:
            return self.join(events.join(owners, on, how), ts_col, how)
        version = F.struct(*(name for name in self.rows.columns if name != self.key))
        owners = owners.join(
            self.rows.groupBy(self.key).agg(F.collect_list(version).alias("_history")),
            self.key,
            how,
        )
        joined = events.join(
            broadcast_if_small(owners) if few_owners else owners, on, how
        )
        matches = F.expr(
            f"filter(_history, held -> held.effective_from <= {ts_col} AND {ts_col} < held.effective_to)"
        )
        inline_fn = F.inline if how == "inner" else F.inline_outer
        return joined.select("*", inline_fn(matches)).drop(
            "_history", "effective_from", "effective_to"
        )

    def _with_period(self, df: DataFrame, period_sql: str) -> DataFrame:
        return df.join(self.grids, self.key, "left").selectExpr(
            *df.columns, f"{period_sql} AS _period"
        )


def _build_period_grids(versions: DataFrame, key: str) -> DataFrame:
    """Return the first change, last change and period width, in microseconds, for keys needing multiple periods."""
    closed_at = F.when(
        F.col("effective_to") < timestamp_literal(MAX_TIMESTAMP), F.col("effective_to")
    )
    mean_length = "(known_length + open_versions * _last) / versions"
    return (
        versions.withColumns(
            {"start": F.unix_micros("effective_from"), "end": F.unix_micros(closed_at)}
        )
        .groupBy(key)
        .agg(
            F.expr("count(*) AS versions"),
            F.expr("min(start) AS _first"),
            F.expr("max(coalesce(end, start)) AS _last"),
            F.expr("CAST(count_if(end IS NULL) AS decimal(12,0)) AS open_versions"),
            F.expr(
                "sum(CAST(zeroifnull(end) - start AS decimal(19,0))) AS known_length"
            ),
        )
        .filter(f"versions > {_VERSIONS_PER_PERIOD}")
        .selectExpr(
            key,
            "_first",
            "_last",
            f"bigint(least({_VERSIONS_PER_PERIOD} * ({mean_length}), _last - _first)) + 1 AS _width",
        )
    )


def _period(ts_col: str) -> str:
    """Return SQL for the period index of ``ts_col``, clamped to the key's history. Keys without a grid get 0."""
    return f"zeroifnull((greatest(least(unix_micros({ts_col}), _last), _first) - _first) div _width)"
