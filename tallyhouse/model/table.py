"""The table definition class and shared column types."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

ID = "bigint"
COUNT = "bigint"
DIGEST = "binary"
TEXT = "string"
TIME = "timestamp"
MONEY = "decimal(14,2)"
QUANTITY = "decimal(10,2)"
PERCENT = "decimal(6,2)"

# The single partition value used for unpartitioned tables.
WHOLE_TABLE_PARTITION = 0


@dataclass(frozen=True)
class Table:
    """A table definition: ordered column types, primary key and an optional integer partition column."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    partition: str | None = None

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    @property
    def attributes(self) -> list[str]:
        """The non-key, non-partition columns, which are compared to detect updates."""
        return [
            name
            for name in self.columns
            if name not in self.key and name != self.partition
        ]

    def among(self, partitions: Collection[int]) -> str:
        """Return a SQL predicate that selects the rows in the given partitions."""
        return (
            f"{self.partition or WHOLE_TABLE_PARTITION} IN ({', '.join(map(str, partitions))})"
            if partitions
            else "false"
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from ``df`` in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"cast(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )

    def of(
        self, spark: SparkSession, rows: Iterable[Sequence[object]] = ()
    ) -> DataFrame:
        """Create a DataFrame with this table's schema from a small, possibly empty, collection of literal rows."""
        columns = list(zip(*rows))
        if not columns:
            return (
                spark.range(1)
                .selectExpr(
                    *(f"cast(NULL AS {t}) AS `{c}`" for c, t in self.columns.items())
                )
                .limit(0)
            )
        arrays = [
            pa.array(
                values, None if any(v is not None for v in values) else pa.string()
            )
            for values in columns
        ]
        return self.conform(
            spark.createDataFrame(pa.table(arrays, names=list(self.columns)))
        )


def index_by_name(*tables: Table) -> dict[str, Table]:
    """Return the tables keyed by name, preserving their order."""
    return {table.name: table for table in tables}
