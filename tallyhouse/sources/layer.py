"""A layer is a versioned directory of Parquet tables that are published atomically.

Every write goes to a new directory, ``<table>/write=<id>/[<partition>=<value>/]``, and nothing is ever
overwritten. A run commits by creating the manifest ``versions/<n>.json``, which lists the directories of each
table. Readers resolve tables through the manifest, so uncommitted writes are invisible and a snapshot is
unaffected by versions published while it is read. A layer supports one writer at a time.
"""

from __future__ import annotations

import hashlib
import json
import logging
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.lazy import Tables, map_concurrently
from tallyhouse.model.table import WHOLE_TABLE_PARTITION, Table
from tallyhouse.operators.rows import union_all
from tallyhouse.session import new_workspace_path, configure_session
from tallyhouse.sources.files import Folder, WrongFolderError

_log = logging.getLogger(__name__)

MAX_WRITES_PER_PARTITION = 32
MIN_ROWS_PER_FILE = 5_000

# Parquet v2 pages use delta encoding for ids and timestamps.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

# The step name passed to the guard before a batch is published.
PUBLISH = "publish"

# Table name -> write id -> partition values to read from that write.
Contents = dict[str, dict[str, list[int]]]

Guard = Callable[["Batch", str], None]


class Layer:
    """The versioned tables under one directory.

    ``guard`` is called with the batch and the table name before each write, and with ``PUBLISH``
    before publishing. It can raise to abort the run at a point from which a restart is safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tables: Mapping[str, Table],
        guard: Guard | None = None,
    ) -> None:
        self.spark = configure_session(spark)
        self.folder = Folder(spark, path)
        self.tables = tables
        self.guard = guard or (lambda batch, step: None)
        self._last_seen = 0

    def versions(self) -> list[int]:
        """List the published versions, oldest first."""
        return [
            int(name.removesuffix(".json")) for name in self.folder.names("versions")
        ]

    def latest_version(self) -> int:
        """Return the latest published version, or 0. Resumes from the last version seen to avoid a full listing."""
        version = self._last_seen or max(self.versions(), default=0)
        while self.folder.has(_version_file(version + 1)):
            version += 1
        self._last_seen = version
        return version

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot of a published version, by default the latest. Version 0 is the empty layer."""
        version = self.latest_version() if version is None else version
        if version == 0:
            return Snapshot(self, 0, {}, {})
        manifest = json.loads(self.folder.read_text(_version_file(version)))
        if unknown_tables := manifest["contents"].keys() - self.tables.keys():
            raise WrongFolderError(
                f"{self.folder.path} is another kind of folder: it holds the table {min(unknown_tables)}"
            )
        return Snapshot(self, version, manifest["contents"], manifest["notes"])

    def published(self) -> Snapshot:
        """Return the latest snapshot, or raise ``WrongFolderError`` if nothing has been published."""
        snapshot = self.snapshot()
        if not snapshot.version:
            raise WrongFolderError(f"nothing is published under {self.folder.path}")
        return snapshot

    def begin(self, initial: Tables | None = None) -> Batch:
        """Start a batch for the next version. Tables that do not exist yet are seeded from ``initial``."""
        return Batch(self.snapshot(), initial or {})

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List the write directories of finished or abandoned runs unreferenced by the last ``keep_versions`` versions.

        Deleting them is left to the cluster's retention job.
        """
        retained = [
            self.snapshot(version) for version in self.versions()[-keep_versions:]
        ]
        latest = retained[-1].version if retained else 0
        referenced = {
            write_id
            for snapshot in retained
            for writes in snapshot.contents.values()
            for write_id in writes
        }
        return [
            self.folder / f"{name}/write={write_id}"
            for name in self.tables
            for write_id in (
                entry.removeprefix("write=") for entry in self.folder.names(name)
            )
            if write_id not in referenced and int(write_id.partition("-")[0]) <= latest
        ]


class Snapshot(Mapping[str, DataFrame]):
    """One version of a layer, mapping table names to DataFrames. ``notes`` holds the commit metadata."""

    def __init__(
        self, layer: Layer, version: int, contents: Contents, notes: dict[str, Any]
    ) -> None:
        self.layer = layer
        self.version = version
        self.contents = contents
        self.notes = notes

    def read(self, name: str, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a table, optionally pruned to the given partitions. A table that was never written is empty."""
        table = self.layer.tables[name]
        table_dir = self.layer.folder / name
        paths = [
            f"{table_dir}/write={write_id}"
            + (f"/{table.partition}={value}" if table.partition else "")
            for write_id, values in self.contents.get(name, {}).items()
            for value in values
            if partitions is None or value in partitions
        ]
        if not paths:
            return table.of(self.layer.spark)
        reader = self.layer.spark.read.schema(f"{table.schema}, write string").option(
            "basePath", table_dir
        )
        return reader.parquet(*paths).selectExpr(*table.columns)

    def partitions(self, name: str) -> set[int]:
        """Return the partition values for which a table has files."""
        return {
            value for values in self.contents.get(name, {}).values() for value in values
        }

    def is_blank(self, name: str) -> bool:
        """Return whether a table has no files, without running a Spark job."""
        return not self.contents.get(name)

    @property
    def mark(self) -> dict[str, Any]:
        """A fingerprint that lets other layers identify this version, even if its directory is moved or recreated."""
        contents_json = json.dumps(self.contents, sort_keys=True)
        return {
            "version": self.version,
            "digest": hashlib.sha256(contents_json.encode()).hexdigest(),
        }

    def without(self, other: Snapshot) -> Snapshot:
        """Return this snapshot restricted to the directories that ``other`` does not reference."""

        def diff_partitions(name: str, write_id: str) -> list[int]:
            return sorted(
                {*self.contents[name][write_id]}
                - {*other.contents.get(name, {}).get(write_id, ())}
            )

        contents = {
            name: {write_id: diff_partitions(name, write_id) for write_id in writes}
            for name, writes in self.contents.items()
        }
        return Snapshot(self.layer, self.version, contents, self.notes)

    def is_readable(self) -> bool:
        """Return whether all referenced write directories still exist; a retention job may have deleted some."""
        referenced = (
            (name, write_id)
            for name, writes in self.contents.items()
            for write_id, values in writes.items()
            if values
        )
        return all(
            self.layer.folder.has(f"{name}/write={write_id}")
            for name, write_id in referenced
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def __contains__(self, name: object) -> bool:
        return name in self.layer.tables

    def __iter__(self) -> Iterator[str]:
        return iter(self.layer.tables)

    def __len__(self) -> int:
        return len(self.layer.tables)


class Batch(Snapshot):
    """The uncommitted next version of a layer. Its writes are visible only to itself until it is published.

    Different tables may be written from different threads.
    """

    def __init__(self, previous: Snapshot, initial: Tables) -> None:
        super().__init__(
            previous.layer, previous.version + 1, dict(previous.contents), {}
        )
        self.previous = previous
        self._initial = initial

    def _is_initial(self, name: str) -> bool:
        return name in self._initial and name not in self.contents

    def before(self, name: str) -> DataFrame:
        """Read a table as of the start of the batch."""
        if name in self._initial and name not in self.previous.contents:
            return self.layer.tables[name].conform(self._initial[name])
        return self.previous[name]

    def read(self, name: str, partitions: Collection[int] | None = None) -> DataFrame:
        if not self._is_initial(name):
            return super().read(name, partitions)
        df = self.before(name)
        return (
            df
            if partitions is None
            else df.filter(self.layer.tables[name].among(partitions))
        )

    def is_blank(self, name: str) -> bool:
        return super().is_blank(name) and not self._is_initial(name)

    def write(
        self,
        name: str,
        df: DataFrame,
        replacing: Collection[int] = (),
        keeping: DataFrame | None = None,
        sizes: Mapping[int, int] | None = None,
    ) -> None:
        """Append ``df`` to a table, overwriting the partitions listed in ``replacing``.

        ``keeping`` holds the rows to retain from those partitions. They are copied file by file, without a shuffle.
        If ``sizes`` gives a materialised ``df``'s row counts by partition, dense partitions skip the shuffle too.
        """
        self.layer.guard(self, name)
        table = self.layer.tables[name]
        shuffle_dfs, dense_dfs = _split_by_density(
            table, [df], _dense_partitions(df, sizes or {})
        )
        retained_dfs = [] if keeping is None else [table.conform(keeping)]
        if self._is_initial(name):
            initial_df = self.before(name)
            row_counts = (
                dict(initial_df.groupBy(table.partition).count().collect())
                if table.partition
                else {}
            )
            existing_dfs = [
                *retained_dfs,
                initial_df.filter(f"NOT ({table.among(replacing)})"),
            ]
            sparse_dfs, retained_dfs = _split_by_density(
                table, existing_dfs, _dense_partitions(initial_df, row_counts)
            )
            shuffle_dfs += sparse_dfs
        elif fragmented := self._scattered(name) - set(replacing):
            shuffle_dfs = [*shuffle_dfs, self.read(name, fragmented)]
            replacing = {*replacing, *fragmented}
        if table.partition:
            # Rebalancing writes a small partition as one file and splits a large one across tasks.
            # Sorting by key within each file lets selective scans skip row groups.
            df = union_all(
                [
                    union_all(shuffle_dfs).hint("rebalance", table.partition),
                    *dense_dfs,
                    *retained_dfs,
                ]
            )
            self._add(
                table,
                df.sortWithinPartitions(table.partition, *table.key[:1]),
                replacing,
            )
        else:
            self._add(table, union_all([*shuffle_dfs, *retained_dfs]), replacing)

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        self.contents[name] = {}
        self.write(name, df)

    def _scattered(self, name: str) -> set[int]:
        """Return the partitions that are fragmented across enough writes to need compaction."""
        write_counts = Counter(
            value for values in self.contents.get(name, {}).values() for value in values
        )
        return {
            value
            for value, count in write_counts.items()
            if count >= MAX_WRITES_PER_PARTITION
        }

    def _add(self, table: Table, df: DataFrame, replacing: Collection[int]) -> None:
        folder = self.layer.folder
        write_id = f"{self.version:06d}-{uuid.uuid4().hex[:12]}"
        subfolder = f"{table.name}/write={write_id}"
        df.write.options(**_PARQUET_OPTIONS).parquet(
            folder / subfolder, partitionBy=table.partition
        )
        written_partitions = [WHOLE_TABLE_PARTITION]
        if table.partition:
            written_partitions = [
                int(entry.removeprefix(f"{table.partition}="))
                for entry in folder.names(subfolder)
            ]
        retained = {
            previous_write_id: [value for value in values if value not in replacing]
            for previous_write_id, values in self.contents.get(table.name, {}).items()
        }
        self.contents[table.name] = {
            key: values
            for key, values in {**retained, write_id: written_partitions}.items()
            if values
        }

    def publish(self, **notes: Any) -> Snapshot:
        """Commit all writes atomically, saving the batch's notes and ``notes`` as JSON metadata for later runs.

        Raises ``FileExistsError`` if another run has published since this one began.
        """
        spark = self.layer.spark
        notes = {**self.notes, **notes}
        unwritten = [name for name in self._initial if self._is_initial(name)]
        map_concurrently(
            spark,
            unwritten,
            lambda name: self.write(name, self.layer.tables[name].of(spark)),
        )
        self.layer.guard(self, PUBLISH)
        manifest = json.dumps({"contents": self.contents, "notes": notes})
        self.layer.folder.create_text(_version_file(self.version), manifest)
        _log.info("published version %d of %s", self.version, self.layer.folder.path)
        return Snapshot(self.layer, self.version, dict(self.contents), notes)


def _dense_partitions(df: DataFrame, sizes: Mapping[int, int]) -> set[int]:
    """Return the partitions that average at least ``MIN_ROWS_PER_FILE`` rows per task reading ``df``."""
    candidates = {
        value: count
        for value, count in sizes.items()
        if value is not None and count >= MIN_ROWS_PER_FILE
    }
    num_tasks = df.rdd.getNumPartitions() if candidates else 0
    return {
        value
        for value, count in candidates.items()
        if count >= MIN_ROWS_PER_FILE * num_tasks
    }


def _split_by_density(
    table: Table, dfs: list[DataFrame], dense: set[int]
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Split the rows of ``dfs`` into those outside and those inside the ``dense`` partitions."""
    df = union_all(map(table.conform, dfs))
    if not (table.partition and dense):
        return [df], []
    return [df.filter(f"({table.among(dense)}) IS NOT TRUE")], [
        df.filter(table.among(dense))
    ]


def publish_tables(
    spark: SparkSession, path: str, tables: Tables, **notes: Any
) -> Snapshot:
    """Publish ``tables`` as the next version of the layer under ``path``, overwriting tables of the same name."""
    batch = Layer(
        spark, path, {name: Table(name, dict(df.dtypes)) for name, df in tables.items()}
    ).begin()
    map_concurrently(spark, tables, lambda name: batch.replace(name, tables[name]))
    return batch.publish(**notes)


def save_table(
    name: str,
    df: DataFrame,
    output_dir: str | None = None,
    partition: str | None = None,
) -> DataFrame:
    """Write ``df`` as Parquet to ``<output_dir>/<name>``, which must not exist yet, and read it back.

    ``output_dir`` defaults to a new workspace in the shared directory.
    """
    spark = df.sparkSession
    path = f"{output_dir or new_workspace_path(spark, 'result')}/{name}"
    df.write.options(**_PARQUET_OPTIONS).parquet(path, partitionBy=partition)
    _log.info("wrote %s", path)
    return spark.read.schema(df.schema).parquet(path)


def _version_file(version: int) -> str:
    return f"versions/{version:09d}.json"
