"""Test incremental loads.

Load cost should scale with the changed data, unrelated data should be preserved, and refreshing selected dates
should match a full refresh.
"""

import shutil

import pytest
from tallyhouse.quality.queries import check_store_constraints
from tallyhouse.sources.data_folder import read_feeds, read_records
from tallyhouse.store.key_map import extend_key_map
from tallyhouse.store.load import merge_feeds, open_store
from tallyhouse.store.records import denormalise_tables, normalise_records
from tests.small_service import (
    SERVICE_TABLES,
    entry,
    job,
    version,
    write_data_folder,
)
from tests.support import collect_sorted_rows


def test_load_preserves_orphaned_foreign_keys_and_ledger_entries_and_uses_key_map_ids(
    spark, tmp_path
):
    data_dir = write_data_folder(tmp_path / "data", SERVICE_TABLES)
    store_dir = f"{tmp_path}/store"
    records = read_records(spark, data_dir)
    feeds = read_feeds(spark, data_dir)
    initial_key_map = collect_sorted_rows(
        extend_key_map(
            spark,
            records,
            {**feeds, "feed_tasks": feeds["feed_tasks"].filter("line_id = 2")},
            store_dir,
        )
    )
    snapshot = merge_feeds(
        open_store(spark, store_dir).begin(normalise_records(records)), feeds
    ).publish()

    assert collect_sorted_rows(
        snapshot["jobs"].filter("job_ref = 'j4'").select("node_id")
    ) == [(99,)]
    assert ("jobs", "foreign_key", "node_id", 1) in collect_sorted_rows(
        check_store_constraints(spark, store_dir)
    )
    assert collect_sorted_rows(
        denormalise_tables(snapshot)["ledger"].select("entry_id")
    ) == [(n,) for n in range(1, 6)]

    key_map = {
        (entity, key): ids
        for entity, key, *ids in collect_sorted_rows(
            extend_key_map(spark, records, feeds, store_dir)
        )
    }
    assert all(
        key_map[entity, key][1] == assigned_id
        for entity, key, _, assigned_id in initial_key_map
    )
    assert {
        key
        for (_, key), (stored_id, assigned_id) in key_map.items()
        if stored_id != assigned_id
    } == {"eve", "t6"}
