import pytest

from tallyhouse.model.table import Table, index_by_name
from tallyhouse.operators.merge import (
    insert_missing,
    mirror,
    replace_partitions,
    read_rows_for_keys,
    upsert,
)
from tallyhouse.sources.layer import Layer, publish_tables
from tests.support import get_executed_plan, create_df, collect_sorted_rows, settings

PRICES = Table(
    "prices",
    dict(item="string", price="int", month_key="int"),
    key=("item",),
    partition="month_key",
)
NAMES = Table("names", dict(item="string", name="string"), key=("item",))
INITIAL_ROWS = [("a", 1, 1), ("b", None, 1), ("c", 3, 2), ("d", 4, 3)]


@pytest.fixture
def layer(spark, tmp_path):
    layer = Layer(spark, str(tmp_path), index_by_name(PRICES, NAMES))
    layer.begin({"prices": PRICES.of(spark, INITIAL_ROWS)}).publish()
    return layer


def get_rewritten_months(batch):
    """Return the month partitions in which the batch replaced or removed existing files."""
    current_files = set(batch["prices"].inputFiles())
    return {
        month
        for month in (1, 2, 3)
        if not current_files.issuperset(
            batch.previous.read("prices", [month]).inputFiles()
        )
    }


def test_publish_is_atomic_across_tables(spark, layer):
    pinned_snapshot = layer.snapshot()
    batch = layer.begin()
    upsert(batch, "prices", PRICES.of(spark, [("a", 9, 1)]))
    upsert(batch, "names", NAMES.of(spark, [("a", "apple")]))
    assert (
        collect_sorted_rows(layer.snapshot()["prices"]),
        collect_sorted_rows(layer.snapshot()["names"]),
    ) == (INITIAL_ROWS, [])

    batch.publish(reason="repricing")
    latest_snapshot = layer.snapshot()
    assert (
        collect_sorted_rows(latest_snapshot["prices"])[0],
        collect_sorted_rows(latest_snapshot["names"]),
    ) == (("a", 9, 1), [("a", "apple")])
    assert latest_snapshot.notes == {"reason": "repricing"}
    assert (
        collect_sorted_rows(pinned_snapshot["prices"])
        == collect_sorted_rows(layer.snapshot(1)["prices"])
        == INITIAL_ROWS
    )


def test_second_concurrent_writer_fails_to_publish(layer):
    first_batch = layer.begin()
    second_batch = layer.begin()
    first_batch.publish()
    with pytest.raises(FileExistsError):
        second_batch.publish()


def test_initial_data_is_ignored_for_existing_tables(spark, layer):
    assert (
        collect_sorted_rows(
            layer.begin({"prices": PRICES.of(spark, [("z", 0, 1)])}).publish()["prices"]
        )
        == INITIAL_ROWS
    )


def test_upsert_rewrites_only_partitions_with_updated_rows(spark, layer):
    batch = layer.begin()
    changes = upsert(
        batch, "prices", PRICES.of(spark, [("b", None, 1), ("c", None, 3), ("e", 5, 3)])
    )
    assert changes.counts == {"unchanged": 1, "updated": 1, "inserted": 1}
    assert collect_sorted_rows(batch["prices"]) == [
        ("a", 1, 1),
        ("b", None, 1),
        ("c", None, 2),
        ("d", 4, 3),
        ("e", 5, 3),
    ]
    assert get_rewritten_months(batch) == {2}


def test_upsert_into_initial_rows(spark, tmp_path):
    batch = Layer(spark, str(tmp_path), index_by_name(PRICES)).begin(
        {"prices": PRICES.of(spark, INITIAL_ROWS)}
    )
    upsert(batch, "prices", PRICES.of(spark, [("a", 7, 1)]))
    assert collect_sorted_rows(batch.publish()["prices"]) == [
        ("a", 7, 1),
        *INITIAL_ROWS[1:],
    ]


@pytest.mark.parametrize("write", [upsert, insert_missing, mirror])
def test_unchanged_input_writes_nothing(spark, layer, write):
    batch = layer.begin()
    write(batch, "prices", PRICES.of(spark, INITIAL_ROWS))
    assert batch.contents == batch.previous.contents


def test_upsert_deletes_only_rows_matching_delete_condition(spark, layer):
    batch = layer.begin()
    upsert(
        batch,
        "prices",
        PRICES.of(spark, [("a", 0, 1), ("d", 0, 3), ("z", 0, 3)]),
        delete_where="price = 0",
    )
    assert collect_sorted_rows(batch["prices"]) == [("b", None, 1), ("c", 3, 2)]


def test_insert_missing_preserves_existing_rows(spark, layer):
    batch = layer.begin()
    changes = insert_missing(
        batch, "prices", PRICES.of(spark, [("a", 9, 1), ("e", 5, 1)])
    )
    assert changes.counts == {"inserted": 1}
    assert collect_sorted_rows(batch["prices"]) == [*INITIAL_ROWS, ("e", 5, 1)]
    assert get_rewritten_months(batch) == set()


def test_mirror_deletes_rows_missing_from_source(spark, layer):
    batch = layer.begin()
    source_rows = [("a", 1, 1), ("c", 3, 2)]
    mirror(batch, "prices", PRICES.of(spark, source_rows))
    assert collect_sorted_rows(batch["prices"]) == source_rows
    assert get_rewritten_months(batch) == {1, 3}


def test_replace_partitions_clears_selected_partitions_without_source_rows(
    spark, layer
):
    batch = layer.begin()
    replace_partitions(
        batch, "prices", PRICES.of(spark, [("x", 1, 1), ("y", 1, 3)]), {1, 2}
    )
    assert collect_sorted_rows(batch["prices"]) == [("d", 4, 3), ("x", 1, 1)]


def test_small_key_lookup_does_not_shuffle_large_table(spark, layer, monkeypatch):
    monkeypatch.setattr("tallyhouse.operators.merge.LARGE_TABLE_FILES", 1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matched_df = read_rows_for_keys(
            layer.begin(), "prices", create_df(spark, "item string", [("c",), ("z",)])
        )
        assert collect_sorted_rows(matched_df) == [("c", 3, 2)]
        assert "hashpartitioning" not in get_executed_plan(matched_df)


def test_partition_is_compacted_after_many_appends(spark, layer, monkeypatch):
    monkeypatch.setattr("tallyhouse.sources.layer.MAX_WRITES_PER_PARTITION", 3)
    new_rows = [(item, 0, 3) for item in "xyz"]
    for row in new_rows:
        batch = layer.begin()
        insert_missing(batch, "prices", PRICES.of(spark, [row]))
        batch.publish()
    assert collect_sorted_rows(layer.snapshot()["prices"]) == INITIAL_ROWS + new_rows
    assert len(layer.snapshot().read("prices", [3]).inputFiles()) == 1


def test_unused_folders_excludes_retained_versions_and_in_progress_batches(
    spark, layer
):
    def stage_name_change(name):
        batch = layer.begin()
        batch.replace("names", NAMES.of(spark, [("a", name)]))
        return batch

    old_snapshot = stage_name_change("old").publish()
    stage_name_change("new").publish()
    stage_name_change("running")
    assert layer.unused_folders() == [
        layer.folder / f"names/write={write_id}"
        for write_id in old_snapshot.contents["names"]
    ]
    assert layer.unused_folders(keep_versions=2) == []


def test_publish_tables_overwrites_existing_tables(spark, tmp_path):
    publish_tables(spark, str(tmp_path), {"numbers": spark.range(3)})
    assert collect_sorted_rows(
        publish_tables(spark, str(tmp_path), {"numbers": spark.range(1)})["numbers"]
    ) == [(0,)]
