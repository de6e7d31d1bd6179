import inspect

from tallyhouse import catalog
from tallyhouse.cli import main
from tallyhouse.model.store import STORE_TABLES
from tallyhouse.store.load import open_store
from tests.sample_feeds import FIRST_DELIVERY, SECOND_DELIVERY, write_delivery
from tests.support import collect_sorted_rows


def test_every_query_is_listed_and_accepts_session_and_data_dir(capsys):
    assert main(["list"]) == 0
    listing = capsys.readouterr().out
    for name, query in catalog.get_all_queries().items():
        assert f"  {name} " in listing
        inspect.signature(query).bind("spark", "folder")


def test_catch_up_is_idempotent_and_store_is_queryable(spark, tmp_path, capsys):
    write_delivery(FIRST_DELIVERY, tmp_path / "inbox" / "20270105T000000Z")
    write_delivery(SECOND_DELIVERY, tmp_path / "inbox" / "20270109T000000Z")
    catch_up_args = [
        "catch-up",
        f"{tmp_path}/inbox",
        f"{tmp_path}/store",
        "--unnumbered",
    ]
    assert (main(catch_up_args), main(catch_up_args)) == (0, 0)
    assert capsys.readouterr().out.splitlines() == [
        "loaded 2 of 2 deliveries",
        "loaded 0 of 2 deliveries",
    ]

    assert (
        main(
            [
                "query",
                "extract_tasks",
                f"{tmp_path}/store",
                "--save",
                f"{tmp_path}/tasks",
            ]
        )
        == 0
    )
    tasks_df = spark.read.parquet(f"{tmp_path}/tasks").select(
        "task_ref", "status_code", "job_count"
    )
    assert collect_sorted_rows(tasks_df) == [
        ("t1", "completed", 2),
        ("t2", "completed", 1),
        ("t3", "running", 1),
    ]


def test_failed_stage_returns_nonzero_exit_code(spark, tmp_path, caplog):
    assert (
        main(
            ["run", f"{tmp_path}/nowhere", f"{tmp_path}/store", f"{tmp_path}/warehouse"]
        )
        == 1
    )
    assert "the store stage failed" in caplog.text


def test_rejects_invalid_folder_without_writing_output(spark, tmp_path, caplog):
    store_dir = f"{tmp_path}/store"
    missing_dir = f"{tmp_path}/nowhere"
    output_dir = f"{tmp_path}/output"
    open_store(spark, store_dir).begin(
        {"users": STORE_TABLES["users"].of(spark)}
    ).publish()
    expected_errors = {
        ("query", "report_cash_flow", store_dir): "another kind of folder",
        ("load-warehouse", store_dir, store_dir): "another kind of folder",
        (
            "load-warehouse",
            missing_dir,
            output_dir,
        ): "neither a published store nor a data folder",
        ("snapshot", missing_dir, output_dir): "nothing is published",
    }
    for command, message in expected_errors.items():
        caplog.clear()
        assert main(command) == 1 and message in caplog.text
    assert [path.name for path in tmp_path.iterdir()] == ["store"]
