from datetime import timedelta

import pytest

from tallyhouse.functions.times import MAX_TIMESTAMP as OPEN
from tallyhouse.operators.as_of import VersionedRows
from tallyhouse.operators.history import merge_history, rebuild_history
from tests.support import parse_utc_timestamp, create_df, collect_sorted_rows

JAN, FEB, MAR, APR = (
    parse_utc_timestamp(f"2026-0{month}-01") for month in (1, 2, 3, 4)
)
HISTORY_SCHEMA = "user string, team string, effective_from timestamp, effective_to timestamp, is_current boolean"


@pytest.fixture(scope="module")
def changes(spark):
    history_rows = [
        ("same", "x", JAN, OPEN, True),
        ("moved", "x", JAN, OPEN, True),
        ("earlier", "x", FEB, OPEN, True),
        ("earlier and moved", None, APR, OPEN, True),
        ("two versions", "w", FEB, FEB, False),
        ("two versions", "x", FEB, OPEN, True),
        ("lapsed", "x", JAN, FEB, False),
        ("two current", "x", JAN, OPEN, True),
        ("two current", "y", FEB, OPEN, True),
        ("ahead", "x", APR, OPEN, True),
        ("gone", "x", JAN, OPEN, True),
    ]
    source_rows = [
        ("same", "x", FEB),
        ("moved", "y", JAN),
        ("earlier", "x", JAN),
        ("earlier and moved", "y", JAN),
        ("two versions", "x", JAN),
        ("lapsed", "x", JAN),
        ("two current", "y", JAN),
        ("ahead", "y", APR),
        ("new", "x", FEB),
    ]
    source_df = create_df(
        spark, "user string, team string, created_at timestamp", source_rows
    )
    return merge_history(
        create_df(spark, HISTORY_SCHEMA, history_rows),
        source_df,
        "user",
        ["team"],
        batch_time=MAR,
    )


def test_merge_backdates_only_single_version_keys_and_closes_only_changed_versions(
    changes,
):
    assert collect_sorted_rows(changes.revised) == [
        ("earlier", "x", JAN, OPEN, True),
        ("earlier and moved", None, JAN, MAR, False),
        ("moved", "x", JAN, MAR, False),
        ("two current", "x", JAN, MAR, False),
    ]


def test_merge_opens_first_version_at_creation_and_later_versions_at_batch_time(
    changes,
):
    assert collect_sorted_rows(changes.opened) == [
        ("earlier and moved", "y", MAR, OPEN, True),
        ("lapsed", "x", MAR, OPEN, True),
        ("moved", "y", MAR, OPEN, True),
        ("new", "x", FEB, OPEN, True),
    ]


def test_merge_skips_and_reports_changes_to_future_dated_versions(changes):
    assert collect_sorted_rows(changes.skipped) == [("ahead", APR)]


def test_rebuild_history_opens_new_version_when_values_revert(spark):
    states = [
        ("u", FEB, "x", FEB),
        ("u", MAR, None, JAN),
        ("u", APR, "x", parse_utc_timestamp("2020-01-01")),
    ]
    states_df = create_df(
        spark,
        "user string, batch_ts timestamp, team string, created_at timestamp",
        states,
    )
    assert collect_sorted_rows(rebuild_history(states_df, "user", ["team"])) == [
        ("u", 1, "x", JAN, MAR, False),
        ("u", 2, None, MAR, APR, False),
        ("u", 3, "x", APR, OPEN, True),
    ]


def test_as_of_join_uses_inclusive_start_and_exclusive_end(spark):
    versions_df = create_df(
        spark,
        HISTORY_SCHEMA,
        [("u", "x", FEB, MAR, False), ("u", "y", MAR, APR, False)],
    ).drop("is_current")
    events_df = create_df(
        spark,
        "user string, moment timestamp",
        [("u", event_time) for event_time in (JAN, FEB, MAR, APR)],
    )
    joined_df = VersionedRows.of(versions_df, "user").join(events_df, "moment", "left")
    assert [team for _, _, team in collect_sorted_rows(joined_df)] == [
        None,
        "x",
        "y",
        None,
    ]


def test_as_of_join_finds_all_matches_in_long_short_and_malformed_histories(spark):
    def at_hour(offset):
        return FEB + timedelta(hours=offset)

    # Cover overlapping, non-contiguous, empty and reversed validity intervals.
    history_rows = [("quiet", "only", at_hour(7), OPEN)]
    for count in (32, 33, 100, 5_000):
        history_rows += [
            (f"mixed {count}", f"t{n}", at_hour(3 * n), at_hour(3 * n + n % 9 - 1))
            for n in range(count)
        ]
        history_rows += [
            (f"sound {count}", f"t{n}", at_hour(n), at_hour(n + 1))
            for n in range(count)
        ]
        history_rows += [
            (f"reversed {count}", f"t{n}", at_hour(n + 1), at_hour(n))
            for n in range(count)
        ]
        history_rows += [
            (
                f"brief {count}",
                f"t{n}",
                at_hour(n),
                at_hour(n) + timedelta(microseconds=1),
            )
            for n in range(count)
        ]
        history_rows += [(f"mixed {count}", "always", at_hour(50), OPEN)]
    versions_by_user = {
        user: [version for version in history_rows if version[0] == user]
        for user in {"unknown", *(v[0] for v in history_rows)}
    }
    events = [
        (user, at_hour(n))
        for user in versions_by_user
        for n in (*range(-5, 320), 4_999, 5_000, 14_990, 20_000)
    ]
    expected = [
        (user, event_time, team)
        for user, event_time in events
        for team in [v[1] for v in versions_by_user[user] if v[2] <= event_time < v[3]]
        or [None]
    ]
    versions = VersionedRows.of(
        create_df(
            spark, HISTORY_SCHEMA, [(*version, False) for version in history_rows]
        ).drop("is_current"),
        "user",
    )
    assert collect_sorted_rows(
        versions.join(
            create_df(spark, "user string, moment timestamp", events), "moment", "left"
        )
    ) == sorted(expected)
