"""Tests for change feeds, snapshot diffs and surrogate keys."""

from noonhouse.operators.changes import (
    classify_changes,
    get_current_state,
    diff_snapshots,
)
from noonhouse.operators.dimensions import (
    get_new_members,
    with_surrogate_key,
    with_unknown_member,
)
from tests.builders import make_df
from tests.compare import collect_sorted_rows


def test_current_state_keeps_entire_latest_record_and_breaks_ties_by_highest_id(
    cluster,
):
    ddl = "id int, changed_at int, record_id int, name string"
    records = [
        (1, 5, 1, "z"),
        (1, 5, 2, None),
        (1, 5, 2, None),
        (1, 4, 9, "y"),
        (None, 9, 3, "x"),
    ]
    assert collect_sorted_rows(
        get_current_state(make_df(cluster, ddl, records), "id", "name")
    ) == [(1, None)]


def test_classify_changes_uses_null_safe_equality(spark):
    ddl = "id int, a string, b int"
    before_df = make_df(
        spark, ddl, [(1, None, None), (2, "x", 1), (3, "x", None), (4, None, None)]
    )
    after_df = make_df(
        spark, ddl, [(1, None, None), (2, "x", None), (3, "X", 1), (5, None, None)]
    )
    assert collect_sorted_rows(
        classify_changes(before_df, after_df, "id", ["a", "b"])
    ) == [
        (1, "same", None),
        (2, "changed", "b"),
        (3, "changed", "a,b"),
        (4, "absent", None),
        (5, "new", None),
    ]


def test_diff_snapshots_counts_duplicate_rows(spark):
    before_df = make_df(spark, "value int", [(1,), (1,), (1,), (None,), (2,)])
    after_df = make_df(spark, "value int", [(1,), (None,), (None,), (2,)])
    assert collect_sorted_rows(diff_snapshots(before_df, after_df)) == [
        (None, "after", 1),
        (1, "before", 2),
    ]
    assert diff_snapshots(before_df, before_df).isEmpty()


def test_surrogate_keys_are_contiguous_across_partitions_and_start_after_max_key(
    cluster,
):
    existing_df = make_df(cluster, "id bigint, key bigint", [(500, 40), (None, -1)])
    new_members_df = get_new_members(
        existing_df, cluster.range(999, -1, -1, 5), "id", "key"
    )
    ids = [member_id for member_id in range(1000) if member_id != 500]
    assert collect_sorted_rows(new_members_df, "key", "id") == list(enumerate(ids, 41))


def test_unknown_member_is_added_once_and_used_for_null_and_unmatched_ids(spark):
    members_df = make_df(spark, "key bigint, id int, name string", [(1, 7, "a")])
    first_df = with_unknown_member(members_df, "key", unless_in=members_df)
    second_df = with_unknown_member(first_df, "key", unless_in=first_df)
    assert collect_sorted_rows(second_df) == [(-1, None, "UNKNOWN"), (1, 7, "a")]
    keyed_df = with_surrogate_key(
        make_df(spark, "id int", [(7,), (8,), (None,)]), second_df, "id", "key"
    )
    assert collect_sorted_rows(keyed_df) == [(None, -1), (7, 1), (8, -1)]
