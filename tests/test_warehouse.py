"""Tests for warehouse releases: atomic publishing, snapshot isolation and rollback."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from noonhouse.sources.scratch import (
    checkpointed,
    new_scratch_path,
    get_scratch_root,
    written,
)
from noonhouse.sources.warehouse import PublishConflict, Table, Warehouse
from tests.builders import at, make_df
from tests.compare import collect_sorted_rows

LEFT = Table("left_side", {"id": "bigint"})
RIGHT = Table("right_side", {"id": "bigint"})
DAILY = Table("days", {"id": "bigint", "day": "date"}, partition="day")
MONTHLY = DAILY.by_month("month", "day")


def days(spark, *rows):
    return make_df(spark, "id bigint, day string", rows)


def test_unwritten_table_reads_as_empty_with_declared_schema(warehouse):
    assert warehouse.read(DAILY).dtypes == [("id", "bigint"), ("day", "date")]
    assert warehouse.read(DAILY).isEmpty()


def test_tables_are_published_atomically(spark, warehouse):
    reader = Warehouse(spark, warehouse.root)
    with warehouse.draft() as draft:
        draft.replace(LEFT, spark.range(2))
        draft.replace(RIGHT, spark.range(3))
        assert draft.read(LEFT).count() == 2
        assert reader.read(LEFT).isEmpty()
    assert (reader.read(LEFT).count(), reader.read(RIGHT).count()) == (2, 3)


def test_partial_write_failure_leaves_current_release_unchanged(spark, warehouse):
    with warehouse.draft() as draft:
        draft.replace(LEFT, spark.range(2))
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "if(id < 99, id, raise_error('disk full')) id"
    )
    with pytest.raises(Exception, match="disk full"), warehouse.draft() as draft:
        draft.progress["load"] = "done"
        draft.replace(LEFT, spark.range(5))
        draft.replace(RIGHT, failing_df)
    assert collect_sorted_rows(warehouse.read(LEFT)) == [(0,), (1,)]
    assert warehouse.release().progress == {}


def test_reads_are_snapshot_isolated_and_rollback_restores_progress(spark, warehouse):
    for row_count in (1, 2):
        previous_release = warehouse.release()
        with warehouse.draft() as draft:
            draft.replace(LEFT, spark.range(row_count))
            draft.progress["size"] = row_count
    assert previous_release.read(LEFT).count() == 1
    warehouse.roll_back(previous_release.number)
    assert (warehouse.read(LEFT).count(), warehouse.release().progress) == (
        1,
        {"size": 1},
    )
    assert warehouse.release(2).read(LEFT).count() == 2


def test_publishing_stale_draft_raises_conflict(spark, warehouse):
    stale_draft = warehouse.draft()
    concurrent_draft = warehouse.draft()
    stale_draft.replace(LEFT, spark.range(1))
    concurrent_draft.replace(LEFT, spark.range(2))
    concurrent_draft.publish()
    with pytest.raises(PublishConflict):
        stale_draft.publish()
    assert warehouse.read(LEFT).count() == 2


def test_update_rewrites_only_affected_partitions(spark, warehouse):
    with warehouse.draft() as draft:
        draft.append(
            DAILY, days(spark, (1, "2016-01-01"), (2, "2016-01-01"), (3, "2016-01-02"))
        )
        draft.append(
            MONTHLY,
            days(spark, (4, "2015-11-05"), (5, "2015-12-05"), (6, "2015-12-06")),
        )
    original_files = set(warehouse.read(DAILY).inputFiles())
    with warehouse.draft() as draft:
        affected_df = draft.take_out(DAILY, lambda df: df.where("id IN (1, 5)"))
        draft.append(DAILY, affected_df.where("id NOT IN (1, 5)"))
    assert collect_sorted_rows(affected_df, "id") == [(1,), (2,), (5,), (6,)]
    assert collect_sorted_rows(warehouse.read(DAILY), "id") == [(2,), (3,), (4,), (6,)]
    unchanged = original_files & set(warehouse.read(DAILY).inputFiles())
    assert {Path(file).parent.name for file in unchanged} == {
        "day=2016-01-02",
        "month=2015-11-01",
    }


def test_unused_folders_lists_superseded_and_unpublished_writes(spark, warehouse):
    def write_table(draft) -> str:
        draft.replace(LEFT, spark.range(1))
        return f"{warehouse.root}/{LEFT.name}/{draft.folders_of(LEFT)[0]}"

    published_paths = []
    for _ in range(3):
        with warehouse.draft() as draft:
            published_paths.append(write_table(draft))
    unpublished_path = write_table(warehouse.draft())
    assert warehouse.unused_folders(keep=9) == [unpublished_path]
    assert warehouse.unused_folders(keep=2) == sorted(
        [published_paths[0], unpublished_path]
    )
    with pytest.raises(ValueError):
        warehouse.unused_folders(keep=0)


def test_root_path_supports_special_characters(spark, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/my sales, été/env=test/")
    with warehouse.draft() as draft:
        draft.append(DAILY, days(spark, (1, "2016-01-01"), (2, "2016-01-02")))
    assert collect_sorted_rows(warehouse.read(DAILY), "id") == [(1,), (2,)]


def test_log_round_trip_preserves_values_and_types(warehouse):
    log_table = Table(
        "log", {"noted_at": "timestamp_ntz", "note": "string"}, file_format="json"
    )
    entry = {
        "noted_at": at("2015-03-08 02:30:00.000001"),
        "note": 'é "quoted"\nsecond line',
    }
    with warehouse.draft() as draft:
        draft.log(log_table, [entry])
    assert collect_sorted_rows(warehouse.read(log_table)) == [tuple(entry.values())]


def test_scratch_path_uses_session_config():
    session = Mock(sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None))
    session.conf.get.return_value = "hdfs://shared/scratch/"
    assert new_scratch_path(session, "rows").startswith("hdfs://shared/scratch/rows-")
    session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs://shared/scratch/"
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    session = Mock(sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None))
    session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(session)


@pytest.mark.parametrize("store", [checkpointed, written])
def test_materialized_dataframe_is_not_recomputed(spark, store):
    df = store(
        spark.range(5).selectExpr("java_method('java.lang.Math', 'random') AS drawn")
    )
    assert collect_sorted_rows(df) == collect_sorted_rows(df.where("true"))
