"""Table profiling returns exact statistics while keeping task sizes bounded."""

from noonhouse.plans.quality.profiles import profile_table
from tests.compare import collect_sorted_rows
from tests.costs import collect_task_metrics


def test_profiling_large_table_keeps_task_size_bounded(spark, tmp_path):
    session, num_rows = spark.newSession(), 1_100_000
    session.conf.set("spark.sql.shuffle.partitions", "1")
    columns = ["id AS a", "id + 1 AS b", "-id AS c", "if(id % 2 = 0, ' ', NULL) AS d"]
    session.range(num_rows).selectExpr(*columns).write.parquet(str(tmp_path / "table"))
    df = session.read.parquet(str(tmp_path / "table"))
    actual = []
    task_metrics = collect_task_metrics(
        session, lambda: actual.extend(collect_sorted_rows(profile_table(df)))
    )
    assert actual == [
        *((name, num_rows, 0, num_rows, None, None) for name in "abc"),
        ("d", num_rows, num_rows // 2, 1, num_rows // 2, 1),
    ]
    assert 0 < max(task.fetched_rows for task in task_metrics) < 2 * num_rows
    assert session.conf.get("spark.sql.shuffle.partitions") == "1"
