"""Replay historical feeds through a streaming job to backfill its tables."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from noonhouse.functions.calendar import moment
from noonhouse.operators.joins import union_all
from noonhouse.session import run_concurrently
from noonhouse.sources.feeds import Feed
from noonhouse.sources.files import Folder
from noonhouse.sources.scratch import create_temp_folder


def replay(
    spark: SparkSession,
    source_dir: str,
    feeds: Sequence[Feed],
    job: Callable[[str], None],
    arrival: str = "received_at",
    num_periods: int = 3,
) -> None:
    """Split the feeds into consecutive periods by ``arrival``, and run the job as each one lands.

    The job is called with the landing directory. It stops after each period and must resume from
    its persisted state, as it does between daily runs. The job treats replayed files as new input,
    so only replay into tables that do not already contain these rows.
    """
    feed_dfs = {feed.name: feed.read(spark, source_dir) for feed in feeds}
    arrival_times = union_all(df.select(arrival) for df in feed_dfs.values())
    min_ts, max_ts = arrival_times.selectExpr(
        f"min({arrival})", f"max({arrival})"
    ).first()
    if min_ts is None:
        return
    cutoffs = [
        min_ts + (max_ts - min_ts) * i / num_periods for i in range(1, num_periods)
    ]
    temp_folder = Folder(spark, create_temp_folder(spark, "replay"))
    run_concurrently(
        spark,
        *(
            partial(
                _write_partitioned_by_period,
                df,
                arrival,
                cutoffs,
                f"{temp_folder.root}/outgoing/{name}",
            )
            for name, df in feed_dfs.items()
        ),
    )
    for period in range(num_periods):
        for name in feed_dfs:
            temp_folder.make(f"landing/{name}")
            if f"period={period}" in temp_folder.names(f"outgoing/{name}"):
                temp_folder.rename(
                    f"outgoing/{name}/period={period}", f"landing/{name}/{period}"
                )
        job(f"{temp_folder.root}/landing")


def _write_partitioned_by_period(
    rows: DataFrame, arrival: str, cutoffs: list[datetime], folder: str
) -> None:
    cutoff_flags = ((col(arrival) >= moment(cutoff)).cast("int") for cutoff in cutoffs)
    rows.withColumn("period", sum(cutoff_flags, lit(0))).write.parquet(
        folder, partitionBy="period"
    )
