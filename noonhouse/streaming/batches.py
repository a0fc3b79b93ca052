"""Exactly-once publishing of streaming micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from noonhouse.operators.joins import get_rows_to_insert, in_id_range
from noonhouse.session import using_shuffle_partitions
from noonhouse.sources.warehouse import Draft, Warehouse

MergeFunction = Callable[[Draft, DataFrame], None]


def process_available_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    merge_fn: MergeFunction,
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> None:
    """Merge all available micro-batches into the warehouse, one release per batch, then stop.

    Spark replays a batch if the query stopped between publishing and committing its checkpoint.
    Each release therefore tracks the next batch ID, and already published batches are skipped.

    A stateful stream commits files for each of its ``state_partitions`` in every batch. This count
    is fixed when the stream first starts and defaults to the session's shuffle partition count.
    """

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        # Batch IDs reset when a stream gets a new checkpoint, which also gives it a new query ID.
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        draft = warehouse.draft()
        expected_id = draft.progress.get(name, {}).get(query_id, 0)
        if batch_id > expected_id:
            raise RuntimeError(
                f"{name} has lost batch {expected_id} to a roll-back of the warehouse"
            )
        if batch_id < expected_id:
            # Stateful operators commit their state only when the batch is computed.
            batch.write.format("noop").mode("append").save()
            return
        merge_fn(draft, batch)
        draft.progress[name] = {query_id: batch_id + 1}
        draft.publish()

    writer = stream.writeStream.foreachBatch(publish_batch).trigger(availableNow=True)
    checkpoint_dir = f"{warehouse.root}/_streams/{name}"
    with using_shuffle_partitions(stream.sparkSession, state_partitions):
        query = writer.start(outputMode=output_mode, checkpointLocation=checkpoint_dir)
    query.awaitTermination()


def deduplicate_new_lines(
    batch: DataFrame, existing: DataFrame, waiting: DataFrame | None = None
) -> DataFrame:
    """Return the batch's lines that are not yet stored, plus any ``waiting`` lines, deduplicated.

    Deduplicates against the target table. Unlike streaming state, this needs no watermark to
    limit its cost, so duplicates are detected however late they arrive and no late data is lost.
    """
    lines = batch if waiting is None else batch.unionByName(waiting)
    return get_rows_to_insert(
        existing.where(in_id_range(batch, "line_id")), lines, "line_id"
    )
