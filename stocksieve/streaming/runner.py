"""Write a stream to a table store, committing each micro-batch exactly once."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from stocksieve.sources.keyed import KeyedTable
from stocksieve.sources.store import Store

Commit = Callable[..., None]


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a streaming query.

    Without an ``interval``, the query processes all available files and stops. With one, such as
    '1 minute', it polls for new files on a processing-time trigger until it is stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = Pace()


def run_stream(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, Commit], None],
    trigger_config: Pace,
    output_mode: str = "append",
) -> None:
    """Pass each micro-batch to ``process_batch`` with a commit callback it must call exactly once.

    The batch ID is recorded in the same commit as the batch's outputs, so a batch that Spark
    replays after a restart is detected and skipped.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.done(name, batch_id):
            # Stateful operators save their state only when their output is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            process_batch(batch_df, partial(store.commit, step=name, number=batch_id))

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.folder}/_streams/{name}")
        .trigger(**trigger)
        .foreachBatch(on_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not store.done(name):
        # No files have arrived yet. Process an empty batch so the tables exist and can be read.
        process_batch(store.spark.createDataFrame([], stream_df.schema), store.commit)


def merge_stream(
    stream_df: DataFrame,
    store: Store,
    table: KeyedTable,
    trigger_config: Pace,
    output_mode: str = "append",
) -> DataFrame:
    """Upsert each micro-batch into ``table``, and return the table once the stream stops."""

    def upsert_batch(batch_df: DataFrame, commit: Commit) -> None:
        commit(append=table.load(batch_df))
        table.compact(store)

    run_stream(stream_df, store, table.name, upsert_batch, trigger_config, output_mode)
    return table.read(store)
