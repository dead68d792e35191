"""Write a stream to a store with exactly-once semantics for each micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from aquifold.sinks.store import Store


def run_stream(
    spark: SparkSession,
    target: str | None,
    name: str,
    open_stream: Callable[[str], DataFrame],
    apply_batch: Callable[[DataFrame, Store], None],
) -> Store:
    """Apply all available micro-batches to the store at ``target``, and return the store.

    The stream's checkpoint is kept in the store under ``name``, as is the source metadata directory passed to
    ``open_stream``. Each batch's changes are committed atomically with its batch ID, so a batch that Spark replays
    after a restart is detected and not applied again.
    """
    store = Store(spark, target)
    checkpoint_key = f"_streams/{name}"
    stream = open_stream(f"{store.root}/{checkpoint_key}-source")

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if (
            store.entry(checkpoint_key)
            and store.entry(checkpoint_key)["last_batch"] >= batch_id
        ):
            # Force evaluation: a stateful stream only saves its state when the batch is computed.
            batch.write.format("noop").mode("append").save()
            return
        with store.transaction():
            apply_batch(batch, store)
            store.record(checkpoint_key, last_batch=batch_id)

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{store.root}/{checkpoint_key}"
    )
    # Avoid the availableNow trigger, which would stop a Python data source after its first batch.
    query = writer.foreachBatch(commit_batch).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if not store.entry(checkpoint_key):
        # No data has arrived yet. Commit an empty batch so that the tables exist for readers.
        commit_batch(store.spark.createDataFrame([], stream.schema), -1)
    return store
