"""Exactly-once micro-batch writes to store tables.

Corrections arrive months late and no data may be dropped, so a watermark could never evict
state. The streaming queries are therefore stateless: the stored tables hold the state, and each
micro-batch is merged into only the affected partitions.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from earnmark.session import scratch_space
from earnmark.sources.lease import StoreBusyError
from earnmark.sources.store import StagedChanges, Store
from earnmark.sources.tables import Table

# How long a micro-batch waits for another writer, such as the daily run, to release the lease.
WAIT_SECONDS = 6 * 3600


def write_to_store(
    rows: DataFrame,
    store: Store,
    name: str,
    stage_batch: Callable[[DataFrame, str], StagedChanges],
    output_tables: Sequence[str] = (),
    basis: Sequence[str] = (),
) -> DataStreamWriter:
    """Return an unstarted writer that commits the result of ``stage_batch(batch_df, scratch_dir)``.

    The batch ID is committed atomically with the tables. On restart, Spark replays the last batch
    from the checkpoint in the store, and the batch is skipped if its ID is already committed.

    ``basis`` identifies the dependencies assumed to be fixed, such as the partition layout and
    static input versions. If it has changed since the last start, ``output_tables`` are dropped
    and the sources are reprocessed from the beginning.
    """
    mark_key = f"stream:{name}"
    initial_state = {"basis": list(basis), "generation": 0, "batch": -1}
    with store.exclusive(WAIT_SECONDS):
        state = store.mark(mark_key, initial_state)
        if state["basis"] != initial_state["basis"]:
            state = {**initial_state, "generation": state["generation"] + 1}
            store.commit(dict.fromkeys(output_tables), {mark_key: state})

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with store.exclusive(WAIT_SECONDS), scratch_space(store.spark) as scratch_dir:
            committed_state = store.mark(mark_key, state)
            if committed_state["generation"] != state["generation"]:
                raise StoreBusyError(f"another run has started {name} afresh")
            if batch_id > committed_state["batch"]:
                changes = stage_batch(batch_df, scratch_dir)
                store.commit(
                    changes.tables,
                    {**changes.marks, mark_key: {**state, "batch": batch_id}},
                )

    checkpoint_dir = f"{store.root}/_streams/{name}/{state['generation']}"
    return rows.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        process_batch
    )


def get_table_versions(store: Store, *table_names: str) -> list[str]:
    """Return the versions of a stream's static input tables, for use in its ``basis``."""
    return [store.table(table_name).version for table_name in table_names]


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all currently available data, then stop the query."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def appending(store: Store, name: str, rows: DataFrame) -> Table:
    """Stage new rows for an append-only table."""
    return store.appended(name, store.stage(name, rows))
