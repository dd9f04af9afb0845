"""Run streaming queries that commit their micro-batches to the warehouse."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from voltlake.jobs.run_log import Step, run_logged
from voltlake.sources.warehouse import Warehouse

# Returns the processing timestamp for each batch.
Clock = Callable[[], datetime]
# Takes a batch and its ID, and returns the number of affected rows.
BatchHandler = Callable[[DataFrame, int], int | None]
# Refreshes stale downstream tables; a no-op if they are up to date.
CatchUpCallback = Callable[[], object]


class TableStream:
    """A streaming query that starts on construction and is checkpointed in the warehouse under ``name``.

    With a trigger ``interval`` such as ``"1 minute"``, it runs until stopped. Otherwise it processes the available
    data and terminates. ``catch_up`` runs after each batch, and at least once even if there are no batches, so
    downstream tables recover if a previous run stopped between committing a batch and refreshing them.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        source_df: DataFrame,
        handler: BatchHandler,
        interval: str | None = None,
        catch_up: CatchUpCallback | None = None,
        output_mode: str = "append",
    ):
        self.rows_affected: int | None = None
        self._handle = handler
        self._catch_up = catch_up or (lambda: None)
        if interval:
            self._catch_up()
        self.query = (
            source_df.writeStream.foreachBatch(self._on_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", f"{warehouse.root}/_checkpoints/{name}")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .start()
        )

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.rows_affected = (self.rows_affected or 0) + (
            self._handle(batch_df, batch_id) or 0
        )
        self._catch_up()

    def finish(self) -> int | None:
        """Wait for the query to terminate and return the total affected row count, or ``None`` if no batch ran."""
        self.query.awaitTermination()
        if self.rows_affected is None:
            self._catch_up()
        return self.rows_affected


def with_exactly_once(
    warehouse: Warehouse, apply_batch: Callable[[Warehouse, DataFrame], int | None]
) -> BatchHandler:
    """Return a handler that commits each batch's changes atomically with its ID and skips replayed batches.

    Spark replays the last batch if the query stopped after the warehouse commit but before checkpointing.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> int | None:
        progress_key = f"stream {warehouse.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        with warehouse.release() as txn:
            if txn.progress(progress_key) == batch_id:
                return None
            txn.note_progress(progress_key, batch_id)
            return apply_batch(txn, batch_df)

    return handle_batch


def with_batch_logging(
    warehouse: Warehouse, step: Step, handler: BatchHandler
) -> BatchHandler:
    """Wrap a handler to record each batch as a separate job run in the audit log."""
    return lambda batch_df, batch_id: run_logged(
        warehouse, step, lambda: handler(batch_df, batch_id)
    )
