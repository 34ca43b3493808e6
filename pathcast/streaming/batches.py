"""Exactly-once micro-batch writes from a stream to a warehouse."""

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pathcast.session import scratch_scope
from pathcast.sources.warehouse import Warehouse

# PySpark initializes its foreachBatch callback server lazily, which is not thread-safe.
_INIT_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and its micro-batch handler.

    The Spark checkpoint is stored in the warehouse under the job's ``name``. On restart, Spark may
    replay the last batch. Each batch id is committed in the same transaction as the batch's
    changes, so a replayed batch is detected and skipped.
    """

    warehouse: Warehouse
    name: str
    stream: DataFrame
    handle: Callable[[DataFrame, int], object]
    output_mode: str = "append"

    def drain(self) -> None:
        """Process all available input, then stop."""
        query = self._start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the query in the background with a processing-time trigger of ``interval``."""
        return self._start(processingTime=interval)

    def handle_once(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a batch idempotently, skipping it if it is already committed."""
        mark_name = f"last batch of {self.name}"
        with self.warehouse.transaction(), scratch_scope():
            last_batch_id = self.warehouse.mark(mark_name)
            if last_batch_id is not None and batch_id <= last_batch_id:
                # A stateful stream rebuilds its state only if the batch is consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            self.handle(batch_df, batch_id)
            self.warehouse.set_mark(mark_name, batch_id)

    def _start(self, **trigger) -> StreamingQuery:
        with _INIT_LOCK:
            writer = self.stream.writeStream.foreachBatch(self.handle_once)
        return (
            writer.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.warehouse.root}/_streams/{self.name}")
            .trigger(**trigger)
            .start()
        )
