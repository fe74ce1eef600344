"""Run a stream through a `foreachBatch` handler, either until caught up or continuously."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from aerostrata.sinks.table import CommitMetadata, Table

log = logging.getLogger(__name__)

_POLL_SECONDS = 0.1


@dataclass(frozen=True)
class MicroBatch:
    """Identifies a micro-batch. Spark retries a failed batch with the same rows and batch ID."""

    stream_id: str
    number: int

    @property
    def notes(self) -> CommitMetadata:
        """Commit metadata stored with each write so that `is_in` can detect a retry."""
        return {"stream_id": self.stream_id, "micro_batch": self.number}

    def is_in(self, table: Table) -> bool:
        """Return whether this micro-batch has already been committed to the table.

        Raise `ValueError` if the table was written from another checkpoint or by a batch job,
        since writing to it would duplicate rows.
        """
        if table.exists and table.notes.get("stream_id") != self.stream_id:
            raise ValueError(
                f"{table.location} was not written from this stream's checkpoint"
            )
        return table.notes.get("micro_batch", -1) >= self.number


def _await_micro_batch_commit(query: StreamingQuery) -> None:
    """Wait for the in-flight micro-batch to commit so that it is not reprocessed on restart."""

    def get_last_progress_timestamp() -> str | None:
        return (query.lastProgress or {}).get("timestamp")

    initial_timestamp = get_last_progress_timestamp()
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and get_last_progress_timestamp() == initial_timestamp
    ):
        query.awaitTermination(_POLL_SECONDS)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its checkpoint location, and an idempotent micro-batch handler."""

    stream: DataFrame
    checkpoint: str
    handle: Callable[[DataFrame, MicroBatch], None]

    def catch_up(self) -> None:
        """Process all data available since the last checkpoint, then stop."""
        query = self._start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def serve(self, shutdown: Event, every: str = "10 seconds") -> None:
        """Process records as they arrive until `shutdown` is set, then drain the backlog.

        Source and write failures are propagated; a restart resumes from the checkpoint.
        """
        query = self._start(processingTime=every)
        try:
            while not shutdown.is_set() and not query.awaitTermination(_POLL_SECONDS):
                pass
            _await_micro_batch_commit(query)
        finally:
            query.stop()
        log.info("shutting down after a last pass from %s", self.checkpoint)
        self.catch_up()

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        writer = self.stream.writeStream.option("checkpointLocation", self.checkpoint)
        return writer.trigger(**trigger).foreachBatch(self._process).start()

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        self.handle(batch_df, MicroBatch(stream_id, batch_id))
