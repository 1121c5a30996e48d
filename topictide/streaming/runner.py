"""Helpers for starting and awaiting streaming queries."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping
from concurrent.futures import Future
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from topictide.sources.batches import Batch

log = logging.getLogger(__name__)

# Arguments for DataStreamWriter.trigger. AVAILABLE_NOW processes the available data and stops; the others keep running.
EVERY_HOUR: Trigger = {"processingTime": "1 hour"}
Trigger = Mapping[str, Any]
EVERY_TEN_SECONDS: Trigger = {"processingTime": "10 seconds"}
LOW_LATENCY: Trigger = {"processingTime": "100 milliseconds"}
AVAILABLE_NOW: Trigger = {"availableNow": True}

POLL_SECONDS = 2


def start_foreach_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, Batch], None],
    checkpoint: str,
    trigger: Trigger = EVERY_TEN_SECONDS,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch and its ``Batch`` identifier."""
    if not checkpoint:
        raise ValueError("no checkpoint folder is named")
    # The query ID is stored in the checkpoint. A new checkpoint resets batch IDs to 0 and must not look like a replay.
    query_id: Future[str] = Future()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        handler(batch_df, Batch(query_id.result(), batch_id))
        log.info(
            "batch %d of %s took %.1f s",
            batch_id,
            checkpoint,
            time.monotonic() - start_time,
        )

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    query = writer.trigger(**trigger).foreachBatch(process_batch).start()
    query_id.set_result(query.id)
    return query


class QueryGroup:
    """A context manager for related queries that propagates any query's failure and stops them all on exit."""

    def __init__(self) -> None:
        self.queries: list[StreamingQuery] = []

    def __enter__(self) -> QueryGroup:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for query in self.queries:
            query.stop()

    def add(self, query: StreamingQuery) -> StreamingQuery:
        self.queries.append(query)
        return query

    def wait(self, until: Callable[[], bool] = lambda: False) -> bool:
        """Block until ``until()`` is true or all queries have terminated. Return whether the condition was met."""
        while True:
            active_queries = [query for query in self.queries if query.isActive]
            for query in self.queries:
                if query not in active_queries:
                    query.awaitTermination()
            if until():
                return True
            if not active_queries:
                return False
            active_queries[0].awaitTermination(POLL_SECONDS)


def drain(query: StreamingQuery) -> None:
    """Block until a running query has processed everything that was published before this call."""
    # The first wait may return based on a source poll that started before this call. The second cannot.
    query.processAllAvailable()
    query.processAllAvailable()
