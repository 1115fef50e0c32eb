"""Starting streaming queries and waiting for them."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Trigger of a backfill or test run: process what is there, then stop.
AVAILABLE_NOW = {"availableNow": True}


def with_trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    """Apply a trigger given as keyword arguments, e.g. {"processingTime": "2 seconds"}."""
    return writer.trigger(**trigger) if trigger else writer


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with an available-now trigger; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
