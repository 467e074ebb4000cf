"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter


def run_available(writer: DataStreamWriter, checkpoint: str, available_now: bool = True):
    """Start a query on everything available (or continuously) with its checkpoint."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query
