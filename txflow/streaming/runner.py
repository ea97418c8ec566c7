"""Starting, waiting on and stopping streaming queries."""

from __future__ import annotations

import threading
import time

from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


POLL_SECONDS = 0.5


def with_trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    """Apply a trigger given as keyword arguments, e.g. ``{"availableNow": True}`` to
    process what is there and stop, or ``{"processingTime": "25 seconds"}``."""
    return writer.trigger(**trigger) if trigger else writer


def await_all(queries: list[StreamingQuery], timeout: float | None = None) -> None:
    """Wait until every query has ended, or for ``timeout`` seconds, and raise the first error.

    All queries are looked at in turn, so a failure is seen while others still run; they
    are then stopped before the error is raised.
    """
    end = None if timeout is None else time.monotonic() + timeout
    while True:
        active = [q for q in queries if q.isActive]
        failed = next((e for e in (q.exception() for q in queries if not q.isActive) if e is not None), None)
        if failed is not None:
            for q in active:
                q.stop()
            raise failed
        if not active or (end is not None and time.monotonic() >= end):
            return
        try:
            active[0].awaitTermination(POLL_SECONDS)
        except StreamingQueryException:  # Raised above, once the others are stopped.
            pass


def await_rest(queries: list[StreamingQuery]) -> None:
    """Wait until running queries have nothing left to read, then return while they run on; raise the first error of any.

    ``queries`` stand in the order in which they feed each other. A query is at rest once a trigger that begins after the ones
    before it have come to rest finds nothing new. Topics that never fall silent never rest.
    """
    for query in queries:
        waiting = threading.Thread(target=_drain, args=[query], daemon=True)
        waiting.start()
        while waiting.is_alive():
            await_all(queries, timeout=0)
            waiting.join(POLL_SECONDS)
        await_all(queries, timeout=0)
        if not query.isActive:
            raise RuntimeError(f"query {query.name or query.id} was stopped before it came to rest")


def _drain(query: StreamingQuery) -> None:
    try:
        query.processAllAvailable()
    except StreamingQueryException:  # Raised by the thread that watches all queries.
        pass


def stop_after_first_batch(query: StreamingQuery) -> None:
    """Stop a query once it has committed a batch, whatever input is left."""
    while query.isActive and query.lastProgress is None:
        time.sleep(POLL_SECONDS / 10)
    if query.exception() is not None:
        raise query.exception()
    query.stop()
