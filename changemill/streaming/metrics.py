"""Throughput and latency metrics for a lake's streams, logged and written to its metrics table."""

from __future__ import annotations

import math
import threading
import time
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from changemill.lake import Lake
from changemill.logs import log_event
from changemill.streaming.runtime import query_name

_FLUSH_INTERVAL_S = 60
_LAST_EVENT_TIMEOUT_S = 60


class StreamMonitor(StreamingQueryListener):
    """Records start, progress and termination events for a lake's queries started inside its ``with`` block."""

    def __init__(self, lake: Lake) -> None:
        self._lake = lake
        self._running: dict[str, dict[str, str]] = {}
        self._unsaved: list[dict[str, object]] = []
        self._saved_at = time.monotonic()
        self._changed = threading.Condition()

    def __enter__(self) -> StreamMonitor:
        self._lake.spark.streams.addListener(self)
        return self

    def __exit__(self, *_exc_info: object) -> None:
        """Wait for the final events of terminated queries, since Spark delivers them asynchronously."""
        active_run_ids = {str(query.runId) for query in self._lake.spark.streams.active}
        with self._changed:
            self._changed.wait_for(
                lambda: self._running.keys() <= active_run_ids, _LAST_EVENT_TIMEOUT_S
            )
            self._save()
        self._lake.spark.streams.removeListener(self)

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        stream_name = (event.name or "").partition("@")[0]
        if event.name == query_name(self._lake, stream_name):
            with self._changed:
                self._running[str(event.runId)] = {
                    "query_id": str(event.id),
                    "query_name": stream_name,
                }
                self._record(str(event.runId), "query_started")

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if "addBatch" in progress.durationMs:
            self._record(
                str(progress.runId),
                "query_progress",
                batch_id=progress.batchId,
                input_rows=progress.numInputRows,
                input_rows_per_sec=_finite_or_none(progress.inputRowsPerSecond),
                processed_rows_per_sec=_finite_or_none(progress.processedRowsPerSecond),
                trigger_ms=progress.durationMs.get("triggerExecution"),
                add_batch_ms=progress.durationMs["addBatch"],
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        with self._changed:
            self._record(
                str(event.runId), "query_terminated", error_text=event.exception
            )
            self._running.pop(str(event.runId), None)
            self._changed.notify_all()
            self._save()

    def _record(self, run_id: str, event: str, **metrics: object) -> None:
        with self._changed:
            if query_info := self._running.get(run_id):
                log_event(event, **query_info, **metrics)
                logged_at = datetime.now(UTC).isoformat()
                self._unsaved.append(
                    {
                        **query_info,
                        "logged_at": logged_at,
                        "log_event": event,
                        **metrics,
                    }
                )
                if time.monotonic() - self._saved_at > _FLUSH_INTERVAL_S:
                    self._save()

    def _save(self) -> None:
        if self._unsaved:
            self._lake.stream_progress.add(self._unsaved)
        self._unsaved, self._saved_at = [], time.monotonic()


def run_monitored(
    lake: Lake, start_fn: Callable[..., StreamingQuery], *args: object
) -> None:
    """Run ``start_fn(lake, *args)`` under a monitor until the query terminates, propagating any error."""
    with StreamMonitor(lake):
        query = start_fn(lake, *args)
        try:
            query.awaitTermination()
        finally:
            query.stop()


def _finite_or_none(rate: float | None) -> float | None:
    return rate if rate is not None and math.isfinite(rate) else None
