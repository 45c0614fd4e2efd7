"""Structured logging of job events as JSON lines, ready for a log shipper."""

import json
import logging
from datetime import UTC, datetime

LOGGER = logging.getLogger("changemill")


def log_event(event: str, level: int = logging.INFO, **details: object) -> None:
    """Log a job event and its details as one JSON line."""
    if LOGGER.isEnabledFor(level):
        timestamp = datetime.now(UTC).isoformat(timespec="milliseconds")
        record = {
            "time": timestamp,
            "level": logging.getLevelName(level),
            "event": event,
            **details,
        }
        LOGGER.log(level, json.dumps(record, default=str))
