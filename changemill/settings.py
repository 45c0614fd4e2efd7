"""Streaming job settings with environment variable overrides."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, fields


@dataclass(frozen=True)
class StreamSettings:
    """Source, rate limit and trigger settings for a streaming query.

    Attributes:
        kafka_bootstrap: Kafka bootstrap server addresses.
        topic_pattern: Topic subscription regex. Must match the full topic name.
        starting_offsets: Offsets to start from when there is no checkpoint.
        max_offsets_per_trigger: Maximum Kafka records per micro-batch.
        max_files_per_trigger: Maximum files per micro-batch for file sources.
        trigger_interval: Interval between micro-batches. None processes all available input and then stops.
    """

    kafka_bootstrap: str = "localhost:9092"
    topic_pattern: str = r"shop\.public\.(customers|products|orders|order_items)"
    starting_offsets: str = "earliest"
    max_offsets_per_trigger: int = 50_000
    max_files_per_trigger: int = 200
    trigger_interval: str | None = "10 seconds"

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str] = os.environ
    ) -> StreamSettings:
        """Return the default settings, overridden by environment variables such as ``CHANGEMILL_TOPIC_PATTERN``."""
        overrides = {}
        for setting in fields(cls):
            if value := environment.get(f"CHANGEMILL_{setting.name.upper()}"):
                overrides[setting.name] = type(setting.default)(value)
        return cls(**overrides)


AVAILABLE_NOW_SETTINGS = StreamSettings(trigger_interval=None)
