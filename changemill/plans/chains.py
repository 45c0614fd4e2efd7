"""Multi-stage pipelines for a scheduler to run."""

import logging
import time
from collections.abc import Callable
from dataclasses import asdict, dataclass
from pathlib import Path
from typing import TypeVar

from pyspark.sql import DataFrame

from changemill.lake import Lake
from changemill.logs import log_event
from changemill.plans.bronze import load_landing
from changemill.plans.gate import QUARANTINE_THRESHOLD_PCT, GateResult, check_run
from changemill.plans.gold import SHOP_MARTS_DIR, build_marts, get_row_counts
from changemill.plans.rebuild import RebuildResult, rebuild_silver

T = TypeVar("T")

# How long the gold stage waits for the in-flight micro-batch; a rebuild is not visible until that finishes.
_BATCH_TIMEOUT_S = 600


@dataclass(frozen=True)
class Retries:
    """Retry count and delay for a failed stage. Retries are safe because every stage overwrites its output."""

    times: int = 2
    delay_s: float = 0.0

    def run(self, stage: str, func: Callable[[], T]) -> T:
        """Return the result of the first successful attempt, or propagate the last attempt's exception."""
        for attempt in range(1, self.times + 1):
            try:
                return func()
            except Exception as error:
                log_event(
                    "stage_failed",
                    logging.WARNING,
                    stage=stage,
                    attempt=attempt,
                    error=repr(error),
                )
                time.sleep(self.delay_s)
        return func()


@dataclass(frozen=True)
class NightlyResult:
    """Result of the nightly pipeline. ``marts`` is empty unless the quality gate passed."""

    rebuild: RebuildResult
    verdict: GateResult
    marts: dict[str, DataFrame]


@dataclass(frozen=True)
class BatchPipelineResult:
    """Result of a landing-to-gold run, including the stored run summary."""

    rebuild: RebuildResult
    marts: dict[str, DataFrame]
    summary: dict[str, object]


def run_nightly(
    lake: Lake,
    bronze: DataFrame | None = None,
    threshold_pct: float = QUARANTINE_THRESHOLD_PCT,
    definitions: Path = SHOP_MARTS_DIR,
    retries: Retries = Retries(),
) -> NightlyResult:
    """Rebuild silver, check its quality, and refresh gold only if it passes. Silver is replaced either way."""
    rebuild = retries.run("rebuild", lambda: rebuild_silver(lake, bronze))
    gate_result = retries.run(
        "gate", lambda: check_run(lake, rebuild.run_id, threshold_pct)
    )

    def refresh_gold() -> dict[str, DataFrame]:
        return build_marts(
            lake, lake.read_silver(patience_s=_BATCH_TIMEOUT_S), definitions
        )

    return NightlyResult(
        rebuild,
        gate_result,
        retries.run("gold", refresh_gold) if gate_result.passed else {},
    )


def run_batch_pipeline(
    lake: Lake, definitions: Path = SHOP_MARTS_DIR
) -> BatchPipelineResult:
    """Process landing data through bronze, silver and gold, and store a summary with stage durations."""
    stage_seconds: dict[str, float] = {}

    def run_timed(stage: str, func: Callable[[], T]) -> T:
        start_time = time.monotonic()
        result = func()
        stage_seconds[stage] = round(time.monotonic() - start_time, 3)
        return result

    run_timed("bronze", lambda: load_landing(lake))
    rebuild = run_timed("silver", lambda: rebuild_silver(lake))
    marts = run_timed("gold", lambda: build_marts(lake, definitions=definitions))
    bronze_count = lake.bronze.read().count()
    summary = {
        "run_id": rebuild.run_id,
        "bronze_rows": bronze_count,
        "silver": asdict(rebuild)["tables"],
        "gold_rows": get_row_counts(lake, marts),
        "seconds": stage_seconds,
        "events_per_second": round(bronze_count / sum(stage_seconds.values()), 1),
    }
    lake.route_summaries.add([summary])
    return BatchPipelineResult(rebuild, marts, summary)
