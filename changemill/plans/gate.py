"""Data quality gate: a rebuild passes if no table's quarantine rate exceeds the threshold."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changemill.functions.columns import all_not_null, case_by_source_table
from changemill.functions.money import rounded_ratio
from changemill.lake import Lake
from changemill.logs import log_event
from changemill.spec import TableSpec

QUARANTINE_THRESHOLD_PCT = 5.0


@dataclass(frozen=True)
class GateResult:
    """Quality gate result for one rebuild: PASS, FAIL, or ERROR if the run has no usable statistics."""

    run_id: int | None
    worst_table: str | None
    quarantine_pct: float | None
    threshold_pct: float
    status: str

    @property
    def passed(self) -> bool:
        """Whether gold may be built."""
        return self.status == "PASS"


def _quarantine_pct_fraction() -> tuple[Column, Column]:
    """Return the percentage of ``events`` that were ``quarantined``, as an exact numerator and denominator."""
    return F.col("quarantined") * Decimal(100), F.greatest("events", F.lit(1))


def quarantine_pct() -> Column:
    """Return the percentage of ``events`` that were ``quarantined``, rounded to three decimal places."""
    return rounded_ratio(*_quarantine_pct_fraction(), places=3)


def gate_status(threshold_pct: float) -> Column:
    """Return PASS if the unrounded quarantine percentage is at most ``threshold_pct``, otherwise FAIL."""
    numerator, denominator = _quarantine_pct_fraction()
    return F.when(
        numerator <= denominator * Decimal(str(threshold_pct)), "PASS"
    ).otherwise("FAIL")


def evaluate_runs(
    stats: DataFrame,
    specs: Sequence[TableSpec],
    threshold_pct: float = QUARANTINE_THRESHOLD_PCT,
) -> DataFrame:
    """Return one gate result per run. Ties for the worst table are broken by declaration order, then by name."""
    status = gate_status(threshold_pct)
    quarantine_rate = F.col("quarantined") / F.greatest("events", F.lit(1))
    declaration_order = case_by_source_table(
        {spec.name: F.lit(index) for index, spec in enumerate(specs)}
    ).otherwise(len(specs))
    worst_first = F.struct(status, -quarantine_rate, declaration_order, "source_table")
    has_stats = all_not_null(["source_table", "events", "quarantined"])
    table_result = F.struct(
        "source_table", quarantine_pct().alias("pct"), status.alias("status")
    )
    return (
        stats.groupBy("run_id")
        .agg(F.min_by(table_result, F.when(has_stats, worst_first)).alias("worst"))
        .select(
            "run_id",
            F.col("worst.source_table").alias("worst_table"),
            F.col("worst.pct").alias("quarantine_pct"),
            F.lit(float(threshold_pct)).alias("threshold_pct"),
            F.coalesce("worst.status", F.lit("ERROR")).alias("status"),
        )
    )


def check_run(
    lake: Lake,
    run_id: int | None = None,
    threshold_pct: float = QUARANTINE_THRESHOLD_PCT,
) -> GateResult:
    """Evaluate the quality gate for one rebuild, by default the latest, from the lake's stored statistics."""
    stats = lake.rebuild_stats.read()
    if run_id is not None:
        stats = stats.filter(F.col("run_id") == run_id)
    row = (
        evaluate_runs(stats, lake.tables, threshold_pct)
        .orderBy(F.desc("run_id"))
        .first()
    )
    result = (
        GateResult(*row)
        if row
        else GateResult(run_id, None, None, float(threshold_pct), "ERROR")
    )
    log_event("gate_decided", **asdict(result))
    return result
