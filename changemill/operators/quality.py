"""Row-level data quality rules. A rule that evaluates to null fails. Deletes are exempt, as they only need a key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changemill.functions.columns import all_not_null, case_by_source_table
from changemill.spec import TableSpec


def _passes_rules(*rules: str) -> Column:
    predicate = " AND ".join(f"({rule})" for rule in rules) or "true"
    return F.expr(f"(op = 'd' OR {predicate}) IS TRUE")


def is_valid(spec: TableSpec) -> Column:
    """Return whether a change passes all of its table's rules. The result is never null."""
    return _passes_rules(*spec.rules.values())


def get_failed_rules(spec: TableSpec) -> Column:
    """Return the comma-separated names of the failed rules in declaration order, or '' if all pass."""
    return F.concat_ws(
        ",", *(F.when(~_passes_rules(rule), name) for name, rule in spec.rules.items())
    )


def is_valid_by_table(specs: Sequence[TableSpec]) -> Column:
    """Evaluate ``is_valid`` using the spec for each row's ``source_table``."""
    return case_by_source_table({spec.name: is_valid(spec) for spec in specs})


def get_failed_rules_by_table(specs: Sequence[TableSpec]) -> Column:
    """Evaluate ``get_failed_rules`` using the spec for each row's ``source_table``."""
    return case_by_source_table({spec.name: get_failed_rules(spec) for spec in specs})


def with_dq_failures(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Add ``dq_failures``, an array of failed rule names."""
    return changes.withColumn(
        "dq_failures", F.array_remove(F.split(get_failed_rules(spec), ","), "")
    )


def build_quarantine_columns(spec: TableSpec) -> dict[str, Column]:
    """Build the metadata columns added to quarantined changes."""
    return {
        "dq_failures": get_failed_rules(spec),
        "quarantined_at": F.current_timestamp(),
    }


def split_by_validity(
    changes: DataFrame, spec: TableSpec
) -> tuple[DataFrame, DataFrame]:
    """Split changes into valid and invalid DataFrames, adding quarantine metadata to the invalid rows."""
    is_valid_change = is_valid(spec)
    return changes.filter(is_valid_change), changes.filter(
        ~is_valid_change
    ).withColumns(build_quarantine_columns(spec))


def filter_applicable_changes(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the changes that can be applied to silver: valid rows with non-null keys."""
    return changes.filter(all_not_null(spec.keys) & is_valid(spec))
