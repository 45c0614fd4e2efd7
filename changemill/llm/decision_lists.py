"""Decision list learning by sequential covering with reduced-error pruning (Fürnkranz and Widmer, 1994).

A rule is grown on two thirds of the examples, one threshold condition at a time, then pruned to the prefix that
performs best on the remaining third (the pruning set). The examples it covers are removed before the next rule is
learned. Each step is one aggregation over the remaining examples; only per-bin counts are collected to the driver.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from changemill.sources.scratch import materialize

# Values above this magnitude fall into logarithmic bins that are about 5% wide.
_RESOLUTION = 1e-4
_BINS_PER_LOG_UNIT = 20


class Threshold(NamedTuple):
    """A comparison of one feature with a number; the operator is ``<=`` or ``>``."""

    feature: str
    operator: str
    value: float


class Coverage(NamedTuple):
    """A rule's true positive (``right``) and false positive (``wrong``) counts."""

    right: int
    wrong: int

    @property
    def precision(self) -> float:
        """Laplace-smoothed precision, which shrinks towards 0.5 for small samples."""
        return (self.right + 1) / (self.right + self.wrong + 2)


Rule = tuple[Threshold, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules over named features, which are SQL expressions. A row is flagged by the first matching rule."""

    features: Mapping[str, str]
    rules: Sequence[Rule]

    def to_json(self) -> str:
        """Serialize the features and rules so they can be reviewed, edited and applied later."""
        rules = [[condition._asdict() for condition in rule] for rule in self.rules]
        return json.dumps({"features": dict(self.features), "rules": rules}, indent=2)

    @classmethod
    def from_json(cls, text: str) -> DecisionList:
        """Load a decision list serialized by ``to_json``. Its contents run as SQL, so only load trusted input."""
        payload = json.loads(text)
        return cls(
            payload["features"],
            [
                tuple(Threshold(**condition) for condition in rule)
                for rule in payload["rules"]
            ],
        )

    def sql(self) -> str:
        """Build a SQL expression that returns the first matching rule's description, or null if none matches."""
        branches = [
            f"WHEN {_rule_to_sql(rule, self.features)} THEN '{describe_rule(rule)}'"
            for rule in self.rules
        ]
        return f"CASE {' '.join(branches)} END" if branches else "CAST(NULL AS STRING)"

    def first_match(self) -> Column:
        """Return the ``sql`` expression as a Column."""
        return F.expr(self.sql())


def describe_rule(rule: Rule) -> str:
    """Return a human-readable description of a rule."""
    return " and ".join(
        f"{feature} {operator} {value:g}" for feature, operator, value in rule
    )


def learn_decision_list(
    examples: DataFrame,
    features: Mapping[str, str],
    label: Column,
    max_rules: int = 16,
    max_conditions: int = 4,
    min_support: int = 2,
) -> DecisionList:
    """Learn rules that match the examples where ``label`` is true. Examples with a null label are ignored.

    Learning stops when the best rule has more false than true positives on the pruning set, or fewer than
    ``min_support`` true positives overall. A null feature fails every condition. The list is empty unless both classes
    are present. The result does not depend on row order or partitioning, and ties go to the earlier feature.
    """
    feature_cols = [
        F.nanvl(F.expr(sql).cast("double"), F.lit(None)) for sql in features.values()
    ]
    in_pruning_set = F.pmod(F.xxhash64(*feature_cols), F.lit(3)) == 0
    dataset = examples.select(
        F.array(*feature_cols).alias("features"),
        label.alias("flagged"),
        in_pruning_set.alias("prunes"),
    )
    uncovered = materialize(dataset.filter(F.isnotnull("flagged")), "examples")
    feature_exprs = {name: f"features[{i}]" for i, name in enumerate(features)}

    rules: list[Rule] = []
    while len(rules) < max_rules:
        unpruned_rule = _grow_rule(
            uncovered.filter("NOT prunes"), feature_exprs, max_conditions
        )
        rule = unpruned_rule and _prune_rule(
            uncovered, unpruned_rule, feature_exprs, min_support
        )
        if not rule:
            break
        rules.append(rule)
        uncovered = uncovered.filter(
            f"({_rule_to_sql(rule, feature_exprs)}) IS NOT TRUE"
        )
    return DecisionList(features, rules)


def _grow_rule(
    examples: DataFrame, feature_exprs: Mapping[str, str], max_conditions: int
) -> Rule:
    """Greedily add the condition with the highest information gain until there are no false positives or no gain."""
    rule: Rule = ()
    while len(rule) < max_conditions:
        covered = examples.filter(_rule_to_sql(rule, feature_exprs))
        gain, condition, coverage = max(
            _iter_candidate_splits(_compute_feature_bins(covered), list(feature_exprs)),
            key=lambda x: x[0],
            default=(0, None, None),
        )
        if gain <= 0:
            break
        rule += (condition,)
        if not coverage.wrong:
            break
    return rule


def _prune_rule(
    examples: DataFrame, rule: Rule, feature_exprs: Mapping[str, str], min_support: int
) -> Rule:
    """Return the prefix with the fewest pruning set errors, or an empty rule if its precision or support is too low."""
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]

    def count_coverage(row_filter: str) -> Column:
        predicates = [
            f"{row_filter} AND {_rule_to_sql(prefix, feature_exprs)}"
            for prefix in prefixes
        ]
        pairs = (
            f"array(count_if({predicate} AND flagged), count_if({predicate} AND NOT flagged))"
            for predicate in predicates
        )
        return F.array(*map(F.expr, pairs))

    counts = examples.agg(count_coverage("prunes"), count_coverage("true")).first()
    holdout, overall = ([Coverage(*pair) for pair in pairs] for pairs in counts)
    best = max(
        range(len(rule)),
        key=lambda i: (holdout[i].right - holdout[i].wrong, overall[i].precision),
    )
    is_acceptable = (
        min(holdout[best].precision, overall[best].precision) >= 0.5
        and overall[best].right >= min_support
    )
    return prefixes[best] if is_acceptable else ()


def _compute_feature_bins(examples: DataFrame) -> list[Row]:
    """Return the minimum, maximum and class counts of each bin, sorted by feature and bin."""
    values = examples.select(
        "flagged", F.posexplode("features").alias("feature", "value")
    )
    bin_id = F.floor(
        F.signum("value") * F.log1p(F.abs("value") / _RESOLUTION) * _BINS_PER_LOG_UNIT
    )
    bin_stats = values.groupBy("feature", bin_id.alias("band")).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count_if("flagged").alias("right"),
        F.count_if(~F.col("flagged")).alias("wrong"),
    )
    return sorted(bin_stats.collect(), key=lambda row: (row.feature, row.band or 0))


def _iter_candidate_splits(
    bins: Sequence[Row], feature_names: Sequence[str]
) -> Iterator[tuple[float, Threshold, Coverage]]:
    """Yield the FOIL gain (Quinlan, 1990), condition and coverage for both sides of each split between bins."""

    def sum_coverage(rows: Sequence[Row]) -> Coverage:
        return Coverage(sum(row.right for row in rows), sum(row.wrong for row in rows))

    def information(coverage: Coverage) -> float:
        return -math.log(coverage.right / sum(coverage))

    for feature, group in groupby(bins, lambda row: row.feature):
        rows = list(group)
        non_null_bins = [row for row in rows if row.band is not None]
        baseline = sum_coverage(rows)
        above = sum_coverage(non_null_bins)
        below = Coverage(0, 0)
        for lower, upper in pairwise(non_null_bins):
            below = Coverage(below.right + lower.right, below.wrong + lower.wrong)
            above = Coverage(above.right - lower.right, above.wrong - lower.wrong)
            for operator, coverage in (("<=", below), (">", above)):
                if coverage.right:
                    gain = coverage.right * (
                        information(baseline) - information(coverage)
                    )
                    yield gain, Threshold(
                        feature_names[feature],
                        operator,
                        _pick_split_value(lower.high, upper.low),
                    ), coverage


def _pick_split_value(low: float, high: float) -> float:
    """Return a value near the midpoint of ``[low, high)`` with few significant digits."""
    rounded = (float(f"{(low + high) / 2:.{digits}g}") for digits in range(2, 17))
    return next((value for value in rounded if low <= value < high), low)


def _rule_to_sql(rule: Rule, features: Mapping[str, str]) -> str:
    conditions = (
        f"({features[feature]}) {operator} DOUBLE('{value!r}')"
        for feature, operator, value in rule
    )
    return " AND ".join(conditions) or "true"
