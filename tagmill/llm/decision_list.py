"""Learn an ordered list of threshold rules by sequential covering (Fürnkranz and Widmer, 1994).

Each rule is grown on two thirds of the examples, adding one condition at a time by FOIL gain, and
then pruned on the remaining third. The examples it covers are removed before the next rule is
learned. All aggregation runs in Spark; only histograms and totals are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asinh, col, count, count_if, floor, lit, when

# Bins are linear up to roughly _FINEST_SCALE; beyond that, each is about 6% wider than the last.
_FINEST_SCALE, _BINS_PER_LOG_UNIT = 0.01, 16


@dataclass(frozen=True)
class Condition:
    """The predicate `statistic > threshold` if `above`, otherwise `statistic <= threshold`."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics: Column) -> Column:
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...] = ()

    def holds(self, statistics: Column) -> Column:
        return reduce(
            and_,
            (condition.holds(statistics) for condition in self.conditions),
            lit(True),
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_match(rules: Sequence[Rule], statistics: Column) -> Column:
    """Build a CASE expression returning the text of the first matching rule, or null if none."""
    case_expr = when(lit(False), lit(""))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(statistics), str(rule))
    return case_expr


def _round_number_between(low: float, high: float) -> float:
    """Round the midpoint to the fewest digits that keep it in the middle half of `[low, high]`."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        value for value in candidates if abs(value - midpoint) <= (high - low) / 4
    )


def _candidate_splits(
    statistic: str, bins: list[Row]
) -> Iterator[tuple[float, Condition]]:
    """Yield `(score, condition)` for splits between adjacent bins, trying both directions.

    The score is the FOIL gain, scaled by up to 2x for a wide margin. Gain alone would push the
    threshold right up to the negative examples to cover one more positive, which would overfit.
    """
    positives = sum(row.positives for row in bins)
    total = sum(row.total for row in bins)
    positives_below = total_below = 0
    for lower, upper in pairwise(bins):
        positives_below += lower.positives
        total_below += lower.total
        threshold = _round_number_between(lower.high, upper.low)
        margin = (upper.low - lower.high) / (bins[-1].high - bins[0].low)
        for above, true_positives, n_covered in (
            (False, positives_below, total_below),
            (True, positives - positives_below, total - total_below),
        ):
            if true_positives * total > positives * n_covered:
                gain = true_positives * math.log(
                    true_positives * total / (positives * n_covered)
                )
                yield gain * (1 + margin), Condition(statistic, above, threshold)


def _find_best_condition(examples: DataFrame) -> Condition | None:
    """Return the highest-scoring condition, or None if no condition improves precision."""
    values = examples.select("positive", "statistics.*").unpivot(
        "positive", None, "name", "value"
    )
    bin_index = floor(asinh(col("value") / _FINEST_SCALE) * _BINS_PER_LOG_UNIT)
    histograms = values.groupBy("name", bin_index.alias("bin")).agg(
        count_if("positive").alias("positives"),
        count("*").alias("total"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    bins_by_name = groupby(sorted(histograms.collect()), lambda row: row.name)
    candidates = [
        split
        for name, bins in bins_by_name
        for split in _candidate_splits(name, list(bins))
    ]
    return max(candidates, key=lambda split: split[0])[1] if candidates else None


def _grow_rule(examples: DataFrame, max_conditions: int) -> Rule:
    rule = Rule()
    while len(rule.conditions) < max_conditions:
        condition = _find_best_condition(examples.filter(rule.holds(col("statistics"))))
        if condition is None:
            break
        rule = Rule((*rule.conditions, condition))
    return rule


def _prune_rule(
    examples: DataFrame, grown_rule: Rule, min_cover: int, min_precision: float
) -> Rule | None:
    """Return the qualifying prefix with the best holdout score, if any. Ties go to the shortest."""
    prefixes = [
        Rule(grown_rule.conditions[: end + 1])
        for end in range(len(grown_rule.conditions))
    ]
    is_positive = col("positive")
    is_holdout = col("held_back")

    def build_metrics(rule: Rule) -> Column:
        is_covered = rule.holds(col("statistics"))
        holdout_score = count_if(is_covered & is_holdout & is_positive) * 2 - count_if(
            is_covered & is_holdout
        )
        return array(
            count_if(is_covered & is_positive), count_if(is_covered), holdout_score
        )

    metrics = examples.agg(*map(build_metrics, prefixes)).first()
    holdout_scores = {
        rule: holdout_score
        for rule, (true_positives, n_covered, holdout_score) in zip(prefixes, metrics)
        if true_positives >= max(min_cover, min_precision * n_covered)
        and holdout_score >= 0
    }
    return max(holdout_scores, key=holdout_scores.get, default=None)


def learn_decision_list(
    examples: DataFrame,
    *,
    min_cover: int = 3,
    min_precision: float = 0.8,
    max_conditions: int = 4,
    max_rules: int = 12,
) -> list[Rule]:
    """Learn rules that identify positive examples and return them in evaluation order.

    `examples` must have a `statistics` struct of finite doubles, a boolean `positive`, and a boolean
    `held_back` marking the holdout rows used for pruning. Learning stops at the first rule that
    covers fewer than `min_cover` positive examples or has precision below `min_precision`. Ties
    between conditions are broken by statistic name. Single-class input produces no rules.
    """
    rules: list[Rule] = []
    while len(rules) < max_rules:
        uncovered = examples.filter(first_match(rules, col("statistics")).isNull())
        grown_rule = _grow_rule(uncovered.filter("NOT held_back"), max_conditions)
        rule = grown_rule.conditions and _prune_rule(
            uncovered, grown_rule, min_cover, min_precision
        )
        if not rule:
            break
        rules.append(rule)
    return rules
