"""Ordered rules for rejecting rows, learned by sequential covering with reduced-error pruning (Cohen, 1995)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

MIN_PRECISION = 0.8
MIN_SUPPORT = 2


@dataclass(frozen=True)
class Condition:
    """The predicate ``feature > threshold`` if ``above`` is true, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the predicate as a Spark column or NumPy array, matching the value type of ``features``."""
        values = features[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules, each a conjunction of conditions. The first match rejects a row; unmatched rows are kept."""

    rules: tuple[tuple[Condition, ...], ...]

    @classmethod
    def fit(
        cls,
        features: Mapping[str, np.ndarray],
        labels: np.ndarray,
        min_precision: float = MIN_PRECISION,
        min_support: int = MIN_SUPPORT,
    ) -> "DecisionList":
        """Learn rules one at a time from randomly ordered examples, removing those that each rule covers.

        Positive ``labels`` mark rows to reject. Each rule is grown on two thirds of the remaining examples and
        pruned on the rest. It is accepted if it covers at least ``min_support`` positives with ``min_precision``.
        Training stops when none of the three folds yields such a rule, so single-class input gives no rules.
        """
        rules = []
        remaining = np.argsort(labels, kind="stable")
        while 0 < labels[remaining].sum() < len(remaining):
            for fold in range(3):
                is_holdout = np.arange(len(remaining)) % 3 == fold
                unpruned_rule = _grow_rule(features, labels, remaining[~is_holdout])
                rule = _prune_rule(
                    unpruned_rule,
                    features,
                    labels - min_precision,
                    remaining[is_holdout],
                )
                covered = _coverage_mask(rule, features, remaining)
                support = labels[remaining[covered]].sum()
                if rule and support >= max(
                    min_support, min_precision * covered.sum(), 1
                ):
                    break
            else:
                break
            rules.append(rule)
            remaining = remaining[~covered]
        return cls(tuple(rules))

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a ``CASE`` expression that returns the first matching rule's description, or null."""
        case_expr = when(lit(False), lit(""))
        for rule, description in zip(self.rules, self.describe()):
            case_expr = case_expr.when(
                reduce(and_, (condition.holds(features) for condition in rule)),
                description,
            )
        return case_expr

    def describe(self) -> list[str]:
        """Return a human-readable description of each rule, in order."""
        return [" AND ".join(map(str, rule)) for rule in self.rules]


def _coverage_mask(
    rule: Sequence[Condition], features: Mapping[str, np.ndarray], rows: np.ndarray
) -> np.ndarray:
    return reduce(
        and_,
        (condition.holds(features)[rows] for condition in rule),
        np.ones(len(rows), bool),
    )


def _grow_rule(
    features: Mapping[str, np.ndarray], labels: np.ndarray, rows: np.ndarray
) -> tuple[Condition, ...]:
    """Greedily add conditions by FOIL gain until the rule covers no negatives or no split has positive gain."""
    rule = ()
    while 0 < labels[rows].sum() < len(rows):
        splits = [
            _find_best_split(name, features[name][rows], labels[rows], above)
            for name in features
            for above in (True, False)
        ]
        gain, _, condition = max(splits, key=lambda split: split[:2])
        if gain <= 0:
            break
        rule += (condition,)
        rows = rows[_coverage_mask([condition], features, rows)]
    return rule


def _find_best_split(
    name: str, values: np.ndarray, labels: np.ndarray, above: bool
) -> tuple[float, float, Condition | None]:
    """Return the FOIL gain, margin (in standard deviations) and condition for a feature's best threshold."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return 0.0, 0.0, None
    covered, true_positives = (
        np.cumsum(np.bincount(inverse, weights))[:-1] for weights in (None, labels)
    )
    if above:
        covered = len(values) - covered
        true_positives = labels.sum() - true_positives
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) / covered / labels.mean()
    )
    low, high = unique_values[gains.argmax() :][:2]
    return (
        float(gains.max()),
        float((high - low) / values.std()),
        Condition(name, above, float((low + high) / 2)),
    )


def _prune_rule(
    rule: tuple[Condition, ...],
    features: Mapping[str, np.ndarray],
    weights: np.ndarray,
    rows: np.ndarray,
) -> tuple[Condition, ...]:
    """Greedily drop conditions (last first on ties) while the total weight of covered holdout rows does not fall."""

    def score_rule(conditions: tuple[Condition, ...]) -> float:
        return weights[rows[_coverage_mask(conditions, features, rows)]].sum()

    while len(rule) > 1:
        pruned_rule = max(
            (rule[:i] + rule[i + 1 :] for i in reversed(range(len(rule)))),
            key=score_rule,
        )
        if score_rule(pruned_rule) < score_rule(rule):
            break
        rule = pruned_rule
    return rule
