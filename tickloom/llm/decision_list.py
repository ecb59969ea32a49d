"""Ordered lists of threshold rules, learned by sequential covering.

The learner uses incremental reduced-error pruning as refined in RIPPER (Cohen, 1995). Each rule is
grown on two thirds of the uncovered examples, one threshold at a time, using FOIL information gain.
The remaining third is the pruning set, used to truncate the rule and to accept or reject it.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Rules are evaluated on NumPy arrays during training and on Spark columns during inference.
Values = TypeVar("Values", np.ndarray, Column)

_GROW_SET_FRACTION = 2 / 3


@dataclass(frozen=True)
class Threshold:
    feature: str
    above: bool
    value: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value}"

    def holds(self, features: Mapping[str, Values]) -> Values:
        return (
            features[self.feature] > self.value
            if self.above
            else features[self.feature] <= self.value
        )


@dataclass(frozen=True)
class Rule:
    """A conjunction of thresholds whose string form is a SQL predicate."""

    thresholds: tuple[Threshold, ...]

    def __str__(self) -> str:
        return " AND ".join(map(str, self.thresholds))

    def holds(self, features: Mapping[str, Values]) -> Values:
        return functools.reduce(
            operator.and_, (threshold.holds(features) for threshold in self.thresholds)
        )


@dataclass(frozen=True)
class CoveringSettings:
    """Rule learning settings. A rule must meet ``min_support`` and ``min_precision`` on the pruning set."""

    max_rules: int = 12
    max_thresholds: int = 4
    min_support: int = 2
    min_precision: float = 0.8
    seed: int = 0


def learn_rules(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    settings: CoveringSettings = CoveringSettings(),
) -> list[Rule]:
    """Learn an ordered list of rules that predict true ``labels``. Ties are broken by feature order."""
    rng = np.random.default_rng(settings.seed)
    rules = []
    while labels.any() and len(rules) < settings.max_rules:
        grow_mask = _stratified_split(labels, rng)
        thresholds = _grow_rule(
            _select_rows(features, grow_mask),
            labels[grow_mask],
            settings.max_thresholds,
        )
        rule = _prune_rule(
            thresholds, _select_rows(features, ~grow_mask), labels[~grow_mask], settings
        )
        if rule is None:
            break
        rules.append(rule)
        uncovered = ~rule.holds(features)
        features = _select_rows(features, uncovered)
        labels = labels[uncovered]
    return rules


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a ``CASE WHEN`` expression that returns the text of the first matching rule, or null."""
    case_expr = F.when(F.lit(False), "")
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def _select_rows(
    features: Mapping[str, np.ndarray], mask: np.ndarray
) -> dict[str, np.ndarray]:
    return {name: values[mask] for name, values in features.items()}


def _stratified_split(labels: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    grow_mask = np.zeros(len(labels), bool)
    for class_indices in (np.flatnonzero(labels), np.flatnonzero(~labels)):
        grow_mask[
            rng.permutation(class_indices)[
                : round(len(class_indices) * _GROW_SET_FRACTION)
            ]
        ] = True
    return grow_mask


def _grow_rule(
    features: Mapping[str, np.ndarray], labels: np.ndarray, max_thresholds: int
) -> list[Threshold]:
    thresholds = []
    while labels.any() and not labels.all() and len(thresholds) < max_thresholds:
        splits = (
            _find_best_split(name, values, labels) for name, values in features.items()
        )
        gain, threshold = max(splits, key=operator.itemgetter(0))
        if gain <= 0:
            break
        thresholds.append(threshold)
        covered = threshold.holds(features)
        features, labels = _select_rows(features, covered), labels[covered]
    return thresholds


def _find_best_split(
    name: str, values: np.ndarray, labels: np.ndarray
) -> tuple[float, Threshold | None]:
    """Return the highest FOIL gain and its threshold, evaluating both sides of every split point."""
    uniques, inverse = np.unique(values, return_inverse=True)
    if len(uniques) < 2:
        return 0.0, None
    n_below, n_positive_below = (
        np.cumsum(np.bincount(inverse, weights))[:-1] for weights in (None, labels)
    )
    n_covered = np.stack([n_below, len(labels) - n_below])
    n_positive = np.stack([n_positive_below, labels.sum() - n_positive_below])
    gains = n_positive * np.log2(np.maximum(n_positive, 1) / n_covered / labels.mean())
    above, split = np.unravel_index(gains.argmax(), gains.shape)
    return gains[above, split], Threshold(
        name, bool(above), _rounded_midpoint(uniques[split], uniques[split + 1])
    )


def _rounded_midpoint(low: float, high: float) -> float:
    """Round the midpoint to the fewest significant digits that keep it in the middle half of the interval."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 17))
    return next(
        (
            value
            for value in rounded
            if abs(value - midpoint) < (high - low) / 4 and value < high
        ),
        float(low),
    )


def _prune_rule(
    thresholds: list[Threshold],
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    settings: CoveringSettings,
) -> Rule | None:
    """Return the rule prefix with the highest Laplace-smoothed precision, preferring the shortest on ties.

    Returns ``None`` if no prefix meets the minimum support and precision.
    """
    scores = {}
    for length in range(1, len(thresholds) + 1):
        rule = Rule(tuple(thresholds[:length]))
        covered_labels = labels[rule.holds(features)]
        if (
            covered_labels.sum() >= max(settings.min_support, 1)
            and covered_labels.mean() >= settings.min_precision
        ):
            scores[rule] = (covered_labels.sum() + 1) / (len(covered_labels) + 2)
    return max(scores, key=scores.get, default=None)
