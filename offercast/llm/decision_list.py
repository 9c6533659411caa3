"""Learn an ordered list of threshold rules by sequential covering, with reduced-error pruning."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import TypeVar

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

# Rules are evaluated on pandas columns during training and on Spark columns during inference.
Values = TypeVar("Values", pd.Series, Column)

GROW_SET_FRACTION = 2 / 3
# Stop after this many consecutive grow/prune splits produce no acceptable rule.
MAX_FAILURES = 3


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, Values]) -> Values:
        values = features[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def covers(self, features: Mapping[str, Values]) -> Values:
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a CASE expression returning the first matching rule's text, or null if none match."""
    if not rules:
        return lit(None).cast("string")
    case_expr = when(rules[0].covers(features), str(rules[0]))
    for rule in rules[1:]:
        case_expr = case_expr.when(rule.covers(features), str(rule))
    return case_expr


def learn_rules(
    features: pd.DataFrame,
    is_target: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 2,
    seed: int = 0,
) -> tuple[Rule, ...]:
    """Learn rules that cover the target rows and return them in the order learnt.

    Each rule is grown on a random subset of the uncovered rows and pruned on the remainder. It is
    accepted if it covers at least ``min_support`` targets with at least ``min_precision``.
    """
    rng = np.random.default_rng(seed)
    rules, failures = [], 0
    while is_target.sum() >= min_support and failures < MAX_FAILURES:
        grow_mask = rng.random(len(features)) < GROW_SET_FRACTION
        conditions = _grow_rule(features[grow_mask], is_target[grow_mask])
        failures += 1
        if not conditions:
            continue
        rule = _prune_rule(conditions, features[~grow_mask], is_target[~grow_mask])
        covered = rule.covers(features).to_numpy()
        if is_target[covered].sum() >= max(min_support, min_precision * covered.sum()):
            rules.append(rule)
            features = features[~covered]
            is_target = is_target[~covered]
            failures = 0
    return tuple(rules)


def _grow_rule(features: pd.DataFrame, is_target: np.ndarray) -> list[Condition]:
    """Add the highest-gain condition until only targets are covered or no gain is positive."""
    conditions = []
    while is_target.any() and not is_target.all():
        splits = [
            _find_best_split(features[name], is_target, above)
            for name in features
            if features[name].nunique() > 1
            for above in (True, False)
        ]
        gain, _, condition = max(
            splits, key=lambda split: split[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.holds(features).to_numpy()
        features, is_target = features[covered], is_target[covered]
    return conditions


def _find_best_split(
    feature: pd.Series, is_target: np.ndarray, above: bool
) -> tuple[float, float, Condition]:
    """Return the best split's FOIL gain, normalised margin (the tie-breaker) and condition."""
    order = np.argsort(-feature.to_numpy() if above else feature.to_numpy())
    values = feature.to_numpy()[order]
    split_indices = np.flatnonzero(np.diff(values))
    true_positives = np.cumsum(is_target[order])[split_indices]
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) / (split_indices + 1) / is_target.mean()
    )
    last_covered, first_uncovered = values[split_indices[gains.argmax()] :][:2]
    condition = Condition(
        feature.name, above, float((last_covered + first_uncovered) / 2)
    )
    return gains.max(), abs(last_covered - first_uncovered) / values.std(), condition


def _prune_rule(
    conditions: list[Condition], features: pd.DataFrame, is_target: np.ndarray
) -> Rule:
    """Return the shortest rule prefix with the fewest errors on the held-out pruning set."""

    def score_rule(rule: Rule) -> int:
        covered_labels = is_target[rule.covers(features).to_numpy()]
        return covered_labels.sum() - (~covered_labels).sum()

    prefix_lengths = range(1, len(conditions) + 1)
    return max(
        (Rule(tuple(conditions[:length])) for length in prefix_lengths), key=score_rule
    )
