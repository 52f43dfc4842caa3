"""A sparse ensemble of rules.

After Friedman and Popescu, "Predictive Learning via Rule Ensembles", 2008. Small trees are boosted
on random halves of the rows and features. The path to each of their nodes is a rule, and a lasso
logistic regression keeps the few that matter. The result compiles to one column expression, so
scoring runs in generated code and can be read as SQL.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_LEARNING_RATE = 0.05
_MAX_SWEEPS = 200


class Condition(NamedTuple):
    feature: str
    threshold: float
    is_above: bool

    def holds(self, values: dict[str, np.ndarray] | Column) -> np.ndarray | Column:
        value = values[self.feature]
        return value > self.threshold if self.is_above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.is_above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def evaluate_rule(
    rule: Rule, values: dict[str, np.ndarray] | Column
) -> np.ndarray | Column:
    return reduce(and_, (condition.holds(values) for condition in rule))


@dataclass(frozen=True)
class RuleEnsemble:
    """The log odds are the intercept plus the weights of the rules that apply."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        """The model as an expression over a struct of features."""
        terms = [F.lit(self.intercept)]
        for rule, weight in self.weights.items():
            terms.append(F.when(evaluate_rule(rule, features), weight).otherwise(0.0))
        return 1 / (1 + F.exp(-_balanced_sum(terms)))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def fit_rules(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 3,
    penalty: float = 1e-3,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit to labels of 0 and 1. Without both, there are no rules, only the smoothed base rate."""
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(_log_odds(labels), {})
    proposed = _generate_boosted_rules(
        features, labels, trees, depth, np.random.default_rng(seed)
    )

    # Rules that pick the same rows cannot be told apart, so they form one column and share its
    # weight.
    alike: dict[bytes, list[Rule]] = {}
    for rule in sorted(set(proposed), key=lambda rule: (len(rule), rule)):
        twins = alike.setdefault(
            np.packbits(evaluate_rule(rule, features)).tobytes(), []
        )
        if not twins or len(rule) == len(twins[0]):
            twins.append(rule)
    columns = [
        np.flatnonzero(evaluate_rule(twins[0], features)) for twins in alike.values()
    ]
    intercept, weights = fit_lasso_logistic(columns, labels, penalty)
    kept = [
        (twins, w)
        for twins, w in zip(alike.values(), weights.tolist(), strict=True)
        if w
    ]
    return RuleEnsemble(
        intercept, {rule: w / len(twins) for twins, w in kept for rule in twins}
    )


def fit_lasso_logistic(
    columns: Sequence[np.ndarray], labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """The intercept and weights with the least mean log loss plus `penalty` times their L1 norm.

    Each column is 1 in the rows that it lists. Coordinate descent runs over the columns in use,
    and lets in one more per sweep: the one that the loss pulls at hardest.
    """
    intercept = _log_odds(labels)
    weights = np.zeros(len(columns))
    scores = np.full(len(labels), intercept)
    price = penalty * len(labels)

    def newton_step(rows: np.ndarray | slice, weight: float, price: float) -> float:
        chances = _sigmoid(scores[rows])
        curvature = (chances * (1 - chances)).sum() + 1e-9
        pull = weight * curvature + (labels[rows] - chances).sum()
        step = np.clip(
            np.sign(pull) * max(abs(pull) - price, 0) / curvature - weight, -1, 1
        )
        scores[rows] += step
        return float(step)

    for _ in range(_MAX_SWEEPS if columns else 0):
        errors = labels - _sigmoid(scores)
        pulls = np.array([abs(errors[rows].sum()) for rows in columns]) * (weights == 0)
        before = weights.copy()
        for number in [pulls.argmax(), *np.flatnonzero(weights)]:
            weights[number] += newton_step(columns[number], weights[number], price)
        intercept += newton_step(slice(None), intercept, 0)
        if np.abs(weights - before).max() < 1e-3:
            break
    return intercept, weights


def _generate_boosted_rules(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    trees: int,
    depth: int,
    random: np.random.Generator,
) -> Iterator[Rule]:
    fitted = np.full(len(labels), labels.mean())
    for _ in range(trees):
        errors = labels - fitted
        names = random.permutation(sorted(features))[
            : (len(features) + 1) // 2
        ].tolist()
        pending = [((), random.permutation(len(labels))[: (len(labels) + 1) // 2])]
        while pending:
            path, rows = pending.pop()
            values = {name: features[name][rows] for name in names}
            split = (
                _find_best_split(values, errors[rows]) if len(path) < depth else None
            )
            if split:
                sides = [Condition(*split, is_above) for is_above in (False, True)]
                pending += [((*path, side), rows[side.holds(values)]) for side in sides]
                yield from (tuple(sorted((*path, side))) for side in sides)
            elif path:
                fitted[evaluate_rule(path, features)] += (
                    _LEARNING_RATE * errors[rows].mean()
                )


def _find_best_split(
    values: dict[str, np.ndarray], errors: np.ndarray
) -> tuple[str, float] | None:
    """The feature and threshold that most reduce the squared error, halfway between two values."""
    best, best_gain = None, 1e-9
    below = np.arange(1, len(errors))
    for name, column in values.items():
        order = np.argsort(column)
        ordered = column[order]
        sums = np.cumsum(errors[order] - errors.mean())[:-1]
        gains = sums**2 * (1 / below + 1 / below[::-1]) * (ordered[1:] > ordered[:-1])
        if len(gains) and gains.max() > best_gain:
            at, best_gain = gains.argmax(), gains.max()
            best = name, float(ordered[at : at + 2].mean())
    return best


def _log_odds(labels: np.ndarray) -> float:
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def _sigmoid(scores: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(scores / 2)


def _balanced_sum(terms: list[Column]) -> Column:
    middle = len(terms) // 2
    return (
        _balanced_sum(terms[:middle]) + _balanced_sum(terms[middle:])
        if middle
        else terms[0]
    )
