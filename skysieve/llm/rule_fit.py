"""Fit a sparse rule ensemble to a bounded sample.

Based on Friedman and Popescu, "Predictive Learning via Rule Ensembles", 2008: boosted trees
generate candidate rules, one for the path to each node, and a lasso selects a sparse subset.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from operator import add, and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_LEARNING_RATE = 0.3
_MIN_LEAF_SIZE = 2


class Condition(NamedTuple):
    """A split predicate: ``statistic > threshold`` if ``above``, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]
Statistics = Mapping[str, np.ndarray]


def holds(rule: Rule, statistics: Statistics | Column) -> np.ndarray | Column:
    """Evaluate a rule on named arrays, or compile it to an expression over a struct column."""
    predicates = (
        statistics[s] > threshold if above else statistics[s] <= threshold
        for s, above, threshold in rule
    )
    return reduce(and_, predicates)


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log-odds are an intercept plus the weights of the matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, statistics: Column) -> Column:
        """Compile the ensemble into an expression over a struct of statistics."""
        terms = (
            F.when(holds(r, statistics), w).otherwise(0.0)
            for r, w in self.weights.items()
        )
        # Sum in groups to keep the expression tree shallow when there are many rules.
        subtotals = (reduce(add, group) for group in batched(terms, 16))
        return 1 / (1 + F.exp(-sum(subtotals, F.lit(self.intercept))))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        )
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def fit_rules(
    statistics: Statistics,
    labels: np.ndarray,
    n_trees: int,
    max_depth: int,
    penalty: float,
) -> RuleEnsemble:
    """Fit an ensemble to labels in [0, 1]. If no rules are found, predict their smoothed mean."""
    prior = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    rules = (
        _extract_tree_rules(statistics, labels, prior, n_trees, max_depth)
        if len(set(labels)) > 1
        else []
    )
    # Deduplicate rules that match the same rows, keeping the shortest.
    longest_first = sorted(rules, key=len)[::-1]
    unique_rules = {
        np.packbits(holds(rule, statistics)).tobytes(): rule for rule in longest_first
    }
    if not unique_rules:
        return RuleEnsemble(prior, {})
    design = np.column_stack(
        [holds(rule, statistics) for rule in unique_rules.values()]
    )
    intercept, weights = _fit_lasso_logistic(
        design, labels, prior, penalty / np.sqrt(len(labels))
    )
    return RuleEnsemble(
        intercept, {r: w for r, w in zip(unique_rules.values(), weights.tolist()) if w}
    )


def _extract_tree_rules(
    statistics: Statistics,
    labels: np.ndarray,
    prior: float,
    n_trees: int,
    max_depth: int,
) -> list[Rule]:
    rng = np.random.default_rng(0)
    log_odds = np.full(len(labels), prior)
    rules = []
    for _ in range(n_trees):
        probabilities = _sigmoid(log_odds)
        residuals = labels - probabilities
        hessians = probabilities * (1 - probabilities)
        rows = np.flatnonzero(rng.random(len(labels)) < 0.7)
        for leaf in filter(
            None, _iter_leaf_paths(statistics, residuals, rows, (), max_depth)
        ):
            in_leaf = holds(leaf, statistics)
            newton_step = residuals[in_leaf].sum() / (hessians[in_leaf].sum() + 1)
            log_odds[in_leaf] += _LEARNING_RATE * newton_step
            rules += [leaf[:length] for length in range(1, len(leaf) + 1)]
    return list(dict.fromkeys(rules))


def _iter_leaf_paths(
    statistics: Statistics,
    residuals: np.ndarray,
    rows: np.ndarray,
    path: Rule,
    max_depth: int,
) -> Iterator[Rule]:
    """Grow a least-squares regression tree on ``rows`` and yield the path to each leaf."""
    gain = 0.0
    if len(path) < max_depth and len(rows) >= 2 * _MIN_LEAF_SIZE:
        splits = (
            (*_find_best_split(values[rows], residuals[rows]), s)
            for s, values in statistics.items()
        )
        gain, threshold, name = max(splits)
    if gain <= 1e-12:
        yield path
        return
    for above in (False, True):
        child_rows = rows[(statistics[name][rows] > threshold) == above]
        child_path = (*path, Condition(name, above, threshold))
        yield from _iter_leaf_paths(
            statistics, residuals, child_rows, child_path, max_depth
        )


def _find_best_split(values: np.ndarray, residuals: np.ndarray) -> tuple[float, float]:
    order = np.argsort(values)
    values, n_left = values[order], np.arange(1, len(values))
    n_right = len(values) - n_left
    gains = np.cumsum(residuals[order] - residuals.mean())[:-1] ** 2 / (
        n_left * n_right
    )
    gains[
        (values[1:] == values[:-1]) | (np.minimum(n_left, n_right) < _MIN_LEAF_SIZE)
    ] = 0
    best = gains.argmax()
    return float(gains[best]), float(values[best : best + 2].mean())


def _fit_lasso_logistic(
    design: np.ndarray,
    labels: np.ndarray,
    prior: float,
    penalty: float,
    n_iterations: int = 1500,
) -> tuple[float, np.ndarray]:
    """Run accelerated proximal gradient descent on the distinct rows of a centred design matrix."""
    packed = np.ascontiguousarray(np.packbits(design, axis=1))
    _, unique_idx, inverse_idx = np.unique(
        packed.view(f"V{packed.shape[1]}").ravel(), True, True
    )
    sample_weights = np.bincount(inverse_idx) / len(labels)
    weighted_labels = np.bincount(inverse_idx, labels) / len(labels)
    means = design.mean(axis=0)
    rows = np.column_stack(
        [np.ones(len(unique_idx)), design[unique_idx] - means]
    ).astype(np.float32)
    step_size = 4 / np.linalg.eigvalsh((rows.T * sample_weights) @ rows)[-1]
    shrinkage = step_size * penalty * (np.arange(rows.shape[1]) > 0)
    weights = lookahead = np.append(prior, np.zeros(len(means)))
    for i in range(n_iterations):
        errors = (
            sample_weights * _sigmoid(rows @ lookahead.astype(np.float32))
            - weighted_labels
        )
        new_weights = lookahead - step_size * (errors.astype(np.float32) @ rows)
        new_weights = np.sign(new_weights) * np.maximum(
            np.abs(new_weights) - shrinkage, 0
        )
        weights, lookahead = new_weights, new_weights + i / (i + 3) * (
            new_weights - weights
        )
    return float(weights[0] - means @ weights[1:]), weights[1:]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
