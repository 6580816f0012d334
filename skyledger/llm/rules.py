"""Sparse rule ensembles (Friedman and Popescu, "Predictive learning via rule ensembles", 2008).

Shallow gradient-boosted trees generate candidate rules, one per path from a root. A lasso selects a sparse subset, and
the resulting model is a plain, human-readable column expression.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

from skyledger.llm.lasso import fit_lasso_logistic, sigmoid

FeatureTable = Mapping[str, np.ndarray]

LEARNING_RATE = 0.2
# Fraction of both rows and features sampled for each tree, so that the trees generate different rules.
FEATURE_FRACTION = 0.6
MIN_LEAF_ROWS = 2


class Condition(NamedTuple):
    """A threshold test on one statistic: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, features: FeatureTable | Column) -> np.ndarray | Column:
        """Evaluate the condition as a boolean mask for a feature table, or as an expression for a struct column."""
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A classifier whose log odds are ``intercept`` plus the weights of the rules that apply."""

    intercept: float
    weights: Mapping[Rule, float]

    def probability(self, statistics: Column) -> Column:
        """Return the predicted probability as an expression over a struct of statistics."""
        terms = (
            when(evaluate_rule(rule, statistics), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]
        return "\n".join([f"{self.intercept:+.2f} always", *lines])


def evaluate_rule(rule: Rule, features: FeatureTable | Column) -> np.ndarray | Column:
    """Return whether all conditions of a rule hold."""
    return reduce(and_, (condition.holds(features) for condition in rule))


def fit_rule_ensemble(
    features: FeatureTable,
    labels: np.ndarray,
    n_trees: int = 40,
    max_depth: int = 3,
    penalty: float = 0.5,
) -> RuleEnsemble:
    """Fit a rule ensemble that predicts ``labels`` (0 or 1). A higher L1 ``penalty`` selects fewer rules."""
    rules = sorted(
        set(_generate_boosted_rules(features, labels, n_trees, max_depth)),
        key=lambda rule: (len(rule), rule),
    )
    rule_matrix = np.zeros((len(labels), len(rules)), np.float32, order="F")
    for column, rule in enumerate(rules):
        rule_matrix[:, column] = evaluate_rule(rule, features)
    intercept, weights = fit_lasso_logistic(rule_matrix, labels, penalty)
    return RuleEnsemble(
        intercept,
        {rule: float(weight) for rule, weight in zip(rules, weights) if weight},
    )


def _generate_boosted_rules(
    features: FeatureTable, labels: np.ndarray, n_trees: int, max_depth: int
) -> Iterator[Rule]:
    rng = np.random.default_rng(0)
    margins = np.zeros(len(labels))
    for _ in range(n_trees):
        probabilities = sigmoid(margins)
        residuals = labels - probabilities
        hessians = probabilities * (1 - probabilities)
        sampled_features = {
            name: column
            for name, column in features.items()
            if rng.random() < FEATURE_FRACTION
        }
        sample_mask = rng.random(len(labels)) < FEATURE_FRACTION
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.ones(len(labels), bool))]
        while nodes:
            path, node_mask = nodes.pop()
            rows = np.flatnonzero(node_mask & sample_mask)
            split = (
                _find_best_split(sampled_features, rows, residuals, hessians)
                if len(path) < max_depth
                else None
            )
            if split is None:
                margins[node_mask] += (
                    LEARNING_RATE * residuals[rows].sum() / (hessians[rows].sum() + 1)
                )
                continue
            for condition in (split, split._replace(above=False)):
                nodes.append(
                    ((*path, condition), node_mask & condition.holds(features))
                )
                yield tuple(sorted((*path, condition)))


def _find_best_split(
    features: FeatureTable,
    rows: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> Condition | None:
    """Return the highest-gain split, midway between two adjacent values, or ``None`` if no split reduces the loss."""
    best_split, best_gain = None, 0.0
    for name, column in features.items():
        order = rows[np.argsort(column[rows], kind="stable")]
        sorted_values = column[order]
        cum_resid = residuals[order].cumsum()
        cum_hess = hessians[order].cumsum()
        splits = np.flatnonzero(sorted_values[1:] > sorted_values[:-1])
        splits = splits[
            (splits + 1 >= MIN_LEAF_ROWS) & (len(rows) - splits > MIN_LEAF_ROWS)
        ]
        if not len(splits):
            continue
        gains = cum_resid[splits] ** 2 / (cum_hess[splits] + 1) + (
            cum_resid[-1] - cum_resid[splits]
        ) ** 2 / (cum_hess[-1] - cum_hess[splits] + 1)
        gain = gains.max() - cum_resid[-1] ** 2 / (cum_hess[-1] + 1)
        split = splits[gains.argmax()]
        if gain > best_gain:
            best_split = Condition(
                name, True, float(sorted_values[split : split + 2].mean())
            )
            best_gain = gain
    return best_split
