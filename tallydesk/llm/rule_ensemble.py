"""Sparse ensemble of conjunctive rules (Friedman and Popescu, "Predictive Learning via Rule Ensembles", 2008).

Boosted trees are only used to generate candidate rules, one per root-to-node path. Lasso logistic regression then
selects a small subset. The resulting model is interpretable and evaluates as a single column expression.
"""

import json
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, exp, lit, when

_LEARNING_RATE = 0.3
_LEAF_RIDGE = 1.0
_MIN_L1_STRENGTH = 0.5
_RULES_ADDED_PER_STEP = 20
_TOLERANCE = 1e-4


class Condition(NamedTuple):
    """A predicate on one feature: `feature > threshold` if `above`, otherwise `feature <= threshold`."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on a mapping of NumPy arrays or on a struct column."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log odds are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1, given a struct column of features."""
        terms = [
            when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        log_odds = aggregate(
            array(lit(self.intercept), *terms), lit(0.0), lambda acc, x: acc + x
        )
        return 1 / (1 + exp(-log_odds))

    def to_json(self) -> str:
        """Serialize the model to JSON so it can be reviewed, stored and applied to other corpora."""
        rules = [{"if": rule, "add": weight} for rule, weight in self.weights.items()]
        return json.dumps({"intercept": self.intercept, "rules": rules})

    @classmethod
    def from_json(cls, text: str) -> "RuleEnsemble":
        """Deserialize a model written by `to_json`. The round trip is lossless."""
        payload = json.loads(text)
        weights = {
            tuple(map(Condition._make, rule["if"])): rule["add"]
            for rule in payload["rules"]
        }
        return cls(payload["intercept"], weights)

    def __str__(self) -> str:
        ranked_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked_rules
        ]
        return "\n".join([f"{self.intercept:+.3f} always", *lines])


def fit_rule_ensemble(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    num_trees: int = 40,
    max_depth: int = 3,
    penalty: float = 2.0,
) -> RuleEnsemble:
    """Fit a rule ensemble to 0/1 labels. The L1 strength grows with `penalty` times the trees' residual norm.

    Unless both classes are present, the model has no rules and predicts the smoothed positive rate (0.5 with no rows).
    """
    num_positives = labels.sum()
    prior = float(np.log((num_positives + 0.5) / (len(labels) - num_positives + 0.5)))
    if num_positives in (0, len(labels)):
        return RuleEnsemble(prior, {})
    paths, residual_norm = _fit_boosted_trees(
        features, labels, prior, num_trees, max_depth
    )
    candidates = sorted(paths, key=lambda rule: (len(rule), rule))
    # Deduplicate rules that match the same rows, keeping the shortest.
    rules = list(
        {
            np.packbits(_evaluate_rule(rule, features)).tobytes(): rule
            for rule in reversed(candidates)
        }.values()
    )[::-1]
    design = np.array(
        [
            np.ones(len(labels), bool),
            *(_evaluate_rule(rule, features) for rule in rules),
        ]
    )
    coefficients = _fit_lasso_logistic(
        design, labels, prior, _MIN_L1_STRENGTH + penalty * residual_norm
    )
    # Refit the selected rules with a weak penalty to undo shrinkage, which would make predictions underconfident.
    selected = np.r_[True, coefficients[1:] != 0]
    coefficients[selected] = _fit_lasso_logistic(
        design[selected], labels, prior, _MIN_L1_STRENGTH
    )
    intercept, *weights = coefficients.tolist()
    return RuleEnsemble(
        intercept,
        {rule: weight for rule, weight in zip(rules, weights, strict=True) if weight},
    )


def _evaluate_rule(rule: Rule, features):
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _fit_boosted_trees(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    prior: float,
    num_trees: int,
    max_depth: int,
) -> tuple[set[Rule], float]:
    """Fit gradient-boosted trees and return all their paths and the residual norm.

    Every second tree uses a random half of the features.
    """
    rng = np.random.default_rng(0)
    sort_orders = {
        name: np.argsort(values, kind="stable") for name, values in features.items()
    }
    paths = set()
    log_odds = np.full(len(labels), prior)
    for tree_idx in range(num_trees):
        probs = _sigmoid(log_odds)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        feature_subset = rng.permutation(list(features))[
            : (len(features) + 1) // 2 if tree_idx % 2 else None
        ].tolist()
        nodes = [((), np.ones(len(labels), bool))]
        while nodes:
            path, mask = nodes.pop()
            sorted_rows = [
                (name, sort_orders[name][mask[sort_orders[name]]])
                for name in feature_subset
                if len(path) < max_depth
            ]
            split = _find_best_split(features, sorted_rows, residuals, hessians)
            if split is None:
                log_odds[mask] += (
                    _LEARNING_RATE
                    * residuals[mask].sum()
                    / (hessians[mask].sum() + _LEAF_RIDGE)
                )
                continue
            for condition in (split, split._replace(above=False)):
                tightest_bounds = {
                    (bound.feature, bound.above): bound for bound in (*path, condition)
                }
                paths.add(tuple(sorted(tightest_bounds.values())))
                nodes.append(((*path, condition), mask & condition.holds(features)))
    return paths, float(np.linalg.norm(labels - _sigmoid(log_odds)))


def _find_best_split(
    features: dict[str, np.ndarray],
    sorted_rows: Sequence[tuple[str, np.ndarray]],
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> Condition | None:
    """Return a node's highest-gain split, given its row indices sorted by each feature, or None if no split helps."""
    best_split, best_gain = None, _TOLERANCE
    for name, rows in sorted_rows:
        values = features[name][rows]
        cum_residuals = np.cumsum(residuals[rows])
        cum_hessians = np.cumsum(hessians[rows])
        scores = cum_residuals**2 / (cum_hessians + _LEAF_RIDGE)
        scores += (cum_residuals[-1] - cum_residuals) ** 2 / (
            cum_hessians[-1] - cum_hessians + _LEAF_RIDGE
        )
        gains = np.where(np.diff(values, append=values[-1]) > 0, scores - scores[-1], 0)
        i = gains.argmax()
        if gains[i] > best_gain:
            threshold = min(
                (values[i] + values[i + 1]) / 2, np.nextafter(values[i + 1], -np.inf)
            )
            best_split = Condition(name, True, float(threshold))
            best_gain = gains[i]
    return best_split


def _fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, prior: float, l1_strength: float
) -> np.ndarray:
    """Fit by proximal Newton steps over a growing active set. Row 0 of `design` is the unpenalized intercept."""
    penalties = np.r_[0, np.full(len(design) - 1, l1_strength)]
    weights = np.r_[prior, np.zeros(len(design) - 1)]

    def compute_log_odds(coefficients: np.ndarray) -> np.ndarray:
        return coefficients[coefficients != 0] @ design[coefficients != 0]

    def compute_loss(coefficients: np.ndarray) -> float:
        return np.logaddexp(
            0, (1 - 2 * labels) * compute_log_odds(coefficients)
        ).sum() + penalties @ np.abs(coefficients)

    prev_loss, loss = np.inf, compute_loss(weights)
    while prev_loss - loss > _TOLERANCE * loss:
        probs = _sigmoid(compute_log_odds(weights))
        neg_gradient = np.einsum("rn,n->r", design, labels - probs)
        candidates = np.argsort(penalties - np.abs(neg_gradient), kind="stable")[
            :_RULES_ADDED_PER_STEP
        ]
        active = np.unique(np.r_[0, np.flatnonzero(weights), candidates])
        scaled = design[active] * np.sqrt(probs * (1 - probs) + 1e-9)
        step = np.zeros(len(weights))
        step[active] = (
            _run_coordinate_descent(
                scaled @ scaled.T,
                neg_gradient[active],
                weights[active],
                penalties[active],
            )
            - weights[active]
        )
        while (new_loss := compute_loss(weights + step)) > loss:
            step /= 2
        weights = weights + step
        prev_loss = loss
        loss = new_loss
    return weights


def _run_coordinate_descent(
    hessian: np.ndarray,
    neg_gradient: np.ndarray,
    initial_weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Minimize an L1-penalized quadratic by soft-thresholding one coordinate at a time until convergence."""
    weights, gain = initial_weights.copy(), np.inf
    while gain > _TOLERANCE:
        gain = 0.0
        for i, curvature in enumerate(np.diagonal(hessian)):
            rho = neg_gradient[i] + curvature * weights[i]
            delta = (
                np.sign(rho) * max(abs(rho) - penalties[i], 0) / curvature - weights[i]
            )
            if delta:
                weights[i] += delta
                neg_gradient = neg_gradient - delta * hessian[i]
                gain = max(gain, curvature * delta**2)
    return weights
