"""Brute-force reference implementations of the library's computations, for inputs of up to a few thousand rows."""

import math
from collections.abc import Collection, Mapping, Sequence
from itertools import combinations

import numpy as np
import pandas as pd


def roc_auc(outcomes: Sequence, scores: Sequence) -> float:
    outcomes = np.asarray(outcomes)
    scores = np.asarray(scores)
    differences = scores[outcomes == 1][:, None] - scores[outcomes == 0]
    return (np.sign(differences).mean() + 1) / 2 if differences.size else math.nan


def average_precision(outcomes: Sequence, scores: Sequence) -> float:
    outcomes, scores = np.asarray(outcomes), np.asarray(scores)
    if len(set(outcomes)) < 2:
        return math.nan
    return np.mean(
        [outcomes[scores >= score].mean() for score in scores[outcomes == 1]]
    )


def brier(outcomes: Sequence, scores: Sequence) -> float:
    return np.mean((np.asarray(scores) - np.asarray(outcomes)) ** 2)


def calibration_error(outcomes: Sequence, scores: Sequence) -> float:
    bins = [sum(score >= edge * 0.1 for edge in range(1, 10)) for score in scores]
    return pd.Series(np.asarray(outcomes) - np.asarray(scores)).groupby(
        bins
    ).sum().abs().sum() / len(bins)


def top_capture(outcomes: Sequence, scores: Sequence) -> float:
    """Return the expected fraction of positives in the top 20% of scores under random tie-breaking."""
    outcomes, scores = np.asarray(outcomes), np.asarray(scores)
    top_k = -(-len(scores) // 5)
    inclusion_probs = [
        np.clip((top_k - (scores > score).sum()) / (scores == score).sum(), 0, 1)
        for score in scores
    ]
    return outcomes @ inclusion_probs / outcomes.sum() if outcomes.any() else math.nan


def core_metrics(outcomes: Sequence, scores: Sequence) -> dict[str, float]:
    metrics = {
        "roc_auc": roc_auc,
        "average_precision": average_precision,
        "brier": brier,
    }
    metrics |= {"ece": calibration_error, "top20_capture": top_capture}
    return {name: metric(outcomes, scores) for name, metric in metrics.items()}


def ks_statistic(reference: np.ndarray, current: np.ndarray) -> float:
    return max(
        abs((reference <= value).mean() - (current <= value).mean())
        for value in {*reference, *current}
    )


def psi(reference: np.ndarray, current: np.ndarray, cuts: Sequence[float]) -> float:
    bins = [np.searchsorted(cuts, sample, "right") for sample in (reference, current)]
    expected, actual = (
        np.maximum(np.bincount(indices, minlength=len(cuts) + 1), 1e-6)
        for indices in bins
    )
    expected = expected / expected.sum()
    actual = actual / actual.sum()
    return (actual - expected) @ np.log(actual / expected)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def logit(scores: Sequence) -> np.ndarray:
    clipped = np.clip(np.asarray(scores), 1e-6, 1 - 1e-6)
    return np.log(clipped / (1 - clipped))


def standardised(train: pd.DataFrame, rows: pd.DataFrame) -> np.ndarray:
    """Median-impute and standardize ``rows`` using statistics from ``train``."""
    medians = train.apply(lambda column: column.dropna().median()).fillna(0)
    imputed = train.fillna(medians)
    return (
        (rows.fillna(medians) - imputed.mean()) / imputed.std(ddof=0).replace(0, np.inf)
    ).to_numpy()


def balanced_weights(outcomes: np.ndarray) -> np.ndarray:
    return len(outcomes) / (2 * np.bincount(outcomes)[outcomes])


def fit_l2_logistic(
    features: np.ndarray, outcomes: np.ndarray, weights: np.ndarray | float = 1.0
) -> np.ndarray:
    """Fit logistic regression with an L2 penalty of ``0.5 * ||w||^2`` and return the intercept and coefficients."""
    design = np.column_stack([np.ones(len(outcomes)), features])
    penalty = np.diag(np.arange(design.shape[1]) > 0)
    coefs = np.zeros(design.shape[1])
    for _ in range(80):
        probs = sigmoid(design @ coefs)
        gradient = design.T @ (weights * (probs - outcomes)) + penalty @ coefs
        coefs -= 0.5 * np.linalg.solve(
            (design.T * weights * probs * (1 - probs)) @ design + penalty, gradient
        )
    return coefs


def fit_l1_logistic(
    features: np.ndarray, outcomes: np.ndarray, weights: np.ndarray, l1: float
) -> np.ndarray:
    """Fit L1-regularized logistic regression by proximal gradient descent and return the intercept and coefficients."""
    design = np.column_stack([np.ones(len(outcomes)), features])
    step_size = 4 / np.linalg.norm((design.T * weights) @ design, 2)
    coefs = np.zeros(design.shape[1])
    shrinkage = step_size * l1 * (np.arange(design.shape[1]) > 0)
    for _ in range(1_500):
        coefs -= step_size * design.T @ (weights * (sigmoid(design @ coefs) - outcomes))
        coefs -= coefs.clip(-shrinkage, shrinkage)
    return coefs


def platt(scores: Sequence, outcomes: Sequence, later_scores: Sequence) -> np.ndarray:
    intercept, slope = fit_l2_logistic(logit(scores), np.asarray(outcomes))
    return sigmoid(slope * logit(later_scores) + intercept)


def isotonic(
    scores: Sequence, outcomes: Sequence, later_scores: Sequence
) -> np.ndarray:
    """Fit isotonic regression using the max-min formula over interval means, then calibrate ``later_scores``."""
    by_score = (
        pd.Series(np.asarray(outcomes))
        .groupby(np.asarray(scores))
        .agg(["sum", "count"])
    )
    sums, counts = (np.append(0, by_score[name].cumsum()) for name in by_score)
    fitted = [
        (
            (sums[i + 1 :] - sums[: i + 1, None])
            / (counts[i + 1 :] - counts[: i + 1, None])
        )
        .min(axis=1)
        .max()
        for i in range(len(by_score))
    ]
    return np.interp(later_scores, by_score.index, fitted)


def knn_mutual_information(values: np.ndarray, outcomes: np.ndarray) -> float:
    """Compute the k-NN mutual information estimate from all pairwise distances. Assumes ``values`` has no ties."""
    has_class_neighbour = np.bincount(outcomes)[outcomes] > 1
    values = values[has_class_neighbour]
    outcomes = outcomes[has_class_neighbour]
    if len(set(outcomes)) < 2:
        return 0.0
    digamma = (
        np.append([np.nan, 0], np.cumsum(1 / np.arange(1, len(values))))
        - np.euler_gamma
    )
    terms = []
    for value, outcome in zip(values, outcomes, strict=True):
        distances = np.abs(values - value)
        class_distances = np.sort(distances[outcomes == outcome])
        k = min(3, len(class_distances) - 1)
        terms.append(
            digamma[k]
            - digamma[len(class_distances)]
            - digamma[(distances < class_distances[k]).sum()]
        )
    return max(0.0, digamma[len(values)] + np.mean(terms))


class ReferencePackage:
    """Reference scorer that evaluates a stored model package by traversing each tree node by node."""

    def __init__(self, package: Mapping):
        self.fill_values = {
            feature["name"]: feature["fill_value"] for feature in package["features"]
        }
        self.nodes = {(node["tree"], node["node"]): node for node in package["nodes"]}
        self.knots = [
            [knot[name] for knot in package["knots"]] for name in ("raw", "calibrated")
        ]
        self.trees = sorted({tree for tree, _ in self.nodes})

    def filled(self, loans: pd.DataFrame) -> list[dict]:
        return loans[list(self.fill_values)].fillna(self.fill_values).to_dict("records")

    def _expected(
        self, tree: int, node_id: int, row: Mapping, coalition: Collection[str]
    ) -> float:
        node = self.nodes[tree, node_id]
        if node["feature"] is None:
            return node["probability"]
        children = (node["left_node"], node["right_node"])
        if node["feature"] in coalition:
            return self._expected(
                tree,
                children[int(row[node["feature"]] > node["threshold"])],
                row,
                coalition,
            )
        cover_weights = [
            self.nodes[tree, child]["cover"] / node["cover"] for child in children
        ]
        return np.dot(
            cover_weights,
            [self._expected(tree, child, row, coalition) for child in children],
        )

    def worth(self, row: Mapping, coalition: Collection[str]) -> float:
        return sum(
            self._expected(tree, 0, row, coalition) for tree in self.trees
        ) / len(self.trees)

    def raw(self, row: Mapping) -> float:
        return self.worth(row, row)

    def calibrated(self, row: Mapping) -> float:
        return float(np.interp(self.raw(row), *self.knots))

    def shapley(self, row: Mapping) -> dict[str, float]:
        """Compute exact Shapley values by enumerating all subsets of the features used in any tree."""
        features = sorted({node["feature"] for node in self.nodes.values()} - {None})
        coalitions = [
            frozenset(subset)
            for size in range(len(features) + 1)
            for subset in combinations(features, size)
        ]
        coalition_values = {
            coalition: self.worth(row, coalition) for coalition in coalitions
        }
        shap_values = dict.fromkeys(self.fill_values, 0.0)
        for coalition in coalitions:
            for feature in set(features) - coalition:
                weight = 1 / (
                    len(features) * math.comb(len(features) - 1, len(coalition))
                )
                shap_values[feature] += weight * (
                    coalition_values[coalition | {feature}]
                    - coalition_values[coalition]
                )
        return shap_values
