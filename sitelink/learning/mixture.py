"""Unsupervised match probabilities from the Fellegi-Sunter model, fitted by expectation maximisation (EM).

The u-probabilities (agreement rates among non-matches) are estimated from unrelated pairs and then held fixed.
Otherwise, the non-match class would absorb any large site whose pages all share one agreement pattern.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

MAX_ITERATIONS = 500
TOLERANCE = 1e-9

# Prior probability of any agreement on a field for matches (m) and non-matches (u), and the prior's weight in pairs.
_PRIOR_M_PROBABILITY = 0.8
_PRIOR_U_PROBABILITY = 0.02
_PRIOR_PSEUDOCOUNT = 10.0


def estimate_match_probabilities(
    pairs: DataFrame, n_levels: Mapping[str, int]
) -> DataFrame:
    """Return the pairs not flagged `is_unrelated`, with a `confidence_score`.

    Each pair has one agreement level per field, where 0 means no agreement. Spark counts the pairs per combination
    of levels. EM runs on this small contingency table, so fitting needs only one pass over the pairs.
    """
    fields = list(n_levels)
    proposed_counts, unrelated_counts = np.zeros([2, *n_levels.values()])
    for is_unrelated, *levels, n_pairs in (
        pairs.groupBy("is_unrelated", *fields).count().collect()
    ):
        (unrelated_counts if is_unrelated else proposed_counts)[tuple(levels)] = n_pairs
    combinations = dict(
        zip(
            fields, np.indices(proposed_counts.shape, np.int32).reshape(len(fields), -1)
        )
    )
    scores = pa.table(
        {
            **combinations,
            "confidence_score": fit_mixture(proposed_counts, unrelated_counts).ravel(),
        }
    )
    return pairs.filter("not is_unrelated").join(
        broadcast(pairs.sparkSession.createDataFrame(scores)), fields
    )


def fit_mixture(
    proposed_counts: np.ndarray, unrelated_counts: np.ndarray
) -> np.ndarray:
    """Return the posterior match probability for each cell of a contingency table with one axis per field."""
    non_match_likelihood = _likelihood(unrelated_counts, _PRIOR_U_PROBABILITY)
    posterior = np.full(proposed_counts.shape, 0.5)
    for _ in range(MAX_ITERATIONS):
        expected_matches = proposed_counts * posterior
        match_rate = (expected_matches.sum() + 1) / (proposed_counts.sum() + 2)
        joint_match_prob = match_rate * _likelihood(
            expected_matches, _PRIOR_M_PROBABILITY
        )
        previous = posterior
        posterior = joint_match_prob / (
            joint_match_prob + (1 - match_rate) * non_match_likelihood
        )
        if np.abs(posterior - previous).max() < TOLERANCE:
            break
    return posterior


def _likelihood(counts: np.ndarray, prior_agreement: float) -> np.ndarray:
    """Return each cell's likelihood under one class, assuming the fields are conditionally independent."""
    likelihood = np.ones(counts.shape)
    for axis, n_levels in enumerate(counts.shape):
        prior = np.array(
            [1 - prior_agreement] + [prior_agreement / (n_levels - 1)] * (n_levels - 1)
        )
        marginal_counts = counts.sum(
            axis=tuple(other for other in range(counts.ndim) if other != axis),
            keepdims=True,
        )
        smoothed = marginal_counts + _PRIOR_PSEUDOCOUNT * prior.reshape(
            marginal_counts.shape
        )
        likelihood *= smoothed / smoothed.sum()
    return likelihood
