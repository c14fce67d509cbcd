"""A label model that combines noisy labellers without ground truth (Dawid and Skene, 1979).

Each labeller has separate accuracies on good and junk texts. Expectation-maximisation estimates
them from agreement between labellers, using only the number of texts with each vote pattern.
"""

from dataclasses import dataclass

import numpy as np

from feedstrata.llm.learning import sigmoid

GOOD, ABSTAIN, JUNK = 1, 0, -1

# The priors assume that a heuristic rarely rejects a good text and detects half of all junk.
PRIOR_ON_GOOD = 0.99
PRIOR_ON_JUNK = 0.5
PRIOR_GOOD_SHARE = 0.8

# The prior weight is ten pseudo-counts plus a fraction of the corpus size. This anchors the two
# classes to good and junk even when the corpus contains only one of them.
PRIOR_TEXTS, PRIOR_SHARE = 10, 0.01

_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good texts and each labeller's per-class accuracy."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_junk: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Run EM to convergence, given one row of votes and a text count per pattern."""
        prior_weight = PRIOR_TEXTS + PRIOR_SHARE * counts.sum()

        def estimate_accuracy(
            class_counts: np.ndarray, label: int, prior: float
        ) -> np.ndarray:
            correct_votes = class_counts @ (patterns == label)
            total_votes = class_counts @ (patterns != ABSTAIN)
            return (correct_votes + prior_weight * prior) / (total_votes + prior_weight)

        def run_m_step(
            good_counts: np.ndarray, junk_counts: np.ndarray
        ) -> "LabelModel":
            total_count = good_counts.sum() + junk_counts.sum() + PRIOR_TEXTS
            good_share = (
                good_counts.sum() + PRIOR_TEXTS * PRIOR_GOOD_SHARE
            ) / total_count
            accuracy_on_good = estimate_accuracy(good_counts, GOOD, PRIOR_ON_GOOD)
            return cls(
                good_share,
                accuracy_on_good,
                estimate_accuracy(junk_counts, JUNK, PRIOR_ON_JUNK),
            )

        model = run_m_step(0 * counts, 0 * counts)
        prev_p_good = np.inf
        while True:
            p_good = model.posterior(patterns)
            if np.abs(p_good - prev_p_good).max(initial=0) < _TOLERANCE:
                return model
            model = run_m_step(counts * p_good, counts * (1 - p_good))
            prev_p_good = p_good

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a text is good for each row of votes."""
        good_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_junk))
        junk_weights = np.log(self.accuracy_on_junk / (1 - self.accuracy_on_good))
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_log_odds
            + (votes == GOOD) @ good_weights
            - (votes == JUNK) @ junk_weights
        )
