"""A maximum-entropy next-token model with hashed features and a class-factored softmax (Mikolov et al., 2011).

There are ``WIDTH`` classes of ``WIDTH`` outcomes each. Each history feature hashes to one weight table row to predict
the class and, combined with the class, to another to predict the outcome within it, so each token accesses only a few
rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from skyledger.llm.words import mix64

WIDTH = 32
NUM_OUTCOMES = WIDTH * WIDTH
# End-of-text token, also used to pad the history before the start of a text.
END_TOKEN = np.uint64(0)
# Lags of the preceding tokens used by each feature: bigram, trigram and skip-one.
FEATURE_LAGS = ((1,), (1, 2), (2,))
TOKENS_PER_BATCH = 2_048
# Pseudo-count that damps early updates, as if each weight already had this many observations favouring zero.
PRIOR_EVIDENCE = 4.0
# Evidence added to a row's weights per visit, and the step size of a weight with no earlier evidence.
EVIDENCE_PER_VISIT = 4 / WIDTH
MAX_STEP_SIZE = 2.0


@dataclass(frozen=True)
class MaxEnt:
    """Model parameters: ``prior`` holds unconditional outcome probabilities, and ``weights`` adjust the log prior."""

    prior: np.ndarray
    weights: np.ndarray

    def log_ratios(self, tokens: np.ndarray, outcomes: np.ndarray) -> np.ndarray:
        """Return ln P(outcome | history) - ln prior(outcome) per token. Each text must end with ``END_TOKEN``."""
        ratios = -np.log(self.prior)[outcomes]
        for batch_slice, _, target_indices, probabilities in self._predictions(
            tokens, outcomes
        ):
            ratios[batch_slice] += np.log(probabilities.ravel()[target_indices])
        return ratios

    def add_gradient(
        self,
        tokens: np.ndarray,
        outcomes: np.ndarray,
        gradient: np.ndarray,
        visits: np.ndarray,
    ) -> None:
        """Accumulate the log loss gradient into ``gradient`` and per-row usage counts into ``visits``, in place."""
        # Scatter-add is the bottleneck, so view the floats as complex numbers to update two at a time.
        pairs = gradient.view(np.complex64).ravel()
        columns = np.arange(WIDTH // 2)
        for _, feature_rows, target_indices, errors in self._predictions(
            tokens, outcomes
        ):
            errors.ravel()[target_indices] -= 1
            for rows in feature_rows:
                np.add.at(
                    pairs,
                    (rows[:, None] * len(columns) + columns).ravel(),
                    errors.view(np.complex64).ravel(),
                )
                np.add.at(visits, rows, 1)

    @cached_property
    def _tables(self) -> tuple[np.ndarray, np.ndarray]:
        """The float32 weights and biases. Bias rows are the within-class log priors, then the class log prior."""
        by_class = self.prior.reshape(WIDTH, WIDTH)
        totals = by_class.sum(axis=1)
        biases = np.log(
            np.vstack([by_class / totals[:, None], totals]), dtype=np.float32
        )
        return self.weights.astype(np.float32), biases

    def _predictions(self, tokens: np.ndarray, outcomes: np.ndarray) -> Iterator[tuple]:
        """Yield the token slice, feature rows, flat target indices and probabilities for each batch and softmax."""
        weights, biases = self._tables
        base_rows = _hash_features(tokens) % (len(weights) - WIDTH)
        for start in range(0, len(tokens), TOKENS_PER_BATCH):
            batch_slice = slice(start, start + TOKENS_PER_BATCH)
            classes, members = np.divmod(outcomes[batch_slice], WIDTH)
            for softmax_ids, targets in (
                (np.full_like(classes, WIDTH), classes),
                (classes, members),
            ):
                feature_rows = base_rows[:, batch_slice] + softmax_ids
                scores = biases.take(softmax_ids, axis=0)
                for rows in feature_rows:
                    scores += weights.take(rows, axis=0)
                # Step sizes are bounded and decay, so the logits stay well below the point where exp overflows.
                np.exp(scores, out=scores)
                scores /= (scores @ np.ones(WIDTH, np.float32))[:, None]
                yield batch_slice, feature_rows, np.arange(
                    len(targets)
                ) * WIDTH + targets, scores


class Optimiser:
    """Gradient descent with per-weight learning rates, inversely proportional to the accumulated evidence."""

    def __init__(self, prior: np.ndarray, num_rows: int) -> None:
        self._prior = prior
        self._weights = np.zeros((num_rows, WIDTH), np.float32)
        self._evidence = np.full((num_rows, WIDTH), PRIOR_EVIDENCE, np.float32)

    @property
    def model(self) -> MaxEnt:
        return MaxEnt(self._prior, self._weights.astype(np.float16))

    def step(self, gradient: np.ndarray, visits: np.ndarray) -> None:
        self._evidence += np.abs(gradient) + EVIDENCE_PER_VISIT * visits[:, None]
        self._weights -= MAX_STEP_SIZE * gradient / self._evidence


def _hash_features(tokens: np.ndarray) -> np.ndarray:
    history = [np.ones_like(tokens)]
    for lag in range(1, max(map(max, FEATURE_LAGS)) + 1):
        history.append(
            np.where(history[-1] == END_TOKEN, END_TOKEN, np.roll(tokens, lag))
        )
    hashes = [
        sum(mix64(history[lag], len(history) * feature_index + lag) for lag in lags)
        for feature_index, lags in enumerate(FEATURE_LAGS)
    ]
    return (np.array(hashes) >> 2).view(np.int64)
