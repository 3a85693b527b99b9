"""A log-bilinear language model over integer symbols, trained by noise-contrastive estimation (Mnih and Teh, 2012).

The context symbols' embeddings are multiplied by position-specific matrices and summed into a predicted vector. A
symbol's score is the dot product of its output embedding with that vector, plus a bias and its unigram log-probability.
A class-factored softmax keeps normalisation cheap: it predicts the class first, then the symbol within the class
(Baltescu and Blunsom, 2015). Symbol IDs should be assigned by descending frequency: class c starts at ID c**2, so
frequent symbols fall in small classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np

# End-of-text symbol, also used as padding before the start of a text.
END = 0

# Group size for in-batch negative sampling: the other tokens in a random group are each token's unigram noise samples.
_CLASS_SIZE = 32
_STEPS, _LARGEST_STEP = 256, 4_096
_SCORING_BATCH_SIZE = 16_384
_INITIAL_SCALE, _INITIAL_SQUARES = 0.1, 0.1


def symbol_classes(symbols: np.ndarray) -> np.ndarray:
    """Return the class ID of each symbol."""
    return np.sqrt(symbols, dtype=np.float64).astype(np.int16)


def _log_softmax_at(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the log-softmax at each token's target. ``logits`` has shape (outputs, tokens) and is overwritten."""
    logits -= logits.max(axis=0)
    target_logits = logits[targets, np.arange(len(targets))]
    return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))


@dataclass(frozen=True)
class LogBilinear:
    """``weights`` stacks the context embeddings, the symbol and class output embeddings, and the position matrices.
    An output embedding's last component is its bias. ``squares`` is the per-row AdaGrad squared-gradient accumulator.
    """

    unigram: np.ndarray
    context: int
    weights: np.ndarray
    squares: np.ndarray

    @classmethod
    def untrained(
        cls, unigram: np.ndarray, context_size: int, dimensions: int, seed: int
    ) -> LogBilinear:
        """Initialise a model that predicts the ``unigram`` distribution regardless of context."""
        n_symbols = len(unigram)
        n_classes = int(symbol_classes(len(unigram) - 1)) + 1
        embeddings = np.random.default_rng(seed).normal(
            0, _INITIAL_SCALE, (n_symbols, dimensions)
        )
        position_matrices = [
            np.eye(dimensions) / distance for distance in range(1, context_size + 1)
        ]
        weights = np.vstack(
            [
                embeddings,
                np.zeros((n_symbols + n_classes, dimensions)),
                *position_matrices,
            ],
            dtype=np.float32,
        )
        return cls(
            unigram,
            context_size,
            weights,
            np.full(len(weights), _INITIAL_SQUARES, np.float32),
        )

    @property
    def _positions(self) -> slice:
        return slice(-self.context * self.weights.shape[1], None)

    def _spaced(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Left-pad each ``END``-terminated text with a context of ``END``; return the padded array and token positions."""
        is_end = symbols == END
        positions = np.arange(len(symbols)) + self.context * (
            np.cumsum(is_end) - is_end + 1
        )
        padded = np.full(positions.max(initial=0) + 1, END, symbols.dtype)
        padded[positions] = symbols
        return padded, positions

    def _predict(
        self, padded: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the context symbols, their concatenated embeddings, and the predicted vector for each position."""
        context_ids = padded[
            positions[:, None] - np.arange(1, self.context + 1)
        ].astype(np.intp)
        inputs = self.weights.take(context_ids, axis=0).reshape(len(positions), -1)
        predicted = inputs @ self.weights[self._positions]
        predicted[:, -1] = 1
        return context_ids, inputs, predicted

    def gradient(
        self, padded: np.ndarray, positions: np.ndarray, group_size: int
    ) -> np.ndarray:
        """Compute the NCE loss gradient for each token's symbol and class, using the rest of its group as negatives."""
        n_symbols = len(self.unigram)
        dimensions = self.weights.shape[1]
        context_ids, inputs, predicted = self._predict(padded, positions)
        targets = padded[positions].astype(np.intp)
        output_ids = np.stack(
            [
                targets + n_symbols,
                symbol_classes(targets).astype(np.intp) + 2 * n_symbols,
            ]
        ).reshape(2, -1, group_size)
        output_embeddings = self.weights.take(output_ids, axis=0)
        grouped_predicted = predicted.reshape(-1, group_size, dimensions)

        # The noise probability cancels the unigram term of the score, leaving only the number of noise samples.
        errors = grouped_predicted @ np.ascontiguousarray(
            output_embeddings.swapaxes(2, 3)
        )
        np.exp(np.minimum(errors, 30, out=errors), out=errors)
        errors /= errors + (group_size - 1)
        errors.reshape(-1, group_size * group_size)[:, :: group_size + 1] -= 1

        grad_predicted = (
            (errors @ output_embeddings).sum(axis=0).reshape(-1, dimensions)
        )
        grad_predicted[:, -1] = 0
        grad_inputs = grad_predicted @ self.weights[self._positions].T
        grad_outputs = errors.swapaxes(2, 3) @ grouped_predicted
        gradient = np.zeros_like(self.weights)
        for rows, values in ((context_ids, grad_inputs), (output_ids, grad_outputs)):
            np.add.at(
                gradient.ravel(),
                (rows.reshape(-1, 1) * dimensions + np.arange(dimensions)).ravel(),
                values.ravel(),
            )
        gradient[self._positions] = inputs.T @ grad_predicted
        return gradient

    def trained_on(
        self, symbols: np.ndarray, learning_rate: float, rng: np.random.Generator
    ) -> LogBilinear:
        """Return a copy of the model trained for one AdaGrad epoch over the tokens in ``symbols``, in random order."""
        model = replace(self, weights=self.weights.copy(), squares=self.squares.copy())
        padded, positions = self._spaced(symbols)
        rng.shuffle(positions)
        # Fill the last group by wrapping around to the first tokens.
        positions = np.resize(
            positions, -(-len(positions) // _CLASS_SIZE) * _CLASS_SIZE
        )
        batch_size = _CLASS_SIZE * int(
            np.clip(
                len(positions) // (_STEPS * _CLASS_SIZE),
                1,
                _LARGEST_STEP // _CLASS_SIZE,
            )
        )
        for start in range(0, len(positions), batch_size):
            gradient = model.gradient(
                padded, positions[start : start + batch_size], _CLASS_SIZE
            )
            model.squares[:] += (
                np.einsum("ij,ij->i", gradient, gradient) / gradient.shape[1]
            )
            gradient *= (learning_rate / np.sqrt(model.squares))[:, None]
            model.weights[:] -= gradient
        return model

    def _log_probabilities(
        self, padded: np.ndarray, positions: np.ndarray
    ) -> Iterator[np.ndarray]:
        n_symbols = len(self.unigram)
        class_priors = np.bincount(symbol_classes(np.arange(n_symbols)), self.unigram)
        output_embeddings = self.weights[
            n_symbols : 2 * n_symbols + len(class_priors)
        ].copy()
        output_embeddings[:, -1] += np.log(np.concatenate([self.unigram, class_priors]))
        for start in range(0, len(positions), _SCORING_BATCH_SIZE):
            batch = positions[start : start + _SCORING_BATCH_SIZE]
            class_order = np.argsort(symbol_classes(padded[batch]), kind="stable")
            targets, (_, _, predicted) = padded[batch[class_order]], self._predict(
                padded, batch[class_order]
            )
            classes = symbol_classes(targets)
            log_probs = np.empty(len(batch))
            log_probs[class_order] = _log_softmax_at(
                output_embeddings[n_symbols:] @ predicted.T, classes
            )
            for class_id, (lo, hi) in enumerate(
                pairwise(np.searchsorted(classes, np.arange(len(class_priors) + 1)))
            ):
                if lo < hi:
                    logits = (
                        output_embeddings[:n_symbols][class_id**2 : (class_id + 1) ** 2]
                        @ predicted[lo:hi].T
                    )
                    log_probs[class_order[lo:hi]] += _log_softmax_at(
                        logits, targets[lo:hi] - class_id**2
                    )
            yield log_probs

    def log_probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each token in ``symbols``, normalised over the full vocabulary."""
        return np.concatenate(
            [np.empty(0), *self._log_probabilities(*self._spaced(symbols))]
        )
