"""A second-order factorisation machine for binary classification on sparse features (Rendle, 2010)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from touchline.llm.arrays import sizes_to_offsets
from touchline.session import register_module_by_value

register_module_by_value(__name__)


@dataclass(frozen=True)
class SparseRows:
    """Sparse rows in a CSR-like layout, with concatenated ``features`` and ``values``.

    ``sizes`` holds the number of entries per row. Each row must have at least one entry and no duplicate features.
    """

    features: np.ndarray
    values: np.ndarray
    sizes: np.ndarray

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` per row along its last axis, which must align with ``values``."""
        return np.add.reduceat(terms, sizes_to_offsets(self.sizes)[:-1], axis=-1)


@dataclass(frozen=True)
class FactorisationMachine:
    """A binary classifier with linear weights in row 0 of ``parameters`` and latent factors in the remaining rows.

    The interaction weight of two features is the dot product of their factors. To include a bias
    term, the caller must set a constant feature in every row.
    """

    parameters: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the predicted probability of class 1 for each row."""
        return self._forward(rows)[0]

    @classmethod
    def fit(
        cls,
        examples: Sequence[tuple[np.ndarray, np.ndarray]],
        labels: np.ndarray,
        width: int,
        *,
        rank: int = 8,
        steps: int = 400,
        batch_size: int = 48,
        learning_rate: float = 0.15,
        l2_penalty: float = 1e-3,
    ) -> "FactorisationMachine":
        """Fit to (features, values) examples by minimising the logistic loss with AdaGrad.

        If there are no examples, all parameters are zero.
        """
        if not examples:
            return cls(np.zeros((1 + rank, width), np.float32))
        rng = np.random.default_rng(0)
        model = cls(rng.normal(0, 0.01, (1 + rank, width)).astype(np.float32))
        squared_gradient_sum = np.full_like(model.parameters, 1e-4)
        # Factors multiply each other, so they get a lower learning rate and stronger regularisation than weights.
        learning_rates = np.array(
            [[learning_rate]] + [[learning_rate / 5]] * rank, np.float32
        )
        l2_penalties = np.array([[l2_penalty]] + [[l2_penalty * 10]] * rank, np.float32)
        steps = max(steps, -(-len(examples) // batch_size))
        for batch_indices in np.resize(
            rng.permutation(len(examples)), (steps, batch_size)
        ):
            features, values = zip(*(examples[index] for index in batch_indices))
            rows = SparseRows(
                np.concatenate(features),
                np.concatenate(values),
                np.array(list(map(len, values))),
            )
            gradient = (
                model.gradient(rows, labels[batch_indices])
                + l2_penalties * model.parameters
            )
            squared_gradient_sum += gradient**2
            model.parameters[:] -= (
                learning_rates * gradient / np.sqrt(squared_gradient_sum)
            )
        return model

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean logistic loss."""
        probabilities, terms, row_sums = self._forward(rows)
        entry_gradients = np.repeat(row_sums, rows.sizes, axis=1) - terms
        entry_gradients[0] = 1
        entry_gradients *= rows.values * np.repeat(
            (probabilities - labels) / len(labels), rows.sizes
        ).astype(entry_gradients.dtype)
        return np.array(
            [
                np.bincount(rows.features, grad, self.parameters.shape[1])
                for grad in entry_gradients
            ],
            entry_gradients.dtype,
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.parameters.take(rows.features, axis=1) * rows.values
        row_sums = rows.sums(terms)
        # The sum of all pairwise products equals (square of the sum - sum of the squares) / 2.
        interactions = (row_sums[1:] ** 2 - rows.sums(terms[1:] ** 2)).sum(
            axis=0, dtype=np.float64
        ) / 2
        return (1 + np.tanh((row_sums[0] + interactions) / 2)) / 2, terms, row_sums
