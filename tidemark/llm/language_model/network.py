"""A log-bilinear trigram language model (Mnih and Teh, 2012).

The embeddings of the two context symbols are multiplied by position-specific matrices and summed
into a predicted vector. A symbol's probability is proportional to its unigram probability times
the exponential of its bias plus the dot product of its output embedding and the predicted vector.
"""

import numpy as np

# Minimum number of steps per pass (given enough examples), and maximum minibatch size.
_STEPS, _BATCH = 64, 4096
# Each group of _GROUP examples shares _NOISE noise samples, so scoring them is a matrix product.
_GROUP, _NOISE = 32, 8
_ROW_BATCH_SIZE = 512


class Network:
    """Model weights, exposed as named views of one flat ``parameters`` array.

    ``shares`` holds each symbol's unigram probability. ``inputs`` has one extra row for the
    start-of-text padding symbol.
    """

    def __init__(
        self, shares: np.ndarray, width: int, parameters: np.ndarray | None = None
    ):
        shapes = [
            (len(shares) + 1, width),
            (len(shares), width),
            (2, width, width),
            (len(shares),),
        ]
        ends = np.cumsum([np.prod(shape) for shape in shapes])
        self.shares, self.width = shares, width
        self.parameters = (
            np.zeros(ends[-1], np.float32) if parameters is None else parameters
        )
        views = np.split(self.parameters, ends[:-1])
        self.inputs, self.outputs, self.positions, self.bias = map(
            np.reshape, views, shapes
        )

    def initialise(self, rng: np.random.Generator) -> None:
        """Initialize the weights so that the model starts close to the unigram distribution."""
        for embeddings in (self.inputs, self.outputs):
            embeddings[:] = rng.normal(0, 0.05, embeddings.shape)
        self.positions[:] = np.eye(self.width)

    def trigrams(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return a (3, n) array of each symbol's two predecessors and the symbol itself.

        ``bounds`` delimits the texts; contexts are padded at the start of each one.
        """
        rows = np.tile(symbols.astype(np.int32), (3, 1))
        for row in (1, 0):
            rows[row, 1:] = rows[row + 1, :-1]
            rows[row, bounds[:-1]] = len(self.shares)
        return rows

    def learn(
        self,
        trigrams: np.ndarray,
        squared_grads: np.ndarray,
        learning_rate: float,
        rng: np.random.Generator,
    ) -> None:
        """Run one AdaGrad pass in random order, accumulating into ``squared_grads`` in place."""
        num_examples = trigrams.shape[1]
        order = np.resize(
            rng.permutation(num_examples), num_examples + -num_examples % _GROUP
        )
        noise = rng.choice(
            len(self.shares), (len(order) // _GROUP, _NOISE), p=self.shares
        )
        batch_size = min(_GROUP * (len(noise) // _STEPS or 1), _BATCH)
        for start in range(0, len(order), batch_size):
            examples = trigrams.take(order[start : start + batch_size], 1)
            grad = self.gradient(
                examples, noise[start // _GROUP : (start + batch_size) // _GROUP]
            )
            squared_grads += grad * grad
            self.parameters += learning_rate * grad / np.sqrt(squared_grads)

    def gradient(self, trigrams: np.ndarray, noise: np.ndarray) -> np.ndarray:
        """Return the gradient of the noise-contrastive estimation (NCE) log-likelihood.

        Each target is contrasted with its group's row of ``noise``. Noise is sampled from the
        unigram distribution, so the unigram terms cancel and no normalization is needed.
        """
        *contexts, target = trigrams
        logit_bias = self.bias - np.float32(np.log(noise.shape[1]))
        context_vectors = [self.inputs.take(context, 0) for context in contexts]
        predicted = (
            context_vectors[0] @ self.positions[0]
            + context_vectors[1] @ self.positions[1]
        )
        grouped = predicted.reshape(len(noise), -1, self.width)
        target_vectors = self.outputs.take(target, 0)
        noise_vectors = self.outputs.take(noise, 0)
        target_grad = _sigmoid(
            -np.einsum("ij,ij->i", predicted, target_vectors) - logit_bias[target]
        )[:, None]
        noise_grad = -_sigmoid(grouped @ noise_vectors.mT + logit_bias[noise][:, None])
        predicted_grad = target_grad * target_vectors + (
            noise_grad @ noise_vectors
        ).reshape(predicted.shape)

        grads = Network(self.shares, self.width)
        _scatter_add_rows(grads.outputs, target, target_grad * predicted)
        _scatter_add_rows(grads.outputs, noise.ravel(), noise_grad.mT @ grouped)
        _scatter_add_rows(grads.bias[:, None], target, target_grad)
        _scatter_add_rows(grads.bias[:, None], noise.ravel(), noise_grad.sum(1))
        for position, context in enumerate(contexts):
            grads.positions[position] = context_vectors[position].T @ predicted_grad
            _scatter_add_rows(
                grads.inputs, context, predicted_grad @ self.positions[position].T
            )
        return grads.parameters

    def log_normalisers(self) -> np.ndarray:
        """Return the log normalizing constant, summed over all next symbols, for every context.

        Each term of the sum factorizes by context position, so all sums reduce to a single matrix
        product, computed here in blocks of rows.
        """
        earlier, later = self.inputs @ self.positions
        later, later_shift = _stable_exp(later @ self.outputs.T + self.bias)
        later *= self.shares.astype(np.float32)
        log_sums = np.empty((len(earlier), len(earlier)), np.float32)
        for start in range(0, len(earlier), _ROW_BATCH_SIZE):
            rows = slice(start, start + _ROW_BATCH_SIZE)
            factors, shift = _stable_exp(earlier[rows] @ self.outputs.T)
            log_sums[rows] = np.log(factors @ later.T) + shift + later_shift.T
        return log_sums

    def log_ratios(
        self, trigrams: np.ndarray, log_normalisers: np.ndarray
    ) -> np.ndarray:
        """Return the natural log of each symbol's conditional-to-unigram probability ratio."""
        earlier, later, target = trigrams
        projected = self.inputs @ self.positions
        predicted = projected[0].take(earlier, 0) + projected[1].take(later, 0)
        dot_products = np.einsum("ij,ij->i", predicted, self.outputs.take(target, 0))
        return dot_products + self.bias[target] - log_normalisers[earlier, later]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.tanh(values * 0.5) * 0.5 + 0.5


def _stable_exp(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    shift = logits.max(1, keepdims=True)
    return np.exp(logits - shift), shift


def _scatter_add_rows(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add ``values`` to ``rows`` in place; ``np.add.at`` is far slower on rows and unpickled arrays."""
    flat_idx = np.arange(matrix.size).reshape(matrix.shape).take(rows, 0)
    matrix += np.bincount(flat_idx.ravel(), values.ravel(), matrix.size).reshape(
        matrix.shape
    )
