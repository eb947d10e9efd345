"""The small neural network used by `pseudo_likelihood` to predict a masked word from its left and right context.

The context embeddings feed one tanh layer (Collobert et al., 2011). To keep the cost per word low, the output is a
two-level hierarchical softmax (Goodman, 2001): the first level predicts a class, the second a leaf within that class.
"""

import math

import numpy as np

from bankmart.llm.arrays import find_runs

# Offsets of the context words relative to the masked word.
WINDOW = np.array([-2, -1, 1, 2])
EMBEDDING_SIZE = 16
HIDDEN_SIZE = 32
CLASSES = LEAVES_PER_CLASS = 32
LEAVES = CLASSES * LEAVES_PER_CLASS

LAYER_RATE, EMBEDDING_RATE = 0.03, 0.3


class WindowNetwork:
    """Masked-word model whose layers are views of one flat `parameters` vector, so models can be averaged directly.

    The first hidden unit is fixed at 1, so its outgoing weights act as the biases.
    """

    def __init__(self, parameters: np.ndarray, vocab_size: int):
        self.parameters = parameters
        shapes = self._shapes(vocab_size)
        flat_layers = np.split(
            parameters, np.cumsum([math.prod(shape) for shape in shapes])[:-1]
        )
        self._embedding, self._hidden, self._to_class, self._to_leaf = map(
            np.reshape, flat_layers, shapes
        )

    @classmethod
    def untrained(
        cls, vocab_size: int, leaf_counts: np.ndarray, seed: int
    ) -> "WindowNetwork":
        """Initialize a network that predicts roughly each leaf's prior frequency, regardless of context."""
        num_parameters = sum(map(math.prod, cls._shapes(vocab_size)))
        network = cls(
            np.random.default_rng(seed)
            .normal(0, 0.12, num_parameters)
            .astype(np.float32),
            vocab_size,
        )
        counts = leaf_counts.reshape(CLASSES, LEAVES_PER_CLASS) + 1e-6
        network._to_class[0] = np.log(counts.sum(axis=1) / counts.sum())
        network._to_leaf[:, 0] = np.log(counts / counts.sum(axis=1, keepdims=True))
        return network

    @staticmethod
    def _shapes(vocab_size: int) -> list[tuple[int, ...]]:
        return [
            (vocab_size, EMBEDDING_SIZE),
            (len(WINDOW) * EMBEDDING_SIZE, HIDDEN_SIZE),
            (HIDDEN_SIZE, CLASSES),
            (CLASSES, HIDDEN_SIZE, LEAVES_PER_CLASS),
        ]

    def log_probabilities(self, contexts: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Return the log probability of each leaf given its context. Batches are fastest when sorted by leaf."""
        classes, leaf_offsets = np.divmod(leaves, LEAVES_PER_CLASS)
        *_, class_probs, leaf_probs = self._forward(contexts, classes)
        rows = np.arange(len(leaves))
        return np.log(class_probs[rows, classes]) + np.log(
            leaf_probs[rows, leaf_offsets]
        )

    def learn(self, contexts: np.ndarray, leaves: np.ndarray) -> None:
        """Run one gradient descent step. The update to a weight shared by n examples is scaled by 1 / sqrt(n)."""
        classes, leaf_offsets = np.divmod(leaves, LEAVES_PER_CLASS)
        inputs, hidden, class_grads, leaf_grads = self._forward(contexts, classes)
        rows = np.arange(len(leaves))
        class_grads[rows, classes] -= 1
        leaf_grads[rows, leaf_offsets] -= 1

        hidden_grads = class_grads @ self._to_class.T
        for word_class, class_slice in _class_slices(classes):
            hidden_grads[class_slice] += (
                leaf_grads[class_slice] @ self._to_leaf[word_class].T
            )
            learning_rate = LAYER_RATE / math.sqrt(class_slice.stop - class_slice.start)
            self._to_leaf[word_class] -= learning_rate * (
                hidden[class_slice].T @ leaf_grads[class_slice]
            )
        hidden_grads *= 1 - hidden * hidden
        input_grads = (hidden_grads @ self._hidden.T).reshape(-1, EMBEDDING_SIZE)

        learning_rate = LAYER_RATE / math.sqrt(len(leaves))
        self._to_class -= learning_rate * (hidden.T @ class_grads)
        self._hidden -= learning_rate * (inputs.T @ hidden_grads)
        word_ids = contexts.ravel()
        input_grads *= (
            -EMBEDDING_RATE / np.sqrt(np.bincount(word_ids)[word_ids], dtype=np.float32)
        )[:, None]
        flat_indices = word_ids[:, None] * EMBEDDING_SIZE + np.arange(EMBEDDING_SIZE)
        np.add.at(self._embedding.ravel(), flat_indices.ravel(), input_grads.ravel())

    def _forward(
        self, contexts: np.ndarray, classes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        inputs = self._embedding.take(contexts, axis=0).reshape(len(contexts), -1)
        hidden = np.tanh(inputs @ self._hidden)
        hidden[:, 0] = 1
        leaf_logits = np.empty((len(contexts), LEAVES_PER_CLASS), np.float32)
        for word_class, class_slice in _class_slices(classes):
            np.matmul(
                hidden[class_slice],
                self._to_leaf[word_class],
                out=leaf_logits[class_slice],
            )
        return inputs, hidden, _softmax(hidden @ self._to_class), _softmax(leaf_logits)


def _class_slices(classes: np.ndarray) -> list[tuple[int, slice]]:
    starts, lengths = find_runs(classes)
    return list(
        zip(
            classes[starts].tolist(),
            map(slice, starts.tolist(), (starts + lengths).tolist()),
        )
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Compute softmax in place, clipping the logits to avoid float32 overflow and underflow."""
    probs = np.exp(np.clip(logits, -40, 40, out=logits), out=logits)
    probs /= (probs @ np.ones(probs.shape[1], np.float32))[:, None]
    return probs
