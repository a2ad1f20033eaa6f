"""A small neural network that predicts a masked word from its left and right context.

The context embeddings are concatenated and fed through one hidden layer. The output is a
class-factored softmax: one softmax predicts a frequency-based word class, and another a word within
that class. This gives exactly normalized probabilities for the cost of two small softmaxes instead
of one over the whole vocabulary.

If the vocabulary exceeds the number of softmax outputs, the remaining words go in binary trees
rooted at the rarer half of those outputs (hierarchical softmax). A word with children has two
logistic decision nodes, stored in the `forks` layer: one decides whether to descend and the other
selects the child. Every word has its own weights, and its cost is logarithmic in its rank.
"""

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from pulsefold.llm.words import lengths_to_offsets, run_starts

# Examples scored per chunk, sized so that their logits fit in the CPU cache.
_CACHED_ROWS = 1024
# Classes updated per chunk, sized so that their weights and gradients fit in the CPU cache.
_CACHED_CLASSES = 8
# Number of batches whose tree paths are precomputed together.
_PLANNED_BATCHES = 32
_MAX_EXPONENT = 60
# These layers grow with the vocabulary, so a batch updates only the rows that it touches.
_VOCAB_SIZED_LAYERS = ("embeddings", "forks")

# One (sorted row indices, weight deltas for those rows) pair per layer, in layer order.
WeightDeltas = list[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Shape:
    """Network dimensions.

    A word id `w` less than `outputs` belongs to class `w // class_size`. The remaining ids form
    `pairs` sibling pairs, where pair `p` holds the children of word `outputs // 2 + p`.
    """

    reach: int = 2
    embedding: int = 16
    hidden: int = 32
    classes: int = 64
    class_size: int = 128
    pairs: int = 0

    @property
    def outputs(self) -> int:
        """The number of word ids covered by the class-factored softmax."""
        return self.classes * self.class_size

    @property
    def vocabulary(self) -> int:
        """The vocabulary size, which also serves as the padding id."""
        return self.outputs + 2 * self.pairs

    def holding(self, min_vocab_size: int) -> "Shape":
        """Return a copy of this shape, expanded if needed to fit `min_vocab_size` word ids."""
        return replace(
            self, pairs=max(self.pairs, math.ceil((min_vocab_size - self.outputs) / 2))
        )

    @property
    def layers(self) -> dict[str, tuple[int, ...]]:
        """The dimensions of each layer's weight array."""
        return {
            "embeddings": (self.vocabulary + 1, self.embedding),
            "hidden": (2 * self.reach * self.embedding, self.hidden),
            "hidden_bias": (self.hidden,),
            # The last row of an output layer is its bias.
            "classes": (1, self.hidden + 1, self.classes),
            "words": (self.classes, self.hidden + 1, self.class_size),
            "forks": (2 * self.pairs, self.hidden + 1),
        }


class WindowNetwork:
    """Masked-word model that stores its weights in one flat array so models can be averaged."""

    def __init__(self, shape: Shape, weights: np.ndarray | None = None):
        self.shape = shape
        size = sum(map(math.prod, shape.layers.values()))
        self.weights = np.zeros(size, np.float32) if weights is None else weights
        self._layers = _as_layers(self.weights, shape.layers)

    def __reduce__(self):
        return WindowNetwork, (self.shape, self.weights)

    @classmethod
    def from_counts(
        cls, shape: Shape, counts: np.ndarray, seed: int
    ) -> "WindowNetwork":
        """Initialize an untrained network that predicts the unigram distribution of `counts`."""
        network = cls(shape)
        rng = np.random.default_rng(seed)
        layers = network._layers
        layers["embeddings"][:] = rng.normal(0, 0.1, layers["embeddings"].shape)
        layers["hidden"][:] = rng.normal(
            0, len(layers["hidden"]) ** -0.5, layers["hidden"].shape
        )
        output_counts = np.zeros(shape.outputs)
        branch_counts = np.zeros((2 * shape.pairs, 2))
        for start in range(0, shape.vocabulary, _CACHED_ROWS):
            smoothed = counts[start : start + _CACHED_ROWS] + 0.01
            outputs, (target_idx, nodes, branches) = network._paths(
                start + np.arange(len(smoothed))
            )
            np.add.at(output_counts, outputs, smoothed)
            np.add.at(branch_counts.ravel(), 2 * nodes + branches, smoothed[target_idx])
        layers["forks"][:, -1] = np.log(branch_counts[:, 1] / branch_counts[:, 0])
        by_class = output_counts.reshape(shape.classes, shape.class_size)
        layers["words"][:, -1] = np.log(by_class / by_class.sum(axis=1, keepdims=True))
        layers["classes"][:, -1] = np.log(by_class.sum(axis=1) / by_class.sum())
        return network

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each target given its `2 * reach` context words."""
        log_probs = np.empty(len(targets))
        order = self._by_class(self._roots(targets))
        for batch, outputs, (target_idx, nodes, branches) in self._batches(
            targets[order], _CACHED_ROWS
        ):
            rows = order[batch]
            hidden = _with_bias_column(
                self._hidden(self._inputs(contexts.take(rows, axis=0)))
            )
            scores = np.zeros(len(rows))
            for name, row_slices, label_idx in self._softmaxes(outputs):
                logits = self._logits(hidden, name, row_slices)
                label_logits = logits.take(label_idx)
                scores += label_logits - np.log(_row_sums(np.exp(logits, out=logits)))
            log_odds = _row_dots(
                hidden.take(target_idx, axis=0),
                self._layers["forks"].take(nodes, axis=0),
            )
            scores -= np.bincount(
                target_idx,
                _softplus(np.where(branches, -log_odds, log_odds)),
                len(rows),
            )
            log_probs[rows] = scores
        return log_probs

    def gradient(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the summed negative log-likelihood, laid out like `weights`."""
        grads = WindowNetwork(self.shape)
        for name, rows, grad in self._slopes(
            contexts, *self._paths(targets), _RowAdder()
        ):
            grads._layers[name][rows] = grad
        return grads.weights

    def steps(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        learning_rate: float,
        batch_size: int,
    ) -> WeightDeltas:
        """Train a copy with AdaGrad for one epoch, without shuffling, and return the weight deltas.

        Only the rows that the examples touch are copied and returned.
        """
        initial = self._layers
        used = {
            name: np.full(len(layer), name not in _VOCAB_SIZED_LAYERS)
            for name, layer in initial.items()
        }
        used["embeddings"][contexts] = True
        unique_targets = np.flatnonzero(np.bincount(targets))
        for start in range(0, len(unique_targets), _CACHED_ROWS):
            _, (_, nodes, _) = self._paths(unique_targets[start : start + _CACHED_ROWS])
            used["forks"][nodes] = True
        word_rows, node_rows = (
            np.cumsum(used[name], dtype=np.int32) - 1 for name in _VOCAB_SIZED_LAYERS
        )
        touched = {name: np.flatnonzero(mask) for name, mask in used.items()}

        network, adder = copy.copy(self), _RowAdder()
        network._layers = layers = {
            name: initial[name].take(touched[name], axis=0) for name in initial
        }
        sum_squares = {name: np.ones_like(layer) for name, layer in layers.items()}
        for batch, outputs, (target_idx, nodes, branches) in self._batches(
            targets, batch_size
        ):
            batch_contexts = word_rows.take(contexts[batch])
            paths = [target_idx, node_rows.take(nodes), branches]
            for name, rows, grad in network._slopes(
                batch_contexts, outputs, paths, adder
            ):
                if name in _VOCAB_SIZED_LAYERS:
                    gathered = layers[name].take(rows, axis=0), sum_squares[name].take(
                        rows, axis=0
                    )
                    _adagrad_step(*gathered, grad, learning_rate)
                    _put_rows(layers[name], rows, gathered[0])
                    _put_rows(sum_squares[name], rows, gathered[1])
                else:
                    _adagrad_step(
                        layers[name][rows], sum_squares[name][rows], grad, learning_rate
                    )
        del sum_squares
        for name, rows in touched.items():
            layers[name] -= initial[name].take(rows, axis=0)
        return [(touched[name], layers[name]) for name in initial]

    def move(self, deltas: WeightDeltas) -> None:
        """Add `deltas` to the weights, in place."""
        for layer, (rows, delta) in zip(self._layers.values(), deltas):
            layer[rows] += delta.reshape(len(rows), *layer.shape[1:])

    def _slopes(
        self, contexts: np.ndarray, outputs: np.ndarray, paths: list, adder: "_RowAdder"
    ) -> Iterator[tuple]:
        """Backpropagate, yielding the gradient in `(layer name, rows, gradient)` chunks.

        Yielded rows are not read again, so they can be updated while still in the CPU cache.
        """
        target_idx, nodes, branches = paths
        order = self._by_class(outputs)
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        contexts = contexts.take(order, axis=0)
        target_idx = inverse_order.take(target_idx)
        inputs = self._inputs(contexts)
        activations = self._hidden(inputs)
        hidden = _with_bias_column(activations)
        hidden_grad = np.zeros_like(activations)

        node_inputs = hidden.take(target_idx, axis=0)
        node_weights = self._layers["forks"].take(nodes, axis=0)
        error = np.exp(-_softplus(-_row_dots(node_inputs, node_weights))) - branches
        adder.add(hidden_grad, target_idx, _scale_rows(node_weights[:, :-1], error))
        yield "forks", *adder.summed_by(nodes, _scale_rows(node_inputs, error))

        for name, row_slices, label_idx in self._softmaxes(outputs[order]):
            error = self._logits(hidden, name, row_slices)
            matrices = self._layers[name]
            error /= _row_sums(np.exp(error, out=error))[:, None]
            error.ravel()[label_idx] -= 1
            upstream_grad = np.empty_like(hidden)
            for start in range(0, len(matrices), _CACHED_CLASSES):
                chunk = slice(start, start + _CACHED_CLASSES)
                grads = np.empty_like(matrices[chunk])
                for rows, matrix, grad in zip(
                    row_slices[chunk], matrices[chunk].mT, grads
                ):
                    row_errors = error[rows]
                    hidden[rows].T.dot(row_errors, grad)
                    row_errors.dot(matrix, upstream_grad[rows])
                yield name, chunk, grads
            hidden_grad += upstream_grad[:, :-1]

        hidden_grad *= np.subtract(
            1, np.square(activations, out=activations), out=activations
        )
        input_grad = (hidden_grad @ self._layers["hidden"].T).reshape(
            -1, self.shape.embedding
        )
        yield "hidden", slice(None), inputs.T @ hidden_grad
        yield "hidden_bias", slice(None), hidden_grad.sum(axis=0)
        yield "embeddings", *adder.summed_by(contexts.ravel(), input_grad)

    def _roots(self, targets: np.ndarray) -> np.ndarray:
        """Return the softmax output at the root of each target's tree."""
        parity = self.shape.outputs % 2
        _, depths = np.frexp((targets + parity) // (self.shape.outputs + parity))
        return ((targets + parity) >> depths) - parity

    def _paths(self, targets: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each target's root softmax output, and the root-to-target paths as parallel
        arrays of target index, decision node index and branch taken.

        Node `2 * p` decides whether to descend to pair `p`, and node `2 * p + 1` selects the child.
        """
        num_outputs = self.shape.outputs
        first_parent = self.shape.outputs // 2
        words = targets.astype(np.int64)
        target_idx = np.flatnonzero(
            (words >= first_parent) & (words < first_parent + self.shape.pairs)
        )
        steps = [
            (
                target_idx,
                2 * (words[target_idx] - first_parent),
                np.zeros(len(target_idx), bool),
            )
        ]
        target_idx = np.flatnonzero(words >= num_outputs)
        while len(target_idx):
            child = words[target_idx] - num_outputs
            steps.append((target_idx, child & ~1, np.ones(len(target_idx), bool)))
            steps.append((target_idx, child | 1, (child & 1).astype(bool)))
            words[target_idx] = parents = first_parent + child // 2
            target_idx = target_idx[parents >= num_outputs]
        return words, list(map(np.concatenate, zip(*steps)))

    def _batches(
        self, targets: np.ndarray, batch_size: int
    ) -> Iterator[tuple[slice, np.ndarray, list]]:
        """Yield each batch's slice into `targets`, along with its `_paths` result."""
        for start in range(0, len(targets), batch_size * _PLANNED_BATCHES):
            outputs, paths = self._paths(
                targets[start : start + batch_size * _PLANNED_BATCHES]
            )
            batch_ids = (paths[0] // batch_size).astype(np.uint8)
            order = np.argsort(batch_ids, kind="stable")
            target_idx, nodes, branches = (column.take(order) for column in paths)
            bounds = lengths_to_offsets(
                np.bincount(batch_ids, minlength=_PLANNED_BATCHES)
            ).tolist()
            for offset, rows in zip(
                range(0, len(outputs), batch_size), map(slice, bounds, bounds[1:])
            ):
                batch = slice(start + offset, start + offset + batch_size)
                paths = [target_idx[rows] - offset, nodes[rows], branches[rows]]
                yield batch, outputs[offset : offset + batch_size], paths

    def _by_class(self, targets: np.ndarray) -> np.ndarray:
        return np.argsort(
            (targets // self.shape.class_size).astype(np.uint16), kind="stable"
        )

    def _inputs(self, contexts: np.ndarray) -> np.ndarray:
        return (
            self._layers["embeddings"].take(contexts, axis=0).reshape(len(contexts), -1)
        )

    def _hidden(self, inputs: np.ndarray) -> np.ndarray:
        outputs = inputs @ self._layers["hidden"]
        outputs += self._layers["hidden_bias"]
        return np.tanh(outputs, out=outputs)

    def _softmaxes(
        self, targets: np.ndarray
    ) -> Iterator[tuple[str, list[slice], np.ndarray]]:
        """Yield each softmax layer's name, the row slice for each of its matrices, and the label
        indices into the flattened logits. `targets` must be sorted by class.
        """
        shape, rows = self.shape, np.arange(len(targets))
        classes, members = np.divmod(targets, shape.class_size)
        yield "classes", [slice(0, len(targets))], rows * shape.classes + classes
        bounds = np.searchsorted(classes, np.arange(shape.classes + 1)).tolist()
        yield "words", list(
            map(slice, bounds, bounds[1:])
        ), rows * shape.class_size + members

    def _logits(
        self, hidden: np.ndarray, name: str, row_slices: list[slice]
    ) -> np.ndarray:
        matrices = self._layers[name]
        logits = np.empty((len(hidden), matrices.shape[-1]), hidden.dtype)
        for rows, matrix in zip(row_slices, matrices):
            if rows.stop > rows.start:
                hidden[rows].dot(matrix, logits[rows])
        if logits.max() > _MAX_EXPONENT:
            logits -= logits.max(axis=1, keepdims=True)
        return logits


class _RowAdder:
    """Row-wise scatter-add that caches its flat index tables between calls."""

    def __init__(self):
        self._cells: dict[int, np.ndarray] = {}

    def add(self, sums: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
        """Scatter-add `values` into the given `rows` of `sums`, in place."""
        if sums.shape[1] % 2 == 0:
            # View column pairs as complex numbers to add two columns for the cost of one.
            complex_dtype = np.result_type(sums, np.complex64)
            sums = sums.view(complex_dtype)
            values = values.view(complex_dtype)
        height, width = sums.shape
        if len(self._cells.get(width, ())) <= height:
            self._cells[width] = np.arange((2 * height + 1) * width).reshape(-1, width)
        np.add.at(
            sums.ravel(), self._cells[width].take(rows, axis=0).ravel(), values.ravel()
        )

    def summed_by(
        self, rows: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Group `values` by row index and return the distinct indices and their sums."""
        keys = np.sort(rows.astype(np.int64) << 32 | np.arange(len(rows)))
        rows, order = keys >> 32, keys & 0xFFFFFFFF
        is_start = run_starts(rows)
        first_idx = np.flatnonzero(is_start)
        duplicate_idx = np.flatnonzero(~is_start)
        sums = values.take(order[first_idx], axis=0)
        group_ids = duplicate_idx - np.arange(1, len(duplicate_idx) + 1)
        self.add(sums, group_ids, values.take(order[duplicate_idx], axis=0))
        return rows[first_idx], sums


def _as_layers(
    weights: np.ndarray, shapes: dict[str, tuple[int, ...]]
) -> dict[str, np.ndarray]:
    parts = np.split(weights, np.cumsum(list(map(math.prod, shapes.values())))[:-1])
    return {
        name: part.reshape(dims) for (name, dims), part in zip(shapes.items(), parts)
    }


def _adagrad_step(
    weights: np.ndarray, sum_squares: np.ndarray, grad: np.ndarray, lr: float
) -> None:
    """Apply one AdaGrad update, in place."""
    scratch = np.square(grad)
    sum_squares += scratch
    grad /= np.sqrt(sum_squares, out=scratch)
    grad *= lr
    weights -= grad


def _put_rows(layer: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    # Several times faster than assigning to `layer[rows]`.
    row_dtype = f"V{layer.shape[1] * layer.itemsize}"
    layer.view(row_dtype).put(rows, values.view(row_dtype))


def _with_bias_column(hidden: np.ndarray) -> np.ndarray:
    """Append a column of ones to the hidden activations for the output layers' bias."""
    augmented = np.empty((len(hidden), hidden.shape[1] + 1), hidden.dtype)
    augmented[:, :-1], augmented[:, -1] = hidden, 1
    return augmented


def _scale_rows(rows: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,i->ij", rows, factors, order="C")


def _softplus(values: np.ndarray) -> np.ndarray:
    return np.maximum(values, 0) + np.log1p(np.exp(-np.abs(values)))


def _row_dots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)


def _row_sums(values: np.ndarray) -> np.ndarray:
    # Several times faster than `sum` over such a short axis.
    return values @ np.ones(values.shape[1], values.dtype)
