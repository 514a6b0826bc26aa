"""A single causal self-attention block in NumPy, with forward and backward passes.

Each text is split into fixed-length strides. A window is one stride plus the previous one, so windows overlap
by half: each token is predicted once, with at least one stride of context where available.
The output is a two-level hierarchical softmax: first over symbol classes, then over symbols within the class.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np

from eigenlens.llm.words import counts_to_offsets, concat_ranges

BATCH_WINDOWS = 256
# Clipping logits to this bound prevents softmax overflow and is cheaper than subtracting the maximum.
_MAX_LOGIT = 30
# Parameters per update block, sized so the parameters and their Adam moments stay in the CPU cache.
_UPDATE_BLOCK = 1 << 15
# Windows pooled before grouping tokens by class for scoring. One batch is too small to amortize call overhead.
_POOLED_WINDOWS = 2048
# Approximate number of logits per chunk when scoring a class's tokens, regardless of class size or frequency.
_CLASS_BLOCK = 1 << 16


class Windows(NamedTuple):
    """One row per window: two strides of ``inputs``, plus the second's ``targets`` and non-padding mask ``real``."""

    inputs: np.ndarray
    targets: np.ndarray
    real: np.ndarray
    opens_text: np.ndarray

    def take(self, rows: slice | np.ndarray) -> "Windows":
        return Windows(
            *(
                field[rows] if isinstance(rows, slice) else field.take(rows, axis=0)
                for field in self
            )
        )


class _ClassIndex(NamedTuple):
    """Class offsets (``bounds``), ``sizes``, symbol slices (``members``) and symbol-to-class map (``of_symbol``)."""

    bounds: np.ndarray
    sizes: np.ndarray
    members: list[slice]
    of_symbol: np.ndarray


class _WithinClassSoftmax(NamedTuple):
    """Within-class softmax results for the tokens at ``rows``, sorted by class, with their ``hidden`` states.

    ``odds`` is a flat array of exponentiated logits, with ``sizes`` entries per token. ``sums`` holds the softmax
    denominators and ``targets`` holds each target's index into ``odds``.
    Each block holds one class's slice of ``rows``, its symbol slice, and a matrix view of its ``odds``.
    """

    rows: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray
    sizes: np.ndarray
    sums: np.ndarray
    targets: np.ndarray
    blocks: list[tuple[slice, slice, np.ndarray]]


@dataclass(frozen=True)
class Attention:
    """Model architecture. Parameters are held in one flat vector so they are easy to average.

    With a single head, the key projection is absorbed into the query projection, and the value projection into the
    hidden layer. Positions are encoded as a learned relative position bias. Target symbol IDs are contiguous per
    class, and ``class_sizes`` gives each class's symbol count (at least one). The default is one symbol per class.
    """

    n_inputs: int = 2048
    n_classes: int = 64
    width: int = 16
    hidden: int = 32
    stride: int = 16
    class_sizes: tuple[int, ...] = ()

    def _class_bounds(self) -> np.ndarray:
        return counts_to_offsets(self.class_sizes or (1,) * self.n_classes)

    def _classes(self) -> _ClassIndex:
        bounds = self._class_bounds()
        sizes = np.diff(bounds)
        return _ClassIndex(
            bounds,
            sizes,
            _slices_from_bounds(bounds),
            np.repeat(np.arange(self.n_classes, dtype=np.int16), sizes),
        )

    def _shapes(self) -> dict[str, tuple[int, ...]]:
        n_symbols = self._class_bounds()[-1]
        return {
            "embedding": (self.n_inputs, self.width),
            "query": (self.width, self.width),
            "distance_bias": (2 * self.stride,),
            "from_token": (self.width, self.hidden),
            "from_context": (self.width, self.hidden),
            "hidden_bias": (self.hidden,),
            "output": (self.hidden, self.n_classes),
            "output_bias": (self.n_classes,),
            "member": (n_symbols, self.hidden),
            "member_bias": (n_symbols,),
        }

    def named(self, params: np.ndarray) -> dict[str, np.ndarray]:
        """Return reshaped views into a flat parameter vector, keyed by parameter name."""
        shapes = self._shapes()
        parts = np.split(
            params, np.cumsum([np.prod(shape) for shape in shapes.values()])[:-1]
        )
        return {
            name: part.reshape(shape)
            for (name, shape), part in zip(shapes.items(), parts)
        }

    def initial(self, unigram_probs: np.ndarray, seed: int) -> np.ndarray:
        """Initialize parameters so the model predicts the unigram distribution regardless of context."""
        rng = np.random.default_rng(seed)
        class_ids = self._classes().of_symbol
        class_probs = np.bincount(class_ids, unigram_probs, self.n_classes)
        params = np.zeros(
            sum(np.prod(shape) for shape in self._shapes().values()), np.float32
        )
        weights = self.named(params)
        for name in ("embedding", "query", "from_token", "from_context"):
            weights[name][:] = rng.normal(0, self.width**-0.5, weights[name].shape)
        weights["distance_bias"][:] = -2 * np.log(
            np.maximum(1, np.arange(2 * self.stride))
        )
        weights["output_bias"][:] = np.log(np.maximum(class_probs, 1e-9))
        weights["member_bias"][:] = np.log(unigram_probs / class_probs[class_ids])
        return params

    def windows(
        self, inputs: np.ndarray, targets: np.ndarray, bounds: np.ndarray
    ) -> Windows:
        """Split non-empty texts into windows. ``inputs`` holds the symbol preceding each target."""
        lengths = np.diff(bounds)
        row_offsets = counts_to_offsets(-(-lengths // self.stride))
        token_indices = concat_ranges(row_offsets[:-1] * self.stride, lengths)

        def pad_to_strides(values: np.ndarray) -> np.ndarray:
            rows = np.zeros((row_offsets[-1], self.stride), values.dtype)
            rows.ravel()[token_indices] = values
            return rows

        input_strides = pad_to_strides(inputs)
        is_text_start = np.zeros(row_offsets[-1], bool)
        is_text_start[row_offsets[:-1]] = True
        window_inputs = np.hstack([np.roll(input_strides, 1, axis=0), input_strides])
        return Windows(
            window_inputs,
            pad_to_strides(targets),
            pad_to_strides(np.ones(1, bool)),
            is_text_start,
        )

    def _distances(self) -> np.ndarray:
        return (
            self.stride + np.arange(self.stride)[:, None] - np.arange(2 * self.stride)
        )

    def _biased(self, values: np.ndarray, bias: np.ndarray) -> np.ndarray:
        """Add ``bias`` to each token's row in place, one stride at a time because NumPy is slow on many short rows."""
        strides = values.reshape(-1, self.stride * len(bias))
        strides += np.tile(bias, self.stride)
        return values

    def _by_window(self, rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        return (rows.reshape(-1, self.stride, len(matrix)) @ matrix).reshape(
            len(rows), -1
        )

    def _attend(
        self,
        weights: dict[str, np.ndarray],
        queries: np.ndarray,
        embeddings: np.ndarray,
        is_text_start: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        distances = self._distances()
        keys = np.ascontiguousarray(embeddings.mT)
        attention = _clipped_exp(queries @ keys)
        attention *= np.exp(weights["distance_bias"])[distances] * (distances >= 0)
        attention[is_text_start, :, : self.stride] = 0
        attention *= 1 / _row_sums(attention)
        return keys, attention, (attention @ embeddings).reshape(-1, self.width)

    def _forward(
        self, weights: dict[str, np.ndarray], batch: Windows
    ) -> tuple[np.ndarray, ...]:
        embeddings = weights["embedding"].take(batch.inputs, axis=0)
        tokens = embeddings[:, self.stride :].reshape(-1, self.width)
        queries = (tokens @ weights["query"]).reshape(-1, self.stride, self.width)
        keys, attention, context = self._attend(
            weights, queries, embeddings, batch.opens_text
        )
        hidden = tokens @ weights["from_token"]
        hidden += context @ weights["from_context"]
        np.tanh(self._biased(hidden, weights["hidden_bias"]), out=hidden)
        exp_logits = _clipped_exp(
            self._biased(hidden @ weights["output"], weights["output_bias"])
        )
        return embeddings, keys, tokens, queries, attention, context, hidden, exp_logits

    def _class_logs(
        self,
        weights: dict[str, np.ndarray],
        batch: Windows,
        class_ids: np.ndarray,
        hidden: np.ndarray,
    ) -> np.ndarray:
        """Return the log probability of each token's class in ``class_ids`` and write hidden states to ``hidden``.

        BLAS rounding can depend on a row's position in the matrix, so each window is multiplied separately to keep
        results independent of batching.
        """
        embeddings = weights["embedding"].take(batch.inputs, axis=0)
        token_ids = batch.inputs[:, self.stride :].astype(np.intp)
        context = self._attend(
            weights,
            weights["symbol_query"].take(token_ids, axis=0),
            embeddings,
            batch.opens_text,
        )[-1]
        pre_activation = self._by_window(context, weights["from_context"])
        pre_activation += weights["symbol_hidden"].take(token_ids.ravel(), axis=0)
        np.tanh(self._biased(pre_activation, weights["hidden_bias"]), out=hidden)
        exp_logits = _clipped_exp(
            self._biased(
                self._by_window(hidden, weights["output"]), weights["output_bias"]
            )
        )
        return np.log(
            exp_logits.take(_flat_indices(exp_logits, class_ids))
            / _row_sums(exp_logits).ravel()
        )

    def log_probabilities(self, params: np.ndarray, windows: Windows) -> np.ndarray:
        """Return the natural log probability of each non-padding target, in text order."""
        weights = self.named(params)
        classes = self._classes()
        log_probs = np.empty(windows.targets.shape, params.dtype)
        weights["symbol_query"] = weights["embedding"] @ weights["query"]
        weights["symbol_hidden"] = weights["embedding"] @ weights["from_token"]
        # Each class groups tokens from many windows. Double precision makes order-dependent rounding negligible.
        weights["member"] = weights["member"].astype(np.float64)
        hidden = np.empty((log_probs[:_POOLED_WINDOWS].size, self.hidden), params.dtype)
        for pool_slice in _chunk_slices(len(log_probs), _POOLED_WINDOWS):
            pool = windows.take(pool_slice)
            pool_log_probs = log_probs[pool_slice].ravel()
            class_ids = classes.of_symbol.take(pool.targets.ravel())
            for rows in _chunk_slices(len(pool.real), BATCH_WINDOWS):
                tokens = slice(rows.start * self.stride, rows.stop * self.stride)
                pool_log_probs[tokens] = self._class_logs(
                    weights, pool.take(rows), class_ids[tokens], hidden[tokens]
                )
            order, counts = _group_tokens_by_class(classes, pool, class_ids)
            for class_tokens, members, size in zip(
                np.split(order, counts.cumsum()), classes.members, classes.sizes
            ):
                for chunk in _chunk_slices(len(class_tokens), _CLASS_BLOCK // size + 1):
                    tokens = class_tokens[chunk]
                    states = hidden.take(tokens, axis=0)
                    targets = pool.targets.take(tokens)
                    pool_log_probs[tokens] += _member_log_probs(
                        weights, members, states, targets
                    )
        return log_probs[windows.real]

    def gradient(self, params: np.ndarray, batch: Windows) -> np.ndarray:
        """Compute the gradient of a batch's mean negative log-likelihood."""
        grad = np.zeros_like(params)
        self._fill_gradient(
            self.named(params), self.named(grad), self._classes(), batch
        )
        return grad

    def _fill_gradient(
        self,
        weights: dict[str, np.ndarray],
        grads: dict[str, np.ndarray],
        classes: _ClassIndex,
        batch: Windows,
    ) -> None:
        """Write the gradients of all weights to ``grads``, which must be zeroed beforehand."""
        embeddings, keys, tokens, queries, attention, context, hidden, d_logits = (
            self._forward(weights, batch)
        )
        token_weight = hidden.dtype.type(1 / np.count_nonzero(batch.real))
        loss_weights = token_weight * batch.real.reshape(-1, 1)
        class_ids = classes.of_symbol.take(batch.targets.ravel())
        d_logits *= loss_weights / _row_sums(d_logits)
        d_logits.ravel()[_flat_indices(d_logits, class_ids)] -= loss_weights.ravel()
        d_hidden = d_logits @ weights["output"].T
        grads["output"][:], grads["output_bias"][:] = hidden.T @ d_logits, _column_sums(
            d_logits
        )
        within_class = _compute_within_class_softmax(
            weights, classes, hidden, batch, class_ids
        )
        d_hidden += _backprop_within_class(
            weights, grads, within_class, token_weight, len(hidden)
        )
        hidden *= hidden
        d_hidden *= np.subtract(1, hidden, out=hidden)
        grads["from_token"][:], grads["from_context"][:] = (
            tokens.T @ d_hidden,
            context.T @ d_hidden,
        )
        grads["hidden_bias"][:] = _column_sums(d_hidden)

        d_tokens = d_hidden @ weights["from_token"].T
        d_context = d_hidden @ weights["from_context"].T
        context *= d_context
        d_scores = d_context.reshape(queries.shape) @ keys
        d_scores -= _row_sums(context.reshape(queries.shape))
        d_scores *= attention
        np.add.at(
            grads["distance_bias"],
            self._distances().ravel(),
            d_scores.sum(axis=0).ravel(),
        )
        d_queries = (d_scores @ embeddings).reshape(tokens.shape)
        grads["query"][:] = tokens.T @ d_queries
        d_tokens += d_queries @ weights["query"].T
        d_embeddings = attention.mT @ d_context.reshape(queries.shape)
        d_embeddings += np.matmul(d_scores.mT, queries, out=embeddings)
        d_embeddings[:, self.stride :] += d_tokens.reshape(queries.shape)
        _scatter_add_rows(
            grads["embedding"],
            batch.inputs.ravel().astype(np.intp),
            d_embeddings.reshape(-1, self.width),
        )

    def train(
        self,
        params: np.ndarray,
        data: Iterable[Windows],
        learning_rate: float,
        seed: int,
    ) -> tuple[np.ndarray, int]:
        """Train on ``data`` for one epoch with Adam. Return the updated parameters and the number of tokens seen."""
        params, rng, step, n_tokens = params.copy(), np.random.default_rng(seed), 0, 0
        grad, first_moment, second_moment = np.zeros((3, len(params)), params.dtype)
        weights = self.named(params)
        grads = self.named(grad)
        classes = self._classes()
        split_points = range(_UPDATE_BLOCK, len(params), _UPDATE_BLOCK)
        blocks = list(
            zip(
                *(
                    np.split(array, split_points)
                    for array in (params, grad, first_moment, second_moment)
                )
            )
        )
        for windows in data:
            order = rng.permutation(len(windows.real))
            n_tokens += int(np.count_nonzero(windows.real))
            for start in range(0, len(order), BATCH_WINDOWS):
                self._fill_gradient(
                    weights,
                    grads,
                    classes,
                    windows.take(order[start : start + BATCH_WINDOWS]),
                )
                step += 1
                step_size = learning_rate * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
                for block in blocks:
                    _adam_step(*block, step_size)
        return params, n_tokens


def _group_tokens_by_class(
    classes: _ClassIndex, batch: Windows, class_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of non-padding tokens in multi-symbol classes, sorted by class, and the count per class."""
    rows = np.flatnonzero(batch.real.ravel() & (classes.sizes > 1).take(class_ids))
    class_ids = class_ids.take(rows)
    return rows.take(class_ids.argsort(kind="stable")), np.bincount(
        class_ids, minlength=len(classes.sizes)
    )


def _member_log_probs(
    weights: dict[str, np.ndarray],
    members: slice,
    hidden: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Return the within-class log probabilities of ``targets``, which must all be ``members`` of the same class."""
    logits = (weights["member"][members] @ hidden.astype(np.float64).T).astype(
        hidden.dtype
    )
    logits += weights["member_bias"][members, None]
    exp_logits = _clipped_exp(logits)
    target_indices = (targets.astype(np.intp) - members.start) * len(
        targets
    ) + np.arange(len(targets))
    return np.log(exp_logits.take(target_indices) / _pairwise_sums(exp_logits))


def _compute_within_class_softmax(
    weights: dict[str, np.ndarray],
    classes: _ClassIndex,
    hidden: np.ndarray,
    batch: Windows,
    class_ids: np.ndarray,
) -> _WithinClassSoftmax:
    """Compute the within-class softmax for non-padding targets whose class in ``class_ids`` has multiple symbols."""
    rows, counts = _group_tokens_by_class(classes, batch, class_ids)
    hidden = hidden.take(rows, axis=0)
    sizes = classes.sizes.repeat(counts)
    row_offsets = counts_to_offsets(counts)
    logit_offsets = counts_to_offsets(sizes)
    blocks = []
    exp_logits = np.empty(logit_offsets[-1], hidden.dtype)
    sums = np.empty(len(rows), hidden.dtype)
    for row_slice, members, logit_slice in zip(
        _slices_from_bounds(row_offsets),
        classes.members,
        _slices_from_bounds(logit_offsets[row_offsets]),
    ):
        if count := row_slice.stop - row_slice.start:
            logits = hidden[row_slice].dot(
                weights["member"][members].T,
                out=exp_logits[logit_slice].reshape(count, -1),
            )
            logits += weights["member_bias"][members]
            blocks.append((row_slice, members, logits))
    _clipped_exp(exp_logits)
    for row_slice, _, block in blocks:
        np.add.reduce(block, axis=1, out=sums[row_slice])
    target_indices = (
        logit_offsets[:-1]
        + batch.targets.take(rows)
        - classes.bounds[:-1].repeat(counts)
    )
    return _WithinClassSoftmax(
        rows, hidden, exp_logits, sizes, sums, target_indices, blocks
    )


def _backprop_within_class(
    weights: dict[str, np.ndarray],
    grads: dict[str, np.ndarray],
    softmax: _WithinClassSoftmax,
    token_weight: float,
    n_tokens: int,
) -> np.ndarray:
    """Write the within-class softmax gradients to ``grads`` and return its contribution to the hidden state gradient."""
    d_logits = softmax.odds
    ones = np.ones_like(softmax.sums)
    # Tokens without a within-class softmax map to an extra row of zeros.
    d_hidden = np.empty((len(ones) + 1, softmax.hidden.shape[1]), ones.dtype)
    positions = np.full(n_tokens, len(ones))
    d_hidden[-1], positions[softmax.rows] = 0, np.arange(len(ones))
    d_logits *= np.repeat(token_weight / softmax.sums, softmax.sizes)
    d_logits[softmax.targets] -= token_weight
    for row_slice, members, block in softmax.blocks:
        block.dot(weights["member"][members], out=d_hidden[row_slice])
        block.T.dot(softmax.hidden[row_slice], out=grads["member"][members])
        ones[row_slice].dot(block, out=grads["member_bias"][members])
    return d_hidden.take(positions, axis=0)


def _adam_step(
    params: np.ndarray,
    grad: np.ndarray,
    first_moment: np.ndarray,
    second_moment: np.ndarray,
    step_size: float,
) -> None:
    """Update the parameters and their moments in place. ``grad`` is used as a scratch buffer and then zeroed."""
    # Add an epsilon so the moments of unused rows do not decay into subnormal floats, which are slow.
    grad += 1e-15
    delta = grad - first_moment
    delta *= 0.1
    first_moment += delta
    grad *= grad
    grad -= second_moment
    grad *= 0.01
    second_moment += grad
    np.sqrt(second_moment, out=grad)
    grad += 1e-6
    np.multiply(step_size, first_moment, out=delta)
    delta /= grad
    params -= delta
    grad.fill(0)


def _slices_from_bounds(bounds: np.ndarray) -> list[slice]:
    return list(starmap(slice, pairwise(bounds.tolist())))


def _chunk_slices(total: int, chunk_size: int) -> list[slice]:
    return list(starmap(slice, pairwise([*range(0, total, chunk_size), total])))


def _flat_indices(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Convert one column index per row into indices into the flattened matrix."""
    return np.arange(0, matrix.size, matrix.shape[1]) + columns


def _scatter_add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Scatter-add ``values`` to ``rows`` of ``table``. Rows may repeat. A complex view adds two columns at a time."""
    if table.shape[1] % 2 == 0:
        table, values = (
            array.view(np.result_type(array, np.complex64)) for array in (table, values)
        )
    for column, updates in zip(table.T, values.T):
        np.add.at(column, rows, updates)


def _clipped_exp(logits: np.ndarray) -> np.ndarray:
    return np.exp(np.clip(logits, -_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits)


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum over the last axis, keeping the dimension. For short rows, a matrix product is much faster than ``sum``."""
    size = values.shape[-1]
    return (values.reshape(-1, size) @ np.ones(size, values.dtype)).reshape(
        *values.shape[:-1], 1
    )


def _column_sums(values: np.ndarray) -> np.ndarray:
    return np.ones(len(values), values.dtype) @ values


def _pairwise_sums(values: np.ndarray) -> np.ndarray:
    """Sum each column using pairwise summation with eight accumulators.

    Unlike ``sum``, rounding is the same whether the input has one column or many.
    """
    n_aligned = len(values) // 8 * 8
    if len(values) > 128:
        midpoint = n_aligned // 16 * 8
        return _pairwise_sums(values[:midpoint]) + _pairwise_sums(values[midpoint:])
    sums = values[:n_aligned].reshape(-1, 8, values.shape[1]).sum(axis=0)
    while len(sums) > 1:
        sums = sums[::2] + sums[1::2]
    return sum(values[n_aligned:], sums[0])
