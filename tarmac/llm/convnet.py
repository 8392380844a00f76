"""A convolutional text classifier in NumPy (Kim, 2014), using hashed word embeddings (Svenstrup et al., 2017).

Instead of using a vocabulary, each word is hashed to three rows of one embedding table. Two hashes cover the
whole word, so a single collision cannot make two words identical. The third covers its stem, which is shared
by its inflected forms. The network applies convolution filters of several widths, followed by global max
pooling and a logistic output layer.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tarmac.llm.slabs import (
    iter_code_point_chunks,
    normalise_code_points,
    iter_batches,
    sizes_to_offsets,
    iter_overlapping_chunks,
    pad_texts,
    concat_ranges,
)

_ROWS_PER_WORD = 3
_STEM_LENGTH = 5
_PADDING_ROW = 0
_STEM_MASK = np.array([0, 0, 1], np.int32)
# Odd multipliers: the base of the polynomial word hash, and one mixing constant per embedding row of a word.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MULTIPLIERS = np.array(
    [0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93], np.uint64
)


@dataclass(frozen=True)
class ConvNetSettings:
    """Architecture and training hyperparameters."""

    hash_bits: int = 20
    row_size: int = 4
    widths: Sequence[int] = (1, 2, 3)
    filters_per_width: int = 8
    steps: int = 400
    batch_size: int = 32
    learning_rate: float = 0.05
    embedding_rate: float = 1.0
    weight_decay: float = 0.2
    stem_only_share: float = 0.2
    smoothing: float = 25.0
    seed: int = 0


@dataclass
class ConvNet:
    """Binary CNN text classifier. ``filters`` has one row per filter, zero-padded to the widest filter."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def __getstate__(self) -> dict:
        """Serialise only non-zero embedding rows. Most are zero, so this shrinks the payload sent to executors."""
        nonzero_rows = np.flatnonzero(self.embeddings.any(axis=1)).astype(np.int32)
        return vars(self) | {
            "embeddings": (
                self.embeddings.shape,
                nonzero_rows,
                self.embeddings[nonzero_rows],
            )
        }

    def __setstate__(self, state: dict) -> None:
        shape, nonzero_rows, vectors = state["embeddings"]
        vars(self).update(state, embeddings=np.zeros(shape, vectors.dtype))
        self.embeddings[nonzero_rows] = vectors

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the probability of class 1 for each text, without truncation. Nulls are treated as empty."""
        indices, starts, lengths = self._spaced_out(
            *_hash_words(texts, len(self.embeddings))
        )
        spans = np.stack([starts, starts + lengths], axis=1)
        pooled = np.full((len(texts), len(self.filters)), -np.inf, self.filters.dtype)
        for offset, chunk in iter_overlapping_chunks(indices, self._width):
            responses = (
                self.filters @ self._windows(self.embeddings.take(chunk, axis=0)).T
            )
            bounds = (spans - offset).clip(0, len(chunk) - self._width)
            in_chunk = bounds[:, 0] < bounds[:, 1]
            maxima = np.maximum.reduceat(responses, bounds[in_chunk].ravel(), axis=1)[
                :, ::2
            ].T
            pooled[in_chunk] = np.maximum(pooled[in_chunk], maxima)
        return pa.array(self._probability(self._activated(pooled)))

    def gradients(
        self,
        indices: np.ndarray,
        n_words: np.ndarray,
        labels: np.ndarray,
        sample_weights: np.ndarray,
    ) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
        """Compute the gradients of the weighted cross-entropy loss.

        Return the dense gradients by parameter name, the affected embedding indices, and their gradients.
        """
        indices, starts, lengths = self._spaced_out(indices, n_words)
        windows = self._windows(self.embeddings.take(indices, axis=0))
        responses = self.filters @ windows.T
        max_pos = np.stack(
            [
                start + responses[:, start : start + n].argmax(axis=1)
                for start, n in zip(starts, lengths)
            ]
        )
        pooled = self._activated(responses[np.arange(len(self.filters)), max_pos])

        logit_grads = ((self._probability(pooled) - labels) * sample_weights).astype(
            pooled.dtype
        )
        response_grads = logit_grads[:, None] * self.weights * (pooled > 0)
        dense_grads = {
            "filters": np.einsum("tf,tfi->fi", response_grads, windows[max_pos]),
            "filter_bias": response_grads.sum(axis=0),
            "weights": logit_grads @ pooled,
            "bias": logit_grads.sum(keepdims=True),
        }
        window_grads = response_grads[:, :, None] * self.filters
        active_indices = indices[max_pos[:, :, None] + np.arange(self._width)]
        return (
            dense_grads,
            active_indices.ravel(),
            window_grads.reshape(active_indices.size, -1),
        )

    @property
    def _width(self) -> int:
        return self.filters.shape[1] // (_ROWS_PER_WORD * self.embeddings.shape[1])

    def _spaced_out(
        self, indices: np.ndarray, n_words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pad each text so that no window crosses into the next. A text without words gets one all-padding window."""
        offsets = sizes_to_offsets(n_words + self._width)
        padded = np.full((offsets[-1] + 1, _ROWS_PER_WORD), _PADDING_ROW, indices.dtype)
        padded[concat_ranges(offsets[:-1], n_words)] = indices
        return padded, offsets[:-1], np.maximum(n_words, 1)

    def _windows(self, vectors: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(
            sliding_window_view(vectors.ravel(), self.filters.shape[1])[
                :: vectors[0].size
            ]
        )

    def _activated(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled + self.filter_bias, 0)

    def _probability(self, pooled: np.ndarray) -> np.ndarray:
        return np.exp(
            -np.logaddexp(0, -(pooled.astype(np.float64) @ self.weights + self.bias))
        )


def train_convnet(
    texts: pa.Array, labels: np.ndarray, weights: np.ndarray, settings: ConvNetSettings
) -> ConvNet:
    """Train all layers by backpropagation. ``weights`` gives the number of documents each example represents.

    Batches are sampled with equal class probabilities, and importance weights restore the true class
    distribution. Some examples are masked to their stems to simulate unseen word forms at inference time.
    If either class is missing, training is skipped and the model predicts the smoothed prior of class 1.
    """
    rng = np.random.default_rng(settings.seed)
    net, filter_mask = _init_network(settings, rng)
    prior = (weights @ labels + 0.5) / (weights.sum() + 2)
    net.bias[:] = np.log(prior / (1 - prior))
    if len(np.unique(labels)) < 2:
        return net

    examples = []
    for text_batch in iter_batches(texts):
        indices, n_words = _hash_words(text_batch, len(net.embeddings))
        examples += np.split(indices, np.cumsum(n_words)[:-1])
    net.embeddings[:, 0], trainable = _compute_log_odds(
        examples, labels, len(net.embeddings), settings.smoothing
    )
    net.embeddings[trainable, 1:] = rng.normal(
        0, 0.02, (trainable.sum(), settings.row_size - 1)
    )

    sampling_probs = 0.5 / np.bincount(labels)[labels]
    importance = weights / weights.sum() / sampling_probs / settings.batch_size
    optimiser = _AdamW(settings.weight_decay)
    for step in range(settings.steps):
        batch = rng.choice(len(examples), settings.batch_size, p=sampling_probs)
        inputs = [
            examples[i] * (_STEM_MASK if rng.random() < settings.stem_only_share else 1)
            for i in batch
        ]
        n_words = np.array([len(example) for example in inputs])
        dense_grads, indices, row_grads = net.gradients(
            np.concatenate(inputs), n_words, labels[batch], importance[batch]
        )
        dense_grads["filters"] *= filter_mask
        lr_scale = 1 - step / settings.steps
        optimiser.step(net, dense_grads, settings.learning_rate * lr_scale)
        np.subtract.at(
            net.embeddings,
            indices,
            settings.embedding_rate * lr_scale * row_grads * trainable[indices, None],
        )
    return net


def _hash_words(texts: pa.Array, table_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding indices of each word (a run of letters and digits) and the word count of each text."""
    index_chunks = []
    word_offsets = np.zeros(len(texts) + 1, np.int64)
    for code_points, offsets in iter_code_point_chunks(pad_texts(texts, after=" ")):
        indices, starts = _word_embedding_indices(
            normalise_code_points(code_points, "LMN"), table_size
        )
        index_chunks.append(indices)
        word_offsets += np.searchsorted(starts, offsets)
    return np.concatenate(index_chunks), np.diff(word_offsets)


def _word_embedding_indices(
    code_points: np.ndarray, table_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding indices and start offset of each run of non-zero code points."""
    boundaries = np.flatnonzero(np.diff(code_points != 0, prepend=False, append=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    powers, inverses = (
        np.full(len(code_points), base, np.uint64).cumprod()
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )
    sums = np.concatenate([np.zeros(1, np.uint64), (code_points * powers).cumsum()])
    word_hashes, stem_hashes = (
        (sums[end] - sums[starts]) * inverses[starts]
        for end in (ends, ends.clip(0, starts + _STEM_LENGTH))
    )
    hashes = (
        np.stack([word_hashes, word_hashes, stem_hashes], axis=1) * _HASH_MULTIPLIERS
    )
    hashes = (hashes ^ hashes >> np.uint64(32)) * _HASH_MULTIPLIERS >> np.uint64(32)
    return (
        1 + (hashes * np.uint64(table_size - 1) >> np.uint64(32)).astype(np.int32),
        starts,
    )


def _init_network(
    settings: ConvNetSettings, rng: np.random.Generator
) -> tuple[ConvNet, np.ndarray]:
    """Return a new network and its filter weight mask. Filters initially emphasise the first embedding dimension."""
    word_dim = _ROWS_PER_WORD * settings.row_size
    widths = np.repeat(settings.widths, settings.filters_per_width)[:, None]
    filter_mask = np.arange(widths.max() * word_dim) < widths * word_dim
    filters = rng.normal(0, 0.05, filter_mask.shape)
    filters[:, :: settings.row_size] += 1 / (_ROWS_PER_WORD * widths)
    net = ConvNet(
        embeddings=np.zeros((1 << settings.hash_bits, settings.row_size), np.float32),
        filters=(filters * filter_mask).astype(np.float32),
        filter_bias=np.zeros(len(widths), np.float32),
        weights=np.full(len(widths), 1 / len(widths), np.float32),
        bias=np.zeros(1, np.float32),
    )
    return net, filter_mask


def _compute_log_odds(
    examples: list[np.ndarray], labels: np.ndarray, table_size: int, smoothing: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each embedding row's smoothed log odds for class 1, and a mask of rows found in at least two texts.

    Initialising from log odds (Li et al., 2017) makes a few dozen positive examples sufficient. With random
    initialisation, max pooling would select arbitrary rare words and overfit the training set.
    """
    counts = np.zeros((2, table_size), np.float32)
    for indices, label in zip(examples, labels):
        counts[label, indices.ravel()] += 1
    class_fractions = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    log_negative, log_positive = np.log(counts / class_fractions + smoothing)
    trainable = counts.sum(axis=0) > 1
    return np.maximum(log_positive - log_negative, 0) * (counts[1] > 1), trainable


class _AdamW:
    """Adam with decoupled weight decay. Biases are not decayed."""

    def __init__(self, weight_decay: float):
        self._weight_decay = weight_decay
        self._moments: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        self._steps = 0

    def step(
        self, net: ConvNet, gradients: dict[str, np.ndarray], learning_rate: float
    ) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            mean, mean_sq = self._moments.get(name, (0, 0))
            self._moments[name] = mean, mean_sq = (
                0.9 * mean + 0.1 * gradient,
                0.99 * mean_sq + 0.01 * gradient**2,
            )
            update = (
                mean
                / (1 - 0.9**self._steps)
                / (np.sqrt(mean_sq / (1 - 0.99**self._steps)) + 1e-8)
            )
            parameter = getattr(net, name)
            parameter -= learning_rate * (
                update
                if name.endswith("bias")
                else update + self._weight_decay * parameter
            )
