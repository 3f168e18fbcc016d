"""A linear softmax classifier over averaged embeddings of hashed character n-grams (Joulin et al., 2017)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np

from shelfrank.llm.kernels.texts import mix64

_MAX_NGRAM_LENGTH = 4
_CHUNK_CHARS = 50_000
_MINIBATCH_SIZE = 16


@dataclass(frozen=True)
class Classifier:
    """A subword classifier. ``embeddings`` has one row per hash bucket and ``weights`` one column per language.

    Logits are multiplied by ``sharpness * n / (n + half_evidence)`` for a text of ``n`` characters,
    because an average over few n-grams is noisy. Buckets unseen in training keep zero embeddings, so a
    text in an unknown script gets near-uniform probabilities.
    """

    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    half_evidence: float = 0.0

    def logits(self, texts: Sequence[str]) -> np.ndarray:
        """Return one row of logits per text, computed from the mean embedding of all its n-grams."""
        means = np.zeros((len(texts), self.embeddings.shape[1]))
        for mean, text in zip(means, texts):
            ngram_count = 0
            for buckets in _ngram_buckets(text, len(self.embeddings)):
                mean += np.ones(len(buckets), np.float32) @ self.embeddings.take(
                    buckets, axis=0
                )
                ngram_count += len(buckets)
            mean /= max(ngram_count, 1)
        return means @ self.weights

    def probabilities(
        self, texts: Sequence[str], logits: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the calibrated probability of each language for each text."""
        lengths = np.maximum(np.fromiter(map(len, texts), float), 1)
        scale = self.sharpness * lengths / (lengths + self.half_evidence)
        return _softmax(
            (self.logits(texts) if logits is None else logits) * scale[:, None]
        )


def train(
    texts: Sequence[str],
    labels: np.ndarray,
    shape: tuple[int, int, int],
    epochs: int,
    learning_rate: float,
    seed: int,
) -> Classifier:
    """Train with minibatch SGD, resampling excerpts every epoch. ``shape`` is (buckets, dimensions, languages)."""
    n_buckets, embedding_dim, n_languages = shape
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((n_buckets, embedding_dim), np.float32)
    weights = rng.normal(size=(embedding_dim, n_languages)).astype(np.float32)
    order = np.concatenate([rng.permutation(len(texts)) for _ in range(epochs)])
    for offset in range(0, len(order), _MINIBATCH_SIZE):
        batch, step_size = order[offset : offset + _MINIBATCH_SIZE], learning_rate * (
            1 - offset / len(order)
        )
        ngrams = [
            np.concatenate(
                list(_ngram_buckets(sample_excerpt(texts[i], rng), n_buckets))
            )
            for i in batch
        ]
        ngram_counts = np.fromiter(map(len, ngrams), int)
        bucket_ids, columns = np.unique(np.concatenate(ngrams), return_inverse=True)
        flat_idx = (
            np.repeat(np.arange(len(batch)), ngram_counts) * len(bucket_ids) + columns
        )
        frequencies = (
            np.bincount(flat_idx, minlength=len(batch) * len(bucket_ids)).reshape(
                len(batch), -1
            )
            / ngram_counts[:, None]
        )

        hidden = frequencies @ embeddings[bucket_ids]
        grad_logits = _softmax(hidden @ weights)
        grad_logits[np.arange(len(batch)), labels[batch]] -= 1
        embeddings[bucket_ids] -= step_size * frequencies.T @ (grad_logits @ weights.T)
        weights -= step_size * hidden.T @ grad_logits
    return Classifier(embeddings, weights)


def calibrate(
    model: Classifier, texts: Sequence[str], labels: np.ndarray
) -> Classifier:
    """Return the model with the logit scaling that minimises cross-entropy on held-out texts, by grid search.

    Targets are smoothed as in Platt (1999) to avoid overconfidence when the sample has no misclassifications.
    """
    logits = model.logits(texts)
    smoothing = 1 / (len(texts) + 2)
    targets = (1 - smoothing) * np.eye(logits.shape[1])[
        labels
    ] + smoothing / logits.shape[1]

    def cross_entropy(candidate: Classifier) -> float:
        return -np.sum(
            targets * np.log(candidate.probabilities(texts, logits) + 1e-300)
        )

    param_grid = product(np.geomspace(0.125, 16, 29), (0, 5, 10, 20, 40, 80))
    return min(
        (Classifier(model.embeddings, model.weights, *params) for params in param_grid),
        key=cross_entropy,
    )


def find_confidence_threshold(
    model: Classifier, texts: Sequence[str], labels: np.ndarray, max_error: float
) -> float:
    """Return the lowest score threshold that keeps the error rate of accepted held-out texts within ``max_error``.

    Observed errors are too rare to set it reliably, so the expected error rate implied by the scores is bounded too.
    """
    probs = model.probabilities(texts)
    score_order = np.argsort(-probs.max(axis=1), kind="stable")
    scores = probs.max(axis=1)[score_order]
    misclassified = (probs.argmax(axis=1) != labels)[score_order]
    if misclassified.mean() <= max_error:
        return 0.0
    cum_errors = np.maximum(np.cumsum(misclassified), np.cumsum(1 - scores))
    return float(
        scores[cum_errors <= max_error * np.arange(1, len(texts) + 1)].min(initial=1)
    )


def sample_excerpt(text: str, rng: np.random.Generator) -> str:
    """Sample a contiguous span of words whose length is log-uniform between one word and the whole text."""
    words = text.split()
    length = int((len(words) + 1) ** rng.random())
    start = rng.integers(max(len(words) - length, 0) + 1)
    return f" {' '.join(words[start : start + length])} "


def _ngram_buckets(text: str, n_buckets: int) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all n-grams of two to four characters, in chunks to bound memory use."""
    for start in range(0, len(text), _CHUNK_CHARS):
        chunk = text[start : start + _CHUNK_CHARS + _MAX_NGRAM_LENGTH - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        ngram_hashes = [mix64(code_points)]
        for offset in range(1, _MAX_NGRAM_LENGTH):
            ngram_hashes.append(
                (ngram_hashes[-1][:-1] + code_points[offset:])
                * np.uint64(0x9E3779B97F4A7C15)
            )
        high_bits = (
            np.concatenate([hashes[:_CHUNK_CHARS] for hashes in ngram_hashes[1:]]) >> 32
        )
        yield ((high_bits * n_buckets) >> 32).view(np.int64)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
