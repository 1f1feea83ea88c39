"""A document quality classifier from hashed word and character n-gram embeddings.

Every word and every run of three or four characters has a learned vector,
found by hash.  So has the event that a word returns within three words, which
no single n-gram shows.  A document is the mean of its vectors, and a softmax layer
turns that into class probabilities.  Training is stochastic gradient descent
in numpy over a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickflow.llm.textblock import TextBlock, sequence_hashes, text_blocks, with_text_columns

BUCKETS = 2**16
CHARACTER_RUNS = (3, 4)
#: A word that returns within so many words counts as an n-gram of its own.
RETURN_WORDS = 3


@dataclass
class QualityModel:
    """The difference that one occurrence of each n-gram makes to the logit, and the bias."""

    weights: np.ndarray
    bias: float


def _buckets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The text index and the bucket of every word and character n-gram."""
    block = TextBlock(texts)
    words = block.word_hashes()
    text, bucket = [block.word_text], [words % BUCKETS]
    for back in range(1, RETURN_WORDS + 1):
        pairs = block.windows(back + 1)
        returned = pairs[words[pairs] == words[pairs + back]]
        text.append(block.word_text[returned])
        bucket.append(np.full(len(returned), back, np.uint64))
    codes = block.codes.astype(np.uint64)
    place_text = np.repeat(np.arange(block.n), block.lengths + 1)
    for run in CHARACTER_RUNS:
        starts = np.flatnonzero(place_text[:max(len(codes) - run, 0)] == place_text[run:])  # the last one is a separator
        text.append(place_text[starts])
        bucket.append(sequence_hashes(codes, starts, run) % BUCKETS)
    return np.concatenate(text), np.concatenate(bucket).astype(np.int64)


def _training_rows(sample: DataFrame) -> pa.Table:
    """Per document its label, its distinct buckets and each bucket's share of the n-grams."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            text, bucket = _buckets(texts)
            keys, times = np.unique(text * BUCKETS + bucket, return_counts=True)
            text, bucket = keys // BUCKETS, keys % BUCKETS
            total = np.bincount(text, times, len(texts))
            offsets = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
            shares = (times / total[text]).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.ListArray.from_arrays(offsets, bucket.astype(np.int32)),
                 pa.ListArray.from_arrays(offsets, shares)], ["label", "buckets", "shares"])

    return sample.select("text", "label").mapInArrow(
        rows, "label double, buckets array<int>, shares array<float>").toArrow()


def train_quality(sample: DataFrame, dimensions: int = 8, epochs: int = 5, rate: float = 0.05,
                  seed: int = 7) -> QualityModel:
    """Fit ``label`` (0 or 1) of the sample's texts; the sample passes through the driver.

    An empty sample gives a model that scores every text 0.5.
    """
    rows = _training_rows(sample)
    labels = rows["label"].to_numpy().astype(int)
    buckets, shares = rows["buckets"].combine_chunks(), rows["shares"].combine_chunks()
    ends = np.cumsum(np.concatenate(([0], buckets.value_lengths().to_numpy(zero_copy_only=False)))).astype(np.int64)
    buckets, shares = buckets.flatten().to_numpy(), shares.flatten().to_numpy()
    # Rows arrive in any order; sorting them by content makes training repeatable.
    keys = sorted(range(len(labels)), key=lambda i: (labels[i], ends[i + 1] - ends[i], buckets[ends[i]:ends[i + 1]].tobytes()))
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (BUCKETS, dimensions)).astype(np.float32) / dimensions
    output, bias = np.zeros((dimensions, 2), np.float32), np.zeros(2, np.float32)
    # Rare n-grams get small gradients; dividing by their running size (AdaGrad) lets them learn as fast.
    sizes = [np.full_like(weights, 1e-8) for weights in (vectors, output, bias)]
    for i in (i for _ in range(epochs) for i in random.permutation(np.array(keys, np.int64))):
        held, share = buckets[ends[i]:ends[i + 1]], shares[ends[i]:ends[i + 1], None]
        mean = (vectors[held] * share).sum(axis=0)
        logits = mean @ output + bias
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[labels[i]] -= 1
        gradients = share * (output @ error), np.outer(mean, error), error
        for weights, size, gradient, at in zip((vectors, output, bias), sizes, gradients, (held, slice(None), slice(None))):
            size[at] += gradient**2
            weights[at] -= rate * gradient / np.sqrt(size[at])
    return QualityModel(vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0]))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``, the probability of label 1, for every whole text.

    A NULL or empty text has no n-gram and gets the score of the bias alone.
    An input column named ``score`` is replaced.
    """

    def score(texts: list[str | None]) -> list:
        text, bucket = _buckets(texts)
        total = np.bincount(text, minlength=len(texts))
        logit = np.bincount(text, model.weights[bucket], len(texts)) / np.maximum(total, 1) + model.bias
        return [1 / (1 + np.exp(-np.clip(logit, -500, 500)))]

    return with_text_columns(docs, "score double", score)
