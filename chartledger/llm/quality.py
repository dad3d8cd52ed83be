"""A fastText-style text quality classifier using averaged, hashed subword embeddings.

A document is represented by the mean of the learned embeddings of its words, word bigrams and per-word character
n-grams. A softmax layer maps that mean to class probabilities (Joulin et al., "Bag of Tricks for Efficient Text
Classification", 2017). Case and punctuation are preserved because they are strong signals of low-quality text.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartledger.llm.batches import (
    GOLDEN_RATIO_64,
    WordBatch,
    with_computed_columns,
    lengths_to_offsets,
    texts_to_bytes,
    code_points,
    offsets_to_parent_indices,
    release_memory,
    text_or_empty,
)
from chartledger.llm.sampling import bounded_sample

BUCKET_BITS = 20
NGRAM_LENGTHS = (2, 3, 4)
# Every text has one end-of-text feature, which gives empty texts an embedding and distinguishes short from long texts.
_END_BUCKET = 0
# A word that repeats the previous word maps only to this bucket, so repetition is detected even for unseen words.
_REPEATED_WORD_BUCKET = 1
# The softmax layer needs a much lower learning rate, or its weights collapse while the embeddings are still noisy.
_OUTPUT_LEARNING_RATE_SCALE = 0.001


class _Features(NamedTuple):
    words: WordBatch
    subwords: np.ndarray
    """Hash buckets of the distinct words and their character n-grams."""
    subword_owners: np.ndarray
    """Vocabulary index of the word that each entry in ``subwords`` belongs to."""
    pairs: np.ndarray
    """Bigram bucket of each word occurrence, paired with the previous word or the start-of-text marker."""


@dataclass(frozen=True)
class QualityModel:
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(
        self, documents: DataFrame, text_col: str = "text", into: str = "score"
    ) -> DataFrame:
        """Add or replace column ``into`` with the probability that the full text is high quality, without a shuffle.

        Every row gets a score that depends only on its text. Null, empty and blank texts all get the same score.
        """
        # A two-class softmax depends only on the logit difference, so one margin per bucket is enough.
        margins = self.embeddings @ (self.output[:, 1] - self.output[:, 0]) + (
            self.bias[1] - self.bias[0]
        )
        margins_bc = documents.sparkSession.sparkContext.broadcast(margins)

        def score_batch(texts: pa.Array) -> list[pa.Array]:
            words, subwords, word_indices, bigrams = _extract_features(texts)
            margin = margins_bc.value
            text_indices = offsets_to_parent_indices(words.bounds)
            not_repeated = bigrams != _REPEATED_WORD_BUCKET
            word_margins = (
                np.bincount(word_indices, margin[subwords])[words.codes] * not_repeated
                + margin[bigrams]
            )
            total = (
                np.bincount(text_indices, word_margins, len(texts))
                + margin[_END_BUCKET]
            )
            count = (
                np.bincount(
                    text_indices,
                    np.bincount(word_indices)[words.codes] * not_repeated + 1,
                    len(texts),
                )
                + 1
            )
            return [pa.array(0.5 + 0.5 * np.tanh(total / count / 2), pa.float64())]

        return with_computed_columns(
            documents, text_or_empty(text_col), score_batch, f"`{into}` DOUBLE"
        )


def train_quality_model(
    examples: DataFrame,
    max_examples: int = 5_000,
    max_bytes: int = 32 << 20,
    dimensions: int = 8,
    steps: int = 25_000,
    learning_rate: float = 2.0,
    seed: int = 0,
) -> QualityModel:
    """Train on ``text`` and ``label`` (1 for high quality, 0 for low quality) using stochastic gradient descent.

    Training uses a seeded sample of at most ``max_examples`` distinct examples whose untruncated texts total at most
    ``max_bytes``, and does not depend on row order. Rows with a null or any other label are ignored. With no examples,
    the model always predicts 0.5.
    """
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 << BUCKET_BITS, dimensions), np.float32)
    output = rng.normal(0, dimensions**-0.5, (dimensions, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    sample = _sample_bags(examples, max_examples, max_bytes, seed)
    steps = min(steps, 40 * len(sample))
    for step, index in enumerate(rng.permutation(steps) % max(len(sample), 1)):
        label, buckets, counts = sample[index]
        weights = (counts / counts.sum()).astype(np.float32)
        rate = learning_rate * (1 - step / steps)
        vectors = embeddings.take(buckets, axis=0)
        hidden = weights @ vectors
        logits = hidden @ output + bias
        error = np.exp(logits - np.logaddexp(*logits))
        error[label] -= 1
        # Normalise the step so that the update to a document's mean embedding is independent of its feature count.
        vectors -= np.outer(weights, output @ error * (rate / (weights @ weights)))
        embeddings[buckets] = vectors
        output -= np.outer(
            hidden, error * (_OUTPUT_LEARNING_RATE_SCALE * rate / (1 + hidden @ hidden))
        )
        bias -= _OUTPUT_LEARNING_RATE_SCALE * rate * error
    sample.clear()
    release_memory()
    return QualityModel(embeddings, output, bias)


def _sample_bags(
    examples: DataFrame, max_examples: int, max_bytes: int, seed: int
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Sample examples and return the label, distinct feature buckets and bucket counts of each."""
    df = examples.select(
        text_or_empty("text").alias("text"), F.col("label").cast("int")
    ).filter("label IN (0, 1)")
    sample = (
        bounded_sample(df, "text", max_examples, max_bytes, seed)
        .toArrow()
        .sort_by("lot")
    )
    texts = sample["text"].combine_chunks()
    return [
        (label, *_count_feature_buckets(texts[i : i + 1]))
        for i, label in enumerate(sample["label"].to_pylist())
    ]


def _count_feature_buckets(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, subwords, word_indices, bigrams = _extract_features(text)
    freqs = np.bincount(
        words.codes[bigrams != _REPEATED_WORD_BUCKET], minlength=len(words.vocabulary)
    )[word_indices]
    buckets, inverse = np.unique(
        np.concatenate([subwords, bigrams, [_END_BUCKET]]), return_inverse=True
    )
    counts = np.bincount(inverse, np.concatenate([freqs, np.ones(len(bigrams) + 1)]))
    return buckets.astype(np.int32), counts.astype(
        np.min_scalar_type(int(counts.max()))
    )


def _extract_features(texts: pa.Array) -> _Features:
    words = WordBatch.of(texts)
    hashes = words.vocabulary_hashes()
    subwords = [_hash_to_bucket(hashes)]
    subword_owners = [np.arange(len(hashes))]

    padded = pc.binary_join_element_wise(
        " ", words.vocabulary.cast(pa.string()), " ", ""
    )
    chars = code_points(texts_to_bytes(padded)[0].tobytes().decode()).astype(np.uint64)
    word_indices = offsets_to_parent_indices(
        lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    )
    ngrams = chars
    for length in range(2, max(NGRAM_LENGTHS) + 1):
        ngrams = ngrams[:-1] * GOLDEN_RATIO_64 + chars[length - 1 :]
        if length in NGRAM_LENGTHS:
            within_word = word_indices[: len(ngrams)] == word_indices[length - 1 :]
            subwords.append(_hash_to_bucket(ngrams[within_word]))
            subword_owners.append(word_indices[: len(ngrams)][within_word])

    current = hashes[words.codes]
    prev = np.roll(current, 1)
    prev[words.bounds[words.bounds < len(current)]] = 1
    bigrams = np.where(
        prev == current,
        _REPEATED_WORD_BUCKET,
        _hash_to_bucket(prev * GOLDEN_RATIO_64 + current),
    )
    return _Features(
        words, np.concatenate(subwords), np.concatenate(subword_owners), bigrams
    )


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes * GOLDEN_RATIO_64 >> np.uint64(64 - BUCKET_BITS)).view(np.int64)
