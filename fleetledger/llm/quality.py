"""A fastText-style quality classifier (Joulin, Grave, Bojanowski and Mikolov, 2017).

Each word contributes three learned vectors: its word embedding, the embedding of its bigram with
the previous word, and the mean of its character n-gram embeddings. All share one hashed embedding
table. A text is the average of its vectors, which a softmax layer maps to the probability of good
quality. Case and punctuation are preserved because they are strong quality signals.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.batches import (
    Words,
    add_computed_columns,
    to_code_points,
    segment_sums,
    splitmix64,
)
from fleetledger.llm.documents import sanitize_text
from fleetledger.llm.examples import SampleSize, sample_per_label, limit_bytes_per_label

DEFAULT_SAMPLE = SampleSize(rows=2_500, text_bytes=1 << 23)

_LABELS = (0, 1)
_BUCKET_BITS = 18
_MAX_NGRAM_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_VECTORS_PER_WORD = 3


class TrainingConfig(NamedTuple):
    """Hyperparameters for stochastic gradient descent. The learning rate decays linearly to zero."""

    dimensions: int = 16
    epochs: int = 5
    learning_rate: float = 0.3
    seed: int = 0


DEFAULT_TRAINING_CONFIG = TrainingConfig()


@dataclass(frozen=True)
class QualityClassifier:
    """A binary text classifier made of hashed embeddings and a softmax layer."""

    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def train(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        sample: SampleSize = DEFAULT_SAMPLE,
        config: TrainingConfig = DEFAULT_TRAINING_CONFIG,
    ) -> "QualityClassifier":
        """Train on the documents that have a ``quality`` of 0 or 1 in ``labels_df``.

        A single task fits the model on at most ``sample`` per label, and the biases are then
        corrected to the true class priors. Null ids and other labels are skipped, examples are
        deduplicated, and a text with both labels is an example of each. With no training
        examples, every text scores 0.5.
        """
        labelled_df = (
            labels_df.where(F.col("quality").isin(*_LABELS))
            .select("doc_id", F.col("quality").cast("int").alias("label"))
            .join(docs_df.select("doc_id"), "doc_id", "semi")
        )
        counts_by_label = dict(labelled_df.groupBy("label").count().collect())
        class_counts = np.array([counts_by_label.get(label, 0) for label in _LABELS])
        examples_df = sample_training_examples(docs_df, labelled_df, sample)

        def fit(examples: pa.Table) -> pa.Table:
            model = _fit(
                examples.sort_by("label").sort_by("text"), class_counts, config
            )
            return pa.table(
                {name: [param.tobytes()] for name, param in vars(model).items()}
            )

        schema = "embeddings binary, weights binary, biases binary"
        model_rows = examples_df.groupBy().applyInArrow(fit, schema).collect()
        if not model_rows:
            return cls._untrained(config)
        embeddings, weights, biases = (
            np.frombuffer(buffer, np.float32) for buffer in model_rows[0]
        )
        return cls(
            embeddings.reshape(-1, config.dimensions), weights.reshape(-1, 2), biases
        )

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1, and ``predicted``, which is 1 if ``score >= 0.5``.

        Null texts and texts without words are scored using only the biases.
        """
        # Averaging commutes with the output layer, so tasks only need two logits per bucket.
        logits = (self.embeddings @ self.weights).T.copy()
        biases = self.biases

        def classify(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            features = _Features.of(texts)
            scores = _softmax(
                np.column_stack(
                    [features.average(class_logits) for class_logits in logits]
                )
                + biases
            )
            return scores[:, 1], (scores[:, 1] >= 0.5).astype(np.int32)

        return add_computed_columns(
            docs_df, sanitize_text(), "score double, predicted int", classify
        )

    @classmethod
    def _untrained(cls, config: TrainingConfig) -> "QualityClassifier":
        rng = np.random.default_rng(config.seed)
        weights = rng.normal(
            0, config.dimensions**-0.5, (config.dimensions, len(_LABELS))
        )
        embeddings = np.zeros((1 << _BUCKET_BITS, config.dimensions), np.float32)
        return cls(
            embeddings, weights.astype(np.float32), np.zeros(len(_LABELS), np.float32)
        )


def sample_training_examples(
    docs_df: DataFrame, labelled_df: DataFrame, sample: SampleSize
) -> DataFrame:
    """Sample distinct texts for each ``label`` in ``labelled_df``, up to the ``sample`` limits."""
    # Sample at most ``sample.rows`` ids per label and broadcast them to avoid shuffling the corpus.
    sampled_ids_df = F.broadcast(
        sample_per_label(labelled_df, "doc_id", sample.rows, len(_LABELS))
    )
    joined_df = docs_df.select("doc_id", sanitize_text().alias("text")).join(
        sampled_ids_df, "doc_id"
    )
    texts_df = joined_df.select("label", "text")
    # Ids are not unique, so one may match many texts. Counting the matches reads only the ids.
    if texts_df.groupBy("label").count().where(F.col("count") > sample.rows).isEmpty():
        capped_df = texts_df.distinct()
    else:
        capped_df = sample_per_label(texts_df, "text", sample.rows, len(_LABELS))
    return limit_bytes_per_label(capped_df, "text", sample.text_bytes)


class _Features(NamedTuple):
    """Hash buckets for a batch of texts: distinct words, their character n-grams and word bigrams."""

    words: Words
    word_buckets: np.ndarray
    pair_buckets: np.ndarray
    ngram_buckets: np.ndarray
    ngram_words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Features":
        words = Words.split(texts)
        word_hashes = words.hashes()
        token_hashes = word_hashes[words.codes]
        prev_hashes = np.roll(token_hashes, 1)
        prev_hashes[words.offsets[:-1][words.lengths() > 0]] = 0
        # Hashing the difference maps every repeated-word bigram to the same bucket, so
        # repetition is learned as one feature instead of separately for each word.
        bigram_hashes = splitmix64(token_hashes - prev_hashes)
        code_points, word_indices = to_code_points(words.distinct())
        ngram_hashes = code_points * _HASH_MULTIPLIER
        ngram_buckets = []
        ngram_words = []
        for n in range(1, _MAX_NGRAM_LENGTH):
            ngram_hashes = (
                (ngram_hashes ^ (ngram_hashes >> 15))[:-1] + code_points[n:]
            ) * _HASH_MULTIPLIER
            in_word = word_indices[:-n] == word_indices[n:]
            ngram_buckets.append(ngram_hashes[in_word] >> (32 - _BUCKET_BITS))
            ngram_words.append(word_indices[n:][in_word])
        buckets = (
            (hashes >> (64 - _BUCKET_BITS)).astype(np.uint32)
            for hashes in (word_hashes, bigram_hashes)
        )
        return cls(
            words, *buckets, np.concatenate(ngram_buckets), np.concatenate(ngram_words)
        )

    def average(self, bucket_values: np.ndarray) -> np.ndarray:
        """Average the per-bucket values over the features of each text."""
        ngram_sums = np.bincount(self.ngram_words, bucket_values[self.ngram_buckets])
        word_values = bucket_values[self.word_buckets] + ngram_sums / np.bincount(
            self.ngram_words
        )
        sums = segment_sums(
            word_values[self.words.codes] + bucket_values[self.pair_buckets],
            self.words.offsets,
        )
        return sums / np.maximum(_VECTORS_PER_WORD * self.words.lengths(), 1)

    def shares(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct buckets of a single text and the weight of each in its average."""
        word_counts = np.bincount(self.words.codes)
        ngram_weights = (word_counts / np.bincount(self.ngram_words))[self.ngram_words]
        weights = np.concatenate(
            [word_counts, np.ones(len(self.pair_buckets)), ngram_weights]
        )
        all_buckets = np.concatenate(
            [self.word_buckets, self.pair_buckets, self.ngram_buckets]
        )
        buckets, inverse = np.unique(all_buckets, return_inverse=True)
        return buckets, (np.bincount(inverse, weights) / max(weights.sum(), 1)).astype(
            np.float32
        )


def _fit(
    examples: pa.Table, class_counts: np.ndarray, config: TrainingConfig
) -> QualityClassifier:
    texts = examples["text"].combine_chunks()
    labels = examples["label"].to_numpy()
    inputs = [_Features.of(texts.slice(row, 1)).shares() for row in range(len(texts))]
    model = QualityClassifier._untrained(config)
    rng = np.random.default_rng(config.seed)
    embeddings = model.embeddings
    weights = model.weights
    biases = model.biases
    shuffled_rows = np.concatenate(
        [rng.permutation(len(inputs)) for _ in range(config.epochs)]
    )
    for step, row in enumerate(shuffled_rows):
        learning_rate = config.learning_rate * (1 - step / len(shuffled_rows))
        buckets, bucket_weights = inputs[row]
        vectors = embeddings.take(buckets, axis=0)
        hidden = bucket_weights @ vectors
        error = _softmax(hidden @ weights + biases)
        error[labels[row]] -= 1
        # Normalize so that the update to a text's vector is independent of its number of buckets.
        step_sizes = bucket_weights * (
            learning_rate / max(bucket_weights @ bucket_weights, 1e-9)
        )
        embeddings[buckets] = vectors - np.outer(step_sizes, weights @ error)
        weights -= learning_rate / config.dimensions * np.outer(hidden, error)
        biases -= learning_rate / config.dimensions * error
    biases += np.log(
        (class_counts + 1) / (np.bincount(labels, minlength=len(_LABELS)) + 1)
    )
    return model


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
