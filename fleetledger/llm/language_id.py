"""Language identification by nearest-centroid classification, with several centroids per language.

Each text is represented by the normalised TF-IDF vector of its hashed letter n-grams. Spherical
k-means fits a few centroids per language, so different scripts or registers need not share one. A
text is assigned the language of the centroid with the highest cosine similarity, and is rejected
if that similarity is too low.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.batches import (
    add_computed_columns,
    chunk_slices,
    to_code_points,
    lengths_to_offsets,
    segment_sums,
)
from fleetledger.llm.documents import sanitize_text
from fleetledger.llm.examples import SampleSize, sample_per_label, limit_bytes_per_label

UNDETERMINED = "und"
DEFAULT_SAMPLE = SampleSize(rows=2_000, text_bytes=1 << 23)

_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_BYTES = 1 << 18
_KMEANS_ITERATIONS = 8


@dataclass(frozen=True)
class LanguageIdentifier:
    """A nearest-centroid language classifier.

    ``centroids`` holds one centroid per column, and ``languages`` holds their labels.
    ``typical_cosine`` and ``typical_features`` are the medians, over the language's examples, of
    the cosine similarity to the nearest centroid and of the number of distinct n-grams.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    typical_cosine: np.ndarray
    typical_features: np.ndarray

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        centroids_per_language: int = 4,
        sample: SampleSize = DEFAULT_SAMPLE,
        max_languages: int = 256,
    ) -> "LanguageIdentifier":
        """Train on ``text`` and ``lang``, skipping rows with a null language or no letters.

        Document frequencies are counted over all remaining rows. Each language is clustered in its
        own task on distinct texts, within the limits of ``sample``. The model takes 256 KiB per
        centroid. Raises ``ValueError`` if there are more than ``max_languages`` languages.
        """
        labelled = docs.select(F.col("lang").cast("string"), sanitize_text()).toDF(
            "label", "text"
        )
        labelled = labelled.where(
            F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}")
        )
        idf = _inverse_document_frequencies(labelled)
        examples = sample_per_label(labelled, "text", sample.rows, max_languages)
        clusters = (
            limit_bytes_per_label(examples, "text", sample.text_bytes)
            .groupBy("label")
            .applyInArrow(
                lambda group: _fit_spherical_kmeans(group, idf, centroids_per_language),
                "label string, centroid binary, cosine double, features double",
            )
        )
        centroid_rows = sorted(clusters.collect())
        centroids = np.frombuffer(
            b"".join(row.centroid for row in centroid_rows), np.float32
        )
        return cls(
            idf,
            centroids.reshape(-1, _NUM_FEATURES).T.copy(),
            np.array([row.label for row in centroid_rows], object),
            np.array([row.cosine for row in centroid_rows]),
            np.array([row.features for row in centroid_rows]),
        )

    def identify(self, docs: DataFrame, tolerance: float = 0.35) -> DataFrame:
        """Add ``lang_pred``, its cosine similarity as ``score``, and a ``rejected`` flag.

        A text is rejected if its score is at most ``tolerance`` times the expected score for that
        language and text length. Rejected texts still get the nearest language, with ties broken
        by language name. A text that is null or has no letters is labelled ``und``, scores 0 and is
        rejected, as is every text if the model has no centroids.
        """
        return add_computed_columns(
            docs,
            sanitize_text(),
            "lang_pred string, score double, rejected boolean",
            lambda texts: self._identify(texts, tolerance),
            _CHUNK_BYTES,
        )

    def drop_rejected(self, docs: DataFrame, tolerance: float = 0.35) -> DataFrame:
        """Filter out the documents that :meth:`identify` rejects, preserving the input schema."""
        wrapped = docs.select("text", F.struct("*").alias("document"))
        return (
            self.identify(wrapped, tolerance).where("NOT rejected").select("document.*")
        )

    def _identify(self, texts: pa.Array, tolerance: float) -> tuple:
        if not len(self.languages):
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                np.full(len(texts), True),
            )
        vectors = _count_ngrams(texts).tf_idf(self.idf)
        similarities = vectors.times(self.centroids)
        nearest = similarities.argmax(axis=1)
        scores = similarities.max(axis=1).clip(0, 1)
        # A short text matches only part of its centroid, so similarity scales with sqrt(coverage).
        coverage = np.minimum(vectors.sizes / self.typical_features[nearest], 1)
        expected_scores = self.typical_cosine[nearest] * np.sqrt(coverage)
        languages = np.where(vectors.sizes > 0, self.languages[nearest], UNDETERMINED)
        return languages, scores, scores <= tolerance * expected_scores


class _Vectors(NamedTuple):
    """Sparse vectors in a CSR-like layout: feature indices, values and entry counts per vector."""

    features: np.ndarray
    values: np.ndarray
    sizes: np.ndarray

    def tf_idf(self, idf: np.ndarray) -> "_Vectors":
        weights = (1 + np.log(self.values, dtype=np.float32)) * idf[self.features]
        norms = np.sqrt(
            segment_sums(weights**2, lengths_to_offsets(self.sizes)), dtype=np.float32
        )
        return self._replace(values=weights / np.repeat(norms, self.sizes))

    def times(self, matrix: np.ndarray) -> np.ndarray:
        products = np.empty((len(self.sizes), matrix.shape[1]))
        for row, (start, stop) in enumerate(
            pairwise(lengths_to_offsets(self.sizes).tolist())
        ):
            products[row] = self.values[start:stop] @ matrix.take(
                self.features[start:stop], axis=0
            )
        return products


def _count_ngrams(texts: pa.Array) -> _Vectors:
    """Count the hashed letter unigrams, bigrams and trigrams of each space-padded word."""
    code_points, text_ids = to_code_points(pc.utf8_lower(texts).to_pylist())
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    translation_table = np.full(unique_code_points[-1] + 1, ord(" "), np.uint32)
    letters = [
        code_point
        for code_point in unique_code_points.tolist()
        if chr(code_point).isalpha()
    ]
    translation_table[letters] = letters
    code_points = translation_table.take(code_points)
    text_ids = text_ids << _FEATURE_BITS
    is_letter = code_points != ord(" ")
    keys = []
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for n, in_word in enumerate(
        (is_letter, is_letter[:-1] | is_letter[1:], is_letter[1:-1])
    ):
        hashes = ((hashes ^ (hashes >> 15))[:-1] + code_points[n:]) * _HASH_MULTIPLIER
        keys.append((text_ids[n:] | hashes >> (32 - _FEATURE_BITS))[in_word])
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    sizes = np.bincount(keys >> _FEATURE_BITS, minlength=len(texts))
    return _Vectors(keys & (_NUM_FEATURES - 1), counts, sizes)


def _inverse_document_frequencies(labelled: DataFrame) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra slot after the last feature holds the total document count.
        doc_freqs = np.zeros(_NUM_FEATURES + 1, np.int64)
        for batch in batches:
            doc_freqs[_NUM_FEATURES] += len(batch)
            for chunk in chunk_slices(batch["text"], _CHUNK_BYTES):
                features = _count_ngrams(batch["text"][chunk]).features
                doc_freqs += np.bincount(features, minlength=len(doc_freqs))
        nonzero_indices = np.flatnonzero(doc_freqs)
        yield pa.record_batch(
            {"feature": nonzero_indices, "documents": doc_freqs[nonzero_indices]}
        )

    partial_counts = labelled.select("text").mapInArrow(
        count_doc_freqs, "feature long, documents long"
    )
    total_counts = (
        partial_counts.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_freqs = np.zeros(_NUM_FEATURES + 1)
    doc_freqs[total_counts["feature"].to_numpy()] = total_counts["documents"].to_numpy()
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _fit_spherical_kmeans(examples: pa.Table, idf: np.ndarray, k: int) -> pa.Table:
    """Fit spherical k-means on one language's examples, starting from random cluster assignments."""
    texts = examples.sort_by("text")["text"].combine_chunks()
    chunk_vectors = [
        _count_ngrams(texts[chunk]).tf_idf(idf)
        for chunk in chunk_slices(texts, _CHUNK_BYTES)
    ]
    vectors = _Vectors(*map(np.concatenate, zip(*chunk_vectors)))
    assignments = np.random.default_rng(0).permutation(len(texts)) % k
    for _ in range(_KMEANS_ITERATIONS):
        clusters, assignments = np.unique(assignments, return_inverse=True)
        flat_indices = vectors.features * len(clusters) + np.repeat(
            assignments, vectors.sizes
        )
        sums = np.bincount(
            flat_indices, vectors.values, _NUM_FEATURES * len(clusters)
        ).reshape(_NUM_FEATURES, -1)
        centroids = (sums / np.maximum(np.linalg.norm(sums, axis=0), 1e-9)).astype(
            np.float32
        )
        similarities = vectors.times(centroids)
        assignments = similarities.argmax(axis=1)
    language_stats = {
        "label": examples["label"][0].as_py(),
        "cosine": np.median(similarities.max(axis=1)),
        "features": max(np.median(vectors.sizes), 1.0),
    }
    return pa.Table.from_pylist(
        [{**language_stats, "centroid": centroid.tobytes()} for centroid in centroids.T]
    )
