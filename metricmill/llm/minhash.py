"""Shingle sets and their one-permutation MinHash sketches.

A single hash function assigns shingles to bins, and each bin keeps its minimum hash (Li, Owen and
Zhang, 2012). An empty bin copies the first non-empty bin in its own random probe sequence,
following the optimal densification scheme of Shrivastava (2017).
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column

from metricmill.llm.batches import chunked_udf, hash_rows
from metricmill.llm.words import WHITE_SPACE, split_words

_SKETCH_TYPE = pa.struct(
    {
        "n_shingles": pa.int64(),
        "set_digest": pa.binary(),
        "buckets": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity threshold and LSH parameters for near-duplicate detection.

    With the default bands, the probability that a pair shares no bucket is about 5 in a million
    at exactly 75% similarity, and about 5 in 100 million at 80%.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 32
    band_rows: int = 4

    def holds[Count](
        self, intersection_size: Count, left_size: Count, right_size: Count
    ) -> Count:
        """Return whether two shingle sets meet the Jaccard threshold. Works elementwise."""
        return (
            intersection_size * (100 + self.min_percent)
            >= (left_size + right_size) * self.min_percent
        )


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes. A short text is one shingle."""
    words = split_words(texts, WHITE_SPACE)
    encoded = words.values.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    word_hashes = word_hashes[encoded.indices.to_numpy()]
    shingle_hashes = hash_rows(
        sliding_window_view(np.pad(word_hashes, (0, shingle_words)), shingle_words)
    )

    def get_shingle_set(start: int, end: int) -> np.ndarray:
        if end - start < shingle_words:
            return (
                hash_rows(word_hashes[None, start:end])
                if end > start
                else shingle_hashes[:0]
            )
        sorted_hashes = np.sort(shingle_hashes[start : end - shingle_words + 1])
        return sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]

    return [
        get_shingle_set(start, end) for start, end in pairwise(words.bounds.tolist())
    ]


def make_minhasher(num_bins: int) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that computes ``num_bins`` MinHash values for a sorted, non-empty set."""
    bin_starts = np.arange(num_bins, dtype=np.uint64) * np.uint64(
        (2**64 - 1) // num_bins
    )
    # Row i holds each bin's position in the probe sequence of bin i.
    probe_ranks = (
        hash_rows(np.stack(np.indices((num_bins, num_bins)), -1))
        .argsort(1)
        .astype(np.int16)
    )

    def compute_signature(shingles: np.ndarray) -> np.ndarray:
        min_indices = np.searchsorted(shingles, bin_starts)
        is_filled = min_indices < np.append(min_indices[1:], len(shingles))
        if not is_filled.all():
            min_indices[~is_filled] = min_indices[is_filled][
                probe_ranks[~is_filled][:, is_filled].argmin(axis=1)
            ]
        return shingles[min_indices]

    return compute_signature


def compute_sketch(text: Column, config: SimilarityConfig) -> Column:
    """Compute a text's ``n_shingles``, 128-bit ``set_digest`` and LSH ``buckets``, one per band."""

    def sketch_batch(texts: pa.Array) -> list[tuple]:
        sets = shingle_sets(texts, config.shingle_words)
        minhasher = make_minhasher(config.bands * config.band_rows)
        bands = np.zeros((len(sets), config.bands, 1 + config.band_rows), np.uint64)
        bands[:, :, 0] = np.arange(config.bands)
        for doc_bands, shingles in zip(bands, sets, strict=True):
            if len(shingles):
                doc_bands[:, 1:] = minhasher(shingles).reshape(config.bands, -1)
        return [
            (
                (len(shingles), xxhash.xxh3_128_digest(shingles), buckets)
                if len(shingles)
                else (0, None, None)
            )
            for shingles, buckets in zip(
                sets, hash_rows(bands).view(np.int64), strict=True
            )
        ]

    return chunked_udf(sketch_batch, _SKETCH_TYPE)(text)


def compute_shingles(text: Column, config: SimilarityConfig) -> Column:
    """Compute a text's full shingle set as an array of hashes."""

    def shingle_batch(texts: pa.Array) -> list[np.ndarray]:
        return [
            shingles.view(np.int64)
            for shingles in shingle_sets(texts, config.shingle_words)
        ]

    return chunked_udf(shingle_batch, pa.list_(pa.int64()))(text)
