"""Language identification using a nearest-centroid classifier with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector over the hashed character n-grams of its words. Training
examples are clustered per language with spherical k-means, so each script or register can get its own centroid. A
text is assigned the language of the centroid with the highest cosine similarity, and is rejected if every centroid is
too far away. Text is NFC-normalized, so composed and decomposed accents are equivalent.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.frames import create_local_df
from feedworks.llm.arrays import (
    to_code_points,
    list_array,
    map_characters,
    lengths_to_offsets,
    find_runs,
    struct_array,
)
from feedworks.llm.frames import (
    SLICE_BYTES,
    Batches,
    document_key,
    map_batches,
    make_text_udf,
    iter_text_slices,
    sanitize_text,
    with_struct_fields,
)

UNDETERMINED = "und"
MAX_DISTANCE = 0.8
# Each task holds all centroids in memory as dense vectors, at 0.5 MB per centroid.
MAX_CENTROIDS = 512

_BUCKET_BITS = 17
_BUCKETS = 1 << _BUCKET_BITS
_MAX_NGRAM_LENGTH = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Sample by fraction, with slight oversampling, to avoid sorting all rows of a language in a single task.
_OVERSAMPLING_FACTOR = 1.2
_KMEANS_ITERATIONS = 8
# Clusters whose centroids reach this cosine similarity can be merged with little loss, freeing one for outliers.
_SIMILARITY_THRESHOLD = 0.5
_VECTOR_SCHEMA = "buckets array<int>, weights array<float>"


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: the IDF of each n-gram bucket and a centroid table with columns ``lang, buckets, weights``."""

    idf: np.ndarray
    centroids: pa.Table


def fit(
    labelled_df: DataFrame,
    centroids_per_language: int = 4,
    examples_per_language: int = 1000,
) -> LanguageModel:
    """Fit a model on the ``doc_id, text, lang`` rows with a non-null ``lang``.

    Document frequencies are computed over all labelled rows. Centroids are fitted on at most ``examples_per_language``
    rows per language, sampled by a hash of the id. Texts without letters do not contribute to the centroids, so the
    model may contain no languages.
    """
    sample_key = F.shiftrightunsigned(F.xxhash64(document_key()), 11) / 2**53
    labelled_df = labelled_df.filter("lang is not null").select(
        "lang", sample_key.alias("draw"), sanitize_text().alias("text")
    )
    language_counts = (
        labelled_df.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .take(MAX_CENTROIDS + 1)
    )
    if len(language_counts) * centroids_per_language > MAX_CENTROIDS:
        raise ValueError(f"the languages need more than {MAX_CENTROIDS} centroids")
    idf = _compute_idf(labelled_df)

    spark = labelled_df.sparkSession
    with_counts_df = labelled_df.join(
        F.broadcast(
            create_local_df(spark, language_counts, "lang string, size bigint")
        ),
        "lang",
    )
    sampled_df = with_counts_df.filter(
        F.col("draw") * F.col("size") <= _OVERSAMPLING_FACTOR * examples_per_language
    )
    vectorize_udf = make_text_udf(
        spark, partial(_build_vector_array, idf=idf), _VECTOR_SCHEMA
    )
    examples_df = sampled_df.groupBy("lang", "draw").agg(F.max("text").alias("text"))
    examples_df = examples_df.select(
        "lang", "draw", vectorize_udf("text").alias("vector")
    )

    def fit_group(group: pa.Table) -> pa.Table:
        return _fit_centroids(
            group.sort_by("draw")[:examples_per_language], centroids_per_language
        )

    centroids_df = examples_df.groupBy("lang").applyInArrow(
        fit_group, f"lang string, {_VECTOR_SCHEMA}"
    )
    return LanguageModel(idf, centroids_df.toArrow().sort_by("lang"))


def identify_language(
    docs: DataFrame, model: LanguageModel, max_distance: float = MAX_DISTANCE
) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``distance`` and ``rejected`` columns, computed from each row's text only.

    ``score`` is the cosine similarity to the nearest centroid, with ties broken alphabetically by language. Short
    texts cannot reach a high similarity, so the distance to a centroid is normalized to the range 0 to 1 as
    ``1 - similarity / upper_bound``, using the highest similarity possible for that number of distinct n-grams.
    ``distance`` is the minimum over all centroids. If it exceeds ``max_distance``, the row keeps its predicted
    language but is marked ``rejected``.

    Null texts and texts without letters are labelled ``und`` and rejected, with score 0 and distance 1. If the model
    has no languages, all other texts are also ``und`` but are not rejected. Texts are not truncated, ids may be null
    or duplicated, and empty input yields empty output. Other columns are preserved unless they share a name with an
    output column.
    """
    return with_struct_fields(docs, _verdict(docs, model, max_distance))


def filter_known_languages(
    docs: DataFrame, model: LanguageModel, max_distance: float = MAX_DISTANCE
) -> DataFrame:
    """Return the rows that :func:`identify_language` does not reject, without adding any columns."""
    return docs.filter(~_verdict(docs, model, max_distance).rejected)


def _verdict(docs: DataFrame, model: LanguageModel, max_distance: float) -> Column:
    schema = "lang_pred string, score double, distance double, rejected boolean"
    return make_text_udf(docs.sparkSession, _Classifier(model, max_distance), schema)(
        sanitize_text()
    )


def _normalize_letter(character: str) -> int:
    return ord(character.lower()[0]) if character.isalpha() else 0


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``row, bucket, count`` arrays for character 1- to 3-grams, treating word boundaries as characters."""
    padded_texts = [
        f" {unicodedata.normalize('NFC', text)} " for text in texts.to_pylist()
    ]
    if len(padded_texts) > 1:
        return _count_ngrams_batch(padded_texts)
    # Process a long text in overlapping slices so no n-gram is split, then subtract the double-counted overlap.
    text = padded_texts[0]
    totals = np.zeros(_BUCKETS, np.int64)
    overlap = _MAX_NGRAM_LENGTH - 1
    for start in range(0, len(text), SLICE_BYTES):
        end = start + SLICE_BYTES
        for sign, text_slice in (
            (1, text[start : end + overlap]),
            (-1, text[end : end + overlap]),
        ):
            _, buckets, counts = _count_ngrams_batch([text_slice])
            totals[buckets] += sign * counts
    buckets = totals.nonzero()[0]
    return np.zeros_like(buckets), buckets, totals[buckets]


def _count_ngrams_batch(
    padded_texts: list[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    letters = map_characters(to_code_points("".join(padded_texts)), _normalize_letter)
    row_prefixes = np.repeat(
        np.arange(len(padded_texts), dtype=np.uint32) << _BUCKET_BITS,
        list(map(len, padded_texts)),
    )
    is_letter = letters != 0
    hashes = np.ones(len(letters) + 1, np.uint32)
    keys = []
    for offset, in_word in enumerate(
        [is_letter, is_letter[:-1] | is_letter[1:], is_letter[1:-1]]
    ):
        hashes = ((hashes ^ (hashes >> 15))[:-1] + letters[offset:]) * _HASH_MULTIPLIER
        keys.append((row_prefixes[offset:] | (hashes >> (32 - _BUCKET_BITS)))[in_word])
    keys = np.concatenate(keys)
    keys.sort()
    starts, counts = find_runs(keys)
    keys = keys[starts].astype(np.int64)
    return keys >> _BUCKET_BITS, keys & (_BUCKETS - 1), counts


def _compute_tfidf_vectors(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse, L2-normalized TF-IDF vectors as per-text non-zero counts and flattened buckets and weights."""
    rows, buckets, counts = _count_ngrams(texts)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[buckets]
    sizes = np.bincount(rows, minlength=len(texts))
    norms = np.sqrt(np.bincount(rows, weights * weights, len(texts)), dtype=np.float32)
    return sizes, buckets, weights / np.repeat(norms, sizes)


def _build_vector_array(texts: pa.Array, idf: np.ndarray) -> pa.Array:
    sizes, buckets, weights = _compute_tfidf_vectors(texts, idf)
    return struct_array(
        buckets=list_array(buckets.astype(np.int32), sizes),
        weights=list_array(weights, sizes),
    )


def _count_document_frequencies(batches: Batches) -> Batches:
    """Count the documents per bucket within one task. An extra bucket holds the total document count."""
    doc_freqs = np.zeros(_BUCKETS + 1, np.int64)
    for batch in batches:
        doc_freqs[_BUCKETS] += batch.num_rows
        for row_slice in iter_text_slices(batch["text"]):
            np.add.at(doc_freqs, _count_ngrams(batch["text"][row_slice])[1], 1)
    nonzero_buckets = doc_freqs.nonzero()[0]
    yield pa.record_batch(
        {"bucket": nonzero_buckets, "documents": doc_freqs[nonzero_buckets]}
    )


def _compute_idf(docs: DataFrame) -> np.ndarray:
    partial_counts_df = map_batches(
        docs.select("text"),
        _count_document_frequencies,
        "bucket bigint, documents bigint",
    )
    totals = (
        partial_counts_df.groupBy("bucket")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_freqs = np.zeros(_BUCKETS + 1)
    doc_freqs[totals["bucket"].to_numpy()] = totals["documents"].to_numpy()
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _fit_centroids(examples: pa.Table, num_clusters: int) -> pa.Table:
    """Cluster the examples of a single language and return the centroids as sparse vectors."""
    vectors = examples["vector"].combine_chunks()
    sizes = vectors.field("buckets").value_lengths().to_numpy()
    buckets, weights = (
        vectors.field(name).flatten().to_numpy() for name in ("buckets", "weights")
    )
    centroids = _spherical_kmeans(
        sizes[sizes > 0], buckets.astype(np.int64), weights, num_clusters
    )
    centroid_indices, bucket_indices = centroids.nonzero()
    lengths = np.bincount(centroid_indices, minlength=len(centroids))
    return pa.table(
        {
            "lang": examples["lang"][: len(centroids)],
            "buckets": list_array(bucket_indices.astype(np.int32), lengths),
            "weights": list_array(centroids[centroid_indices, bucket_indices], lengths),
        }
    )


def _spherical_kmeans(
    sizes: np.ndarray, buckets: np.ndarray, weights: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Cluster sparse unit vectors and return unit-length centroids. The input must be in random order.

    There is no minimum cluster size. Outliers that every centroid would reject, such as examples in a rare script,
    get their own cluster if one is unused or if two existing clusters are similar enough to merge.
    """
    if not len(sizes):
        return np.zeros((0, _BUCKETS), np.float32)
    starts = lengths_to_offsets(sizes)[:-1]
    assignments = np.arange(len(sizes)) % num_clusters
    for _ in range(_KMEANS_ITERATIONS):
        cluster_sizes = np.bincount(assignments)
        sums = np.bincount(
            np.repeat(assignments * _BUCKETS, sizes) + buckets,
            weights,
            len(cluster_sizes) * _BUCKETS,
        )
        sums = sums.reshape(-1, _BUCKETS)[cluster_sizes > 0]
        centroids = (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(
            np.float32
        )
        cosines = np.array(
            [
                np.add.reduceat(centroid[buckets] * weights, starts)
                for centroid in centroids
            ]
        )
        assignments = cosines.argmax(axis=0)
        upper_bounds = [
            _cosine_upper_bounds(centroid[centroid > 0]).take(sizes - 1, mode="clip")
            for centroid in centroids
        ]
        if (
            is_outlier := (1 - cosines / upper_bounds).min(axis=0) > MAX_DISTANCE
        ).any():
            assignments = _reassign_outliers(
                assignments, is_outlier, centroids, num_clusters
            )
    return centroids


def _reassign_outliers(
    assignments: np.ndarray,
    is_outlier: np.ndarray,
    centroids: np.ndarray,
    num_clusters: int,
) -> np.ndarray:
    if len(centroids) < num_clusters:
        return np.where(is_outlier, len(centroids), assignments)
    similarities = np.triu(centroids @ centroids.T, 1)
    merge_target, merge_source = np.unravel_index(
        similarities.argmax(), similarities.shape
    )
    if similarities[merge_target, merge_source] < _SIMILARITY_THRESHOLD:
        return assignments
    return np.where(
        is_outlier,
        merge_source,
        np.where(assignments == merge_source, merge_target, assignments),
    )


def _cosine_upper_bounds(centroid_weights: np.ndarray) -> np.ndarray:
    """Return the maximum cosine similarity to a centroid for texts with 1, 2, 3, ... distinct n-grams."""
    return np.sqrt(np.cumsum(np.sort(centroid_weights)[::-1] ** 2))


class _Classifier:
    """Nearest-centroid classifier. Centroids are serialized in sparse form and densified lazily on the executors."""

    def __init__(self, model: LanguageModel, max_distance: float):
        self.model = model
        self.max_distance = max_distance
        self.languages = pa.array([*model.centroids["lang"].to_pylist(), UNDETERMINED])
        self.matrix = None
        self.best_cosines = []

    def _spread_out(self) -> None:
        centroids = self.model.centroids
        self.matrix = np.zeros((_BUCKETS, len(centroids)), np.float32)
        for column, (buckets, weights) in enumerate(
            zip(centroids["buckets"], centroids["weights"], strict=True)
        ):
            weights = weights.values.to_numpy()
            self.matrix[buckets.values.to_numpy(), column] = weights
            self.best_cosines.append(_cosine_upper_bounds(weights))

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self.matrix is None:
            self._spread_out()
        sizes, buckets, weights = _compute_tfidf_vectors(texts, self.model.idf)
        offsets = lengths_to_offsets(sizes)
        nearest = np.full(len(texts), len(self.best_cosines))
        cosines = np.zeros((len(texts), len(self.best_cosines)))
        is_scorable = (sizes > 0) & bool(self.best_cosines)
        for row in is_scorable.nonzero()[0]:
            vector_slice = slice(offsets[row], offsets[row + 1])
            cosines[row] = weights[vector_slice] @ self.matrix.take(
                buckets[vector_slice], axis=0
            )
            nearest[row] = cosines[row].argmax()
        score = cosines.max(axis=1, initial=0)
        distance = np.ones(len(texts))
        for column, upper_bounds in enumerate(self.best_cosines):
            distance = np.clip(
                1 - cosines[:, column] / upper_bounds.take(sizes - 1, mode="clip"),
                0,
                distance,
            )
        return struct_array(
            lang_pred=self.languages.take(nearest),
            score=np.clip(score, 0, 1),
            distance=distance,
            rejected=(sizes == 0) | (is_scorable & (distance > self.max_distance)),
        )
