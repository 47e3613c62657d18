"""Language identification using a nearest-centroid classifier with several centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Each language's
examples are clustered with spherical k-means, so that different styles and scripts get their own
centroids. A text is assigned the language of the centroid with the highest cosine similarity, unless that
similarity is far below what is typical for the language's training examples of the same length.
"""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import DataFrame

from dosegrid.functions.sql import project, quote
from dosegrid.llm.rows import fold, apply_text_udf, restore_columns
from dosegrid.llm.sampling import SampleLimits, collect_sample, downsample_by_label
from dosegrid.plans.parallel import MATRIX_LOCK

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_HASH_BITS = 14
_NUM_HASH_BUCKETS = 1 << _HASH_BITS
# An odd number close to 2^32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_KMEANS_ITERATIONS = 8
# Examples are truncated to these character lengths to calibrate the typical similarity at each length.
_CALIBRATION_LENGTHS = (8, 32, 128, 512, 2048)
_CALIBRATION_SAMPLES_PER_LANGUAGE = 100
_OTHER, _MARK, _LETTER = range(3)
_PREDICTION_FIELDS = {
    "language": "string",
    "nearest_language": "string",
    "similarity": "double",
    "rejected": "boolean",
}


@dataclass(frozen=True)
class LanguageModel:
    """Unit-norm `centroids` with their languages, and each language's similarity thresholds by text length."""

    languages: tuple[str, ...]
    centroids: np.ndarray
    idf: np.ndarray
    floors: dict[str, np.ndarray]
    character_kinds: np.ndarray

    def classify(self, text: bytes) -> tuple[str, str, float, bool]:
        """Return the predicted language, the nearest language, its cosine similarity, and whether it was rejected."""
        letters = _extract_letters(text, self.character_kinds)
        if not len(letters) or not self.languages:
            return UNDETERMINED, UNDETERMINED, 0.0, True
        similarities = self.centroids @ _l2_normalize(
            _compute_term_frequencies(letters) * self.idf
        )
        nearest = self.languages[similarities.argmax()]
        similarity = min(float(similarities.max()), 1.0)
        rejected = bool(
            similarity
            < np.interp(
                np.log(len(letters)), np.log(_CALIBRATION_LENGTHS), self.floors[nearest]
            )
        )
        return UNDETERMINED if rejected else nearest, nearest, similarity, rejected


def fit_language_model(
    docs: DataFrame,
    centroids_per_language: int = 4,
    min_similarity_ratio: float = 0.6,
    sample_limits: SampleLimits = SampleLimits(per_label=500),
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Fit a model on a sample, capped by `sample_limits`, of the documents with a non-null language.

    The model rejects a text whose cosine similarity is below `min_similarity_ratio` times the median for its
    nearest language's examples at that length. Duplicate texts count once; texts without letters are skipped.
    """
    labelled_df = project(
        docs,
        text=f"string({quote(text_column)})",
        label=f"string({quote(language_column)})",
    )
    texts, labels = collect_sample(
        downsample_by_label(labelled_df, "text", sample_limits)[0], sample_limits
    )
    char_classes = _build_char_class_table()
    examples_by_language = {}
    for text, label in zip(texts, labels):
        if len(letters := _extract_letters(text, char_classes)):
            examples_by_language.setdefault(label, []).append(letters)

    all_examples = [
        letters for examples in examples_by_language.values() for letters in examples
    ]
    doc_freqs = sum(
        (_compute_term_frequencies(letters) > 0 for letters in all_examples),
        np.zeros(_NUM_HASH_BUCKETS),
    )
    idf = (1 + np.log((1 + len(all_examples)) / (1 + doc_freqs))).astype(np.float32)
    languages = []
    centroids = [np.zeros((0, _NUM_HASH_BUCKETS), np.float32)]
    thresholds = {}
    for language, examples in sorted(examples_by_language.items()):
        centroids.append(
            _fit_spherical_kmeans(
                _compute_tfidf_vectors(examples, idf), centroids_per_language
            )
        )
        languages += [language] * len(centroids[-1])
        calibration_vectors = (
            _compute_tfidf_vectors(
                [
                    letters[:length]
                    for letters in examples[:_CALIBRATION_SAMPLES_PER_LANGUAGE]
                ],
                idf,
            )
            for length in _CALIBRATION_LENGTHS
        )
        median_similarities = [
            np.median(_cosine_similarities(vectors, centroids[-1]).max(axis=1))
            for vectors in calibration_vectors
        ]
        thresholds[language] = min_similarity_ratio * np.array(median_similarities)
    return LanguageModel(
        tuple(languages), np.concatenate(centroids), idf, thresholds, char_classes
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Classify each full text, adding `nearest_language`, its cosine `similarity`, whether it is `rejected` as
    below the threshold, and `language`, which is `und` for rejected texts.

    Null texts and texts without letters are rejected with similarity 0 and nearest language `und`, as is
    every text if the model had no training examples.
    """
    fields_ddl = ", ".join(
        f"{name}: {data_type}" for name, data_type in _PREDICTION_FIELDS.items()
    )
    prediction = apply_text_udf(
        lambda text: model.classify(text), f"struct<{fields_ddl}>", "text"
    )
    predictions_df = fold(docs, id_column, text_column).withColumn(
        "verdict", prediction
    )
    return restore_columns(
        predictions_df,
        docs.columns,
        {text_column: "text"}
        | {name: f"verdict.{name}" for name in _PREDICTION_FIELDS},
    )


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table that classifies each code point as a letter, a combining mark or other."""
    class_by_category = {"L": _LETTER, "M": _MARK}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.fromiter(
        (class_by_category.get(category[0], _OTHER) for category in categories),
        np.uint8,
    )


def _extract_letters(text: bytes, char_class_table: np.ndarray) -> np.ndarray:
    """Return the lower-cased code points of a text's words, with one space around each; empty if it has no letters."""
    code_points = np.frombuffer(
        f" {text.decode(errors='replace').lower()} ".encode("utf-32-le"), "<u4"
    )
    char_classes = char_class_table.take(code_points)
    if char_classes.max() < _LETTER:
        return code_points[:0]
    in_word = char_classes > _OTHER
    keep_mask = np.concatenate([[True], in_word[1:] | in_word[:-1]])
    return np.where(in_word, code_points, np.uint32(ord(" ")))[keep_mask]


def _compute_term_frequencies(letters: np.ndarray) -> np.ndarray:
    """Return the square root of the n-gram count per hash bucket, which dampens the most frequent n-grams."""
    buckets = []
    hashes = np.zeros(len(letters) + 1, np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + letters[offset:]) * _HASH_MULTIPLIER
        buckets.append(hashes >> (32 - _HASH_BITS))
    return np.sqrt(
        np.bincount(np.concatenate(buckets), minlength=_NUM_HASH_BUCKETS).astype(
            np.float32
        )
    )


def _l2_normalize(vector: np.ndarray) -> np.ndarray:
    return vector / np.linalg.norm(vector)


def _compute_tfidf_vectors(examples: list[np.ndarray], idf: np.ndarray) -> np.ndarray:
    return np.array(
        [
            _l2_normalize(_compute_term_frequencies(letters) * idf)
            for letters in examples
        ]
    )


def _cosine_similarities(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    with MATRIX_LOCK:
        return vectors @ centroids.T


def _fit_spherical_kmeans(vectors: np.ndarray, n_clusters: int) -> np.ndarray:
    """Fit up to `n_clusters` unit-norm centroids. The vectors are already shuffled, so the first serve as seeds."""
    centroids = vectors[:n_clusters]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _cosine_similarities(vectors, centroids).argmax(axis=1)
        centroids = np.array(
            [
                _l2_normalize(vectors[assignments == cluster].sum(axis=0))
                for cluster in np.unique(assignments)
            ]
        )
    return centroids
