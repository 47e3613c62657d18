"""Scores texts for toxicity with a factorization machine over their hashed words and word stems.

The model learns pairwise term interactions, so an insult combined with the mention of a group can score
high even if neither does alone. It is fitted on a bounded sample, has at most a few thousand
terms, and scores full texts without a shuffle.
"""

import re
from collections import Counter
from dataclasses import replace
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame

from dosegrid.functions.sql import project, quote
from dosegrid.llm.arrays import hash_values
from dosegrid.llm.factorization_machine import Bag, FactorizationMachine, TrainingConfig
from dosegrid.llm.rows import apply_text_udf
from dosegrid.llm.sampling import SampleLimits, collect_sample, downsample_by_label
from dosegrid.plans.joins import lookup_join
from dosegrid.plans.sized import materialize

_WORD_RE = re.compile(r"\w+")
_STEM_CHARS = 4
_SHORT_TEXT_WORDS = 100
# Log-odds assigned to every text when the training sample is empty.
_DEFAULT_BIAS = -3.0


def hashed_terms(text: bytes) -> Bag:
    """Return a bag of 32-bit hashes of a text's lowercased alphanumeric words and their stems.

    A stem is a word's first four characters, which lets the model generalize to unseen inflections. A term's
    value is the square root of its count, with mild normalization for text length.
    """
    word_counts = Counter(_WORD_RE.findall(text.decode(errors="replace").lower()))
    counts = np.fromiter(word_counts.values(), float)
    has_stem = np.fromiter(map(len, word_counts), int) >= _STEM_CHARS
    stem_hashes = hash_values(
        word[:_STEM_CHARS] for word in compress(word_counts, has_stem)
    )
    terms, term_indices = np.unique(
        np.concatenate([hash_values(word_counts), stem_hashes >> 32]).astype(np.uint32),
        return_inverse=True,
    )
    term_counts = np.bincount(term_indices, np.concatenate([counts, counts[has_stem]]))
    return Bag(
        terms, np.sqrt(term_counts) / (1 + counts.sum() / _SHORT_TEXT_WORDS) ** 0.25
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_limits: SampleLimits = SampleLimits(per_label=4000),
    training: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> FactorizationMachine:
    """Fit a model on a sample, bounded by `sample_limits`, of the documents labeled 0 or 1 in `labels`.

    The minority class is sampled at a higher rate, and the loss is reweighted to the true class distribution.
    Duplicate texts count once per label. Other labels, null ids and null texts are ignored. With
    no training data, the model scores every text as non-toxic.
    """
    labels_df = project(
        labels, id=quote(id_column), label=f"try_cast({quote(label_column)} AS double)"
    )
    downsampled_df, sampling_rates = downsample_by_label(
        labels_df.filter("label IN (0, 1) AND id IS NOT NULL"), "id", sample_limits
    )
    texts_df = project(docs, id=quote(id_column), text=f"string({quote(text_column)})")
    sample_texts, sample_labels = collect_sample(
        lookup_join(texts_df, materialize(downsampled_df.distinct()), ["id"], "inner"),
        sample_limits,
    )

    sample_weights = np.array(
        [
            min(sampling_rates.values()) / sampling_rates[label]
            for label in sample_labels
        ]
    )
    model = FactorizationMachine.fit(
        list(map(hashed_terms, sample_texts)),
        np.array(sample_labels),
        sample_weights,
        training,
    )
    return model if sample_texts else replace(model, bias=_DEFAULT_BIAS)


def score_toxicity(
    docs: DataFrame, model: FactorizationMachine, text_column: str = "text"
) -> DataFrame:
    """Add a `toxicity` score from 0 to 1 for each full text. Null or empty texts are scored on the bias alone."""
    score = apply_text_udf(
        lambda text: model.probability(hashed_terms(text)), "double", text_column
    )
    return docs.withColumn("toxicity", score)
