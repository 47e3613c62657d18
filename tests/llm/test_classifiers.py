"""Tests for toxicity scoring and language identification, evaluated on holdout texts. All texts are synthetic."""

import random

import pytest

from dosegrid.llm.factorization_machine import TrainingConfig
from dosegrid.llm.language import fit_language_model, identify_languages
from dosegrid.llm.sampling import SampleLimits, collect_sample, downsample_by_label
from dosegrid.llm.toxicity import fit_toxicity, score_toxicity
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, SYLLABLES, generate_text, generate_words

LABELS_SCHEMA = "doc_id bigint, toxic int"
LABELLED_DOCS_SCHEMA = "doc_id bigint, text string, lang string"
# Made-up placeholders for insults and group names.
INSULTS = ("zorg", "blax", "frib")
GROUPS = ("wumps", "yetis", "gnoms")
SYLLABLES_BY_LANGUAGE = {
    "aa": [SYLLABLES],
    "bb": [("the", "ing", "er", "wh", "ou", "st", "ka", "lo")],
    "cc": [
        ("pri", "je", "šta", "ko", "vi", "ća"),
        ("при", "је", "шта", "ко", "ви", "ћа"),
    ],
}


def compute_holdout_accuracy(
    corpus, table, examples: list[tuple[str, int]], **options
) -> float:
    docs_df = corpus([(doc_id, text) for doc_id, (text, _) in enumerate(examples)])
    labels_df = table(
        LABELS_SCHEMA,
        [(doc_id, label) for doc_id, (_, label) in enumerate(examples) if doc_id % 5],
    )
    scores = (
        score_toxicity(docs_df, fit_toxicity(docs_df, labels_df, **options))
        .filter("doc_id % 5 = 0")
        .collect()
    )
    return sum(
        (row.toxicity >= 0.3) == examples[row.doc_id][1] for row in scores
    ) / len(scores)


def test_detects_insults_regardless_of_text_length(corpus, table, either_plan):
    rng = random.Random(1)
    labels = [int(rng.random() < 0.2) for _ in range(400)]
    texts = [
        generate_text(rng, rng.choice([5, 50, 500]))
        + f" {rng.choice(INSULTS).upper()}s!" * label
        for label in labels
    ]
    assert compute_holdout_accuracy(corpus, table, list(zip(texts, labels))) == 1


def test_learns_pairwise_interactions_that_linear_model_cannot(corpus, table):
    rng, examples = random.Random(2), []
    for _ in range(900):
        insult_index = rng.randrange(3)
        group_index = rng.randrange(3)
        examples.append(
            (
                " ".join(
                    [
                        INSULTS[insult_index],
                        *generate_words(rng, 12),
                        GROUPS[group_index],
                    ]
                ),
                int(insult_index == group_index),
            )
        )
    assert compute_holdout_accuracy(corpus, table, examples) > 0.97
    assert (
        compute_holdout_accuracy(
            corpus, table, examples, training=TrainingConfig(factors=0)
        )
        < 0.75
    )


@pytest.mark.parametrize(
    ("labels", "toxic"),
    [
        ([], False),
        ([(5, 0), (6, 0), (7, None), (None, 1), (8, 2)], False),
        ([(5, 1), (5, 1)], True),
    ],
)
def test_scores_edge_case_texts_with_minimal_training_data(
    corpus, table, labels, toxic
):
    docs_df = corpus(list(enumerate(EDGE_CASE_TEXTS)))
    scores = [
        row.toxicity
        for row in score_toxicity(
            docs_df, fit_toxicity(docs_df, table(LABELS_SCHEMA, labels))
        ).collect()
    ]
    assert len(scores) == len(EDGE_CASE_TEXTS) and scores[0] == scores[1]
    assert all(0 < score < 1 and (score >= 0.3) == toxic for score in scores)


@pytest.fixture(scope="module")
def language_model(table):
    rng = random.Random(3)
    rows = [
        (
            generate_text(
                rng, rng.randint(5, 400), rng.choice(SYLLABLES_BY_LANGUAGE[lang])
            ),
            lang,
        )
        for lang in [*SYLLABLES_BY_LANGUAGE] * 60
    ]
    rows += [(None, "aa"), ("123", "digits"), ("unlabelled text", None)]
    return fit_language_model(
        table(LABELLED_DOCS_SCHEMA, [(None, *row) for row in rows])
    )


def test_identifies_language_of_holdout_texts_in_every_script(table, language_model):
    rng = random.Random(4)
    rows = [
        (length, generate_text(rng, length, script).title(), lang)
        for lang, scripts in SYLLABLES_BY_LANGUAGE.items()
        for script in scripts
        for length in (4, 30, 300, 30_000)
    ]
    predictions = identify_languages(
        table(LABELLED_DOCS_SCHEMA, rows), language_model
    ).collect()
    assert all(
        row.language == row.lang and 0 < row.similarity <= 1 for row in predictions
    )


def test_rejects_unknown_languages_and_texts_without_letters(corpus, language_model):
    unknown_language_text = generate_text(
        random.Random(5), 200, ("zu", "bax", "fy", "gog", "ka")
    )
    docs_df = corpus(
        [(1, unknown_language_text), (2, None), (3, ""), (4, "12 + 3 \u0301 😀")]
    )
    predictions = {
        row.doc_id: row for row in identify_languages(docs_df, language_model).collect()
    }
    assert all(row.rejected and row.language == "und" for row in predictions.values())
    assert predictions.pop(1).nearest_language in SYLLABLES_BY_LANGUAGE
    assert {(row.nearest_language, row.similarity) for row in predictions.values()} == {
        ("und", 0)
    }


def test_model_without_labelled_examples_predicts_undetermined(table, corpus):
    predictions_df = identify_languages(
        corpus([(1, "words")]),
        fit_language_model(table(LABELLED_DOCS_SCHEMA, [(1, "words", None)])),
    )
    assert collect_rows(predictions_df) == [(1, "words", "und", "und", 0.0, True)]


def test_sampling_keeps_rare_labels_respects_limits_and_ignores_partitioning(table):
    labelled_df = table(
        "text string, label string",
        [(f"text {n:05}", "rare" if n < 5 else "common") for n in range(3000)],
    )

    def draw_sample(df, **overrides):
        limits = SampleLimits(per_label=100, **overrides)
        return list(
            zip(*collect_sample(downsample_by_label(df, "text", limits)[0], limits))
        )

    full_sample = draw_sample(labelled_df)
    assert 70 < len(full_sample) < 140
    assert_same_rows(
        [row for row in full_sample if row[1] == "rare"],
        [(b"text %05d" % n, "rare") for n in range(5)],
    )
    assert draw_sample(labelled_df.repartition(7), max_rows=20) == full_sample[:20]
    assert draw_sample(labelled_df, max_bytes=305) == full_sample[:30]
    with pytest.raises(ValueError, match="different labels"):
        draw_sample(labelled_df, max_labels=1)
