"""Tests every operator and pipeline stage on empty tables, nulls, duplicate rows and column name collisions."""

import random

import pytest

import corpus_pipeline
from dosegrid.llm.decontamination import mark_contamination
from dosegrid.llm.language import fit_language_model, identify_languages
from dosegrid.llm.line_dedup import drop_common_lines
from dosegrid.llm.packing import pack_documents
from dosegrid.llm.quality import strip_host_boilerplate, with_text_statistics
from dosegrid.llm.queries import load_production_vocabulary
from dosegrid.llm.simhash import near_duplicate_groups
from dosegrid.llm.style_tree import extract_main_text
from dosegrid.llm.substring_dedup import remove_repeated_passages
from dosegrid.llm.suffix_dedup import remove_repeated_bytes
from dosegrid.llm.toxicity import fit_toxicity, score_toxicity
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import generate_text

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
INTERNAL_COLUMN_NAMES = [
    "id",
    "digest",
    "block",
    "carried_0",
    "result_0",
    "host",
    "label",
    "tokens",
    "recipient",
    "a.b `c`",
]
OUTPUT_COLUMN_NAMES = [
    "n_words",
    "N_LINES",
    "n_bytes",
    "toxicity",
    "language",
    "contaminated",
    "fingerprint",
    "start",
]

PASSTHROUGH_OPERATORS = {
    "main text": lambda df: extract_main_text(
        df, id_column="doc_id", url_column="source", html_column="text"
    ),
    "quality": lambda df: strip_host_boilerplate(with_text_statistics(df)),
    "toxicity": lambda df: score_toxicity(
        df, fit_toxicity(df, df.selectExpr("doc_id", "doc_id % 2 AS toxic"))
    ),
    "passages": remove_repeated_passages,
    "lines": drop_common_lines,
    "bytes": remove_repeated_bytes,
    "languages": lambda df: identify_languages(df, fit_language_model(df)),
    "contamination": lambda df: mark_contamination(df, df, item_id_column="doc_id"),
}
OPERATORS = PASSTHROUGH_OPERATORS | {
    "packing": lambda df: pack_documents(df, load_production_vocabulary(), end_id=1),
    "near duplicates": near_duplicate_groups,
}


@pytest.fixture(scope="module")
def odd_documents(table):
    text = generate_text(random.Random(1), 40)
    rows = [
        (None,) * 5,
        *[(1, text, "aa", "s", 1)] * 2,
        (2, "", "", "", 0),
        (3, "x", None, None, None),
    ]
    # The text is deliberately invalid UTF-8.
    corrupt_df = table(DOCUMENTS_SCHEMA, rows[1:2]).selectExpr(
        "4L", "string(X'61FF20C3')", "lang", "source", "n_chars"
    )
    colliding_exprs = [
        f"{index} AS `{name.replace('`', '``')}`"
        for index, name in enumerate(INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES)
    ]
    extra_exprs = [
        "map('k', array(timestamp'2025-01-01 12:00:00')) AS nested",
        "1 AS twice",
        "2 AS twice",
    ]
    return (
        table(DOCUMENTS_SCHEMA, rows)
        .union(corrupt_df)
        .selectExpr("*", *extra_exprs, *colliding_exprs)
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(table, name):
    assert OPERATORS[name](table(DOCUMENTS_SCHEMA, [])).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_all_null_rows(table, name):
    assert [
        row.doc_id
        for row in OPERATORS[name](table(DOCUMENTS_SCHEMA, [(None,) * 5] * 2)).collect()
    ] == [None, None]


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_edge_case_rows_and_tolerates_extra_columns(odd_documents, name):
    result_df = OPERATORS[name](odd_documents)
    preserved_columns = (
        ["doc_id", "lang", "nested", *INTERNAL_COLUMN_NAMES]
        if name in PASSTHROUGH_OPERATORS
        else ["doc_id"]
    )
    actual, expected = (
        [[row[column] for column in preserved_columns] for row in df.collect()]
        for df in (result_df, odd_documents)
    )
    assert_same_rows(actual, expected)
    assert result_df.select("doc_id", result_df.columns[-1]).distinct().count() >= 5
    column_names = [column.lower() for column in result_df.columns if column != "twice"]
    assert len(column_names) == len(set(column_names))


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_and_empty_tables(
    spark, sample_dir, odd_documents, name, apply
):
    result_df = apply(spark, odd_documents, sample_dir)
    assert name == "packing" or result_df.columns == odd_documents.columns
    expected_ids = (
        [1, 2, 3, 4] if name == "simhash_near_dedup" else [None, 1, 1, 2, 3, 4]
    )
    assert_same_rows(
        collect_rows(result_df.select("doc_id")), [(doc_id,) for doc_id in expected_ids]
    )
    assert apply(spark, odd_documents.limit(0), sample_dir).collect() == []
