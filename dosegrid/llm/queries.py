"""Predefined queries that run each operator with its production settings on a full table in a data directory.

They return counts and digests instead of texts, so results are cheap to store and compare. Queries that can be
expressed in SQL are followed by an equivalent DuckDB query.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from dosegrid.functions.sql import with_columns, project
from dosegrid.llm.decontamination import mark_contamination
from dosegrid.llm.language import fit_language_model, identify_languages
from dosegrid.llm.line_dedup import drop_common_lines
from dosegrid.llm.packing import pack_documents
from dosegrid.llm.quality import strip_host_boilerplate, with_text_statistics
from dosegrid.llm.simhash import near_duplicate_groups
from dosegrid.llm.style_tree import extract_main_text
from dosegrid.llm.substring_dedup import remove_repeated_passages
from dosegrid.llm.suffix_dedup import remove_repeated_bytes
from dosegrid.llm.tokens import Vocabulary
from dosegrid.llm.toxicity import fit_toxicity, score_toxicity
from dosegrid.sources.tables import table_location

# Hold out a quarter of the documents from training so the classifiers can be evaluated on them.
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 4 <=> 2"
TOXICITY_THRESHOLD = 0.3
SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT_ID = 1


def read_corpus_table(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    """Read the `documents`, `pages`, `labels` or `benchmark` table from a data directory."""
    return spark.read.parquet(table_location(sf_dir, table))


def load_production_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the word-level BPE vocabulary from `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(
            "name the folder that holds word_bpe_49k.json, or set TOKENIZER_DIR"
        )
    return Vocabulary.load(Path(directory) / "word_bpe_49k.json", by_word=True)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = pack_documents(
        _read_documents(spark, sf_dir),
        load_production_vocabulary(),
        END_OF_DOCUMENT_ID,
        SEQUENCE_LENGTH,
    )
    checksums_df = with_columns(pieces, ids_crc32="crc32(ids)")
    return project(
        checksums_df,
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main content, dropping the surrounding boilerplate."""
    pages = read_corpus_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    return with_columns(extract_main_text(pages), n_chars="bigint(length(text))")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the length, repetition and boilerplate filters."""
    stats_df = strip_host_boilerplate(
        with_text_statistics(_read_documents(spark, sf_dir, "source"))
    )
    failed_expr = "(n_words < 20 OR 100 * n_repeat_words > 30 * n_words)"
    flagged_df = with_columns(
        stats_df, base_failed=failed_expr, kept=f"NOT {failed_expr} AND NOT depleted"
    )
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return project(
        flagged_df,
        "doc_id",
        *stat_columns,
        "base_failed",
        "kept",
        "n_boilerplate_lines",
        "n_words_left",
    )


QUALITY_VERDICTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS host, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words, count(*) OVER (PARTITION BY host) AS host_documents
    FROM documents
), lines AS (
    SELECT doc_id, host, host_documents, line, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS line_words,
        regexp_extract_all(translate(line, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ123456789',
            'abcdefghijklmnopqrstuvwxyz000000000'), '[^\x20\x09-\x0D]+') AS normal_form
    FROM (SELECT doc_id, host, host_documents, unnest(string_split(body, chr(10))) AS line FROM texts)
), line_counts AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines, count(*) FILTER (is_boilerplate) AS n_removed,
        sum(line_words) FILTER (NOT is_boilerplate) AS n_left
    FROM (
        SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY host, normal_form)
            > greatest(5, 0.002 * host_documents) AS is_boilerplate
        FROM lines WHERE line_words > 0
    ) GROUP BY doc_id
), repeated_windows AS (
    SELECT doc_id, start FROM (
        SELECT doc_id, unnest(range(1, len(words) - 6)) AS start,
            unnest([array_to_string(words[i:i + 7], ' ') FOR i IN range(1, len(words) - 6)]) AS passage
        FROM texts
    ) QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS n FROM repeated_windows, range(8) AS steps(step) GROUP BY doc_id
), counted AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, coalesce(n_dup_lines, 0) AS n_dup_lines,
        coalesce(repeats.n, 0) AS n_repeat_words, coalesce(n_removed, 0) AS n_boilerplate_lines,
        coalesce(n_left, 0)::BIGINT AS n_words_left
    FROM texts LEFT JOIN line_counts USING (doc_id) LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT base_failed AND (n_boilerplate_lines = 0 OR n_words_left >= greatest(10, 0.5 * n_words)) AS kept,
    n_boilerplate_lines, n_words_left
FROM counted
"""


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's toxicity using a model trained without the holdout set's labels."""
    docs = _read_documents(spark, sf_dir)
    model = fit_toxicity(
        docs,
        read_corpus_table(spark, sf_dir, "labels").filter(f"NOT ({HOLDOUT_CONDITION})"),
    )
    prediction_expr = f"int(toxicity >= {TOXICITY_THRESHOLD}D)"
    return project(
        score_toxicity(docs, model),
        "doc_id",
        held_out=HOLDOUT_CONDITION,
        score="toxicity",
        predicted=prediction_expr,
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents and return word counts and a digest of the remaining words."""
    cleaned_df = remove_repeated_passages(
        _read_documents(spark, sf_dir), window_words=13
    )
    normalized_text_expr = (
        r"trim(regexp_replace(coalesce(text, ''), '\\s{2,}|[\\t-\\r]', ' '))"
    )
    return project(
        cleaned_df,
        "doc_id",
        "n_words",
        "n_removed",
        kept_sha256=f"sha2({normalized_text_expr}, 256)",
    )


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), repeated AS (
    SELECT doc_id, start FROM (
        SELECT doc_id, unnest(range(1, len(words) - 11)) AS start,
            unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, len(words) - 11)]) AS passage
        FROM texts
    ) QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS joined
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    ANTI JOIN (SELECT doc_id, start + step AS place FROM repeated, range(13) AS steps(step)) USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(joined, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""


def common_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents and return line counts and a digest of the remaining text."""
    cleaned_df = drop_common_lines(
        _read_documents(spark, sf_dir), min_documents=10, min_chars=1
    )
    return project(
        cleaned_df,
        "doc_id",
        "n_lines",
        "n_dropped",
        kept_sha256="sha2(coalesce(text, ''), 256)",
    )


COMMON_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(split) AS line, generate_subscripts(split, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS split FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_common) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_common), '')) AS kept_sha256
FROM (SELECT *, line_key != '' AND count(DISTINCT doc_id) OVER (PARTITION BY line_key) >= 10 AS is_common FROM keyed)
GROUP BY doc_id
"""


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and return counts and a digest of the remaining bytes."""
    cleaned_df = remove_repeated_bytes(_read_documents(spark, sf_dir), depth=50)
    summary_exprs = {
        "n_spans": "bigint(size(removed_spans))",
        "kept_sha256": "sha2(coalesce(kept_bytes, X''), 256)",
    }
    return project(cleaned_df, "doc_id", "n_bytes", "n_removed", **summary_exprs)


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout set, flagging low-confidence results."""
    model = fit_language_model(
        _read_documents(spark, sf_dir, "lang").filter(f"NOT ({HOLDOUT_CONDITION})")
    )
    predictions_df = identify_languages(_read_documents(spark, sf_dir), model)
    output_columns = {
        "lang_pred": "nearest_language",
        "score": "similarity",
        "rejected": "rejected",
    }
    return project(
        predictions_df, "doc_id", held_out=HOLDOUT_CONDITION, **output_columns
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and near-duplicate group (Hamming distance of at most 2)."""
    groups = near_duplicate_groups(
        _read_documents(spark, sf_dir), shingle_words=3, max_distance=2
    )
    return with_columns(groups, fingerprint="lower(lpad(hex(fingerprint), 16, '0'))")


def benchmark_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that share a 13-token window with a benchmark item, allowing up to two substitutions."""
    flagged_df = mark_contamination(
        _read_documents(spark, sf_dir), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return project(
        flagged_df,
        "doc_id",
        "contaminated",
        "n_overlap_tokens",
        n_items="bigint(size(item_ids))",
    )


def _read_documents(spark: SparkSession, sf_dir: str, *extra_columns: str) -> DataFrame:
    return read_corpus_table(spark, sf_dir, "documents").select(
        "doc_id", "text", *extra_columns
    )
