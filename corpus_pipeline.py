"""Five-stage pipeline that turns raw documents into packed training sequences.

The stages are toxicity filtering, line deduplication, near-duplicate removal, benchmark decontamination,
and tokenization with sequence packing. Each stage processes only the previous stage's output, and its
result is persisted before the next stage starts.

A data directory contains `documents`, plus the `labels` and `benchmark` tables used by two of the stages.
All stages except the last preserve their input columns, and an empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession

from dosegrid.functions.sql import with_columns
from dosegrid.llm.decontamination import mark_contamination
from dosegrid.llm.line_dedup import drop_common_lines
from dosegrid.llm.packing import pack_documents
from dosegrid.llm.queries import (
    END_OF_DOCUMENT_ID,
    HOLDOUT_CONDITION,
    SEQUENCE_LENGTH,
    TOXICITY_THRESHOLD,
    load_production_vocabulary,
    read_corpus_table,
)
from dosegrid.llm.rows import apply_preserving_columns
from dosegrid.llm.simhash import drop_near_duplicates
from dosegrid.llm.toxicity import fit_toxicity, score_toxicity
from dosegrid.sources.outputs import new_run


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.3 or higher.

    Null text is scored as empty text. If there are no labels, all documents are kept.
    """
    model = fit_toxicity(
        docs,
        read_corpus_table(spark, sf_dir, "labels").filter(f"NOT ({HOLDOUT_CONDITION})"),
    )
    return apply_preserving_columns(
        docs,
        lambda df: score_toxicity(df, model).filter(
            f"toxicity < {TOXICITY_THRESHOLD}D"
        ),
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents and recompute `n_chars`.

    Every row is kept, even if its text becomes empty. Null text stays null.
    """
    cleaned_df = apply_preserving_columns(
        docs, lambda df: drop_common_lines(df, min_documents=10, min_chars=1)
    )
    return (
        with_columns(cleaned_df, n_chars="bigint(length(text))")
        if "n_chars" in docs.columns
        else cleaned_df
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id of each group of near duplicates. Null and empty texts are one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item. Null and empty texts are kept."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return apply_preserving_columns(
        docs, lambda df: mark_contamination(df, benchmark_df).filter("NOT contaminated")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the document chunks with their token IDs.

    Null text produces only the end-of-document token.
    """
    chunks_df = pack_documents(
        docs, load_production_vocabulary(), END_OF_DOCUMENT_ID, SEQUENCE_LENGTH
    )
    checksummed_df = with_columns(chunks_df, ids_crc32="crc32(ids)")
    return checksummed_df.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in a data directory and return the packed chunks.

    Each stage's result is written as a Parquet table in a single run under `output`, which defaults to
    the shared directory. The run report records the output row count of each stage.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    with new_run(spark, output) as pipeline_run:
        for stage_name, stage_fn in STAGES:
            docs = pipeline_run.write_and_report(
                stage_name, stage_fn(spark, docs, sf_dir), rows="count(*)"
            )
    return docs
