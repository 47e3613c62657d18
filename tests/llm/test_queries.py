"""Tests for the predefined corpus queries and the pipeline on a realistic corpus."""

import hashlib
import random
import struct
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id
from xxhash import xxh64_hexdigest

import corpus_pipeline
from dosegrid.llm import queries
from dosegrid.llm.blocks import BLOCK_BYTES_CONF
from dosegrid.plans.limits import shuffle_partitions
from dosegrid.plans.settings import default_settings
from dosegrid.sources.outputs import get_latest_run
from dosegrid.sources.tables import table_location
from tests.comparison import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpora import generate_text


def run_sql(sql: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "pages"):
            connection.read_parquet(table_location(data_dir, name)).create_view(name)
        for name, arrow_table in extra_tables.items():
            connection.register(name, arrow_table)
        return pa.table(connection.sql(sql))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.quality_verdicts, queries.QUALITY_VERDICTS_SQL),
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
        (queries.common_lines, queries.COMMON_LINES_SQL),
    ],
    ids=["quality", "passages", "lines"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    actual_df = query(spark, sample_dir)
    expected = run_sql(sql, sample_dir)
    assert actual_df.columns == expected.column_names
    assert_same_rows(actual_df, collect_rows(expected))


@pytest.mark.parametrize(
    "query",
    [
        queries.packed_sequences,
        queries.main_text,
        queries.quality_verdicts,
        queries.repeated_passages,
        queries.common_lines,
        queries.repeated_bytes,
    ],
)
def test_texts_are_scanned_and_shuffled_only_once(spark, sample_dir, query):
    result_df = query(spark, sample_dir)
    assert result_df.collect()
    assert (
        get_physical_plan(result_df)
        .partition("== Initial Plan ==")[0]
        .count("Scan parquet")
        == 1
    )


def test_partitions_scale_with_corpus_size_and_recover_from_shuffle_file_loss(
    spark, sample_dir
):
    with default_settings(spark, {BLOCK_BYTES_CONF: "12000"}):
        result_df = queries.common_lines(spark, sample_dir).withColumn(
            "task", spark_partition_id()
        )
    initial_rows = result_df.collect()
    assert len({row.task for row in initial_rows}) > shuffle_partitions(spark)
    assert (
        get_physical_plan(result_df)
        .partition("== Initial Plan ==")[0]
        .count("Scan parquet")
        == 1
    )

    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert result_df.collect() == initial_rows


def test_text_digests_fingerprints_and_token_checksums_match_hand_computed_values(
    spark, tmp_path
):
    shared_text = "é" + "0123456789" * 5
    docs = {
        "doc_id": [1, 2, 3, 4],
        "text": [shared_text, f"a{shared_text} b {shared_text}", None, "A"],
    }
    pq.write_table(pa.table(docs), table_location(tmp_path, "documents"))

    expected_digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (shared_text, "a b ", "", "A")
    ]
    expected_counts = [(1, 52, 0, 0), (2, 108, 104, 2), (3, 0, 0, 0), (4, 1, 0, 0)]
    assert_same_rows(
        queries.repeated_bytes(spark, tmp_path),
        [(*row, digest) for row, digest in zip(expected_counts, expected_digests)],
    )
    expected_fingerprints = [(3, "0" * 16, 3), (4, xxh64_hexdigest(b"a", 42), 4)]
    assert_same_rows(
        queries.near_duplicates(spark, tmp_path).filter("doc_id > 2"),
        expected_fingerprints,
    )
    expected_pieces = [
        (3, 0, 1, zlib.crc32(struct.pack("<I", 1)), 1),
        (4, 0, 2, zlib.crc32(struct.pack("<II", 320, 1)), 2),
    ]
    packed_df = queries.packed_sequences(spark, tmp_path).drop("sequence_id", "offset")
    assert_same_rows(packed_df.filter("doc_id > 2"), expected_pieces)


def test_main_text_matches_article_element_of_every_page(spark, sample_dir):
    articles_sql = r"""
        SELECT page_id, array_to_string(list_filter([
            trim(regexp_replace(replace(replace(block, '&quot;', '"'), '&amp;', '&'), '\s+', ' ', 'g'))
            FOR block IN regexp_split_to_array(regexp_extract(html, '(?s)<article>(.*)</article>', 1), '<[^>]*>')
        ], lambda block: block != ''), chr(10)) AS text, length(text) FROM pages"""
    assert_same_rows(
        queries.main_text(spark, sample_dir).drop("url"),
        collect_rows(run_sql(articles_sql, sample_dir)),
    )


def test_language_identification_is_accurate_on_holdout(spark, sample_dir):
    accuracy_sql = "SELECT avg((lang = lang_pred)::INT) FROM found JOIN documents USING (doc_id) WHERE held_out"
    assert (
        collect_rows(
            run_sql(
                accuracy_sql,
                sample_dir,
                found=queries.languages(spark, sample_dir).toArrow(),
            )
        )[0][0]
        > 0.97
    )


def test_toxicity_scores_have_high_auc_on_holdout(spark, sample_dir):
    auc_sql = """
        WITH judged AS (SELECT toxic, score FROM found JOIN labels USING (doc_id) WHERE held_out)
        SELECT avg((bad.score > good.score)::INT) FROM judged bad JOIN judged good ON bad.toxic > good.toxic"""
    scores = queries.toxicity_scores(spark, sample_dir).toArrow()
    assert collect_rows(run_sql(auc_sql, sample_dir, found=scores))[0][0] > 0.85


def test_pipeline_applies_every_stage(spark, tmp_path):
    # The texts, the insult and the benchmark item are synthetic.
    rng = random.Random(6)
    benchmark_item = generate_text(rng, 25)
    banner = generate_text(rng, 60)
    texts = {
        doc_id: generate_text(rng, 20_000 if doc_id == 11 else 40)
        for doc_id in range(100)
    }
    clean_texts = dict(texts)
    texts |= {doc_id: f"{texts[doc_id]}\n{banner}" for doc_id in range(10)}
    texts |= {doc_id: f"{generate_text(rng, 40)} zorg" for doc_id in range(100, 130)}
    texts |= {
        200: clean_texts[3].replace("k", "K"),
        201: f"{generate_text(rng, 30)} {benchmark_item}",
    }
    tables = {
        "documents": {"doc_id": list(texts), "text": list(texts.values())},
        "labels": {"doc_id": range(20, 120), "toxic": [0] * 80 + [1] * 20},
        "benchmark": {"item_id": [1], "text": [benchmark_item]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), table_location(tmp_path, name))

    packed_df = (
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/output")
        .select("doc_id", "doc_tokens")
        .distinct()
    )
    metrics = get_latest_run(spark, f"{tmp_path}/output").figures
    assert [metrics[name]["rows"] for name, _ in corpus_pipeline.STAGES[:4]] == [
        102,
        102,
        101,
        100,
    ]
    encoded_texts = queries.load_production_vocabulary().encode(
        [text.encode() for text in clean_texts.values()]
    )
    assert_same_rows(
        packed_df,
        [
            (doc_id, len(ids) // 4 + 1)
            for doc_id, ids in zip(clean_texts, encoded_texts)
        ],
    )
