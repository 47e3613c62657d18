"""Quality heuristics: per-document text statistics and per-host boilerplate line removal."""

import string
from collections import Counter
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from dosegrid.llm.arrays import get_shard_ids
from dosegrid.llm.blocks import (
    Block,
    Columns,
    partition_corpus,
    numbers,
    packet_schema,
    build_packets,
    apply_per_shard,
    totals_from,
)
from dosegrid.llm.rows import fold, apply_text_udf, restore_columns

# Characters that indicate leftover markup, tables or gibberish.
SYMBOLS = b"#*$%&|<>"

_STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits).encode(),
    (string.ascii_lowercase + "0" * 10).encode(),
)
_SHARDS_PER_BLOCK = 0.1


def with_text_statistics(
    docs: DataFrame,
    repeat_window: int = 8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add five count columns computed from each text alone. All are 0 for a null text.

    The columns are `n_words`; `word_chars` (code points in words); `n_symbols`; `n_dup_lines` (non-blank
    lines that duplicate an earlier line); and `n_repeat_words` (words covered by an n-gram of
    `repeat_window` words that occurs more than once in the text, including its first occurrence).
    """
    stats_schema = (
        f"struct<{', '.join(f'{name}: bigint' for name in _STATISTIC_COLUMNS)}>"
    )
    stats_col = apply_text_udf(
        lambda text: _compute_text_statistics(text, repeat_window), stats_schema, "text"
    )
    stats_df = fold(docs, id_column, text_column).withColumn("counts", stats_col)
    return restore_columns(
        stats_df,
        docs.columns,
        {text_column: "text"} | {name: f"counts.{name}" for name in _STATISTIC_COLUMNS},
    )


def strip_host_boilerplate(
    docs: DataFrame,
    max_documents: int = 5,
    max_share: float = 0.002,
    min_words_left: int = 10,
    min_share_left: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
) -> DataFrame:
    """Remove lines repeated across a host's documents and flag documents left with too little text.

    Lines are compared after lowercasing ASCII letters, replacing digits with 0 and collapsing whitespace.
    A line is removed if it occurs in more than `max_documents` of its host's documents and in more than
    `max_share` of them. Blank lines are kept. Adds `n_boilerplate_lines`, `n_words_left` and `depleted`,
    which is true if lines were removed and fewer than `min_words_left` words, or less than
    `min_share_left` of the original words, remain.

    A null text stays null and is not flagged. Null and empty hosts are treated as a single host. Rows
    with the same id, text and host count as one document.
    """
    blocks = partition_corpus(docs, id_column, text_column, roles={"host": host_column})
    shards = blocks.shards(_SHARDS_PER_BLOCK)

    def count_lines(block: Block) -> Columns:
        doc_counts = Counter()
        for _, text, host_hash in set(
            zip(block.ids.tolist(), block.texts(), _hash_hosts(block))
        ):
            doc_counts.update(
                {host_hash, *(key for key, _ in _iter_line_keys(text, host_hash))}
            )
        keys, counts = np.array(sorted(doc_counts.items()), np.uint64).T
        return build_packets(
            block.number,
            get_shard_ids(keys, shards),
            keys=keys.astype(np.int64),
            counts=counts,
        )

    def strip_lines(block: Block, packets: pa.Table) -> tuple:
        doc_counts = dict(
            zip(
                numbers(packets, "keys").view(np.uint64).tolist(),
                numbers(packets, "counts").tolist(),
            )
        )
        rows = []
        for text, host_hash in zip(block.texts(), _hash_hosts(block)):
            threshold = max_share * doc_counts.get(host_hash, 0)
            keys, word_counts = zip(*_iter_line_keys(text, host_hash))
            keep_mask = [
                count == 0 or doc_counts.get(key, 0) <= threshold
                for key, count in zip(keys, word_counts)
            ]
            n_removed = keep_mask.count(False)
            n_words_left = sum(compress(word_counts, keep_mask))
            depleted = n_removed > 0 and (
                n_words_left < min_words_left
                or n_words_left < min_share_left * sum(word_counts)
            )
            rows.append(
                (
                    b"\n".join(compress(text.split(b"\n"), keep_mask)),
                    n_removed,
                    n_words_left,
                    depleted,
                )
            )
        texts, *metrics = zip(*rows)
        return block.with_nulls(texts), *metrics

    schema = packet_schema(keys="bigint", counts="bigint")
    partial_counts = blocks.map(count_lines, schema)
    frequent_keys = apply_per_shard(
        partial_counts,
        shards,
        lambda packets: totals_from(packets, max_documents + 1),
        schema,
    )
    output_types = {
        text_column: "string",
        "n_boilerplate_lines": "bigint",
        "n_words_left": "bigint",
        "depleted": "boolean",
    }
    return blocks.finish(frequent_keys, strip_lines, output_types)


def _hash_hosts(block: Block) -> list[int]:
    """Hash each row's host. The hash is also the key for that host's document count."""
    return [
        xxh3_64_intdigest(host or b"")
        for host in block.rows["host"].cast(pa.binary()).to_pylist()
    ]


def _iter_line_keys(text: bytes, host_hash: int) -> Iterator[tuple[int, int]]:
    """Yield (key, word count) for each line. The key is the normalized line's hash, seeded with `host_hash`."""
    for words in map(bytes.split, text.translate(_NORMALIZATION_TABLE).split(b"\n")):
        yield xxh3_64_intdigest(b" ".join(words), host_hash), len(words)


def _compute_text_statistics(text: bytes, repeat_window: int) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_chars = len(b"".join(words).decode(errors="replace"))
    n_symbols = len(text) - len(text.translate(None, SYMBOLS))
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(words, repeat_window),
    )


def _count_repeated_words(words: list[bytes], ngram_size: int) -> int:
    ngrams = list(
        map(b" ".join, zip(*(words[offset:] for offset in range(ngram_size))))
    )
    ngram_counts = Counter(ngrams)
    if len(ngram_counts) == len(ngrams):
        return 0
    starts = [start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    return ngram_size + sum(
        min(next_start - start, ngram_size)
        for start, next_start in zip(starts, starts[1:])
    )
