"""Drops lines shared by many documents, by probing a sharded minimal perfect hash of all distinct lines.

A line's 128-bit hash determines its shard, its key in that shard's perfect hash, and a 32-bit fingerprint.
The perfect hash indexes an array of fingerprints and an array of document counts, so the index takes under
seven bytes per distinct line and stores no text. Each block of documents sends its hashes to the shards,
which reply with the common ones. Lines are never joined, and the index is never broadcast.
"""

import math
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from dosegrid.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    find_first_indices,
    get_shard_ids,
)
from dosegrid.llm.blocks import (
    Block,
    BlockedCorpus,
    Columns,
    cogroup,
    partition_corpus,
    numbers,
    packet_schema,
    build_packets,
    apply_per_shard,
    build_reply_packets,
)
from dosegrid.llm.perfect_hash import PerfectHash
from dosegrid.plans import limits

_FINGERPRINT = np.dtype("<i4")
_COUNT = np.dtype("<u2")
MAX_COUNT = int(np.iinfo(_COUNT).max)

_SHARD_SCHEMA = "shard int, n_shards int, level_sizes array<int>, bits binary, fingerprints binary, counts binary"
_LINE_COUNT_AGG = {
    "lines": r"coalesce(sum(octet_length(text) - octet_length(replace(text, '\n', '')) + 1L), 0)"
}


@dataclass(frozen=True)
class LineIndex:
    """The document frequency of each line in a corpus, capped at `MAX_COUNT`. `shards` has one row per shard."""

    shards: DataFrame
    n_shards: int

    @classmethod
    def build(
        cls, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> "LineIndex":
        """Index all lines of a corpus. Save `shards` as a table to reuse the index on later documents."""
        blocks = partition_corpus(
            docs, id_column, text_column, measures=_LINE_COUNT_AGG
        )
        n_shards = _compute_num_shards(blocks)
        return _build_line_index(
            _build_line_hash_packets(blocks, n_shards, min_chars=1), n_shards
        )

    @classmethod
    def load(cls, shards: DataFrame) -> "LineIndex":
        """Load an index from a saved `shards` table."""
        first_row = shards.select("n_shards").first()
        return cls(shards, first_row.n_shards if first_row else 1)


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_chars: int = 1,
    index: LineIndex | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop every line whose key occurs in at least `min_documents` documents.

    Texts are split on line feeds. A line's key is the line with surrounding whitespace stripped and ASCII
    letters lower-cased. Lines whose key has fewer than `min_chars` code points are always kept. Document
    frequencies come from `index` if given, otherwise from `docs`. Adds the original `n_lines` and `n_dropped`.

    A null text stays null and counts as one empty line. A text with all its lines dropped becomes empty.
    Rows with the same id (including null) and text count as one document.
    """
    if not 1 <= min_documents <= MAX_COUNT or min_chars < 1:
        raise ValueError(
            f"min_documents must be between 1 and {MAX_COUNT}, and min_chars positive"
        )
    blocks = partition_corpus(docs, id_column, text_column, measures=_LINE_COUNT_AGG)
    n_shards = index.n_shards if index else _compute_num_shards(blocks)
    line_hashes_df = _build_line_hash_packets(blocks, n_shards, min_chars)
    index = index or _build_line_index(line_hashes_df, n_shards)

    def probe_shard(shard: pa.Table, mail: pa.Table) -> Columns:
        is_common = _lookup_line_counts(shard, mail) >= min_documents
        return build_reply_packets(
            mail, is_common, keys=numbers(mail, "keys")[is_common]
        )

    common_keys_df = cogroup(
        index.shards,
        "shard",
        n_shards,
        line_hashes_df,
        probe_shard,
        packet_schema(keys="bigint"),
    )
    return blocks.finish(
        common_keys_df,
        _drop_lines,
        {text_column: "string", "n_lines": "bigint", "n_dropped": "bigint"},
    )


class _BlockLines:
    """The flattened lines of a block's documents, with the two 64-bit halves of each normalised line's hash."""

    def __init__(self, block: Block) -> None:
        self.per_document = [text.split(b"\n") for text in block.texts()]
        self.counts = np.array([len(lines) for lines in self.per_document])
        self.normalised = [
            line.strip().lower() for lines in self.per_document for line in lines
        ]
        hash_halves = np.frombuffer(
            b"".join(map(xxh3_128_digest, self.normalised)), "<u8"
        )
        self.keys = hash_halves[::2].astype(np.int64)
        self.checks = hash_halves[1::2]


def _compute_num_shards(blocks: BlockedCorpus) -> int:
    spark = blocks.rows.sparkSession
    return max(
        math.ceil(blocks.observed["lines"] / limits.task_rows(spark)),
        spark.sparkContext.defaultParallelism,
    )


def _build_line_hash_packets(
    blocks: BlockedCorpus, n_shards: int, min_chars: int
) -> DataFrame:
    """Build packets of each block's distinct line hashes and their document frequencies within the block."""

    def count_distinct_lines(block: Block) -> Columns:
        lines = _BlockLines(block)
        doc_indices = np.repeat(np.arange(len(lines.counts)), lines.counts)
        is_long_enough = np.array(
            [len(key.decode(errors="replace")) >= min_chars for key in lines.normalised]
        )
        line_indices = np.flatnonzero(
            is_long_enough & block.is_first_copy()[doc_indices]
        )
        line_indices = line_indices[np.argsort(lines.keys[line_indices], kind="stable")]
        is_new_key = run_start_mask(lines.keys[line_indices])
        counts = np.bincount(
            np.cumsum(is_new_key) - 1,
            is_new_key | run_start_mask(doc_indices[line_indices]),
        ).astype(np.int32)
        keys = lines.keys[line_indices[is_new_key]]
        check_hashes = lines.checks[line_indices[is_new_key]]
        shard_ids = get_shard_ids(check_hashes, n_shards)
        return build_packets(
            block.number,
            shard_ids,
            keys=keys,
            fingerprints=check_hashes.astype(_FINGERPRINT),
            counts=counts,
        )

    return blocks.map(
        count_distinct_lines,
        packet_schema(keys="bigint", fingerprints="int", counts="int"),
    )


def _build_line_index(line_hashes_df: DataFrame, n_shards: int) -> LineIndex:
    def build_shard(mail: pa.Table) -> Columns:
        keys = numbers(mail, "keys").view(np.uint64)
        perfect_hash = PerfectHash.build(keys)
        slots = perfect_hash.numbers_of(keys)
        counts = np.bincount(slots, numbers(mail, "counts"))
        fingerprints = np.zeros(len(counts), _FINGERPRINT)
        fingerprints[slots] = numbers(mail, "fingerprints")
        return {
            "shard": mail["recipient"][:1],
            "n_shards": [n_shards],
            "level_sizes": [perfect_hash.level_sizes],
            "bits": [perfect_hash.bits],
            "fingerprints": [fingerprints.tobytes()],
            "counts": [np.minimum(counts, MAX_COUNT).astype(_COUNT).tobytes()],
        }

    return LineIndex(
        apply_per_shard(line_hashes_df, n_shards, build_shard, _SHARD_SCHEMA), n_shards
    )


def _lookup_line_counts(shard: pa.Table, mail: pa.Table) -> np.ndarray:
    """Look up each probed line's document count in one shard; 0 if the fingerprint shows it is not indexed."""
    (shard_row,) = shard.to_pylist()
    slots = PerfectHash(shard_row["level_sizes"], shard_row["bits"]).numbers_of(
        numbers(mail, "keys").view(np.uint64)
    )
    is_indexed = (slots >= 0) & (
        np.frombuffer(shard_row["fingerprints"], _FINGERPRINT)[slots]
        == numbers(mail, "fingerprints")
    )
    return np.where(is_indexed, np.frombuffer(shard_row["counts"], _COUNT)[slots], 0)


def _drop_lines(block: Block, mail: pa.Table) -> tuple:
    lines = _BlockLines(block)
    keep_masks = np.split(
        find_first_indices(lines.keys, numbers(mail, "keys")) < 0,
        lengths_to_offsets(lines.counts)[1:-1],
    )
    retained_lines = [
        list(compress(doc_lines, mask))
        for doc_lines, mask in zip(lines.per_document, keep_masks)
    ]
    return (
        block.with_nulls([b"\n".join(doc_lines) for doc_lines in retained_lines]),
        lines.counts,
        lines.counts - list(map(len, retained_lines)),
    )
