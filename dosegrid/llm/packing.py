"""Packs documents into training sequences using online Sum-of-Squares bin packing (Csirik et al., 2006).

The algorithm counts the partially filled sequences at each fill level and places each incoming document
so as to minimize the sum of the squared counts. This keeps gaps of all sizes available, so most later
documents find an exact fit.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dosegrid.functions.sql import aggregate, project
from dosegrid.llm.blocks import Block, Columns, partition_corpus
from dosegrid.llm.rows import NULL_ID
from dosegrid.llm.tokens import (
    TOKEN_ID_DTYPE,
    Vocabulary,
    encode_distinct_words,
    assemble_token_ids,
)

_PIECE_SCHEMA = "id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
_SEQUENCE_BITS = 32
_INFEASIBLE_COST = 2**30


class Piece(NamedTuple):
    """A span of `length` consecutive tokens in a document, beginning at offset `start`."""

    document: int
    start: int
    length: int


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = 2048,
    max_padding: float = 0.005,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append `end_id`, and pack the result into sequences of at most `capacity` tokens.

    Returns one row per document piece: the id, `start`, `length`, `doc_tokens`, `sequence_id`, `offset`
    within the sequence, and `ids` as little-endian 32-bit integers. Other input columns are ignored.

    Each corpus block is packed independently in id order, so the result does not depend on the input's
    storage layout. Documents longer than `capacity` are split. If a block's padding ratio still exceeds
    `max_padding` after packing, its least-filled sequences are split up to fill the largest gaps.
    Set `max_padding` to 1 to disable this compaction.

    A null or empty text produces the single token `end_id`. Rows with null or duplicate ids are also packed.
    """
    if capacity < 1 or not 0 <= max_padding <= 1:
        raise ValueError("capacity must be positive and max_padding between 0 and 1")
    blocks = partition_corpus(
        project(docs, id_column, text_column), id_column, text_column, fill_cores=False
    )
    end_token = np.array([end_id], TOKEN_ID_DTYPE).tobytes()

    def pack(block: Block, encoded_docs: Iterable[bytes]) -> Columns:
        return _pack_block(
            block, [ids + end_token for ids in encoded_docs], capacity, max_padding
        )

    if vocabulary.by_word:
        encoded_words = encode_distinct_words(blocks, vocabulary)
        pieces = blocks.map_with(
            encoded_words,
            lambda block, packets: pack(block, assemble_token_ids(block, packets)),
            _PIECE_SCHEMA,
        )
    else:
        pieces = blocks.map(
            lambda block: pack(block, vocabulary.encode(block.texts())), _PIECE_SCHEMA
        )
    return pieces.withColumnRenamed("id", id_column)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with `n_tokens`, `boundaries` (piece start offsets) and padded `ids`."""
    sorted_pieces_expr = "array_sort(collect_list(struct(`offset`, ids)))"
    sequences = aggregate(
        pieces, ["sequence_id"], n_tokens="sum(length)", pieces=sorted_pieces_expr
    )
    concat_expr = "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids))"
    pad_hex = np.array([pad_id], TOKEN_ID_DTYPE).tobytes().hex()
    padded_expr = (
        f"rpad({concat_expr}, {capacity * TOKEN_ID_DTYPE.itemsize}, X'{pad_hex}')"
    )
    return project(
        sequences,
        "sequence_id",
        "n_tokens",
        boundaries="pieces.`offset`",
        ids=padded_expr,
    )


def pack_by_sum_of_squares(pieces: Iterable[Piece], capacity: int) -> list[list[Piece]]:
    """Assign pieces to sequences in arrival order, breaking ties in favor of the highest fill level."""
    sequences: list[list[Piece]] = []
    open_by_level: defaultdict[int, list[list[Piece]]] = defaultdict(list)
    # Change in the sum of squares when a sequence leaves or enters each level. Empty and full sequences are excluded.
    leave_cost = np.full(capacity + 1, _INFEASIBLE_COST, np.int32)
    enter_cost = np.ones(capacity + 1, np.int32)
    leave_cost[0] = enter_cost[capacity] = 0

    for piece in pieces:
        max_level = capacity - piece.length
        costs = leave_cost[: max_level + 1] + enter_cost[piece.length :]
        level = max_level - int(costs[::-1].argmin())
        if level == 0:
            sequences.append([])
        sequence = open_by_level[level].pop() if level else sequences[-1]
        sequence.append(piece)
        open_by_level[level + piece.length].append(sequence)
        for changed_level in (level, level + piece.length):
            if 0 < changed_level < capacity:
                count = len(open_by_level[changed_level])
                leave_cost[changed_level] = 1 - 2 * count if count else _INFEASIBLE_COST
                enter_cost[changed_level] = 1 + 2 * count
    return sequences


def compact_sequences(
    sequences: list[list[Piece]], capacity: int, max_padding: float
) -> list[list[Piece]]:
    """Redistribute the least-filled sequences into the others' gaps, removing as few as needed to meet `max_padding`."""
    total_tokens = sum(map(_count_tokens, sequences))
    max_sequences = (
        math.floor(total_tokens / (capacity * (1 - max_padding)))
        if max_padding < 1
        else len(sequences)
    )
    n_excess = len(sequences) - max(max_sequences, math.ceil(total_tokens / capacity))
    if n_excess <= 0:
        return sequences
    sorted_sequences = sorted(sequences, key=_count_tokens)
    unassigned = [
        piece for sequence in sorted_sequences[:n_excess] for piece in sequence
    ]
    for sequence in sorted_sequences[n_excess:]:
        gap = capacity - _count_tokens(sequence)
        while gap and unassigned:
            document, start, length = unassigned.pop()
            n_moved = min(gap, length)
            sequence.append(Piece(document, start, n_moved))
            if n_moved < length:
                unassigned.append(Piece(document, start + n_moved, length - n_moved))
            gap -= n_moved
    return sorted_sequences[n_excess:]


def _count_tokens(sequence: list[Piece]) -> int:
    return sum(piece.length for piece in sequence)


def _split_into_pieces(lengths: list[int], capacity: int) -> Iterator[Piece]:
    for document, length in enumerate(lengths):
        for start in range(0, length, capacity):
            yield Piece(document, start, min(capacity, length - start))


def _pack_block(
    block: Block, encoded_docs: list[bytes], capacity: int, max_padding: float
) -> Columns:
    itemsize = TOKEN_ID_DTYPE.itemsize
    doc_lengths = [len(ids) // itemsize for ids in encoded_docs]
    sequences = compact_sequences(
        pack_by_sum_of_squares(_split_into_pieces(doc_lengths, capacity), capacity),
        capacity,
        max_padding,
    )
    pieces = [piece for sequence in sequences for piece in sequence]
    doc_indices, starts, lengths = np.array(pieces).T
    sequence_indices = np.repeat(np.arange(len(sequences)), list(map(len, sequences)))
    block_offsets = np.cumsum(lengths) - lengths
    return {
        "id": pa.array(block.ids[doc_indices], mask=block.ids[doc_indices] == NULL_ID),
        "start": starts,
        "length": lengths,
        "doc_tokens": np.array(doc_lengths)[doc_indices],
        "sequence_id": (block.number << _SEQUENCE_BITS) + sequence_indices,
        "offset": block_offsets
        - block_offsets[np.searchsorted(sequence_indices, sequence_indices)],
        "ids": [
            encoded_docs[row][start * itemsize : (start + length) * itemsize]
            for row, start, length in pieces
        ],
    }
