"""Removes passages duplicated from an earlier document, using fixed-block anchors to find them.

Each document is split into non-overlapping *anchors* of half a window, so every window contains a complete
anchor. The anchors are indexed, and every n-gram of the same length probes the index. Each hit is
then extended to all full windows that contain it. Windows are grouped by hash and reduced to their
minimum document id, so a passage shared by a million documents never causes a pairwise join. Windows
that occur in an earlier document are merged into maximal duplicate spans.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dosegrid.llm.arrays import (
    GOLDEN_RATIO_64,
    SPANS_TYPE,
    Span,
    remove_spans,
    hash_values,
    combine_key_parts,
    merge_spans,
    mix64,
    lengths_to_offsets,
    find_first_indices,
    concat_ranges,
    get_shard_ids,
    to_short_keys,
    valid_window_mask,
)
from dosegrid.llm.blocks import (
    Block,
    Columns,
    partition_corpus,
    numbers,
    packet_schema,
    build_packets,
    apply_per_shard,
    build_reply_packets,
    get_sender_ids,
)
from dosegrid.llm.rows import NULL_ID

_SHARDS_PER_BLOCK = 0.5
# The two lowest bits of a probe flag whether it is an anchor in its block and whether it repeats there.
_IS_ANCHOR, _IS_REPEATED, _FLAGS = 1, 2, 3
# Windows are sharded by a second hash, so a false positive requires both hashes to collide.
_ROUTING_BASE = np.uint64(0xD1342543DE82EF95)
_WORD_AND_SPACE_RE = re.compile(rb"\S+\s*")


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 13,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every window of `window_words` words that also occurs in a document with a smaller id.

    Words are compared without normalization, and windows are matched against the original input. Removed
    words and their trailing whitespace are deleted; the rest of the text is unchanged. Adds `n_words`,
    `n_removed`, and `removed_spans`, the maximal duplicate spans as zero-based word offsets.

    A null text stays null and has zero words. Duplicates within a document, or between rows with the same
    id, are kept. Rows with a null id are ordered last.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    blocks = partition_corpus(docs, id_column, text_column)
    search = _DuplicateSearch(window_words, blocks.shards(_SHARDS_PER_BLOCK))
    probes = blocks.map(search.probe, packet_schema(probes="int"))
    hits = apply_per_shard(
        probes, search.shards, _match_anchors, packet_schema(probes="int")
    )
    windows = blocks.map_with(
        hits,
        search.extend,
        packet_schema(keys="bigint", ids="bigint", shared="boolean"),
    )
    duplicates = apply_per_shard(
        windows,
        search.shards,
        _find_first_occurrences,
        packet_schema(keys="bigint", ids="bigint"),
    )
    output_types = {
        text_column: "string",
        "n_words": "bigint",
        "n_removed": "bigint",
        "removed_spans": SPANS_TYPE,
    }
    return blocks.finish(duplicates, search.remove, output_types)


class _BlockWords:
    """The concatenated word hashes of a block's documents."""

    def __init__(self, block: Block) -> None:
        doc_hashes = [hash_values(text.split()) for text in block.texts()]
        self.counts = np.array([len(hashes) for hashes in doc_hashes])
        self.offsets = lengths_to_offsets(self.counts)
        self.hashes = np.concatenate(doc_hashes)

    def rolling(self, width: int, base: np.uint64 = GOLDEN_RATIO_64) -> np.ndarray:
        """Return the rolling hash of `width` words at each position. Only windows within one document are valid."""
        window_hashes = self.hashes.copy()
        for step in range(1, min(width, len(window_hashes))):
            window_hashes *= base
            window_hashes[:-step] += self.hashes[step:]
        return mix64(window_hashes)


@dataclass(frozen=True)
class _DuplicateSearch:
    """The three per-block stages of deduplication: probe, extend and remove."""

    window: int
    shards: int

    @property
    def anchor(self) -> int:
        """The maximum anchor length for which every window contains a complete anchor."""
        return (self.window + 1) // 2

    def probe(self, block: Block) -> Columns:
        """Emit the block's distinct anchor-length n-gram keys, flagging anchors and repeats."""
        words = _BlockWords(block)
        keys = self._stretch_keys(words)
        probes, counts = np.unique(
            keys[valid_window_mask(words.offsets, self.anchor)], return_counts=True
        )
        anchor_counts = words.counts // self.anchor
        anchor_starts = np.repeat(
            words.offsets[:-1], anchor_counts
        ) + self.anchor * concat_ranges(np.zeros_like(anchor_counts), anchor_counts)
        probes[np.searchsorted(probes, np.sort(keys[anchor_starts]))] |= _IS_ANCHOR
        probes[counts > 1] |= _IS_REPEATED
        return build_packets(block.number, probes >> 32, probes=probes.astype(np.int32))

    def extend(self, block: Block, mail: pa.Table) -> Columns:
        """Emit the distinct windows that contain an anchor hit, each with its minimum document id in the block."""
        words = _BlockWords(block)
        is_hit = (
            find_first_indices(
                self._stretch_keys(words),
                combine_key_parts(get_sender_ids(mail), numbers(mail, "probes")),
            )
            >= 0
        )
        contains_hit = is_hit.copy()
        for offset in range(1, self.window - self.anchor + 1):
            contains_hit[:-offset] |= is_hit[offset:]
        starts = np.flatnonzero(
            contains_hit & valid_window_mask(words.offsets, self.window)
        )

        ids = np.repeat(block.ids, words.counts)[starts]
        keys, first_indices, group_ids = np.unique(
            words.rolling(self.window)[starts], return_index=True, return_inverse=True
        )
        is_shared = np.bincount(group_ids, ids != ids[first_indices][group_ids]) > 0
        shard_ids = get_shard_ids(
            words.rolling(self.window, _ROUTING_BASE)[starts[first_indices]],
            self.shards,
        )
        return build_packets(
            block.number,
            shard_ids,
            keys=keys.view(np.int64),
            ids=ids[first_indices],
            shared=is_shared,
        )

    def remove(self, block: Block, mail: pa.Table) -> tuple:
        """Merge the windows that occur in an earlier document into maximal spans, and remove them."""
        words = _BlockWords(block)
        match_indices = find_first_indices(
            words.rolling(self.window).view(np.int64), numbers(mail, "keys")
        )
        starts = np.flatnonzero(
            (match_indices >= 0) & valid_window_mask(words.offsets, self.window)
        )
        starts = starts[
            numbers(mail, "ids")[match_indices[starts]]
            < np.repeat(block.ids, words.counts)[starts]
        ]
        duplicate_spans = list(merge_spans(starts, starts + self.window, words.offsets))
        texts = [
            _remove_word_spans(text, spans)
            for text, spans in zip(block.texts(), duplicate_spans)
        ]
        removed_counts = [
            sum(end - start for start, end in spans) for spans in duplicate_spans
        ]
        return block.with_nulls(texts), words.counts, removed_counts, duplicate_spans

    def _stretch_keys(self, words: _BlockWords) -> np.ndarray:
        return to_short_keys(words.rolling(self.anchor), self.shards) & ~_FLAGS


def _match_anchors(mail: pa.Table) -> Columns:
    """Index a shard's anchors, and report those that occur more than once to every block that contains them."""
    flagged_probes = numbers(mail, "probes")
    probes = flagged_probes & ~_FLAGS
    anchor_indices = find_first_indices(probes, probes[flagged_probes & _IS_ANCHOR > 0])
    hits = np.flatnonzero(anchor_indices >= 0)
    occurrences = np.bincount(
        anchor_indices[hits], 1 + (flagged_probes[hits] & _IS_REPEATED > 0)
    )
    hits = hits[occurrences[anchor_indices[hits]] > 1]
    return build_reply_packets(mail, hits, probes=probes[hits])


def _find_first_occurrences(mail: pa.Table) -> Columns:
    """Send each window's global minimum document id to the blocks that contain it in a later document."""
    keys = numbers(mail, "keys")
    ids = numbers(mail, "ids")
    distinct_keys, group_ids = np.unique(keys, return_inverse=True)
    min_ids = np.full(len(distinct_keys), NULL_ID)
    np.minimum.at(min_ids, group_ids, ids)
    is_duplicate = numbers(mail, "shared") | (ids > min_ids[group_ids])
    return build_reply_packets(
        mail,
        is_duplicate,
        keys=keys[is_duplicate],
        ids=min_ids[group_ids[is_duplicate]],
    )


def _remove_word_spans(text: bytes, spans: list[Span]) -> bytes:
    if not spans:
        return text
    word_offsets = [
        *(word.start() for word in _WORD_AND_SPACE_RE.finditer(text)),
        len(text),
    ]
    return remove_spans(
        text, ((word_offsets[start], word_offsets[end]) for start, end in spans)
    )
