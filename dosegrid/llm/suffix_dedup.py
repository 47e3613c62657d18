"""Removes byte strings duplicated from an earlier document, using a depth-limited radix sort of suffixes.

Suffixes are sorted on their first `depth` bytes only, most significant digit first. Those still tied
after the last pass are exactly the duplicate windows, so hash collisions cannot cause false matches.

To distribute the sort, equal windows must reach the same task. Windows are sharded by their *minimizer*,
the smallest hash among their half-length substrings. Adjacent windows usually share a minimizer, so they
are shuffled together as one *run* of bytes. Minimizers are counted first. One that occurs only once cannot
belong to a duplicate window, so its run is not shuffled. A very frequent one is a hot key that would skew
its shard, so its windows are hash-partitioned individually across all shards.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from dosegrid.llm.arrays import (
    GOLDEN_RATIO_64,
    SPANS_TYPE,
    remove_spans,
    run_start_mask,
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
    totals_from,
)
from dosegrid.plans import limits

_COUNTING_SHARDS_PER_BLOCK = 0.5
_SORTING_SHARDS_PER_BLOCK = 4
# Minimizers are computed in slices of this size to keep the working arrays in the CPU cache.
_SLICE_BYTES = 1 << 15
_WORD_BYTES = 8
_MIN_COMPRESSION_BYTES = 400


def remove_repeated_bytes(
    docs: DataFrame,
    depth: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every window of `depth` bytes that also occurs in a document with a smaller id.

    Texts are treated as UTF-8, matches never cross documents, and windows are matched against the original
    input. Removal may split a character, so the text column is replaced by the binary `kept_bytes`. Also adds
    `n_bytes`, `n_removed`, and `removed_spans`, the maximal removed spans as zero-based byte offsets.

    A null text has zero bytes and null `kept_bytes`. Duplicates within a document, or between rows with
    the same id, are kept. Rows with a null id are ordered last.
    """
    if depth < 1:
        raise ValueError("depth must be positive")
    blocks = partition_corpus(docs, id_column, text_column)
    counting_shards = blocks.shards(_COUNTING_SHARDS_PER_BLOCK)
    sorting_shards = blocks.shards(_SORTING_SHARDS_PER_BLOCK)
    search = _DuplicateSearch(
        depth,
        counting_shards,
        sorting_shards,
        crowd_windows=limits.task_rows(docs.sparkSession),
    )

    minimizers = blocks.map(
        search.count_minimizers, packet_schema(keys="int", counts="int")
    )
    sum_counts = partial(totals_from, at_least=2)
    repeated_minimizers = apply_per_shard(
        minimizers,
        counting_shards,
        sum_counts,
        packet_schema(keys="int", counts="bigint"),
    )
    run_schema = packet_schema(
        is_copy="boolean", ids="bigint", starts="int", lengths="int"
    )
    runs = blocks.map_with(
        repeated_minimizers, search.send_runs, f"contents binary, {run_schema}"
    )
    duplicates = apply_per_shard(
        runs,
        sorting_shards,
        search.sort_shard,
        packet_schema(starts="int", lengths="int"),
    )
    output_types = {
        "kept_bytes": "binary",
        "n_bytes": "bigint",
        "n_removed": "bigint",
        "removed_spans": SPANS_TYPE,
    }
    return blocks.finish(duplicates, _remove_duplicate_spans, output_types)


def find_tied_suffixes(
    data: bytes, suffixes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Radix-sort the given suffixes of `data` on their first `depth` bytes, and return those still tied.

    Returns their positions in sorted order, and a mask marking the start of each group of equal windows.
    A digit is eight bytes. Each pass reorders only the groups whose members differ in the next digit.
    """
    words = _sliding_uint64(data, ">u8")
    suffixes = suffixes.copy()
    is_group_start = np.arange(len(suffixes)) == 0
    for offset in range(0, depth, _WORD_BYTES):
        digits = words[offset:][suffixes] >> 8 * max(offset + _WORD_BYTES - depth, 0)
        bounds = np.append(np.flatnonzero(is_group_start), len(is_group_start))
        groups_to_split = (
            np.searchsorted(
                bounds, np.flatnonzero(run_start_mask(digits) & ~is_group_start)
            )
            - 1
        )
        groups_to_split = groups_to_split[run_start_mask(groups_to_split)]
        sizes = bounds[groups_to_split + 1] - bounds[groups_to_split]
        indices = concat_ranges(bounds[groups_to_split], sizes)
        order = indices[
            _argsort_within_groups(np.repeat(groups_to_split, sizes), digits[indices])
        ]
        suffixes[indices] = suffixes[order]
        is_group_start[indices] |= run_start_mask(digits[order])
    is_tied = ~(is_group_start & np.roll(is_group_start, -1))
    return suffixes[is_tied], is_group_start[is_tied]


class _MinimizerRuns:
    """A block's bytes, with adjacent windows that share a minimizer grouped into runs."""

    def __init__(self, block: Block, depth: int) -> None:
        texts = block.texts()
        self.data = b"".join(texts)
        self.offsets = lengths_to_offsets(list(map(len, texts)))
        valid_mask = valid_window_mask(self.offsets, depth)
        slices = [
            self._runs_from(slice_start, valid_mask, depth)
            for slice_start in range(0, len(self.data) + 1, _SLICE_BYTES)
        ]
        starts, window_counts, minimizers = map(np.concatenate, zip(*slices))

        # Only periodic text exceeds this length. Splitting such a run yields duplicate chunks, each counted separately.
        max_length = _max_run_length(depth)
        chunk_counts = -(-window_counts // max_length)
        chunk_offsets = max_length * concat_ranges(
            np.zeros_like(chunk_counts), chunk_counts
        )
        self.starts = np.repeat(starts, chunk_counts) + chunk_offsets
        self.windows = np.minimum(
            np.repeat(window_counts, chunk_counts) - chunk_offsets, max_length
        )
        self.minimizers = mix64(np.repeat(minimizers, chunk_counts))

    def _runs_from(
        self, slice_start: int, valid_mask: np.ndarray, depth: int
    ) -> tuple[np.ndarray, ...]:
        valid_mask = valid_mask[slice_start : slice_start + _SLICE_BYTES]
        num_bytes = len(valid_mask) + depth - 1
        minimizers = _compute_minimizers(
            self.data[slice_start : slice_start + num_bytes].ljust(num_bytes), depth
        )
        starts = np.flatnonzero(run_start_mask(minimizers) | run_start_mask(valid_mask))
        window_counts = np.diff(starts, append=len(valid_mask))
        is_valid_run = valid_mask[starts]
        return (
            slice_start + starts[is_valid_run],
            window_counts[is_valid_run],
            minimizers[starts[is_valid_run]],
        )

    def bytes_of(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return the bytes of the given spans of the block."""
        data = self.data
        return pa.array(
            [
                data[start:end]
                for start, end in zip(starts.tolist(), (starts + lengths).tolist())
            ],
            pa.binary(),
        )


@dataclass(frozen=True)
class _DuplicateSearch:
    """The per-block and per-shard stages. A minimizer is a hot key if its window count may exceed `crowd_windows`."""

    depth: int
    counting_shards: int
    sorting_shards: int
    crowd_windows: int

    def count_minimizers(self, block: Block) -> Columns:
        """Count the runs for each distinct minimizer in the block."""
        keys = to_short_keys(
            _MinimizerRuns(block, self.depth).minimizers, self.counting_shards
        )
        keys, counts = np.unique(keys, return_counts=True)
        return build_packets(
            block.number, keys >> 32, keys=keys.astype(np.int32), counts=counts
        )

    def send_runs(self, block: Block, mail: pa.Table) -> Columns:
        """Route the runs whose minimizer occurs more than once to their sorting shards.

        A run that duplicates one in an earlier document of the block is represented in the sort by that
        earlier copy. The duplicate is sent to an arbitrary shard without its payload and is removed in full.
        """
        runs = _MinimizerRuns(block, self.depth)
        repeated_keys = combine_key_parts(get_sender_ids(mail), numbers(mail, "keys"))
        match_indices = find_first_indices(
            to_short_keys(runs.minimizers, self.counting_shards), repeated_keys
        )
        global_counts = np.append(numbers(mail, "counts"), 0)[match_indices]
        is_hot = global_counts * _max_run_length(self.depth) > self.crowd_windows
        is_unsplit = (global_counts > 0) & ~is_hot

        hot_window_starts = concat_ranges(runs.starts[is_hot], runs.windows[is_hot])
        starts = np.concatenate([runs.starts[is_unsplit], hot_window_starts])
        lengths = (
            np.concatenate([runs.windows[is_unsplit], np.ones_like(hot_window_starts)])
            + self.depth
            - 1
        )
        ids = block.ids[np.searchsorted(runs.offsets, starts, side="right") - 1]
        contents = runs.bytes_of(starts, lengths)
        shard_keys = np.concatenate(
            [
                runs.minimizers[is_unsplit],
                hash_values(contents[np.count_nonzero(is_unsplit) :].to_pylist()),
            ]
        )

        is_copy = ids > ids[pc.index_in(contents, value_set=contents).to_numpy()]
        shard_ids = get_shard_ids(
            np.where(is_copy, mix64(starts.astype(np.uint64)), shard_keys),
            self.sorting_shards,
        )
        metadata = {
            "is_copy": is_copy,
            "ids": ids,
            "starts": starts,
            "lengths": lengths,
        }
        packets = build_packets(
            block.number,
            shard_ids,
            contents=pc.if_else(is_copy, b"", contents),
            **metadata,
        )
        return {
            **packets,
            "contents": list(
                map(
                    _compress_payload,
                    pc.binary_join(packets["contents"], b"").to_pylist(),
                )
            ),
        }

    def sort_shard(self, mail: pa.Table) -> Columns:
        """Sort the windows of a shard's runs, and send each block its spans that occur in an earlier document."""
        is_copy, ids, starts, lengths = (
            numbers(mail, field) for field in ("is_copy", "ids", "starts", "lengths")
        )
        sizes = np.where(is_copy, 0, lengths)
        offsets = lengths_to_offsets(sizes)
        window_counts = np.maximum(sizes - self.depth + 1, 0)
        suffixes = concat_ranges(offsets[:-1], window_counts)
        byte_to_run = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)

        tied_suffixes, is_group_start = find_tied_suffixes(
            b"".join(map(_decompress_payload, mail["contents"].to_pylist())),
            suffixes,
            self.depth,
        )
        doc_ids = ids[byte_to_run[tied_suffixes]]
        duplicates = np.sort(
            tied_suffixes[
                doc_ids
                > np.minimum.reduceat(doc_ids, np.flatnonzero(is_group_start))[
                    np.cumsum(is_group_start) - 1
                ]
            ]
        )

        run_indices = byte_to_run[duplicates]
        first_indices = np.flatnonzero(
            run_start_mask(duplicates - np.arange(len(duplicates)))
            | run_start_mask(run_indices)
        )
        span_starts = (
            starts[run_indices[first_indices]]
            + duplicates[first_indices]
            - offsets[run_indices[first_indices]]
        )
        span_lengths = np.diff(first_indices, append=len(duplicates)) + self.depth - 1
        copy_indices = np.flatnonzero(is_copy)
        return build_reply_packets(
            mail,
            np.concatenate([run_indices[first_indices], copy_indices]),
            starts=np.concatenate([span_starts, starts[copy_indices]]),
            lengths=np.concatenate([span_lengths, lengths[copy_indices]]),
        )


def _argsort_within_groups(groups: np.ndarray, digits: np.ndarray) -> np.ndarray:
    """Argsort by group, then by digit. Two plain sorts are several times faster than NumPy's `lexsort`."""
    digit_order = np.argsort(digits)
    return digit_order[
        np.sort(groups[digit_order] << 32 | np.arange(len(digits))) & 0xFFFFFFFF
    ]


def _compress_payload(contents: bytes) -> bytes:
    """Compress a payload if it is large enough, and prepend a flag byte. Spark's own codec gains little on text."""
    return (
        b"\1" + zstandard.compress(contents, 1)
        if len(contents) >= _MIN_COMPRESSION_BYTES
        else b"\0" + contents
    )


def _decompress_payload(packed: bytes) -> bytes:
    return zstandard.decompress(packed[1:]) if packed[0] else packed[1:]


def _ngram_bytes(depth: int) -> int:
    """Return the minimizer n-gram length: about half of `depth`, rounded down to whole 8-byte words if possible."""
    half = (depth + 1) // 2
    return half - half % _WORD_BYTES or half


def _max_run_length(depth: int) -> int:
    return depth - _ngram_bytes(depth) + 1


def _sliding_uint64(data: bytes, dtype: str) -> np.ndarray:
    """Read the eight bytes at each offset as one integer, zero-padded past the end."""
    return np.ndarray(len(data), dtype, data + bytes(_WORD_BYTES), strides=1)


def _compute_minimizers(data: bytes, depth: int) -> np.ndarray:
    """Compute the minimizer of each window of `depth` bytes."""
    ngram_size = _ngram_bytes(depth)
    words = _sliding_uint64(data, "<u8") & np.uint64(
        256 ** min(ngram_size, _WORD_BYTES) - 1
    )
    hashes = np.zeros(len(data) - ngram_size + 1, np.uint64)
    for offset in range(0, ngram_size, _WORD_BYTES):
        hashes ^= hashes >> 32
        hashes += words[offset : offset + len(hashes)]
        hashes *= GOLDEN_RATIO_64
    covered = 1
    ngrams_per_window = _max_run_length(depth)
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _remove_duplicate_spans(block: Block, mail: pa.Table) -> tuple:
    texts = block.texts()
    starts = numbers(mail, "starts")
    sizes = list(map(len, texts))
    duplicate_spans = list(
        merge_spans(
            starts, starts + numbers(mail, "lengths"), lengths_to_offsets(sizes)
        )
    )
    deduped_texts = [
        remove_spans(text, spans) for text, spans in zip(texts, duplicate_spans)
    ]
    return (
        block.with_nulls(deduped_texts),
        sizes,
        [size - len(text) for size, text in zip(sizes, deduped_texts)],
        duplicate_spans,
    )
