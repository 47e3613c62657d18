"""NumPy helpers for hashes and spans. A span is a half-open interval [start, end)."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
Span = tuple[int, int]


def hash_values(values: Iterable[bytes | str]) -> np.ndarray:
    """Return the unsigned 64-bit hash of each value."""
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def get_shard_ids(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard ID of each unsigned hash, using only its upper 32 bits."""
    return (((hashes >> 32) * np.uint64(num_shards)) >> 32).astype(np.int64)


def to_short_keys(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Pack each hash's shard ID and lower 32 bits into one key.

    Only the lower 32 bits need to be shuffled. Shard size is bounded, so the collision rate
    does not grow with the corpus.
    """
    return combine_key_parts(get_shard_ids(hashes, num_shards), hashes)


def combine_key_parts(shard_ids: np.ndarray, low_bits: np.ndarray) -> np.ndarray:
    """Build short keys from shard IDs and the lower 32 bits of hashes."""
    return shard_ids.astype(np.int64) << 32 | low_bits.astype(np.uint32)


def find_first_indices(values: np.ndarray, lookup_table: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence in `lookup_table`, or -1 if it is absent."""
    return (
        pc.index_in(values, value_set=pa.array(lookup_table)).fill_null(-1).to_numpy()
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated segment, followed by the total length."""
    return np.cumulative_sum(np.asarray(lengths, np.int64), include_initial=True)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def valid_window_mask(offsets: np.ndarray, window_size: int) -> np.ndarray:
    """Return a mask of the positions in concatenated documents that start a full window within one document."""
    is_valid = np.ones(offsets[-1], bool)
    tail_lengths = np.minimum(np.diff(offsets), window_size - 1)
    is_valid[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
    return is_valid


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> Iterator[list[Span]]:
    """Merge overlapping or adjacent spans, yielding document-relative spans for each document in `offsets`."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    doc_indices = np.searchsorted(offsets, starts, side="right") - 1
    is_span_start = run_start_mask(doc_indices)
    is_span_start[1:] |= starts[1:] > max_ends[:-1]
    doc_indices = doc_indices[is_span_start]
    doc_offsets = offsets[doc_indices]
    spans = list(
        zip(
            (starts[is_span_start] - doc_offsets).tolist(),
            (max_ends[np.roll(is_span_start, -1)] - doc_offsets).tolist(),
        )
    )
    bounds = np.searchsorted(doc_indices, np.arange(len(offsets))).tolist()
    return (spans[lo:hi] for lo, hi in zip(bounds, bounds[1:]))


def remove_spans(text: bytes, spans: Iterable[Span]) -> bytes:
    """Remove the given byte spans from `text`. The spans must be sorted and disjoint."""
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
