"""Encodes a block's documents as token ids, using a vocabulary file from the `tokenizers` library."""

from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Encoding, Tokenizer

from dosegrid.llm.arrays import hash_values, lengths_to_offsets, get_shard_ids
from dosegrid.llm.blocks import (
    Block,
    BlockedCorpus,
    Columns,
    numbers,
    packet_schema,
    build_packets,
    apply_per_shard,
)

# Token ids are stored as raw bytes of this dtype, so training code can memory-map them directly.
TOKEN_ID_DTYPE = np.dtype("<u4")

_SHARDS_PER_BLOCK = 0.25
_WORDS_PER_CALL = 32


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition that is serialized with each task, so executors do not need the file.

    Set `by_word` for a tokenizer that discards whitespace and encodes each word independently. Each distinct
    word in the corpus is then encoded only once, which produces the same ids many times faster.
    """

    definition: str
    by_word: bool = False

    @classmethod
    def load(cls, path: str | Path, by_word: bool = False) -> "Vocabulary":
        """Load a tokenizer's JSON file on the driver."""
        return cls(Path(path).read_text(encoding="utf-8"), by_word)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: Iterable[bytes]) -> Iterator[bytes]:
        """Yield the token ids of each text, without special tokens. Invalid UTF-8 is decoded as U+FFFD."""
        for text in texts:
            yield np.array(
                self._encoding(text.decode(errors="replace")).ids, TOKEN_ID_DTYPE
            ).tobytes()

    def encode_words(self, words: Iterable[bytes]) -> pa.Array:
        """Return the token ids of each word, as in `encode`. Words are batched because tokenizer calls are expensive."""
        ids, offsets = array("I"), array("i", [0])
        for batch in batched(
            (word.decode(errors="replace") for word in words), _WORDS_PER_CALL
        ):
            encoding = self._encoding(" ".join(batch))
            token_starts = [start for start, _ in encoding.offsets]
            offsets.extend(
                len(ids) + bisect_left(token_starts, boundary)
                for boundary in accumulate(len(word) + 1 for word in batch)
            )
            ids.extend(encoding.ids)
        return _to_binary_array(
            np.asarray(offsets) * TOKEN_ID_DTYPE.itemsize,
            np.asarray(ids, TOKEN_ID_DTYPE).tobytes(),
        )

    def _encoding(self, text: str) -> Encoding:
        return self._tokenizer.encode(text, add_special_tokens=False)


def encode_distinct_words(blocks: BlockedCorpus, vocabulary: Vocabulary) -> DataFrame:
    """Return the token ids of each block's distinct words. Each word is encoded once, on its shard.

    A block sends each shard its words as one space-delimited string. The reply holds their concatenated
    `ids` in the same order, and the per-word byte `sizes` needed to split them.
    """
    num_shards = blocks.shards(_SHARDS_PER_BLOCK)

    def build_requests(block: Block) -> Columns:
        words = pc.unique(_split_words(block).flatten())
        packets = build_packets(
            block.number, _get_word_shards(words, num_shards), words=words
        )
        return {**packets, "words": pc.binary_join(packets["words"], b" ")}

    def encode_shard(packets: pa.Table) -> Columns:
        requested_words = pc.split_pattern(packets["words"].combine_chunks(), b" ")
        words = requested_words.flatten().dictionary_encode()
        ids = vocabulary.encode_words(
            words.dictionary.to_numpy(zero_copy_only=False)
        ).take(words.indices)
        return {
            "recipient": packets["sender"],
            "sender": packets["recipient"],
            "shards": [num_shards] * packets.num_rows,
            "ids": pc.binary_join(
                pa.ListArray.from_arrays(requested_words.offsets, ids), b""
            ),
            "sizes": pa.ListArray.from_arrays(
                requested_words.offsets, pc.binary_length(ids)
            ),
        }

    requests = blocks.map(build_requests, f"{packet_schema()}, words binary")
    return apply_per_shard(
        requests,
        num_shards,
        encode_shard,
        f"shards int, ids binary, {packet_schema(sizes='int')}",
    )


def assemble_token_ids(block: Block, packets: pa.Table) -> Iterable[bytes]:
    """Assemble the token ids of each document in a block from the replies of `encode_distinct_words`."""
    packets = packets.sort_by("sender")
    doc_words = _split_words(block)
    word_token_ids = _to_binary_array(
        lengths_to_offsets(numbers(packets, "sizes")),
        b"".join(packets["ids"].to_pylist()),
    )
    words = doc_words.flatten().dictionary_encode()
    reply_indices = (
        pc.rank(
            _get_word_shards(words.dictionary, packets["shards"][0].as_py()),
            tiebreaker="first",
        ).to_numpy()
        - 1
    )
    ids = word_token_ids.take(reply_indices).take(words.indices)
    return pc.binary_join(
        pa.ListArray.from_arrays(doc_words.offsets, ids), b""
    ).to_pylist()


def _split_words(block: Block) -> pa.ListArray:
    """Split each document into words. Leading or trailing whitespace, or an empty text, produces an empty word."""
    texts = block.rows["text"].fill_null(b"").combine_chunks().view(pa.string())
    return pc.ascii_split_whitespace(texts).cast(pa.list_(pa.binary()))


def _get_word_shards(words: pa.Array, num_shards: int) -> np.ndarray:
    return get_shard_ids(hash_values(words.to_numpy(zero_copy_only=False)), num_shards)


def _to_binary_array(offsets: np.ndarray, data: bytes) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
