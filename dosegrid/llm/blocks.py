"""Corpus-wide per-document statistics, computed with a single shuffle of the texts.

Documents are hash-partitioned into *blocks* of a few megabytes, so a large source or group of duplicates
cannot skew a task. Each block sends its distinct keys once to the *shard* that owns them. The shard
aggregates by key and replies only with the results that the block needs. A key that occurs in every
document therefore costs its shard one entry per block, not one per document.

Entries are exchanged as *packets*: rows with a `recipient`, a `sender` and one array per field. Spark
reuses the text shuffle for every step, and each step is a pure function of its sorted input, so a task
retried after an executor loss produces the same result.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dosegrid.functions.sql import aggregate, with_columns, quote
from dosegrid.llm.arrays import run_start_mask, lengths_to_offsets
from dosegrid.llm.rows import (
    DOCUMENT_KEY,
    get_passthrough_columns,
    fold,
    restore_columns,
)
from dosegrid.plans import limits

BLOCK_BYTES_CONF = "spark.dosegrid.llm.blockBytes"

# Per-row overhead on top of the text, so that blocks of empty texts are also bounded in size.
_ROW_BYTES = 64
_GROUPS_PER_TASK = 16

Columns = Mapping[str, Any]


class Block:
    """The documents of one block within a task, sorted by id."""

    def __init__(self, rows: pa.Table) -> None:
        self.rows = rows.sort_by([(name, "ascending") for name in DOCUMENT_KEY])
        self.number: int = rows["block"][0].as_py()
        self.ids: np.ndarray = self.rows["id"].to_numpy()

    def texts(self) -> list[bytes]:
        """Return each row's text as UTF-8 bytes, treating null as empty."""
        return self.rows["text"].fill_null(b"").to_pylist()

    def is_first_copy(self) -> np.ndarray:
        """Return a mask that is False for rows that duplicate an earlier row's id and text."""
        return run_start_mask(self.ids) | run_start_mask(self.rows["digest"].to_numpy())

    def with_nulls(self, texts: Sequence[bytes]) -> pa.Array:
        """Convert edited texts to an Arrow array that is null wherever the input text was null."""
        return pa.array(texts, pa.binary(), mask=self.rows["text"].is_null().to_numpy())


@dataclass(frozen=True)
class BlockedCorpus:
    """A corpus partitioned into `count` blocks. `size` is measured in full blocks; `names` lists the input columns."""

    rows: DataFrame
    names: Sequence[str]
    count: int
    size: float
    observed: Mapping[str, Any]

    def shards(self, shards_per_block: float) -> int:
        """Return a shard count that scales with the corpus size, keeping the load per shard constant."""
        return max(
            math.ceil(self.size * shards_per_block),
            self.rows.sparkSession.sparkContext.defaultParallelism,
        )

    def map(self, func: Callable[[Block], Columns], schema: str) -> DataFrame:
        """Apply `func` to each block and return the resulting rows."""
        return _apply_per_group(
            _group_by_dense_key(self.rows, "block", self.count),
            lambda rows: func(Block(rows)),
            schema,
        )

    def map_with(
        self,
        replies: DataFrame,
        func: Callable[[Block, pa.Table], Columns],
        schema: str | StructType,
    ) -> DataFrame:
        """Apply `func` to each block together with the replies addressed to it."""
        return cogroup(
            self.rows,
            "block",
            self.count,
            replies,
            lambda rows, mail: func(Block(rows), mail),
            schema,
        )

    def finish(
        self,
        replies: DataFrame,
        func: Callable[[Block, pa.Table], Sequence],
        output_types: Columns,
    ) -> DataFrame:
        """Return the input rows with the columns computed by `func`, named and typed in order by `output_types`."""
        aliases = {
            name: f"result_{position}" for position, name in enumerate(output_types)
        }
        result_schema = StructType.fromDDL(
            ", ".join(
                f"{aliases[name]} {data_type}"
                for name, data_type in output_types.items()
            )
        )
        passthrough_columns = get_passthrough_columns(self.rows)

        def apply_with_passthrough(block: Block, mail: pa.Table) -> Columns:
            computed = dict(zip(result_schema.names, func(block, mail), strict=True))
            return {name: block.rows[name] for name in passthrough_columns} | computed

        schema = StructType(
            [*self.rows.select(*passthrough_columns).schema, *result_schema]
        )
        return restore_columns(
            self.map_with(replies, apply_with_passthrough, schema), self.names, aliases
        )


def partition_corpus(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    roles: Mapping[str, str] | None = None,
    measures: Mapping[str, str] | None = None,
    fill_cores: bool = True,
) -> BlockedCorpus:
    """Measure a corpus and hash-partition it into blocks. Rows with the same id and text share a block.

    `roles` names additional columns that tasks need. `measures` are aggregates over `text`, computed in the
    same scan as the corpus size. With `fill_cores`, a small corpus is split into smaller blocks, one per core.
    """
    spark = docs.sparkSession
    folded_df = fold(docs, id_column, text_column, **roles or {})
    total_bytes_expr = (
        f"coalesce(sum(coalesce(octet_length(text), 0) + {_ROW_BYTES}L), 0)"
    )
    stats = (
        aggregate(folded_df, [], bytes=total_bytes_expr, **measures or {})
        .first()
        .asDict()
    )
    size_in_blocks = stats["bytes"] / int(
        spark.conf.get(BLOCK_BYTES_CONF, str(8 * 1024 * 1024))
    )
    n_blocks = max(
        math.ceil(size_in_blocks),
        spark.sparkContext.defaultParallelism if fill_cores else 1,
    )
    blocked_df = with_columns(
        folded_df,
        text="binary(text)",
        block=f"int(pmod(xxhash64(id, digest), {n_blocks}))",
    )
    return BlockedCorpus(blocked_df, docs.columns, n_blocks, size_in_blocks, stats)


def apply_per_shard(
    packets_df: DataFrame,
    n_shards: int,
    func: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply `func` to each shard's packets, sorted by sender."""
    return _apply_per_group(
        _group_by_dense_key(packets_df, "recipient", n_shards),
        lambda mail: func(mail.sort_by("sender")),
        schema,
    )


def cogroup(
    df: DataFrame,
    key: str,
    n_groups: int,
    packets_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str | StructType,
) -> DataFrame:
    """For each key below `n_groups`, apply `func` to its rows in `df` and the packets addressed to it.

    Packets addressed to a key with no rows in `df` are dropped.
    """
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_group(rows: pa.Table, mail: pa.Table) -> pa.Table:
        return (
            _to_arrow_table(func(rows, mail), arrow_schema)
            if rows.num_rows
            else arrow_schema.empty_table()
        )

    return (
        _group_by_dense_key(df, key, n_groups)
        .cogroup(_group_by_dense_key(packets_df, "recipient", n_groups))
        .applyInArrow(process_group, spark_schema)
    )


def packet_schema(**fields: str) -> str:
    """Return the DDL schema for packets whose entries have the given fields."""
    return ", ".join(
        [
            "recipient int",
            "sender int",
            *(f"{name} array<{data_type}>" for name, data_type in fields.items()),
        ]
    )


def build_packets(
    sender: int, recipients: np.ndarray, **fields: np.ndarray | pa.Array
) -> Columns:
    """Group entries into one packet per recipient."""
    order = np.argsort(recipients, kind="stable")
    unique_recipients, sizes = np.unique(recipients, return_counts=True)
    offsets = pa.array(lengths_to_offsets(sizes), pa.int32())
    list_arrays = {
        name: pa.ListArray.from_arrays(offsets, pc.take(values, order))
        for name, values in fields.items()
    }
    return {
        "recipient": unique_recipients,
        "sender": np.full(len(unique_recipients), sender),
        **list_arrays,
    }


def build_reply_packets(
    mail: pa.Table, selected: np.ndarray, **fields: np.ndarray | pa.Array
) -> Columns:
    """Build reply packets for the senders of the `selected` entries in a shard's incoming packets."""
    return build_packets(
        mail["recipient"][0].as_py() if mail.num_rows else 0,
        get_sender_ids(mail)[selected],
        **fields,
    )


def flatten_packet_field(mail: pa.Table, field: str) -> pa.Array:
    """Flatten one field across all packets into a single array."""
    return mail[field].combine_chunks().flatten()


def numbers(mail: pa.Table, field: str) -> np.ndarray:
    """Flatten a numeric or boolean field across all packets into a NumPy array."""
    return flatten_packet_field(mail, field).to_numpy(zero_copy_only=False)


def get_sender_ids(mail: pa.Table) -> np.ndarray:
    """Return the sender id of each entry in the packets."""
    return np.repeat(
        mail["sender"].to_numpy(), pc.list_value_length(mail.columns[-1]).to_numpy()
    )


def totals_from(mail: pa.Table, at_least: int) -> Columns:
    """Sum `counts` by key and reply to each key's senders with its total, if the total reaches `at_least`."""
    keys = numbers(mail, "keys")
    _, group_ids = np.unique(keys, return_inverse=True)
    totals = np.bincount(group_ids, numbers(mail, "counts")).astype(np.int64)[group_ids]
    is_frequent = totals >= at_least
    return build_reply_packets(
        mail, is_frequent, keys=keys[is_frequent], counts=totals[is_frequent]
    )


def _group_by_dense_key(df: DataFrame, key: str, n_groups: int) -> GroupedData:
    """Group by a dense, zero-based key. Partitioning by key value gives each task a small, even share of groups."""
    n_partitions = min(
        n_groups,
        max(
            limits.shuffle_partitions(df.sparkSession),
            math.ceil(n_groups / _GROUPS_PER_TASK),
        ),
    )
    # Replies share lineage with the rows they are cogrouped with, so re-alias columns to avoid ambiguous references.
    aliased_columns = (f"{quote(name)} AS {quote(name)}" for name in df.columns)
    return (
        df.repartitionById(n_partitions, key).selectExpr(*aliased_columns).groupBy(key)
    )


def _apply_per_group(
    grouped: GroupedData, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return grouped.applyInArrow(
        lambda rows: _to_arrow_table(func(rows), arrow_schema), spark_schema
    )


def _to_arrow_table(columns: Columns, arrow_schema: pa.Schema) -> pa.Table:
    return pa.table(
        [_to_arrow_array(columns[field.name], field.type) for field in arrow_schema],
        schema=arrow_schema,
    )


def _to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array | pa.ChunkedArray:
    if not isinstance(values, pa.Array | pa.ChunkedArray):
        return pa.array(values, data_type)
    # Spark strings may contain invalid UTF-8, so pass those bytes through unchanged.
    return values.cast(options=pc.CastOptions(data_type, allow_invalid_utf8=True))
