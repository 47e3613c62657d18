"""DataFrames with known size bounds, so plans can be chosen from measurements rather than estimates."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructType,
)

from dosegrid.functions.sql import to_aliased_columns, quote
from dosegrid.plans import limits
from dosegrid.plans.scratch import checkpoint

_WORD_BYTES = 8
_ROW_OVERHEAD_BYTES = 24

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Sized:
    """A DataFrame with guaranteed upper bounds on its row count and, if known, its size in bytes.

    `loose` is true if transformations have been applied since the bounds were measured.
    """

    frame: DataFrame
    max_rows: int
    max_bytes: int | None = None
    observed: Mapping[str, Any] = field(default_factory=dict)
    loose: bool = False

    @property
    def fits_one_task(self) -> bool:
        """Whether a window function is safe to run even if all rows belong to one group."""
        return self.max_rows <= limits.task_rows(self.frame.sparkSession)

    @property
    def fits_broadcast(self) -> bool:
        """Whether the DataFrame is known to be small enough to broadcast."""
        threshold = limits.broadcast_bytes(self.frame.sparkSession)
        return self.max_bytes is not None and self.max_bytes <= threshold

    def join_side(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if it is small enough, otherwise a sort-merge hint."""
        return self.frame.hint("broadcast" if self.fits_broadcast else "merge")

    def subset(self, transform: Transform) -> "Sized":
        """Apply a transformation that neither adds nor widens rows, keeping both bounds."""
        return replace(self, frame=transform(self.frame), loose=True)

    def then(self, transform: Transform) -> "Sized":
        """Apply a transformation that adds no rows but may widen them, discarding the byte bound."""
        return replace(self, frame=transform(self.frame), max_bytes=None, loose=True)

    def remeasured(self) -> "Sized":
        """Return the same data with tight bounds, materializing it if the bounds are loose."""
        return materialize(self.frame) if self.loose else self


def row_size_expr(schema: StructType) -> str:
    """Build a SQL expression that estimates a row's in-memory size in bytes."""
    terms = [f"{_ROW_OVERHEAD_BYTES + _WORD_BYTES * len(schema)}L"]
    for column in schema:
        name = quote(column.name)
        data_type = column.dataType
        if isinstance(data_type, StringType | BinaryType):
            terms.append(f"coalesce(octet_length({name}), 0)")
        elif isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            terms.append(f"{_WORD_BYTES}L * (coalesce(array_size({name}), 0) + 2)")
        elif not isinstance(data_type, AtomicType):
            terms.append(f"{_WORD_BYTES}L * coalesce(octet_length(string({name})), 0)")
    return " + ".join(terms)


def materialize(frame: DataFrame, /, **aggregates: str) -> Sized:
    """Checkpoint `frame` and measure its size in the same pass.

    Additional global `aggregates` are computed without an extra job and returned in `observed`.
    """
    observation = Observation()
    size_aggregates = {
        "_rows": "count(*)",
        "_bytes": f"coalesce(sum({row_size_expr(frame.schema)}), 0)",
    }
    checkpointed_df = checkpoint(
        frame.observe(observation, *to_aliased_columns(**size_aggregates, **aggregates))
    )
    metrics = dict(observation.get)
    return Sized(checkpointed_df, metrics.pop("_rows"), metrics.pop("_bytes"), metrics)
