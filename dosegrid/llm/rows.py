"""Helpers for transforming corpus rows that tolerate arbitrary extra columns and null or duplicate ids."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from dosegrid.functions.sql import project, quote

# Sentinel for null ids, chosen so that they sort last.
NULL_ID = 2**63 - 1
DOCUMENT_KEY = ("id", "digest")

_PASSTHROUGH_PREFIX = "carried_"


def fold(docs: DataFrame, id_column: str, text_column: str, **roles: str) -> DataFrame:
    """Normalize `docs` to fixed column names so that input columns cannot collide with internal ones.

    The result has `id`, `text`, the text's `digest`, each of `roles` cast to string, and every input column
    except the text as a passthrough column named by position. Rows with equal `DOCUMENT_KEY` are the same document.
    """
    if missing := [
        name
        for name in (id_column, text_column, *roles.values())
        if name not in docs.columns
    ]:
        raise KeyError(f"the corpus lacks the columns {missing}; it has {docs.columns}")
    aliases = [_passthrough_name(position) for position in range(len(docs.columns))]
    text_alias = aliases[docs.columns.index(text_column)]
    return project(
        docs.toDF(*aliases),
        *(alias for alias in aliases if alias != text_alias),
        id=f"coalesce(bigint({aliases[docs.columns.index(id_column)]}), {NULL_ID}L)",
        digest=f"xxhash64(string({text_alias}))",
        text=f"string({text_alias})",
        **{
            role: f"string({aliases[docs.columns.index(name)]})"
            for role, name in roles.items()
        },
    )


def get_passthrough_columns(normalized_df: DataFrame) -> list[str]:
    """Return the passthrough column names of a DataFrame normalized by `fold`."""
    return [
        name for name in normalized_df.columns if name.startswith(_PASSTHROUGH_PREFIX)
    ]


def restore_columns(
    normalized_df: DataFrame,
    original_names: Sequence[str],
    result_exprs: Mapping[str, str],
) -> DataFrame:
    """Rename passthrough columns back to `original_names` and add `result_exprs`, replacing columns of the same name.

    The text column is only included if it appears in `result_exprs`.
    """
    passthrough_columns = get_passthrough_columns(normalized_df)
    pending = dict(result_exprs)
    replaced_names = {name.lower() for name in result_exprs}
    columns = []
    for position, name in enumerate(original_names):
        if name in pending:
            columns.append((name, pending.pop(name)))
        elif (
            _passthrough_name(position) in passthrough_columns
            and name.lower() not in replaced_names
        ):
            columns.append((name, _passthrough_name(position)))
    return normalized_df.selectExpr(
        *(f"{expr} AS {quote(name)}" for name, expr in [*columns, *pending.items()])
    )


def apply_preserving_columns(
    docs: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Apply `transform`, which may filter rows and modify texts, and return exactly the columns of `docs`.

    The transform sees only `doc_id`, `text` and passthrough columns, so the columns it adds cannot collide with input names.
    """
    normalized_df = (
        fold(docs, id_column, text_column)
        .drop("digest")
        .withColumnRenamed("id", "doc_id")
    )
    return restore_columns(
        transform(normalized_df), docs.columns, {text_column: "text"}
    )


def apply_text_udf(
    function: Callable[[bytes], Any], result_type: str, text_column: str
) -> Column:
    """Apply `function` to the UTF-8 bytes of each text using an Arrow UDF. Nulls are passed as empty bytes."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([function(text.as_py() or b"") for text in texts], arrow_type)

    return arrow_udf(apply, spark_type)(F.expr(f"binary(string({quote(text_column)}))"))


def _passthrough_name(position: int) -> str:
    return f"{_PASSTHROUGH_PREFIX}{position}"
