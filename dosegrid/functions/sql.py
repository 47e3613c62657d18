"""Helpers for quoting SQL identifiers and literals and for applying named SQL expressions to a DataFrame."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

Scalar = str | bool | int | float | None

# Dollar signs are escaped because Spark substitutes ${...} in SQL text before parsing it.
_STRING_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier. The name may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> list[str]:
    """Quote each column name as a SQL identifier."""
    return [quote(name) for name in names]


def join_identifiers(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(quote_all(names))


def make_unique_names(labels: Iterable[str], reserved: Iterable[str]) -> dict[str, str]:
    """Map each label to a unique column name, adding a numeric suffix on case-insensitive collisions."""
    used_names = {"", *map(str.lower, reserved)}
    names_by_label = {}
    for label in labels:
        name, suffix = label, 1
        while name.lower() in used_names:
            suffix += 1
            name = f"{label} ({suffix})"
        used_names.add(name.lower())
        names_by_label[label] = name
    return names_by_label


def literal(value: Scalar) -> str:
    """Format a Python value as a SQL literal. Floats keep full precision."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.translate(_STRING_ESCAPES) + "'"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    if isinstance(value, int):
        return str(value)
    raise TypeError(f"no SQL literal for a value of type {type(value).__name__}")


def join_literals(values: Iterable[Scalar]) -> str:
    """Format values as a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))


def map_lookup(key_expr: str, mapping: Mapping[str, Scalar]) -> str:
    """Build a CASE expression that looks up `key_expr` in a small mapping. Unmatched keys yield null."""
    when_clauses = " ".join(
        f"WHEN {literal(key)} THEN {literal(value)}" for key, value in mapping.items()
    )
    return f"CASE {key_expr} {when_clauses} END" if when_clauses else "NULL"


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with AND. The result is true if there are none."""
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "true")
        + ")"
    )


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR. The result is false if there are none."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert each SQL expression to a Column aliased to its keyword."""
    return [
        expr(f"{expression} AS {quote(name)}")
        for name, expression in expressions.items()
    ]


def project(frame: DataFrame, /, *columns: str, **expressions: str) -> DataFrame:
    """Select `columns` unchanged, followed by the named expressions."""
    aliased_exprs = [
        f"{expression} AS {quote(name)}" for name, expression in expressions.items()
    ]
    return frame.selectExpr(*quote_all(columns), *aliased_exprs)


def with_columns(frame: DataFrame, /, **expressions: str) -> DataFrame:
    """Add the named expressions as columns, replacing any existing column of the same name in place."""
    return frame.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )


def aggregate(frame: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Compute the named aggregates grouped by `keys`, or globally if `keys` is empty."""
    return frame.groupBy(*quote_all(keys)).agg(*to_aliased_columns(**aggregates))


def with_columns_once(frame: DataFrame, /, **expressions: str) -> DataFrame:
    """Add expensive expressions as new columns that are evaluated only once per row.

    Spark inlines an ordinary projection into every downstream filter on it, but does not inline a generator.
    """
    fields = ", ".join(
        f"{literal(name)}, {expression}" for name, expression in expressions.items()
    )
    return (
        frame.selectExpr("*", f"inline(array(named_struct({fields})))")
        if expressions
        else frame
    )


def break_codegen_fusion(frame: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without changing the data.

    Spark fuses a long chain of operators into one method. Once it exceeds 8000 bytes, the JVM interprets
    it instead of JIT-compiling it, which is several times slower. A lambda expression cannot be fused,
    so it forces a boundary.
    """
    return with_columns_once(frame, _unfused="transform(array(0), zero -> zero)").drop(
        "_unfused"
    )
