"""Ordinal encoding of categorical columns, fitted once and reusable on new data."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from dosegrid.functions.missing import null_if_nan
from dosegrid.functions.sql import (
    aggregate,
    with_columns,
    literal,
    project,
    quote,
    map_lookup,
)
from dosegrid.operators.categories import COLUMN_KEYS
from dosegrid.operators.columns import unpivot_columns, union_tables
from dosegrid.operators.values import cast_to_labels, category_label_expr
from dosegrid.plans.joins import lookup_join_all
from dosegrid.plans.scratch import checkpoint
from dosegrid.plans.sized import Sized, materialize, row_size_expr
from dosegrid.plans.windows import rank_within_groups
from dosegrid.sources.outputs import Run

UNSEEN_CODE = -1
ENCODED_SUFFIX = "_enc"

_CODES_SCHEMA = (
    "column_name string, category string, code bigint, n bigint, n_filled bigint"
)


@dataclass(frozen=True)
class Vocabulary:
    """Summary metadata for one column's categories. Does not hold the categories themselves."""

    data_type: str
    n_categories: int = 0
    n_bytes: int = 0
    most_frequent: str | None = None


@dataclass(frozen=True)
class Codebook:
    """Assigns zero-based codes to each column's distinct values, sorted ascending by the column's data type.

    `codes` remains a distributed DataFrame, so a column may have as many categories as there are rows.
    It also holds each category's row count `n` and how many of those rows were imputed, `n_filled`.
    """

    codes: DataFrame
    vocabularies: Mapping[str, Vocabulary]
    missing_label: str | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        missing_label: str | None = None,
        weight: str = "1L",
    ) -> "Codebook":
        """Fit the codes. If `missing_label` is set, values are cast to strings and missing values get that label.

        `weight` is a SQL expression for the number of rows that each input row represents.
        """
        df = with_columns(df, _weight=weight)
        if missing_label is not None:
            df = cast_to_labels(df, columns)
        column_types = {
            column: df.schema[column].dataType.simpleString() for column in columns
        }
        codes_per_type = [
            _build_category_codes(
                df,
                [column for column in columns if column_types[column] == data_type],
                missing_label,
            )
            for data_type in dict.fromkeys(column_types.values())
        ]
        codes = checkpoint(union_tables(df.sparkSession, codes_per_type, _CODES_SCHEMA))
        stats_df = aggregate(
            codes,
            COLUMN_KEYS,
            n_categories="count(*)",
            n_bytes=f"sum({row_size_expr(codes.schema)})",
            most_frequent="min_by(category, struct(-n, code))",
        )
        stats_by_column = {column: stats for column, *stats in stats_df.collect()}
        vocabularies = {
            column: Vocabulary(column_types[column], *stats_by_column.get(column, ()))
            for column in columns
        }
        return cls(codes, vocabularies, missing_label)

    def encode(
        self,
        df: DataFrame,
        output_columns: Mapping[str, str] | None = None,
        gaps_as_most_frequent: bool = False,
    ) -> DataFrame:
        """Add each column's code, using -1 for values not in the codebook. Supports streaming DataFrames.

        `output_columns` maps input to output names. By default, every fitted column is encoded as `<column>_enc`.
        """
        if output_columns is None:
            output_columns = {
                column: column + ENCODED_SUFFIX for column in self.vocabularies
            }
        join_keys = {
            column: f"_category_{index}" for index, column in enumerate(output_columns)
        }
        key_exprs = {
            key: self._category(df, column, gaps_as_most_frequent)
            for column, key in join_keys.items()
        }
        lookup_tables = [
            (self._codes_of(column, key, output_columns[column]), [key])
            for column, key in join_keys.items()
        ]
        code_exprs = {
            name: f"coalesce({quote(name)}, {UNSEEN_CODE})"
            for name in output_columns.values()
        }
        return project(
            lookup_join_all(with_columns(df, **key_exprs), lookup_tables),
            *df.columns,
            **code_exprs,
        )

    def profile(self) -> Sized:
        """Return the category counts, so that frequency reports can avoid rescanning the data."""
        return Sized(
            self.codes, sum(vocab.n_categories for vocab in self.vocabularies.values())
        )

    def mappings(self, preview_size: int = 5) -> DataFrame:
        """Return all category-to-code mappings, flagging the first `preview_size` codes of each feature."""
        cardinalities = {
            column: vocab.n_categories for column, vocab in self.vocabularies.items()
        }
        return with_columns(
            self.codes.withColumnRenamed("column_name", "feature"),
            n_categories=f"bigint({map_lookup('feature', cardinalities)})",
            encoded_column=f"concat(feature, '{ENCODED_SUFFIX}')",
            in_preview=f"code < {preview_size}",
        )

    def summary(self) -> DataFrame:
        """Return each feature's encoded column name, cardinality and number of imputed values."""
        agg_exprs = {"n_categories": "count(*)", "n_filled": "sum(n_filled)"}
        return aggregate(self.mappings(), ["feature", "encoded_column"], **agg_exprs)

    def save(self, run: Run) -> None:
        """Save the codebook to the run's output."""
        run.write("codes", self.codes)
        vocabularies = {
            column: asdict(vocab) for column, vocab in self.vocabularies.items()
        }
        run.write_json(
            "codes.json",
            {"missing_label": self.missing_label, "vocabularies": vocabularies},
        )

    @classmethod
    def load(cls, run: Run) -> "Codebook":
        """Load a codebook from the run's output."""
        metadata = run.read_json("codes.json")
        vocabularies = {
            column: Vocabulary(**fields)
            for column, fields in metadata["vocabularies"].items()
        }
        return cls(run.read("codes"), vocabularies, metadata["missing_label"])

    def _category(self, df: DataFrame, column: str, gaps_as_most_frequent: bool) -> str:
        vocab = self.vocabularies[column]
        value_expr = (
            null_if_nan(df.schema[column])
            if self.missing_label is None
            else category_label_expr(df, column)
        )
        fill_value = (
            vocab.most_frequent if gaps_as_most_frequent else self.missing_label
        )
        return (
            f"coalesce({value_expr}, CAST({literal(fill_value)} AS {vocab.data_type}))"
        )

    def _codes_of(self, column: str, join_key: str, output_column: str) -> Sized:
        vocab = self.vocabularies[column]
        column_codes = self.codes.filter(f"column_name = {literal(column)}")
        lookup_df = project(
            column_codes,
            **{
                join_key: f"try_cast(category AS {vocab.data_type})",
                output_column: "code",
            },
        )
        return Sized(lookup_df, vocab.n_categories, vocab.n_bytes)


def _build_category_codes(
    df: DataFrame, columns: Sequence[str], missing_label: str | None
) -> DataFrame:
    """Build codes for columns of the same data type. Sorts only the distinct values, not the input rows."""
    value_exprs = {column: null_if_nan(df.schema[column]) for column in columns}
    long_df = unpivot_columns(df, value_exprs, "column_name", "_raw", ["_weight"])
    filled_df = with_columns(
        long_df, _value=f"coalesce(_raw, {literal(missing_label)})"
    ).filter("_value IS NOT NULL")
    counts = materialize(
        aggregate(
            filled_df,
            [*COLUMN_KEYS, "_value"],
            n="sum(_weight)",
            n_filled="sum(IF(_raw IS NULL, _weight, 0))",
        )
    )
    ranked_df = rank_within_groups(counts, COLUMN_KEYS, ["_value"]).frame
    return ranked_df.selectExpr(
        "column_name",
        "string(_value) AS category",
        "rank_no - 1 AS code",
        "n",
        "n_filled",
    )
