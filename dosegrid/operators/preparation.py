"""Convert a table to a feature matrix: scaled numeric features first, then one-hot encoded categories."""

from collections.abc import Sequence
from dataclasses import asdict, astuple, dataclass
from itertools import accumulate

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, from_json
from pyspark.sql.types import StructField, StructType

from dosegrid.functions.sql import with_columns, project, quote, map_lookup
from dosegrid.operators.columns import (
    categorical_columns,
    literal_table,
    numeric_columns,
)
from dosegrid.operators.encoding import UNSEEN_CODE, Codebook
from dosegrid.operators.scaling import (
    ScalingParams,
    ScalingParamsByColumn,
    fit_scaling_params,
    scale_columns,
)
from dosegrid.plans.parallel import run_concurrently
from dosegrid.sources.outputs import Run


def sparse_vector(size: int, indices: str, values: str) -> Column:
    """Build an MLlib sparse vector inside the JVM from SQL arrays of ascending indices and their values."""
    fields = f"'type', 0, 'size', int({size}), 'indices', CAST({indices} AS array<int>), 'values', {values}"
    vector_json = expr(f"to_json(named_struct('vector', named_struct({fields})))")
    return from_json(vector_json, StructType([StructField("vector", VectorUDT())]))[
        "vector"
    ]


@dataclass(frozen=True)
class Preparation:
    """Fitted imputation, scaling and one-hot encoding.

    Missing values are imputed with the median or the mode. A category not seen during fitting is
    encoded as all zeros, and a column that was entirely missing gets no slots in the feature vector.
    """

    numeric: Sequence[str]
    scalings: ScalingParamsByColumn
    codebook: Codebook

    @classmethod
    def fit(cls, features_df: DataFrame) -> "Preparation":
        """Fit on all numeric and string columns of `features_df`. Columns of other types are ignored."""
        numeric = numeric_columns(features_df)
        scaling_params, codebook = run_concurrently(
            features_df.sparkSession,
            lambda: fit_scaling_params(features_df, numeric),
            lambda: Codebook.fit(features_df, categorical_columns(features_df)),
        )
        return cls(numeric, scaling_params, codebook)

    @property
    def n_slots(self) -> int:
        """The size of the feature vector."""
        return len(self.scalings) + sum(
            vocab.n_categories for vocab in self.codebook.vocabularies.values()
        )

    @property
    def first_slots(self) -> dict[str, int]:
        """The starting offset in the feature vector of each categorical column with a non-empty vocabulary."""
        sizes = {
            name: vocab.n_categories
            for name, vocab in self.codebook.vocabularies.items()
            if vocab.n_categories
        }
        return dict(zip(sizes, accumulate(sizes.values(), initial=len(self.scalings))))

    def transform(self, df: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
        """Return `passthrough_columns`, `<column>_scaled` values, one-hot indices (`hot_slots`) and the `n_unseen` count."""
        offsets = self.first_slots
        code_columns = {
            column: f"_code_{index}" for index, column in enumerate(offsets)
        }
        slot_exprs = ", ".join(
            f"IF({code} < 0, {UNSEEN_CODE}L, {offsets[name]} + {code})"
            for name, code in code_columns.items()
        )
        encoded_df = self.codebook.encode(df, code_columns, gaps_as_most_frequent=True)
        one_hot_df = with_columns(
            encoded_df, hot_slots=f"array_remove(array({slot_exprs}), {UNSEEN_CODE}L)"
        )
        return project(
            scale_columns(one_hot_df, self.numeric, self.scalings),
            *passthrough_columns,
            *(f"{column}_scaled" for column in self.numeric),
            "hot_slots",
            n_unseen=f"{len(code_columns)} - array_size(hot_slots)",
        )

    def with_vectors(
        self, transformed_df: DataFrame, output_column: str = "features"
    ) -> DataFrame:
        """Add a sparse feature vector column to the output of `transform`, for use with any MLlib estimator."""
        numeric_indices = ", ".join(map(str, range(len(self.scalings))))
        numeric_values = ", ".join(
            quote(f"{column}_scaled") for column in self.scalings
        )
        indices = f"concat(array({numeric_indices}), hot_slots)"
        values = (
            f"concat(array({numeric_values}), array_repeat(1d, array_size(hot_slots)))"
        )
        return transformed_df.withColumn(
            output_column, sparse_vector(self.n_slots, indices, values)
        )

    def feature_names(self) -> DataFrame:
        """Return one row per vector slot with its feature name and fitted parameters."""
        modes = {
            column: vocab.most_frequent
            for column, vocab in self.codebook.vocabularies.items()
        }
        categorical_df = project(
            self.codebook.codes,
            slot=f"{map_lookup('column_name', self.first_slots)} + code",
            feature_name="concat(column_name, '_', category)",
            column_name="column_name",
            category="category",
            is_fill=f"category = {map_lookup('column_name', modes)}",
        )
        numeric_rows = [
            (slot, name, *astuple(params))
            for slot, (name, params) in enumerate(self.scalings.items())
        ]
        schema = "slot bigint, column_name string, fill_value double, center double, scale double"
        numeric_df = with_columns(
            literal_table(categorical_df.sparkSession, schema, numeric_rows),
            feature_name="column_name",
        )
        return categorical_df.unionByName(numeric_df, allowMissingColumns=True)

    def save(self, run: Run) -> None:
        """Save the fitted state with a job's output."""
        self.codebook.save(run)
        scaling_params = {
            column: asdict(params) for column, params in self.scalings.items()
        }
        run.write_json(
            "scalings.json", {"numeric": list(self.numeric), "scalings": scaling_params}
        )

    @classmethod
    def load(cls, run: Run) -> "Preparation":
        """Load the fitted state from a job's output."""
        state = run.read_json("scalings.json")
        scaling_params = {
            column: ScalingParams(**params)
            for column, params in state["scalings"].items()
        }
        return cls(state["numeric"], scaling_params, Codebook.load(run))
