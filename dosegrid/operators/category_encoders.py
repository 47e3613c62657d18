"""Encoders for high-cardinality features: rare-category pooling and mean target encoding."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from dosegrid.functions.sql import (
    aggregate,
    with_columns,
    literal,
    join_literals,
    project,
    quote,
)
from dosegrid.operators.categories import (
    CATEGORY_KEYS,
    RarityThreshold,
    count_categories,
    unpivot_categories,
)
from dosegrid.operators.filters import drop_missing
from dosegrid.operators.values import category_label_expr
from dosegrid.plans.joins import lookup_join_all
from dosegrid.plans.sized import Sized, materialize
from dosegrid.sources.outputs import Run

RARE_LABEL = "RARE"
TARGET_ENCODED_SUFFIX = "_te"


@dataclass(frozen=True)
class RarePooling:
    """Replaces categories of `features` that are not in `kept`, including unseen ones, with `RARE_LABEL`."""

    features: Sequence[str]
    missing_label: str
    kept: Sized

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        missing_label: str,
        threshold: RarityThreshold,
    ) -> "RarePooling":
        """Find the categories that are not rare in `train_df`. Missing values are counted under `missing_label`."""
        counts = count_categories(train_df, features, missing_label).frame
        return cls(
            features,
            missing_label,
            materialize(counts.filter(f"NOT {threshold.condition}")),
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace each feature's rare values and add `n_grouped`, the number of values replaced per row."""
        joined, count_columns = _lookup_category_values(
            df, self.features, self.missing_label, self.kept, "n"
        )
        label_exprs = {
            name: category_label_expr(df, name, self.missing_label)
            for name in self.features
        }
        pooled_exprs = {
            name: f"IF({count} IS NULL, '{RARE_LABEL}', {label_exprs[name]})"
            for name, count in count_columns.items()
        }
        n_grouped = " + ".join(
            f"int({count} IS NULL)" for count in count_columns.values()
        )
        return project(
            with_columns(joined, **pooled_exprs), *df.columns, n_grouped=n_grouped
        )

    def save(self, run: Run) -> None:
        """Save the retained categories and settings to the run's output."""
        run.write_sized("kept_categories", self.kept)
        run.write_json(
            "pooling.json",
            {"features": list(self.features), "missing_label": self.missing_label},
        )

    @classmethod
    def load(cls, run: Run) -> "RarePooling":
        """Load a fitted encoder from the run's output."""
        return cls(
            **run.read_json("pooling.json"), kept=run.read_sized("kept_categories")
        )


@dataclass(frozen=True)
class TargetEncoding:
    """Mean target encoder with per-category `means` and global means in `overall`.

    Each is a list: the mean over all training rows, followed by the out-of-fold mean for each fold.
    """

    features: Sequence[str]
    missing_label: str
    overall: Sequence[float | None]
    means: Sized

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        target: str,
        missing_label: str,
        n_folds: int,
        min_rows: int,
    ) -> "TargetEncoding":
        """Fit in one scan on data with a `fold` column. Category means of fewer than `min_rows` rows are ignored."""
        labelled_df = project(
            drop_missing(train_df, [target]), *features, "fold", _target=quote(target)
        )
        long_df = unpivot_categories(
            labelled_df, features, ["fold", "_target"], missing_label
        )
        fold_filters = ["true", *(f"fold != {fold}" for fold in range(n_folds))]

        def build_means_expr(condition: str, min_count: int) -> str:
            sums = [
                [
                    f"sum(IF({condition} AND {fold_filter}, {column}, NULL))"
                    for column in ("total", "n")
                ]
                for fold_filter in fold_filters
            ]
            return f"array({', '.join(f'IF({n} >= {min_count}, {total} / {n}, NULL)' for total, n in sums)})"

        fold_stats = aggregate(
            long_df, [*CATEGORY_KEYS, "fold"], n="count(*)", total="sum(_target)"
        )
        fold_stats = materialize(
            fold_stats,
            overall=build_means_expr(f"column_name = {literal(features[0])}", 1),
        )
        means = materialize(
            aggregate(
                fold_stats.frame,
                CATEGORY_KEYS,
                means=build_means_expr("true", min_rows),
            )
        )
        return cls(features, missing_label, list(fold_stats.observed["overall"]), means)

    def apply(self, df: DataFrame, fold: str = "NULL") -> DataFrame:
        """Add `<feature>_te` columns using out-of-fold means, or full training means where `fold` is null."""
        joined, mean_columns = _lookup_category_values(
            df, self.features, self.missing_label, self.means, "means"
        )
        index_expr = f"coalesce(int({fold}) + 1, 0)"
        fallback = f"array({join_literals(self.overall)})[{index_expr}]"
        encoded_exprs = {
            name
            + TARGET_ENCODED_SUFFIX: f"coalesce({column}[{index_expr}], {fallback})"
            for name, column in mean_columns.items()
        }
        return project(joined, *df.columns, **encoded_exprs)

    def save(self, run: Run) -> None:
        """Save the target means and settings to the run's output."""
        run.write_sized("target_means", self.means)
        settings = {
            "features": list(self.features),
            "missing_label": self.missing_label,
            "overall": self.overall,
        }
        run.write_json("target_encoding.json", settings)

    @classmethod
    def load(cls, run: Run) -> "TargetEncoding":
        """Load a fitted encoder from the run's output."""
        return cls(
            **run.read_json("target_encoding.json"),
            means=run.read_sized("target_means"),
        )


def _lookup_category_values(
    df: DataFrame,
    features: Sequence[str],
    missing_label: str,
    lookup: Sized,
    value_column: str,
) -> tuple[DataFrame, dict[str, str]]:
    """Join each feature's category to a lookup table keyed by `CATEGORY_KEYS`.

    Return the joined DataFrame and a mapping from each feature to the column holding its looked-up value.
    """
    output_columns = {}
    key_exprs = {}
    lookup_tables = []
    for index, feature in enumerate(features):
        key, output_columns[feature] = f"_category_{index}", f"_entry_{index}"
        key_exprs[key] = category_label_expr(df, feature, missing_label)
        feature_lookup = (
            lookup.frame.filter(f"column_name = {literal(feature)}")
            .select("category", value_column)
            .toDF(key, output_columns[feature])
        )
        lookup_tables.append(
            (
                Sized(feature_lookup, lookup.max_rows, lookup.max_bytes, loose=True),
                [key],
            )
        )
    return lookup_join_all(with_columns(df, **key_exprs), lookup_tables), output_columns
