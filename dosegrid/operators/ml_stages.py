"""Feature preprocessing as a `pyspark.ml.Pipeline` stage that can precede any MLlib estimator.

MLlib's built-in stages behave differently: its imputer uses an approximate median and does not
support strings, its scaler uses the sample standard deviation, and its indexer collects every
category on a single node.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.sql import DataFrame

from dosegrid.functions.sql import project
from dosegrid.operators.preparation import Preparation


class FeaturePreparerModel(Model, HasOutputCol):
    """Adds a feature vector column using a fitted `preparation`, which can be saved and loaded separately."""

    def __init__(self, preparation: Preparation, output: str = "features") -> None:
        super().__init__()
        self.preparation = preparation
        self._set(outputCol=output)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        transformed_df = self.preparation.transform(dataset, dataset.columns)
        vectors_df = self.preparation.with_vectors(transformed_df, self.getOutputCol())
        return project(vectors_df, *dataset.columns, self.getOutputCol())


class FeaturePreparer(Estimator[FeaturePreparerModel], HasInputCols, HasOutputCol):
    """Fits imputation, scaling and one-hot encoding on `input_columns`, according to each column's data type."""

    def __init__(self, input_columns: Sequence[str], output: str = "features") -> None:
        super().__init__()
        self._set(inputCols=list(input_columns), outputCol=output)

    def _fit(self, dataset: DataFrame) -> FeaturePreparerModel:
        return FeaturePreparerModel(
            Preparation.fit(project(dataset, *self.getInputCols())), self.getOutputCol()
        )
