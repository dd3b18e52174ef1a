"""Regression on categorical features, trained on pre-aggregated data.

Rows with identical features can be replaced by their count and mean label without changing the fit.
The orders are therefore scanned once, and the solver iterates over a table whose size is bounded by
the feature cardinalities.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.sources.workspace import staged


@dataclass(frozen=True)
class EffectsModel:
    """A generalised linear model with one coefficient (effect) per level of each feature.

    Each feature is an expression that evaluates to a small, non-negative integer. Null is treated
    as a separate level. Levels not seen in training contribute nothing to the prediction.
    """

    features: Mapping[str, Column]
    family: str
    intercept: float
    effects: Mapping[str, np.ndarray]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Mapping[str, Column],
        label: Column,
        family: str,
        shrinkage: float,
    ) -> EffectsModel:
        """Fit a model of an integer ``label``'s probability ("binomial") or mean ("gaussian").

        ``shrinkage`` is the L2 regularisation strength: it shrinks each coefficient towards zero
        with roughly the weight of that many typical rows.
        """
        levels = [
            _level_index(feature).alias(name) for name, feature in features.items()
        ]
        # Integer sums and a fixed sort order make the fit deterministic. There is at most one row
        # per combination of levels, regardless of input size, so a single partition is enough.
        label_mean = F.sum(label.cast("long")) / F.count("*")
        aggregated_df = df.groupBy(*levels).agg(
            label_mean.alias("label"), F.count("*").alias("weight")
        )
        sorted_df = aggregated_df.repartition(1).sortWithinPartitions(*features)
        with staged(df.sparkSession, sorted_df) as train_df:
            (n_rows,) = train_df.agg(F.sum("weight")).first()
            if not n_rows:
                return cls(features, family, 0.0, {})
            encoded_cols = [f"{name}_encoded" for name in features]
            encoder = OneHotEncoder(
                inputCols=[*features], outputCols=encoded_cols, dropLast=False
            )
            encoder_model = encoder.fit(train_df)
            assembler = VectorAssembler(inputCols=encoded_cols, outputCol="features")
            regression = GeneralizedLinearRegression(
                family=family, weightCol="weight", regParam=shrinkage / n_rows, tol=1e-3
            )
            model = regression.fit(
                assembler.transform(encoder_model.transform(train_df))
            )
        effects = np.split(
            model.coefficients.toArray(), np.cumsum(encoder_model.categorySizes)[:-1]
        )
        return cls(features, family, model.intercept, dict(zip(features, effects)))

    def prediction(self) -> Column:
        """Return the prediction as a column expression that needs no join, shuffle or UDF."""
        score = F.lit(self.intercept)
        for name, effects in self.effects.items():
            score += F.zeroifnull(
                F.get(F.lit(effects), _level_index(self.features[name]))
            )
        return 1 / (1 + F.exp(-score)) if self.family == "binomial" else score


def _level_index(feature: Column) -> Column:
    # Null maps to index 1 and index 0 is unused, as OneHotEncoder requires at least two categories.
    return F.coalesce(feature.cast("int") + 2, F.lit(1))
