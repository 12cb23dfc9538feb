"""Binary outcome probabilities from logistic regression on low-cardinality features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftally.storage.scratch import materialize, temporary_folder

_CATEGORY_SLOTS = 256
_REGULARIZATION = 1e-3
# Digits beyond this precision depend on floating-point summation order.
_DECIMALS = 6


def predict_probability(
    train_df: DataFrame,
    scoring_df: DataFrame,
    *,
    outcome: str,
    numbers: Sequence[str],
    categories: Sequence[str],
    result: str,
) -> DataFrame:
    """Fit on ``train_df`` and add the probability of the boolean ``outcome`` to ``scoring_df``.

    Training rows with identical features are first aggregated into one weighted row. With
    low-cardinality features this leaves few rows, so the full data is scanned once regardless of
    the iteration count. If either class is missing, every row gets the Laplace-smoothed base rate.
    """
    with temporary_folder(train_df.sparkSession) as temp_dir:
        aggregated = train_df.groupBy(*numbers, *categories).agg(
            F.expr("double(count(*)) AS weight"),
            F.expr(f"avg(int({outcome})) AS label"),
        )
        weighted_df = materialize(aggregated, temp_dir)
        totals = weighted_df.selectExpr(
            "coalesce(sum(weight * label), 0)", "coalesce(sum(weight), 0)"
        )
        n_positive, n_total = totals.first()
        if not 0 < n_positive < n_total:
            return scoring_df.withColumn(
                result, F.lit((n_positive + 1) / (n_total + 2))
            )
        model = _build_pipeline(numbers, categories).fit(weighted_df)
    probability = F.round("prediction", _DECIMALS).alias(result)
    return model.transform(scoring_df).select(*scoring_df.columns, probability)


def _build_pipeline(numbers: Sequence[str], categories: Sequence[str]) -> Pipeline:
    hasher = FeatureHasher(
        inputCols=[*categories], outputCol="kinds", numFeatures=_CATEGORY_SLOTS
    )
    assembler = VectorAssembler(inputCols=[*numbers, "kinds"], outputCol="features")
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", regParam=_REGULARIZATION, tol=1e-3
    )
    return Pipeline(stages=[hasher, assembler, regression])
