"""Linear-model helpers on MLlib: fitting on named columns and reading coefficients back as rows."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession


def assembled_regression(
    features: list[str],
    label: str,
    fit_intercept: bool = True,
    standardization: bool = True,
    reg_param: float = 0.0,
    elastic_net: float = 0.0,
    solver: str = "normal",
    max_iter: int = 100,
) -> Pipeline:
    """Assemble ``features`` into a vector and regress ``label`` on it, as one pipeline."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="features", handleInvalid="error"),
            LinearRegression(
                featuresCol="features",
                labelCol=label,
                predictionCol="prediction",
                fitIntercept=fit_intercept,
                standardization=standardization,
                regParam=reg_param,
                elasticNetParam=elastic_net,
                solver=solver,
                maxIter=max_iter,
                tol=1e-10,
            ),
        ]
    )


def regression_stage(model: PipelineModel) -> LinearRegressionModel:
    return [s for s in model.stages if isinstance(s, LinearRegressionModel)][-1]


def coefficient_rows(spark: SparkSession, model: PipelineModel, features: list[str]) -> DataFrame:
    """One row per term (features in order, then ``intercept``) with its coefficient."""
    lr = regression_stage(model)
    rows = [(name, float(c)) for name, c in zip(features, lr.coefficients.toArray())]
    rows.append(("intercept", float(lr.intercept)))
    return spark.createDataFrame(rows, "term string, coefficient double")
