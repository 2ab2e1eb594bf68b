"""Housing-value jobs: exploration, least-squares models, tuning, penalised fits, scoring."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.keyed import keyed_fold, keyed_split
from tablecraft.models.evaluation import regression_metrics
from tablecraft.models.linear import assembled_regression, coefficient_rows, regression_stage
from tablecraft.operators.stats import corr_matrix, corr_with, pair_density
from tablecraft.sources.files import write_partitioned
from tablecraft.workspace import run_folder, table_path

SEED = 42
KEY = "tract_id"
LABEL = "medv"
FEATURES = ["crim", "zn", "indus", "chas", "nox", "rm", "age", "dis", "rad", "tax", "ptratio", "lstat"]
MULTI_FEATURES = ["rm", "crim", "lstat"]
NETWORK_FEATURES = ["rm", "lstat", "ptratio", "crim", "nox", "dis", "age", "tax"]
# What-if tracts scored next to the real ones: (tract_id, rm, crim, lstat).
HYPOTHETICAL_TRACTS = [(-1, 6.0, 0.1, 10.0), (-2, 8.0, 0.1, 5.0), (-3, 4.0, 5.0, 30.0)]


def read_housing(spark: SparkSession, data_dir: str) -> DataFrame:
    tracts = spark.read.parquet(table_path(data_dir, "housing_tracts"))
    return tracts.select(KEY, *[F.col(c).cast("double").alias(c) for c in FEATURES], F.col(LABEL).cast("double"))


def with_split(df: DataFrame, train_share: float = 0.8) -> DataFrame:
    return df.withColumn("split", keyed_split(KEY, SEED, train_share))


def housing_corr_with_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every feature with the house value."""
    return corr_with(read_housing(spark, data_dir), FEATURES, LABEL)


def housing_corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled Pearson matrix of all housing columns (label included), long form."""
    return corr_matrix(read_housing(spark, data_dir), [*FEATURES, LABEL])


def housing_pair_density(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Joint counts of each ordered pair of rm, lstat, ptratio and medv on a 10x10 grid."""
    return pair_density(read_housing(spark, data_dir), ["rm", "lstat", "ptratio", "medv"], bins)


def fit_simple(spark: SparkSession, data_dir: str) -> PipelineModel:
    return assembled_regression(["rm"], LABEL).fit(read_housing(spark, data_dir))


def housing_linreg_simple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of house value on room count, with its training R squared."""
    model = fit_simple(spark, data_dir)
    lr = regression_stage(model)
    metrics = regression_metrics(model.transform(read_housing(spark, data_dir)), LABEL)
    return metrics.select(
        F.lit(float(lr.coefficients[0])).alias("slope"), F.lit(float(lr.intercept)).alias("intercept"), "r2"
    )


def fit_multi(tracts: DataFrame) -> PipelineModel:
    """Ordinary least squares of medv on rm, crim and lstat (normal equations, one pass)."""
    return assembled_regression(MULTI_FEATURES, LABEL).fit(tracts)


def housing_linreg_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients of house value on rm, crim and lstat, intercept last."""
    return coefficient_rows(spark, fit_multi(read_housing(spark, data_dir)), MULTI_FEATURES)


def housing_fit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training R squared, explained variance, RMSE and row count of the three-feature model."""
    tracts = read_housing(spark, data_dir)
    scored = fit_multi(tracts).transform(tracts)
    y, p = F.col(LABEL), F.col("prediction")
    sums = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((y - p) * (y - p)).alias("sse"),
        F.sum(y).alias("sy"),
        F.sum(y * y).alias("syy"),
        F.sum(p).alias("sp"),
        F.sum(p * p).alias("spp"),
    )
    mean_y = F.col("sy") / F.col("n")
    sst = F.col("syy") - F.col("sy") * mean_y
    # sum((p - mean_y)^2) expanded so it needs no second pass.
    ssr = F.col("spp") - F.lit(2.0) * mean_y * F.col("sp") + F.col("n") * mean_y * mean_y
    return sums.select(
        F.when(sst > 0, F.lit(1.0) - F.col("sse") / sst).alias("r2"),
        (ssr / F.col("n")).alias("explained_variance"),
        F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
        F.col("n").cast("bigint").alias("n"),
    )


def housing_linreg_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard error, t value and two-sided p-value of each coefficient, intercept last."""
    model = fit_multi(read_housing(spark, data_dir))
    lr = regression_stage(model)
    summary = lr.summary
    names = [*MULTI_FEATURES, "intercept"]
    coefs = [*map(float, lr.coefficients.toArray()), float(lr.intercept)]
    rows = [
        (n, c, float(se), float(t), float(p), bool(p < 0.05))
        for n, c, se, t, p in zip(names, coefs, summary.coefficientStandardErrors, summary.tValues, summary.pValues)
    ]
    return spark.createDataFrame(
        rows, "term string, coefficient double, std_error double, t_value double, p_value double, significant boolean"
    )


def housing_linreg_predict(spark: SparkSession, data_dir: str, what_if=HYPOTHETICAL_TRACTS) -> DataFrame:
    """Predicted value of every tract plus a few hypothetical ones, from the three-feature model."""
    tracts = read_housing(spark, data_dir)
    model = fit_multi(tracts)
    extra = spark.createDataFrame(list(what_if), "tract_id bigint, rm double, crim double, lstat double")
    rows = tracts.select(KEY, *MULTI_FEATURES).unionByName(extra)
    return model.transform(rows).select(KEY, "prediction")


def tuning_grid(lr: LinearRegression) -> list[dict]:
    """max_iter x fit_intercept x standardization, in that nesting order."""
    return [
        {lr.maxIter: mi, lr.fitIntercept: fi, lr.standardization: st}
        for mi in (1, 10, 100)
        for fi in (True, False)
        for st in (True, False)
    ]


def tune_regression(spark: SparkSession, data_dir: str, root: str) -> tuple[CrossValidatorModel, DataFrame, list]:
    """Three-fold cross-validation of the 12-point grid on the training tracts; refit of the best.

    Folds come from a keyed draw, so they are the same on any cluster. The
    fits of one fold share a cached copy of the input.
    """
    tracts = with_split(read_housing(spark, data_dir)).withColumn("fold", keyed_fold(KEY, SEED, 3))
    from pyspark.ml.feature import VectorAssembler

    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(tracts).cache()
    lr = LinearRegression(featuresCol="features", labelCol=LABEL, solver="l-bfgs", tol=1e-9)
    grid = tuning_grid(lr)
    cv = CrossValidator(
        estimator=lr,
        estimatorParamMaps=grid,
        evaluator=RegressionEvaluator(labelCol=LABEL, metricName="rmse"),
        numFolds=3,
        foldCol="fold",
        parallelism=1,  # threads would share one set of job properties
        seed=SEED,
    )
    model = cv.fit(assembled.where(F.col("split") == "train"))
    model.bestModel.save(f"{root}/best_model")
    test = model.bestModel.transform(assembled.where(F.col("split") == "test"))
    test.select(KEY, LABEL, "prediction").write.parquet(f"{root}/test_predictions")
    assembled.unpersist()
    return model, spark.read.parquet(f"{root}/test_predictions"), grid


def housing_tune_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated RMSE of every grid point, the best marked, and the best model's test RMSE."""
    root = run_folder(spark, "housing_tune")
    model, test, grid = tune_regression(spark, data_dir, root)
    lr = model.getEstimator()
    metrics = list(model.avgMetrics)
    best = min(range(len(metrics)), key=lambda i: (metrics[i], i))
    test_rmse = regression_metrics(test, LABEL).first()["rmse"]
    rows = [
        (
            int(g[lr.maxIter]),
            bool(g[lr.fitIntercept]),
            bool(g[lr.standardization]),
            float(m),
            i == best,
            float(test_rmse) if i == best else None,
        )
        for i, (g, m) in enumerate(zip(grid, metrics))
    ]
    return spark.createDataFrame(
        rows,
        "max_iter int, fit_intercept boolean, standardization boolean, avg_rmse double, best boolean, test_rmse double",
    )


def elastic_net_params(alpha: float, l1_ratio: float, label_std: float) -> tuple[float, float]:
    """MLlib (regParam, elasticNetParam) for the objective
    (1/2n)·SSE + alpha·l1_ratio·|w|_1 + (alpha/2)·(1-l1_ratio)·|w|_2^2.

    MLlib scales the label by its deviation before penalising, which
    shrinks the L2 part by that deviation; these values undo it.
    """
    if alpha <= 0:
        return 0.0, 0.0
    reg = alpha * l1_ratio + alpha * (1.0 - l1_ratio) * label_std
    return reg, (alpha * l1_ratio) / reg


def housing_elastic_net(spark: SparkSession, data_dir: str, alpha: float = 0.05, l1_ratio: float = 0.05) -> DataFrame:
    """Elastic-net regression of house value on unscaled features, with test error metrics."""
    tracts = with_split(read_housing(spark, data_dir), 0.75).cache()
    train = tracts.where(F.col("split") == "train")
    sigma = train.agg(F.stddev_pop(LABEL)).first()[0] or 0.0
    reg, mix = elastic_net_params(alpha, l1_ratio, sigma)
    pipeline = assembled_regression(
        FEATURES, LABEL, standardization=False, reg_param=reg, elastic_net=mix, solver="auto", max_iter=1000
    )
    model = pipeline.fit(train)
    metrics = regression_metrics(model.transform(tracts.where(F.col("split") == "test")), LABEL)
    tracts.unpersist()
    test_metrics = metrics.select(F.struct("rmse", "mae", "r2")).scalar()
    return coefficient_rows(spark, model, FEATURES).select(
        "*", *[test_metrics.getField(m).alias(m) for m in ("rmse", "mae", "r2")]
    )


def housing_penalty_path(
    spark: SparkSession, data_dir: str, l1_ratio: float = 0.5, steps: int = 20, eps: float = 5e-3
) -> DataFrame:
    """Coefficients (no intercept) along a log-spaced, decreasing grid of penalty strengths.

    The largest useful penalty, max_j |x_j . y| / (n * l1_ratio), comes from
    one aggregate; every fit of the path reuses one cached input.
    """
    tracts = read_housing(spark, data_dir)
    from pyspark.ml.feature import VectorAssembler

    data = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(tracts).cache()
    sums = data.agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_pop(LABEL).alias("sigma"),
        *[F.sum(F.col(c) * F.col(LABEL)).alias(c) for c in FEATURES],
    ).first()
    n = sums["n"]
    alpha_max = max(abs(sums[c]) for c in FEATURES) / (n * l1_ratio)
    alphas = [alpha_max * (eps ** (i / (steps - 1))) for i in range(steps)]
    lr = LinearRegression(
        featuresCol="features", labelCol=LABEL, fitIntercept=False, standardization=False, maxIter=1000, tol=1e-10
    )
    maps = []
    for a in alphas:
        reg, mix = elastic_net_params(a, l1_ratio, sums["sigma"] or 0.0)
        maps.append({lr.regParam: reg, lr.elasticNetParam: mix})
    rows = []
    for index, model in lr.fitMultiple(data, maps):
        for name, c in zip(FEATURES, model.coefficients.toArray()):
            rows.append((index, float(alphas[index]), name, float(c)))
    data.unpersist()
    return spark.createDataFrame(rows, "step int, alpha double, term string, coefficient double")


def housing_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores of every feature for train and test tracts, with training mean and population deviation."""
    tracts = with_split(read_housing(spark, data_dir))
    args = ", ".join(f"'{c}', `{c}`" for c in FEATURES)
    long = tracts.select(KEY, "split", F.expr(f"stack({len(FEATURES)}, {args}) AS (feature, value)"))
    stats = (
        long.where(F.col("split") == "train")
        .groupBy("feature")
        .agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("sd"))
    )
    # One row per feature: small enough to broadcast whatever the table size.
    z = F.when(F.col("sd") > 0, (F.col("value") - F.col("mean")) / F.col("sd")).otherwise(F.lit(0.0))
    return long.join(F.broadcast(stats), "feature").select(KEY, "split", "feature", z.alias("z"))


def housing_training_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Standardized network features and labels written as one Parquet folder per shard."""
    tracts = read_housing(spark, data_dir)
    stats = tracts.agg(
        F.struct(
            *[F.avg(c).alias(f"m_{c}") for c in NETWORK_FEATURES],
            *[F.stddev_pop(c).alias(f"s_{c}") for c in NETWORK_FEATURES],
        )
    ).scalar()
    zs = []
    for c in NETWORK_FEATURES:
        mean, sd = stats.getField(f"m_{c}"), stats.getField(f"s_{c}")
        zs.append(F.when(sd > 0, (F.col(c) - mean) / sd).otherwise(F.lit(0.0)))
    rows = tracts.select(
        KEY,
        F.pmod(F.col(KEY), F.lit(shards)).cast("int").alias("shard"),
        F.array(*zs).alias("features"),
        F.col(LABEL).alias("label"),
    )
    path = run_folder(spark, "housing_shards") + "/shards"
    write_partitioned(rows, path, ["shard"])
    return spark.read.parquet(path).select(KEY, F.col("shard").cast("int"), "features", "label")


def housing_mlp_regression(
    spark: SparkSession,
    data_dir: str,
    epochs: int = 10,
    learning_rate: float = 0.01,
    batch_size: int = 16,
    layers: tuple[int, ...] = (8, 20, 20, 1),
    warmup_epochs: int = 5,
    rows_per_worker: int = 100_000,
    patience: int = 10,
    reduce_factor: float = 0.1,
) -> DataFrame:
    """Train an 8-20-20-1 ReLU network for house value data-parallel; return test-tract predictions.

    Features are standardized with training means and population
    deviations (the label too, inside the model). A fifth of the training
    tracts is held out for validation. The learning rate is scaled by the
    number of workers, reached by a linear warm-up over ``warmup_epochs``,
    and multiplied by ``reduce_factor`` after ``patience`` epochs without a
    better validation loss. Training and validation loss of every epoch and
    one checkpoint of the final weights are written to the run folder.
    There is one worker for every ``rows_per_worker`` training rows, and
    tracts go to workers by a hash of their id, so the cluster's size does
    not change the model.
    """
    import numpy as np

    from tablecraft.functions.keyed import keyed_uniform
    from tablecraft.models import neural

    root = run_folder(spark, "housing_mlp")
    tracts = with_split(read_housing(spark, data_dir)).withColumn(
        "role",
        F.when(F.col("split") == "test", F.lit("test"))
        .when(keyed_uniform(F.concat(F.lit("validation:"), F.col(KEY).cast("string")), SEED) < 0.2, F.lit("validation"))
        .otherwise(F.lit("train")),
    )
    train = tracts.where(F.col("role") == "train")
    stats = train.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(c).alias(f"m_{c}") for c in [*NETWORK_FEATURES, LABEL]],
        *[F.stddev_pop(c).alias(f"s_{c}") for c in [*NETWORK_FEATURES, LABEL]],
    ).first()

    def scale(c: str):
        sd = stats[f"s_{c}"] or 0.0
        return (F.col(c) - F.lit(stats[f"m_{c}"] or 0.0)) / F.lit(sd if sd > 0 else 1.0)

    prepared = tracts.select(
        KEY, LABEL, "role", F.array(*[scale(c) for c in NETWORK_FEATURES]).alias("x"), scale(LABEL).alias("y")
    )
    # The number of tasks follows the rows alone, so the result is the same on any cluster.
    workers = 1 + stats["n"] // rows_per_worker
    train_rows = prepared.where(F.col("role") == "train").repartition(workers, KEY).cache()
    val_rows = prepared.where(F.col("role") == "validation").cache()

    flat = neural.init_params(layers, SEED)
    state = {"w": flat, "m": np.zeros_like(flat), "v": np.zeros_like(flat), "t": 0}
    history = []
    scale, best, stale = 1.0, float("inf"), 0
    for epoch in range(epochs):
        ramp = min(1.0, (epoch + 1) / warmup_epochs) if warmup_epochs > 0 else 1.0
        lr = learning_rate * (1 + (workers - 1) * ramp) * scale
        state = neural.train_epoch(train_rows, "x", "y", layers, state, lr, batch_size, epoch)
        train_loss = neural.mean_squared_error(train_rows, "x", "y", layers, state["w"])
        val_loss = neural.mean_squared_error(val_rows, "x", "y", layers, state["w"])
        history.append((epoch + 1, train_loss, val_loss, lr))
        if val_loss is not None and val_loss < best:
            best, stale = val_loss, 0
        else:
            stale += 1
            if stale >= patience:
                scale, stale = scale * reduce_factor, 0
    spark.createDataFrame(
        history, "epoch int, train_loss double, validation_loss double, learning_rate double"
    ).coalesce(1).write.parquet(
        f"{root}/loss_history"
    )
    checkpoint = [(list(layers), [float(x) for x in state["w"]], float(stats[f"m_{LABEL}"]), float(stats[f"s_{LABEL}"] or 1.0))]
    spark.createDataFrame(checkpoint, "layers array<int>, weights array<double>, label_mean double, label_sd double").coalesce(
        1
    ).write.parquet(f"{root}/checkpoint")
    test_rows = prepared.where(F.col("role") == "test")
    scored = neural.predict(test_rows, "x", layers, state["w"], [KEY, LABEL])
    label_sd = stats[f"s_{LABEL}"] or 1.0
    out = scored.select(
        KEY, LABEL, (F.col("raw_prediction") * F.lit(label_sd) + F.lit(stats[f"m_{LABEL}"])).alias("prediction")
    )
    out.write.parquet(f"{root}/test_predictions")
    train_rows.unpersist()
    val_rows.unpersist()
    return spark.read.parquet(f"{root}/test_predictions")


def saved_tuned_model(spark: SparkSession, data_dir: str) -> str:
    """Tune, save the refit best model and return its folder."""
    root = run_folder(spark, "housing_tuned_model")
    tune_regression(spark, data_dir, root)
    return f"{root}/best_model"


def score_with_saved(spark: SparkSession, tracts: DataFrame, model_path: str) -> DataFrame:
    """Load a saved regression model and score the tracts with it."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegressionModel

    model = LinearRegressionModel.load(model_path)
    return model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(tracts))


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tract scored by the reloaded tuned model; predictions overwrite a Parquet folder."""
    model_path = saved_tuned_model(spark, data_dir)
    out = run_folder(spark, "housing_scored") + "/predictions"
    scored = score_with_saved(spark, read_housing(spark, data_dir), model_path)
    # Overwrite mode on the run's own folder, as each scoring run replaces its predictions.
    scored.select(KEY, LABEL, "prediction").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def score_compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Old (three-feature) and new (tuned) predictions for every tract from one read, and the change."""
    tracts = read_housing(spark, data_dir)
    old = fit_multi(tracts)
    new_path = saved_tuned_model(spark, data_dir)
    both = score_with_saved(
        spark, old.transform(tracts).withColumnRenamed("prediction", "old_prediction").drop("features"), new_path
    )
    return both.select(
        KEY,
        "old_prediction",
        F.col("prediction").alias("new_prediction"),
        (F.col("prediction") - F.col("old_prediction")).alias("change"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_H = f"SELECT {KEY}, {', '.join(f'{c}::DOUBLE AS {c}' for c in FEATURES)}, {LABEL}::DOUBLE AS {LABEL} FROM housing_tracts"

CORR_WITH_TARGET_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, CASE WHEN isnan(corr({c}, {LABEL})) THEN NULL ELSE corr({c}, {LABEL}) END AS corr FROM ({_H})"
    for c in FEATURES
)

_ALL = [*FEATURES, LABEL]
CORR_MATRIX_SQL = "\nUNION ALL\n".join(
    (
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, 1.0::DOUBLE AS corr"
        if a == b
        else f"SELECT '{a}' AS col_a, '{b}' AS col_b, corr({a}, {b}) AS corr FROM ({_H})"
    )
    for a in _ALL
    for b in _ALL
)

_PD_COLS = ["rm", "lstat", "ptratio", "medv"]
_PD_BOUNDS = ", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in _PD_COLS)
_PD_BIN = (
    "(CASE WHEN hi_{c} = lo_{c} THEN 0 ELSE least(floor(({c} - lo_{c}) / ((hi_{c} - lo_{c}) / 10)), 9) END)::INTEGER"
)
PAIR_DENSITY_SQL = f"""
WITH b AS (SELECT {_PD_BOUNDS} FROM ({_H})),
g AS (SELECT {', '.join(_PD_BIN.format(c=c) + f' AS b_{c}' for c in _PD_COLS)} FROM ({_H}), b)
""" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, b_{a} AS bin_a, b_{b} AS bin_b, count(*)::BIGINT AS count FROM g GROUP BY 3, 4"
    for a in _PD_COLS
    for b in _PD_COLS
    if a != b
)

LINREG_SIMPLE_SQL = f"""
SELECT regr_slope({LABEL}, rm) AS slope, regr_intercept({LABEL}, rm) AS intercept, regr_r2({LABEL}, rm) AS r2
FROM ({_H})
"""

_SPLIT = "(('0x' || substr(md5('42:' || CAST(tract_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0)"

STANDARDIZE_SQL = f"""
WITH t AS (SELECT *, CASE WHEN {_SPLIT} < 0.8 THEN 'train' ELSE 'test' END AS split FROM ({_H})),
l AS ({" UNION ALL ".join(f"SELECT tract_id, split, '{c}' AS feature, {c} AS value FROM t" for c in FEATURES)}),
s AS (SELECT feature, avg(value) AS mean, stddev_pop(value) AS sd FROM l WHERE split = 'train' GROUP BY feature)
SELECT tract_id, split, l.feature, CASE WHEN sd > 0 THEN (value - mean) / sd ELSE 0.0 END AS z
FROM l JOIN s ON l.feature = s.feature
"""

TRAINING_SHARDS_SQL = f"""
WITH s AS (SELECT {', '.join(f'avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}' for c in NETWORK_FEATURES)} FROM ({_H}))
SELECT tract_id, (tract_id % 8)::INTEGER AS shard,
       [{', '.join(f'CASE WHEN s_{c} > 0 THEN ({c} - m_{c}) / s_{c} ELSE 0.0 END' for c in NETWORK_FEATURES)}] AS features,
       {LABEL} AS label
FROM ({_H}), s
"""
