"""Cell-sample classification jobs: preparation, logistic model, tuning and evaluation."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.keyed import keyed_fold, keyed_split, keyed_uniform_sql
from tablecraft.functions.text import whole_number
from tablecraft.models.evaluation import classification_metrics, confusion_matrix, exact_auc
from tablecraft.workspace import table_path

SEED = 42
KEY = "sample_index"
COMPLETE_SCORES = [
    "clump_thickness",
    "uniformity_of_cell_size",
    "uniformity_of_cell_shape",
    "marginal_adhesion",
    "single_epithelial_cell_size",
    "bland_chromatin",
    "normal_nucleoli",
    "mitoses",
]
FEATURES = [*COMPLETE_SCORES, "bare_nuclei_present"]
PREPARED_COLUMNS = [
    KEY,
    "clump_thickness",
    "uniformity_of_cell_size",
    "uniformity_of_cell_shape",
    "marginal_adhesion",
    "single_epithelial_cell_size",
    "bare_nuclei",
    "bare_nuclei_filled",
    "bare_nuclei_present",
    "bland_chromatin",
    "normal_nucleoli",
    "mitoses",
    "label",
]
MISSING = -1


def read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "tumor_samples"))


def presence_flags(samples: DataFrame) -> DataFrame:
    """Numeric bare_nuclei (null when unreadable), a -1 filled copy, a presence flag and a 0/1 label."""
    number = whole_number("bare_nuclei").cast("int")
    return samples.select(
        KEY,
        *COMPLETE_SCORES[:5],
        number.alias("bare_nuclei"),
        F.coalesce(number, F.lit(MISSING)).alias("bare_nuclei_filled"),
        number.isNotNull().cast("int").alias("bare_nuclei_present"),
        *COMPLETE_SCORES[5:],
        F.when(F.col("class") == 4, F.lit(1.0)).otherwise(F.lit(0.0)).alias("label"),
    ).select(*PREPARED_COLUMNS)


def tumor_presence_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell samples ready for modelling, with a presence flag for the sometimes-missing score."""
    return presence_flags(read_samples(spark, data_dir))


def prepared_split(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = presence_flags(read_samples(spark, data_dir))
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(prepared)
    return assembled.withColumn("split", keyed_split(KEY, SEED, 0.8)).withColumn("fold", keyed_fold(KEY, SEED, 3))


def logistic(reg_param: float = 0.0, fit_intercept: bool = True) -> LogisticRegression:
    return LogisticRegression(
        featuresCol="features", labelCol="label", regParam=reg_param, fitIntercept=fit_intercept, maxIter=100
    )


def scored_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test samples with the malignant probability and the 0.5-threshold prediction."""
    rows = prepared_split(spark, data_dir)
    model = logistic().fit(rows.where(F.col("split") == "train"))
    scored = model.transform(rows.where(F.col("split") == "test"))
    prob = vector_to_array("probability")[1]
    return scored.select(
        KEY,
        "label",
        prob.alias("probability"),
        F.when(prob > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
    )


def tumor_logreg_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malignant probability and prediction for every test sample from a logistic regression."""
    return scored_test_rows(spark, data_dir)


def tumor_eval_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the ROC curve of the test scores, with class counts."""
    return exact_auc(scored_test_rows(spark, data_dir), "label", "probability")


def tumor_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test samples counted by true and predicted class, all four pairs present."""
    return confusion_matrix(scored_test_rows(spark, data_dir), [0.0, 1.0])


def tumor_eval_classification(spark: SparkSession, data_dir: str, beta: float = 2.0) -> DataFrame:
    """Accuracy, precision, recall, F1 and F-beta with malignant as the positive class."""
    return classification_metrics(tumor_confusion_matrix(spark, data_dir), positive=1.0, beta=beta)


def tumor_baseline_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test sample predicted as the most common training class (ties: the smaller label)."""
    rows = prepared_split(spark, data_dir)
    mode = (
        rows.where(F.col("split") == "train")
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("label").asc())
        .limit(1)
        .select("label")
        .scalar()
    )
    return rows.where(F.col("split") == "test").select(KEY, "label", mode.alias("prediction"))


def tumor_tune_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-fold cross-validated AUC over reg_param x fit_intercept, the best refit and tested."""
    rows = prepared_split(spark, data_dir).cache()
    lr = logistic()
    grid = [{lr.regParam: r, lr.fitIntercept: fi} for r in (0.0, 0.2, 0.8, 1.0) for fi in (True, False)]
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", numBins=0)
    cv = CrossValidator(
        estimator=lr, estimatorParamMaps=grid, evaluator=evaluator, numFolds=3, foldCol="fold", parallelism=1
    )
    model = cv.fit(rows.where(F.col("split") == "train"))
    metrics = list(model.avgMetrics)
    best = max(range(len(metrics)), key=lambda i: (metrics[i], -i))
    test = model.bestModel.transform(rows.where(F.col("split") == "test")).select(
        "label", vector_to_array("probability")[1].alias("probability")
    )
    test_auc = exact_auc(test).first()["auc"]
    rows.unpersist()
    best_auc = float(test_auc) if test_auc is not None else None
    out = [
        (float(g[lr.regParam]), bool(g[lr.fitIntercept]), float(m), i == best, best_auc if i == best else None)
        for i, (g, m) in enumerate(zip(grid, metrics))
    ]
    return spark.createDataFrame(
        out, "reg_param double, fit_intercept boolean, avg_auc double, best boolean, test_auc double"
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

PRESENCE_FLAGS_SQL = """
WITH t AS (SELECT *, CASE WHEN regexp_full_match(trim(bare_nuclei), '[+-]?[0-9]+')
                          THEN TRY_CAST(trim(bare_nuclei) AS INTEGER) END AS bn FROM tumor_samples)
SELECT sample_index, clump_thickness, uniformity_of_cell_size, uniformity_of_cell_shape, marginal_adhesion,
       single_epithelial_cell_size, bn AS bare_nuclei, coalesce(bn, -1) AS bare_nuclei_filled,
       (bn IS NOT NULL)::INTEGER AS bare_nuclei_present, bland_chromatin, normal_nucleoli, mitoses,
       CASE WHEN class = 4 THEN 1.0 ELSE 0.0 END::DOUBLE AS label
FROM t
"""

_SPLIT = keyed_uniform_sql("sample_index", SEED)

BASELINE_MODE_SQL = f"""
WITH s AS (SELECT sample_index, CASE WHEN class = 4 THEN 1.0 ELSE 0.0 END::DOUBLE AS label,
                  {_SPLIT} < 0.8 AS is_train FROM tumor_samples),
m AS (SELECT label AS prediction FROM s WHERE is_train GROUP BY label ORDER BY count(*) DESC, label LIMIT 1)
SELECT sample_index, label, prediction FROM s, m WHERE NOT is_train
"""
