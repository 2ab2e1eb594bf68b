"""Model evaluation as single distributed aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.operators.ordering import prefix_sum


def regression_metrics(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: mse, rmse, mae and r2 (1 - SSE/SST) over the given rows, in one pass."""
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    sums = predictions.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((y - p) * (y - p)).alias("sse"),
        F.sum(F.abs(y - p)).alias("sae"),
        F.sum(y).alias("sy"),
        F.sum(y * y).alias("syy"),
    )
    sst = F.col("syy") - F.col("sy") * F.col("sy") / F.col("n")
    return sums.select(
        (F.col("sse") / F.col("n")).alias("mse"),
        F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
        (F.col("sae") / F.col("n")).alias("mae"),
        F.when(sst > 0, F.lit(1.0) - F.col("sse") / sst).alias("r2"),
    )


def regression_metrics_dict(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> dict:
    row = regression_metrics(predictions, label, prediction).first()
    return row.asDict() if row else {}


def confusion_matrix(
    predictions: DataFrame, classes: list[float], label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """Counts by (label, prediction) for every pair of ``classes``, zeros included."""
    spark = predictions.sparkSession
    counts = predictions.groupBy(
        F.col(label).cast("double").alias("label"), F.col(prediction).cast("double").alias("prediction")
    ).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.createDataFrame([(float(a), float(b)) for a in classes for b in classes], "label double, prediction double")
    return grid.join(counts, ["label", "prediction"], "left").select(
        "label", "prediction", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    )


def classification_metrics(confusion: DataFrame, positive: float = 1.0, beta: float = 2.0) -> DataFrame:
    """Accuracy, precision, recall, F1 and F-beta from a confusion matrix; zero denominators give null."""
    pos = F.lit(float(positive))
    tp = F.sum(F.when((F.col("label") == pos) & (F.col("prediction") == pos), F.col("count")).otherwise(0))
    fp = F.sum(F.when((F.col("label") != pos) & (F.col("prediction") == pos), F.col("count")).otherwise(0))
    fn = F.sum(F.when((F.col("label") == pos) & (F.col("prediction") != pos), F.col("count")).otherwise(0))
    correct = F.sum(F.when(F.col("label") == F.col("prediction"), F.col("count")).otherwise(0))
    total = F.sum("count")
    base = confusion.agg(
        tp.cast("double").alias("tp"),
        fp.cast("double").alias("fp"),
        fn.cast("double").alias("fn"),
        correct.cast("double").alias("correct"),
        total.cast("double").alias("total"),
    )

    def ratio(a, b):
        return F.when(b != 0, a / b)

    precision = ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    b2 = F.lit(beta * beta)
    staged = base.select(
        ratio(F.col("correct"), F.col("total")).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
    )
    p, r = F.col("precision"), F.col("recall")
    return staged.select(
        "accuracy",
        "precision",
        "recall",
        ratio(F.lit(2.0) * p * r, p + r).alias("f1"),
        ratio((F.lit(1.0) + b2) * p * r, b2 * p + r).alias("f_beta"),
    )


def exact_auc(scored: DataFrame, label: str = "label", score: str = "probability") -> DataFrame:
    """Area under the ROC curve by the rank-sum formula, ties counting one half, no binning.

    Scores are counted per distinct value and class first (map-side
    combined), so the sort that assigns average ranks runs over distinct
    scores only. Returns one row: auc (null when a class is absent),
    positives and negatives.
    """
    per_score = scored.groupBy(F.col(score).cast("double").alias("s")).agg(
        F.sum(F.when(F.col(label) == 1.0, 1).otherwise(0)).cast("double").alias("pos"),
        F.sum(F.when(F.col(label) != 1.0, 1).otherwise(0)).cast("double").alias("neg"),
    )
    with_below = prefix_sum(per_score, "s", "neg", "neg_upto").withColumn(
        "neg_below", F.col("neg_upto") - F.col("neg")
    )
    # Each positive beats every negative with a lower score and ties half of those with the same score.
    wins = with_below.agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / F.lit(2.0))).alias("wins"),
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
    )
    return wins.select(
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("wins") / (F.col("positives") * F.col("negatives")),
        ).alias("auc"),
        F.col("positives").cast("bigint").alias("positives"),
        F.col("negatives").cast("bigint").alias("negatives"),
    )
