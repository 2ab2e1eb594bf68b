"""Home-stay listing jobs: price cleaning, imputation, profiling, features and price models."""

from __future__ import annotations

import datetime as _dt
import uuid

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Binarizer, OneHotEncoder, RFormula, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablecraft.functions.keyed import keyed_split, keyed_uniform_sql
from tablecraft.functions.text import parse_currency
from tablecraft.models.evaluation import regression_metrics_dict
from tablecraft.operators.stats import equal_width_bins, exact_quantiles, profile
from tablecraft.workspace import run_folder, table_path

# Numeric attributes filled with their median before modelling, in feature order.
IMPUTED_COLUMNS = [
    "bedrooms",
    "bathrooms",
    "beds",
    "host_total_listings_count",
    "review_scores_rating",
    "review_scores_accuracy",
    "review_scores_cleanliness",
    "review_scores_checkin",
    "review_scores_communication",
    "review_scores_location",
    "review_scores_value",
]

# Numeric columns of the raw listings, in table order, for profiling.
PROFILED_COLUMNS = [
    "host_total_listings_count",
    "accommodates",
    "bathrooms",
    "bedrooms",
    "beds",
    "minimum_nights",
    "number_of_reviews",
    "review_scores_rating",
    "review_scores_accuracy",
    "review_scores_cleanliness",
    "review_scores_checkin",
    "review_scores_communication",
    "review_scores_location",
    "review_scores_value",
    "price",
]

TOP_RATING = 97.0
SEED = 42


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "listings_raw"))


def with_price(listings: DataFrame) -> DataFrame:
    """Add ``price_num``: the currency text as ``decimal(10,2)``, null when unreadable."""
    return listings.withColumn("price_num", parse_currency("price"))


def keep_sensible(listings: DataFrame) -> DataFrame:
    """Listings with a positive price and a minimum stay of at most a year (365 is kept)."""
    return with_price(listings).where((F.col("price_num") > 0) & (F.col("minimum_nights") <= 365))


def listings_price_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with parsed prices, dropping non-positive prices and stays over a year."""
    kept = keep_sensible(read_listings(spark, data_dir))
    return kept.select("id", F.col("price").alias("price_raw"), "price_num", "minimum_nights")


def listings_word_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every word of the descriptions: how many listings use it, and their mean price against that of all others.

    Words are runs of letters, marks and digits of any script, in lower case.
    """
    kept = keep_sensible(read_listings(spark, data_dir))
    words = F.transform(F.split("description", r"[^\p{L}\p{M}\p{Nd}]+"), F.lower)
    used = kept.select("price_num", F.explode(F.array_distinct(words)).alias("word")).where("word <> ''")
    per_word = used.groupBy("word").agg(F.count(F.lit(1)).alias("listings"), F.sum("price_num").alias("price"))
    total = kept.agg(F.count(F.lit(1)).alias("all_listings"), F.sum("price_num").alias("all_prices"))
    others = F.col("all_listings") - F.col("listings")
    # One row joins each word: the totals of all listings.
    return per_word.join(F.broadcast(total), F.lit(True)).select(
        "word",
        "listings",
        (F.col("price").cast("double") / F.col("listings")).alias("mean_price_with"),
        F.when(others > 0, (F.col("all_prices") - F.col("price")).cast("double") / others).alias("mean_price_without"),
    )


def impute_medians(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace nulls in ``columns`` (as double) with each column's lower median, in place.

    All medians come from one job: the columns are stacked into
    (column, value) pairs and their exact quantiles computed per column.
    Only the medians (one number per column) reach the driver. A column
    with no values stays null.
    """
    typed = df.select(*[F.col(c).cast("double").alias(c) if c in columns else F.col(c) for c in df.columns])
    args = ", ".join(f"'{c}', `{c}`" for c in columns)
    long = typed.select(F.expr(f"stack({len(columns)}, {args}) AS (column_name, value)"))
    medians = {
        r["column_name"]: r["median"]
        for r in exact_quantiles(long, "value", {"median": 0.5}, by=["column_name"]).collect()
        if r["median"] is not None
    }
    return typed.fillna(medians) if medians else typed


def imputed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = keep_sensible(read_listings(spark, data_dir))
    return impute_medians(kept, IMPUTED_COLUMNS)


def listings_impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept listings with missing numeric attributes filled by each column's median."""
    return imputed_listings(spark, data_dir).select("id", *IMPUTED_COLUMNS)


def featurizer() -> Pipeline:
    """Index and one-hot encode the categories, flag top ratings, assemble one feature vector."""
    return Pipeline(
        stages=[
            # Unseen categories on new rows raise instead of getting an extra
            # "unknown" slot, so each one-hot vector has categories - 1 places.
            StringIndexer(
                inputCols=["room_type", "neighbourhood_cleansed"],
                outputCols=["room_type_index", "neighbourhood_index"],
                stringOrderType="frequencyDesc",
                handleInvalid="error",
            ),
            OneHotEncoder(
                inputCols=["room_type_index", "neighbourhood_index"],
                outputCols=["room_type_vec", "neighbourhood_vec"],
                dropLast=True,
            ),
            Binarizer(threshold=TOP_RATING, inputCol="review_scores_rating", outputCol="high_rating"),
            VectorAssembler(
                inputCols=["room_type_vec", "neighbourhood_vec", *IMPUTED_COLUMNS, "high_rating"],
                outputCol="features",
                handleInvalid="keep",
            ),
        ]
    )


def featurized_listings(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Imputed listings with the fitted feature pipeline applied (vector ``features``)."""
    imputed = imputed_listings(spark, data_dir)
    model = featurizer().fit(imputed)
    if model_path:
        model.save(model_path)
        model = PipelineModel.load(model_path)
    return model.transform(imputed)


def listings_featurize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready listings: category indexes, top-rating flag and the assembled feature vector."""
    path = run_folder(spark, "listings_featurizer") + "/model"
    out = featurized_listings(spark, data_dir, model_path=path)
    return out.select(
        "id",
        "room_type_index",
        "neighbourhood_index",
        "high_rating",
        vector_to_array("features").alias("features"),
    )


def listings_profile_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, nulls, mean, sample deviation, min and max of every numeric listing column."""
    listings = with_price(read_listings(spark, data_dir)).withColumn("price", F.col("price_num"))
    return profile(listings, PROFILED_COLUMNS)


def listings_price_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Counts of cleaned prices in ``bins`` equal-width bins, empty bins included."""
    return equal_width_bins(listings_price_clean(spark, data_dir), "price_num", bins)


def _prices_by_room(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = keep_sensible(read_listings(spark, data_dir))
    return kept.select("room_type", F.col("price_num").cast("double").alias("price"))


def listings_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of cleaned price per room type: observed quartiles and outlier counts."""
    prices = _prices_by_room(spark, data_dir)
    quarts = exact_quantiles(prices, "price", {"q1": 0.25, "median": 0.5, "q3": 0.75}, by=["room_type"])
    extremes = prices.groupBy("room_type").agg(F.min("price").alias("min"), F.max("price").alias("max"))
    fences = quarts.join(extremes, "room_type")
    iqr = F.col("q3") - F.col("q1")
    outside = (F.col("price") < F.col("q1") - F.lit(1.5) * iqr) | (F.col("price") > F.col("q3") + F.lit(1.5) * iqr)
    outliers = (
        prices.join(fences.select("room_type", "q1", "q3"), "room_type")
        .groupBy("room_type")
        .agg(F.sum(outside.cast("int")).cast("bigint").alias("outliers"))
    )
    return fences.join(outliers, "room_type").select(
        "room_type", "n", "min", "q1", "median", "q3", "max", "outliers"
    )


def listings_price_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Estimated price quartiles per room type from mergeable sketches (rank error about n/accuracy)."""
    prices = _prices_by_room(spark, data_dir)
    return prices.groupBy("room_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("price").alias("min"),
        F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy).alias("__q"),
        F.max("price").alias("max"),
    ).select(
        "room_type",
        "n",
        "min",
        F.col("__q")[0].alias("q1"),
        F.col("__q")[1].alias("median"),
        F.col("__q")[2].alias("q3"),
        "max",
    )


def _modelling_rows(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    rows = featurized_listings(spark, data_dir, model_path)
    return rows.withColumn("price", F.col("price_num").cast("double")).withColumn(
        "split", keyed_split("id", SEED, 0.8)
    )


def log_price_pipeline(features: str = "features") -> Pipeline:
    """Regress log(price), then exponentiate inside the model so it predicts prices."""
    return Pipeline(
        stages=[
            SQLTransformer(statement="SELECT *, ln(price) AS log_price FROM __THIS__"),
            LinearRegression(featuresCol=features, labelCol="log_price", predictionCol="log_prediction"),
            SQLTransformer(statement="SELECT *, exp(log_prediction) AS prediction FROM __THIS__"),
        ]
    )


def listings_log_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price predicted by a log-price regression on all features, for the 20% test listings.

    The fitted pipeline (including the exponent step) is saved and reloaded,
    and the test predictions are written before being returned.
    """
    root = run_folder(spark, "listings_log_price")
    rows = _modelling_rows(spark, data_dir).cache()
    model = log_price_pipeline().fit(rows.where(F.col("split") == "train"))
    model.save(f"{root}/model")
    scored = PipelineModel.load(f"{root}/model").transform(rows.where(F.col("split") == "test"))
    scored.select("id", "price", "prediction").write.parquet(f"{root}/predictions")
    rows.unpersist()
    return spark.read.parquet(f"{root}/predictions")


def _linear(features_col: str) -> Pipeline:
    return Pipeline(stages=[LinearRegression(featuresCol=features_col, labelCol="price", predictionCol="prediction")])


RUNS_SCHEMA = (
    "run_id string, experiment string, run_name string, params map<string,string>, "
    "metrics map<string,double>, model_path string, started_at timestamp"
)


def record_runs(spark: SparkSession, data_dir: str, runs_path: str, experiment: str = "listings-price") -> DataFrame:
    """Fit and evaluate the named price models on one split; append one run row each to ``runs_path``."""
    root = run_folder(spark, "listings_runs")
    rows = VectorAssembler(inputCols=["bedrooms"], outputCol="bedrooms_vec").transform(
        _modelling_rows(spark, data_dir)
    ).cache()
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    candidates = [
        ("price-bedrooms", _linear("bedrooms_vec"), {"label": "price", "features": "bedrooms"}),
        ("price-all-features", _linear("features"), {"label": "price", "features": "all"}),
        ("log-price-all-features", log_price_pipeline(), {"label": "log(price)", "features": "all", "link": "exp"}),
    ]
    for name, pipeline, params in candidates:
        started = _dt.datetime.now(_dt.timezone.utc)
        run_id = uuid.uuid4().hex
        model = pipeline.fit(train)
        model_path = f"{root}/models/{run_id}"
        model.save(model_path)
        metrics = regression_metrics_dict(model.transform(test), "price", "prediction")
        kept = {k: float(v) for k, v in metrics.items() if k != "mse" and v is not None}
        row = spark.createDataFrame([(run_id, experiment, name, params, kept, model_path, started)], RUNS_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(runs_path)
    rows.unpersist()
    return spark.read.schema(RUNS_SCHEMA).parquet(runs_path)


def listings_experiment_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The runs table after fitting and recording the three listing price models."""
    return record_runs(spark, data_dir, run_folder(spark, "listings_runs_table") + "/runs")


def search_runs(runs: DataFrame, max_rmse: float | None = None) -> DataFrame:
    """Per experiment: the latest run (ties: larger run_id) and how many runs have rmse <= ``max_rmse``."""
    limit = float("inf") if max_rmse is None else float(max_rmse)
    return runs.groupBy("experiment").agg(
        F.max_by(F.struct("run_id", "run_name", "metrics"), F.struct("started_at", "run_id")).alias("latest"),
        F.count(F.when(F.col("metrics")["rmse"] <= F.lit(limit), True)).alias("runs"),
    ).select(
        "experiment",
        F.col("latest.run_id").alias("run_id"),
        F.col("latest.run_name").alias("run_name"),
        F.col("latest.metrics")["rmse"].alias("rmse"),
        F.col("latest.metrics")["r2"].alias("r2"),
        "runs",
    )


def listings_experiment_search(spark: SparkSession, data_dir: str, max_rmse: float | None = None) -> DataFrame:
    """Latest run per experiment with its metrics, over a runs table holding the recorded runs."""
    runs_path = run_folder(spark, "listings_runs_table") + "/runs"
    record_runs(spark, data_dir, runs_path)
    return search_runs(spark.read.schema(RUNS_SCHEMA).parquet(runs_path), max_rmse)


def formula_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned price rows with their categories and imputed attributes, text columns first."""
    imputed = imputed_listings(spark, data_dir)
    return imputed.select(
        "id",
        "room_type",
        "neighbourhood_cleansed",
        F.col("price_num").cast("double").alias("price_num"),
        "minimum_nights",
        *IMPUTED_COLUMNS,
    )


def listings_formula_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and features from the model formula ``price_num ~ . - id`` (the price as text is left out); rows with a null term are skipped."""
    rows = formula_inputs(spark, data_dir)
    formula = RFormula(
        formula="price_num ~ . - id",
        featuresCol="features",
        labelCol="label",
        handleInvalid="skip",
        stringIndexerOrderType="frequencyDesc",
    )
    out = formula.fit(rows).transform(rows)
    return out.select("id", F.col("label").cast("double"), vector_to_array("features").alias("features"))


@F.pandas_udf(StringType())
def first_initial_udf(names: pd.Series) -> pd.Series:
    """First character of each name (empty for empty text, null for null), over Arrow batches."""
    return names.str.slice(0, 1)


@F.udf(StringType())
def first_initial_row_udf(name):
    """The same initial computed one row at a time (text or None in and out); slower, kept for
    engines without Arrow. Left without type hints so it stays a plain row function."""
    return None if name is None else name[:1]


def register_initial_functions(spark: SparkSession) -> None:
    """Make both forms callable from SQL: ``first_initial`` (vectorized) and ``first_initial_row``."""
    spark.udf.register("first_initial", first_initial_udf)
    spark.udf.register("first_initial_row", first_initial_row_udf)


#: Stands for null in the CSV files, where an empty field is an empty text. Texts that begin with
#: its first character get one more of it, so no text reads as null.
NULL_MARK = "\\N"
ROWS_PER_CSV_FILE = 100_000


def mark_texts(df: DataFrame, reading: bool = False) -> DataFrame:
    """Double the first character of texts that begin like the null mark, or undo that when ``reading``."""
    first = NULL_MARK[0]

    def changed(name: str) -> Column:
        other = F.expr(f"substring(`{name}`, 2)") if reading else F.concat(F.lit(first), F.col(name))
        return F.when(F.startswith(F.col(name), F.lit(first)), other).otherwise(F.col(name)).alias(name)

    return df.select(*(changed(f.name) if f.dataType == StringType() else f.name for f in df.schema.fields))


def stage_listings_csv(listings: DataFrame, path: str) -> None:
    """Write listings as quoted CSV with a header; quotes are doubled and newlines stay inside fields.

    A file whose fields span lines is read by one task, so files stay small.
    """
    (
        mark_texts(listings).write.mode("errorifexists")
        .option("maxRecordsPerFile", ROWS_PER_CSV_FILE)
        .option("header", True)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("nullValue", NULL_MARK)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


LISTING_TEXT_SCHEMA = (
    "id bigint, host_name string, description string, bedrooms double, neighbourhood_cleansed string, price string"
)


def listings_multiline_initials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings read back from multi-line quoted CSV, with each host's first initial from a user function.

    The function is registered so SQL can call it too.
    """
    root = run_folder(spark, "listings_csv")
    cols = [c.split()[0] for c in LISTING_TEXT_SCHEMA.split(", ")]
    stage_listings_csv(read_listings(spark, data_dir).select(*cols), f"{root}/csv")
    register_initial_functions(spark)
    back = (
        spark.read.schema(LISTING_TEXT_SCHEMA)
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", NULL_MARK)
        .option("emptyValue", "")
        .csv(f"{root}/csv")
        .na.drop(subset=cols)
    )
    back = mark_texts(back, reading=True)
    return back.select("id", "host_name", F.expr("first_initial(host_name)").alias("first_initial"), "description")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_PRICE_NUM = "TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DECIMAL(10,2))"
_KEPT = f"(SELECT *, {_PRICE_NUM} AS price_num FROM listings_raw) WHERE price_num > 0 AND minimum_nights <= 365"

PRICE_CLEAN_SQL = f"SELECT id, price AS price_raw, price_num, minimum_nights FROM {_KEPT}"

_MEDIANS = ", ".join(
    f"quantile_disc({c}::DOUBLE, 0.5) AS m_{c}" for c in IMPUTED_COLUMNS
)

IMPUTE_MEDIAN_SQL = f"""
WITH k AS (SELECT * FROM {_KEPT}), m AS (SELECT {_MEDIANS} FROM k)
SELECT id, {", ".join(f"coalesce({c}::DOUBLE, m_{c}) AS {c}" for c in IMPUTED_COLUMNS)} FROM k, m
"""

PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(v)::BIGINT AS count, (count(*) - count(v))::BIGINT AS nulls,
       avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS stddev, min(v) AS min, max(v) AS max
FROM (SELECT {("CAST(" + _PRICE_NUM + " AS DOUBLE)") if c == "price" else f"{c}::DOUBLE"} AS v FROM listings_raw)"""
    for c in PROFILED_COLUMNS
)

PRICE_HISTOGRAM_SQL = f"""
WITH p AS (SELECT price_num::DOUBLE AS v FROM {_KEPT}),
b AS (SELECT min(v) AS lo, max(v) AS hi FROM p),
c AS (SELECT CASE WHEN hi = lo THEN 0 ELSE least(floor((v - lo) / ((hi - lo) / 20)), 19) END::INTEGER AS bin,
             count(*) AS n FROM p, b GROUP BY 1)
SELECT g.bin::INTEGER AS bin, lo + g.bin * ((hi - lo) / 20) AS lower, lo + (g.bin + 1) * ((hi - lo) / 20) AS upper,
       coalesce(c.n, 0)::BIGINT AS count
FROM range(20) g(bin) CROSS JOIN b LEFT JOIN c ON c.bin = g.bin
"""

PRICE_QUANTILES_SQL = f"""
WITH p AS (SELECT room_type, price_num::DOUBLE AS price FROM {_KEPT}),
q AS (SELECT room_type, count(*)::BIGINT AS n, min(price) AS min,
             quantile_disc(price, 0.25) AS q1, quantile_disc(price, 0.5) AS median,
             quantile_disc(price, 0.75) AS q3, max(price) AS max FROM p GROUP BY room_type)
SELECT q.room_type, n, min, q1, median, q3, max,
       (SELECT count(*) FROM p WHERE p.room_type = q.room_type
          AND (p.price < q1 - 1.5 * (q3 - q1) OR p.price > q3 + 1.5 * (q3 - q1)))::BIGINT AS outliers
FROM q
"""

MULTILINE_INITIALS_SQL = """
SELECT id, host_name, substr(host_name, 1, 1) AS first_initial, description FROM listings_raw
WHERE id IS NOT NULL AND host_name IS NOT NULL AND description IS NOT NULL AND bedrooms IS NOT NULL
  AND neighbourhood_cleansed IS NOT NULL AND price IS NOT NULL
"""

SPLIT_DRAW_SQL = keyed_uniform_sql("id", SEED)

_ONE_HOT = "list_transform(range({n} - 1), lambda i: CASE WHEN i = {idx} THEN 1.0 ELSE 0.0 END)"

FEATURIZE_SQL = f"""
WITH k AS (SELECT * FROM {_KEPT}), m AS (SELECT {_MEDIANS} FROM k),
imp AS (SELECT id, room_type, neighbourhood_cleansed,
               {", ".join(f"coalesce({c}::DOUBLE, m_{c}) AS {c}" for c in IMPUTED_COLUMNS)} FROM k, m),
rt AS (SELECT room_type, row_number() OVER (ORDER BY count(*) DESC, room_type) - 1 AS idx
       FROM imp GROUP BY room_type),
nb AS (SELECT neighbourhood_cleansed, row_number() OVER (ORDER BY count(*) DESC, neighbourhood_cleansed) - 1 AS idx
       FROM imp GROUP BY neighbourhood_cleansed),
n AS (SELECT (SELECT count(*) FROM rt) AS nrt, (SELECT count(*) FROM nb) AS nnb),
f AS (SELECT imp.*, rt.idx AS rt_idx, nb.idx AS nb_idx,
             CASE WHEN review_scores_rating > {TOP_RATING} THEN 1.0 ELSE 0.0 END AS high_rating
      FROM imp JOIN rt USING (room_type) JOIN nb USING (neighbourhood_cleansed))
SELECT id, rt_idx::DOUBLE AS room_type_index, nb_idx::DOUBLE AS neighbourhood_index, high_rating::DOUBLE AS high_rating,
       list_concat({_ONE_HOT.format(n="nrt", idx="rt_idx")}, {_ONE_HOT.format(n="nnb", idx="nb_idx")},
                   [{", ".join(IMPUTED_COLUMNS)}], [high_rating])::DOUBLE[] AS features
FROM f, n
"""

_FORMULA_TEXT = ["room_type", "neighbourhood_cleansed"]
_FORMULA_NUMERIC = ["minimum_nights", *IMPUTED_COLUMNS]

_INDEX_CTE = (
    "i_{t} AS (SELECT {t}, row_number() OVER (ORDER BY count(*) DESC, {t}) - 1 AS idx "
    "FROM imp WHERE {t} IS NOT NULL GROUP BY {t})"
)

FORMULA_FEATURES_SQL = f"""
WITH k AS (SELECT * FROM {_KEPT}), m AS (SELECT {_MEDIANS} FROM k),
imp AS (SELECT id, room_type, neighbourhood_cleansed, price_num::DOUBLE AS label,
               minimum_nights::DOUBLE AS minimum_nights,
               {", ".join(f"coalesce({c}::DOUBLE, m_{c}) AS {c}" for c in IMPUTED_COLUMNS)} FROM k, m),
{", ".join(_INDEX_CTE.format(t=t) for t in _FORMULA_TEXT)},
n AS (SELECT {", ".join(f"(SELECT count(*) FROM i_{t}) AS n_{t}" for t in _FORMULA_TEXT)})
SELECT id, label,
       list_concat({", ".join(_ONE_HOT.format(n=f"n_{t}", idx=f"i_{t}.idx") for t in _FORMULA_TEXT)},
                   [{", ".join(_FORMULA_NUMERIC)}])::DOUBLE[] AS features
FROM imp {" ".join(f"JOIN i_{t} USING ({t})" for t in _FORMULA_TEXT)}, n
WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _FORMULA_NUMERIC)}
"""

WORD_PRICES_SQL = f"""
WITH kept AS (SELECT id, p.price_num, coalesce(description, '') AS description FROM ({PRICE_CLEAN_SQL}) p JOIN listings_raw USING (id)),
words AS (SELECT DISTINCT id, price_num, lower(unnest(regexp_extract_all(description, '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+'))) AS word FROM kept),
total AS (SELECT count(*) AS n, sum(price_num) AS price FROM kept)
SELECT word, count(*)::BIGINT AS listings, sum(price_num)::DOUBLE / count(*) AS mean_price_with,
       CASE WHEN any_value(n) > count(*) THEN (any_value(price) - sum(price_num))::DOUBLE / (any_value(n) - count(*)) END AS mean_price_without
FROM words, total GROUP BY word
"""
