"""Models checked against small numpy solutions, brute force and the stated quality laws."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablecraft.models import neural
from tablecraft.models.evaluation import classification_metrics, confusion_matrix, exact_auc
from tablecraft.plans import bikes, housing, listings, tumors


def _housing_arrays(spark, data_dir, features):
    rows = housing.read_housing(spark, data_dir).select(*features, "medv").collect()
    x = np.array([[r[c] for c in features] for r in rows])
    y = np.array([r["medv"] for r in rows])
    return x, y


def test_least_squares_matches_numpy(spark, sf_mid):
    x, y = _housing_arrays(spark, sf_mid, housing.MULTI_FEATURES)
    design = np.column_stack([x, np.ones(len(y))])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    got = {r["term"]: r["coefficient"] for r in housing.housing_linreg_multi(spark, sf_mid).collect()}
    assert np.allclose([got[t] for t in [*housing.MULTI_FEATURES, "intercept"]], beta, rtol=1e-8, atol=1e-8)
    resid = y - design @ beta
    sigma2 = resid @ resid / (len(y) - design.shape[1])
    se = np.sqrt(np.diag(sigma2 * np.linalg.inv(design.T @ design)))
    sig = {r["term"]: r for r in housing.housing_linreg_significance(spark, sf_mid).collect()}
    for i, t in enumerate([*housing.MULTI_FEATURES, "intercept"]):
        assert sig[t]["std_error"] == pytest.approx(se[i], rel=1e-6)
        assert sig[t]["t_value"] == pytest.approx(beta[i] / se[i], rel=1e-6)
        assert 0.0 <= sig[t]["p_value"] <= 1.0
        assert sig[t]["significant"] == (sig[t]["p_value"] < 0.05)
    summary = housing.housing_fit_summary(spark, sf_mid).first()
    assert summary["r2"] == pytest.approx(1 - resid @ resid / np.sum((y - y.mean()) ** 2), rel=1e-9)
    simple = housing.housing_linreg_simple(spark, sf_mid).first()
    assert summary["r2"] >= simple["r2"]


def _enet_objective(w, b, x, y, alpha, rho):
    r = y - x @ w - b
    return r @ r / (2 * len(y)) + alpha * rho * np.abs(w).sum() + alpha / 2 * (1 - rho) * w @ w


def _coordinate_descent(x, y, alpha, rho, sweeps=20000):
    n, p = x.shape
    w, b = np.zeros(p), y.mean()
    col_sq = (x * x).sum(axis=0) / n
    for _ in range(sweeps):
        b = (y - x @ w).mean()
        for j in range(p):
            r = y - b - x @ w + x[:, j] * w[j]
            z = x[:, j] @ r / n
            w[j] = np.sign(z) * max(abs(z) - alpha * rho, 0.0) / (col_sq[j] + alpha * (1 - rho))
    return w, b


def test_elastic_net_minimises_the_stated_objective(spark, sf_mid):
    tracts = housing.with_split(housing.read_housing(spark, sf_mid), 0.75).where(F.col("split") == "train")
    rows = tracts.collect()
    x = np.array([[r[c] for c in housing.FEATURES] for r in rows])
    y = np.array([r["medv"] for r in rows])
    w_ref, b_ref = _coordinate_descent(x, y, 0.05, 0.05)
    got = {r["term"]: r["coefficient"] for r in housing.housing_elastic_net(spark, sf_mid).collect()}
    w = np.array([got[c] for c in housing.FEATURES])
    ours = _enet_objective(w, got["intercept"], x, y, 0.05, 0.05)
    best = _enet_objective(w_ref, b_ref, x, y, 0.05, 0.05)
    assert ours <= best * (1 + 1e-4)


def test_network_gradient_matches_finite_differences():
    layers = (3, 5, 4, 1)
    rng = np.random.default_rng(0)
    flat = neural.init_params(layers, 1)
    x, y = rng.normal(size=(7, 3)), rng.normal(size=7)
    _, grad = neural.loss_and_grad(flat, layers, x, y)
    eps = 1e-6
    for i in rng.choice(len(flat), 25, replace=False):
        up, down = flat.copy(), flat.copy()
        up[i] += eps
        down[i] -= eps
        numeric = (neural.loss_and_grad(up, layers, x, y)[0] - neural.loss_and_grad(down, layers, x, y)[0]) / (2 * eps)
        assert numeric == pytest.approx(grad[i], rel=1e-4, abs=1e-7)


def test_network_beats_the_mean_and_learns(spark, sf_mid):
    out = housing.housing_mlp_regression(spark, sf_mid).collect()
    y = np.array([r["medv"] for r in out])
    pred = np.array([r["prediction"] for r in out])
    train_mean = housing.with_split(housing.read_housing(spark, sf_mid)).where(F.col("split") == "train").agg(
        F.avg("medv")
    ).first()[0]
    assert np.mean((y - pred) ** 2) < np.mean((y - train_mean) ** 2)


def test_exact_auc_matches_pair_counting_with_ties(spark):
    data = [(1.0, 0.9), (1.0, 0.4), (0.0, 0.4), (0.0, 0.1), (1.0, 0.7), (0.0, 0.7), (0.0, 0.05)]
    df = spark.createDataFrame(data, "label double, probability double")
    pos = [s for l, s in data if l == 1.0]
    neg = [s for l, s in data if l == 0.0]
    brute = sum((p > n) + 0.5 * (p == n) for p, n in itertools.product(pos, neg)) / (len(pos) * len(neg))
    row = exact_auc(df).first()
    assert row["auc"] == pytest.approx(brute) and row["positives"] == 3 and row["negatives"] == 4
    assert exact_auc(df.where(F.col("label") == 1.0)).first()["auc"] is None


def test_confusion_matrix_and_metrics(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 1.0), (0.0, 1.0), (0.0, 0.0)], "label double, prediction double")
    cm = confusion_matrix(df, [0.0, 1.0])
    assert sorted(tuple(r) for r in cm.collect()) == [(0.0, 0.0, 1), (0.0, 1.0, 1), (1.0, 0.0, 0), (1.0, 1.0, 2)]
    m = classification_metrics(cm, beta=2.0).first()
    p, r = 2 / 3, 1.0
    assert m["accuracy"] == 0.75 and m["precision"] == pytest.approx(p) and m["recall"] == r
    assert m["f1"] == pytest.approx(2 * p * r / (p + r))
    assert m["f_beta"] == pytest.approx(5 * p * r / (4 * p + r))
    none = classification_metrics(confusion_matrix(df.where("label = 0 and prediction = 0"), [0.0, 1.0])).first()
    assert none["precision"] is None and none["recall"] is None


def test_classifier_quality_and_tuning(spark, sf_mid):
    assert tumors.tumor_eval_auc(spark, sf_mid).first()["auc"] >= 0.9
    tuned = tumors.tumor_tune_classifier(spark, sf_mid).collect()
    assert len(tuned) == 8 and sum(r["best"] for r in tuned) == 1
    best = [r for r in tuned if r["best"]][0]
    assert best["avg_auc"] == max(r["avg_auc"] for r in tuned) and best["test_auc"] >= 0.9


def test_regression_quality_laws(spark, sf_mid):
    evals = {r["model"]: r for r in bikes.bike_eval_against_baseline(spark, sf_mid).collect()}
    assert evals["linear"]["rmse"] < evals["baseline"]["rmse"] and evals["baseline"]["r2"] <= 0
    log_model = listings.listings_log_price_model(spark, sf_mid)
    rows = log_model.collect()
    assert all(r["prediction"] is not None and r["prediction"] >= 0 for r in rows)
    train_mean = listings._modelling_rows(spark, sf_mid).where(F.col("split") == "train").agg(F.avg("price")).first()[0]
    mae = np.mean([abs(r["price"] - r["prediction"]) for r in rows])
    assert mae < np.mean([abs(r["price"] - train_mean) for r in rows])
    grid = housing.housing_tune_regression(spark, sf_mid).collect()
    assert len(grid) == 12 and sum(r["best"] for r in grid) == 1
    best = [r for r in grid if r["best"]][0]
    assert best["avg_rmse"] == min(r["avg_rmse"] for r in grid) and best["test_rmse"] is not None


def test_saved_model_scores_like_the_fitted_one(spark, sf_mid):
    scored = {r["tract_id"]: r["prediction"] for r in housing.score_saved_model(spark, sf_mid).collect()}
    compare = {r["tract_id"]: r for r in housing.score_compare_models(spark, sf_mid).collect()}
    predicted = {r["tract_id"]: r["prediction"] for r in housing.housing_linreg_predict(spark, sf_mid).collect()}
    assert set(scored) == set(compare)
    for k, r in compare.items():
        assert r["old_prediction"] == pytest.approx(predicted[k], rel=1e-9)
        assert r["new_prediction"] == pytest.approx(scored[k], rel=1e-9)
        assert r["change"] == pytest.approx(r["new_prediction"] - r["old_prediction"])


def test_stream_scoring_equals_batch_scoring(spark, sf_mid):
    streamed = {r["instant"]: r["prediction"] for r in bikes.bike_stream_score(spark, sf_mid).collect()}
    hours = bikes.read_bike_hours(spark, sf_mid)
    model = bikes.fit_linear(bikes.with_split(hours).where(F.col("split") == "train"))
    batch = {r["instant"]: r["prediction"] for r in model.transform(hours).collect()}
    assert streamed.keys() == batch.keys()
    assert all(streamed[k] == pytest.approx(batch[k], rel=1e-9) for k in batch)
