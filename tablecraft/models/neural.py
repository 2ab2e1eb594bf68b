"""A small fully connected regression network trained data-parallel on Spark.

Training is synchronous model averaging: each epoch the current weights
(a few hundred numbers) are shipped to every partition of the cached
training rows; each partition runs Adam mini-batch steps over its own rows
with numpy inside ``mapInPandas`` and returns its updated weights, Adam
moments and row count; Spark sums them by array position, weighted by
rows, and only the averaged vector reaches the driver, never the rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

# The per-partition training code depends only on numpy and pandas; shipping
# this module by value means executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BETA1, BETA2, ADAM_EPS = 0.9, 0.999, 1e-8


def layer_shapes(layers: tuple[int, ...]) -> list[tuple[int, int]]:
    return [(layers[i], layers[i + 1]) for i in range(len(layers) - 1)]


def param_count(layers: tuple[int, ...]) -> int:
    return sum(a * b + b for a, b in layer_shapes(layers))


def init_params(layers: tuple[int, ...], seed: int) -> np.ndarray:
    """He-initialised weights and zero biases, flattened."""
    rng = np.random.default_rng(seed)
    parts = []
    for a, b in layer_shapes(layers):
        parts.append(rng.normal(0.0, np.sqrt(2.0 / a), size=(a, b)).ravel())
        parts.append(np.zeros(b))
    return np.concatenate(parts)


def unpack(flat: np.ndarray, layers: tuple[int, ...]) -> list[tuple[np.ndarray, np.ndarray]]:
    out, i = [], 0
    for a, b in layer_shapes(layers):
        w = flat[i : i + a * b].reshape(a, b)
        i += a * b
        out.append((w, flat[i : i + b]))
        i += b
    return out


def forward(flat: np.ndarray, layers: tuple[int, ...], x: np.ndarray) -> np.ndarray:
    h = x
    params = unpack(flat, layers)
    for k, (w, b) in enumerate(params):
        h = h @ w + b
        if k < len(params) - 1:
            h = np.maximum(h, 0.0)
    return h[:, 0]


def loss_and_grad(flat: np.ndarray, layers: tuple[int, ...], x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    """Mean squared error of a batch and its gradient, by backpropagation."""
    params = unpack(flat, layers)
    acts = [x]
    pre = []
    h = x
    for k, (w, b) in enumerate(params):
        z = h @ w + b
        pre.append(z)
        h = np.maximum(z, 0.0) if k < len(params) - 1 else z
        acts.append(h)
    n = max(len(y), 1)
    err = acts[-1][:, 0] - y
    loss = float(np.mean(err * err))
    delta = (2.0 / n) * err[:, None]
    grads = []
    for k in range(len(params) - 1, -1, -1):
        w, _ = params[k]
        gw = acts[k].T @ delta
        gb = delta.sum(axis=0)
        grads.append((gw, gb))
        if k > 0:
            delta = (delta @ w.T) * (pre[k - 1] > 0)
    grads.reverse()
    return loss, np.concatenate([np.concatenate([gw.ravel(), gb]) for gw, gb in grads])


def adam_step(flat, grad, m, v, t, lr):
    m = BETA1 * m + (1 - BETA1) * grad
    v = BETA2 * v + (1 - BETA2) * grad * grad
    m_hat = m / (1 - BETA1**t)
    v_hat = v / (1 - BETA2**t)
    return flat - lr * m_hat / (np.sqrt(v_hat) + ADAM_EPS), m, v


def _matrix(pdf: pd.DataFrame, features: str) -> np.ndarray:
    return np.stack(pdf[features].to_numpy()) if len(pdf) else np.zeros((0, 0))


def train_epoch(
    rows: DataFrame,
    features: str,
    label: str,
    layers: tuple[int, ...],
    state: dict,
    lr: float,
    batch_size: int,
    epoch: int,
) -> dict:
    """One epoch of local Adam steps on every partition, then a row-weighted average."""
    spark = rows.sparkSession
    shipped = spark.sparkContext.broadcast(state)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        s = shipped.value
        flat, m, v, t = s["w"].copy(), s["m"].copy(), s["v"].copy(), s["t"]
        seen, loss_sum = 0, 0.0
        rng = np.random.default_rng(epoch)
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x, y = _matrix(pdf, features), pdf[label].to_numpy(dtype=float)
            order = rng.permutation(len(y))
            for start in range(0, len(y), batch_size):
                idx = order[start : start + batch_size]
                loss, grad = loss_and_grad(flat, layers, x[idx], y[idx])
                t += 1
                flat, m, v = adam_step(flat, grad, m, v, t, lr)
                loss_sum += loss * len(idx)
                seen += len(idx)
        if seen:
            yield pd.DataFrame({"w": [flat], "m": [m], "v": [v], "t": [t], "rows": [seen], "loss": [loss_sum]})

    schema = "w array<double>, m array<double>, v array<double>, t long, rows long, loss double"
    parts = rows.select(features, label).mapInPandas(run, schema)
    # Row-weighted sums by array position, added up in Spark in one job: the
    # driver receives one averaged vector, not one vector per partition.
    # Every position row of a partition carries its row count, step count and
    # loss, so the totals come out of the same aggregate.
    per_position = (
        parts.select("rows", "t", "loss", F.posexplode(F.arrays_zip("w", "m", "v")).alias("pos", "p"))
        .groupBy("pos")
        .agg(
            *[F.sum(F.col(f"p.{k}") * F.col("rows")).alias(k) for k in ("w", "m", "v")],
            F.sum("rows").alias("rows"),
            F.max("t").alias("t"),
            F.sum("loss").alias("loss"),
        )
        .orderBy("pos")
        .collect()
    )
    shipped.unpersist()
    if not per_position or not per_position[0]["rows"]:
        return state
    n = float(per_position[0]["rows"])
    avg = {k: np.array([r[k] for r in per_position]) / n for k in ("w", "m", "v")}
    avg["t"] = int(per_position[0]["t"])
    avg["train_loss"] = per_position[0]["loss"] / n
    return avg


def mean_squared_error(rows: DataFrame, features: str, label: str, layers: tuple[int, ...], flat: np.ndarray) -> float | None:
    """Mean squared error of the network over ``rows``, summed per partition."""
    spark = rows.sparkSession
    shipped = spark.sparkContext.broadcast(flat)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sse, n = 0.0, 0
        for pdf in batches:
            if len(pdf):
                err = forward(shipped.value, layers, _matrix(pdf, features)) - pdf[label].to_numpy(dtype=float)
                sse += float(np.sum(err * err))
                n += len(pdf)
        yield pd.DataFrame({"sse": [sse], "n": [n]})

    out = rows.select(features, label).mapInPandas(run, "sse double, n long").agg(
        F.sum("sse").alias("sse"), F.sum("n").alias("n")
    ).first()
    shipped.unpersist()
    return None if not out or not out["n"] else out["sse"] / out["n"]


def predict(rows: DataFrame, features: str, layers: tuple[int, ...], flat: np.ndarray, keep: list[str]) -> DataFrame:
    """Append ``raw_prediction`` to ``rows`` (keeping ``keep`` columns), batch by batch."""
    spark = rows.sparkSession
    shipped = spark.sparkContext.broadcast(flat)
    out_schema = StructType([*rows.select(*keep).schema.fields, StructField("raw_prediction", DoubleType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                pred = forward(shipped.value, layers, _matrix(pdf, features))
                yield pdf[keep].assign(raw_prediction=pred)

    return rows.select(*keep, features).mapInPandas(run, out_schema)
