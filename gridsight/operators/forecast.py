"""Load forecasting: one gradient-boosted regression-tree model per transformer.

Squared-error gradient boosting (Friedman, 2001) starting from the training
mean, with leaf-wise growth limited by depth, leaf count and rows per leaf.
Each transformer's model is fitted by a grouped-map function: Spark shuffles
the hourly rows by transformer and runs the fits in parallel.  A transformer's
hourly history is bounded by the time span (24 rows a day), not by how many
meters hang on it, so one group per transformer stays small.

The forecast is one step ahead: features are the actual previous-hour,
previous-day and previous-week loads and the actual temperature.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridsight.operators.groups import spread_groups

FEATURES = ["mw_lag1", "mw_lag24", "mw_lag168", "rolling_mean_7d", "rolling_std_7d", "hour",
            "day_of_week", "is_weekend", "is_holiday", "temp", "temp_squared"]


def complete_rows(hourly: DataFrame, features=FEATURES, target: str | None = "mw") -> DataFrame:
    """Rows whose features, and `target` if one is given, are all present and not NaN."""
    cond = F.lit(True)
    for c in [*([target] if target else []), *features]:
        x = F.col(c).cast("double")
        cond = cond & x.isNotNull() & ~F.isnan(x)
    return hourly.filter(cond)


def with_split(rows: DataFrame, start, end) -> DataFrame:
    """split = 'train' before `start`, 'test' from `start` to `end` inclusive, else NULL.

    Rows without a load can be forecast, but neither trained on nor tested.
    """
    lo, hi = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    t = F.col("timestamp_hour")
    return rows.withColumn("split", F.when(F.col("mw").isNull(), None).when(t < lo, "train")
                           .when((t >= lo) & (t <= hi), "test"))


# --- boosting on one transformer ---------------------------------------------------

def _bin_edges(x: np.ndarray, max_bins: int) -> list[np.ndarray]:
    """Candidate split thresholds per feature: midpoints between quantile values."""
    edges = []
    for j in range(x.shape[1]):
        vals = np.unique(x[:, j])
        if len(vals) > max_bins:
            vals = np.unique(np.quantile(x[:, j], np.linspace(0, 1, max_bins + 1)))
        edges.append((vals[:-1] + vals[1:]) / 2.0 if len(vals) > 1 else np.array([]))
    return edges


def fit_tree(x_bins: np.ndarray, edges, grad: np.ndarray, max_depth: int, max_leaves: int,
             min_leaf: int):
    """One regression tree on residuals, grown best-first (leaf-wise).

    Returns flat arrays (feature, threshold, left, right, value); a leaf has
    feature -1.  Splits come from per-bin gradient histograms.
    """
    n, n_feat = x_bins.shape
    n_bins = max(len(e) for e in edges) + 1 if edges else 1
    feat, thr, left, right, value = [], [], [], [], []

    def best_split(idx):
        if len(idx) < 2 * min_leaf:
            return None
        g = grad[idx]
        total_g, total_n = g.sum(), len(idx)
        best = None
        for j in range(n_feat):
            if len(edges[j]) == 0:
                continue
            b = x_bins[idx, j]
            hist_g = np.bincount(b, weights=g, minlength=n_bins)
            hist_n = np.bincount(b, minlength=n_bins)
            cg, cn = np.cumsum(hist_g)[:-1], np.cumsum(hist_n)[:-1]
            ok = (cn >= min_leaf) & (total_n - cn >= min_leaf)
            ok[len(edges[j]):] = False
            if not ok.any():
                continue
            gain = np.where(ok, cg ** 2 / np.maximum(cn, 1)
                            + (total_g - cg) ** 2 / np.maximum(total_n - cn, 1), -np.inf)
            k = int(np.argmax(gain))
            score = gain[k] - total_g ** 2 / total_n
            if score > 1e-12 and (best is None or score > best[0]):
                best = (score, j, k)
        return best

    def new_node(idx):
        feat.append(-1), thr.append(0.0), left.append(-1), right.append(-1)
        value.append(float(grad[idx].mean()) if len(idx) else 0.0)
        return len(feat) - 1

    root = new_node(np.arange(n))
    frontier = {root: (np.arange(n), 0, best_split(np.arange(n)))}
    leaves = 1
    while leaves < max_leaves:
        cands = [(v[2][0], k) for k, v in frontier.items() if v[2] is not None and v[1] < max_depth]
        if not cands:
            break
        _, node = max(cands)
        idx, depth, (_, j, k) = frontier.pop(node)
        go_left = x_bins[idx, j] <= k
        li, ri = idx[go_left], idx[~go_left]
        feat[node], thr[node] = j, float(edges[j][k])
        left[node], right[node] = new_node(li), new_node(ri)
        frontier[left[node]] = (li, depth + 1, best_split(li))
        frontier[right[node]] = (ri, depth + 1, best_split(ri))
        leaves += 1
    return feat, thr, left, right, value


def tree_output(x: np.ndarray, feat, thr, left, right, value) -> np.ndarray:
    feat, thr = np.asarray(feat), np.asarray(thr)
    left, right, value = np.asarray(left), np.asarray(right), np.asarray(value)
    at = np.zeros(len(x), dtype=np.int64)
    active = feat[at] >= 0
    while active.any():
        rows = np.flatnonzero(active)
        nodes = at[rows]
        at[rows] = np.where(x[rows, feat[nodes]] <= thr[nodes], left[nodes], right[nodes])
        active = feat[at] >= 0
    return value[at]


def boost(x: np.ndarray, y: np.ndarray, trees: int, depth: int, rate: float, min_leaf: int,
          max_leaves: int, max_bins: int = 64):
    """Fit a boosted model; returns (base, list of trees as flat arrays)."""
    base = float(y.mean())
    pred = np.full(len(y), base)
    if len(y) < 2 * min_leaf:
        return base, []
    edges = _bin_edges(x, max_bins)
    x_bins = np.column_stack([np.searchsorted(e, x[:, j], side="left") if len(e)
                              else np.zeros(len(x), dtype=np.int64)
                              for j, e in enumerate(edges)]).astype(np.int64)
    out = []
    for _ in range(trees):
        resid = y - pred
        tree = fit_tree(x_bins, edges, resid, depth, max_leaves, min_leaf)
        tree = (tree[0], tree[1], tree[2], tree[3], [v * rate for v in tree[4]])
        pred = pred + tree_output(x, *tree)
        out.append(tree)
    return base, out


def staged_predictions(x: np.ndarray, base: float, trees) -> np.ndarray:
    """Predictions after 1, 2, ..., n trees (one column per stage), by a running sum."""
    if not trees:
        return np.full((len(x), 1), base)
    outs = np.column_stack([tree_output(x, *t) for t in trees])
    return base + np.cumsum(outs, axis=1)


FORECAST_MODEL_SCHEMA = T.StructType([
    T.StructField("dt_id", T.StringType()),
    T.StructField("n_train", T.LongType()),
    T.StructField("base", T.DoubleType()),
    T.StructField("feature", T.ArrayType(T.ArrayType(T.IntegerType()))),
    T.StructField("threshold", T.ArrayType(T.ArrayType(T.DoubleType()))),
    T.StructField("left", T.ArrayType(T.ArrayType(T.IntegerType()))),
    T.StructField("right", T.ArrayType(T.ArrayType(T.IntegerType()))),
    T.StructField("value", T.ArrayType(T.ArrayType(T.DoubleType()))),
])


def _fit_group(trees, depth, rate, min_leaf, max_leaves):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("timestamp_hour")
        x = pdf[FEATURES].to_numpy(dtype=float)
        y = pdf["mw"].to_numpy(dtype=float)
        base, model = boost(x, y, trees, depth, rate, min_leaf, max_leaves)
        return pd.DataFrame([{
            "dt_id": pdf["dt_id"].iloc[0], "n_train": len(y), "base": base,
            "feature": [t[0] for t in model], "threshold": [t[1] for t in model],
            "left": [t[2] for t in model], "right": [t[3] for t in model],
            "value": [t[4] for t in model]}])
    return fit


def fit_forecasters(train_rows: DataFrame, trees: int = 100, depth: int = 6, rate: float = 0.05,
                    min_leaf: int = 20, max_leaves: int = 31) -> DataFrame:
    """One boosted model per transformer from its complete training rows.

    Rows are sorted by time inside each group before fitting, so the model
    does not depend on partitioning or row order.
    """
    rows = train_rows.select("dt_id", "timestamp_hour", "mw", *FEATURES)
    return spread_groups(rows, "dt_id").applyInPandas(
        _fit_group(trees, depth, rate, min_leaf, max_leaves), FORECAST_MODEL_SCHEMA)


PREDICTION_SCHEMA = ("dt_id string, zone string, timestamp_hour timestamp_ntz, mw double, "
                     "mw_lag24 double, capacity_mw double, mw_pred double, overload_prob double")


def _predict_group(rows: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
    cols = ["dt_id", "zone", "timestamp_hour", "mw", "mw_lag24", "capacity_mw"]
    if rows.empty:
        return pd.DataFrame(columns=cols + ["mw_pred", "overload_prob"])
    out = rows[cols].copy()
    if model.empty:
        out["mw_pred"], out["overload_prob"] = np.nan, np.nan
        return out
    m = model.iloc[0]
    trees = list(zip(m["feature"], m["threshold"], m["left"], m["right"], m["value"]))
    x = rows[FEATURES].to_numpy(dtype=float)
    stages = staged_predictions(x, float(m["base"]), trees)
    out["mw_pred"] = stages[:, -1]
    cap = rows["capacity_mw"].to_numpy(dtype=float)
    above = (stages > cap[:, None]).mean(axis=1) * 100.0
    out["overload_prob"] = np.where(np.isnan(cap), np.nan, above)
    return out


def predict(rows: DataFrame, models: DataFrame) -> DataFrame:
    """mw_pred and overload_prob for each row from its transformer's model.

    overload_prob is the percentage of the cumulative boosting stages (first 1,
    2, ..., n trees) whose prediction is strictly above capacity: a share of
    stages, not a calibrated probability.  Rows of a transformer without a
    model get NULL.  Rows and models meet in a co-grouped map by transformer.
    """
    need = ["dt_id", "zone", "timestamp_hour", "mw", "capacity_mw", *FEATURES]
    need = list(dict.fromkeys(need))
    return (spread_groups(rows.select(*need), "dt_id")
            .cogroup(spread_groups(models, "dt_id"))
            .applyInPandas(_predict_group, PREDICTION_SCHEMA))
