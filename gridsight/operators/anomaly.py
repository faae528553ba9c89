"""Theft detection: one isolation forest per transformer over meter-day features.

Isolation forests (Liu, Ting and Zhou, 2008) isolate a point by random
axis-parallel splits; anomalies are isolated in fewer splits.  Each tree is
grown on a small random subsample (256 rows), so fitting never needs a
transformer's whole history in one place: Spark draws each tree's subsample
with a seeded hash, and only those rows travel to the Python worker that grows
the transformer's trees.  Scoring is spread over salted groups of a
transformer's rows, each group receiving a copy of the (small) forest.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridsight.operators.groups import spread_groups

FEATURES = ["unit_lie_ratio", "night_ratio", "load_factor", "tamper_spikes", "zero_hours",
            "voltage_drops", "peer_zscore"]
KEY = ["meter_id", "dt_id", "date"]


def _finite(c: str) -> F.Column:
    x = F.col(c).cast("double")
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def impute_features(daily: DataFrame) -> DataFrame:
    """The detector's feature matrix: unit_lie_ratio defaults to 1.0, others to 0.

    NULL, NaN and infinite values are replaced; counts become doubles.
    """
    cols = []
    for c in FEATURES:
        fill = 1.0 if c == "unit_lie_ratio" else 0.0
        cols.append(F.when(_finite(c), F.col(c).cast("double")).otherwise(F.lit(fill)).alias(c))
    return daily.select(*KEY, *cols)


# --- the forest ---------------------------------------------------------------------

def average_path(n) -> np.ndarray:
    """c(n): the mean path length of an unsuccessful search in a binary search tree."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    big = n > 2
    out[n == 2] = 1.0
    nb = n[big]
    out[big] = 2.0 * (np.log(nb - 1.0) + np.euler_gamma) - 2.0 * (nb - 1.0) / nb
    return out


def grow_forest(samples: list, rng: np.random.Generator, max_depths: list) -> list:
    """Isolation trees, one per sample, each as flat arrays (feature, threshold, left, right, size).

    All trees grow together, level by level: at each depth every splittable
    node (more than one row, above its tree's depth limit) draws a feature
    uniformly among those not constant in the node and a threshold uniformly
    between their minimum and maximum; rows below the threshold go left.
    Node minima and maxima of a whole level come from one `reduceat` over the
    rows sorted by node, so a forest costs a few array operations per level.
    """
    n_trees = len(samples)
    sizes = np.array([len(a) for a in samples], dtype=np.int64)
    x = np.vstack(samples).astype(float)
    max_d = np.asarray(max_depths, dtype=np.int64)
    cap = int(sum(2 ** (int(d) + 1) for d in max_d)) + n_trees
    feat = np.full(cap, -1, dtype=np.int64)
    thr = np.zeros(cap)
    left = np.full(cap, -1, dtype=np.int64)
    right = np.full(cap, -1, dtype=np.int64)
    size = np.zeros(cap, dtype=np.int64)
    tree_of = np.zeros(cap, dtype=np.int64)
    size[:n_trees], tree_of[:n_trees] = sizes, np.arange(n_trees)
    used = n_trees
    node_of = np.repeat(np.arange(n_trees), sizes)
    frontier = np.arange(n_trees, dtype=np.int64)
    for depth in range(int(max_d.max()) if n_trees else 0):
        cand = frontier[(size[frontier] > 1) & (depth < max_d[tree_of[frontier]])]
        if cand.size == 0:
            break
        rows = np.flatnonzero(np.isin(node_of, cand))
        rows = rows[np.argsort(node_of[rows], kind="stable")]
        owners = node_of[rows]
        starts = np.flatnonzero(np.r_[True, owners[1:] != owners[:-1]])
        nodes = owners[starts]
        xs = x[rows]
        lo = np.minimum.reduceat(xs, starts, axis=0)
        hi = np.maximum.reduceat(xs, starts, axis=0)
        usable = hi > lo
        n_use = usable.sum(axis=1)
        u, v = rng.random(len(nodes)), rng.random(len(nodes))
        pick = np.minimum((u * n_use).astype(np.int64), np.maximum(n_use - 1, 0))
        f = np.argmax(np.cumsum(usable, axis=1) > pick[:, None], axis=1)
        k = np.arange(len(nodes))
        t = lo[k, f] + v * (hi[k, f] - lo[k, f])
        split = n_use > 0
        n_split = int(split.sum())
        if n_split == 0:
            break
        child = np.full(len(nodes), -1, dtype=np.int64)
        child[split] = used + 2 * np.arange(n_split)
        parents = nodes[split]
        feat[parents], thr[parents] = f[split], t[split]
        left[parents], right[parents] = child[split], child[split] + 1
        tree_of[used:used + 2 * n_split] = np.repeat(tree_of[parents], 2)
        # Move the rows of split nodes to their children.
        slot = np.searchsorted(nodes, owners)
        moving = split[slot]
        r, s_ = rows[moving], slot[moving]
        go_left = x[r, f[s_]] < t[s_]
        node_of[r] = np.where(go_left, child[s_], child[s_] + 1)
        size[used:used + 2 * n_split] = np.bincount(node_of[r] - used, minlength=2 * n_split)
        frontier = np.arange(used, used + 2 * n_split, dtype=np.int64)
        used += 2 * n_split
    # Renumber each tree's nodes from 0 in creation order (its root first).
    order = np.argsort(tree_of[:used], kind="stable")
    bounds = np.searchsorted(tree_of[:used][order], np.arange(n_trees + 1))
    local = np.empty(used, dtype=np.int64)
    local[order] = np.arange(used) - np.repeat(bounds[:-1], np.diff(bounds))
    relabel = lambda ids: np.where(ids >= 0, local[np.maximum(ids, 0)], -1)
    out = []
    for i in range(n_trees):
        g = order[bounds[i]:bounds[i + 1]]
        out.append((feat[g].tolist(), thr[g].tolist(), relabel(left[g]).tolist(),
                    relabel(right[g]).tolist(), size[g].tolist()))
    return out


def grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int):
    """One isolation tree (see `grow_forest`)."""
    return grow_forest([x], rng, [max_depth])[0]


def path_lengths(x: np.ndarray, feat, thr, left, right, size) -> np.ndarray:
    """Path length of every row through one tree, plus c(leaf size) at the leaf."""
    feat, thr = np.asarray(feat), np.asarray(thr)
    left, right, size = np.asarray(left), np.asarray(right), np.asarray(size)
    at = np.zeros(len(x), dtype=np.int64)
    depth = np.zeros(len(x), dtype=float)
    active = left[at] >= 0
    while active.any():
        rows = np.flatnonzero(active)
        nodes = at[rows]
        go_left = x[rows, feat[nodes]] < thr[nodes]
        at[rows] = np.where(go_left, left[nodes], right[nodes])
        depth[rows] += 1.0
        active = left[at] >= 0
    return depth + average_path(size[at])


def _seed(seed: int, key: str) -> int:
    import zlib
    return (zlib.crc32(f"{seed}:{key}".encode()) ^ (seed * 2654435761)) & 0xFFFFFFFF


MODEL_SCHEMA = T.StructType([
    T.StructField("dt_id", T.StringType()),
    T.StructField("n_train", T.LongType()),
    T.StructField("subsample", T.LongType()),
    T.StructField("feature", T.ArrayType(T.ArrayType(T.IntegerType()))),
    T.StructField("threshold", T.ArrayType(T.ArrayType(T.DoubleType()))),
    T.StructField("left", T.ArrayType(T.ArrayType(T.IntegerType()))),
    T.StructField("right", T.ArrayType(T.ArrayType(T.IntegerType()))),
    T.StructField("size", T.ArrayType(T.ArrayType(T.IntegerType()))),
])


def _fit_group(subsample: int, seed: int):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        dt_id = pdf["dt_id"].iloc[0]
        n_train = int(pdf["_n"].iloc[0])
        rng = np.random.default_rng(_seed(seed, dt_id))
        pdf = pdf.sort_values(["meter_id", "date"])
        x = pdf[FEATURES].to_numpy(dtype=float)
        row = np.repeat(np.arange(len(pdf)), [len(t) for t in pdf["_trees"]])
        tree, order = np.concatenate(list(pdf["_trees"])), np.concatenate(list(pdf["_order"]))
        by_tree = np.lexsort((row, order, tree))
        starts = np.flatnonzero(np.diff(tree[by_tree])) + 1
        samples = [x[part[:subsample]] for part in np.split(row[by_tree], starts)]
        depths = [int(math.ceil(math.log2(max(len(part), 2)))) for part in samples]
        m_used = max((len(x) for x in samples), default=0)
        trees = grow_forest(samples, rng, depths)
        feats, thrs, lefts, rights, sizes = ([t[i] for t in trees] for i in range(5))
        return pd.DataFrame([{
            "dt_id": dt_id, "n_train": n_train, "subsample": m_used, "feature": feats,
            "threshold": thrs, "left": lefts, "right": rights, "size": sizes}])
    return fit


def fit_detectors(features: DataFrame, trees: int = 300, subsample: int = 256,
                  seed: int = 42, oversample: float = 1.5) -> DataFrame:
    """One isolation forest per transformer; returns one model row per transformer.

    Each row joins tree t's candidate sample when a seeded hash of
    (seed, t, meter_id, date) falls below rate = oversample x m / n for its
    transformer (n rows, m = min(subsample, n)); the worker keeps the first m
    candidates of each tree in hash order.  A row is sent once, with the numbers of
    its trees, not once for each of them; rows that no tree draws are not sent.  A
    Python worker thus receives at most about trees x m x oversample rows per
    transformer, whatever its size.
    """
    counts = features.groupBy("dt_id").agg(F.count(F.lit(1)).alias("_n"))
    rate = F.least(F.lit(1.0), F.lit(oversample) * F.least(F.col("_n"), F.lit(subsample))
                   / F.col("_n") + F.lit(10.0) / F.col("_n"))
    hashed = lambda t: F.xxhash64(F.lit(seed), t, F.col("meter_id"), F.col("date"))
    drawn = lambda t: (F.pmod(hashed(t), F.lit(1 << 40)).cast("double") / F.lit(float(1 << 40))
                       < F.col("_rate"))
    numbers = F.sequence(F.lit(0), F.lit(trees - 1))
    sampled = (features.join(F.broadcast(counts), "dt_id")
               .withColumn("_rate", rate)
               .filter(F.exists(numbers, drawn))
               .select("dt_id", "meter_id", "date", "_n", "_rate", *FEATURES))
    own = F.filter(numbers, drawn)
    return spread_groups(sampled, "dt_id", add={"_trees": own, "_order": F.transform(own, hashed)}).applyInPandas(
        _fit_group(subsample, seed), MODEL_SCHEMA)


SCORE_SCHEMA = "meter_id string, dt_id string, date date, score double"


def _score_group(pdf_rows: pd.DataFrame, pdf_model: pd.DataFrame) -> pd.DataFrame:
    if pdf_rows.empty:
        return pd.DataFrame(columns=["meter_id", "dt_id", "date", "score"])
    out = pdf_rows[["meter_id", "dt_id", "date"]].copy()
    if pdf_model.empty:
        out["score"] = np.nan
        return out
    model = pdf_model.iloc[0]
    x = pdf_rows[FEATURES].to_numpy(dtype=float)
    total = np.zeros(len(x))
    n_trees = len(model["feature"])
    for i in range(n_trees):
        total += path_lengths(x, model["feature"][i], model["threshold"][i], model["left"][i],
                              model["right"][i], model["size"][i])
    c = average_path([max(int(model["subsample"]), 2)])[0]
    out["score"] = np.power(2.0, -(total / max(n_trees, 1)) / c)
    return out


def score_meters(features: DataFrame, models: DataFrame,
                 rows_per_group: int = 200_000) -> DataFrame:
    """Anomaly score in (0, 1] of every row from its transformer's forest (higher = odder).

    A transformer's rows are split into ceil(n / rows_per_group) salted groups
    and its forest is copied to each, so a transformer with a large share of the
    meters is scored by many tasks.  The numbers of groups (a row per transformer) are
    broadcast, so rows and forests move once.  A transformer without a model scores NULL.
    """
    counts = features.groupBy("dt_id").agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(rows_per_group)).cast("int"))
        .alias("_salts"))
    counts = F.broadcast(counts)
    rows = (features.join(counts, "dt_id")
            .withColumn("_salt", F.pmod(F.xxhash64("meter_id", "date"), F.col("_salts"))
                        .cast("int"))
            .select("dt_id", "_salt", "meter_id", "date", *FEATURES))
    copies = (models.join(counts, "dt_id")
              .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)))
              .drop("_salts"))
    return (spread_groups(rows, "dt_id", "_salt")
            .cogroup(spread_groups(copies, "dt_id", "_salt"))
            .applyInPandas(_score_group, SCORE_SCHEMA))


def training_cutoffs(scores: DataFrame, contamination: float = 0.03,
                     accuracy: int = 10000) -> DataFrame:
    """Per transformer, the score above which its top `contamination` share lies.

    Uses Spark's approximate percentile, which keeps bounded memory per group.
    """
    return (scores.filter(F.col("score").isNotNull()).groupBy("dt_id")
            .agg(F.percentile_approx("score", F.lit(1.0 - contamination), accuracy)
                 .alias("cutoff")))


def with_outlier_flag(scores: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """is_pred_anomaly: the score is above its transformer's own training cut-off."""
    return (scores.join(cutoffs, "dt_id", "left")
            .withColumn("is_pred_anomaly",
                        F.coalesce(F.col("score") > F.col("cutoff"), F.lit(False))))
