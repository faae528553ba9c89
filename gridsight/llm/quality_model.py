"""Quality classifier: an additive model with pairwise interactions, scored by table look-ups.

Each measure of a text is cut into ranges.  Boosting visits the measures in turn
and adds a small tree to the one it is at, so every measure ends up with its own
table of contributions.  What is left over is explained by tables for the pairs
that help most.  A score is the sum of the looked-up values.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsight.llm.common import corpus, first_by_hash, written
from gridsight.llm.quality_rules import MEASURES, with_statistics

SAMPLE_ROWS = 20_000
RANGES, PAIR_RANGES = 64, 8


@dataclass
class AdditiveModel:
    base: float
    cuts: list[np.ndarray]
    tables: list[np.ndarray]
    pair_cuts: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of measures."""
        total = np.full(len(values), self.base)
        for k, (cuts, table) in enumerate(zip(self.cuts, self.tables)):
            total += table[np.searchsorted(cuts, values[:, k])]
        coarse = [np.searchsorted(cuts, values[:, k]) for k, cuts in enumerate(self.pair_cuts)]
        for (a, b), table in self.pairs.items():
            total += table[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-total))


def _steps(slope: np.ndarray, weight: np.ndarray, leaves: int = 3) -> np.ndarray:
    """A tree on one measure's ranges: the cuts that gain most, one after the other."""
    edges = [0, len(slope)]
    s, w = np.concatenate([[0], np.cumsum(slope)]), np.concatenate([[0], np.cumsum(weight)])

    def gain(a: int, z: int) -> np.ndarray:
        m = np.arange(a + 1, z)
        left, right = (s[m] - s[a]) ** 2 / (w[m] - w[a] + 1), (s[z] - s[m]) ** 2 / (w[z] - w[m] + 1)
        return left + right - (s[z] - s[a]) ** 2 / (w[z] - w[a] + 1)

    while len(edges) <= leaves:
        options = [(g.max(), a + 1 + int(g.argmax())) for a, z in zip(edges, edges[1:]) if len(g := gain(a, z))]
        if not options or max(options)[0] <= 1e-9:
            break
        edges = sorted([*edges, max(options)[1]])
    out = np.zeros(len(slope))
    for a, z in zip(edges, edges[1:]):
        out[a:z] = (s[z] - s[a]) / (w[z] - w[a] + 1)
    return out


def fit(values: np.ndarray, good: np.ndarray, rounds: int = 300, pair_rounds: int = 60,
        n_pairs: int = 4, rate: float = 0.1) -> AdditiveModel:
    """Boost the tables on labelled rows.  Without both labels the model gives their share."""
    share = np.clip(good.mean() if len(good) else 0.5, 0.01, 0.99)
    cuts = [np.unique(np.quantile(v, np.linspace(0, 1, RANGES + 1)[1:-1])) if len(v) else np.zeros(0) for v in values.T]
    coarse = [c[np.linspace(0, len(c) - 1, min(len(c), PAIR_RANGES - 1)).astype(int)] if len(c) else c for c in cuts]
    model = AdditiveModel(float(np.log(share / (1 - share))), cuts, [np.zeros(len(c) + 1) for c in cuts], coarse, {})
    if not 0 < good.sum() < len(good):
        return model
    ranges = [np.searchsorted(c, v) for c, v in zip(cuts, values.T)]
    total = np.full(len(good), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return good - p, p * (1 - p)

    for _ in range(rounds):
        for table, at in zip(model.tables, ranges):
            slope, weight = slopes()
            step = rate * _steps(np.bincount(at, slope, len(table)), np.bincount(at, weight, len(table)))
            table += step
            total += step[at]

    places = [np.searchsorted(c, v) for c, v in zip(coarse, values.T)]

    def cell_step(a: int, b: int) -> tuple[np.ndarray, float]:
        slope, weight = slopes()
        shape = (len(coarse[a]) + 1, len(coarse[b]) + 1)
        cell = places[a] * shape[1] + places[b]
        s, w = (np.bincount(cell, x, shape[0] * shape[1]) for x in (slope, weight))
        return (s / (w + 5)).reshape(shape), float((s * s / (w + 5)).sum())

    ranked = sorted(combinations(range(len(cuts)), 2), key=lambda p: -cell_step(*p)[1])[:n_pairs]
    model.pairs = {p: np.zeros_like(cell_step(*p)[0]) for p in ranked}
    for _ in range(pair_rounds):
        for (a, b), table in model.pairs.items():
            step = rate * cell_step(a, b)[0]
            table += step
            total += step[places[a], places[b]]
    return model


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`doc_id`, `held_out`, `score` and `predicted` for every document.

    A third of the documents, by a checksum of the id, is held out: their labels
    are never used.  The model is fitted on up to 20,000 of the other labelled
    documents, taken by hash.  Only measures of the text go into a score; a null
    or empty text has measures of zero.  Repeated rows are scored alike.
    """
    measured = with_statistics(docs.select("doc_id", "text"))
    measured = written(measured.select("row.doc_id", *[m().alias(f"m{k}") for k, m in enumerate(MEASURES.values())]),
                       "quality-measures")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    names = measured.columns[1:]
    labelled = measured.where(~held_out).join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id")
    sample = pd.DataFrame(first_by_hash(labelled, SAMPLE_ROWS, labelled.count(), *names), columns=labelled.columns)
    model = fit(sample[names].to_numpy(float), sample["quality"].to_numpy(float))

    def score(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            value = model.score(frame[names].to_numpy(float))
            yield frame[["doc_id", "held_out"]].assign(score=value, predicted=(value >= 0.5).astype("int32"))

    return measured.withColumn("held_out", held_out).mapInPandas(
        score, "doc_id long, held_out boolean, score double, predicted int")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents from a model fitted on the labelled ones."""
    return score_quality(corpus(spark, folder), corpus(spark, folder, "labels"))
