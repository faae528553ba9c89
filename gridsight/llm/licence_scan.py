"""Find licence notices: a paragraph classifier, confirmed by comparison with the known wordings.

A notice may be wrapped, so neighbouring lines are also judged together.

A sparse logistic regression on word n-grams gives each paragraph a probability
for every licence family and for "unknown".  It is trained on known wordings,
set in made-up surroundings, against unrelated sentences and paragraphs of the
corpus itself.  Probabilities are calibrated with a temperature on examples kept
apart.  A prediction counts only if the paragraph also holds most of one known
wording of that family.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsight.llm.common import corpus, first_by_hash
from gridsight.llm.licence_notices import NOTICES, OTHER

WORD = re.compile(r"[^\W_]+(?:\.\d+)*")
# Paragraphs of the corpus with one of these are no examples of "unknown".
SIGNS = ("licen", "cc by", "redistribut", "permission is hereby", "public license")
BACKGROUND_ROWS = 2_000
LEAST_SIMILARITY = 0.6
FINDING = "array<struct<paragraph: int, family: string, probability: double, similarity: double>>"


def grams(text: str) -> set[str]:
    """Single words and runs of two and three, in lower case."""
    w = WORD.findall(text.lower())
    return {*w, *map(" ".join, zip(w, w[1:])), *map(" ".join, zip(w, w[1:], w[2:]))}


@dataclass
class NoticeModel:
    families: list[str]
    feature: dict[str, int]
    weights: np.ndarray  # features (and a last row of constants) x families, "unknown" last
    temperature: float

    def probabilities(self, found: set[str]) -> np.ndarray:
        rows = [self.feature[g] for g in found if g in self.feature]
        z = (self.weights[rows].sum(0) + self.weights[-1]) / self.temperature
        p = np.exp(z - z.max())
        return p / p.sum()

    def classify(self, paragraph: str) -> tuple[str, float, float] | None:
        """Family, probability and similarity to its nearest wording; None for unknown."""
        found = grams(paragraph)
        p = self.probabilities(found)
        best = int(p.argmax())
        if best == len(self.families) or p[best] < 0.5:
            return None
        family = self.families[best]
        similarity = max(len(found & known) / len(known) for known in _WORDINGS[family])
        return (family, float(p[best]), similarity) if similarity >= LEAST_SIMILARITY else None


_WORDINGS = {family: [grams(text) for text in texts] for family, texts in NOTICES.items()}
_LONGEST = max(len(WORD.findall(text)) for texts in NOTICES.values() for text in texts)


def needed_words(background: list[str]) -> list[str]:
    """Words of which every text that is similar enough to a known wording has at least one.

    Without the words taken from a wording, too few of its n-grams are left to reach
    the least similarity.  Those rarest in the background are taken.
    """
    common = Counter(w for text in background for w in set(WORD.findall(text.lower())))
    needed: set[str] = set()
    for known in (w for wordings in _WORDINGS.values() for w in wordings):
        taken: set[str] = set()
        for word in sorted((g for g in known if " " not in g), key=lambda w: (common[w], w)):
            if sum(taken.isdisjoint(g.split()) for g in known) < LEAST_SIMILARITY * len(known):
                break
            taken.add(word)
        needed |= taken
    return sorted(needed)


def find_notices(text: str, needed: list[str], classify: Callable[[str], tuple[str, float, float] | None]) -> list[tuple]:
    """(first line, family, probability, similarity) of each notice, in order.

    Lines are judged alone and with as many of the next as a wording can spread over;
    a line without a word ends a paragraph.  Where findings overlap, the most similar
    one counts, and among equals the shortest.
    """
    here = [w for w in needed if w in text.lower()]
    if not here:
        return []
    lines = text.split("\n")
    signed = [any(w in line.lower() for w in here) for line in lines]
    found = []
    for a, line in enumerate(lines):
        if signed[a] and (notice := classify(line)):
            found.append((a, a, notice))
        between, b = 0, a + 1
        # A wording that goes on in line b holds all words of the lines between.
        while b < len(lines) and between <= _LONGEST - 2 and WORD.search(lines[b - 1]) and WORD.search(lines[b]):
            if any(signed[a:b + 1]):
                parts = [WORD.findall(line)[-_LONGEST:], *map(WORD.findall, lines[a + 1:b]), WORD.findall(lines[b])[:_LONGEST]]
                if notice := classify(" ".join(word for part in parts for word in part)):
                    found.append((a, b, notice))
            between += len(WORD.findall(lines[b]))
            b += 1
    chosen: list[tuple[int, int, tuple[str, float, float]]] = []
    for a, b, notice in sorted(found, key=lambda f: (-f[2][2], f[1] - f[0], -f[2][1], f[0])):
        if not any(a <= z and b >= y and (other[0] == notice[0] or other[2] > notice[2]) for y, z, other in chosen):
            chosen.append((a, b, notice))
    return [(a, *notice) for a, _, notice in sorted(chosen)]


def train(background: list[str], seed: int = 3, steps: int = 500, rate: float = 1.0, sparsity: float = 2e-4) -> NoticeModel:
    """Fit the classifier; `background` holds paragraphs of the corpus."""
    draw = random.Random(seed)
    plain = [b for b in background if b and not any(s in b.lower().replace("-", " ") for s in SIGNS)] + OTHER
    families = list(NOTICES)
    examples = [(grams(text), len(families)) for text in plain + OTHER * 10]
    for k, family in enumerate(families):
        for text in NOTICES[family] * 12:
            around = draw.choice(plain).split()[:draw.randint(0, 8)]
            examples.append((grams(draw.choice([text, f"{text}. {' '.join(around)}", f"{' '.join(around)} {text}"])), k))
    draw.shuffle(examples)
    known = Counter(g for wordings in _WORDINGS.values() for w in wordings for g in w)
    known.update(g for text in OTHER for g in grams(text))
    feature = {g: k for k, g in enumerate(sorted(known))}
    x = np.zeros((len(examples), len(feature) + 1), np.float32)
    x[:, -1] = 1
    for row, (found, _) in zip(x, examples):
        row[[feature[g] for g in found if g in feature]] = 1
    y = np.eye(len(families) + 1, dtype=np.float32)[[k for _, k in examples]]
    apart = np.arange(len(x)) % 5 == 0
    w = np.zeros((x.shape[1], y.shape[1]), np.float32)
    for _ in range(steps):  # proximal gradient: a step, then small weights become zero
        z = x[~apart] @ w
        p = np.exp(z - z.max(1, keepdims=True))
        w += rate * x[~apart].T @ (y[~apart] - p / p.sum(1, keepdims=True)) / (~apart).sum()
        w[:-1] = np.sign(w[:-1]) * np.maximum(np.abs(w[:-1]) - rate * sparsity, 0)
    z, truth = x[apart] @ w, y[apart].argmax(1)

    def surprise(t: float) -> float:
        q = z / t - (z / t).max(1, keepdims=True)
        return float((np.log(np.exp(q).sum(1)) - q[np.arange(len(q)), truth]).mean())

    return NoticeModel(families, feature, w, min(np.geomspace(0.2, 5, 40), key=surprise))


def scan_licences(docs: DataFrame) -> DataFrame:
    """`doc_id`, `licences` (each notice found) and `family` (of the likeliest) for every document.

    `paragraph` is the line a notice begins in, counted from 0.  Documents without a notice,
    null texts included, have an empty list and a null family.  The background is a
    paragraph each of at most 2,000 documents, taken by hash.
    """
    first_line = F.substring_index("text", "\n", 1)
    lines = docs.select(first_line.alias("line"), "doc_id").where("line is not null")
    background = [r["line"] for r in first_by_hash(lines, BACKGROUND_ROWS, docs.count(), "line")]
    model, needed = train(sorted(background)), needed_words(background)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("paragraph", pa.int32()), ("family", pa.string()),
                                   ("probability", pa.float64()), ("similarity", pa.float64())]))
        seen: dict[str, tuple[str, float, float] | None] = {}

        def classify(paragraph: str) -> tuple[str, float, float] | None:
            if paragraph not in seen:
                if len(seen) > 10_000:
                    seen.clear()
                seen[paragraph] = model.classify(paragraph)
            return seen[paragraph]

        for batch in batches:
            found, best = [], []
            for text in batch["text"].to_pylist():
                notices = [dict(zip(("paragraph", "family", "probability", "similarity"), notice))
                           for notice in find_notices(text or "", needed, classify)]
                found.append(notices)
                best.append(max(notices, key=lambda n: n["probability"])["family"] if notices else None)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, kind), pa.array(best, pa.string())],
                                             ["doc_id", "licences", "family"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, f"doc_id long, licences {FINDING}, family string")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan_licences(corpus(spark, folder))
