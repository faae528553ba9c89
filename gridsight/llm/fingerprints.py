"""Document fingerprints from statistically improbable features.

Every window of 64 bytes of a text is ranked by how rare its entropy is in the
corpus.  Windows that stay the rarest of their surroundings for at least 16 of
64 steps are the text's features.  They are hashed into a chain of Bloom filters
of 2048 bits, 160 features each.  Two fingerprints are compared by the bits that
their filters share beyond what chance gives, as a share of the most possible.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsight.llm.common import corpus

WINDOW = 64
MIN_STEPS = 16
FILTER_BITS = 2048
FILTER_FEATURES = 160
HASHES = 5
CLASS_SHIFT = 18  # classes of 1/256 bit
ENTROPY_CLASSES = 6 * 256 + 1
WEAK_CLASS = 150  # nearly constant windows (fill, rules of dashes) say nothing about a text
CHUNK_BYTES = 1 << 18

_UNIT = 1 << 20
_count = np.arange(WINDOW + 1)
# n log2 n in whole units, so that equal texts give equal sums anywhere; steps from n-1 to n.
_STEP = np.diff(np.rint(_UNIT * _count * np.log2(np.maximum(_count, 1))).astype(np.int32), prepend=np.int32(0))
_FULL = _UNIT * WINDOW * 6
_MIX = np.array([0x9E3779B97F4A7C15 * k | 1 for k in range(3, 11)], dtype=object) % (1 << 64)
_MIX = _MIX.astype(np.uint64)


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts in one buffer, each of a window at least; starts and numbers of windows."""
    texts = [t.ljust(WINDOW, b"\0") for t in texts]
    sizes = np.array([len(t) for t in texts], np.int64)
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum(sizes) - sizes, sizes - WINDOW + 1


def entropy_classes(data: np.ndarray) -> np.ndarray:
    """Entropy class of the window at each position, from a sliding sum over byte counts."""
    n = len(data)
    # How often each byte stands in the window that begins, and in the one that ends, with it.
    ahead, behind = np.ones(n, np.uint8), np.ones(n, np.uint8)
    for distance in range(1, WINDOW):
        same = (data[distance:] == data[:n - distance]).view(np.uint8)
        ahead[:n - distance] += same
        behind[distance:] += same
    first = sum(int(_STEP[:c + 1].sum()) for c in np.bincount(data[:WINDOW]))
    sums = np.empty(n - WINDOW + 1, np.int32)
    sums[0] = first
    np.subtract(_STEP[behind[WINDOW:]], _STEP[ahead[:n - WINDOW]], out=sums[1:])
    np.cumsum(sums, out=sums)
    return (_FULL - sums) >> CLASS_SHIFT


def features(texts: list[bytes], rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and 64-bit hash of every feature, in text order, each once per text."""
    data, starts, windows = _joined(texts)
    # A window's rank above its position in one number: 32 bits do unless a text is very long.
    kind, low = (np.int32, 20) if len(data) < 1 << 20 else (np.int64, 40)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] = 1
    inside[starts + windows] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8).view(bool)
    least = np.full(len(data), np.iinfo(kind).max, kind)
    classes = entropy_classes(data)
    ranked = (rarity.astype(kind) << low)[classes] | np.arange(len(classes), dtype=kind)
    np.copyto(least[:len(classes)], ranked, where=inside[:len(classes)])
    for step in (1, 2, 4, 8, 16, 32):
        least[:-step] = np.minimum(least[:-step], least[step:])
    chosen = least[inside] & ((1 << low) - 1)
    new = np.flatnonzero(chosen[1:] != chosen[:-1]) + 1
    new = np.concatenate([[0], new])
    steps = np.diff(new, append=len(chosen))
    at = chosen[new].astype(np.int64)
    owner = np.searchsorted(starts, at, side="right") - 1
    strong = steps >= MIN_STEPS
    # A text without a lasting choice (very short, or repeating itself) keeps all of its choices.
    strong |= np.bincount(owner, strong, len(texts))[owner] == 0
    at, owner = at[strong], owner[strong]
    words = data[at[:, None] + np.arange(WINDOW)].view("<u8")
    hashes = ((words ^ (words >> np.uint64(29))) * _MIX).sum(axis=1, dtype=np.uint64)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    order = np.lexsort((hashes, owner))
    repeated = np.zeros(len(order), bool)
    repeated[order[1:]] = (hashes[order[1:]] == hashes[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    return owner[~repeated], hashes[~repeated]


def bloom_chains(texts: list[bytes], rarity: np.ndarray) -> list[np.ndarray]:
    """A text's filters as rows of 32 64-bit words."""
    owner, hashes = features(texts, rarity)
    each = np.bincount(owner, minlength=len(texts))
    filters = -(-each // FILTER_FEATURES)
    first = np.cumsum(filters) - filters
    number = np.arange(len(owner)) - np.repeat(np.cumsum(each) - each, each)
    row = first[owner] + number // FILTER_FEATURES
    bits = np.zeros((filters.sum(), FILTER_BITS), bool)
    for k in range(HASHES):
        bits[row, (hashes >> np.uint64(11 * k)) & np.uint64(FILTER_BITS - 1)] = True
    return np.split(np.packbits(bits, axis=1).view("<u8"), first[1:])


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """From 0 (nothing but chance in common) to 1: each filter of the shorter chain against
    its best match in the other, weighted by its bits."""
    if len(a) > len(b):
        a, b = b, a
    own, other = np.bitwise_count(a).sum(1, dtype=float), np.bitwise_count(b).sum(1, dtype=float)
    common = np.bitwise_count(a[:, None] & b[None]).sum(2, dtype=float)
    chance = own[:, None] * other / FILTER_BITS
    share = (common - chance) / np.maximum(np.minimum(own[:, None], other) - chance, 1e-9)
    return float(np.clip((share.max(1) * own).sum() / own.sum(), 0, 1))


def entropy_rarity(docs: DataFrame) -> np.ndarray:
    """Rank of each entropy class, the rarest in all texts first; weak classes last."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ENTROPY_CLASSES, np.int64)
        for batch in batches:
            for texts in chunks((t or "").encode() for t in batch["text"].to_pylist()):
                total += np.bincount(entropy_classes(_joined(texts)[0]), minlength=ENTROPY_CLASSES)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(ENTROPY_CLASSES)), pa.array(total)], ["class", "n"])

    rows = docs.select("text").mapInArrow(count, "class long, n long").groupBy("class").agg(F.sum("n").alias("n"))
    seen = np.zeros(ENTROPY_CLASSES, np.int64)
    for row in rows.collect():
        seen[row["class"]] = row["n"]
    seen[:WEAK_CLASS] += seen.sum() + 1
    return np.argsort(np.argsort(seen, kind="stable"), kind="stable")


def chunks(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Texts in lists of about a megabyte."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text) + WINDOW
        if size > CHUNK_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def in_id_order(docs: DataFrame) -> DataFrame:
    """`doc_id`, `text`, `part` and `follows`: parts of consecutive ids, sorted, and after the
    last row of each part the document that comes next (`follows` is true), so that every
    document stands before its successor without a global sort in one task.  Null ids come first.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lowest = -(1 << 63)
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(lowest)).alias("id"), "text")
    cuts = rows.agg(F.min("id").alias("least"), F.percentile_approx(
        "id", [k / parts for k in range(1, parts)] or [0.5], 100 * parts).alias("cuts")).first()
    heads = np.array(sorted({cuts["least"], *(cuts["cuts"] or [])} - {None}) or [lowest], np.int64)

    @F.pandas_udf("array<int>")
    def parts_of(ids):
        import pandas as pd
        part = np.searchsorted(heads, ids.to_numpy(), side="right") - 1
        head = heads[part] == ids.to_numpy()
        return pd.Series([[p, (p - 1) % len(heads)] if h else [p] for p, h in zip(part.tolist(), head)])

    return (rows.select("id", "text", F.posexplode(parts_of("id")).alias("follows", "part"))
            .repartition(parts, "part").sortWithinPartitions("part", "follows", "id", "text")
            .select(F.when(F.col("id") > lowest, F.col("id")).alias("doc_id"), "text", "part",
                    (F.col("follows") > 0).alias("follows")))


RESULT = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                    ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                    ("near_edited", pa.float64()), ("near_next", pa.float64())])


def with_successors(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, str, str, int]]:
    """(doc_id, text, next document's text, part) for the rows of `in_id_order`."""
    last = None
    for batch in batches:
        for doc_id, text, part, follows in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "part", "follows"))):
            if last is not None and last[2] == part:
                yield last[0], last[1], text or "", part
            last = None if follows else (doc_id, text or "", part)


def compare_with_edits(docs: DataFrame, rarity: np.ndarray) -> DataFrame:
    """Fingerprint each text and an edited copy, whose second half is the start of the next document.

    A null text counts as empty.  Repeated ids follow each other in the order of their texts.
    """
    def fingerprint(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in with_successors(batches):
            if held and (size > CHUNK_BYTES // 2 or row[3] != held[-1][3]):
                yield compare(held)
                held, size = [], 0
            held.append(row)
            size += len(row[1])
        if held:
            yield compare(held)

    def compare(rows: list[tuple[int | None, str, str, int]]) -> pa.RecordBatch:
        edited = [(text[:len(text) - len(text) // 2] + after[:len(text) // 2]).encode() for _, text, after, _ in rows]
        texts = [text.encode() for _, text, _, _ in rows]
        chains = bloom_chains(texts + edited + [rows[-1][2].encode()], rarity)
        own, changed = chains[:len(rows)], chains[len(rows):-1]
        following = own[1:] + chains[-1:]
        name = [base64.b64encode(c.tobytes()).decode() for c in chains]
        columns = [[r[0] for r in rows], [len(r[1]) for r in rows], [hashlib.sha256(e).hexdigest() for e in edited],
                   name[:len(rows)], name[len(rows):-1], list(map(likeness, own, changed)),
                   list(map(likeness, own, following))]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, RESULT)], schema=RESULT)

    return in_id_order(docs).mapInArrow(
        fingerprint, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                     "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, how like a half-replaced copy they are, and how like the next document."""
    docs = corpus(spark, folder)
    return compare_with_edits(docs, entropy_rarity(docs))
