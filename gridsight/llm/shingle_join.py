"""Link documents whose sets of five-word shingles have a Jaccard similarity of 0.75 or more.

An exact join with prefix filters, made so that neither copies nor passages that
many documents share lead to all pairs of them:

1. Documents with the same set are one group from the start and compared once.
2. Two linked sets of size n differ in at most a quarter of their shingles, so
   among the first n/4 + c shingles of either, in any fixed order, c are shared.
   Groups without that many shingles in another group are done.
3. The remaining groups get their shingles ordered from the rarest on.  Linked
   groups share one of the first n/4 + 1, which are rarely those of a common passage.
4. Groups that share one are candidates.  Each is first compared with the most
   typical group of its list, which joins most near copies into one component.
   Only groups that are still in different components are then compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridsight.llm.common import corpus, written

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
BROADCAST_IDS = 1_000_000
CHUNK_BYTES = 1 << 19

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_P, _Q = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * _Q
    return h ^ (h >> np.uint64(29))


def shingle_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit shingle hashes of each text; one for a text of fewer than five words."""
    sizes = np.array([len(t) + 1 for t in texts])
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    inside = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    lengths = ends - starts
    powers = np.cumprod(np.full(lengths.max(initial=0) + 1, _P))
    letters = _LOWER[data[inside]].astype(np.uint64) + np.uint64(1)
    first = np.cumsum(lengths) - lengths
    letters *= powers[np.arange(len(letters)) - np.repeat(first, lengths)]
    words = _mix(np.add.reduceat(letters, first)) if len(first) else np.zeros(0, np.uint64)
    bounds = np.searchsorted(starts, np.concatenate([[0], np.cumsum(sizes)]))
    rolled = np.zeros(max(len(words) - SHINGLE_WORDS + 1, 0), np.uint64)
    for k in range(SHINGLE_WORDS):
        rolled = rolled * _P + words[k:k + len(rolled)]
    rolled = _mix(rolled)
    for a, z in zip(bounds, bounds[1:]):
        if z - a >= SHINGLE_WORDS:
            yield np.unique(rolled[a:z - SHINGLE_WORDS + 1])
        elif z > a:
            whole = np.array([z - a], np.uint64)
            for word in words[a:z]:
                whole = whole * _Q + word
            yield _mix(whole)
        else:
            yield np.zeros(0, np.uint64)


def _sets(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """doc_id, the set's number (a hash of all its shingles) and the set."""
    def numbered(ids: list[int | None], texts: list[bytes]) -> Iterator[tuple[int | None, int, np.ndarray]]:
        for doc_id, found in zip(ids, shingle_sets(texts)):
            yield doc_id, int(_mix(found + _P).sum(dtype=np.uint64).astype(np.int64)), found

    for batch in batches:
        ids, texts, size = [], [], 0
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            ids.append(doc_id)
            texts.append((text or "").encode())
            size += len(texts[-1])
            if size > CHUNK_BYTES:
                yield from numbered(ids, texts)
                ids, texts, size = [], [], 0
        yield from numbered(ids, texts)


def _may_differ(n: int) -> int:
    """How many of a set's n shingles a linked set may lack."""
    return n - -(-SIMILAR_PERCENT * n // 100)


def _needed(n: int) -> int:
    return -(-n // 20)


def memberships(docs: DataFrame) -> DataFrame:
    """`doc_id`, `n_shingles` and `set` for every row."""
    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc_id, len(found), number) for doc_id, number, found in _sets([batch])]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else
                                             [pa.array([], pa.int64())] * 3, ["doc_id", "n_shingles", "set"])
    return docs.mapInArrow(describe, "doc_id long, n_shingles long, set long")


def _exploded(docs: DataFrame, prefix_only: bool) -> DataFrame:
    """A row for each (`shingle`, `set`): all of them, or the first n/4 + c by hash."""
    def explode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()  # copies within a task are sent once; dropping the memory only repeats rows
        for batch in batches:
            shingles, sets, sizes = [np.zeros(0, np.uint64)], [], []
            for _, number, found in _sets([batch]):
                if number not in done and len(found):
                    done.add(number)
                    n = len(found)
                    shingles.append(found[:_may_differ(n) + _needed(n)] if prefix_only else found)
                    sets.append(number)
                    sizes.append(len(shingles[-1]))
            if len(done) > 1_000_000:
                done.clear()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(shingles).view(np.int64)),
                 pa.array(np.repeat(np.array(sets, np.int64), np.array(sizes, np.int64)))], ["shingle", "set"])
    return docs.mapInArrow(explode, "shingle long, set long")


def _shared(rows: DataFrame) -> DataFrame:
    """Rows whose shingle another set has too, with `n_sets` (copies of a row may count twice)."""
    same = Window.partitionBy("shingle")
    return (rows.select("shingle", "set", F.min("set").over(same).alias("low"), F.max("set").over(same).alias("high"),
                        F.count("*").over(same).alias("n_sets")).where("low != high").drop("low", "high"))


def groups_with_neighbours(docs: DataFrame, members: DataFrame) -> DataFrame:
    """`set`, `n` and one `doc_id` of the groups that may be linked with another (steps 1 and 2)."""
    shared = _shared(_exploded(docs, True)).groupBy("set").agg(F.count("*").alias("shared"))
    groups = members.where("n_shingles > 0").groupBy("set").agg(
        F.first("n_shingles").alias("n"), F.min("doc_id").alias("doc_id"))
    return groups.join(shared, "set").where(F.col("shared") >= F.ceil(F.col("n") / 20))


def ordered_groups(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Step 3: `set`, `n`, `own` (shingles no other group has) and `shingles`, the rest, rarest first."""
    ids = chosen.select("doc_id").distinct()
    # Ids are sent to all executors only while they are few; beyond that the texts are joined by key.
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    rows = _exploded(docs.join(ids, "doc_id", "left_semi"), False).distinct()
    shared = _shared(rows).groupBy("set").agg(F.sort_array(F.collect_list(F.struct("n_sets", "shingle"))).alias("s"))
    return (shared.join(chosen, "set").select("set", "n", (F.col("n") - F.size("s")).alias("own"),
                                              F.col("s.shingle").alias("shingles")))


def _least_shared(a: Column, b: Column) -> Column:
    """Fewest shingles that two linked sets of these sizes share."""
    return F.ceil((a + b) * SIMILAR_PERCENT / (100 + SIMILAR_PERCENT) - 1e-9)


def _possible(a: str, b: str) -> Column:
    """Whether a shared shingle at these places leaves enough for a link (struct columns with n and place)."""
    least = _least_shared(F.col(f"{a}.n"), F.col(f"{b}.n"))
    return ((F.col(f"{a}.place") <= F.col(f"{a}.n") - least) & (F.col(f"{b}.place") <= F.col(f"{b}.n") - least))


def _verified(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs (`a`, `b`) that are linked, by comparing their whole sets."""
    left = groups.select(F.col("set").alias("a"), F.col("n").alias("n_a"), F.col("shingles").alias("s_a"))
    right = groups.select(F.col("set").alias("b"), F.col("n").alias("n_b"), F.col("shingles").alias("s_b"))
    common = F.size(F.array_intersect("s_a", "s_b"))
    return (pairs.join(left, "a").join(right, "b").select("a", "b", "n_a", "n_b", common.alias("common"))
            .where(100 * F.col("common") >= SIMILAR_PERCENT * (F.col("n_a") + F.col("n_b") - F.col("common")))
            .select("a", "b"))


def components(edges: DataFrame) -> DataFrame:
    """`set` and `component`, the smallest number reachable, for every end of an edge (`a`, `b`)."""
    ways = written(edges.union(edges.select("b", "a")).distinct(), "edges")
    labels = written(ways.groupBy("a").agg(F.least("a", F.min("b")).alias("component")).withColumnRenamed("a", "set"), "labels")
    while True:
        near = (ways.join(labels, ways["b"] == labels["set"]).groupBy("a").agg(F.min("component").alias("near")))
        step = labels.join(near, labels["set"] == near["a"]).select(
            "set", F.least("component", "near").alias("to"), F.col("component").alias("was"))
        jump = labels.select(F.col("set").alias("to"), F.col("component").alias("beyond"))
        moved = written(step.join(jump, "to").select("set", F.least("to", "beyond").alias("component"), "was"), "labels")
        labels = moved.select("set", "component")
        if moved.where("component != was").isEmpty():
            return labels


def connected_groups(groups: DataFrame) -> DataFrame:
    """Step 4: `set` and `component` for every group that is linked with another."""
    allowed = F.col("n") - F.ceil(F.col("n") * SIMILAR_PERCENT / 100) + 1 - F.col("own")
    entries = (groups.where(allowed > 0)
               .select("set", "n", "own", F.posexplode(F.slice("shingles", F.lit(1), allowed.cast("int"))))
               .select(F.col("col").alias("shingle"), F.struct((F.col("own") / F.col("n")).alias("odd"), "set", "n",
                                                               (F.col("own") + F.col("pos")).alias("place")).alias("x")))
    # The smallest set of a list tells how far up a shingle must stand to matter in it: among
    # sets of one size, in the first seventh instead of the first quarter.
    smallest = entries.groupBy("shingle").agg(F.min("x.n").alias("smallest"), F.count("*").alias("size")).where("size > 1")
    least = _least_shared(F.col("x.n"), F.greatest("smallest", F.col("x.n") * SIMILAR_PERCENT / 100))
    entries = written(entries.join(smallest, "shingle").where(F.col("x.place") <= F.col("x.n") - least)
                      .select("shingle", "x"), "entries")
    links = groups.sparkSession.createDataFrame([], "a long, b long")
    found = groups.sparkSession.createDataFrame([], "set long, component long")
    affordable = 4 * entries.count()
    while True:
        placed = (entries.join(found, entries["x.set"] == found["set"], "left")
                  .select("shingle", "x", F.coalesce("component", "x.set").alias("at")))
        # Only sets outside a list's largest component still have to be compared with the others.
        sizes = placed.groupBy("shingle", "at").agg(F.count("*").alias("n"), F.min("x").alias("first"))
        lists = sizes.groupBy("shingle").agg(F.min("first").alias("leader"), F.sum("n").alias("size"),
                                             F.max(F.struct("n", "at")).alias("main"))
        lists = written(lists.where("size > main.n"), "lists")
        pairs = lists.agg(F.sum((F.col("size") - F.col("main.n")) * F.col("size"))).first()[0]
        if not pairs:
            return found
        placed = written(placed.join(lists, "shingle"), "placed")
        last = pairs <= affordable
        if last:
            outside = placed.where(F.col("at") != F.col("main.at")).select(
                "shingle", F.col("x").alias("y"), F.col("at").alias("y_at"))
            compared = placed.join(outside, "shingle").where(F.col("at") != F.col("y_at")).where(_possible("x", "y"))
            compared = compared.select(F.least("x.set", "y.set").alias("a"), F.greatest("x.set", "y.set").alias("b"))
        else:
            compared = placed.where(F.col("x.set") != F.col("leader.set")).where(_possible("x", "leader")).select(
                F.col("x.set").alias("a"), F.col("leader.set").alias("b"))
        links = written(links.union(_verified(compared.distinct(), groups)), "links")
        found = components(links)
        if last:
            return found
        # Every leader has been compared with its whole list.  Rounds that join little are not
        # repeated for long: each one allows twice the pairs.
        affordable *= 2
        entries = placed.where(F.col("x.set") != F.col("leader.set")).select("shingle", "x")


def link_documents(docs: DataFrame) -> DataFrame:
    """`doc_id`, `n_shingles` and `component_id` for every row.

    Words are runs without ASCII white space, A-Z in lower case.  A text of fewer
    than five words has its whole sequence as one shingle.  Null, empty and blank
    texts have none, are linked with nothing and keep their own id.  `component_id`
    is the smallest doc_id reachable by links.  Sets are told apart by a 64-bit hash.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    members = written(memberships(docs), "members")
    chosen = written(groups_with_neighbours(docs, members), "chosen")
    groups = written(ordered_groups(docs, chosen), "groups")
    found = connected_groups(groups)
    placed = members.join(found, "set", "left").withColumn("component", F.coalesce("component", "set"))
    lowest = placed.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(lowest, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
            F.col("doc_id")).alias("component_id"))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of near-duplicate documents over the whole corpus."""
    return link_documents(corpus(spark, folder))
