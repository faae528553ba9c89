"""The prefix trie of conversations: which beginnings they share, and what sharing them saves.

Turns become numbers, so a conversation is a row of a padded matrix.  Sorted, the rows
below a trie node stand together, and a node starts where any column up to its depth
changes.  Every depth is then a handful of sums over runs of rows.

The sorted rows are dealt to tasks by range.  Each range also gets the last row before it
and the first one after it, so it knows which of its nodes it shares.  Its own rows' part of
those is added up with that of the other ranges; all other nodes are complete at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridsight.llm.common import corpus, written

TURNS_PER_RANGE = 2_000_000
IDS_PER_CHUNK = 1_000
BLOCK_TURNS = 16
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODES = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
# `node` and `parent` name nodes that other ranges share; `ends` is a piece of such a node's list of ids.
PARTS = f"{NODES}, node string, parent string, first_end long, ends string"
NO_ENDS = hashlib.sha256(b"").hexdigest()


def turn_lists(turns: DataFrame) -> DataFrame:
    """Each conversation as `turns`: an array of two numbers that stand for role and text, and the text's length.

    Turns are in the order of `turn`, null first, ties in the order of their numbers.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, F.lit(1), role).alias("b"),
                    F.length(text).cast("long").alias("chars"))
    return (turns.select("conv_id", turn.alias("t")).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["a"].alias("a"), t["b"].alias("b"), t["chars"].alias("chars")))
                    .alias("turns")))


def with_shared_start(conversations: DataFrame, group: int = 100, most: int = 6) -> DataFrame:
    """Give each conversation c the first h turns of conversation c - c % `group` in place of its own.

    h is the unsigned CRC-32 of c in decimal, modulo `most`.  Where that conversation has
    fewer turns, all of them are taken; where it is absent, none.
    """
    base = F.col("conv_id") - F.col("conv_id") % group
    own = conversations.withColumn("base", base).withColumn("h", (F.crc32(F.col("conv_id").cast("string")) % most).cast("int"))
    starts = conversations.where(F.col("conv_id") == base).select(
        F.col("conv_id").alias("base"), F.slice("turns", 1, most - 1).alias("start"))
    start = F.slice(F.coalesce("start", F.slice("turns", 1, 0)), F.lit(1), F.col("h"))
    rest = F.slice("turns", F.col("h") + 1, F.greatest(F.size("turns") - F.col("h"), F.lit(0)))
    return own.join(starts, "base", "left").select("conv_id", F.concat(start, rest).alias("turns"))


def _ranges(conversations: DataFrame, turns_per_range: int) -> DataFrame:
    """Conversations by range of the order of their turns; `own` is 0 for a neighbour's nearest row."""
    numbers = F.flatten(F.transform("turns", lambda t: F.array(t["a"], t["b"])))
    rows = written(conversations.select("conv_id", numbers.alias("turns"), F.transform("turns", lambda t: t["chars"]).alias("chars")),
                   "conversations")
    size = rows.agg(F.sum(F.size("chars") + 1)).first()[0] or 0
    dealt = written(rows.repartitionByRange(max(1, -(-size // turns_per_range)), "turns", "conv_id")
                    .withColumn("range", F.spark_partition_id()).withColumn("own", F.lit(1)), "ranges")
    edge = F.struct("turns", "conv_id", "chars")
    edges = dealt.groupBy("range").agg(F.min(edge).alias("first"), F.max(edge).alias("last"))
    in_order = Window.orderBy("range")  # one row for each range
    edges = edges.select("range", F.array(F.lag("last").over(in_order), F.lead("first").over(in_order)).alias("near"))
    edges = edges.select("range", F.explode("near").alias("x"))
    near = edges.where("x is not null").select("x.conv_id", "x.turns", "x.chars", "range", F.lit(0).alias("own"))
    return dealt.unionByName(near)


def _sorted(numbers: np.ndarray, starts: np.ndarray, lengths: np.ndarray, conv_ids: np.ndarray) -> np.ndarray:
    """The order of rows by turns, then id.  A row is a slice of `numbers`, two for each turn.

    The matrix is made for a block of columns at a time, from the last to the first, so a
    long conversation doesn't widen all rows.  Padding sorts first.
    """
    order, longest = np.argsort(conv_ids, kind="stable"), int(lengths.max())
    for block in reversed(range(0, longest, BLOCK_TURNS)):
        reach = lengths[order] > block
        rows = order[reach]
        place = np.arange(block, min(block + BLOCK_TURNS, longest))
        there = place < lengths[rows][:, None]
        at = np.where(there, starts[rows][:, None] + place, 0)
        matrix = np.stack([there, np.where(there, numbers[2 * at], 0), np.where(there, numbers[2 * at + 1], 0)], axis=2)
        columns = matrix.reshape(len(rows), -1).T
        order = np.concatenate([order[~reach], rows[np.lexsort(columns[::-1])]])
    return order


def _levels(numbers: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For every depth, the sorted rows that reach it and where among them its nodes start."""
    rows = np.arange(len(lengths))
    change = rows == 0
    levels = [(rows, np.flatnonzero(change))]
    for depth in range(1, int(lengths.max()) + 1):
        inside = lengths[rows] >= depth
        rows, change = rows[inside], change[inside]
        at = 2 * (starts[rows] + depth - 1)
        change |= np.diff(rows, prepend=-2) > 1
        change[1:] |= (numbers[at[1:]] != numbers[at[:-1]]) | (numbers[at[1:] + 1] != numbers[at[:-1] + 1])
        levels.append((rows, np.flatnonzero(change)))
    return levels


def _names(numbers: np.ndarray, start: int, length: int) -> list[str]:
    """A name for each beginning of a conversation, the same in every range."""
    seen = hashlib.blake2b(digest_size=16)
    names = [seen.hexdigest()]
    for turn in range(start, start + length):
        seen.update(numbers[2 * turn:2 * turn + 2].tobytes())
        names.append(seen.hexdigest())
    return names


def _trie_part(table: pa.Table) -> pa.Table:
    """What one range of conversations says about the trie's nodes (see `PARTS`)."""
    rows = table.to_pandas()
    numbers, sizes = np.concatenate(rows["turns"]), np.concatenate(rows["chars"])
    lengths = rows["chars"].map(len).to_numpy(np.int64)
    starts = np.cumsum(lengths) - lengths
    order = _sorted(numbers, starts, lengths, rows["conv_id"].to_numpy())
    starts, lengths = starts[order], lengths[order]
    conv_ids, own = rows["conv_id"].to_numpy()[order], rows["own"].to_numpy(np.int64)[order]
    names = {row: _names(numbers, starts[row], lengths[row]) for row in np.flatnonzero(own == 0)}
    levels = _levels(numbers, starts, lengths)

    # From the deepest nodes up.  What a node adds stands at its first or last row, so that
    # a sum over the rows of a node above takes it in.  A node is counted in the range that
    # has its first row, a leaf in the one that has its last.
    saved, leaves, below = (np.zeros(len(order), np.int64) for _ in range(3))
    nodes, lists = [], []
    for depth in reversed(range(len(levels))):
        inside, first = levels[depth]
        top, bottom = inside[first], inside[np.append(first[1:], len(inside)) - 1]
        members = np.add.reduceat(own[inside], first)
        if depth:
            saved[top] += (members - own[top]) * sizes[starts[top] + depth - 1]
        leaves[bottom] += own[bottom] * (lengths[bottom] == depth)
        found = pd.DataFrame({
            "conv_id": np.minimum.reduceat(np.where(own[inside] == 1, conv_ids[inside], np.iinfo(np.int64).max), first),
            "depth": depth, "n_convs": members, "n_children": np.add.reduceat(below[inside], first),
            "n_leaves": np.add.reduceat(leaves[inside], first), "saved_tokens": np.add.reduceat(saved[inside], first),
            "ends_sha256": NO_ENDS, "node": None, "parent": None, "parent_conv_id": pd.array([None] * len(top), "Int64"), "top": top})
        below[:] = 0
        below[top] = own[top]
        for row, name in names.items():
            if lengths[row] >= depth:
                found.loc[np.searchsorted(top, row, side="right") - 1, "node"] = name[depth]
        if nodes:
            at = np.searchsorted(top, nodes[-1]["top"], side="right") - 1
            nodes[-1]["parent"] = found["node"].to_numpy()[at]
            nodes[-1]["parent_conv_id"] = found["conv_id"].astype("Int64").where(found["node"].isna()).array[at]
        nodes.append(found)

        ended = inside[(lengths[inside] == depth) & (own[inside] == 1)]
        cuts = np.searchsorted(ended, np.append(top, len(order)))
        digests, shared = found["ends_sha256"].to_numpy(object, copy=True), found["node"].to_numpy()
        for k in np.flatnonzero(np.diff(cuts)):
            ids = conv_ids[ended[cuts[k]:cuts[k + 1]]].tolist()
            if shared[k] is None:
                digests[k] = hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
            else:
                lists += [(shared[k], ids[at], ",".join(map(str, ids[at:at + IDS_PER_CHUNK]))) for at in range(0, len(ids), IDS_PER_CHUNK)]
        found["ends_sha256"] = digests

    out = pd.concat(nodes)
    types = {"long": pa.int64(), "string": pa.string()}
    schema = pa.schema([(name, types[kind]) for name, kind in (c.split() for c in PARTS.split(", "))])
    return pa.concat_tables([
        pa.Table.from_pandas(part.reindex(columns=schema.names), schema, preserve_index=False)
        for part in (out[out["n_convs"] > 0], pd.DataFrame(lists, columns=["node", "first_end", "ends"]))])


def _list_digests(lists: DataFrame) -> DataFrame:
    """SHA-256 of each shared node's whole list of ids, read piece by piece in order."""
    def digest(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, seen = None, hashlib.sha256()
        for batch in batches:
            done = []
            for name, ends in zip(batch["node"], batch["ends"]):
                if name != node:
                    done.append((node, seen.hexdigest()))
                    node, seen = name, hashlib.sha256(ends.encode())
                else:
                    seen.update(f",{ends}".encode())
            yield pd.DataFrame(done, columns=["node", "digest"]).dropna()
        if node is not None:
            yield pd.DataFrame({"node": [node], "digest": [seen.hexdigest()]})

    return (lists.select("node", "first_end", "ends").repartition("node").sortWithinPartitions("node", "first_end")
            .mapInPandas(digest, "node string, digest string"))


def prefix_trie(conversations: DataFrame, turns_per_range: int = TURNS_PER_RANGE) -> DataFrame:
    """The trie of `conversations`, which are `conv_id` and `turns` as `turn_lists` gives them.

    A row for each distinct beginning of a conversation, the empty one included:
    `conv_id` is the smallest conversation that has it, `depth` its turns, `n_convs` the
    conversations that have it, `n_leaves` the complete conversations below it that none
    goes beyond.  `saved_tokens` adds up over all nodes below (and itself) the characters
    of the last turn for every conversation but one: what is saved if each beginning is
    processed once.  `ends_sha256` is the hash of the ids that end there, ascending with commas.

    Ids must be distinct and not null.  A conversation without turns ends at the root; an
    empty table gives no rows.  A task holds `turns_per_range` turns, or one conversation if
    it is longer.  Any number of conversations may be equal or start alike.
    """
    parts = written(_ranges(conversations, turns_per_range).groupBy("range").applyInArrow(_trie_part, PARTS), "trie")
    lists, nodes = parts.where("ends is not null"), parts.where("ends is null")
    shared = (nodes.where("node is not null").groupBy("node")
              .agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
                   *[F.sum(c).alias(c) for c in SUMS])
              .join(_list_digests(lists), "node", "left").withColumn("ends_sha256", F.coalesce("digest", F.lit(NO_ENDS))))
    shared = written(shared.drop("digest"), "shared-nodes")
    columns = [c.split()[0] for c in NODES.split(", ")]
    complete = nodes.where("node is null")
    loose = complete.where("parent is not null").drop("parent_conv_id").unionByName(shared, allowMissingColumns=True)
    parents = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return complete.where("parent is null").select(columns).unionByName(loose.join(parents, "parent", "left").select(columns))


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The trie of all conversations, each with the start that its group of a hundred shares."""
    return prefix_trie(with_shared_start(turn_lists(corpus(spark, folder, "conversations").where("conv_id is not null"))))
