"""Mix document sources to target weights by weighted fair queueing.

Every source is a queue.  Its documents, shuffled by a hash, are served one
after the other, and a document's virtual finish time is the number of words
its source has been served by then, divided by the source's weight.  Serving
all queues in the order of virtual finish time gives each source its weighted
share at every moment; the mix ends when the word budget is used up.  A source
that is short of its share is served again from its start, up to `max_passes`
times, and what it still cannot fill goes to the others by weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridsight.llm.common import SPACE, WORD, corpus, replace_text, running_total, word_count


def _queue() -> Column:
    """The source's name behind a mark that keeps it apart from a missing source."""
    return F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))


def source_targets(sizes: DataFrame, weights: Sequence[int] = (1, 2, 3),
                   max_passes: int = 3) -> DataFrame:
    """One row per queue: `source_size`, `weight`, `target` words and the end of the mix.

    `sizes` has `queue`, `source` and `size`.  Sources in code-point order (a
    missing source last) take the weights in turn.  The budget is the size of
    the whole corpus.  `horizon` is the virtual time at which it is used up:
    below it, each source gets horizon x weight words, or `max_passes` times its
    own size if that is less.  Only this table, a row per source, is sorted as a whole.
    """
    per = sizes.groupBy("queue").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    per = (per.withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
           .withColumn("most", F.lit(float(max_passes)) * F.col("source_size"))
           .withColumn("full_at", F.col("most") / F.col("weight")))
    # Sources fill up in the order of full_at.  If all before this one are full, the
    # others share the rest; the first source that this leaves unfilled sets the end.
    filling = everything.orderBy("full_at", "queue")
    filled = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    waiting = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    budget = F.sum("source_size").over(everything)
    per = per.withColumn("end", (budget - filled) / waiting)
    unfilled = F.when(F.col("end") <= F.col("full_at"), F.struct("full_at", "queue", "end"))
    per = per.withColumn("horizon", F.min(unfilled).over(everything)["end"])
    return per.select("queue", "source_size", "weight", "horizon",
                      F.least("most", F.col("horizon") * F.col("weight")).alias("target"))


def schedule(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), max_passes: int = 3,
             seed: int = 7) -> DataFrame:
    """Each document with its place in its source's queue and the words the mix takes of it.

    Needs `doc_id`, `text` and `source`; returns `row` (the whole input row, so
    other columns cannot clash), `size`, `source_size`, `weight`, `target`,
    `before` (words of its source queued ahead of it) and `taken` (words taken
    over all passes).  The document at the end of a source's target is taken in
    part.  A null or blank text has size 0 and is never taken; a null source is
    a source of its own; repeated rows are documents like any other.  Reruns
    agree, as the order is a hash of id and text.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col("source"), _queue().alias("queue"), word_count(F.col("text")).alias("size"),
                       F.xxhash64(F.lit(seed), "doc_id", "text").alias("shuffled"))
    targets = source_targets(rows.select("queue", "source", "size"), weights, max_passes)
    rows = running_total(rows.drop("source"), "queue", "shuffled", "size", "before").join(targets, "queue")
    taken = sum((served(F.lit(n)) for n in range(1, max_passes)), served(F.lit(0)))
    return rows.withColumn("taken", taken).drop("queue", "shuffled")


def served(turn: Column) -> Column:
    """Words taken of a document when its source is served for the `turn`-th time, from 0."""
    left = F.floor(F.col("target") + 1e-6) - (turn * F.col("source_size") + F.col("before"))
    return F.greatest(F.lit(0), F.least(F.col("size"), left)).cast("long")


def mix(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), max_passes: int = 3,
        seed: int = 7) -> DataFrame:
    """The mixed corpus in serving order, with the input's columns.

    A document comes as often as its source is served.  The last one of a source
    is cut after the words that still fit.  Documents without words are left out.
    """
    queue = schedule(docs, weights, max_passes, seed)
    queue = (queue.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(max_passes - 1))))
             .withColumn("words", served(F.col("turn"))).where("words > 0")
             .withColumn("finish", (F.col("turn") * F.col("source_size") + F.col("before") + F.col("size"))
                         / F.col("weight")))
    text = F.when(F.col("words") < F.col("size"), first_words(F.col("row.text"), F.col("words"))).otherwise(
        F.col("row.text"))
    ordered = queue.select("row", text.alias("cut"), "finish").orderBy("finish", "row.doc_id")
    return replace_text(ordered.select("row.*", F.col("cut").alias("_cut")), F.col("_cut")).drop("_cut")


def first_words(text: Column, n: Column) -> Column:
    """The beginning of a text up to its n-th word, white space as it is."""
    parts = F.split(F.regexp_replace(text, f"^{SPACE}+", ""), f"(?<={SPACE})(?={WORD})")
    return F.regexp_replace(F.array_join(F.slice(parts, 1, n.cast("int")), ""), f"{SPACE}+$", "")


def mixed_shares(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all documents takes of each of them, beside its source's target."""
    return schedule(corpus(spark, folder)).select(
        "row.doc_id", "size", "source_size", "target", "taken")
