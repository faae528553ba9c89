"""Learned quality rules: an ordered list of threshold conditions that reject documents.

Sequential covering learns the list from labelled documents.  A rule is grown
one condition at a time, each the one that best separates the low-quality
documents still covered, and is then cut back to the conditions that also hold
on labelled documents kept apart.  What it covers is taken out and the next rule
is learned.  The finished list is a chain of Spark conditional expressions.

Learning needs only the counts of labelled documents in a grid of `10` ranges
for each of five measures, one aggregation of at most 100,000 rows for any corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsight.llm.common import WORD, corpus, words, written

WINDOW = 8
SYMBOL = "[#*$%&|<>]"
MEASURES = {
    "repeated words": lambda: F.col("n_repeat_words") / F.greatest(F.lit(1), "n_words"),
    "symbols a word": lambda: F.col("n_symbols") / F.greatest(F.lit(1), "n_words"),
    "repeated lines": lambda: F.col("n_dup_lines") / F.greatest(F.lit(1), "n_words"),
    "characters a word": lambda: F.col("word_chars") / F.greatest(F.lit(1), "n_words"),
    "words": lambda: F.col("n_words").cast("double"),
}
GOOD_CUTS, BAD_CUTS = (0.005, 0.05, 0.95, 0.995), (0.05, 0.25, 0.5, 0.75, 0.95)


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    cut: float

    def column(self) -> Column:
        value = MEASURES[self.measure]()
        return value > self.cut if self.above else value <= self.cut

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.cut:.4g}"


Rule = tuple[Condition, ...]


def _let(value: Column, body) -> Column:
    """`body` of a value that is computed once, however often `body` uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(found: Column) -> Column:
    """How many words lie in a window of 8 words that occurs twice or more in the list.

    Words are hashed first, and each window becomes a number: its hash above, its position in the lowest
    bits.  In sorted order, equal windows are neighbours.
    """
    def of_text(w: Column) -> Column:
        low = F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.size(w)))) - 1

        def marks(mask: Column) -> Column:
            return F.sort_array(F.transform(
                F.sequence(F.lit(0), F.size(w) - WINDOW),
                lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]).bitwiseAND(F.bitwise_not(mask)).bitwiseOR(i.cast("long"))))

        def covered(mask: Column, sorted_marks: Column) -> Column:
            def window_at(i: Column) -> Column:
                return F.get(sorted_marks, i).bitwiseOR(mask)
            repeated = F.filter(sorted_marks, lambda m, i: m.bitwiseOR(mask).eqNullSafe(window_at(i + 1))
                                | m.bitwiseOR(mask).eqNullSafe(window_at(i - 1)))
            places = F.sort_array(F.transform(repeated, lambda m: m.bitwiseAND(mask)))
            start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
            return F.aggregate(places, start, lambda seen, p: F.struct(
                (seen["n"] + p + WINDOW - F.greatest(p, seen["end"])).alias("n"), (p + WINDOW).alias("end")),
                lambda seen: seen["n"])

        return _let(low, lambda mask: _let(marks(mask), lambda m: covered(mask, m)))

    return F.when(F.size(found) > WINDOW, _let(F.transform(found, lambda x: F.xxhash64(x)), of_text)).otherwise(F.lit(0).cast("long"))


def with_statistics(docs: DataFrame) -> DataFrame:
    """`row` (the whole input row) with the text's counts; a null text counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return (docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                        words(text).alias("_words"), lines.alias("_lines"),
                        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"))
            .select("row", F.size("_words").cast("long").alias("n_words"),
                    F.length(F.array_join("_words", "")).cast("long").alias("word_chars"), "n_symbols",
                    (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
                    repeated_words(F.col("_words")).alias("n_repeat_words")))


def base_failed() -> Column:
    """Fixed limits that hold whatever was learned: too short, or largely repetition."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def learn_rules(labelled: DataFrame, max_rules: int = 8, max_conditions: int = 3,
                precision: float = 0.98) -> list[Rule]:
    """Learn the rejecting rules from statistics with a label `quality` (0 low, 1 good).

    Rows without a label are ignored.  Every third document, by hash, is kept
    apart to cut rules back and to accept only those at least `precision` right.
    Without documents of both labels there is nothing to learn and no rule.
    """
    rows = labelled.where("quality in (0, 1)").select(
        F.col("quality"), F.pmod(F.xxhash64("doc_id"), F.lit(3)).alias("fold"),
        *[make().alias(name) for name, make in MEASURES.items()])
    cuts = _cuts(rows)
    if cuts is None:
        return []
    range_of = {name: sum(((F.col(name) > cut).cast("int") for cut in at), F.lit(0)) for name, at in cuts.items()}
    cells = (rows.select("quality", (F.col("fold") == 0).alias("apart"), *[c.alias(n) for n, c in range_of.items()])
             .groupBy("quality", "apart", *MEASURES).count().collect())
    grid = np.array([[r[name] for name in MEASURES] for r in cells])
    count = np.array([r["count"] for r in cells], float)
    bad = np.array([r["quality"] == 0 for r in cells])
    apart = np.array([r["apart"] for r in cells])
    return _cover(grid, count, bad, apart, cuts, max_rules, max_conditions, precision)


def _cuts(rows: DataFrame) -> dict[str, list[float]] | None:
    """Where each measure is cut: at quantiles of the good and of the low-quality documents."""
    found = {r["quality"]: r for r in rows.groupBy("quality").agg(*[
        F.percentile_approx(name, list(GOOD_CUTS + BAD_CUTS), 10000).alias(name) for name in MEASURES]).collect()}
    if len(found) < 2:
        return None
    return {name: sorted({*found[1][name][:len(GOOD_CUTS)], *found[0][name][len(GOOD_CUTS):]}) for name in MEASURES}


def _cover(grid: np.ndarray, count: np.ndarray, bad: np.ndarray, apart: np.ndarray,
           cuts: dict[str, list[float]], max_rules: int, max_conditions: int, precision: float) -> list[Rule]:
    """Sequential covering on the cells of the grid."""
    choices = [(Condition(name, above, cut), grid[:, k] > i if above else grid[:, k] <= i)
               for k, name in enumerate(MEASURES) for i, cut in enumerate(cuts[name]) for above in (True, False)]

    def right(cells: np.ndarray) -> tuple[float, float]:
        return count[cells & bad].sum(), count[cells & ~bad].sum()

    rules: list[Rule] = []
    left = np.ones(len(count), bool)
    while len(rules) < max_rules:
        grown, covered = [], [left]
        while len(grown) < max_conditions:
            p, n = right(covered[-1] & ~apart)
            if not p or not n:
                break

            def gain(choice: tuple[Condition, np.ndarray]) -> float:
                p1, n1 = right(covered[-1] & ~apart & choice[1])
                return p1 * (np.log2(p1 / (p1 + n1)) - np.log2(p / (p + n))) if p1 else 0.0

            best = max(choices, key=gain)
            if gain(best) <= 0:
                break
            grown.append(best[0])
            covered.append(covered[-1] & best[1])
        # Cut back to the conditions that are worth most on the documents kept apart.
        worth = [(p - n) / (p + n) if p + n else -1.0 for p, n in (right(c & apart) for c in covered)]
        size = max(range(len(worth)), key=lambda k: (round(worth[k], 3), -k))
        p, n = right(covered[size])
        if not size or p < precision * (p + n) or worth[size] < 2 * precision - 1:
            break
        rules.append(tuple(grown[:size]))
        left = left & ~covered[size]
    return rules


def first_rule(rules: list[Rule]) -> Column:
    """The text of the first rule that rejects a document; null if none does."""
    found = F.lit(None).cast("string")
    for rule in reversed(rules):
        holds = rule[0].column()
        for condition in rule[1:]:
            holds = holds & condition.column()
        found = F.when(holds, F.lit(" and ".join(map(str, rule)))).otherwise(found)
    return found


def judge(statistics: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add `base_failed`, the rejecting `rule` if any, and `kept`."""
    return (statistics.withColumn("base_failed", base_failed()).withColumn("rule", first_rule(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))


def labelled_statistics(statistics: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics (with `doc_id`) of the documents that have a quality label."""
    return statistics.join(labels.select("doc_id", "quality"), "doc_id")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the fixed limits and the rules learned from `labels`, unchanged."""
    measured = with_statistics(docs.select("doc_id", "text"))
    text_hash = F.xxhash64("row.text").alias("text_hash")
    measured = written(measured.select("row.doc_id", text_hash, *measured.columns[1:]), "quality-statistics")
    rules = learn_rules(labelled_statistics(measured, labels))
    good = judge(measured, rules).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    same = docs["doc_id"].eqNullSafe(good["_id"]) & (F.xxhash64(docs["text"]) == good["_hash"])
    return docs.join(good, same, "left_semi")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and whether the fixed limits and the learned rules keep it."""
    measured = with_statistics(corpus(spark, folder).select("doc_id", "text"))
    measured = written(measured.select("row.doc_id", *measured.columns[1:]), "quality-statistics")
    rules = learn_rules(labelled_statistics(measured, corpus(spark, folder, "labels")))
    return judge(measured, rules)
