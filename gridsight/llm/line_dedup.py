"""Delete passages that repeat earlier text of the corpus, wherever they begin and end.

A word goes if it stands in a run of `passage_words` words that also stands earlier
in the corpus.  To compare all such runs would take a row for every word, so winnowing
finds the stretches worth it:

1. Every word has a hash.  In each window of words that a passage has room for, the word
   with the smallest hash is chosen, and the `run_words` words from there on are a
   fingerprint.  Copies have the same windows, so all fingerprints of a repeated passage
   are repeated, wherever it stands, and it has one at least.
2. Only where no fingerprint is the corpus' only one of its kind, texts are read again.
   There, every run of `passage_words` words is joined to the first place in the corpus
   that has it, and the words of later copies are deleted.

Each run has a first place of its own, so a passage may be put together from several
earlier documents, and one in n documents costs n comparisons.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridsight.llm.common import SPACE, WORD, corpus, replace_text, written
from gridsight.llm.word_runs import Words, portions

PASSAGE_WORDS = 50
RUN_WORDS = 15
# Bits for a word's place in its text, below those for its hash.
PLACE_BITS = 31


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once, also where `use` reads it for every element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _minima(values: np.ndarray, window: int) -> np.ndarray:
    """The smallest of each `window` values in a row."""
    width = 1
    while width < window and len(values):
        step = min(width, window - width)
        values, width = np.minimum(values[:-step], values[step:]), width + step
    return values


def fingerprints(words: Words, passage_words: int, run_words: int) -> tuple[np.ndarray, ...]:
    """The fingerprints of several texts: `text` (its number), `run` (a hash of its words), and the places `a` to `z` of the windows that chose it."""
    sizes = np.diff(words.bounds)
    text = np.repeat(np.arange(len(sizes)), sizes)
    begin, place = words.bounds[text], np.arange(len(text))
    # Hash above, place below: the smallest number tells where it stands.
    numbers = (words.hashes >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | place.astype(np.uint64)
    windows = np.flatnonzero(place - begin <= sizes[text] - passage_words)
    if not len(windows):
        return (windows,) * 4
    chosen = (_minima(numbers, passage_words - run_words + 1)[windows] & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    new = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
    first, last = windows[new], windows[np.r_[new[1:], len(windows)] - 1]
    return text[first], words.runs(chosen[new], run_words), first - begin[first], last - begin[first]


def text_table(docs: DataFrame, passage_words: int, run_words: int) -> DataFrame:
    """The texts that can hold a passage, each once: `text_hash`, its first `doc_id` (null first), `n_words`, fingerprints `found`."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words in portions(batches):
            text, run, a, z = fingerprints(words, passage_words, run_words)
            sizes = np.diff(words.bounds)
            long = np.flatnonzero(sizes >= passage_words)
            found = pa.StructArray.from_arrays([pa.array(a, pa.int32()), pa.array(z, pa.int32()), pa.array(run, pa.int64())], ["a", "z", "run"])
            found = pa.ListArray.from_arrays(pa.array(np.r_[np.searchsorted(text, long), len(text)], pa.int32()), found)
            kept = rows.take(pa.array(long))
            yield pa.RecordBatch.from_arrays([kept["doc_id"], kept["text_hash"], pa.array(sizes[long], pa.int32()), found],
                                             ["doc_id", "text_hash", "n_words", "found"])

    given = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").where(F.length("text") >= 2 * passage_words - 1)
    schema = T.StructType([*given.schema.fields[:2], T.StructField("n_words", T.IntegerType()),
                           T.StructField("found", T.ArrayType(T.StructType.fromDDL("a int, z int, run long")))])
    return (given.mapInArrow(describe, schema).select("text_hash", "doc_id", F.struct("n_words", "found").alias("x"))
            .groupBy("text_hash").agg(F.min(F.struct("doc_id")).alias("first"), F.first("x").alias("x"))
            .select("text_hash", "first.doc_id", "x.*"))


def passage_runs(texts: DataFrame, passage_words: int) -> DataFrame:
    """Every run of `passage_words` words that begins in the `ranges` of a text: `text_hash`, `doc_id`, `place` and `run`, a hash of its words."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words in portions(batches):
            ranges = rows["ranges"]
            text = np.repeat(np.arange(len(rows)), pc.list_value_length(ranges).to_numpy(zero_copy_only=False))
            a, z = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in ranges.flatten().flatten())
            sizes = z - a + 1
            place = np.arange(sizes.sum()) + np.repeat(a - np.cumsum(sizes) + sizes, sizes)
            text = np.repeat(text, sizes)
            named = rows.select(["text_hash", "doc_id"]).take(pa.array(text))
            yield pa.RecordBatch.from_arrays([*named.columns, pa.array(place, pa.int32()), pa.array(words.runs(words.bounds[text] + place, passage_words))],
                                             ["text_hash", "doc_id", "place", "run"])

    given = texts.select("text_hash", "doc_id", "text", "ranges")
    schema = T.StructType([*given.schema.fields[:2], T.StructField("place", T.IntegerType()), T.StructField("run", T.LongType())])
    return given.mapInArrow(compare, schema)


def repeated_stretches(texts: DataFrame, passage_words: int) -> DataFrame:
    """Where passages that stand twice can begin: `ranges` of places, both ends included, by `text_hash`."""
    found = texts.select("text_hash", F.explode("found").alias("x")).select("text_hash", "x.*")
    once = found.groupBy("run").agg(F.count("*").alias("n"), *[F.first(c).alias(c) for c in ("text_hash", "a", "z")])
    alone = once.where("n = 1").groupBy("text_hash").agg(F.sort_array(F.collect_list(F.struct("a", "z"))).alias("alone"))
    # No repeated passage begins at the places of a fingerprint that stands alone.
    ranges = F.filter(F.arrays_zip(
        F.concat(F.array(F.lit(0)), F.transform("alone", lambda r: r["z"] + 1)).alias("a"),
        F.concat(F.transform("alone", lambda r: r["a"] - 1), F.array(F.col("n_words") - passage_words)).alias("z")),
        lambda r: r["a"] <= r["z"])
    everywhere = F.array(F.struct(F.lit(0).alias("a"), (F.col("n_words") - passage_words).alias("z")))
    ranges = F.when(F.col("alone").isNull(), everywhere).otherwise(ranges)
    return (texts.join(alone, "text_hash", "left").select("text_hash", "doc_id", ranges.alias("ranges"))
            .where(F.size("ranges") > 0))


def repeated_words(docs: DataFrame, passage_words: int = PASSAGE_WORDS, run_words: int = RUN_WORDS) -> DataFrame:
    """Per text that can hold a passage: `text_hash`, its first `doc_id` and the word `ranges` to delete, both ends included."""
    texts = written(text_table(docs, passage_words, run_words), "texts")
    near = repeated_stretches(texts, passage_words)
    again = docs.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("text_hash"), "text").join(near, "text_hash")
    runs = written(passage_runs(again.where(F.col("_id").eqNullSafe(F.col("doc_id"))), passage_words), "runs")
    first = written(runs.groupBy("run").agg(F.min(F.struct("doc_id", "text_hash", "place")).alias("first"), F.count("*").alias("n"))
                    .where("n > 1").select("run", F.struct("first.text_hash", "first.place").alias("first")), "first")
    later = (runs.select("run", "text_hash", "place").join(first, "run").where(F.struct("text_hash", "place") != F.col("first"))
             .groupBy("text_hash").agg(F.sort_array(F.collect_set("place")).alias("later")))
    ranges = _bind(F.col("later"), lambda later: F.arrays_zip(
        F.filter(later, lambda p, k: (k == 0) | (p - F.get(later, k - 1) > passage_words)).alias("a"),
        F.transform(F.filter(later, lambda p, k: (k == F.size(later) - 1) | (F.get(later, k + 1) - p > passage_words)),
                    lambda p: p + passage_words - 1).alias("z")))
    return texts.select("text_hash", "doc_id").join(later.select("text_hash", ranges.alias("ranges")), "text_hash", "left")


def without_ranges(text: Column, ranges: Column) -> Column:
    """The text without the words in `ranges`; where a line break stood before them, one stays."""
    def bare(part: Column) -> Column:
        return F.regexp_replace(part, f"^{SPACE}+", "")

    def cut(pieces: Column) -> Column:
        def after(r: Column, k: Column) -> Column:
            until = F.coalesce(F.get(ranges, k + 1)["a"], F.size(pieces))
            rest = F.array_join(F.slice(pieces, r["z"] + 2, until - r["z"] - 1), "")
            space = F.regexp_extract(F.get(pieces, r["a"]), f"^{SPACE}*", 0)
            return (F.when(r["a"] == 0, bare(rest)).when(space.contains("\n") & rest.rlike(WORD), F.concat(space, bare(rest)))
                    .otherwise(rest))
        head = F.array_join(F.slice(pieces, F.lit(1), F.get(ranges, F.lit(0))["a"]), "")
        return F.concat(head, F.array_join(F.transform(ranges, after), ""))
    # Each word with the white space before it, and what follows the last.
    return _bind(F.regexp_extract_all(text, F.lit(f"{SPACE}*{WORD}+|{SPACE}+$"), F.lit(0)), cut)


def dedup_lines(docs: DataFrame, passage_words: int = PASSAGE_WORDS, run_words: int = RUN_WORDS) -> DataFrame:
    """The documents without passages that an earlier document, or an earlier place in theirs, has.

    All rows and columns are kept; only `text` (and `n_chars`) changes, and a text
    that is repeated as a whole becomes empty.  Passages are runs of `passage_words`
    equal words or more, whatever white space is between them.  The first copy, by
    doc_id (null first), stays; of a text that goes on repeating itself, one round.
    Rows with the same id and text are one document.  A null text stays null.
    """
    found = repeated_words(docs, passage_words, run_words).select("text_hash", F.struct("doc_id").alias("first"), "ranges")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.xxhash64("text").alias("text_hash"))
    text = (F.when(F.col("first").isNotNull() & ~F.col("first.doc_id").eqNullSafe(F.col("row.doc_id")), "")
            .when(F.col("ranges").isNotNull(), without_ranges(F.col("row.text"), F.col("ranges")))
            .otherwise(F.col("row.text")))
    out = rows.join(found, "text_hash", "left").select("row.*", text.alias("_kept_text"))
    return replace_text(out, F.col("_kept_text")).drop("_kept_text")


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their text after line deduplication, and how long it was before."""
    docs = corpus(spark, folder).select("doc_id", "text", F.length("text").cast("long").alias("chars_before"))
    return dedup_lines(docs)
