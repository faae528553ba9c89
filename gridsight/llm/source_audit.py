"""How the sources of each language differ in their words.

Terms are counted in columns: every batch of documents is lower-cased, split, given
term numbers and grouped by Arrow's own compute functions, so the rows that leave a task
are counts, not words.  Merged by language and term, the counts form shards of a table
with a column for each source.  Each shard compares all its columns with one another,
and the shards' sums are the divergences.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridsight.llm.common import corpus, written

# What stands between terms: all of ASCII but the letters.
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
MIN_DOCUMENTS = 3
TOP_TERMS = 200
SLICE_BYTES = 4_000_000
HELD_COUNTS = 1_000_000
SHARD_CELLS = 500_000
COUNTS = "lang string, source string, term string, n long, documents long"


def _count(texts: pa.Array, groups: pa.StructArray) -> pa.Table:
    """Occurrences of each term and the documents that have it, by language and source."""
    found = pc.split_pattern_regex(pc.ascii_lower(texts), pattern=BETWEEN_TERMS)
    terms = pc.list_flatten(found).dictionary_encode()
    per_text = pa.table({"text": pc.list_parent_indices(found), "term": terms.indices}).group_by(
        ["text", "term"], use_threads=False).aggregate([([], "count_all")])
    names = [groups.field(k).dictionary_encode() for k in (0, 1)]
    counts = pa.table({
        "lang": names[0].indices.take(per_text["text"]), "source": names[1].indices.take(per_text["text"]),
        "term": per_text["term"], "n": per_text["count_all"]}).group_by(
        ["lang", "source", "term"], use_threads=False).aggregate([("n", "sum"), ("n", "count")])
    words = terms.dictionary.take(counts["term"])
    out = pa.table({"lang": names[0].dictionary.take(counts["lang"]), "source": names[1].dictionary.take(counts["source"]),
                    "term": words, "n": counts["n_sum"], "documents": counts["n_count"]})
    return out.filter(pc.not_equal(words, ""))


def _merge(tables: list[pa.Table]) -> pa.Table:
    """One row for each language, source and term."""
    merged = pa.concat_tables(tables).group_by(["lang", "source", "term"], use_threads=False).aggregate(
        [("n", "sum"), ("documents", "sum")])
    return merged.select(["lang", "source", "term", "n_sum", "documents_sum"]).rename_columns(
        ["lang", "source", "term", "n", "documents"])


def partial_counts(docs: DataFrame) -> DataFrame:
    """Term counts of `docs` as they leave the tasks; a term can have several rows.

    Whole texts are counted, a slice of 4 MB (or one longer text) at a time.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False))
            start = 0
            while start < len(sizes):
                before = sizes[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(sizes, before + SLICE_BYTES, side="right")))
                part = batch.slice(start, end - start)
                held.append(_count(part["text"], pa.StructArray.from_arrays([part["lang"], part["source"]], ["lang", "source"])))
                start = end
                if sum(t.num_rows for t in held) > HELD_COUNTS:
                    held = [_merge(held)]
                    if held[0].num_rows > HELD_COUNTS // 2:
                        yield from held.pop().to_batches()
        if held:
            yield from _merge(held).to_batches()

    named = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    return named.mapInArrow(count, COUNTS)


def kept_terms(counts: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Each language's terms in at least `min_documents` of its documents, with their count `by_source`."""
    return (counts.repartition("lang", "term").groupBy("lang", "term", "source")
            .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
            .groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("by_source"))
            .where(F.col("documents") >= min_documents).select("lang", "term", "by_source"))


def billionths(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """floor(10^9 (count + 1) / total), by long division so that no step exceeds 64 bits."""
    whole, rest = np.zeros_like(count), count + 1
    for _ in range(3):
        rest = rest * 1000
        whole = whole * 1000 + rest // total
        rest = rest % total
    return whole


def _compare(top_terms: int):
    """Compare the sources of one language over one shard of its terms."""
    def compare(key: tuple, terms: pa.Table, groups: pa.Table) -> pa.Table:
        groups = groups.sort_by("source")
        names = groups["source"].combine_chunks()
        sizes = groups["n"].to_numpy().astype(np.int64)
        kept = int(groups["kept"][0].as_py())
        terms = terms.sort_by("term")
        cells = terms["by_source"].combine_chunks()
        flat = pc.list_flatten(cells)
        count = np.zeros((len(names), terms.num_rows), np.int64)
        at = pc.index_in(flat.field("source"), value_set=names).to_numpy(zero_copy_only=False)
        count[at, pc.list_parent_indices(cells).to_numpy()] = flat.field("n").to_numpy()
        p = 1 + billionths(count, (sizes + kept)[:, None])
        q = 1 + billionths(count.sum(axis=0), np.int64(sizes.sum() + kept))
        rows: list[tuple[str, str, str, int]] = []
        labels = names.to_pylist()
        for g, source in enumerate(labels):
            away = ((p[g] - p) ** 2 // p).sum(axis=1)
            rows += [(source, "pair", other, int(v)) for k, (other, v) in enumerate(zip(labels, away)) if k != g]
            more = np.flatnonzero((count[g] > 0) & (p[g] > q))
            value = (p[g][more] - q[more]) ** 2 // q[more]
            best = np.argsort(-value, kind="stable")[:top_terms]  # terms are in order, so ties are too
            rows += [(source, "term", t, int(v)) for t, v in zip(terms["term"].take(more[best]).to_pylist(), value[best])]
        columns = list(zip(*rows)) or [[]] * 4
        return pa.table([pa.array([key[0].as_py()] * len(rows), pa.string()), *[pa.array(c, pa.string()) for c in columns[:3]],
                         pa.array(columns[3], pa.int64())], names=["lang", "source", "part", "item", "value"])
    return compare


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS,
                      shard_cells: int = SHARD_CELLS) -> DataFrame:
    """How far each source's use of terms lies from the language's other sources, and by which terms.

    Needs `text`, `lang` and `source`; a null counts as an empty string, and repeated
    rows as documents of their own.  Only terms in at least `min_documents` documents of
    a language take part.  A source's share p of a term is 1 + floor(10^9 (count + 1) /
    (all counts + number of terms)), and (p - q)^2 / q, rounded down, is its distance from
    a share q.  `part` "pair" sums the distances from each other source (`item`) over
    all terms.  `part` "term" gives the `top_terms` terms that the source uses more than
    the language does.  `rank` orders both by value, ties by item.

    A source without terms has equal shares.  Terms are spread over shards of at most
    `shard_cells` counts (terms times sources), so a task holds no more than that.  The
    result has a row for each two sources of a language.  An empty table gives none.
    """
    terms = written(kept_terms(partial_counts(docs), min_documents), "terms")
    sums = (terms.select("lang", F.explode("by_source").alias("x")).groupBy("lang", "x.source").agg(F.sum("x.n").alias("n")))
    named = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]
    groups = (docs.select(*named).distinct().join(sums, ["lang", "source"], "left").fillna(0, "n")
              .join(terms.groupBy("lang").agg(F.count("*").alias("kept")), "lang", "left").fillna(0, "kept"))
    groups = written(groups, "sources")
    most = groups.groupBy("lang").agg((F.count("*") * F.max("kept")).alias("cells")).agg(F.max("cells")).first()[0] or 0
    shards = -(-most // shard_cells) or 1
    dealt = terms.withColumn("shard", F.pmod(F.xxhash64("term"), F.lit(shards)))
    everywhere = groups.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    parts = dealt.groupBy("lang", "shard").cogroup(everywhere.groupBy("lang", "shard")).applyInArrow(
        _compare(top_terms), "lang string, source string, part string, item string, value long")
    best = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (parts.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
            .withColumn("rank", F.row_number().over(best))
            .where((F.col("part") == "pair") | (F.col("rank") <= top_terms)))


def audited_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence between the sources of all documents, by language."""
    return source_divergence(corpus(spark, folder))
