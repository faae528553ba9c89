"""Shared pieces of the corpus operators: words, safe inputs, split running totals."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# A word is a run of characters other than the ASCII white space.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]"


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")


def word_count(text: Column) -> Column:
    """Number of words (long); 0 for a null text."""
    return F.size(words(text)).cast("long")


def corpus(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def replace_text(docs: DataFrame, text: Column) -> DataFrame:
    """Put `text` in place of the documents' text and keep `n_chars`, if there, in step."""
    out = docs.withColumn("text", text)
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out


def written(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once below `spark.checkpoint.dir` and read it back.

    Several later steps then share one computation, and a lost executor costs a
    read instead of a recomputation.  The files stay until the folder's own
    clean-up removes them.
    """
    spark = df.sparkSession
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder all executors share")
    path = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def first_by_hash(rows: DataFrame, n: int, among: int, *ties: str) -> list[Row]:
    """The `n` rows with the smallest hash of `doc_id`, a sample that does not depend on the layout.

    `among` is about how many rows there are.  Only the share of hashes that should hold
    twice `n` rows is sorted, or else every task would send `n` rows to the driver.
    """
    number = F.xxhash64("doc_id")
    share = 2 * n / max(among, 1)
    if share < 1:
        few = rows.where(number < int(share * 2**64) - 2**63).orderBy(number, *ties).limit(n).collect()
        if len(few) == n:
            return few
    return rows.orderBy(number, *ties).limit(n).collect()


def running_total(df: DataFrame, group: str, order: str, amount: str, out: str) -> DataFrame:
    """Add `out`: the sum of `amount` over the rows before this one in its group.

    Rows of a group are taken in the order of the 64-bit hash `order`.  A group
    may hold most of all rows, so it is cut into 4096 slices of the hash range:
    slice sums are aggregated first, and only a slice is ever sorted together.
    `group` must not be null.
    """
    sliced = df.withColumn("_slice", F.shiftright(order, 52))
    sums = sliced.groupBy(group, "_slice").agg(F.sum(amount).alias("_sum"))
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(group, "_slice", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_base"))
    inside = Window.partitionBy(group, "_slice").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (sliced.join(sums, [group, "_slice"])
            .withColumn(out, F.col("_base") + F.coalesce(F.sum(amount).over(inside), F.lit(0)))
            .drop("_slice", "_base"))


def byte_characters() -> str:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the others follow from 256 on.
    """
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255)]
    return "".join(chr(256 + hidden.index(b)) if b in hidden else chr(b) for b in range(256))
