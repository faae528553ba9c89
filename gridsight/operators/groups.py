"""Partitioning for the grouped Pandas functions (the per-transformer learners).

Adaptive execution sizes shuffle partitions by bytes and merges small ones.
Model groups are small in bytes but heavy in CPU, so merged partitions would
fit many transformers one after another in a single task.  Rows are therefore
shuffled into a fixed number of partitions by the group key and a bucket of it (an
explicit count is never merged), and grouped by (bucket, key): every group is
still one key, the grouped function's requirement is met by that shuffle, and
because the bucket is its own column the shuffle is kept even when the input
is already partitioned by the key (Spark would drop a repartition by the key
itself as redundant, leaving the merged partitions in place).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from gridsight.sources.sinks import materialize

BUCKET = "_group_bucket"


def model_partitions(df: DataFrame) -> int:
    """`gridsight.model.partitions` if set, else the shuffle partition count."""
    spark = df.sparkSession
    explicit = spark.conf.get("gridsight.model.partitions", None)
    if explicit:
        return int(explicit)
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread_groups(df: DataFrame, *keys: str, add: dict[str, Column] | None = None) -> GroupedData:
    """`df` grouped by `keys`, with the groups spread over `model_partitions` tasks.

    The grouped frames carry one extra column, `_group_bucket`, and those of `add`, which
    are computed after the shuffle, so that it does not carry them.  The rows are dealt by all
    grouping columns: Spark would move both sides of a cogroup again if one were missing.
    """
    n = model_partitions(df)
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(n))
    return df.withColumn(BUCKET, bucket).repartition(n, BUCKET, *keys).withColumns(add or {}).groupBy(BUCKET, *keys)


def in_ranges(df: DataFrame, *order: Column) -> DataFrame:
    """`df` with `_range`: consecutive numbers of ranges of the order, dealt by Spark's range partitioning.

    Rows that are equal in `order` share a range.  Running totals over a large table take a
    window within each range and add the totals of the ranges before it, of which there are
    as many as tasks.  The rows are written once, as the bounds are drawn anew by every job.
    """
    return materialize(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
