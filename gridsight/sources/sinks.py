"""Writers: partitioned feature tables, snapshots, append-only logs and exports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def write_partitioned(df: DataFrame, path: str, partition_col: str = "date") -> None:
    """Write a feature table partitioned by `partition_col`.

    Only the partitions present in `df` are replaced (dynamic partition
    overwrite), so a refresh of three dates leaves the other dates untouched.
    Rows are clustered by the partition column, and adaptive execution splits a
    large date into tasks of `spark.sql.adaptive.advisoryPartitionSizeInBytes`.
    """
    out = df.hint("rebalance", partition_col)
    (out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path))


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once as a table under the session's checkpoint folder and read it back.

    Several actions can then share one computation (the model jobs fit, pick
    cut-offs and score from the same features), and the lineage is cut: a lost
    executor re-reads the table instead of recomputing everything before it.
    The folder is `spark.checkpoint.dir`, which must name shared storage.
    """
    from gridsight.session import checkpoint_dir
    spark = df.sparkSession
    base = checkpoint_dir(spark)
    path = f"{base}/tables/{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def append_new(df: DataFrame, path: str, keys: list[str]) -> None:
    """Append the rows whose `keys` the table at `path` does not hold yet.

    A job that logs what it did can then be run again without logging it twice.
    """
    stored = read_or_none(df.sparkSession, path)
    if stored is not None:
        old = stored.select(*[F.col(k).alias(f"_old_{k}") for k in keys]).distinct()
        same = [df[k].eqNullSafe(old[f"_old_{k}"]) for k in keys]
        df = df.join(old, same, "left_anti")
    append_table(df, path)


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at `path`, or None if there is none yet; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to an append-only table (audit log, feedback, outbox)."""
    df.write.mode("append").parquet(path)


def write_snapshot(df: DataFrame, base_path: str, version: str | None = None) -> str:
    """Write `df` as a new immutable snapshot under `base_path` and return its path.

    Mutable tables (the roster) are never rewritten in place: each edit
    publishes a new snapshot folder, so readers of the old one are unaffected.
    """
    version = version or uuid.uuid4().hex
    path = f"{base_path.rstrip('/')}/snapshot={version}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_csv_file(df: DataFrame, path: str, order_by: list | None = None) -> None:
    """One headered UTF-8 CSV file, in rank order.

    The rows are range-sorted by Spark and written through one final task; this
    is meant for reports whose size is bounded (ranked lists), not fact tables.
    """
    out = df.orderBy(*order_by) if order_by else df
    (out.coalesce(1).write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quoteAll", False)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path))


def write_json_records(df: DataFrame, path: str) -> None:
    """Newline-delimited JSON records; NULL values are written as null."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def with_date(df: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    return df.withColumn("date", F.to_date(F.col(ts_col)))
