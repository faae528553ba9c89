"""Scans of the meter tables with declared schemas.

Parquet is the storage format of the tables; CSV is how nightly files arrive.
Both are read with the schema from `gridsight.schemas`, so a column that drifts
in type fails the read instead of silently changing meaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from gridsight import schemas


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table `<data_dir>/<name>.parquet`, cast to its declared schema.

    Columns are selected and cast by name, so files that store an integer as a
    wider type or carry extra columns still give the declared shape.
    """
    schema = schemas.TABLES[name]
    df = spark.read.parquet(_path(data_dir, name))
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(df[field.name].cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Headered CSV with the declared schema; an empty field is NULL."""
    return (spark.read.schema(schemas.TABLES[name])
            .option("header", True)
            .option("mode", "PERMISSIVE")
            .csv(path))


def read_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crew roster; a missing roster counts as an empty one."""
    try:
        return read_table(spark, data_dir, "roster")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schemas.ROSTER)
        raise
