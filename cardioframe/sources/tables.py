"""Reading and writing the screening tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardioframe.schema import SCREENING_SCHEMA, TABLE_SCHEMAS
from cardioframe.session import job_folder


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads one Parquet table, projecting it onto its declared schema.

    Columns are selected and cast by name, so a file written with another
    column order or a wider type still yields the declared layout, and the
    projection lets the scan read only the columns a query uses.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_screenings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "screenings")


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Reads comma-separated screening records with a header.

    Columns are found by their names in the header, in any order, and cast to the
    declared schema, by default that of raw screenings; further columns are ignored and a
    missing one is an error. An empty cell is NULL. Pass ``schema="infer"`` to let Spark
    infer types with an extra pass over the data.
    """
    reader = spark.read.option("header", True)
    if schema == "infer":
        return reader.option("inferSchema", True).csv(path)
    texts, fields = reader.csv(path), (schema or SCREENING_SCHEMA).fields
    if missing := [f.name for f in fields if f.name not in texts.columns]:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    return texts.select([F.col(f.name).try_cast(f.dataType).alias(f.name) for f in fields])


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Writes a table, replacing any earlier copy at the path."""
    df.write.mode("overwrite").parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes a table once to a new folder beside the checkpoints and returns that copy.

    Like a checkpoint it cuts the lineage and outlives an executor. It is kept by column, so
    each later pass reads only what it uses, several times faster than rows.
    """
    path = job_folder(df.sparkSession, name)
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
