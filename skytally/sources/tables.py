"""Readers for the Parquet input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skytally.schemas import TABLE_TYPES, to_ddl


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory. It may be a single file or a directory of files."""
    return f"{data_dir}/{name}.parquet"


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet with the declared schema of table `name`, avoiding a schema inference job."""
    return spark.read.schema(to_ddl(TABLE_TYPES[name])).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory."""
    return read_with_schema(spark, table_path(data_dir, name), name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]
