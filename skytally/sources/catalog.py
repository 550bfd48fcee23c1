"""Tables in the session's catalog, addressed as `namespace.table`."""

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.sources import files
from skytally.sources.shared import new_job_path
from skytally.sources.tables import read_table, table_path


def read_catalog_table(spark: SparkSession, namespace: str, name: str) -> DataFrame:
    """Read a table by its qualified name."""
    return spark.table(f"{namespace}.{name}")


def count_table_rows(spark: SparkSession, namespace: str, *names: str) -> DataFrame:
    """Return the `table_name` and `row_count` of each given table in a namespace."""

    def count_rows(name: str) -> DataFrame:
        df = read_catalog_table(spark, namespace, name)
        return df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))

    return reduce(DataFrame.union, map(count_rows, names))


def replace_table(df: DataFrame, namespace: str, name: str) -> None:
    """Save a DataFrame as a table, replacing any existing table of that name.

    The data is written to a new directory, and the table location is then swapped atomically. Readers
    see either the old or the new data, even if the job fails. The table is dropped and recreated only
    if its schema or storage layout has changed; this raises for a managed table, because dropping it
    would delete its files.
    """
    spark = df.sparkSession
    table = f"{namespace}.{name}"
    location = f"{spark.catalog.getDatabase(namespace).locationUri}/{name.lower()}-{uuid.uuid4().hex}"
    df.write.parquet(location)
    if spark.catalog.tableExists(table):
        metadata = json.loads(
            spark.sql(
                "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", {"name": table}
            ).first()[0]
        )
        is_plain_parquet = metadata.get(
            "provider"
        ) == "parquet" and not metadata.keys() & {"partition_columns", "bucket_columns"}
        if is_plain_parquet and spark.table(table).dtypes == df.dtypes:
            spark.sql(
                "ALTER TABLE IDENTIFIER({table}) SET LOCATION {location}",
                table=table,
                location=location,
            )
            return
        if metadata["type"] != "EXTERNAL":
            raise ValueError(
                f"{table} has another layout and is not an external table; drop or rename it first"
            )
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": table})
    spark.catalog.createTable(table, location, "parquet", df.schema)


def register_data_folder(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Register tables from a data directory as external tables in a new namespace, and return its name.

    No data is copied. Tables saved to the namespace later are written to the shared directory.
    """
    namespace = f"skytally_{uuid.uuid4().hex}"
    location = files.qualify_path(spark, new_job_path(spark, "catalog"))
    spark.sql(f"CREATE NAMESPACE {namespace} LOCATION {{location}}", location=location)
    for name in names:
        path = files.qualify_path(spark, table_path(data_dir, name))
        schema = read_table(spark, data_dir, name).schema
        spark.catalog.createTable(f"{namespace}.{name}", path, "parquet", schema)
    return namespace
