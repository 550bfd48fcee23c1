"""Atomic, versioned publishing of a job's outputs.

Each run writes plain Parquet to a new version directory under the output directory and then marks it
as published. Readers use the highest published version. Incomplete runs are never visible, a rerun
replaces all outputs atomically, and earlier versions are never deleted: cleanup is left to the
storage retention policy. Only one job at a time may write to an output directory.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from skytally.session import run_concurrently
from skytally.sources import files

log = logging.getLogger(__name__)

_VERSION_PREFIX = "version-"
_PUBLISHED_MARKER = "_PUBLISHED"


@contextmanager
def new_version(spark: SparkSession, output: str) -> Iterator[str]:
    """Yield a new version directory, and publish it if the block exits without an error."""
    existing_versions = files.list_child_names(spark, output, _VERSION_PREFIX)
    next_version = (
        int(existing_versions[-1].removeprefix(_VERSION_PREFIX)) + 1
        if existing_versions
        else 1
    )
    version_dir = f"{output}/{_VERSION_PREFIX}{next_version:09d}"
    yield version_dir
    files.write_text(spark, f"{version_dir}/{_PUBLISHED_MARKER}", "")
    log.info("published %s", version_dir)


def find_latest_version(spark: SparkSession, output: str) -> str | None:
    """Return the directory of the latest published version, or None if there is none."""
    version_dirs = (
        f"{output}/{name}"
        for name in reversed(files.list_child_names(spark, output, _VERSION_PREFIX))
    )
    return next(
        (
            path
            for path in version_dirs
            if files.exists(spark, f"{path}/{_PUBLISHED_MARKER}")
        ),
        None,
    )


def require_latest_version(spark: SparkSession, output: str) -> str:
    """Return the directory of the latest published version, or raise FileNotFoundError if there is none."""
    version_dir = find_latest_version(spark, output)
    if version_dir is None:
        raise FileNotFoundError(f"nothing has been published in {output}")
    return version_dir


def write_and_read_back(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to a new Parquet directory and read it back with the same schema."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_and_read_back_all(
    spark: SparkSession,
    base_dir: str,
    tables: Mapping[str, DataFrame],
    partition_by: Mapping[str, Sequence[str]] | None = None,
) -> dict[str, DataFrame]:
    """Run `write_and_read_back` concurrently, one subdirectory per table. `partition_by` is keyed by table name."""

    def write_table(name: str) -> DataFrame:
        return write_and_read_back(
            tables[name], f"{base_dir}/{name}", (partition_by or {}).get(name, ())
        )

    return dict(zip(tables, run_concurrently(spark, write_table, tables), strict=True))


def publish(
    spark: SparkSession,
    output: str,
    tables: Mapping[str, DataFrame],
    partition_by: Mapping[str, Sequence[str]] | None = None,
) -> dict[str, DataFrame]:
    """Atomically publish tables as the next version of `output` and read them back."""
    with new_version(spark, output) as version_dir:
        return write_and_read_back_all(spark, version_dir, tables, partition_by)


def read_output(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read a table from the latest published version."""
    return spark.read.parquet(f"{require_latest_version(spark, output)}/{name}")
