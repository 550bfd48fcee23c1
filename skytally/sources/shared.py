"""The folder that all executors share, as named by `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from skytally.sources.files import resolve_hadoop_path
from skytally.sources.outputs import write_and_read_back


def get_shared_root(spark: SparkSession) -> str:
    """Return the cluster's shared directory. Only local sessions may fall back to a temporary directory."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="skytally-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_job_path(spark: SparkSession, job_name: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_root(spark)}/skytally/{job_name}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory under the shared directory and delete it on exit."""
    scratch_dir = new_job_path(spark, "scratch")
    fs, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield scratch_dir
    finally:
        fs.delete(hadoop_path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, so that it survives executor loss."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def keep_as_table(df: DataFrame) -> DataFrame:
    """Materialize as Parquet: more setup cost than `checkpoint`, but much faster for large, frequently read data."""
    return write_and_read_back(df, new_job_path(df.sparkSession, "step"))
