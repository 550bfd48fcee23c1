"""Context managers for overriding Spark configuration and injecting job failures."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from skytally.operators.joins import BROADCAST_LIMIT_KEY
from skytally.sources import files

NO_BROADCASTS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_LIMIT_KEY: "-1",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override the session configuration and restore it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopped_before_publishing(after: int = 0) -> Iterator[None]:
    """Let `after` versions publish, then fail the job between writing the next version and its `_PUBLISHED` marker."""
    original_write_text = files.write_text
    allowed_publishes = iter(range(after))

    def write_or_fail(spark: SparkSession, path: str, text: str) -> None:
        if path.endswith("_PUBLISHED") and next(allowed_publishes, None) is None:
            raise InterruptedError("stopped by the test")
        original_write_text(spark, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(files, "write_text", write_or_fail)
        yield
