"""Tests for sharing one SparkSession between jobs."""

import pytest

from skytally.session import run_concurrently, default_settings


def test_default_settings_do_not_override_session_conf_and_are_reverted(spark):
    configured_key = "spark.sql.session.timeZone"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    original_value = spark.conf.get(configured_key)
    with default_settings(spark, {configured_key: "Asia/Tokyo", unset_key: "7"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            original_value,
            "7",
        )
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        original_value,
        None,
    )


def test_concurrent_jobs_preserve_result_order_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "operations")
    try:
        results = run_concurrently(
            spark,
            lambda n: (spark.range(n).count(), sc.getLocalProperty("team")),
            [3, 1],
        )
    finally:
        sc.setLocalProperty("team", None)
    assert results == [(3, "operations"), (1, "operations")]


def test_failed_job_raises_only_after_other_jobs_finish(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            lambda divisor: finished.append(spark.range(10 // divisor).count()),
            [0, 5, 2],
        )
    assert sorted(finished) == [2, 5]
