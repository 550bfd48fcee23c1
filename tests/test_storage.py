"""Tests for published outputs, partitioned tables, the catalog and shared storage."""

from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.sources.catalog import (
    register_data_folder,
    read_catalog_table,
    replace_table,
)
from skytally.sources.outputs import publish, read_output
from skytally.sources.partitioned_table import PartitionedTable
from skytally.sources.shared import new_job_path, get_shared_root
from tests.support.compare import assert_rows_equal
from tests.support.conditions import stopped_before_publishing

SCHEMA = "year int, code string, flights int"
FAILING_PREDICATE = "raise_error('broken') IS NULL"


@pytest.fixture
def rows(spark):
    return lambda values: spark.sql(
        f"SELECT year, string(code), flights FROM VALUES {values} t(year, code, flights)"
    )


@pytest.fixture
def table(spark, tmp_path, rows):
    table = PartitionedTable(
        spark, str(tmp_path / "table"), SCHEMA, F.col("year").cast("string")
    )
    table.replace(rows("(2014, 'a', 1), (2015, 'a', 2), (2015, null, 3)"))
    return table


def test_publish_replaces_outputs_atomically(spark, tmp_path):
    output_dir = str(tmp_path)
    (tmp_path / "someone-elses.txt").write_text("stays")
    with pytest.raises(FileNotFoundError):
        read_output(spark, output_dir, "first")

    previous_outputs = publish(
        spark, output_dir, {"first": spark.range(1), "second": spark.range(1)}
    )
    with pytest.raises(Exception, match="broken"):
        publish(
            spark,
            output_dir,
            {
                "first": spark.range(2),
                "second": spark.range(2).filter(FAILING_PREDICATE),
            },
        )
    assert read_output(spark, output_dir, "first").count() == 1

    publish(spark, output_dir, {"first": spark.range(3), "second": spark.range(3)})
    assert [
        read_output(spark, output_dir, name).count() for name in previous_outputs
    ] == [3, 3]
    assert previous_outputs["first"].count() == 1
    assert (tmp_path / "someone-elses.txt").exists()


def test_upsert_matches_null_keys_and_leaves_other_partitions_unchanged(table, rows):
    partitions_before = table.manifest().partitions
    snapshot = table.read()
    table.upsert(rows("(2015, null, 30), (2016, 'b', 4)"), ["year", "code"])
    assert_rows_equal(
        table.read(), [(2014, "a", 1), (2015, "a", 2), (2015, None, 30), (2016, "b", 4)]
    )
    assert table.manifest().partitions["2014"] == partitions_before["2014"]
    assert snapshot.count() == 3


def test_upsert_can_empty_a_partition(table, rows):
    table.upsert(
        rows("(2014, 'a', 0), (2015, 'a', 5)"),
        ["year", "code"],
        keep=F.col("flights") > 0,
    )
    assert_rows_equal(table.read(), [(2015, "a", 5), (2015, None, 3)])


def test_named_merge_is_idempotent_after_interruption(table, rows):
    changes_df = rows("(2014, 'b', 9)")
    with stopped_before_publishing():
        table.merge(changes_df, DataFrame.unionByName, name="load")
    assert table.read().count() == 3
    for _ in range(2):
        table.merge(changes_df, DataFrame.unionByName, name="load")
    assert table.read().count() == 4


def test_merge_fails_on_concurrent_write_without_overwriting_it(table, rows):
    def merge_with_concurrent_write(existing_df, changes_df):
        table.upsert(rows("(2014, 'a', 10)"), ["year", "code"])
        return existing_df.unionByName(changes_df)

    with pytest.raises(RuntimeError, match="another job"):
        table.merge(rows("(2016, 'b', 4)"), merge_with_concurrent_write)
    assert_rows_equal(table.read(), [(2014, "a", 10), (2015, "a", 2), (2015, None, 3)])


def test_merge_cannot_overwrite_unread_partition(table, rows):
    with pytest.raises(ValueError, match="2014"):
        table.merge(
            rows("(2016, 'b', 4)"),
            lambda _, changes_df: changes_df.withColumn("year", F.lit(2014)),
        )
    assert table.read().count() == 3


def test_failed_replace_preserves_catalog_table(spark, empty_dir):
    namespace = register_data_folder(spark, empty_dir)
    replace_table(spark.range(2), namespace, "REPORT")
    with pytest.raises(Exception, match="broken"):
        replace_table(spark.range(5).filter(FAILING_PREDICATE), namespace, "REPORT")
    assert read_catalog_table(spark, namespace, "REPORT").count() == 2

    replace_table(
        spark.range(1).select(F.lit("x").alias("MixedCase")), namespace, "REPORT"
    )
    assert read_catalog_table(spark, namespace, "REPORT").toArrow().to_pydict() == {
        "MixedCase": ["x"]
    }


def test_catalog_table_stays_readable_during_replace(spark, empty_dir, monkeypatch):
    namespace = register_data_folder(spark, empty_dir)
    original_sql = spark.sql
    counts = []
    replace_table(spark.range(2), namespace, "REPORT")

    def run_sql_and_record_count(*args, **kwargs):
        result = original_sql(*args, **kwargs)
        counts.append(read_catalog_table(spark, namespace, "REPORT").count())
        return result

    monkeypatch.setattr(spark, "sql", run_sql_and_record_count)
    replace_table(spark.range(5), namespace, "REPORT")
    assert counts == [2, 5]


def test_replace_rejects_managed_table_and_preserves_its_data(spark, empty_dir):
    namespace = register_data_folder(spark, empty_dir)
    spark.range(3).write.saveAsTable(f"{namespace}.REPORT")
    with pytest.raises(ValueError, match="not an external table"):
        replace_table(spark.range(1).toDF("other"), namespace, "REPORT")
    assert read_catalog_table(spark, namespace, "REPORT").count() == 3


def test_unused_folders_lists_superseded_partitions(table, rows):
    assert table.unused_folders() == []
    table.upsert(rows("(2015, 'a', 5)"), ["year", "code"])
    assert table.unused_folders() == [
        f"{table.folder}/version-000000001/data/period=2015"
    ]


def test_job_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_job_path(spark, "job")
    second = new_job_path(spark, "job")
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(cluster_session)
