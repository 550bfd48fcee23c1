"""Tests for reading CSV files and restoring archived files. The malformed lines are synthetic."""

import gzip
import uuid

import pytest
from pyspark.sql import functions as F

from skytally.operators.lookups import get_latest_names
from skytally.sources.csv_files import read_csv, read_csv_by_header, read_lookup_csv
from skytally.sources.line_archive import archived_name, restore_files, restore_lookup
from tests.support.compare import assert_rows_equal, to_tuples
from tests.support.conditions import settings
from tests.support.tables import make_df, lookup


@pytest.fixture(params=["local", "mounted"])
def folder(request, spark, tmp_path):
    """Return `tmp_path` as a local path or as a ViewFS mount that only Spark can access."""
    if request.param == "local":
        return str(tmp_path)
    mount = f"m{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount}.link./data", tmp_path.as_uri()
    )
    return f"viewfs://{mount}/data"


def test_read_csv_reads_files_with_same_header_as_strings(spark, tmp_path):
    (tmp_path / "a.csv").write_text("YEAR,GATE\n2015, 07\n")
    (tmp_path / "b.csv").write_text('YEAR,GATE\n,"4, ""east"""\n')
    (tmp_path / "notes.txt").write_text("not a delivery")
    df = read_csv(spark, f"{tmp_path}/*.csv")
    assert df.dtypes == [("YEAR", "string"), ("GATE", "string")]
    assert_rows_equal(df, [("2015", " 07"), (None, '4, "east"')])


def test_read_csv_raises_on_mismatched_column_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text("YEAR,MONTH\n2015,1\n")
    (tmp_path / "b.csv").write_text("MONTH,YEAR\n1,2015\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path)).collect()


def test_columns_are_mapped_by_per_file_header(spark, tmp_path, folder):
    (tmp_path / "plain.csv").write_text(
        "YEAR,MONTH\n2015,1\n\nYEAR,MONTH\n2016\n2017,2,surplus\n"
    )
    (tmp_path / "é b+c%20.csv").write_bytes(
        b'\xef\xbb\xbf"MONTH",GATE,YEAR,YEAR\r\n"","4,5",2014,1999\r\n'
    )
    (tmp_path / "padded.csv").write_text("\n  \nMONTH\n3\n")
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"MONTH,YEAR\n12,2013\n"))
    (tmp_path / "header.csv").write_text("YEAR,MONTH")
    (tmp_path / "empty.csv").write_text("")
    assert_rows_equal(
        read_csv_by_header(spark, f"{folder}/*.csv*", ["year", "month"]),
        [
            ("plain.csv", "2015", "1"),
            ("plain.csv", "YEAR", "MONTH"),
            ("plain.csv", "2016", None),
            ("plain.csv", "2017", "2"),
            ("é b+c%20.csv", "2014", None),
            ("padded.csv", None, "3"),
            ("packed.csv.gz", "2013", "12"),
        ],
    )


def test_large_file_is_split_across_partitions(spark, tmp_path, folder):
    (tmp_path / "large.csv").write_text(
        "MONTH,YEAR\n" + "".join(f"{n},2015\n" for n in range(3000))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        df = read_csv_by_header(spark, folder, ["year", "month"])
        assert df.select(F.spark_partition_id()).distinct().count() > 4
        assert_rows_equal(df, [("large.csv", "2015", str(n)) for n in range(3000)])


@pytest.mark.parametrize("settings_are_fixed", [False, True])
def test_reads_all_files_with_fewer_tasks_than_files(
    spark, tmp_path, monkeypatch, settings_are_fixed
):
    if settings_are_fixed:
        monkeypatch.setattr("skytally.sources.csv_files._FILE_PER_TASK", {})
    for n in range(6):
        (tmp_path / f"{n}.csv").write_text(
            f"MONTH,YEAR\n{n},2015\n" if n % 2 else f"YEAR,MONTH\n2015,{n}\n"
        )
    with settings(spark, {"spark.sql.files.maxPartitionNum": "2"}):
        df = read_csv_by_header(spark, str(tmp_path), ["year", "month"])
        assert_rows_equal(df, [(f"{n}.csv", "2015", str(n)) for n in range(6)])


def test_file_added_after_header_scan_fails_job(spark, tmp_path):
    def write_late_file(path):
        (tmp_path / "late.csv").write_text("YEAR\n2016\n")
        return path

    (tmp_path / "early.csv").write_text("YEAR\n2015\n")
    df = read_csv_by_header(spark, str(tmp_path), ["year"], name_of=write_late_file)
    for action in (df.collect, df.count, df.filter("year = '2016'").collect):
        with pytest.raises(Exception, match="late.csv was not read"):
            action()


def test_compression_codecs_return_same_rows(spark, tmp_path):
    codecs = ("none", "gzip", "bzip2", "deflate", "snappy", "lz4")
    for codec in codecs:
        source_df = spark.sql(
            "SELECT '2015' AS YEAR, :codec AS AIRLINE", {"codec": codec}
        )
        source_df.write.csv(str(tmp_path / codec), header=True, compression=codec)
    df = read_csv_by_header(spark, str(tmp_path), ["airline", "year"])
    assert_rows_equal(df.drop("file_name"), [(codec, "2015") for codec in codecs])


def test_header_scan_reads_only_start_of_file(spark, tmp_path):
    compressed = gzip.compress(b"YEAR\n" + b"2015\n" * 20_000_000, compresslevel=1)
    (tmp_path / "cut short.csv.gz").write_bytes(compressed[:-100])
    df = read_csv_by_header(spark, str(tmp_path), ["year"])
    assert df.first().year == "2015"


@pytest.mark.parametrize(
    "content",
    [gzip.compress(b"YEAR\n2015\n", mtime=0), "YEAR\n2015\n".encode("utf-16-le")],
)
def test_non_utf8_header_fails_job(spark, tmp_path, content):
    (tmp_path / "misnamed.csv").write_bytes(content)
    with pytest.raises(Exception, match="misnamed.csv is not UTF-8 text"):
        read_csv_by_header(spark, str(tmp_path), ["year"])


def test_read_csv_preserves_quoted_newlines(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'YEAR,CANCELLATION_REASON\n2015,"fog\nand ice"\n2016,B\n'
    )
    assert_rows_equal(
        read_csv(spark, str(tmp_path)), [("2015", "fog\nand ice"), ("2016", "B")]
    )


def test_multi_file_lookup_requires_line_numbers(spark, tmp_path):
    for line_no, name in enumerate(("Old", "Newer")):
        (tmp_path / f"{line_no}.csv").write_text(f"IATA_CODE,AIRLINE\nAA,{name}\n")
        (tmp_path / f"{line_no}.txt").write_text(
            f"LINE_NO,IATA_CODE,AIRLINE\n{line_no},AA,{name}\n"
        )
    with pytest.raises(ValueError, match="LINE_NO"):
        read_lookup_csv(spark, f"{tmp_path}/*.csv", "airline")
    assert_rows_equal(
        get_latest_names(read_lookup_csv(spark, f"{tmp_path}/*.txt", "airline")),
        [("AA", "Newer")],
    )


def test_restore_splits_large_file_into_parts_with_headers(spark, tmp_path):
    texts = ["MONTH", *map(str, range(1000))]
    lines = [
        {"file_name": "long 100%.csv", "line_no": n * n, "line_text": text}
        for n, text in enumerate(texts)
    ]
    restore_files(
        make_df(spark, "flight_lines", reversed(lines)),
        str(tmp_path / "out"),
        max_lines_per_part=250,
    )

    parts = [path.read_text().splitlines() for path in tmp_path.glob("out/*/part-*")]
    assert len(parts) == 5
    assert all(part[0] == "MONTH" and len(part) < 300 for part in parts)
    restored_df = read_csv_by_header(
        spark, str(tmp_path / "out"), ["month"], archived_name
    )
    assert_rows_equal(restored_df, [("long 100%.csv", text) for text in texts[1:]])


def test_lookup_deduplication_keeps_last_line_per_code(spark, tmp_path):
    (tmp_path / "airports.csv").write_text(
        "IATA_CODE,AIRPORT,CITY\nXXA,Zinc,a\nXXB,Birch,b\nXXA,Ash,c\nXXB,,d\n"
    )
    airports_df = read_lookup_csv(spark, str(tmp_path / "airports.csv"), "airport")
    assert_rows_equal(get_latest_names(airports_df), [("XXA", "Ash"), ("XXB", None)])


def test_lookup_round_trips_through_csv(spark, tmp_path):
    entries = [
        ("AA", ' "Å", Ltd. '),
        (None, ""),
        ("", None),
        ("a\\", "#"),
        ("BB", "two\nlines\r\n"),
    ]
    airlines_df = make_df(spark, "airlines", lookup("airline", entries))
    restore_lookup(airlines_df, str(tmp_path / "airlines.csv"))
    assert_rows_equal(
        read_lookup_csv(spark, str(tmp_path / "airlines.csv"), "airline"),
        to_tuples(airlines_df),
    )
