"""Tests for the corpus queries and pipeline on the sample tables."""

import shutil
from collections import Counter
from hashlib import sha256
from zlib import crc32

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from skytally.llm import queries, sql
from skytally.sources.outputs import read_output
from tests.llm import brute_force
from tests.llm.corpus import by_id


def read(data_dir: str, table_name: str) -> list[dict]:
    return (
        pq.read_table(f"{data_dir}/{table_name}.parquet").sort_by("doc_id").to_pylist()
    )


def digest(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


@pytest.fixture(scope="module")
def texts(small_dir) -> list[str]:
    return [row["text"] for row in read(small_dir, "documents")]


def test_bpe_round_trip_and_token_counts(spark, small_dir, texts, encoder):
    encoded_rows = by_id(queries.bpe_round_trip(spark, small_dir))
    count_rows = by_id(queries.section_token_counts(spark, small_dir))
    for text, row, counts in zip(texts, encoded_rows, count_rows, strict=True):
        ids = encoder.encode_ordinary(text)
        assert (row["ids_sha256"], row["decoded_sha256"]) == (
            digest(",".join(map(str, ids))),
            digest(text),
        )
        assert row["n_tokens"] == counts["n_tokens"] == len(ids)
        assert counts["lead_tokens"] + counts["body_tokens"] + counts[
            "closing_tokens"
        ] == len(ids)


def test_repeated_strings(spark, small_dir, texts):
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(deduped),
            len(spans),
            digest(deduped),
        )
        for text, (spans, deduped) in zip(
            texts, brute_force.remove_repeated_spans(texts, 200), strict=True
        )
    ]
    assert [
        tuple(row.values())[1:]
        for row in by_id(queries.repeated_strings(spark, small_dir))
    ] == expected


def test_exact_copies(spark, small_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{small_dir}/documents.parquet'"
        )
        expected = (
            pa.table(connection.sql(sql.EXACT_COPIES)).sort_by("doc_id").to_pylist()
        )
    assert by_id(queries.exact_copies(spark, small_dir)) == expected


def test_near_copies(spark, small_dir, texts):
    rows = by_id(queries.near_copies(spark, small_dir))
    expected = [
        (n_shingles, rows[root]["doc_id"])
        for n_shingles, root in brute_force.find_connected_components(texts)
    ]
    assert [(row["n_shingles"], row["component_id"]) for row in rows] == expected


def test_license_notices(spark, small_dir, texts):
    for text, row in zip(
        texts, by_id(queries.license_notices(spark, small_dir)), strict=True
    ):
        n_words, matches = brute_force.license_places(text)
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        start_range = min(starts, default=None), max(starts, default=None)
        assert tuple(row.values())[1:6] == (
            n_words,
            len(matches),
            *start_range,
            ",".join(labels),
        )
        assert set(labels) <= set(row["labels"].split(",")) and (
            0 < row["score"] <= 1
        ) == bool(row["labels"])


def test_source_mix(spark, small_dir):
    rows = by_id(queries.source_mix(spark, small_dir))
    targets = brute_force.allocate_budget(
        [row["source"] for row in rows], [row["size"] for row in rows], (3, 1, 2), 1.5
    )
    for source, target in targets.items():
        source_rows = [row for row in rows if row["source"] == source]
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )
        assert all(
            row["taken"] in (0, row["size"], 2 * row["size"]) for row in source_rows
        )


def test_quality_rules_agree_with_labels(spark, medium_dir):
    labels = {row["doc_id"]: row["quality"] for row in read(medium_dir, "labels")}
    rows = by_id(queries.quality_rule_verdicts(spark, medium_dir))
    expected = [
        brute_force.statistics(row["text"]) for row in read(medium_dir, "documents")
    ]
    assert [tuple(row.values())[1:6] for row in rows] == expected
    eval_rows = [
        row for row in rows if row["doc_id"] in labels and not row["base_failed"]
    ]
    assert sum(row["kept"] == labels[row["doc_id"]] for row in eval_rows) >= 0.98 * len(
        eval_rows
    )


def test_quality_scores_predict_held_out_labels_without_leakage(
    spark, medium_dir, tmp_path
):
    rows = by_id(queries.quality_scores(spark, medium_dir))
    assert all(
        row["held_out"] == (crc32(str(row["doc_id"]).encode()) % 3 == 1) for row in rows
    )
    held_out = {row["doc_id"]: row["predicted"] for row in rows if row["held_out"]}
    labels = read(medium_dir, "labels")
    for quality in (0, 1):
        predictions = [
            held_out[row["doc_id"]]
            for row in labels
            if row["doc_id"] in held_out and row["quality"] == quality
        ]
        assert predictions.count(quality) >= 0.9 * len(predictions) > 0

    flipped_labels = [
        row | {"quality": 1 - row["quality"]} if row["doc_id"] in held_out else row
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    shutil.copyfile(f"{medium_dir}/documents.parquet", tmp_path / "documents.parquet")
    assert by_id(queries.quality_scores(spark, str(tmp_path))) == rows


def test_pipeline_applies_every_stage(spark, small_dir, encoder, tmp_path):
    accepted_ids = {
        row["doc_id"]
        for row in by_id(queries.quality_scores(spark, small_dir))
        if row["predicted"]
    }
    accepted = [
        row for row in read(small_dir, "documents") if row["doc_id"] in accepted_ids
    ]
    distinct = sorted(
        {brute_force.lower(row["text"]): row for row in accepted}.values(),
        key=lambda row: row["doc_id"],
    )
    roots = {
        root
        for _, root in brute_force.find_connected_components(
            [row["text"] for row in distinct]
        )
    }
    deduped = {distinct[root]["doc_id"]: distinct[root] for root in roots}
    sizes = {
        doc_id: len(brute_force.words(row["text"])) for doc_id, row in deduped.items()
    }

    result = by_id(corpus_pipeline.run(spark, small_dir))
    corpus_pipeline.main(["--data", small_dir, "--output", str(tmp_path)])
    assert by_id(read_output(spark, str(tmp_path), "tokens")) == result
    assert all(
        row["token_ids"] == encoder.encode_ordinary(deduped[row["doc_id"]]["text"])
        for row in result
    )
    assert max(Counter(row["doc_id"] for row in result).values()) == 2
    targets = brute_force.allocate_budget(
        [row["source"] for row in deduped.values()],
        list(sizes.values()),
        (3, 1, 2),
        1.5,
    )
    for source, target in targets.items():
        max_size = max(
            size
            for doc_id, size in sizes.items()
            if deduped[doc_id]["source"] == source
        )
        assert (
            abs(
                sum(sizes[row["doc_id"]] for row in result if row["source"] == source)
                - target
            )
            <= max_size / 2
        )
