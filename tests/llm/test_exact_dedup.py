"""Tests for exact deduplication: composable fingerprints and hash collision handling."""

import random

import pytest

from skytally.llm.exact_dedup import (
    HASH_FIELDS,
    drop_exact_duplicates,
    find_exact_duplicates,
    compute_fingerprints,
)
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, by_id, documents, prose, table
from tests.support.compare import assert_rows_equal

TIED_ROWS = [
    (1, "Same", "a"),
    (2, "same", "b"),
    (2, "SAME", "c"),
    (2, "SAME", "c"),
    (None, "same", "d"),
    (None, "alone", "e"),
    (None, "alone", "e"),
    (3, None, None),
    (4, "", None),
    (5, "é", "f"),
    (5, "É", "f"),
]


@pytest.mark.parametrize("chunk_bytes", [3, 65_536])
def test_fingerprint_matches_polynomial_hash_of_full_text(spark, chunk_bytes):
    texts = [*EDGE_CASE_TEXTS, prose(1).upper()]
    expected = []
    for data in (brute_force.lower(text).encode() for text in texts):
        high, low = (
            sum(byte * pow(base, i, prime) for i, byte in enumerate(data)) % prime
            for prime, base in HASH_FIELDS
        )
        expected.append((len(data), (high << 31) + low))
    rows = by_id(compute_fingerprints(documents(spark, texts), chunk_bytes))
    assert [(row["size"], row["fingerprint"]) for row in rows] == expected


def test_resolves_fingerprint_collisions(spark, no_broadcasts):
    rng = random.Random(2)
    texts = ["".join(rng.choices("aAbé", k=rng.choice([4, 5]))) for _ in range(300)]
    rows = by_id(
        find_exact_duplicates(
            documents(spark, texts), chunk_bytes=3, fields=((2, 1), (3, 1))
        )
    )
    for text, row in zip(texts, rows, strict=True):
        group_ids = [
            doc_id
            for doc_id, other in enumerate(texts)
            if other.lower() == text.lower()
        ]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (
            group_ids[-1],
            len(group_ids),
            row["doc_id"] == group_ids[-1],
        )


def test_handles_tied_and_null_ids(spark):
    assert_rows_equal(
        find_exact_duplicates(table(spark, TIED_ROWS)).select(
            "doc_id", "keep_id", "group_size", "kept"
        ),
        [
            (1, 2, 5, False),
            *[(2, 2, 5, True)] * 3,
            (None, 2, 5, False),
            *[(None, None, 2, True)] * 2,
            (3, 4, 2, False),
            (4, 4, 2, True),
            *[(5, 5, 1, True)] * 2,
        ],
    )


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    deduplicated_rows = [
        tuple(row.values())
        for row in by_id(drop_exact_duplicates(table(spark, TIED_ROWS)))
    ]
    assert [row[0] for row in deduplicated_rows] == [2, 4, 5, 5, None]
    assert set(deduplicated_rows) <= set(TIED_ROWS)


def test_distinguishes_texts_with_same_id_and_crc32(spark):
    # The two words have the same length and the same CRC-32.
    rows = [(1, "plumless", "web"), (1, "buckeroo", "web"), (2, "plumless", "web")]
    result_df = find_exact_duplicates(table(spark, rows)).select(
        "doc_id", "text", "keep_id", "group_size"
    )
    assert_rows_equal(
        result_df, [(1, "plumless", 2, 2), (1, "buckeroo", 1, 1), (2, "plumless", 2, 2)]
    )
