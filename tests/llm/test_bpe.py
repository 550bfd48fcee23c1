"""Tests that chunked BPE matches unchunked encoding and decodes back to the original bytes."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skytally.llm import bpe
from skytally.llm.vocabulary import Vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, by_id, documents, prose


@settings(deadline=None, max_examples=300)
@given(text=st.text() | st.text(" \n'srel1é!\u0558\U00011de0"))
def test_pretokenization_and_merges_match_tiktoken(vocabulary, encoder, text):
    assert vocabulary.encode(
        vocabulary.pieces(text)
    ).tolist() == encoder.encode_ordinary(text)


def test_long_piece_encoding_matches_tiktoken(vocabulary, encoder):
    for piece in (
        "a" * 1001,
        " " * 999,
        "漢字" * 300,
        "".join(filter(str.isalpha, prose(1, 400))),
    ):
        assert vocabulary.encode([piece]).tolist() == encoder.encode_ordinary(piece)


@pytest.mark.parametrize(("chunk_chars", "overlap_chars"), [(7, 7), (50, 40)])
def test_token_ids_and_round_trip_are_independent_of_chunk_size(
    spark, vocabulary, encoder, chunk_chars, overlap_chars
):
    shifted_texts = [
        "." * shift + "a'll b're ''s  \n 1 😀 x'" * 9 for shift in range(8)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *shifted_texts,
        *(prose(seed, 10 * seed) for seed in range(12)),
    ]
    rows = by_id(
        bpe.decode(
            bpe.encode(documents(spark, texts), vocabulary, chunk_chars, overlap_chars),
            vocabulary,
        )
    )
    assert [row["token_ids"] for row in rows] == [
        encoder.encode_ordinary(text or "") for text in texts
    ]
    assert [row["decoded"] for row in rows] == [(text or "").encode() for text in texts]


def test_chunk_boundaries_align_unless_a_piece_spans_the_overlap(spark, vocabulary):
    chunks_df = bpe._split_into_chunks(
        documents(spark, [prose(1, 300), f"{prose(2)} {'a' * 300} {prose(3)}"]), 100, 50
    )
    aligned_chunks = bpe._align_chunk_boundaries(
        chunks_df, vocabulary, 100, 50
    ).collect()
    assert {chunk.id for chunk in aligned_chunks} == {0}
    assert sum(chunk.stop - chunk.start for chunk in aligned_chunks) == len(
        prose(1, 300)
    )


def test_decode_preserves_partial_utf8_and_returns_null_for_invalid_ids(
    spark, vocabulary
):
    lead_byte_id = vocabulary.ranks[b"\xc3"]
    token_id_lists = [
        [lead_byte_id],
        [],
        None,
        [lead_byte_id, None],
        [-1],
        [len(vocabulary.ranks)],
    ]
    rows = by_id(
        bpe.decode(
            spark.createDataFrame(
                enumerate(token_id_lists), "doc_id long, token_ids array<int>"
            ),
            vocabulary,
        )
    )
    assert [row["decoded"] for row in rows] == [b"\xc3", b"", None, None, None, None]


def test_encode_replaces_invalid_utf8(spark, vocabulary, encoder):
    # The invalid byte sequence is synthetic test data.
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert bpe.encode(
        invalid_utf8_df, vocabulary
    ).first().token_ids == encoder.encode_ordinary("a\ufffdb")


def test_vocabulary_requires_all_256_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})
