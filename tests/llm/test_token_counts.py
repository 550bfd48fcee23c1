"""Tests for tokenizing whole documents and attributing the tokens to sections."""

import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from skytally.llm.token_counts import (
    ALLOCATION_RULES,
    count_tokens,
    concat_fields,
    sentence_sections,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, by_id, documents, prose

SCHEMA = (
    "doc_id long, text string, given array<struct<name: string, start: int, end: int>>"
)


def count_section_tokens(
    encoder, text: str, bounds: list[tuple[int, int]], rule: str
) -> tuple[list[int], int]:
    """Count the tokens per section and the tokens that span multiple sections, character by character."""
    byte_to_char = [index for index, char in enumerate(text) for _ in char.encode()]
    token_lengths = map(len, encoder.decode_tokens_bytes(encoder.encode_ordinary(text)))
    counts, n_crossing = [0] * len(bounds), 0
    for start, end in pairwise(accumulate(token_lengths, initial=0)):
        overlaps = [
            len(set(byte_to_char[start:end]) & set(range(*span))) for span in bounds
        ]
        if overlapping := [index for index, overlap in enumerate(overlaps) if overlap]:
            counts[
                {
                    "first": overlapping[0],
                    "last": overlapping[-1],
                    "most": overlaps.index(max(overlaps)),
                }[rule]
            ] += 1
            n_crossing += len(overlapping) > 1
    return counts, n_crossing


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_attribution_matches_brute_force(spark, vocabulary, encoder, rule):
    rng = random.Random(6)
    cases = []
    for text in (
        *filter(None, EDGE_CASE_TEXTS),
        "international understanding " * 5,
        *map(prose, range(10)),
    ):
        offsets = sorted(rng.choices(range(len(text) + 1), k=40))
        cases.append((text, [span for span in pairwise(offsets) if rng.random() < 0.8]))
    rows = [
        (doc_id, text, [("s", *span) for span in bounds[::-1]])
        for doc_id, (text, bounds) in enumerate(cases)
    ]
    result = by_id(
        count_tokens(
            spark.createDataFrame(rows, SCHEMA), vocabulary, F.col("given"), rule
        )
    )
    for (text, bounds), row in zip(cases, result, strict=True):
        counts = [section["n_tokens"] for section in row["sections"]]
        assert (counts, row["n_crossing"]) == count_section_tokens(
            encoder, text, bounds, rule
        )
        assert (
            row["n_tokens"]
            == len(encoder.encode_ordinary(text))
            == sum(counts) + row["n_outside"]
        )


def test_malformed_sections_are_normalized(spark, vocabulary):
    sections = [
        ("late", 3, 99),
        None,
        ("open", None, 2),
        (None, -5, 5),
        ("backwards", 9, 1),
    ]
    rows = [(0, "a b c d", sections), (1, "a b", None), (2, None, sections)]
    first, second, third = by_id(
        count_tokens(spark.createDataFrame(rows, SCHEMA), vocabulary, F.col("given"))
    )
    normalized = [tuple(section.values()) for section in first["sections"]]
    assert normalized == [(None, 0, 5, 3), ("late", 5, 7, 1), ("backwards", 7, 7, 0)]
    assert (second["sections"], second["n_outside"], third["n_tokens"]) == ([], 2, 0)


def test_sentence_sections_cover_text_without_gaps_or_overlaps(spark, vocabulary):
    texts = ["One. Two!?\n\nthree", *EDGE_CASE_TEXTS, prose(1, 30_000)]
    rows = by_id(
        count_tokens(
            documents(spark, texts), vocabulary, sentence_sections(F.col("text"))
        )
    )
    assert [(section["name"], section["end"]) for section in rows[0]["sections"]] == [
        ("lead", 5),
        ("body", 12),
        ("closing", 17),
    ]
    for text, row in zip(texts, rows, strict=True):
        assert "".join(
            text[section["start"] : section["end"]] for section in row["sections"]
        ) == (text or "")
        assert row["n_outside"] == 0


def test_field_tokens_are_counted_within_concatenated_text(spark, vocabulary):
    text_col, sections_col = concat_fields(
        {"title": F.lit("a"), "none": F.lit(None), "body": F.col("text")}, " "
    )
    docs = documents(spark, ["the cat"]).withColumns(
        {"text": text_col, "fields": sections_col}
    )
    (row,) = by_id(count_tokens(docs, vocabulary, F.col("fields")))
    assert {section["name"]: section["n_tokens"] for section in row["sections"]} == {
        "title": 1,
        "none": 0,
        "body": 2,
    }
    assert (row["n_tokens"], row["n_outside"]) == (4, 1)
