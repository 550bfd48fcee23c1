"""Token counts for the fields or sections of documents.

Encoding each section separately would miscount, because tokens can span section boundaries. Instead,
each document is encoded once, as a model will see it. The tokens' character spans are then joined to
the section intervals, and an allocation rule assigns the tokens that cross a boundary.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.arrays import let
from skytally.llm.batches import list_array, map_rows, configure_arrow_batch_size
from skytally.llm.documents import with_derived_columns, valid_utf8_text
from skytally.llm.spans import find_match_spans
from skytally.llm.vocabulary import Vocabulary

ALLOCATION_RULES = ("most", "first", "last")

_COUNTS_SCHEMA = "struct<n_tokens: long, n_crossing: long, start: array<int>, end: array<int>, counts: array<long>>"


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, sections: Column, rule: str = "most"
) -> DataFrame:
    """Add the total `n_tokens`, `sections` with per-section `n_tokens`, `n_crossing` and `n_outside`.

    `sections` is an array of `name`, `start` and `end` in code points. Sections are returned sorted by
    position and clipped to the text, and any overlap is assigned to the earlier section. A token that
    overlaps several sections counts towards `n_crossing` and is allocated by `rule`: to the "first"
    section, the "last", or the one with "most" of its characters (ties go to the first). A token that
    overlaps none counts towards `n_outside`, so the counts always sum to the total. A token that
    contains part of a character is treated as spanning that character.

    A null or empty text has no tokens. A null array has no sections, and a section with a null bound
    is dropped. `doc_id` is not read.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"rule must be one of {', '.join(ALLOCATION_RULES)}")
    configure_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf(_COUNTS_SCHEMA)
    def attribute_tokens(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        token_lengths = pc.binary_length(vocabulary.tokens).fill_null(0).to_numpy()

        def count_row_tokens(
            text: str, section_starts: np.ndarray, section_ends: np.ndarray
        ) -> tuple:
            token_starts, token_ends = _character_spans(
                text, token_lengths[vocabulary.encode(vocabulary.pieces(text))]
            )
            section_starts, section_ends = _clip_sections(
                section_starts, section_ends, len(text)
            )
            counts, n_crossing = _allocate_tokens(
                token_starts, token_ends, section_starts, section_ends, rule
            )
            return len(token_starts), n_crossing, section_starts, section_ends, counts

        for rows in map_rows(count_row_tokens, batches):
            n_tokens, n_crossing, *list_columns = zip(*rows, strict=True)
            columns = [
                pa.array(n_tokens),
                pa.array(n_crossing),
                *map(list_array, list_columns),
            ]
            yield pa.StructArray.from_arrays(
                columns, ["n_tokens", "n_crossing", "start", "end", "counts"]
            )

    def build_output_columns(result: Column) -> dict[str, Column]:
        section_counts = F.arrays_zip(
            "sections.name", result["start"], result["end"], result["counts"]
        )
        return {
            "n_tokens": result["n_tokens"],
            "n_crossing": result["n_crossing"],
            "n_outside": F.aggregate(
                result["counts"], result["n_tokens"], lambda acc, count: acc - count
            ),
            "sections": section_counts.cast(
                "array<struct<name: string, start: int, end: int, n_tokens: long>>"
            ),
        }

    def to_sortable_struct(section: Column) -> Column:
        bounds = (section[name].cast("int").alias(name) for name in ("start", "end"))
        return F.struct(*bounds, section["name"].alias("name"))

    valid_sections = F.filter(
        sections,
        lambda section: section["start"].isNotNull() & section["end"].isNotNull(),
    )
    sorted_sections = F.coalesce(
        F.sort_array(F.transform(valid_sections, to_sortable_struct)), F.array()
    )
    # Spark cannot plan a Python UDF over nested lambdas, so use explode to turn them into a plain column first.
    sections_df = docs.withColumn("sections", F.explode(F.array(sorted_sections)))
    return with_derived_columns(
        sections_df,
        attribute_tokens(valid_utf8_text(), "sections.start", "sections.end"),
        build_output_columns,
    )


def make_section(name: Column, start: Column, end: Column) -> Column:
    """Build one element of the `sections` array passed to `count_tokens`."""
    return F.struct(name.alias("name"), start.alias("start"), end.alias("end"))


def sentence_sections(text_col: Column) -> Column:
    """Split a text into contiguous sections, one per sentence or line, including trailing whitespace.

    The first is named "lead", the last "closing" (if there is more than one), and the rest "body".
    """

    def label_sentences(sentences: Column) -> Column:
        def to_section(sentence: Column, i: Column) -> Column:
            name = (
                F.when(i == 0, "lead")
                .when(i == F.size(sentences) - 1, "closing")
                .otherwise("body")
            )
            return make_section(name, sentence["start"], sentence["end"])

        return F.transform(sentences, to_section)

    return let(
        find_match_spans(text_col, r"[^.!?\n]*+[.!?\n]++\s*+|[^.!?\n]++"),
        label_sentences,
    )


def concat_fields(
    fields: Mapping[str, Column], separator: str = "\n"
) -> tuple[Column, Column]:
    """Concatenate fields and return the text with one section per field. Null fields are treated as empty."""
    values = [F.coalesce(value.cast("string"), F.lit("")) for value in fields.values()]
    sections, start = [], F.lit(0)
    for name, value in zip(fields, values, strict=True):
        sections.append(make_section(F.lit(name), start, start + F.length(value)))
        start += F.length(value) + len(separator)
    return F.concat_ws(separator, *values), F.array(*sections)


def _character_spans(
    text: str, token_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert token lengths in bytes to start and end offsets in code points."""
    cumulative_chars = np.cumsum(
        np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80, dtype=np.int32
    )
    byte_ends = np.cumsum(token_lengths)
    return (
        cumulative_chars[byte_ends - token_lengths] - 1,
        cumulative_chars[byte_ends - 1],
    )


def _clip_sections(
    starts: np.ndarray, ends: np.ndarray, text_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Clip sorted sections to the text and trim any overlap with earlier sections."""
    bounds = np.maximum.accumulate(np.column_stack([starts, ends]).ravel()).clip(
        0, text_length
    )
    return bounds[::2], bounds[1::2]


def _allocate_tokens(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    section_starts: np.ndarray,
    section_ends: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, int]:
    """Return the token count per section and the number of tokens that overlap several sections.

    Tokens and sections are both sorted intervals, so each section overlaps a contiguous range of tokens.
    Only the first and last token of that range can overlap another section and need the allocation rule.
    """
    first_tokens = np.searchsorted(token_ends, section_starts, "right")
    n_overlapping = np.where(
        section_ends > section_starts,
        np.searchsorted(token_starts, section_ends) - first_tokens,
        0,
    )
    nonempty_sections = np.flatnonzero(n_overlapping)
    multi_token_sections = np.flatnonzero(n_overlapping > 1)
    section_idx = np.concatenate([nonempty_sections, multi_token_sections])
    token_idx = np.concatenate(
        [
            first_tokens[nonempty_sections],
            (first_tokens + n_overlapping - 1)[multi_token_sections],
        ]
    )

    if rule == "most":
        sort_key = np.maximum(
            token_starts[token_idx], section_starts[section_idx]
        ) - np.minimum(token_ends[token_idx], section_ends[section_idx])
    else:
        sort_key = section_idx if rule == "first" else -section_idx
    order = np.lexsort((section_idx, sort_key, token_idx))
    is_assigned = np.diff(token_idx[order], prepend=-1) != 0
    n_assigned_elsewhere = np.bincount(
        section_idx[order][~is_assigned], minlength=len(section_starts)
    )
    return n_overlapping - n_assigned_elsewhere, int(
        np.count_nonzero(is_assigned[:-1] & ~is_assigned[1:])
    )
