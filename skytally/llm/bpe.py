"""Byte-level BPE encoding over overlapping chunks, and decoding.

Each text is split into overlapping chunks that are pre-tokenised independently. A chunk may start
inside a pre-token, so its first boundaries can be wrong. However, the split pattern is stateless:
once two scans share a boundary, they share all later ones. Adjacent chunks are therefore aligned at
their first common boundary, and each chunk encodes the pre-tokens between its two aligned
boundaries. The resulting ids are identical to those from a single scan of the whole text.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.arrays import let
from skytally.llm.batches import (
    iter_slices,
    list_array,
    map_rows,
    configure_arrow_batch_size,
)
from skytally.llm.documents import (
    KEY,
    join_document_attributes,
    find_all,
    key_columns,
    text,
    valid_utf8_text,
)
from skytally.llm.vocabulary import Vocabulary

# Number of trailing pre-tokens that may be artefacts of truncation, e.g. when a chunk ends inside 're.
_UNSTABLE_PIECES = 2


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Add `token_ids`, the token ids of the whole text. Special-token strings are encoded as ordinary text.

    Texts longer than `chunk_chars` are split into chunks that are distributed across the cluster.
    Shorter texts are encoded as a single chunk without a shuffle. A text also falls back to a single
    chunk if two adjacent chunks have no common boundary because one pre-token spans the overlap.

    Null or empty texts produce no ids, and invalid UTF-8 bytes are treated as U+FFFD. Rows with a
    null or duplicate `doc_id` are encoded normally.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("overlap_chars must be positive and at most chunk_chars")
    configure_arrow_batch_size(docs.sparkSession)

    def encode_single_chunk(full_text: Column) -> Column:
        return _encode_range(vocabulary, full_text, F.lit(0), F.length(full_text))

    def resolve_token_ids(attributes: Column) -> dict[str, Column]:
        fallback_text = F.when(attributes.isNull(), valid_utf8_text()).otherwise("")
        return {
            "token_ids": F.coalesce(
                attributes["ids"], encode_single_chunk(fallback_text)
            )
        }

    is_long = (F.octet_length(text()) > chunk_chars) & (
        F.length(text()) > chunk_chars + overlap_chars
    )
    long_docs = docs.filter(is_long)
    chunks = _split_into_chunks(long_docs, chunk_chars, overlap_chars)
    aligned_chunks = chunks.join(
        _align_chunk_boundaries(chunks, vocabulary, chunk_chars, overlap_chars),
        [*KEY, "part"],
    )
    ids = _encode_range(vocabulary, F.col("chunk"), F.col("start"), F.col("stop"))
    encoded_chunks = aligned_chunks.select(
        *KEY, F.struct("part", ids.alias("ids")).alias("part")
    )
    merged_ids = encoded_chunks.groupBy(*KEY).agg(
        F.flatten(F.sort_array(F.collect_list("part"))["ids"]).alias("ids")
    )
    short_docs = docs.filter(~is_long).withColumn(
        "token_ids", encode_single_chunk(valid_utf8_text())
    )
    return short_docs.union(
        join_document_attributes(long_docs, merged_ids.hint("merge"), resolve_token_ids)
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `decoded`, the concatenated raw bytes of the tokens in `token_ids`.

    The output is binary because a token may end inside a multi-byte character. It is null if the
    list is null, or contains a null or an out-of-vocabulary id.
    """
    configure_arrow_batch_size(df.sparkSession)

    @F.arrow_udf("binary")
    def concatenate_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in iter_slices(batches):
            tokens = vocabulary.tokens
            ids = id_lists.flatten()
            valid_ids = pc.if_else(
                pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens))), ids, None
            )
            offsets = [
                0,
                *accumulate(pc.list_value_length(id_lists).fill_null(0).to_pylist()),
            ]
            token_lists = pa.ListArray.from_arrays(
                offsets, tokens.take(valid_ids), mask=id_lists.is_null()
            )
            yield pc.binary_join(token_lists, pa.scalar(b"", tokens.type)).cast(
                pa.binary()
            )

    return df.withColumn("decoded", concatenate_tokens("token_ids"))


def _split_into_chunks(
    docs: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Split each distinct document into numbered chunks. The last chunk is always longer than the overlap."""

    def add_overlap(segments: Column) -> Column:
        chunks = F.transform(
            segments,
            lambda segment, i: F.concat_ws(
                "", segment, F.left(F.get(segments, i + 1), overlap)
            ),
        )
        return F.filter(chunks, lambda chunk: F.length(chunk) > overlap)

    overlap = F.lit(overlap_chars)
    chunks = let(find_all(valid_utf8_text(), f"(?s).{{1,{chunk_chars}}}+"), add_overlap)
    return (
        docs.select(*key_columns(), "text")
        .select(*KEY, F.posexplode(chunks).alias("part", "chunk"))
        .distinct()
    )


def _align_chunk_boundaries(
    chunks: DataFrame, vocabulary: Vocabulary, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Return the `start` and `stop` offsets to encode in each chunk, for documents whose adjacent chunks all align."""

    @F.arrow_udf("array<int>")
    def find_overlap_boundaries(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        def find_boundaries(chunk: str) -> list[int]:
            stable_pieces = vocabulary.pieces(chunk)[:-_UNSTABLE_PIECES]
            return [
                offset
                for offset in accumulate(map(len, stable_pieces), initial=0)
                if not overlap_chars <= offset < chunk_chars
            ]

        for texts in iter_slices(batches):
            yield pa.array(
                map(find_boundaries, texts.to_pylist()), pa.list_(pa.int32())
            )

    doc_window = Window.partitionBy(*KEY)
    ordered_window = doc_window.orderBy("part")
    boundaries = chunks.select(
        *KEY,
        "part",
        F.length("chunk").alias("size"),
        find_overlap_boundaries("chunk").alias("own"),
    )
    boundaries = boundaries.withColumn("next", F.lead("own").over(ordered_window))
    common_offsets = F.array_intersect(
        "own", F.transform("next", lambda offset: offset + chunk_chars)
    )
    stops = boundaries.withColumn(
        "stop",
        F.when(F.col("next").isNull(), F.col("size")).otherwise(
            F.array_min(common_offsets)
        ),
    )
    start = F.lag("stop", default=chunk_chars).over(ordered_window) - chunk_chars
    ranges = stops.withColumns(
        {"start": start, "met": F.bool_and(F.col("stop").isNotNull()).over(doc_window)}
    )
    return ranges.filter("met").select(*KEY, "part", "start", "stop")


def _encode_range(
    vocabulary: Vocabulary, chunk: Column, start: Column, stop: Column
) -> Column:
    """Return a chunk's token ids between `start` and `stop`, which must be pre-token boundaries."""

    def encode_row(chunk_text: str, start_offset: int, stop_offset: int) -> np.ndarray:
        pieces = vocabulary.pieces(chunk_text[start_offset:])
        excess_chars = len(chunk_text) - stop_offset
        while excess_chars > 0:
            excess_chars -= len(pieces.pop())
        return vocabulary.encode(pieces)

    @F.arrow_udf("array<int>")
    def encode_pieces(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        return (list_array(ids) for ids in map_rows(encode_row, batches))

    return encode_pieces(chunk, start, stop)
