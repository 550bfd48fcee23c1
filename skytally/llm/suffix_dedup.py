"""Deduplicate long repeated substrings in a corpus using sharded suffix arrays.

Identical windows have the same anchor (see `passages`), so shards partitioned by anchor can be searched
independently without missing any repeat. Each shard builds a suffix array by induced sorting. A window
is repeated if its suffix shares a prefix of at least the window length with an adjacent suffix.

Three optimisations keep shards small. A passage with a unique anchor has nothing to match, so its bytes
are never fetched. Identical passages are deduplicated before sharding. Passages under a skewed anchor,
one that alone exceeds the shard size, are split recursively with longer anchors, up to the full window.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.arrays import let
from skytally.llm.batches import flatten_bytes, map_rows
from skytally.llm.documents import KEY, join_document_attributes, key_columns, text
from skytally.llm.induced_sorting import build_permuted_lcp_array, build_suffix_array
from skytally.llm.passages import split_into_passages
from skytally.llm.spans import merge_spans
from skytally.llm.steps import Materializer, workspace
from skytally.sources.shared import keep_as_table

_PASSAGE_KEY = ["anchor", "digest"]


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 200, shard_bytes: int = 1 << 18
) -> DataFrame:
    """Add `removed`, the merged spans (`start`, `end`) of repeated UTF-8 bytes, and `kept_bytes`, the remainder.

    A byte is removed if it is part of a substring of `min_bytes` that also occurs at another position, in
    the same document or another. All occurrences are removed, and matches never cross document boundaries.
    Removal may split a multi-byte character, so `kept_bytes` is binary. `shard_bytes` is the mean shard
    size and does not affect the result.

    Null texts, empty texts and texts shorter than `min_bytes` have nothing removed. Duplicate rows count
    as repeats like any other, and `doc_id` may be null.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    anchor_sizes = sorted(
        {math.ceil(min_bytes * fraction) for fraction in (0.32, 0.85, 1)}
    )
    texts_df = docs.select(*key_columns(), text().cast("binary").alias("data"))
    with workspace(docs.sparkSession) as materialize:
        spans_df = keep_as_table(
            _find_repeated_spans(
                texts_df, min_bytes, anchor_sizes, shard_bytes, materialize
            )
        )
    joined_df = join_document_attributes(
        docs,
        spans_df.hint("merge"),
        lambda attrs: {"removed": F.coalesce(attrs["runs"], F.array())},
    )
    return joined_df.withColumn(
        "kept_bytes", _remove_spans(text().cast("binary"), F.col("removed"))
    )


def _find_repeated_spans(
    texts_df: DataFrame,
    min_bytes: int,
    anchor_sizes: Sequence[int],
    shard_bytes: int,
    materialize: Materializer,
) -> DataFrame:
    """Return `runs`, the merged byte spans covered by repeated windows, for each keyed text that has any."""
    passage_size = F.col("windows") + min_bytes - 1
    occurrences_df = _find_candidate_passages(
        texts_df, min_bytes, anchor_sizes[0], materialize
    )
    # A passage's bytes can be fetched from any of its occurrences.
    first_occurrence = (
        F.first(name).alias(name) for name in (*KEY, "start", "windows", "echoes")
    )
    passages_df = materialize(
        occurrences_df.groupBy(_PASSAGE_KEY).agg(
            F.count("*").alias("copies"), *first_occurrence
        )
    )
    repeats_df = passages_df.filter("copies > 1").select(
        *_PASSAGE_KEY, F.lit(0).alias("from"), passage_size.alias("to")
    )

    needs_search = ((F.count("*") > 1) | F.bool_or("echoes")) & (F.min("copies") == 1)
    is_skewed = (F.sum(passage_size) > shard_bytes) & F.lit(len(anchor_sizes) > 1)
    anchors_df = (
        passages_df.groupBy("anchor")
        .agg(needs_search.alias("open"), is_skewed.alias("crowded"))
        .filter("open")
    )
    contents_df = _fetch_passage_data(
        texts_df,
        passages_df.withColumn("size", passage_size).join(
            materialize(anchors_df), "anchor"
        ),
        materialize,
    )
    bytes_by_skew = dict(contents_df.groupBy("crowded").sum("size").collect())

    if False in bytes_by_skew:
        shard_id = F.pmod(
            F.xxhash64("anchor"), F.lit(math.ceil(bytes_by_skew[False] / shard_bytes))
        )
        shards = (
            contents_df.filter(~F.col("crowded"))
            .select(*_PASSAGE_KEY, "data", shard_id.alias("shard"))
            .groupBy("shard")
        )
        repeats_df = repeats_df.union(
            shards.applyInArrow(
                lambda shard: _find_repeats_in_shard(shard, min_bytes),
                repeats_df.schema,
            )
        )
    if True in bytes_by_skew:
        skewed_df = (
            contents_df.filter("crowded")
            .select(*_PASSAGE_KEY, "data")
            .toDF(*KEY, "data")
        )
        skewed_spans_df = _find_repeated_spans(
            skewed_df, min_bytes, anchor_sizes[1:], shard_bytes, materialize
        )
        repeats_df = repeats_df.union(
            materialize(skewed_spans_df).select(*KEY, F.inline("runs"))
        )
    start = F.col("start")
    span = F.struct(
        (start + F.col("from")).alias("start"), (start + F.col("to")).alias("end")
    )
    spans_df = (
        occurrences_df.join(materialize(repeats_df), _PASSAGE_KEY)
        .groupBy(*KEY)
        .agg(F.collect_set(span).alias("spans"))
    )
    return spans_df.select(*KEY, merge_spans(F.col("spans")).alias("runs"))


def _find_candidate_passages(
    texts_df: DataFrame, min_bytes: int, anchor_bytes: int, materialize: Materializer
) -> DataFrame:
    """Return the passages whose anchor occurs more than once."""
    with workspace(texts_df.sparkSession) as materialize_temp:
        passages_df = materialize_temp(
            split_into_passages(texts_df, min_bytes, anchor_bytes)
        )
        anchor_counts_df = passages_df.groupBy("anchor").agg(
            F.sum(1 + F.col("echoes").cast("int")).alias("uses")
        )
        repeated_anchors_df = materialize_temp(
            anchor_counts_df.filter("uses > 1").select("anchor")
        )
        return materialize(
            passages_df.join(repeated_anchors_df.hint("merge"), "anchor", "semi")
        )


def _fetch_passage_data(
    texts_df: DataFrame, passages_df: DataFrame, materialize: Materializer
) -> DataFrame:
    """Extract the `data` of the given passages from their source texts."""
    passthrough_cols = (*_PASSAGE_KEY, "crowded", "size")
    requests_df = materialize(
        passages_df.groupBy(*KEY).agg(
            F.collect_list(F.struct(*passthrough_cols, "start")).alias("orders")
        )
    )

    def extract_passage(data: Column, request: Column) -> Column:
        content = F.substring(data, request["start"] + 1, request["size"])
        return F.struct(
            *(request[name].alias(name) for name in passthrough_cols),
            content.alias("data")
        )

    contents = let(
        F.col("data"),
        lambda data: F.transform(
            "orders", lambda request: extract_passage(data, request)
        ),
    )
    return materialize(
        texts_df.join(requests_df.hint("merge"), list(KEY))
        .select(F.inline(contents))
        .distinct()
    )


def _find_repeats_in_shard(shard: pa.Table, min_bytes: int) -> pa.Table:
    """Return the spans (`from`, `to`) of each passage that are covered by consecutive repeated windows."""
    data, offsets = flatten_bytes(shard["data"].combine_chunks())
    n_passages = shard.num_rows
    # End each passage with a unique sentinel that sorts below all bytes, so no common prefix crosses a boundary.
    symbols = np.insert(
        data.astype(np.int32) + n_passages, offsets[1:], np.arange(n_passages)[::-1]
    )
    suffix_array = build_suffix_array(symbols)
    matches_previous = (
        build_permuted_lcp_array(symbols, suffix_array)[suffix_array] >= min_bytes
    )
    is_repeated = np.zeros(len(symbols), np.int8)
    is_repeated[suffix_array[matches_previous | np.roll(matches_previous, -1)]] = 1

    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=0)).reshape(-1, 2).T
    )
    passage_starts = offsets[:-1] + np.arange(n_passages)
    row_indices = np.searchsorted(passage_starts, run_starts, "right") - 1
    return pa.table(
        {
            **{name: shard[name].take(row_indices) for name in _PASSAGE_KEY},
            "from": (run_starts - passage_starts[row_indices]).astype(np.int32),
            "to": (run_ends - passage_starts[row_indices] + min_bytes - 1).astype(
                np.int32
            ),
        }
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return `data` with the given byte spans removed."""

    def remove_row_spans(content: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
        return b"".join(
            content[start:end]
            for start, end in zip([0, *ends], [*starts, None], strict=True)
        )

    @F.arrow_udf("binary")
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        return (
            pa.array(results, pa.binary())
            for results in map_rows(remove_row_spans, batches)
        )

    return remove_spans_udf(data, spans["start"], spans["end"])
