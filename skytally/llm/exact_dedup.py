"""Exact deduplication using composable polynomial fingerprints (Karp and Rabin, 1987).

The fingerprint of the bytes b0, b1, ... is the sum of bi * x^i modulo a prime, for two primes. Each
chunk is hashed independently and multiplied by x raised to the chunk's byte offset, so a document's
fingerprint is the sum over its chunks, however they are partitioned. Fingerprints only generate
candidates: documents that share one are compared chunk by chunk, so fingerprint collisions cannot
affect the result.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.arrays import indices, let
from skytally.llm.batches import iter_slices, map_rows
from skytally.llm.documents import (
    KEY,
    join_document_attributes,
    doc_id,
    key_columns,
    deduplicate_by,
    unused_column_name,
    text,
)
from skytally.llm.steps import Materializer, with_join_hint, workspace
from skytally.sources.shared import keep_as_table

# Two (prime, base) pairs: a prime modulus below 2^31 and the base x at which the polynomial is evaluated.
HASH_FIELDS = ((2_147_483_647, 1_583_458_089), (2_147_483_629, 1_103_515_245))

# Up to this size, a chunk's sum of products cannot overflow 64 bits.
_MAX_CHUNK_BYTES = 1 << 24

_FINGERPRINT_COLUMNS = ("size", "fingerprint")


def find_exact_duplicates(
    docs: DataFrame,
    chunk_bytes: int = 65_536,
    fields: Sequence[tuple[int, int]] = HASH_FIELDS,
) -> DataFrame:
    """Add `keep_id`, `group_size` and `kept`, keeping the largest id among texts that are equal ignoring ASCII case.

    Null and empty texts form one group. A null `doc_id` sorts before any other. Rows that tie for a
    group's largest id are all counted and marked as kept; `drop_exact_duplicates` keeps only one.
    Texts longer than `chunk_bytes` are split into chunks that are hashed in parallel.
    """

    def build_columns(group: Column) -> dict[str, Column]:
        keep_id = F.when(group.isNull(), doc_id()).otherwise(group["keep_id"])
        group_size = F.coalesce(group["group_size"], F.lit(1))
        return {
            "keep_id": keep_id,
            "group_size": group_size,
            "kept": doc_id().eqNullSafe(keep_id),
        }

    return join_document_attributes(
        docs,
        with_join_hint(_find_duplicate_groups(docs, chunk_bytes, fields).drop("tie")),
        build_columns,
    )


def drop_exact_duplicates(
    docs: DataFrame,
    chunk_bytes: int = 65_536,
    fields: Sequence[tuple[int, int]] = HASH_FIELDS,
) -> DataFrame:
    """Keep exactly one row per `find_exact_duplicates` group, leaving its columns unchanged."""
    group_col = unused_column_name(docs, "_group")
    group = F.col(group_col)
    duplicates = _find_duplicate_groups(docs, chunk_bytes, fields).drop("group_size")
    annotated = join_document_attributes(
        docs, with_join_hint(duplicates), lambda attributes: {group_col: attributes}
    )
    retained_docs = annotated.filter(
        group.isNull() | doc_id().eqNullSafe(group["keep_id"])
    )
    if duplicates.filter(F.col("tie").isNotNull()).isEmpty():
        return retained_docs.drop(group_col)
    is_tied = group["tie"].isNotNull()
    return (
        retained_docs.filter(~is_tied)
        .union(deduplicate_by(retained_docs.filter(is_tied), group["tie"]))
        .drop(group_col)
    )


def normalise_text(value: Column) -> Column:
    """Return the bytes used to compare texts: UTF-8 with A-Z lowercased."""

    @F.arrow_udf("binary")
    def fold_case(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array(map(bytes.lower, values.to_pylist()), pa.binary())
            for values in iter_slices(batches)
        )

    return fold_case(value.cast("binary"))


def compute_fingerprints(
    docs: DataFrame, chunk_bytes: int, fields: Sequence[tuple[int, int]] = HASH_FIELDS
) -> DataFrame:
    """Return each distinct document's byte `size`, `fingerprint` (independent of chunk size) and row count `rows`."""
    if not 0 < chunk_bytes <= _MAX_CHUNK_BYTES:
        raise ValueError(f"chunk_bytes must be from 1 to {_MAX_CHUNK_BYTES}")
    keyed_docs = docs.select(
        *key_columns(), doc_id().alias("doc_id"), text().alias("text")
    )
    is_long = F.octet_length("text") > chunk_bytes
    rebalanced_chunks = _split_into_chunks(
        keyed_docs.filter(is_long), chunk_bytes
    ).hint("rebalance", *KEY, "part")
    chunks = _split_into_chunks(keyed_docs.filter(~is_long), chunk_bytes).union(
        rebalanced_chunks
    )

    terms = _shifted_hashes(
        F.col("chunk"), F.col("part").cast("long") * chunk_bytes, chunk_bytes, fields
    )
    chunk_hashes = chunks.select(
        *KEY, "doc_id", "part", F.length("chunk").alias("size"), terms.alias("terms")
    )
    distinct_hashes = chunk_hashes.groupBy(chunk_hashes.columns).agg(
        F.count("*").alias("rows")
    )
    high, low = (
        F.sum(F.col("terms")[i]) % prime for i, (prime, _) in enumerate(fields)
    )
    return distinct_hashes.groupBy(*KEY, "doc_id").agg(
        F.sum("size").alias("size"),
        (F.shiftleft(high, 31) + low).alias("fingerprint"),
        F.max("rows").alias("rows"),
    )


def _find_duplicate_groups(
    docs: DataFrame, chunk_bytes: int, fields: Sequence[tuple[int, int]]
) -> DataFrame:
    """Return the documents that have duplicates. `tie` holds the group key if several rows share the `keep_id`."""
    with workspace(docs.sparkSession) as materialize:
        fingerprints = materialize(compute_fingerprints(docs, chunk_bytes, fields))
        shared_fingerprints = (
            fingerprints.groupBy(*_FINGERPRINT_COLUMNS)
            .agg(F.sum("rows").alias("total"))
            .filter("total > 1")
        )
        candidates = materialize(
            fingerprints.join(
                materialize(shared_fingerprints), list(_FINGERPRINT_COLUMNS), "semi"
            )
        )
        members = _compare_candidates(docs, candidates, chunk_bytes, materialize)
        members = members.select(
            *KEY,
            "doc_id",
            "rows",
            F.struct(*_FINGERPRINT_COLUMNS, "differences").alias("group"),
        )

        counts_by_id = members.groupBy("group", "doc_id").agg(
            F.sum("rows").alias("rows")
        )
        max_id_entry = F.max(F.struct("doc_id", "rows")).alias("top")
        groups = counts_by_id.groupBy("group").agg(
            max_id_entry, F.sum("rows").alias("total")
        )
        return keep_as_table(
            members.join(materialize(groups), "group").select(
                *KEY,
                F.col("top.doc_id").alias("keep_id"),
                F.col("total").alias("group_size"),
                F.when(F.col("top.rows") > 1, F.to_json("group")).alias("tie"),
            )
        )


def _compare_candidates(
    docs: DataFrame, candidates: DataFrame, chunk_bytes: int, materialize: Materializer
) -> DataFrame:
    """Add `differences`, which matches for documents with the same fingerprint only if their normalised texts do.

    Chunks are deduplicated per position with partial aggregation, so a text with millions of
    duplicates is shuffled only once per task. Where a position has several variants, they are
    numbered, and each document lists the positions at which it differs from the first variant.
    """
    position_cols = [*_FINGERPRINT_COLUMNS, "part"]
    texts = docs.select(*key_columns(), text().alias("text"))
    chunks = _split_into_chunks(
        texts.join(
            with_join_hint(candidates.select(*KEY, *_FINGERPRINT_COLUMNS)), list(KEY)
        ),
        chunk_bytes,
    )
    chunks = chunks.withColumn("chunk", normalise_text(F.col("chunk")))
    variant_number = F.row_number().over(
        Window.partitionBy(*position_cols).orderBy("chunk")
    )
    variants = materialize(
        chunks.select(*position_cols, "chunk")
        .distinct()
        .withColumn("variant", variant_number)
        .filter("variant > 1")
    )
    if variants.isEmpty():
        return candidates.withColumn("differences", F.lit(""))
    variants_json = F.to_json(F.sort_array(F.collect_set(F.array("part", "variant"))))
    differences = (
        chunks.join(variants, [*position_cols, "chunk"])
        .groupBy(*KEY)
        .agg(variants_json.alias("differences"))
    )
    return materialize(
        candidates.join(differences, list(KEY), "left").fillna({"differences": ""})
    )


def _split_into_chunks(df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode `text` into one row per byte `chunk`, indexed by `part`. An empty text yields one empty chunk."""

    def split_bytes(data: Column) -> Column:
        n_chunks = F.greatest(
            F.ceil(F.length(data) / chunk_bytes).cast("int"), F.lit(1)
        )
        return F.transform(
            indices(n_chunks),
            lambda part: F.substring(data, part * chunk_bytes + 1, chunk_bytes),
        )

    return df.select(
        "*",
        F.posexplode(let(F.col("text").cast("binary"), split_bytes)).alias(
            "part", "chunk"
        ),
    ).drop("text")


def _shifted_hashes(
    chunk: Column, offset: Column, chunk_bytes: int, fields: Sequence[tuple[int, int]]
) -> Column:
    """Return the normalised chunk's hash in each field, multiplied by x raised to the chunk's byte `offset`."""

    @F.arrow_udf("array<long>")
    def hash_chunks(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        powers = np.stack(
            [_modular_powers(base, prime, chunk_bytes) for prime, base in fields]
        )

        def hash_chunk(data: bytes, byte_offset: int) -> list[int]:
            sums = (
                powers[:, : len(data)] @ np.frombuffer(data.lower(), np.uint8)
            ).tolist()
            return [
                total * pow(base, byte_offset, prime) % prime
                for total, (prime, base) in zip(sums, fields, strict=True)
            ]

        return (
            pa.array(hashes, pa.list_(pa.int64()))
            for hashes in map_rows(hash_chunk, batches)
        )

    return hash_chunks(chunk, offset)


def _modular_powers(base: int, prime: int, count: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    while len(powers) < count:
        powers = np.concatenate(
            [powers, powers * pow(base, len(powers), prime) % prime]
        )
    return powers[:count]
