"""Resample sources to target weights, choosing integer copy counts by pivotal sampling (dependent rounding).

Each document's expected copy count is its source's target / size. Rounding these counts independently
would let a source drift from its target. Instead, pairs of documents with fractional counts randomly
exchange mass, measured in words, until one count is an integer. This preserves their sum and both
expectations (Deville and Tillé, "Unequal probability sampling without replacement through a splitting
method", 1998). Each leaf of a few thousand documents leaves one fractional residual, and the residuals
are combined by tree reduction until each source has only one.
"""

import random
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.arrays import indices
from skytally.llm.documents import (
    KEY,
    WORD_PATTERN,
    join_document_attributes,
    key_columns,
    unused_column_name,
    text,
)
from skytally.llm.steps import Materializer, with_join_hint, workspace
from skytally.operators.joins import join_null_safe
from skytally.sources.shared import keep_as_table

Weights = DataFrame | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = 4096,
) -> DataFrame:
    """Add each document's `size` in words, the `source_size` and `target` of its `source`, and integer `copies`.

    `weights` is either a DataFrame of `source` and `weight`, where missing sources get weight 0, or a
    sequence assigned round-robin to the sources in code point order, nulls last. A total of `budget`
    times the corpus word count is allocated to the sources by weight. Each target is capped at
    `max_copies` times the source's size, and the excess is redistributed to the other sources. A source's
    final residual is rounded to the nearest integer, so it misses its target by at most half a document.
    Sampling depends only on the rows and the `seed`.

    A null source is treated like any other source. A text without words gets the floor of its expected
    copy count. Rows with the same `doc_id`, text and source are sampled as one document of their
    combined size.
    """
    plan = _build_mix_plan(docs, weights, budget, max_copies, seed, fan_in)
    added_columns = ("size", "source_size", "target", "copies")
    return join_document_attributes(
        docs,
        with_join_hint(plan),
        lambda attributes: {name: attributes[name] for name in added_columns},
        also_by=[_source_column()],
    )


def mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = 4096,
) -> DataFrame:
    """Return each row, unchanged, repeated according to the `copies` computed by `plan_mix`."""
    plan = _build_mix_plan(docs, weights, budget, max_copies, seed, fan_in).select(
        *KEY, "source", "copies"
    )
    copy_column = unused_column_name(docs, "_copy")
    with_copies = join_document_attributes(
        docs,
        with_join_hint(plan),
        lambda attributes: {copy_column: attributes["copies"].cast("int")},
        also_by=[_source_column()],
    )
    return with_copies.withColumn(
        copy_column, F.explode(indices(F.col(copy_column)))
    ).drop(copy_column)


def _source_column() -> Column:
    return F.col("source").cast("string").alias("source")


def _build_mix_plan(
    docs: DataFrame,
    weights: Weights,
    budget: float,
    max_copies: int,
    seed: int,
    fan_in: int,
) -> DataFrame:
    if budget < 0 or max_copies < 1 or fan_in < 2:
        raise ValueError(
            "budget must not be negative, max_copies must be at least 1 and fan_in at least 2"
        )
    size = F.regexp_count(text(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    with workspace(docs.sparkSession) as materialize:
        units = docs.select(*key_columns(), _source_column(), size).groupBy(
            *KEY, "source", "size"
        )
        units = materialize(units.agg(F.sum("size").alias("words")))
        sources = materialize(
            units.groupBy("source").agg(
                F.sum("words").alias("source_size"), F.count("*").alias("units")
            )
        )
        targets = materialize(
            _with_targets(
                materialize(_with_weights(sources, weights, materialize)),
                budget,
                max_copies,
            )
        )
        return keep_as_table(
            _round_copy_counts(
                join_null_safe(units, with_join_hint(targets), ["source"]),
                seed,
                fan_in,
                materialize,
            )
        )


def _with_weights(
    sources: DataFrame, weights: Weights, materialize: Materializer
) -> DataFrame:
    """Add each source's `weight`. Ranking uses range partitioning, so it scales to any number of sources."""
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy(
            F.col("source").cast("string").alias("source")
        ).agg(F.sum("weight").alias("weight"))
        weighted = join_null_safe(sources, source_weights, ["source"], "left")
        return weighted.withColumn(
            "weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))
        )
    if not weights or min(weights) < 0:
        raise ValueError("weights must be given and not negative")
    sort_order = F.col("source").asc_nulls_last()
    partitioned = materialize(
        sources.repartitionByRange(sort_order).withColumn(
            "range", F.spark_partition_id()
        )
    )
    partition_sizes = dict(partitioned.groupBy("range").count().collect())
    partition_offsets = F.lit(
        [
            0,
            *accumulate(
                partition_sizes.get(partition_id, 0)
                for partition_id in range(max(partition_sizes, default=0))
            ),
        ]
    )
    rank = (
        partition_offsets[F.col("range")]
        + F.row_number().over(Window.partitionBy("range").orderBy(sort_order))
        - 1
    )
    weight = F.lit(list(map(float, weights)))[(rank % len(weights)).cast("int")]
    return partitioned.withColumn("weight", weight).drop("range")


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add each source's `target` by water-filling: raise the words per unit weight until no more sources are capped."""
    weight = F.col("weight")
    cap = (F.col("source_size") * max_copies).cast("double")
    words_per_weight, n_capped = 0.0, None
    while True:
        is_capped = weight * words_per_weight >= cap
        totals = sources.agg(
            F.count_if(is_capped).alias("n_full"),
            (
                budget * F.sum("source_size")
                - F.sum(F.when(is_capped, cap).otherwise(0))
            ).alias("words"),
            F.sum(F.when(~is_capped, weight.cast("decimal(38, 18)"))).alias("weight"),
        ).first()
        if totals.n_full == n_capped or not totals.weight:
            return sources.withColumn(
                "target", F.least(weight * words_per_weight, cap)
            ).drop("weight")
        words_per_weight = max(words_per_weight, totals.words / float(totals.weight))
        n_capped = totals.n_full


def _round_copy_counts(
    units: DataFrame, seed: int, fan_in: int, materialize: Materializer
) -> DataFrame:
    """Round each sampling unit's expected copy count to an integer number of `copies`.

    `mass` is the unit's fractional copy measured in words, and `nodes` is the width of the current tree level.
    """
    expected_copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    pending = units.withColumnRenamed("units", "nodes").withColumns(
        {
            "copies": F.floor(expected_copies),
            "mass": (expected_copies - F.floor(expected_copies)) * F.col("words"),
            "draw": F.xxhash64(*KEY, F.lit(seed)),
        }
    )
    needs_next_level = (
        (F.col("mass") > 0) & (F.col("mass") < F.col("words")) & (F.col("nodes") > 1)
    )
    levels: list[DataFrame] = []
    while not (levels and pending.isEmpty()):
        next_level = pending.withColumn("nodes", F.ceil(F.col("nodes") / fan_in))
        assigned = next_level.withColumns(
            {"node": F.pmod("draw", "nodes"), "draw": F.xxhash64("draw")}
        )
        level = materialize(
            assigned.groupBy("source", "node").applyInArrow(
                _pivotal_sample, assigned.schema.toNullable()
            )
        )
        levels.append(level.filter(~needs_next_level))
        pending = level.filter(needs_next_level)
    copies = (
        F.col("copies") + (2 * F.col("mass") > F.col("words")).cast("long")
    ).alias("copies")
    return reduce(DataFrame.union, levels).select(
        *KEY, "source", "size", "source_size", "target", copies
    )


def _pivotal_sample(node: pa.Table) -> pa.Table:
    """Exchange `mass` between a node's units until at most one has a mass strictly between 0 and its `words`.

    Any processing order preserves the expectations. Sorting by descending length pairs long units with each
    other, so the residual tends to be short and each length range gets its proportional share of the copies.
    """
    node = node.sort_by(
        [("words", "descending"), *((name, "ascending") for name in ("draw", *KEY))]
    )
    mass = node["mass"].to_pylist()
    words = node["words"].to_pylist()
    next_random = random.Random(node["draw"][0].as_py()).random
    pivot = None
    for unit in [i for i in range(len(mass)) if 0 < mass[i] < words[i]]:
        if pivot is not None:
            pair_mass = mass[pivot] + mass[unit]
            pivot_max = min(pair_mass, words[pivot])
            unit_max = min(pair_mass, words[unit])
            gain = pivot_max - mass[pivot]
            loss = unit_max - mass[unit]
            pivot_gains = next_random() * (gain + loss) < loss
            mass[pivot], mass[unit] = (
                (pivot_max, pair_mass - pivot_max)
                if pivot_gains
                else (pair_mass - unit_max, unit_max)
            )
        pivot = next(
            (i for i in (pivot, unit) if i is not None and 0 < mass[i] < words[i]), None
        )
    return node.set_column(
        node.schema.get_field_index("mass"), "mass", pa.array(mass, pa.float64())
    )
