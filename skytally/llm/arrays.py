"""Array expressions that scale to the word or match arrays of very long documents."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise re-evaluate it per element in a lambda."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def indices(count: Column) -> Column:
    """Return the array [0, ..., count - 1], or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return 0 followed by the cumulative results of folding an integer array with `combine`.

    Appending to an array copies it, so the n values are processed in blocks of size sqrt(n).
    """

    def scan_blocks(elements: Column, block_size: Column) -> Column:
        def append_block(acc: Column, block_index: Column) -> Column:
            block_results = F.aggregate(
                F.slice(elements, block_index * block_size + 1, block_size),
                F.array(F.element_at(acc, -1)),
                lambda block_acc, x: F.array_append(
                    block_acc, combine(F.element_at(block_acc, -1), x)
                ),
            )
            return F.concat(acc, F.slice(block_results, 2, block_size))

        return F.aggregate(indices(block_size), F.array(F.lit(0)), append_block)

    return let(
        values,
        lambda elements: scan_blocks(
            elements, F.ceil(F.sqrt(F.size(elements))).cast("int")
        ),
    )
