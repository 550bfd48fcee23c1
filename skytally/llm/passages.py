"""Split texts into passages so that identical byte windows share the same anchor.

A window's anchor is its minimizer: the smallest hash of its fixed-length substrings (Roberts et al.,
2004). A passage is a run of windows with the same anchor; every window belongs to exactly one passage.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from skytally.llm.batches import flatten_bytes
from skytally.llm.documents import KEY

_PASSAGE_SCHEMA = "id long, tag long, start int, windows int, anchor long, digest long, echoes boolean"

# Number of windows hashed per block.
_BLOCK_SIZE = 1 << 16

# Maximum windows per passage. Periodic text never changes anchor, so its passages would otherwise be unbounded.
_MAX_WINDOWS = 1024

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_into_passages(
    texts: DataFrame, window_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Split the binary `data` of each keyed row into passages, returning their metadata but not their bytes.

    Each passage has the `start` offset of its first window, its number of `windows`, its `anchor` and a
    `digest` of its bytes. `echoes` is true if the anchor occurs more than once in the passage, which is
    a necessary condition for the passage to contain duplicate windows.
    """
    return texts.select(*KEY, "data").mapInArrow(
        partial(_split_batches, window_bytes, anchor_bytes), _PASSAGE_SCHEMA
    )


def _split_batches(
    window_bytes: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = flatten_bytes(batch["data"])
        start_limits = np.maximum(offsets[1:] - window_bytes + 1, offsets[:-1])
        boundaries = np.union1d(offsets, start_limits)
        for block_start in range(0, len(data) - window_bytes + 1, _BLOCK_SIZE):
            block = data[block_start : block_start + _BLOCK_SIZE + window_bytes - 1]
            anchors, ends_with_anchor = _compute_anchors(
                block, window_bytes, anchor_bytes
            )
            is_start = np.append(True, anchors[1:] != anchors[:-1])
            is_start[
                boundaries[
                    slice(
                        *np.searchsorted(
                            boundaries, [block_start, block_start + len(anchors)]
                        )
                    )
                ]
                - block_start
            ] = True
            starts = np.flatnonzero(is_start)
            ends = np.append(starts[1:], len(anchors))
            for run in np.flatnonzero(ends - starts > _MAX_WINDOWS):
                is_start[starts[run] : ends[run] : _MAX_WINDOWS] = True

            starts = np.flatnonzero(is_start)
            window_counts = np.diff(starts, append=len(anchors))
            row_indices = np.searchsorted(offsets, block_start + starts, "right") - 1
            content = block.tobytes()
            byte_ranges = zip(
                starts.tolist(),
                (starts + window_counts + window_bytes - 1).tolist(),
                strict=True,
            )
            digests = np.fromiter(
                (xxh3_64_intdigest(content[start:end]) for start, end in byte_ranges),
                np.uint64,
            )
            passages = {
                **{name: batch[name].take(row_indices) for name in KEY},
                "start": (block_start + starts - offsets[row_indices]).astype(np.int32),
                "windows": window_counts.astype(np.int32),
                "anchor": anchors[starts].view(np.int64),
                "digest": digests.view(np.int64),
                "echoes": np.logical_or.reduceat(ends_with_anchor & ~is_start, starts),
            }
            yield pa.record_batch(passages).filter(
                block_start + starts < start_limits[row_indices]
            )


def _compute_anchors(
    block: np.ndarray, window_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and a mask of the windows that end with their anchor."""
    hashes = _sliding_window_reduce(block + np.uint64(1), anchor_bytes, _hash_pair)
    anchors = _sliding_window_reduce(
        hashes, window_bytes - anchor_bytes + 1, np.minimum
    )
    return anchors, hashes[window_bytes - anchor_bytes :] == anchors


def _sliding_window_reduce(
    values: np.ndarray, width: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window of `width` values by doubling the span; the last two spans may overlap."""
    span = 1
    while span < width:
        shift = min(span, width - span)
        values = combine(values[:-shift], values[shift:])
        span = span + shift
    return values


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    return mixed
