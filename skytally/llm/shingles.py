"""Vectorised 64-bit hashing of words and word shingles over batches of texts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from skytally.llm.batches import iter_slices, list_array

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(texts: pa.Array) -> list[np.ndarray]:
    """Return each text's word hashes, after lowercasing A-Z and splitting on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.large_binary())
    # Leading or trailing whitespace produces an empty string when split.
    is_word = pc.greater(pc.binary_length(words), 0)
    encoded = words.filter(is_word).dictionary_encode()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    word_counts = np.bincount(
        pc.list_parent_indices(word_lists).filter(is_word).to_numpy(),
        minlength=len(texts),
    )
    return np.split(hashes[encoded.indices.to_numpy()], np.cumsum(word_counts)[:-1])


def hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every window of `width` consecutive words. Shorter input yields one shingle, and empty input none."""
    n_shingles = max(len(word_hashes) - width + 1, 1)
    hashes = word_hashes[:n_shingles].copy()
    for offset in range(1, min(width, len(word_hashes))):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + n_shingles]
    return hashes


def distinct(hashes: np.ndarray) -> np.ndarray:
    """Return the distinct hashes in ascending order."""
    sorted_hashes = np.sort(hashes)
    return np.concatenate(
        [sorted_hashes[:1], sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]]]
    )


def shingle_set(text_col: Column, width: int) -> Column:
    """Return a text's distinct shingle hashes (see `hash_shingles`), sorted so that equal sets give equal arrays."""

    @F.arrow_udf("array<long>")
    def shingle_sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_slices(batches):
            yield list_array(
                [
                    distinct(hash_shingles(words, width)).view(np.int64)
                    for words in hash_words(texts)
                ]
            )

    return shingle_sets(text_col)
