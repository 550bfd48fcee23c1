"""A byte-level BPE vocabulary that pre-tokenises text into pieces and applies merges within each piece."""

import base64
import heapq
import os
from array import array
from collections.abc import Iterable, Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken

DEFAULT_VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# Pre-tokeniser regex for the rank files: contractions, letters, digits, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# tiktoken's merge loop takes quadratic time, so longer pieces are merged with a heap.
_LONG_PIECE_THRESHOLD = 256
_PIECE_CACHE_SIZE = 300_000

_NON_LATIN_PATTERN = regex.compile(r"[^\x00-\u02FF]")
_UNASSIGNED_CODE_POINT = 0xFFFF


class Vocabulary:
    """Token ranks, which also serve as token ids, and the pre-tokeniser pattern that splits text into pieces.

    The pattern's matches must cover any input text, and it must not use capture groups or lookbehind.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = dict(ranks)
        self.pattern = regex.compile(pattern)

    @classmethod
    def load(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a local file with one base64 token and its rank per line, by default from `$TOKENIZER_DIR`."""
        vocab_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY_FILE)
        )
        entries = (
            line.rpartition(b" ")
            for line in vocab_path.read_bytes().splitlines()
            if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, _, rank in entries}, pattern
        )

    def pieces(self, text: str) -> list[str]:
        """Split a text into pre-tokens. Tokens never cross a pre-token boundary.

        To match tiktoken, characters newer than its Unicode tables are treated as unassigned code points.
        """
        if _NON_LATIN_PATTERN.search(text) and (
            unassigned_bytes := self._unassigned.encode_ordinary("".join(set(text)))
        ):
            masked_text = text.translate(
                dict.fromkeys(
                    map(ord, bytes(unassigned_bytes).decode()), _UNASSIGNED_CODE_POINT
                )
            )
            return [
                text[match.start() : match.end()]
                for match in self.pattern.finditer(masked_text)
            ]
        return self.pattern.findall(text)

    def encode(self, pieces: Iterable[str]) -> np.ndarray:
        """Encode each piece independently and return the concatenated token ids."""
        return np.frombuffer(b"".join(map(self._merged.__getitem__, pieces)), np.int32)

    @cached_property
    def tokens(self) -> pa.Array:
        """Token bytes indexed by id, with null for unused ids."""
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.large_binary()
        )

    @cached_property
    def _merged(self) -> "_MergedPieces":
        return _MergedPieces(self.ranks)

    @cached_property
    def _unassigned(self) -> tiktoken.Encoding:
        """An encoding that emits only the bytes of characters unassigned in tiktoken's Unicode tables."""
        byte_ranks = {bytes([byte]): byte for byte in range(256)}
        return tiktoken.Encoding(
            "unassigned",
            pat_str=r"\p{Cn}",
            mergeable_ranks=byte_ranks,
            special_tokens={},
        )

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "pattern": self.pattern}


class _MergedPieces(dict):
    """A bounded cache from piece to packed token ids, computed on a miss. Long pieces are not cached."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.merger = tiktoken.Encoding(
            "piece", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}
        )

    def __missing__(self, piece: str) -> bytes:
        if len(piece) > _LONG_PIECE_THRESHOLD:
            return array("i", _merge_long_piece(piece.encode(), self.ranks)).tobytes()
        if len(self) >= _PIECE_CACHE_SIZE:
            self.clear()
        packed_ids = self[piece] = array(
            "i", self.merger.encode_ordinary(piece)
        ).tobytes()
        return packed_ids


def _merge_long_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Repeatedly merge the lowest-ranked adjacent pair, leftmost first, until no pair forms a token."""
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    next_boundary = [*range(1, size + 1), None]
    prev_boundary = list(range(-1, size))
    merge_heap: list[tuple[int, int, int, int]] = []

    def push_candidate(middle: int) -> None:
        if 0 < middle < size:
            start = prev_boundary[middle]
            end = next_boundary[middle]
            if (rank := ranks.get(piece[start:end])) is not None:
                heapq.heappush(merge_heap, (rank, start, middle, end))

    for boundary in range(1, size):
        push_candidate(boundary)
    while merge_heap:
        _, start, middle, end = heapq.heappop(merge_heap)
        if next_boundary[start] == middle and next_boundary[middle] == end:
            next_boundary[start], next_boundary[middle], prev_boundary[end] = (
                end,
                None,
                start,
            )
            push_candidate(start)
            push_candidate(end)
    return [ranks[piece[start:end]] for start, end in enumerate(next_boundary) if end]
