"""Byte-level byte-pair encoding (BPE) and decoding by tree reduction.

Encodings form a monoid: two adjacent encodings join into the encoding of their concatenated bytes. A token sequence
is a valid encoding if and only if every adjacent pair is the encoding of its own bytes (Berglund and van der
Merwe, 2023). A join therefore re-encodes a window around the boundary, expanding it until its outermost tokens are
unchanged. Every adjacent pair then comes from a valid encoding, so no token outside the window can change.
"""

import base64
import heapq
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versemill.functions.arrays import flatten, counts_to_offsets, to_lists
from versemill.llm.batches import iter_row_slices, apply_text_udf
from versemill.llm.documents import text_or_empty
from versemill.runtime import apply_arrow_udf, ship_package

# Pre-tokenisation pattern used by the public byte-level vocabularies. Each piece is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Vocabularies are broadcast, so larger ones are rejected.
MAX_VOCABULARY_BYTES = 1 << 25

_LEAF_BYTES = 6
_LEAF_TOKENS = 1 << 16
# Per-worker limits on the number of cached piece and window encodings, and on cache key length.
_PIECE_CACHE_SIZE = 170_000
_WINDOW_CACHE_SIZE = 340_000
_MAX_CACHE_KEY_LENGTH = 32

Tokens = tuple[bytes, ...]


class _Cache(dict):
    """A bounded cache of function results that stores only short keys and is cleared when full."""

    def __init__(self, function: Callable, capacity: int) -> None:
        self._function = function
        self._capacity = capacity

    def __missing__(self, key):
        value = self._function(key)
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            if len(self) >= self._capacity:
                self.clear()
            self[key] = value
        return value


class TreeEncoder:
    """A BPE encoder that merges the lowest-ranked adjacent token pair first, breaking ties left to right."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._merged = _Cache(
            partial(_apply_merges, ranks, {token: token for token in ranks}),
            _WINDOW_CACHE_SIZE,
        )

    def packed_ids(self, piece: str) -> bytes:
        """Encode one piece as packed 32-bit token ids, skipping merges if the piece is already a token."""
        data = piece.encode()
        tokens = (data,) if data in self._ranks else self.reduce(data)
        return array("i", [self._ranks[token] for token in tokens]).tobytes()

    def reduce(self, data: bytes) -> Tokens:
        """Encode bytes by recursively encoding each half and joining the results."""
        if len(data) <= _LEAF_BYTES:
            return self._merged[data]
        mid = len(data) // 2
        return self.join(self.reduce(data[:mid]), self.reduce(data[mid:]))

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine two adjacent encodings into the encoding of their concatenated bytes."""
        left_width = right_width = 1
        while True:
            window = left[-left_width:] + right[:right_width]
            reencoded = self._merged[b"".join(window)]
            left_stable = left_width >= len(left) or reencoded[0] == window[0]
            right_stable = right_width >= len(right) or reencoded[-1] == window[-1]
            if left_stable and right_stable:
                return left[:-left_width] + reencoded + right[right_width:]
            left_width *= 1 if left_stable else 2
            right_width *= 1 if right_stable else 2


class Vocabulary:
    """A token-to-id mapping and its pre-tokenisation pattern. Token ids also serve as merge ranks."""

    def __init__(
        self, ranks: dict[bytes, int], split_pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if len(set(ranks.values())) < len(ranks) or min(ranks.values()) < 0:
            raise ValueError("ranks must be distinct and not negative")
        if sum(map(len, ranks)) > MAX_VOCABULARY_BYTES:
            raise ValueError(
                f"the vocabulary has more than {MAX_VOCABULARY_BYTES} bytes"
            )
        self.ranks = ranks
        self.split_pattern = split_pattern

    @classmethod
    def read(cls, path: str | Path, split_pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Read a ``.tiktoken`` file with one base64 token and rank per line. Executors do not need the file."""
        entries = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries},
            split_pattern,
        )

    def __reduce__(self) -> tuple:
        return Vocabulary, (self.ranks, self.split_pattern)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        split_text = regex.compile(self.split_pattern).findall
        encode_piece = self._piece_ids.__getitem__
        encoded = [
            b"".join(map(encode_piece, split_text(text or "")))
            for text in texts.to_pylist()
        ]
        ids = np.frombuffer(b"".join(encoded), np.int32)
        return to_lists(
            pa.array(ids),
            counts_to_offsets([len(row) // ids.itemsize for row in encoded]),
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        return self._concatenate(*flatten(id_lists))

    @cached_property
    def _piece_ids(self) -> _Cache:
        return _Cache(TreeEncoder(self.ranks).packed_ids, _PIECE_CACHE_SIZE)

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )

    def _concatenate(self, ids: pa.Array, offsets: np.ndarray) -> pa.Array:
        """Recursively decode both halves of ``ids`` and concatenate the bytes row by row."""
        if len(ids) <= _LEAF_TOKENS:
            in_range_ids = pc.if_else(
                pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens))),
                ids,
                None,
            )
            return pc.binary_join(
                to_lists(self._tokens.take(in_range_ids), offsets), b""
            )
        mid = len(ids) // 2
        left = self._concatenate(ids[:mid], np.minimum(offsets, mid))
        right = self._concatenate(ids[mid:], np.maximum(offsets - mid, 0))
        return pc.binary_join_element_wise(left, right, b"")


def encode_texts(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the ``token_ids`` of each text. Adds no special tokens and requires no shuffle.

    Null or empty text produces an empty list, and equal ranks merge leftmost first. Rows are encoded independently,
    so null ids and duplicate rows need no special handling. An existing ``token_ids`` column is overwritten, and empty
    input produces no rows.
    """
    broadcast_vocab = docs_df.sparkSession.sparkContext.broadcast(vocabulary)
    token_ids = apply_text_udf(
        lambda texts: broadcast_vocab.value.encode(texts), "array<int>", text_or_empty()
    )
    return docs_df.withColumn("token_ids", token_ids)


def decode_ids(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column: empty for a null list, null for a null or unknown id."""
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)
    return df.withColumn(
        "decoded",
        apply_arrow_udf(
            lambda ids: broadcast_vocab.value.decode(ids), "binary", "token_ids"
        ),
    )


def round_trip(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one pass, returning only ``doc_id``, ``token_ids`` and ``decoded``.

    Uses half as many Python workers as chaining ``encode_texts`` and ``decode_ids``, and streams results by slice.
    """
    broadcast_vocab = docs_df.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch[row_slice] for row_slice in iter_row_slices(batch["text"])
            ):
                ids = broadcast_vocab.value.encode(chunk["text"])
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "token_ids": ids,
                        "decoded": broadcast_vocab.value.decode(ids),
                    }
                )

    ship_package(docs_df.sparkSession)
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    return texts_df.mapInArrow(
        encode_and_decode, "doc_id long, token_ids array<int>, decoded binary"
    )


def _apply_merges(
    ranks: dict[bytes, int], interned_tokens: dict[bytes, bytes], data: bytes
) -> Tokens:
    """Apply BPE merges to a leaf or window, using a linked list of token boundaries and a heap of candidate merges.

    The result references ``interned_tokens`` so that cached encodings do not duplicate token bytes.
    """
    size, get_rank = len(data), ranks.get
    next_boundary = list(range(1, size + 2))
    prev_boundary = list(range(-1, size))
    merges = [
        (rank, i, i + 1, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(data[i : i + 2])) is not None
    ]
    heapq.heapify(merges)
    while merges:
        _, start, boundary, end = heapq.heappop(merges)
        if next_boundary[start] == boundary and next_boundary[boundary] == end:
            next_boundary[start], next_boundary[boundary], prev_boundary[end] = (
                end,
                None,
                start,
            )
            prev_start = prev_boundary[start]
            next_end = next_boundary[end]
            if prev_start >= 0 and (rank := get_rank(data[prev_start:end])) is not None:
                heapq.heappush(merges, (rank, prev_start, start, end))
            if (
                next_end <= size
                and (rank := get_rank(data[start:next_end])) is not None
            ):
                heapq.heappush(merges, (rank, start, end, next_end))
    return tuple(
        [
            interned_tokens[data[start:end]]
            for start, end in enumerate(next_boundary[:-1])
            if end
        ]
    )
