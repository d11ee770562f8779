"""Vectorised word tokenisation and hashing over Arrow batches of text, for use on executors."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from versemill.functions.arrays import counts_to_offsets
from versemill.llm.expressions import WHITE_SPACE
from versemill.runtime import ship_package

# Intermediate arrays are about 20x the size of the input text, so batches are processed in slices of about this size.
SLICE_BYTES = 1 << 21

_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_NOT_SPACE = bytes(chr(byte) not in WHITE_SPACE for byte in range(256))
_ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
# UTF-8 lead byte -> sequence length, for Latin-1 symbols and U+2000-U+2FFF (punctuation and symbols).
_PUNCTUATION_LEAD_BYTES = {0xC2: 2, 0xE2: 3}


def iter_row_slices(texts: pa.Array) -> Iterator[slice]:
    """Iterate over consecutive row slices of about ``SLICE_BYTES`` each, without splitting any text."""
    byte_offsets = counts_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1
    )[:-1]
    boundaries = np.flatnonzero(np.diff(byte_offsets // SLICE_BYTES)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def apply_text_udf(
    function: Callable[[pa.Array], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply ``function`` to a text column as an Arrow UDF, one row slice at a time."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[row_slice]) for row_slice in iter_row_slices(texts)]
        )

    ship_package(SparkSession.active())
    # Spark would inline and re-evaluate a deterministic UDF in every downstream Python UDF that uses its result.
    return F.arrow_udf(apply_in_slices, return_type).asNondeterministic()(text)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = counts_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def concat_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return a UTF-8 buffer of the newline-terminated texts, and their boundary offsets."""
    empty, newline = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()).fill_null(empty), empty, newline
    )
    _, offsets, data = terminated.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return data[: offsets[-1]].to_pybytes(), offsets


@dataclass(frozen=True)
class Spans:
    """Non-empty byte ranges of ``data``. The spans of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_runs(
        cls, data: bytes, text_offsets: np.ndarray, mask: np.ndarray
    ) -> "Spans":
        """Build spans from runs of true values in ``mask``, which must be false at the newline after each text."""
        starts, ends = (
            np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each span in eight-byte blocks."""
        block_counts = (self.ends - self.starts + 7) >> 3
        block_offsets = counts_to_offsets(block_counts)
        positions = 8 * np.arange(block_offsets[-1]) + np.repeat(
            self.starts - 8 * block_offsets[:-1], block_counts
        )
        remaining = (np.repeat(self.ends, block_counts) - positions).view(np.uint64)
        span_bytes = self.eight_bytes(positions) << (64 - 8 * np.minimum(remaining, 8))
        return np.add.reduceat(
            mix64(span_bytes + remaining * _GOLDEN_RATIO), block_offsets[:-1]
        )

    def eight_bytes(self, positions: np.ndarray) -> np.ndarray:
        """Read a little-endian uint64 at each byte position."""
        return np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))[
            positions
        ]


def find_raw_words(texts: pa.Array) -> Spans:
    """Return the spans of words delimited by ASCII whitespace, without normalisation."""
    data, offsets = concat_utf8(texts)
    return Spans.of_runs(data, offsets, np.frombuffer(data.translate(_NOT_SPACE), bool))


def find_normalized_words(texts: pa.Array) -> Spans:
    """Return the spans of lowercased alphanumeric words, ignoring punctuation and whitespace."""
    data, offsets = concat_utf8(pc.utf8_lower(texts))
    word_mask = np.frombuffer(data.translate(_ALPHANUMERIC), bool).copy()
    for lead_byte, length in _PUNCTUATION_LEAD_BYTES.items():
        word_mask[
            np.flatnonzero(np.frombuffer(data, np.uint8) == lead_byte)[:, None]
            + np.arange(length)
        ] = False
    return Spans.of_runs(data, offsets, word_mask)


def window_starts(offsets: np.ndarray, length: int) -> np.ndarray:
    """Return the start of every sliding window of ``length`` items that fits within a single text."""
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0))


class WindowHashes:
    """Polynomial rolling hashes over a sequence of item hashes, computed in constant time per window."""

    def __init__(self, items: np.ndarray) -> None:
        powers = np.full(len(items), _GOLDEN_RATIO, np.uint64).cumprod()
        self._inverse_powers = np.full(
            len(items), pow(_GOLDEN_RATIO, -1, 1 << 64), np.uint64
        ).cumprod()
        self._sums = np.concatenate([np.zeros(1, np.uint64), (items * powers).cumsum()])

    def at(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return the hashes of the windows that start at the given positions."""
        return (
            self._sums[starts + length] - self._sums[starts]
        ) * self._inverse_powers[starts]

    def everywhere(self, length: int) -> np.ndarray:
        """Return the hashes of all windows, including those that cross text boundaries."""
        sums = self._sums[length:] - self._sums[:-length]
        return sums * self._inverse_powers[: len(sums)]
