"""Detect benchmark contamination in documents by exact and fuzzy matching.

Item-sized document windows are embedded with CGK random walks and hashed by sampling (``edit_distance``), with enough
repetitions to reach a target recall. Candidate matches are verified by exact edit distance. A lossless prefilter
skips windows that share too few word bigrams with the items to match.

The search does not shuffle documents. The benchmark is indexed in blocks of bounded size, with one scan per block.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versemill.functions.arrays import pieces, counts_to_offsets
from versemill.llm.batches import find_normalized_words, concat_ranges, iter_row_slices
from versemill.llm.documents import KEY_COLUMNS, document_key, join_sparse_annotations
from versemill.llm.edit_distance import WalkHashes, find_closest_substrings
from versemill.runtime import ship_package, materialize_as_table

MAX_EDIT_RATE = 0.2
TARGET_RECALL = 0.98
# At the default edit rate, any 13 consecutive words of an item match one of its passages.
PASSAGE_WORDS = 16
# Shorter items, such as the answer "yes", occur in many clean texts by chance.
MIN_INFORMATIVE_WORDS = 5
# A block with this much text produces an index of about 50 MB.
BLOCK_BYTES = 1 << 21

_LEAK_SCHEMA = (
    "item_id long, is_partial boolean, edits int, first_word int, end_word int"
)
# Walks diverge over long sequences, so longer items are indexed in parts. At least one part stays within the edit rate.
_MAX_PART_WORDS = 64
# Parts in one size class differ in length by less than this factor and share their windows.
_SIZE_CLASS_RATIO = 1.25
_PAIR_TABLE_BITS = 21
_CELLS_PER_CHUNK = 1 << 16
_SEED = 42


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    max_edit_rate: float = MAX_EDIT_RATE,
    target_recall: float = TARGET_RECALL,
    passage_words: int | None = PASSAGE_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the key and ``leaks`` of each document containing an item from ``benchmark_df`` (``item_id``, ``text``).

    Texts are compared as lowercased alphanumeric words. A document contains an item if some span is within a word-level
    edit distance of ``max_edit_rate`` times the item's length. Each leak reports the ``edits``, ``first_word`` and
    ``end_word`` of the closest span for an item, preferring the earliest on ties. There are no false positives, and
    exact matches are never missed. Recall at the maximum edit distance is about ``target_recall`` or higher.

    Unless ``passage_words`` is None, overlapping passages of that many words from each item are matched the same way.
    If a document contains a passage but not the whole item, the leak is flagged ``is_partial``.

    An item shorter than ``MIN_INFORMATIVE_WORDS`` words only matches documents of at most twice its length.
    Items with null text or no words match nothing, duplicate items count once, and a null ``item_id`` is reported.
    """
    if not (0 <= max_edit_rate < 0.5 and 0 < target_recall <= 1):
        raise ValueError(
            "max_edit_rate must lie in [0, 0.5) and target_recall in (0, 1]"
        )
    spark = docs_df.sparkSession
    ship_package(spark)
    items_df = (
        benchmark_df.select(F.col("item_id").cast("long"), "text")
        .filter(F.col("text").isNotNull())
        .distinct()
    )
    num_blocks = math.ceil(
        (items_df.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1) / block_bytes
    )
    texts_df = docs_df.select(*document_key(), "text")

    def scan_block(block_id: int) -> DataFrame:
        block_items = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        ).toArrow()
        index = _BenchmarkIndex(
            block_items.sort_by("text"), max_edit_rate, target_recall, passage_words
        )
        index = spark.sparkContext.broadcast(index)
        leaks_df = texts_df.mapInArrow(
            lambda batches: index.value.search(batches),
            f"doc_id long, version long, {_LEAK_SCHEMA}",
        )
        leaks_df = materialize_as_table(leaks_df, "leaks")
        index.destroy()
        return leaks_df

    leaks_df = reduce(DataFrame.union, map(scan_block, range(num_blocks)))
    leak = F.struct(*leaks_df.drop(*KEY_COLUMNS).columns)
    return leaks_df.groupBy(*KEY_COLUMNS).agg(
        F.sort_array(F.collect_set(leak)).alias("leaks")
    )


def mark_leaks(docs_df: DataFrame, benchmark_df: DataFrame, **options) -> DataFrame:
    """Annotate every row with ``leaks`` from ``find_leaks`` (empty if there are none) and ``is_contaminated``.

    Null or empty text is never flagged, and an empty benchmark flags nothing. Each row is checked by its own text,
    even if its id is null or duplicated. Input columns with the same name as an output column are overwritten, and
    empty input produces no rows.
    """
    annotated_df = join_sparse_annotations(
        docs_df, find_leaks(docs_df, benchmark_df, **options)
    )
    return annotated_df.withColumns(
        {
            "leaks": F.coalesce("leaks", F.array()),
            "is_contaminated": F.col("leaks").isNotNull(),
        }
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, **options
) -> DataFrame:
    """Drop the rows that ``mark_leaks`` would flag, leaving all columns unchanged."""
    return join_sparse_annotations(
        docs_df,
        find_leaks(docs_df, benchmark_df, **options).select(*KEY_COLUMNS),
        "left_anti",
    )


@dataclass(frozen=True)
class _SizeClass:
    """An index of similar-length parts: sorted signatures, each with its pattern and the part's offset in it."""

    hashes: WalkHashes
    signatures: np.ndarray
    patterns: np.ndarray
    places: np.ndarray
    # A span that matches a part has at most ``reach`` words and shares at least ``min_pairs`` bigrams with it.
    reach: int
    min_pairs: int


class _BenchmarkIndex:
    """A search index over one benchmark block. Its patterns are the benchmark items and their passages."""

    def __init__(
        self,
        items: pa.Table,
        max_edit_rate: float,
        target_recall: float,
        passage_words: int | None,
    ) -> None:
        spans = find_normalized_words(items["text"].combine_chunks())
        self.item_ids = items["item_id"].combine_chunks()
        self.symbols = spans.hashes()
        self.max_edit_rate = max_edit_rate
        patterns = np.array(
            list(self._patterns(spans.offsets, passage_words)), int
        ).reshape(-1, 4)
        self.items, self.is_partial, self.starts, self.lengths = patterns.T
        parts_by_size = defaultdict(list)
        for pattern, length in enumerate(self.lengths):
            for part in np.array_split(
                np.arange(length), math.ceil(length / _MAX_PART_WORDS)
            ):
                parts_by_size[int(math.log(len(part), _SIZE_CLASS_RATIO))].append(
                    (pattern, part[0], len(part))
                )

        # Maps each bigram hash to a bitmask of the size classes whose parts contain that bigram.
        self.pair_classes = np.zeros(1 << _PAIR_TABLE_BITS, np.uint32)
        self.classes = []
        bigram_slots = _hash_pairs_to_slots(self.symbols)
        for bit, size in enumerate(sorted(parts_by_size)):
            patterns, part_offsets, lengths = np.array(parts_by_size[size], np.int32).T
            starts = self.starts[patterns] + part_offsets
            edits = self._allowed_edits(lengths)
            self.pair_classes[bigram_slots[concat_ranges(starts, lengths - 1)]] |= (
                1 << bit
            )
            rng = np.random.default_rng([_SEED, size])
            hashes = WalkHashes.for_recall(
                lengths.min(), edits.max(), target_recall, rng
            )
            signatures = hashes.signatures(self.symbols, starts)
            order = signatures.argsort(axis=None)
            parts = order // signatures.shape[1]
            max_span = (lengths + edits).max()
            min_bigrams = (lengths - 1 - 2 * edits).min()
            self.classes.append(
                _SizeClass(
                    hashes,
                    signatures.ravel()[order],
                    patterns[parts],
                    part_offsets[parts],
                    max_span,
                    min_bigrams,
                )
            )

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield batches with one row per matching (document, benchmark item) pair."""
        for batch in batches:
            for docs in (
                batch[row_slice] for row_slice in iter_row_slices(batch["text"])
            ):
                spans = find_normalized_words(docs["text"])
                word_hashes = spans.hashes()
                candidates = np.hstack(
                    [np.empty((3, 0), int), *self._meetings(word_hashes, spans.offsets)]
                )
                verified = self._verified(
                    word_hashes, spans.offsets, _deduplicate_columns(candidates, 3)
                )
                leaks = np.hstack([np.empty((6, 0), int), *verified])
                rows, items, is_partial, *match_fields = _deduplicate_columns(leaks, 2)
                keys = [docs[name].take(rows) for name in KEY_COLUMNS]
                yield pa.record_batch(
                    [
                        *keys,
                        self.item_ids.take(items),
                        is_partial == 1,
                        *np.int32(match_fields),
                    ],
                    [
                        *KEY_COLUMNS,
                        "item_id",
                        "is_partial",
                        "edits",
                        "first_word",
                        "end_word",
                    ],
                )

    def _patterns(
        self, offsets: np.ndarray, passage_words: int | None
    ) -> Iterator[tuple[int, bool, int, int]]:
        """Yield ``(item index, is_partial, start offset, length)`` for each item and each of its passages."""
        for item, (start, end) in enumerate(pairwise(offsets)):
            if end > start:
                yield item, False, start, end - start
            if passage_words and (last_start := end - passage_words) > start:
                for passage_start in (
                    *range(start, last_start, self._allowed_edits(passage_words) + 1),
                    last_start,
                ):
                    yield item, True, passage_start, passage_words

    def _allowed_edits(self, lengths: np.ndarray) -> np.ndarray:
        return np.floor(self.max_edit_rate * lengths + 1e-9).astype(int)

    def _meetings(
        self, word_hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield candidate matches (row, pattern, approximate start) where a window and a part share a signature."""
        class_masks = self.pair_classes[_hash_pairs_to_slots(word_hashes)]
        bigram_positions = np.flatnonzero(class_masks)
        for bit, size_class in enumerate(self.classes):
            class_positions = bigram_positions[
                class_masks[bigram_positions] >> bit & 1 == 1
            ]
            candidate_starts = _find_candidate_starts(
                class_positions, size_class, len(word_hashes)
            )
            repetitions = size_class.hashes.coins.shape[1]
            for starts in pieces(candidate_starts, _CELLS_PER_CHUNK // repetitions):
                rows = np.searchsorted(offsets, starts, side="right") - 1
                signatures = size_class.hashes.signatures(
                    word_hashes, starts, offsets[rows + 1]
                ).ravel()
                lower_bounds = np.searchsorted(size_class.signatures, signatures)
                hits = np.flatnonzero(
                    size_class.signatures.take(lower_bounds, mode="clip") == signatures
                )
                counts = (
                    np.searchsorted(
                        size_class.signatures, signatures[hits], side="right"
                    )
                    - lower_bounds[hits]
                )
                boundaries = (
                    np.flatnonzero(
                        np.diff(counts_to_offsets(counts)[:-1] // _CELLS_PER_CHUNK)
                    )
                    + 1
                )
                for chunk, chunk_counts in zip(
                    np.split(hits, boundaries), np.split(counts, boundaries)
                ):
                    entries = concat_ranges(lower_bounds[chunk], chunk_counts)
                    windows = np.repeat(chunk // repetitions, chunk_counts)
                    patterns = size_class.patterns[entries]
                    match_starts = (
                        starts[windows]
                        - offsets[rows[windows]]
                        - size_class.places[entries]
                    )
                    approx_starts = match_starts - match_starts % self.lengths[patterns]
                    yield _deduplicate_columns(
                        np.vstack([rows[windows], patterns, approx_starts]), 3
                    )

    def _verified(
        self, word_hashes: np.ndarray, offsets: np.ndarray, candidates: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Verify candidates by edit distance to the full pattern, yielding the row and leak fields of each match."""
        lengths = self.lengths[candidates[1]]
        is_informative = (lengths >= MIN_INFORMATIVE_WORDS) | (
            np.diff(offsets)[candidates[0]] <= 2 * lengths
        )
        candidates = candidates[:, is_informative]
        lengths = lengths[is_informative]
        for length in np.unique(lengths):
            region_offsets = np.arange(-length, 3 * length)
            for chunk in pieces(
                np.flatnonzero(lengths == length),
                max(_CELLS_PER_CHUNK // len(region_offsets), 1),
            ):
                rows, patterns, approx_starts = candidates[:, chunk]
                doc_lengths = np.diff(offsets)[rows]
                positions = approx_starts[:, None] + region_offsets
                in_bounds = (positions >= 0) & (positions < doc_lengths[:, None])
                regions = (
                    word_hashes.take(offsets[rows, None] + positions, mode="clip")
                    * in_bounds
                )
                pattern_hashes = self.symbols[
                    self.starts[patterns, None] + np.arange(length)
                ]
                edits, *span = find_closest_substrings(pattern_hashes, regions)
                span = np.clip(
                    np.array(span) + approx_starts + region_offsets[0], 0, doc_lengths
                )
                leaks = np.vstack(
                    [rows, self.items[patterns], self.is_partial[patterns], edits, span]
                )
                yield leaks[:, edits <= self._allowed_edits(length)]


def _hash_pairs_to_slots(word_hashes: np.ndarray) -> np.ndarray:
    return ((3 * word_hashes[:-1] + word_hashes[1:]) >> (64 - _PAIR_TABLE_BITS)).view(
        np.int64
    )


def _find_candidate_starts(
    bigram_positions: np.ndarray, size_class: _SizeClass, num_words: int
) -> np.ndarray:
    """Return the starts of ``reach``-word windows holding at least ``min_pairs`` of the sorted ``bigram_positions``."""
    if size_class.min_pairs < 1:
        return np.arange(num_words)
    last_positions = bigram_positions[size_class.min_pairs - 1 :]
    ends = bigram_positions[: len(last_positions)] + 1
    starts = np.maximum(last_positions + 2 - size_class.reach, np.append(0, ends)[:-1])
    return concat_ranges(starts, np.maximum(ends - starts, 0))


def _deduplicate_columns(matrix: np.ndarray, num_key_rows: int) -> np.ndarray:
    """Deduplicate columns by their first ``num_key_rows`` entries, keeping the lexicographically smallest."""
    sorted_matrix = matrix[:, np.lexsort(matrix[::-1])]
    keys = sorted_matrix[:num_key_rows]
    return sorted_matrix[:, np.diff(keys, prepend=~keys[:, :1]).any(axis=0)]
