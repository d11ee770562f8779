"""Remove duplicate substrings, found by iteratively doubling the length of repeated word n-grams.

A full window can only be a duplicate if all of its n-grams are. Each window therefore selects one short n-gram as its
seed, based only on content (a minimizer), and overlapping windows usually select the same one. Seeds are counted
across the corpus, and only duplicates are doubled in length and recounted, until they reach the full window length. A
document is pruned as soon as it has no candidates left. Identical windows select identical n-grams at every level, so
no duplicate is missed. With the default lengths, only one word in fourteen starts a seed.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from versemill.functions.arrays import flatten, offsets_to_row_indices
from versemill.llm.batches import (
    WindowHashes,
    find_raw_words,
    mix64,
    iter_row_slices,
    window_starts,
)
from versemill.llm.documents import (
    document_key,
    join_annotations,
    get_key_columns,
    find_minimal_key,
    text_or_empty,
    with_struct_fields,
)
from versemill.llm.expressions import filter_by_bitmap, let, words
from versemill.runtime import ship_package

WINDOW_WORDS = 35
SEED_WORDS = 9

# ``known_repeats`` is the run length of confirmed duplicates starting at ``position``, or 0 if still unresolved.
_CANDIDATE_SCHEMA = "digest long, parent_digest int, position int, known_repeats int"
_DIGEST_CACHE_BITS = 21
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def dedup_substrings(
    docs: DataFrame, window_words: int = WINDOW_WORDS, seed_words: int = SEED_WORDS
) -> DataFrame:
    """Deduplicate substrings, adding ``keep_bitmap``, ``n_words``, ``n_removed`` and ``kept_text`` to every row.

    Text is split on ASCII whitespace without normalization; null and empty texts have no words. A word is removed if
    it falls in a window of ``window_words`` consecutive words that also occurs elsewhere in the input, including the
    same document. All occurrences are removed, so no tie-breaking is needed. ``kept_text`` joins the remaining words
    with single spaces, and ``keep_bitmap`` lists the word indices where removed runs start and end (null if nothing
    is removed). ``seed_words`` affects performance only. Windows are compared using 96 hash bits.

    Each row is treated as a separate document whether its id is null, shared or unique, so identical rows count as
    duplicates of each other. Existing columns with the same names as the outputs are overwritten. Empty input
    produces an empty result.
    """
    starts = F.col("survivors")
    run_starts = F.filter(
        starts,
        lambda start, i: ~(start - F.get(starts, i - 1) <= window_words).eqNullSafe(
            True
        ),
    )
    last_window_starts = F.filter(
        starts,
        lambda start, i: ~(F.get(starts, i + 1) - start <= window_words).eqNullSafe(
            True
        ),
    )
    boundaries = F.sort_array(
        F.concat(
            run_starts,
            F.transform(last_window_starts, lambda start: start + window_words),
        )
    )
    bitmaps = (
        find_repeated_windows(docs, window_words, seed_words)
        .withColumn("keep_bitmap", boundaries)
        .drop("survivors")
    )
    if "version" not in bitmaps.columns:
        # Drops no rows. Spark adds this filter to each level's join, and shuffle reuse requires identical plans.
        docs = docs.filter(F.col("doc_id").isNotNull())

    def build_result(all_words: Column) -> Column:
        return let(
            filter_by_bitmap(all_words, F.col("keep_bitmap")),
            lambda kept_words: F.struct(
                F.size(all_words).cast("long").alias("n_words"),
                (F.size(all_words) - F.size(kept_words))
                .cast("long")
                .alias("n_removed"),
                F.concat_ws(" ", kept_words).alias("kept_text"),
            ),
        )

    results = let(words(text_or_empty()), build_result)
    return with_struct_fields(
        join_annotations(docs, bitmaps), results, ["n_words", "n_removed", "kept_text"]
    )


def find_repeated_windows(
    docs: DataFrame, window_words: int = WINDOW_WORDS, seed_words: int = SEED_WORDS
) -> DataFrame:
    """Return the document key and ``survivors``, the sorted word indices where duplicate full-length windows start.

    All levels run in a single query plan, so Spark shuffles the texts once and reuses that shuffle at each level.
    """
    if min(window_words, seed_words) < 1:
        raise ValueError("window_words and seed_words must be at least 1")
    ship_package(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    key_columns = document_key()[: len(find_minimal_key(docs))]
    lengths = [min(seed_words, window_words)]
    duplicates = _find_repeats_at_level(
        texts.select(*key_columns, "text"), lengths, window_words
    )
    while lengths[-1] < window_words:
        lengths = [*lengths, min(2 * lengths[-1], window_words)]
        candidate_docs = join_annotations(texts, duplicates, "inner").select(
            *key_columns, "text", "survivors"
        )
        duplicates = _find_repeats_at_level(candidate_docs, lengths, window_words)
    return duplicates


def _find_repeats_at_level(
    texts: DataFrame, lengths: Sequence[int], window_words: int
) -> DataFrame:
    """Return the start positions of duplicate candidates of length ``lengths[-1]`` for each document."""
    key_columns = get_key_columns(texts.columns)
    schema = ", ".join([_CANDIDATE_SCHEMA, *(f"{name} long" for name in key_columns)])
    # Row order determines which occurrences are counted globally, so sort to keep task retries deterministic.
    sorted_texts = texts.withColumn("text", text_or_empty()).sortWithinPartitions(
        *key_columns
    )
    candidates = sorted_texts.mapInArrow(
        lambda batches: _preaggregate_candidates(batches, lengths, window_words), schema
    )
    occurrences = F.count("*").over(Window.partitionBy("digest", "parent_digest"))
    run_length = F.greatest("known_repeats", (occurrences > 1).cast("int"))
    duplicates = candidates.withColumn("repeats", run_length).filter(
        F.col("repeats") > 0
    )
    starts = duplicates.select(
        *key_columns,
        F.explode(F.sequence("position", F.col("position") + F.col("repeats") - 1)),
    )
    return starts.groupBy(*key_columns).agg(
        F.sort_array(F.collect_set("col")).alias("survivors")
    )


def _preaggregate_candidates(
    batches: Iterator[pa.RecordBatch], lengths: Sequence[int], window_words: int
) -> Iterator[pa.RecordBatch]:
    """Generate a task's candidates and pre-aggregate them map-side, before the shuffle.

    A candidate that repeats within the task is a confirmed duplicate. At most two of its occurrences are shuffled by
    digest to represent it in the global count. The rest are run-length encoded and partitioned by document, so very
    common substrings do not cause skew.
    """
    cache = _DigestCache()
    for batch in batches:
        for chunk in (batch[row_slice] for row_slice in iter_row_slices(batch["text"])):
            rows, positions, digests, parent_digests = _generate_candidates(
                chunk, lengths, window_words
            )
            is_duplicate, needs_count = cache.count(digests, parent_digests)
            continues_run = np.zeros(len(rows), bool)
            continues_run[1:] = (
                ~needs_count[1:]
                & ~needs_count[:-1]
                & (np.diff(rows) == 0)
                & (np.diff(positions) == 1)
            )
            run_starts = np.flatnonzero(~continues_run)
            keys = {
                name: chunk[name].to_numpy()[rows[run_starts]]
                for name in get_key_columns(chunk.column_names)
            }
            yield pa.record_batch(
                {
                    "digest": np.where(
                        needs_count[run_starts],
                        digests[run_starts].view(np.int64),
                        sum(keys.values()) + rows[run_starts],
                    ),
                    "parent_digest": (parent_digests[run_starts] >> 32).astype(np.int32)
                    * needs_count[run_starts],
                    "position": positions[run_starts].astype(np.int32),
                    "known_repeats": np.diff(run_starts, append=len(rows)).astype(
                        np.int32
                    )
                    * is_duplicate[run_starts],
                    **keys,
                }
            )


class _DigestCache:
    """Fixed-size cache of per-task digest counts, capped at 2. An eviction only costs an extra shuffled row."""

    def __init__(self) -> None:
        self._digests = np.zeros(1 << _DIGEST_CACHE_BITS, np.uint64)
        self._times = np.zeros(1 << _DIGEST_CACHE_BITS, np.uint8)

    def count(
        self, digests: np.ndarray, parent_digests: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Record the occurrences and return two masks: known duplicates, and those needed for the global count."""
        keys, first_indices, inverse, counts = np.unique(
            digests + mix64(parent_digests), True, True, True
        )
        slots = (mix64(digests[first_indices]) >> (64 - _DIGEST_CACHE_BITS)).view(
            np.int64
        )
        prior_counts = self._times[slots] * (self._digests[slots] == keys)
        self._digests[slots] = keys
        is_cached = self._digests[slots] == keys
        self._times[slots[is_cached]] = np.minimum(prior_counts + counts, 2)[is_cached]
        needs_count = np.zeros(len(digests), bool)
        needs_count[first_indices[prior_counts < 2]] = True
        return (prior_counts + counts > 1)[inverse], needs_count


def _generate_candidates(
    batch: pa.RecordBatch, lengths: Sequence[int], window_words: int
) -> tuple[np.ndarray, ...]:
    """Return the row index, word index, hash and parent n-gram hash of each candidate of length ``lengths[-1]``."""
    spans = find_raw_words(batch["text"])
    hashes = WindowHashes(spans.hashes())
    windows = window_starts(spans.offsets, window_words)
    ngram_starts = _sliding_argmin(
        hashes.everywhere(lengths[0]), window_words - lengths[0] + 1
    )[windows]
    parent_digests = np.zeros(len(ngram_starts), np.uint64)
    for parent_length, length in zip(lengths, lengths[1:]):
        if length == lengths[-1]:
            duplicate_starts, offsets = flatten(batch["survivors"])
            is_duplicate = np.zeros(len(spans.starts), bool)
            is_duplicate[
                spans.offsets[offsets_to_row_indices(offsets)]
                + duplicate_starts.to_numpy()
            ] = True
            windows = windows[is_duplicate[ngram_starts]]
            ngram_starts = ngram_starts[is_duplicate[ngram_starts]]
            # Only full windows have the same parent at every occurrence; shorter n-grams can extend from either half.
            parent_digests = hashes.at(ngram_starts, parent_length) * np.uint64(
                length == window_words
            )
        can_extend_right = ngram_starts + length <= windows + window_words
        ngram_starts = np.where(
            can_extend_right,
            ngram_starts,
            np.maximum(ngram_starts + parent_length - length, windows),
        )
    ngram_starts, first_indices = np.unique(ngram_starts, return_index=True)
    rows = np.searchsorted(spans.offsets, ngram_starts, side="right") - 1
    return (
        rows,
        ngram_starts - spans.offsets[rows],
        hashes.at(ngram_starts, lengths[-1]),
        parent_digests[first_indices],
    )


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window. Ties resolve to the leftmost index."""
    minima = (hashes & ~_LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        minima = np.minimum(minima[:-step], minima[step:])
        current_size += step
    return (minima & _LOW_32_BITS_MASK).view(np.int64)
