"""Vocabulary statistics for a corpus and for submitted texts."""

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from versemill.functions import arrays
from versemill.functions.cleaning import text_status
from versemill.functions.porter2 import stem
from versemill.functions.tokens import split_words, word_stems
from versemill.operators.embedding import WordTable
from versemill.operators.model import PreprocessingConfig
from versemill.operators.ordering import running_totals, top_per_group
from versemill.operators.profiles import ALL
from versemill.operators.rejects import drop_nulls
from versemill.runtime import materialize, ship_package

MIN_SUPPORT = 0.002
LOSSY_COUNTING_ERROR = 0.0005
# 2^14 registers give a standard error below 1%.
_SKETCH_BITS = 14
_OFFSET_BYTES = 4


def stem_counts(
    songs: DataFrame, stop_words: Collection[str], group: Column
) -> DataFrame:
    """Compute partial counts per ``group`` and ``stem`` for each Arrow batch of songs.

    ``occurrences`` is the term frequency, ``songs`` is the document frequency, ``forms`` lists the unstemmed words,
    and ``batch_total`` is the group's total stem count in the batch. Pre-aggregating during stemming avoids
    creating a Spark row for every token.
    """
    excluded_words = frozenset({*stop_words, ""})

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group_key in batch["group"].unique():
                counts = _count_stems(
                    batch["lyrics"].filter(pc.equal(batch["group"], group_key)),
                    excluded_words,
                )
                yield from counts.add_column(
                    0, "group", pa.repeat(group_key, len(counts))
                ).to_batches()

    ship_package(songs.sparkSession)
    return songs.select(group.alias("group"), "lyrics").mapInArrow(
        count_per_batch,
        "group string, stem string, occurrences bigint, songs bigint, forms array<string>, batch_total bigint",
    )


def _count_stems(texts: pa.Array, excluded_words: frozenset[str]) -> pa.Table:
    tokens, offsets = split_words(texts)
    words = tokens.dictionary_encode()
    # Excluded words map to a null stem, which is counted like any other and dropped at the end.
    stems = pa.array(
        [
            None if word in excluded_words else stem(word)
            for word in words.dictionary.to_pylist()
        ],
        pa.string(),
    )
    stems = stems.dictionary_encode(null_encoding="encode")
    word_stem_ids = stems.indices.to_numpy().astype(np.int64)
    token_stem_ids = word_stem_ids[words.indices.to_numpy()]
    stem_song_keys = np.sort(
        token_stem_ids * len(texts) + arrays.offsets_to_row_indices(offsets)
    )
    is_first_occurrence = np.diff(stem_song_keys, prepend=-1) > 0
    forms = words.dictionary.take(np.argsort(word_stem_ids))
    counts = pa.table(
        {
            "stem": stems.dictionary,
            "occurrences": np.bincount(token_stem_ids),
            "songs": np.bincount(stem_song_keys[is_first_occurrence] // len(texts)),
            "forms": arrays.to_lists(
                forms, arrays.counts_to_offsets(np.bincount(word_stem_ids))
            ),
        }
    ).drop_null()
    return counts.append_column(
        "batch_total", pa.repeat(pc.sum(counts["occurrences"]), len(counts))
    )


def vocabulary_counts(songs: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Rank stems by descending frequency, with their cumulative share of all occurrences."""
    partial_counts = stem_counts(songs, stop_words, F.lit(ALL))
    forms = partial_counts.select(
        "stem", "occurrences", "songs", F.posexplode("forms").alias("position", "form")
    )
    # Exploding repeats a stem's partial counts for each form, so sum only the first to avoid double counting.
    per_form = forms.groupBy("stem", "form").agg(
        *(
            F.sum(F.when(F.col("position") == 0, F.col(name))).alias(name)
            for name in ("occurrences", "songs")
        )
    )
    per_stem = per_form.groupBy("stem").agg(
        F.sum("occurrences").alias("occurrences"),
        F.sum("songs").alias("songs"),
        F.count("*").alias("word_forms"),
    )
    ranked = running_totals(
        per_stem,
        _descending_frequency_order(),
        {"place": F.lit(1), "covered": F.col("occurrences")},
    )
    running_share = (F.col("covered") / F.col("covered_overall")).alias("running_share")
    return ranked.select(*per_stem.columns, "place", running_share)


def top_stems_by_genre(
    songs: DataFrame, preprocessing: PreprocessingConfig, top_n: int = 20
) -> DataFrame:
    """Return each genre's most frequent stems. ``lift`` is a stem's genre share divided by its corpus share."""
    counts = _sum_occurrences(
        _genre_stem_counts(songs, preprocessing), "occurrences", "genre", "stem"
    )
    with_corpus_counts = counts.withColumn(
        "in_corpus", F.sum("occurrences").over(Window.partitionBy("stem"))
    )
    top_stems = top_per_group(
        with_corpus_counts, ["genre"], _descending_frequency_order(), top_n
    )
    # One row per listed genre, so an unpartitioned window and a broadcast are both safe.
    totals = _sum_occurrences(counts, "total", "genre")
    shares = F.broadcast(
        totals.withColumn(
            "genre_share", F.col("total") / F.sum("total").over(Window.partitionBy())
        )
    )
    lift = (F.col("occurrences") / F.col("in_corpus") / F.col("genre_share")).alias(
        "lift"
    )
    return top_stems.join(shares, "genre").select(
        "genre", "place", "stem", "occurrences", lift
    )


def frequent_stems(
    songs: DataFrame,
    preprocessing: PreprocessingConfig,
    min_support: float = MIN_SUPPORT,
    error: float = LOSSY_COUNTING_ERROR,
) -> DataFrame:
    """Find stems whose share of a genre is at least ``min_support``, using single-pass lossy counting.

    Each batch nulls out stems below ``error`` times its total, so it shuffles at most ``1 / error`` rows
    per genre. An ``estimate`` therefore undercounts by less than ``error * total_stems``:
    no frequent stem is missed, and none below ``min_support - error`` is reported.
    """
    partial_counts = _genre_stem_counts(songs, preprocessing)
    retained_stem = F.when(
        F.col("occurrences") >= error * F.col("batch_total"), F.col("stem")
    )
    counts = materialize(
        _sum_occurrences(
            partial_counts.withColumn("stem", retained_stem),
            "estimate",
            "genre",
            "stem",
        )
    )
    totals = counts.groupBy("genre").agg(F.sum("estimate").alias("total_stems"))
    # The totals have one row per listed genre, so they are safe to broadcast.
    candidates = drop_nulls(counts, "stem").join(F.broadcast(totals), "genre")
    return candidates.filter(
        F.col("estimate") >= (min_support - error) * F.col("total_stems")
    )


def distinct_estimates(
    songs: DataFrame, preprocessing: PreprocessingConfig
) -> DataFrame:
    """Count songs and estimate distinct artists, titles, texts and stems, per genre and overall.

    Only HyperLogLog sketches are shuffled, and the overall row is the union of the per-genre sketches.
    """

    def build_sketch(column: str) -> Column:
        # Hash values first, because a sketch would ignore the empty string.
        return F.hll_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), _SKETCH_BITS
        )

    source_cols = {"artists": "artist_name", "titles": "track_name", "texts": "lyrics"}
    per_genre = songs.groupBy(
        preprocessing.genres.listed(F.col("genre")).alias("genre")
    ).agg(
        F.count("*").alias("songs"),
        *(build_sketch(column).alias(name) for name, column in source_cols.items())
    )
    stem_sketches = (
        _genre_stem_counts(songs, preprocessing)
        .groupBy("genre")
        .agg(build_sketch("stem").alias("stems"))
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in (*source_cols, "stems")
    )
    sketches = per_genre.unionByName(stem_sketches, allowMissingColumns=True)
    return (
        sketches.rollup("genre")
        .agg(F.sum("songs").alias("songs"), *estimates)
        .fillna(ALL, ["genre"])
    )


def vocabulary_coverage(
    requests: DataFrame, stop_words: Collection[str], vocabulary: DataFrame
) -> DataFrame:
    """Compute the daily share of request stems found in ``vocabulary``, which must have distinct ``word`` values."""
    valid_requests = requests.filter(text_status(F.col("lyrics")) == "ok")
    daily_requests = valid_requests.select(
        "request_id", F.to_date("received_at").alias("request_day"), "lyrics"
    ).distinct()
    with_unknown_words = WordTable(vocabulary.select("word"), _OFFSET_BYTES).consult(
        daily_requests,
        word_stems("lyrics", stop_words),
        ["request_day"],
        _find_unknown_words,
        "stems int, unknown array<string>",
    )
    flagged = with_unknown_words.withColumn(
        "is_blind", F.size("unknown") == F.col("stems")
    )
    exploded = flagged.select(
        "request_day",
        "stems",
        "is_blind",
        F.posexplode_outer("unknown").alias("position", "word"),
    )
    is_first_request_row = F.coalesce("position", F.lit(0)) == 0
    daily_stats = exploded.groupBy("request_day").agg(
        F.count_if(is_first_request_row).alias("requests"),
        F.sum(F.when(is_first_request_row, F.col("stems"))).alias("stems"),
        F.count("word").alias("unknown_stems"),
        F.count_distinct("word").alias("distinct_unknown"),
        F.count_if(is_first_request_row & F.col("is_blind")).alias("blind_requests"),
    )
    return daily_stats.withColumn(
        "coverage", 1 - F.try_divide("unknown_stems", "stems")
    )


def _find_unknown_words(word_lists: pa.Array, vocabulary: pa.Table) -> pa.StructArray:
    words, offsets = arrays.flatten(word_lists)
    is_unknown = ~pc.is_in(words, vocabulary["word"]).to_numpy(zero_copy_only=False)
    unknown_words = arrays.to_lists(
        words.filter(is_unknown), arrays.counts_to_offsets(is_unknown)[offsets]
    )
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(offsets), pa.int32()), unknown_words], ["stems", "unknown"]
    )


def _descending_frequency_order() -> list[Column]:
    return [F.desc("occurrences"), F.asc("stem")]


def _genre_stem_counts(
    songs: DataFrame, preprocessing: PreprocessingConfig
) -> DataFrame:
    genre = preprocessing.genres.listed(F.col("genre"))
    return stem_counts(songs, preprocessing.stop_words, genre).withColumnRenamed(
        "group", "genre"
    )


def _sum_occurrences(counts: DataFrame, output_col: str, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(F.sum("occurrences").alias(output_col))
