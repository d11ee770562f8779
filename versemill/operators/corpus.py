"""Clean, deduplicate and merge songs.

The order of the cleaning steps matters. The header is removed while line breaks are still present.
Whitespace is collapsed before non-ASCII characters are removed, so a non-breaking space still separates words.
Songs with invalid dates are dropped before deduplication, so they cannot displace valid ones. Punctuation is
stripped after deduplication, so lyrics that differ only in punctuation are both retained.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versemill.functions.cleaning import extract_lyrics_body, plain_lyrics, release_year
from versemill.functions.genres import Genres
from versemill.operators.joins import salted_lookup
from versemill.operators.lyrics import SONG_KEY, provider_texts, with_song_key
from versemill.operators.ordering import Order, keep_first, number_rows
from versemill.operators.rejects import drop_nulls
from versemill.operators.tracks import LISTING_ORDER
from versemill.runtime import materialize, materialize_as_table

SONG_COLUMNS = ("artist_name", "track_name", "release_date", "genre", "lyrics")


def project_columns(
    songs: DataFrame, columns: Sequence[str] = SONG_COLUMNS
) -> DataFrame:
    """Select ``columns`` (case-sensitive), raising a ``ValueError`` that lists any missing ones."""
    missing = [name for name in columns if name not in songs.columns]
    if missing:
        raise ValueError(f"the corpus lacks the columns: {', '.join(missing)}")
    return songs.select(*columns)


def tag_genre(songs: DataFrame, genre: str) -> DataFrame:
    """Label every row with the given genre."""
    return songs.withColumn("genre", F.lit(genre))


def text_digest(text: Column | str) -> Column:
    """Return the binary SHA-256 digest, used in place of the full text for equality comparisons."""
    return F.unhex(F.sha2(text, 256))


def normalize_and_filter_songs(raw_songs: DataFrame) -> DataFrame:
    """Extract the release year and lyrics body, dropping songs that lack either. Empty lyrics are retained."""
    with_year = raw_songs.withColumn(
        "release_date", release_year(F.col("release_date"))
    )
    return drop_nulls(with_year, "release_date", "lyrics").withColumn(
        "lyrics", extract_lyrics_body("lyrics")
    )


def dedup_text(songs: DataFrame, order_by: Order = ("row_id",)) -> DataFrame:
    """Deduplicate by exact lyrics, keeping the first song and adding the group size as ``copies``."""
    return keep_first(songs, ["lyrics"], order_by, F.count("*").alias("copies"))


def dedup_title(songs: DataFrame, order_by: Order = ("row_id",)) -> DataFrame:
    """Deduplicate by exact title regardless of artist, keeping the first song."""
    return keep_first(songs, ["track_name"], order_by)


def unique_songs(
    digests: DataFrame, order_by: Order, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate rows by ``text`` digest and then by title, within each ``group_cols`` group."""
    return keep_first(
        keep_first(digests, [*group_cols, "text"], order_by),
        [*group_cols, "track_name"],
        order_by,
    )


def clean_songs(
    raw_songs: DataFrame, order_by: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Apply all cleaning steps. Rows with equal ``order_by`` values must be exact duplicates, and only one is kept.

    Deduplication runs on digests and titles, and full lyrics are then fetched only for the retained rows.
    """
    digests = normalize_and_filter_songs(raw_songs).select(
        *order_by, "track_name", text_digest("lyrics").alias("text")
    )
    retained_keys = materialize_as_table(
        unique_songs(digests, order_by).select(*order_by), "winners"
    )
    songs = (
        raw_songs.join(retained_keys, list(order_by), "left_semi")
        .dropDuplicates(list(order_by))
        .select(*raw_songs.columns)
    )
    return songs.withColumns(_cleaning_expressions())


def collect_songs(
    listings: DataFrame, lyrics_lookup: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Join track listings to their lyrics and clean the result, independently for each ``group_cols`` group.

    All listings of a track match the same lyrics, so only the first with a valid date can be retained. Deduplicating
    the listings beforehand avoids join skew. As in ``clean_songs``, full lyrics are fetched only for the retained rows.
    """
    dated_listings = listings.select(
        *LISTING_ORDER, "artist_name", "track_name", "release_date", "genre"
    ).filter(release_year(F.col("release_date")).isNotNull())
    tracks = keep_first(
        with_song_key(dated_listings), [*SONG_KEY, *group_cols], LISTING_ORDER
    )
    digests = provider_texts(
        lyrics_lookup, text_digest(extract_lyrics_body("lyrics")).alias("text")
    )
    matched = tracks.join(drop_nulls(digests, "text"), SONG_KEY).drop(*SONG_KEY)
    deduped = materialize_as_table(
        unique_songs(matched, LISTING_ORDER, group_cols).drop("text"), "winners"
    )
    songs = deduped.join(lyrics_lookup.select("lyrics_id", "lyrics"), "lyrics_id")
    return songs.select(*LISTING_ORDER, *SONG_COLUMNS).withColumns(
        _cleaning_expressions()
    )


def _cleaning_expressions() -> dict[str, Column]:
    return {
        "release_date": release_year(F.col("release_date")),
        "lyrics": plain_lyrics(extract_lyrics_body("lyrics")),
    }


def union_sources(base: DataFrame, new: DataFrame) -> DataFrame:
    """Union both DataFrames by column name, prepending a ``source`` column set to ``base`` or ``new``."""
    return base.select(F.lit("base").alias("source"), "*").unionByName(
        new.select(F.lit("new").alias("source"), "*")
    )


def merge_corpora(
    base: DataFrame, new: DataFrame, new_order_by: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Append new songs to a base corpus and assign every row a zero-based ``row_no``.

    Base songs come first, ordered by ``row_id``, then new songs, ordered by the integer ``new_order_by`` columns. Both
    sort keys must be unique. Nothing is cleaned or deduplicated, so a song in both sources appears twice. Only the keys
    are sorted; the lyrics are joined to their row numbers lazily, when the result is read.
    """

    def with_sort_key(songs: DataFrame, order_by: Sequence[str]) -> DataFrame:
        return project_columns(songs, [*order_by, *SONG_COLUMNS]).select(
            F.array(*order_by).alias("_rank"), *SONG_COLUMNS
        )

    combined = union_sources(
        with_sort_key(base, ["row_id"]), with_sort_key(new, new_order_by)
    )
    key_cols = ["source", "_rank"]
    row_numbers = materialize_as_table(
        number_rows(combined.select(*key_cols), "row_no", key_cols), "row-numbers"
    )
    return combined.join(row_numbers, key_cols).select(
        "row_no", "source", *SONG_COLUMNS
    )


def dedup_outcomes(songs: DataFrame) -> DataFrame:
    """Return each song's ``outcome`` when deduplicating by text and then by title.

    ``winner_id`` identifies the row retained at the step that dropped the song, or the song itself if it was kept.
    """
    digests = materialize(
        songs.select("row_id", text_digest("lyrics").alias("text"), "track_name")
    )
    text_deduped = materialize(keep_first(digests, ["text"], ["row_id"]))
    title_deduped = dedup_title(text_deduped.drop("text"))
    is_duplicate = F.col("row_id") != F.col("winner_id")
    text_outcomes = (
        _join_winner_ids(digests, text_deduped, "text")
        .filter(is_duplicate)
        .withColumn("outcome", F.lit("same_text"))
    )
    title_outcomes = _join_winner_ids(
        text_deduped, title_deduped, "track_name"
    ).withColumn("outcome", F.when(is_duplicate, "same_title").otherwise("kept"))
    return text_outcomes.unionByName(title_outcomes).select(
        "row_id", "outcome", "winner_id"
    )


def _join_winner_ids(songs: DataFrame, deduped: DataFrame, key_col: str) -> DataFrame:
    # Wrap the key in a struct to make the join null-safe, so null keys form a group like any other.
    join_key = F.struct(key_col).alias("group")
    retained_ids = deduped.select(join_key, F.col("row_id").alias("winner_id"))
    return salted_lookup(
        songs.select(join_key, "row_id"), retained_ids, ["group"], ["row_id"]
    ).drop("group")


def cleaning_funnel(raw_songs: DataFrame, genres: Genres) -> DataFrame:
    """Count the rows remaining per genre after each step of ``clean_songs``."""
    projected = raw_songs.select(
        "row_id",
        genres.listed(F.col("genre")).alias("genre"),
        "track_name",
        release_year(F.col("release_date")).isNotNull().alias("is_dated"),
        text_digest(extract_lyrics_body("lyrics")).alias("text"),
    )
    songs = materialize(
        projected.groupBy(*projected.columns).agg(F.count("*").alias("deliveries"))
    )
    is_valid = F.col("is_dated") & F.isnotnull("text")
    text_deduped = keep_first(
        songs.filter(is_valid).drop("is_dated", "deliveries"), ["text"], ["row_id"]
    )
    funnel = songs.groupBy("genre").agg(
        F.sum("deliveries").alias("delivered"),
        F.count("*").alias("songs"),
        F.count_if("is_dated").alias("dated"),
        F.count_if(is_valid).alias("with_text"),
    )
    for step, deduped in {
        "unique_text": text_deduped,
        "unique_title": dedup_title(text_deduped),
    }.items():
        funnel = funnel.join(
            deduped.groupBy("genre").agg(F.count("*").alias(step)), "genre", "left"
        )
    return funnel.fillna(0)
