"""Tests that compare the approximate reports with exact results."""

import itertools
import math

from tests.comparison import run_sql
from versemill.plans import corpus, text
from versemill.plans.shared_sql import SONG_TEXTS_CTE, STEMS_CTE, TOKENS_CTE, listed


def get_exact_results_by_genre(sql, folder):
    return {
        row.pop("genre"): row
        for row in run_sql(sql, folder).to_pylist(maps_as_pydicts="strict")
    }


def test_distinct_counts_are_within_three_percent(spark, any_dir):
    expected = get_exact_results_by_genre(
        f"""WITH {SONG_TEXTS_CTE}, {STEMS_CTE}
        SELECT coalesce(class, 'all') AS genre, count(DISTINCT row_id) AS songs, count(DISTINCT artist_name) AS artists,
            count(DISTINCT track_name) AS titles, count(DISTINCT lyrics) AS texts,
            count(DISTINCT nullif(stem, '')) AS stems
        FROM (SELECT *, {listed("genre")} AS class FROM base_songs)
        LEFT JOIN stems ON id = row_id GROUP BY ROLLUP (class)""",
        any_dir,
    )
    estimates = text.approx_corpus_counts(spark, any_dir).collect()
    assert {row.genre: row.songs for row in estimates} == {
        genre: row["songs"] for genre, row in expected.items()
    }
    for row in estimates:
        for column, exact_count in expected[row.genre].items():
            assert abs(row[column] - exact_count) <= 0.03 * exact_count


def test_length_quantiles_are_within_rank_tolerance(spark, any_dir):
    expected = get_exact_results_by_genre(
        f"""WITH {SONG_TEXTS_CTE}, {TOKENS_CTE}
        SELECT coalesce(class_genre, 'all') AS genre, list_sort(list(len([t FOR t IN tokens IF t <> '']))) AS lengths
        FROM texts JOIN tokenized USING (id) GROUP BY ROLLUP (class_genre)""",
        any_dir,
    )
    quantiles = corpus.approx_length_quantiles(spark, any_dir).collect()
    assert sorted(row[:2] for row in quantiles) == sorted(
        itertools.product(expected, (1, 25, 50, 75, 90, 99))
    )
    for row in quantiles:
        lengths = expected[row.genre]["lengths"]
        rank = len(lengths) * row.pct / 100
        tolerance = 0.001 * len(lengths) + 1
        assert row.songs == len(lengths)
        assert (
            row.words
            in lengths[
                max(math.ceil(rank - tolerance), 1) - 1 : math.floor(rank + tolerance)
            ]
        )


def test_frequent_stems_satisfy_error_bounds(spark, any_dir):
    expected = get_exact_results_by_genre(
        f"""WITH {SONG_TEXTS_CTE}, {STEMS_CTE}
        SELECT class_genre AS genre, count(*) AS total, histogram(stem) AS counts
        FROM texts JOIN stems USING (id) WHERE stem <> '' GROUP BY class_genre""",
        any_dir,
    )
    estimates = text.approx_frequent_stems(spark, any_dir).collect()
    for row in estimates:
        total = expected[row.genre]["total"]
        exact_count = expected[row.genre]["counts"].pop(row.stem)
        assert (
            row.total_stems == total
            and exact_count >= 0.0015 * total
            and 0 <= exact_count - row.estimate < 0.0005 * total
        )
    for genre_stats in expected.values():
        assert (
            max(genre_stats["counts"].values(), default=0)
            < 0.002 * genre_stats["total"]
        )
