"""A small synthetic labelled corpus with genre-specific vocabulary."""

import random

from pyspark.sql import DataFrame, SparkSession

from tests.odd_tables import TEXTS
from versemill.operators.model import PreprocessingConfig

GENRE_KEYWORDS = {"pop": "gleam", "blues": "rain", "polka": "twirl"}
PREPARATION = PreprocessingConfig(frozenset({"the"}))


def verse(keyword: str, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join(
        f"{rng.choice([keyword, keyword, 'la'])}{rng.randrange(15)}" for _ in range(40)
    )


def make_toy_songs(spark: SparkSession, count: int = 300) -> DataFrame:
    """Generate songs in three genres, each with one word unique to that song, plus a few with no usable words."""
    genres = list(GENRE_KEYWORDS)
    rows = [
        (n, genres[n % 3], f"{verse(GENRE_KEYWORDS[genres[n % 3]], n)} the only{n}")
        for n in range(count)
    ]
    edge_case_rows = [(-1 - n, None, text) for n, text in enumerate(TEXTS)]
    return (
        spark.createDataFrame(
            rows + edge_case_rows, "row_id bigint, genre string, lyrics string"
        )
        .coalesce(2)
        .cache()
    )
