"""Small edge-case datasets for every input table. All names, texts and malformed files are synthetic."""

import json
from datetime import datetime
from pathlib import Path

import numpy as np

from tests.comparison import write_parquet_table
from versemill.functions.genres import DEFAULT_GENRES

BIG_ID = 1 << 40
EARLY = datetime(2025, 3, 1, 23, 59, 59)
MIDNIGHT = datetime(2025, 3, 2)
LATE = datetime(2025, 3, 9, 12)
TEXTS = [
    *(None, "", " ", "\u00a0\u3000\x1c", "\u200b", "?!", "- -", "the a", "тихо"),
    *(
        "- Rain rain\vRUNNING -",
        "it's don't skies",
        "rain\u00a0sky  ponies\n",
        "\trun run sky",
        "run " * 3000,
    ),
]
VOCABULARY = ["rain", "run", "sky", "poni", "dont", "nothing"]


def item(title, artist="Ann", date="2020"):
    return {
        "name": title,
        "artists": [{"name": artist}, {"name": "Guest"}],
        "album": {"release_date": date},
    }


def page(*items) -> str:
    return json.dumps({"tracks": {"items": items, "total": len(items)}})


def _make_search_pages():
    bodies = [
        page(
            item("Intro", date="soon"),
            None,
            item(None),
            item("One", None),
            item("Two", date=None),
            item("", "", ""),
        ),
        page(
            item(" INTRO "),
            item("Intro", "Éva"),
            item("Lost"),
            item("Silent"),
            item("A B", "C"),
            item("B", "C A"),
        ),
        page(
            *[item("Intro", date="1999-12")] * 250,
            {"name": "Bare"},
            {**item("Solo"), "artists": []},
            item("Echo"),
        ),
        *(
            page(),
            page(item("Cut"))[:-1],
            page(item("Tail")) + " x",
            page(item("Twice")) + "," + page(),
        ),
        *(
            None,
            "",
            "7",
            "null",
            f"[{page(item('Listed'))}]",
            "{'tracks': {'items': []}}",
            '{"tracks": {}}',
            "<html>",
        ),
    ]
    genres = ("pop", "Pop")
    return [
        (BIG_ID + n, genres[n % 2], 50 * n, LATE if n < 2 else EARLY, body)
        for n, body in enumerate(bodies)
    ]


def _make_corpus_files():
    header = "artist_name,track_name,release_date,genre,lyrics"
    contents = [
        *(None, "", "\ufeff", "\n\r\n", header, "Genre,lyrics\npop,la\nshort\n"),
        f'\ufeff{header}\r\n\r\n a ,"x, ""y""",0012,pop,"one\r\n\r\ntwo"\r\n,"",1990.0,,NA\r\n""\r\na,b,1,c,d,e',
        'lyrics,n,genre,"release_date",x,track_name,artist_name,blank\n'
        'c:\\,-3,null,1234567890123456789,1e5,"""",z,\nla,+4,rock,-5,.5,t,z,""\n\n',
    ]
    return [
        (file_id, (EARLY, MIDNIGHT)[file_id % 2], content)
        for file_id, content in enumerate(contents)
    ]


def _make_fold_scores():
    probabilities = [
        None,
        [1.0],
        [0.35, 0.65],
        [0.125] * 8,
        [0.0] * 8 + [1.0],
        [0.3, 0.7, 0.0],
        [0.1] * 10,
    ]
    return [
        (
            10 * text_id + grid_id,
            text_id,
            grid_id,
            text_id % 3,
            text_id % 9,
            float(text_id * grid_id % 9),
            probabilities[(text_id + grid_id) % 7],
            timestamp,
        )
        for text_id, timestamp in enumerate([EARLY, LATE, MIDNIGHT] * 9)
        for grid_id in (0, 1, 5)
        if (text_id + grid_id) % 4
    ] + [(BIG_ID, BIG_ID, 7, 0, 8, 8.0, None, LATE)]


def _make_tables() -> dict[str, list[tuple]]:
    rng = np.random.default_rng(0)
    artist_titles = [
        ("Ann", "Intro"),
        (" ann", "intro "),
        ("ÉVA", "Intro"),
        (None, "Nameless"),
        ("Bo", None),
        ("Cy", None),
    ]
    genres = ["pop", "Pop", None, "unknown", "hip hop", "rock ", "jazz"]
    dates = [
        "2019",
        "2020-02-29",
        "2019-07",
        "2019-02-29",
        "1677",
        "2262-01",
        "2019 ",
        "2019\n",
        "",
        None,
        "٢٠١٩",
    ]
    raw_songs = [
        *(
            (n, "Di", f"Dated {n}", date, "rock", f"head\nverse {n}", EARLY)
            for n, date in enumerate(dates)
        ),
        *(
            (
                20 + n,
                *artist_title,
                "2001",
                genres[n],
                f"h\n\n[x{n}] la\u00a0é",
                MIDNIGHT,
            )
            for n, artist_title in enumerate(artist_titles)
        ),
        (30, "Ed", "Taken text", "2001", "pop", "other head\n[x2] la é", EARLY),
        (31, "Ed", "No text", "2001", "pop", None, EARLY),
        (32, "Ed", "Empty", "2001", "blues", "", LATE),
        (-BIG_ID, "Ann", "Intro", "2001", None, 'NA\r"\\', LATE),
    ]
    return {
        "search_pages": _make_search_pages(),
        "lyrics_lookup": [
            (5, "ann", "intro", "Header\n\n[Verse] la\u00a0lá"),
            (BIG_ID, "Ann", "Intro", "A later text"),
            (6, " ÉVA", "Intro", "Header\r\n\r\nanother"),
            (7, "Ann", "Silent", None),
            (8, "Ann", "Silent", "Too late"),
            (9, None, "Lost", "Nameless"),
            (10, "", "", ""),
            (11, "Ann", "Echo", "Other header\n[Verse] la lá"),
        ],
        "song_pages": [
            (1, "https://lyrics.example/Ann-Lost-lyrics", None),
            (
                2,
                "https://lyrics.example/Ann-Lost-lyrics",
                '<div class="lyrics">second copy</div>',
            ),
            (
                3,
                "https://lyrics.example/Ann-Silent-lyrics",
                '<div class="song body"></div>',
            ),
            (
                4,
                "https://lyrics.example/Ann-Intro-lyrics",
                "<div class=lyrics>a &amp; b",
            ),
            (5, "https://lyrics.example/c-a-b-lyrics", "<p>wrong case</p>"),
        ],
        "raw_songs": raw_songs + raw_songs[-3:] * 4,
        "base_songs": [
            (
                BIG_ID - n,
                *artist_titles[n % 6],
                (1999, None, -5, 2000)[n % 4],
                genres[n % 7],
                text,
                None,
                None,
            )
            for n, text in enumerate(TEXTS + TEXTS[::-1] + ["rain"] * 25)
        ],
        "corpus_files": _make_corpus_files(),
        "genre_requests": [
            (n, (EARLY, MIDNIGHT)[n > 8], text) for n, text in enumerate(TEXTS)
        ]
        * 2,
        "fold_scores": _make_fold_scores(),
        "genre_labels": [(genre, label) for label, genre in enumerate(DEFAULT_GENRES)][
            ::-1
        ],
        "stop_words": [("the",), ("a",), ("its",), ("don't",)],
        "model_vectors": [
            (word, (rng.normal(size=6) * (word != "nothing")).tolist())
            for word in VOCABULARY
        ],
        "model_weights": [
            (genre, label, float(label in (2, 4)), rng.normal(size=6).tolist())
            for label, genre in enumerate(DEFAULT_GENRES)
        ][::-1],
    }


def write_edge_case_tables(folder: Path) -> None:
    for name, rows in _make_tables().items():
        write_parquet_table(folder / f"{name}.parquet", name, rows)
