"""Column expressions for cleaning collected lyrics, names and dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LYRICS_SITE = "https://lyrics.example/"

# Unicode whitespace, plus the four ASCII separators that Python also treats as whitespace.
_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
# The range of full years that fit in a nanosecond timestamp, so pandas can load every corpus date.
_FIRST_YEAR, _LAST_YEAR = 1678, 2261


def strip_header(text: Column | str) -> Column:
    """Remove the provider's header: the first line and the line feeds after it. Single-line text is unchanged."""
    return F.regexp_replace(text, r"\A[^\n]*+\n+", "")


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of Unicode whitespace with a single space, without trimming."""
    return F.regexp_replace(text, f"{_SPACE}+", " ")


def strip_non_ascii(text: Column | str) -> Column:
    """Remove every character above U+007F, without transliterating."""
    return F.regexp_replace(text, r"[^\x00-\x7f]+", "")


def strip_annotations(text: Column | str) -> Column:
    """Remove annotations such as ``[Chorus]``, from a ``[`` to the next ``]`` on the same line."""
    # The second alternative consumes the rest of the line after an unclosed bracket, keeping the scan linear.
    return F.regexp_replace(text, r"\[[^\]\n]*+\]|(\[[^\n]*+)", "$1")


def extract_lyrics_body(text: Column | str) -> Column:
    """Normalize provider lyrics for comparison by removing the header and collapsing whitespace."""
    return collapse_whitespace(strip_header(text))


def plain_lyrics(body: Column | str) -> Column:
    """Convert a lyrics body to the corpus format: ASCII only, without section annotations."""
    return strip_annotations(strip_non_ascii(body))


def text_status(text: Column) -> Column:
    """Return ``empty`` for null or empty text, ``blank`` for whitespace-only text, and ``ok`` otherwise."""
    return (
        F.when(text.isNull() | (text == ""), "empty")
        .when(text.rlike(rf"\A{_SPACE}++\z"), "blank")
        .otherwise("ok")
    )


def name_key(name: Column | str) -> Column:
    """Normalize an artist or title into a join key by trimming and lowercasing it."""
    return F.lower(F.trim(name))


def page_url(
    artist: Column | str, title: Column | str, base_url: str = LYRICS_SITE
) -> Column:
    """Build the URL of a song's lyrics page, or return null if the artist or title is null."""
    slug = F.replace(F.concat(artist, F.lit("-"), title), F.lit(" "), F.lit("-"))
    return F.concat(F.lit(base_url), slug, F.lit("-lyrics"))


def release_year(date: Column) -> Column:
    """Extract the year from a ``yyyy``, ``yyyy-MM`` or ``yyyy-MM-dd`` date; null if invalid or out of range."""
    year = F.substring(date, 1, 4).try_cast("bigint")
    is_valid_date = (
        date.rlike(r"\A\d{4}(?:-\d\d){0,2}\z") & date.try_cast("date").isNotNull()
    )
    return F.when(is_valid_date & year.between(_FIRST_YEAR, _LAST_YEAR), year)


def date_form(date: Column) -> Column:
    """Return a release date's precision (``year``, ``month``, ``day``), or ``missing`` or ``invalid``."""
    return (
        F.when(date.isNull(), "missing")
        .when(release_year(date).isNull(), "invalid")
        .when(F.length(date) == len("yyyy"), "year")
        .when(F.length(date) == len("yyyy-MM"), "month")
        .otherwise("day")
    )
