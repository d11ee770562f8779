"""Tests for lyrics extraction from web pages, using a full HTML parser as the reference."""

from html.parser import HTMLParser

from tests.comparison import apply_column_function, assert_same_rows, run_sql
from versemill.functions.web_pages import page_lyrics
from versemill.plans import collection
from versemill.plans.shared_sql import LYRICS_LOOKUP_CTE, url

FIRST_PAGES_SQL = (
    "(SELECT * FROM song_pages QUALIFY page_id = min(page_id) OVER (PARTITION BY url))"
)
URL = url("artist_name", "track_name")

# Synthetic pages, some deliberately malformed, mapped to the expected (container, page_text).
PAGES = {
    '<div class="x lyrics">a<br><div>b</div>&amp;c</div>d': ("primary", "ab&c"),
    '<div class="song body">no<div class=lyrics>yes</div></div>': ("primary", "yes"),
    "<DIV id=1 CLASS = 'song body'> a &#x27;&eacute;&nbsp;\r\n</DIV >b": (
        "fallback",
        " a 'é\u00a0\r\n",
    ),
    '<div class="lyrics"></div><div class="lyrics">second</div>': ("primary", ""),
    '<div class="lyrics">never <i>closed': ("primary", "never closed"),
    '<div class="lyrics">cut in a <a href="x': ("primary", "cut in a "),
    '<div class="lyrics">a<!-- </div> --><script>"</div>"</script><style>p{}</STYLE>b</div>': (
        "primary",
        "ab",
    ),
    '<div class="lyrics"><a title="a > </div>">1 < 2</a> &am<b>p; &amp;lt;</div>': (
        "primary",
        "1 < 2 &amp; &lt;",
    ),
    '<script>"<div class=lyrics>"</script><!-- <div class="lyrics">': ("none", None),
    '<div class="Lyrics"><div class="lyrics-header"><div class="body song"><span class="lyrics">': (
        "none",
        None,
    ),
    '<div data-class="lyrics" title="class=lyrics"><divider class="lyrics">': (
        "none",
        None,
    ),
    None: ("none", None),
}


class DivCollector(HTMLParser):
    """HTML parser that collects the class and text of every div."""

    def __init__(self):
        super().__init__()
        self.divs, self.open_divs = [], []

    def handle_starttag(self, tag, attrs):
        if tag == "div":
            self.open_divs.append([])
            self.divs.append((dict(attrs).get("class") or "", self.open_divs[-1]))

    def handle_endtag(self, tag):
        if tag == "div" and self.open_divs:
            self.open_divs.pop()

    def handle_data(self, data):
        if self.cdata_elem not in ("script", "style"):
            for text_parts in self.open_divs:
                text_parts.append(data)


def reference_extract_lyrics(html):
    parser = DivCollector()
    parser.feed(html or "")
    parser.close()
    primary = [
        ("primary", "".join(text_parts))
        for classes, text_parts in parser.divs
        if "lyrics" in classes.split()
    ]
    fallback = [
        ("fallback", "".join(text_parts))
        for classes, text_parts in parser.divs
        if classes == "song body"
    ]
    return [*primary, *fallback, ("none", None)][0]


def fetch_sql_rows(sql, data_dir):
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def test_page_lyrics_handles_html_edge_cases(spark):
    assert apply_column_function(spark, page_lyrics, PAGES) == list(PAGES.values())


def test_page_lyrics_accepts_custom_classes(spark):
    pages = ['<div class="a verse">x</div>', '<div class="a b">y</div>']
    actual = apply_column_function(
        spark, lambda page: page_lyrics(page, "verse", "a b"), pages
    )
    assert actual == [("primary", "x"), ("fallback", "y")]


def test_extract_page_text(spark, any_dir):
    expected = [
        (page_id, *reference_extract_lyrics(html))
        for page_id, html in fetch_sql_rows(
            "SELECT page_id, html FROM song_pages", any_dir
        )
    ]
    assert_same_rows(collection.extract_page_text(spark, any_dir), expected)


def test_attach_page_text(spark, any_dir):
    songs_sql = f"(SELECT DISTINCT row_id, {URL} AS url FROM raw_songs)"
    joined_rows = fetch_sql_rows(
        f"SELECT row_id, url, page_id, html FROM {songs_sql} LEFT JOIN {FIRST_PAGES_SQL} USING (url)",
        any_dir,
    )
    assert_same_rows(
        collection.attach_page_text(spark, any_dir),
        [(*row, reference_extract_lyrics(html)[1]) for *row, html in joined_rows],
    )


def test_fill_lyrics_from_pages(spark, any_dir):
    def coalesce_lyrics(lyrics, html):
        candidates = [("lookup", lyrics), ("page", reference_extract_lyrics(html)[1])]
        return next(
            (candidate for candidate in candidates if candidate[1] is not None),
            ("none", None),
        )

    sql = f"""WITH {LYRICS_LOOKUP_CTE} SELECT DISTINCT artist_name, track_name, lyrics, html
        FROM looked_up LEFT JOIN {FIRST_PAGES_SQL} ON url = {URL}"""
    expected = [
        (artist, title, *coalesce_lyrics(lyrics, html))
        for artist, title, lyrics, html in fetch_sql_rows(sql, any_dir)
    ]
    assert_same_rows(collection.fill_lyrics_from_pages(spark, any_dir), expected)
