"""Extract lyrics from stored HTML pages."""

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column

from versemill.runtime import apply_arrow_udf

PRIMARY_CLASS = "lyrics"
FALLBACK_CLASS = "song body"

# Match all non-text markup. Any construct may be truncated at the end of the page.
_TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>script|style)(?=[\s/>]){_TAG_REST}.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)
      | (?P<div>/?div)(?=[\s/>])(?P<attributes>{_TAG_REST})>
      | /?[a-z]{_TAG_REST}>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_CLASS_TOKEN = re.compile(r"\S+", re.ASCII)
_EXTRACTION_RESULT_TYPE = pa.struct(
    [("container", pa.string()), ("page_text", pa.string())]
)


def page_lyrics(
    page: Column | str, primary: str = PRIMARY_CLASS, fallback: str = FALLBACK_CLASS
) -> Column:
    """Extract a page's lyrics as a struct of the matched ``container`` and its ``page_text``.

    Use the first ``div`` with the class token ``primary``, or else the first whose class is exactly
    ``fallback``. If neither exists, the container is ``none`` and the text is null. The result includes all text
    inside the ``div``, with entities decoded and comments, scripts and styles removed.
    """

    def extract_lyrics_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [_find_lyrics(page or "", primary, fallback) for page in pages.to_pylist()],
            _EXTRACTION_RESULT_TYPE,
        )

    return apply_arrow_udf(
        extract_lyrics_batch, "container string, page_text string", page
    )


def _find_lyrics(page: str, primary: str, fallback: str) -> tuple[str, str | None]:
    fallback_start = None
    for tag in _MARKUP.finditer(page):
        if _depth_change(tag) > 0:
            classes = _class_attribute(tag["attributes"])
            if primary in _CLASS_TOKEN.findall(classes):
                return "primary", "".join(_text_inside(page, tag.end()))
            if classes == fallback and fallback_start is None:
                fallback_start = tag.end()
    return (
        ("none", None)
        if fallback_start is None
        else ("fallback", "".join(_text_inside(page, fallback_start)))
    )


def _text_inside(page: str, position: int) -> Iterator[str]:
    depth = 1
    for tag in _MARKUP.finditer(page, position):
        yield html.unescape(page[position : tag.start()])
        position = tag.end()
        depth += _depth_change(tag)
        if depth == 0:
            return
    yield html.unescape(page[position:])


def _depth_change(tag: re.Match) -> int:
    return 0 if tag["div"] is None else -1 if tag["div"].startswith("/") else 1


def _class_attribute(attributes: str) -> str:
    for name, *value_groups in _ATTRIBUTE.findall(attributes):
        if name.lower() == "class":
            return html.unescape("".join(value_groups))
    return ""
