"""DuckDB SQL fragments shared by the ``*_sql`` modules. The ``*_CTE`` constants are bodies of ``WITH`` clauses."""

_WHITESPACE_PATTERN = r"[\t-\r\x1c-\x20\x85\p{Z}]"
_SHORT_SYLLABLE_PATTERN = ".*[^aeiouy][aeiouy][^aeiouywxY]|[aeiouy][^aeiouy]"


def key(name: str) -> str:
    """Return SQL that normalizes a name into a trimmed, lowercase join key."""
    return f"lower(trim({name}, ' '))"


def strip_header(text: str) -> str:
    """Return SQL that removes the header line from a text."""
    return rf"regexp_replace({text}, '\A[^\n]*\n+', '')"


def body(text: str) -> str:
    """Return SQL that removes the header line and collapses whitespace."""
    return f"regexp_replace({strip_header(text)}, '{_WHITESPACE_PATTERN}+', ' ', 'g')"


def to_plain_text(text: str) -> str:
    """Return SQL that removes non-ASCII characters and bracketed section markers."""
    return rf"regexp_replace(regexp_replace({text}, '[^\x00-\x7f]', '', 'g'), '\[.*?\]', '', 'g')"


def year(date: str) -> str:
    """Return SQL that extracts the year from a release date, yielding NULL for invalid or out-of-range dates."""
    return f"""CASE
        WHEN regexp_full_match({date}, '[0-9]{{4}}(-[0-9]{{2}}){{0,2}}') AND left({date}, 4) BETWEEN '1678' AND '2261'
        THEN year(try_cast(left({date} || '-01-01', 10) AS DATE)) END"""


def status(text: str) -> str:
    """Return SQL that classifies a request's text as ``empty``, ``blank`` or ``ok``."""
    return f"""CASE
        WHEN coalesce({text}, '') = '' THEN 'empty' WHEN regexp_full_match({text}, '{_WHITESPACE_PATTERN}+') THEN 'blank'
        ELSE 'ok' END"""


def url(artist: str, title: str) -> str:
    """Return SQL that builds the URL of a song's lyrics page."""
    return f"'https://lyrics.example/' || replace({artist} || '-' || {title}, ' ', '-') || '-lyrics'"


def listed(genre: str) -> str:
    """Return SQL that maps any genre not in ``genre_labels`` to ``unknown``."""
    return f"CASE WHEN {genre} IN (SELECT known.genre FROM genre_labels known) THEN {genre} ELSE 'unknown' END"


def build_cleaning_ctes(table: str, order: str, within: str = "NULL") -> str:
    """Build one CTE per song cleaning step: ``dated``, ``with_text``, ``unique_text`` and ``unique_title``."""
    return f"""
converted AS (SELECT * REPLACE ({year("release_date")} AS release_date, {body("lyrics")} AS lyrics) FROM {table}),
dated AS (SELECT * FROM converted WHERE release_date IS NOT NULL),
with_text AS (SELECT * FROM dated WHERE lyrics IS NOT NULL),
unique_text AS (SELECT * FROM with_text QUALIFY row_number() OVER (PARTITION BY {within}, lyrics ORDER BY {order}) = 1),
unique_title AS (
    SELECT * FROM unique_text QUALIFY row_number() OVER (PARTITION BY {within}, track_name ORDER BY {order}) = 1
)"""


LISTINGS_CTE = f"""
item_lists AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.tracks.items') END AS items FROM search_pages
),
items AS (
    SELECT *, unnest(json_extract(items, '$[*]')) AS item, unnest(range(json_array_length(items)::BIGINT)) AS item_index
    FROM item_lists
),
entries AS (
    SELECT page_id, item_index::INT AS item_pos, item ->> '$.artists[0].name' AS artist_name,
        item ->> '$.name' AS track_name, item ->> '$.album.release_date' AS release_date, genre, page_offset, fetched_at
    FROM items
),
listings AS (
    SELECT *, {key("artist_name")} AS artist_key, {key("track_name")} AS title_key FROM entries
    WHERE artist_name IS NOT NULL AND track_name IS NOT NULL AND release_date IS NOT NULL
)"""

LYRICS_LOOKUP_CTE = f"""{LISTINGS_CTE},
provider AS (
    SELECT {key("artist_name")} AS artist_key, {key("track_name")} AS title_key, lyrics_id, lyrics FROM lyrics_lookup
    QUALIFY row_number() OVER (PARTITION BY artist_key, title_key ORDER BY lyrics_id) = 1
),
looked_up AS (SELECT * FROM listings LEFT JOIN provider USING (artist_key, title_key))"""

SONG_TEXTS_CTE = f"""
texts AS (SELECT row_id AS id, *, {listed("genre")} AS class_genre FROM base_songs WHERE lyrics IS NOT NULL)"""

REQUEST_TEXTS_CTE = f"""
requests AS (SELECT DISTINCT request_id AS id, *, {status("lyrics")} AS status FROM genre_requests),
texts AS (SELECT * FROM requests WHERE status = 'ok')"""

# Requires a preceding ``texts`` CTE.
TOKENS_CTE = r"""
cleansed AS (
    SELECT id, regexp_replace(
        regexp_replace(trim(lyrics, ' '), '[^A-Za-z0-9_\t-\r ]', '', 'g'), '[\t-\r ]{2,}', ' ', 'g'
    ) AS cleaned_lyrics
    FROM texts
),
tokenized AS (
    SELECT *, CASE
        WHEN regexp_full_match(cleaned_lyrics, '[\t-\r ]') THEN []
        ELSE regexp_split_to_array(regexp_replace(lower(cleaned_lyrics), '[\t-\r ]\z', ''), '[\t-\r ]') END AS tokens
    FROM cleansed
),
all_tokens AS (SELECT id, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS token_no FROM tokenized),
kept_tokens AS (SELECT * FROM all_tokens ANTI JOIN stop_words USING (word))"""

# Requires a preceding ``texts`` CTE. Reimplements the Porter2 stemmer as one CTE per step over the distinct words.
STEMS_CTE = rf"""{TOKENS_CTE},
marked AS (SELECT DISTINCT word, regexp_replace(word, '(^|[aeiouy])y', '\1Y', 'g') AS w FROM kept_tokens),
regions AS (
    SELECT *, length(regexp_extract(w, '^(gener|commun|arsen|.*?[aeiouy][^aeiouy]|.*)')) AS r1,
        r1 + length(regexp_extract(substr(w, r1 + 1), '^(.*?[aeiouy][^aeiouy]|.*)')) AS r2
    FROM marked
),
step_1a AS (
    SELECT * REPLACE (CASE
        WHEN regexp_full_match(w, '.*sses|..+ie[ds]') THEN left(w, -2)
        WHEN regexp_full_match(w, '.*ie[ds]|.*[aeiouy].*[^us]s') THEN left(w, -1)
        ELSE w END AS w)
    FROM regions
),
step_1b AS (
    SELECT * EXCLUDE (root) REPLACE (CASE
        WHEN regexp_full_match(w, '.*eed(ly)?') THEN if(length(root) > r1, root || 'e', w)
        WHEN root = w OR NOT regexp_matches(root, '[aeiouy]') THEN w
        WHEN regexp_matches(root, '(at|bl|iz)$') THEN root || 'e'
        WHEN regexp_matches(root, '(bb|dd|ff|gg|mm|nn|pp|rr|tt)$') THEN left(root, -1)
        WHEN length(root) = r1 AND regexp_full_match(root, '{_SHORT_SYLLABLE_PATTERN}') THEN root || 'e'
        ELSE root END AS w)
    FROM (SELECT *, w AS singular, regexp_replace(w, '(ed|edly|ing|ingly)$', '') AS root FROM step_1a)
),
step_1c AS (SELECT * REPLACE (regexp_replace(w, '(.[^aeiouy])[yY]$', '\1i') AS w) FROM step_1b),
step_2 AS (
    SELECT * EXCLUDE (suffix) REPLACE (CASE
        WHEN suffix = '' OR length(w) - length(suffix) < r1 THEN w
        WHEN suffix IN ('ogi', 'li') AND NOT regexp_matches(w, '(logi|[cdeghkmnrt]li)$') THEN w
        ELSE left(w, -length(suffix)) || CASE
            WHEN suffix IN ('enci', 'anci', 'abli') THEN left(suffix, -1) || 'e'
            WHEN suffix IN ('izer', 'ization') THEN 'ize'
            WHEN suffix IN ('ational', 'ation', 'ator') THEN 'ate'
            WHEN suffix IN ('iveness', 'iviti') THEN 'ive'
            WHEN suffix IN ('biliti', 'bli') THEN 'ble'
            ELSE regexp_extract(suffix, '^(tion|ent|al|ful|ous|og|less)') END
        END AS w)
    FROM (
        SELECT *, regexp_extract(w, '(tional|enci|anci|abli|entli|izer|ization|ational|ation|ator|alism|aliti|alli'
            || '|fulness|ousli|ousness|iveness|iviti|biliti|bli|ogi|fulli|lessli|li)$') AS suffix
        FROM step_1c
    )
),
step_3 AS (
    SELECT * EXCLUDE (suffix) REPLACE (CASE
        WHEN suffix = '' OR length(w) - length(suffix) < if(suffix = 'ative', r2, r1) THEN w
        ELSE left(w, -length(suffix)) || if(suffix = 'ational', 'ate', regexp_extract(suffix, '^(tion|al|ic)'))
        END AS w)
    FROM (SELECT *, regexp_extract(w, '(tional|ational|alize|icate|iciti|ical|ful|ness|ative)$') AS suffix FROM step_2)
),
step_4 AS (
    SELECT * EXCLUDE (root) REPLACE (if(length(root) < r2 OR regexp_matches(w, '[^st]ion$'), w, root) AS w)
    FROM (
        SELECT *, regexp_replace(
            w, '(al|ance|ence|er|ic|able|ible|ant|ement|ment|ent|ism|ate|iti|ous|ive|ize|ion)$', ''
        ) AS root
        FROM step_3
    )
),
step_5 AS (
    SELECT * REPLACE (CASE
        WHEN regexp_matches(w, '(e|ll)$') AND length(w) > r2 THEN left(w, -1)
        WHEN w LIKE '%e' AND length(w) > r1 AND NOT regexp_full_match(left(w, -1), '{_SHORT_SYLLABLE_PATTERN}') THEN left(w, -1)
        ELSE w END AS w)
    FROM step_4
),
stemmed AS (
    SELECT word, CASE
        WHEN length(word) < 3 OR word IN ('sky', 'news', 'howe', 'atlas', 'cosmos', 'bias', 'andes') THEN word
        WHEN singular IN ('inning', 'outing', 'canning', 'herring', 'earring', 'proceed', 'exceed', 'succeed')
        THEN singular
        ELSE coalesce(irregular, replace(w, 'Y', 'y')) END AS stem
    FROM step_5 LEFT JOIN (
        VALUES ('skis', 'ski'), ('skies', 'sky'), ('dying', 'die'), ('lying', 'lie'), ('tying', 'tie'), ('idly', 'idl'),
            ('gently', 'gentl'), ('ugly', 'ugli'), ('early', 'earli'), ('only', 'onli'), ('singly', 'singl')
    ) exceptions(word, irregular) USING (word)
),
stems AS (SELECT * FROM kept_tokens JOIN stemmed USING (word))"""

# Requires a preceding ``texts`` CTE. Produces one row per text and vector dimension.
FEATURES_CTE = f"""{STEMS_CTE},
bags AS (SELECT id, stem, count(*) AS repeats FROM stems GROUP BY ALL),
entries AS (
    SELECT word AS stem, unnest(vector)::DOUBLE AS entry, generate_subscripts(vector, 1) AS dimension FROM model_vectors
),
sums AS (SELECT id, dimension, sum(repeats * entry) AS total FROM bags JOIN entries USING (stem) GROUP BY ALL),
lengths AS (SELECT id, count(stem) AS stems FROM texts LEFT JOIN stems USING (id) GROUP BY id),
slots AS (SELECT *, unnest(generate_series(1, (SELECT max(dimension) FROM entries))) AS dimension FROM lengths),
features AS (
    SELECT id, dimension, coalesce(total / stems, 0) AS feature FROM slots LEFT JOIN sums USING (id, dimension)
)"""

# Requires a preceding ``texts`` CTE. Produces the saved model's genre probabilities and prediction for each text.
PREDICTIONS_CTE = f"""{FEATURES_CTE},
weights AS (
    SELECT genre, label, intercept, unnest(coefficients) AS weight, generate_subscripts(coefficients, 1) AS dimension
    FROM model_weights
),
odds AS (
    SELECT id, genre, label, exp(intercept + sum(weight * feature)) AS odds
    FROM features JOIN weights USING (dimension) GROUP BY id, genre, label, intercept
),
chances AS (SELECT id, genre, label, odds / sum(odds) OVER (PARTITION BY id) AS probability FROM odds),
answers AS (
    SELECT id, first(genre ORDER BY probability DESC, label) AS predicted_genre, max(probability) AS top_probability,
        map(list(genre ORDER BY label), list(probability ORDER BY label)) AS probabilities
    FROM chances GROUP BY id
)"""
