"""Common table expressions shared by the DuckDB statements of the jobs.

DuckDB reads the same Parquet files as views named after the tables.  The
text-cleaning statements are built from the same fold table, punctuation
and stop list as the Spark expressions, so they state the cleaning rules
independently of Spark's implementation.
"""

from presswire.functions.stopwords import ENGLISH_STOP_WORDS
from presswire.functions.text import _EXPANSIONS, ASCII_PUNCTUATION, FOLD_TABLE


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _fold_sql(expr: str) -> str:
    out = f"translate({expr}, {_quote(''.join(FOLD_TABLE))}, {_quote(''.join(FOLD_TABLE.values()))})"
    for src, dst in _EXPANSIONS.items():
        out = f"replace({out}, {_quote(src)}, {_quote(dst)})"
    return out


WHITESPACE_SQL = "'[\\t-\\r\\x1c-\\x20]+'"
STOP_LIST_SQL = "[" + ", ".join(_quote(w) for w in ENGLISH_STOP_WORDS) + "]"


def normalize_sql(expr: str) -> str:
    digits_and_punct = ASCII_PUNCTUATION + "0123456789"
    return f"translate(lower({_fold_sql(expr)}), {_quote(digits_and_punct)}, {_quote(' ' * len(ASCII_PUNCTUATION))})"


def fold_sql(expr: str) -> str:
    return _fold_sql(expr)

ARTICLE_ROWS = """
article_rows AS (
    SELECT page_id, fetched_at, position::INTEGER AS position,
           r.id AS article_id, r.sectionName AS section,
           CASE WHEN regexp_full_match(r.webPublicationDate,
                    '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                THEN try_strptime(r.webPublicationDate, '%Y-%m-%dT%H:%M:%SZ') AT TIME ZONE 'UTC'
           END AS published_at,
           r.fields.headline AS headline, r.fields.bodyText AS body,
           r.fields IS NULL AS fields_missing, page_status
    FROM (SELECT page_id, fetched_at, response.status AS page_status,
                 generate_subscripts(response.results, 1) - 1 AS position,
                 unnest(response.results) AS r
          FROM news_pages)
)"""

CURRENT_ARTICLES = ARTICLE_ROWS + """,
current_articles AS (
    SELECT article_id, section, published_at, headline, body, page_id, fetched_at, n_copies
    FROM (SELECT *, row_number() OVER (PARTITION BY article_id
                                       ORDER BY fetched_at DESC, page_id ASC, position ASC) AS rn,
                 count(*) OVER (PARTITION BY article_id) AS n_copies
          FROM article_rows WHERE article_id IS NOT NULL)
    WHERE rn = 1
)"""

DISTINCT_MESSAGES = """
distinct_messages AS (
    SELECT DISTINCT ON (topic, partition, "offset") *
    FROM news_messages
)"""

DECODED_MESSAGES = DISTINCT_MESSAGES + """,
decoded_text AS (
    SELECT *, CASE WHEN value IS NULL THEN NULL
                   WHEN NOT (try(decode(value)) IS NOT NULL) THEN NULL
                   ELSE decode(value) END AS s
    FROM distinct_messages
),
decoded_messages AS (
    SELECT *,
           CASE WHEN value IS NULL THEN 'null_value'
                WHEN s IS NULL THEN 'invalid_utf8'
                WHEN strpos(s, '||') = 0 THEN 'no_delimiter'
                WHEN NOT regexp_full_match(split_part(s, '||', 1), '-?[0-9]{1,18}') THEN 'bad_label'
           END AS error,
           CASE WHEN s IS NOT NULL AND strpos(s, '||') > 0
                     AND regexp_full_match(split_part(s, '||', 1), '-?[0-9]{1,18}')
                THEN split_part(s, '||', 1)::BIGINT END AS label,
           CASE WHEN s IS NOT NULL AND strpos(s, '||') > 0
                THEN substr(s, strpos(s, '||') + 2) END AS text
    FROM decoded_text
)"""

DEDUPED_LOG = """
deduped_log AS (
    SELECT log_id, model, partition, "offset", msg_time, indexed_at, label, prediction, probability, n_writes
    FROM (SELECT *, row_number() OVER (PARTITION BY model, partition, "offset"
                                       ORDER BY indexed_at DESC, log_id DESC) AS rn,
                 count(*) OVER (PARTITION BY model, partition, "offset") AS n_writes
          FROM prediction_log)
    WHERE rn = 1
)"""


CLEANED_TEXT = CURRENT_ARTICLES + """,
composed AS (
    SELECT article_id, section, headline || body AS text FROM current_articles
    WHERE headline IS NOT NULL AND body IS NOT NULL
),
normalized AS (SELECT article_id, section, """ + normalize_sql("text") + """ AS normalized FROM composed),
stopped AS (
    SELECT article_id, section, normalized,
           list_filter(regexp_split_to_array(normalized, """ + WHITESPACE_SQL + """),
                       lambda x: x <> '' AND NOT list_contains(""" + STOP_LIST_SQL + """, x)) AS kept
    FROM normalized
),
lexicon AS (SELECT word, min(lemma) AS lemma FROM lemma_lexicon GROUP BY word),
positions AS (SELECT article_id, unnest(kept) AS w, generate_subscripts(kept, 1) AS i FROM stopped),
lemmatized AS (
    SELECT p.article_id, string_agg(coalesce(l.lemma, p.w), ' ' ORDER BY p.i) AS t
    FROM positions p LEFT JOIN lexicon l ON l.word = p.w GROUP BY p.article_id
),
cleaned AS (
    SELECT s.article_id, s.section, s.normalized, array_to_string(s.kept, ' ') AS stopped_text,
           coalesce(m.t, '') AS cleaned_text
    FROM stopped s LEFT JOIN lemmatized m USING (article_id)
),
tokens AS (
    SELECT article_id, section, cleaned_text,
           list_filter(regexp_split_to_array(lower(cleaned_text), """ + WHITESPACE_SQL + """), lambda x: x <> '') AS words
    FROM cleaned
)"""
