"""Jobs over a table of document texts: word counts, caps, sentences, verdicts.

Texts come from ``documents`` (doc_id, text). A table stored as one row
group is read by a single task, so text-heavy jobs spread it over the cores
first (``spread``); a large, many-file table is left as it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.functions import text as T
from docsift.operators import classify as C
from docsift.operators import prompts as PR
from docsift.operators import sentences as S
from docsift.session import run_dir, spread
from docsift.sinks import results as RS
from docsift.tables import read_table

MAX_CHARS = C.DEFAULT_MAX_CHARS
LIMIT_WORDS = 100

_NON_WS = T.NON_WS


def _texts(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "documents").select("doc_id", "text"))


def classify_texts(spark: SparkSession, root: str) -> DataFrame:
    """One verdict per document from the offline lexicon classifier."""
    return C.classify_texts(_texts(spark, root), read_table(spark, root, "lexicon"),
                            read_table(spark, root, "taxonomy"))


# Shared DuckDB statement of the lexicon classifier over a (doc_id, text) view
# named ``texts``.
LEXICON_VERDICTS_CTE = f"""
lex AS (
  SELECT l.category_id, lower(regexp_replace(l.term, '^{T.WS}+|{T.WS}+$', '', 'g')) AS term,
         max(l.weight) AS weight
  FROM lexicon l JOIN taxonomy t USING (category_id)
  WHERE l.term IS NOT NULL AND l.weight IS NOT NULL
    AND lower(regexp_replace(l.term, '^{T.WS}+|{T.WS}+$', '', 'g')) <> ''
  GROUP BY 1, 2),
blank AS (
  SELECT doc_id, text, NOT coalesce(regexp_matches(text, '{_NON_WS}'), false) AS is_blank
  FROM texts),
toks AS (
  SELECT doc_id, unnest(regexp_extract_all(lower(substr(text, 1, 4000)), '\\p{{L}}+|@')) AS term
  FROM blank WHERE NOT is_blank),
scores AS (
  SELECT doc_id, category_id, sum(weight) AS score FROM toks JOIN lex USING (term)
  GROUP BY 1, 2),
best AS (
  SELECT doc_id, category_id, score, sum(score) OVER (PARTITION BY doc_id) AS total
  FROM scores
  QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, category_id) = 1),
verdicts AS (
  SELECT b.doc_id,
         CASE WHEN b.is_blank THEN 4 ELSE coalesce(s.category_id, 4) END::BIGINT AS category_id,
         CASE WHEN b.is_blank THEN 1.0 ELSE s.score::DOUBLE / s.total END::DOUBLE AS confidence,
         CASE WHEN b.is_blank THEN 'empty' ELSE 'ok' END AS status
  FROM blank b LEFT JOIN best s USING (doc_id))
"""

CLASSIFY_TEXTS_SQL = f"""
WITH texts AS (SELECT doc_id, text FROM documents), {LEXICON_VERDICTS_CTE}
SELECT v.doc_id, v.category_id, t.category, v.confidence, v.status
FROM verdicts v LEFT JOIN taxonomy t USING (category_id)
"""


def normalize_lexicon(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The cleaned lexicon: trimmed lower-case terms, largest weight per pair.

    The clean table is written to ``out/lexicon`` and every dropped row, with
    its reason, to ``out/quarantine``.
    """
    clean, dropped = C.normalize_lexicon(read_table(spark, root, "lexicon"),
                                         read_table(spark, root, "taxonomy"))
    out = out or run_dir(spark, "lexicon")
    RS.write_table(dropped, f"{out}/quarantine")
    return RS.store(spark, clean, f"{out}/lexicon")


NORMALIZE_LEXICON_SQL = f"""
SELECT l.category_id, lower(regexp_replace(l.term, '^{T.WS}+|{T.WS}+$', '', 'g')) AS term,
       CAST(max(l.weight) AS INTEGER) AS weight
FROM lexicon l JOIN taxonomy t USING (category_id)
WHERE l.term IS NOT NULL AND l.weight IS NOT NULL
  AND lower(regexp_replace(l.term, '^{T.WS}+|{T.WS}+$', '', 'g')) <> ''
GROUP BY 1, 2
"""


def lexicon_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon rows dropped by cleaning, each with the reason."""
    _, dropped = C.normalize_lexicon(read_table(spark, root, "lexicon"),
                                     read_table(spark, root, "taxonomy"))
    return dropped


def build_prompts(spark: SparkSession, root: str) -> DataFrame:
    """The two chat messages for every non-blank document."""
    texts = _texts(spark, root).where(T.has_text("text"))
    return PR.build_prompts(texts, read_table(spark, root, "taxonomy"))


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of whitespace-separated words of each document."""
    return _texts(spark, root).select("doc_id", T.word_count("text").alias("words"))


WORD_COUNT_SQL = f"""
SELECT doc_id, CAST(len(regexp_extract_all(text, '{_NON_WS}+')) AS BIGINT) AS words FROM documents
"""


def limit_words(spark: SparkSession, root: str, max_words: int = LIMIT_WORDS) -> DataFrame:
    """Each document capped at ``max_words`` words."""
    capped, shortened = T.limit_words("text", max_words)
    return _texts(spark, root).select("doc_id", capped.alias("text"), shortened.alias("shortened"))


LIMIT_WORDS_SQL = f"""
SELECT doc_id,
       CASE WHEN len(regexp_extract_all(text, '{_NON_WS}+')) > 100
            THEN array_to_string(regexp_extract_all(text, '{_NON_WS}+')[1:100], ' ')
            ELSE text END AS text,
       coalesce(len(regexp_extract_all(text, '{_NON_WS}+')) > 100, false) AS shortened
FROM documents
"""


def limit_chars(spark: SparkSession, root: str, max_chars: int = MAX_CHARS) -> DataFrame:
    """Each document cut to its first ``max_chars`` code points."""
    capped = T.limit_chars("text", max_chars)
    return _texts(spark, root).select("doc_id", capped.alias("text"),
                                      F.length(capped).cast("long").alias("chars"))


LIMIT_CHARS_SQL = """
SELECT doc_id, substr(text, 1, 4000) AS text, CAST(length(substr(text, 1, 4000)) AS BIGINT) AS chars
FROM documents
"""


def split_sentences(spark: SparkSession, root: str) -> DataFrame:
    """Sentence pieces of each document at literal full stop plus space."""
    return S.split_sentences(_texts(spark, root)).select(
        "doc_id", F.col("pos").cast("int"), "sentence")


SPLIT_SENTENCES_SQL = """
SELECT doc_id, CAST(generate_subscripts(string_split(text, '. '), 1) - 1 AS INTEGER) AS pos,
       unnest(string_split(text, '. ')) AS sentence
FROM documents
"""
