"""Jobs over recorded chat-model replies: parsing, coercion, retries, audits.

The SQL constants state the same results for DuckDB, where the JSON
candidate, its keys and value types are read with DuckDB's JSON functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.operators import replies as R
from docsift.tables import read_table

# Python's whitespace, spelled for RE2 (DuckDB) as for Java (Spark).
_WS = r"[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

# Shared DuckDB view of each reply: candidate text, whether it is a verdict,
# and the JSON type of each key.
_PARSED_CTE = f"""
cand AS (
  SELECT *, CASE WHEN regexp_matches(reply, '(?s)\\{{.*\\}}')
                 THEN regexp_extract(reply, '(?s)\\{{.*\\}}', 0) END AS c
  FROM model_replies),
typed AS (
  SELECT *, CASE WHEN coalesce(json_valid(c), false) THEN
                   CASE WHEN json_type(c) = 'OBJECT'
                        THEN json_exists(c, '$.category_id') AND json_exists(c, '$.confidence')
                             AND json_exists(c, '$.explanation') ELSE false END
                 ELSE false END AS parsed
  FROM cand),
parsed AS (
  SELECT *,
    CASE WHEN parsed THEN json_type(c, '$.category_id') END AS id_type,
    CASE WHEN parsed THEN json_extract_string(c, '$.category_id') END AS id_text,
    CASE WHEN parsed THEN json_type(c, '$.confidence') END AS conf_type,
    CASE WHEN parsed THEN json_extract_string(c, '$.confidence') END AS conf_text
  FROM typed),
coerced AS (
  SELECT *,
    CASE WHEN id_type IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(id_text AS BIGINT)
         WHEN id_type = 'BOOLEAN' THEN CASE WHEN id_text = 'true' THEN 1 ELSE 0 END
         WHEN id_type = 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST(id_text AS DOUBLE)) AS BIGINT)
         WHEN id_type = 'VARCHAR' AND regexp_matches(id_text, '^{_WS}*[+-]?[0-9]+{_WS}*$')
           THEN TRY_CAST(regexp_replace(id_text, '{_WS}', '', 'g') AS BIGINT)
    END AS coerced_id,
    CASE WHEN conf_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(conf_text AS DOUBLE)
         WHEN conf_type = 'VARCHAR' AND regexp_matches(
              conf_text, '^{_WS}*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?{_WS}*$')
           THEN TRY_CAST(regexp_replace(conf_text, '{_WS}', '', 'g') AS DOUBLE)
    END AS conf
  FROM parsed)
"""


def _replies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_replies")


def parse_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Each reply's verdict fields, or parsed false with null fields."""
    parsed = R.parse_verdicts(_replies(spark, root).select("reply_id", "reply"))
    return parsed.select("reply_id", "parsed", "raw_category_id", "confidence", "explanation")


PARSE_VERDICTS_SQL = f"""
WITH {_PARSED_CTE}
SELECT reply_id, parsed,
       CASE WHEN parsed THEN json_extract(c, '$.category_id')::VARCHAR END AS raw_category_id,
       conf AS confidence,
       CASE WHEN parsed AND json_type(c, '$.explanation') = 'VARCHAR'
            THEN json_extract_string(c, '$.explanation') END AS explanation
FROM coerced
"""


def coerce_category(spark: SparkSession, root: str) -> DataFrame:
    """Per parsed reply: its category id as an integer 1..4, or invalid_category."""
    parsed = R.parse_verdicts(_replies(spark, root).select("reply_id", "reply"))
    return R.coerce_category(parsed.where(F.col("parsed"))).select(
        "reply_id", "category_id", "status")


COERCE_CATEGORY_SQL = f"""
WITH {_PARSED_CTE}
SELECT reply_id,
       CASE WHEN coerced_id BETWEEN 1 AND 4 THEN coerced_id END AS category_id,
       CASE WHEN coerced_id BETWEEN 1 AND 4 THEN 'ok' ELSE 'invalid_category' END AS status
FROM coerced WHERE parsed
"""


def error_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Fallback verdicts of failed calls and unparseable replies."""
    return R.error_verdicts(_replies(spark, root).select("reply_id", "file_id", "reply"))


ERROR_VERDICTS_SQL = f"""
WITH {_PARSED_CTE}
SELECT reply_id, file_id, CAST(4 AS BIGINT) AS category_id, 1.0::DOUBLE AS confidence,
       'Erreur de classification' AS explanation, 'model_error' AS status
FROM coerced WHERE NOT parsed
"""


def latest_reply_per_file(spark: SparkSession, root: str) -> DataFrame:
    """The reply that counts for each file: highest attempt, then highest reply_id."""
    return R.latest_reply(_replies(spark, root))


LATEST_REPLY_PER_FILE_SQL = """
SELECT file_id, reply_id, attempt, reply, error,
       CAST(count(*) OVER (PARTITION BY file_id) AS BIGINT) AS attempts
FROM model_replies
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY attempt DESC, reply_id DESC) = 1
"""


def retry_until_parsed(spark: SparkSession, root: str) -> DataFrame:
    """Per file: the first attempt with a readable verdict, or the last attempt."""
    return R.first_parsed_attempt(_replies(spark, root))


RETRY_UNTIL_PARSED_SQL = f"""
WITH {_PARSED_CTE},
ordered AS (
  SELECT file_id, attempt, reply_id, parsed,
         row_number() OVER (PARTITION BY file_id ORDER BY attempt, reply_id) AS n,
         count(*) OVER (PARTITION BY file_id) AS total
  FROM coerced),
firsts AS (
  SELECT file_id, coalesce(min(n) FILTER (WHERE parsed), max(total)) AS used_n
  FROM ordered GROUP BY file_id)
SELECT o.file_id, o.attempt AS used_attempt, o.reply_id, o.parsed, CAST(o.n AS BIGINT) AS tries
FROM ordered o JOIN firsts f ON o.file_id = f.file_id AND o.n = f.used_n
"""


def reply_shape_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per model: call errors, unparsed replies, bad ids and textual confidences."""
    return R.reply_shape_audit(_replies(spark, root).select("model", "reply"))


REPLY_SHAPE_AUDIT_SQL = f"""
WITH {_PARSED_CTE}
SELECT model, CAST(count(*) AS BIGINT) AS replies,
       CAST(count(*) FILTER (WHERE reply IS NULL) AS BIGINT) AS call_errors,
       CAST(count(*) FILTER (WHERE reply IS NOT NULL AND NOT parsed) AS BIGINT) AS unparsed,
       CAST(count(*) FILTER (WHERE parsed AND coalesce(coerced_id NOT BETWEEN 1 AND 4, true))
            AS BIGINT) AS bad_id,
       CAST(count(*) FILTER (WHERE parsed AND conf IS NULL) AS BIGINT) AS text_confidence
FROM coerced GROUP BY model
"""
