"""One paid reply for each distinct text, however many files hold it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.functions import text as T
from docsift.operators import classify as C
from docsift.operators import extract as X
from docsift.operators import replies as R
from docsift.plans.reply_reports import _PARSED_CTE
from docsift.plans.unit_reports import EXTRACT_TEXT_SQL
from docsift.session import run_dir
from docsift.sinks import results as RS
from docsift.sinks import versions as VS
from docsift.tables import read_table

#: Parts of the texts that are committed one after the other.
PARTS = 4


def replay_calls(texts: DataFrame, calls: DataFrame) -> DataFrame:
    """``text_sha256, files, reply_id, category_id, calls, saved`` of texts ``(file_id, text_sha256)``.

    Calls ``(file_id, replied_at, reply_id, category_id)`` are usable if they have a
    category. The first usable one answers for all files with the text. Both steps
    are aggregates combined before the shuffle, so a text that very many files share
    is never gathered.
    """
    made = calls.join(texts, "file_id").select("text_sha256", F.struct("replied_at", "reply_id").alias("at"), "category_id")
    usable = F.when(F.col("category_id").isNotNull(), F.struct("at", "category_id"))
    first = made.groupBy("text_sha256").agg(F.min(usable).alias("first"), F.count("*").alias("made"))
    later = (made.join(first.where("first is not null").select("text_sha256", F.col("first.at").alias("until")), "text_sha256")
             .where("at > until").groupBy("text_sha256").agg(F.count("*").alias("saved")))
    files = texts.groupBy("text_sha256").agg(F.count("*").alias("files"))
    saved = F.coalesce("saved", F.lit(0))
    return files.join(first, "text_sha256", "left").join(later, "text_sha256", "left").select(
        "text_sha256", "files", F.col("first.at.reply_id").alias("reply_id"), F.col("first.category_id").alias("category_id"),
        (F.coalesce("made", F.lit(0)) - saved).alias("calls"), saved.alias("saved"))


def triage_shared_replies(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Replay the recorded model calls through a store of replies, and count the calls that it saves.

    The texts are split by their digest. Each part's answers are committed to ``store``
    before the next begins; a rerun after a stop goes on with the parts that are missing.
    """
    store = store or run_dir(spark, "shared-replies")
    files = read_table(spark, root, "doc_files").select("file_id", "path")
    units = read_table(spark, root, "doc_units").select("file_id", "pos", "text", "unit_kind")
    if not VS.committed(spark, f"{store}/texts"):
        read = X.extraction(files, units).where((F.col("status") == "ok") & T.has_text("head_text"))
        sent = F.sha2(T.limit_chars("head_text", C.DEFAULT_MAX_CHARS), 256)
        RS.write_table(read.select("file_id", sent.alias("text_sha256")), f"{store}/texts")
    if not VS.committed(spark, f"{store}/calls"):
        parsed = R.parse_verdicts(read_table(spark, root, "model_replies").select("file_id", "replied_at", "reply_id", "reply"))
        RS.write_table(R.coerce_category(parsed).select("file_id", "replied_at", "reply_id", "category_id"), f"{store}/calls")
    texts, calls = RS.read_back(spark, f"{store}/texts"), RS.read_back(spark, f"{store}/calls")
    for part in range(PARTS):
        if not VS.committed(spark, f"{store}/answers/part={part}"):
            own = texts.where(F.pmod(F.xxhash64("text_sha256"), F.lit(PARTS)) == part)
            RS.write_table(replay_calls(own, calls), f"{store}/answers/part={part}")
    return RS.read_back(spark, f"{store}/answers").drop("part")


TRIAGE_SHARED_REPLIES_SQL = f"""
WITH {_PARSED_CTE},
texts AS (
  SELECT file_id, sha256(substr(text, 1, 4000)) AS text_sha256 FROM ({EXTRACT_TEXT_SQL})
  WHERE status = 'ok' AND coalesce(regexp_matches(text, '{T.NON_WS}'), false)),
made AS (
  SELECT text_sha256, reply_id, CASE WHEN parsed AND coerced_id BETWEEN 1 AND 4 THEN coerced_id END AS category_id,
         row_number() OVER (PARTITION BY text_sha256 ORDER BY replied_at, reply_id) AS n
  FROM coerced JOIN texts USING (file_id)),
firsts AS (
  SELECT text_sha256, count(*) AS made, min(n) FILTER (WHERE category_id IS NOT NULL) AS n FROM made GROUP BY text_sha256)
SELECT t.text_sha256, t.files, m.reply_id, m.category_id,
       CAST(coalesce(f.n, f.made, 0) AS BIGINT) AS calls, CAST(coalesce(f.made - f.n, 0) AS BIGINT) AS saved
FROM (SELECT text_sha256, count(*) AS files FROM texts GROUP BY text_sha256) t
LEFT JOIN firsts f USING (text_sha256) LEFT JOIN made m ON m.text_sha256 = t.text_sha256 AND m.n = f.n
"""
