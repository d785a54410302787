"""Reports that weigh documents against the whole corpus or against other settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.functions import text as T
from docsift.operators import classify as C
from docsift.operators import extract as X
from docsift.operators import keywords as K
from docsift.operators import triage as TR
from docsift.operators import units as U
from docsift.operators import verdicts as V
from docsift.plans.triage import TRIAGE_OFFLINE_LEXICON_SQL
from docsift.plans.unit_reports import EXTRACT_TEXT_SQL
from docsift.session import run_dir
from docsift.sinks import results as RS
from docsift.tables import read_table

KEYWORDS = 10
PAGE_LIMITS = (1, 2, 5, 10, 20)


def document_keywords(spark: SparkSession, root: str, k: int = KEYWORDS) -> DataFrame:
    """The ``k`` most telling words of each document, to stand beside its summary."""
    counts = RS.store(spark, K.term_counts(read_table(spark, root, "doc_units")), run_dir(spark, "term-counts"))
    return K.keywords(counts, k)


DOCUMENT_KEYWORDS_SQL = f"""
WITH units AS (SELECT DISTINCT file_id, pos, text FROM doc_units WHERE pos IS NOT NULL AND text IS NOT NULL),
terms AS (SELECT file_id, lower(unnest(regexp_extract_all(text, '\\p{{L}}+'))) AS term FROM units),
counts AS (SELECT file_id, term, count(*) AS occurrences FROM terms GROUP BY ALL),
spread AS (SELECT term, count(*) AS files FROM counts GROUP BY term),
scored AS (
  SELECT file_id, term, occurrences,
         round(occurrences * ln((SELECT count(DISTINCT file_id) FROM counts)::DOUBLE / files), 9) AS score
  FROM counts JOIN spread USING (term)),
ranked AS (
  SELECT file_id, CAST(row_number() OVER (PARTITION BY file_id ORDER BY score DESC, term) AS INTEGER) AS rank,
         term, occurrences, score
  FROM scored)
SELECT * FROM ranked WHERE rank <= {KEYWORDS}
"""


def page_limit_sweep(spark: SparkSession, root: str, limits: tuple[int, ...] = PAGE_LIMITS,
                     usual: int = U.DEFAULT_MAX_PAGES) -> DataFrame:
    """What each limit of pages costs in model calls and characters, and how many files it files elsewhere.

    Units are read once for all limits. Limits that leave a file's classified text as
    it is share one verdict, so most files are scored once.
    """
    files = read_table(spark, root, "doc_files").select("file_id", "path")
    units = read_table(spark, root, "doc_units").select("file_id", "pos", "text", "unit_kind")
    taxonomy = read_table(spark, root, "taxonomy")
    tried = tuple(sorted({*limits, usual}))
    sent = F.transform("texts", lambda text: F.struct(T.limit_chars(text, C.DEFAULT_MAX_CHARS).alias("text"),
                                                      T.is_blank(text).alias("blank")))
    texts = X.texts_within(files, units, tried).select("file_id", sent.alias("sent"))
    # A text gets the place of the first limit that has it.
    places = F.transform("sent", lambda one: F.array_position("sent", one).cast("int"))
    texts = RS.store(spark, texts.select("file_id", "sent", places.alias("places")), run_dir(spark, "limited-texts"))

    distinct = texts.select("file_id", F.posexplode("sent").alias("at", "one"), "places").where("places[at] = at + 1 and not one.blank")
    clean, _ = C.normalize_lexicon(read_table(spark, root, "lexicon"), taxonomy)
    scored = C.lexicon_verdicts(distinct.select(F.struct("file_id", (F.col("at") + 1).alias("place")).alias("key"), "one.text"),
                                clean, key="key")
    verdicts = scored.groupBy("key.file_id").agg(F.map_from_entries(F.collect_list(
        F.struct("key.place", "category_id"))).alias("verdicts"))

    def category(place) -> F.Column:
        return F.coalesce(F.try_element_at("verdicts", place), F.lit(C.FALLBACK_CATEGORY))

    judged = texts.join(verdicts, "file_id", "left")
    each = F.posexplode(F.transform("sent", lambda one: F.struct((~one.blank).alias("call"), F.char_length(one.text).alias("chars"))))
    rows = judged.select("verdicts", "places", F.col("places")[tried.index(usual)].alias("usual"), each.alias("at", "one"))
    changed = category(F.col("places")[F.col("at")]) != category(F.col("usual"))
    totals = rows.groupBy("at").agg(
        F.count("*").alias("files"), F.count_if("one.call").alias("model_calls"),
        F.sum(F.when(F.col("one.call"), F.col("one.chars"))).alias("chars_sent"), F.count_if(changed).alias("changed"))
    asked = spark.createDataFrame([(tried.index(limit), limit) for limit in limits], "at int, max_pages int")
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("files", "model_calls", "chars_sent", "changed")]
    return asked.join(totals, "at", "left").select("max_pages", *numbers)


def offline_model_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How often the offline lexicon files a document where the hosted model did, per pair of categories."""
    files = read_table(spark, root, "doc_files").select("file_id", "path")
    units = read_table(spark, root, "doc_units").select("file_id", "pos", "text", "unit_kind")
    taxonomy = read_table(spark, root, "taxonomy")
    extracted = RS.store(spark, X.extraction(files, units, units_required=("pdf", "word")), run_dir(spark, "extracted"))
    offline = TR.lexicon_outcomes(extracted, read_table(spark, root, "lexicon"), taxonomy).where("status = 'ok'")
    latest = V.latest_verdicts(read_table(spark, root, "verdict_log"), ("run_id", "category_id", "status")).where("status = 'ok'")
    model = latest.join(taxonomy.select("category_id").distinct(), "category_id", "left_semi")
    pairs = (model.select("file_id", F.col("category_id").alias("model_category_id"))
             .join(offline.select("file_id", F.col("category_id").alias("offline_category_id")), "file_id")
             .groupBy("model_category_id", "offline_category_id").agg(F.count("*").alias("files")))
    totals = pairs.groupBy("model_category_id").agg(F.sum("files").alias("total"))
    return pairs.join(totals, "model_category_id").select(
        "model_category_id", "offline_category_id", "files", (F.col("files") / F.col("total")).alias("share"))


OFFLINE_MODEL_AGREEMENT_SQL = f"""
WITH offline AS ({TRIAGE_OFFLINE_LEXICON_SQL}),
latest AS (
  SELECT * FROM verdict_log
  QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY run_id DESC) = 1),
pairs AS (
  SELECT l.category_id AS model_category_id, o.category_id AS offline_category_id, count(*) AS files
  FROM latest l JOIN taxonomy t ON t.category_id = l.category_id JOIN offline o USING (file_id)
  WHERE l.status = 'ok' AND o.status = 'ok' GROUP BY 1, 2)
SELECT *, files / sum(files) OVER (PARTITION BY model_category_id) AS share FROM pairs
"""


def _filed_texts(spark: SparkSession, root: str) -> DataFrame:
    """``file_id, category_id, text`` of readable files that the model's latest verdict put into a known category."""
    files = read_table(spark, root, "doc_files").select("file_id", "path")
    units = read_table(spark, root, "doc_units").select("file_id", "pos", "text", "unit_kind")
    latest = V.latest_verdicts(read_table(spark, root, "verdict_log"), ("run_id", "category_id", "status")).where("status = 'ok'")
    filed = latest.join(read_table(spark, root, "taxonomy"), "category_id", "left_semi")
    read = X.extraction(files, units).where("status = 'ok'")
    return read.join(filed.select("file_id", "category_id"), "file_id").select(
        "file_id", "category_id", T.limit_chars("head_text", C.DEFAULT_MAX_CHARS).alias("text"))


def suggest_lexicon_terms(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Per category, the terms that best set apart the documents filed there, and whether the lexicon knows them."""
    texts = _filed_texts(spark, root)
    held = texts.select("category_id", "file_id", F.explode(F.array_distinct(T.tokens("text"))).alias("term"))
    terms = K.telling_terms(RS.store(spark, held, run_dir(spark, "filed-terms")), "category_id", k)
    clean, _ = C.normalize_lexicon(read_table(spark, root, "lexicon"), read_table(spark, root, "taxonomy"))
    known = clean.select("category_id", "term", F.lit(True).alias("known"))
    return terms.join(known, ["category_id", "term"], "left").select(
        "category_id", "rank", "term", "documents", "score", F.coalesce("known", F.lit(False)).alias("known"))


SUGGEST_LEXICON_TERMS_SQL = f"""
WITH latest AS (
  SELECT * FROM verdict_log
  QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY run_id DESC) = 1),
held AS (
  SELECT DISTINCT l.category_id, file_id, unnest(regexp_extract_all(lower(substr(e.text, 1, 4000)), '\\p{{L}}+|@')) AS term
  FROM ({EXTRACT_TEXT_SQL}) e JOIN latest l USING (file_id) JOIN taxonomy t ON t.category_id = l.category_id
  WHERE e.status = 'ok' AND l.status = 'ok'),
totals AS (SELECT category_id, count(DISTINCT file_id) AS n FROM held GROUP BY 1),
counts AS (
  SELECT category_id, term, count(*) AS a, sum(count(*)) OVER (PARTITION BY term) - count(*) AS b FROM held GROUP BY 1, 2),
every AS (SELECT sum(n) AS t FROM totals),
cells AS (SELECT c.*, n, t - n AS m, t FROM counts c JOIN totals USING (category_id), every),
scored AS (
  SELECT category_id, term, a, round(2 * (
           a * ln(a * t / (n * (a + b)::DOUBLE))
           + CASE WHEN n > a THEN (n - a) * ln((n - a) * t / (n * (t - a - b)::DOUBLE)) ELSE 0 END
           + CASE WHEN b > 0 THEN b * ln(b * t / (m * (a + b)::DOUBLE)) ELSE 0 END
           + CASE WHEN m > b THEN (m - b) * ln((m - b) * t / (m * (t - a - b)::DOUBLE)) ELSE 0 END), 6) AS score
  FROM cells WHERE a * m > b * n),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY score DESC, term) AS rank FROM scored),
known AS (
  SELECT DISTINCT category_id, lower(regexp_replace(term, '^{T.WS}+|{T.WS}+$', '', 'g')) AS term
  FROM lexicon WHERE weight IS NOT NULL)
SELECT r.category_id, CAST(r.rank AS INTEGER) AS rank, r.term, r.a AS documents, r.score, k.term IS NOT NULL AS known
FROM ranked r LEFT JOIN known k ON k.category_id = r.category_id AND k.term = r.term WHERE r.rank <= 20
"""


def propose_categories(spark: SparkSession, root: str, proposals: int = 6, names: int = 3) -> DataFrame:
    """Split the catch-all category: groups of its documents by subject, each with a telling name.

    Documents are clustered by their weighted terms. A group is named after the terms
    that set it apart from the rest of the category. Groups of one document are no
    proposal. Returns ``proposal, name, documents, terms, example``; the example is
    the group's smallest file_id.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import BisectingKMeans
    from pyspark.ml.feature import IDF, HashingTF, Normalizer

    texts = _filed_texts(spark, root).where(F.col("category_id") == C.FALLBACK_CATEGORY)
    texts = RS.store(spark, texts.select("file_id", F.array_distinct(T.tokens("text")).alias("tokens")).where("size(tokens) > 0"),
                     run_dir(spark, "catch-all-terms"))
    if texts.isEmpty():
        return spark.createDataFrame([], "proposal int, name string, documents long, terms array<string>, example long")
    vectors = Pipeline(stages=[HashingTF(inputCol="tokens", outputCol="counts", numFeatures=1 << 12),
                               IDF(inputCol="counts", outputCol="weighted"), Normalizer(inputCol="weighted", outputCol="features")])
    rows = vectors.fit(texts).transform(texts)
    grouped = BisectingKMeans(k=proposals, seed=1, maxIter=10).fit(rows).transform(rows)
    grouped = RS.store(spark, grouped.select(F.col("prediction").alias("proposal"), "file_id", "tokens"), run_dir(spark, "proposals"))
    held = grouped.select("proposal", "file_id", F.explode("tokens").alias("term")).where(F.length("term") > 2)
    terms = K.telling_terms(held, "proposal", 10).groupBy("proposal").agg(
        F.sort_array(F.collect_list(F.struct("rank", "term"))).alias("ranked"))
    sizes = grouped.groupBy("proposal").agg(F.count("*").alias("documents"), F.min("file_id").alias("example")).where("documents > 1")
    return sizes.join(terms, "proposal").select(
        "proposal", F.array_join(F.slice("ranked.term", 1, names), "_").alias("name"), "documents",
        F.col("ranked.term").alias("terms"), "example")
