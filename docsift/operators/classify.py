"""Verdicts for texts: blank check, character cap, offline lexicon classifier.

The offline classifier stands in for a hosted chat model. A lexicon row
``(category_id, term, weight)`` adds ``weight`` to its category for every
occurrence of ``term`` among a text's tokens. The highest total wins, ties go
to the lowest category id, and the confidence is the winner's share of all
points. A text that matches nothing falls back to the catch-all category
with no confidence.

Scoring explodes each capped text into tokens, joins the lexicon and sums the
weights per text in aggregates that Spark combines map-side; only a few numbers per text are
shuffled. Category names are joined from the taxonomy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsift.functions import text as T
from docsift.session import spread

FALLBACK_CATEGORY = 4
BLANK_EXPLANATION = "Document vide"
ERROR_EXPLANATION = "Erreur de classification"
DEFAULT_MAX_CHARS = 4000


def normalize_lexicon(lexicon: DataFrame, taxonomy: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean a lexicon; return (clean rows, dropped rows with a reason).

    Terms are stripped of whitespace at both ends and lower-cased. Rows with
    a null or empty term, a null weight or a category missing from the
    taxonomy are dropped; a repeated (category, term) keeps its largest
    weight.
    """
    known = taxonomy.select("category_id", F.lit(True).alias("_known")).distinct()
    marked = (lexicon.join(known, "category_id", "left")
              .withColumn("term_clean", F.lower(T.strip_ws("term")))
              .withColumn(
                  "reason",
                  F.when(F.col("term").isNull(), "null_term")
                  .when(F.col("term_clean") == "", "empty_term")
                  .when(F.col("weight").isNull(), "null_weight")
                  .when(~F.coalesce(F.col("_known"), F.lit(False)), "unknown_category")))
    dropped = marked.where(F.col("reason").isNotNull()).select(
        "category_id", "term", "weight", "reason")
    # A semi-join lets Spark see how small the result is, so that it is broadcast where it can be.
    term = F.lower(T.strip_ws("term"))
    clean = (lexicon.where(F.col("weight").isNotNull() & (term != "")).join(taxonomy, "category_id", "left_semi")
             .groupBy("category_id", term.alias("term"))
             .agg(F.max("weight").cast("int").alias("weight")))
    return clean, dropped


def lexicon_verdicts(texts: DataFrame, clean_lexicon: DataFrame,
                     key: str = "doc_id", text_col: str = "text",
                     fallback: int = FALLBACK_CATEGORY, carry: tuple[str, ...] = ()) -> DataFrame:
    """Score each text row with a cleaned lexicon: (key, *carry, category_id, confidence).

    Tokens are exploded and joined to the lexicon, which Spark broadcasts if its
    size allows. Weights are summed per text and category and then per text, both
    combined map-side, so a shuffle never carries a text or its tokens.
    Columns in ``carry`` (one value per key) are kept.
    """
    terms = clean_lexicon.select("term", "category_id", "weight")
    tokens = texts.select(key, *carry, F.explode_outer(T.tokens(F.col(text_col))).alias("term"))
    hits = tokens.join(terms, "term", "left")
    kept = [F.max(c).alias(c) for c in carry]
    per_pair = hits.groupBy(key, "category_id").agg(*kept, F.sum("weight").alias("_score"))
    scored = per_pair.groupBy(key).agg(
        *kept,
        F.max(F.when(F.col("category_id").isNotNull(), F.struct(
            F.col("_score").alias("s"), (-F.col("category_id")).alias("c")))).alias("_best"),
        F.sum("_score").alias("_total"))
    matched = F.col("_best").isNotNull()
    return scored.select(
        key, *carry,
        F.when(matched, -F.col("_best.c")).otherwise(F.lit(fallback)).cast("long").alias("category_id"),
        F.when(matched, F.try_divide(F.col("_best.s").cast("double"),
                                     F.col("_total").cast("double"))).alias("confidence"))


def blank_verdicts(texts: DataFrame, key: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows whose text is null or whitespace only, each with the blank verdict."""
    return (texts.where(T.is_blank(text_col))
            .select(key,
                    F.lit(FALLBACK_CATEGORY).cast("long").alias("category_id"),
                    F.lit(1.0).alias("confidence"),
                    F.lit(BLANK_EXPLANATION).alias("explanation"),
                    F.lit("empty").alias("status")))


def taxonomy_names(taxonomy: DataFrame) -> dict[int, str]:
    """Category id to name, for prompts and folders, which need one entry for each category."""
    rows = taxonomy.select("category_id", "category").collect()
    return {int(r[0]): r[1] for r in rows if r[0] is not None}


def taxonomy_categories(taxonomy: DataFrame) -> list[int]:
    """Category ids that a reply may choose from."""
    return sorted(taxonomy_names(taxonomy))


def classify_texts(texts: DataFrame, lexicon: DataFrame, taxonomy: DataFrame,
                   key: str = "doc_id", text_col: str = "text",
                   max_chars: int = DEFAULT_MAX_CHARS, summarizer=None) -> DataFrame:
    """Exactly one verdict per text row.

    Blank texts (tested on the whole text) get the catch-all category at
    confidence 1.0 and status ``empty``. Others are optionally summarized,
    cut to ``max_chars`` code points and scored by the lexicon; their status
    is ``ok``. The category name comes from the taxonomy.

    ``summarizer`` maps (key, text) rows to (key, text, shortened) rows, one
    per input row, leaving texts it does not shorten unchanged (as
    ``docsift.operators.sentences.summarize`` does). Every row goes through
    it: a shortened text was long, so not blank, and the blank test of any
    other row sees its original text. The table is thus read once.
    """
    names = taxonomy.groupBy(F.col("category_id").cast("long").alias("category_id")).agg(
        F.min("category").alias("category"))
    clean, _ = normalize_lexicon(lexicon, taxonomy)
    # Scoring is CPU work on each text: spread a table read as few splits.
    texts = spread(texts)
    if summarizer is None:
        flagged = texts.select(key, F.col(text_col).alias("_text"),
                               T.is_blank(text_col).alias("_blank"))
    else:
        summarized = summarizer(texts.select(key, F.col(text_col).alias("text")))
        flagged = summarized.select(
            key, F.col("text").alias("_text"),
            (~F.col("shortened") & T.is_blank("text")).alias("_blank"))
    capped = flagged.select(key, "_blank", T.limit_chars("_text", max_chars).alias("_capped"))
    scored = lexicon_verdicts(capped, clean, key=key, text_col="_capped",
                              carry=("_blank",))
    verdicts = scored.select(
        key,
        F.when(F.col("_blank"), F.lit(FALLBACK_CATEGORY).cast("long"))
        .otherwise(F.col("category_id")).alias("category_id"),
        F.when(F.col("_blank"), F.lit(1.0)).otherwise(F.col("confidence")).alias("confidence"),
        F.when(F.col("_blank"), F.lit("empty")).otherwise(F.lit("ok")).alias("status"))
    return verdicts.join(names, "category_id", "left").select(
        key, "category_id", "category", "confidence", "status")
