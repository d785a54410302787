"""Sentence split, embedding scores, ranking and the extractive summary.

The summary keeps a long text's ``k`` best sentences, best first. A
sentence's score is the arithmetic mean of its embedding's components; it
says nothing about how central the sentence is to the document, it only
orders sentences reproducibly. Short texts (at most ``k`` pieces) never
leave their row: only long ones are exploded, scored and ranked, and the
rank filter becomes a per-partition group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docsift.functions import text as T

DEFAULT_K = 5
SCORE_DECIMALS = 9


def split_sentences(texts: DataFrame, key: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece between literal ``". "`` separators, pos from 0.

    Empty pieces (leading, trailing or adjacent separators) are kept.
    """
    return texts.select(key, F.posexplode(T.sentences(text_col)).alias("pos", "sentence"))


def mean_component(vector: Column | str) -> Column:
    """Sum of components over their number, in double; null for empty or null."""
    v = F.col(vector) if isinstance(vector, str) else vector
    total = F.aggregate(v, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double"))
    return F.try_divide(total, F.size(v).cast("double"))


def score_sentences(embedded: DataFrame, vector_col: str = "embedding",
                    decimals: int | None = None) -> DataFrame:
    """Adds ``score``: the mean of the sentence vector's components."""
    score = mean_component(vector_col)
    if decimals is not None:
        score = F.round(score, decimals)
    return embedded.withColumn("score", score)


def embedding_scorer(embed, decimals: int | None = SCORE_DECIMALS):
    """A ``score_pieces`` function for ``summarize`` from an embedder.

    ``embed`` maps a sentence Column to its vector Column (for instance
    ``docsift.models.embedders.hashing_embedder()``); each piece is scored
    by the mean of its vector's components, rounded to ``decimals`` so that
    ties do not depend on the last bits of a float sum.
    """
    def score(pieces: DataFrame) -> DataFrame:
        return score_sentences(pieces.withColumn("embedding", embed(F.col("sentence"))),
                               decimals=decimals).drop("embedding")
    return score


def rank_sentences(scored: DataFrame, key: str = "doc_id") -> DataFrame:
    """Adds ``rank`` from 1 per document: score descending, then pos; nulls last."""
    w = Window.partitionBy(key).orderBy(F.desc_nulls_last("score"), F.asc("pos"))
    return scored.withColumn("rank", F.row_number().over(w))


def long_texts(texts: DataFrame, k: int = DEFAULT_K, text_col: str = "text") -> Column:
    """True for texts with more than ``k`` pieces."""
    return F.coalesce(F.size(T.sentences(text_col)) > F.lit(k), F.lit(False))


def top_sentences(scored: DataFrame, k: int = DEFAULT_K, key: str = "doc_id") -> DataFrame:
    """Per document, its ``k`` best pieces joined by one space in rank order."""
    ranked = rank_sentences(scored, key).where(F.col("rank") <= k)
    return (ranked.groupBy(key)
            .agg(F.array_sort(F.collect_list(F.struct("rank", "sentence"))).alias("_top"))
            .select(key, F.array_join(F.transform("_top", lambda e: e["sentence"]), " ")
                    .alias("summary")))


def summarize(texts: DataFrame, score_pieces, k: int = DEFAULT_K, key: str = "doc_id",
              text_col: str = "text") -> DataFrame:
    """Extractive summary of each text row: (key, text, shortened).

    ``score_pieces`` maps the (key, pos, sentence) rows of the long texts to
    the same rows with a ``score`` column (none dropped); it is where an
    embedding model is applied. A text of at most ``k`` pieces is returned unchanged; a longer
    one becomes its ``k`` best pieces, so the splitting full stops are lost.
    """
    flagged = texts.select(key, text_col, long_texts(texts, k, text_col).alias("shortened"))
    short = flagged.where(~F.col("shortened")).select(key, text_col, "shortened")
    long_rows = flagged.where(F.col("shortened"))
    scored = score_pieces(split_sentences(long_rows, key, text_col))
    # Every long text has more than k pieces, so each one has a summary row:
    # no join back to the long rows is needed.
    summarized = top_sentences(scored, k, key).select(
        key, F.col("summary").alias(text_col), F.lit(True).alias("shortened"))
    return short.unionByName(summarized)
