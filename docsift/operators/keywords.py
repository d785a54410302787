"""Keywords: the terms of a document that are frequent in it and rare elsewhere."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LETTERS = r"\p{L}+"
DIGITS = 9
#: Bytes of text whose terms one task counts, about.
TASK_BYTES = 16 << 20
#: Rows that one task ranks, about.
TASK_TERMS = 1 << 20


def term_counts(units: DataFrame) -> DataFrame:
    """``file_id, term, occurrences`` over all units of each file.

    Terms are runs of letters, lower-cased, within one unit. Copies of a unit
    count once. Occurrences are summed before they are shuffled, so a file of any
    size is never gathered. A larger table has more tasks, not larger ones: the terms
    that a task holds take many times the memory of its text.
    """
    rows = units.where("pos is not null and text is not null").select("file_id", "pos", "text")
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    tasks = max(size // TASK_BYTES, rows.sparkSession.sparkContext.defaultParallelism)
    rows = rows.repartition(tasks, "file_id", "pos", "text").distinct()
    terms = rows.select("file_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), 0)).alias("term"))
    return terms.groupBy("file_id", F.lower("term").alias("term")).agg(F.count("*").alias("occurrences"))


def keywords(counts: DataFrame, k: int) -> DataFrame:
    """The ``k`` terms of each file with the highest ``occurrences * ln(N / d)``.

    ``N`` is the number of files with terms and ``d`` that of files with this term.
    All terms of a file are ranked in one task; a larger table has more tasks, not
    larger ones. Store ``counts``, which is read several times.
    """
    tasks = max(counts.count() // TASK_TERMS, counts.sparkSession.sparkContext.defaultParallelism)
    files = counts.select("file_id").distinct().count()
    spread = counts.groupBy("term").agg(F.count("*").alias("files"))
    score = F.round(F.col("occurrences") * F.log(F.lit(float(files)) / F.col("files")), DIGITS)
    best = Window.partitionBy("file_id").orderBy(F.desc("score"), "term")
    return (counts.join(spread, "term").select("file_id", "term", "occurrences", score.alias("score"))
            .repartition(tasks, "file_id").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("file_id", "rank", "term", "occurrences", "score"))


def telling_terms(held: DataFrame, group: str, k: int) -> DataFrame:
    """The ``k`` terms that best set each group's documents apart from all others.

    ``held`` has one row ``(group, file_id, term)`` for each different term of a
    document. ``score`` is the log-likelihood ratio of term and group, and only terms
    more common inside the group than outside count. ``documents`` hold the term.
    Everything but the input is a table of counts.
    """
    totals = held.groupBy(group).agg(F.count_distinct("file_id").alias("n"))
    every = totals.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    counts = held.groupBy(group, "term").agg(F.count("*").alias("a"))
    spread = counts.groupBy("term").agg(F.sum("a").alias("everywhere"))
    rows = counts.join(spread, "term").join(totals, group).select(
        group, "term", "a", "n", (F.col("everywhere") - F.col("a")).alias("b"), (F.lit(every) - F.col("n")).alias("m"))

    def part(seen: str, of: str, of_term: str) -> Column:
        expected = F.expr(f"({of}) * cast({of_term} as double) / (n + m)")
        return F.when(F.expr(seen) > 0, F.expr(seen) * F.log(F.expr(seen) / expected)).otherwise(0.0)

    score = 2 * (part("a", "n", "(a + b)") + part("n - a", "n", "(n + m - a - b)")
                 + part("b", "m", "(a + b)") + part("m - b", "m", "(n + m - a - b)"))
    best = Window.partitionBy(group).orderBy(F.desc("score"), "term")
    return (rows.where("a * m > b * n").select(group, "term", F.col("a").alias("documents"), F.round(score, 6).alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(group, "rank", "term", "documents", "score"))
