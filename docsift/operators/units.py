"""Decoded units (PDF pages, Word paragraphs) into per-file facts and texts.

A unit table has one row per (file_id, pos); copies of a row may repeat and a
file-level read error is a row with null ``pos``. One file can hold a large
share of all units, with page numbers spread over the whole int range, so:

- per-file facts are aggregates that Spark combines map-side;
- a bounded text is built from at most ``max_pages`` (or three times as many
  paragraphs) per file, deduplicated while it is collected;
- the word budget over *all* pages of a file is a two-level prefix sum whose
  windows hold at most 2**16 pages (within a block) or 2**15 blocks (within
  a file), whatever the size of the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docsift.functions import text as T

PAGE = "page"
PARAGRAPH = "paragraph"
PARAGRAPHS_PER_PAGE = 3
DEFAULT_MAX_PAGES = 10
DEFAULT_MAX_WORDS = 10_000
# Pages per block of the two-level prefix sum: pos >> BLOCK_BITS.
BLOCK_BITS = 16


def distinct_units(units: DataFrame) -> DataFrame:
    """Units with copies removed.

    Rows equal in file_id and pos are copies, so a plain ``distinct`` over the
    selected columns removes them; it hashes and aggregates without the sort
    that keeping the first of each key would need.
    """
    return units.distinct()


def pages(units: DataFrame) -> DataFrame:
    return units.where(F.col("unit_kind") == PAGE)


def paragraphs(units: DataFrame) -> DataFrame:
    return units.where(F.col("unit_kind") == PARAGRAPH)


def head_units(units: DataFrame, max_units: int) -> DataFrame:
    """Distinct rows with a non-null ``pos`` below ``max_units``."""
    return distinct_units(units.where(F.col("pos").isNotNull() & (F.col("pos") < max_units)))


def file_facts(units: DataFrame) -> DataFrame:
    """Per file: read error, text layer, unit kind.

    ``has_error``: some row has a null pos. ``has_text``: some row with a pos
    holds a non-whitespace character, looking at every unit, not only the
    first ones.
    """
    return units.groupBy("file_id").agg(
        F.max("unit_kind").alias("unit_kind"),
        F.coalesce(F.bool_or(F.col("pos").isNull()), F.lit(False)).alias("has_error"),
        F.coalesce(F.bool_or(F.col("pos").isNotNull() & T.has_text("text")),
                   F.lit(False)).alias("has_text"))


def has_text_layer(units: DataFrame) -> DataFrame:
    """Per PDF: true when any page carries text; false for a read error."""
    facts = file_facts(pages(units))
    return facts.select("file_id", (F.col("has_text") & ~F.col("has_error")).alias("has_text"))


def page_stats(units: DataFrame) -> DataFrame:
    """Per PDF without a read error: pages, pages with text, first text page."""
    flagged = units.withColumn("_text", T.has_text("text"))
    distinct_pages = (pages(flagged).where(F.col("pos").isNotNull())
                      .groupBy("file_id", "pos").agg(F.max("_text").alias("_text")))
    stats = distinct_pages.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(F.col("_text"), 1)).alias("text_pages"),
        F.min(F.when(F.col("_text"), F.col("pos"))).alias("first_text_pos"))
    errors = file_facts(pages(units)).where(F.col("has_error")).select("file_id")
    return stats.join(errors, "file_id", "left_anti")


def _sorted_units(entries: Column) -> Column:
    return F.array_sort(entries)


def collect_head(units: DataFrame, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """Per file: facts plus the first units that bounded extraction reads.

    The head holds pages with pos < max_pages, or paragraphs with pos <
    3 * max_pages, as a set of (pos, text), so copies vanish during the
    map-side combine and the set stays within that bound.
    """
    limit = F.when(F.col("unit_kind") == PAGE, F.lit(max_pages)).otherwise(
        F.lit(PARAGRAPHS_PER_PAGE * max_pages))
    in_head = F.col("pos").isNotNull() & (F.col("pos") < limit)
    return units.groupBy("file_id").agg(
        F.max("unit_kind").alias("unit_kind"),
        F.coalesce(F.bool_or(F.col("pos").isNull()), F.lit(False)).alias("has_error"),
        F.coalesce(F.bool_or(F.col("pos").isNotNull() & T.has_text("text")),
                   F.lit(False)).alias("has_text"),
        F.collect_set(F.when(in_head, F.struct(F.col("pos"), F.coalesce(F.col("text"), F.lit(""))
                                               .alias("text")))).alias("head"))


def join_pages(head: Column, max_words: int = DEFAULT_MAX_WORDS) -> Column:
    """Concatenate sorted pages with no separator under a soft word budget.

    A page is appended while the words of the text gathered so far number
    fewer than ``max_words``; the page that crosses the budget stays whole.
    Words are counted on the concatenation, so pages joined without
    whitespace share a word. The fold carries the running count and whether
    the gathered text ends inside a word, so each page is scanned once.
    """
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("words"),
                     F.lit(False).alias("tail"), F.lit(False).alias("done"))

    def step(acc, page):
        text = page["text"]
        full = acc["done"] | (acc["words"] >= F.lit(max_words))
        shared = (acc["tail"] & T.starts_with_word(text)).cast("long")
        grown = F.struct(
            F.concat(acc["text"], text).alias("text"),
            (acc["words"] + T.word_count(text) - shared).alias("words"),
            F.when(F.length(text) > 0, T.ends_with_word(text)).otherwise(acc["tail"]).alias("tail"),
            F.lit(False).alias("done"))
        kept = F.struct(acc["text"].alias("text"), acc["words"].alias("words"),
                        acc["tail"].alias("tail"), F.lit(True).alias("done"))
        return F.when(full, kept).otherwise(grown)

    return F.aggregate(_sorted_units(head), start, step, lambda acc: acc["text"])


def join_paragraphs(head: Column) -> Column:
    """Sorted paragraphs joined by one newline, empty ones included."""
    return F.array_join(F.transform(_sorted_units(head), lambda u: u["text"]), "\n")


def assemble_pages(units: DataFrame, max_pages: int = DEFAULT_MAX_PAGES,
                   max_words: int = DEFAULT_MAX_WORDS) -> DataFrame:
    """Per PDF without a read error: its bounded text."""
    heads = collect_head(pages(units), max_pages)
    return heads.where(~F.col("has_error")).select(
        "file_id", join_pages(F.col("head"), max_words).alias("text"))


def assemble_paragraphs(units: DataFrame, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """Per Word file without a read error: its first paragraphs, newline-joined."""
    heads = collect_head(paragraphs(units), max_pages)
    return heads.where(~F.col("has_error")).select(
        "file_id", join_paragraphs(F.col("head")).alias("text"))


def word_budget(units: DataFrame, max_words: int = DEFAULT_MAX_WORDS) -> DataFrame:
    """Pages kept under the soft word budget, over every page of each file.

    ``words_before`` is the word count of the concatenation of all earlier
    pages. It equals the sum of earlier pages' word counts minus the joins
    where a page starting with a non-space follows text ending with one.
    The prefix sums run in two levels: within blocks of 2**16 page numbers,
    and over the per-block totals of each file, so no window holds more than
    a bounded number of rows even for a file with billions of pages.
    """
    p = (distinct_units(pages(units).where(F.col("pos").isNotNull()))
         .select("file_id", "pos", F.coalesce(F.col("text"), F.lit("")).alias("text"))
         .select("file_id", "pos",
                 F.shiftright(F.col("pos"), BLOCK_BITS).alias("block"),
                 T.word_count("text").alias("w"),
                 (F.length("text") > 0).alias("nonempty"),
                 T.starts_with_word("text").alias("s"),
                 T.ends_with_word("text").alias("e")))
    in_block = Window.partitionBy("file_id", "block").orderBy("pos")
    before = in_block.rowsBetween(Window.unboundedPreceding, -1)
    nonempty_pos = F.when(F.col("nonempty"), F.col("pos"))
    local = (p
             .withColumn("_prev_e", F.last(F.when(F.col("nonempty"), F.col("e")), True).over(before))
             .withColumn("_w_before", F.coalesce(F.sum("w").over(before), F.lit(0)))
             .withColumn("_m_local", F.col("nonempty") & F.col("s")
                         & F.coalesce(F.col("_prev_e"), F.lit(False))))
    # Per block: words, joins inside it, and the start and end state of its
    # first and last non-empty pages.
    blocks = local.groupBy("file_id", "block").agg(
        F.sum("w").alias("bw"),
        F.sum(F.col("_m_local").cast("long")).alias("bm"),
        F.max_by("e", nonempty_pos).alias("b_last_e"),
        F.min_by("s", nonempty_pos).alias("b_first_s"))
    earlier = Window.partitionBy("file_id").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = (blocks
              .withColumn("_carry_e", F.last("b_last_e", True).over(earlier))
              .withColumn("_cross", F.coalesce(F.col("b_first_s") & F.col("_carry_e"), F.lit(False)))
              .withColumn("_words_in", F.coalesce(F.sum("bw").over(earlier), F.lit(0)))
              .withColumn("_merges_in", F.coalesce(
                  F.sum(F.col("bm") + F.col("_cross").cast("long")).over(earlier), F.lit(0))))
    joined = local.join(blocks.select("file_id", "block", "_carry_e", "_words_in", "_merges_in"),
                        ["file_id", "block"])
    # The first non-empty page of a block may join the previous block's text.
    result = (joined
              .withColumn("_m_here", F.col("_m_local") | (
                  F.col("nonempty") & F.col("s") & F.col("_prev_e").isNull()
                  & F.coalesce(F.col("_carry_e"), F.lit(False))))
              .withColumn("_m_before", F.coalesce(
                  F.sum(F.col("_m_here").cast("long")).over(before), F.lit(0)))
              .withColumn("words_before", F.col("_words_in") + F.col("_w_before")
                          - F.col("_merges_in") - F.col("_m_before")))
    return result.where(F.col("words_before") < max_words).select(
        "file_id", "pos", F.col("words_before").cast("long").alias("words_before"))


def validate_units(units: DataFrame) -> DataFrame:
    """Per file: distinct units, error rows, first and last pos, numbering gaps.

    Copies are removed first (a shuffle on every column, so one huge file is
    spread over many tasks); the per-file figures are then plain aggregates.
    """
    distinct = units.dropDuplicates()
    return distinct.groupBy("file_id").agg(
        F.max("unit_kind").alias("unit_kind"),
        F.count_distinct("pos").alias("units"),
        F.count(F.when(F.col("pos").isNull() | F.col("error").isNotNull(), 1)).alias("error_rows"),
        F.min("pos").alias("first_pos"),
        F.max("pos").alias("last_pos"),
    ).withColumn("gaps", F.when(F.col("units") > 0,
                                F.col("last_pos").cast("long") - F.col("first_pos") + 1
                                - F.col("units")).otherwise(F.lit(0).cast("long")))


def error_units(units: DataFrame) -> DataFrame:
    """Rows that record a failed read: null pos or an error message."""
    return units.where(F.col("pos").isNull() | F.col("error").isNotNull())


def decode_errors_by_source(units: DataFrame, files: DataFrame) -> DataFrame:
    """Per (source system, unit kind): files, unreadable files, failed units.

    Units are first reduced to per-file figures, map-side, so the join with
    the listing carries one row per file rather than one per unit.
    """
    failed = (units.where(F.col("pos").isNotNull() & F.col("error").isNotNull())
              .select("file_id", "unit_kind", "pos").distinct()
              .groupBy("file_id", "unit_kind").agg(F.count(F.lit(1)).alias("_failed")))
    per_file = (units.groupBy("file_id", "unit_kind")
                .agg(F.coalesce(F.bool_or(F.col("pos").isNull()), F.lit(False)).alias("_unreadable"))
                .join(failed, ["file_id", "unit_kind"], "left"))
    sources = files.select("file_id", F.coalesce(F.col("source_system"), F.lit("unknown"))
                           .alias("source"))
    return (per_file.join(sources, "file_id")
            .groupBy("source", "unit_kind").agg(
                F.count(F.lit(1)).alias("files"),
                F.count(F.when(F.col("_unreadable"), 1)).alias("unreadable_files"),
                F.coalesce(F.sum("_failed"), F.lit(0)).cast("long").alias("failed_units")))


def scanned_pdfs(units: DataFrame) -> DataFrame:
    """PDFs with pages, no read error and no page holding text, with page counts."""
    page_rows = pages(units)
    facts = page_rows.groupBy("file_id").agg(
        F.coalesce(F.bool_or(F.col("pos").isNull()), F.lit(False)).alias("has_error"),
        F.coalesce(F.bool_or(F.col("pos").isNotNull() & T.has_text("text")),
                   F.lit(False)).alias("has_text"),
        F.count_distinct("pos").alias("pages"))
    return facts.where(~F.col("has_error") & ~F.col("has_text")).select("file_id", "pages")
