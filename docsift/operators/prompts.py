"""Chat prompts for the hosted-model classifier.

The system message is built once from the taxonomy (the model reads all of it
with every text) and enters the plan as a literal, so it is constant-folded; the
user message holds the first ``max_chars`` code points of the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsift.functions import text as T

DEFAULT_MAX_CHARS = 4000

USER_PREFIX = "Document to classify:\n\n"


def system_message(categories: list[tuple[int, str, str]]) -> str:
    """Instructions listing every category and the reply format."""
    lines = [f"{cid}. {name}: {desc}" for cid, name, desc in categories]
    ids = ", ".join(str(cid) for cid, _, _ in categories)
    return (
        "You sort documents into exactly one of these categories:\n"
        + "\n".join(lines)
        + "\n\nReply with one JSON object and nothing else, with the keys "
        f"\"category_id\" (an integer, one of {ids}), \"confidence\" (a number from 0 to 1) "
        "and \"explanation\" (one short sentence).")


def taxonomy_rows(taxonomy: DataFrame) -> list[tuple[int, str, str]]:
    """Every category, for one message."""
    rows = taxonomy.select("category_id", "category", "description").collect()
    return sorted((int(r[0]), r[1], r[2] or "") for r in rows)


def build_prompts(texts: DataFrame, taxonomy: DataFrame, key: str = "doc_id",
                  text_col: str = "text", max_chars: int = DEFAULT_MAX_CHARS) -> DataFrame:
    """(key, messages): a system and a user message per text row."""
    system = system_message(taxonomy_rows(taxonomy))
    messages = F.array(
        F.struct(F.lit("system").alias("role"), F.lit(system).alias("content")),
        F.struct(F.lit("user").alias("role"),
                 F.concat(F.lit(USER_PREFIX), T.limit_chars(text_col, max_chars)).alias("content")))
    return texts.select(key, messages.alias("messages"))
