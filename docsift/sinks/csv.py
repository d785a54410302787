"""CSV files that any reader of RFC 4180 gets back unchanged.

Fields with commas, quotes or line breaks stand in quotes, and quotes inside are
doubled; a backslash is a character like any other. White space at the ends of a
value is kept. Nulls and empty texts are both empty fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8", "nullValue": "", "emptyValue": "",
           "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(rows: DataFrame, path: str) -> None:
    """Write rows as CSV, each file with a header line; earlier files in ``path`` are replaced."""
    rows.write.mode("overwrite").options(**OPTIONS, quoteAll="true").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of such files; values may hold line breaks."""
    return spark.read.schema(schema).options(**OPTIONS, multiLine="true", maxCharsPerColumn="-1").csv(path)
