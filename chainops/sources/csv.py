"""CSV export for spreadsheets.

One file per export, a header row, fields quoted when they hold a comma,
quote or line break (quotes doubled), null and empty text both written as an
empty field, and leading or trailing spaces kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

# Reading back: every field as text; an empty field (null or '' when written) reads as ''.
READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> bool:
    """Write ``df`` as one CSV file with a header under folder ``path``.

    Returns False and writes nothing when ``df`` has no rows.  The frame is
    persisted for the emptiness check so the plan runs once.  Exports are
    reports (bounded by stores × buckets or by catalog size), so gathering
    them into one output file is a bounded step.
    """
    df = df.persist()
    try:
        if df.isEmpty():
            return False
        df.coalesce(1).write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)
        return True
    finally:
        df.unpersist()


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an exported CSV back with every column as text."""
    schema = StructType([StructField(c, StringType()) for c in columns])
    raw = spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
    return raw.select([F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])


def empty_text_frame(spark: SparkSession, columns: list[str]) -> DataFrame:
    schema = StructType([StructField(c, StringType()) for c in columns])
    return spark.createDataFrame([], schema)


def cents_to_dollars(cents) -> F.Column:
    """Cents as dollars with exactly two decimals, no separators, '-' when negative."""
    return (F.col(cents).cast("decimal(22,0)") / F.lit(100)).cast("decimal(22,2)").cast("string")
