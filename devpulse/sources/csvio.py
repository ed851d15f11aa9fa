"""CSV staging between extract and load.

Titles hold commas, double quotes, newlines and edge spaces. Spark's CSV
defaults would corrupt them (backslash escaping, trimmed values on write, one
record per line on read), so staging uses RFC 4180 quoting: quotes are doubled,
quoted fields may span lines, and nothing is trimmed. An empty string is
written as ``""`` and read back as the empty string; only an unquoted empty
field is NULL. Spark's reader takes both for NULL unless a quoted empty field
gets a text of its own, so typed reads mark it with a NUL character, which no
stored text can hold, and turn the mark back into the empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType
from pyspark.errors import AnalysisException

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_QUOTED_EMPTY = "\0"


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrites ``path`` with a header CSV of ``df`` in its column order."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Reads a staged CSV into declared types; a value that does not fit fails the read."""
    rows = spark.read.schema(schema).options(**READ_OPTIONS).option("emptyValue", _QUOTED_EMPTY).option("mode", "FAILFAST").csv(path)
    texts = {f.name for f in schema.fields if isinstance(f.dataType, StringType)}
    return rows.select(*[F.when(F.col(c) == _QUOTED_EMPTY, F.lit("")).otherwise(F.col(c)).alias(c) if c in texts else F.col(c) for c in rows.columns])


def stage_csv(df: DataFrame, path: str) -> bool:
    """Writes ``df`` as CSV unless it is empty; an empty extract leaves an earlier file as it was. Tells whether it wrote."""
    df = df.persist()
    try:
        if df.isEmpty():
            return False
        write_csv(df, path)
        return True
    finally:
        df.unpersist()


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Reads a staged CSV with a header and inferred types, as an ad-hoc reader would."""
    return spark.read.options(**READ_OPTIONS).option("inferSchema", "true").csv(path)


def read_csv_optional(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """Like ``read_csv_typed``, but a missing staging folder gives None instead of an error."""
    try:
        df = read_csv_typed(spark, path, schema)
        df.schema  # resolves the path
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise
