"""Intermediate tables in the session's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from devpulse.session import new_work_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a new folder of the shared work root and reads it back.

    The rows are computed once, later steps start from storage, and a lost
    executor costs only its running tasks. Such tables are read a few times at
    most, so they are packed tighter than Spark does by default.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
