"""Stored tables as versioned parquet folders with an append-only version log.

A table lives under ``root/<table>/``. Each replacement writes its rows to a
new version folder and only then appends one line (sequence number, folder,
schema) to the table's ``_versions`` log; readers take the highest logged
sequence. So readers never see a half-written table, a failed or interrupted
write leaves the previous version current, a table can be rebuilt from itself,
and a new session (a restarted stream, another job) finds the same tables from
storage alone, without a metastore. Appends add files to the current version
through Spark's commit protocol. Superseded versions are left for a retention
job to remove. One writer per table is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_LOG_SCHEMA = "seq long, path string, schema string"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Version entries this handle has read or written; valid under the single-writer assumption.
        self._known: dict = {}

    def _log(self, table: str) -> str:
        return f"{self.root}/{table}/_versions"

    def _current(self, table: str):
        if table in self._known:
            return self._known[table]
        try:
            rows = (self.spark.read.schema(_LOG_SCHEMA).json(self._log(table))
                    .orderBy(F.col("seq").desc()).limit(1).collect())
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return None
            raise
        if rows:
            self._known[table] = rows[0]
        return rows[0] if rows else None

    def exists(self, table: str) -> bool:
        return self._current(table) is not None

    def read(self, table: str) -> DataFrame:
        current = self._current(table)
        if current is None:
            raise KeyError(f"no table {table} under {self.root}")
        return self.spark.read.schema(StructType.fromJson(_json(current["schema"]))).parquet(current["path"])

    def ensure(self, table: str, schema: StructType) -> None:
        """Creates an empty typed table unless it exists."""
        if not self.exists(table):
            self.replace(table, self.spark.createDataFrame([], schema))

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Writes ``df`` as a new version, then logs it as current (rows and schema replaced)."""
        current = self._current(table)
        seq = (current["seq"] if current is not None else 0) + 1
        path = f"{self.root}/{table}/v{seq:08d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        entry = Row(seq=seq, path=path, schema=df.schema.json())
        self.spark.createDataFrame([entry], _LOG_SCHEMA).coalesce(1).write.mode("append").json(self._log(table))
        self._known[table] = entry
        return self.read(table)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Appends rows by position to the current version of an existing table."""
        current = self._current(table)
        schema = StructType.fromJson(_json(current["schema"]))
        aligned = df.toDF(*schema.fieldNames()).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        aligned.write.mode("append").parquet(current["path"])
        return self.read(table)

    def register_views(self, *tables: str) -> None:
        """Exposes the current versions as temporary views for ``spark.sql``."""
        for table in tables:
            self.read(table).createOrReplaceTempView(table)

    def row_count(self, table: str) -> int:
        return self.read(table).count()


def _json(text: str) -> dict:
    import json
    return json.loads(text)
