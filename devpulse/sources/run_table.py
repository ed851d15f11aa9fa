"""A stored table whose runs are replaced one by one.

Every run's rows lie in a folder of their own. Replacing a run writes a new folder and then logs it as current in
``_runs``; the folders of other runs are not touched. As with ``sources.warehouse``, readers never see a half-written
run, a failed write leaves the earlier rows current, and one writer per table is assumed. The log is reduced to one
entry per run before it reaches the driver, so it grows with the calendar only.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_LOG_SCHEMA = "seq long, run date, path string"


class RunTable:
    def __init__(self, spark: SparkSession, path: str, schema: StructType, run_col: str = "run_date"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.run_col = run_col

    def _entries(self) -> list:
        try:
            log = self.spark.read.schema(_LOG_SCHEMA).json(f"{self.path}/_runs")
            return log.groupBy("run").agg(F.max(F.struct("seq", "path")).alias("last")).select("run", "last.*").collect()
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc):
                return []
            raise

    def folders(self) -> dict[datetime.date, str]:
        """The current folder of every run that has rows."""
        return {e["run"]: e["path"] for e in self._entries() if e["path"]}

    def read(self) -> DataFrame:
        folders = self.folders()
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders.values())

    def replace_runs(self, rows: DataFrame, runs: Sequence[datetime.date]) -> None:
        """Replaces all rows of ``runs`` by ``rows``, which hold no other run; a run without rows ends up empty."""
        seq = max((e["seq"] for e in self._entries()), default=0) + 1
        version = f"{self.path}/v{seq:08d}-{uuid.uuid4().hex[:8]}"
        typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]).persist()
        try:
            filled = {r[0] for r in typed.select(self.run_col).distinct().collect()}
            typed.withColumn("_run", F.col(self.run_col)).repartition("_run").write.partitionBy("_run").parquet(version)
        finally:
            typed.unpersist()
        entries = [(seq, run, f"{version}/_run={run}" if run in filled else None) for run in runs]
        self.spark.createDataFrame(entries, _LOG_SCHEMA).coalesce(1).write.mode("append").json(f"{self.path}/_runs")

    def differing_runs(self, rows: DataFrame) -> list[datetime.date]:
        """The runs whose stored rows are not exactly those of ``rows``, in any order."""
        def digests(df: DataFrame) -> DataFrame:
            code = F.xxhash64(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
            return df.groupBy(F.col(self.run_col).alias("run")).agg(
                F.count(F.lit(1)).alias("n"), F.bit_xor(code).alias("x"), F.sum(code.cast("decimal(20,0)")).alias("s"))

        same = digests(rows).join(digests(self.read()).select("run", F.struct("n", "x", "s").alias("old")), "run", "full")
        differing = same.where(~F.struct("n", "x", "s").eqNullSafe(F.col("old")))
        return sorted(r["run"] for r in differing.select("run").collect())
