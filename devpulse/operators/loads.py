"""Load modes of the stored tables: insert-ignore, upsert, full refresh and append.

Each function returns the new state of the table as a DataFrame; the caller
writes it to a fresh location and switches the table over after the write
succeeded (``sources.warehouse``), so a load is all or nothing and a table is
never overwritten while it is being read.

Batches may hold the rows of many runs. Their ``order`` columns start with the
run, so applying a multi-run batch at once gives the same table as applying the
runs one after another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from devpulse.operators.latest import pick_row


class LoadError(ValueError):
    """A batch that the target table refuses (NULL or repeated key, bad type)."""


def dedup_by_key(batch: DataFrame, key: str, order: Sequence[Column], keep: str = "first") -> DataFrame:
    """First or last row per key by ``order``, keeping all other columns."""
    values = [c for c in batch.columns if c != key]
    return pick_row(batch, [key], order, values, latest=(keep == "last")).select(*batch.columns)


def insert_ignore(target: DataFrame, batch: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """Adds rows whose key is new. A stored row wins; within the batch the first row by ``order`` wins."""
    fresh = dedup_by_key(batch, key, order, keep="first").join(target.select(key), key, "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def upsert(target: DataFrame, batch: DataFrame, key: str, order: Sequence[Column],
           id_col: str | None = None, id_buckets: int = 64) -> DataFrame:
    """Replaces every non-id column of matching keys, adds new keys, deletes nothing.

    The last batch row per key by ``order`` wins. With ``id_col`` the stored id
    is kept and new keys get fresh distinct ids above the stored maximum.
    """
    if id_col is not None and id_col in batch.columns:
        batch = batch.drop(id_col)
    latest = dedup_by_key(batch, key, order, keep="last")
    untouched = target.join(latest.select(key), key, "left_anti")
    if id_col is None:
        return untouched.unionByName(latest.select(*target.columns))
    stored_ids = target.select(key, id_col)
    matched = latest.join(stored_ids, key, "inner")
    new = latest.join(stored_ids, key, "left_anti")
    new_with_ids = assign_ids(new, [key], max_id(target, id_col), id_col, buckets=id_buckets)
    cols = target.columns
    return untouched.unionByName(matched.select(*cols)).unionByName(new_with_ids.select(*cols))


def max_id(target: DataFrame, id_col: str = "id") -> int:
    """The largest stored id, 0 for an empty table (one aggregate, one value to the driver)."""
    return target.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint").alias("m")).first()["m"]


def assign_ids(rows: DataFrame, order_cols: Sequence[str], start: int, id_col: str = "id",
               buckets: int = 64) -> DataFrame:
    """Gives each row a distinct id above ``start``.

    A global ``row_number`` would run in one task. Instead rows are hashed into
    ``buckets`` by ``order_cols``, numbered within their bucket in that order,
    and each bucket gets the offset of the bucket sizes before it. Only the
    per-bucket counts (one row per bucket) meet in one place. The numbering is
    deterministic, so a task retried after a lost executor reproduces its ids.
    """
    keys = [F.col(c) for c in order_cols]
    bucketed = rows.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)))
    numbered = bucketed.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_bucket").orderBy(*keys)))
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    # One row per bucket: a bounded broadcast.
    out = numbered.join(F.broadcast(offsets.select("_bucket", "_offset")), "_bucket")
    return out.withColumn(id_col, (F.lit(start) + F.col("_offset") + F.col("_local")).cast("bigint")) \
              .drop("_bucket", "_local", "_offset")


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Casts to the table's declared types in its column order. ANSI casts raise on overflow."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def require_unique_key(df: DataFrame, key: str) -> None:
    """Refuses a batch with a NULL or repeated key, as a primary key would."""
    bad = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col(key).isNull() | (F.col("_n") > 1))
    if not bad.isEmpty():
        sample = bad.limit(5).collect()
        raise LoadError(f"NULL or repeated {key}: {[r[key] for r in sample]}")


def full_refresh(batch: DataFrame, key: str) -> DataFrame:
    """The rows that replace a table on drop-and-reload: the batch, refused on a NULL or repeated key."""
    require_unique_key(batch, key)
    return batch


def bulk_append(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Appends every batch row by position, with no key check."""
    return target.union(batch.select(*[F.col(c) for c in batch.columns]))
