"""First or last row per key, by an explicit order.

Loading row by row made "first wins" and "last wins" depend on loop order.
Here the order is explicit columns, and the pick is a grouped ``max``/``min``
of a struct whose leading fields are the order. That is a plain aggregate with
map-side partial aggregation: each task keeps one candidate per key before the
shuffle, so a hot key never gathers its rows in one task, unlike a window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick_struct(order: Sequence[Column], values: Sequence[str], latest: bool = True) -> Column:
    """Aggregate expression returning the struct of the first or last row by ``order``."""
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)] + [F.col(v).alias(v) for v in values]
    s = F.struct(*fields)
    return F.max(s) if latest else F.min(s)


def pick_row(df: DataFrame, keys: Sequence[str], order: Sequence[Column], values: Sequence[str],
             latest: bool = True, extra: Sequence[Column] = ()) -> DataFrame:
    """One row per ``keys`` holding ``values`` of the row with the largest (``latest``) or smallest ``order``.

    ``extra`` adds further aggregates computed in the same pass.
    """
    agg = df.groupBy(*keys).agg(pick_struct(order, values, latest).alias("_pick"), *extra)
    extra_names = [c for c in agg.columns if c not in set(keys) | {"_pick"}]
    return agg.select(*keys, *[F.col(f"_pick.{v}").alias(v) for v in values], *extra_names)


def first_row(df: DataFrame, keys: Sequence[str], order: Sequence[Column], values: Sequence[str]) -> DataFrame:
    return pick_row(df, keys, order, values, latest=False)


def last_row(df: DataFrame, keys: Sequence[str], order: Sequence[Column], values: Sequence[str]) -> DataFrame:
    return pick_row(df, keys, order, values, latest=True)
