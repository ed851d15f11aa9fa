"""Top-k selections.

Per group: ``row_number() <= k`` over a window, which Spark plans with a
``WindowGroupLimit`` before the shuffle, so each task forwards at most k rows
per group and a hot group does not land whole in one task.
Overall: ``orderBy().limit(k)``, planned as a distributed ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, groups: Sequence[str | Column], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows overall, numbered 1..k. The numbering window only ever sees k rows."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
