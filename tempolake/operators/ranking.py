"""Top-1 per key, top-k and top-k per group.

Top-1 per key is an aggregation of ``min``/``max`` over a struct whose
fields are the order columns followed by the payload.  Struct comparison is
field by field with nulls smallest, so ``min`` is "ascending, nulls first"
and ``max`` is "descending, nulls last".  Unlike a ``row_number`` window,
the aggregation combines map-side: a key holding a third of all rows leaves
each map task as a single row, so no task ever holds a whole hot group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _pick_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str], largest: bool
) -> DataFrame:
    fields = list(order) + [c for c in payload if c not in order]
    packed = F.struct(*[F.col(c).alias(f"_{i}") for i, c in enumerate(fields)])
    agg = F.max(packed) if largest else F.min(packed)
    picked = df.groupBy(*keys).agg(agg.alias("_pick"))
    cols = [F.col(k) for k in keys] + [
        F.col(f"_pick._{fields.index(c)}").alias(c) for c in payload if c not in keys
    ]
    return picked.select(*cols)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """Per key, the row smallest in ``order`` (ascending, nulls first; later columns break ties).

    Returns ``keys`` plus ``payload`` columns of the chosen row.
    """
    return _pick_per_key(df, keys, order, payload, largest=False)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """Per key, the row largest in ``order`` (descending, nulls last; later columns break ties)."""
    return _pick_per_key(df, keys, order, payload, largest=True)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in a total order; plans as one ``TakeOrderedAndProject``."""
    return df.orderBy(*order).limit(k)


def top_k_with_rank(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """``top_k`` with a 1-based position column in front.

    The limit runs first, so the numbering window sees at most ``k`` rows.
    """
    head = top_k(df, order, k)
    w = Window.orderBy(*order)
    return head.select(F.row_number().over(w).cast("int").alias(rank_col), *df.columns)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group, numbered 1..k.

    ``row_number() <= k`` lets Spark insert a partial ``WindowGroupLimit``
    before the shuffle, so each map task forwards at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def sorted_head(df: DataFrame, cols: Sequence[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows by ascending columns (strings sort as text)."""
    return df.orderBy(*cols).limit(n)
