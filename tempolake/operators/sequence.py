"""Ordered scans per key that stay balanced when one key holds most rows.

A window partitioned by user puts every event of a user into one task; a
user with a third of the log would then be one task.  These operators
range-partition on (key, order) instead, so a hot key is spread over many
range chunks of equal size.  The window runs per (chunk, key), and only the
first row of each (chunk, key) needs a value from an earlier chunk.  That value
comes from a table with one row per (chunk, key), and its per-key window holds
at most as many rows as there are chunks, whatever the data size.

Keys must be non-null (callers filter them first).  The order columns must
decide the looked-up values among ties (rows equal in key and order columns
carry equal values); otherwise the choice among tied rows is arbitrary, as
with any window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempolake.session import stored

_CHUNK = "_chunk"


def _order_cols(order: Sequence[str], descending: bool) -> list[Column]:
    if descending:
        return [F.col(c).desc_nulls_last() for c in order]
    return [F.col(c).asc_nulls_first() for c in order]


def _chunks(df: DataFrame, keys: Sequence[str], order: Sequence[str], descending: bool, n: int | None) -> DataFrame:
    """Range-partition by (keys, order) into ``n`` chunks and store the rows with their chunk.

    Range boundaries come from a sample, so a second evaluation may draw others.  The scan
    and the table of chunk ends must agree on the chunks, so both read this one copy.
    """
    parts = n or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(k).asc_nulls_first() for k in keys] + _order_cols(order, descending)
    return stored(df.repartitionByRange(parts, *sort).withColumn(_CHUNK, F.spark_partition_id()), "ordered-scan")


def _packed(order: Sequence[str], values: Sequence[str]) -> Column:
    return F.struct(
        *[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
        *[F.col(v).alias(f"v{i}") for i, v in enumerate(values)],
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    prefix: str = "prev_",
    descending: bool = False,
    n: int | None = None,
) -> DataFrame:
    """Add ``<prefix><v>``: the value of ``v`` on the previous row of the same key.

    Rows are ordered by ``order`` ascending with nulls first, or the reverse
    with ``descending=True`` (which turns "previous" into "next").  The first
    row of a key gets nulls.  ``n`` is the number of range chunks (default:
    ``spark.sql.shuffle.partitions``).
    """
    chunked = _chunks(df, keys, order, descending, n)
    w = Window.partitionBy(_CHUNK, *keys).orderBy(*_order_cols(order, descending))
    within = chunked.withColumns({f"{prefix}{v}": F.lag(v).over(w) for v in values}).withColumn(
        "_first", F.row_number().over(w) == 1
    )

    # the last row of every (chunk, key); "last" in descending order is the smallest
    pick = F.min if descending else F.max
    tails = chunked.groupBy(_CHUNK, *keys).agg(pick(_packed(order, values)).alias("_t"))
    wk = Window.partitionBy(*keys).orderBy(_CHUNK)
    carried = tails.select(
        _CHUNK,
        *keys,
        *[F.lag(F.col(f"_t.v{i}")).over(wk).alias(f"_carry{i}") for i in range(len(values))],
        F.lag(_CHUNK).over(wk).isNotNull().alias("_has_carry"),
    ).where("_has_carry")

    joined = within.join(carried, [_CHUNK, *keys], "left")
    fixed = {
        f"{prefix}{v}": F.when(F.col("_first") & F.col("_has_carry").eqNullSafe(True), F.col(f"_carry{i}")).otherwise(
            F.col(f"{prefix}{v}")
        )
        for i, v in enumerate(values)
    }
    drop = [_CHUNK, "_first", "_has_carry", *[f"_carry{i}" for i in range(len(values))]]
    return joined.withColumns(fixed).drop(*drop)


def with_forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    n: int | None = None,
) -> DataFrame:
    """Add ``out``: the last non-null ``value`` at or before each row of its key (ascending order)."""
    chunked = _chunks(df, keys, order, False, n)
    w = (
        Window.partitionBy(_CHUNK, *keys)
        .orderBy(*_order_cols(order, False))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    within = chunked.withColumn(out, F.last(value, ignorenulls=True).over(w))

    # the last non-null value of every (chunk, key), carried into later chunks of the key
    own = F.max(F.when(F.col(value).isNotNull(), _packed(order, [value])))
    tails = chunked.groupBy(_CHUNK, *keys).agg(own.alias("_t"))
    wk = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carried = tails.select(_CHUNK, *keys, F.last(F.col("_t.v0"), ignorenulls=True).over(wk).alias("_carry"))

    joined = within.join(carried, [_CHUNK, *keys], "left")
    return joined.withColumn(out, F.coalesce(F.col(out), F.col("_carry"))).drop(_CHUNK, "_carry")


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str = "rank", n: int | None = None
) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its key (ascending, nulls first).

    Positions inside a chunk come from a window; each chunk then adds the
    row count of the key's earlier chunks, summed over the per-(chunk, key)
    counts.  Null keys form one key.
    """
    chunked = _chunks(df, keys, order, False, n)
    w = Window.partitionBy(_CHUNK, *keys).orderBy(*_order_cols(order, False))
    within = chunked.withColumn(out, F.row_number().over(w))
    counts = chunked.groupBy(_CHUNK, *keys).agg(F.count(F.lit(1)).alias("_n"))
    wk = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *[F.col(c).alias(f"_k_{c}") for c in [_CHUNK, *keys]], F.coalesce(F.sum("_n").over(wk), F.lit(0)).alias("_off")
    )
    cond = F.col(_CHUNK) == F.col(f"_k_{_CHUNK}")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    joined = within.join(offsets, cond, "left")
    return joined.withColumn(out, (F.col(out) + F.col("_off")).cast("int")).drop(
        _CHUNK, "_off", *[f"_k_{c}" for c in [_CHUNK, *keys]]
    )
