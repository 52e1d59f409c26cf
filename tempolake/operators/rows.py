"""Row selection that keeps expensive projections evaluated once and long histories where they are."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempolake.session import stored

MOST_MARKS = 4_000_000  # what a task can hold beside its work, about 250 MB


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, evaluated after the projections below.

    A plain filter on a computed column is pushed below the projection that
    computes it, copying the column's whole expression into the filter.  For
    columns built from many parsing expressions that duplicates the work and
    can push generated code past the JVM's method size limit.  Emitting each
    kept row through a one-element array keeps the predicate above the
    projection, where the column is already computed.
    """
    packed = F.when(condition, F.array(F.struct(*[F.col(c) for c in df.columns])))
    return df.select(F.inline(F.coalesce(packed, F.array().cast(f"array<{_struct_type(df)}>"))))


def maybe_equal(held: DataFrame, rows: DataFrame, columns: Sequence[str], most: int = MOST_MARKS) -> DataFrame:
    """The rows of ``held`` that can equal one of ``rows`` in ``columns`` (nulls equal), and by chance a few others.

    To compare a delivery with a long history, filter the history with this first: it is
    read in place, and only what is left moves between machines.  Every task gets one hash for
    each of ``rows``; with more than ``most`` of these, ``held`` comes back whole.
    """
    mark = F.xxhash64(*columns)
    marks = stored(rows.select(mark.alias("_mark")).distinct(), "marks")
    if marks.count() > most:
        return held
    return held.withColumn("_mark", mark).join(F.broadcast(marks), "_mark", "left_semi").drop("_mark")


def _struct_type(df: DataFrame) -> str:
    return "struct<" + ",".join(f"`{f.name}`:{f.dataType.simpleString()}" for f in df.schema.fields) + ">"
