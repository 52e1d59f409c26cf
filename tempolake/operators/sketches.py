"""Approximate aggregates for very large logs, on Spark's built-in sketches.

Distinct counts use DataSketches HLL sketches (``hll_sketch_agg``): a group
with few values stays in a small exact list mode, and large groups cost a
fixed-size register array, merged map-side before the shuffle.  Quantiles
use Spark's ``percentile_approx`` summaries, whose rank error is at most
``n / accuracy``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# log2 of the HLL register count: 2^14 registers give about 0.8% relative error.
HLL_LG_K = 14


def approx_distinct(values: Column, lg_k: int = HLL_LG_K) -> Column:
    """Estimated number of distinct non-null values (0.0 when there are none)."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(values, lg_k)).cast("double"), F.lit(0.0))


def approx_quantiles(df: DataFrame, value: str, qs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """One row per q: a value of ``value`` whose rank is within n/accuracy of q*n."""
    arr = F.percentile_approx(F.col(value), list(qs), accuracy)
    qs_col = F.array(*[F.lit(float(q)) for q in qs])
    return df.agg(F.arrays_zip(qs_col.alias("q"), arr.alias("v")).alias("_z")).select(
        F.inline("_z")
    ).select(F.col("q"), F.col("v").cast("double").alias("duration_ms"))
