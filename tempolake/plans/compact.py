"""Fewer, ordered files for the stored fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempolake.operators.sequence import with_row_number
from tempolake.sources.lake import Lake

MONTH = ["year", "month"]


def ordered_for_lookups(fact: DataFrame, file_rows: int) -> DataFrame:
    """The rows dealt into files that a lookup by user or by song can mostly skip.

    A month is cut into stripes by user, and each stripe into files by song.  Of k files,
    a user is in those of one stripe and a song in one file of each stripe, about the
    square root of k either way.  Stripes are whole numbers of files, so only a month's
    last file isn't full.
    """
    # one row per month
    files = F.ceil(F.count(F.lit(1)) / file_rows)
    stripes = fact.groupBy(*MONTH).agg((F.ceil(F.sqrt(files)) * file_rows).alias("stripe_rows"))
    stripes = F.broadcast(stripes.select(*[F.col(c).alias(f"_{c}") for c in MONTH], "stripe_rows"))
    same = F.col("year").eqNullSafe(F.col("_year")) & F.col("month").eqNullSafe(F.col("_month"))
    by_user = with_row_number(fact, MONTH, ["user_id", "song_id", "ts"], "_at").join(stripes, same)
    striped = by_user.withColumn("_stripe", F.expr("(_at - 1) div stripe_rows")).drop("_at", "_year", "_month", "stripe_rows")
    by_song = with_row_number(striped, [*MONTH, "_stripe"], ["song_id", "user_id", "ts"], "_at")
    placed = by_song.withColumn("_file", F.expr(f"(_at - 1) div {file_rows}"))
    return placed.repartition(*MONTH, "_stripe", "_file").sortWithinPartitions(*MONTH, "_stripe", "_file").select(*fact.columns)


def compact_fact(lake: Lake, file_rows: int = 2000) -> DataFrame:
    """Rewrite the stored fact with the same rows in full files, and list these with their ranges of users and songs."""
    manifest = lake.manifest("fact_songplay")
    extra = {k: v for k, v in manifest.items() if k in ("layout", "build", "events_id")}
    rows = ordered_for_lookups(lake.read("fact_songplay"), file_rows)
    path = lake.write("fact_songplay", rows, manifest["partition_by"], extra=extra, rebalance=False, file_rows=file_rows)["path"]
    # the path below the version's own folder
    file = F.substring_index(F.col("_metadata.file_path"), f"/{path.rsplit('/', 1)[1]}/", -1)
    return lake.read("fact_songplay").groupBy(file.alias("file"), *MONTH).agg(
        F.count(F.lit(1)).alias("row_count"),
        *[f(c).alias(f"{f.__name__}_{c}") for c in ("user_id", "song_id") for f in (F.min, F.max)],
    )
