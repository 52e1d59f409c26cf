"""Approximate reports and forgiving catalog matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempolake.functions import timeparts as tp
from tempolake.functions.text import norm
from tempolake.operators.sketches import approx_distinct, approx_quantiles
from tempolake.plans import activity, reports
from tempolake.session import shared_dir


def _known(c: str) -> F.Column:
    return F.when(F.col(c).isNotNull() & (F.col(c) != ""), F.col(c))


def approx_daily_active_users(log: DataFrame) -> DataFrame:
    """Estimated known users per UTC day; every day with a non-null instant appears once."""
    rows = log.where(F.col("ts").isNotNull())
    return rows.groupBy(tp.utc_date("ts").alias("day")).agg(approx_distinct(_known("userId")).alias("active_users_est"))


def approx_listeners_per_song(fact: DataFrame) -> DataFrame:
    """Estimated known listeners per song id of the fact (null is a song group)."""
    return fact.groupBy("song_id").agg(approx_distinct(_known("user_id")).alias("listeners_est"))


def approx_session_length_quantiles(log: DataFrame, qs=(0.5, 0.9, 0.99)) -> DataFrame:
    """Median and tail session durations (end - start, ms) over sessions with a start."""
    sessions = activity.session_summary(log).where(F.col("start_ts").isNotNull())
    d = sessions.select((F.col("end_ts") - F.col("start_ts")).alias("d"))
    return approx_quantiles(d, "d", qs)


def approx_top_artists(fact: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Artist ids holding at least ``min_share`` of fact rows, with their share.

    Counts are exact: the per-artist aggregation combines map-side, so the
    shuffle carries one row per artist per task, and an exact share meets any
    error bound.  The per-artist counts are checkpointed once; their total is
    a single number read back to compute shares.
    """
    shared_dir(fact.sparkSession)
    per = fact.groupBy("artist_id").agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    total = per.agg(F.sum("_n")).first()[0] or 0
    if total == 0:
        return per.select("artist_id", F.lit(0.0).alias("share_est")).where(F.lit(False))
    share = per.withColumn("share_est", F.col("_n") / F.lit(float(total)))
    return share.where(F.col("share_est") >= min_share).select("artist_id", "share_est")


def normalized_match_recovery(log: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Per match status: candidates, and unmatched ones that match after normalisation.

    Normalisation runs on distinct texts only (catalog names and titles,
    logged artist and song texts), then joins back by exact text.
    """
    st = reports.match_status(log, songs, artists)
    names = artists.select(F.col("artist_name").alias("t")).where(F.col("t").isNotNull()).distinct()
    titles = songs.select(F.col("title").alias("t")).where(F.col("t").isNotNull()).distinct()
    norm_names = names.select(norm("t").alias("_na")).distinct()
    norm_titles = titles.select(norm("t").alias("_nt")).distinct()

    unmatched = st.where(F.col("status") != "matched")
    logged_artists = unmatched.select(F.col("artist").alias("_la")).distinct().withColumn("_nla", norm("_la"))
    logged_songs = unmatched.select(F.col("song").alias("_ls")).distinct().withColumn("_nls", norm("_ls"))
    ok_artists = logged_artists.join(norm_names, F.col("_nla") == F.col("_na"), "left_semi").select("_la")
    ok_songs = logged_songs.join(norm_titles, F.col("_nls") == F.col("_nt"), "left_semi").select("_ls")

    flagged = (
        st.join(ok_artists, F.col("artist") == F.col("_la"), "left")
        .join(ok_songs, F.col("song") == F.col("_ls"), "left")
        .select(
            "status",
            ((F.col("status") != "matched") & F.col("_la").isNotNull() & F.col("_ls").isNotNull()).alias("_rec"),
        )
    )
    return flagged.groupBy("status").agg(
        F.count(F.lit(1)).alias("n_events"), F.count(F.when(F.col("_rec"), 1)).alias("n_recovered")
    )
