"""Listening-log analytics: activity, sessions, level history, transitions.

"Events" are distinct log rows ignoring the file they came from, so repeated
rows and re-sent rows count once.  Ordered per-user scans go through
``operators.sequence``, which keeps a user with most of the log from landing
in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempolake import schemas
from tempolake.functions import timeparts as tp
from tempolake.operators.sequence import with_forward_fill, with_previous
from tempolake.plans.star import known_users

SESSION_GAP_MS = 30 * 60 * 1000


def distinct_events(log: DataFrame) -> DataFrame:
    """Distinct events: log rows compared on every field but ``src_path``."""
    return log.select(*schemas.EVENT_COLUMNS).distinct()


def _known(c: str) -> F.Column:
    return F.when(F.col(c).isNotNull() & (F.col(c) != ""), F.col(c))


def daily_active_users(log: DataFrame) -> DataFrame:
    """Known users and distinct events per UTC day of the log (stray clock dates included)."""
    ev = distinct_events(log.where(F.col("ts").isNotNull()))
    return ev.groupBy(tp.utc_date("ts").alias("day")).agg(
        F.count_distinct(_known("userId")).alias("active_users"), F.count(F.lit(1)).alias("events")
    )


def user_activity_summary(log: DataFrame, users: DataFrame) -> DataFrame:
    """Per known user: events, plays, sessions, listening time, first/last instant, current level."""
    ev = known_users(distinct_events(log))
    play = F.col("page") == "play"
    per_user = ev.groupBy(F.col("userId").alias("user_id")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(play, 1)).alias("plays"),
        F.count_distinct("sessionId").alias("sessions"),
        F.coalesce(F.sum(F.when(play, F.col("length"))), F.lit(0.0)).alias("listen_seconds"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    level = users.select("user_id", F.col("level").alias("level_now"))
    return per_user.join(level, "user_id", "left")


def session_summary(log: DataFrame) -> DataFrame:
    """One row per (userId, sessionId) with non-null sessionId: span, size and listening time."""
    ev = distinct_events(log).where(F.col("sessionId").isNotNull())
    play = F.col("page") == "play"
    return ev.groupBy(F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id")).agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(play, 1)).alias("n_plays"),
        F.coalesce(F.sum(F.when(play, F.col("length"))), F.lit(0.0)).alias("listen_seconds"),
        F.max("itemInSession").alias("max_item"),
    )


def duplicate_event_groups(log: DataFrame) -> DataFrame:
    """Groups of rows equal in every field but the source file, with more than one row."""
    groups = log.groupBy(*schemas.EVENT_COLUMNS).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("src_path").alias("n_files"),
        F.min("src_path").alias("first_file"),
    )
    return groups.where(F.col("n_rows") > 1).select(
        "ts", "userId", "sessionId", "itemInSession", "page", "n_rows", "n_files", "first_file"
    )


FILE_DATE_PATTERN = r"(\d{4}-\d{2}-\d{2})-events[^/]*$"


def late_arrivals(log: DataFrame) -> DataFrame:
    """Rows that landed in a daily file after their own UTC event day, with days late; files without a date in their name have none."""
    file_date = F.try_to_date(F.regexp_extract("src_path", FILE_DATE_PATTERN, 1), "yyyy-MM-dd")
    days_late = F.datediff(file_date, tp.utc_date("ts")).cast("int")
    rows = log.where(F.col("ts").isNotNull()).select(
        "src_path", "ts", "userId", "sessionId", "itemInSession", days_late.alias("days_late")
    )
    return rows.where(F.col("days_late") > 0)


LEVEL_ORDER = ["ts", "sessionId", "itemInSession", "level"]


def _level_events(log: DataFrame) -> DataFrame:
    ev = known_users(distinct_events(log)).where(F.col("ts").isNotNull() & F.col("level").isNotNull())
    return ev.select("userId", *LEVEL_ORDER)


def level_changes(log: DataFrame, n: int | None = None) -> DataFrame:
    """Every event whose level differs from the user's previous event."""
    seq = with_previous(_level_events(log), ["userId"], LEVEL_ORDER, ["level"], n=n)
    changed = seq.where(F.col("prev_level").isNotNull() & (F.col("prev_level") != F.col("level")))
    return changed.select(
        F.col("userId").alias("user_id"),
        "ts",
        F.col("prev_level").alias("from_level"),
        F.col("level").alias("to_level"),
    )


def user_level_history(log: DataFrame, n: int | None = None) -> DataFrame:
    """Validity intervals of each user's level: one row per run of equal levels."""
    seq = with_previous(_level_events(log), ["userId"], LEVEL_ORDER, ["level"], n=n)
    starts = seq.where(F.col("prev_level").isNull() | (F.col("prev_level") != F.col("level"))).select(
        "userId", *LEVEL_ORDER
    )
    runs = with_previous(starts, ["userId"], LEVEL_ORDER, ["ts"], prefix="next_", descending=True, n=n)
    return runs.select(
        F.col("userId").alias("user_id"),
        "level",
        F.col("ts").alias("valid_from"),
        F.col("next_ts").alias("valid_to"),
        F.col("next_ts").isNull().alias("is_current"),
    )


def play_sequence(log: DataFrame, item: str = "song") -> DataFrame:
    """Plays of known users in client sessions, as rows (user, session, order..., item)."""
    ev = known_users(distinct_events(log)).where(
        (F.col("page") == "play") & F.col("sessionId").isNotNull() & F.col(item).isNotNull()
    )
    return ev.select("userId", "sessionId", "itemInSession", "ts", item)


def transitions(log: DataFrame, item: str = "song", n: int | None = None) -> DataFrame:
    """Consecutive pairs (from, to) of an item within sessions, one row per pair occurrence."""
    seq = with_previous(
        play_sequence(log, item), ["userId", "sessionId"], ["itemInSession", "ts", item], [item], n=n
    )
    return seq.where(F.col(f"prev_{item}").isNotNull()).select(
        F.col(f"prev_{item}").alias("from_item"), F.col(item).alias("to_item")
    )


def next_song_transitions(log: DataFrame, n: int | None = None) -> DataFrame:
    """How often each song follows each other song within a session."""
    pairs = transitions(log, "song", n)
    return pairs.groupBy(F.col("from_item").alias("from_song"), F.col("to_item").alias("to_song")).agg(
        F.count(F.lit(1)).alias("n")
    )


def sessionize_by_gap(log: DataFrame, gap_ms: int = SESSION_GAP_MS, n: int | None = None) -> DataFrame:
    """Sessions cut where a known user is inactive for more than ``gap_ms``."""
    ev = known_users(distinct_events(log)).where(F.col("ts").isNotNull()).select("userId", "ts", "sessionId")
    # cut on distinct instants, so events at one instant always share a session
    instants = ev.select("userId", "ts").distinct()
    seq = with_previous(instants, ["userId"], ["ts"], ["ts"], n=n)
    marked = seq.withColumn(
        "_start", F.when(F.col("prev_ts").isNull() | (F.col("ts") - F.col("prev_ts") > gap_ms), F.col("ts"))
    )
    filled = with_forward_fill(marked, ["userId"], ["ts"], "_start", "session_start", n=n)
    tagged = ev.join(filled.select("userId", "ts", "session_start"), ["userId", "ts"], "inner")
    return tagged.groupBy(F.col("userId").alias("user_id"), "session_start").agg(
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("sessionId").alias("n_client_sessions"),
    )


def listening_time_by_user_month(log: DataFrame) -> DataFrame:
    """Plays and listening seconds per known user and UTC month."""
    ev = known_users(distinct_events(log)).where((F.col("page") == "play") & F.col("ts").isNotNull())
    wall = tp.utc_wall_time("ts")
    return ev.groupBy(
        F.col("userId").alias("user_id"),
        tp.year_of(wall).cast("int").alias("year"),
        tp.month_of(wall).cast("int").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("plays"),
        F.coalesce(F.sum("length"), F.lit(0.0)).alias("listen_seconds"),
    )


def weekly_retention_cohorts(
    log: DataFrame, start: dt.date = dt.date(2018, 11, 1), end: dt.date = dt.date(2019, 2, 1)
) -> DataFrame:
    """Of users first seen in a week, how many are active in each following week.

    Only events in [start, end) count.  Every (cohort, offset) whose week
    starts before ``end`` appears, zero counts included.
    """
    day = tp.utc_date("ts")
    ev = known_users(log).where(
        F.col("ts").isNotNull() & (day >= F.lit(start)) & (day < F.lit(end))
    )
    monday = F.date_sub(day, F.weekday(day))  # weekday: Monday = 0
    active = ev.select(F.col("userId"), monday.alias("week")).distinct()
    cohorts = active.groupBy("userId").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = (
        active.join(cohorts, "userId")
        .select("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"), "userId")
        .groupBy("cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    last_week_start = F.lit(end - dt.timedelta(days=1))
    grid = sizes.select(
        "cohort_week",
        "cohort_size",
        F.explode(
            F.sequence(F.lit(0), (F.datediff(last_week_start, "cohort_week") / 7).cast("int"))
        ).alias("week_offset"),
    )
    out = grid.join(offsets, ["cohort_week", "week_offset"], "left")
    return out.select(
        "cohort_week", "week_offset", "cohort_size", F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users")
    )


def lookup_events_at_instant(log: DataFrame, at_ms: int) -> DataFrame:
    """Every event logged at exactly ``at_ms``, all columns unchanged."""
    return log.where(F.col("ts") == F.lit(at_ms).cast("bigint"))
