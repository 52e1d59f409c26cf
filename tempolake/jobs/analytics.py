"""Jobs over the listening log and the catalog that need no stored lake.

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tempolake.plans import activity, catalog, star
from tempolake.sources.feeds import Feeds

# The instant the original notebook looks up by hand (2018-11-13 01:12:29.796 UTC).
DEFAULT_LOOKUP_MS = 1542071549796
# Pattern choosing the first three days of the February log delivery.
DEFAULT_LINES_GLOB = "log_data/*/*/2019-02-0[1-3]-events-*.json"


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.daily_active_users(Feeds(spark, data_dir).log)


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    log = Feeds(spark, data_dir).log
    return activity.user_activity_summary(log, star.dim_user(log))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.session_summary(Feeds(spark, data_dir).log)


def duplicate_event_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.duplicate_event_groups(Feeds(spark, data_dir).log)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.late_arrivals(Feeds(spark, data_dir).log)


def level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.level_changes(Feeds(spark, data_dir).log)


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.user_level_history(Feeds(spark, data_dir).log)


def next_song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.next_song_transitions(Feeds(spark, data_dir).log)


def sessionize_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.sessionize_by_gap(Feeds(spark, data_dir).log)


def listening_time_by_user_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.listening_time_by_user_month(Feeds(spark, data_dir).log)


def weekly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.weekly_retention_cohorts(Feeds(spark, data_dir).log)


def lookup_events_at_instant(spark: SparkSession, data_dir: str, at_ms: int = DEFAULT_LOOKUP_MS) -> DataFrame:
    return activity.lookup_events_at_instant(Feeds(spark, data_dir).log, at_ms)


def artist_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.artist_name_variants(Feeds(spark, data_dir).catalog)


def catalog_song_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.catalog_song_conflicts(Feeds(spark, data_dir).catalog)


def profile_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = Feeds(spark, data_dir)
    return catalog.profile_feeds(feeds.catalog, feeds.log)


def select_files_by_glob(spark: SparkSession, data_dir: str, pattern: str = DEFAULT_LINES_GLOB) -> DataFrame:
    return catalog.files_by_glob(Feeds(spark, data_dir).log_lines, pattern)
