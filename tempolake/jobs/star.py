"""Jobs that build the star-schema tables and reports in memory from a data folder.

Each job takes ``(spark, data_dir)``, reads the loaded feeds under
``data_dir`` and returns a lazy DataFrame; nothing is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tempolake.plans import reports, star
from tempolake.sources.feeds import Feeds


def _star(spark: SparkSession, data_dir: str):
    feeds = Feeds(spark, data_dir)
    songs = star.dim_song(feeds.catalog)
    artists = star.dim_artist(feeds.catalog)
    return feeds, songs, artists


def dim_song(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_song(Feeds(spark, data_dir).catalog)


def dim_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_artist(Feeds(spark, data_dir).catalog)


def dim_artist_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_artist_variants(Feeds(spark, data_dir).catalog)


def dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_user(Feeds(spark, data_dir).log)


def dim_user_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_user_variants(Feeds(spark, data_dir).log)


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_time(Feeds(spark, data_dir).log)


def fact_songplay(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds, songs, artists = _star(spark, data_dir)
    return star.fact_songplay(feeds.log, songs, artists)


def fact_songplay_all_events(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds, songs, artists = _star(spark, data_dir)
    return star.fact_songplay_all_events(feeds.log, songs, artists)


def event_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.event_time_parts(Feeds(spark, data_dir).log)


def epoch_ms_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.epoch_ms_roundtrip(Feeds(spark, data_dir).log)


def known_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.known_users(Feeds(spark, data_dir).log).select("ts", "userId", "sessionId", "page", "level")


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship report: ten users with the most distinct sessions among catalog-matched plays."""
    feeds, songs, artists = _star(spark, data_dir)
    fact = star.fact_songplay(feeds.log, songs, artists)
    return reports.top_users(fact, star.dim_user(feeds.log))


def top_users_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-users report straight from the raw feeds, over every event (no dedup)."""
    feeds, songs, artists = _star(spark, data_dir)
    plays = star.fact_songplay_all_events(feeds.log, songs, artists).withColumnsRenamed(
        {"userId": "user_id", "sessionId": "session_id"}
    )
    return reports.top_users(plays, star.dim_user(feeds.log))


def _fact(spark: SparkSession, data_dir: str):
    feeds, songs, artists = _star(spark, data_dir)
    return feeds, songs, artists, star.fact_songplay(feeds.log, songs, artists)


def plays_by_hour_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds, _, _, fact = _fact(spark, data_dir)
    return reports.plays_by_hour_weekday(fact, star.dim_time(feeds.log))


def monthly_plays_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_plays_by_level(_fact(spark, data_dir)[3])


def top_songs_by_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_songs_by_plays(_fact(spark, data_dir)[3])


def top_artists_by_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, artists, fact = _fact(spark, data_dir)
    return reports.top_artists_by_listeners(fact, artists)


def top_songs_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_songs_per_location(_fact(spark, data_dir)[3])


def cross_artist_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    _, songs, _, fact = _fact(spark, data_dir)
    return reports.cross_artist_plays(fact, songs)


def unknown_fact_users(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds, _, _, fact = _fact(spark, data_dir)
    return reports.unknown_fact_users(fact, star.dim_user(feeds.log))


def plays_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    _, songs, _, fact = _fact(spark, data_dir)
    return reports.plays_by_release_year(fact, songs)


def catalog_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds, songs, artists = _star(spark, data_dir)
    return reports.catalog_match_report(feeds.log, songs, artists)
