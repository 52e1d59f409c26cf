"""Jobs for approximate reports and forgiving catalog matching; each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tempolake.plans import estimates, star
from tempolake.sources.feeds import Feeds


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = Feeds(spark, data_dir)
    return star.fact_songplay(feeds.log, star.dim_song(feeds.catalog), star.dim_artist(feeds.catalog))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_daily_active_users(Feeds(spark, data_dir).log)


def approx_listeners_per_song(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_listeners_per_song(_fact(spark, data_dir))


def approx_session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_session_length_quantiles(Feeds(spark, data_dir).log)


def approx_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_top_artists(_fact(spark, data_dir))


def normalized_match_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = Feeds(spark, data_dir)
    return estimates.normalized_match_recovery(feeds.log, star.dim_song(feeds.catalog), star.dim_artist(feeds.catalog))
