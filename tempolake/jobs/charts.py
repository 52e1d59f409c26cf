"""Chart and review jobs over the raw feeds; each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tempolake.jobs.star import fact_songplay
from tempolake.plans import charts, star
from tempolake.sources.feeds import Feeds


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.weekly_song_chart(fact_songplay(spark, data_dir))


def listening_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.listening_cube(fact_songplay(spark, data_dir), star.dim_user(Feeds(spark, data_dir).log))


def listener_year_review(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.listener_year_review(Feeds(spark, data_dir).log)


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.peak_concurrent_plays(Feeds(spark, data_dir).log)
