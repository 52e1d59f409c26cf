"""Jobs about single listeners and their tastes; each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tempolake import schemas
from tempolake.plans import listeners
from tempolake.session import run_dir
from tempolake.sources.feeds import Feeds
from tempolake.sources.lake import Lake


def shared_account_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with plays of several sessions at once."""
    return listeners.shared_account_suspects(Feeds(spark, data_dir).log)


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each user got from playing a song to upgrading, within a week."""
    return listeners.upgrade_funnel(Feeds(spark, data_dir).log)


def royalty_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each artist is due per month from the fees of paying listeners."""
    return listeners.royalty_statements(Feeds(spark, data_dir).player_events)


def artist_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of artists that many users have in common."""
    return listeners.artist_sets(Feeds(spark, data_dir).player_events)


def audience_of_any_period(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Store one audience sketch per day in the lake, then answer all spans of days from these alone."""
    lake = Lake(spark, out_root or run_dir(spark, "lake"))
    lake.write("daily_audience", listeners.audience_sketches(Feeds(spark, data_dir).log))
    return listeners.audience_of_any_period(lake.read("daily_audience", schemas.DAILY_AUDIENCE))
