"""The single operations the original ETL scripts are built from, as jobs.

Each job takes ``(spark, data_dir)``, applies one operation to the loaded
feeds (or to a table built from them) and returns the result, so every
building block can be run and checked on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempolake import schemas
from tempolake.functions import timeparts as tp
from tempolake.operators import ranking
from tempolake.operators.sequence import with_row_number
from tempolake.plans import catalog, reports, star
from tempolake.session import run_dir
from tempolake.sources.feeds import Feeds
from tempolake.sources.lake import Lake, read_csv_report, write_csv_report

PLAY_RENAMES = {"userId": "user_id", "firstName": "first_name", "lastName": "last_name", "sessionId": "session_id"}


def _star(spark: SparkSession, data_dir: str):
    feeds = Feeds(spark, data_dir)
    return feeds, star.dim_song(feeds.catalog), star.dim_artist(feeds.catalog)


# ---------------------------------------------------------------- projections and filters


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight play-key fields of the log, in order."""
    return Feeds(spark, data_dir).log.select(*schemas.PLAY_KEY)


def project_qualified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows joined to users, picking each column from its side where names clash."""
    feeds, songs, artists = _star(spark, data_dir)
    fact, users = star.fact_songplay(feeds.log, songs, artists), star.dim_user(feeds.log)
    joined = fact.join(users, fact["user_id"] == users["user_id"])
    return joined.select(
        users["first_name"], users["last_name"], fact["user_id"], fact["session_id"], fact["level"], users["level"].alias("user_level")
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log with its camelCase user and session fields in snake_case."""
    return Feeds(spark, data_dir).log.withColumnsRenamed(PLAY_RENAMES)


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its UTC wall time and calendar parts appended."""
    return star.event_time_parts(Feeds(spark, data_dir).log)


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog's songs of one release year (1999)."""
    return Feeds(spark, data_dir).catalog.where(F.col("year") == 1999)


def filter_nonempty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows whose userId is neither null nor empty."""
    return star.known_users(Feeds(spark, data_dir).log)


# ---------------------------------------------------------------- joins


def join_artist_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct plays with every artist id whose kept name equals the logged artist text."""
    feeds, _, artists = _star(spark, data_dir)
    events = star.distinct_plays(feeds.log).alias("e")
    a = star.artist_lookup(artists).alias("a")
    return events.join(a, F.col("e.artist") == F.col("a.artist_name"), "inner").select("e.*", "a.artist_id")


def join_song_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct plays with every song id whose title equals the logged song text."""
    feeds, songs, _ = _star(spark, data_dir)
    events = star.distinct_plays(feeds.log).alias("e")
    s = star.song_lookup(songs).alias("s")
    return events.join(s, F.col("e.song") == F.col("s.title"), "inner").select("e.*", "s.song_id")


def join_time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct plays with year and month attached from the time dimension by instant."""
    feeds = Feeds(spark, data_dir)
    joined = star.join_time_dimension(star.distinct_plays(feeds.log), star.dim_time(feeds.log))
    return joined.withColumnsRenamed({"t_year": "year", "t_month": "month"})


def join_fact_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with the user's names; plays of ids without a user row drop out."""
    feeds, songs, artists = _star(spark, data_dir)
    fact = star.fact_songplay(feeds.log, songs, artists)
    users = star.dim_user(feeds.log).select("user_id", "first_name", "last_name")
    return fact.join(users, "user_id", "inner")


# ---------------------------------------------------------------- aggregations


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct log rows (every column, nulls equal)."""
    return Feeds(spark, data_dir).log.distinct()


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log's row count."""
    return Feeds(spark, data_dir).log.agg(F.count(F.lit(1)).alias("n_rows"))


def count_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct userId values and (userId, sessionId) pairs; null counts as a value."""
    return Feeds(spark, data_dir).log.agg(
        F.count_distinct(F.struct("userId")).alias("n_users"),
        F.count_distinct(F.struct("userId", "sessionId")).alias("n_user_sessions"),
    )


def group_count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sessions per (first_name, last_name, user_id) of matched plays, every user."""
    feeds, songs, artists = _star(spark, data_dir)
    fact = star.fact_songplay(feeds.log, songs, artists)
    counts = reports.sessions_per_user(fact.select("user_id", "session_id"))
    users = star.dim_user(feeds.log).select("user_id", "first_name", "last_name")
    return counts.join(users, "user_id", "inner").select("first_name", "last_name", "user_id", "session_count")


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count beside the distinct userId count of the log."""
    return catalog.key_uniqueness(Feeds(spark, data_dir).log, ["userId"])


# ---------------------------------------------------------------- windows


def window_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalog record numbered from 1 within its artist id by ascending duration."""
    cat = Feeds(spark, data_dir).catalog
    order = ["duration", "song_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude", "title", "year", "src_path"]
    return with_row_number(cat, ["artist_id"], order)


def first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per artist id, the record with the shortest duration (nulls first)."""
    cat = Feeds(spark, data_dir).catalog
    order = ["duration", "song_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude"]
    return ranking.first_per_key(cat, ["artist_id"], order, ["artist_id", *order[1:], "duration"])


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known user id, the latest event's level and names."""
    log = star.known_users(Feeds(spark, data_dir).log)
    order = ["ts", "level", "firstName", "lastName", "gender"]
    return ranking.latest_per_key(log, ["userId"], order, ["userId", *order])


# ---------------------------------------------------------------- sorts and limits


def limit_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """How many rows a limit of ``n`` keeps (which rows is undefined)."""
    return Feeds(spark, data_dir).log.limit(n).agg(F.count(F.lit(1)).alias("n_rows"))


def sorted_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 artists of the artist dimension by id."""
    return ranking.sorted_head(star.dim_artist(Feeds(spark, data_dir).catalog), ["artist_id"], 20)


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten user ids with the most distinct sessions in the fact (ties by id)."""
    feeds, songs, artists = _star(spark, data_dir)
    counts = reports.sessions_per_user(star.fact_songplay(feeds.log, songs, artists).select("user_id", "session_id"))
    return ranking.top_k(counts, [F.col("session_count").desc(), F.col("user_id").asc()], 10)


# ---------------------------------------------------------------- calendar functions


def _instants(spark: SparkSession, data_dir: str) -> DataFrame:
    return Feeds(spark, data_dir).log.select("ts").where(F.col("ts").isNotNull()).distinct()


def epoch_ms_to_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    return _instants(spark, data_dir).select("ts", tp.utc_wall_time("ts").alias("utc_time"))


def datetime_to_epoch_ms(spark: SparkSession, data_dir: str) -> DataFrame:
    wall = _instants(spark, data_dir).select(tp.utc_wall_time("ts").alias("utc_time"))
    return wall.select("utc_time", tp.epoch_ms("utc_time").alias("ts"))


def _part(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return _instants(spark, data_dir).select("ts", tp.calendar_parts("ts")[name].alias(name))


def time_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return _part(spark, data_dir, "hour")


def time_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return _part(spark, data_dir, "day")


def time_iso_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return _part(spark, data_dir, "week")


def time_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return _part(spark, data_dir, "month")


def time_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return _part(spark, data_dir, "year")


def time_iso_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return _part(spark, data_dir, "weekday")


# ---------------------------------------------------------------- SQL and sinks


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-users report as SQL over views named ``songplay`` and ``users``."""
    feeds, songs, artists = _star(spark, data_dir)
    return reports.top_users_sql(spark, star.fact_songplay(feeds.log, songs, artists), star.dim_user(feeds.log))


def sink_parquet_partitioned(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The time dimension written partitioned by year and month, read back."""
    lake = Lake(spark, out_root or run_dir(spark, "sink"))
    lake.write("dim_time", star.dim_time(Feeds(spark, data_dir).log), ["year", "month"])
    return lake.read("dim_time")


def scan_parquet_partitioned(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The song dimension stored partitioned by year, read with its declared schema."""
    lake = Lake(spark, out_root or run_dir(spark, "scan"))
    lake.write("dim_song", star.dim_song(Feeds(spark, data_dir).catalog), ["year"])
    return lake.read("dim_song")


def sink_csv(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The top-users report written as headerless CSV and read back."""
    path = f"{out_root or run_dir(spark, 'csv')}/query_output"
    feeds, songs, artists = _star(spark, data_dir)
    write_csv_report(reports.top_users(star.fact_songplay(feeds.log, songs, artists), star.dim_user(feeds.log)), path)
    return read_csv_report(spark, path, schemas.TOP_USERS)


def repartition_for_write(spark: SparkSession, data_dir: str, out_root: str | None = None, n: int = 6) -> DataFrame:
    """The fact spread round-robin over ``n`` write tasks; the stored rows are unchanged."""
    feeds, songs, artists = _star(spark, data_dir)
    lake = Lake(spark, out_root or run_dir(spark, "spread"))
    lake.write("fact_songplay", star.fact_songplay(feeds.log, songs, artists).repartition(n), ["year", "month"], rebalance=False)
    return lake.read("fact_songplay")


def lake_uri_roundtrip(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The artist dimension through a lake addressed by a file-system URI."""
    path = spark._jvm.org.apache.hadoop.fs.Path(out_root or run_dir(spark, "uri"))
    # a plain path belongs to the cluster's default file system
    lake = Lake(spark, path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString())
    lake.write("dim_artist", star.dim_artist(Feeds(spark, data_dir).catalog))
    return lake.read("dim_artist")
