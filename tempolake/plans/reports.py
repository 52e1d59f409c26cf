"""Reports over the star schema: the top-users report and play breakdowns.

Where a report groups by a dimension key, it aggregates the fact first and
joins the (much smaller) per-key result to the dimension afterwards, so the
join never sees the fact's row count or its hot users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempolake.functions import timeparts as tp
from tempolake.operators.ranking import top_k, top_k_per_group, top_k_with_rank

TOP_USERS_SQL = """
WITH activity AS (
    SELECT user_id, count(DISTINCT session_id) AS session_count FROM songplay GROUP BY user_id
)
SELECT first_name, last_name, user_id, session_count
FROM activity INNER JOIN users USING (user_id)
ORDER BY session_count DESC, user_id
LIMIT {k}
"""


def _known(c: str) -> F.Column:
    return F.when(F.col(c).isNotNull() & (F.col(c) != ""), F.col(c))


def sessions_per_user(plays: DataFrame, user_col: str = "user_id", session_col: str = "session_id") -> DataFrame:
    """Distinct non-null session ids per user id (0 when all are null)."""
    return plays.groupBy(user_col).agg(F.count_distinct(session_col).alias("session_count"))


def top_users(fact: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """The k users with the most distinct sessions among fact rows, with their names.

    Fact rows whose user id has no dimension row (the empty id) drop out.
    Ties go to the smaller user id as a string.
    """
    counts = sessions_per_user(fact.select("user_id", "session_id"))
    named = counts.join(users.select("user_id", "first_name", "last_name"), "user_id", "inner")
    best = top_k(named, [F.col("session_count").desc(), F.col("user_id").asc()], k)
    return best.select("first_name", "last_name", "user_id", "session_count")


def top_users_sql(spark, fact: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """The same report through SQL over session-scoped views ``songplay`` and ``users``."""
    fact.createOrReplaceTempView("songplay")
    users.createOrReplaceTempView("users")
    return spark.sql(TOP_USERS_SQL.format(k=int(k)))


def plays_by_hour_weekday(fact: DataFrame, time: DataFrame) -> DataFrame:
    """Fact rows and known listeners per (ISO weekday, UTC hour), joining the time dimension."""
    t = time.select("ts", "weekday", "hour")
    joined = fact.select("ts", "user_id").join(t, "ts", "inner")
    return joined.groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct(_known("user_id")).alias("listeners")
    )


def monthly_plays_by_level(fact: DataFrame) -> DataFrame:
    """Plays, listeners and sessions per (year, month, level at play time)."""
    session = F.when(
        F.col("user_id").isNotNull() & F.col("session_id").isNotNull(),
        F.struct("user_id", "session_id"),
    )
    return fact.groupBy("year", "month", "level").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(_known("user_id")).alias("listeners"),
        F.count_distinct(session).alias("sessions"),
    )


def top_songs_by_plays(fact: DataFrame, k: int = 20) -> DataFrame:
    """The k most played songs with their known-listener counts."""
    per_song = fact.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct(_known("user_id")).alias("listeners")
    )
    return top_k_with_rank(per_song, [F.col("plays").desc(), F.col("song_id").asc_nulls_first()], k)


def top_artists_by_listeners(fact: DataFrame, artists: DataFrame, k: int = 20) -> DataFrame:
    """The k artists reaching the most known listeners, named from the artist dimension."""
    per_artist = fact.groupBy("artist_id").agg(
        F.count_distinct(_known("user_id")).alias("listeners"), F.count(F.lit(1)).alias("plays")
    )
    order = [F.col("listeners").desc(), F.col("plays").desc(), F.col("artist_id").asc_nulls_first()]
    best = top_k_with_rank(per_artist, order, k)
    names = artists.select(F.col("artist_id").alias("_name_id"), "artist_name")
    # null ids never equal in a join, so the null group is named through a null-safe match
    named = best.join(names, F.col("artist_id").eqNullSafe(F.col("_name_id")), "left")
    return named.select("rank", "artist_id", "artist_name", "listeners", "plays")


def top_songs_per_location(fact: DataFrame, k: int = 3) -> DataFrame:
    """The k most played songs of each listener location (null is a location)."""
    per = fact.groupBy("location", "song_id").agg(F.count(F.lit(1)).alias("plays"))
    ranked = top_k_per_group(per, ["location"], [F.col("plays").desc(), F.col("song_id").asc_nulls_first()], k)
    return ranked.select("location", "rank", "song_id", "plays")


def cross_artist_plays(fact: DataFrame, songs: DataFrame) -> DataFrame:
    """Per month, fact rows and those whose song is not credited to the row's artist."""
    owned = (
        songs.select(F.col("song_id").alias("_owned_song"), F.col("artist_id").alias("_owner"))
        .where(F.col("_owned_song").isNotNull() & F.col("_owner").isNotNull())
        .distinct()
    )
    f = fact.select("year", "month", "song_id", "artist_id")
    marked = f.join(
        owned,
        (F.col("song_id") == F.col("_owned_song")) & (F.col("artist_id") == F.col("_owner")),
        "left",
    ).select("year", "month", F.col("_owner").isNull().alias("cross"))
    return marked.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.count(F.when(F.col("cross"), 1)).alias("cross_rows")
    )


def unknown_fact_users(fact: DataFrame, users: DataFrame) -> DataFrame:
    """Fact user ids with no user-dimension row, with their fact row counts."""
    per_user = fact.groupBy("user_id").agg(F.count(F.lit(1)).alias("fact_rows"))
    known = users.select(F.col("user_id").alias("_known_id"))
    return per_user.join(known, F.col("user_id") == F.col("_known_id"), "left_anti")


def plays_by_release_year(fact: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays and distinct songs per release year (the largest year of the song's versions).

    A null song id matches no song, so its plays fall into the null year.
    """
    release = songs.groupBy(F.col("song_id").alias("_release_song")).agg(F.max("year").alias("release_year"))
    f = fact.select("song_id")
    joined = f.join(release, F.col("song_id") == F.col("_release_song"), "left").select(
        "song_id", "release_year"
    )
    return joined.groupBy("release_year").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("song_id").alias("songs")
    )


def match_status(log: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Distinct play candidates with flags for an exact artist-name and title match."""
    cands = (
        log.where(F.col("ts").isNotNull() & F.col("song").isNotNull() & F.col("artist").isNotNull())
        .select("ts", "userId", "level", "song", "artist", "sessionId", "location", "userAgent")
        .distinct()
    )
    names = artists.select(F.col("artist_name").alias("_name")).where(F.col("_name").isNotNull()).distinct()
    titles = songs.select(F.col("title").alias("_title")).where(F.col("_title").isNotNull()).distinct()
    flagged = (
        cands.join(names, cands["artist"] == names["_name"], "left")
        .join(titles, cands["song"] == titles["_title"], "left")
        .withColumn("artist_ok", F.col("_name").isNotNull())
        .withColumn("song_ok", F.col("_title").isNotNull())
        .drop("_name", "_title")
    )
    status = (
        F.when(F.col("artist_ok") & F.col("song_ok"), "matched")
        .when(F.col("artist_ok"), "artist_only")
        .when(F.col("song_ok"), "song_only")
        .otherwise("neither")
    )
    return flagged.withColumn("status", status)


def catalog_match_report(log: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Play candidates per (year, month, match status)."""
    st = match_status(log, songs, artists)
    wall = tp.utc_wall_time("ts")
    return (
        st.select(tp.year_of(wall).cast("int").alias("year"), tp.month_of(wall).cast("int").alias("month"), "status")
        .groupBy("year", "month", "status")
        .agg(F.count(F.lit(1)).alias("n_events"))
    )
