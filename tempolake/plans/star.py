"""The star schema: song, artist, user and time dimensions and the song-play fact.

Matching rules are kept exactly: a play is resolved to artist ids by exact
artist-name text and, independently, to song ids by exact title text.  An
event that matches m artists and n songs gives m x n fact rows, some of them
pairing a song with another artist; unmatched events vanish.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempolake import schemas
from tempolake.functions import timeparts as tp
from tempolake.operators.ranking import first_per_key, latest_per_key

SONG_COLS = [f.name for f in schemas.DIM_SONG.fields]
ARTIST_COLS = [f.name for f in schemas.DIM_ARTIST.fields]
USER_SOURCE = ["userId", "firstName", "lastName", "gender", "level"]
USER_RENAMES = {"userId": "user_id", "firstName": "first_name", "lastName": "last_name"}


def dim_song(catalog: DataFrame) -> DataFrame:
    """Every distinct (song_id, title, artist_id, year, duration) tuple, values unchanged."""
    return catalog.select(*SONG_COLS).distinct()


def dim_artist(catalog: DataFrame) -> DataFrame:
    """One row per artist id, from that artist's shortest song record.

    A null duration counts as shortest; ties go to the smallest song_id, then
    the smallest attribute values, nulls first.  Null ids form one group.
    """
    return first_per_key(
        catalog,
        keys=["artist_id"],
        order=["duration", "song_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude"],
        payload=ARTIST_COLS,
    ).select(*ARTIST_COLS)


def dim_artist_variants(catalog: DataFrame) -> DataFrame:
    """Every distinct artist attribute combination; an id may repeat."""
    return catalog.select(*ARTIST_COLS).distinct()


def known_users(log: DataFrame) -> DataFrame:
    """Events that carry a user id: neither null nor the empty string (spaces kept)."""
    return log.where(F.col("userId").isNotNull() & (F.col("userId") != ""))


def dim_user(log: DataFrame) -> DataFrame:
    """One row per known user id, from the user's latest event of any kind.

    Largest ts wins (null smallest); ties by level, firstName, lastName,
    gender, descending with nulls last.
    """
    latest = latest_per_key(
        known_users(log),
        keys=["userId"],
        order=["ts", "level", "firstName", "lastName", "gender"],
        payload=USER_SOURCE,
    )
    return latest.select(*USER_SOURCE).withColumnsRenamed(USER_RENAMES)


def dim_user_variants(log: DataFrame) -> DataFrame:
    """Every distinct user state of the log, anonymous and null ids included."""
    return log.select(*USER_SOURCE).distinct().withColumnsRenamed(USER_RENAMES)


def dim_time(log: DataFrame) -> DataFrame:
    """Calendar parts in UTC for every distinct non-null event instant.

    ``ts`` is deduplicated before the parts are derived, so each instant is
    converted once.
    """
    instants = log.select("ts").where(F.col("ts").isNotNull()).distinct()
    return instants.withColumns(tp.calendar_parts("ts")).select(*[f.name for f in schemas.DIM_TIME.fields])


def artist_lookup(artists: DataFrame, already_distinct: bool = True) -> DataFrame:
    """Distinct (artist_id, artist_name) pairs of an artist table.

    ``dim_artist`` has one row per id, so its pairs are distinct already;
    variant tables need the extra aggregation.
    """
    pairs = artists.select("artist_id", "artist_name")
    return pairs if already_distinct else pairs.distinct()


def song_lookup(songs: DataFrame) -> DataFrame:
    """Distinct (song_id, title) pairs of a song table."""
    return songs.select("song_id", "title").distinct()


def resolve_plays(events: DataFrame, artists: DataFrame, songs: DataFrame) -> DataFrame:
    """Attach artist ids by exact name and song ids by exact title (inner joins).

    No broadcast is forced: the catalog can be large.  Spark picks a
    broadcast only when the lookup's measured size is under the threshold
    (also at run time with adaptive execution), and splits the partitions of
    hot artist names or titles with the adaptive skew-join rule otherwise.
    """
    a = artists.alias("a")
    s = songs.alias("s")
    e = events.alias("e")
    return e.join(a, F.col("e.artist") == F.col("a.artist_name"), "inner").join(
        s, F.col("e.song") == F.col("s.title"), "inner"
    )


def distinct_plays(log: DataFrame) -> DataFrame:
    """Distinct play-key tuples of the log with a non-null instant."""
    return log.where(F.col("ts").isNotNull()).select(*schemas.PLAY_KEY).distinct()


def fact_from_events(events: DataFrame, artists: DataFrame, songs: DataFrame) -> DataFrame:
    """The fact for already deduplicated play-key tuples and the two lookups."""
    joined = resolve_plays(events, artists, songs)
    return joined.select(
        F.col("e.ts").alias("ts"),
        tp.year_of(tp.utc_wall_time(F.col("e.ts"))).cast("int").alias("year"),
        tp.month_of(tp.utc_wall_time(F.col("e.ts"))).cast("int").alias("month"),
        F.col("e.userId").alias("user_id"),
        F.col("e.level").alias("level"),
        F.col("s.song_id").alias("song_id"),
        F.col("a.artist_id").alias("artist_id"),
        F.col("e.sessionId").alias("session_id"),
        F.col("e.location").alias("location"),
        F.col("e.userAgent").alias("userAgent"),
    )


def fact_songplay(log: DataFrame, songs: DataFrame, artists: DataFrame, artists_distinct: bool = True) -> DataFrame:
    """Distinct logged events resolved to catalog song and artist ids.

    ``songs`` is a song table (``dim_song``), ``artists`` an artist table
    (``dim_artist``, or a variant table with ``artists_distinct=False``).
    Year and month come straight from ``ts``, which is the same as joining the
    time dimension on ``ts`` but without the join.
    """
    return fact_from_events(distinct_plays(log), artist_lookup(artists, artists_distinct), song_lookup(songs))


def fact_songplay_all_events(log: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Every logged event resolved to ids: duplicates and null instants kept, log names kept."""
    joined = resolve_plays(log, artist_lookup(artists), song_lookup(songs))
    return joined.select(
        F.col("e.ts").alias("ts"),
        F.col("e.userId").alias("userId"),
        F.col("e.level").alias("level"),
        F.col("s.song_id").alias("song_id"),
        F.col("a.artist_id").alias("artist_id"),
        F.col("e.sessionId").alias("sessionId"),
        F.col("e.location").alias("location"),
        F.col("e.userAgent").alias("userAgent"),
    )


def join_time_dimension(fact_like: DataFrame, time: DataFrame) -> DataFrame:
    """Attach year and month by instant from the time dimension (many-to-one on ts)."""
    t = time.select("ts", F.col("year").alias("t_year"), F.col("month").alias("t_month"))
    return fact_like.join(t, "ts", "inner")


def event_time_parts(log: DataFrame) -> DataFrame:
    """Every event with its UTC wall time and calendar parts (nulls for a null ts)."""
    return log.select(
        "ts",
        tp.utc_wall_time("ts").alias("utc_time"),
        *[c.alias(n) for n, c in tp.calendar_parts("ts").items()],
        "userId",
        "sessionId",
    )


def epoch_ms_roundtrip(log: DataFrame) -> DataFrame:
    """Distinct instants, their UTC wall time and the conversion back to epoch ms."""
    instants = log.select("ts").where(F.col("ts").isNotNull()).distinct()
    wall = tp.utc_wall_time("ts")
    return instants.select("ts", wall.alias("utc_time"), tp.epoch_ms(wall).alias("back_ms"))
