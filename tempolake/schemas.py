"""Declared schemas of the feeds and of every stored lake table.

Declaring schemas (instead of inferring them) keeps ids such as ``'007'``
as strings on read-back and saves a full pass over JSON input.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, L, I = StringType(), DoubleType(), LongType(), IntegerType()

# The ten fields of one song record, in the order the catalog files hold them.
SONG_FIELDS = _struct(
    ("artist_id", S),
    ("artist_latitude", D),
    ("artist_location", S),
    ("artist_longitude", D),
    ("artist_name", S),
    ("duration", D),
    ("num_songs", L),
    ("song_id", S),
    ("title", S),
    ("year", L),
)

# The catalog as loaded: one row per record, with the file it came from.
SONG_RECORDS = _struct(
    ("song_id", S),
    ("title", S),
    ("artist_id", S),
    ("artist_name", S),
    ("artist_location", S),
    ("artist_latitude", D),
    ("artist_longitude", D),
    ("year", L),
    ("duration", D),
    ("num_songs", L),
    ("src_path", S),
)

# The eighteen fields of one logged event.
EVENT_FIELDS = _struct(
    ("ts", L),
    ("userId", S),
    ("firstName", S),
    ("lastName", S),
    ("gender", S),
    ("level", S),
    ("page", S),
    ("song", S),
    ("artist", S),
    ("length", D),
    ("sessionId", L),
    ("itemInSession", L),
    ("location", S),
    ("userAgent", S),
    ("auth", S),
    ("method", S),
    ("status", L),
    ("registration", L),
)

# The listening log as loaded: one row per logged event, with its daily file.
LISTEN_EVENTS = _struct(*[(f.name, f.dataType) for f in EVENT_FIELDS.fields], ("src_path", S))

# The log of the newer player, which reports catalog ids.
PLAYER_EVENTS = _struct(
    ("sessionId", L), ("itemInSession", L), ("ts", L), ("userId", S), ("level", S), ("page", S),
    ("song_id", S), ("artist_id", S), ("length", D),
)

# Raw deliveries: log text lines and whole catalog files.
LOG_LINES = _struct(("src_path", S), ("line_no", L), ("arrived_at", TimestampNTZType()), ("line", S))
CATALOG_FILES = _struct(("src_path", S), ("arrived_at", TimestampNTZType()), ("body", S))

# Event fields that identify one play for deduplication (the fact's grain).
PLAY_KEY = ["ts", "userId", "level", "song", "artist", "sessionId", "location", "userAgent"]

# Event fields without the file they came from: two rows equal here are one event.
EVENT_COLUMNS = [f.name for f in EVENT_FIELDS.fields]

# Stored tables.
DIM_SONG = _struct(("song_id", S), ("title", S), ("artist_id", S), ("year", L), ("duration", D))
DIM_ARTIST = _struct(
    ("artist_id", S),
    ("artist_name", S),
    ("artist_location", S),
    ("artist_latitude", D),
    ("artist_longitude", D),
)
DIM_USER = _struct(("user_id", S), ("first_name", S), ("last_name", S), ("gender", S), ("level", S))
DIM_TIME = _struct(
    ("ts", L), ("hour", I), ("day", I), ("week", I), ("month", I), ("year", I), ("weekday", I)
)
FACT_SONGPLAY = _struct(
    ("ts", L),
    ("year", I),
    ("month", I),
    ("user_id", S),
    ("level", S),
    ("song_id", S),
    ("artist_id", S),
    ("session_id", L),
    ("location", S),
    ("userAgent", S),
)
TOP_USERS = _struct(("first_name", S), ("last_name", S), ("user_id", S), ("session_count", L))

# What a lake that takes deliveries keeps beside them: the events and records the tables
# come from, each user's newest event, and what became of the delivered files.
SOURCE_EVENTS = _struct(
    *[(f.name, f.dataType) for f in LISTEN_EVENTS.fields], ("delivered", BooleanType()), ("year", I), ("month", I)
)
SOURCE_RECORDS = _struct(*[(f.name, f.dataType) for f in SONG_RECORDS.fields], ("arrived_at", TimestampNTZType()))
NEWEST_EVENTS = _struct(("userId", S), ("firstName", S), ("lastName", S), ("gender", S), ("level", S), ("ts", L))
REJECTED_LINES = _struct(("src_path", S), ("line_no", L), ("reason", S), ("arrived_at", TimestampNTZType()), ("line", S))
REJECTED_FILES = _struct(("src_path", S), ("reason", S), ("arrived_at", TimestampNTZType()), ("body", S))

# One sketch of the known users of each UTC day.
DAILY_AUDIENCE = _struct(("day", DateType()), ("audience", BinaryType()))

FACT_CHANGES = StructType([StructField("delivery", DateType()), *FACT_SONGPLAY.fields, StructField("delta", LongType())])

TABLE_SCHEMAS = {
    "dim_song": DIM_SONG,
    "dim_artist": DIM_ARTIST,
    "dim_user": DIM_USER,
    "dim_time": DIM_TIME,
    "fact_songplay": FACT_SONGPLAY,
    "fact_changes": FACT_CHANGES,
    "source_events": SOURCE_EVENTS,
    "source_records": SOURCE_RECORDS,
    "newest_events": NEWEST_EVENTS,
    "rejected_lines": REJECTED_LINES,
    "rejected_files": REJECTED_FILES,
    "loaded_files": _struct(("src_path", S)),
    "erased_users": _struct(("userId", S)),
}

# Partition columns per table for the two directory layouts.  "compact"
# keeps directory counts proportional to calendar months and release years;
# "keyed" is the original layout with near-unique partition keys.
LAYOUTS = {
    "compact": {
        "dim_song": ["year"],
        "dim_artist": [],
        "dim_user": [],
        "dim_time": ["year", "month"],
        "fact_songplay": ["year", "month"],
    },
    "keyed": {
        "dim_song": ["year", "artist_id"],
        "dim_artist": ["artist_name"],
        "dim_user": ["user_id"],
        "dim_time": ["year", "month"],
        "fact_songplay": ["year", "month"],
    },
}
