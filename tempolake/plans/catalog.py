"""Catalog and feed profiling: name variants, conflicting songs, key uniqueness, file choice."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempolake.functions.paths import matches_glob
from tempolake.plans.star import dim_artist, dim_song


def artist_name_variants(catalog: DataFrame) -> DataFrame:
    """Artist ids credited under two or more distinct names, with the name the dimension keeps."""
    names = catalog.where(F.col("artist_id").isNotNull() & F.col("artist_name").isNotNull()).select(
        "artist_id", "artist_name"
    ).distinct()
    per_artist = names.groupBy("artist_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_names"),
        F.array_sort(F.collect_list("artist_name")).alias("names"),
    ).where(F.col("n_names") >= 2)
    kept = dim_artist(catalog).select("artist_id", F.col("artist_name").alias("kept_name"))
    return per_artist.join(kept, "artist_id", "left").select("artist_id", "n_names", "names", "kept_name")


def catalog_song_conflicts(catalog: DataFrame) -> DataFrame:
    """Song ids whose records disagree on title, artist, year or duration."""
    versions = catalog.where(F.col("song_id").isNotNull()).select(
        "song_id", "title", "artist_id", "year", "duration"
    ).distinct()
    per_song = versions.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.count_distinct("title").alias("n_titles"),
        F.array_sort(F.collect_set("year")).alias("years"),
        F.min("duration").alias("min_duration"),
        F.max("duration").alias("max_duration"),
    )
    return per_song.where(F.col("n_versions") >= 2)


def key_uniqueness(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Row count beside the distinct count of ``keys`` (null counts as a value)."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct(*keys)).alias("n_keys"),
    )


def profile_feeds(catalog: DataFrame, log: DataFrame) -> DataFrame:
    """Row and distinct-key counts for the feeds' keys, flagging repeated keys."""
    checks = [
        ("song_records", catalog, ["song_id"]),
        ("song_records", catalog, ["artist_id"]),
        ("dim_song", dim_song(catalog), ["song_id"]),
        ("listen_events", log, ["userId"]),
        ("listen_events", log, ["userId", "sessionId"]),
    ]
    rows = [
        key_uniqueness(df, keys).select(
            F.lit(feed).alias("feed"), F.lit(",".join(keys)).alias("key_cols"), "n_rows", "n_keys"
        )
        for feed, df, keys in checks
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.withColumn("repeated", F.col("n_keys") < F.col("n_rows"))


def files_by_glob(lines: DataFrame, pattern: str) -> DataFrame:
    """Per delivered file matching the pattern: its line count and largest line number."""
    chosen = lines.where(matches_glob("src_path", pattern))
    return chosen.groupBy("src_path").agg(
        F.count(F.lit(1)).alias("n_lines"), F.max("line_no").alias("max_line_no")
    )
