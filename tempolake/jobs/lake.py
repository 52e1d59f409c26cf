"""Jobs that write the lake and read it back.

Each job takes ``(spark, data_dir)`` for its inputs and an optional output
root; without one it writes to a new folder under the session's shared
folder (``spark.checkpoint.dir``).  Jobs return what they read back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tempolake import schemas
from tempolake.plans import build, deliveries, reports, star
from tempolake.session import run_dir, stored
from tempolake.sources.feeds import Feeds, json_texts
from tempolake.sources.lake import Lake, input_fingerprint, read_csv_report, write_csv_report


def _inputs(spark: SparkSession, data_dir: str) -> list[str]:
    return [f"{data_dir.rstrip('/')}/song_records.parquet", f"{data_dir.rstrip('/')}/listen_events.parquet"]


def rebuild_lake(spark: SparkSession, data_dir: str, out_root: str | None = None, layout: str = "compact") -> DataFrame:
    """Rebuild the five tables from all input; one row per table with its read-back row count."""
    lake = Lake(spark, out_root or run_dir(spark, "lake"))
    feeds = Feeds(spark, data_dir)
    fp = input_fingerprint(spark, _inputs(spark, data_dir), salt=layout)
    tables = build.rebuild_lake(lake, feeds.catalog, feeds.log, layout, fingerprint=fp)
    return lake.row_counts(tables)


def build_lake_from_json(spark: SparkSession, input_root: str, output_root: str) -> DataFrame:
    """Build the five tables from the raw JSON file trees; returns the fact as read back.

    Each file is parsed once.  Unreadable files and lines add nothing to the tables.
    """
    files, lines = json_texts(spark, input_root)
    catalog = stored(deliveries.parse_catalog_files(files), "json-catalog")
    log = stored(deliveries.parse_log_lines(lines), "json-log")
    lake = Lake(spark, output_root)
    build.rebuild_lake(lake, catalog, log)
    return lake.read("fact_songplay")


def rebuild_lake_keyed(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Rebuild in the keyed layout (artists by name, users by id, songs by year and artist)."""
    return rebuild_lake(spark, data_dir, out_root, layout="keyed")


def load_catalog_dimensions(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    lake = Lake(spark, out_root or run_dir(spark, "lake"))
    tables = build.load_catalog_dimensions(lake, Feeds(spark, data_dir).catalog)
    return lake.row_counts(tables)


def load_activity_tables(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The log half; loads the catalog dimensions first when the root has none."""
    lake = Lake(spark, out_root or run_dir(spark, "lake"))
    feeds = Feeds(spark, data_dir)
    if lake.manifest("dim_song") is None or lake.manifest("dim_artist") is None:
        build.load_catalog_dimensions(lake, feeds.catalog)
    tables = build.load_activity_tables(lake, feeds.log)
    return lake.row_counts(tables)


def rebuild_lake_subset(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    lake = Lake(spark, out_root or run_dir(spark, "lake-subset"))
    feeds = Feeds(spark, data_dir)
    tables = build.rebuild_lake_subset(lake, feeds.catalog, feeds.log)
    return lake.row_counts(tables)


def resume_rebuild(
    spark: SparkSession, data_dir: str, out_root: str, on_commit: Callable[[str], None] | None = None
) -> DataFrame:
    """Run (or rerun after a stop) the rebuild into ``out_root``; committed tables are kept."""
    lake = Lake(spark, out_root)
    feeds = Feeds(spark, data_dir)
    fp = input_fingerprint(spark, _inputs(spark, data_dir), salt="compact")
    tables = build.rebuild_lake(lake, feeds.catalog, feeds.log, "compact", fingerprint=fp, on_commit=on_commit)
    return lake.row_counts(tables)


def read_back_fact(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the fact partitioned by year and month, then read it back with its declared schema."""
    lake = Lake(spark, out_root or run_dir(spark, "lake"))
    feeds = Feeds(spark, data_dir)
    fact = star.fact_songplay(feeds.log, star.dim_song(feeds.catalog), star.dim_artist(feeds.catalog))
    lake.write("fact_songplay", fact, ["year", "month"])
    return lake.read("fact_songplay")


def overwrite_partitioned_table(
    spark: SparkSession, data_dir: str, out_root: str | None = None, year: int = 2018, month: int = 12
) -> DataFrame:
    """Write the fact, overwrite the same folder with one month only, and read back."""
    lake = Lake(spark, out_root or run_dir(spark, "lake"))
    feeds = Feeds(spark, data_dir)
    fact = star.fact_songplay(feeds.log, star.dim_song(feeds.catalog), star.dim_artist(feeds.catalog))
    lake.write("fact_songplay", fact, ["year", "month"], snapshot="current")
    # the month's rows come from the inputs, not from the folder being overwritten
    one_month = build.fact_month(fact, year, month)
    lake.write("fact_songplay", one_month, ["year", "month"], snapshot="current")
    lake.remove_own()
    return lake.read("fact_songplay")


def top_users_report(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Rebuild the lake, read fact and users back, and export the top-users report as CSV."""
    root = out_root or run_dir(spark, "lake")
    lake = Lake(spark, root)
    feeds = Feeds(spark, data_dir)
    build.rebuild_lake(lake, feeds.catalog, feeds.log)
    report = reports.top_users(lake.read("fact_songplay"), lake.read("dim_user"))
    path = f"{root.rstrip('/')}/query_output"
    write_csv_report(report, path)
    return read_csv_report(spark, path, schemas.TOP_USERS)
