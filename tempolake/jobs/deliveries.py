"""Jobs over the later raw deliveries: validation, parsing and merges into the lake.

Jobs that change stored tables first build the lake from the feeds in a new
folder under the shared folder (or ``out_root``), then apply the delivery the
way a scheduled load would, and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempolake.plans import build, compact, deliveries, star
from tempolake.session import run_dir, stored
from tempolake.sources.feeds import Feeds
from tempolake.sources.lake import Lake


def parse_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.parse_log_lines(Feeds(spark, data_dir).log_lines)


def validate_log_lines(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The verdict on every line; rejected ones go to ``quarantine``, the others as typed events to ``events``.

    Each line is parsed once.
    """
    root = out_root or run_dir(spark, "log-lines")
    checked = stored(deliveries.checked_lines(Feeds(spark, data_dir).log_lines), "checked-lines")
    deliveries.quarantine_of(checked).write.parquet(f"{root}/quarantine")
    deliveries.events_of(checked).write.parquet(f"{root}/events")
    return checked.select("src_path", "line_no", F.col("line_status").alias("status"))


def log_line_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.log_line_field_profile(Feeds(spark, data_dir).log_lines)


def parse_catalog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.parse_catalog_files(Feeds(spark, data_dir).catalog_files)


def validate_catalog_files(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The verdict on every file and its number of records; files that aren't ``ok`` go to ``quarantine`` with their body."""
    root = out_root or run_dir(spark, "catalog-files")
    checked = stored(deliveries.validate_catalog_files(Feeds(spark, data_dir).catalog_files, keep_body=True), "checked-files")
    checked.where("status != 'ok'").write.parquet(f"{root}/quarantine")
    return checked.select("src_path", "status", "n_records")


def catalog_delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = Feeds(spark, data_dir)
    return deliveries.catalog_delivery_diff(feeds.catalog, feeds.catalog_files)


def delivery_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = Feeds(spark, data_dir)
    return deliveries.delivery_overlap_report(feeds.log, feeds.log_lines)


def refresh_dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = Feeds(spark, data_dir)
    return star.dim_user(deliveries.log_with_delivery(feeds.log, feeds.log_lines))


def upsert_catalog_delivery(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Merge a catalog delivery: quarantine bad files, store the merged catalog, refresh the dimensions.

    Only song partitions (release years) whose content changed are rewritten.
    """
    root = out_root or run_dir(spark, "catalog-upsert")
    lake = Lake(spark, root)
    feeds = Feeds(spark, data_dir)
    build.load_catalog_dimensions(lake, feeds.catalog)

    deliveries.quarantined_files(feeds.catalog_files).write.mode("overwrite").parquet(f"{root}/_quarantine/catalog_files")
    merged = deliveries.merged_catalog(feeds.catalog, feeds.catalog_files)
    merged.write.mode("overwrite").parquet(f"{root}/catalog_state")
    merged = spark.read.parquet(f"{root}/catalog_state")

    lake.replace_changed_partitions("dim_song", star.dim_song(merged))
    lake.write("dim_artist", star.dim_artist(merged))
    return lake.read("dim_song")


def refresh_fact_after_catalog_upsert(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Apply a catalog delivery, then recompute the fact so newly added or renamed songs resolve.

    Only fact months whose rows changed are rewritten.
    """
    root = out_root or run_dir(spark, "catalog-upsert")
    lake = Lake(spark, root)
    feeds = Feeds(spark, data_dir)
    build.rebuild_lake(lake, feeds.catalog, feeds.log)
    merged = deliveries.merged_catalog(feeds.catalog, feeds.catalog_files)
    merged.write.mode("overwrite").parquet(f"{root}/catalog_state")
    merged = spark.read.parquet(f"{root}/catalog_state")
    lake.replace_changed_partitions("dim_song", star.dim_song(merged))
    lake.write("dim_artist", star.dim_artist(merged))
    # the new fact reads the catalog state, not the stored fact it replaces
    fact = star.fact_songplay(feeds.log, star.dim_song(merged), star.dim_artist(merged))
    lake.replace_changed_partitions("fact_songplay", fact)
    return lake.read("fact_songplay")


def _ingest(spark: SparkSession, data_dir: str, root: str) -> tuple[Lake, DataFrame, DataFrame]:
    """Build the lake, then append the delivery; returns the lake, the old fact and the additions."""
    lake = Lake(spark, root)
    feeds = Feeds(spark, data_dir)
    build.rebuild_lake(lake, feeds.catalog, feeds.log)
    old = lake.read("fact_songplay")
    # one parse of the delivery: verdicts, quarantine and events all come from it
    deliveries.checked_lines(feeds.log_lines).write.mode("overwrite").parquet(f"{root}/_staging/checked_lines")
    checked = spark.read.parquet(f"{root}/_staging/checked_lines")
    deliveries.quarantine_of(checked).write.mode("overwrite").parquet(f"{root}/_quarantine/log_lines")
    events = deliveries.events_of(checked)
    added = deliveries.fact_additions(feeds.log, events, lake.read("dim_song"), lake.read("dim_artist"))
    # stage the additions once: the months they touch are rewritten from the stored rows plus these
    staged_added = f"{root}/_staging/fact_additions"
    added.write.mode("overwrite").parquet(staged_added)
    added = spark.read.parquet(staged_added)
    months = added.select("year", "month").distinct()
    touched = old.join(months, ["year", "month"], "left_semi").unionByName(added)
    staged = f"{root}/_staging/fact_months"
    touched.write.mode("overwrite").parquet(staged)
    old.groupBy("year", "month").count().write.mode("overwrite").parquet(f"{root}/_staging/old_counts")
    lake.overwrite_partitions("fact_songplay", spark.read.parquet(staged))

    combined = deliveries.log_with_events(feeds.log, events)
    lake.write("dim_user", star.dim_user(combined))
    lake.write("dim_time", star.dim_time(combined), ["year", "month"])
    checked.select("src_path").distinct().write.mode("overwrite").parquet(f"{root}/_loaded_files")
    return lake, spark.read.parquet(f"{root}/_staging/old_counts"), added


def ingest_log_delivery(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Append a log delivery to the stored fact without double counting; refresh users and time.

    Rejected lines go to a quarantine with their reason; only the months the
    delivery touches are rewritten; the delivered files are recorded as loaded.
    """
    lake, _, _ = _ingest(spark, data_dir, out_root or run_dir(spark, "log-ingest"))
    return lake.read("fact_songplay")


def compact_lake_files(spark: SparkSession, data_dir: str, out_root: str | None = None, file_rows: int = 2000) -> DataFrame:
    """Ingest a delivery, then merge the fact's files so that lookups read few; one row per new file."""
    lake, _, _ = _ingest(spark, data_dir, out_root or run_dir(spark, "log-ingest"))
    return compact.compact_fact(lake, file_rows)


def merge_fact_months(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Ingest a delivery rewriting only changed months; report rows and rewrites per month."""
    _, old_counts, added = _ingest(spark, data_dir, out_root or run_dir(spark, "log-ingest"))
    add = added.groupBy("year", "month").agg(F.count(F.lit(1)).alias("_add"))
    both = old_counts.join(add, ["year", "month"], "full")
    return both.select(
        "year",
        "month",
        (F.coalesce("count", F.lit(0)) + F.coalesce("_add", F.lit(0))).alias("fact_rows"),
        (F.coalesce("_add", F.lit(0)) > 0).alias("rewritten"),
    )
