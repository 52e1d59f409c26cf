"""Readers for the two raw feeds and their later deliveries.

The loaded feeds are Parquet tables named ``<name>.parquet`` under a data
folder (``song_records``, ``listen_events``, ``log_lines``,
``catalog_files``).  The original JSON layout is readable too: a catalog of
one JSON record per file under ``song_data/*/*/*/`` and a log of
line-delimited JSON under ``log_data/*/*/``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tempolake import schemas
from tempolake.sources.lake import has_files

CATALOG_GLOB = "song_data/*/*/*/*.json"
LOG_GLOB = "log_data/*/*/*.json"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """One loaded feed table, optionally cast to a declared schema (column order kept)."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_json_declared(spark: SparkSession, path: str, schema: StructType, mode: str = "PERMISSIVE") -> DataFrame:
    """Line-delimited JSON against a fixed schema: extra keys ignored, missing keys null.

    In the default permissive mode an unparseable line gives a row of nulls
    and text in a numeric field nulls only that field.
    """
    return spark.read.schema(schema).option("mode", mode).json(path)


def read_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """JSON with the schema derived from the data (one extra pass over the input)."""
    return spark.read.json(path)


def read_catalog_json(spark: SparkSession, root: str, pattern: str = CATALOG_GLOB) -> DataFrame:
    """Catalog records from JSON files selected by a Hadoop glob, with their file path."""
    df = read_json_declared(spark, f"{root.rstrip('/')}/{pattern}", schemas.SONG_FIELDS)
    return df.withColumn("src_path", F.col("_metadata.file_path")).select(
        *[f.name for f in schemas.SONG_RECORDS.fields]
    )


def read_log_json(spark: SparkSession, root: str, pattern: str = LOG_GLOB) -> DataFrame:
    """Logged events from daily JSON files selected by a Hadoop glob, with their file path."""
    df = read_json_declared(spark, f"{root.rstrip('/')}/{pattern}", schemas.EVENT_FIELDS)
    return df.withColumn("src_path", F.col("_metadata.file_path")).select(
        *[f.name for f in schemas.LISTEN_EVENTS.fields]
    )


def json_texts(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Raw JSON under ``root``: catalog files (``song_data``) whole, log files (``log_data``) by line.

    Returns ``src_path, arrived_at, body`` and ``src_path, line_no, arrived_at, line``;
    the number and arrival are null.  A root without any file is an error.
    """
    base = root.rstrip("/")
    found = {name: has_files(spark, f"{base}/{name}") for name in ("song_data", "log_data")}
    if not any(found.values()):
        raise FileNotFoundError(f"no input: {root} holds no files under song_data or log_data")

    def texts(name: str, column: str, **options) -> DataFrame:
        if not found[name]:
            return spark.createDataFrame([], f"src_path string, {column} string")
        raw = spark.read.option("recursiveFileLookup", "true").text(f"{base}/{name}", **options)
        return raw.select(F.col("_metadata.file_path").alias("src_path"), F.col("value").alias(column))

    arrived = F.lit(None).cast("timestamp_ntz")
    files = texts("song_data", "body", wholetext=True).withColumn("arrived_at", arrived)
    lines = texts("log_data", "line", lineSep="\n").withColumns({"arrived_at": arrived, "line_no": F.lit(None).cast("long")})
    return files.select("src_path", "arrived_at", "body"), lines.select("src_path", "line_no", "arrived_at", "line")


@dataclass
class Feeds:
    """Lazy handles on the loaded feeds of one data folder."""

    spark: SparkSession
    data_dir: str
    _cache: dict = field(default_factory=dict)

    def _get(self, name: str, schema: StructType) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name, schema)
        return self._cache[name]

    @property
    def catalog(self) -> DataFrame:
        return self._get("song_records", schemas.SONG_RECORDS)

    @property
    def log(self) -> DataFrame:
        return self._get("listen_events", schemas.LISTEN_EVENTS)

    @property
    def player_events(self) -> DataFrame:
        return self._get("player_events", schemas.PLAYER_EVENTS)

    @property
    def log_lines(self) -> DataFrame:
        return self._get("log_lines", schemas.LOG_LINES)

    @property
    def catalog_files(self) -> DataFrame:
        return self._get("catalog_files", schemas.CATALOG_FILES)
