"""Applying catalog files as they land: later files win for the songs they carry.

Landed files are Parquet rows of ``(src_path, arrived_at, body)``.  Each
micro-batch quarantines bad files and stores the typed records of ok files
under ``records/batch=<id>`` (overwrite, so a replayed batch replaces its own
output).  The current catalog is a view: per song id the records of its
latest file (arrival time, then path) across all batches, replacing that
song's records in the base catalog.  The result is the same however files
were grouped into batches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempolake import schemas
from tempolake.plans import deliveries, star

_RECORDS_SCHEMA = (
    "src_path string, arrived_at timestamp_ntz, song_id string, title string, artist_id string, "
    "artist_name string, artist_location string, artist_latitude double, artist_longitude double, "
    "year bigint, duration double, num_songs bigint"
)


@dataclass
class CatalogStream:
    spark: SparkSession
    landing_dir: str
    state_root: str
    catalog: DataFrame
    max_files_per_trigger: int | None = None

    def _path(self, table: str) -> str:
        return f"{self.state_root.rstrip('/')}/{table}"

    def process_batch(self, files: DataFrame, batch_id: int) -> None:
        deliveries.quarantined_files(files).write.mode("overwrite").parquet(f"{self._path('quarantine')}/batch={batch_id}")
        deliveries.ok_records(files).write.mode("overwrite").parquet(f"{self._path('records')}/batch={batch_id}")

    def run(self, checkpoint_dir: str) -> None:
        reader = self.spark.readStream.schema(schemas.CATALOG_FILES)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        query = (
            reader.parquet(self.landing_dir)
            .writeStream.foreachBatch(lambda df, i: self.process_batch(df, i))
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()

    def records(self) -> DataFrame:
        try:
            return self.spark.read.parquet(self._path("records")).drop("batch")
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return self.spark.createDataFrame([], _RECORDS_SCHEMA)

    def current_catalog(self) -> DataFrame:
        return deliveries.merge_records(self.catalog, deliveries.latest_records(self.records()))

    def dim_song(self) -> DataFrame:
        return star.dim_song(self.current_catalog())

    def quarantine_count(self) -> DataFrame:
        return self.spark.read.parquet(self._path("quarantine")).agg(F.count(F.lit(1)).alias("n"))
