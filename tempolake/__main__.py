"""Build the lake from raw JSON: ``python -m tempolake INPUT_ROOT OUTPUT_ROOT``."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tempolake.jobs.lake import build_lake_from_json


def main() -> None:
    parser = argparse.ArgumentParser(prog="tempolake", description="Build the five lake tables from raw JSON files.")
    parser.add_argument("input_root", help="folder or URI holding song_data/ and log_data/")
    parser.add_argument("output_root", help="folder or URI that the tables are written to")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("tempolake").getOrCreate()
    fact = build_lake_from_json(spark, args.input_root, args.output_root)
    print(f"fact_songplay: {fact.count()} rows")
    spark.stop()


if __name__ == "__main__":
    main()
