"""Reports as CSV files, late lines by arrival, and what validation writes. Names and log lines are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from tempolake.jobs import deliveries as delivery_jobs
from tempolake.jobs import lake as lake_jobs
from tempolake.plans import activity
from tempolake.sources.lake import read_csv_report, write_csv_report


def test_csv_keeps_every_text(spark, tmp_path):
    texts = [None, "", " ", " outer ", "two\nlines", "old\rmac", "dos\r\nfile", 'say "hi"', '"', "a,b", r"\N", r"\\N", "\\", 'x\\"y', "N", "null", "é\t漢", "#hash"]
    rows = [(t, u, None if i % 5 == 0 else i) for i, t in enumerate(texts) for u in (t, "end", None)]
    df = spark.createDataFrame(rows, "name string, other string, n long")
    write_csv_report(df, str(tmp_path / "report"))
    back = read_csv_report(spark, str(tmp_path / "report"), df.schema)
    key = lambda r: tuple((v is not None, v) for v in r)
    assert sorted((tuple(r) for r in back.collect()), key=key) == sorted(rows, key=key)


def test_overwritten_table_leaves_one_version(spark, small_dir, tmp_path):
    one_month = lake_jobs.overwrite_partitioned_table(spark, small_dir, str(tmp_path))
    plain = spark.read.option("recursiveFileLookup", "true").parquet(str(tmp_path / "fact_songplay"))
    assert plain.count() == one_month.count() > 0


def _line(ts):
    return json.dumps({"ts": ts, "userId": "5", "page": "home"})


def test_validation_writes_both_parts(spark, odd_dir, tmp_path):
    lines = delivery_jobs.validate_log_lines(spark, odd_dir, str(tmp_path / "lines"))
    bad = spark.read.parquet(str(tmp_path / "lines" / "quarantine"))
    good = spark.read.parquet(str(tmp_path / "lines" / "events"))
    assert bad.count() == lines.where("status != 'ok'").count() > 0 and "line" in bad.columns
    assert good.count() == lines.where("status = 'ok'").count() and good.schema["ts"].dataType.simpleString() == "bigint"
    files = delivery_jobs.validate_catalog_files(spark, odd_dir, str(tmp_path / "files"))
    kept = spark.read.parquet(str(tmp_path / "files" / "quarantine"))
    assert kept.count() == files.where("status != 'ok'").count() > 0 and "body" in kept.columns


def test_files_without_a_date_are_never_late(spark):
    rows = [("log/today.json", 0), ("log/2018-13-45-events-1.json", 0), ("log/1970-01-03-events-1.json", 0)]
    log = spark.createDataFrame([(*r, "1", 1, 1) for r in rows], "src_path string, ts long, userId string, sessionId long, itemInSession long")
    assert [r.days_late for r in activity.late_arrivals(log).collect()] == [2]
