"""Changes to a stored lake against the same tables computed from scratch."""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from datetime import datetime

import brute
import pytest
from expected import assert_rows_equal, duckdb_rows_over, expected_sql

from tempolake import schemas
from tempolake.plans import deliveries, upkeep
from tempolake.plans.build import ALL_TABLES
from tempolake.sources.lake import Lake


def _check(lake, log, catalog, tables=ALL_TABLES):
    for table in tables:
        _, expected = duckdb_rows_over({"listen_events": log, "song_records": catalog}, expected_sql(table))
        assert_rows_equal(lake.read(table), expected)


def _line(n, title):
    """A play made up for the test."""
    event = {"ts": 1549000000000 + n, "userId": "1", "level": "free", "page": "play", "song": title, "artist": "Ann", "sessionId": n}
    return (f"log_data/2019/02/{n}.json", 1, datetime(2019, 2, 2), json.dumps(event))


def test_deliveries_add_to_stored_months(spark, tmp_path, monkeypatch):
    song = {"song_id": "S1", "title": "One", "artist_id": "A1", "artist_name": "Ann", "year": 2000, "duration": 1.5, "num_songs": 1}
    catalog = spark.createDataFrame([{**song, "src_path": "a"}, {**song, "song_id": "S2", "title": "Two", "src_path": "b"}], schemas.SONG_RECORDS)
    first = deliveries.delivery_events(spark.createDataFrame([_line(1, "One"), _line(2, "Two")], schemas.LOG_LINES))
    lake = Lake(spark, str(tmp_path))
    upkeep.start_lake(lake, catalog, first.select(*schemas.LISTEN_EVENTS.names))

    def load(line, *files):
        files = spark.createDataFrame(files, schemas.CATALOG_FILES) if files else None
        upkeep.load_delivery(lake, spark.createDataFrame([line], schemas.LOG_LINES), files)
        return sorted((r.session_id, r.song_id) for r in lake.read("fact_songplay").collect())

    built = lake.manifest("fact_songplay")["path"]
    assert load(_line(3, "One")) == [(1, "S1"), (2, "S2"), (3, "S1")]
    assert built in [f["path"] for f in lake.manifest("fact_songplay")["folders"]]

    # the first song takes another name, so its plays under the old one go
    renamed = ("c", datetime(2019, 2, 3), json.dumps({**song, "title": "Two"}))
    since = lake.version("fact_songplay")
    assert load(_line(4, "Two"), renamed) == [(2, "S1"), (2, "S2"), (4, "S1"), (4, "S2")]
    changes = {(r.session_id, r.song_id): r.delta for r in lake.row_changes("fact_songplay", since).collect()}
    assert changes == {(1, "S1"): -1, (3, "S1"): -1, (2, "S1"): 1, (4, "S1"): 1, (4, "S2"): 1}

    # as if a load had stopped after it wrote the fact: the next one works it out again
    lake.overwrite_partitions("fact_songplay", lake.read("fact_songplay").where("session_id = 2"), extra={"events_id": "stopped"})
    monkeypatch.setattr("tempolake.sources.lake.MOST_FOLDERS", 1)
    whole = [(2, "S1"), (2, "S2"), (4, "S1"), (4, "S2"), (5, "S1"), (5, "S2")]
    assert load(_line(5, "Two")) == whole
    assert load(_line(6, "Two")) == [*whole, (6, "S1"), (6, "S2")]
    assert len(lake.manifest("fact_songplay")["folders"]) == 1
