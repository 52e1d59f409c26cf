"""Lake writes: round trips with declared schemas, layouts, overwrite, resume after a stop."""

from __future__ import annotations

import os
import tempfile

import pytest
from expected import duckdb_rows, expected_sql

from tempolake import schemas
from tempolake.jobs import lake as jobs
from tempolake.plans import build, star
from tempolake.sources.feeds import Feeds
from tempolake.sources.lake import Lake, PartitionValueError

TABLES = ["dim_song", "dim_artist", "dim_user", "dim_time", "fact_songplay"]


def _fresh_root() -> str:
    return tempfile.mkdtemp(prefix="lake-")


def _expected_count(data_dir, table):
    _, rows = duckdb_rows(data_dir, f"SELECT COUNT(*) FROM ({expected_sql(table).split(chr(10), 1)[1]})")
    return rows[0][0]


def _catalog(spark, rows):
    names = ["artist_id", "artist_name", "duration", "song_id", "title", "year"]
    full = [dict(dict.fromkeys(schemas.SONG_RECORDS.fieldNames()), **dict(zip(names, r)), num_songs=1, src_path="p") for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in schemas.SONG_RECORDS.fieldNames()) for r in full], schemas.SONG_RECORDS)


def test_keyed_folders_are_shared_among_tasks(spark):
    columns = schemas.TABLE_SCHEMAS["dim_artist"]
    artists = spark.createDataFrame([(f"A{i}", f"artist {i}", None, None, None) for i in range(40)], columns)
    lake = Lake(spark, _fresh_root())
    build._write_all(lake, [("dim_artist", lambda: artists)], "keyed", None, "full", None)
    stored = lake.read("dim_artist")
    assert sorted(r.artist_id for r in stored.collect()) == sorted(f"A{i}" for i in range(40))
    assert len({f.rsplit("/", 1)[1].split("-")[1] for f in stored.inputFiles()}) > 1


def test_keyed_values_round_trip(spark):
    # made-up catalog rows for the test: names needing escapes, accents, spaces and a null
    catalog = _catalog(
        spark,
        [
            ("AR1", "B/C: Duo=1%", 100.0, "SO1", "Alpha", 2001),
            ("AR2", "Zoë  ", 90.0, "SO2", "Beta", 0),
            ("AR3", None, 80.0, "SO3", "Gamma", 1999),
            (None, "Nobody", 70.0, "SO4", "Delta", 1999),
        ],
    )
    lake = Lake(spark, _fresh_root())
    build.load_catalog_dimensions(lake, catalog, layout="keyed")
    assert sorted(lake.read("dim_artist").collect(), key=str) == sorted(star.dim_artist(catalog).collect(), key=str)
    assert sorted(lake.read("dim_song").collect(), key=str) == sorted(star.dim_song(catalog).collect(), key=str)


@pytest.mark.parametrize("bad", ["", "n" * 300])
def test_keyed_rejects_unstorable_values(spark, bad):
    # made-up catalog row with a name that cannot be a directory name
    catalog = _catalog(spark, [("AR1", bad, 100.0, "SO1", "Alpha", 2001)])
    lake = Lake(spark, _fresh_root())
    with pytest.raises(PartitionValueError, match="dim_artist"):
        build.load_catalog_dimensions(lake, catalog, layout="keyed")


def test_user_ids_stay_strings(spark):
    # made-up log rows: ids with leading zeros, spaces and the empty id
    base = dict.fromkeys(schemas.EVENT_COLUMNS)
    rows = []
    for uid, ts in [("007", 1), ("7", 2), (" 7 ", 3), ("", 4)]:
        r = dict(base, ts=ts, userId=uid, level="free", page="home")
        rows.append(tuple(r[c] for c in schemas.EVENT_COLUMNS) + ("log_data/x.json",))
    log = spark.createDataFrame(rows, schemas.LISTEN_EVENTS)
    for layout in ["compact", "keyed"]:
        lake = Lake(spark, _fresh_root())
        build._write_all(lake, [("dim_user", lambda: star.dim_user(log))], layout, None, "full", None)
        assert sorted(r.user_id for r in lake.read("dim_user").collect()) == [" 7 ", "007", "7"]


def test_subset_build(spark, small_dir):
    root = _fresh_root()
    counts = dict(jobs.rebuild_lake_subset(spark, small_dir, root).collect())
    feeds = Feeds(spark, small_dir)
    cat, log = build.subset_inputs(feeds.catalog, feeds.log)
    assert counts["dim_song"] == star.dim_song(cat).count()
    assert counts["dim_artist"] == star.dim_artist_variants(cat).count()
    assert counts["dim_user"] == star.dim_user_variants(log).count()
    assert counts["fact_songplay"] == star.fact_songplay(log, star.dim_song(cat), star.dim_artist_variants(cat), False).count()
    with pytest.raises(ValueError, match="full build"):
        full = _fresh_root()
        jobs.rebuild_lake(spark, small_dir, full).collect()
        jobs.rebuild_lake_subset(spark, small_dir, full)


def test_changed_partitions_commit_as_one(spark, small_dir):
    root = _fresh_root()
    before = dict(jobs.rebuild_lake(spark, small_dir, root).collect())
    lake = Lake(spark, root)
    fact = lake.read("fact_songplay")
    all_rows = sorted(fact.collect(), key=str)
    month = fact.where("year = 2018 and month = 12")
    twice = month.unionByName(month)
    lake.overwrite_partitions("fact_songplay", twice)
    assert sorted(fact.collect(), key=str) == all_rows  # a reader that began earlier
    changed = lake.read("fact_songplay")
    assert changed.count() == len(all_rows) + month.count()
    assert changed.where("year = 2018 and month = 12").count() == 2 * month.count()

    assert lake.replace_changed_partitions("fact_songplay", month) != []
    assert lake.read("fact_songplay").count() == month.count()
    # a rebuild on the same input doesn't keep the changed table
    assert dict(jobs.rebuild_lake(spark, small_dir, root).collect()) == before
    assert sorted(lake.read("fact_songplay").collect(), key=str) == all_rows


def test_build_from_json_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no input"):
        jobs.build_lake_from_json(spark, str(tmp_path), _fresh_root())
    # made-up records: one readable song over several lines, one broken file, a repeated play and a broken line
    songs, logs = tmp_path / "song_data/A/B/C", tmp_path / "log_data/2018/11"
    songs.mkdir(parents=True)
    logs.mkdir(parents=True)
    (songs / "one.json").write_text('{"song_id": "S1",\n "title": "Up", "artist_id": "A1", "artist_name": "Duo", "year": 0}')
    (songs / "two.json").write_text('{"song_id": ')
    play = '{"ts": 1541106106796, "userId": "007", "page": "play", "song": "Up", "artist": "Duo", "sessionId": 5}\n'
    (logs / "day.json").write_text(play + play + "{oops\n")
    root = _fresh_root()
    rows = jobs.build_lake_from_json(spark, str(tmp_path), root).collect()
    assert [(r.ts, r.user_id, r.song_id, r.artist_id, r.year, r.month) for r in rows] == [(1541106106796, "007", "S1", "A1", 2018, 11)]
    assert Lake(spark, root).read("dim_user").count() == 1
