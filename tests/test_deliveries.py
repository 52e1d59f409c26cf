"""Delivery jobs against plain-Python rules and DuckDB over the Python-parsed deliveries."""

from __future__ import annotations

import os

import brute
import pandas as pd
import pyarrow.parquet as pq
import pytest
from expected import assert_rows_equal, duckdb_rows_over, expected_sql

from tempolake.jobs import deliveries as jobs

DIRS = ["small_dir", "odd_dir"]


def _table(data_dir, name):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pandas(types_mapper=pd.ArrowDtype)


def _delivery_events(data_dir):
    lines = _table(data_dir, "log_lines")
    rows = []
    for r in lines.itertuples():
        if brute.line_status(r.line) == "ok":
            ev = brute.parse_event(r.line)
            ev["src_path"] = r.src_path
            rows.append(ev)
    return pd.DataFrame(rows, columns=brute.EVENT_FIELDS + ["src_path"])


def _log_with_delivery(data_dir):
    log = _table(data_dir, "listen_events")
    ev = _delivery_events(data_dir).astype(log.dtypes.to_dict())
    return pd.concat([log, ev], ignore_index=True)


def _winning_records(data_dir):
    files = _table(data_dir, "catalog_files")
    recs = []
    for f in files.itertuples():
        status, _ = brute.file_status(f.body)
        if status != "ok":
            continue
        for text in brute.file_records(f.body):
            r = brute.parse_record(text)
            r["src_path"], r["arrived_at"] = f.src_path, f.arrived_at
            recs.append(r)
    best = {}
    for r in recs:
        key = (r["arrived_at"], r["src_path"])
        if r["song_id"] not in best or key > best[r["song_id"]]:
            best[r["song_id"]] = key
    return [r for r in recs if (r["arrived_at"], r["src_path"]) == best[r["song_id"]]]


def _merged_catalog(data_dir):
    cat = _table(data_dir, "song_records")
    won = _winning_records(data_dir)
    ids = {r["song_id"] for r in won}
    kept = cat[~cat["song_id"].isin(ids) | cat["song_id"].isna()]
    add = pd.DataFrame(won)[list(cat.columns)].astype(cat.dtypes.to_dict()) if won else cat.iloc[0:0]
    return pd.concat([kept, add], ignore_index=True)


@pytest.mark.parametrize("which", DIRS)
def test_validate_log_lines(spark, request, which):
    d = request.getfixturevalue(which)
    lines = _table(d, "log_lines")
    expected = [(r.src_path, r.line_no, brute.line_status(r.line)) for r in lines.itertuples()]
    assert_rows_equal(jobs.validate_log_lines(spark, d), expected, ["src_path", "line_no", "status"])


@pytest.mark.parametrize("which", DIRS)
def test_parse_log_lines(spark, request, which):
    d = request.getfixturevalue(which)
    lines = _table(d, "log_lines")
    expected = []
    for r in lines.itertuples():
        if brute.blank(r.line):
            continue
        ev = brute.parse_event(r.line)
        expected.append((r.src_path, r.line_no, *[ev[f] for f in brute.EVENT_FIELDS]))
    assert_rows_equal(jobs.parse_log_lines(spark, d), expected)


@pytest.mark.parametrize("which", DIRS)
def test_log_line_field_profile(spark, request, which):
    d = request.getfixturevalue(which)
    lines = _table(d, "log_lines")
    stats, unparsed = {}, 0
    for r in lines.itertuples():
        if brute.blank(r.line):
            continue
        doc = brute.one_object(r.line)
        if doc is None:
            unparsed += 1
            continue
        for k, v in doc.items():
            s = stats.setdefault(k, [0, 0, set()])
            s[0] += 1
            if v is None:
                s[1] += 1
            else:
                s[2].add(brute.kind(v))
    expected = [(k, n, nn, ",".join(sorted(t)), unparsed) for k, (n, nn, t) in stats.items()]
    assert_rows_equal(jobs.log_line_field_profile(spark, d), expected)


@pytest.mark.parametrize("which", DIRS)
def test_validate_catalog_files(spark, request, which):
    d = request.getfixturevalue(which)
    files = _table(d, "catalog_files")
    expected = [(f.src_path, *brute.file_status(f.body)) for f in files.itertuples()]
    assert_rows_equal(jobs.validate_catalog_files(spark, d), expected, ["src_path", "status", "n_records"])


@pytest.mark.parametrize("which", DIRS)
def test_parse_catalog_files(spark, request, which):
    d = request.getfixturevalue(which)
    files = _table(d, "catalog_files")
    cols = ["song_id", "title", "artist_id", "artist_name", "artist_location", "artist_latitude",
            "artist_longitude", "year", "duration", "num_songs"]
    expected = []
    for f in files.itertuples():
        for text in brute.file_records(f.body):
            r = brute.parse_record(text)
            expected.append((f.src_path, f.arrived_at.to_pydatetime(), *[r[c] for c in cols]))
    assert_rows_equal(jobs.parse_catalog_files(spark, d), expected)


@pytest.mark.parametrize("which", DIRS)
def test_catalog_delivery_diff(spark, request, which):
    d = request.getfixturevalue(which)
    cat = _table(d, "song_records")
    fields = ["artist_id", "artist_latitude", "artist_location", "artist_longitude", "artist_name",
              "duration", "num_songs", "song_id", "title", "year"]

    def key(row):
        return tuple(None if pd.isna(row[f]) else row[f] for f in fields)

    current = {}
    for _, row in cat.iterrows():
        if not pd.isna(row["song_id"]):
            current.setdefault(row["song_id"], set()).add(key(row))
    won = _winning_records(d)
    by_id = {}
    for r in won:
        by_id.setdefault(r["song_id"], []).append(r)
    expected = []
    for sid, recs in by_id.items():
        if sid not in current:
            k = "new"
        elif all(key(r) in current[sid] for r in recs):
            k = "unchanged"
        else:
            k = "changed"
        expected.append((sid, k, len(recs)))
    assert_rows_equal(jobs.catalog_delivery_diff(spark, d), expected, ["song_id", "kind", "n_records"])


@pytest.mark.parametrize("which", DIRS)
def test_upsert_catalog_delivery(spark, request, which):
    d = request.getfixturevalue(which)
    _, expected = duckdb_rows_over({"song_records": _merged_catalog(d)}, expected_sql("dim_song"))
    assert_rows_equal(jobs.upsert_catalog_delivery(spark, d), expected)


@pytest.mark.parametrize("which", DIRS)
def test_refresh_dim_user(spark, request, which):
    d = request.getfixturevalue(which)
    _, expected = duckdb_rows_over({"listen_events": _log_with_delivery(d)}, expected_sql("dim_user"))
    assert_rows_equal(jobs.refresh_dim_user(spark, d), expected)


def test_delivery_overlap_report(spark, small_dir):
    lines = _table(small_dir, "log_lines")
    log = _table(small_dir, "listen_events")
    key = ["ts", "userId", "level", "song", "artist", "sessionId", "location", "userAgent"]

    def norm(v):
        return None if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NA else v

    loaded = {tuple(norm(v) for v in row) for row in log[key].astype(object).itertuples(index=False)}
    agg = {}
    for r in lines.itertuples():
        a = agg.setdefault(r.src_path, [r.arrived_at.to_pydatetime(), 0, 0, 0])
        a[1] += 1
        if brute.line_status(r.line) == "ok":
            a[2] += 1
            ev = brute.parse_event(r.line)
            if tuple(ev[k] for k in key) in loaded:
                a[3] += 1
    expected = [(p, t, n, ok, kn, ok - kn) for p, (t, n, ok, kn) in agg.items()]
    assert_rows_equal(jobs.delivery_overlap_report(spark, small_dir), expected)


def test_text_after_an_object_and_exact_numbers(spark):
    from tempolake.plans import deliveries

    # made-up lines: text that closes an array around it, and numbers sent as ids
    lines = ['{"ts":1}] junk', '{"ts":1}, 0] junk', '{"ts":1}, {"ts":2}', '{"ts":1,"userId":12.50}', '{"ts":1,"userId":12.0}',
             '{"ts":1,"userId":1e3}', '{"ts":1,"userId":-7}', ' {"ts":1,"userId":true} ', '{"ts":1,"userId":"\\u00e9"}']
    df = spark.createDataFrame(
        [("f", i, None, x) for i, x in enumerate(lines)], "src_path string, line_no long, arrived_at timestamp_ntz, line string"
    )
    status = [r.status for r in deliveries.validate_log_lines(df).orderBy("line_no").collect()]
    assert status == ["malformed"] * 3 + ["ok"] * 6
    ids = [r.userId for r in deliveries.parse_log_lines(df).orderBy("line_no").collect()]
    assert ids == [None] * 3 + ["12.50", "12.0", "1e3", "-7", "true", "é"]
