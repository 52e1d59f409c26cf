"""Plan shapes that matter at scale, and results that do not depend on session settings."""

from __future__ import annotations

import pytest

from tempolake.jobs import star


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_star_plans_stay_in_the_jvm(spark, small_dir):
    for job in [star.fact_songplay, star.dim_user, star.dim_artist, star.dim_time, star.top_users]:
        plan = _plan(job(spark, small_dir))
        assert "EvalPython" not in plan and "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_top_users_is_one_top_k(spark, small_dir):
    df = star.top_users(spark, small_dir)
    df.collect()
    assert "TakeOrderedAndProject" in _plan(df)


def test_scans_read_only_needed_columns(spark, small_dir):
    import re

    plan = _plan(star.top_users(spark, small_dir))
    schemas_read = re.findall(r"ReadSchema: (struct<[^>]*>?)", plan)
    assert schemas_read
    for unused in ["registration", "itemInSession", "auth", "method", "status", "length", "num_songs"]:
        assert all(unused not in r for r in schemas_read)
    assert "PushedFilters: [IsNotNull(ts)" in plan


def test_hot_key_top_one_is_a_partial_aggregate(spark, small_dir):
    plan = _plan(star.dim_user(spark, small_dir))
    assert "partial_max" in plan and "Window" not in plan


def test_calendar_vectors(spark):
    # instants chosen for edge cases: a daylight-saving gap in New York, ISO week 1 in
    # December, week 53, a leap day, the epoch and one millisecond before it
    from tempolake.functions import timeparts as tp

    vectors = [
        (1542071549796, 1, 13, 46, 11, 2018, 2),
        (1520735403317, 2, 11, 10, 3, 2018, 7),
        (1546214400000, 0, 31, 1, 12, 2018, 1),
        (1609459199999, 23, 31, 53, 12, 2020, 4),
        (1609459200000, 0, 1, 53, 1, 2021, 5),
        (1709164800000, 0, 29, 9, 2, 2024, 4),
        (0, 0, 1, 1, 1, 1970, 4),
        (-1, 23, 31, 1, 12, 1969, 3),
    ]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(v[0],) for v in vectors], "ts bigint")
        parts = tp.calendar_parts("ts")
        rows = df.select("ts", *[parts[k] for k in ["hour", "day", "week", "month", "year", "weekday"]],
                         tp.epoch_ms(tp.utc_wall_time("ts")).alias("back")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert sorted(tuple(r)[:-1] for r in rows) == sorted(vectors)
    assert all(r.back == r.ts for r in rows)
