"""Ordered per-key scans give the same rows however many range chunks split a key."""

from __future__ import annotations

import pytest
from expected import assert_same_rows, expected_sql
from pyspark.sql import Window
from pyspark.sql import functions as F

from tempolake.operators.sequence import with_forward_fill, with_previous, with_row_number
from tempolake.sources.feeds import Feeds


@pytest.mark.parametrize("chunks", [1, 5, 40])
def test_row_number_across_chunks(spark, small_dir, chunks):
    cat = Feeds(spark, small_dir).catalog
    order = ["duration", "song_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude", "title", "year", "src_path"]
    assert_same_rows(with_row_number(cat, ["artist_id"], order, n=chunks), small_dir, expected_sql("window_row_number"))


def test_one_key_over_many_chunks(spark):
    # made-up sequence: one key holding every row, so each chunk boundary needs a carry
    rows = [("k", i, i % 7 if i % 3 else None) for i in range(500)]
    df = spark.createDataFrame(rows, "key string, pos int, v int")
    prev = with_previous(df, ["key"], ["pos"], ["pos"], n=32).collect()
    assert all((r.prev_pos is None) == (r.pos == 0) and (r.pos == 0 or r.prev_pos == r.pos - 1) for r in prev)
    nxt = with_previous(df, ["key"], ["pos"], ["pos"], prefix="next_", descending=True, n=32).collect()
    assert all((r.next_pos is None) == (r.pos == 499) and (r.pos == 499 or r.next_pos == r.pos + 1) for r in nxt)
    filled = {r.pos: r.f for r in with_forward_fill(df, ["key"], ["pos"], "v", "f", n=32).collect()}
    last = None
    for i, _, v in [(r[1], r[0], r[2]) for r in rows]:
        last = v if v is not None else last
        assert filled[i] == last
    numbered = with_row_number(df.withColumn("pos", F.col("pos")), ["key"], ["pos"], n=32).collect()
    assert all(r.rank == r.pos + 1 for r in numbered)


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_more_rows_than_the_range_sample(spark, reuse):
    # made-up sequence, long enough for boundaries to come from a sample
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        df = spark.range(200_000).select((F.col("id") % 3).alias("key"), (F.col("id") * 7919 % 200_003).alias("pos"))
        plain = Window.partitionBy("key").orderBy("pos")
        numbered = with_row_number(df, ["key"], ["pos"], n=40).withColumn("_plain", F.row_number().over(plain))
        assert numbered.where("rank IS NULL OR rank <> _plain").count() == 0
        prev = with_previous(df, ["key"], ["pos"], ["pos"], n=40).withColumn("_plain", F.lag("pos").over(plain))
        assert prev.where("NOT prev_pos <=> _plain").count() == 0
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
