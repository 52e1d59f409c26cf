from __future__ import annotations

from tempolake.operators.rows import maybe_equal

SCHEMA = "ts long, song string, length double"


def test_only_rows_that_can_equal_a_delivered_one_leave_the_history(spark):
    held = spark.createDataFrame([(i, f"song {i}", 1.0) for i in range(1000)] + [(None, "a", None), (None, None, 0.0)], SCHEMA)
    rows = spark.createDataFrame([(7, "song 7", 1.0), (7, "song 8", 1.0), (None, "a", None), (None, None, -0.0)], SCHEMA)
    left = {tuple(r) for r in maybe_equal(held, rows, held.columns).collect()}
    assert left == {(7, "song 7", 1.0), (None, "a", None), (None, None, 0.0)}


def test_a_history_comes_back_whole_beside_too_many_rows(spark):
    held = spark.createDataFrame([(i, "a", 1.0) for i in range(5)], SCHEMA)
    assert maybe_equal(held, held.limit(3), ["ts"], most=2).count() == 5
