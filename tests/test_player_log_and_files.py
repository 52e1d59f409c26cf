"""The newer player's log in the lake, and files that lookups can skip. Fact rows are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tempolake import schemas
from tempolake.jobs import deliveries as delivery_jobs
from tempolake.plans import compact
from tempolake.sources.lake import Lake


def _counted(df):
    return Counter(tuple(r) for r in df.collect())


def test_files_are_full_and_lookups_skip_most(spark, tmp_path):
    rng = random.Random(2)
    # one user has a third of the rows, one song a fifth, and some ids are missing
    rows = [
        (i, 2019, month, rng.choice(["99", None, str(rng.randint(100, 400))]), "free", rng.choice(["SO1", f"SO{rng.randint(2, 300)}", f"SO{rng.randint(2, 300)}"]), "AR1", i % 7, None, None)
        for month, n in ((1, 2450), (2, 90), (3, 1))
        for i in range(n)
    ]
    lake = Lake(spark, str(tmp_path))
    lake.write("fact_songplay", spark.createDataFrame(rows + rows[:5], schemas.FACT_SONGPLAY), ["year", "month"])
    before = _counted(lake.read("fact_songplay"))
    files = compact.compact_fact(lake, file_rows=100).collect()
    assert _counted(lake.read("fact_songplay")) == before
    assert Counter(r.month for r in files) == {1: 25, 2: 1, 3: 1} and max(r.row_count for r in files) <= 100
    for key, low, high in ((3, "min_user_id", "max_user_id"), (5, "min_song_id", "max_song_id")):
        ids = {r[key] for r in rows if r[2] == 1} - {None}
        own = [(r[low], r[high]) for r in files if r.month == 1 and r[low] is not None]
        assert sum(a <= i <= b for i in ids for a, b in own) / len(ids) <= 25 / 2.5
    plain = pq.ParquetFile(f"{lake.manifest('fact_songplay')['path']}/{files[0].file}")
    assert plain.metadata.num_rows == files[0].row_count


def test_compacting_after_a_delivery_keeps_the_rows(spark, small_dir, tmp_path):
    files = delivery_jobs.compact_lake_files(spark, small_dir, str(tmp_path))
    months = {(r.year, r.month): r.rows for r in files.groupBy("year", "month").agg({"row_count": "sum"}).toDF("year", "month", "rows").collect()}
    fact = delivery_jobs.ingest_log_delivery(spark, small_dir).groupBy("year", "month").count().collect()
    assert months == {(r.year, r.month): r["count"] for r in fact}
