"""Graph and similarity jobs against brute-force computations on the small tables."""

from __future__ import annotations

import collections
import itertools
import os
import random

import pyarrow.parquet as pq
import pytest


def _rows(data_dir, name, cols):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet"), columns=cols).to_pylist()


def _play_sequences(d):
    cols = ["ts", "userId", "firstName", "lastName", "gender", "level", "page", "song", "artist", "length",
            "sessionId", "itemInSession", "location", "userAgent", "auth", "method", "status", "registration"]
    rows = {tuple(r[c] for c in cols) for r in _rows(d, "listen_events", cols)}
    seqs = collections.defaultdict(list)
    for r in rows:
        e = dict(zip(cols, r))
        if e["userId"] and e["sessionId"] is not None and e["page"] == "play" and e["artist"] is not None:
            seqs[(e["userId"], e["sessionId"])].append(e)
    key = lambda e: tuple((0, 0) if e[k] is None else (1, e[k]) for k in ("itemInSession", "ts", "artist"))
    return [sorted(v, key=key) for v in seqs.values()]


def _brute_pairs(sets, p, q):
    found = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        shared, total = len(sets[a] & sets[b]), len(sets[a] | sets[b])
        if q * shared >= p * total:
            found[a, b] = (shared, total)
    return found


def _shuffle_bytes(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    sizes = [files.apply(i) for i in range(files.length())]
    return sum(f.length() for f in sizes if f.getName().startswith("shuffle_"))


def test_ranks_leave_no_shuffle_files_of_each_round(spark):
    from tempolake.operators.graph import pagerank

    # made-up edges with names long enough to tell them from plain ranks
    rng = random.Random(5)
    name = "artist {:06d}".format
    rows = spark.createDataFrame([(name(i), name(rng.randrange(4000)), 1.0) for i in range(4000) for _ in range(8)], "src string, dst string, w double")
    before = _shuffle_bytes(spark)
    ranks = pagerank(rows).collect()
    assert abs(sum(r["rank"] for r in ranks) - 1) < 1e-9
    assert _shuffle_bytes(spark) - before < 1_000_000  # the edges once, not once a round
