"""Importance resampling against a plain version. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import pytest

from tempolake.llm.resampling import resampled

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def grams(text, longest):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return words, [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(docs, target, longest, buckets, percent):
    def count(texts):
        out = [0] * buckets
        for text in texts:
            for g in grams(text, longest)[1]:
                out[zlib.crc32(g.encode()) % buckets] += 1
        return out

    s, t = count(x for _, x in docs), count(target)
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + buckets) / ((a + 1) * (sum(t) + buckets)))) for a, b in zip(s, t)]
    rows = {}
    for i, text in docs:
        words, found = grams(text, longest)
        weight = sum(gain[zlib.crc32(g.encode()) % buckets] for g in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, len(words)]
    able = sorted((-r[2], math.inf if i is None else i, i) for i, r in rows.items() if r[4] >= 20)
    for place, (_, _, i) in enumerate(able[: percent * len(able) // 100]):
        rows[i][3] = place + 1
    return {i: tuple(r[:4]) for i, r in rows.items()}


@pytest.mark.parametrize("longest", [1, 3])
def test_equals_a_plain_version(spark, longest):
    rng = random.Random(longest)
    words = ["The", "river", "STONE", "über", "Ärger", "x1", "漢字", "of-course", "light", "don't"]
    texts = [rng.choice([" ", "\n", "--"]).join(rng.choice(words) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    docs = [*enumerate([*texts, None, "", "?!", "one", texts[3], "river stone " * 40_000]), (None, texts[4])]
    target = ["the river river", None, "light on stone, light on water"]
    frame = spark.createDataFrame([(i, t, 7, "n") for i, t in docs], "doc_id long, text string, score int, bucket string")
    got = resampled(frame, spark.createDataFrame([(t,) for t in target], "text string"), ngrams=longest, buckets=97, percent=20)
    rows = {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in got.collect()}
    assert rows == expected(docs, target, longest, 97, 20)
    assert sum(r[3] is not None for r in rows.values()) > 20


def test_draws_resemble_the_target(spark):
    rng = random.Random(1)
    kinds = [["river", "stone", "light", "house"], ["tax", "court", "clause", "party"]]
    rows = [(i, " ".join(rng.choice(kinds[i % 2]) for _ in range(40))) for i in range(400)]
    target = spark.createDataFrame([("court clause tax party " * 20,)], "text string")
    drawn = resampled(spark.createDataFrame(rows, "doc_id long, text string"), target).where("rank is not null").collect()
    assert len(drawn) == 40 and sum(r.doc_id % 2 for r in drawn) > 35


def test_repeated_rows_and_empty_tables(spark):
    text = "word " * 30
    docs = spark.createDataFrame([(1, text)] * 10 + [(2, text)] * 10, "doc_id long, text string")
    none = docs.limit(0)
    assert sorted(r["rank"] for r in resampled(docs, none).where("rank is not null").collect()) == [1, 2]
    assert resampled(none, docs).count() == 0
