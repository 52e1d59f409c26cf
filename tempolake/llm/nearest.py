"""Exact top-k search by histogram selection.

Queries and candidates are packed into blocks of vectors, and every query block meets
every candidate block.  A round scores all pairs and counts, per query, how many
scores fall in each of a few thousand bins; the sums over all blocks show in which
bin the k-th highest score lies, and the next round splits that bin.  Once bins are
single scores, the k-th score of each query is known exactly and one last pass keeps
what reaches it.  Only counts and final hits are shuffled, never the scores, and equal
vectors cost no more than others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempolake.session import stored

_BLOCK = "dims int, ids binary, data binary, top double"
#: Bits of the score range that one round resolves.
ROUND_BITS = 12
#: Scores must lie below this, and scaled components below 2^53; larger ones are an error.
MOST = 1 << 62


def quantized(vectors: pd.Series, scale: int) -> Iterator[np.ndarray | None]:
    """floor(scale * x) per component as whole doubles; None for a vector that takes no part."""
    for v in vectors:
        x = None if v is None else np.asarray(v, np.float64)
        if x is None or not np.isfinite(x).all():
            yield None
            continue
        x = np.floor(x * scale)
        if (np.abs(x) >= 2**53).any():
            raise ValueError(f"a vector component times {scale} has {np.abs(x).max():.3g}, which is no exact whole number")
        yield x


def _pack(scale: int, rows: int):
    def blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, list] = {}

        def packed(dims: int, pairs: list) -> dict:
            data = np.array([x for _, x in pairs]).reshape(len(pairs), dims)
            kind = np.int32 if np.abs(data).max(initial=0) < 2**31 else np.int64
            ids = np.array([i for i, _ in pairs], np.int64)
            return {"dims": dims, "ids": ids.tobytes(), "data": data.astype(kind).tobytes(), "top": float((data**2).sum(axis=1).max())}

        for frame in frames:
            for i, x in zip(frame["id"], quantized(frame["vector"], scale), strict=True):
                if x is not None:
                    own = held.setdefault(len(x), [])
                    own.append((i, x))
                    if len(own) == rows:
                        yield pd.DataFrame([packed(len(x), held.pop(len(x)))])
        if held:
            yield pd.DataFrame([packed(dims, pairs) for dims, pairs in held.items()])

    return blocks


def _scores(q: np.ndarray, c: np.ndarray, dims: int, q_ids: np.ndarray, c_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whole-number inner products and which of them pair two different rows."""
    def unpacked(data: bytes, ids: np.ndarray) -> np.ndarray:
        return np.frombuffer(data, np.int64 if len(data) == 8 * dims * len(ids) else np.int32).reshape(len(ids), dims)

    left, right = unpacked(q, q_ids), unpacked(c, c_ids)
    other = q_ids[:, None] != c_ids[None, :]
    near = left.astype(np.float64) @ right.astype(np.float64).T
    bound = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * dims
    if bound < 2**53:  # doubles are exact up to there
        return near.astype(np.int64), other
    if (np.abs(near[other]) >= MOST).any():
        raise ValueError(f"an inner product of about {np.abs(near[other]).max():.3g} is too large for a score")
    # whole numbers wrap around, so a sum that fits is right whatever its parts were
    return left.astype(np.int64) @ right.astype(np.int64).T, other


def _each_pair(frames: Iterator[pd.DataFrame]):
    for frame in frames:
        for row in frame.itertuples():
            q_ids, c_ids = (np.frombuffer(x, np.int64) for x in (row.q_ids, row.ids))
            scores, other = _scores(row.q_data, row.data, row.dims, q_ids, c_ids)
            yield row, q_ids, c_ids, scores, other


def _count_bins(k: int):
    """Bins of the highest scores inside each query's open range, as far down as k scores of this block reach."""

    def counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row, q_ids, _, scores, other in _each_pair(frames):
            out = []
            for i, (low, high, shift) in enumerate(zip(row.low, row.high, row.shift, strict=True)):
                s = scores[i][other[i]]
                s = s[(s >= low) & (s < high)]
                if len(s) > k:
                    s = s[s >= ((np.partition(s, -k)[-k] - low) >> shift << shift) + low]
                bins, n = np.unique((s - low) >> shift, return_counts=True)
                out.append(pd.DataFrame({"query_id": q_ids[i], "bin": bins, "n": n}))
            yield pd.concat(out)

    return counts


def _hits(k: int):
    """Scores at or above each query's k-th; of ties at it, the k smallest ids of the block."""

    def hits(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row, q_ids, c_ids, scores, other in _each_pair(frames):
            out = []
            for i, low in enumerate(row.low):
                over = np.flatnonzero(other[i] & (scores[i] > low))
                ties = np.flatnonzero(other[i] & (scores[i] == low))
                ties = ties[np.argsort(c_ids[ties], kind="stable")[:k]]
                at = np.r_[over, ties]
                out.append(pd.DataFrame({"query_id": q_ids[i], "vec_id": c_ids[at], "score": scores[i][at]}))
            yield pd.concat(out)

    return hits


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, query_rows: int = 512, block_rows: int = 4096) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best rows for each row that ``is_query`` picks.

    ``vectors`` has ``vec_id`` (unique) and ``embedding``.  Scores are inner products of
    floor(``scale`` * x); ties go to the smaller ``vec_id`` and a query never
    matches its own id.  Vectors that are null or hold a null, infinite or NaN component
    take no part; vectors of different lengths don't meet.  Queries with fewer than ``k``
    partners get them all.  A score that a long can't hold exactly is an error.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
    asked = rows.where(is_query)
    rows = rows.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"))
    asked = asked.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"))
    blocks = stored(rows.mapInPandas(_pack(scale, block_rows), _BLOCK), "nearest-blocks")
    parts = max(1, math.ceil(asked.count() / query_rows))
    queries = asked.repartition(parts).mapInPandas(_pack(scale, query_rows), _BLOCK)
    queries = queries.select(F.expr("uuid()").alias("block"), "dims", F.col("ids").alias("q_ids"), F.col("data").alias("q_data"))
    queries = stored(queries, "nearest-queries")

    top = blocks.agg(F.max("top")).first()[0]
    if top is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    # inner products lie within the largest squared length
    top = min(top, MOST - 1)
    shift = max(0, (2 * math.ceil(top) + 1).bit_length() - ROUND_BITS)

    def unpack(frames):
        for frame in frames:
            for r in frame.itertuples():
                yield pd.DataFrame({"block": r.block, "at": range(len(r.q_ids) // 8), "query_id": np.frombuffer(r.q_ids, np.int64)})

    state = queries.select("block", "q_ids").mapInPandas(unpack, "block string, at int, query_id long").select(
        "*", F.lit(-math.ceil(top)).cast("long").alias("low"), F.lit(math.ceil(top) + 1).cast("long").alias("high"), F.lit(k).cast("long").alias("need"),
    )

    def met(state: DataFrame, shift: int) -> DataFrame:
        ranges = state.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("at", "low", "high"))).alias("_s"))
        ranges = ranges.select("block", F.col("_s.low").alias("low"), F.col("_s.high").alias("high"), F.transform("_s", lambda _: F.lit(shift)).alias("shift"))
        asked = queries.join(ranges, "block").drop("block").withColumnRenamed("dims", "_dims")
        # a stated query set against all rows, block by block
        return blocks.crossJoin(asked).where("dims = _dims").drop("_dims", "top")

    while True:
        found = met(state, shift).mapInPandas(_count_bins(k), "query_id long, bin long, n long")
        bins = found.groupBy("query_id", "bin").agg(F.sum("n").alias("n"))
        down = Window.partitionBy("query_id").orderBy(F.desc("bin"))
        bins = bins.withColumn("upto", F.sum("n").over(down)).join(state.select("query_id", "need"), "query_id")
        kth = bins.where(F.col("upto") >= F.col("need")).groupBy("query_id").agg(F.max(F.struct("bin", (F.col("upto") - F.col("n")).alias("over"))).alias("b"))
        low = F.col("low") + F.col("b.bin") * (1 << shift)
        # without a k-th score the lowest possible one stands, and everything reaches it
        state = state.join(kth, "query_id", "left").select(
            "block", "at", "query_id",
            F.when(F.col("b").isNotNull(), low).otherwise(F.col("low")).alias("low"),
            F.when(F.col("b").isNotNull(), low + (1 << shift)).otherwise(F.col("high") if shift else F.col("low")).alias("high"),
            F.when(F.col("b").isNotNull(), F.col("need") - F.col("b.over")).otherwise(F.col("need")).alias("need"),
        )
        state = stored(state, "nearest-state")
        if shift == 0:
            break
        shift = max(0, shift - ROUND_BITS)

    hits = met(state, 0).mapInPandas(_hits(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
