"""Draw documents that look like a target collection, by importance resampling.

Texts are bags of hashed word n-grams.  The gain of a bucket is the log ratio of its
shares in the target and in the source texts, a document weighs the mean gain of its
n-grams, and Gumbel noise on the weights turns "take the highest" into a draw without
replacement in proportion to importance.

Both passes over the texts stay in Arrow columns: words are dictionary-encoded per
batch, shifted dictionary indices form the n-grams, and only distinct n-grams are hashed.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempolake.llm.texts import CHUNK_CHARS
from tempolake.session import stored

#: What separates words: every ASCII character but digits and letters.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_slices(batches: Iterator[pa.RecordBatch], column: str, size: int = CHUNK_CHARS) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into row ranges of about ``size`` bytes of text, one row at least."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // size
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:], strict=False):
            if end > start:
                yield batch.slice(start, end - start)


def hashed_ngrams(texts: pa.Array, ngrams: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket and the row of every n-gram of 1 to ``ngrams`` words, and each row's number of words.

    A null text has no words.
    """
    parts = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), BREAKS)
    words, rows = pc.list_flatten(parts), pc.list_parent_indices(parts).to_numpy()
    full = pc.greater(pc.binary_length(words), 0)
    coded = pc.dictionary_encode(pc.filter(words, full))
    rows = rows[full.to_numpy(zero_copy_only=False)]
    word = coded.indices.to_numpy().astype(np.int64)
    spelled = [w.encode("utf-8") for w in coded.dictionary.to_pylist()]

    checks = np.array([zlib.crc32(w) for w in spelled], np.int64)
    gram, check = word, checks
    found, owners = [check[gram] % buckets], [rows]
    for n in range(1, ngrams):
        # the n-gram that ends at a word is the shorter one before it and the word, within one text
        alike = rows[n:] == rows[:-n]
        pairs, gram_of = np.unique(gram[: max(0, len(word) - n)] * len(spelled) + word[n:], return_inverse=True)
        before, last = np.divmod(pairs, max(1, len(spelled)))
        check = np.array([zlib.crc32(b" " + spelled[w], int(check[g])) for g, w in zip(before, last, strict=True)], np.int64)
        gram = gram_of
        found.append(check[gram][alike] % buckets)
        owners.append(rows[n:][alike])
    return np.concatenate(found), np.concatenate(owners), np.bincount(rows, minlength=len(texts))


def bucket_counts(texts: DataFrame, ngrams: int, buckets: int, column: str = "text") -> np.ndarray:
    """How many n-grams of all texts fall in each bucket; the result has ``buckets`` numbers at any input size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in text_slices(batches, "text"):
            total += np.bincount(hashed_ngrams(batch.column("text"), ngrams, buckets)[0], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    parts = texts.select(F.col(column).cast("string").alias("text")).mapInArrow(count, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def gains(source: np.ndarray, target: np.ndarray, scale: int = 1000) -> np.ndarray:
    """floor(``scale`` * ln(target share / source share)) per bucket, with one more n-gram in every bucket."""
    s_all, t_all, buckets = int(source.sum()), int(target.sum()), len(source)
    pairs = zip(source.tolist(), target.tolist(), strict=True)
    return np.array([math.floor(scale * math.log((t + 1) * (s_all + buckets) / ((s + 1) * (t_all + buckets)))) for s, t in pairs])


def _weigher(gain: np.ndarray, ngrams: int) -> Callable:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            bucket, row, words = hashed_ngrams(batch.column("text"), ngrams, len(gain))
            order = np.argsort(row, kind="stable") if ngrams > 1 else slice(None)
            row, own = row[order], np.r_[0, np.cumsum(gain[bucket[order]])]
            start, end = (np.searchsorted(row, np.arange(batch.num_rows), side) for side in ("left", "right"))
            n = end - start
            weight = (own[end] - own[start]) // np.maximum(n, 1)
            columns = [batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(n, pa.int64()), pa.array(weight, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    return weigh


def _gumbel(seed: int, scale: int) -> Column:
    """Whole-number Gumbel noise, fixed by the id and ``seed``."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-scale * F.log(-F.log(uniform)))


def ranked_draw(scored: DataFrame, size: Column, eligible: Column) -> DataFrame:
    """Add ``rank`` from 1 to the ``size`` rows of the highest whole-number ``score`` (ties: smaller ``doc_id``), else null.

    ``size`` is an expression over the number ``n`` of eligible rows.  Rows are counted per
    score first, so only rows of one score are ever ordered together; noise keeps these few.
    """
    # distinct scores: log ratios of counts and 32-bit noise span some 100,000 whole numbers at any input size
    counts = scored.where(eligible).groupBy("score").agg(F.count(F.lit(1)).alias("_own"))
    down = Window.orderBy(F.desc("score"))
    counts = counts.withColumns({"_over": F.sum("_own").over(down) - F.col("_own"), "n": F.sum("_own").over(Window.partitionBy())})
    drawn = counts.withColumn("_size", size).where("_over < _size").select(F.col("score").alias("_s"), "_over", "_size")
    within = Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last())
    marked = scored.withColumn("_ok", F.coalesce(eligible, F.lit(False)))
    met = marked.join(F.broadcast(drawn), F.col("_ok") & (F.col("score") == F.col("_s")), "left")
    place = F.col("_over") + F.row_number().over(within)
    inside = met.where("_s is not null").withColumn("rank", F.when(place <= F.col("_size"), place).cast("long"))
    outside = met.where("_s is null").withColumn("rank", F.lit(None).cast("long"))
    return inside.unionByName(outside).drop("_ok", "_s", "_over", "_size")


def resampled(
    docs: DataFrame,
    target: DataFrame,
    ngrams: int = 1,
    buckets: int = 10_000,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 2024,
    scale: int = 1000,
) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank`` for every row of ``docs`` (``doc_id``, ``text``).

    ``rank`` counts from 1 over the drawn documents, ``percent`` of those with ``min_words``
    words or more, and is null for the others.  ``target`` needs a ``text`` column.
    A null or empty text has no features and weight 0; a null id draws its own noise and
    comes last among equal scores; repeated rows are drawn like any others; an empty
    target makes all gains equal but for the source's own counts.  Other columns are ignored.
    """
    gain = gains(bucket_counts(docs, ngrams, buckets), bucket_counts(target, ngrams, buckets), scale)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    weighed = texts.mapInArrow(_weigher(gain, ngrams), f"doc_id {id_type}, n_words long, n_features long, weight long")
    scored = stored(weighed.withColumn("score", F.col("weight") + _gumbel(seed, scale)), "resampling-scores")
    return ranked_draw(scored, F.floor(F.col("n") * percent / 100), F.col("n_words") >= min_words)
