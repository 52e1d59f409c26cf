"""Removal of passages that stand earlier in the corpus, by windows gathered under seeds.

Every run of ``length`` words (a window) that also starts earlier, in a document with a
smaller id or further up in the same one, is repeated; words under any repeated
window go.  Comparing windows one by one would move the whole corpus as hashes,
so they are gathered under seeds first:

1. The seed of a window is the smallest hash among its runs of eight words.  Equal
   windows have equal seeds, and neighbouring windows mostly share theirs, so a
   stretch of windows under one seed is one row.
2. Seeds that occur once can't lie in a repeated window and drop out.
3. Stretches that are equal as a whole are repeats of their first occurrence.
4. Where a seed stands in different stretches, the windows of the first occurrence of
   each stretch are compared by hash; overlapping repeated windows give the passage.

No step forms pairs of documents, and counts and minima are combined before each
shuffle, so a passage that a third of all documents share costs one row per document.
Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempolake.llm.texts import chunks, whole_text, words_of
from tempolake.session import stored

SEED_WORDS = 8
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words of each text."""
    words = [words_of(t) for t in texts]
    counts = np.array([len(w) for w in words], np.int64)
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(w) for ws in words for w in ws), np.uint64, counts.sum()), counts


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` values, put together from runs of one, two, four and so on."""
    n = max(0, len(hashes) - length + 1)
    done, size, power, total, at = hashes, 1, _BASE, np.zeros(n, np.uint64), 0
    left = length
    while left:
        if left & 1:
            total = total * np.uint64(power) + done[at : at + n]
            at += size
        left >>= 1
        if left:
            done = done[:-size] * np.uint64(power) + done[size:] if len(done) > size else done[:0]
            size, power = 2 * size, power * power & _MASK
    total ^= total >> np.uint64(31)
    total *= np.uint64(0xBF58476D1CE4E5B9)
    return total ^ (total >> np.uint64(29))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    size, low = 1, values
    while 2 * size <= width:
        low, size = np.minimum(low[:-size], low[size:]), 2 * size
    rest = width - size
    return np.minimum(low[: len(low) - rest], low[rest:]) if rest else low


def stretches(hashes: np.ndarray, counts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Stretches of neighbouring windows: text number, first word, number of windows, seed hash and stretch hash.

    Each window of each text is in exactly one stretch, and no stretch holds two equal windows.
    """
    reach = length - SEED_WORDS + 1
    if len(hashes) < length:
        return tuple(np.array([], t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    text = np.repeat(np.arange(len(counts)), counts)
    window = run_hashes(hashes, length)
    seed = sliding_min(run_hashes(hashes, SEED_WORDS), reach)
    n = len(window)
    whole = text[:n] == text[length - 1 :]
    cut = np.ones(n, bool)
    cut[1:] = (seed[1:] != seed[:-1]) | (whole[1:] != whole[:-1]) | (text[1:n] != text[: n - 1])
    for step in range(1, min(reach, n)):
        cut[step:] |= window[step:] == window[:-step]
    at = np.arange(n)
    cut |= (at - np.maximum.accumulate(np.where(cut, at, 0))) % reach == 0
    first = np.flatnonzero(cut)
    size = np.diff(np.r_[first, n])
    first, size = first[whole[first]], size[whole[first]]
    # at most ``reach`` windows, so the first and the last one cover all words between them
    mixed = (window[first] * np.uint64(_BASE) ^ window[first + size - 1]) * np.uint64(0x94D049BB133111EB) + size.astype(np.uint64)
    begin = np.cumsum(counts) - counts
    return text[first], first - begin[text[first]], size, seed[first], mixed


def _keyed(docs: DataFrame) -> DataFrame:
    """``doc, tie, text``: a key per distinct row, ordered like ``doc_id`` with nulls first."""
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc"),
        F.pmod(F.xxhash64(whole_text()), F.lit(1 << 15)).cast("short").alias("tie"),
        whole_text().alias("text"),
    )


def _stretch_rows(length: int):
    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in chunks(frames):
            text, at, n, seed, mixed = stretches(*word_hashes(frame["text"].tolist()), length)
            own = frame[["doc", "tie"]].iloc[text].reset_index(drop=True)
            yield own.assign(at=at.astype(np.int32), n=n.astype(np.int16), seed=seed.view(np.int64), mixed=mixed.view(np.int64))

    return rows


def _window_rows(length: int):
    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in chunks(frames):
            hashes, counts = word_hashes(frame["text"].tolist())
            window, begin = run_hashes(hashes, length), np.cumsum(counts) - counts
            for k, (doc, tie, spans) in enumerate(zip(frame["doc"], frame["tie"], frame["spans"], strict=True)):
                at = np.concatenate([np.arange(s["at"], s["at"] + s["n"]) for s in spans])
                yield pd.DataFrame(
                    {"doc": doc, "tie": tie, "at": at.astype(np.int32), "window": window[begin[k] + at].view(np.int64)}
                )

    return rows


def _kept_rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in chunks(frames):
        out = []
        for text, spans in zip(frame["text"], frame["spans"], strict=True):
            words = words_of(text)
            n = len(words)
            if spans is not None and len(spans):
                keep = np.zeros(n + 1, np.int64)
                np.add.at(keep, [s["at"] for s in spans], 1)
                np.add.at(keep, [s["end"] for s in spans], -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(keep)[:n] == 0)]
            out.append((n, n - len(words), b" ".join(words).decode("utf-8", "surrogatepass")))
        yield pd.DataFrame(out, columns=["n_words", "n_removed", "kept"]).assign(doc_id=frame["doc_id"].to_numpy())


def repeated_spans(docs: DataFrame, length: int = 20) -> DataFrame:
    """``doc, tie, at, end``: word ranges under repeated windows; ranges may touch or overlap."""
    keyed = _keyed(docs)
    rows = keyed.mapInPandas(_stretch_rows(length), "doc long, tie short, at int, n short, seed long, mixed long")
    every = stored(rows, "passages-stretches")
    # written first, these lists leave the join free to split a seed that very many rows share
    again = stored(every.groupBy("seed").agg(F.count(F.lit(1)).alias("_c")).where("_c > 1").select("seed"), "passages-again")
    met = stored(every.join(again, "seed", "left_semi"), "passages-met")

    where = F.struct("doc", "tie", "at")
    first = met.groupBy("seed", "mixed").agg(F.min(where).alias("first"), F.first("n").alias("n"), F.count(F.lit(1)).alias("c"))
    first = stored(first, "passages-first")
    copies = met.drop("n").join(first.where("c > 1"), ["seed", "mixed"]).where(where != F.col("first"))
    copies = copies.select("doc", "tie", "at", (F.col("at") + F.col("n") + length - 1).alias("end"))

    differing = first.groupBy("seed").agg(F.count(F.lit(1)).alias("_c")).where("_c > 1").select("seed")
    differing = stored(differing, "passages-differing")
    open_ends = first.join(differing, "seed", "left_semi").select("first.*", "n")
    by_doc = open_ends.groupBy("doc", "tie").agg(F.collect_list(F.struct("at", "n")).alias("spans"))
    windows = keyed.join(by_doc, ["doc", "tie"]).mapInPandas(_window_rows(length), "doc long, tie short, at int, window long")
    windows = stored(windows, "passages-windows")
    earliest = windows.groupBy("window").agg(F.min(where).alias("first"), F.count(F.lit(1)).alias("c")).where("c > 1")
    single = windows.join(stored(earliest, "passages-earliest"), "window").where(where != F.col("first"))
    return copies.unionByName(single.select("doc", "tie", "at", (F.col("at") + length).alias("end")))


def without_repeats(docs: DataFrame, length: int = 20) -> DataFrame:
    """``doc_id, n_words, n_removed, kept``: each row's words that no repeated window covers, joined by one space.

    Windows are judged on the input, not on what is left.  Null texts have no
    words.  Rows equal in id and text are one document and keep the same words;
    rows with one id and different texts are told apart by a hash of the text.
    """
    if length < SEED_WORDS:
        raise ValueError(f"length must be {SEED_WORDS} words or more")
    spans = repeated_spans(docs, length).groupBy("doc", "tie").agg(F.collect_set(F.struct("at", "end")).alias("spans"))
    joined = _keyed(docs).join(spans, ["doc", "tie"], "left")
    rows = joined.select(F.when(F.col("doc") != -(1 << 63), F.col("doc")).alias("doc_id"), "text", "spans")
    return rows.mapInPandas(_kept_rows, "doc_id long, n_words long, n_removed long, kept string")


def repeated_passages(docs: DataFrame, length: int = 20) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256`` of every row."""
    kept = without_repeats(docs, length)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
