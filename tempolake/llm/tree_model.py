"""A byte model by context-tree weighting, and its score of every text.

A byte is eight binary choices.  For each choice, every context of zero to ``depth``
preceding bytes keeps how often the bit was 0 and 1, and gives the
Krichevsky-Trofimov estimate of the next bit.  The estimates of all depths are mixed
with the weights by which each depth explains the training counts: a context's own
estimate against those of its longer contexts.

Counts cover the whole training text, and the tree keeps every context.  It is stored in
branches, each with all contexts that end in the same two bytes, and no machine holds it
whole.  Only contexts of one byte at most, and a sum for each of their choices, go to every
task: their number has a limit set by the alphabet.  Texts are scored in blocks: a join
gives each block the probabilities of the byte runs that it has.
"""

from __future__ import annotations

import math
import uuid
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempolake.llm.texts import CHUNK_CHARS, chunks, fold, lower_words_of, whole_text
from tempolake.session import stored

#: Ends a text; UTF-8 never uses this byte.  Contexts before the first byte consist of it.
END = 0xFF
_EMPTY = -1
#: Texts of this many bytes are scored together, so a run that they repeat is looked up once.
BLOCK_BYTES = 32_000_000
#: Runs of a stored row of branches, or more if a single branch has more.
BRANCH_RUNS = 500_000


def byte_runs(word_lists: list[list[bytes]], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of each text and its end: the byte after its ``depth`` predecessors, as one number; and text lengths."""
    pad = bytes([END]) * depth
    parts = [b" ".join(ws) + b"\xff" for ws in word_lists]
    raw = np.frombuffer(b"".join(pad + p for p in parts), np.uint8)
    counts = np.array([len(p) for p in parts], np.int64)
    n = len(raw) - depth
    runs = np.zeros(max(n, 0), np.int64)
    for i in range(depth + 1):
        runs <<= 8
        runs |= raw[i : i + n]
    real = np.ones(len(raw), bool)
    begin = np.cumsum(counts + depth) - counts
    for i in range(1, depth + 1):
        real[begin - i] = False
    return runs[real[depth:]], counts


def log_gamma(x: np.ndarray) -> np.ndarray:
    """ln Gamma(x) for x > 0, by Stirling's series above eight."""
    low = np.zeros_like(x)
    small = x < 8
    y = np.where(small, x + 8, x)
    if small.any():
        part = np.ones(small.sum())
        for i in range(8):
            part *= x[small] + i
        low[small] = np.log(part)
    z = 1 / (y * y)
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + (1 / 12 - z * (1 / 360 - z / 1260)) / y - low


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """ln of the Krichevsky-Trofimov probability of a sequence with these bit counts."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - math.log(math.pi)


@dataclass
class Level:
    """All kept (context, next byte) pairs of one context length, in order."""

    context: np.ndarray
    byte: np.ndarray
    count: np.ndarray

    def __post_init__(self):
        self.contexts, self.index = np.unique(self.context, return_inverse=True)


def _bit_nodes(level: Level, bit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Nodes for choice ``bit``: their keys, counts of 0 and 1, and each pair's node."""
    key = (level.index.astype(np.int64) << 8) | (level.byte >> (8 - bit))
    start = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    one = (level.byte >> (7 - bit)) & 1
    zeros, ones = (np.add.reduceat(np.where(one == v, level.count, 0), start) for v in (0, 1))
    return key[start], zeros.astype(float), ones.astype(float), np.cumsum(np.r_[True, key[1:] != key[:-1]]) - 1


def _above(levels: list[Level]) -> list[np.ndarray | None]:
    """For each context, the place of the one that is a byte shorter."""
    return [None] + [
        np.searchsorted(levels[d - 1].contexts, levels[d].contexts & ((1 << (8 * (d - 1))) - 1)) for d in range(1, len(levels))
    ]


def _node_numbers(level: Level, key: np.ndarray, bit: int) -> np.ndarray:
    """A number below 65,536 for a node's choice and the last byte of its context."""
    return ((level.contexts[key >> 8] & 255) << 8) | (1 << bit) | (key & 255)


def _weighted(levels: list[Level], above: list[np.ndarray | None], bit: int, below: np.ndarray | None = None) -> tuple[list, ...]:
    """Nodes for choice ``bit``, each one's shorter node, ln of its mixed probability, and the weight of its own estimate."""
    nodes, up = [_bit_nodes(level, bit) for level in levels], [None]
    for d in range(1, len(levels)):
        key = nodes[d][0]
        up.append(np.searchsorted(nodes[d - 1][0], (above[d][key >> 8].astype(np.int64) << 8) | (key & 255)))
    weighted = [log_kt(zeros, ones) for _, zeros, ones, _ in nodes]
    stop = [np.ones(len(k)) for k in weighted]
    for d in range(len(levels) - 1, -1, -1):
        key, zeros, ones, _ = nodes[d]
        if d == 1 and below is not None:
            longer = below[_node_numbers(levels[1], key, bit)]
        elif d + 1 < len(levels):
            size, child = len(zeros), up[d + 1]
            rest = [c - np.bincount(child, nodes[d + 1][i], size) for i, c in ((1, zeros), (2, ones))]
            longer = np.bincount(child, weighted[d + 1], size) + log_kt(*rest)
        else:
            continue
        stop[d] = 1 / (1 + np.exp(np.clip(longer - weighted[d], -700, 700)))
        weighted[d] = np.logaddexp(weighted[d], longer) - math.log(2)
    return nodes, up, weighted, stop


def mixed_log_probabilities(levels: list[Level], below: np.ndarray | None = None) -> list[np.ndarray]:
    """ln P(byte | context) of every pair, if its context is the longest known one of a position.

    If ``levels`` has only some of the contexts of two bytes and more, ``below`` gives what all of
    them add to the nodes of level 1, by node number.
    """
    out, above = [np.zeros(len(level.byte)) for level in levels], _above(levels)
    for bit in range(8):
        nodes, up, _, stop = _weighted(levels, above, bit, below)
        so_far, left = np.zeros(len(stop[0])), np.ones(len(stop[0]))
        for d, (_, zeros, ones, of_pair) in enumerate(nodes):
            if d:
                so_far, left = so_far[up[d]], left[up[d]]
            estimate = (ones + 0.5) / (zeros + ones + 1)
            one = so_far + left * estimate
            out[d] += np.log(np.where((levels[d].byte >> (7 - bit)) & 1, one[of_pair], 1 - one[of_pair]))
            so_far, left = so_far + left * stop[d] * estimate, left * (1 - stop[d])
    return out


def _hashed(keys: np.ndarray, bits: int) -> np.ndarray:
    return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.int64)


@dataclass
class Table:
    """Values by distinct keys from zero up, in a hash table."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> Table:
        bits = max(4, math.ceil(math.log2(2 * len(keys) + 1)))
        table, stored_values = np.full(1 << bits, _EMPTY, np.int64), np.zeros(1 << bits, np.float32)
        slot, left = _hashed(keys, bits), np.arange(len(keys))
        while len(left):
            free = left[table[slot[left]] == _EMPTY]
            _, first = np.unique(slot[free], return_index=True)
            placed = free[first]
            table[slot[placed]], stored_values[slot[placed]] = keys[placed], values[placed]
            left = left[table[slot[left]] != keys[left]]
            slot[left] = (slot[left] + 1) & ((1 << bits) - 1)
        return cls(table, stored_values)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bits = len(self.keys).bit_length() - 1
        slot = _hashed(keys, bits)
        there = self.keys[slot]
        found = there == keys
        values = np.where(found, self.values[slot], np.float32(0))
        left = np.flatnonzero(~found & (there != _EMPTY))
        while len(left):
            slot[left] = (slot[left] + 1) & (len(self.keys) - 1)
            there = self.keys[slot[left]]
            hit = there == keys[left]
            found[left[hit]], values[left[hit]] = True, self.values[slot[left[hit]]]
            left = left[~hit & (there != _EMPTY)]
        return found, values


@dataclass
class TreeModel:
    """Log probabilities (base 10) by context and byte, and by context what a byte new to it costs, in one hash table."""

    depth: int
    table: Table

    @classmethod
    def build(cls, levels: list[Level], below: np.ndarray | None = None) -> TreeModel:
        logs = mixed_log_probabilities(levels, below)
        keys, values = [], []
        for d, (level, log) in enumerate(zip(levels, logs, strict=True)):
            size = len(level.contexts)
            unseen = np.maximum(1 - np.bincount(level.index, np.exp(log), size), 1e-12)
            if d:
                shorter = levels[d - 1]
                pair = ((level.context & ((1 << (8 * (d - 1))) - 1)) << 8) | level.byte
                at = np.searchsorted((shorter.context << 8) | shorter.byte, pair)
                # what the shorter context gives to the bytes that are new here
                base = np.maximum(1 - np.bincount(level.index, np.exp(logs[d - 1][at]), size), 1e-12)
            else:
                base = np.maximum(256 - np.bincount(level.index, minlength=size), 1).astype(float)
            keys += [cls._pair_key(d, (level.context << 8) | level.byte), cls._context_key(d, level.contexts)]
            values += [log / math.log(10), np.log10(unseen / base)]
        return cls(len(levels) - 1, Table.of(np.concatenate(keys), np.concatenate(values)))

    @staticmethod
    def _pair_key(depth: int, pair: np.ndarray) -> np.ndarray:
        return pair | (2 * depth << 56)

    @staticmethod
    def _context_key(depth: int, context: np.ndarray) -> np.ndarray:
        return context | (2 * depth + 1 << 56)

    def log_probabilities(self, runs: np.ndarray) -> np.ndarray:
        """log10 P of each run's last byte after the ones before it."""
        out = np.zeros(len(runs), np.float32)
        left = np.arange(len(runs))
        for d in range(self.depth, -1, -1):
            pair = runs[left] & ((1 << (8 * (d + 1))) - 1)
            found, value = self.table.find(self._pair_key(d, pair))
            out[left[found]] += value[found]
            left, pair = left[~found], pair[~found]
            if not len(left):
                break
            out[left] += self.table.find(self._context_key(d, pair >> 8))[1]
        return out


def count_corpus(texts: DataFrame, depth: int, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Counts and texts of ``doc_id, held_out, text``, by block.

    A row is one of three kinds: ``block, run, n``, how often the training texts of a block have a run of
    ``depth`` + 1 bytes (zero for one that only held-out texts have); ``word, n``, the same for
    lower-case words; or ``block, ids, held, texts``, the block itself, as compressed words.
    """

    def counted(ids: list, held: list, lines: list, runs: list, words: Counter) -> Iterator[pd.DataFrame]:
        block, empty = uuid.uuid4().int >> 65, {"run": -1, "n": 0, "word": None, "ids": None, "held": None, "texts": None}
        keys, n = _summed(*(np.concatenate(x) for x in zip(*runs, strict=True)))
        yield pd.DataFrame(empty | {"block": block, "run": keys, "n": n})
        if words:
            yield pd.DataFrame(empty | {"block": block, "word": [w.decode("utf-8", "replace") for w in words], "n": list(words.values())})
        yield pd.DataFrame([empty | {"block": block, "ids": ids, "held": held, "texts": zlib.compress(bytes([END]).join(lines), 1)}])

    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, held, lines, runs, words, size = [], [], [], [], Counter(), 0
        for frame in chunks(frames):
            lists = [lower_words_of(t) for t in frame["text"]]
            own, lengths = byte_runs(lists, depth)
            out = frame["held_out"].to_numpy(bool)
            keys, n = np.unique(own[np.repeat(~out, lengths)], return_counts=True)
            unseen = np.unique(own[np.repeat(out, lengths)])
            runs += [(keys, n), (unseen, np.zeros(len(unseen), np.int64))]
            for ws, x in zip(lists, out, strict=True):
                if not x:
                    words.update(ws)
            ids += frame["doc_id"].tolist()
            held += out.tolist()
            lines += [b" ".join(ws) for ws in lists]
            size += len(own)
            if size >= block_bytes:
                yield from counted(ids, held, lines, runs, words)
                ids, held, lines, runs, words, size = [], [], [], [], Counter(), 0
        if ids:
            yield from counted(ids, held, lines, runs, words)

    columns = "block long, run long, n long, word string, ids array<string>, held array<boolean>, texts binary"
    texts = texts.select(F.col("doc_id").cast("string").alias("doc_id"), "held_out", "text")
    return stored(texts.mapInPandas(rows, columns), "tree-counts")


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of ``n`` for each."""
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(place, n, len(distinct)).astype(np.int64)


def _levels(runs: np.ndarray, n: np.ndarray, depths: range) -> list[Level]:
    """Levels of these depths from counted runs; none if nothing was counted."""
    runs, n = runs[n > 0], n[n > 0]
    pairs = [_summed(runs & ((1 << (8 * (d + 1))) - 1), n) for d in depths] if len(runs) else []
    return [Level(keys >> 8, keys & 255, sums) for keys, sums in pairs]


def branches(runs: DataFrame) -> DataFrame:
    """``runs, counts`` as packed numbers: all runs whose contexts end in the same two bytes are in one row."""

    def packed(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"runs": [frame["run"].to_numpy(np.int64).tobytes()], "counts": [frame["n"].to_numpy(np.int64).tobytes()]})

    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept, size, enough = [], 0, BRANCH_RUNS
        for frame in frames:
            kept.append(frame)
            size += len(frame)
            if size >= enough:
                whole = pd.concat(kept)
                ends = whole["ending"].to_numpy()
                cut = int(np.searchsorted(ends, ends[-1]))  # more of the last branch may follow
                if cut:
                    yield packed(whole[:cut])
                kept, size = [whole[cut:]], len(whole) - cut
                enough = max(BRANCH_RUNS, 2 * size)
        if size:
            yield packed(pd.concat(kept))

    ending = F.shiftright("run", 8).bitwiseAND(F.lit(0xFFFF)).alias("ending")
    dealt = runs.select("run", "n", ending).repartition("ending").sortWithinPartitions("ending")
    return stored(dealt.mapInPandas(rows, "runs binary, counts binary"), "tree-branches")


def run_values(runs: DataFrame, depth: int = 5) -> DataFrame:
    """``run, value``: log10 of the probability of each run's last byte after the others, by the counts ``n`` of all runs."""
    stored_branches, longer = branches(runs), range(2, depth + 1)

    def unpacked(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for frame in frames:
            for own, n in zip(frame["runs"], frame["counts"], strict=True):
                yield np.frombuffer(own, np.int64), np.frombuffer(n, np.int64)

    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for own, n in unpacked(frames):
            levels = _levels(own, n, range(depth + 1))
            if not levels:
                continue
            total, above = np.zeros(1 << 17), _above(levels)
            for bit in range(8 if longer else 0):
                nodes, _, weighted, _ = _weighted(levels, above, bit)
                total[: 1 << 16] += np.bincount(_node_numbers(levels[2], nodes[2][0], bit), weighted[2], 1 << 16)
            total[1 << 16 :] = np.bincount(own & 0xFFFF, n, 1 << 16)
            some = np.flatnonzero(total)
            yield pd.DataFrame({"place": some, "total": total[some]})

    # by node number, what the longer contexts add; then the counts of all pairs of bytes: 131,072 rows at most
    total = np.zeros(1 << 17)
    for r in stored_branches.mapInPandas(sums, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).collect():
        total[r["place"]] = r["total"]
    pairs = np.flatnonzero(total[1 << 16 :])
    short = _levels(pairs, total[1 << 16 :][pairs].astype(np.int64), range(min(depth, 1) + 1))
    short = short or [Level(*(np.array([x], np.int64) for x in (0, END, 1)))]
    shared = runs.sparkSession.sparkContext.broadcast((short, total[: 1 << 16] if longer else None))

    def values(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for own, n in unpacked(frames):
            short, below = shared.value
            yield pd.DataFrame({"run": own, "value": TreeModel.build(short + _levels(own, n, longer), below).log_probabilities(own)})

    return stored_branches.mapInPandas(values, "run long, value float")


def model_scores(docs: DataFrame, folds: int = 7, held_out_fold: int = 2, depth: int = 5, frequent_words: int = 200_000) -> DataFrame:
    """Score every text with models of all texts outside the held-out fold.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score,
    bits_per_byte``.  Tokens are lower-case words and one end per text.  ``base_score`` is
    the log10 probability by word frequencies with one added to each count, ``score``
    the byte model's, for the words joined by one space.  Null texts count as empty.

    Counts of the ``frequent_words`` most frequent words go to every task; the
    others are joined, so no word is left out.
    """
    texts = docs.select("doc_id", (fold("doc_id", folds) == held_out_fold).alias("held_out"), whole_text().alias("text"))
    n_texts = texts.where(~F.col("held_out")).count()
    counts = count_corpus(texts, depth)
    words = stored(counts.where("word is not null").groupBy("word").agg(F.sum("n").alias("n")), "tree-words")
    n_words, n_kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    total, kinds = n_words + n_texts, n_kinds + (n_texts > 0)
    common = {r["word"].encode(): r["n"] for r in words.orderBy(F.desc("n"), "word").limit(frequent_words).toLocalIterator()}
    shared = docs.sparkSession.sparkContext.broadcast(common)

    runs = counts.where("run >= 0").select("block", "run", "n")
    values = run_values(runs.groupBy("run").agg(F.sum("n").alias("n")), depth)

    def rows(blocks: pd.DataFrame, values: pd.DataFrame) -> pd.DataFrame:
        known, table, out = shared.value, Table.of(values["run"].to_numpy(), values["value"].to_numpy()), []
        for ids, held, packed in zip(blocks["ids"], blocks["held"], blocks["texts"], strict=True):
            lines = zlib.decompress(packed).split(bytes([END]))
            n_bytes = np.array([len(line) + 1 for line in lines])
            cuts = np.flatnonzero(np.diff(np.cumsum(n_bytes) // CHUNK_CHARS)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(lines)], strict=True):
                own, lengths = byte_runs([[line] for line in lines[a:b]], depth)
                scores = np.add.reduceat(table.find(own)[1].astype(float), np.cumsum(lengths) - lengths)
                for line, score, size, key, x in zip(lines[a:b], scores, lengths, ids[a:b], held[a:b], strict=True):
                    ws = line.split()
                    found = [known.get(w, 0) for w in ws]
                    rare = Counter(w for w, c in zip(ws, found) if not c)
                    found = np.array([c for c in found if c], float)
                    text = (len(ws) + 1, len(found), np.log10(found + 1).sum(), [w.decode("utf-8", "replace") for w in rare], list(rare.values()))
                    out.append((*text, size, score, key, x))
        return pd.DataFrame(out, columns=names)

    columns = "n_tokens long, n_common long, common_score double, rare array<string>, rare_n array<int>, n_bytes long, score double, doc_id string, held_out boolean"
    names = [c.split()[0] for c in columns.split(", ")]
    blocks = counts.where("ids is not null").select("block", "ids", "held", "texts")
    own = runs.select(F.col("block").alias("of"), "run").join(values, "run")
    part = blocks.groupBy("block").cogroup(own.groupBy("of")).applyInPandas(rows, columns)
    part = part.withColumns({"doc_id": F.col("doc_id").cast(docs.schema["doc_id"].dataType), "_row": F.monotonically_increasing_id()})
    part = stored(part, "tree-scores")
    rare = part.select("_row", F.explode(F.arrays_zip("rare", "rare_n")).alias("r")).select("_row", F.col("r.rare").alias("word"), F.col("r.rare_n").alias("k"))
    found = rare.join(words, "word").groupBy("_row").agg(F.sum("k").alias("_known"), F.sum(F.col("k") * F.log10(F.col("n") + 1)).alias("_score"))
    whole = part.drop("rare", "rare_n").join(found, "_row", "left")
    end = math.log10(n_texts + 1)
    return whole.select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_common") + F.coalesce("_known", F.lit(0)) + int(n_texts > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("common_score") + F.coalesce("_score", F.lit(0.0)) + end - F.col("n_tokens") * math.log10(total + kinds + 1)).alias("base_score"),
        "score",
        (-F.col("score") * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"),
    )
