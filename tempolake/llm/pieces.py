"""SentencePiece encoding and decoding by a streaming Viterbi search.

The search finds the pieces with the highest sum of log probabilities.  A piece has at most
``longest`` characters, so only that many positions can still be built on.  As soon
as the best ways to all of them share a first piece, its id is final and leaves the
window; memory stays flat however long a text without spaces is.

Characters that no piece covers become their UTF-8 bytes.  Decoding gives the exact text back,
spaces and line breaks included.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempolake.llm.texts import chunks, whole_text

SPACE = "▁"
#: Words whose ids a task remembers, before it starts anew.
REMEMBERED = 400_000
_MARK = ""
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPREAD, _TOP = np.uint64(0xD6E8FEB86659FD93), np.uint64(43)


#: What every piece costs beside its rarity, in nats.  Fewer, longer pieces win; higher values change next to nothing.
PIECE_COST = 5.0


def log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Scores as log probabilities up to a constant.

    A byte-pair vocabulary scores a piece by its negative merge rank.  Sums of ranks mean
    nothing, but pieces were merged in order of frequency, and by Zipf's law that falls as
    one over the rank.  Scores that aren't whole numbers are log probabilities already.
    """
    if not len(scores) or (scores != np.round(scores)).any():
        return scores
    # a few pieces have no rank of their own and come after all others
    return -np.log(1 + np.minimum(-scores, len(scores))) - PIECE_COST


class Pieces:
    """A vocabulary with its scores; small, and sent to the tasks as it is."""

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int]):
        self.pieces, self.byte_ids = pieces, byte_ids
        self.longest = max(map(len, pieces), default=1)
        self.powers = np.array([pow(int(_BASE), i, 1 << 64) for i in range(self.longest + 1)], np.uint64)
        self.unknown = min((s for _, s in pieces.values()), default=0.0) - 10
        self.text_of = {i: p.replace(SPACE, " ").encode() for p, (i, _) in pieces.items()} | {i: bytes([b]) for b, i in enumerate(byte_ids)}
        # pieces that start with spaces only and hold no line break let every word be searched alone
        words = not any("\n" in p or SPACE in p.lstrip(SPACE) for p in pieces)
        self.part = re.compile(f"\n|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+" if words else "(?s).+")
        codes = []
        for piece in pieces:
            code = 0
            for letter in piece:
                code = (code * int(_BASE) + ord(letter) + 1) & (1 << 64) - 1
            codes.append(code)
        order = np.argsort(np.array(codes, np.uint64))
        self.codes = np.array(codes, np.uint64)[order]
        # most strings are no piece, and a look into this table tells so for nearly all of them
        self.maybe = np.zeros(1 << 21, bool)
        self.maybe[(self.codes * _SPREAD) >> _TOP] = True
        self.order = np.array([i for i, _ in pieces.values()], np.int32)[order]
        self.scores = np.array([x for _, x in pieces.values()])[order]
        self.known: dict[str, bytes] = {}

    @classmethod
    def load(cls, path: str) -> Pieces:
        """Read a model file with byte pieces; only the machine that calls this needs the file."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(f"{path} has no byte pieces, so it can't encode every text")
        scores = log_probabilities(np.array([model.get_score(i) for i in plain])).tolist()
        return cls({model.id_to_piece(i): (i, x) for i, x in zip(plain, scores, strict=True)}, byte_ids)

    def short(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """The same as ``search`` for many distinct words at once, each within one window.

        Nothing is certain there before the end, so the words of one length advance together.
        """
        by_length: dict[int, list[str]] = {}
        for word in words:
            by_length.setdefault(len(word), []).append(word)
        for n, own in by_length.items():
            letters = np.frombuffer("".join(own).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, n).T.astype(np.uint64)
            upto = np.zeros((n + 1, len(own)), np.uint64)
            for i in range(n):
                upto[i + 1] = upto[i] * _BASE + letters[i] + np.uint64(1)
            best, back, ids = np.zeros(upto.shape), np.zeros(upto.shape, np.int64), np.full(upto.shape, -1, np.int32)
            for end in range(1, n + 1):
                best[end], back[end] = best[end - 1] + self.unknown, end - 1
                for begin in range(end - 1, -1, -1):
                    code = upto[end] - upto[begin] * self.powers[end - begin]
                    some = np.flatnonzero(self.maybe[(code * _SPREAD) >> _TOP])
                    at = np.searchsorted(self.codes, code[some]).clip(0, len(self.codes) - 1)
                    total = best[begin][some] + self.scores[at]
                    win = (self.codes[at] == code[some]) & (total >= best[end][some])
                    some = some[win]
                    best[end][some], back[end][some], ids[end][some] = total[win], begin, self.order[at[win]]
            out, at, size = np.zeros((len(own), n), np.int32), np.full(len(own), n), np.zeros(len(own), np.int64)
            whole, every = np.ones(len(own), bool), np.arange(len(own))
            while at.any():
                live = at > 0
                size += live
                out[every[live], n - size[live]] = ids[at[live], every[live]]
                whole &= ~live | (ids[at, every] >= 0)
                at = np.where(live, back[at, every], 0)
            for i, word in enumerate(own):
                yield word, out[i, n - size[i] :].tobytes() if whole[i] else np.fromiter(self.search(word), np.int32).tobytes()

    def search(self, text: str) -> Iterator[int]:
        """Ids of the best pieces of ``text`` (spaces as ``SPACE``), each as soon as it is certain."""
        done, best, back, first = 0, {0: 0.0}, {}, {}
        for end in range(1, len(text) + 1):
            # one unknown character is always possible; of equal sums the longest last piece wins
            top, start = best[end - 1] + self.unknown, end - 1
            for begin in range(end - 1, max(done, end - self.longest) - 1, -1):
                piece = self.pieces.get(text[begin:end])
                if piece and best[begin] + piece[1] >= top:
                    top, start = best[begin] + piece[1], begin
            best[end], back[end] = top, start
            first[end] = end if start == done else first[start]
            while end - done > self.longest:
                ways = {first[i] for i in range(max(done + 1, end - self.longest + 1), end + 1)}
                if len(ways) > 1 or (cut := ways.pop()) > end - self.longest:
                    break
                yield from self.ids(text[done:cut])
                for i in range(done, cut):
                    best.pop(i, None), back.pop(i, None), first.pop(i, None)
                done = cut
                for i in range(done + 1, end + 1):
                    if i in back and back[i] >= done:
                        first[i] = i if back[i] == done else first.get(back[i], i)
        ends, end = [], len(text)
        while end > done:
            ends.append(end)
            end = back[end]
        for end in reversed(ends):
            yield from self.ids(text[done:end])
            done = end

    def ids(self, piece: str) -> list[int]:
        known = self.pieces.get(piece)
        return [known[0]] if known else [self.byte_ids[b] for b in piece.encode("utf-8", "surrogatepass")]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, with one space put before it as the vocabulary expects; an empty text has none."""
        lists = []
        for text in texts:
            parts = []
            for i, plain in enumerate(text.split(SPACE)):
                if i:  # the mark itself can't stand for a space, so it goes as bytes
                    parts.append(_MARK)
                parts += self.part.findall(((SPACE if text and not i else "") + plain).replace(" ", SPACE))
            lists.append(parts)
        if len(self.known) > REMEMBERED:
            self.known = {}
        known = self.known
        known[_MARK] = np.array([self.byte_ids[b] for b in SPACE.encode()], np.int32).tobytes()
        fresh = {p for parts in lists for p in parts if p not in known}
        known.update(self.short([p for p in fresh if len(p) <= self.longest]))
        long = {p: np.fromiter(self.search(p), np.int32).tobytes() for p in fresh if len(p) > self.longest}
        return [np.frombuffer(b"".join([known[p] if p in known else long[p] for p in parts]), np.int32) for parts in lists]

    def decode(self, ids: np.ndarray) -> str:
        text_of = self.text_of
        return b"".join([text_of[i] for i in ids.tolist()])[1:].decode("utf-8", "surrogatepass")


def encoded(docs: DataFrame, model_path: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """``doc_id, ids, n_ids, exact`` of every row; ``exact`` says that decoding the ids gave the same text.

    ``model_path`` defaults to ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``.
    Null and empty texts have no ids.  The columns named in ``keep`` come after the others.
    """
    keep = keep or []
    pieces = Pieces.load(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in chunks(frames):
            ids = pieces.encode(frame["text"].tolist())
            exact = [pieces.decode(i) == t for i, t in zip(ids, frame["text"], strict=True)]
            out = {"doc_id": frame["doc_id"].to_numpy(), "ids": ids, "n_ids": [len(i) for i in ids], "exact": exact}
            yield pd.DataFrame(out | {c: frame[c].to_numpy() for c in keep})

    key = docs.schema["doc_id"].dataType.simpleString()
    kept = "".join(f", `{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select("doc_id", whole_text().alias("text"), *keep).mapInPandas(rows, f"doc_id {key}, ids array<int>, n_ids long, exact boolean{kept}")
