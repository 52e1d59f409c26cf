"""Language of texts by compression.

Each language has a dictionary of sample text.  A text is compressed once per
dictionary, and the language whose dictionary gives the fewest bytes is the answer;
when the runner-up needs hardly more, the answer isn't accepted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempolake.llm.texts import chunks, fold

#: The language of texts without a letter.
UNKNOWN = "und"

_NO_LETTER = re.compile(r"[\W\d_]+")


def letters_only(text: str) -> bytes:
    """Lower-case letters, with one space for anything between them."""
    return _NO_LETTER.sub(" ", text.lower()).encode("utf-8", "surrogatepass")


@dataclass
class LanguageModel:
    """Sample text by language, the most frequent language first: it wins ties."""

    samples: dict[str, bytes]
    level: int = 6
    #: Long texts are compressed in pieces, so that the dictionary and not the text before explains them.
    piece_bytes: int = 8_192

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        out = []
        for sample in self.samples.values():
            # zstandard takes no dictionary under eight bytes
            words = zstandard.ZstdCompressionDict(sample.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=self.level)
            out.append(zstandard.ZstdCompressor(dict_data=words, write_content_size=False, write_checksum=False, write_dict_id=False))
        return out

    def sizes(self, text: str, compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
        """Bytes of the whole text under each language's dictionary."""
        raw = letters_only(text)
        pieces = [raw[i : i + self.piece_bytes] for i in range(0, len(raw), self.piece_bytes)]
        return np.array([sum(len(c.compress(p)) for p in pieces) for c in compressors], np.int64)


def train_languages(docs: DataFrame, sample_bytes: int = 32_768, docs_per_language: int = 200, slice_chars: int = 500) -> LanguageModel:
    """Learn from ``text`` and ``lang``: slices of about ``docs_per_language`` documents make up a dictionary.

    Documents and the place of a slice are chosen by a hash of the id, so the sample, of
    ``sample_bytes`` a language, stays the same when the table is read again.  Languages with
    few documents give longer slices.  Rows with a null or empty text or a null ``lang`` teach nothing.
    """
    known = docs.where("lang is not null and text != ''").select("doc_id", F.col("lang").cast("string").alias("lang"), "text")
    counts = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    order = sorted(counts, key=lambda name: (-counts[name], name))
    if not order:
        return LanguageModel({})
    rates = known.sparkSession.createDataFrame(
        [(x, min(1.0, docs_per_language / n), max(slice_chars, 2 * sample_bytes // min(n, docs_per_language))) for x, n in counts.items()],
        "_lang string, _rate double, _chars int",
    )
    draw = F.xxhash64(F.col("doc_id").cast("string"), F.lit("sample"))
    # one short row per language
    drawn = known.join(F.broadcast(rates), F.col("lang") == F.col("_lang")).where(F.pmod(draw, F.lit(1 << 20)) < F.col("_rate") * (1 << 20))
    room = F.greatest(F.char_length("text") - F.col("_chars"), F.lit(0)) + 1
    start = F.pmod(F.shiftright(draw, 20), room).cast("int") + 1
    rows = drawn.select("lang", draw.alias("draw"), F.substring("text", start, F.col("_chars")).alias("part")).collect()
    samples = dict.fromkeys(order, b"")
    for row in sorted(rows, key=lambda r: (r["draw"], r["part"])):
        if len(samples[row["lang"]]) < sample_bytes:
            samples[row["lang"]] += letters_only(row["part"]) + b" "
    return LanguageModel({x: s[:sample_bytes] for x, s in samples.items() if s.strip()})


def predict_languages(docs: DataFrame, model: LanguageModel, min_margin: float = 0.02) -> DataFrame:
    """``doc_id, lang_pred, score, margin, accepted`` for every row.

    A byte fewer doubles the odds of a language, and ``score`` is the share of the best one
    (the first learned of equals).  ``margin`` is how much more the runner-up needs, as a share of the best size;
    under ``min_margin`` the answer isn't ``accepted``.  A text that is null or has no
    letter is ``und`` with score 0, and so is every text if nothing was learned.
    """
    names = list(model.samples)

    def predict(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compressors = model.compressors()
        for rows in chunks(frames, "_text"):
            out = []
            for text in rows["_text"]:
                if text is None or not names:
                    out.append((UNKNOWN, 0.0, 0.0, False))
                    continue
                sizes = model.sizes(text, compressors)
                best = int(sizes.argmin())
                more = np.delete(sizes, best) - sizes[best]
                margin = float(more.min() / sizes[best]) if len(more) else 1.0
                out.append((names[best], float(1 / (1 + np.exp2(-more.clip(max=1000)).sum())), margin, margin >= min_margin))
            done = pd.DataFrame(out, columns=["lang_pred", "score", "margin", "accepted"])
            yield done.assign(doc_id=rows["doc_id"].to_numpy())

    text = F.col("text").cast("string")
    texts = docs.select("doc_id", F.when(text.rlike(r"\p{L}"), text).alias("_text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    out = texts.mapInPandas(predict, f"lang_pred string, score double, margin double, accepted boolean, doc_id {id_type}")
    return out.select("doc_id", "lang_pred", "score", "margin", "accepted")


def languages(docs: DataFrame, folds: int = 4, held_out_fold: int = 2) -> DataFrame:
    """Language of every document, by dictionaries that hold no text of the held-out fold."""
    model = train_languages(docs.where(fold("doc_id", folds) != held_out_fold))
    out = predict_languages(docs, model)
    return out.withColumn("held_out", fold("doc_id", folds) == held_out_fold).select(
        "doc_id", "held_out", "lang_pred", "score", "margin", "accepted"
    )
