"""What the text operators share: words, label folds and row chunks."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Row chunks of this many characters keep a Python worker's memory flat under very long texts.
CHUNK_CHARS = 4_000_000


def whole_text(name: str = "text") -> Column:
    """The text, a null one as the empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def fold(key: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its key as text, modulo ``folds`` (a null key counts as empty)."""
    return F.pmod(F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def words_of(text: str) -> list[bytes]:
    """Runs of anything but space and the controls U+0009 to U+000D, as UTF-8 bytes."""
    return text.encode("utf-8", "surrogatepass").split()


def lower_words_of(text: str) -> list[bytes]:
    """The same words with A to Z lower-cased and other letters unchanged."""
    return text.encode("utf-8", "surrogatepass").lower().split()


def chunks(frames: Iterator[pd.DataFrame], column: str = "text", size: int = CHUNK_CHARS) -> Iterator[pd.DataFrame]:
    """Cut Arrow batches into row ranges of about ``size`` characters, one row at least."""
    for frame in frames:
        if len(frame):
            part = frame[column].str.len().fillna(0).cumsum() // size
            for _, rows in frame.groupby(part.to_numpy(), sort=True):
                yield rows
