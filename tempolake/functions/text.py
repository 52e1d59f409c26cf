"""Text normalisation for forgiving matches of free-text names and titles.

``norm`` applies Unicode NFC, Unicode default lower-casing, trimming, and
collapses every run of white space to one space.  Spark has no Unicode
normalisation function, so this is a vectorised pandas UDF; callers apply it
to distinct strings only, so its cost follows the vocabulary, not the log.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(s: str | None) -> str | None:
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFC", s).lower().split())


def _normalize_series(values: pd.Series) -> pd.Series:
    return values.map(normalize_text, na_action="ignore")


def norm(c: Column | str) -> Column:
    """NFC, lower case, trimmed, white space collapsed (Arrow-batched)."""
    udf = F.pandas_udf(_normalize_series, "string")
    return udf(F.col(c) if isinstance(c, str) else c)
