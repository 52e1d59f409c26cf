"""Near-duplicate documents by SimHash.

Fingerprints are 64 bits.  Two that differ in at most ``distance`` bits agree on all
but ``distance`` of any blocks the bits are split into, so close pairs meet in a
join on the remaining blocks and only those pairs are compared.  Equal
fingerprints are one node from the start, whatever the number of copies.

A block value shared by more than ``crowd`` fingerprints is not paired out.  Its
fingerprints each name all values within half the distance; two fingerprints that
name a common value are close, and each value is named by a bounded number of them.
Both ways give the same groups; only their cost differs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempolake.llm.texts import lower_words_of, whole_text
from tempolake.operators.graph import connected_components
from tempolake.session import stored

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str, shingle: int = 3) -> int:
    """SimHash over shingles of lower-case words (all words if there are fewer), as a signed 64-bit number.

    A bit is set if more than half of the shingles' XXH64 values (seed 42), repeats
    included, have it set.  A text without words gives zero.
    """
    words = lower_words_of(text)
    if not words:
        return 0
    if len(words) < shingle:
        words, shingle = [b" ".join(words)], 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(s), 42) for s in zip(*(words[i:] for i in range(shingle)))], np.uint64)
    columns = hashes.astype(">u8").view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(columns[:, i], minlength=256) @ _BITS for i in range(8)])
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def with_fingerprint(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, fp`` of every row."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select("doc_id", of(whole_text()).alias("fp"))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def block_masks(distance: int) -> list[int]:
    """Masks of block sets of which any two 64-bit values within ``distance`` agree on at least one."""
    n = distance + 3
    edges = [round(i * 64 / n) for i in range(n + 1)]
    blocks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    return [_signed(sum(kept)) for kept in combinations(blocks, 3)]


def close_links(prints: DataFrame, distance: int = 2, crowd: int = 50) -> DataFrame:
    """Links ``src, dst`` between distinct fingerprints ``fp`` that join all close ones into the same components."""
    if distance % 2 or distance < 0:
        raise ValueError("distance must be even")
    masks = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(m).alias("m")) for i, m in enumerate(block_masks(distance))])
    keys = prints.select("fp", F.explode(masks).alias("b")).select(
        "fp", F.col("b.i").alias("i"), F.col("fp").bitwiseAND(F.col("b.m")).alias("key")
    )
    sizes = keys.groupBy("i", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = stored(keys.join(sizes, ["i", "key"]), "simhash-blocks")

    left, right = (met.where(F.col("n") <= crowd).select("i", "key", F.col("fp").alias(c)) for c in ("src", "dst"))
    near = F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= distance
    pairs = left.join(right, ["i", "key"]).where((F.col("src") < F.col("dst")) & near).select("src", "dst")

    crowded = met.where(F.col("n") > crowd).select("fp").distinct()
    for _ in range(distance // 2):
        flips = F.array(F.lit(0), *[F.lit(_signed(1 << b)) for b in range(64)])
        start = "value" if "value" in crowded.columns else "fp"
        crowded = crowded.select("fp", F.explode(flips).alias("_f"), F.col(start).alias("_v")).select(
            "fp", F.col("_v").bitwiseXOR(F.col("_f")).alias("value")
        )
    if distance:
        named = crowded.groupBy("value").agg(F.collect_set("fp").alias("fps")).where(F.size("fps") > 1)
        stars = named.select(F.array_min("fps").alias("src"), F.explode("fps").alias("dst")).where("src < dst")
        pairs = pairs.unionByName(stars)
    return pairs.distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, distance: int = 2, crowd: int = 50) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row.

    Fingerprints link at ``distance`` or fewer differing bits; ``component_id`` is the
    smallest ``doc_id`` that links reach, the document itself included.  Null and
    empty texts have fingerprint zero, which links like any other.  Null ids get
    the smallest id of their group, or null if it has none.
    """
    rows = stored(with_fingerprint(docs, shingle), "simhash-prints")
    prints = rows.groupBy("fp").agg(F.min("doc_id").alias("first"))
    parts = connected_components(close_links(prints, distance, crowd)).withColumnRenamed("node", "fp")
    named = prints.join(parts, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = named.join(smallest, "component").select("fp", "component_id")
    return rows.join(classes, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
