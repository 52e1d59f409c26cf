"""Prefix trie of conversations: which openings they share, and what sharing them saves.

A node is a sequence of first turns, and the conversations that start with it are its
members.  Turns are hashed and laid out in positional columns, a block of ``WIDTH`` turns
a row, so that one ``ROLLUP`` over the columns counts the nodes of every depth at once.
Rows of later blocks carry the node in which their previous block ended; as that is a
grouping key, too, one statement covers conversations of any length.

Sums over subtrees need no walk through the tree: a node's words and leaves are booked
on its smallest member, and a second ``ROLLUP`` adds up what is booked on the members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempolake.session import stored

#: Turns in one block of columns.
WIDTH = 8
#: Conversation ids that one row carries on its way to a node's digest.
RUN = 50_000

_WORDS = r"[^\x20\x09-\x0D]+"
_TURNS = [f"t{i}" for i in range(WIDTH)]


def _zero() -> Column:
    return F.lit(0).cast("long")


def numbered(turns: DataFrame) -> DataFrame:
    """``conv_id, place, x, y, words, at`` per turn.

    ``place`` counts from 0, and ``x`` and ``y`` are two hashes of place, role and text.
    ``at`` is the node before the turn: the exclusive or of the hashes so far, which differ
    by place, and the number of words so far.  Conversations are cut into range chunks, so
    that a very long one is spread over tasks; each chunk continues one conversation at
    most, and what it needs to know of the part before is broadcast.
    """
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("text", "role"))
    slim = turns.where("conv_id is not null").select(
        "conv_id",
        "turn",
        F.xxhash64(role, text).alias("x"),
        F.xxhash64(F.lit(1), text, role).alias("y"),
        F.regexp_count(text, F.lit(_WORDS)).cast("long").alias("words"),
    )
    order = [F.col("turn").asc_nulls_first(), F.col("x"), F.col("y")]
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = stored(slim.repartitionByRange(parts, "conv_id", *order).withColumn("chunk", F.spark_partition_id()), "prefix-turns")

    own = Window.partitionBy("chunk", "conv_id").orderBy(*order)
    so_far = own.rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    sizes = cut.groupBy("chunk", "conv_id").agg(F.count(F.lit(1)).alias("n"))
    before = F.broadcast(sizes.withColumn("before", F.sum("n").over(earlier)).where("before is not null").drop("n"))

    def placed(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("_row", F.row_number().over(own) - 1).join(before, ["chunk", "conv_id"], "left")
        rows = rows.withColumn("place", F.col("_row") + F.coalesce("before", _zero()))
        return rows.withColumns({h: F.xxhash64("place", h) for h in "xy"})

    def summed(over: Window | None = None, prefix: str = "") -> dict[str, Column]:
        sums = {"x": F.bit_xor(f"{prefix}x"), "y": F.bit_xor(f"{prefix}y"), "words": F.sum(f"{prefix}words")}
        return {k: F.coalesce(v.over(over), _zero()) if over else v for k, v in sums.items()}

    continued = placed(cut.join(F.broadcast(before.select("conv_id").distinct()), "conv_id", "left_semi"))
    ends = continued.groupBy("chunk", "conv_id").agg(*[v.alias(f"_{k}") for k, v in summed().items()])
    carried = ends.select("chunk", "conv_id", *[v.alias(f"c{k}") for k, v in summed(earlier, "_").items()])
    rows = placed(cut).withColumns({f"o{k}": v for k, v in summed(so_far).items()}).join(F.broadcast(carried), ["chunk", "conv_id"], "left")
    at = F.struct(
        *[F.col(f"o{h}").bitwiseXOR(F.coalesce(f"c{h}", _zero())).alias(h) for h in "xy"],
        (F.col("owords") + F.coalesce("cwords", _zero())).alias("words"),
    )
    return rows.select("conv_id", "place", "x", "y", "words", at.alias("at"))


def _rolled(rows: DataFrame, measures: dict[str, str]) -> DataFrame:
    """All nodes of all blocks with ``measures`` over their members.

    ``x, y`` name the node and ``px, py`` its parent; ``words`` counts its last turn and
    ``above`` the turns before.
    """
    turns, sums = ", ".join(_TURNS), ", ".join(f"{sql} AS {name}" for name, sql in measures.items())
    nodes = rows.sparkSession.sql(
        f"SELECT block, at, {turns}, {WIDTH} - bit_count(grouping_id()) AS level, {sums} FROM {{rows}} GROUP BY block, at, ROLLUP ({turns})",
        rows=rows,
    )
    # the columns after a conversation's end are empty and make no nodes; a later block's top stands in the block before
    nodes = nodes.where(f"level = 0 AND block = 0 OR level > 0 AND array({turns})[level - 1] IS NOT NULL")
    last = F.coalesce(*[F.col(t) for t in _TURNS[::-1]])

    def total(name: str) -> Column:
        return reduce(Column.bitwiseXOR, [F.coalesce(F.col(f"{t}.{name}"), _zero()) for t in _TURNS], F.col(f"at.{name}"))

    words = F.coalesce(last["words"], _zero())
    through = reduce(Column.__add__, [F.coalesce(F.col(f"{t}.words"), _zero()) for t in _TURNS], F.col("at.words"))
    return nodes.select(
        *[total(h).alias(h) for h in "xy"],
        *[F.when(F.col("level") > 0, total(h).bitwiseXOR(last[h])).alias(f"p{h}") for h in "xy"],
        (F.col("block") * WIDTH + F.col("level")).cast("long").alias("depth"),
        words.alias("words"),
        (through - words).alias("above"),
        *measures,
    )


def id_digests(ends: DataFrame) -> DataFrame:
    """``x, y, digest``: SHA-256 of the ascending, comma-joined ids of each node in ``ends`` (``x, y, conv_id``).

    Ids are sorted in range chunks and joined into runs there.  A digest can only be fed
    in order, so one task takes a node's runs, one at a time and in little memory.
    """
    parts = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            new = (frame["x"].diff() != 0) | (frame["y"].diff() != 0)
            group = new.cumsum() * (len(frame) // RUN + 1) + frame.groupby(new.cumsum()).cumcount() // RUN
            ids = frame["conv_id"].astype(str)
            yield frame.assign(ids=ids).groupby(group, sort=False).agg(x=("x", "first"), y=("y", "first"), start=("conv_id", "first"), ids=("ids", ",".join))

    def digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for frame in frames:
            out = []
            for x, y, ids in zip(frame["x"], frame["y"], frame["ids"], strict=True):
                if (x, y) == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    out.append((*node, state.hexdigest()))
                node, state = (x, y), hashlib.sha256(ids.encode())
            yield pd.DataFrame(out, columns=["x", "y", "digest"])
        if node:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=["x", "y", "digest"])

    by_id = ends.repartitionByRange(parts, "x", "y", "conv_id").sortWithinPartitions("x", "y", "conv_id")
    joined = by_id.mapInPandas(runs, "x long, y long, start long, ids string")
    return joined.repartition("x", "y").sortWithinPartitions("x", "y", "start").mapInPandas(digests, "x long, y long, digest string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns; a turn is its role and text, null ones being empty.

    Turns of a conversation are ordered by ``turn``, a null one first and equal ones by a
    hash of their content.  ``conversations`` may name further ``conv_id`` values, without
    turns: these are members of the root alone.  Rows without a ``conv_id`` are left out,
    other columns are ignored, and without any conversation there is no node.

    ``conv_id`` is the smallest member and names the node together with ``depth``;
    ``parent_conv_id`` is the parent's (null at the root); ``n_convs`` counts members,
    ``n_children`` next turns and ``n_leaves`` childless nodes of the subtree;
    ``saved_tokens`` are the words that a cache of all prefixes saves below and at the
    node; ``ends_sha256`` digests the ids of conversations that end here.
    """
    places = stored(numbered(turns), "prefix-places")
    turn = F.struct("x", "y", "words")
    rows = places.withColumn("block", F.expr(f"place div {WIDTH}")).groupBy("conv_id", "block").agg(
        F.max(F.when(F.col("place") % WIDTH == 0, F.col("at"))).alias("at"),
        *[F.max(F.when(F.col("place") % WIDTH == i, turn)).alias(name) for i, name in enumerate(_TURNS)],
    )
    whole = places.groupBy("conv_id").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"), F.sum("words").alias("all_words"))
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select("conv_id").distinct()
        silent = ids.join(whole, "conv_id", "left_anti")
        whole = whole.unionByName(silent.select("conv_id", *[_zero().alias(c) for c in ("x", "y", "all_words")]))
        top = F.struct(*[_zero().alias(c) for c in ("x", "y", "words")])
        rows = rows.unionByName(silent.select("conv_id", _zero().alias("block"), top.alias("at")), allowMissingColumns=True)
    rows, whole = stored(rows, "prefix-blocks"), stored(whole, "prefix-conversations")

    # nodes with the number of their children, and what each conversation is the smallest member of
    nodes = _rolled(rows, {"member": "min(conv_id)", "n_convs": "count(*)"})
    nodes = stored(nodes, "prefix-nodes")
    below = nodes.where("px is not null").groupBy(F.col("px").alias("x"), F.col("py").alias("y")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(below, ["x", "y"], "left").fillna(0, ["n_children"]), "prefix-children")
    booked = nodes.groupBy(F.col("member").alias("conv_id")).agg(
        F.sum("words").alias("own_words"), F.min("above").alias("start"), F.sum((F.col("n_children") == 0).cast("long")).alias("leaves")
    )
    members = whole.join(booked, "conv_id", "left").select(
        "conv_id",
        (F.col("all_words") - F.coalesce("own_words", _zero())).alias("again"),
        F.coalesce("leaves", _zero()).alias("leaves"),
        F.coalesce("start", _zero()).alias("start"),
    )
    sums = _rolled(rows.join(members, "conv_id"), {"again": "sum(again)", "n_leaves": "sum(leaves)", "first": "min(struct(conv_id, start))"})

    # of each member's words those above the node aren't saved by it, nor those that its smallest member brought
    saved = F.col("again") - F.col("n_convs") * F.col("above") + F.col("above") - F.col("first.start")
    full = nodes.join(sums.select("x", "y", "again", "n_leaves", "first"), ["x", "y"]).withColumn("saved_tokens", saved)
    full = full.join(id_digests(whole.select("x", "y", "conv_id")), ["x", "y"], "left")
    parents = nodes.select(F.col("x").alias("px"), F.col("y").alias("py"), F.col("member").alias("parent_conv_id"), "n_children")
    found = with_parents(stored(full, "prefix-sums"), parents)
    return found.select(
        F.col("member").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def with_parents(nodes: DataFrame, parents: DataFrame, crowded: int = 1000) -> DataFrame:
    """Add ``parent_conv_id``.  The ``crowded`` nodes with most children are broadcast, so that no task gets all children of one."""
    most = parents.orderBy(F.desc("n_children"), "px", "py").limit(crowded).drop("n_children")
    near = nodes.join(F.broadcast(most), ["px", "py"], "left")
    rest = near.where("parent_conv_id is null and px is not null").drop("parent_conv_id")
    far = rest.join(parents.drop("n_children"), ["px", "py"])
    return near.where("parent_conv_id is not null or px is null").unionByName(far)
