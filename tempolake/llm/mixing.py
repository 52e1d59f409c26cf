"""Interleave sources to target weights by Pfair scheduling.

The corpus is cut into blocks of equal text, about as many as ``slots``.  A source with
weight w owes its k-th block (from zero) between slot k / w, its release, and slot
(k + 1) / w, its deadline.  Filling every slot with the released block of the earliest
deadline meets all deadlines, so at any point of the run each source is less than one
block off its target.

Weights are used as they are over the whole run, so nothing adds up from part to part.  The
order of the blocks has one row per slot and is made in one task; documents never go there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempolake.llm.texts import whole_text
from tempolake.session import stored

#: Rows that one part of a source holds on average, so that no source is ordered in one task.
PART_ROWS = 2_000
#: Weights are whole multiples of one over this; products with block numbers still fit a long.
UNIT = 1 << 40
_LAST = 1 << 60
_NEVER = 1 << 62
_STEPS = 64


def _size(chars: Column | None) -> Column:
    """Characters of a row, and one more so that empty texts take a place, too."""
    return (F.char_length(whole_text()) if chars is None else chars).cast("long") + 1


def weighed(sizes: DataFrame, weights: dict[str, float] | None = None, power: float = 0.7) -> DataFrame:
    """Add ``weight``, the share of ``UNIT`` that each row of ``source, chars`` is to have.

    Without ``weights`` it follows the characters to the ``power``.  With them, sources that
    are not named or not above zero weigh nothing: they come when the others have run out.
    """
    if weights is None:
        weight: Column = F.pow("chars", F.lit(power))
    else:
        pairs = [F.lit(x) for name, w in weights.items() for x in (name, float(w))]
        weight = F.greatest(F.coalesce(F.create_map(*pairs)[F.col("source")], F.lit(0.0)) if pairs else F.lit(1.0), F.lit(0.0))
    every = F.sum("_w").over(Window.partitionBy())
    share = F.when(every > 0, F.col("_w") / every).otherwise(0.0)
    return sizes.withColumn("_w", weight).withColumn(
        "weight", F.when(F.col("_w") > 0, F.greatest(F.round(share * UNIT).cast("long"), F.lit(1))).otherwise(0)
    ).drop("_w")


def schedule(sources: DataFrame) -> DataFrame:
    """``source, block, slot``: the slot of every block, for sources with a ``weight`` (of ``UNIT``) and a number of ``blocks``.

    When a source has run out, the others go on in the same proportion to each other: if no
    block is released, the one with the next release goes on.  The first of equal deadlines
    is that of the source that comes first by name, null before all.
    """
    # one row from here on: the sources
    listed = sources.where("blocks > 0").groupBy().agg(F.array_sort(F.collect_list(F.struct("source", "weight", "blocks"))).alias("s"))
    listed = listed.where(F.size("s") > 0).selectExpr("s", "aggregate(s, 0L, (a, x) -> a + x.blocks) AS n")

    def block(i: str, k: str) -> str:
        """A source's block with its deadline and release; one after its last is never due."""
        times = f"(({k} + 1) * {UNIT} + s[{i}].weight - 1) div s[{i}].weight", f"{k} * {UNIT} div s[{i}].weight"
        due, free = (f"CASE WHEN {k} >= s[{i}].blocks THEN {_NEVER}L WHEN s[{i}].weight = 0 THEN {_LAST}L + {k} ELSE {x} END" for x in times)
        return f"named_struct('due', {due}, 'free', {free}, 'i', {i}, 'k', {k})"

    def turned(blocks: str) -> str:
        """The same blocks with the release before the deadline, which is how they are then sorted, and back."""
        return f"transform({blocks}, x -> named_struct('free', x.free, 'due', x.due, 'i', x.i, 'k', x.k))"

    def back(blocks: str) -> str:
        return f"transform({blocks}, x -> named_struct('due', x.due, 'free', x.free, 'i', x.i, 'k', x.k))"

    turns = "array<struct<i: int, block: bigint, slot: bigint>>"
    chosen = f"coalesce(array_min(filter(a.next, x -> x.free <= a.slot)), {back(f'array(array_min({turned("a.next")}))')}[0])"
    step = f"""transform(array({chosen}), c -> named_struct(
        'next', transform(a.next, x -> CASE WHEN x.i = c.i THEN {block("x.i", "(x.k + 1)")} ELSE x END),
        'slot', a.slot + 1, 'out', concat(a.out, array(named_struct('i', c.i, 'block', c.k, 'slot', a.slot)))))[0]"""
    # Slots are filled in short runs.  Of the released blocks only the first by deadline can have a turn within
    # one, and of the others only those released by its end or first by release; the rest needn't be looked at.
    ready = "array_sort(filter(b.next, x -> x.free <= b.slot))"
    coming = f"array_sort({turned('filter(b.next, x -> x.free > b.slot)')})"
    split = f"transform(array(named_struct('r', {ready}, 'c', {coming})), v -> named_struct('r', v.r, 'c', v.c, 'm', {_STEPS} + size(filter(v.c, x -> x.free <= b.slot + {_STEPS}))))[0]"
    run = f"""transform(array({split}), v -> transform(array(aggregate(sequence(1L, least({_STEPS}L, n - r * {_STEPS})),
            named_struct('next', concat(slice(v.r, 1, {_STEPS}), {back('slice(v.c, 1, v.m)')}), 'slot', b.slot, 'out', cast(array() AS {turns})), (a, j) -> {step})),
          a -> named_struct('next', concat(a.next, slice(v.r, {_STEPS + 1}, size(v.r)), {back('slice(v.c, v.m + 1, size(v.c))')}),
            'slot', a.slot, 'runs', concat(b.runs, array(a.out))))[0])[0]"""
    start = f"named_struct('next', transform(s, (x, i) -> {block('i', '0L')}), 'slot', 0L, 'runs', cast(array() AS array<{turns}>))"
    filled = listed.selectExpr("s", f"explode(aggregate(sequence(0L, (n - 1) div {_STEPS}), {start}, (b, r) -> {run}).runs) AS run")
    return filled.selectExpr("s", "inline(run)").selectExpr("s[i].source AS source", "block", "slot")


def mixed(
    docs: DataFrame, weights: dict[str, float] | None = None, power: float = 0.7, slots: int = 100_000, chars: Column | None = None
) -> DataFrame:
    """``row, block, slot, place`` of every row of ``docs``, ``row`` holding its columns; sort by ``slot`` and ``place``.

    Documents of a source stand in the order of a hash of their id.  A document belongs to
    the block in which it starts, so one longer than a block leaves the next ones to itself.
    Every row is there once, and a null source is a source of its own.  ``chars`` gives the
    length of a text; without it, ``text`` is measured.
    """
    mix = F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", "source", mix.alias("mix"), _size(chars).alias("chars"))
    n = docs.count()
    parts = 1 + n // PART_ROWS
    rows = rows.withColumn("part", F.pmod("mix", F.lit(parts)))
    # one row per source and part, with the characters before it
    sums = stored(rows.groupBy("source", "part").agg(F.sum("chars").alias("chars")), "mixing-parts")
    total = sums.agg(F.sum("chars")).first()[0] or 0
    # there is no use for more blocks than documents
    block = -(-total // max(1, min(slots, n))) or 1
    sources = sums.groupBy("source").agg(F.sum("chars").alias("chars"))
    # the last document of a source starts before its last character
    turns = schedule(weighed(sources, weights, power).withColumn("blocks", F.expr(f"(chars + {block - 1}) div {block}")))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(F.col("source").alias("s"), F.col("part").alias("p"), F.coalesce(F.sum("chars").over(before), F.lit(0)).alias("start"))

    own = Window.partitionBy("source", "part").orderBy("mix", "doc_id", "chars").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("place", F.coalesce(F.sum("chars").over(own), F.lit(0)))
    placed = placed.join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
    placed = placed.withColumn("place", F.col("place") + F.col("start")).withColumn("block", F.expr(f"place div {block}"))
    # a row per slot, so its size is known: ``slots`` and one more for each source
    turns = F.broadcast(turns.toDF("s", "b", "slot"))
    return placed.drop("s").join(turns, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b"))).select("row", "block", "slot", "place")


def mixed_order(docs: DataFrame) -> DataFrame:
    """``doc_id, source, n_chars, block, slot, place`` of every row; ``slot`` then ``place`` give the mixed order."""
    sizes = docs.select("doc_id", "source", F.char_length(whole_text()).cast("long").alias("n_chars"))
    return mixed(sizes, chars=F.col("n_chars")).select("row.*", "block", "slot", "place")
