"""Document fingerprints that show how much two versions of a text share, and which paragraphs differ.

A fingerprint is an invertible Bloom lookup table of the text's paragraphs.  Each
distinct paragraph has a 64-bit digest, which is added to three cells; a cell holds the
number of its digests and their exclusive or.  Subtracting the cells of two fingerprints
cancels the paragraphs that both texts have.  What is left is peeled: a cell with a single
digest gives it away, which frees other cells, until all are empty and the differing
digests are known.  If cells stay full, the tables were too small for the difference,
and larger ones are made of the same digests.

Fingerprints grow with their texts: digests are dealt by their leading bits into groups of
about ten, and each group has its own cells.  The number of groups is a power of two, so
neighbouring groups of a longer text's fingerprint add up to those of a shorter one's, and
:func:`differing` can compare any two stored fingerprints without their texts.  Paragraphs
end at line breaks and at ends of sentences, so a text of one line has parts to compare, too.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempolake.llm.texts import whole_text

#: Cells in each of the three rows of a group: in fingerprints, and in the larger tables tried after them.
PRINT_WIDTH = 5
LARGER_WIDTHS = (16, 40, 100)
#: A group has at most this many digests on average.
GROUP_KEYS = 12
ROUNDS = 8
#: Quantiles of the document ids that the driver holds at most.
MAX_CUTS = 1000

# the low 16 bits of a digest repeat the others in a mixed form, so a sum of several digests shows as none
_CHECK = "({x} & 65535) = (xxhash64(shiftright({x}, 16)) & 65535)"
_EMPTY = "c.n = 0 AND c.x = 0"


def _let(name: str, value: str, body: str) -> str:
    """``body`` with ``value`` computed once under ``name``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def paragraph_keys(text: str) -> Column:
    """Digests of the distinct paragraphs of column ``text``."""
    return F.expr(
        f"""transform(filter(array_distinct(split({text}, '\\\\n+|(?<=[.!?])\\\\x20+')), x -> x != ''),
            x -> {_let("h", "shiftright(xxhash64(x), 16)", "shiftleft(h, 16) | (xxhash64(h) & 65535)")})"""
    )


def group_bits(keys: str) -> Column:
    """How many leading bits of a digest name its group, for a text with these digests."""
    return F.expr(f"CASE WHEN size({keys}) <= {GROUP_KEYS} THEN 0 ELSE int(ceil(log2(size({keys}) / {GROUP_KEYS}D))) END")


def _grouped(keys: str, bits: str) -> str:
    """Digests dealt into groups by their leading bits, in two steps: by the first half of the bits, then by the others."""
    lead = "shiftrightunsigned(shiftrightunsigned(k, 1), 63 - {})"
    half = f"({bits} div 2)"
    rest = f"shiftleft(1, int({bits} - {half}))"
    return f"""flatten(transform(sequence(0, shiftleft(1, int{half}) - 1), i ->
        {_let("part", f"filter({keys}, k -> {lead.format(f'int{half}')} = i)",
              f"transform(sequence(0, {rest} - 1), j -> filter(part, k -> {lead.format(bits)} = i * {rest} + j))")}))"""


def _placed(key: str, width: int, count: str = "1") -> str:
    """A digest with its cell in each of the three rows."""
    cells = ", ".join(f"int({width * row} + pmod(shiftright(h, {20 * row}) & 1048575, {width}))" for row in range(3))
    return _let("h", f"xxhash64({key}, {width})", f"named_struct('n', {count}, 'x', {key}, 'c', array({cells}))")


def _cells(keys: str, width: int) -> str:
    """The cells of one group's digests, row after row."""
    own = _let("g", f"filter(p, k -> k.c[j div {width}] = j)", "named_struct('n', size(g), 'x', aggregate(g, 0L, (a, k) -> a ^ k.x))")
    return _let("p", f"transform({keys}, k -> {_placed('k', width)})", f"transform(sequence(0, {3 * width - 1}), j -> {own})")


def _peeled(left: str, right: str, width: int) -> str:
    """Digests that only one of two groups of cells has, with a count of 1 (left) or -1 (right); null if the cells can't tell."""
    start = f"""named_struct('cells', zip_with({left}, {right}, (a, b) -> named_struct('n', a.n - b.n, 'x', a.x ^ b.x)),
        'found', cast(array() AS array<struct<n: int, x: bigint>>), 'open', true)"""
    single = f"array_distinct(filter(s.cells, c -> abs(c.n) = 1 AND {_CHECK.format(x='c.x')}))"
    less = _let("g", f"filter(p, k -> k.c[j div {width}] = j)",
                "named_struct('n', c.n - aggregate(g, 0, (a, k) -> a + k.n), 'x', aggregate(g, c.x, (a, k) -> a ^ k.x))")
    # a round without single digests is the last one
    stuck = "named_struct('cells', s.cells, 'found', s.found, 'open', false)"
    turn = _let("f", single, f"""CASE WHEN size(f) = 0 THEN {stuck} ELSE named_struct(
        'cells', {_let("p", f"transform(f, c -> {_placed('c.x', width, 'c.n')})",
                       f"transform(s.cells, (c, j) -> CASE WHEN {_EMPTY} THEN c ELSE {less} END)")},
        'found', concat(s.found, f), 'open', true) END""")
    return f"aggregate(sequence(1, {ROUNDS}), {start}, (s, r) -> CASE WHEN s.open THEN {turn} ELSE s END, s -> CASE WHEN forall(s.cells, c -> {_EMPTY}) THEN s.found END)"


def as_text(cells: str) -> Column:
    """A fingerprint as text: four hex digits of the count and sixteen of the digests for each cell."""
    return F.expr(f"lower(array_join(transform(flatten({cells}), c -> concat(lpad(hex(c.n), 4, '0'), lpad(hex(c.x), 16, '0'))), ''))")


def _differences(left: str, right: str) -> Column:
    """Digests that only one of two texts has, from columns ``<side>`` (digests), ``<side>_bits``, ``<side>_groups`` and ``<side>_cells``.

    The fingerprints are subtracted as they are.  If one text has fewer groups, its fingerprint is
    first made anew with as many as the other's.  Only groups whose difference doesn't fit go on to
    larger tables.  Each of these places digests anew; about one group in ten million is full in
    the last one, too, and is then compared digest by digest.
    """
    def side(name: str, other: str) -> str:
        smaller = f"{name}_bits < {other}_bits"
        groups = f"CASE WHEN {smaller} THEN {_grouped(name, f'{other}_bits')} ELSE {name}_groups END"
        cells = f"CASE WHEN {smaller} THEN transform(g, k -> {_cells('k', PRINT_WIDTH)}) ELSE {name}_cells END"
        return _let("g", groups, f"zip_with(g, {cells}, (k, c) -> named_struct('keys', k, 'cells', c))")

    larger = ", ".join(_peeled(_cells("a.keys", w), _cells("b.keys", w), w) for w in LARGER_WIDTHS)
    one_by_one = """concat(transform(array_except(a.keys, b.keys), x -> named_struct('n', 1, 'x', x)),
        transform(array_except(b.keys, a.keys), x -> named_struct('n', -1, 'x', x)))"""
    found = f"coalesce({_peeled('a.cells', 'b.cells', PRINT_WIDTH)}, {larger}, {one_by_one})"
    return F.expr(f"flatten(zip_with({side(left, right)}, {side(right, left)}, (a, b) -> {found}))")


def differing(left: str, right: str) -> Column:
    """Paragraph digests that only one of two stored fingerprints has: structs of ``n`` (1: left, -1: right) and ``x``.

    The longer fingerprint's groups are added up to as many as the other has.  Null if the texts
    differ by more than the cells can tell; :func:`text_fingerprints` then makes larger tables.
    """
    row = 3 * PRINT_WIDTH

    def summed(own: str, other: str) -> str:
        at = "substring({text}, int(20 * ((i * r + q) * {row} + j) + {skip}), {n})"
        count = f"int(conv({at.format(text=own, row=row, skip=1, n=4)}, 16, 10))"
        digest = f"bigint(conv({at.format(text=own, row=row, skip=5, n=16)}, 16, -10))"
        cell = _let("g", f"transform(sequence(0, r - 1), q -> named_struct('n', {count}, 'x', {digest}))",
                    "named_struct('n', aggregate(g, 0, (a, c) -> a + c.n), 'x', aggregate(g, 0L, (a, c) -> a ^ c.x))")
        groups = f"int(least(length({own}), length({other})) div {20 * row})"
        return _let("r", f"int(greatest(1, length({own}) div length({other})))",
                    f"transform(sequence(0, {groups} - 1), i -> transform(sequence(0, {row - 1}), j -> {cell}))")

    return F.expr(f"flatten(zip_with({summed(left, right)}, {summed(right, left)}, (a, b) -> {_peeled('a', 'b', PRINT_WIDTH)}))")


def likeness(left: str, right: str, differences: str) -> Column:
    """Shared paragraphs of two texts over all their distinct ones, 0 to 1; 1 if neither has any."""
    both, apart = f"(size({left}) + size({right}))", f"size({differences})"
    return F.expr(f"CASE WHEN {both} = 0 THEN 1D ELSE ({both} - {apart}) / double({both} + {apart}) END")


def _in_ranges(texts: DataFrame, rows_per_part: int) -> DataFrame:
    """Add ``_part``: ranges of ``doc_id``, counted upwards, of about ``rows_per_part`` rows each; -1 for null ids.

    Up to ``MAX_CUTS`` cuts stand at quantiles of the ids, so gaps and far-off ids don't fill one range.
    In larger tables each piece between two cuts is divided evenly.
    """
    parts = max(1, texts.count() // rows_per_part)
    pieces = min(parts, MAX_CUTS)
    cuts = sorted(set(texts.approxQuantile("doc_id", [i / pieces for i in range(pieces + 1)], 0.2 / pieces)))
    known = F.coalesce("doc_id", F.lit(0)).cast("double")
    if len(cuts) < 3:
        placed, part = texts, F.lit(0)
    else:
        splits = [float("-inf"), *cuts[1:-1], float("inf")]
        placed = Bucketizer(splits=splits, inputCol="_id", outputCol="_piece").transform(texts.withColumn("_id", known))
        even, at = -(-parts // pieces), (F.col("_piece") + 1).cast("int")
        low, high = F.element_at(F.lit(cuts[:-1]), at), F.element_at(F.lit(cuts[1:]), at)
        inside = F.floor((F.col("_id") - low) / (high - low) * even)
        part = F.col("_piece") * even + F.greatest(F.lit(0), F.least(inside, F.lit(even - 1)))
    return placed.select(*texts.columns, F.when(F.col("doc_id").isNull(), -1).otherwise(part).cast("long").alias("_part"))


def with_next_text(docs: DataFrame, rows_per_part: int = 1024) -> DataFrame:
    """``doc_id, text, next_text``: beside each text, that of the next smaller ``doc_id``; after the smallest comes the largest.

    Rows of one id are ordered by text, and null ids come last.  Ids are cut into ranges of like row
    counts, so a text moves once, next to its neighbours; only the first text of each range moves again.
    """
    texts = _in_ranges(docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text")), rows_per_part)

    heads = texts.groupBy("_part").agg(F.max("doc_id").alias("_head"))
    # a row per range: two numbers each, in one task
    down = Window.orderBy(F.desc("_part"))
    top = F.first(F.struct("_part", "_head")).over(down)
    heads = heads.select(F.col("_part").alias("_of"), F.coalesce(F.lead(F.struct("_part", "_head")).over(down), top).alias("_n"))
    same = F.col("doc_id").eqNullSafe(F.col("_n._head")) & (F.col("_part") == F.col("_n._part"))
    follow = texts.join(heads, same).groupBy("_of").agg(F.min("text").alias("_follow"))

    order = Window.partitionBy("_part").orderBy(F.desc_nulls_last("doc_id"), "text")
    beside = texts.withColumn("next_text", F.lead("text").over(order))
    joined = beside.join(follow, F.col("_part") == F.col("_of"))
    return joined.select("doc_id", "text", F.coalesce("next_text", "_follow").alias("next_text"))


def text_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited version, and how alike they and the next text's are.

    The edited text has its last third replaced by as many characters from the start of the next text
    (all of it, if shorter).  Returns ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next, dropped, added``; the last two are the digests of
    paragraphs that only the text or only the edited one has.  Null texts count as empty.
    """
    rows = with_next_text(docs).withColumn("n_chars", F.char_length("text").cast("long"))
    rows = rows.withColumn("edited", F.expr("concat(substring(text, 1, int(n_chars - n_chars div 3)), substring(next_text, 1, int(n_chars div 3)))"))
    rows = rows.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        paragraph_keys("text").alias("own"), paragraph_keys("edited").alias("changed"), paragraph_keys("next_text").alias("next"),
    )
    sides = ("own", "changed", "next")
    rows = rows.withColumns({f"{s}_bits": group_bits(s) for s in sides})
    rows = rows.withColumns({f"{s}_groups": F.expr(_grouped(s, f"{s}_bits")) for s in sides})
    rows = rows.withColumns({f"{s}_cells": F.expr(f"transform({s}_groups, k -> {_cells('k', PRINT_WIDTH)})") for s in sides})
    rows = rows.withColumns({"edits": _differences("own", "changed"), "others": _differences("own", "next")})
    return rows.select(
        "doc_id", "n_chars", "edited_sha256", as_text("own_cells").alias("fingerprint"), as_text("changed_cells").alias("edited_fingerprint"),
        likeness("own", "changed", "edits").alias("near_edited"), likeness("own", "next", "others").alias("near_next"),
        F.expr("transform(filter(edits, d -> d.n = 1), d -> d.x)").alias("dropped"),
        F.expr("transform(filter(edits, d -> d.n = -1), d -> d.x)").alias("added"),
    )
