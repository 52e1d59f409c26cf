"""Secrets in text, by patterns that stand alone and by parts that belong together.

Three patterns are reported wherever they match.  Other candidates are too weak
alone: a user name, an address of a service, or a run of letters and digits that could be a
key.  These are reported only if a part of another role (identifier, secret,
endpoint) starts within ``scope`` characters, which an interval join over positions finds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempolake.llm.texts import whole_text
from tempolake.session import stored

VALUE = "[A-Za-z0-9+/_.=-]+"
ASSIGN = rf"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?({VALUE})"""
#: A run with a digit and a capital.  Inside an address only long ones count: its path would be confirmed by the address itself.
TOKEN = r"""\b(?=[A-Za-z+/_-]{0,39}[0-9])(?=[a-z0-9+/_-]{0,39}[A-Z])(?=[A-Za-z0-9+/_-]{16})(?<!://[^\x00-\x20"'<>]{0,300})[A-Za-z0-9+/_-]{16,}"""
LONG_KEY = r"\b(?=[A-Za-z+/]{0,39}[0-9])(?=[a-z0-9+/]{0,39}[A-Z])[A-Za-z0-9+/]{32,}"

#: Kind, role, pattern and reported alone, in the order in which kinds of equal start are listed.
KINDS = [
    ("assign", "secret", ASSIGN, True),
    ("access", "identifier", "AKIA[A-Z0-9]{16,}", True),
    ("hex", "secret", "[0-9a-f]{24,}", True),
    ("login", "identifier", r"""(?i)\b(user|username|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""", False),
    ("key", "secret", f"{TOKEN}|{LONG_KEY}", False),
    ("endpoint", "endpoint", r"""\b[a-z][a-z0-9+]{1,15}://[A-Za-z0-9][^\x00-\x20"'<>]*""", False),
]


def match_spans(text: str, pattern: str, value_group: int | None = None, least: int = 0) -> Column:
    """``start, end`` of each match in column ``text``, leftmost first, in code points, end exclusive.

    The pieces between matches and the matches themselves add up to the text, which gives the
    positions.  With ``value_group``, matches whose group is shorter than ``least`` are dropped.
    """
    quoted = pattern.replace("\\", "\\\\").replace("'", "\\'")
    good = "cast(null AS array<boolean>)"
    if value_group:
        good = f"transform(regexp_extract_all({text}, '{quoted}', {value_group}), x -> char_length(x) >= {least})"
    return F.expr(
        f"""CASE WHEN {text} RLIKE '{quoted}' THEN transform(array(struct(
              transform(split({text}, '{quoted}', -1), x -> char_length(x)) AS gap,
              transform(regexp_extract_all({text}, '{quoted}', 0), x -> char_length(x)) AS size,
              {good} AS good)),
            m -> filter(aggregate(sequence(0, size(m.size) - 1),
              named_struct('at', 0, 'out', cast(array() AS array<struct<start: int, end: int, good: boolean>>)),
              (a, i) -> named_struct('at', a.at + m.gap[i] + m.size[i], 'out', concat(a.out, array(named_struct(
                'start', a.at + m.gap[i], 'end', a.at + m.gap[i] + m.size[i], 'good', coalesce(m.good[i], true)))))).out, x -> x.good))[0]
          ELSE cast(array() AS array<struct<start: int, end: int, good: boolean>>) END"""
    )


def _parts(text: str) -> list[Column]:
    """For each kind, its spans as ``start, rank, end``."""

    def ranked(spans: Column, rank: int) -> Column:
        return F.transform(spans, lambda x: F.struct(x["start"].alias("start"), F.lit(rank).alias("rank"), x["end"].alias("end")))

    spans = [match_spans(text, ASSIGN, 2, 6), *[match_spans(text, pattern) for _, _, pattern, _ in KINDS[1:]]]
    return [ranked(x, i).alias(KINDS[i][0]) for i, x in enumerate(spans)]


def find_secrets(docs: DataFrame, scope: int = 200) -> DataFrame:
    """``doc_id, _key, base, spans`` of every row, both arrays of ``start, rank, end`` in order of position.

    ``base`` holds the kinds that are reported alone, ``spans`` also the weak parts that
    others near them confirm.  ``rank`` is the place in ``KINDS``; ``_key`` is a hash of id and text,
    equal for equal rows.
    """
    texts = docs.select("doc_id", whole_text().alias("_text"))
    names = [name for name, *_ in KINDS]
    parts = texts.select("doc_id", F.xxhash64("doc_id", "_text").alias("_key"), *_parts("_text"))
    alone = F.array_sort(F.concat(*[F.col(k[0]) for k in KINDS if k[3]]))
    found = stored(parts.select("doc_id", "_key", alone.alias("base"), F.concat(*names).alias("every")), "secrets-parts")

    ranks = {role: [i for i, k in enumerate(KINDS) if k[1] == role] for role in dict.fromkeys(k[1] for k in KINDS)}
    role = F.coalesce(*[F.when(F.col("p.rank").isin(own), F.lit(r)) for r, own in ranks.items()])
    weak = [i for i, k in enumerate(KINDS) if not k[3]]
    # rows that are equal hold equal parts, so one of them is enough
    single = found.where(F.exists("every", lambda x: x["rank"].isin(weak)) & (F.size("every") > 1)).groupBy("_key").agg(F.first("every").alias("every"))
    part = single.select("_key", F.explode("every").alias("p")).select("_key", "p", role.alias("role"), F.expr(f"p.start div {scope}").alias("cell"))
    near = part.select("_key", F.col("p.start").alias("_at"), F.col("role").alias("_role"), F.explode(F.expr("array(cell - 1, cell, cell + 1)")).alias("cell"))
    joined = part.where(F.col("p.rank").isin(weak)).join(near, ["_key", "cell"])
    linked = joined.where((F.col("role") != F.col("_role")) & (F.abs(F.col("p.start") - F.col("_at")) <= scope))
    linked = linked.groupBy("_key").agg(F.collect_set("p").alias("more"))
    spans = F.when(F.col("more").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "more")))
    return found.join(linked, "_key", "left").select("doc_id", "_key", "base", spans.alias("spans"))


def span_list(spans: str) -> Column:
    """Spans as text, kind:start:end with commas between them."""
    names = F.array(*[F.lit(k[0]) for k in KINDS])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", names[x["rank"]], x["start"], x["end"])), ",")


def secret_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, base_sha256, spans`` of every row; null texts count as empty."""

    def count(kind: int) -> Column:
        return F.size(F.filter("base", lambda x: x["rank"] == kind)).cast("long")

    return find_secrets(docs).select(
        "doc_id", *[count(i).alias(f"n_{k[0]}") for i, k in enumerate(KINDS[:3])],
        F.sha2(span_list("base").cast("binary"), 256).alias("base_sha256"), span_list("spans").alias("spans"),
    )


def masked(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every identifier and secret in ``text`` replaced by ``mask``; endpoints stay.

    Rows and columns stay as they are otherwise, null texts too.  Overlapping spans give one mask.
    """
    found = find_secrets(docs).select("_key", F.filter("spans", lambda x: x["rank"] != len(KINDS) - 1).alias("_spans"))
    # equal rows share a key and spans; only texts with something to mask are looked up
    found = found.where(F.size("_spans") > 0).groupBy("_key").agg(F.first("_spans").alias("_spans")).withColumnRenamed("_key", "_k")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    joined = docs.select(row, "text", F.xxhash64("doc_id", whole_text()).alias("_own")).join(found, F.col("_own") == F.col("_k"), "left")
    quoted = mask.replace("\\", "\\\\").replace("'", "\\'")
    hidden = F.expr(
        f"""CASE WHEN _spans IS NULL THEN text ELSE transform(array(aggregate(_spans,
              named_struct('at', 0, 'out', cast(array() AS array<string>)),
              (a, x) -> CASE WHEN x.end <= a.at THEN a ELSE named_struct('at', x.end, 'out',
                CASE WHEN x.start < a.at THEN a.out ELSE concat(a.out, array(substring(text, a.at + 1, x.start - a.at), '{quoted}')) END) END)),
            a -> concat(array_join(a.out, ''), substring(text, a.at + 1)))[0] END"""
    )
    return joined.select(F.col("row").withField("text", hidden).alias("row")).select("row.*")
