"""Later raw deliveries: validate, parse and merge them into the catalog and the fact.

A log delivery is a set of text lines (normally one JSON event each); a
catalog delivery is a set of whole files (normally one JSON song record
each).  Lines and files are validated with a single status each; only
``'ok'`` ones feed the lake, the others go to a quarantine with their reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempolake import schemas
from tempolake.functions import jsonvalues as jv
from tempolake.operators.rows import keep_rows
from tempolake.plans import star

# JSON kinds a string field accepts as its JSON text, per feed.
LOG_TEXT_KINDS = ("string", "integer", "number", "boolean")
CATALOG_TEXT_KINDS = ("string", "integer", "number")

LOG_INTEGER_FIELDS = ["sessionId", "itemInSession", "status", "registration"]
CATALOG_NUMBER_FIELDS = ["year", "num_songs", "duration", "artist_latitude", "artist_longitude"]


# ---------------------------------------------------------------- log lines


_LOG_FIELDS = [f.name for f in schemas.EVENT_FIELDS.fields]


def _line_doc(lines: DataFrame, digits_as_integers: bool = False) -> DataFrame:
    """Lines with their parsed variant, the single-object flag and every field's value and kind.

    With ``digits_as_integers``, text made only of digits counts as an integer in integer fields.
    """
    parsed = lines.withColumn("_doc", jv.parse("line"))
    flagged = parsed.withColumns(
        {"_one": jv.is_single_object("line", F.col("_doc")), "_blank": jv.is_blank("line")}
    )
    # fields of anything but one object count as absent
    obj = flagged.withColumn("_obj", F.when(F.col("_one"), F.col("_doc")))
    fields = jv.with_fields(obj, "_obj", _LOG_FIELDS)
    if not digits_as_integers:
        return fields
    kinds = {}
    for name in ["ts", *LOG_INTEGER_FIELDS]:
        text, kind = F.try_variant_get(F.col(f"_fv_{name}"), "$", "string"), F.col(f"_fk_{name}")
        digits = (kind == "string") & text.rlike(r"^-?[0-9]+\z") & text.try_cast("bigint").isNotNull()
        kinds[f"_fk_{name}"] = F.when(digits, "integer").otherwise(kind)
    return fields.withColumns(kinds)


def _line_status() -> Column:
    def k(name: str) -> Column:
        return F.col(f"_fk_{name}")

    bad_int = F.lit(False)
    for f in LOG_INTEGER_FIELDS:
        bad_int = bad_int | (k(f).isNotNull() & (k(f) != "null") & (k(f) != "integer"))
    bad_len = k("length").isNotNull() & (k("length") != "null") & ~k("length").isin("integer", "number")
    return (
        F.when(F.col("_blank"), "empty")
        .when(~F.col("_one"), "malformed")
        .when(k("ts").isNull() | (k("ts") != "integer"), "bad_ts")
        .when(bad_int | bad_len, "bad_type")
        .otherwise("ok")
    )


def validate_log_lines(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """One status per line: empty, malformed, bad_ts, bad_type or ok (the first that applies)."""
    d = _line_doc(lines)
    cols = ["src_path", "line_no", _line_status().alias("status")]
    if keep_line:
        cols += ["arrived_at", "line"]
    return d.select(*cols)


def parse_log_lines(lines: DataFrame, with_status: bool = False) -> DataFrame:
    """Non-blank lines as typed events; a line that is not one JSON object gives null fields.

    ``with_status`` adds ``arrived_at`` and the validation verdict as ``line_status``.
    """
    d = _line_doc(lines).where(~F.col("_blank"))
    typed = [jv.typed_from("line", f.name, f.dataType, LOG_TEXT_KINDS).alias(f.name) for f in schemas.EVENT_FIELDS.fields]
    cols = ["src_path", "line_no", *typed]
    if with_status:
        cols += ["arrived_at", _line_status().alias("line_status")]
    return d.select(*cols)


def checked_lines(lines: DataFrame, digits_as_integers: bool = False, also: Sequence[str] = ()) -> DataFrame:
    """Every line with its status, its text, its typed fields and the columns ``also``, from one parse.

    Jobs that need the verdicts, the quarantine and the events of one
    delivery store this once and read the parts from it.
    """
    d = _line_doc(lines, digits_as_integers)
    typed = [jv.typed_from("line", f.name, f.dataType, LOG_TEXT_KINDS).alias(f.name) for f in schemas.EVENT_FIELDS.fields]
    return d.select("src_path", "line_no", "arrived_at", "line", *also, _line_status().alias("line_status"), *typed)


def events_of(checked: DataFrame) -> DataFrame:
    """Typed events of the ``'ok'`` lines of ``checked_lines``, with file, line number and arrival."""
    ok = keep_rows(checked, F.col("line_status") == "ok")
    return ok.select("src_path", "line_no", *schemas.EVENT_COLUMNS, "arrived_at")


def quarantine_of(checked: DataFrame) -> DataFrame:
    """Rejected lines of ``checked_lines`` with their status and original text."""
    bad = keep_rows(checked, F.col("line_status") != "ok")
    return bad.select("src_path", "line_no", F.col("line_status").alias("status"), "arrived_at", "line")


def delivery_events(lines: DataFrame) -> DataFrame:
    """Typed events of the ``'ok'`` lines, with their file, line number and arrival."""
    parsed = parse_log_lines(lines, with_status=True)
    return keep_rows(parsed, F.col("line_status") == "ok").drop("line_status")


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Rejected lines with their status and original text."""
    return keep_rows(validate_log_lines(lines, keep_line=True), F.col("status") != "ok")


def log_line_field_profile(lines: DataFrame) -> DataFrame:
    """Per top-level key of the object lines: presence, JSON nulls and JSON kinds seen.

    ``n_unparsed`` (non-blank lines that are not one object) is the same on
    every row; it is carried through the aggregation as a null-key group and
    spread by a window over the small per-key result.
    """
    parsed = lines.withColumn("_doc", jv.parse("line"))
    d = parsed.withColumn("_one", jv.is_single_object("line", F.col("_doc"))).where(~jv.is_blank("line"))
    members = F.when(F.col("_one"), F.variant_get(F.col("_doc"), "$", "map<string,variant>"))
    exploded = d.select(F.col("_one"), F.explode_outer(members).alias("field", "value")).where(
        F.col("_one") | F.col("field").isNull()
    )
    k = jv.kind(F.col("value"))
    per_key = exploded.groupBy("field").agg(
        F.count(F.when(F.col("_one"), 1)).alias("n_lines"),
        F.count(F.when(k == "null", 1)).alias("n_null"),
        F.array_join(F.array_sort(F.collect_set(F.when(k != "null", k))), ",").alias("json_types"),
        F.count(F.when(~F.col("_one"), 1)).alias("_unparsed"),
    )
    everything = Window.partitionBy()
    return (
        per_key.withColumn("n_unparsed", F.sum("_unparsed").over(everything))
        .where(F.col("field").isNotNull())
        .select("field", "n_lines", "n_null", "json_types", "n_unparsed")
    )


# ------------------------------------------------------------ catalog files

_LINE_SPLIT = r"\r?\n"


def _records(body: Column) -> Column:
    """The JSON object texts a body holds, or an empty array when it is unreadable.

    A body is readable when it is one object (possibly over several lines) or
    when every non-blank line is one object.
    """
    lines = F.filter(F.split(body, _LINE_SPLIT), lambda x: ~jv.is_blank(x))
    all_objects = F.forall(lines, lambda x: jv.is_single_object(x)) & (F.size(lines) > 0)
    return (
        F.when(jv.is_blank(body), F.array().cast("array<string>"))
        .when(jv.is_single_object(body), F.array(body))
        .when(all_objects, lines)
        .otherwise(F.array().cast("array<string>"))
    )


def _file_status(records: Column, body: Column) -> Column:
    docs = F.transform(records, lambda r: jv.parse(r))

    def no_song_id(d: Column) -> Column:
        return F.coalesce(jv.field_kind(d, "song_id") != "string", F.lit(True))

    def bad_type(d: Column) -> Column:
        bad = F.lit(False)
        for f in CATALOG_NUMBER_FIELDS:
            k = jv.field_kind(d, f)
            bad = bad | (k.isNotNull() & (k != "null") & ~k.isin("integer", "number"))
        return bad

    return (
        F.when(jv.is_blank(body), "empty")
        .when(F.size(records) == 0, "malformed")
        .when(F.exists(docs, no_song_id), "no_song_id")
        .when(F.exists(docs, bad_type), "bad_type")
        .otherwise("ok")
    )


def validate_catalog_files(files: DataFrame, keep_body: bool = False) -> DataFrame:
    """One status per file (empty, malformed, no_song_id, bad_type, ok) and its record count."""
    d = files.withColumn("_records", _records(F.col("body")))
    cols = [
        "src_path",
        _file_status(F.col("_records"), F.col("body")).alias("status"),
        F.size("_records").cast("bigint").alias("n_records"),
    ]
    if keep_body:
        cols += ["arrived_at", "body"]
    return d.select(*cols)


PARSED_CATALOG_COLUMNS = [
    "src_path", "arrived_at", "song_id", "title", "artist_id", "artist_name", "artist_location",
    "artist_latitude", "artist_longitude", "year", "duration", "num_songs",
]


def parse_catalog_files(files: DataFrame, with_status: bool = False) -> DataFrame:
    """One typed song record per JSON object of every readable file."""
    d = files.withColumn("_records", _records(F.col("body")))
    if with_status:
        d = d.withColumn("status", _file_status(F.col("_records"), F.col("body")))
    recs = d.select(
        "src_path", "arrived_at", *(["status"] if with_status else []), F.explode("_records").alias("_rec")
    ).withColumn("_doc", jv.parse("_rec"))
    typed = jv.typed_fields("_rec", F.col("_doc"), schemas.SONG_FIELDS, CATALOG_TEXT_KINDS)
    fields = {f.name: c for f, c in zip(schemas.SONG_FIELDS.fields, typed)}
    out = [F.col("src_path"), F.col("arrived_at"), *[fields[c] for c in PARSED_CATALOG_COLUMNS[2:]]]
    if with_status:
        out.append(F.col("status"))
    return recs.select(*out)


def quarantined_files(files: DataFrame) -> DataFrame:
    """Files whose status is not ``'ok'``, with their body."""
    return keep_rows(validate_catalog_files(files, keep_body=True), F.col("status") != "ok")


def ok_records(files: DataFrame) -> DataFrame:
    """Typed records of the files whose status is ``'ok'`` (each has a song id)."""
    recs = keep_rows(parse_catalog_files(files, with_status=True), F.col("status") == "ok").drop("status")
    return recs.where(F.col("song_id").isNotNull())


def latest_records(recs: DataFrame) -> DataFrame:
    """Per song id, only the records of its latest file (largest arrival, then path)."""
    latest = recs.groupBy(F.col("song_id").alias("_sid")).agg(
        F.max(F.struct("arrived_at", "src_path")).alias("_win")
    )
    won = recs.join(
        latest,
        (F.col("song_id") == F.col("_sid"))
        & (F.col("arrived_at") == F.col("_win.arrived_at"))
        & (F.col("src_path") == F.col("_win.src_path")),
        "inner",
    )
    return won.select(*PARSED_CATALOG_COLUMNS)


def winning_records(files: DataFrame) -> DataFrame:
    """Records of ok files; per song_id only those from its latest file (arrival, then path)."""
    return latest_records(ok_records(files))


def merge_records(catalog: DataFrame, won: DataFrame) -> DataFrame:
    """The catalog with every record of the winning records' song ids replaced by them."""
    ids = won.select(F.col("song_id").alias("_sid")).distinct()
    kept = catalog.join(ids, F.col("song_id") == F.col("_sid"), "left_anti")
    delivered = won.select(*[f.name for f in schemas.SONG_RECORDS.fields])
    return kept.select(*[f.name for f in schemas.SONG_RECORDS.fields]).unionByName(delivered)


def merged_catalog(catalog: DataFrame, files: DataFrame) -> DataFrame:
    """The catalog after a delivery: winning records replace every record of their song ids."""
    return merge_records(catalog, winning_records(files))


def catalog_delivery_diff(catalog: DataFrame, files: DataFrame) -> DataFrame:
    """Each delivered song id as new, changed or unchanged against the current catalog."""
    won = winning_records(files)
    fields = [f.name for f in schemas.SONG_FIELDS.fields]
    current = catalog.select(*fields).distinct()
    cond = None
    for f in fields:
        c = F.col(f"w.{f}").eqNullSafe(F.col(f"c.{f}"))
        cond = c if cond is None else cond & c
    matched = won.alias("w").join(current.alias("c"), cond, "left").select(
        F.col("w.song_id").alias("song_id"), F.col("c.song_id").isNotNull().alias("_same")
    )
    # a winning record equals some current record of its id when any full match exists
    per_record = matched.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.min(F.col("_same").cast("int")).alias("_all_same")
    )
    n_records = won.groupBy(F.col("song_id").alias("_sid")).agg(F.count(F.lit(1)).alias("n_records"))
    known = catalog.where(F.col("song_id").isNotNull()).select(F.col("song_id").alias("_known")).distinct()
    out = n_records.join(per_record, F.col("_sid") == F.col("song_id"), "inner").join(
        known, F.col("_sid") == F.col("_known"), "left"
    )
    kind = (
        F.when(F.col("_known").isNull(), "new").when(F.col("_all_same") == 1, "unchanged").otherwise("changed")
    )
    return out.select(F.col("_sid").alias("song_id"), kind.alias("kind"), "n_records")


# ------------------------------------------------------------- log ingestion


def log_with_events(log: DataFrame, events: DataFrame) -> DataFrame:
    """The log together with delivered events, as log rows."""
    return log.select(*schemas.EVENT_COLUMNS, "src_path").unionByName(events.select(*schemas.EVENT_COLUMNS, "src_path"))


def log_with_delivery(log: DataFrame, lines: DataFrame) -> DataFrame:
    """The log together with the ok events of a delivery, as log rows."""
    return log_with_events(log, delivery_events(lines))


def _null_safe_match(left: str, right: str, cols: list[str]) -> Column:
    cond = None
    for c in cols:
        e = F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
        cond = e if cond is None else cond & e
    return cond


def new_play_keys(log: DataFrame, events: DataFrame) -> DataFrame:
    """Distinct play keys of delivered events that the log does not hold yet."""
    delivered = star.distinct_plays(events)
    loaded = star.distinct_plays(log)
    return delivered.alias("d").join(loaded.alias("l"), _null_safe_match("d", "l", schemas.PLAY_KEY), "left_anti")


def fact_additions(log: DataFrame, events: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Fact rows delivered events add: only plays not already loaded, each once."""
    return star.fact_from_events(new_play_keys(log, events), star.artist_lookup(artists), star.song_lookup(songs))


def delivery_overlap_report(log: DataFrame, lines: DataFrame) -> DataFrame:
    """Per delivered file: lines, ok lines, ok lines the log already holds, and new ones."""
    parsed = parse_log_lines(lines, with_status=True)
    loaded = log.select(*schemas.PLAY_KEY).distinct()
    ok = keep_rows(parsed, F.col("line_status") == "ok")
    known = ok.alias("d").join(loaded.alias("l"), _null_safe_match("d", "l", schemas.PLAY_KEY), "left_semi")
    per_file_ok = ok.groupBy("src_path").agg(F.count(F.lit(1)).alias("n_ok"))
    per_file_known = known.groupBy("src_path").agg(F.count(F.lit(1)).alias("n_known"))
    per_file = lines.groupBy("src_path").agg(
        F.count(F.lit(1)).alias("n_lines"), F.max("arrived_at").alias("arrived_at")
    )
    out = per_file.join(per_file_ok, "src_path", "left").join(per_file_known, "src_path", "left")
    n_ok = F.coalesce("n_ok", F.lit(0)).cast("bigint")
    n_known = F.coalesce("n_known", F.lit(0)).cast("bigint")
    return out.select(
        "src_path", "arrived_at", "n_lines", n_ok.alias("n_ok"), n_known.alias("n_known"), (n_ok - n_known).alias("n_new")
    )
