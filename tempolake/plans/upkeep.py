"""Keep a stored lake current without rebuilding it from the whole history.

Beside its five tables, such a lake stores what they come from: all events by month
(``source_events``), the current catalog records (``source_records``) and each
user's newest event (``newest_events``).  A delivery adds the fact rows of its plays and
works out again only those of songs and artists whose names changed.  The sources are
committed last, so a stopped change is done again in full when it is repeated, and one
that is already in changes nothing.

Fact and ``source_events`` carry the same ``events_id`` in their manifests.  If they don't,
a change was stopped midway, and the next one works out the whole fact again.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempolake import schemas
from tempolake.functions import timeparts as tp
from tempolake.functions.paths import matches_glob
from tempolake.operators.ranking import latest_per_key
from tempolake.operators.rows import keep_rows, maybe_equal
from tempolake.plans import build, deliveries, reports, star
from tempolake.session import stored
from tempolake.sources.lake import Lake, read_csv_report, write_csv_report

MONTH = ["year", "month"]
Months = Sequence[tuple[int | None, int | None]]
REPAIRABLE = ["bad_ts", "bad_type"]
REPORT = "report string, rank int, id string, value long"


def _source_events(events: DataFrame, delivered: bool) -> DataFrame:
    wall = tp.utc_wall_time("ts")
    dated = events.withColumns(
        {"delivered": F.lit(delivered), "year": tp.year_of(wall).cast("int"), "month": tp.month_of(wall).cast("int")}
    )
    return dated.select(*schemas.SOURCE_EVENTS.names)


def _newest(events: DataFrame) -> DataFrame:
    order = ["ts", "level", "firstName", "lastName", "gender"]
    return latest_per_key(star.known_users(events), ["userId"], order, schemas.NEWEST_EVENTS.names)


def _months(events: DataFrame) -> Months:
    """The months of some events: one row each, however many events there are."""
    return [tuple(r) for r in events.select(*MONTH).distinct().collect()]


def _within(months: Months) -> Column:
    """A condition on the partition columns, so that other months are not read."""
    same = [F.col("year").eqNullSafe(F.lit(y).cast("int")) & F.col("month").eqNullSafe(F.lit(m).cast("int")) for y, m in months]
    return reduce(or_, same, F.lit(False))


def _folders(months: Months) -> list[str]:
    null = "__HIVE_DEFAULT_PARTITION__"
    return [f"year={null if y is None else y}/month={null if m is None else m}" for y, m in months]


def start_lake(lake: Lake, catalog: DataFrame, log: DataFrame) -> None:
    """Build the five tables and the sources that later changes need."""
    lake.write("source_records", catalog.withColumn("arrived_at", F.lit(None).cast("timestamp_ntz")))
    # the log is copied where it is: its tasks hold few months each
    events_id = uuid.uuid4().hex
    lake.write("source_events", _source_events(log, delivered=False), MONTH, extra={"events_id": events_id}, rebalance=False)
    events = lake.read("source_events")
    build.rebuild_lake(lake, lake.read("source_records"), events)
    lake.annotate("fact_songplay", events_id=events_id)
    lake.write("newest_events", _newest(events))
    for table in ("rejected_lines", "rejected_files", "loaded_files", "erased_users"):
        lake.write(table, lake.spark.createDataFrame([], schemas.TABLE_SCHEMAS[table]))
    none = lake.spark.createDataFrame([], schemas.FACT_CHANGES)
    lake.write("fact_changes", none, ["delivery"], extra={"fact_version": lake.version("fact_songplay")})


def _add_rows(lake: Lake, table: str, rows: DataFrame) -> None:
    """Add rows that the table doesn't hold yet."""
    new = stored(rows.select(*schemas.TABLE_SCHEMAS[table].names).subtract(lake.read(table)), table)
    if not new.isEmpty():
        lake.write(table, lake.read(table).unionByName(new))


def _write_users(lake: Lake, newest: DataFrame) -> None:
    newest = stored(newest, "newest-events")
    lake.write("dim_user", star.dim_user(newest))
    lake.write("newest_events", newest)


def _in_step(lake: Lake) -> bool:
    """True if the fact comes from the events that are stored now."""
    ids = {lake.manifest(table).get("events_id") for table in ("fact_songplay", "source_events")}
    return len(ids) == 1 and None not in ids


def _with_records(records: DataFrame, delivered: DataFrame) -> DataFrame:
    """Catalog records after a delivery: of each delivered song, those of its latest file so far."""
    file_of = ["song_id", "arrived_at", "src_path"]
    known = records.where(F.col("arrived_at").isNotNull())
    new = delivered.join(known.select(*file_of).distinct(), file_of, "left_anti")
    columns = deliveries.PARSED_CATALOG_COLUMNS
    latest = deliveries.latest_records(known.select(*columns).unionByName(new.select(*columns)))
    first = records.where(F.col("arrived_at").isNull()).join(latest.select("song_id").distinct(), "song_id", "left_anti")
    return first.select(*schemas.SOURCE_RECORDS.names).unionByName(latest.select(*schemas.SOURCE_RECORDS.names))


def _differing(old: DataFrame, new: DataFrame, column: str) -> DataFrame:
    """Values of ``column`` in rows that only one of the two lookups has."""
    both = old.withColumn("_new", F.lit(0)).unionByName(new.withColumn("_new", F.lit(1)))
    single = both.groupBy(*old.columns).agg(F.min("_new").alias("_low"), F.max("_new").alias("_high")).where("_low = _high")
    return stored(single.select(column).distinct(), "differing")


def _split(rows: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose id is among ``ids`` (nulls equal), and the others."""
    same = F.col(ids.columns[0]).eqNullSafe(F.col("_id"))
    return tuple(rows.join(ids.toDF("_id"), same, how) for how in ("left_semi", "left_anti"))


def _update_fact(lake: Lake, new: DataFrame, known: DataFrame, renamed: Sequence[DataFrame], events_id: str) -> None:
    """Add the plays of ``new`` events to the fact, and work out again all rows of songs and artists that changed names.

    ``known`` has at least the stored events that share a play with a new one.
    Other rows can't change: each comes from its play and the names of its song and its artist.
    """
    held, fact = lake.read("source_events"), lake.read("fact_songplay")
    songs, artists = star.song_lookup(lake.read("dim_song")), star.artist_lookup(lake.read("dim_artist"))
    same_songs, same_artists, others, replayed, gone = songs, artists, fact, [], []
    if renamed:
        song_ids, artist_ids = renamed
        changed_songs, same_songs = _split(songs, song_ids)
        changed_artists, same_artists = _split(artists, artist_ids)
        changed_songs, changed_artists = stored(changed_songs, "songs"), stored(changed_artists, "artists")
        events = held.unionByName(new)
        by_title = events.join(changed_songs.select("title").distinct(), F.col("song") == F.col("title"), "left_semi")
        by_name = events.join(changed_artists.select("artist_name").distinct(), F.col("artist") == F.col("artist_name"), "left_semi")
        replayed = [
            star.fact_from_events(star.distinct_plays(by_title), artists, changed_songs),
            star.fact_from_events(star.distinct_plays(by_name), changed_artists, same_songs),
        ]
        of_songs, others = _split(fact, song_ids)
        of_artists, others = _split(others, artist_ids)
        gone = [x.withColumn("delta", F.lit(-1)) for x in (of_songs, of_artists)]
    added = star.fact_from_events(deliveries.new_play_keys(known, new), same_artists, same_songs)
    rows = stored(reduce(DataFrame.unionByName, replayed, added), "fact-rows")
    both = reduce(DataFrame.unionByName, gone, rows.withColumn("delta", F.lit(1)))
    summed = both.groupBy(*fact.columns).agg(F.sum("delta").alias("delta")).where("delta != 0")
    changes, path = lake.store_changes("fact_songplay", summed)
    # months that lose rows are written anew, the others only get theirs
    losing = _months(changes.where("delta < 0"))
    more = changes.where(F.expr("delta > 0") & ~_within(losing)).select("*", F.explode(F.expr("sequence(1, delta)"))).select(*fact.columns)
    if losing:
        more = more.unionByName(others.where(_within(losing))).unionByName(rows.where(_within(losing)))
    if not changes.isEmpty():
        lake.add_rows("fact_songplay", more, _folders(losing), {"events_id": events_id, "changes": [path]})
    elif events_id != lake.manifest("fact_songplay")["events_id"]:
        lake.annotate("fact_songplay", events_id=events_id)


def _add_events(lake: Lake, events: DataFrame, renamed: Sequence[DataFrame] = ()) -> None:
    """Add delivered events that the lake doesn't hold yet; ``renamed`` has the ids of songs and of artists whose names changed."""
    rows = stored(_source_events(events, delivered=True).distinct(), "delivered-events")
    held = lake.read("source_events")
    months = _months(rows)
    known = stored(maybe_equal(held.where(_within(months)), rows, schemas.PLAY_KEY), "known-events")
    new = stored(rows.subtract(known), "new-events")
    some, in_step = not new.isEmpty(), _in_step(lake)
    events_id = uuid.uuid4().hex if some or not in_step else lake.manifest("source_events")["events_id"]
    if not in_step:
        everything = held.unionByName(new)
        kept = {k: lake.manifest("fact_songplay").get(k) for k in ("layout", "build")}
        fact = star.fact_songplay(everything, lake.read("dim_song"), lake.read("dim_artist"))
        lake.write("fact_songplay", fact, MONTH, extra={**kept, "events_id": events_id})
        lake.write("dim_time", star.dim_time(everything), MONTH, extra=kept)
    elif some or renamed:
        _update_fact(lake, new, known, renamed, events_id)
    if some:
        if in_step:
            instants = lake.read("dim_time").where(_within(months)).select("ts")
            lake.add_rows("dim_time", star.dim_time(new).join(instants, "ts", "left_anti"))
        _write_users(lake, _newest(lake.read("newest_events").unionByName(new.select(*schemas.NEWEST_EVENTS.names))))
        lake.add_rows("source_events", new, extra={"events_id": events_id})
    elif not in_step:
        lake.annotate("source_events", events_id=events_id)


def load_delivery(lake: Lake, lines: DataFrame, files: DataFrame | None = None) -> None:
    """Load log lines and catalog files into the lake as it stands.

    All five tables follow: older plays resolve against the new catalog, too.  Rejected
    lines and files go to quarantine tables with their reason.  Events of erased users stay out.
    The order and the grouping of deliveries don't change the result.
    """
    checked = deliveries.checked_lines(lines).join(lake.read("erased_users"), "userId", "left_anti")
    checked = stored(checked, "delivery-lines")
    _add_rows(lake, "rejected_lines", deliveries.quarantine_of(checked).withColumnRenamed("status", "reason"))
    names, renamed, records = checked.select("src_path"), (), None
    if files is not None:
        valid = stored(deliveries.validate_catalog_files(files, keep_body=True), "delivery-files")
        _add_rows(lake, "rejected_files", valid.where("status != 'ok'").withColumnRenamed("status", "reason"))
        names = names.unionByName(valid.select("src_path"))
        delivered = keep_rows(deliveries.parse_catalog_files(valid.where("status = 'ok'")), F.col("song_id").isNotNull())
        old = lake.read("source_records")
        records = stored(_with_records(old, stored(delivered, "delivery-records")), "records")
        lake.write("dim_song", star.dim_song(records), lake.manifest("dim_song")["partition_by"])
        lake.write("dim_artist", star.dim_artist(records))
        renamed = (
            _differing(star.song_lookup(old), star.song_lookup(lake.read("dim_song")), "song_id"),
            _differing(star.artist_lookup(star.dim_artist(old)), star.artist_lookup(lake.read("dim_artist")), "artist_id"),
        )
    _add_events(lake, deliveries.events_of(checked), renamed)
    if records is not None:
        lake.write("source_records", records)
    _add_rows(lake, "loaded_files", names.distinct())


def record_changes(lake: Lake, delivery: date) -> None:
    """Add to ``fact_changes`` what became of the fact since changes were last recorded, under the date of a delivery.

    There is one row per distinct fact row whose number of copies changed, with the difference
    as ``delta``.  The table remembers up to which version of the fact it reaches, so
    a run that stopped between load and record is made up for by the next one.
    """
    since, now = lake.manifest("fact_changes").get("fact_version") or 1, lake.version("fact_songplay")
    if since == now:
        return
    columns = schemas.FACT_CHANGES.names
    new = stored(lake.row_changes("fact_songplay", since).withColumn("delivery", F.lit(delivery)).select(*columns), "fact-changes")
    if new.isEmpty():
        return
    held = lake.read("fact_changes").where(F.col("delivery") == F.lit(delivery))
    summed = held.unionByName(new).groupBy(*columns[:-1]).agg(F.sum("delta").alias("delta")).where("delta != 0")
    lake.overwrite_partitions("fact_changes", summed, [f"delivery={delivery}"], extra={"fact_version": now})


def load_player_log(lake: Lake, player_log: DataFrame) -> None:
    """Add the newer player's plays, users and instants, which name songs and artists by id.

    Only plays of known songs and artists count, each once.  Loading the log again changes
    nothing.  A later change of the older player's events rewrites months from these alone;
    load this log again after it.
    """
    wall = tp.utc_wall_time("ts")
    plays = player_log.where("page = 'play' AND ts IS NOT NULL").select("ts", "userId", "level", "song_id", "artist_id", "sessionId").distinct()
    plays = plays.join(lake.read("dim_song").select("song_id"), "song_id", "left_semi").join(lake.read("dim_artist").select("artist_id"), "artist_id", "left_semi")
    rows = plays.withColumnsRenamed({"userId": "user_id", "sessionId": "session_id"}).withColumns(
        {"year": tp.year_of(wall).cast("int"), "month": tp.month_of(wall).cast("int"), **{c: F.lit(None).cast("string") for c in ("location", "userAgent")}}
    )
    events = player_log.where(F.col("ts").isNotNull()).select("ts").distinct()
    for table, new in (("fact_songplay", rows), ("dim_time", star.dim_time(events))):
        new = stored(new.select(*schemas.TABLE_SCHEMAS[table].names), table)
        held = lake.read(table).where(_within(_months(new)))
        fresh = stored(new.subtract(held), table)
        months = _months(fresh)
        if months:
            lake.overwrite_partitions(table, held.where(_within(months)).unionByName(fresh))

    newest = F.max(F.struct("ts", "level"))["level"].alias("level")
    users = star.known_users(player_log).groupBy(F.col("userId").alias("user_id")).agg(newest)
    added = stored(users.join(lake.read("dim_user"), "user_id", "left_anti"), "player-users")
    if not added.isEmpty():
        lake.write("dim_user", lake.read("dim_user").unionByName(added, allowMissingColumns=True), lake.manifest("dim_user")["partition_by"])


def withdraw_files(lake: Lake, pattern: str) -> None:
    """Take the delivered log files that match the glob back out, as if they had never been loaded."""
    chosen = F.coalesce(matches_glob("src_path", pattern), F.lit(False))
    events = lake.read("source_events")
    gone = stored(events.where(F.col("delivered") & chosen), "withdrawn-events")
    months = _months(gone)
    if months:
        kept = events.where(~(F.col("delivered") & chosen))
        left = stored(kept.where(_within(months)), "kept-events")
        events_id = {"events_id": uuid.uuid4().hex if _in_step(lake) else None}
        fact = star.fact_songplay(left, lake.read("dim_song"), lake.read("dim_artist"))
        lake.overwrite_partitions("fact_songplay", fact, _folders(months), events_id)
        lake.overwrite_partitions("dim_time", star.dim_time(left), _folders(months))
        users = gone.select("userId").distinct()
        others = lake.read("newest_events").join(users, "userId", "left_anti")
        again = _newest(kept.select(*schemas.NEWEST_EVENTS.names).join(users, "userId", "left_semi"))
        _write_users(lake, others.unionByName(again))
        lake.overwrite_partitions("source_events", left, _folders(months), events_id)
    for table in ("rejected_lines", "loaded_files"):
        lake.write(table, lake.read(table).where(~chosen))


def without_users(lake: Lake, user_ids: Sequence[str], root: str) -> Lake:
    """A copy of the lake under the new ``root`` in which no file holds a row of these users.

    Later loads into the copy leave their events out.  The old root, with all its earlier
    snapshots, still holds them: delete it once readers have moved.
    """
    out = Lake(lake.spark, root)
    erased = lake.spark.createDataFrame([(u,) for u in user_ids], "userId string")
    erased = stored(lake.read("erased_users").unionByName(erased).distinct(), "erased-users")
    for table, schema in schemas.TABLE_SCHEMAS.items():
        rows = lake.read(table)
        if table == "erased_users":
            rows = erased
        elif table == "rejected_lines":
            # a rejected line can name a user, too
            rows = deliveries.checked_lines(rows, also=["reason"]).join(erased, "userId", "left_anti")
        elif key := {"userId", "user_id"} & set(schema.names):
            rows = rows.join(erased.toDF(*key), [*key], "left_anti")
        held = lake.manifest(table)
        out.write(table, rows.select(*schema.names), held["partition_by"], extra={"events_id": held.get("events_id")})
    return out


def repair_lines(lake: Lake) -> DataFrame:
    """Load quarantined lines whose only fault is that they sent integers as text.

    Returns ``src_path, line_no, status, repaired, ts, userId, sessionId`` of every line with a value of the wrong
    type; the last three are null where it stays in quarantine.
    """
    rejected = lake.read("rejected_lines")
    tried = deliveries.checked_lines(rejected.where(F.col("reason").isin(REPAIRABLE)), digits_as_integers=True, also=["reason"])
    tried = stored(tried, "tried-lines")
    good = F.col("line_status") == "ok"
    _add_events(lake, deliveries.events_of(tried))
    lake.write("rejected_lines", rejected.subtract(tried.where(good).select(*schemas.REJECTED_LINES.names)))
    values = [F.when(good, F.col(c)).alias(c) for c in ("ts", "userId", "sessionId")]
    return tried.select("src_path", "line_no", F.col("reason").alias("status"), good.alias("repaired"), *values)


def publish_reports(lake: Lake, folder: str) -> DataFrame:
    """Write the standing reports over the stored tables as CSV, one folder each, and return what was written.

    ``report, rank, id, value``: the users with most sessions, the most played songs and the artists with most listeners.
    """
    fact = lake.read("fact_songplay")
    users = reports.top_users(fact, lake.read("dim_user"))
    songs = reports.top_songs_by_plays(fact)
    artists = reports.top_artists_by_listeners(fact, lake.read("dim_artist"))
    ranked = reports.top_k_with_rank(users, [F.col("session_count").desc(), F.col("user_id")], 10)
    parts = []
    for name, lines, key, value in (
        ("users", ranked, "user_id", "session_count"),
        ("songs", songs, "song_id", "plays"),
        ("artists", artists, "artist_id", "listeners"),
    ):
        write_csv_report(lines.select(F.lit(name), "rank", key, value), f"{folder}/{name}")
        parts.append(read_csv_report(lake.spark, f"{folder}/{name}", REPORT))
    return reduce(DataFrame.unionByName, parts)
