"""Charts and yearly reviews: what is played most, when, and by whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tempolake.functions import timeparts as tp
from tempolake.operators.ranking import top_k_per_group
from tempolake.plans.activity import distinct_events
from tempolake.plans.star import known_users

HOUR_MS = 3_600_000


def weekly_song_chart(fact: DataFrame, places: int = 20) -> DataFrame:
    """Each week's most played songs, with last week's rank, best rank so far and weeks on the chart.

    Weeks start on Monday, UTC.  The history columns need only the charts, which
    hold a few rows a week.
    """
    week = F.date_trunc("week", tp.utc_date("ts")).cast("date")
    counts = fact.where("song_id is not null").groupBy(week.alias("week_start"), "song_id").agg(F.count(F.lit(1)).alias("plays"))
    chart = top_k_per_group(counts, ["week_start"], [F.col("plays").desc(), F.col("song_id").asc()], places)
    by_song = Window.partitionBy("song_id").orderBy("week_start")
    so_far = by_song.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    week_before = F.lag("week_start").over(by_song) == F.date_sub("week_start", 7)
    return chart.select(
        "week_start",
        "rank",
        "song_id",
        "plays",
        F.when(week_before, F.lag("rank").over(by_song)).alias("previous_rank"),
        F.min("rank").over(so_far).alias("peak_rank"),
        F.count(F.lit(1)).over(so_far).alias("weeks_on_chart"),
    )


def listening_cube(fact: DataFrame, users: DataFrame) -> DataFrame:
    """Plays and distinct listeners for each combination of month, level, gender and location, with all subtotals.

    ``grouped_by`` names the attributes of a row's group.  Plays are first counted
    per listener and full combination, so the sixteen groupings multiply those
    counts rather than the fact.
    """
    names = ["month", "level", "gender", "location"]
    month = F.trunc(tp.utc_date("ts"), "month")
    counts = fact.groupBy(month.alias("month"), "level", "location", "user_id").agg(F.count(F.lit(1)).alias("_plays"))
    gendered = counts.join(users.select("user_id", "gender"), "user_id", "left")
    grouped_by = F.concat_ws(",", *[F.when(F.grouping(n) == 0, F.lit(n)) for n in names])
    return (
        gendered.cube(*names)
        .agg(
            grouped_by.alias("grouped_by"),
            F.sum("_plays").alias("plays"),
            F.count_distinct(F.when(F.col("user_id") != "", F.col("user_id"))).alias("listeners"),
        )
        .select("grouped_by", *names, "plays", "listeners")
    )


def _favourite(plays: DataFrame, item: str) -> DataFrame:
    """Per user and year, the most played value of ``item`` (ties: smallest text) and its plays."""
    counts = plays.where(F.col(item).isNotNull()).groupBy("user_id", "year", item).agg(F.count(F.lit(1)).alias("_n"))
    best = F.min(F.struct((-F.col("_n")).alias("n"), F.col(item).alias("item")))
    return counts.groupBy("user_id", "year").agg(best.alias("_best")).select(
        "user_id", "year", F.col("_best.item").alias(f"top_{item}"), (-F.col("_best.n")).alias(f"top_{item}_plays")
    )


def listener_year_review(log: DataFrame) -> DataFrame:
    """Each known listener's calendar year: plays, favourites, artists new to them and longest run of days."""
    events = known_users(distinct_events(log.where((F.col("page") == "play") & F.col("ts").isNotNull())))
    day = tp.utc_date("ts")
    plays = events.select(F.col("userId").alias("user_id"), F.year(day).alias("year"), day.alias("day"), "artist", "song")
    key = ["user_id", "year"]

    days = plays.groupBy(*key, "day").agg(F.count(F.lit(1)).alias("_n"))
    place = F.row_number().over(Window.partitionBy(*key).orderBy("day"))  # at most 366 rows a window
    runs = days.withColumn("_run", F.date_sub("day", place)).groupBy(*key, "_run").agg(
        F.sum("_n").alias("_n"), F.count(F.lit(1)).cast("int").alias("_days")
    )
    totals = runs.groupBy(*key).agg(F.sum("_n").alias("plays"), F.max("_days").alias("longest_streak"))
    found = plays.where("artist is not null").groupBy("user_id", "artist").agg(F.min("year").alias("year"))
    new = found.groupBy(*key).agg(F.count(F.lit(1)).alias("_new"))
    joined = totals.join(_favourite(plays, "artist"), key, "left").join(_favourite(plays, "song"), key, "left").join(new, key, "left")
    return joined.select(
        *key,
        "plays",
        "top_artist",
        F.coalesce("top_artist_plays", F.lit(0)).alias("top_artist_plays"),
        "top_song",
        F.coalesce("_new", F.lit(0)).alias("new_artists"),
        "longest_streak",
    )


def peak_concurrent_plays(log: DataFrame) -> DataFrame:
    """Per UTC day, the most plays running at once when one starts, and the first instant of that.

    Starts and ends are summed per millisecond, then per hour; the running total
    within an hour begins with the sum of the hours before, so no task scans the
    whole log.
    """
    heard = distinct_events(log.where((F.col("page") == "play") & F.col("ts").isNotNull() & (F.col("length") >= 1)))
    ends = F.col("ts") + 1000 * F.floor("length")
    changes = heard.select(
        F.inline(F.array(F.struct(F.col("ts").alias("at"), F.lit(1).alias("_d")), F.struct(ends.alias("at"), F.lit(-1).alias("_d"))))
    )
    instants = changes.groupBy("at").agg(F.sum("_d").alias("_d"), F.max("_d").alias("_starts"))
    hourly = instants.withColumn("hour", F.floor(F.col("at") / HOUR_MS))
    before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    base = hourly.groupBy("hour").agg(F.sum("_d").alias("_sum")).select(
        "hour", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_base")
    )
    running = F.sum("_d").over(Window.partitionBy("hour").orderBy("at"))
    counted = hourly.withColumn("_running", running).where("_starts = 1").join(base, "hour")
    best = F.max(F.struct((F.col("_base") + F.col("_running")).alias("peak"), (-F.col("at")).alias("at")))
    return counted.groupBy(tp.utc_date("at").alias("day")).agg(best.alias("_best")).select(
        "day", F.col("_best.peak").alias("peak"), (-F.col("_best.at")).alias("peak_ts")
    )
