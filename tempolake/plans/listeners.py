"""Questions about single listeners: who shares an account, who upgrades, who is owed what."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tempolake.functions import timeparts as tp
from tempolake.operators.ranking import top_k_with_rank
from tempolake.plans.activity import distinct_events
from tempolake.plans.star import known_users
from tempolake.session import stored

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS


def shared_account_suspects(log: DataFrame) -> DataFrame:
    """Users with plays of two or more sessions at the same time, and for how long.

    Plays are cut at full hours, and each hour of a user is looked at by itself, so an
    account with most of the log is spread over all its hours.
    """
    heard = known_users(log).where("page = 'play' AND ts IS NOT NULL AND length >= 1 AND sessionId IS NOT NULL")
    plays = distinct_events(heard).select("userId", "sessionId", "location", "ts", (F.col("ts") + 1000 * F.floor("length")).alias("until"))
    hours = F.explode(F.sequence(F.floor(F.col("ts") / HOUR_MS), F.floor((F.col("until") - 1) / HOUR_MS)))
    pieces = plays.withColumn("hour", hours).select(
        "userId",
        "sessionId",
        "location",
        "hour",
        F.greatest("ts", F.col("hour") * HOUR_MS).alias("begin"),
        F.least("until", (F.col("hour") + 1) * HOUR_MS).alias("end"),
    )
    changes = pieces.selectExpr(
        "userId", "hour", "sessionId", "inline(array(named_struct('at', begin, 'd', 1), named_struct('at', end, 'd', -1)))"
    )
    changes = changes.groupBy("userId", "hour", "sessionId", "at").agg(F.sum("d").alias("d"))
    # a session counts once, however many of its plays run
    running = F.sum("d").over(Window.partitionBy("userId", "hour", "sessionId").orderBy("at"))
    sessions = changes.withColumn("on", running).withColumn("step", (F.col("on") > 0).cast("int") - (F.col("on") - F.col("d") > 0).cast("int"))
    instants = sessions.groupBy("userId", "hour", "at").agg(F.sum("step").alias("step"))
    of_hour = Window.partitionBy("userId", "hour").orderBy("at")
    instants = instants.withColumns({"sessions": F.sum("step").over(of_hour), "next": F.lead("at").over(of_hour)})
    instants = instants.withColumn("shared", F.when(F.col("sessions") > 1, F.col("next") - F.col("at")).otherwise(0))
    so_far = F.sum("shared").over(of_hour) - F.col("shared")
    instants = instants.withColumn("so_far", so_far)

    found = instants.where("sessions > 1").groupBy("userId").agg(
        F.sum("shared").alias("shared_ms"), F.max("sessions").alias("most_sessions"), F.min("at").alias("first_ts")
    )
    # a play takes part if shared time passed between its begin and its end
    marks = instants.select("userId", "hour", F.col("at").alias("begin"), F.col("so_far").alias("before"))
    inside = pieces.join(marks, ["userId", "hour", "begin"]).join(marks.toDF("userId", "hour", "end", "after"), ["userId", "hour", "end"])
    places = inside.where("after > before").select("userId", "location").distinct().groupBy("userId").agg(F.count("location").alias("places"))
    return found.join(places, "userId").select(F.col("userId").alias("user_id"), "shared_ms", "most_sessions", "places", "first_ts")


def upgrade_funnel(log: DataFrame, steps: Sequence[str] = ("play", "like", "add_to_list", "upgrade"), days: int = 7) -> DataFrame:
    """How many of the ``steps`` each user took in order within ``days``, and when that was first reached.

    Time is cut into spans of ``days``.  A chain that starts in one ends in it or in the next
    one, so events go to two spans, and no task has to take the whole history of a user.
    """
    width = days * DAY_MS
    events = known_users(log).where(F.col("ts").isNotNull() & F.col("page").isin(*steps)).select("userId", "ts", "page").distinct()
    own = F.floor(F.col("ts") / width)
    spans = events.withColumn("span", F.explode(F.array(own - 1, own)))
    earlier = Window.partitionBy("userId", "span").orderBy("ts").rangeBetween(Window.unboundedPreceding, -1)
    # the latest start of a chain of each length that ends at an event; later starts reach further
    start = F.when((F.col("page") == steps[0]) & (own == F.col("span")), F.col("ts"))
    chains = spans.withColumn("s1", start)
    for k, page in enumerate(steps[1:], 2):
        before = F.max(f"s{k - 1}").over(earlier)
        chains = chains.withColumn(f"s{k}", F.when((F.col("page") == page) & (F.col("ts") - before <= width), before))
    reached = F.coalesce(*[F.when(F.col(f"s{k}").isNotNull(), F.lit(k)) for k in range(len(steps), 0, -1)])
    best = F.max(F.struct(reached.alias("reached"), (-F.col("ts")).alias("at")))
    done = chains.where(reached.isNotNull()).groupBy("userId").agg(best.alias("best"))
    return done.select(F.col("userId").alias("user_id"), F.col("best.reached").alias("reached"), (-F.col("best.at")).alias("reached_at"))


def royalty_statements(player_log: DataFrame, fee_cents: int = 700) -> DataFrame:
    """Each paying user's monthly fee, shared among the artists they played, in whole cents.

    Shares are rounded down; the cents left go to the largest fractions, then by artist id.
    A month's payouts add up to the fees of its paying users.
    """
    plays = known_users(player_log).where("page = 'play' AND ts IS NOT NULL AND artist_id IS NOT NULL").distinct()
    month = F.trunc(tp.utc_date("ts"), "month")
    by_artist = plays.groupBy(month.alias("month"), "userId", "artist_id").agg(
        F.count(F.lit(1)).alias("plays"), F.max((F.col("level") == "paid").cast("int")).alias("paid")
    )
    # one row per artist of a user and month
    own = Window.partitionBy("month", "userId")
    total = by_artist.withColumns({"total": F.sum("plays").over(own), "pays": F.max("paid").over(own)}).where("pays = 1")
    shares = total.withColumns({"cents": F.expr(f"{fee_cents} * plays div total"), "part": F.expr(f"{fee_cents} * plays % total")})
    left = F.lit(fee_cents) - F.sum("cents").over(own)
    place = F.row_number().over(own.orderBy(F.desc("part"), "artist_id"))
    paid = shares.withColumn("cents", F.col("cents") + (place <= left).cast("long"))
    return paid.groupBy("month", "artist_id").agg(
        F.sum("cents").alias("payout_cents"), F.count(F.lit(1)).alias("listeners"), F.sum("plays").alias("plays")
    )


def artist_sets(player_log: DataFrame, min_listeners: int = 15) -> DataFrame:
    """Every set of two or more artists that ``min_listeners`` users have all played.

    Sets grow by one artist a round, per user and only from sets that are common enough.
    The users with most artists, fewer than ``min_listeners``, would give nearly all the
    combinations.  No common set is theirs alone, so they only count for sets of others:
    each artist carries them as bits, and a set has the bits that all its artists share.
    """
    plays = known_users(player_log).where("page = 'play' AND artist_id IS NOT NULL")
    pairs = plays.select("userId", "artist_id").distinct()
    pairs = stored(pairs.join(pairs.groupBy("artist_id").count().where(F.col("count") >= min_listeners), "artist_id", "left_semi"), "artists-heard")
    most = top_k_with_rank(pairs.groupBy("userId").count(), [F.desc("count"), F.asc("userId")], min(min_listeners - 1, 63))
    # 63 users at most
    marked = pairs.join(F.broadcast(most.select("userId", "rank")), "userId", "left")
    bits = marked.groupBy("artist_id").agg(F.coalesce(F.bit_or(F.expr("shiftleft(1L, rank - 1)")), F.lit(0).cast("long")).alias("bits"))
    held = marked.where("rank is null").join(bits, "artist_id").select(
        "userId", F.array().cast("array<string>").alias("before"), F.col("artist_id").alias("last"), "bits"
    )
    found = player_log.sparkSession.createDataFrame([], "artists array<string>, listeners long")
    while True:
        later = held.select("userId", "before", F.col("last").alias("next"), F.col("bits").alias("more"))
        grown = held.join(later, ["userId", "before"]).where("last < next").select(
            "userId", F.concat("before", F.array("last")).alias("before"), F.col("next").alias("last"), F.col("bits").bitwiseAND(F.col("more")).alias("bits")
        )
        grown = stored(grown, "artist-sets-held")
        counted = grown.groupBy("before", "last").agg((F.count(F.lit(1)) + F.bit_count(F.max("bits"))).alias("listeners"))
        common = stored(counted.where(F.col("listeners") >= min_listeners), "artist-sets")
        if common.isEmpty():
            return found
        found = found.unionByName(common.select(F.concat("before", F.array("last")).alias("artists"), "listeners"))
        held = grown.join(common, ["before", "last"], "left_semi")


def audience_sketches(log: DataFrame, size: int = 14) -> DataFrame:
    """``day, audience``: a theta sketch of each UTC day's known users, with 2 ^ ``size`` entries at most."""
    seen = known_users(log).where("ts IS NOT NULL")
    return seen.groupBy(tp.utc_date("ts").alias("day")).agg(F.theta_sketch_agg("userId", size).alias("audience"))


def audience_of_any_period(sketches: DataFrame, size: int = 14) -> DataFrame:
    """Estimated listeners of every span of days, and of its first and last day both, from daily sketches alone.

    Unions of 1, 2, 4, ... days are prepared for each start.  Any span is the union of two of
    these, which may overlap, so a year costs about nine unions a day, not one per span and day.
    """
    # from here on there is one row per day, however many listeners
    by_day = Window.orderBy("day")
    days = sketches.withColumn("no", F.row_number().over(by_day))
    levels, n = ["audience"], sketches.count()
    while 2 ** len(levels) <= n:
        name, half = f"u{len(levels)}", F.col(levels[-1])
        after = F.lead(half, 2 ** (len(levels) - 1)).over(by_day)
        days = days.withColumn(name, F.when(after.isNotNull(), F.theta_union(half, after, size)))
        levels.append(name)
    days = stored(days, "audience-unions")
    unions = days.select("no", F.posexplode(F.array(*levels)).alias("power", "part")).where("part is not null")
    first = days.select(F.col("no").alias("a"), F.col("day").alias("first_day"), F.col("audience").alias("of_first"))
    last = days.select(F.col("no").alias("b"), F.col("day").alias("last_day"), F.col("audience").alias("of_last"))
    spans = first.withColumn("b", F.explode(F.sequence("a", F.lit(max(n, 1))))).join(last, "b")
    spans = spans.withColumn("power", F.floor(F.log2(F.col("b") - F.col("a") + 1)).cast("int"))
    head = unions.select(F.col("no").alias("a"), "power", F.col("part").alias("head"))
    tail = unions.select((F.col("no") + F.expr("shiftleft(1, power)") - 1).alias("b"), "power", F.col("part").alias("tail"))
    met = spans.join(head, ["a", "power"]).join(tail, ["b", "power"])
    return met.select(
        "first_day",
        "last_day",
        F.theta_sketch_estimate(F.theta_union("head", "tail", size)).cast("double").alias("listeners_est"),
        F.theta_sketch_estimate(F.theta_intersection("of_first", "of_last")).cast("double").alias("both_est"),
    )
