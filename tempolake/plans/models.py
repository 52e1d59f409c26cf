"""Learned reports over listening behaviour, trained with Spark MLlib.

Per-user features are aggregates of the log (map-side combined, one row per
user), so training data grows with the number of users, not events.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempolake.functions import timeparts as tp
from tempolake.plans import activity
from tempolake.plans.star import known_users
from tempolake.session import stored

SEED = 7

# Behaviour features per user (level itself is left out: it is what is predicted).
FEATURES = [
    "log_events", "log_plays", "log_sessions", "play_share", "listen_hours", "artist_variety",
    "night_share", "morning_share", "afternoon_share", "evening_share",
    "likes", "dislikes", "adds", "errors", "help", "settings", "days_active",
]


def user_features(log: DataFrame) -> DataFrame:
    """One row per known user: activity volume, mix of pages, time of day and artist variety."""
    ev = known_users(activity.distinct_events(log))
    hour = tp.hour_of(tp.utc_wall_time("ts"))
    play = F.col("page") == "play"

    def count_page(p: str) -> F.Column:
        return F.count(F.when(F.col("page") == p, 1))

    agg = ev.groupBy(F.col("userId").alias("user_id")).agg(
        F.count(F.lit(1)).alias("_events"),
        F.count(F.when(play, 1)).alias("_plays"),
        F.count_distinct("sessionId").alias("_sessions"),
        F.coalesce(F.sum(F.when(play, F.col("length"))), F.lit(0.0)).alias("_seconds"),
        F.approx_count_distinct(F.when(play, F.col("artist")), 0.02).alias("_artists"),
        F.count(F.when(play & (hour < 6), 1)).alias("_night"),
        F.count(F.when(play & (hour >= 6) & (hour < 12), 1)).alias("_morning"),
        F.count(F.when(play & (hour >= 12) & (hour < 18), 1)).alias("_afternoon"),
        F.count(F.when(play & (hour >= 18), 1)).alias("_evening"),
        count_page("like").alias("likes"),
        count_page("dislike").alias("dislikes"),
        count_page("add_to_list").alias("adds"),
        count_page("error").alias("errors"),
        count_page("help").alias("help"),
        count_page("settings").alias("settings"),
        F.count_distinct(tp.utc_date("ts")).alias("days_active"),
    )
    plays = F.greatest(F.col("_plays"), F.lit(1))
    return agg.select(
        "user_id",
        F.log1p("_events").alias("log_events"),
        F.log1p("_plays").alias("log_plays"),
        F.log1p("_sessions").alias("log_sessions"),
        (F.col("_plays") / F.col("_events")).alias("play_share"),
        (F.col("_seconds") / 3600).alias("listen_hours"),
        (F.col("_artists") / plays).alias("artist_variety"),
        (F.col("_night") / plays).alias("night_share"),
        (F.col("_morning") / plays).alias("morning_share"),
        (F.col("_afternoon") / plays).alias("afternoon_share"),
        (F.col("_evening") / plays).alias("evening_share"),
        *[F.col(c).cast("double") for c in ["likes", "dislikes", "adds", "errors", "help", "settings", "days_active"]],
    )


def _holdout(user: str) -> F.Column:
    """A stable one-in-five split by user id."""
    return F.pmod(F.xxhash64(F.col(user)), F.lit(5)) == 0


def predict_paid_users(log: DataFrame, users: DataFrame) -> DataFrame:
    """Probability that each known user is a paid subscriber, from behaviour alone.

    A logistic regression learns from four fifths of the users (split by a
    hash of the id) and scores everyone; ``holdout`` marks users it did not
    see, for an honest accuracy check.
    """
    feats = user_features(log).join(users.select("user_id", "level"), "user_id", "inner")
    data = feats.withColumn("label", (F.col("level") == "paid").cast("double")).withColumn("holdout", _holdout("user_id"))
    data = stored(data, "paid-features")  # every pass of the training reads one row per user, not the log
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="_raw", handleInvalid="keep"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
        ]
    )
    model = pipe.fit(data.where(~F.col("holdout")))
    scored = model.transform(data)
    return scored.select(
        "user_id",
        F.col("level").alias("level_now"),
        vector_to_array("probability")[1].alias("p_paid"),
        (F.col("prediction") == 1.0).alias("predicted_paid"),
        "holdout",
    )


def cluster_listeners(log: DataFrame, users: DataFrame, k: int = 5) -> DataFrame:
    """Listening-behaviour segments: k-means over scaled behaviour features and level."""
    feats = user_features(log).join(users.select("user_id", "level"), "user_id", "left")
    feats = feats.withColumn("paid", (F.col("level") == "paid").cast("double"))
    cols = ["log_plays", "listen_hours", "artist_variety", "night_share", "morning_share", "afternoon_share", "evening_share", "paid"]
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="_raw", handleInvalid="keep"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="segment", k=k, seed=SEED),
        ]
    )
    out = pipe.fit(feats).transform(feats)
    return out.select(
        "user_id",
        F.col("segment").cast("int").alias("segment"),
        F.col("level"),
        F.expm1("log_plays").cast("bigint").alias("plays"),
        "listen_hours",
        "artist_variety",
        "night_share",
        "morning_share",
        "afternoon_share",
        "evening_share",
    )


# Of the newer player's log: how much, how long at a stretch, and what else than playing.
PLAYER_FEATURES = ["events", "plays", "sessions", "session_events", "session_plays", "longest", "hours", "variety", "likes", "adds", "days"]


def player_features(player_log: DataFrame) -> DataFrame:
    """One row per known user of the newer player; no feature looks at a level."""
    events = known_users(player_log).drop("level").distinct()
    sessions = events.groupBy("userId", "sessionId").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("page") == "play", 1)).alias("plays"),
        F.coalesce(F.sum(F.when(F.col("page") == "play", F.col("length"))), F.lit(0.0)).alias("seconds"),
        F.count(F.when(F.col("page") == "like", 1)).alias("likes"),
        F.count(F.when(F.col("page") == "add_to_list", 1)).alias("adds"),
        F.min(tp.utc_date("ts")).alias("day"),
    )
    users = sessions.groupBy("userId").agg(
        F.log1p(F.sum("n")).alias("events"),
        F.log1p(F.sum("plays")).alias("plays"),
        F.log1p(F.count(F.lit(1))).alias("sessions"),
        F.log1p(F.avg("n")).alias("session_events"),
        F.log1p(F.avg("plays")).alias("session_plays"),
        F.log1p(F.max("plays")).alias("longest"),
        F.log1p(F.sum("seconds") / 3600).alias("hours"),
        (F.sum("likes") / F.sum("n")).alias("likes"),
        (F.sum("adds") / F.sum("n")).alias("adds"),
        F.log1p(F.count_distinct("day")).alias("days"),
    )
    songs = events.where("page = 'play'").groupBy("userId").agg((F.approx_count_distinct("song_id", 0.02) / F.count(F.lit(1))).alias("variety"))
    return users.join(songs, "userId", "left").fillna(0.0, ["variety"])


def predict_paid_users_quality(player_log: DataFrame) -> DataFrame:
    """Subscription scores of the users whose id ends in 0 or 5, learned from the others' behaviour and levels.

    A user's level is that of their newest event; of several at that instant 'paid' counts.
    Users without a level are left out.
    """
    known = known_users(player_log).where("ts IS NOT NULL AND level IS NOT NULL")
    newest = F.max(F.struct("ts", (F.col("level") == "paid").alias("paid")))
    labels = known.groupBy("userId").agg(newest["paid"].alias("is_paid"))
    data = stored(player_features(player_log).join(labels, "userId").withColumn("label", F.col("is_paid").cast("double")), "player-features")
    tested = F.col("userId").endswith("0") | F.col("userId").endswith("5")
    learned = data.where(~tested)
    if learned.select("label").distinct().count() < 2:  # nothing to tell apart
        return data.where(tested).select(F.col("userId").alias("user_id"), "is_paid", F.lit(0.5).alias("score"))
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=PLAYER_FEATURES, outputCol="_raw", handleInvalid="keep"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
        ]
    )
    scored = pipe.fit(learned).transform(data.where(tested))
    return scored.select(F.col("userId").alias("user_id"), "is_paid", vector_to_array("probability")[1].alias("score"))
