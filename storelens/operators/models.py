"""Models trained with Spark ML on features built from the feeds.

Features are grouped aggregates per device or per order; training and
scoring run as distributed Spark ML jobs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.ranking import global_row_number
from storelens.session import checkpoint_root

EVENT_KINDS = ["item_click", "comment_add", "cart_add", "favor_add", "coupon_get"]
# Implicit-feedback weight of each event kind for recommendations.
FEEDBACK_WEIGHTS = {"item_click": 1.0, "favor_add": 2.0, "cart_add": 3.0}


#: Received logs per task when copies are dropped. It bounds a task's memory whatever the size of the feed.
LOGS_PER_TASK = 200_000


def device_profiles(launches: DataFrame, events: DataFrame, logs: int) -> DataFrame:
    """One row per device: launch and event counts, event mix, active days, hours and pages.

    ``logs`` is the number of received logs: the more there are, the more tasks share in dropping copies.
    """
    acts = launches.select("mid", "log_id", "log_date", "log_hour", F.lit(None).cast("string").alias("evid"),
                           F.lit(None).cast("int").alias("pgid"), F.lit(1).alias("is_launch")).unionByName(
        events.select("mid", "log_id", "log_date", "log_hour", "evid", "pgid", F.lit(0).alias("is_launch"))
    ).repartition(logs // LOGS_PER_TASK + 1, "log_id").dropDuplicates(["log_id"])
    n_events = F.count_if(F.col("is_launch") == 0)
    aggs = [
        F.count_if(F.col("is_launch") == 1).alias("launches"),
        n_events.alias("events"),
        F.count_distinct("log_date").alias("active_days"),
        F.bit_count(F.bit_or(F.expr("shiftleft(1, int(log_hour))"))).cast("long").alias("active_hours"),
        F.count_distinct("pgid").alias("pages"),
    ] + [F.count_if(F.col("evid") == k).alias(f"n_{k}") for k in EVENT_KINDS]
    prof = acts.groupBy("mid").agg(*aggs)
    return prof.select(
        "mid", "launches", "events", "active_days", "active_hours", "pages",
        *[(F.col(f"n_{k}") / F.greatest(F.col("events"), F.lit(1))).alias(f"share_{k}") for k in EVENT_KINDS],
    )


PROFILE_FEATURES = ["launches", "events", "active_days", "active_hours", "pages"] + [f"share_{k}" for k in EVENT_KINDS]


def cluster_devices(profiles: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """K-means over standardized log-scaled profiles: (mid, cluster, features...).

    Every round reads the profiles again, so they are computed once and stored.
    """
    checkpoint_root(profiles.sparkSession)
    logged = profiles.checkpoint(eager=True).select(
        "mid", *PROFILE_FEATURES,
        *[F.log1p(F.col(c).cast("double")).alias(f"_l_{c}") for c in PROFILE_FEATURES],
    )
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=[f"_l_{c}" for c in PROFILE_FEATURES], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="cluster", maxIter=30),
    ])
    model = pipe.fit(logged)
    return model.transform(logged).select("mid", F.col("cluster").cast("int"), *PROFILE_FEATURES)


def implicit_feedback(events: DataFrame) -> DataFrame:
    """(mid, itemid, strength) from clicks, favourites and cart adds."""
    weight = F.lit(None).cast("double")
    for kind, w in FEEDBACK_WEIGHTS.items():
        weight = F.when(F.col("evid") == kind, F.lit(w)).otherwise(weight)
    return (
        events.where(F.col("itemid").isNotNull())
        .dropDuplicates(["log_id"])
        .select("mid", "itemid", weight.alias("w"))
        .where(F.col("w").isNotNull())
        .groupBy("mid", "itemid")
        .agg(F.sum("w").alias("strength"))
    )


def recommend_items(feedback: DataFrame, items: DataFrame, k: int = 10, seed: int = 42) -> DataFrame:
    """ALS on implicit feedback; top k listed items per device: (mid, rank, sku_id, score)."""
    listed = feedback.join(items.select(F.col("sku_id").alias("itemid")), "itemid", "left_semi")
    devices = global_row_number(listed.select("mid").distinct(), [F.col("mid").asc()], "_uid").select(
        "mid", (F.col("_uid") - 1).cast("int").alias("_uid")
    ).checkpoint(eager=True)
    train = listed.join(devices, "mid").select("_uid", F.col("itemid").alias("_iid"), "strength")
    als = ALS(
        userCol="_uid", itemCol="_iid", ratingCol="strength", implicitPrefs=True, rank=10,
        maxIter=10, regParam=0.1, alpha=10.0, seed=seed, coldStartStrategy="drop",
    )
    model = als.fit(train)
    recs = model.recommendForAllUsers(k).select("_uid", F.posexplode("recommendations").alias("pos", "r"))
    return recs.join(devices, "_uid").select(
        "mid", (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("r._iid").cast("bigint").alias("sku_id"), F.col("r.rating").cast("double").alias("score"),
    )


def cancellation_examples(orders: DataFrame, cancelled_ids: DataFrame, users: DataFrame) -> DataFrame:
    """One row per valid order: features at insert time and whether it was later cancelled."""
    u = users.select(F.col("id").cast("string").alias("user_id"), F.upper("gender").alias("gender"),
                     "birthday", F.col("user_level").alias("user_level"))
    j = orders.join(cancelled_ids.withColumn("_c", F.lit(1)), "id", "left").join(u, "user_id", "left")
    return j.select(
        "id", "create_date",
        F.coalesce(F.col("_c"), F.lit(0)).cast("double").alias("label"),
        F.log1p(F.col("total_amount").cast("double")).alias("log_amount"),
        F.col("create_hour").cast("double").alias("hour"),
        F.coalesce("payment_way", F.lit("unknown")).alias("payment_way"),
        F.coalesce("gender", F.lit("unknown")).alias("gender"),
        F.coalesce("user_level", F.lit("unknown")).alias("user_level"),
        F.coalesce(F.floor(F.months_between("create_date", "birthday") / 12), F.lit(-1)).cast("double").alias("age"),
    )


def held_out(df: DataFrame, key: str, test_share_pct: int = 20) -> DataFrame:
    """Deterministic split by a hash of the key: about test_share_pct percent go to 'test'."""
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(100))
    return df.withColumn("split", F.when(bucket < test_share_pct, "test").otherwise("train"))


def fit_cancellation_model(examples: DataFrame) -> DataFrame:
    """Logistic regression trained on the 'train' split; every order scored."""
    cats = ["payment_way", "gender", "user_level"]
    pipe = Pipeline(stages=[
        StringIndexer(inputCols=cats, outputCols=[f"_{c}_i" for c in cats], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"_{c}_i" for c in cats], outputCols=[f"_{c}_v" for c in cats]),
        VectorAssembler(inputCols=["log_amount", "hour", "age"] + [f"_{c}_v" for c in cats], outputCol="_features",
                        handleInvalid="keep"),
        LogisticRegression(featuresCol="_features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipe.fit(examples.where(F.col("split") == "train"))
    scored = model.transform(examples)
    return scored.select(
        "id", "create_date", "split", F.col("label").cast("int").alias("cancelled"),
        _prob_positive().alias("p_cancel"),
        F.col("prediction").cast("int").alias("predicted"),
    )


def _prob_positive():
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col("probability"))[1]
