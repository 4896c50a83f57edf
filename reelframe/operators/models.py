"""Models over the catalogue: k-means film clusters, a revenue regressor and a
break-even classifier, all trained with Spark MLlib on the executors.

Held-out evaluation splits by film id (id mod 5 = 0 is the test set), so a
film lands in the same split on every run and at every scale.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.functions.names import split_names
from reelframe.session import checkpoint_root

CLUSTER_FEATURES = ["budget_musd", "revenue_musd", "vote_average", "vote_count", "popularity", "runtime"]
_LOGGED = {"budget_musd", "revenue_musd", "vote_count", "popularity"}


def cluster_features(catalogue: DataFrame) -> DataFrame:
    """Eligible films with standardised features f0..f5 (log10(1 + x) for money,
    votes and popularity; a constant feature becomes 0)."""
    films = catalogue.filter(
        (F.col("budget_musd") >= 0)
        & (F.col("revenue_musd") >= 0)
        & F.col("vote_average").isNotNull()
        & F.col("vote_count").isNotNull()
        & (F.col("popularity") >= 0)
        & F.col("runtime").isNotNull()
    )
    raw = films.select(
        "id",
        *[
            (F.log10(F.col(c) + 1) if c in _LOGGED else F.col(c).cast("double")).alias(f"x{i}")
            for i, c in enumerate(CLUSTER_FEATURES)
        ],
    )
    # twelve numbers (mean and deviation per feature) come back to the driver
    stats = raw.agg(*[F.avg(f"x{i}").alias(f"m{i}") for i in range(6)], *[F.stddev_pop(f"x{i}").alias(f"s{i}") for i in range(6)]).first()
    zs = []
    for i in range(6):
        m, sd = stats[f"m{i}"], stats[f"s{i}"]
        if m is None or sd is None or sd <= 0:
            zs.append(F.lit(0.0).alias(f"f{i}"))
        else:
            zs.append(((F.col(f"x{i}") - F.lit(m)) / F.lit(sd)).alias(f"f{i}"))
    return raw.select("id", *zs)


def _nearest(centers: list[list[float]]) -> Column:
    """Index of the nearest center by exact squared Euclidean distance (ties to the lowest index)."""
    cands = [
        F.struct(sum(((F.col(f"f{j}") - F.lit(c[j])) ** 2 for j in range(6)), F.lit(0.0)).alias("d"), F.lit(i).alias("k"))
        for i, c in enumerate(centers)
    ]
    return F.array_min(F.array(*cands))["k"]


def movie_clusters(catalogue: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Film clusters that are a fixed point of Lloyd's k-means iteration.

    MLlib's k-means|| gives the starting centers; exact Lloyd rounds then run
    until recomputed means equal the centers, so every film is nearest to
    its own cluster's mean.  Only the k centers (k x 6 numbers) reach the
    driver.  Features are checkpointed once to the session's checkpoint
    folder so rounds do not recompute them.
    """
    spark = catalogue.sparkSession
    checkpoint_root(spark)
    feats = cluster_features(catalogue).checkpoint()
    cols = [f"f{i}" for i in range(6)]
    distinct = feats.select(*cols).distinct().limit(k).count()
    k = int(min(k, distinct))
    if k == 0:
        return spark.createDataFrame([], "id bigint, cluster int")
    vec = VectorAssembler(inputCols=cols, outputCol="features").transform(feats)
    model = KMeans(k=k, seed=seed, maxIter=20, tol=0.0, initMode="k-means||").fit(vec)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    while True:
        assigned = feats.withColumn("cluster", _nearest(centers))
        rows = assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in cols]).collect()
        means = {r["cluster"]: [float(r[c]) for c in cols] for r in rows}
        if len(means) < k:
            # an empty cluster restarts at the film farthest from its center
            far = (
                assigned.withColumn(
                    "_d",
                    sum(
                        ((F.col(c) - F.element_at(F.array(*[F.lit(ctr[j]) for ctr in centers]), F.col("cluster") + 1)) ** 2 for j, c in enumerate(cols)),
                        F.lit(0.0),
                    ),
                )
                .orderBy(F.col("_d").desc(), "id")
                .first()
            )
            for i in range(k):
                if i not in means:
                    means[i] = [float(far[c]) for c in cols]
                    break
        new_centers = [means[i] if i in means else centers[i] for i in range(k)]
        # sums may differ in their last digits between rounds, as tasks end in another order
        if all(math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12) for old, new in zip(centers, new_centers) for a, b in zip(old, new)):
            break
        centers = new_centers
    return feats.select("id", _nearest(centers).cast("int").alias("cluster"))


def _features(films: DataFrame) -> DataFrame:
    return films.select(
        "id",
        "revenue_musd",
        "budget_musd",
        F.log10("budget_musd").alias("log_budget"),
        F.log10(F.coalesce(F.col("popularity"), F.lit(0.0)) + 1).alias("log_popularity"),
        F.log10(F.coalesce(F.col("vote_count"), F.lit(0)).cast("double") + 1).alias("log_votes"),
        F.coalesce(F.col("runtime").cast("double"), F.lit(0.0)).alias("runtime_f"),
        F.coalesce(F.col("vote_average"), F.lit(0.0)).alias("rating_f"),
    )


def _is_test(id_col: str = "id") -> Column:
    return F.pmod(F.col(id_col), F.lit(5)) == 0


REVENUE_INPUTS = ["log_budget", "log_popularity", "log_votes", "runtime_f", "rating_f", "genre_f"]


def revenue_model(catalogue: DataFrame) -> DataFrame:
    """Log-log linear regression of revenue on budget, popularity, votes,
    runtime, rating and genres; predictions for held-out films.

    Without films to learn from there are no predictions.
    """
    films = catalogue.filter(
        (F.col("budget_musd") > 0)
        & (F.col("revenue_musd") > 0)
        & F.col("popularity").isNotNull()
        & F.col("vote_count").isNotNull()
        & F.col("runtime").isNotNull()
    )
    data = _features(films).withColumn("label", F.log10("revenue_musd"))
    genres = films.select("id", split_names("genres").alias("genre_names"))
    data = data.join(genres, "id")
    if data.filter(~_is_test()).isEmpty():
        return catalogue.sparkSession.createDataFrame([], "id bigint, actual_revenue_musd double, predicted_revenue_musd double")
    pipe = Pipeline(
        stages=[
            CountVectorizer(inputCol="genre_names", outputCol="genre_f", binary=True, vocabSize=64),
            VectorAssembler(inputCols=REVENUE_INPUTS, outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="label"),
        ]
    )
    model = pipe.fit(data.filter(~_is_test()))
    scored = model.transform(data.filter(_is_test()))
    return scored.select(
        "id",
        F.col("revenue_musd").alias("actual_revenue_musd"),
        F.pow(F.lit(10.0), F.col("prediction")).alias("predicted_revenue_musd"),
    )


HIT_INPUTS = ["log_popularity", "log_votes"]


def hit_classifier(catalogue: DataFrame) -> DataFrame:
    """Logistic regression of revenue >= budget on audience interest (popularity
    and votes); probabilities for held-out films.

    Without films to learn from there are no predictions.
    """
    films = catalogue.filter((F.col("budget_musd") > 0) & F.col("revenue_musd").isNotNull())
    data = _features(films).withColumn("label", (F.col("revenue_musd") >= F.col("budget_musd")).cast("double"))
    if data.filter(~_is_test()).isEmpty():
        return catalogue.sparkSession.createDataFrame([], "id bigint, hit boolean, probability double")
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=HIT_INPUTS, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100),
        ]
    )
    model = pipe.fit(data.filter(~_is_test()))
    scored = model.transform(data.filter(_is_test()))
    return scored.select(
        "id",
        (F.col("label") == 1.0).alias("hit"),
        vector_to_array("probability")[1].alias("probability"),
    )
