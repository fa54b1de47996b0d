"""Classify and cluster locations by their annual trading patterns."""

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.execution import run_in_parallel, materialize
from tillcast.functions.dates import selling_days_in_month
from tillcast.operators.days import has_own_calendar
from tillcast.operators.guards import is_plausible_days
from tillcast.operators.horizon import get_latest_requests
from tillcast.operators.rows import union_all

MIN_MONTHS = 12
_MONTH_NUMBERS = range(1, 13)


def score_own_calendar_likelihood(
    actuals: DataFrame, requests: DataFrame, num_folds: int = 3
) -> DataFrame:
    """Estimate the probability that each location with a year of history has its own calendar.

    ``is_ocl`` is the label from the location's latest request, if any. Scores are out-of-fold
    predictions: locations are hashed into folds, and each fold is scored by a logistic regression
    trained on the others, so an incorrect label can't leak into its own score.
    """
    labels = get_latest_requests(requests, "location_type_code").select(
        "loc_num", has_own_calendar().alias("is_ocl")
    )
    locations = materialize(
        _build_pattern_features(actuals)
        .join(labels, "loc_num", "left")
        .withColumns(
            {
                "label": F.col("is_ocl").cast("double"),
                "fold": F.pmod(F.xxhash64("loc_num"), F.lit(num_folds)),
            }
        )
    )
    scoring_tasks = [partial(_score_fold, locations, fold) for fold in range(num_folds)]
    return union_all(run_in_parallel(locations.sparkSession, scoring_tasks))


def cluster_by_seasonality(
    actuals: DataFrame, num_clusters: int = 5, num_runs: int = 3
) -> DataFrame:
    """Cluster locations with k-means on their mean selling days in each month of the year.

    Locations missing any month of the year are excluded. Each run uses a different seed, and the
    model with the lowest training cost is kept.
    """
    profiles = materialize(
        actuals.filter(is_plausible_days())
        .groupBy("loc_num")
        .agg(F.array(*_avg_by_month_of_year(F.col("days"))).alias("profile"))
        .filter(F.forall("profile", lambda days: days.isNotNull()))
        .withColumn("features", array_to_vector("profile"))
    )
    if profiles.isEmpty():
        clustered = profiles.withColumn("cluster_id", F.lit(0))
    else:
        # The default block solver fails if there are fewer distinct profiles than clusters.
        kmeans = partial(
            KMeans,
            k=num_clusters,
            maxIter=200,
            solver="row",
            predictionCol="cluster_id",
        )
        fit_tasks = [
            partial(kmeans(seed=seed).fit, profiles) for seed in range(num_runs)
        ]
        models = run_in_parallel(profiles.sparkSession, fit_tasks)
        clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
            profiles
        )
    means = [F.avg(F.col("profile")[month_num - 1]) for month_num in _MONTH_NUMBERS]
    # Safe to broadcast: one row per cluster.
    centroids = F.broadcast(
        clustered.groupBy("cluster_id").agg(F.array(*means).alias("centre"))
    )
    squared_diffs = F.zip_with(
        "profile", "centre", lambda days, mean: (days - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return clustered.join(centroids, "cluster_id").select(
        "loc_num", "cluster_id", distance.alias("centre_distance")
    )


def _avg_by_month_of_year(value: Column) -> list[Column]:
    return [
        F.avg(F.when(F.month("month") == month_num, value))
        for month_num in _MONTH_NUMBERS
    ]


def _build_pattern_features(actuals: DataFrame) -> DataFrame:
    """Build per-location features comparing selling days with a Monday-to-Saturday schedule."""
    shortfall = F.col("shortfall")
    monthly_shortfalls = _avg_by_month_of_year(shortfall)

    def fraction_where(condition: Column) -> Column:
        return F.avg(condition.cast("double"))

    features = F.array(
        fraction_where(shortfall < -1),
        fraction_where(shortfall.between(3, 7)),
        fraction_where(shortfall > 7),
        F.greatest(*monthly_shortfalls) - F.least(*monthly_shortfalls),
    )
    return (
        actuals.filter(is_plausible_days())
        .withColumn("shortfall", selling_days_in_month("month") - F.col("days"))
        .groupBy("loc_num")
        .agg(F.count("*").alias("months"), features.alias("features"))
        .filter(F.col("months") >= MIN_MONTHS)
        .select("loc_num", array_to_vector("features").alias("features"))
    )


def _score_fold(locations: DataFrame, fold: int) -> DataFrame:
    train_df = locations.filter((F.col("fold") != fold) & F.col("label").isNotNull())
    holdout_df = locations.filter(F.col("fold") == fold)
    base_rate = train_df.agg(F.avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        # Training requires both classes, so fall back to a constant score.
        score = F.lit(0.5 if base_rate is None else base_rate)
    else:
        holdout_df = (
            LogisticRegression(regParam=0.01, tol=1e-4)
            .fit(train_df)
            .transform(holdout_df)
        )
        score = vector_to_array("probability")[1]
    return holdout_df.select("loc_num", "is_ocl", score.alias("ocl_score"))
