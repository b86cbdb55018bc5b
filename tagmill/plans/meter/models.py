"""Models of imported energy: daily load profile clustering and usage forecasting."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    map_from_entries,
    median,
    sequence,
    sort_array,
    struct,
    weekday,
    when,
    zeroifnull,
)

from tagmill.functions.casts import parse_offset_minutes
from tagmill.functions.clock import DAY, HOUR
from tagmill.plans.meter.sets import (
    CHANNEL_ID,
    IMPORT_SUFFIX,
    get_import_readings,
    explode_readings,
    get_current_sets_with_values,
)
from tagmill.plans.meter.usage import complete_day_usage
from tagmill.session import run_concurrently
from tagmill.sinks.scratch import materialize

_HOURS_PER_DAY = DAY // HOUR
# A single k-means run occasionally converges to a poor local optimum.
_KMEANS_RUNS = 3
# Prior weight, in days, for shrinking each day type's median towards the channel's overall median.
_PRIOR_DAYS = 0.5


def compute_load_profiles(files: DataFrame) -> DataFrame:
    """Return `total_kwh` and `shape` (each local hour's share) for channels covering all 24 hours."""
    sets = get_current_sets_with_values(files, "period").filter(
        col(CHANNEL_ID).endswith(IMPORT_SUFFIX)
    )
    readings = explode_readings(
        sets.withColumn("offset", parse_offset_minutes(col("period.start_time")))
    )
    return (
        readings.filter("reading_value IS NOT NULL")
        .groupBy(
            CHANNEL_ID,
            expr(f"pmod(slot_start + offset * 60, {DAY}) div {HOUR} AS hour"),
        )
        .agg(F.sum("reading_value").alias("kwh"))
        .groupBy(CHANNEL_ID)
        .agg(
            F.sum("kwh").alias("total_kwh"),
            expr("collect_list(struct(hour, kwh)) AS hours"),
        )
        .filter(
            f"size(hours) = {_HOURS_PER_DAY} AND total_kwh > 0 AND total_kwh < double('Infinity')"
        )
        .selectExpr(
            CHANNEL_ID,
            "total_kwh",
            "transform(sort_array(hours).kwh, kwh -> kwh / total_kwh) AS shape",
        )
    )


def cluster_load_profiles(files: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster load profiles with k-means; return each channel's cluster and centroid distance."""
    profiles = materialize(compute_load_profiles(files), "shapes")
    num_clusters = min(num_clusters, profiles.select("shape").distinct().count())
    features = profiles.withColumn("features", array_to_vector("shape"))
    assignments = features.withColumn("prediction", lit(0))
    if num_clusters > 1:
        # An initialization step may find only one new centroid, and the fit fails with too few.
        kmeans = KMeans(k=num_clusters, initSteps=num_clusters, tol=0, maxIter=50)
        fit_tasks = [
            partial(kmeans.fit, features, {kmeans.seed: seed})
            for seed in range(_KMEANS_RUNS)
        ]
        models = run_concurrently(files.sparkSession, fit_tasks)
        assignments = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(features)

    # There is one row per cluster. Renumber them so that empty clusters leave no gaps in the ids.
    centroid = array([expr(f"avg(shape[{hour}])") for hour in range(_HOURS_PER_DAY)])
    centroids = assignments.groupBy("prediction").agg(centroid.alias("mean"))
    centroids = centroids.agg(
        sort_array(collect_list(struct("prediction", "mean")))
    ).scalar()
    squared_diffs = (
        "zip_with(shape, means[cluster_id].mean, (share, mean) -> pow(share - mean, 2))"
    )
    return (
        assignments.withColumn("means", centroids)
        .withColumn(
            "cluster_id", expr("int(array_position(means.prediction, prediction) - 1)")
        )
        .selectExpr(
            CHANNEL_ID,
            "total_kwh",
            "cluster_id",
            f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square)) AS distance",
        )
    )


def _is_weekend(date_col: str) -> Column:
    return weekday(date_col) >= 5


def forecast_usage(
    files: DataFrame, first_day: date, horizon_days: int = 7, min_days: int = 7
) -> DataFrame:
    """Forecast each channel's usage from `first_day`, alongside actuals and the historical mean.

    The model trains on complete days before `first_day` and requires `min_days` of them per channel.
    Homes use more at weekends and offices less, so weekends and workdays are estimated separately.
    Estimates use medians, which are robust to spikes and stuck meters.
    """
    last_day = first_day + timedelta(days=horizon_days - 1)
    day = col("usage_day")
    usage = col("usage_kwh")
    past_usage = when(day < first_day, usage)

    def smoothed_median(is_day_type: Column) -> Column:
        day_count = count(when(is_day_type, past_usage))
        day_type_median = zeroifnull(median(when(is_day_type, past_usage)))
        return (day_type_median * day_count + median(past_usage) * _PRIOR_DAYS) / (
            day_count + _PRIOR_DAYS
        )

    actual = when(day.between(first_day, last_day), struct(day, usage))
    channel_stats = (
        complete_day_usage(get_import_readings(files))
        .groupBy(CHANNEL_ID)
        .agg(
            count(past_usage).alias("past_days"),
            avg(past_usage).alias("baseline_kwh"),
            smoothed_median(_is_weekend("usage_day")).alias("weekend_kwh"),
            smoothed_median(~_is_weekend("usage_day")).alias("workday_kwh"),
            map_from_entries(collect_list(actual)).alias("actual"),
        )
        .filter(col("past_days") >= min_days)
    )
    weekend_estimate = when(_is_weekend("usage_day"), col("weekend_kwh"))
    predicted = weekend_estimate.otherwise(col("workday_kwh"))
    horizon = explode(sequence(lit(first_day), lit(last_day)))
    return channel_stats.withColumn("usage_day", horizon).select(
        CHANNEL_ID,
        "usage_day",
        col("actual")[day].alias("actual_kwh"),
        "baseline_kwh",
        greatest(predicted, lit(0.0)).alias("predicted_kwh"),
    )
