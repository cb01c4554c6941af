"""Listing models: schedule clustering, weekly hours imputation and business closure prediction."""

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizhours.execution import run_concurrently
from bizhours.functions.clock import DAY_SECONDS, HOUR_SECONDS, parse_review_time
from bizhours.functions.hours import DAYS, WEEK_SECONDS, daily_seconds
from bizhours.functions.text import parse_categories, normalize_name
from bizhours.models.fitting import (
    NEUTRAL_STARS,
    add_features,
    fit_logistic_regression,
    assign_fold,
)
from bizhours.operators.grouping import count_by
from bizhours.operators.listings import add_weekly_measures, filter_with_hours
from bizhours.operators.reviews import get_latest_deliveries
from bizhours.operators.skew import salted_join
from bizhours.scratch import materialize
from bizhours.sources.tables import replace_table

# Fallback feature shared by all businesses, covering those with no other known feature.
_ANY_BUSINESS = "any"
_PRIOR_BUSINESSES = 5


def cluster_schedules(
    businesses: DataFrame, profiles_path: str, clusters: int = 8, seed: int = 7
) -> DataFrame:
    """Cluster the weekly schedules of listings with hours, using k-means on daily hours.

    Overwrites the table at `profiles_path` with each cluster's `size` and `mean_hours`. A
    listing's `squared_distance` is measured from that centroid. Training uses distinct schedules
    weighted by listing count, since there are far fewer schedules than listings.
    """
    days = range(len(DAYS))
    schedules = materialize(
        add_weekly_measures(filter_with_hours(businesses)).select(
            "business_id",
            "open_seconds",
            F.transform(daily_seconds(), lambda seconds: seconds / HOUR_SECONDS).alias(
                "day_hours"
            ),
        )
    )
    distinct_schedules = count_by(schedules, ["day_hours"])
    if len(distinct_schedules.take(2)) < 2:
        assignments = schedules.withColumn("cluster_no", F.lit(0))
    else:
        vector = array_to_vector(F.col("day_hours"))
        kmeans = KMeans(
            k=clusters, seed=seed, weightCol="count", predictionCol="cluster_no"
        )
        model = kmeans.fit(distinct_schedules.withColumn("features", vector))
        assignments = model.transform(schedules.withColumn("features", vector))

    means_sql = ", ".join(f"avg(day_hours[{day}])" for day in days)
    cluster_profiles = replace_table(
        assignments.groupBy("cluster_no").agg(
            F.expr("count(*) AS size"), F.expr(f"array({means_sql}) AS mean_hours")
        ),
        profiles_path,
    )
    distance_sql = " + ".join(
        f"pow(day_hours[{day}] - mean_hours[{day}], 2)" for day in days
    )
    return assignments.join(F.broadcast(cluster_profiles), "cluster_no").selectExpr(
        "business_id",
        "open_seconds",
        "cluster_no",
        f"{distance_sql} AS squared_distance",
    )


def estimate_weekly_hours(businesses: DataFrame, folds: int = 5) -> DataFrame:
    """Return the weekly `listed_seconds` and `predicted_seconds` for each business.

    The features (`traits`) are a business's categories and its name, which chains share. The
    prediction is a weighted average of each feature's median weekly open time, favouring features
    with high support and low spread. Medians are computed out of fold to prevent target leakage.
    """
    traits_sql = f"""concat(
        array_compact(array('{_ANY_BUSINESS}', 'name:' || name)),
        transform(categories, category -> 'category:' || category))"""
    business_features = materialize(
        add_weekly_measures(businesses)
        .withColumns({"categories": parse_categories(), "name": normalize_name("name")})
        .groupBy("business_id")
        .agg(
            F.expr("max(open_seconds) AS listed_seconds"),
            F.expr(f"max({traits_sql}) AS traits"),
        )
        .withColumn("fold", assign_fold("business_id", folds))
    )
    exploded_features = business_features.withColumn("trait", F.explode("traits")).drop(
        "traits"
    )
    weighted_avg_sql = (
        f"coalesce(sum(trust * median) / sum(trust), {WEEK_SECONDS / 2}D)"
    )
    return (
        salted_join(
            exploded_features,
            _out_of_fold_stats(exploded_features, folds),
            ["trait", "fold"],
            "left",
        )
        .groupBy("business_id", "listed_seconds")
        .agg(F.expr(f"least({weighted_avg_sql}, {WEEK_SECONDS}D) AS predicted_seconds"))
    )


def _out_of_fold_stats(exploded_features: DataFrame, folds: int) -> DataFrame:
    """Compute the out-of-fold `median` weekly seconds and weight (`trust`) per feature and fold."""
    other_folds_sql = f"explode(array_remove(sequence(0, {folds - 1}), fold))"
    quartiles_sql = (
        "percentile(listed_seconds, array(0.25D, 0.5D, 0.75D), count) AS quartiles"
    )
    # Shrink the interquartile range of rare features toward a prior of one day per week.
    support_sql = f"(seen / (seen + {_PRIOR_BUSINESSES}))"
    spread_sql = f"{support_sql} * (quartiles[2] - quartiles[0]) + (1 - {support_sql}) * {DAY_SECONDS}"
    base_weight_sql = f"IF(trait = '{_ANY_BUSINESS}', 0.01D, 1D)"
    return (
        count_by(
            exploded_features.dropna(subset="listed_seconds"),
            ["trait", "fold", "listed_seconds"],
        )
        .withColumn("fold", F.expr(other_folds_sql))
        .groupBy("trait", "fold")
        .agg(F.expr("sum(count) AS seen"), F.expr(quartiles_sql))
        .selectExpr(
            "trait",
            "fold",
            "quartiles[1] AS median",
            f"{base_weight_sql} * {support_sql} / pow({spread_sql}, 2) AS trust",
        )
    )


def score_closures(
    businesses: DataFrame, reviews: DataFrame, folds: int = 4
) -> DataFrame:
    """Return each business's listed `is_closed` and predicted `probability` of permanent closure.

    Features are the listing's rating, categories and whether it publishes hours, plus the count,
    rating and recency of its reviews. Each fold is scored by a model trained on the other folds.
    """
    grouped_listings = businesses.withColumn("categories", parse_categories()).groupBy(
        "business_id"
    )
    listing_stats = grouped_listings.agg(
        F.expr("max(is_open = 0) FILTER (WHERE is_open IN (0, 1)) AS is_closed"),
        F.expr("avg(stars) FILTER (WHERE stars BETWEEN 1 AND 5) AS stars"),
        F.expr("max(review_count) AS declared"),
        F.expr("every(hours IS NULL) AS no_hours"),
        F.expr("max(categories) AS categories"),
    )
    review_stats = (
        get_latest_deliveries(reviews)
        .groupBy("business_id")
        .agg(
            F.expr("count(*) AS reviews"),
            F.expr(
                f"sum(stars - {NEUTRAL_STARS}D) FILTER (WHERE stars BETWEEN 1 AND 5) AS praise"
            ),
            F.max(F.least(parse_review_time(), "delivered_at")).alias("last_review"),
        )
    )
    as_of_date = reviews.agg(F.expr("date(max(delivered_at))")).scalar()
    numeric_features = {
        "listed_rating": f"coalesce(stars, {NEUTRAL_STARS}D)",
        "lacks_hours": "double(no_hours)",
        "declared_volume": "log1p(greatest(declared, 0))",
        "review_volume": "log1p(coalesce(reviews, 0))",
        "lacks_reviews": "double(reviews IS NULL)",
        "review_rating": "coalesce(praise / (reviews + 1), 0)",
        "silent_years": "coalesce(datediff(today, date(last_review)) / 365, 0)",
    }
    business_features = (
        listing_stats.join(review_stats, "business_id", "left")
        .withColumn("today", as_of_date)
        .selectExpr(
            "business_id",
            "is_closed",
            "categories",
            *(f"{v} AS {k}" for k, v in numeric_features.items()),
        )
        .withColumn("fold", assign_fold("business_id", folds))
    )
    examples = materialize(
        add_features(
            business_features, list(numeric_features), "categories", buckets=2**12
        )
    )

    def score_fold(fold: int) -> DataFrame:
        predict = fit_logistic_regression(
            examples.filter(f"fold != {fold}"), "is_closed"
        )
        return predict(examples.filter(f"fold = {fold}"))

    fold_predictions = run_concurrently(
        businesses.sparkSession, score_fold, range(folds)
    )
    return reduce(DataFrame.union, fold_predictions).select(
        "business_id", "is_closed", "probability"
    )
