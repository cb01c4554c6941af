"""Review models, each trained only on reviews written before a cutoff date.

Reviews are deduplicated to their latest delivery, and those with an invalid date are dropped.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizhours.functions.clock import timestamp_literal
from bizhours.functions.text import words
from bizhours.models.fitting import NEUTRAL_STARS, add_features, fit_logistic_regression
from bizhours.operators.grouping import count_by
from bizhours.operators.reviews import filter_dated_reviews, get_latest_deliveries
from bizhours.operators.skew import HotKeys
from bizhours.scratch import materialize

_YEAR_DAYS = 365.25
_PRIOR_OUTCOMES = 8


def _split_at_cutoff(reviews: DataFrame, cutoff: date) -> DataFrame:
    is_past = F.col("written_at") < timestamp_literal(cutoff)
    return filter_dated_reviews(get_latest_deliveries(reviews)).withColumn(
        "is_past", is_past
    )


def predict_cool_reviews(reviews: DataFrame, cutoff: date) -> DataFrame:
    """Return `is_cool` and its predicted `probability` for reviews written on or after the cutoff.

    Features are the full text, its length, the rating, and the historical cool rates of the
    author and the business. Votes on the returned reviews never leak into the model.
    """
    split = _split_at_cutoff(reviews, cutoff)
    outcomes = split.selectExpr(
        "review_id",
        "user_id",
        "business_id",
        "IF(is_past, int(cool > 0), NULL) AS outcome",
    )
    numeric_features = {
        "text_length": "log1p(coalesce(length(text), 0))",
        "lacks_text": "double(coalesce(text, '') = '')",
        "rating": f"IF(stars BETWEEN 1 AND 5, stars, {NEUTRAL_STARS}D)",
        "author_record": "user_id_record",
        "business_record": "business_id_record",
    }
    # Compute the target encodings on ids alone so that the review text is shuffled only once.
    features = split.join(_target_encode(outcomes), "review_id").select(
        "review_id",
        "is_past",
        F.expr("cool > 0 AS is_cool"),
        words("text").alias("words"),
        *(F.expr(f"{expr} AS {name}") for name, expr in numeric_features.items()),
    )
    examples = materialize(
        add_features(features, list(numeric_features), "words", buckets=2**14)
    )
    predict = fit_logistic_regression(examples.filter("is_past"), "is_cool")
    return predict(examples.filter("NOT is_past")).select(
        "review_id", "is_cool", "probability"
    )


def _target_encode(outcomes: DataFrame) -> DataFrame:
    """Compute leave-one-out target encodings of each review's author and business.

    Encodings are offsets from the global mean, smoothed towards 0 when few outcomes are known.
    """
    outcomes = materialize(outcomes)
    (mean,) = outcomes.agg(F.expr("coalesce(avg(outcome), 0)")).first()
    encoding_expr = f"""coalesce(
        (excess - coalesce(outcome - {mean}D, 0))
        / (seen - int(outcome IS NOT NULL) + {_PRIOR_OUTCOMES}), 0)"""
    encoded = outcomes
    for key in ("user_id", "business_id"):
        key_stats = outcomes.groupBy(key).agg(
            F.expr(f"sum(outcome - {mean}D) AS excess"),
            F.expr("count(outcome) AS seen"),
        )
        encoded = HotKeys.of(outcomes, [key]).join(encoded, key_stats, "left")
        encoded = encoded.withColumn(f"{key}_record", F.expr(encoding_expr)).drop(
            "excess", "seen"
        )
    return encoded.select("review_id", "user_id_record", "business_id_record")


def predict_stars(reviews: DataFrame, cutoff: date) -> DataFrame:
    """Return `predicted_stars` for each rated review written on or after the cutoff.

    The prediction is the global mean rating, plus a business bias, plus a user bias fitted on
    the residuals. Both biases shrink towards 0 when there are few ratings, and are 0 for an
    unseen business or user.
    """
    ratings = materialize(
        _split_at_cutoff(reviews, cutoff)
        .filter("user_id IS NOT NULL AND stars BETWEEN 1 AND 5")
        .select("review_id", "user_id", "business_id", "stars", "is_past")
    )
    (mean,) = (
        ratings.filter("is_past")
        .selectExpr(f"coalesce(avg(stars), {NEUTRAL_STARS}D)")
        .first()
    )
    fitted = ratings.withColumn("predicted", F.lit(mean))
    for key in ("business_id", "user_id"):
        biases = (
            fitted.filter("is_past")
            .groupBy(key)
            .agg(F.expr("sum(stars - predicted) / (count(*) + 1) AS offset"))
        )
        fitted = HotKeys.of(ratings, [key]).join(fitted, biases, "left")
        fitted = fitted.withColumn(
            "predicted", F.expr("predicted + coalesce(offset, 0)")
        )
        fitted = fitted.drop("offset")
    return fitted.filter("NOT is_past").selectExpr(
        "review_id",
        "user_id",
        "business_id",
        "stars",
        "least(greatest(predicted, 1D), 5D) AS predicted_stars",
    )


def forecast_volume(reviews: DataFrame, start: date, days: int) -> DataFrame:
    """Return the `actual` and `forecast` daily review counts for `days` days from `start`.

    The square root of the daily count (a variance-stabilizing transform) is regressed on the
    weekday, a trend and yearly seasonality. Training uses all earlier days, with weights that
    have a one-year half-life. A ridge penalty equivalent to about one day of data keeps
    coefficients near 0 when the history is too short to estimate them.
    """
    review_days = filter_dated_reviews(get_latest_deliveries(reviews)).selectExpr(
        f"datediff(date(written_at), DATE '{start}') AS day"
    )
    daily_counts = materialize(count_by(review_days, ["day"], "actual"))
    (first_day,) = daily_counts.agg(F.expr("least(min(day), 0)")).first()

    terms = [f"double(pmod(day, 7) = {weekday})" for weekday in range(7)]
    terms += ["years", "sin(2 * pi() * years)", "cos(2 * pi() * years)"]
    calendar = (
        reviews.sparkSession.range(first_day, days, numPartitions=1)
        .selectExpr("int(id) AS day", f"id / {_YEAR_DAYS}D AS years")
        .join(daily_counts, "day", "left")
        .fillna({"actual": 0})
        .withColumn("features", array_to_vector(F.expr(f"array({', '.join(terms)})")))
    )
    future = calendar.filter("day >= 0")
    if first_day < 0:
        train_df = calendar.filter("day < 0").selectExpr(
            "features", "sqrt(actual) AS label", "pow(2, years) AS weight"
        )
        penalty = 1 / sum(2 ** (day / _YEAR_DAYS) for day in range(first_day, 0))
        regression = LinearRegression(
            weightCol="weight", regParam=penalty, standardization=False
        )
        future = regression.fit(train_df).transform(future)
    else:
        future = future.withColumn("prediction", F.lit(0.0))
    return future.selectExpr(
        f"date_add(DATE '{start}', day) AS review_day",
        "actual",
        "pow(greatest(prediction, 0D), 2) AS forecast",
    )
