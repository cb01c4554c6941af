"""Tests for held-out model accuracy and target leakage."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from bizhours.models import listings, reviews
from bizhours.operators.listings import daily_open_seconds
from bizhours.queries import predictions
from bizhours.sources.tables import Tables, read_table
from tests import helpers
from tests.helpers import assert_rows_equal, collect_sorted_rows

CUTOFF = date(2024, 7, 1)
FROM_CUTOFF_FILTER = "review_date >= '2024-07-01'"


def area_under_curve(predictions_df, label_column):
    labeled_pdf = predictions_df.dropna(subset=label_column).toPandas()
    is_positive = labeled_pdf[label_column].astype(bool)
    mean_rank_excess = (
        labeled_pdf.probability.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2
    )
    return mean_rank_excess / (~is_positive).sum()


def assert_all_between(df, column, low, high):
    values = [value for (value,) in collect_sorted_rows(df.select(column))]
    assert values and all(
        value is not None and low <= value <= high for value in values
    )


def test_schedule_clusters_explain_most_variance(spark, sample_dir, tmp_path):
    businesses_df = Tables(spark, sample_dir).businesses.withColumn(
        "business_id", F.expr("to_json(map_entries(hours))")
    )
    assignments = collect_sorted_rows(
        listings.cluster_schedules(businesses_df, str(tmp_path))
    )
    daily_hours = {
        row[0]: np.array(row[1:]) / 3600
        for row in collect_sorted_rows(daily_open_seconds(businesses_df))
    }
    vectors = np.array([daily_hours[row[0]] for row in assignments])
    _, _, clusters, distances = map(np.array, zip(*assignments))

    profiles = collect_sorted_rows(read_table(spark, str(tmp_path)))
    assert [cluster_id for cluster_id, _, _ in profiles] == list(range(8))
    for cluster_id, size, centroid in profiles:
        members = vectors[clusters == cluster_id]
        assert (size, centroid) == (len(members), pytest.approx(members.mean(axis=0)))
        assert distances[clusters == cluster_id] == pytest.approx(
            ((members - centroid) ** 2).sum(axis=1)
        )
    assert distances.sum() <= 0.3 * ((vectors - vectors.mean(axis=0)) ** 2).sum()


def test_hours_model_beats_median_baseline(spark, large_sample_dir):
    labeled_pdf = (
        predictions.missing_hours_model(spark, large_sample_dir).dropna().toPandas()
    )
    baseline_mae = (
        (labeled_pdf.listed_seconds - labeled_pdf.listed_seconds.median()).abs().mean()
    )
    assert (
        labeled_pdf.listed_seconds - labeled_pdf.predicted_seconds
    ).abs().mean() <= 0.85 * baseline_mae


def test_hours_model_has_no_target_leakage(awkward, salting):
    def estimate(businesses_df):
        result_df = listings.estimate_weekly_hours(businesses_df)
        assert_all_between(result_df, "predicted_seconds", 0, 604800)
        assert_rows_equal(
            result_df.select("business_id"),
            businesses_df.select("business_id").distinct(),
        )
        return result_df.where("business_id = 'b1'").select("predicted_seconds")

    masked_hours = F.expr("IF(business_id = 'b1', NULL, hours)")
    masked_df = awkward.businesses.withColumn("hours", masked_hours)
    assert_rows_equal(estimate(awkward.businesses), estimate(masked_df))


def test_closure_model_meets_auc_threshold(spark, large_sample_dir):
    result_df = predictions.closed_business_model(spark, large_sample_dir)
    assert area_under_curve(result_df, "is_closed") >= 0.77


def test_closure_model_has_no_target_leakage(awkward):
    def score(status):
        is_open_expr = F.expr(f"IF(business_id = 'b1', {status}, is_open)")
        businesses_df = awkward.businesses.withColumn("is_open", is_open_expr)
        result_df = listings.score_closures(businesses_df, awkward.reviews, folds=2)
        assert_all_between(result_df, "probability", 0, 1)
        assert_rows_equal(
            result_df.select("business_id"),
            businesses_df.select("business_id").distinct(),
        )
        return result_df.where("business_id = 'b1'").first()

    closed_row, open_row = score(0), score(1)
    assert (closed_row.is_closed, open_row.is_closed) == (True, False)
    assert closed_row.probability == pytest.approx(open_row.probability)


def test_cool_review_model_meets_auc_threshold(spark, large_sample_dir):
    result_df = predictions.cool_review_model(spark, large_sample_dir)
    assert area_under_curve(result_df, "is_cool") >= 0.7


def test_future_votes_do_not_leak_into_cool_probability(awkward, salting):
    masked_votes = {
        v: F.expr(f"IF({FROM_CUTOFF_FILTER}, NULL, {v})")
        for v in ("useful", "funny", "cool")
    }
    with_votes_df, without_votes_df = (
        reviews.predict_cool_reviews(df, CUTOFF).drop("is_cool")
        for df in (awkward.reviews, awkward.reviews.withColumns(masked_votes))
    )
    assert_all_between(with_votes_df, "probability", 0, 1)
    assert_rows_equal(with_votes_df, without_votes_df)


def test_star_rating_model_beats_mean_baseline(spark, sample_dir):
    result_pdf = predictions.star_rating_model(spark, sample_dir).toPandas()
    rmse = np.sqrt(((result_pdf.stars - result_pdf.predicted_stars) ** 2).mean())
    assert rmse <= 0.85 * result_pdf.stars.std(ddof=0)


def test_future_ratings_do_not_leak_into_predicted_stars(awkward, salting):
    inverted_df = awkward.reviews.withColumn(
        "stars", F.expr(f"IF({FROM_CUTOFF_FILTER}, 6 - stars, stars)")
    )
    result_df = reviews.predict_stars(awkward.reviews, CUTOFF).drop("stars")
    assert_all_between(result_df, "predicted_stars", 1, 5)
    assert_rows_equal(
        result_df, reviews.predict_stars(inverted_df, CUTOFF).drop("stars")
    )
    pair_predictions = {row[1:] for row in collect_sorted_rows(result_df)}
    assert len(pair_predictions) == len(
        {prediction[:2] for prediction in pair_predictions}
    )


def test_forecast_beats_constant_baseline(spark, large_sample_dir):
    result_pdf = predictions.review_volume_forecast(spark, large_sample_dir).toPandas()
    assert sorted(result_pdf.review_day) == [
        date(2024, 12, day) for day in range(1, 32)
    ]
    baseline_mae = (result_pdf.actual - result_pdf.actual.median()).abs().mean()
    assert (result_pdf.actual - result_pdf.forecast).abs().mean() <= 0.8 * baseline_mae


def test_future_reviews_do_not_leak_into_forecast(awkward):
    shifted_date = F.expr(
        f"IF({FROM_CUTOFF_FILTER}, '2024-07-02 12:00:00', review_date)"
    )
    original_df, shifted_df = (
        reviews.forecast_volume(df, CUTOFF, days=10).drop("actual")
        for df in (
            awkward.reviews,
            awkward.reviews.withColumn("review_date", shifted_date),
        )
    )
    assert_all_between(original_df, "forecast", 0, 20)
    assert_rows_equal(original_df, shifted_df)


@pytest.mark.parametrize(
    "start", [date(2024, 3, 1), date(2024, 3, 2), date(2024, 3, 9)]
)
def test_forecast_requires_no_minimum_history(awkward, start):
    assert_all_between(
        reviews.forecast_volume(awkward.reviews, start, days=7), "forecast", 0, 20
    )


def test_forecast_uses_full_review_history(spark):
    def forecast(days_ago):
        dates = [str(datetime(2024, 7, 1) - timedelta(days=age)) for age in days_ago]
        reviews_df = helpers.reviews(
            spark, [{"review_date": date_str} for date_str in dates]
        )
        return reviews.forecast_volume(reviews_df, CUTOFF, days=1).first().forecast

    day_offsets = list(range(1, 1500))
    assert forecast([*day_offsets, 1400]) == pytest.approx(1, abs=0.01)
    assert forecast([*day_offsets, *10 * day_offsets[1200:]]) != pytest.approx(
        1, abs=0.01
    )
