"""Clean the report inputs by deduplicating businesses and filtering out invalid reviews."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizhours.execution import run_concurrently
from bizhours.operators.grouping import count_by, first_per_group
from bizhours.operators.listings import HAS_LOCATION, add_weekly_measures
from bizhours.operators.reviews import attach_review_counts, get_latest_deliveries
from bizhours.operators.skew import HotKeys, salted_join
from bizhours.plans import network, places
from bizhours.plans.city_names import build_canonical_city_mapping
from bizhours.schemas import (
    BUSINESSES_SCHEMA,
    CITY_COLUMNS,
    LOCATION_COLUMNS,
    REVIEWS_SCHEMA,
)
from bizhours.scratch import materialize
from bizhours.sources.tables import (
    read_table,
    replace_table,
    write_valid_and_rejected_rows,
)


def clean_inputs(businesses: DataFrame, reviews: DataFrame, output_dir: str) -> None:
    """Write four tables under `output_dir`, overwriting the output of any previous run.

    `ids` maps every listed id to its duplicate group. `listings` has each group's best row, keyed
    by group id, with its canonical city and an inferred postal code where one is missing.
    `reviews` has the latest delivery of each review, remapped to the group id, and `set_aside` has
    the rejected reviews, with `reason` 'unlisted_business' or else 'ring_member'. Duplicates, city
    names, postal codes and vote rings are all derived from the original inputs.
    """
    spark = businesses.sparkSession
    tasks = [
        lambda: places.group_duplicate_listings(businesses).drop("group_size"),
        lambda: build_canonical_city_mapping(businesses).drop("listings", "matched_by"),
        lambda: places.infer_postal_codes(businesses).selectExpr(
            "business_id", "postal_code AS proposed_code"
        ),
        lambda: network.detect_vote_rings(reviews)
        .selectExpr("user_id", "true AS in_ring")
        .distinct(),
    ]
    groups, city_mapping, postal_codes, ring_members = run_concurrently(
        spark, lambda f: materialize(f()), tasks
    )

    id_mapping = replace_table(groups, f"{output_dir}/ids")
    corrections = id_mapping.join(postal_codes, "business_id", "left")
    replace_table(
        _deduplicate_listings(businesses, corrections, city_mapping),
        f"{output_dir}/listings",
    )

    mapped_reviews = HotKeys.of(reviews, ["business_id"]).join(
        get_latest_deliveries(reviews), id_mapping, "left"
    )
    rejection_reason = (
        "IF(group_id IS NULL, 'unlisted_business', IF(in_ring, 'ring_member', NULL))"
    )
    classified_reviews = (
        HotKeys.of(reviews, ["user_id"])
        .join(mapped_reviews, ring_members, "left")
        .withColumn("business_id", F.coalesce("group_id", "business_id"))
        .selectExpr(*REVIEWS_SCHEMA.names, f"{rejection_reason} AS reason")
    )
    write_rejected = partial(replace_table, output=f"{output_dir}/set_aside")
    write_valid_and_rejected_rows(
        classified_reviews,
        REVIEWS_SCHEMA.names,
        f"{output_dir}/reviews",
        write_rejected,
    )


def summarize_cleaned_inputs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the merged id count, location, hours and review counts of each cleaned business."""
    table_names = ("ids", "listings", "reviews", "set_aside")
    id_mapping, listings, valid, rejected = (
        read_table(spark, f"{input_dir}/{name}") for name in table_names
    )
    review_counts = (
        valid.selectExpr("business_id", "cool", "false AS in_ring")
        .union(
            rejected.filter("reason = 'ring_member'").selectExpr(
                "business_id", "cool", "true"
            )
        )
        .groupBy("business_id")
        .agg(
            F.expr("count_if(NOT in_ring) AS reviews"),
            F.expr("count_if(NOT in_ring AND cool > 0) AS cool_reviews"),
            F.expr("count_if(in_ring) AS ring_reviews"),
        )
    )
    group_sizes = count_by(id_mapping, ["group_id"]).toDF("business_id", "merged_ids")
    summary = group_sizes.join(add_weekly_measures(listings), "business_id")
    return attach_review_counts(
        summary.select(*group_sizes.columns, *LOCATION_COLUMNS, "open_seconds"),
        review_counts,
    )


def _deduplicate_listings(
    businesses: DataFrame, corrections: DataFrame, city_mapping: DataFrame
) -> DataFrame:
    """Apply location corrections and keep one listing per duplicate group.

    Prefer rows with hours, then rows with a complete location. Break ties by the smallest id and
    location, then by the longest weekly open time.
    """
    with_canonical_city = salted_join(businesses, city_mapping, CITY_COLUMNS, "left")
    existing_code = F.nullif("postal_code", F.lit(""))
    corrected = (
        HotKeys.of(businesses, ["business_id"])
        .join(with_canonical_city, corrections)
        .withColumns(
            {
                "state": F.coalesce("canonical_state", "state"),
                "city": F.coalesce("canonical_city", "city"),
                "postal_code": F.coalesce(
                    existing_code, "proposed_code", "postal_code"
                ),
            }
        )
    )
    missing_flags = [F.isnull("hours"), ~F.expr(HAS_LOCATION)]
    order_by = [
        *missing_flags,
        "business_id",
        *LOCATION_COLUMNS,
        F.desc("open_seconds"),
    ]
    deduplicated = first_per_group(
        add_weekly_measures(corrected), ["group_id"], order_by
    )
    return deduplicated.withColumn("business_id", F.col("group_id")).select(
        BUSINESSES_SCHEMA.names
    )
