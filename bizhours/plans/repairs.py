"""Suggested corrections for listings. These are advisory and do not affect the reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizhours.functions import geo
from bizhours.functions.hours import day_names
from bizhours.operators.skew import salted_join
from bizhours.operators.spatial import add_position
from bizhours.plans.quality import find_invalid_hours_values
from bizhours.schemas import CITY_COLUMNS

# A time is an hour with optional minutes, seconds and am/pm. Any dash or "to" separates two times.
_LENIENT_TIME_PATTERN = r"\s*(\d{1,2})(?:[:.]([0-5]?\d))?(?::[0-5]?\d)?\s*(am|pm)?\s*"
_LENIENT_INTERVAL_PATTERN = (
    rf"(?i)^{_LENIENT_TIME_PATTERN}(?:\p{{Pd}}|to){_LENIENT_TIME_PATTERN}\z"
)


def _parse_lenient_minutes(first_group: int) -> Column:
    hour, minute, am_pm = (
        f"regexp_extract(raw, r'{_LENIENT_INTERVAL_PATTERN}', {first_group + offset})"
        for offset in range(3)
    )
    return F.expr(f"""
        60 * CASE WHEN {am_pm} = '' THEN try_cast({hour} AS int)
                  WHEN int({hour}) <= 12 THEN int({hour}) % 12 + IF({am_pm} ILIKE 'pm', 12, 0) END
        + coalesce(try_cast({minute} AS int), 0)""")


def suggest_hours_repairs(businesses: DataFrame) -> DataFrame:
    """Return each invalid `hours` key or value, with a `suggested` correction if it is unambiguous.

    `Sun` and `sunday ` become `Sunday`. `9-17`, `9am-5pm` and `9:0:0-17:0:0` become `9:0-17:0`,
    and `18:0-26:0` becomes `18:0-2:0`. No suggestion is made for split shifts, `closed`, or
    ambiguous values: `9-5` and `9.00-5.00` (5am or 5pm), and `9am-9am` (24 hours or none).
    """
    key = F.lower(F.trim("raw"))
    matching_days = F.filter(
        day_names(), lambda day: F.lower(day).startswith(key) & (F.length(key) >= 3)
    )
    is_unambiguous = """
        opens < 1440 AND (closes - opens < 1440 OR closes = 1440) AND closes != opens
        AND CASE regexp_count(raw, '(?i)[ap]m')
            WHEN 0 THEN closes > opens OR opens >= 13 * 60 OR closes < 60
            WHEN 1 THEN false ELSE true END"""
    interval = "concat(opens div 60, ':', opens % 60, '-', closes div 60 % 24, ':', closes % 60)"
    suggested = F.when(F.col("problem") == "unknown_key", F.get(matching_days, 0)).when(
        F.expr(is_unambiguous), F.expr(interval)
    )
    return (
        find_invalid_hours_values(businesses)
        .withColumns(
            {"opens": _parse_lenient_minutes(1), "closes": _parse_lenient_minutes(4)}
        )
        .select("problem", "raw", suggested.alias("suggested"), "entries", "businesses")
    )


def find_misplaced_listings(
    businesses: DataFrame, radius_m: float = 100_000.0, min_positions: int = 3
) -> DataFrame:
    """Find listings whose coordinates are out of range or more than `radius_m` from their city centre.

    `distance_m` is the distance from the centre, or null if out of range. `is_swapped` is true if
    swapping latitude and longitude would put the listing within the radius. Outlier detection needs
    at least `min_positions` distinct valid positions in the city. With fewer, or without a city,
    only the range is checked, and `is_swapped` is true if the swapped coordinates are in range.
    """
    coordinates = businesses.select(
        "business_id", *CITY_COLUMNS, "latitude", "longitude"
    )
    coordinates = coordinates.dropna(subset=["latitude", "longitude"])
    centres = (
        add_position(
            coordinates.filter("trim(city) != ''").drop("business_id").distinct()
        )
        .groupBy(*CITY_COLUMNS)
        .agg(geo.median_position("at").alias("centre"), F.expr("count(*) AS places"))
        .filter(f"places >= {min_positions}")
    )

    def distance_from_centre(latitude: str, longitude: str) -> Column:
        return F.when(
            geo.has_valid_coordinates(latitude, longitude)
            & F.isnotnull("centre_latitude"),
            geo.great_circle_m(
                latitude, longitude, "centre_latitude", "centre_longitude"
            ),
        )

    centre_coordinates = centres.selectExpr(
        *CITY_COLUMNS,
        "degrees(atan2(centre.z, hypot(centre.x, centre.y))) AS centre_latitude",
        "degrees(atan2(centre.y, centre.x)) AS centre_longitude",
    )
    is_valid_if_swapped = F.coalesce(
        distance_from_centre("longitude", "latitude") <= radius_m,
        geo.has_valid_coordinates("longitude", "latitude"),
    )
    return (
        salted_join(coordinates, centre_coordinates, CITY_COLUMNS, "left")
        .select(
            *coordinates.columns,
            distance_from_centre("latitude", "longitude").alias("distance_m"),
            is_valid_if_swapped.alias("is_swapped"),
        )
        .filter(~geo.has_valid_coordinates() | (F.col("distance_m") > radius_m))
    )
