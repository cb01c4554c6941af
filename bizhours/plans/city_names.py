"""Map the spelling variants of each city to one canonical name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizhours.functions import geo
from bizhours.functions.text import normalize_name, strip_accents, words
from bizhours.operators.grouping import first_per_group
from bizhours.schemas import CITY_COLUMNS, LOCATION_COLUMNS
from bizhours.scratch import materialize

# The state and city name, normalized to remove spelling variations.
_NAME_KEYS = ["region", "name"]

# Common abbreviations in place names.
_ABBREVIATIONS = {
    "st": "saint",
    "ste": "sainte",
    "ft": "fort",
    "mt": "mount",
    "twp": "township",
    "boro": "borough",
    "hts": "heights",
    "n": "north",
    "e": "east",
    "s": "south",
    "w": "west",
}
# Words that usually indicate a separate, neighbouring town when they follow a town's name.
_NEIGHBOUR_WORDS = (
    "beach falls gardens grove heights hills junction lake park springs valley".split()
)


def build_canonical_city_mapping(
    businesses: DataFrame, radius_m: float = 25_000.0
) -> DataFrame:
    """Map each raw `state` and `city` to canonical values, recording the rule in `matched_by`.

    Spellings that differ only in case, accents, spacing, punctuation or abbreviations normalize to
    one name ('spelling'). A name and a longer one in the same state that appends words to it, such
    as `Harbury/Old Town`, match if they share a postal code ('postal_code') or lie within the
    radius ('position'). Proximity is not enough for `Harbury Falls`, which may be a neighbouring
    town. Listing counts do not affect matching. They only select the canonical value: the most
    frequent spelling of the city's most frequent name, which is labelled 'itself'.
    """
    locations = materialize(_summarize_locations(businesses))
    spellings = locations.groupBy(*_NAME_KEYS, *CITY_COLUMNS).agg(
        F.expr("sum(listings) AS listings"), geo.median_position("at").alias("at")
    )
    names = materialize(
        spellings.groupBy(_NAME_KEYS).agg(
            F.expr(
                "min_by(struct(state, city, at), struct(-listings, state, city)) AS usual"
            ),
            F.expr("sum(listings) AS total"),
        )
    )
    clustered_names = materialize(
        names.join(
            _find_parent_cities(names, locations, radius_m), _NAME_KEYS, "left"
        ).withColumn("family", F.coalesce("stem", "name"))
    )
    canonical_names = clustered_names.groupBy("region", "family").agg(
        F.expr("min_by(struct(name, usual, evidence), struct(-total, name)) AS head")
    )
    return (
        spellings.join(clustered_names, _NAME_KEYS)
        .join(canonical_names, ["region", "family"])
        .selectExpr(
            *CITY_COLUMNS,
            "head.usual.state AS canonical_state",
            "head.usual.city AS canonical_city",
            "listings",
            """CASE WHEN name != head.name THEN coalesce(evidence, head.evidence)
                    WHEN state = usual.state AND city = usual.city THEN 'itself'
                    ELSE 'spelling' END AS matched_by""",
        )
    )


def _summarize_locations(businesses: DataFrame) -> DataFrame:
    """Compute each location's listing count, centre, normalized name and name prefixes (`stems`)."""
    expansions = ", ".join(
        f"'{abbr}', '{word}'" for abbr, word in _ABBREVIATIONS.items()
    )
    prefixes_expr = """filter(
        transform(words, (word, i) -> named_struct(
            'stem', array_join(slice(words, 1, i), ''), 'next_word', word)),
        start -> start.stem != '')"""
    return (
        businesses.dropna(subset=CITY_COLUMNS)
        .withColumn("at", F.when(geo.has_valid_coordinates(), geo.cartesian_position()))
        .groupBy(*LOCATION_COLUMNS)
        .agg(F.expr("count(*) AS listings"), geo.median_position("at").alias("at"))
        .withColumns({"region": normalize_name("state"), "name": strip_accents("city")})
        .withColumn("words", words("name"))
        .withColumn(
            "words",
            F.expr(f"transform(words, word -> nvl(map({expansions})[word], word))"),
        )
        .withColumns(
            {"name": F.array_join("words", ""), "stems": F.expr(prefixes_expr)}
        )
    )


def _find_parent_cities(
    names: DataFrame, locations: DataFrame, radius_m: float
) -> DataFrame:
    """Return the parent name (`stem`) and match `evidence` for each name that extends another."""
    prefix_keys = ["region", "stem"]
    postal_codes = locations.filter("postal_code != ''").selectExpr(
        "region", "name AS stem", "postal_code", "'postal_code' AS evidence"
    )
    is_near = geo.euclidean_distance("usual.at", "parent.at") <= geo.chord_length(
        radius_m
    )
    position_evidence = F.when(is_near & ~F.col("names_neighbour"), "position")
    matches = (
        locations.selectExpr(*_NAME_KEYS, "postal_code", "inline(stems)")
        .join(postal_codes.distinct(), [*prefix_keys, "postal_code"], "left")
        .groupBy(*_NAME_KEYS, "stem")
        .agg(
            F.expr("max(evidence) AS evidence"),
            F.max(F.col("next_word").isin(_NEIGHBOUR_WORDS)).alias("names_neighbour"),
        )
        .join(names, _NAME_KEYS)
        .join(names.drop("total").toDF(*prefix_keys, "parent"), prefix_keys)
        .withColumn("evidence", F.coalesce("evidence", position_evidence))
        .filter("evidence IS NOT NULL")
    )
    # A name that has a parent of its own cannot be the root of a cluster.
    root_matches = matches.join(
        matches.selectExpr("region", "name AS stem"), prefix_keys, "anti"
    )
    best_matches = first_per_group(
        root_matches, _NAME_KEYS, [F.expr("evidence != 'postal_code'"), "stem"]
    )
    return best_matches.select(*_NAME_KEYS, "stem", "evidence")
