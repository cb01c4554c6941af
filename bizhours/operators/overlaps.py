"""Find owners with items in common, without self-joining all owners of a popular item.

The overlap of two owners is their shared rare items plus their shared popular items. Rare items
have few owners, so they use a plain self-join. Owners with identical sets of popular items form
a group (the `kind` column), and a similarity search finds each group's top matches (see
`set_search`). Only the items beyond a group's 64 most popular still need a pairwise join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizhours.operators.grouping import count_by, top_per_group
from bizhours.operators.set_search import find_most_similar_sets
from bizhours.operators.skew import HotKeys, salted_join
from bizhours.scratch import materialize

POPULARITY_THRESHOLD = 100
_MAX_LEADING_ITEMS = 64
_SHARED_LEADING_COUNT_EXPR = (
    "coalesce(array_size(array_intersect(leading, other_leading)), 0)"
)

# Item sets are compared by a fingerprint of two 64-bit hashes.
_FINGERPRINT_COLUMNS = ["high_hash", "low_hash"]


def find_top_overlaps(
    owner_items: DataFrame,
    min_shared: int,
    top_k: int,
    popularity_threshold: int = POPULARITY_THRESHOLD,
) -> DataFrame:
    """Return `owner`, `other_owner` and their exact `shared` item count, if at least `min_shared`.

    `owner_items` must be a materialized table of distinct (`owner`, `item`). The result includes
    each owner's `top_k` matches (most shared items, then smallest id) and has the same connected
    components as the full set of qualifying pairs. Only pairs that affect neither are pruned.
    """
    popularity = count_by(owner_items, ["item"], "owners").filter("owners > 1")
    owner_items = materialize(salted_join(owner_items, popularity, ["item"]))
    popular = owner_items.filter(f"owners >= {popularity_threshold}")
    rare = owner_items.filter(f"owners < {popularity_threshold}").drop("owners")
    pair_filter = f"owner != other_owner AND shared >= {min_shared}"
    if popular.isEmpty():
        pairs = rare.join(_add_other_prefix(rare), "item")
        return count_by(pairs, ["owner", "other_owner"], "shared").filter(pair_filter)

    owner_groups = materialize(_group_owners_by_item_set(popular))
    representatives = owner_groups.filter("owner = kind")
    group_pairs = materialize(
        _match_on_trailing_items(popular, representatives)
        .union(_match_on_leading_items(representatives, min_shared, top_k))
        .groupBy("kind", "other_kind")
        .agg(F.expr("sum(trailing) + max(both_leading) AS common"))
    )
    return (
        _count_overlaps_with_rare_items(rare, owner_groups, group_pairs)
        .union(
            _find_top_popular_overlaps(
                owner_groups, group_pairs.filter(f"common >= {min_shared}"), top_k
            )
        )
        .filter(pair_filter)
        .groupBy("owner", "other_owner")
        .agg(F.expr("max(shared) AS shared"))
    )


def _add_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(
        *(name if name == "item" else f"other_{name}" for name in df.columns)
    )


def _group_owners_by_item_set(popular: DataFrame) -> DataFrame:
    """Return each owner's `kind` (the smallest owner id in its group) and `leading` item hashes.

    Leading items are the owner's most popular, in descending order; the rest are *trailing*.
    """
    hashes = (
        F.expr(f"bit_xor(xxhash64('{name}', item)) AS {name}")
        for name in _FINGERPRINT_COLUMNS
    )
    fingerprints = popular.groupBy("owner").agg(*hashes)
    group_ids = fingerprints.groupBy(_FINGERPRINT_COLUMNS).agg(
        F.expr("min(owner) AS kind")
    )
    leading = (
        top_per_group(
            popular, ["owner"], [F.desc("owners"), "item"], _MAX_LEADING_ITEMS
        )
        .groupBy("owner")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(place, xxhash64(item) AS id))).id AS leading"
            )
        )
    )
    owner_groups = HotKeys.of(fingerprints, _FINGERPRINT_COLUMNS).join(
        fingerprints.join(leading, "owner"), group_ids
    )
    return owner_groups.drop(*_FINGERPRINT_COLUMNS)


def _match_on_trailing_items(
    popular: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Return one row per ordered pair of groups and shared item that is trailing in either."""
    group_items = salted_join(popular, representatives, ["owner"]).selectExpr(
        "item", "kind", "leading", "array_contains(leading, xxhash64(item)) AS leads"
    )
    both_directions = "stack(2, kind, other_kind, true, other_kind, kind, leads)"
    return (
        HotKeys.of(popular, ["item"])
        .join(group_items, _add_other_prefix(group_items.filter("NOT leads")))
        .withColumn("both_leading", F.expr(_SHARED_LEADING_COUNT_EXPR))
        .selectExpr(f"{both_directions} AS (kind, other_kind, is_new)", "both_leading")
        .filter("is_new")
        .selectExpr("kind", "other_kind", "1 AS trailing", "both_leading")
    )


def _match_on_leading_items(
    representatives: DataFrame, min_shared: int, top_k: int
) -> DataFrame:
    """Find candidate pairs of groups using only the items that are leading in both."""
    sets = representatives.select("kind", "leading")
    matches = find_most_similar_sets(sets.toDF("id", "items"), min_shared, top_k + 1)
    # Add self-pairs so that owners in the same group can match each other.
    matches = matches.toDF("kind", "other_kind").union(sets.select("kind", "kind"))
    pairs = materialize(matches.distinct())
    with_items = salted_join(
        pairs.join(sets, "kind"), _add_other_prefix(sets), ["other_kind"]
    )
    return with_items.selectExpr(
        *pairs.columns, "0 AS trailing", f"{_SHARED_LEADING_COUNT_EXPR} AS both_leading"
    )


def _count_overlaps_with_rare_items(
    rare: DataFrame, owner_groups: DataFrame, group_pairs: DataFrame
) -> DataFrame:
    """Count all shared items, rare and popular, for each pair of owners that shares a rare item."""
    owner_items = salted_join(rare, owner_groups, ["owner"], "left")
    # An owner without popular items forms its own group, which avoids null join keys.
    owner_items = materialize(
        owner_items.withColumn("kind", F.coalesce("kind", "owner"))
    )
    pairs = owner_items.join(_add_other_prefix(owner_items), "item").filter(
        "owner != other_owner"
    )
    pair_counts = materialize(
        pairs.groupBy("owner", "other_owner", "kind", "other_kind").agg(
            F.expr("count(*) AS ordinary"),
            F.expr(f"max({_SHARED_LEADING_COUNT_EXPR}) AS both_leading"),
        )
    )
    return salted_join(
        pair_counts, group_pairs, ["kind", "other_kind"], "left"
    ).selectExpr(
        "owner", "other_owner", "ordinary + coalesce(common, both_leading) AS shared"
    )


def _find_top_popular_overlaps(
    owner_groups: DataFrame, group_pairs: DataFrame, top_k: int
) -> DataFrame:
    """Return each owner's top matches by popular items alone, plus the edges between groups."""
    members = owner_groups.select("kind", "owner")
    top_members = _add_other_prefix(
        top_per_group(members, ["kind"], ["owner"], top_k + 1)
    )
    top_groups = top_per_group(
        group_pairs, ["kind"], [F.desc("common"), "other_kind"], top_k + 1
    )
    candidates = HotKeys.of(group_pairs, ["other_kind"]).join(top_groups, top_members)
    top_matches = top_per_group(
        candidates, ["kind"], [F.desc("common"), "other_owner"], top_k + 1
    )
    pairs = salted_join(members, top_matches, ["kind"]).select(
        "owner", "other_owner", "common"
    )
    return pairs.union(group_pairs)
