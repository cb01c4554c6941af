"""Graph analysis of authors and the businesses they wrote cool reviews for."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizhours.operators.components import connected_components
from bizhours.operators.grouping import count_by, top_per_group
from bizhours.operators.overlaps import POPULARITY_THRESHOLD, find_top_overlaps
from bizhours.operators.pagerank import compute_bipartite_pagerank
from bizhours.operators.reviews import (
    get_cool_review_edges,
    cool_reviews,
    filter_dated_reviews,
)
from bizhours.operators.skew import HotKeys, salted_join
from bizhours.operators.witnesses import find_popular_item_pairs
from bizhours.scratch import materialize


def find_co_reviewed_businesses(
    reviews: DataFrame, top_k: int = 5, min_shared: int = 2
) -> DataFrame:
    """For each business, find the `top_k` others that share the most authors of cool reviews.

    The result is exact: highly active authors are not sampled or excluded.
    """
    edges = materialize(get_cool_review_edges(reviews).toDF("item", "owner"))
    overlaps = find_top_overlaps(edges, min_shared, top_k).toDF(
        "owner", "other", "shared"
    )
    top_overlaps = materialize(
        top_per_group(overlaps, ["owner"], [F.desc("shared"), "other"], top_k)
    )
    author_counts = count_by(edges, ["owner"], "authors")
    return (
        salted_join(
            top_overlaps, author_counts.toDF("other", "other_authors"), ["other"]
        )
        .join(author_counts, "owner")
        .selectExpr(
            "owner AS business_id",
            "place",
            "other AS other_id",
            "shared AS shared_authors",
            "shared / (authors + other_authors - shared) AS jaccard",
        )
    )


def compute_cool_review_pagerank(
    reviews: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute each business's number of `authors` and PageRank `score` in the undirected graph.

    Unlike a count, the score weights each author by their own rank divided by their degree.
    Scores average 1 over all authors and businesses.
    """
    ranks = compute_bipartite_pagerank(
        get_cool_review_edges(reviews).toDF("via", "node"), damping, tolerance
    )
    return ranks.toDF("business_id", "authors", "score")


def detect_vote_rings(
    reviews: DataFrame,
    min_businesses: int = 3,
    min_accounts: int = 3,
    burst_days: int = 3,
    popular_from: int = POPULARITY_THRESHOLD,
) -> DataFrame:
    """Detect groups of accounts whose cool reviews target the same businesses at the same times.

    Two accounts are *co-voters* if they co-occur in the time windows of at least `min_businesses`
    businesses. A co-occurrence is *coordinated* if either account and its co-voters in that window
    total at least `min_accounts`. Coordinated co-occurrences belong to the same ring if they share
    both accounts, or one account and the business. An account can therefore be in several rings,
    and unrelated activity never masks a ring. Windows overlap so that reviews at most `burst_days`
    apart always share a window, regardless of their dates.

    Returns one row per ring and member: `ring_id` (its smallest account and business IDs),
    `ring_size`, `businesses_pushed` (businesses targeted between `first_day` and `last_day`), and
    `focus` (their share of all businesses that the account wrote a cool review for).

    Windows with at least `popular_from` accounts are searched instead of expanded into all pairs.
    This threshold does not affect the result.
    """
    review_days = materialize(
        filter_dated_reviews(cool_reviews(reviews).filter("user_id IS NOT NULL"))
        .selectExpr("user_id", "business_id", "date(written_at) AS day")
        .distinct()
    )
    eligible_accounts = materialize(
        review_days.groupBy("user_id")
        .agg(F.expr("count(DISTINCT business_id) AS reviewed"))
        .filter(f"reviewed >= {min_businesses}")
    )
    eligible_review_days = salted_join(
        review_days, eligible_accounts, ["user_id"], "semi"
    )
    votes = _get_votes_in_shared_windows(
        eligible_review_days, min_businesses + 1, burst_days, min_accounts
    )
    coordinated_votes = _find_coordinated_votes(
        votes, min_businesses, min_accounts, popular_from
    )

    components = connected_components(
        coordinated_votes.selectExpr("pair AS a", "stake AS b")
    )
    members = materialize(
        salted_join(
            coordinated_votes, components.withColumnRenamed("node", "stake"), ["stake"]
        )
        .groupBy("component", "user_id")
        .agg(
            F.expr("count(DISTINCT business_id) AS businesses_pushed"),
            F.expr("min(business_id) AS first_business"),
            F.expr("min(first_day) AS first_day"),
            F.expr("max(last_day) AS last_day"),
        )
        .filter(f"businesses_pushed >= {min_businesses}")
    )
    ring_id_expr = "min_by(concat(user_id, '/', first_business), user_id) AS ring_id"
    rings = (
        members.groupBy("component")
        .agg(F.expr(ring_id_expr), F.expr("count(*) AS ring_size"))
        .filter(f"ring_size >= {min_accounts}")
    )
    return (
        salted_join(members, rings, ["component"])
        .join(eligible_accounts, "user_id")
        .selectExpr(
            *(
                "ring_id",
                "ring_size",
                "user_id",
                "businesses_pushed",
                "first_day",
                "last_day",
            ),
            "businesses_pushed / reviewed AS focus",
        )
    )


def _get_votes_in_shared_windows(
    review_days: DataFrame, num_grids: int, step_days: int, min_accounts: int
) -> DataFrame:
    """Assign accounts (`owner`) to windows (`item`), keeping windows with at least `min_accounts`.

    Uses `num_grids` grids of tumbling windows, each offset by `step_days` from the previous one.
    A burst of that length crosses a window boundary in at most one grid, so with fewer bursts
    than grids, at least one grid splits none of them.
    """
    window_expr = (
        f"floor((unix_date(day) + grid * {step_days}) / {num_grids * step_days})"
    )
    votes = materialize(
        review_days.selectExpr("*", f"explode(sequence(1, {num_grids})) AS grid")
        .groupBy(
            "user_id",
            "business_id",
            F.expr("concat(grid, ' ', user_id) AS owner"),
            F.expr(f"concat(grid, ' ', {window_expr}, ' ', business_id) AS item"),
        )
        .agg(F.expr("min(day) AS first_day"), F.expr("max(day) AS last_day"))
    )
    shared_windows = count_by(votes, ["item"]).filter(f"count >= {min_accounts}")
    return materialize(salted_join(votes, shared_windows, ["item"], "semi"))


def _find_coordinated_votes(
    votes: DataFrame, min_businesses: int, min_accounts: int, popular_from: int
) -> DataFrame:
    """Return each coordinated vote with an account `pair` and its account-business key (`stake`).

    The returned pairs connect the same `stake` nodes as the full set of coordinated pairs would.
    """
    # Overlaps cover all pairs that co-occur in a small window. Witness pairs represent the rest.
    search_args = (
        votes.select("owner", "item"),
        min_businesses,
        min_accounts,
        popular_from,
    )
    edges = (
        find_top_overlaps(*search_args)
        .drop("shared")
        .union(find_popular_item_pairs(*search_args))
    )
    vote_counts = count_by(votes, ["owner"], "size")
    # The less active account of a pair comes first, since its votes are the ones looked up.
    owner_structs = (
        "struct(size, owner), struct(other_size AS size, other_owner AS owner)"
    )
    pairs = materialize(
        salted_join(
            materialize(edges),
            vote_counts.toDF("other_owner", "other_size"),
            ["other_owner"],
        )
        .join(vote_counts, "owner")
        .selectExpr(f"sort_array(array({owner_structs})).owner AS owners")
        .distinct()
        .selectExpr(
            "owners[0] AS owner", "owners[1] AS partner", "to_json(owners) AS pair"
        )
    )
    candidates = materialize(
        salted_join(pairs, votes.select("owner", "item"), ["owner"])
    )
    partner_votes = votes.selectExpr("owner AS partner", "item")
    matches = salted_join(candidates, partner_votes, ["partner", "item"], "semi")
    cooccurrences = materialize(
        matches.selectExpr("pair", "item", "stack(2, owner, partner) AS owner")
    )
    qualifying_votes = count_by(cooccurrences, ["owner", "item"]).filter(
        f"count + 1 >= {min_accounts}"
    )
    coordinated_pairs = salted_join(
        cooccurrences, qualifying_votes, ["owner", "item"], "semi"
    ).select("pair", "item")
    return materialize(
        HotKeys.of(cooccurrences, ["owner", "item"])
        .join(cooccurrences.join(coordinated_pairs, ["pair", "item"], "semi"), votes)
        .withColumn("stake", F.expr("to_json(struct(user_id, business_id))"))
    )
