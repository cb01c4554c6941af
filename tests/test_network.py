"""Tests for connected components, overlaps, PageRank and vote rings, using synthetic data."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from bizhours.operators import set_search, witnesses
from bizhours.operators.components import connected_components
from bizhours.operators.overlaps import find_top_overlaps
from bizhours.operators.reviews import get_cool_review_edges
from bizhours.plans import network
from bizhours.sources.tables import Tables
from tests import brute_force
from tests.helpers import (
    assert_rows_equal,
    create_df,
    reviews,
    collect_sorted_rows,
    override_spark_conf,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_components_of_chain_star_and_random_graphs_across_partitions(spark, salting):
    rng = random.Random(4)
    chain = [f"c{n}" for n in rng.sample(range(300), 300)]
    edges = [*itertools.pairwise(chain), *(("hub", f"s{n}") for n in range(200))]
    edges += [(f"x{rng.randrange(200)}", f"x{rng.randrange(200)}") for _ in range(90)]
    edges += [("self", "self"), ("", "hub"), *edges[:20]]
    with override_spark_conf(spark, NO_COALESCE_CONF):
        components_df = connected_components(
            create_df(spark, edges, "a string, b string")
        )
    assert_rows_equal(components_df, brute_force.find_connected_components(edges))


@pytest.mark.parametrize(
    "min_shared, partners, popular_from", [(2, 5, 10), (3, 1, 10), (2, 2, 2)]
)
def test_top_overlaps_prunes_pairs_without_losing_top_matches(
    spark, salting, monkeypatch, min_shared, partners, popular_from
):
    monkeypatch.setattr(set_search, "VARIANTS_PER_BLOCK", 10)
    rng = random.Random(6)
    probabilities = [1, 0.9, 0.6, 0.3, *60 * [0.02]]
    item_sets = {
        f"o{n}": {str(item) for item, p in enumerate(probabilities) if rng.random() < p}
        for n in range(400)
    }
    item_sets.update(
        {
            f"wide{n}": {str(item) for item in rng.sample(range(64), 40)}
            for n in range(4)
        }
    )
    for n in range(60):
        item_sets[f"farm{n}"] = {f"bot{bot}" for bot in range(11 + n % 2)} | {
            str(rng.randrange(64))
        }
    overlap_counts = {
        (a, b): len(item_sets[a] & item_sets[b])
        for a, b in itertools.permutations(item_sets, 2)
    }
    qualifying = {
        pair: count for pair, count in overlap_counts.items() if count >= min_shared
    }
    owner_items_df = create_df(
        spark,
        [(o, i) for o in item_sets for i in item_sets[o]],
        "owner string, item string",
    )
    overlaps_df = find_top_overlaps(owner_items_df, min_shared, partners, popular_from)
    actual = {
        (owner, other): count
        for owner, other, count in collect_sorted_rows(overlaps_df)
    }

    def get_top_matches(pairs):
        ranked = defaultdict(list)
        for (owner, other), count in pairs.items():
            ranked[owner].append((-count, other))
        return {owner: sorted(matches)[:partners] for owner, matches in ranked.items()}

    assert actual.items() <= qualifying.items()
    assert get_top_matches(actual) == get_top_matches(qualifying)
    assert sorted(brute_force.find_connected_components(actual)) == sorted(
        brute_force.find_connected_components(qualifying)
    )
    assert len(actual) < len(qualifying) / 8


def test_pair_count_scales_linearly_when_all_items_are_popular(spark):
    def verify_and_count_pairs(size):
        rng = random.Random(size)
        sets = [(f"{n:05}", sorted(rng.sample(range(40), 12))) for n in range(size)]
        sets_df = create_df(spark, sets, "id string, items array<long>")
        pairs = collect_sorted_rows(
            set_search.find_most_similar_sets(sets_df, min_shared=2, places=6)
        )
        membership = np.array(
            [np.isin(range(40), items) for _, items in sets], np.float32
        )
        top_k = np.argsort(-(membership @ membership.T), axis=1, kind="stable")[:, :6]
        assert {
            (f"{a:05}", f"{b:05}") for a, row in enumerate(top_k) for b in row
        } <= set(pairs)
        return len(pairs)

    assert verify_and_count_pairs(2000) < 2.1 * verify_and_count_pairs(1000) < 250_000


def test_pagerank_is_within_one_percent_of_exact_solution(
    spark, sample_dir, awkward, salting
):
    extreme_edges = [(f"fan{n}", "star") for n in range(300)] + [("same", "same")]
    extreme_edges += [("critic", f"stop{n}") for n in range(300)]
    extreme_edges += [(f"walker{n // 2}", f"path{(n + 1) // 2}") for n in range(60)]
    extra_df = reviews(
        spark, [{"user_id": u, "business_id": b, "cool": 1} for u, b in extreme_edges]
    )
    reviews_df = (
        Tables(spark, sample_dir).reviews.union(awkward.reviews).union(extra_df)
    )

    edges = [
        (("user", u), ("business", b))
        for u, b in collect_sorted_rows(get_cool_review_edges(reviews_df))
    ]
    index = {
        node: n for n, node in enumerate({node for edge in edges for node in edge})
    }
    adjacency = np.zeros((len(index), len(index)))
    for user, business in edges:
        adjacency[index[user], index[business]] = adjacency[
            index[business], index[user]
        ] = 1
    degrees = adjacency.sum(axis=0)
    coefficients = np.eye(len(index)) - 0.85 * adjacency / degrees
    exact_scores = np.linalg.solve(coefficients, np.full(len(index), 0.15))

    ranks = collect_sorted_rows(network.compute_cool_review_pagerank(reviews_df))
    assert len(ranks) == len({business for _, business in edges})
    for business, author_count, score in ranks:
        assert author_count == degrees[index["business", business]]
        assert score == pytest.approx(
            exact_scores[index["business", business]], rel=0.01
        )


def make_review(user_id, business_id, day_offset, cool=1):
    review_date = str(datetime(2024, 1, 1) + timedelta(days=day_offset))
    return {
        "user_id": user_id,
        "business_id": business_id,
        "review_date": review_date,
        "cool": cool,
    }


def test_vote_rings_exclude_regulars_couples_and_one_time_reviewers(spark, salting):
    rng = random.Random(8)
    grid = list(itertools.product(range(4), range(3)))
    rows = [make_review(f"ring{u}", f"client{b}", 40 * b + u % 2) for u, b in grid]
    rows += [make_review("ring3", "cover", 200), make_review(None, "client0", 0), *rows]
    rows += [
        make_review(f"regular{u}", f"client{b}", 130 + 30 * u + b) for u, b in grid
    ]
    rows += [make_review(f"unvoted{u}", f"client{b}", 40 * b, cool=0) for u, b in grid]
    rows += [make_review(f"couple{u % 2}", f"bistro{b}", 9 * b) for u, b in grid]
    rows += [
        make_review(f"tourist{n}", "landmark", rng.randrange(30)) for n in range(400)
    ]

    expected = [
        ("ring0/client0", 4, "ring0", 3, date(2024, 1, 1), date(2024, 3, 21), 1.0),
        ("ring0/client0", 4, "ring1", 3, date(2024, 1, 2), date(2024, 3, 22), 1.0),
        ("ring0/client0", 4, "ring2", 3, date(2024, 1, 1), date(2024, 3, 21), 1.0),
        ("ring0/client0", 4, "ring3", 3, date(2024, 1, 2), date(2024, 3, 22), 0.75),
    ]
    assert_rows_equal(network.detect_vote_rings(reviews(spark, rows)), expected)


def test_detects_rings_with_any_start_day_background_noise_or_shared_account(spark):
    rows, expected = [], []
    for start in range(14):
        targets = [f"busy{start}-{b}" for b in range(3)]
        ring = [f"ring{start}-{u}" for u in range(4)]
        rows += [
            make_review(f"guest {t} {day}", t, day)
            for t in targets
            for day in range(40)
        ]
        for (u, user), (b, target) in itertools.product(
            enumerate(ring), enumerate(targets)
        ):
            rows.append(make_review(user, target, start + 4 * b + u))
        expected += [(f"{ring[0]}/{targets[0]}", 4, user) for user in ring]
    for ring_index, size in enumerate((4, 4, 4, 150)):
        ring = ["broker", *(f"team{ring_index}-{u}" for u in range(size - 1))]
        rows += [
            make_review(user, f"shop{ring_index}-{b}", 20 * b)
            for user in ring
            for b in range(3)
        ]
        expected += [(f"broker/shop{ring_index}-0", size, user) for user in ring]
    rings_df = network.detect_vote_rings(reviews(spark, rows))
    assert_rows_equal(rings_df.select("ring_id", "ring_size", "user_id"), expected)


def find_co_voting_groups(businesses_by_user, pairs, min_accounts):
    """Return the groups of (account, business) votes connected by the given co-voter pairs."""
    co_voters = defaultdict(set)
    for a, b in pairs:
        for business in businesses_by_user[a] & businesses_by_user[b]:
            co_voters[a, business].add(b)
            co_voters[b, business].add(a)
    edges = [
        (("pair", *sorted((a, b))), ("stake", user, business))
        for (a, business), others in co_voters.items()
        if len(others) + 1 >= min_accounts
        for b in others
        for user in (a, b)
    ]
    groups = defaultdict(set)
    for node, component, _ in brute_force.find_connected_components(edges):
        if node[0] == "stake":
            groups[component].add(node[1:])
    return sorted(map(sorted, groups.values()))


def test_popular_item_pairs_yield_same_groups_as_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(witnesses, "OWNERS_PER_BLOCK", 40)
    monkeypatch.setattr(witnesses, "PAIRED_ABOVE_ITEMS", 4)
    rng, item_sets = random.Random(9), {}
    for town, n in itertools.product(range(8), range(120)):
        (size,) = rng.choices((2, 3, 4, 5), (5, 80, 14, 1))
        item_sets[f"u{town}-{n}"] = {
            f"b{town}-{b}" for b in rng.sample(range(5 + town), size)
        }
    all_pairs = {
        (a, b)
        for a, b in itertools.permutations(item_sets, 2)
        if len(item_sets[a] & item_sets[b]) >= 3
    }
    owner_items_df = create_df(
        spark,
        [(o, i) for o in item_sets for i in item_sets[o]],
        "owner string, item string",
    )
    actual_pairs = set(
        collect_sorted_rows(
            witnesses.find_popular_item_pairs(
                owner_items_df, min_shared=3, partners=3, popular_from=2
            )
        )
    )
    assert actual_pairs < all_pairs
    for min_accounts in (2, 3, 4):
        expected = find_co_voting_groups(item_sets, all_pairs, min_accounts)
        assert find_co_voting_groups(item_sets, actual_pairs, min_accounts) == expected


@pytest.mark.parametrize("popular_from", [2, 14, 100])
def test_low_overlap_co_votes_count_at_any_popularity_threshold(spark, popular_from):
    # At j and k, x's only co-voter is z. At i, both have higher-overlap co-voters, linked by zz.
    user_votes = {"x": "ijkabc", "z": "ijkgpqr", "zz": "iabpq"}
    group_sizes = {"iabc": 1, "ipqr": 1, "jkg": 14, "abc": 14, "pqr": 14}
    group_sizes |= {
        f"{group}{extra}": 1 for group in ("iabc", "ipqr") for extra in "stuv"
    } | {"stuv": 14}
    user_votes |= {
        f"{group}{n}": group for group, size in group_sizes.items() for n in range(size)
    }
    rows = [
        make_review(f"{t}{u}", f"{t}{b}", 0)
        for t in range(10)
        for u in user_votes
        for b in user_votes[u]
    ]
    rings_df = network.detect_vote_rings(
        reviews(spark, rows), popular_from=popular_from
    )

    item_sets = {user: set(businesses) for user, businesses in user_votes.items()}
    pairs = [
        (a, b)
        for a, b in itertools.combinations(item_sets, 2)
        if len(item_sets[a] & item_sets[b]) >= 3
    ]
    expected = []
    for t, votes in itertools.product(
        range(10), find_co_voting_groups(item_sets, pairs, 3)
    ):
        vote_counts = {
            user: n for user, n in Counter(user for user, _ in votes).items() if n >= 3
        }
        first_user, business = min(vote for vote in votes if vote[0] in vote_counts)
        ring = (f"{t}{first_user}/{t}{business}", len(vote_counts))
        expected += [
            (*ring, f"{t}{user}", n, n / len(item_sets[user]))
            for user, n in vote_counts.items()
        ]
    assert_rows_equal(rings_df.drop("first_day", "last_day"), expected)
