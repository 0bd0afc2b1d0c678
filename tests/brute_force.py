"""Brute-force reference implementations in pure Python, computed pair by pair."""

import math
import random
from collections import defaultdict, namedtuple
from fractions import Fraction
from itertools import combinations
from statistics import fmean

Vote = namedtuple("Vote", "neighbor n_shared weight deviation")


def random_ratings(
    seed: int, n_users: int, n_movies: int, n_hubs: int = 0
) -> list[tuple]:
    """Generate sparse one-decimal ratings in which most users rate the first ``n_hubs`` movies."""
    rng = random.Random(seed)
    return [
        (user, movie, rng.choice([0.1, 0.7, 1.3, 2.9, 3.3, 4.1]))
        for user in range(n_users)
        for movie in range(n_movies)
        if rng.random() < (0.85 if movie < n_hubs else 0.1)
    ]


def profiles(ratings) -> dict[int, dict[int, float]]:
    by_user = defaultdict(dict)
    for user, movie, rating in ratings:
        by_user[user][movie] = rating
    return dict(by_user)


def exact_pearson(profile_a: dict, profile_b: dict) -> tuple[int, float, float, float]:
    """Return the co-rated movie count, Pearson correlation and both means, using exact sums."""
    shared = profile_a.keys() & profile_b.keys()
    if not shared:
        return 0, 0.0, 0.0, 0.0
    xs, ys = (
        [Fraction(str(profile[movie])) for movie in shared]
        for profile in (profile_a, profile_b)
    )
    mean_x = sum(xs) / len(xs)
    mean_y = sum(ys) / len(ys)
    covariance = sum((x - mean_x) * (y - mean_y) for x, y in zip(xs, ys))
    variance_product = sum((x - mean_x) ** 2 for x in xs) * sum(
        (y - mean_y) ** 2 for y in ys
    )
    weight = covariance / math.sqrt(variance_product) if covariance else 0.0
    return len(shared), weight, float(mean_x), float(mean_y)


def correlations(ratings, min_shared: int = 2) -> dict:
    users = profiles(ratings)
    edges = {
        (a, b): exact_pearson(users[a], users[b])
        for a, b in combinations(sorted(users), 2)
    }
    return {pair: edge for pair, edge in edges.items() if edge[0] >= min_shared}


def neighbor_votes(users: dict, user: int, movie: int) -> list[Vote]:
    """Return a vote from each other rater of ``movie`` with a nonzero correlation to ``user``."""
    votes = []
    for neighbor, neighbor_ratings in users.items():
        if neighbor != user and movie in neighbor_ratings:
            n_shared, weight, _, neighbor_mean = exact_pearson(
                users[user], neighbor_ratings
            )
            if weight:
                votes.append(
                    Vote(
                        neighbor,
                        n_shared,
                        weight,
                        neighbor_ratings[movie] - neighbor_mean,
                    )
                )
    return votes


def predictions(train, pairs, select_votes=list) -> dict:
    """Return ``(n_neighbors, prediction)`` for each pair whose user has a training rating.

    ``select_votes`` selects which neighbor votes contribute to the prediction.
    """
    users, predicted = profiles(train), {}
    for user, movie in pairs:
        if user in users:
            votes = select_votes(neighbor_votes(users, user, movie))
            total_weight = sum(abs(vote.weight) for vote in votes)
            offset = sum(vote.weight * vote.deviation / total_weight for vote in votes)
            predicted[user, movie] = (len(votes), fmean(users[user].values()) + offset)
    return predicted


def dcg(ratings: list[float]) -> float:
    return sum(
        max(x, 0) / math.log2(rank + 1) for rank, x in enumerate(ratings[:10], 1)
    )


def overlaps(sets: dict) -> dict:
    """Return ``(n_intersection, n_union, jaccard)`` for every pair of sets, lower id first."""
    pair_stats = {}
    for a, b in combinations(sorted(sets), 2):
        n_intersection = len(sets[a] & sets[b])
        n_union = len(sets[a] | sets[b])
        pair_stats[a, b] = (n_intersection, n_union, n_intersection / n_union)
    return pair_stats


def similar_pairs(sets: dict, threshold: float = 0.5) -> dict:
    return {
        pair: stats for pair, stats in overlaps(sets).items() if stats[2] >= threshold
    }
