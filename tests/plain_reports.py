"""Reference reports computed from raw rows in pure Python, independent of the library and its SQL.

Each public method of ``ReferenceReports`` is named after a report and produces its expected rows.
"""

import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timezone
from statistics import fmean

from tests import brute_force

_MIN_TIMESTAMP = datetime.min.replace(tzinfo=timezone.utc)


def _group_by_key(pairs) -> dict[object, list]:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def _group_into_sets(pairs) -> dict[object, set]:
    return {key: set(values) for key, values in _group_by_key(pairs).items()}


def _rms(values) -> float:
    return math.sqrt(fmean(value**2 for value in values))


def _rank_top_k(scores: dict, k: int) -> list[tuple]:
    """Return ``(rank, key)`` for the top ``k`` scores at nine decimals, breaking ties by lowest key."""
    return list(
        enumerate(sorted(scores, key=lambda key: (-round(scores[key], 9), key))[:k], 1)
    )


def _is_finite(rating: float | None) -> bool:
    return rating is not None and math.isfinite(rating)


def _jaccard(left: set, right: set) -> float:
    return len(left & right) / max(len(left | right), 1)


class ReferenceReports:
    def __init__(self, tables: dict[str, list[tuple]]):
        self.tables = tables
        self.named = [row for row in tables["ratings"] if None not in row[1:3]]
        sorted_rows = sorted(self.named, key=lambda row: row[0])
        self.latest = {row[1:3]: row for row in sorted_rows if _is_finite(row[3])}
        self.test_rows = [pair for pair in tables["test_pairs"] if None not in pair]
        self.pairs = set(self.test_rows)
        self.train = [
            row[1:4] for pair, row in self.latest.items() if pair not in self.pairs
        ]
        self.held = {
            pair: row[3] for pair, row in self.latest.items() if pair in self.pairs
        }
        self.users = brute_force.profiles(self.train)
        self.movies = brute_force.profiles(
            (movie, user, rating) for user, movie, rating in self.train
        )
        self.audiences = _group_into_sets((row[2], row[1]) for row in self.named)
        similar = brute_force.similar_pairs(self.audiences)
        self.links = {
            pair[::step]: stats[2]
            for pair, stats in similar.items()
            for step in (1, -1)
        }
        predictions = brute_force.predictions(self.train, self.held)
        self.predicted = {pair: pred for pair, (_, pred) in predictions.items()}
        self.errors = {
            pair: self.held[pair] - pred for pair, pred in self.predicted.items()
        }

    def read_test_pairs(self):
        valid_rows, headers = [], {}
        for line_id, file_name, line in sorted(self.tables["test_lines"]):
            fields = [field.strip(" \t") for field in line.split(",")[:2]]
            ids = [int(field) for field in fields if re.fullmatch("[+-]?[0-9]+", field)]
            is_header = line == headers.setdefault(file_name, line)
            if not is_header and len([n for n in ids if -(2**63) <= n < 2**63]) == 2:
                valid_rows.append((tuple(ids), line_id))
        return [
            (*pair, len(line_ids), min(line_ids))
            for pair, line_ids in _group_by_key(valid_rows).items()
        ]

    def ratings_audit(self):
        ratings = self.tables["ratings"]
        catalog = {None, *(row[0] for row in self.tables["movies"])}
        deduplicated = {row[0]: row for row in ratings}.values()
        pair_counts = Counter(row[1:3] for row in deduplicated if None not in row[1:3])
        n_users, n_movies = (len(set(ids)) for ids in zip(*pair_counts))
        return [
            (
                len(ratings),
                len(ratings) - len(deduplicated),
                sum(None in row[1:3] for row in deduplicated),
                sum(not _is_finite(row[3]) for row in deduplicated),
                sum(
                    _is_finite(row[3]) and row[3] * 2 not in range(1, 11)
                    for row in deduplicated
                ),
                sum(row[2] not in catalog for row in deduplicated),
                n_users,
                n_movies,
                len(pair_counts),
                sum(n > 1 for n in pair_counts.values()),
                len(pair_counts) / n_users / n_movies,
            )
        ]

    def holdout_coverage(self):
        known_user_movies = [movie for user, movie in self.held if user in self.users]
        n_warm = sum(movie in self.movies for movie in known_user_movies)
        n_pairs = len(self.pairs)
        n_holdout = len(self.held)
        counts = (
            n_pairs - n_holdout,
            n_holdout - len(known_user_movies),
            len(known_user_movies) - n_warm,
            n_warm,
        )
        return [(len(self.test_rows), n_pairs, *counts, 5, 12)]

    def temporal_holdout(self):
        for rows in _group_by_key(
            (row[1], row) for row in self.latest.values()
        ).values():
            if len(rows) > 1:
                yield *max(rows, key=lambda row: (row[4] or _MIN_TIMESTAMP, row[0]))[
                    1:
                ], len(rows) - 1

    def movie_index(self):
        return [(movie, index) for index, movie in enumerate(sorted(self.audiences))]

    def characteristic_matrix(self):
        return [
            (user, index)
            for movie, index in self.movie_index()
            for user in self.audiences[movie]
        ]

    def user_movie_lists(self):
        movies_by_user = _group_by_key(row[1:3] for row in self.named)
        return [
            (user, sorted(movies), len(set(movies)))
            for user, movies in movies_by_user.items()
        ]

    def user_profiles(self):
        for user, ratings in self.users.items():
            yield user, len(ratings), [
                {"movie_id": m, "rating": ratings[m]} for m in sorted(ratings)
            ]

    def user_means(self):
        for user, ratings in self.users.items():
            yield user, len(ratings), fmean(ratings.values()), len(
                set(ratings.values())
            ) == 1

    def similar_users(self):
        histories = _group_into_sets(row[1:3] for row in self.named)
        similar = brute_force.similar_pairs(
            {u: seen for u, seen in histories.items() if len(seen) >= 5}
        )
        return [
            (*pair, n_shared, jaccard)
            for pair, (n_shared, _, jaccard) in similar.items()
        ]

    def identical_audience_groups(self):
        for movie, users in self.audiences.items():
            group = [
                other
                for other, other_users in self.audiences.items()
                if other_users == users
            ]
            if len(group) > 1:
                yield movie, min(group), len(group), len(users)

    def similar_movie_clusters(self):
        for movie in self.audiences:
            component = {movie}
            while frontier := {b for a, b in self.links if a in component} - component:
                component |= frontier
            yield movie, min(component), len(component), sum(
                a == movie for a, _ in self.links
            )

    def similar_movie_predict(self):
        for user, movie in self.pairs:
            if ratings := self.users.get(user):
                raters = set(self.movies.get(movie, ()))
                weights = [
                    _jaccard(raters, set(self.movies[other])) for other in ratings
                ]
                mean = fmean(ratings.values(), weights if any(weights) else None)
                yield user, movie, sum(map(bool, weights)), mean

    def similar_movie_recommend(self):
        for user, seen in _group_into_sets(row[1:3] for row in self.named).items():
            contributions = _group_by_key(
                (b, (-j, a))
                for (a, b), j in self.links.items()
                if a in seen and b not in seen
            )
            scores = {
                movie: -sum(j for j, _ in terms)
                for movie, terms in contributions.items()
            }
            for rank, movie in _rank_top_k(scores, 10):
                yield user, rank, movie, scores[movie], min(contributions[movie])[1]

    def similar_requested_pairs(self):
        for request_id, *pair in self.tables["pair_requests"]:
            a, b = (self.audiences.get(movie, set()) for movie in pair)
            if _jaccard(a, b) >= 0.5:
                yield request_id, *pair, len(a & b), len(a | b), _jaccard(a, b)

    @staticmethod
    def _neighbors(users: dict, user: int) -> list[tuple]:
        edges = {
            v: brute_force.exact_pearson(users[user], users[v])
            for v in users.keys() - {user}
        }
        weights = {
            v: weight for v, (n, weight, *_) in edges.items() if n >= 5 and weight > 0
        }
        return [
            (rank, neighbor, *edges[neighbor])
            for rank, neighbor in _rank_top_k(weights, 20)
        ]

    def user_top_neighbors(self):
        return [
            (u, *edge[:4])
            for u in self.users
            for edge in self._neighbors(self.users, u)
        ]

    def user_cf_recommend(self):
        users = brute_force.profiles(row[1:4] for row in self.latest.values())
        for user, ratings in users.items():
            votes = _group_by_key(
                (movie, (rating - neighbor_mean, weight))
                for _, neighbor, _, weight, _, neighbor_mean in self._neighbors(
                    users, user
                )
                for movie, rating in users[neighbor].items()
                if movie not in ratings
            )
            scores = {
                m: fmean(ratings.values()) + fmean(*zip(*movie_votes))
                for m, movie_votes in votes.items()
            }
            for rank, movie in _rank_top_k(scores, 10):
                yield user, rank, movie, len(votes[movie]), scores[movie]

    def user_knn_predict(self):
        def select_nearest_neighbors(votes: list) -> list:
            votes.sort(
                key=lambda vote: (-round(vote.weight, 9), -vote.n_shared, vote.neighbor)
            )
            return [vote for vote in votes[:20] if vote.weight > 0]

        predictions = brute_force.predictions(
            self.train, self.pairs, select_nearest_neighbors
        )
        return [(*pair, *result) for pair, result in predictions.items()]

    def movie_cf_predict(self):
        transposed = [(movie, user, rating) for user, movie, rating in self.train]
        predictions = brute_force.predictions(
            transposed, [pair[::-1] for pair in self.pairs]
        )
        return [(*pair[::-1], *result) for pair, result in predictions.items()]

    def neighbor_contributions(self):
        for test_pair in (pair for pair in self.pairs if pair[0] in self.users):
            votes = brute_force.neighbor_votes(self.users, *test_pair)
            contributions = {
                vote.neighbor: (vote.weight, vote.weight * vote.deviation)
                for vote in votes
            }
            for rank, neighbor in _rank_top_k(
                {v: abs(term[1]) for v, term in contributions.items()}, 5
            ):
                yield *test_pair, rank, neighbor, *contributions[neighbor], sum(
                    abs(vote.weight) for vote in votes
                )

    def bias_baseline_predict(self):
        mean = fmean(rating for *_, rating in self.train)
        user_biases = {}

        def fit_biases(profiles: dict, fixed_biases: dict) -> dict:
            return {
                key: sum(x - mean - fixed_biases.get(n, 0) for n, x in ratings.items())
                / (len(ratings) + 5)
                for key, ratings in profiles.items()
            }

        for _ in range(10):
            user_biases = fit_biases(
                self.users, movie_biases := fit_biases(self.movies, user_biases)
            )
        for user, movie in self.pairs:
            biases = user_biases.get(user, 0.0), movie_biases.get(movie, 0.0)
            yield user, movie, *biases, mean + sum(biases)

    def bias_baseline_rmse(self):
        predictions = {row[:2]: row[-1] for row in self.bias_baseline_predict()}
        return [
            (
                len(self.held),
                _rms(actual - predictions[pair] for pair, actual in self.held.items()),
            )
        ]

    def user_cf_worst_errors(self):
        for rank, pair in _rank_top_k(
            {pair: abs(e) for pair, e in self.errors.items()}, 100
        ):
            error = self.errors[pair]
            yield rank, *pair, self.held[pair], self.predicted[pair], error, error**2

    def user_cf_errors_by_support(self):
        def get_support_bucket(ratings) -> int:
            return max(n for n in (0, 1, 5, 20, 100) if n <= len(ratings))

        groups = _group_by_key(
            (
                (
                    get_support_bucket(self.users[user]),
                    get_support_bucket(self.movies.get(movie, ())),
                ),
                error,
            )
            for (user, movie), error in self.errors.items()
        )
        for buckets, errors in groups.items():
            yield *buckets, len(errors), fmean(map(abs, errors)), _rms(errors)

    def user_cf_errors_by_genre(self):
        genres_by_movie = {
            movie: {
                name.strip(" ").encode().lower().decode() for name in genres.split("|")
            }
            - {""}
            for movie, _, genres in self.tables["movies"]
            if genres
        }
        groups = _group_by_key(
            (genre, error)
            for (_, movie), error in self.errors.items()
            for genre in genres_by_movie.get(movie) or ["(none)"]
        )
        return [(genre, len(errors), _rms(errors)) for genre, errors in groups.items()]

    def user_cf_ranking_quality(self):
        by_user = brute_force.profiles(
            (*pair, pred) for pair, pred in self.predicted.items()
        )
        for user, predictions in by_user.items():
            if len(predictions) > 1:
                dcg = brute_force.dcg(
                    [self.held[user, m] for _, m in _rank_top_k(predictions, 10)]
                )
                ideal_dcg = brute_force.dcg(
                    sorted(self.held[user, m] for m in predictions)[::-1]
                )
                yield user, len(predictions), dcg / ideal_dcg if ideal_dcg else None

    def user_cf_overlap_tuning(self):
        for min_shared in (2, 3, 5, 10, 20):
            predictions = brute_force.predictions(
                self.train,
                self.held,
                lambda votes, n=min_shared: [v for v in votes if v.n_shared >= n],
            )
            errors = [self.held[pair] - pred for pair, (_, pred) in predictions.items()]
            yield min_shared, len(errors), sum(
                n == 0 for n, _ in predictions.values()
            ), _rms(errors)

    def user_cf_cross_validation(self):
        for fold in range(5):
            holdout = {
                pair: row[3] for pair, row in self.latest.items() if row[0] % 5 == fold
            }
            train = [
                row[1:4] for pair, row in self.latest.items() if pair not in holdout
            ]
            predictions = brute_force.predictions(train, holdout)
            errors = [holdout[pair] - pred for pair, (_, pred) in predictions.items()]
            yield fold, len(holdout), len(errors), _rms(errors)
