"""Pure-Python reference implementations, used to check the library's results on small data."""

import math
import statistics
from collections import Counter, defaultdict
from itertools import combinations


def latest_ratings(history):
    """Return ``{(user, item): rating}`` from the latest valid row of each pair."""
    return {
        pair: rating
        for pair, (rating, _) in latest_ratings_with_timestamps(history).items()
    }


def latest_ratings_with_timestamps(history):
    valid_rows = [
        row for row in history if None not in row[:3] and math.isfinite(row[2])
    ]
    valid_rows.sort(key=lambda row: (seconds(row[3]), row[2]))
    return {(user, item): (rating, ts) for user, item, rating, ts in valid_rows}


def merged_ratings(history, events):
    """Return ``{(user, item): rating}`` after applying the valid events to the history."""
    initial = latest_ratings_with_timestamps(history).items()
    changes = [(seconds(ts), -math.inf, pair, rating) for pair, (rating, ts) in initial]
    for event_id, user, item, rating, withdrawn, ts, _ in events:
        if None not in (user, item) and (
            withdrawn or rating is not None and math.isfinite(rating)
        ):
            changes.append(
                (seconds(ts), event_id, (user, item), None if withdrawn else rating)
            )
    latest = dict(
        change[2:] for change in sorted(changes, key=lambda change: change[:2])
    )
    return {pair: rating for pair, rating in latest.items() if rating is not None}


def seconds(ts):
    return -math.inf if ts is None else ts.timestamp()


def raters_by_item(pairs):
    raters = defaultdict(set)
    for user, item in pairs:
        if user is not None and item is not None:
            raters[item].add(user)
    return dict(raters)


def jaccard(left, right):
    return len(left & right) / len(left | right)


def similar_items(pairs, threshold=0.5):
    raters = raters_by_item(pairs)
    scores = {
        (a, b): jaccard(raters[a], raters[b])
        for a, b in combinations(sorted(raters), 2)
    }
    return {pair: score for pair, score in scores.items() if score >= threshold}


def connected_components(edges):
    """Map each node in ``edges`` to the smallest node in its connected component."""
    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def pearson(xs, ys):
    if len(set(xs)) < 2 or len(set(ys)) < 2:
        return 0.0
    correlation = statistics.correlation(xs, ys)
    return correlation if abs(correlation) >= 1e-9 else 0.0


def _build_neighbor_lookup(ratings):
    """Return a function that finds the neighbors for a ``(row_id, col_id)`` rating matrix entry.

    It yields each neighbor's id, Pearson weight, mean over co-rated entries, and ``col_id`` rating.
    """
    matrix = defaultdict(dict)
    for (row_id, col_id), rating in ratings.items():
        matrix[row_id][col_id] = rating

    def find_neighbors(row_id, col_id):
        target_row = matrix.get(row_id, {})
        for neighbor_id, neighbor_row in matrix.items():
            if neighbor_id != row_id and col_id in neighbor_row:
                co_rated = [key for key in target_row if key in neighbor_row]
                values = [neighbor_row[key] for key in co_rated]
                if weight := pearson([target_row[key] for key in co_rated], values):
                    yield neighbor_id, weight, statistics.fmean(values), neighbor_row[
                        col_id
                    ]

    return find_neighbors


def _weighted_average(terms):
    total_weight = sum(abs(weight) for weight, _ in terms)
    return (
        sum(weight * value for weight, value in terms) / total_weight if terms else 0.0
    )


def user_based(train, requests):
    find_neighbors = _build_neighbor_lookup(train)
    predictions = {}
    for user, item in requests:
        user_ratings = [rating for (rater, _), rating in train.items() if rater == user]
        deviations = [
            (weight, rating - mean)
            for _, weight, mean, rating in find_neighbors(user, item)
        ]
        predictions[user, item] = statistics.fmean(
            user_ratings or train.values()
        ) + _weighted_average(deviations)
    return predictions


def item_based(ratings, requests, allowed_pairs=None):
    find_neighbors = _build_neighbor_lookup(
        {(item, user): rating for (user, item), rating in ratings.items()}
    )
    return {
        (user, item): _weighted_average(
            [
                (weight, rating)
                for other, weight, _, rating in find_neighbors(item, user)
                if allowed_pairs is None
                or (min(item, other), max(item, other)) in allowed_pairs
            ]
        )
        for user, item in requests
    }


def median_errors_on_known_ids(predictions, train, truth):
    """Return the median absolute errors of the predictions and of a training-mean baseline.

    Only pairs whose user and item each have at least 20 training ratings are evaluated.
    """
    n_user, n_item = (Counter(ids) for ids in zip(*train))
    known_pairs = [
        (user, item) for user, item in truth if min(n_user[user], n_item[item]) >= 20
    ]
    assert len(known_pairs) >= 100
    baseline = dict.fromkeys(known_pairs, statistics.fmean(train.values()))
    return [
        statistics.median(abs(predicted[pair] - truth[pair]) for pair in known_pairs)
        for predicted in (predictions, baseline)
    ]


def rmse(predictions, truth):
    common_keys = predictions.keys() & truth.keys()
    return math.sqrt(
        statistics.fmean((predictions[key] - truth[key]) ** 2 for key in common_keys)
    )
