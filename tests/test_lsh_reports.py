"""Tests that LSH reports count hot users' item pairs exactly without generating them. Data is synthetic."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from tastemesh import settings
from tastemesh.functions.minhash import DEFAULT_HASHES, PRIME, Banding, HashFamily
from tastemesh.operators.hub_signatures import MAX_HUBS
from tastemesh.operators.lsh_tuning import lsh_band_sweep, lsh_recall_curve
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_by_key,
    count_plan_rows,
    collect_rows,
    count_intermediate_rows,
)
from tests.test_hard_inputs import make_ratings_df
from tests.test_hot_users import make_hot_user_catalog, assign_random_ratings

# The small modulus forces hash collisions among hubs and between hubs and regular users.
COLLIDING_HASH_FAMILY = HashFamily(HashFamily.seeded(12).coefficients, modulus=23)


def generate_skewed_ratings():
    """Generate ratings with more than MAX_HUBS hot users, duplicate items and hash collisions with hubs."""
    rng, pairs = random.Random(4), []
    for item in range(150):
        raters = [
            -n for n in range(1, MAX_HUBS + 4) if rng.random() < 0.13 + 0.7 / n**2
        ]
        raters += rng.sample(
            [*range(50), PRIME - 1, PRIME + 7], rng.choice([0, 0, 1, 3])
        )
        raters += range(1000 + 10 * item, 1000 + 10 * item + rng.randrange(3))
        duplicate_ids = range(item, item + 1000 * rng.choice([1, 1, 1, 2, 5]), 1000)
        pairs += [(user, item_id) for user in raters for item_id in duplicate_ids]
    return assign_random_ratings(pairs)


SKEWED_RATINGS = generate_skewed_ratings()


def compare_item_pairs(hashes):
    """Yield the rater intersection size, union size and signature match mask for each item pair."""
    rater_sets = list(brute_force.raters_by_item(SKEWED_RATINGS).values())
    signatures = np.array(
        [
            [
                min((a * user + b) % hashes.modulus for user in users)
                for a, b in hashes.coefficients
            ]
            for users in rater_sets
        ]
    )
    for (left, left_signature), (right, right_signature) in combinations(
        zip(rater_sets, signatures), 2
    ):
        yield len(left & right), len(left | right), left_signature == right_signature


def is_candidate(matches, n_bands):
    return bool(matches.reshape(n_bands, -1).all(axis=1).any())


@pytest.fixture(scope="module")
def touchy(spark):
    """Return a session with short bitmaps in which a user with a dozen items is a hub."""
    session = spark.newSession()
    session.conf.set(settings.HOT_KEY_ROWS.key, 60)
    session.conf.set(settings.CLASSES_PER_BITMAP.key, 45)
    return session


@pytest.mark.parametrize(
    ("hashes", "band_counts"),
    [(DEFAULT_HASHES, (40, 20, 10, 8, 5)), (COLLIDING_HASH_FAMILY, (12, 4, 1))],
)
def test_band_sweep_matches_brute_force(touchy, hashes, band_counts):
    pairs = list(compare_item_pairs(hashes))
    expected = []
    similar = [
        matches for n_shared, n_union, matches in pairs if 2 * n_shared >= n_union
    ]
    for n_bands in band_counts:
        n_candidates = sum(is_candidate(matches, n_bands) for _, _, matches in pairs)
        n_found = sum(is_candidate(matches, n_bands) for matches in similar)
        expected.append(
            (n_bands, n_candidates, len(similar), n_found, n_found / len(similar))
        )
    sweep_df = lsh_band_sweep(
        make_ratings_df(touchy, SKEWED_RATINGS), band_counts, hashes=hashes
    )
    assert_same_rows(collect_rows(sweep_df), expected)


@pytest.mark.parametrize(
    "banding",
    [Banding(), Banding(COLLIDING_HASH_FAMILY, 3), Banding(HashFamily.seeded(80), 20)],
)
def test_recall_curve_matches_brute_force(touchy, banding):
    pairs_by_level, expected = defaultdict(list), []
    for n_shared, n_union, matches in compare_item_pairs(banding.hashes):
        if n_shared:
            probability = (
                1 - (1 - (n_shared / n_union) ** banding.width) ** banding.n_bands
            )
            pairs_by_level[10 * n_shared // n_union].append(
                (is_candidate(matches, banding.n_bands), probability)
            )
    for level, pairs in pairs_by_level.items():
        n_found, n_predicted = map(sum, zip(*pairs))
        expected.append(
            (level, len(pairs), n_found, n_found / len(pairs), n_predicted / len(pairs))
        )
    assert_same_rows(
        collect_rows(
            lsh_recall_curve(make_ratings_df(touchy, SKEWED_RATINGS), banding)
        ),
        expected,
    )


@pytest.mark.parametrize("report", [lsh_band_sweep, lsh_recall_curve])
def test_intermediate_rows_scale_with_hot_user_items_not_pairs(spark, report):
    n_items = 10_000

    def run_report():
        report_df = report(make_hot_user_catalog(spark, n_items, 1, hot_users=[-1]))
        row_counts = count_plan_rows(report_df)
        assert row_counts["aggregated"] + row_counts["shuffled"] < 5 * n_items
        n_pairs = max(values[0] for values in collect_by_key(report_df, 1).values())
        assert n_pairs == pytest.approx(n_items * (n_items - 1) // 2, rel=1e-3)

    assert count_intermediate_rows(run_report) < 15 * n_items
