"""All checkpoints of an ALS convergence trace are scored in one pass. Test data is synthetic."""

import numpy as np
import pytest

from tastemesh.operators import als
from tastemesh.operators.factor_model import AlsSettings, FactorModel
from tastemesh.operators.holdout import HoldOut
from tests.support import collect_by_key, collect_rows
from tests.test_hard_inputs import record_calls
from tests.test_traffic import PAIRS, materialize_inputs


def reference_scores(holdout, als_settings):
    factors = collect_by_key(
        als.train_als(holdout.train, als_settings).factors.drop("n_ratings")
    )

    def compute_loss_terms(ratings):
        rows = [
            (factors["user", u], factors["item", i], rating)
            for u, i, rating in collect_rows(ratings)
        ]
        user_vectors, item_vectors, labels = map(np.array, zip(*rows))
        return ((user_vectors * item_vectors).sum(1) - labels) ** 2, (
            user_vectors**2 + item_vectors**2
        ).sum()

    (train_sq_errors, l2_penalty), (test_sq_errors, _) = compute_loss_terms(
        holdout.train
    ), compute_loss_terms(holdout.truth)
    loss = train_sq_errors.sum() + als_settings.reg * l2_penalty
    return (
        len(test_sq_errors),
        loss,
        train_sq_errors.mean() ** 0.5,
        test_sq_errors.mean() ** 0.5,
    )


def test_convergence_trace_joins_ratings_to_factors_once(spark, monkeypatch):
    holdout = HoldOut.of_requests(*materialize_inputs(spark, requests=PAIRS[250:400]))
    join_calls = record_calls(monkeypatch, FactorModel, "with_vectors", lambda *_: None)
    trace = collect_by_key(als.als_convergence(holdout, (3, 1, 2)), 1)
    assert len(join_calls) == 1
    assert trace == {
        n_iterations: pytest.approx(
            reference_scores(holdout, AlsSettings(iterations=n_iterations)), rel=1e-9
        )
        for n_iterations in (1, 2, 3)
    }
