"""Tests that messages exchanged during ALS training are compressed losslessly. Uses synthetic data."""

import numpy as np
import pytest

from tastemesh.functions.doubles import (
    decompress_ids,
    decompress_matrix,
    compress_ids,
    compress_matrix,
)
from tastemesh.operators.factor_model import AlsSettings
from tastemesh.operators.rating_blocks import blocked


@pytest.mark.parametrize("width", [1, 2, 6, 21])
@pytest.mark.parametrize("n_rows", [1, 500])
def test_matrix_round_trip_is_bit_exact(n_rows, width):
    rng = np.random.default_rng(2)
    values = [0.0, -0.0, np.nan, np.inf, 5e-324, -1.7e308, *rng.normal(size=3)]
    matrix = rng.choice(values, (n_rows, width))[
        np.sort(rng.integers(n_rows, size=n_rows))
    ]
    matrix[:, -1] = rng.choice(values, n_rows)
    restored = decompress_matrix(compress_matrix(matrix))
    assert (restored.shape, restored.tobytes()) == (matrix.shape, matrix.tobytes())


@pytest.mark.parametrize(
    "ids", [[7], [-(2**63), 2**63 - 1], [2**63 - 1, 4, 4, -(2**63)]]
)
def test_id_round_trip_preserves_order(ids):
    assert (
        decompress_ids(compress_ids(np.array(ids, np.int64)), len(ids)).tolist() == ids
    )


def test_compression_deduplicates_repeated_user_vectors():
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(100, 10)).repeat(10, axis=0)
    observations = np.column_stack([vectors, rng.integers(1, 11, 1000) / 2])
    assert len(compress_matrix(observations)) < (100 * 10 + 1000) * 8


def test_factor_messages_are_smaller_than_uncompressed_vectors(spark):
    n_items, params = 5000, AlsSettings()
    ratings = spark.range(n_items).selectExpr(
        "id % 300 AS user_id", "id AS item_id", "1 + pmod(hash(id), 9) / 2 AS rating"
    )
    with blocked(ratings) as blocks:
        initial_factors = blocks.seeded_items(params.rank, params.seed)
        messages = blocks.iterate(initial_factors, params.ridge, publish=False)
        (n_bytes,) = messages.selectExpr("sum(length(ids) + length(values))").first()
    assert n_bytes < n_items * params.rank * 8
