"""Vector operations on small array columns."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    expr,
    lit,
    sqrt,
    try_divide,
    xxhash64,
    zeroifnull,
)

from tastemesh.functions.ridge import Ridge


def dot(left: str, right: str, rank: int, start: int = 0) -> Column:
    """Compute the dot product in double precision, unrolled to stay in whole-stage codegen.

    Uses ``rank`` elements of both arrays, beginning at index ``start``.
    """
    indices = range(start, start + rank)
    return expr(" + ".join(f"double(`{left}`[{i}]) * `{right}`[{i}]" for i in indices))


def l2_normalize(vector: str, rank: int) -> Column:
    """Scale the vector to unit L2 norm. A zero vector is returned unchanged."""
    norm = sqrt(dot(vector, vector, rank))
    return array(*(zeroifnull(try_divide(col(vector)[i], norm)) for i in range(rank)))


def seeded_vector(ids: Column | str, rank: int, seed: int) -> Column:
    """Initialize an id's factors deterministically: 1, then pseudo-random values in [-0.1, 0.1].

    The constant first element lets the first ALS half-step fit each user's rating bias right away.
    """
    noise = (xxhash64(lit(seed), lit(i), ids) * (0.1 / 2**63) for i in range(1, rank))
    return array(lit(1.0), *noise).cast("array<float>")


def ridge_fit(vector: str, target: str, ridge: Ridge) -> Column:
    """Build an aggregate that fits a ridge regression of each group's targets on its vectors.

    The normal equations are plain sums, so partial aggregation also handles skewed groups. Only
    the small linear systems are sent to Python, where they are solved in batches.
    """
    rank = ridge.rank
    elements = [f"double(`{vector}`[{i}])" for i in range(rank)]
    gram = (
        f"sum({elements[i]} * {elements[j]})"
        for i in range(rank)
        for j in range(i, rank)
    )
    clipped_target = f"greatest(least(`{target}`, {ridge.reach}), {-ridge.reach})"
    moment = (f"sum({elements[i]} * {clipped_target})" for i in range(rank))

    @arrow_udf("array<float>")
    def solve(equations: pa.Array) -> pa.Array:
        solutions = ridge.solve(
            equations.flatten().to_numpy().reshape(len(equations), -1)
        )
        offsets = rank * np.arange(len(equations) + 1)
        return pa.ListArray.from_arrays(offsets, solutions.ravel().astype(np.float32))

    return solve(expr(f"array(double(count(*)), {', '.join([*gram, *moment])})"))
