"""Fit and tune factor models with alternating least squares (ALS).

The same solver and initialization are used at every data size. How the ratings are partitioned
into blocks affects only the order of summation.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count_if,
    flatten,
    lit,
    sort_array,
    sqrt,
    struct,
    when,
)

from tastemesh.functions.vectors import dot
from tastemesh.operators.factor_model import FACTOR_KEY, AlsSettings, FactorModel
from tastemesh.operators.holdout import HoldOut
from tastemesh.operators.rating_blocks import (
    MODEL,
    RatingBlocks,
    blocked,
    extract_factors,
)
from tastemesh.plans.branches import (
    run_concurrently,
    map_concurrently_if_small,
    union_all,
)
from tastemesh.plans.lineage import materialize, release_tables, tidy
from tastemesh.plans.reports import aggregate_rows


def iterate_als(
    blocks: RatingBlocks, settings: AlsSettings, snapshot_iterations: Iterable[int]
) -> Iterator[FactorModel]:
    """Yield the model at each of ``snapshot_iterations``; each is valid until the next is requested.

    An iteration solves for all users and then for all items, starting from seeded item vectors.
    Several iterations run as one query, whose result is checkpointed to shared storage, so losing
    an executor costs at most those iterations.
    """
    vectors = checkpoint = blocks.seeded_items(settings.rank, settings.seed)
    snapshot_iterations = set(snapshot_iterations)
    for iteration in range(1, max(snapshot_iterations) + 1):
        vectors = blocks.iterate(
            vectors, settings.ridge, publish=iteration in snapshot_iterations
        )
        if (
            iteration in snapshot_iterations
            or iteration % blocks.iterations_per_query == 0
        ):
            is_last = iteration == max(snapshot_iterations)
            state = (
                vectors.where(col("block") == MODEL)
                if is_last
                else blocks.folded(vectors)
            )
            previous_checkpoint = checkpoint
            checkpoint = materialize(state, blocks.spark)
            vectors = blocks.unfolded(checkpoint)
            release_tables(previous_checkpoint)
        if iteration in snapshot_iterations:
            yield FactorModel(
                extract_factors(checkpoint), replace(settings, iterations=iteration)
            )


def fit(blocks: RatingBlocks, settings: AlsSettings) -> FactorModel:
    """Fit an explicit-feedback model. The blocks can be shared by multiple, even concurrent, fits."""
    (model,) = iterate_als(blocks, settings, [settings.iterations])
    return model


def train_als(train: DataFrame, settings: AlsSettings = AlsSettings()) -> FactorModel:
    """Fit one factor model. The blocks are packed while the first iterations are being planned."""
    with blocked(train) as blocks:
        _, model = run_concurrently(
            blocks.spark, blocks.packed.count, lambda: fit(blocks, settings)
        )
    return model


def train_for_requests(holdout: HoldOut, iterations: int | None = None) -> FactorModel:
    """Fit a model on the training set. By default, ``iterations`` depends on the request count."""
    if iterations is None:
        return train_als(
            holdout.train, AlsSettings.for_requests(holdout.requests.count())
        )
    return train_als(holdout.train, AlsSettings(iterations=iterations))


def als_parameter_search(
    holdout: HoldOut,
    ranks: Sequence[int] = (5, 10),
    regs: Sequence[float] = (0.01, 0.1, 1.0),
) -> DataFrame:
    """Return holdout and training RMSE per rank and regularization; ``is_best`` flags the best."""
    grid = [AlsSettings(rank, reg) for rank in ranks for reg in regs]
    ratings = _label_ratings(holdout)
    with blocked(holdout.train) as blocks:
        results = map_concurrently_if_small(
            ratings,
            tidy(lambda settings: _score_models([fit(blocks, settings)], ratings)),
            grid,
        )
    scores = union_all(results)
    sort_key = struct("rmse", "rank", "reg")
    is_best = sort_key.eqNullSafe(scores.agg(F.min(sort_key)).scalar())
    return scores.select(
        "rank", "reg", "n_scored", "rmse", "train_rmse", is_best.alias("is_best")
    )


def als_convergence(
    holdout: HoldOut,
    iterations: Sequence[int] = (1, 2, 4, 8, 12, 20),
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Return the regularized training ``loss`` and both RMSEs at several iterations of one fit.

    All snapshots are joined to the ratings together, so the ratings are shuffled for only one
    scoring pass.
    """
    with blocked(holdout.train) as blocks:
        models = [
            replace(model, factors=materialize(model.factors.drop("n_ratings")))
            for model in iterate_als(blocks, settings, iterations)
        ]
    scores = _score_models(models, _label_ratings(holdout))
    release_tables(*(model.factors for model in models))
    return scores.select("iterations", "n_scored", "loss", "train_rmse", "rmse")


def _label_ratings(holdout: HoldOut) -> DataFrame:
    train = materialize(holdout.train)
    test = materialize(holdout.truth)
    train = train.withColumn("in_training", lit(True))
    return train.unionByName(test.withColumn("in_training", lit(False)))


def _concat_factors(models: Sequence[FactorModel]) -> FactorModel:
    """Combine models with the same ids into one by concatenating each id's vectors in order."""
    if len(models) == 1:
        return models[0]
    indexed_factors = union_all(
        model.factors.withColumn("place", lit(i)) for i, model in enumerate(models)
    )
    vectors = sort_array(collect_list(struct("place", "features")))["features"]
    by_id = indexed_factors.repartition("id").groupBy(*FACTOR_KEY)
    return replace(models[0], factors=by_id.agg(flatten(vectors).alias("features")))


def _score_models(models: Sequence[FactorModel], ratings: DataFrame) -> DataFrame:
    """Return one row of settings and metrics per model. Models must have the same ids and rank."""
    in_training = col("in_training")
    user_col = "user_features"
    item_col = "item_features"

    def build_metrics(model_index: int, settings: AlsSettings) -> dict[str, Column]:
        dot_product = partial(
            dot, rank=settings.rank, start=model_index * settings.rank
        )
        squared_error = F.pow(dot_product(user_col, item_col) - col("rating"), 2)
        penalty = settings.reg * (
            dot_product(user_col, user_col) + dot_product(item_col, item_col)
        )
        return {name: lit(value) for name, value in asdict(settings).items()} | {
            "n_scored": count_if(~in_training),
            "rmse": sqrt(avg(when(~in_training, squared_error))),
            "train_rmse": sqrt(avg(when(in_training, squared_error))),
            "loss": F.sum(when(in_training, squared_error + penalty)),
        }

    metrics = (build_metrics(i, model.settings) for i, model in enumerate(models))
    return materialize(
        aggregate_rows(_concat_factors(models).with_vectors(ratings), metrics)
    )
