"""Jobs that predict the requested ratings and report error metrics.

Each method writes sorted text to ``<output>/<method>/predictions`` and a one-row ``error_report``
to ``<output>/<method>/report``.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tastemesh.operators.als import train_for_requests
from tastemesh.operators.audience import similar_items
from tastemesh.operators.evaluation import error_report, prediction_errors
from tastemesh.operators.holdout import (
    HoldOut,
    holdout_train,
    holdout_truth,
    split_by_requests,
)
from tastemesh.operators.item_based import predict_item_based
from tastemesh.operators.ratings import select_rating_columns
from tastemesh.operators.user_based import predict_user_based
from tastemesh.plans.branches import run_concurrently, map_concurrently, union_all
from tastemesh.plans.lineage import as_stored, materialize, tidy
from tastemesh.schema import RATING_KEY
from tastemesh.sources.csv_files import read_latest_ratings, read_requests
from tastemesh.sources.sinks import write_predictions
from tastemesh.sources.tables import publish_table


@dataclass(frozen=True)
class PredictionInputs:
    """Inputs shared by all prediction methods.

    Attributes:
        ratings: The latest rating for each user-item pair in the ratings files.
        requests: The deduplicated requests.
        iterations: The number of ALS iterations, or None to derive it from the request count.
        split: The materialized ``split_by_requests`` result for the ratings, if available.
    """

    ratings: DataFrame
    requests: DataFrame
    iterations: int | None = None
    split: DataFrame | None = None

    @classmethod
    def read(
        cls, spark: SparkSession, ratings: str, requests: str, output: str, strict: bool
    ) -> Self:
        """Read the inputs. A single shuffle deduplicates ratings and flags the requested pairs."""

        def load_ratings() -> DataFrame:
            quarantine_path = f"{output}/quarantine/ratings"
            return read_latest_ratings(spark, ratings, quarantine_path, strict)

        def load_requests() -> DataFrame:
            request_counts = read_requests(
                spark, requests, f"{output}/quarantine/requests", strict
            )
            return materialize(request_counts.select(*RATING_KEY))

        ratings_df, requests_df = run_concurrently(spark, load_ratings, load_requests)
        split = materialize(split_by_requests(ratings_df, requests_df))
        return cls(as_stored(select_rating_columns(split)), requests_df, split=split)

    @property
    def holdout(self) -> HoldOut:
        if self.split is not None:
            return HoldOut.of_stored(self.requests, self.split)
        return HoldOut(
            self.requests,
            holdout_train(self.ratings, self.requests),
            holdout_truth(self.ratings, self.requests),
        )


def _run_model_based(inputs: PredictionInputs) -> DataFrame:
    return train_for_requests(inputs.holdout, inputs.iterations).predict(
        inputs.requests
    )


def _run_user_based(inputs: PredictionInputs) -> DataFrame:
    return predict_user_based(inputs.holdout.train, inputs.requests)


def _run_item_based(inputs: PredictionInputs) -> DataFrame:
    return predict_item_based(inputs.ratings, inputs.requests)


def _run_item_based_lsh(inputs: PredictionInputs) -> DataFrame:
    return predict_item_based(
        inputs.ratings, inputs.requests, similar_items(inputs.ratings)
    )


METHODS: dict[str, Callable[[PredictionInputs], DataFrame]] = {
    "model_based": _run_model_based,
    "user_based": _run_user_based,
    "item_based": _run_item_based,
    "item_based_lsh": _run_item_based_lsh,
}


def run_method(method: str, inputs: PredictionInputs, output: str) -> DataFrame:
    """Run one of the ``METHODS``, write its predictions and report, and return the predictions."""
    predictions = materialize(METHODS[method](inputs))
    report = error_report(
        prediction_errors(predictions, inputs.holdout.truth), inputs.requests
    )
    method_report = report.selectExpr(f"'{method}' AS method", "*")
    run_concurrently(
        predictions.sparkSession,
        lambda: write_predictions(predictions, f"{output}/{method}/predictions"),
        lambda: publish_table(method_report, f"{output}/{method}/report"),
    )
    return predictions


def read_reports(spark: SparkSession, output: str, methods: Sequence[str]) -> DataFrame:
    """Read and union the error reports of the given methods, one row per method."""
    return union_all(
        spark.read.parquet(f"{output}/{method}/report") for method in methods
    )


@tidy
def model_based_cf_job(
    spark: SparkSession,
    ratings: str,
    requests: str,
    output: str,
    strict: bool = False,
    iterations: int | None = None,
) -> DataFrame:
    """Predict with matrix factorization, holding out the requested ratings.

    Cold-start requests, whose user or item has no training rating, get no prediction.
    """
    inputs = PredictionInputs.read(spark, ratings, requests, output, strict)
    return run_method("model_based", replace(inputs, iterations=iterations), output)


@tidy
def user_based_cf_job(
    spark: SparkSession, ratings: str, requests: str, output: str, strict: bool = False
) -> DataFrame:
    """Predict with user-based collaborative filtering, holding out the requested ratings."""
    inputs = PredictionInputs.read(spark, ratings, requests, output, strict)
    return run_method("user_based", inputs, output).drop("n_neighbors")


@tidy
def item_based_cf_job(
    spark: SparkSession, ratings: str, requests: str, output: str, strict: bool = False
) -> DataFrame:
    """Predict with item-based collaborative filtering, using all items and only Jaccard neighbors.

    Returns the two as ``prediction`` and ``prediction_lsh``. No ratings are held out, so the
    reported errors are in-sample; ``experiments.item_cf_leakage`` measures the effect of leakage.
    """
    inputs = PredictionInputs.read(spark, ratings, requests, output, strict)
    full_df, lsh_df = map_concurrently(
        spark,
        lambda method: run_method(method, inputs, output),
        ["item_based", "item_based_lsh"],
    )
    return full_df.select(*RATING_KEY, "prediction").join(
        lsh_df.selectExpr(*RATING_KEY, "prediction AS prediction_lsh"), RATING_KEY
    )
