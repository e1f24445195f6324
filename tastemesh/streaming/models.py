"""Streaming jobs that serve, monitor and refresh the prediction models."""

from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt

from tastemesh.functions.numeric import utc_date
from tastemesh.operators import item_based, user_based
from tastemesh.operators.als import train_als
from tastemesh.operators.evaluation import error_aggregates, prediction_errors
from tastemesh.operators.factor_model import AlsSettings, ModelStore
from tastemesh.operators.neighborhood import NeighborhoodModel
from tastemesh.operators.rating_store import RatingStore, event_fault
from tastemesh.operators.ratings import select_rating_columns, interactions
from tastemesh.plans.lineage import materialize
from tastemesh.schema import ITEMS, RATING_KEY, USERS, MatrixSide
from tastemesh.sources.keyed_table import KeyedTable
from tastemesh.streaming.job import StreamingJob


class NeighborhoodJob(StreamingJob):
    """Base class for jobs that predict from a static neighborhood model saved by ``prepare``."""

    side: ClassVar[MatrixSide]

    def prepare(self, ratings: DataFrame) -> None:
        """Fit and save the model if it does not already exist."""
        if not NeighborhoodModel.is_built(self.spark, f"{self.path}/model"):
            NeighborhoodModel.build(ratings, self.side, f"{self.path}/model")

    def _model(self) -> NeighborhoodModel:
        return NeighborhoodModel.load(self.spark, self.side, f"{self.path}/model")


class ScoreRequestsJob(NeighborhoodJob):
    """Compute one item-based ``prediction`` for each distinct request in the stream."""

    side = ITEMS

    @property
    def _answers(self) -> KeyedTable:
        schema = (
            "user_id bigint, item_id bigint, prediction double, is_fallback boolean"
        )
        return self._table("answers", schema, RATING_KEY)

    def commit(self, version: int, batch: DataFrame) -> None:
        scored = self._answers.read(wanted=batch)
        unscored = materialize(
            interactions(batch).join(scored, RATING_KEY, "left_anti")
        )
        evidence = self._model().evidence(unscored, item_based.VOTE_FACTS)
        self._answers.upsert(
            version, item_based.predict_from_evidence(unscored, evidence)
        )

    def result(self) -> DataFrame:
        return self._answers.read()


class ErrorMonitorJob(NeighborhoodJob):
    """Track user-based prediction error on rating events, per UTC date of ``received_at``."""

    side = USERS

    @property
    def _days(self) -> KeyedTable:
        schema = (
            "received_on date, n_scored bigint, n_fallback bigint, squared_sum double"
        )
        return self._table("days", schema, ["received_on"])

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            stream.where(event_fault().isNull() & ~col("withdrawn"))
            .dropDuplicates(["event_id"])
            .select(*RATING_KEY, "rating", utc_date("received_at").alias("received_on"))
        )

    def commit(self, version: int, batch: DataFrame) -> None:
        metrics = ("n_scored", "n_fallback", "squared_sum")
        model = self._model()
        pairs = materialize(interactions(batch))
        predictions = user_based.predict_from_evidence(
            model.ratings, pairs, model.evidence(pairs)
        )
        errors = prediction_errors(predictions, batch)
        batch_totals = materialize(
            errors.groupBy("received_on").agg(*error_aggregates(*metrics))
        )
        totals = (
            self._days.read()
            .join(batch_totals, "received_on", "left_semi")
            .unionByName(batch_totals)
            .groupBy("received_on")
            .agg(*(F.sum(name).alias(name) for name in metrics))
        )
        self._days.upsert(version, totals)

    def result(self) -> DataFrame:
        rmse = sqrt(col("squared_sum") / col("n_scored"))
        return (
            self._days.read()
            .where("n_scored > 0")
            .withColumn("rmse", rmse)
            .drop("squared_sum")
        )


class AlsRefreshJob(StreamingJob):
    """Refresh the factor model from rating events, saving a full new version after each batch."""

    @property
    def ratings(self) -> RatingStore:
        return RatingStore(self.spark, f"{self.path}/ratings")

    @property
    def models(self) -> ModelStore:
        return ModelStore(self.spark, f"{self.path}/model")

    def prepare(
        self, ratings: DataFrame, settings: AlsSettings = AlsSettings()
    ) -> None:
        """Save the current ratings and an initial model if they do not already exist."""
        self.ratings.initialize(ratings)
        if self.models.latest_version() < 0:
            self.models.save(train_als(self.ratings.ratings(0), settings), version=0)

    def commit(self, version: int, batch: DataFrame) -> None:
        self.ratings.merge(batch, version)
        if self.models.latest_version() < version:
            merged = select_rating_columns(self.ratings.ratings(version))
            changed = self.ratings.changed_pairs(version - 1)
            self.models.save(self.models.load().refreshed(merged, changed), version)

    def result(self) -> DataFrame:
        return self.models.load().factors
