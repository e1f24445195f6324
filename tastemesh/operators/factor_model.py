"""Inference, incremental updates and storage for a factor model keyed by original 64-bit ids."""

from dataclasses import asdict, dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when

from tastemesh.functions.ridge import Ridge
from tastemesh.functions.vectors import dot, ridge_fit, seeded_vector, l2_normalize
from tastemesh.operators.profiling import with_training_stats
from tastemesh.operators.ratings import count_degrees, filter_side, overall_mean
from tastemesh.plans.branches import map_concurrently
from tastemesh.plans.lineage import materialize, release_tables
from tastemesh.plans.nearest import top_dot_products
from tastemesh.plans.skew import SkewedKey, repartition_salted, salted_lookup_join
from tastemesh.schema import ITEMS, RATING_KEY, SIDES, USERS, MatrixSide
from tastemesh.shipping import ship_package
from tastemesh.sources.keyed_table import KeyedTable
from tastemesh.sources.tables import overwrite_output, create_single_row_df

FACTOR_KEY = ["side", "id"]
FACTOR_SCHEMA = "side string, id bigint, n_ratings bigint, features array<float>"

# Jobs with more distinct requests than this are considered large and train for more iterations.
LARGE_JOB_REQUESTS = 20_256
SMALL_JOB_ITERATIONS = 12
LARGE_JOB_ITERATIONS = 20


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters. ``reg`` is scaled by each id's number of ratings."""

    rank: int = 5
    reg: float = 0.01
    iterations: int = SMALL_JOB_ITERATIONS
    seed: int = 42

    def __post_init__(self) -> None:
        if self.iterations < 1:
            raise ValueError(
                f"a fit needs at least one iteration, not {self.iterations}"
            )

    @property
    def ridge(self) -> Ridge:
        """The ridge regression used to solve for a single id's factor vector."""
        return Ridge(self.rank, self.reg)

    @classmethod
    def for_requests(cls, n_requests: int) -> Self:
        """Return the default settings for a job with ``n_requests`` distinct requests."""
        is_large = n_requests > LARGE_JOB_REQUESTS
        return cls(
            iterations=LARGE_JOB_ITERATIONS if is_large else SMALL_JOB_ITERATIONS
        )


@dataclass(frozen=True)
class FactorModel:
    """Latent factor vectors for users and items, whose dot product predicts a rating.

    Attributes:
        factors: A DataFrame with schema ``FACTOR_SCHEMA``.
        settings: The hyperparameters used to fit the model.
    """

    factors: DataFrame
    settings: AlsSettings

    def vectors(self, side: MatrixSide) -> DataFrame:
        """Return the factor vectors for one side, e.g. ``(user_id, user_features)``."""
        return filter_side(self.factors, side).selectExpr(
            side.id, f"features AS {side.name}_features"
        )

    def with_vectors(self, pairs: DataFrame) -> DataFrame:
        """Add ``user_features`` and ``item_features``, dropping pairs with an unknown id."""
        for side, key in zip(SIDES, SkewedKey.measure_each(pairs, *RATING_KEY)):
            pairs = salted_lookup_join(pairs, self.vectors(side), key)
        return pairs

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the unclipped ``prediction``, dropping pairs with an unknown user or item."""
        prediction = dot("user_features", "item_features", self.settings.rank)
        return self.with_vectors(pairs).select(
            *pairs.columns, prediction.alias("prediction")
        )

    def predict_with_fallback(self, requests: DataFrame, train: DataFrame) -> DataFrame:
        """Predict every distinct request, falling back to the user, item and then overall mean.

        The ``source`` column records where each ``prediction`` came from.
        """
        model_predictions = self.predict(requests).withColumnRenamed(
            "prediction", "model"
        )
        sources = ("model", "user_mean", "item_mean")
        source_labels = (when(col(name).isNotNull(), name) for name in sources)
        return (
            with_training_stats(requests, train)
            .join(model_predictions, RATING_KEY, "left")
            .select(
                *RATING_KEY,
                coalesce(*source_labels, lit("overall_mean")).alias("source"),
                coalesce(*sources, overall_mean(train)).alias("prediction"),
            )
        )

    def recommend(self, seen: DataFrame, k: int = 10) -> DataFrame:
        """Return each user's top ``k`` unseen items as ``(user_id, item_id, rank, score)``."""
        top_items = top_dot_products(
            self.vectors(USERS).toDF("query_id", "vector"),
            self.vectors(ITEMS).toDF("target_id", "vector"),
            self.settings.rank,
            k,
            excluded=seen.select(*RATING_KEY).toDF("query_id", "target_id"),
        )
        return top_items.selectExpr(
            "query_id AS user_id", "target_id AS item_id", "rank", "score"
        )

    def similar_items(self, k: int = 10) -> DataFrame:
        """Return each item's ``k`` nearest items as ``(item_id, rank, neighbor_id, cosine)``."""
        rank = self.settings.rank
        unit_vectors = self.vectors(ITEMS).select(
            "item_id", l2_normalize("item_features", rank)
        )
        nearest = top_dot_products(
            unit_vectors.toDF("query_id", "vector"),
            unit_vectors.toDF("target_id", "vector"),
            rank,
            k,
            excluded=unit_vectors.selectExpr(
                "item_id AS query_id", "item_id AS target_id"
            ),
        )
        cosine = "greatest(-1D, least(1D, score)) AS cosine"
        return nearest.selectExpr(
            "query_id AS item_id", "rank", "target_id AS neighbor_id", cosine
        )

    def solve(self, side: MatrixSide, ratings: DataFrame) -> DataFrame:
        """Solve for the factors of one side's ids in ``ratings``, holding the other side fixed.

        This is one half-step of alternating least squares. Ratings whose fixed-side id is unknown
        are ignored.
        """
        ship_package(ratings.sparkSession)
        fixed_side = ITEMS if side == USERS else USERS
        features = ridge_fit(
            f"{fixed_side.name}_features", "rating", self.settings.ridge
        )
        join_key, group_key = SkewedKey.measure_each(ratings, fixed_side.id, side.id)
        return (
            repartition_salted(
                salted_lookup_join(ratings, self.vectors(fixed_side), join_key),
                group_key,
            )
            .groupBy(lit(side.name).alias("side"), col(side.id).alias("id"))
            .agg(count("*").alias("n_ratings"), features.alias("features"))
        )

    def refitted(self, side: MatrixSide, ratings: DataFrame) -> Self:
        """Return a copy of the model with existing vectors updated from ``solve``."""
        solved = self.solve(side, ratings).selectExpr(*FACTOR_KEY, "features AS solved")
        factors = self.factors.join(solved, FACTOR_KEY, "left").select(
            *FACTOR_KEY, "n_ratings", coalesce("solved", "features").alias("features")
        )
        return replace(self, factors=materialize(factors))

    def newcomer_ratings(self, ratings: DataFrame) -> DataFrame:
        """Return the ratings of known items by users who are not in the model."""
        user_key, item_key = SkewedKey.measure_each(ratings, *RATING_KEY)
        new_user_ratings = salted_lookup_join(
            ratings, self.vectors(USERS), user_key, "left_anti"
        )
        return salted_lookup_join(
            new_user_ratings, self.vectors(ITEMS), item_key, "left_semi"
        )

    def refreshed(
        self, ratings: DataFrame, changed_pairs: DataFrame, sweeps: int = 2
    ) -> Self:
        """Incrementally refit on ``ratings`` after ``changed_pairs`` were upserted or deleted.

        Warm-starts from the current vectors and refits only the users and items in those pairs.
        Ids with no remaining ratings are dropped.
        """
        ratings = materialize(ratings)
        initial_features = coalesce(
            "features", seeded_vector("id", self.settings.rank, self.settings.seed)
        )
        active_factors = count_degrees(ratings).join(
            self.factors.drop("n_ratings"), FACTOR_KEY, "left"
        )
        model = replace(
            self,
            factors=materialize(
                active_factors.withColumn("features", initial_features)
            ),
        )
        affected_ratings = map_concurrently(
            ratings.sparkSession,
            lambda side: materialize(
                salted_lookup_join(
                    ratings,
                    changed_pairs.select(side.id).distinct(),
                    side.id,
                    "left_semi",
                )
            ),
            SIDES,
        )
        for _ in range(sweeps):
            for side, side_ratings in zip(SIDES, affected_ratings):
                previous_model = model
                model = model.refitted(side, side_ratings)
                release_tables(previous_model.factors)
        release_tables(*affected_ratings)
        return model


@dataclass(frozen=True)
class ModelStore:
    """A directory of numbered factor model versions, all fitted with the same settings."""

    spark: SparkSession
    path: str

    @property
    def _factors(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.path}/factors", FACTOR_SCHEMA, FACTOR_KEY)

    def latest_version(self) -> int:
        """Return the latest complete version, or -1 if there is none."""
        return self._factors.latest_version()

    def load(self, version: int | None = None) -> FactorModel:
        """Load the model as of ``version``, defaulting to the latest."""
        return FactorModel(self._factors.read(version), self._settings())

    def save(self, model: FactorModel, version: int | None = None) -> None:
        """Save a full model snapshot, by default as the next version."""
        if self.latest_version() < 0:
            settings = create_single_row_df(self.spark, asdict(model.settings))
            overwrite_output(settings, f"{self.path}/settings", "json")
        elif model.settings != self._settings():
            raise ValueError(
                f"{self.path} holds models with other settings: {self._settings()}"
            )
        version = self.latest_version() + 1 if version is None else version
        self._factors.replace(version, model.factors)

    def fold_in_users(self, ratings: DataFrame) -> DataFrame:
        """Upsert the new users in ``ratings`` as a new version, leaving other vectors unchanged.

        Returns the ratings that were used, with ``user_features`` and ``item_features``.
        """
        model = self.load()
        new_user_ratings = materialize(model.newcomer_ratings(materialize(ratings)))
        self._factors.upsert(
            self.latest_version() + 1, model.solve(USERS, new_user_ratings)
        )
        return self.load().with_vectors(new_user_ratings)

    def _settings(self) -> AlsSettings:
        reader = self.spark.read.schema(
            "rank int, reg double, iterations int, seed bigint"
        )
        return AlsSettings(**reader.json(f"{self.path}/settings").first().asDict())
