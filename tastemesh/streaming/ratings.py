"""Streaming jobs that incrementally update ratings and their statistics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, unix_micros, when

from tastemesh.functions.numeric import is_finite, utc_date
from tastemesh.operators.rating_store import RatingStore
from tastemesh.operators.ratings import mean_ratings
from tastemesh.plans.lineage import materialize
from tastemesh.plans.skew import salted_lookup_join
from tastemesh.schema import RATING_KEY, USERS
from tastemesh.sources.csv_files import RATINGS_CSV, keep_last_line_per_key
from tastemesh.sources.keyed_table import KeyedTable
from tastemesh.sources.lines import classify_scan, filter_valid_rows, parse_scan
from tastemesh.streaming.job import StreamingJob

LATE_AFTER_MICROSECONDS = 3600 * 1_000_000


class RatingFilesJob(StreamingJob):
    """Ingest ``csv_files.stream_csv``, keeping the latest rating and its ``file_name`` per pair.

    Lines are ordered by file name and line number, not by arrival time. Malformed lines are written
    to the ``quarantine`` directory.
    """

    @property
    def _ratings(self) -> KeyedTable:
        schema = "user_id bigint, item_id bigint, rating double, file_name string, line_no bigint"
        return self._table("ratings", schema, RATING_KEY)

    def _receive(self, batch: DataFrame) -> DataFrame:
        return super()._receive(parse_scan(batch, RATINGS_CSV))

    def commit(self, version: int, batch: DataFrame) -> None:
        quarantine_path = f"{self.path}/quarantine/version={version}"
        valid = filter_valid_rows(classify_scan(batch, RATINGS_CSV), quarantine_path)
        self._ratings.upsert_newer(
            version, keep_last_line_per_key(valid), ["file_name", "line_no"]
        )

    def result(self) -> DataFrame:
        return self._ratings.read().drop("line_no")


class UserMeansJob(StreamingJob):
    """Update ``n_ratings`` and ``mean_rating`` from events, for each user with an active rating."""

    @property
    def _means(self) -> KeyedTable:
        schema = "user_id bigint, n_ratings bigint, mean_rating double"
        return self._table("means", schema, ["user_id"])

    def commit(self, version: int, batch: DataFrame) -> None:
        store = RatingStore(self.spark, f"{self.path}/ratings")
        store.merge(batch, version)
        users = materialize(
            store.changed_pairs(version - 1).select("user_id").distinct()
        )
        user_ratings = salted_lookup_join(
            store.ratings(version, wanted=users), users, "user_id", "left_semi"
        )
        means = materialize(mean_ratings(user_ratings, USERS))
        self._means.upsert(
            version, means, deleted=users.join(means, "user_id", "left_anti")
        )

    def result(self) -> DataFrame:
        return self._means.read()


class ItemActivityJob(StreamingJob):
    """Aggregate event counts and the mean rating per item and UTC date of ``rated_at``.

    Redelivered events are deduplicated by ``event_id``. An event is late if it was received more
    than an hour after its event time.
    """

    @property
    def _days(self) -> KeyedTable:
        schema = (
            "item_id bigint, rated_on date, n_events bigint, n_withdrawn bigint, n_late bigint, "
            "mean_rating double"
        )
        return self._table("days", schema, ["item_id", "rated_on"])

    def transform(self, stream: DataFrame) -> DataFrame:
        has_valid_rating = ~col("withdrawn") & is_finite("rating")
        delay_micros = unix_micros("received_at") - unix_micros("rated_at")
        return (
            stream.dropna(subset=["item_id", "rated_at"])
            .dropDuplicates(["event_id"])
            .groupBy("item_id", utc_date("rated_at").alias("rated_on"))
            .agg(
                count("*").alias("n_events"),
                count_if("withdrawn").alias("n_withdrawn"),
                count_if(delay_micros > LATE_AFTER_MICROSECONDS).alias("n_late"),
                avg(when(has_valid_rating, col("rating"))).alias("mean_rating"),
            )
        )

    def commit(self, version: int, batch: DataFrame) -> None:
        self._days.upsert(version, batch)

    def result(self) -> DataFrame:
        return self._days.read()
