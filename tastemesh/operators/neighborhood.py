"""Correlation-based neighbor lists, and a persisted model that serves requests from them."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
)

from tastemesh.filesystem import is_committed
from tastemesh.functions.columns import (
    Columns,
    sort_by_keys,
    top_k_per_key,
    concat_columns,
)
from tastemesh.functions.meetings import Cooccurrences
from tastemesh.operators.correlation import (
    CorrelationInputs,
    neighbor_sort_order,
    compute_listed_moments,
    compute_pair_moments,
    similarities,
    compute_tile_weights,
)
from tastemesh.operators.evidence import NEIGHBOR_FACTS
from tastemesh.operators.ratings import select_rating_columns
from tastemesh.plans.branches import union_all
from tastemesh.plans.lineage import as_stored, materialize
from tastemesh.plans.parcels import on_whole_group, join_rows
from tastemesh.plans.ranking import row_numbers, top_k
from tastemesh.plans.sizing import get_input_bytes, task_count
from tastemesh.plans.skew import MAX_HOT_KEYS, SkewedKey, fan_out, salted_lookup_join
from tastemesh.schema import RATING_KEY, MatrixSide
from tastemesh.settings import HOT_KEY_ROWS, PACKED_INPUT_BYTES
from tastemesh.sources.tables import publish_table

# For large request batches, scan a rating list of up to this length even if it is longer than the
# neighbor list. This leaves few requests that need neighbor lists shuffled as individual rows.
SHORT_LIST = 1024


def neighbors(ratings: DataFrame, side: MatrixSide, min_shared: int = 2) -> DataFrame:
    """Return each id's neighbors: the ids on the same side with a nonzero correlation to it.

    Each row has ``neighbor_id``, ``neighbor_mean`` (the neighbor's mean over the shared entries),
    ``similarity`` and ``n_shared``.
    """
    return _symmetrize_weights(
        _weights(compute_pair_moments(ratings, side, min_shared), side), side
    )


def rank_neighbors(ratings: DataFrame, side: MatrixSide) -> DataFrame:
    """Return all ``neighbors`` with a ``rank``, most similar first."""
    correlations = CorrelationInputs.of(ratings, side)
    if (
        correlations.tiles
        and not SkewedKey.measure(correlations.paired, "id").hot_hashes
    ):
        return _rank_packed_neighbors(correlations, side)
    weights = materialize(_weights(correlations.moments(), side))
    return row_numbers(
        _symmetrize_weights(weights, side), side.id, neighbor_sort_order(), "rank"
    )


def closest_neighbors(
    ratings: DataFrame, side: MatrixSide, k: int, min_shared: int = 2
) -> DataFrame:
    """Return the top ``k`` positively correlated ``neighbors`` of each id, with their ``rank``."""
    correlations = CorrelationInputs.of(ratings, side, min_shared)
    if correlations.tiles:
        return _rank_packed_neighbors(correlations, side, k)
    positive_edges = _symmetrize_weights(
        _weights(correlations.moments(), side), side
    ).where("similarity > 0")
    return top_k(positive_edges, [side.id], neighbor_sort_order(), k)


def _rank_packed_neighbors(
    correlations: CorrelationInputs, side: MatrixSide, k: int | None = None
) -> DataFrame:
    """Rank all neighbors, or the top ``k`` with positive similarity, directly from packed tiles."""
    min_shared = correlations.min_shared
    edge_fields = {
        side.id: pa.int64(),
        "neighbor_id": pa.int64(),
        "neighbor_mean": pa.float64(),
    }
    edge_fields |= {"similarity": pa.float64(), "n_shared": pa.int64()}

    def build_edges(entries: Columns, cooccurrences: Cooccurrences) -> Columns:
        _, pairs = compute_tile_weights(entries, cooccurrences, min_shared)
        indices = np.flatnonzero(
            pairs["similarity"] if k is None else pairs["similarity"] > 0
        )
        directions = (
            [f"id_{a}", f"id_{b}", f"mean_{b}", *list(edge_fields)[3:]]
            for a, b in ("ab", "ba")
        )
        return concat_columns(
            [
                {dst: pairs[src][indices] for dst, src in zip(edge_fields, cols)}
                for cols in directions
            ]
        )

    def rank_edges(rows: Columns) -> Columns:
        return top_k_per_key(rows, [side.id], rows["similarity"], k)

    def prepare_for_shuffle(rows: Columns) -> Columns:
        rows = sort_by_keys(rows, rows[side.id]) if k is None else rank_edges(rows)
        return {name: rows[name] for name in edge_fields}

    schema = pa.schema(edge_fields | {"rank": pa.int64() if k is None else pa.int32()})
    return correlations.tiles.gather(
        build_edges, [side.id], prepare_for_shuffle, on_whole_group(rank_edges), schema
    )


def _weights(moments: DataFrame, side: MatrixSide) -> DataFrame:
    return similarities(moments, side).where("similarity != 0")


def _symmetrize_weights(weights: DataFrame, side: MatrixSide) -> DataFrame:
    id_a, id_b = side.pair_names.values()
    return weights.selectExpr(
        f"stack(2, {id_a}, {id_b}, mean_b, {id_b}, {id_a}, mean_a) AS ({side.id}, neighbor_id, neighbor_mean)",
        "similarity",
        "n_shared",
    )


@dataclass(frozen=True)
class NeighborhoodModel:
    """Persisted ratings and similarity weights that can be reused across requests.

    Attributes:
        side: Whether neighbors are users or items.
        ratings: One ``(user_id, item_id, rating)`` row per pair.
        weights: The nonzero ``similarities``, one row per unordered pair.
    """

    side: MatrixSide
    ratings: DataFrame
    weights: DataFrame

    @classmethod
    def of_pairs(cls, ratings: DataFrame, side: MatrixSide, pairs: DataFrame) -> Self:
        """Build a model that correlates only the given pairs, e.g. from ``similar_items``.

        An id that appears in no pair cannot be a neighbor, so its ratings are dropped.
        """
        pairs = materialize(pairs.select(*side.pair_names.values()))
        paired_ids = pairs.select(
            explode(array(*pairs.columns)).alias(side.id)
        ).distinct()
        ratings = materialize(select_rating_columns(ratings))
        ratings = materialize(
            select_rating_columns(
                salted_lookup_join(ratings, paired_ids, side.id, "left_semi")
            )
        )
        return cls(
            side,
            ratings,
            materialize(_weights(compute_listed_moments(ratings, side, pairs), side)),
        )

    @classmethod
    def build(cls, ratings: DataFrame, side: MatrixSide, path: str) -> Self:
        """Correlate all pairs and write the model to ``path``. The weights are written last."""
        ratings = publish_table(select_rating_columns(ratings), f"{path}/ratings")
        weights = publish_table(
            _weights(compute_pair_moments(ratings, side), side), f"{path}/weights"
        )
        return cls(side, ratings, weights)

    @staticmethod
    def is_built(spark: SparkSession, path: str) -> bool:
        """Return whether ``build`` finished writing a model to ``path``."""
        return is_committed(spark, f"{path}/weights")

    @classmethod
    def load(cls, spark: SparkSession, side: MatrixSide, path: str) -> Self:
        """Load a model written by ``build``."""
        tables = (
            spark.read.parquet(f"{path}/{name}") for name in ("ratings", "weights")
        )
        return cls(side, *map(as_stored, tables))

    def evidence(
        self, requests: DataFrame, fact_columns: Sequence[str] = NEIGHBOR_FACTS
    ) -> DataFrame:
        """Compute ``find_evidence`` for distinct requests using the stored weights.

        A request's evidence is the intersection of a neighbor list and a rating list. Each request
        scans the shorter list and looks its entries up in the other, so the cost of a request for
        a hot key is bounded by the list of its other id.
        """
        id_col, other_col = self.side.id, self.side.other
        id_a, id_b = self.side.pair_names.values()
        neighbor_ratings = self.ratings.withColumnRenamed(id_col, "neighbor_id")
        edges = _symmetrize_weights(self.weights, self.side)
        if self._repays_parcels(requests):
            return self._evidence_in_parcels(
                requests, neighbor_ratings, edges, fact_columns
            )

        sized_requests = self._with_lengths(
            requests, _lengths(edges, id_col, "n_edges")
        )
        routed = materialize(
            sized_requests.selectExpr(
                *RATING_KEY, "n_ratings <= n_edges AS few_ratings"
            )
        )
        via_ratings = (
            fan_out(
                routed.where("few_ratings").drop("few_ratings"),
                neighbor_ratings,
                other_col,
            )
            .withColumns(
                {
                    id_a: least(id_col, "neighbor_id"),
                    id_b: greatest(id_col, "neighbor_id"),
                }
            )
            .join(self.weights, [id_a, id_b])
            .withColumn(
                "neighbor_mean", expr(f"if(neighbor_id = {id_a}, mean_a, mean_b)")
            )
        )
        via_edges = fan_out(
            routed.where("NOT few_ratings").drop("few_ratings"), edges, id_col
        ).join(neighbor_ratings, ["neighbor_id", other_col])
        return union_all(
            df.select(*RATING_KEY, *fact_columns) for df in (via_ratings, via_edges)
        )

    def _repays_parcels(self, requests: DataFrame) -> bool:
        """Return whether to use the compressed join.

        Requires a large request batch, weights larger than the ratings, and ratings with bigint
        ids and double values.
        """
        inputs = requests, self.ratings, self.weights
        request_bytes, rating_bytes, weight_bytes = (
            get_input_bytes(df) or 0 for df in inputs
        )
        has_supported_types = [dtype for _, dtype in self.ratings.dtypes] == [
            "bigint",
            "bigint",
            "double",
        ]
        is_large_batch = request_bytes > PACKED_INPUT_BYTES.get(requests.sparkSession)
        return has_supported_types and is_large_batch and weight_bytes > rating_bytes

    def _evidence_in_parcels(
        self,
        requests: DataFrame,
        neighbor_ratings: DataFrame,
        edges: DataFrame,
        fact_columns: Sequence[str],
    ) -> DataFrame:
        """Join rating and neighbor lists as compressed batches, partitioned by the request's id."""
        spark = requests.sparkSession
        id_col = self.side.id
        other_col = self.side.other
        edges = edges.drop(
            "n_shared", *({"neighbor_mean", "similarity"} - set(fact_columns))
        )
        requests = requests.select(*(col(name).cast("bigint") for name in RATING_KEY))
        edge_counts = materialize(_lengths(edges, id_col, "n_edges"))
        sized_requests = materialize(self._with_lengths(requests, edge_counts))
        has_few_ratings = col("n_ratings") <= greatest("n_edges", lit(SHORT_LIST))

        list_lengths = (
            sized_requests.where(has_few_ratings)
            .select(id_col, "n_ratings")
            .union(edge_counts)
        )
        rows_per_key = materialize(
            list_lengths.groupBy(id_col).agg(F.sum("n_ratings").alias("n_rows"))
        )
        hot_key_counts = rows_per_key.where(
            col("n_rows") > HOT_KEY_ROWS.get(spark)
        ).orderBy(desc("n_rows"))
        hot_keys = [row[id_col] for row in hot_key_counts.take(MAX_HOT_KEYS)]
        n_groups = task_count(spark, rows_per_key.agg(F.sum("n_rows")).first()[0] or 0)

        request_ratings = fan_out(
            sized_requests.where(has_few_ratings).select(*RATING_KEY),
            neighbor_ratings,
            other_col,
        )
        via_ratings = join_rows(
            request_ratings, edges, [id_col, "neighbor_id"], hot_keys, n_groups
        )
        remaining_requests = materialize(
            sized_requests.where(~has_few_ratings).select(*RATING_KEY)
        )
        via_edges = fan_out(remaining_requests, edges, id_col).join(
            neighbor_ratings, ["neighbor_id", other_col]
        )
        return union_all(
            df.select(*RATING_KEY, *fact_columns) for df in (via_ratings, via_edges)
        )

    def _with_lengths(self, requests: DataFrame, edge_counts: DataFrame) -> DataFrame:
        """Add ``n_edges`` and ``n_ratings``, dropping requests without neighbors or ratings."""
        id_key, other_key = SkewedKey.measure_each(
            requests, self.side.id, self.side.other
        )
        rating_counts = _lengths(self.ratings, self.side.other, "n_ratings")
        return salted_lookup_join(
            salted_lookup_join(requests, edge_counts, id_key), rating_counts, other_key
        )


def _lengths(rows: DataFrame, key: str, name: str) -> DataFrame:
    return rows.groupBy(key).agg(count("*").alias(name))
