"""Pearson correlation between users or between items, computed over their co-rated entries."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    when,
)

from tastemesh.functions.meetings import Columns, Cooccurrences
from tastemesh.functions.numeric import rounded_sort_key
from tastemesh.functions.pearson import (
    MOMENTS,
    has_sufficient_range,
    is_constant,
    is_small_decimal,
    moment_sums,
    moment_terms,
    pearson,
    rescaled_pearson,
    weigh_arrays,
)
from tastemesh.operators.ratings import to_entries, select_rating_columns
from tastemesh.plans.branches import union_all
from tastemesh.plans.hubs import HubPairing
from tastemesh.plans.lineage import materialize
from tastemesh.plans.packed_tiles import PackedTiles
from tastemesh.plans.pairing import (
    is_anchor,
    get_hub_threshold,
    shared_tokens,
    token_pairs,
    with_anchors,
    join_both_ids,
)
from tastemesh.plans.tiling import TILE_PAIR, PairStream, pair_streams
from tastemesh.schema import MatrixSide

WEIGHTED_MOMENT_COLUMNS = ["id_a", "id_b", *MOMENTS, "mean_a", "mean_b", "similarity"]


def co_ratings(ratings: DataFrame, side: MatrixSide) -> DataFrame:
    """Return ``rating_a`` and ``rating_b`` for each id pair on ``side`` and each shared entry."""
    return (
        token_pairs(_materialize_entries(ratings, side))
        .select("id_a", "id_b", col("token").alias(side.other), "rating_a", "rating_b")
        .withColumnsRenamed(side.pair_names)
    )


def has_precision_risk() -> Column:
    """Return an aggregate that is true if any rating risks cancellation or overflow in sums."""
    return bool_or(~is_small_decimal("rating"))


@dataclass(frozen=True)
class WeightCalculator:
    """Computes similarity weights from pair moments, for ratings of any magnitude and precision.

    The ``delicate`` column flags ids at risk of precision loss. A pair is *ill-conditioned* if the
    shared ratings of a flagged id are very large, very small or nearly equal. Weights for all
    other pairs are computed from their sums in the task that aggregates them. A second pass over
    the pairs of flagged ids finds the ill-conditioned ones. Only those are materialized and
    recomputed from their raw ratings.

    Attributes:
        entries: The ``(id, token, rating)`` rows that the moments are aggregated from.
        flags: The flag columns that pairs must include. Empty if no id is flagged.
    """

    entries: DataFrame
    flags: tuple[str, ...]

    @classmethod
    def of(cls, entries: DataFrame) -> Self:
        all_small_decimals = entries.where(~is_small_decimal("rating")).count() == 0
        return cls(entries, () if all_small_decimals else ("delicate_a", "delicate_b"))

    def weigh(
        self,
        streams: Sequence[PairStream],
        min_shared: int = 2,
        carry: Sequence[Column | str] = (),
    ) -> Iterator[tuple[PairStream, DataFrame]]:
        """Yield the weights of anchored streams as disjoint ``(source stream, weights)`` parts."""

        def compute_moments(stream: PairStream) -> DataFrame:
            moments = _compute_anchored_moments(stream, *carry, *self.flags)
            return moments.where(col("n_shared") >= min_shared)

        for stream in streams:
            yield stream, self.from_sums(compute_moments(stream))
            if self.flags:
                flagged = stream.involving("delicate")
                yield from (
                    (flagged, part)
                    for part in self.from_ratings(compute_moments(flagged))
                )

    def from_sums(self, moments: DataFrame) -> DataFrame:
        """Return the well-conditioned pairs with ``mean_a``, ``mean_b`` and ``similarity``."""
        if self.flags:
            moments = moments.where(~_is_ill_conditioned())
        means = (
            f"if(min_{x} = max_{x}, min_{x}, sum_{x} / n_shared) AS mean_{x}"
            for x in "ab"
        )
        similarity = when(is_constant("a") | is_constant("b"), 0.0).otherwise(pearson())
        # The explode blocks predicate pushdown. Otherwise each downstream filter would inline a
        # copy of the formula, and the generated method would be too large for the JVM to compile.
        exploded_similarity = explode(array(similarity)).alias("similarity")
        return moments.select("*", *map(expr, means), exploded_similarity)

    def from_ratings(self, moments: DataFrame) -> list[DataFrame]:
        """Recompute ill-conditioned pairs from raw ratings, returning zero or one DataFrame."""
        ill_conditioned = materialize(moments.where(_is_ill_conditioned()))
        if ill_conditioned.isEmpty():
            return []
        means = (expr(f"sum(rating_{x} / n_shared) AS mean_{x}") for x in "ab")
        similarity = rescaled_pearson("rating_a", "rating_b").alias("similarity")
        shared = shared_tokens(
            _with_id_totals(ill_conditioned, self.entries), self.entries
        )
        return [shared.groupBy(*moments.columns).agg(*means, similarity)]


def neighbor_sort_order() -> list[Column]:
    """Return the neighbor sort keys: signed similarity descending, then id ascending."""
    return [rounded_sort_key(col("similarity")).desc(), col("neighbor_id")]


def similarities(moments: DataFrame, side: MatrixSide) -> DataFrame:
    """Select ``n_shared``, the means and ``similarity`` per pair, e.g. ``(item_a, item_b)``."""
    columns = ["id_a", "id_b", "n_shared", "mean_a", "mean_b", "similarity"]
    return moments.select(columns).withColumnsRenamed(side.pair_names)


def compute_pair_moments(
    ratings: DataFrame, side: MatrixSide, min_shared: int = 2
) -> DataFrame:
    """Compute ``WEIGHTED_MOMENT_COLUMNS`` for pairs sharing at least ``min_shared`` entries.

    A single shared entry says nothing about correlation. Unless such pairs are requested, most are
    never generated: a hub, such as an item that every user rated, is not used to pair its raters.
    If they are requested, pairs that share only a hub are generated without being shuffled.
    """
    return CorrelationInputs.of(ratings, side, min_shared).moments()


@dataclass(frozen=True)
class CorrelationInputs:
    """Ratings prepared for pair generation.

    Attributes:
        entries: The materialized ``(id, token, rating)`` rows.
        paired: The entries used to generate pairs, with anchor columns if needed.
        min_shared: The minimum number of entries that a pair must share.
        tiles: The packed tiles used to generate pairs, if any.
    """

    entries: DataFrame
    paired: DataFrame
    min_shared: int
    tiles: PackedTiles | None

    @classmethod
    def of(cls, ratings: DataFrame, side: MatrixSide, min_shared: int = 2) -> Self:
        paired = entries = _materialize_entries(ratings, side)
        if min_shared > 1:
            # Computing anchors takes a full scan, which only pays off if hubs generate most pairs.
            if tiles := pack_ratings(entries, get_hub_threshold(entries.sparkSession)):
                return cls(entries, entries, min_shared, tiles)
            anchored = with_anchors(entries, "rating", delicate=has_precision_risk())
            anchored = materialize(
                anchored.where(col("size") >= min_shared).drop("size")
            )
            paired = anchored.withColumn("passive", is_anchor())
        return cls(entries, paired, min_shared, pack_ratings(paired))

    def moments(self) -> DataFrame:
        """Compute the pair moments described in ``compute_pair_moments``."""
        if self.tiles:
            return _compute_packed_weights(self.tiles, self.min_shared)
        if self.min_shared <= 1:
            pairing = HubPairing.of(
                self.entries, "rating", delicate=has_precision_risk()
            )
            streams, parts = pairing.streams, [
                _compute_single_overlap_weights(pairing.lone_pairs(["rating"]))
            ]
        else:
            streams, parts = pair_streams(self.paired), []
        stream_weights = WeightCalculator.of(self.entries).weigh(
            streams, self.min_shared
        )
        parts += [weights for _, weights in stream_weights]
        return union_all(part.select(WEIGHTED_MOMENT_COLUMNS) for part in parts)


def compute_listed_moments(
    ratings: DataFrame, side: MatrixSide, pairs: DataFrame
) -> DataFrame:
    """Compute pair moments for only the given distinct pairs, e.g. ``(item_a, item_b)``."""
    entries = _materialize_entries(ratings, side)
    calculator = WeightCalculator.of(entries)
    id_pairs = materialize(pairs.select(*side.pair_names.values()).toDF("id_a", "id_b"))
    id_pairs = _with_id_totals(
        id_pairs, entries, has_precision_risk().alias("delicate")
    )

    def compute_moments(selected_pairs: DataFrame) -> DataFrame:
        shared = shared_tokens(selected_pairs, entries)
        return shared.groupBy("id_a", "id_b", *calculator.flags).agg(
            *_moment_aggregates()
        )

    parts = [calculator.from_sums(compute_moments(id_pairs))]
    if calculator.flags:
        parts += calculator.from_ratings(
            compute_moments(id_pairs.where("delicate_a OR delicate_b"))
        )
    return union_all(parts).select(WEIGHTED_MOMENT_COLUMNS)


def compute_tile_weights(
    entries: Columns, cooc: Cooccurrences, min_shared: int
) -> tuple[np.ndarray, Columns]:
    """Return the indices and ``WEIGHTED_MOMENT_COLUMNS`` of the valid pairs in a packed tile.

    A pair is valid if it shares at least ``min_shared`` ratings. Probes are ignored, and the
    ratings of a common anchor are added back.
    """
    pair_idx = cooc.pair
    a = entries["rating"][cooc.a]
    b = entries["rating"][cooc.b]
    if "anchor" in entries:
        common_idx = np.flatnonzero(
            entries["anchor"][cooc.pair_a] == entries["anchor"][cooc.pair_b]
        )
        pair_idx = np.append(pair_idx, common_idx)
        a = np.append(a, entries["anchor_rating"][cooc.pair_a[common_idx]])
        b = np.append(b, entries["anchor_rating"][cooc.pair_b[common_idx]])
    is_rated = ~(np.isnan(a) | np.isnan(b))
    is_valid = np.bincount(pair_idx[is_rated], minlength=len(cooc.pair_a)) >= max(
        min_shared, 1
    )
    valid_pairs = np.flatnonzero(is_valid)
    rows = np.flatnonzero(is_rated & is_valid[pair_idx])
    ids = {
        "id_a": entries["id"][cooc.pair_a[valid_pairs]],
        "id_b": entries["id"][cooc.pair_b[valid_pairs]],
    }
    return valid_pairs, ids | weigh_arrays(
        (is_valid.cumsum() - 1)[pair_idx[rows]], a[rows], b[rows]
    )


def pack_ratings(
    entries: DataFrame, hub_threshold: int | None = None
) -> PackedTiles | None:
    """Plan the ``PackedTiles`` for ``compute_tile_weights``, or return None if not applicable."""
    is_double = dict(entries.dtypes)["rating"] == "double"
    return (
        PackedTiles.plan(entries.drop("delicate"), hubs_above=hub_threshold)
        if is_double
        else None
    )


def _compute_packed_weights(tiles: PackedTiles, min_shared: int) -> DataFrame:
    int_fields = dict.fromkeys(["id_a", "id_b", "n_shared"], pa.int64())
    schema = pa.schema(
        dict.fromkeys(WEIGHTED_MOMENT_COLUMNS, pa.float64()) | int_fields
    )
    return tiles.map(
        lambda entries, cooc: compute_tile_weights(entries, cooc, min_shared)[1], schema
    )


def _compute_anchored_moments(stream: PairStream, *carry: Column | str) -> DataFrame:
    """Aggregate the moments of pairs generated without anchors, then add back any common anchor.

    The output keeps the anchor's ratings as ``common_a`` and ``common_b``, plus the ``carry``
    columns.
    """
    common_ratings = (
        expr(f"if(anchor_a = anchor_b, anchor_rating_{x}, NULL) common_{x}")
        for x in "ab"
    )
    moments = stream.pairs.groupBy(*TILE_PAIR, *common_ratings, *carry).agg(
        *_moment_aggregates()
    )
    anchor_terms = moment_terms("common_a", "common_b")
    updates = {name: col(name) + anchor_terms[name] for name in MOMENTS}
    for side in "ab":
        updates[f"min_{side}"] = least(f"min_{side}", f"common_{side}")
        updates[f"max_{side}"] = greatest(f"max_{side}", f"common_{side}")
    return moments.withColumns(updates)


def _compute_single_overlap_weights(pairs: DataFrame) -> DataFrame:
    """Add moments for pairs with one shared entry: the means are its ratings, the weight is 0."""
    weights = {
        "mean_a": col("rating_a"),
        "mean_b": col("rating_b"),
        "similarity": lit(0.0),
    }
    return pairs.withColumns(moment_terms("rating_a", "rating_b") | weights)


def _with_id_totals(
    pairs: DataFrame, entries: DataFrame, *aggregates: Column
) -> DataFrame:
    id_totals = entries.groupBy("id").agg(count("*").alias("size"), *aggregates)
    return materialize(join_both_ids(pairs, id_totals))


def _is_ill_conditioned() -> Column:
    a, b = (
        col(f"delicate_{x}") & ~is_constant(x) & ~has_sufficient_range(x) for x in "ab"
    )
    return a | b


def _materialize_entries(ratings: DataFrame, side: MatrixSide) -> DataFrame:
    return to_entries(materialize(select_rating_columns(ratings)), side, "rating")


def _moment_aggregates() -> list[Column]:
    min_max_exprs = (
        f"{func}(rating_{x}) AS {func}_{x}" for x in "ab" for func in ("min", "max")
    )
    return [*moment_sums("rating_a", "rating_b"), *map(expr, min_max_exprs)]
