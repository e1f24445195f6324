"""Find the neighbors that contribute to each prediction, without materializing correlations."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, when

from tastemesh.functions.columns import Columns, sort_by_keys, top_k_per_key
from tastemesh.functions.meetings import Cooccurrences
from tastemesh.operators.correlation import (
    WeightCalculator,
    neighbor_sort_order,
    has_precision_risk,
    pack_ratings,
    compute_tile_weights,
)
from tastemesh.operators.profiling import with_training_stats
from tastemesh.operators.ratings import to_entries
from tastemesh.plans.branches import run_concurrently, union_all
from tastemesh.plans.lineage import materialize
from tastemesh.plans.packed_tiles import PackedTiles
from tastemesh.plans.pairing import is_anchor, with_anchors
from tastemesh.plans.parcels import on_whole_group, lots
from tastemesh.plans.ranking import top_k
from tastemesh.plans.tiling import TILE_PAIR, PairStream, pair_streams
from tastemesh.schema import RATING_KEY, MatrixSide
from tastemesh.settings import HOT_KEY_ROWS

NEIGHBOR_FACTS = ("neighbor_id", "neighbor_mean", "similarity", "rating")
TILE_REQUEST = ("id", "token")
TILE_EVIDENCE = pa.schema(
    dict.fromkeys(["id", "token", "neighbor_id"], pa.int64())
    | dict.fromkeys(["neighbor_mean", "similarity", "rating"], pa.float64())
)


class NeighborSelector(NamedTuple):
    """A per-request neighbor filter with equivalent DataFrame and array implementations.

    Attributes:
        of_frame: Filters an evidence DataFrame keyed by ``RATING_KEY``.
        of_arrays: Filters the evidence arrays of a batch of requests, keyed by ``TILE_REQUEST``.
        added: The columns that both implementations add.
        works_in_parts: Whether the filter can be applied to partial results, i.e. a neighbor
            dropped from a subset would also be dropped from the full set.
    """

    of_frame: Callable[[DataFrame], DataFrame]
    of_arrays: Callable[[Columns], Columns]
    added: dict[str, pa.DataType]
    works_in_parts: bool = True


def top_k_selector(k: int) -> NeighborSelector:
    """Return a selector that keeps the ``k`` most similar neighbors and adds their ``rank``."""
    return NeighborSelector(
        lambda evidence: top_k(evidence, RATING_KEY, neighbor_sort_order(), k),
        lambda evidence: top_k_per_key(
            evidence, TILE_REQUEST, evidence["similarity"], k
        ),
        {"rank": pa.int32()},
    )


def find_evidence(
    ratings: DataFrame,
    requests: DataFrame,
    side: MatrixSide,
    columns: Sequence[str] = NEIGHBOR_FACTS,
    selector: NeighborSelector | None = None,
) -> DataFrame:
    """Return one row of ``columns`` per distinct request and neighbor with a nonzero weight.

    For users, a neighbor is another rater of the requested item, and ``neighbor_mean`` is their
    mean over the items that they share with the user. For items, it is another item that the user
    rated. An optional ``selector`` filters the neighbors. Both inputs should be cheap to rescan.

    Requests are added to the tiles as probes, i.e. entries without a rating. The task that
    correlates two ids can therefore match one id's requests to the other's ratings, and it emits
    only those matches. Ids without a request are never paired with each other. For many small
    batches of requests, a precomputed ``NeighborhoodModel`` is cheaper.
    """
    entries = to_entries(ratings, side, "rating").unionByName(
        to_entries(requests, side, lit(True).alias("probe")), allowMissingColumns=True
    )
    id_aggregates = {"n_ratings": count("rating"), "delicate": has_precision_risk()}
    flagged_entries = materialize(
        with_anchors(entries, "rating", "probe", **id_aggregates)
        .where("n_ratings > 1")
        .withColumns({"passive": is_anchor(), "bystander": expr("n_ratings = size")})
        .drop("size", "n_ratings")
    )
    key_renames = {"id": side.id, "token": side.other}
    required_cols = (
        list(dict.fromkeys(["neighbor_id", "similarity", *columns]))
        if selector
        else columns
    )
    tiles = pack_ratings(
        flagged_entries.withColumn("asked", expr("if(probe, token, NULL)"))
    )
    has_no_hot_keys = tiles and tiles.largest <= HOT_KEY_ROWS.get(ratings.sparkSession)
    if tiles and selector and (selector.works_in_parts or has_no_hot_keys):
        evidence = _select_evidence(tiles, required_cols, selector).withColumnsRenamed(
            key_renames
        )
    else:
        if tiles:
            candidates = _group_evidence_by_request(tiles, required_cols)
        else:
            candidates = _find_evidence_in_streams(
                flagged_entries, to_entries(ratings, side, "rating")
            )
        candidates = candidates.withColumnsRenamed(key_renames).select(
            *RATING_KEY, *required_cols
        )
        evidence = selector.of_frame(candidates) if selector else candidates
    return evidence.select(*RATING_KEY, *columns, *(selector.added if selector else ()))


def unpredictable_pairs(
    ratings: DataFrame, requests: DataFrame, side: MatrixSide
) -> DataFrame:
    """Return the distinct requests that have no evidence, with a ``reason`` column."""
    ratings = materialize(ratings)
    reason = (
        when(col("n_user") == 0, "unknown_user")
        .when(col("n_item") == 0, "unknown_item")
        .otherwise("no_neighbor")
    )
    predictable_pairs = find_evidence(ratings, requests, side, ()).distinct()
    return (
        with_training_stats(requests, ratings)
        .join(predictable_pairs, RATING_KEY, "left_anti")
        .select(*RATING_KEY, reason.alias("reason"))
    )


def _group_evidence_by_request(tiles: PackedTiles, columns: Sequence[str]) -> DataFrame:
    """Co-locate each request's evidence in one task to avoid shuffling per-tile partial totals."""
    schema = pa.schema(TILE_EVIDENCE.field(name) for name in (*TILE_REQUEST, *columns))

    def project_and_sort(rows: Columns) -> Columns:
        return sort_by_keys(
            {name: rows[name] for name in schema.names}, rows["id"], rows["token"]
        )

    return tiles.gather(
        _find_evidence_in_tile, TILE_REQUEST, project_and_sort, lots, schema
    )


def _select_evidence(
    tiles: PackedTiles, columns: Sequence[str], selector: NeighborSelector
) -> DataFrame:
    shuffle_schema = pa.schema(
        TILE_EVIDENCE.field(name) for name in (*TILE_REQUEST, *columns)
    )
    select = selector.of_arrays
    schema = pa.schema([*shuffle_schema, *selector.added.items()])
    can_prefilter = selector.works_in_parts

    def prepare_for_shuffle(rows: Columns) -> Columns:
        rows = (
            select(rows)
            if can_prefilter
            else sort_by_keys(rows, rows["id"], rows["token"])
        )
        return {name: rows[name] for name in shuffle_schema.names}

    return tiles.gather(
        _find_evidence_in_tile,
        TILE_REQUEST,
        prepare_for_shuffle,
        on_whole_group(select),
        schema,
    )


def _find_evidence_in_tile(entries: Columns, met: Cooccurrences) -> Columns:
    """Join each pair's weight to its probes and to any request for its common anchor."""
    pairs, weights = compute_tile_weights(entries, met, min_shared=2)
    nonzero_rows = np.flatnonzero(weights["similarity"])
    row_by_pair = np.full(len(met.pair_a), -1)
    row_by_pair[pairs[nonzero_rows]] = nonzero_rows
    cooc_idx = np.flatnonzero(row_by_pair[met.pair] >= 0)
    rows = row_by_pair[met.pair[cooc_idx]]
    token_entries = {"a": met.a[cooc_idx], "b": met.b[cooc_idx]}
    pair_entries = {
        "a": met.pair_a[pairs[nonzero_rows]],
        "b": met.pair_b[pairs[nonzero_rows]],
    }
    has_common_anchor = (
        entries["anchor"][pair_entries["a"]] == entries["anchor"][pair_entries["b"]]
    )

    parts = []
    for requester, neighbor in ("ab", "ba"):
        is_anchor_request = (
            has_common_anchor & entries["anchor_probe"][pair_entries[requester]]
        )
        for row_idx, entry_idx, is_request, token_col, rating_col in (
            (
                rows,
                token_entries,
                np.isnan(entries["rating"][token_entries[requester]]),
                "asked",
                "rating",
            ),
            (nonzero_rows, pair_entries, is_anchor_request, "anchor", "anchor_rating"),
        ):
            matches = np.flatnonzero(
                is_request & ~np.isnan(entries[rating_col][entry_idx[neighbor]])
            )
            evidence = {
                "id": weights[f"id_{requester}"][row_idx[matches]],
                "token": entries[token_col][entry_idx[requester][matches]],
                "neighbor_id": weights[f"id_{neighbor}"][row_idx[matches]],
                "neighbor_mean": weights[f"mean_{neighbor}"][row_idx[matches]],
                "similarity": weights["similarity"][row_idx[matches]],
                "rating": entries[rating_col][entry_idx[neighbor][matches]],
            }
            parts.append(evidence)
    return {
        name: np.concatenate([part[name] for part in parts])
        for name in TILE_EVIDENCE.names
    }


def _find_evidence_in_streams(
    flagged_entries: DataFrame, rated_entries: DataFrame
) -> DataFrame:
    streams, calculator = run_concurrently(
        flagged_entries.sparkSession,
        lambda: pair_streams(flagged_entries),
        lambda: WeightCalculator.of(rated_entries),
    )
    anchor = expr("if(anchor_a = anchor_b, anchor_a, NULL) AS anchor")

    def find_batch_evidence(batch: PairStream) -> DataFrame:
        stream_weights = calculator.weigh(
            [batch], carry=[anchor, "anchor_probe_a", "anchor_probe_b"]
        )
        return union_all(
            _join_weights_to_probes(stream, weights)
            for stream, weights in stream_weights
        )

    return union_all(stream.in_waves(find_batch_evidence) for stream in streams)


def _join_weights_to_probes(stream: PairStream, weights: DataFrame) -> DataFrame:
    """Join each pair's weight to the tokens that one id requested and the other rated."""
    probes = stream.probes.select(*TILE_PAIR, "token", "rating_a", "rating_b")
    probes = probes.toDF(*(f"probe_{name}" for name in probes.columns))
    if stream.is_bounded:
        probes = probes.hint("shuffle_hash")
    # Reverse the join keys: sorting is fastest if the first key varies, and a task holds one tile.
    join_conditions = [
        col(name) == col(f"probe_{name}") for name in reversed(TILE_PAIR)
    ]
    return (
        _expand_weights_for_anchors(weights)
        .join(probes, [*join_conditions, col("anchor_asker").isNull()], "left")
        .where("anchor_asker IS NOT NULL OR probe_token IS NOT NULL")
        .withColumn(
            "a_asks", expr("coalesce(anchor_asker = id_a, probe_rating_a IS NULL)")
        )
        .selectExpr(
            "if(a_asks, id_a, id_b) AS id",
            "coalesce(probe_token, anchor) AS token",
            "if(a_asks, id_b, id_a) AS neighbor_id",
            "if(a_asks, mean_b, mean_a) AS neighbor_mean",
            "similarity",
            "coalesce(probe_rating_a, probe_rating_b, if(a_asks, common_b, common_a)) AS rating",
        )
    )


def _expand_weights_for_anchors(weights: DataFrame) -> DataFrame:
    """Emit each nonzero weight once for the probe join and once per common anchor request.

    The row for the probe join has a null ``anchor_asker``. A request for the pair's common anchor
    is excluded from pairing (``passive``), so it produces no probe. Instead, the weight is
    duplicated for each id that makes such a request, with that id as ``anchor_asker``.
    """
    return (
        weights.where("similarity != 0")
        .selectExpr("*", "stack(3, NULL, id_a, id_b) AS anchor_asker")
        .where("""
            anchor_asker IS NULL
            OR anchor_asker = id_a AND anchor_probe_a AND common_b IS NOT NULL
            OR anchor_asker = id_b AND anchor_probe_b AND common_a IS NOT NULL""")
    )
