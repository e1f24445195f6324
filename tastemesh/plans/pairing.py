"""Pairs of ids that have a token in common, such as two items with a common rater.

All functions take *entries*: one row per ``id`` and ``token``, with any additional columns. In a
pair, each column appears twice, suffixed ``_a`` for the lower id and ``_b`` for the higher.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    expr,
    min_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from tastemesh.functions.meetings import Columns, Cooccurrences
from tastemesh.plans.branches import union_all
from tastemesh.plans.packed_tiles import PackedTiles
from tastemesh.plans.skew import (
    MAX_HOT_KEYS,
    SkewedKey,
    fan_out,
    salted_lookup_join,
    with_group_aggregates,
)
from tastemesh.plans.tiling import TILE_PAIR, pair_streams
from tastemesh.settings import HOT_KEY_ROWS


def get_hub_threshold(spark: SparkSession) -> int:
    """Return the id count above which a token is a hub, producing over ``HOT_KEY_ROWS`` pairs."""
    return math.isqrt(2 * HOT_KEY_ROWS.get(spark))


def find_popular_tokens(
    entries: DataFrame, limit: int, count_threshold: int = 0
) -> DataFrame:
    """Return the ``limit`` most frequent tokens as ``(place, token)``, ranked from 0.

    Only tokens with more than ``count_threshold`` entries are included.
    """
    return (
        entries.groupBy("token")
        .count()
        .where(col("count") > count_threshold)
        .orderBy(desc("count"), "token")
        .limit(limit)
        .agg(
            sort_array(collect_list(struct("count", "token")), asc=False).alias("chart")
        )
        .select(posexplode("chart.token").alias("place", "token"))
    )


def with_anchors(
    entries: DataFrame, *anchor_columns: str, **aggregates: Column
) -> DataFrame:
    """Add each id's ``size`` and its ``anchor``: its most frequent token, if that is a hub.

    Two ids that share several tokens share at least one that is the anchor of neither. A search
    that requires two shared tokens can therefore mark anchors as passive, so that the most frequent
    token overall produces no pairs, and check for a common anchor on the pairs found through other
    tokens. A non-hub token would save few pairs, and as an anchor it would be shuffled with all.

    For each of ``anchor_columns``, the non-null value at the anchor is added as
    ``anchor_<column>``. ``aggregates`` are additional aggregates over an id's entries.
    """
    anchor_values = {
        f"anchor_{name}": expr(f"min_by({name}, 2 * place + int({name} IS NULL))")
        for name in anchor_columns
    }
    hubs = find_popular_tokens(
        entries, MAX_HOT_KEYS, get_hub_threshold(entries.sparkSession)
    )
    return with_group_aggregates(
        entries.join(broadcast(hubs), "token", "left"),
        SkewedKey.measure(entries, "id"),
        size=F.count("*"),
        anchor=min_by("token", "place"),
        **anchor_values,
        **aggregates,
    ).drop("place")


def is_anchor() -> Column:
    """Return whether an entry from ``with_anchors`` is its id's anchor."""
    return col("token") == col("anchor")


def token_pairs(entries: DataFrame) -> DataFrame:
    """Return one row per token and pair of ids that share it."""
    return union_all(
        stream.pairs for stream in pair_streams(entries, gather=False)
    ).drop("tile")


def aggregate_pairs(
    entries: DataFrame,
    aggregates: Sequence[Column],
    *,
    carry: Sequence[Column | str] = (),
    passive: Column | None = None,
) -> DataFrame:
    """Aggregate the shared tokens of each pair ``(id_a, id_b)``.

    Args:
        entries: Read more than once, so it should be cheap to compute.
        aggregates: Computed over the pair's tokens.
        carry: Values that are the same for all tokens of a pair and are kept in the result.
        passive: Marks entries that are not paired with each other.
    """
    if passive is not None:
        entries = entries.withColumn("passive", passive)
    return union_all(
        stream.pairs.groupBy(*TILE_PAIR, *carry).agg(*aggregates).drop("tile")
        for stream in pair_streams(entries)
    )


def pair_counts(
    entries: DataFrame, carry: Sequence[Column | str] = (), are_sorted: bool = False
) -> DataFrame:
    """Count each pair's shared tokens with ``aggregate_pairs``, or packed tiles for large inputs.

    Each token adds 1 to ``count``, or its entries' ``worth`` if that column exists. All other columns
    except the flags must be constant per id. See ``PackedTiles.plan`` for ``are_sorted``.
    """
    if tiles := PackedTiles.plan(entries, are_sorted):
        return count_pairs_in_tiles(tiles).select("id_a", "id_b", *carry, "count")
    count = F.sum("worth_a") if "worth" in entries.columns else F.count("*")
    return aggregate_pairs(entries, [count.alias("count")], carry=carry)


def count_pairs_in_tiles(tiles: PackedTiles) -> DataFrame:
    """Compute ``count`` as in ``pair_counts``, keeping all columns of both ids."""
    per_id_columns = [name for name in tiles.types if name != "worth"]

    def count_tokens(entries: Columns, cooccurrences: Cooccurrences) -> Columns:
        counts = np.zeros(len(cooccurrences.pair_a), np.int64)
        np.add.at(
            counts,
            cooccurrences.pair,
            entries["worth"][cooccurrences.a] if "worth" in entries else 1,
        )
        indices = {"a": cooccurrences.pair_a, "b": cooccurrences.pair_b}
        columns = {
            f"{name}_{side}": entries[name][indices[side]]
            for name in per_id_columns
            for side in indices
        }
        return columns | {"count": counts}

    types = {
        f"{name}_{side}": pa.from_numpy_dtype(tiles.types[name])
        for name in per_id_columns
        for side in "ab"
    }
    return tiles.map(count_tokens, pa.schema(types | {"count": pa.int64()}))


def join_both_ids(pairs: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
    """Join a lookup table keyed by ``id`` on both ``id_a`` and ``id_b``."""
    for side, key in zip("ab", SkewedKey.measure_each(pairs, "id_a", "id_b")):
        pairs = salted_lookup_join(
            pairs, lookup.toDF(*(f"{name}_{side}" for name in lookup.columns)), key, how
        )
    return pairs


def shared_tokens(pairs: DataFrame, entries: DataFrame) -> DataFrame:
    """Return ``token_pairs`` for the given pairs only, which must have ``size_a`` and ``size_b``.

    The smaller id's tokens are looked up among the larger id's, so the cost of a pair with a hot
    id is bounded by the smaller id's size. Both inputs should be cheap to read again.
    """
    value_columns = [name for name in entries.columns if name not in ("id", "token")]
    a_is_smaller = col("size_a") <= col("size_b")

    def select_by_size(if_a_is_smaller: str, otherwise: str) -> Column:
        return when(a_is_smaller, col(if_a_is_smaller)).otherwise(col(otherwise))

    def with_suffix(suffix: str) -> DataFrame:
        return entries.withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in ["id", *value_columns]}
        )

    oriented = pairs.withColumns(
        {
            "id_small": select_by_size("id_a", "id_b"),
            "id_large": select_by_size("id_b", "id_a"),
        }
    )
    shared = fan_out(oriented, with_suffix("small"), "id_small").join(
        with_suffix("large"), ["id_large", "token"]
    )
    return shared.select(
        *pairs.columns,
        "token",
        *(
            select_by_size(f"{name}_small", f"{name}_large").alias(f"{name}_a")
            for name in value_columns
        ),
        *(
            select_by_size(f"{name}_large", f"{name}_small").alias(f"{name}_b")
            for name in value_columns
        ),
    )
