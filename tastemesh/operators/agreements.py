"""Find the positions at which signatures match, in time proportional to the number of matches.

A *bucket* holds the sets that have the same value at a given position. With small buckets, a packed
tile wastes time on entries that have no match in it, and the number of tiles per entry grows with
the number of entries. Here each entry is shuffled once, by bucket, and each collision once, by its
lower id. Both shuffles use ``plans.parcels``, and the final tasks emit only aggregated counts.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, getbit, posexplode

from tastemesh.functions.columns import (
    Columns,
    columns_of,
    hash_ids,
    concat_columns,
    take,
)
from tastemesh.functions.meetings import factorize
from tastemesh.functions.minhash import MASK_BITS, Banding, HashFamily
from tastemesh.operators.hub_signatures import (
    BIT_PLANE_COLUMNS,
    HubSignatures,
    hub_match_mask,
    hub_position_mask,
)
from tastemesh.plans import parcels
from tastemesh.plans.copies import link_pair_count
from tastemesh.plans.packed_tiles import TASKS_PER_TILE, should_pack
from tastemesh.plans.pairing import pair_counts
from tastemesh.plans.sizing import get_max_pairs_per_task, task_count

TOTALS_SCHEMA = pa.schema(dict.fromkeys(["mask", "hub_mask", "n_pairs"], pa.int64()))

# A bucket id stores the position in this many low bits and the value in the bits above them.
POSITION_BITS = MASK_BITS.bit_length()

# Above this many collisions per entry, tiling is faster because it does not shuffle collisions.
MAX_MEETINGS_PER_ENTRY = 64


def count_signature_matches(signatures: HubSignatures, hashes: HashFamily) -> DataFrame:
    """Count the pairs from different groups that match at one or more non-hub positions.

    Each row represents ``n_pairs`` pairs. ``mask`` is the bitmask of all their matching positions,
    and ``hub_mask`` is the subset of those positions that match because of hubs.
    """
    totals = (
        _count_matches_in_small_buckets(signatures.sets)
        if should_pack(signatures.sets)
        else None
    )
    return _from_tiles(signatures, hashes) if totals is None else totals


def _from_tiles(signatures: HubSignatures, hashes: HashFamily) -> DataFrame:
    buckets = signatures.other_buckets(Banding(hashes, len(hashes)), "n_copies")
    counts = pair_counts(
        buckets.withColumn("worth", expr("shiftleft(1L, band)")).drop("band"),
        ["n_copies_a", "n_copies_b", hub_match_mask().alias("hub_mask")],
    )
    mask = expr("count | hub_mask AS mask")
    return counts.select(mask, "hub_mask", link_pair_count().alias("n_pairs"))


def _count_matches_in_small_buckets(sets: DataFrame) -> DataFrame | None:
    """Count matches by shuffling on bucket.

    Returns ``None`` if a bucket is too large for one task, if buckets are large on average, or if
    the ids are not ``bigint``.
    """
    spark = sets.sparkSession
    bucket_size = col("count").cast("double")
    bucket = expr(f"shiftleft(value, {POSITION_BITS}) | position AS bucket")
    entries = (
        sets.select(
            "id",
            "n_copies",
            *BIT_PLANE_COLUMNS,
            posexplode("signature").alias("position", "value"),
        )
        .where(getbit(hub_position_mask(), "position") == 0)
        .select(bucket, "id", "n_copies", *BIT_PLANE_COLUMNS)
    )
    collisions = bucket_size * (bucket_size - 1) / 2
    bucket_stats = (
        entries.groupBy("bucket")
        .count()
        .agg(F.sum(bucket_size), F.sum(collisions), F.max(collisions))
    )
    n_entries, n_collisions, max_collisions = (
        value or 0 for value in bucket_stats.first()
    )
    has_large_buckets = n_collisions > MAX_MEETINGS_PER_ENTRY * n_entries
    has_large_buckets |= max_collisions > TASKS_PER_TILE * get_max_pairs_per_task(spark)
    if has_large_buckets or dict(sets.dtypes)["id"] != "bigint":
        return None

    n_bucket_groups = task_count(
        spark, max(2 * n_entries, n_collisions / TASKS_PER_TILE)
    )
    n_groups = task_count(spark, n_collisions)
    packed_entries = parcels.pack_rows(
        entries, lambda rows: hash_ids(rows["bucket"]) % n_bucket_groups
    )
    packed_pairs = parcels.apply_to_packed_groups(
        packed_entries,
        n_bucket_groups,
        partial(_generate_bucket_pairs, n_groups),
        parcels.PACKED_BATCH_SCHEMA,
    )
    return parcels.apply_to_packed_groups(
        packed_pairs,
        n_groups,
        parcels.on_whole_group(_aggregate_matches),
        TOTALS_SCHEMA,
    )


def _generate_bucket_pairs(
    n_groups: int, parts: Iterator[Columns]
) -> Iterator[pa.RecordBatch]:
    """Yield packed batches of all entry pairs within each bucket. Each chunk spans few groups."""
    if not (batches := list(parts)):
        return
    entries = concat_columns(batches)
    batches.clear()
    entries = take(entries, np.lexsort((entries["id"], entries["bucket"])))
    buckets = entries["bucket"]
    groups = hash_ids(entries["id"]) % n_groups
    positions = (buckets % 2**POSITION_BITS).astype(np.int8)
    hub_positions = np.bitwise_or.reduce(
        [entries[plane] for plane in BIT_PLANE_COLUMNS]
    )
    bucket_ends = buckets.searchsorted(buckets, "right")
    n_following = bucket_ends - np.arange(len(bucket_ends)) - 1

    def pair_with_following(indices: np.ndarray) -> Columns:
        counts = n_following[indices]
        a = indices.repeat(counts)
        b = np.arange(len(a)) + (bucket_ends[indices] - counts.cumsum()).repeat(counts)
        hub_mask = hub_positions[a]
        hub_rows = np.flatnonzero(hub_mask)
        for plane in BIT_PLANE_COLUMNS:
            hub_mask[hub_rows] &= ~(
                entries[plane][a[hub_rows]] ^ entries[plane][b[hub_rows]]
            )
        return {
            "id_a": entries["id"][a],
            "id_b": entries["id"][b],
            "position": positions[a],
            "hub_mask": hub_mask,
            "n_pairs": entries["n_copies"][a] * entries["n_copies"][b],
        }

    left_indices = np.flatnonzero(n_following)
    left_indices = left_indices[np.argsort(groups[left_indices], kind="stable")]
    chunk_bounds = parcels.ROWS_PER_CHUNK * np.arange(
        1, math.ceil(n_following.sum() / parcels.ROWS_PER_CHUNK)
    )
    for chunk in filter(
        len,
        np.split(
            left_indices, n_following[left_indices].cumsum().searchsorted(chunk_bounds)
        ),
    ):
        yield parcels.pack_by_group(
            pair_with_following(chunk), lambda x: hash_ids(x["id_a"]) % n_groups
        )


def _aggregate_matches(met: Columns) -> Columns:
    """Combine collisions into one mask per pair, and sum ``n_pairs`` by ``mask`` and ``hub_mask``.

    Sorting the keys alone is the fastest way to group by pair. The few pairs with duplicates or
    hubs have their values filled in afterwards.
    """
    a, b = (factorize(met[name]).astype(np.int64) for name in ("id_a", "id_b"))
    keys = a * (b.max() + 1) + b
    sorted_keys = np.sort(keys << POSITION_BITS | met["position"])
    pairs = sorted_keys >> POSITION_BITS
    positions = sorted_keys & 2**POSITION_BITS - 1
    starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    links = {"hub_mask": np.zeros_like(starts), "n_pairs": np.ones_like(starts)}
    non_default_rows = np.flatnonzero((met["hub_mask"] != 0) | (met["n_pairs"] != 1))
    link_indices = pairs[starts].searchsorted(keys[non_default_rows])
    for name, values in links.items():
        values[link_indices] = met[name][non_default_rows]
    links["mask"] = np.bitwise_or.reduceat(1 << positions, starts) | links["hub_mask"]
    grouped = pa.table(links).group_by(["mask", "hub_mask"], use_threads=False)
    totals = grouped.aggregate([("n_pairs", "sum")])
    return columns_of(totals.rename_columns({"n_pairs_sum": "n_pairs"}))
