"""Pair generation for skewed data, where a few hot tokens produce most of the pairs.

A *hub* is a token with a very large number of ids, such as a user who rated the whole catalog. Most
of its pairs share no other token and need no aggregation, so ids anchored to a hub are not joined
on it. Pairs that share other tokens are aggregated as usual and excluded from the hub's pairs. The
remaining *lone* pairs are generated directly in the output task, without being aggregated, shuffled
or materialized.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    lit,
    min_by,
    sequence,
    sort_array,
    struct,
)

from tastemesh.plans.branches import union_all
from tastemesh.plans.lineage import materialize
from tastemesh.plans.pairing import is_anchor, get_hub_threshold
from tastemesh.plans.ranking import row_numbers
from tastemesh.plans.sizing import get_shuffle_partitions
from tastemesh.plans.skew import SkewedKey, explode_salts, with_group_aggregates
from tastemesh.plans.tiling import PairStream, get_max_cell_size, pair_streams


@dataclass(frozen=True)
class HubPairing:
    """All pairs that share a token, split into ``streams`` and lone pairs.

    Attributes:
        entries: Like the output of ``with_anchors``, but each id's anchor is its largest hub. A
            hub's entries have a ``slot``, their zero-based index in id order.
        streams: The pairs that share more than their anchor, excluding the match on the anchor.
        has_hubs: Whether any token is a hub.
    """

    entries: DataFrame
    streams: list[PairStream]
    has_hubs: bool

    @classmethod
    def of(cls, entries: DataFrame, *anchor_columns: str, **aggregates: Column) -> Self:
        """Build the pairing from materialized entries."""
        hubs = SkewedKey.count(
            entries, "token", above=get_hub_threshold(entries.sparkSession)
        )
        hub_entries = row_numbers(entries.where(hubs.is_hot), "token", ["id"], "slot")
        indexed = hub_entries.withColumns(
            {"slot": col("slot") - 1, "place": hubs.place}
        ).unionByName(entries.where(~hubs.is_hot), allowMissingColumns=True)
        aggregates |= {
            f"anchor_{name}": min_by(name, "place")
            for name in ("slot", *anchor_columns)
        }
        by_id = SkewedKey.measure(entries, "id")
        anchored = with_group_aggregates(
            indexed, by_id, anchor=min_by("token", "place"), **aggregates
        )
        anchored = materialize(
            anchored.drop("place").withColumn("passive", is_anchor())
        )
        return cls(anchored, pair_streams(anchored.drop("slot")), bool(hubs.hot_hashes))

    def lone_pairs(self, columns: Sequence[str]) -> DataFrame:
        """Return pairs ``id_a < id_b`` that share only their anchor, with its entries' ``columns``.

        A hub's entries are packed into fixed-size cells. Each id is joined to every cell up to and
        including its own, and is paired with the ids there that it did not already match on another
        token.
        """
        spark = self.entries.sparkSession
        cell_size = get_max_cell_size(spark)
        join_keys = ["token", "part_a", "part_b"]
        hub_entries = self.entries.where(lit(self.has_hubs) & col("slot").isNotNull())
        cell_index = expr(f"int(slot div {cell_size})")

        cell = sort_array(collect_list(struct("slot", "passive", "id", *columns)))
        max_cell_indices = hub_entries.groupBy("token").agg(
            F.max(cell_index).alias("last_part")
        )
        cells = (
            hub_entries.groupBy("token", cell_index.alias("part_a"))
            .agg(cell.alias("cell"))
            .join(broadcast(max_cell_indices), "token")
            .withColumn("part_b", explode(sequence("part_a", "last_part")))
        )
        probes = (
            hub_entries.where("passive")
            .withColumns(
                {"part_a": explode_salts(cell_index + 1), "part_b": cell_index}
            )
            .join(self._met_elsewhere(cell_size), ["id", "part_a"], "left")
        )
        probes, cells = (
            df.repartition(get_shuffle_partitions(spark), *join_keys)
            for df in (probes, cells)
        )
        unmatched_offsets = (
            "array_except(sequence(0, size(cell) - 1), coalesce(met, array()))"
        )
        return (
            probes.join(cells, join_keys)
            .withColumn("offset", explode(expr(unmatched_offsets)))
            .where("cell[offset].passive AND cell[offset].slot < slot")
            .selectExpr(
                *(f"cell[offset].{name} AS {name}_a" for name in ["id", *columns]),
                *(f"{name} AS {name}_b" for name in ["id", *columns]),
            )
        )

    def _met_elsewhere(self, cell_size: int) -> DataFrame:
        """Collect, per ``id`` and cell, the offsets of lower ids already matched on another token.

        Only ids with the same anchor are included. The offsets are returned in the ``met`` column.
        """
        matched_pairs = union_all(
            stream.pairs.where("anchor_a = anchor_b")
            .select("tile", "id_b", "anchor_slot_a")
            .distinct()
            for stream in self.streams
        )
        return matched_pairs.groupBy(
            col("id_b").alias("id"),
            expr(f"int(anchor_slot_a div {cell_size}) AS part_a"),
        ).agg(collect_list(expr(f"int(anchor_slot_a % {cell_size})")).alias("met"))
