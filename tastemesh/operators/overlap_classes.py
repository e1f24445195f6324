"""Compute overlaps, similar-pair counts and clusters over equivalence classes of sets.

A user who rated only one item increases that item's set size but contributes to no intersection.
Sets of equal size that differ only in such singleton tokens form an *equivalence class*: they have
the same overlap with every other set, and with each other. The similarity join therefore needs only
one representative (the leader) per class.

Pair counts and clusters add a second level of grouping. A token that occurs in very many classes is
a *frequent* token. Treating all other tokens as singletons merges the classes into a few coarse
classes, whose links represent all pairs that are similar through frequent tokens alone. Pairs that
also share an infrequent token go through the regular similarity join, and those results override
the coarse links. This avoids enumerating all pairs for a frequent token.
"""

from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, lit, struct

from tastemesh.functions.sets import (
    bitmap,
    fingerprint,
    overlap_columns,
    meets_threshold,
)
from tastemesh.operators.ratings import to_entries, interactions
from tastemesh.operators.set_join import CANDIDATE, PAIR_FACTS, SetFamily
from tastemesh.plans.branches import run_concurrently, union_all
from tastemesh.plans.components import connected_components
from tastemesh.plans.copies import (
    LINK_ENDS,
    expand_dense_links,
    ungroup_small_groups,
    select_leaders,
    link_pair_count,
)
from tastemesh.plans.hubs import HubPairing
from tastemesh.plans.lineage import materialize
from tastemesh.plans.packed_tiles import PackedTiles
from tastemesh.plans.pairing import count_pairs_in_tiles, shared_tokens, join_both_ids
from tastemesh.plans.skew import (
    SkewedKey,
    repartition_salted,
    salted_lookup_join,
    with_group_aggregates,
)
from tastemesh.plans.tiling import TILE_PAIR
from tastemesh.schema import MatrixSide
from tastemesh.settings import CROWDED_BUCKET


class _SimilarLinks(NamedTuple):
    """Similar pairs, represented as two overlapping sets of links.

    Attributes:
        fine: Links within classes, and between classes that share an infrequent token.
        crowds: Class leaders, grouped into coarse classes by size and frequent tokens.
        coarse: Links between the coarse classes, based on frequent tokens only.
    """

    fine: DataFrame
    crowds: SetFamily
    coarse: DataFrame


@dataclass(frozen=True)
class OverlapClasses:
    """Sets that share a token with another set, grouped by equivalence class."""

    family: SetFamily

    @classmethod
    def of(cls, df: DataFrame, side: MatrixSide) -> Self:
        """Build equivalence classes from any DataFrame with ``user_id`` and ``item_id``."""
        return cls.of_members(materialize(to_entries(interactions(df), side)), side)

    @classmethod
    def of_members(cls, members: DataFrame, side: MatrixSide) -> Self:
        """Build equivalence classes from distinct ``(id, token)`` rows that are cheap to rescan."""
        sizes = members.groupBy("id").agg(
            count("*").alias("size"), lit(1).alias("weight")
        )
        id_key = SkewedKey.measure(members, "id")
        return cls(
            _group_into_classes(
                side, _filter_by_token_frequency(members, 1), id_key, sizes
            )
        )

    def all_overlaps(self) -> DataFrame:
        """Return ``size_a``, ``size_b`` and ``n_intersection`` for each pair sharing a token."""
        family = replace(self.family, sets=ungroup_small_groups(self.family.sets))
        entries = materialize(family.leader_members("size", "n_copies"))
        links = union_all([_count_overlaps(entries), family.self_overlaps()])
        return expand_dense_links(links, family.sets)

    def pair_counts(self, threshold: float) -> DataFrame:
        """Count pairs meeting the threshold (``n_pairs``) by ``n_intersection`` and ``n_union``."""
        fine_links, coarse_classes, coarse_links = self._links(threshold)
        endpoints = materialize(
            join_both_ids(
                fine_links.select(LINK_ENDS), coarse_classes.sets.select("id", "size")
            )
        )
        double_counted = (
            shared_tokens(endpoints, coarse_classes.members)
            .groupBy(*CANDIDATE)
            .agg(count("*").alias("n_intersection"))
            .select(*LINK_ENDS, *overlap_columns())
            .where(meets_threshold(col("n_intersection"), col("n_union"), threshold))
        )
        signed_counts = (
            links.withColumn("n_pairs", sign * link_pair_count())
            for links, sign in (
                (fine_links, 1),
                (coarse_links, 1),
                (double_counted, -1),
            )
        )
        return (
            union_all(signed_counts)
            .groupBy("n_intersection", "n_union")
            .agg(F.sum("n_pairs").alias("n_pairs"))
            .where("n_pairs > 0")
        )

    def clusters(self, threshold: float) -> DataFrame:
        """Return ``(id, root)`` for each set that is similar to another set.

        ``root`` is the lowest id in the connected component. Every member of a linked group is
        similar to every member of the other group, so a star graph around each leader gives the
        same connectivity as all of those pairs.
        """
        fine_links, coarse_classes, coarse_links = self._links(threshold)
        star_edges = _get_linked_members(coarse_classes, coarse_links).toDF(
            "id_a", "id_b"
        )
        edges = materialize(
            union_all(
                df.select("id_a", "id_b")
                for df in (fine_links, coarse_links, star_edges)
            )
        )
        roots = connected_components(edges).withColumnRenamed("id", "leader")
        members = materialize(_get_linked_members(self.family, edges))
        members_with_roots = salted_lookup_join(members, roots, "leader", "left")
        return members_with_roots.selectExpr("id", "coalesce(root, leader) AS root")

    def _links(self, threshold: float) -> _SimilarLinks:
        family = self.family
        spark = self.family.sets.sparkSession
        max_frequency = CROWDED_BUCKET.get(spark)

        def find_coarse_links() -> tuple[SetFamily, DataFrame]:
            members = _filter_by_token_frequency(
                materialize(family.leader_members()), max_frequency
            )
            sizes = select_leaders(family.sets).selectExpr(
                "id", "size", "n_copies AS weight"
            )
            coarse_classes = _group_into_classes(
                family.side, members, family.by_id, sizes
            )
            return coarse_classes, materialize(coarse_classes.exact_links(threshold))

        fine_links, coarse_result = run_concurrently(
            spark,
            lambda: materialize(family.exact_links(threshold, max_frequency)),
            find_coarse_links,
        )
        return _SimilarLinks(fine_links, *coarse_result)


def _count_overlaps(entries: DataFrame) -> DataFrame:
    """Return ``n_intersection`` and ``PAIR_FACTS`` for each pair of ids that share a token."""
    if tiles := PackedTiles.plan(entries):
        return count_pairs_in_tiles(tiles).selectExpr(
            *CANDIDATE, "count AS n_intersection"
        )
    pairing = HubPairing.of(entries)
    n_anchors = expr("if(anchor_a = anchor_b, 1, 0) AS n_anchors")
    stream_counts = (
        stream.pairs.groupBy(*TILE_PAIR, *PAIR_FACTS, n_anchors)
        .count()
        .selectExpr(*CANDIDATE, "count + n_anchors AS n_intersection")
        for stream in pairing.streams
    )
    single_token_pairs = pairing.lone_pairs(["size", "n_copies"]).withColumn(
        "n_intersection", lit(1)
    )
    return union_all([*stream_counts, single_token_pairs])


def _filter_by_token_frequency(members: DataFrame, cutoff: int) -> DataFrame:
    """Keep the rows whose token occurs in more than ``cutoff`` sets."""
    with_frequency = with_group_aggregates(members, "token", frequency=count("*"))
    return with_frequency.where(col("frequency") > cutoff).select("id", "token")


def _group_into_classes(
    side: MatrixSide, members: DataFrame, id_key: SkewedKey, sizes: DataFrame
) -> SetFamily:
    """Group ids with identical tokens and ``size``, summing their ``weight`` into ``n_copies``."""
    members = materialize(repartition_salted(members, id_key))
    summaries = (
        members.groupBy("id")
        .agg(count("*").alias("n_tokens"), fingerprint("token"), *bitmap("token"))
        .join(sizes, "id")
        .withColumn("kind", struct("size", "fingerprint"))
    )
    sets = with_group_aggregates(
        summaries, "kind", leader=F.min("id"), n_copies=F.sum("weight")
    )
    return SetFamily(
        side, members, id_key, materialize(sets.drop("kind", "fingerprint", "weight"))
    )


def _get_linked_members(family: SetFamily, links: DataFrame) -> DataFrame:
    """Return ``(id, leader)`` for the sets whose leader is an endpoint of a link."""
    endpoints = links.select(explode(array("id_a", "id_b")).alias("leader")).distinct()
    return salted_lookup_join(family.sets, endpoints, "leader", "left_semi").select(
        "id", "leader"
    )
