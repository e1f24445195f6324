"""Set similarity joins with a Jaccard threshold, either exact or using MinHash LSH.

A set is an item's raters or a user's items. Both joins deduplicate identical sets, prune most
candidate pairs with size and bitmap filters, and compute the exact overlap of the remaining pairs.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    when,
)

from tastemesh.functions.minhash import Banding, HashFamily
from tastemesh.functions.sets import (
    BITMAP_WORDS,
    bitmap,
    fingerprint,
    may_meet_threshold,
    overlap_columns,
    meets_threshold,
)
from tastemesh.operators.lsh import with_buckets
from tastemesh.operators.ratings import to_entries, drop_null_ids
from tastemesh.plans.copies import (
    LINK_ENDS,
    expand_links,
    expand_links_between,
    select_leaders,
    build_self_links,
    with_group_leaders,
)
from tastemesh.plans.lineage import materialize
from tastemesh.plans.pairing import shared_tokens, join_both_ids
from tastemesh.plans.ranking import row_numbers
from tastemesh.plans.sizing import is_small
from tastemesh.plans.skew import (
    SkewedKey,
    repartition_salted_distinct,
    fan_out,
    salted_lookup_join,
    with_group_aggregates,
)
from tastemesh.schema import MatrixSide
from tastemesh.settings import CROWDED_BUCKET

SUMMARY = ["id", "size", "n_tokens", "n_copies", *BITMAP_WORDS]
PAIR_FACTS = ["size_a", "size_b", "n_copies_a", "n_copies_b"]
CANDIDATE = ["id_a", "id_b", *PAIR_FACTS]


@dataclass(frozen=True)
class SetFamily:
    """The sets for one side of the rating matrix.

    The ``*_links`` methods return links between groups of identical sets (see ``plans.copies``),
    with ``n_intersection``, ``n_union`` and ``jaccard``. ``pairs`` expands links into id pairs.

    Attributes:
        side: The matrix side (users or items) that the sets belong to.
        members: One ``(id, token)`` row per element. Omitted elements still count toward a set's
            size and are treated as unique to that set.
        by_id: The hot ids, whose sets are too large for a single task.
        sets: One row per set with ``size``, ``leader``, ``n_copies``, an optional ``signature``,
            and the bitmap and count (``n_tokens``) of its members.
    """

    side: MatrixSide
    members: DataFrame
    by_id: SkewedKey
    sets: DataFrame

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        side: MatrixSide,
        min_size: int = 1,
        hashes: HashFamily | None = None,
    ) -> Self:
        """Build sets from ``user_id`` and ``item_id``, with MinHash signatures if ``hashes`` is given."""
        by_id = SkewedKey.measure(to_entries(rows, side), "id")
        members = materialize(
            repartition_salted_distinct(to_entries(drop_null_ids(rows), side), by_id)
        )
        aggregates = [count("*").alias("size"), fingerprint("token"), *bitmap("token")]
        if hashes:
            aggregates.append(hashes.signature("token").alias("signature"))
        summaries = (
            members.groupBy("id").agg(*aggregates).where(col("size") >= min_size)
        )
        sets = with_group_leaders(summaries, "fingerprint").withColumn(
            "n_tokens", col("size")
        )
        return cls(side, members, by_id, materialize(sets.drop("fingerprint")))

    def pairs(self, links: DataFrame) -> DataFrame:
        """Expand links into id pairs with this side's column names, e.g. ``item_a < item_b``."""
        return expand_links(links, self.sets).withColumnsRenamed(self.side.pair_names)

    def leader_members(self, *columns: str) -> DataFrame:
        """Return the members of each group's leader, joined with the given columns of ``sets``."""
        return salted_lookup_join(
            self.members, select_leaders(self.sets).select("id", *columns), self.by_id
        )

    def self_overlaps(self) -> DataFrame:
        """Return the self-links of groups, with ``size_a``, ``size_b`` and ``n_intersection``."""
        size_columns = (col("size").alias(name) for name in ("size_a", "size_b"))
        return build_self_links(
            self.sets, *size_columns, col("n_tokens").alias("n_intersection")
        )

    def exact_links(
        self, threshold: float, max_frequency: int | None = None
    ) -> DataFrame:
        """Return all links that meet the threshold.

        If ``max_frequency`` is set, two groups must also share a token that occurs in at most that
        many groups.
        """
        prefixes = self._prefixes(select_leaders(self.sets), threshold, max_frequency)
        return self._verify(
            _prefix_candidates(prefixes, prefixes, threshold), threshold
        )

    def exact_pairs_between(
        self, left_sets: DataFrame, right_sets: DataFrame, threshold: float
    ) -> DataFrame:
        """Return the pairs between two subsets of ``sets`` that meet the threshold.

        ``id_a`` comes from ``left_sets`` and ``id_b`` from ``right_sets``. No other pairs are
        generated.
        """
        prefixes = self._prefixes(select_leaders(self.sets), threshold)
        left_prefixes, right_prefixes = (
            materialize(
                salted_lookup_join(
                    prefixes, leader_ids.distinct(), self.by_id, "left_semi"
                )
            )
            for leader_ids in (
                left_sets.selectExpr("leader AS id"),
                right_sets.selectExpr("leader AS id"),
            )
        )
        candidates = _prefix_candidates(
            left_prefixes, right_prefixes, threshold
        ).unionByName(_prefix_candidates(right_prefixes, left_prefixes, threshold))
        return expand_links_between(
            self._verify(candidates, threshold), left_sets, right_sets
        )

    def exact_pairs_of(self, ids: DataFrame, threshold: float) -> DataFrame:
        """Return the ``pairs`` that meet the threshold and contain at least one of ``ids``.

        ``ids`` is a single-column DataFrame. Two sets are compared in one order only, even if both
        are queried.
        """
        query_sets = self.sets.join(ids.toDF("id"), "id", "left_semi")
        query_leaders = query_sets.selectExpr(
            "leader AS id", "true AS is_searched"
        ).distinct()
        flagged_leaders = select_leaders(self.sets).join(query_leaders, "id", "left")
        prefixes = self._prefixes(flagged_leaders, threshold, carry=["is_searched"])
        query_prefixes = prefixes.where("is_searched")
        other_prefixes = prefixes.where("is_searched IS NULL")
        candidates = _prefix_candidates(
            query_prefixes, prefixes, threshold
        ).unionByName(_prefix_candidates(other_prefixes, query_prefixes, threshold))
        links = self._verify(candidates, threshold)
        ordered_ids = {"id_a": least("id_a", "id_b"), "id_b": greatest("id_a", "id_b")}
        pairs = expand_links_between(links, query_sets, self.sets).withColumns(
            ordered_ids
        )
        return pairs.distinct().withColumnsRenamed(self.side.pair_names)

    def lsh_links(self, threshold: float, banding: Banding) -> DataFrame:
        """Return the links that meet the threshold and share an LSH bucket. Requires signatures.

        A hot token with small hash values makes unrelated sets collide in one bucket. Sets in such
        oversized buckets go through the prefix filter instead of a self-join, and the resulting
        pairs are then checked for a matching band. Both paths give the same result.
        """
        bucketed = with_buckets(select_leaders(self.sets), banding).select(
            *SUMMARY, "bucket"
        )
        collisions = materialize(
            with_group_aggregates(bucketed, "bucket", n_sets=count("*")).where(
                "n_sets > 1"
            )
        )
        is_oversized = col("n_sets") > CROWDED_BUCKET.get(collisions.sparkSession)

        regular = collisions.where(~is_oversized)
        bucket_pairs = _suffix_columns(regular, "a", "bucket").join(
            _suffix_columns(regular, "b", "bucket"), "bucket"
        )
        candidates = _prune_candidates(bucket_pairs, threshold)
        if not (oversized := collisions.where(is_oversized)).isEmpty():
            prefixes = self._prefixes(oversized.select(*SUMMARY).distinct(), threshold)
            prefix_pairs = materialize(
                _prefix_candidates(prefixes, prefixes, threshold).distinct()
            )
            with_signatures = join_both_ids(
                prefix_pairs, self.sets.select("id", "signature")
            )
            band_matches = with_signatures.where(
                banding.share_a_band("signature_a", "signature_b")
            )
            candidates = candidates.unionByName(band_matches.select(*CANDIDATE))
        return self._verify(candidates, threshold)

    def _prefixes(
        self,
        sets: DataFrame,
        threshold: float,
        max_frequency: int | None = None,
        carry: Sequence[str] = (),
    ) -> DataFrame:
        """Return each set's prefix entries for prefix filtering (Xiao, Wang, Lin and Yu, 2008).

        With tokens sorted by ascending frequency, two similar sets must share a token in their
        prefixes. Frequent tokens sort last, so they only pair sets that have few other tokens.
        """
        by_token = SkewedKey.measure(self.members, "token")
        members, by_id = self.members, self.by_id
        if max_frequency is None and self._are_hot_sets_peerless(sets, threshold):
            members = members.where(~by_id.is_hot)
            by_id = SkewedKey(by_id.columns)
        entries = salted_lookup_join(members, sets.select("id"), by_id, "left_semi")
        # Drop tokens that occur in only one set: they would sort first and can never match.
        entries = with_group_aggregates(entries, by_token, frequency=count("*")).where(
            "frequency > 1"
        )
        # ``rest`` counts the current token and the more frequent tokens in its set. It is an upper
        # bound on the overlap of two sets whose first shared token is this one.
        entries = row_numbers(entries, by_id, [desc("frequency"), "token"], "rest")
        if max_frequency is not None:
            entries = entries.where(col("frequency") <= max_frequency)
        entries = salted_lookup_join(
            entries.drop("frequency"), sets.select(*SUMMARY, *carry), by_id
        )
        return materialize(
            entries.where(meets_threshold(col("rest"), col("size"), threshold))
        )

    def _are_hot_sets_peerless(self, sets: DataFrame, threshold: float) -> bool:
        """Return whether hot sets exist and the size filter alone rules out all their pairs."""
        if not self.by_id.hot_hashes:
            return False
        is_hot, size = self.by_id.is_hot, col("size")
        size_stats = sets.agg(
            F.max(when(~is_hot, size)), collect_list(when(is_hot, size))
        )
        max_non_hot_size, hot_sizes = size_stats.first()
        adjacent_sizes = pairwise([max_non_hot_size or 0, *sorted(hot_sizes)])
        return not any(
            meets_threshold(smaller, larger, threshold)
            for smaller, larger in adjacent_sizes
        )

    def _verify(self, candidates: DataFrame, threshold: float) -> DataFrame:
        candidates = materialize(candidates.distinct())
        members = self.members
        if not is_small(members):
            # Filter first: counting shuffles the members several times, and most sets are in no pair.
            candidate_ids = candidates.select(
                explode(array("id_a", "id_b")).alias("id")
            ).distinct()
            members = materialize(
                salted_lookup_join(members, candidate_ids, self.by_id, "left_semi")
            )
        overlaps = (
            shared_tokens(candidates, members)
            .groupBy(*CANDIDATE)
            .agg(count("*").alias("n_intersection"))
        )
        links = overlaps.unionByName(self.self_overlaps()).select(
            *LINK_ENDS, *overlap_columns()
        )
        return links.where(
            meets_threshold(col("n_intersection"), col("n_union"), threshold)
        )


def _prefix_candidates(
    smaller: DataFrame, larger: DataFrame, threshold: float
) -> DataFrame:
    """Join set prefixes to those of equal-sized or larger sets and apply the positional filter."""
    rest, size = col("rest"), col("size")
    smaller = smaller.where(meets_threshold(rest, 2 * size - rest, threshold))
    matches = fan_out(
        _suffix_columns(larger, "b", "token"),
        _suffix_columns(smaller, "a", "token"),
        "token",
    )
    max_overlap = least("rest_a", "rest_b")
    positional_filter = meets_threshold(
        max_overlap, col("size_a") + col("size_b") - max_overlap, threshold
    )
    return _prune_candidates(matches.where(positional_filter), threshold)


def _suffix_columns(entries: DataFrame, suffix: str, key: str) -> DataFrame:
    """Append ``_<suffix>`` to every column name except the join key."""
    return entries.toDF(
        *(name if name == key else f"{name}_{suffix}" for name in entries.columns)
    )


def _prune_candidates(met: DataFrame, threshold: float) -> DataFrame:
    """Keep the pairs that pass the size and bitmap filters and have the smaller set as ``a``."""
    smaller_first = expr("size_a < size_b OR size_a = size_b AND id_a < id_b")
    return met.where(smaller_first & may_meet_threshold(threshold)).select(*CANDIDATE)
