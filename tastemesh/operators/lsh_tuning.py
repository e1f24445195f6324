"""Reports for tuning LSH parameters.

The reports count pairs without enumerating them. Identical audiences are deduplicated, and items
are not joined on the most active users (see ``hub_signatures``).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, try_divide, when

from tastemesh.functions.minhash import (
    DEFAULT_BANDING,
    DEFAULT_HASHES,
    EVERY_POSITION,
    MASK_BITS,
    Banding,
    HashFamily,
)
from tastemesh.functions.numeric import total
from tastemesh.operators.agreements import count_signature_matches
from tastemesh.operators.audience import DEFAULT_JACCARD_THRESHOLD
from tastemesh.operators.hub_signatures import (
    OVERLAP_COLUMNS,
    BIT_PLANE_COLUMNS,
    HubSignatures,
    compute_count_corrections,
    hub_match_mask,
    n_selected,
    hub_position_mask,
)
from tastemesh.operators.set_join import PAIR_FACTS, SetFamily
from tastemesh.plans.branches import run_concurrently
from tastemesh.plans.copies import link_pair_count, build_self_links
from tastemesh.plans.lineage import materialize
from tastemesh.plans.pairing import pair_counts, join_both_ids
from tastemesh.plans.reports import aggregate_rows
from tastemesh.schema import ITEMS

# A pair's count packs two counters: shared buckets from this bit up, and shared raters below it.
BUCKET_BIT = 40


def lsh_band_sweep(
    rows: DataFrame,
    band_counts: Sequence[int] = (40, 20, 10, 8, 5),
    threshold: float = DEFAULT_JACCARD_THRESHOLD,
    hashes: HashFamily = DEFAULT_HASHES,
) -> DataFrame:
    """Report the number of candidates and the true pairs among them for each number of ``bands``.

    All layouts are evaluated at once from a bitmask of each pair's matching signature positions.
    """
    if len(hashes) > MASK_BITS:
        raise ValueError(f"a band sweep takes at most {MASK_BITS} hashes")
    layouts = [Banding(hashes, n_bands) for n_bands in dict.fromkeys(band_counts)]
    family = SetFamily.of(rows, ITEMS, hashes=hashes)
    candidate_counts, similar_links = run_concurrently(
        rows.sparkSession,
        lambda: _count_candidates(HubSignatures.of(family, hashes), layouts),
        lambda: _find_similar_links(family, threshold),
    )
    counts = candidate_counts.unionByName(
        similar_links.select("mask", link_pair_count().alias("n_similar")),
        allowMissingColumns=True,
    )

    def build_report_row(layout: Banding) -> dict[str, Column]:
        return {
            "bands": lit(layout.n_bands),
            "n_candidates": total(n_selected(layout)),
            "n_true": total("n_similar"),
            "n_found": total(when(layout.selects("mask"), col("n_similar"))),
        }

    sweep = aggregate_rows(counts, map(build_report_row, layouts))
    return sweep.withColumn("pair_recall", try_divide("n_found", "n_true"))


def _count_candidates(
    signatures: HubSignatures, layouts: Sequence[Banding]
) -> DataFrame:
    """Count the pairs whose signatures match at any position, with overlaps reported as 0."""
    between_groups, hub_counts = run_concurrently(
        signatures.sets.sparkSession,
        lambda: count_signature_matches(signatures, layouts[0].hashes),
        lambda: signatures.tallies(layouts, by_overlap=False),
    )
    within_groups = build_self_links(signatures.sets, *_self_link_masks()).withColumn(
        "n_pairs", link_pair_count()
    )
    links = between_groups.union(
        within_groups.select(between_groups.columns)
    ).withColumns(
        dict.fromkeys(["size_a", "size_b", "n_intersection", "n_hubs"], lit(0))
    )
    return hub_counts.unionByName(compute_count_corrections(links, layouts))


def _self_link_masks() -> list[Column]:
    """Return the ``mask`` and ``hub_mask`` columns for a link from a group to itself."""
    return [lit(EVERY_POSITION).alias("mask"), hub_position_mask().alias("hub_mask")]


def _find_similar_links(family: SetFamily, threshold: float) -> DataFrame:
    """Return the links that meet the threshold, with a ``mask`` of matching signature positions."""
    links = materialize(family.exact_links(threshold))
    match_bits = "transform(signature_a, (value, k) -> if(value = signature_b[k], shiftleft(1L, k), 0L))"
    signature_pairs = join_both_ids(links, family.sets.select("id", "signature"))
    return signature_pairs.withColumn(
        "mask", expr(f"aggregate({match_bits}, 0L, (mask, bit) -> mask | bit)")
    )


def lsh_recall_curve(rows: DataFrame, banding: Banding = DEFAULT_BANDING) -> DataFrame:
    """Report the ``observed`` and ``expected`` candidate rate per Jaccard bin of width 0.1."""
    signatures = HubSignatures.of(
        SetFamily.of(rows, ITEMS, hashes=banding.hashes), banding.hashes
    )
    hub_counts, corrections = run_concurrently(
        rows.sparkSession,
        lambda: signatures.tallies([banding], by_overlap=True),
        lambda: compute_count_corrections(
            _find_overlapping_links(signatures, banding), [banding]
        ),
    )
    n_pairs = F.sum("n_pairs")
    n_candidates = F.sum(n_selected(banding))
    probability = banding.selection_probability(expr("n_intersection / n_union"))
    return (
        hub_counts.unionByName(corrections)
        .where("n_intersection > 0")
        .groupBy(OVERLAP_COLUMNS)
        .agg(n_pairs.alias("n_pairs"), n_candidates.alias(n_selected(banding)))
        .where("n_pairs > 0")
        .groupBy(expr("int(10 * n_intersection div n_union) AS level"))
        .agg(
            n_pairs.alias("n_pairs"),
            n_candidates.alias("n_candidates"),
            (n_candidates / n_pairs).alias("observed"),
            (F.sum(col("n_pairs") * probability) / n_pairs).alias("expected"),
        )
    )


def _find_overlapping_links(signatures: HubSignatures, banding: Banding) -> DataFrame:
    """Return the links that share a non-hub rater or bucket, for ``compute_count_corrections``.

    Raters and buckets are both joined as tokens, so a single pass computes each pair's overlap and
    whether it is a candidate. ``mask`` is valid only for the candidate check, not per position.
    """
    set_columns = ["size", "n_copies", "hubs"]
    raters = signatures.other_members(*set_columns, *BIT_PLANE_COLUMNS).withColumn(
        "token", expr("string(token)")
    )
    buckets = signatures.other_buckets(banding, *set_columns)
    hub_columns = [
        expr("bit_count(hubs_a & hubs_b) AS n_hubs"),
        hub_match_mask().alias("hub_mask"),
    ]
    entries = (
        buckets.unionByName(materialize(raters), allowMissingColumns=True)
        .withColumn("worth", expr(f"if(band IS NULL, 1L, {1 << BUCKET_BIT}L)"))
        .drop("band")
    )
    between_groups = pair_counts(entries, [*PAIR_FACTS, *hub_columns]).withColumns(
        {
            "n_intersection": expr(f"count % {1 << BUCKET_BIT}L + n_hubs"),
            "mask": expr(
                f"if(count >= {1 << BUCKET_BIT}L, {EVERY_POSITION}, hub_mask)"
            ),
        }
    )
    sizes = (col("size").alias(name) for name in ("size_a", "size_b", "n_intersection"))
    within_groups = build_self_links(
        signatures.sets, *sizes, expr("bit_count(hubs) n_hubs"), *_self_link_masks()
    )
    links = between_groups.select(within_groups.columns).union(within_groups)
    return links.withColumn("n_pairs", link_pair_count())
